"""Chat formatting: conversations as marked-up text with a loss mask, and back.

A template states how a turn is written, which roles are learned from and
which role may follow which. Everything is built from SQL functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as `opening` role `divider` text `closing`.

    Control strings begin with "<|". `follows` maps a role ("" before the
    first turn) to the roles that may come next; `ends` are the roles that may
    end a conversation; the texts of the `learned` roles carry the loss.
    """

    opening: str = "<|im_start|>"
    divider: str = "\n"
    closing: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    ends: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })


CHAT_TEMPLATE = ChatTemplate()

#: Stands for the divider inside a role.
_DIVIDER_MARK = "<|divider|>"

#: The state once a turn was out of order; no role may follow it.
_BROKEN = "<|broken|>"


def escape(text: Column) -> Column:
    """Text without any "<|": each gets a backslash inside, one more if it had some."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _next_state(template: ChatTemplate, state: Column, role: Column) -> Column:
    """The role as the new state if it may follow."""
    allowed = reduce(or_, ((state == old) & role.isin(*new) for old, new in template.follows.items()))
    return F.when(allowed, role).otherwise(_BROKEN)


def format_chats(turns: DataFrame, template: ChatTemplate = CHAT_TEMPLATE) -> DataFrame:
    """Format conversations given as rows (conv_id, turn, role, text).

    Returns conv_id, `segments` (array of text and loss, in order), `formatted`
    (the segments joined), `valid` (the turn order is one the template allows)
    and `broken_at` (position from 1 of the first turn out of order; null if
    none). Conversations out of order are formatted all the same.

    A null text or role counts as empty; turns with one number are ordered by
    role, then text; repeated rows are repeated turns; rows without a conv_id
    form one conversation. Other columns are ignored. A conversation is one
    record, so it has to fit in a task's memory.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    chats = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))

    def written(turn: Column) -> Column:
        name = F.replace(escape(turn["role"]), F.lit(template.divider), F.lit(_DIVIDER_MARK))
        parts = ((F.concat(F.lit(template.opening), name, F.lit(template.divider)), F.lit(False)),
                 (escape(turn["text"]), turn["role"].isin(*template.learned)),
                 (F.lit(template.closing), F.lit(False)))
        return F.array(*(F.struct(a.alias("text"), b.alias("loss")) for a, b in parts))

    # The state machine runs over the roles; `at` counts the turns it accepts.
    start = F.struct(F.lit("").alias("state"), F.lit(0).alias("at"))

    def step(seen: Column, turn: Column) -> Column:
        state = _next_state(template, seen["state"], turn["role"])
        return F.struct(state.alias("state"), (seen["at"] + (state != _BROKEN).cast("int")).alias("at"))

    return (chats
            .withColumn("segments", F.flatten(F.transform("turns", written)))
            .withColumn("run", F.aggregate("turns", start, step))
            .select("conv_id", "segments",
                    F.array_join(F.col("segments.text"), "").alias("formatted"),
                    F.col("run.state").isin(*template.ends).alias("valid"),
                    F.when(F.col("run.state") == _BROKEN, F.col("run.at") + 1).alias("broken_at")))


def read_chats(chats: DataFrame, template: ChatTemplate = CHAT_TEMPLATE) -> DataFrame:
    """Read formatted conversations back.

    Returns conv_id, `turns` (array of role and text, parsed from `formatted`),
    `learned` (all text under the loss mask), `formatted`, `valid` and `broken_at`.
    """
    whole = F.split("formatted", re.escape(template.closing))

    def parsed(turn: Column) -> Column:
        name = F.substring_index(turn, template.divider, 1)
        role = F.replace(F.substr(name, F.lit(len(template.opening) + 1)), F.lit(_DIVIDER_MARK), F.lit(template.divider))
        text = F.substr(turn, F.length(name) + len(template.divider) + 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return chats.select("conv_id", F.transform(F.slice(whole, F.lit(1), F.size(whole) - 1), parsed).alias("turns"),
                        F.array_join(learned, "").alias("learned"), "formatted", "valid", "broken_at")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what reading them back gives.

    One row per conversation: its turns, the text a model learns from, the
    length of the formatted text, and whether and where the turn order breaks.
    """
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_chats(format_chats(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid", "broken_at")
