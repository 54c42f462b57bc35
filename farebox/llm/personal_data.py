"""Personal data in texts: email and IP addresses, card and phone numbers, bank accounts and logins.

One pass of an Aho-Corasick automaton finds anchors: at-signs, plus signs before
digits, dots and separators between digits, URL schemes and the word IBAN. At
each anchor a small parser finds where the item begins and ends and whether it
is valid, so the bulk of a text is read once and only by the automaton.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.llm.text import SLICE_BYTES

#: All kinds in the order in which spans are returned.
KINDS = ("email", "ip", "card", "phone", "account", "login")

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = "0123456789"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[ :]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_LOGIN = re.compile(r"[^\s/:@]{1,256}:[^\s/@]{1,256}(?=@[A-Za-z0-9])")

#: Where an item starts and ends and whether it is valid; None if there is none.
Found = tuple[int, int, bool] | None


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _email(text: str, at: int, free: int) -> Found:
    start = at
    while start > free and text[start - 1] in _LOCAL_PART:
        start -= 1
    domain = _DOMAIN.match(text, at + 1)
    return (start, domain.end(), True) if domain and start < at else None


def _ip(text: str, at: int, free: int) -> Found:
    start = at
    while start > free and text[start - 1] in _DIGITS:
        start -= 1
    found = _IP.match(text, start)
    return found and (start, found.end(), all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in found[0].split(".")))


def _card(text: str, at: int, free: int) -> Found:
    end = _CARD.match(text, at).end()
    digits = text[at:end].replace(" ", "").replace("-", "") if end - at < 38 else ""
    return at, end, 13 <= len(digits) <= 19 and luhn(digits)


def _phone(text: str, at: int, free: int) -> Found:
    found = _PHONE.match(text, at)
    return found and (at, found.end(), 9 <= sum(c in _DIGITS for c in found[0]) <= 15)


def _account(text: str, at: int, free: int) -> Found:
    found = _IBAN.match(text, at + len("IBAN"))
    if not found:
        return None
    number = found[1].replace(" ", "")
    # Letters count as 10 to 35, and the first four characters come last.
    return *found.span(1), int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def _login(text: str, at: int, free: int) -> Found:
    found = _LOGIN.match(text, at + len("://"))
    return found and (*found.span(), True)


_PARSERS: dict[str, Callable[[str, int, int], Found]] = {
    "email": _email, "ip": _ip, "card": _card, "phone": _phone, "account": _account, "login": _login}


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    anchors = {"email": ["@"], "phone": [f"+{d}" for d in _DIGITS], "ip": [f".{d}" for d in _DIGITS],
               "card": [f"{a}{between}{b}" for a in _DIGITS for b in _DIGITS for between in ("", " ", "-")],
               "account": ["IBAN", "Iban", "iban"], "login": ["://"]}
    for kind, texts in anchors.items():
        for anchor in texts:
            automaton.add_word(anchor, (KINDS.index(kind), len(anchor) - 1, _PARSERS[kind]))
    automaton.make_automaton()
    return automaton


def find_personal_data(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive, in code points) of every item, by kind, then by start.

    Items of a kind don't overlap: the leftmost comes first, as long as it can
    be, and what fails its test is passed over as a whole.
    """
    found: list[list[tuple[str, int, int]]] = [[] for _ in KINDS]
    free = [0] * len(KINDS)
    for last, (kind, back, parse) in _anchors().iter(text):
        at = last - back
        if at >= free[kind] and (item := parse(text, at, free[kind])):
            start, free[kind], valid = item
            if valid:
                found[kind].append((KINDS[kind], start, free[kind]))
    return [item for items in found for item in items]


def personal_data(text: str) -> Column:
    """The items in the column named `text`, see `find_personal_data`; none for a null text."""
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    @F.arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def find(texts: pa.Array) -> pa.Array:
        parts, rows = [], max(1, len(texts) * SLICE_BYTES // max(1, texts.nbytes))
        for at in range(0, len(texts), rows):
            items = [[dict(zip(("kind", "start", "end"), i)) for i in find_personal_data(t or "")]
                     for t in texts.slice(at, rows).to_pylist()]
            parts.append(pa.array(items, pa.list_(item)))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(item))

    return find(text)


def mask(text: str | Column, spans: str | Column) -> Column:
    """The text with every found item replaced by its kind in brackets; overlapping items become one, named for the first."""
    text, spans = (F.col(c) if isinstance(c, str) else c for c in (text, spans))
    state = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("upto"))

    def step(state: Column, s: Column) -> Column:
        between = F.concat(F.substring(text, state["upto"].cast("int") + 1, (s["start"] - state["upto"]).cast("int")), F.lit("["), s["kind"], F.lit("]"))
        return F.struct(F.when(s["start"] < state["upto"], state["done"]).otherwise(F.concat(state["done"], between)).alias("done"),
                        F.greatest(state["upto"], s["end"]).alias("upto"))

    by_start = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.aggregate(F.array_sort(by_start), state, step,
                       lambda state: F.concat(state["done"], F.substring(text, state["upto"].cast("int") + 1, F.length(text))))
