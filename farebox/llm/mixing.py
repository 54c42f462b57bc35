"""Mixing sources by temperature, within a token budget.

Each source gets a weight that is a power of its share of all tokens. An
exponent of 1 keeps the natural mix and 0 makes all sources equal; it is
bisected to meet a target. The weights are then realised document by document:
every pass over a source is a new random order, the last pass stops at the
budget, and all sources are spread evenly over the blocks of the mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts into which a source is cut by hash, to find in parallel where its last pass stops.
BUCKETS = 4096

#: Exponents tried at once, and rounds; the result is exact to 17 ** -6.
_TRIED, _ROUNDS = 16, 6

#: Hashes are used as numbers from 0 to this.
_RANGE = 1 << 48


def word_count(text: Column) -> Column:
    """Words separated by white space, as the measure of a document's length."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def temperature(sources: DataFrame, most_passes: float | None = None, least_entropy: float | None = None,
                budget: float | None = None) -> float:
    """The exponent, 0 to 1, for sources given as rows with `share`.

    With `most_passes` it is the smallest with which no source is repeated more
    often, for a `budget` in multiples of all tokens (none: the least with
    which every source is used whole). With `least_entropy` it is the largest
    with which the weights have as many bits. If none meets the target, it is 1
    for `most_passes` and 0 for `least_entropy`.
    """
    low, high = 0.0, 1.0
    for _ in range(_ROUNDS):
        tried = [low + (high - low) * i / (_TRIED + 1) for i in range(_TRIED + 2)]
        powers = [F.pow("share", F.lit(x)) for x in tried]
        got = sources.agg(F.min("share").alias("least"), F.max("share").alias("most"),
                          F.array(*map(F.sum, powers)).alias("all"),
                          F.array(*(F.sum(p * F.log("share")) for p in powers)).alias("logs")).first()
        if got["least"] is None:  # no sources
            return high
        if most_passes is not None:
            # Passes are budget * weight / share, so the smallest source has the most.
            budgets = [budget or a * got["most"] ** (1 - x) for x, a in zip(tried, got["all"])]
            met = [b * got["least"] ** (x - 1) / a <= most_passes for x, a, b in zip(tried, got["all"], budgets)]
        else:
            met = [math.log2(a) - x * s / a / math.log(2) >= least_entropy for x, a, s in zip(tried, got["all"], got["logs"])]
        change = next((i for i in range(1, len(tried)) if met[i] != met[0]), None)
        if change is None:
            return low if met[0] == (most_passes is not None) else high
        low, high = tried[change - 1], tried[change]
    return high if most_passes is not None else low


def mix_sources(docs: DataFrame, most_passes: float | None = 2.0, least_entropy: float | None = None,
                budget: int | None = None, blocks: int = 64, seed: int = 0) -> DataFrame:
    """Choose documents so that their sources have temperature-scaled weights.

    `docs` has doc_id, source and text; a document costs as many tokens as it
    has words. Targets are those of `temperature`; `least_entropy` comes first
    if given. `budget` is the number of tokens to choose; by default it is the
    least with which no document is left out.

    Returns the rows of `docs` with `mix_pass` (from 1), `mix_block` and
    `mix_order` in place of any columns of these names. A row chosen in several passes comes several times. Each block
    has all sources by their weights; within it, `mix_order` is random. The
    last document chosen from a source may go beyond the source's budget.
    Documents without tokens cost nothing and go with their neighbours in the
    random order; a source without any tokens is taken once. A null source is
    a source of its own, and rows with one doc_id are chosen together.
    """
    place = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(_RANGE))
    bucket = F.floor(F.col("place") / (_RANGE // BUCKETS))
    measured = docs.select(F.col("source").alias("mix_source"), place.alias("place"), word_count(F.col("text")).alias("tokens"))
    measured = measured.withColumn("bucket", bucket).checkpoint()

    # Summed by bucket first, so that no task sees all of a large source.
    sums = measured.groupBy("mix_source", "bucket").agg(F.sum("tokens").alias("tokens"))
    sources = sums.groupBy("mix_source").agg(F.sum("tokens").alias("total")).filter("total > 0").checkpoint()
    total = float(sources.agg(F.sum("total")).first()[0] or 1)
    shares = sources.withColumn("share", F.col("total") / total)
    exponent = temperature(shares, None if least_entropy is not None else most_passes, least_entropy,
                           budget / total if budget is not None else None)
    sizes = shares.agg(F.sum(F.pow("share", F.lit(exponent))), F.max("share")).first()
    if budget is not None and sizes[0]:
        scale = budget / total / sizes[0]
    else:
        scale = (sizes[1] or 1.0) ** (1 - exponent)
    # Rounded, so that a source meant to be used whole isn't short of a word.
    passes = F.round(F.pow("share", F.lit(exponent - 1)) * scale, 9)
    wanted = shares.select("mix_source", passes.alias("passes"), F.floor(passes).alias("whole"),
                           ((passes - F.floor(passes)) * F.col("total")).alias("rest"))

    # The last pass stops in the bucket where the tokens before reach the rest.
    def before(*order: str) -> Column:
        window = Window.partitionBy("mix_source").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("tokens").over(window), F.lit(0))

    same = F.col("a.mix_source").eqNullSafe(F.col("b.mix_source"))
    last = (sums.withColumn("before", before("bucket")).alias("a").join(wanted.alias("b"), same)
            .filter("before < rest").groupBy("a.mix_source")
            .agg(F.max_by(F.struct("bucket", "before", "rest"), "bucket").alias("last")))
    stops = (measured.alias("a").join(last.alias("b"), same & (F.col("bucket") == F.col("last.bucket")))
             .select("a.mix_source", "place", "tokens", (F.col("last.rest") - F.col("last.before")).alias("left"))
             .withColumn("before", before("place")).filter("before < left")
             .groupBy("mix_source").agg(F.max("place").alias("stop")))
    plan = (wanted.alias("a").join(stops.alias("b"), same, "left")
            .select("a.mix_source", "passes", "whole", F.coalesce("stop", F.lit(-1)).alias("stop")).checkpoint())

    columns = [c for c in docs.columns if c not in ("mix_pass", "mix_block", "mix_order")]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("mix_row"), F.col("source").alias("mix_of"), place.alias("mix_place"))
    chosen = (rows.join(plan, F.col("mix_of").eqNullSafe(F.col("mix_source")), "left")
              .withColumn("mix_times", F.coalesce(F.col("whole") + (F.col("mix_place") <= F.col("stop")).cast("int"), F.lit(1)))
              .filter("mix_times > 0")
              .withColumn("mix_pass", F.explode(F.sequence(F.lit(1), F.col("mix_times").cast("int")))))
    # How far into all passes over its source a document comes, 0 to 1.
    again = F.pmod(F.xxhash64("mix_place", "mix_pass"), F.lit(_RANGE)) / float(_RANGE)
    part = F.when(F.col("mix_pass") > F.col("whole"),
                  F.col("mix_place") / (F.col("stop") + 1.0) * (F.col("passes") - F.col("whole"))).otherwise(again)
    at = (F.col("mix_pass") - 1 + part) / F.coalesce("passes", F.lit(1.0))
    return chosen.select("mix_row.*", "mix_pass",
                         F.least(F.floor(at * blocks), F.lit(blocks - 1)).cast("int").alias("mix_block"),
                         F.xxhash64("mix_place", "mix_pass", F.lit("order")).alias("mix_order"))
