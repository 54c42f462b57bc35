"""Spelling variants: words one edit apart, grouped around the frequent one.

Two words are near if they differ by one inserted, deleted or replaced
character. To find such pairs without comparing all words, the longer word is
cut in two chunks. One edit leaves one of them whole, and the other word has it
at the same place, or one place off after an insertion. Long vocabularies have
many words with the same half, so the changed half is cut in two again and the
words also have to agree in the part without the edit. Candidates are then
compared in full.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Fewest characters of a word; shorter ones have too many neighbours that are no variants.
MIN_LENGTH = 7
#: A form is at least so many times as frequent as its variant.
RATIO = 10


def words_of(text: str | Column, min_length: int = MIN_LENGTH) -> Column:
    """All runs of Latin letters with at least `min_length` characters, A to Z in lower case."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(f"[a-zÀ-ÿ]{{{min_length},}}"), F.lit(0))


def _gaps(length: Column) -> list[tuple[Column, Column]]:
    """Start and end of the four parts of a word, one of which holds the edit."""
    half = F.floor(length / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]
    return [(a.cast("int"), b.cast("int")) for a, b in zip(cuts, cuts[1:])]


def _chunks(word: Column, length: Column) -> Column:
    """For each gap, a hash of what a word of `length` has before and after it.

    `word` may be one character shorter: what follows the gap then sits one place to the left.
    """
    return F.array(*(F.xxhash64(length, F.lit(i), F.substring(word, F.lit(1), start),
                                F.substring(word, F.length(word) - length + end + 1, length - end))
                     for i, (start, end) in enumerate(_gaps(length))))


def near_pairs(counts: DataFrame) -> DataFrame:
    """All pairs of words in `counts` (word, n) one edit apart, in both directions: word, n, near, near_n."""
    length = F.length("word")
    whole = counts.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(_chunks(F.col("word"), length)).alias("chunk"))
    grams = counts.select("word", "n", F.explode(F.concat(_chunks(F.col("word"), length), _chunks(F.col("word"), length + 1))).alias("chunk"))
    once = (F.length("near") > length) | (F.col("near") > F.col("word"))
    pairs = (grams.join(whole, "chunk").filter(once & (F.levenshtein("word", "near", 1) == 1))
             .select("word", "n", "near", "near_n").distinct())
    both = F.array(F.struct("word", "n", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = 2, ratio: int = RATIO) -> DataFrame:
    """One row per word of `words`, which has a row for each occurrence in its column `word`.

    Left out are nulls, words under `min_length` characters and words that occur
    fewer than `min_count` times. Columns: word; n, its occurrences; n_near, how
    many words are one edit away; form, the most frequent of them (ties: the
    first in code-point order) if it occurs at least `ratio` times as often;
    form_n; root, where following the forms ends.
    """
    counts = (words.filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
              .filter(F.col("n") >= min_count).checkpoint())
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_pairs(counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.order") >= ratio * F.col("n")
    found = counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.order")).alias("form_n")).checkpoint()
    # Each form is `ratio` times as frequent as the word before it, which bounds the chain;
    # each round doubles how far a root lies.
    roots = found.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    chain = math.log(max(2, counts.agg(F.max("n")).first()[0] or 0)) / math.log(ratio)
    for _ in range(math.ceil(math.log2(max(1.0, chain))) + 1):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
