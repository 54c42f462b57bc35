"""Stages of the corpus pipeline, on small rows made up for these tests."""

from __future__ import annotations

import os
import random
from urllib.parse import urlparse

from corpus_pipeline import cut_repeats, drop_near_duplicates


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    long, other, third = (" ".join(f"{name}{i}" for i in range(80)) for name in ("a", "b", "c"))
    rows = [(7, long), (7, long), (3, long + " end"), (None, long), (None, other), (None, other), (5, third), (5, third), (None, None), (9, "")]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars int")
    kept = drop_near_duplicates(spark, docs, "")
    expected = {(3, long + " end"), (None, other), (5, third), (None, None), (9, "")}
    assert kept.columns == docs.columns and kept.count() == len(expected)
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == expected
    assert {(r["doc_id"], r["text"]) for r in cut_repeats(spark, kept, "").collect()} == expected


def test_texts_are_not_kept_to_find_near_duplicates(spark):
    random.seed(3)
    texts = [" ".join(str(random.randrange(10 ** 9)) for _ in range(2000)) for _ in range(60)]  # made up, all different
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, *texts])], "doc_id long, text string").repartition(4)

    def kept_bytes() -> int:
        folder = urlparse(spark.sparkContext.getCheckpointDir()).path
        return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)

    before = kept_bytes()
    kept = drop_near_duplicates(spark, docs, "")
    assert {r.doc_id for r in kept.select("doc_id").collect()} == set(range(60))
    assert kept_bytes() - before < sum(map(len, texts)) / 2


def test_repeated_texts_without_words_stay(spark):
    rows = [(1, " \t\x1d"), (1, " \t\x1d"), (1, None), (1, None), (2, "a"), (2, "a"), (3, "a")]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted(rows[:5], key=str)
