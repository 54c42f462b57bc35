"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from farebox.llm.spelling import spelling_variants, words_of


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[i + (len(a) == len(b)):] == b[i + 1:]


def plain(occurrences: list[str]) -> dict:
    n = {w: k for w, k in Counter(occurrences).items() if w is not None and len(w) >= 7 and k >= 2}
    near = {w: sorted((v for v in n if one_edit(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: near[w][0] if near[w] and n[near[w][0]] >= 10 * n[w] else None for w in n}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (n[w], len(near[w]), form[w], n.get(form[w]), root(w)) for w in n}


def test_matches_all_pairs(spark):
    random.seed(1)
    words = ["".join(random.choices("abé", k=random.randrange(6, 12))) for _ in range(500)]
    # A chain of forms, each ten times as frequent as the one before, and a very long word.
    words += ["journeys"] * 2 + ["journeyz"] * 20 + ["journexz"] * 200 + ["journxz"] * 2000 + ["x" * 20_000] * 2 + ["x" * 20_001] * 20
    words += random.choices(words[:500], k=2500) + [None, "", "short", "short"]
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    found = spelling_variants(table)
    assert {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in found.collect()} == plain(words)
    assert spelling_variants(table.limit(0)).count() == 0


def test_words_are_runs_of_letters(spark):
    text = "Élégance×ABC d'Aujourd'hui naïveté123 Überraschung_mañanas short"
    got = spark.createDataFrame([(text,), (None,)], "text string").select(words_of("text")).collect()
    lower = "".join(c.lower() if c.isascii() else c for c in text)
    assert got[0][0] == [w for w in re.findall("[a-zÀ-ÿ]+", lower) if len(w) >= 7] and got[1][0] is None
