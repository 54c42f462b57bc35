"""Text operators against slow, plain versions of the same work, on made-up rows."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from farebox.llm import fingerprints
from farebox.llm.mixing import mix_sources
from farebox.llm.packing import pack_documents
from farebox.llm.text import mix
from farebox.llm.toxicity import LEAST_FUZZY, FuzzyLexicon

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k")


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lexicon_equals_edit_distance():
    rng = np.random.default_rng(8)
    made = sorted({"".join(rng.choice(list("abc"), n)) for n in rng.integers(1, 9, 1500)})
    terms = made[::40]
    lexicon = FuzzyLexicon(terms)
    near = {w: any(len(t) >= LEAST_FUZZY and edits(w, t) == 1 for t in terms) for w in made}
    assert {w: lexicon.match(w) for w in made} == {w: 1 if w in terms else 2 if near[w] else 0 for w in made}
    assert 20 < sum(near.values()) < len(made) - 20


@pytest.mark.parametrize("text", ["", "abc", "abcde" * 4, "one two three, one two four. " * 900])
def test_fingerprint_equals_a_full_sort_of_each_order(text):
    kmers = fingerprints._numbered_kmers(text)
    assert len(set(kmers.tolist())) == len(kmers)  # repeated ones are told apart
    parts = []
    for factor in fingerprints._FACTORS.tolist():
        order = sorted((kmer * factor % 2**32, i) for i, kmer in enumerate(kmers.tolist()))[:2]
        order += [(2**32 - 1, -1)] * (2 - len(order))
        (a, _), (b, _) = sorted(order, key=lambda x: x[1])
        parts.append(int(mix(np.array([a << 32], np.uint64) ^ mix(np.array([b], np.uint64)))[0]) >> 32)
    assert fingerprints.fingerprint(text) == "".join(f"{p:08x}" for p in parts)


def test_mix_repeats_each_source_as_often_as_its_weight_says(spark):
    rng = np.random.default_rng(3)
    sizes = {"web": 400, "books": 90, "code": 30, None: 12}
    rows = [(source, "w " * int(rng.integers(1, 60))) for source, n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string, text string")
    tokens = [len(text.split()) for _, text in rows]
    total, longest = Counter(), defaultdict(int)
    for (source, _), n in zip(rows, tokens):
        total[source] += n
        longest[source] = max(longest[source], n)
    most, least = max(total.values()), min(total.values())

    # The exponent with which the smallest source is repeated 2.5 times and the largest is used once.
    exponent = 1 - np.log(2.5) / np.log(most / least)
    chosen = Counter(r["doc_id"] for r in mix_sources(docs, most_passes=2.5).collect())
    for source in sizes:
        passes = (most / total[source]) ** (1 - exponent)
        times = [chosen[i] for i, r in enumerate(rows) if r[0] == source]
        assert {int(passes + 1e-4), int(passes + 1e-4) + 1} >= set(times)
        used = sum(chosen[i] * tokens[i] for i, r in enumerate(rows) if r[0] == source)
        assert passes * total[source] - 1 <= used <= passes * total[source] + longest[source] + 1


@pytest.mark.skipif(not os.path.exists(f"{VOCABULARY}.json"), reason="no vocabulary files")
def test_packed_ids_equal_the_tokenizer_file(spark):
    from tokenizers import Tokenizer

    texts = ["", None, "Hello,  world \n\n it's 2024 ", " é ü x y 漢字", "a" * 3000, "<|endoftext|> said <|endoftext|>", "\t\r\n", "👩‍👧 don't"]
    tokenizer = Tokenizer.from_file(f"{VOCABULARY}.json")
    packed = defaultdict(dict)
    for r in pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), f"{VOCABULARY}.tiktoken").collect():
        packed[r["doc_id"]][r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
    for i, text in enumerate(texts):
        ids = [x for _, piece in sorted(packed[i].items()) for x in piece]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
