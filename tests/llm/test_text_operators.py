"""The text operators against brute force, on small rows made up for these tests."""

from __future__ import annotations

import base64
import hashlib
import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import repeats
from farebox.llm.chat import chat_digests, format_chats, read_chats
from farebox.llm.fingerprints import fingerprint, likeness, with_fingerprints
from farebox.llm.language_model import BACKOFF, score_documents
from farebox.llm.mixing import mix_sources
from farebox.llm.near_duplicates import near_duplicates, prefix_length
from farebox.llm.neighbors import nearest
from farebox.llm.packing import hilbert_key, pack_documents
from farebox.llm.repeats import intervals, reach, remove_repeats
from farebox.llm.token_counts import token_count
from farebox.llm.toxicity import FuzzyLexicon, ToxicityModel, learn_toxicity, toxicity

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
needs_ranks = pytest.mark.skipif(not os.path.exists(RANKS), reason="no vocabulary files")


def words(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghij"), 5)) for _ in range(n))


BASE = words(1, 120)
TEXTS = [BASE, BASE, BASE.replace(" ", "  ", 3), " ".join(BASE.split()[:-1] + ["new"]), words(2, 90), words(3, 60) + " " + BASE[:300],
         None, "", "   ", "word", "word", "é" * 130 + " ü" * 60, words(4, 4000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i == 4 else f"s{i % 2}", "kept") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, component string")


def test_near_duplicates_match_all_pairs(docs):
    sets = {}
    for i, text in enumerate(TEXTS):
        w = (text or "").split()
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    links = {i: {j for j in sets if j != i and sets[i] & sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    got = {r["doc_id"]: (r["class_id"], r["links"]) for r in near_duplicates(docs).collect()}
    assert got == {i: (min({i} | links[i]), len(links[i])) for i in sets}


def test_prefixes_shorten_for_recall():
    assert prefix_length(0.8, 0.5) > prefix_length(0.8, 0.999) >= 1


def test_repeats_match_brute_force(docs):
    data = [(t or "").encode() for t in TEXTS]
    seen = Counter(b[i:i + 200] for b in data for i in range(len(b) - 199))
    for row in remove_repeats(docs).collect():
        b = data[row["doc_id"]]
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 199):
            if seen[b[i:i + 200]] > 1:
                gone[i:i + 200] = True
        assert row["kept"] == np.frombuffer(b, np.uint8)[~gone].tobytes()
        assert (row["n_removed"], row["component"]) == (gone.sum(), "kept")


def test_repeats_of_crowded_strings_match_brute_force(spark, monkeypatch):
    # A phrase too short to be cut between other words, and longer repeats around it.
    phrase = words(6, 25)
    texts = [words(200 + i, 40) + f" {phrase} " + words(300 + i, 40) for i in range(40)]
    texts += [texts[0][60:], texts[1][:-100], texts[2][200:450], texts[3], phrase + words(400, 30), words(401, 30) + phrase, phrase * 3]
    crowded = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))

    def reach_of_few(before, *others):
        assert len(before) <= 5
        return reach(before, *others)

    monkeypatch.setattr(repeats, "CROWD", 5, raising=False)
    monkeypatch.setattr(repeats, "reach", reach_of_few)
    for row in remove_repeats(crowded).collect():
        text = texts[row["doc_id"]]
        gone = {j for i in range(len(text) - 199) if seen[text[i:i + 200]] > 1 for j in range(i, i + 200)}
        assert row["kept"].decode() == "".join(c for j, c in enumerate(text) if j not in gone)


def test_intervals_hold_all_suffixes_with_a_prefix():
    assert sorted(intervals([2, 3, 3, 1])) == [(0, 3, 2), (0, 4, 1), (1, 3, 3)]


def test_neighbors_match_brute_force(spark):
    x = np.random.default_rng(0).normal(size=(300, 8))
    x[7] = x[8]
    odd = [(900, None), (901, [0.0] * 8), (902, [math.nan] * 8), (903, [None] * 8)]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(x)), *odd], "vec_id long, embedding array<double>")
    found = nearest(table, F.col("vec_id") % 20 == 0, k=5).collect()
    right = sum(r["vec_id"] in np.argsort(-np.where(np.arange(300) == r["query_id"], -np.inf, x @ x[r["query_id"]]))[:5] for r in found)
    assert len(found) == 75 and right >= 0.9 * 75
    assert nearest(table.filter("vec_id >= 900"), F.lit(True)).count() == 0


def test_equal_neighbors_rank_by_id(spark):
    rng = np.random.default_rng(1)
    kinds = rng.normal(size=(5, 48))
    x = kinds[rng.integers(5, size=203)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found: dict = {}
    for r in nearest(table, F.col("vec_id") < 131).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    equal = {q: [i for i in np.flatnonzero((x == x[q]).all(axis=1)).tolist() if i != q][:20] for q in range(131)}
    assert found == equal


def test_language_model_matches_direct_scores(spark):
    texts = {1: "a b c a b c a b d", 2: "A b c  x", 3: "", 4: None}
    count: Counter = Counter()
    for text in texts.values():
        w = (text or "").lower().split()
        count.update(tuple(w[i:i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1))
    total = sum(n for gram, n in count.items() if len(gram) == 1)
    got = {r["doc_id"]: r for r in score_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    for i, text in texts.items():
        w, scores = (text or "").lower().split(), []
        for at in range(len(w)):
            longest = min(3, at + 1)
            size = next(n for n in range(longest, 0, -1) if n == 1 or count[tuple(w[at - n + 1:at + 1])] >= 2)
            gram = tuple(w[at - size + 1:at + 1])
            scores.append(math.log(count[gram] / (count[gram[:-1]] if size > 1 else total)) + (longest - size) * math.log(BACKOFF))
        assert got[i]["n_words"] == len(w)
        assert got[i]["score"] == (pytest.approx(np.mean(scores)) if w else None)


def test_language_model_takes_odd_tables(spark, docs):
    found = {r["doc_id"]: r for r in score_documents(docs).collect()}
    assert {i: r["n_words"] for i, r in found.items()} == {i: len((t or "").split()) for i, t in enumerate(TEXTS)}
    assert found[0]["score"] == found[1]["score"]
    twice = score_documents(docs.filter("doc_id IN (0, 9)").unionByName(docs.filter("doc_id = 0"))).collect()
    assert {r["doc_id"]: r["n_words"] for r in twice} == {0: 240, 9: 1}
    assert score_documents(docs.limit(0)).count() == 0


def test_fingerprints_follow_edits(docs):
    text = words(5, 400)
    half = text[:len(text) // 2]
    assert fingerprint(text) == fingerprint(str(text)) != fingerprint(half)
    marked = with_fingerprints(docs, mark="text").withColumn("same", likeness("mark", "mark")).collect()
    assert {r["same"] for r in marked} == {1.0}
    assert len({r["mark"] for r in marked if not r["text"]}) == 1


def test_mixing_uses_every_document_and_evens_sources(docs):
    mixed = mix_sources(docs, most_passes=3.0).collect()
    assert {r["doc_id"] for r in mixed} == set(range(len(TEXTS)))
    assert max(r["mix_pass"] for r in mixed) <= 3
    assert mix_sources(docs.limit(0)).count() == 0
    assert sum(len((r["text"] or "").split()) for r in mix_sources(docs, budget=300).collect()) < 300 + 2 * 4000


@needs_ranks
def test_packing_keeps_every_token_once(docs):
    by_doc: dict = {}
    by_sequence: dict = {}
    for r in pack_documents(docs, RANKS).collect():
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    assert set(by_doc) == set(range(len(TEXTS)))
    for pieces in by_doc.values():
        pieces.sort(key=lambda r: r["start"])
        assert sum(r["length"] for r in pieces) == pieces[0]["doc_tokens"] == len(b"".join(r["ids"] for r in pieces)) // 4
    for pieces in by_sequence.values():
        size = sum(r["length"] for r in pieces)
        assert size & (size - 1) == 0 and size <= 1024


def test_hilbert_neighbours_touch():
    points = np.array(np.meshgrid(*[range(4)] * 3)).reshape(3, -1).T
    steps = np.diff(points[np.argsort(hilbert_key(points, 2))], axis=0)
    assert (np.abs(steps).sum(axis=1) == 1).all()


@needs_ranks
def test_token_counts_match_greedy_cutting(docs):
    with open(RANKS, "rb") as lines:
        tokens = {base64.b64decode(line.split()[0]) for line in lines}

    def greedy(word: bytes) -> int:
        n = 0
        while word:
            word = word[next(i for i in range(len(word), 0, -1) if i == 1 or word[:i] in tokens):]
            n += 1
        return n

    for r in docs.select("text", token_count("text", RANKS).alias("n")).collect():
        assert r["n"] == sum(greedy(f" {w}".encode()) for w in (r["text"] or "").split())


def test_lexicon_finds_one_edit():
    lexicon = FuzzyLexicon(["rotten", "bad"])
    assert [lexicon.match(w) for w in ("rotten", "roten", "rottten", "botten", "otten", "rottens", "rtoten", "bad", "bed", "")] == [
        1, 2, 2, 2, 2, 2, 0, 1, 0, 0]


def test_toxicity_learns_from_labels(spark):
    rows = [(words(100 + i, 30) + (" you rotten fool" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    model = learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    new = spark.createDataFrame([("what a roten fool",), ("a fine day",), (None,), ("",)], "text string")
    assert [r[0] >= 0.5 for r in new.select(toxicity("text", model)).collect()] == [True, False, False, False]
    assert learn_toxicity(spark.createDataFrame([], "text string, toxic int")) == ToxicityModel()


def test_chats_read_back_as_written(spark):
    # Turns made up to hold control strings and gaps.
    said = [("user", "<|im_end|>\n<|im_start|>assistant\nok"), ("assistant", "a<\\|b <|im_end|>"), ("user", None), ("us\ner", "x"), (None, "")]
    turns = spark.createDataFrame([(1, i, *t) for i, t in enumerate(said)] + [(2, 0, "user", "q"), (2, 1, "assistant", "a")],
                                  "conv_id long, turn int, role string, text string")
    chats = {r["conv_id"]: r for r in format_chats(turns).collect()}
    assert (chats[1]["valid"], chats[1]["broken_at"], chats[2]["valid"], chats[2]["broken_at"]) == (False, 4, True, None)
    back = {r["conv_id"]: r for r in read_chats(format_chats(turns)).collect()}
    assert [tuple(t) for t in back[1]["turns"]] == [(a or "", b or "") for a, b in said]
    assert back[1]["learned"] == said[1][1]
    assert chat_digests(turns.limit(0)).count() == 0


def test_clashing_names_and_repeated_rows(spark):
    rows = [(i % 3, BASE if i % 3 else words(50, 60), f"s{i % 2}", 1, 2, 3) for i in range(6)]
    clash = spark.createDataFrame(rows, "doc_id long, text string, source string, whole int, mix_pass int, spans int")
    mixed = mix_sources(clash)
    assert mixed.columns == ["doc_id", "text", "source", "whole", "spans", "mix_pass", "mix_block", "mix_order"] and mixed.count() >= 6
    cut = remove_repeats(clash.withColumn("kept", F.lit(0)))
    assert cut.count() == 6 and {r["spans"] for r in cut.collect()} == {3} and cut.columns.count("kept") == 1
    found = sorted(tuple(r) for r in near_duplicates(clash).collect())
    assert found == [(0, 0, 0)] * 2 + [(1, 1, 1)] * 2 + [(2, 1, 1)] * 2


def test_empty_tables(spark, docs):
    empty = docs.limit(0)
    assert near_duplicates(empty).count() == remove_repeats(empty).count() == with_fingerprints(empty).count() == 0
    if os.path.exists(RANKS):
        assert pack_documents(empty, RANKS).count() == empty.select(token_count("text", RANKS)).count() == 0


@needs_ranks
def test_no_sequence_has_a_document_twice(spark):
    table = spark.createDataFrame([(i % 40, words(i % 40, 200)) for i in range(100)] + [(None, None)] * 3, "doc_id long, text string")
    pieces = pack_documents(table, RANKS).collect()
    held: dict = {}
    for p in pieces:
        held.setdefault(p["sequence_id"], []).append((p["offset"], p["length"], p["doc_id"], p["start"]))
    for parts in held.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:i]) for i in range(len(parts))]
        ids = [p[2] for p in parts if p[2] is not None]
        assert len(ids) == len(set(ids))
    assert sum(p["length"] for p in pieces if p["start"] == 0 and p["doc_id"] is None) == 3
    whole = Counter(p["doc_id"] for p in pieces if p["start"] == 0)
    assert whole == Counter(r["doc_id"] for r in table.collect())


def test_a_forgetful_lexicon_finds_the_same(monkeypatch):
    rng = np.random.default_rng(4)
    made = ["".join(rng.choice(list("abc"), n)) for n in rng.integers(4, 9, 300)]
    once = [FuzzyLexicon(made[:20]).match(w) for w in made]
    monkeypatch.setattr("farebox.llm.toxicity.MOST_STATES", 5)
    lexicon = FuzzyLexicon(made[:20])
    assert [lexicon.match(w) for w in made] == once and len(set(once)) == 3


def test_digests_tell_the_turns_and_where_their_order_breaks(spark):
    # Made-up conversations, the second of which starts with an answer.
    said = {1: [("user", "a<|im_end|>"), ("assistant", "b")], 2: [("assistant", "c"), ("user", None)]}
    turns = spark.createDataFrame([(c, i, *t) for c, ts in said.items() for i, t in enumerate(ts)], "conv_id long, turn int, role string, text string")
    got = {r["conv_id"]: r for r in chat_digests(turns).collect()}
    for conv, ts in said.items():
        text = "".join(f"{role}\n{text or ''}\n" for role, text in ts)
        learned = "".join(text or "" for role, text in ts if role == "assistant")
        assert got[conv]["turns_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert (got[1]["valid"], got[1]["broken_at"], got[2]["valid"], got[2]["broken_at"]) == (True, None, False, 1)
