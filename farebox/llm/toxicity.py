"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The terms are words that toxic training texts use and clean ones don't. They
form a trie, and words are read through its intersection with a Levenshtein
automaton, so "stupiid" is found as well as "stupid". Each term found is judged
by the words around it: inside quotation marks it counts as quoted, not as
abuse. A logistic regression weighs the counts.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.text import shingles, slices, split_words

QUOTES = "\"'«»“”„‘’‹›"
PUNCTUATION = string.punctuation + QUOTES + "…–—¿¡"
#: Shorter terms are matched exactly: one edit turns them into other words.
LEAST_FUZZY = 5
#: States of the automaton kept at a time.
MOST_STATES = 20_000
#: Words on either side of a term in which quotation marks count.
WINDOW = 8


class FuzzyLexicon:
    """All words within one edit of a term, as an automaton built while it is used.

    A state is the set of trie nodes that can be reached, each with the edits
    it took; only states and letters that really occur are worked out.
    """

    def __init__(self, terms: Iterable[str]):
        self._children: list[dict[str, int]] = [{}]
        self._ends: dict[int, int] = {}  # node of a whole term: edits allowed
        for term in terms:
            node = 0
            for letter in term:
                node = self._children[node].setdefault(letter, len(self._children))
                if node == len(self._children):
                    self._children.append({})
            self._ends[node] = int(len(term) >= LEAST_FUZZY)
        self._alphabet = {letter for children in self._children for letter in children}
        self._forget()

    def _forget(self) -> None:
        """Start again without any states, which bounds the memory that a task keeps."""
        self._states: dict[frozenset, int] = {}
        self._sets: list[dict[int, int]] = []
        self._next: list[dict[str, int]] = []
        self._found: list[int] = []
        self._start = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        for node, edits in list(nodes.items()):  # a letter of the term may be missing
            if edits == 0:
                for child in self._children[node].values():
                    nodes.setdefault(child, 1)
        key = frozenset(nodes.items())
        if key not in self._states:
            self._states[key] = len(self._sets)
            self._sets.append(nodes)
            self._next.append({})
            edits = [e for node, e in nodes.items() if e <= self._ends.get(node, -1)]
            self._found.append(1 + min(edits) if edits else 0)
        return self._states[key]

    def _step(self, state: int, letter: str) -> int:
        """The next state, or -1 if no term can be reached any more."""
        nodes: dict[int, int] = {}
        for node, edits in self._sets[state].items():
            child = self._children[node].get(letter)
            if child is not None:
                nodes[child] = min(edits, nodes.get(child, 1))
            if edits == 0:  # another letter instead, or one too many
                for other in (node, *self._children[node].values()):
                    nodes.setdefault(other, 1)
        return self._state(nodes) if nodes else -1

    def match(self, word: str) -> int:
        """0: no term; 1: a term; 2: a term with one edit."""
        if len(self._sets) > MOST_STATES:
            self._forget()
        state = self._start
        for letter in word:
            ways = self._next[state]
            letter = letter if letter in self._alphabet else ""
            if letter not in ways:
                ways[letter] = self._step(state, letter)
            state = ways[letter]
            if state < 0:
                return 0
        return self._found[state]


@dataclass(frozen=True)
class ToxicityModel:
    """Terms, clean words that look like misspelled terms, and the weights of the features."""

    terms: tuple[str, ...] = ()
    clean_words: tuple[str, ...] = ()
    weights: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)
    bias: float = -20.0


@lru_cache(maxsize=2)
def _lexicon(terms: tuple[str, ...]) -> FuzzyLexicon:
    return FuzzyLexicon(terms)


def _bare(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(words, characters=PUNCTUATION)


def features(texts: pa.Array, terms: tuple[str, ...], clean_words: tuple[str, ...]) -> np.ndarray:
    """Per text: whether it has terms, and the logarithms of plain, misspelled and quoted ones."""
    lexicon, clean = _lexicon(terms), set(clean_words)
    words, offsets = split_words(texts)
    match = np.array([0 if w in clean else lexicon.match(w) for w in _bare(words.dictionary).to_pylist()], np.int8)
    opens, closes = (np.array([bool(w) and w[i] in QUOTES for w in words.dictionary.to_pylist()], bool) for i in (0, -1))
    codes = words.indices.to_numpy(zero_copy_only=False)
    counts = np.zeros((len(texts), 3))
    at = np.flatnonzero(match[codes]) if len(codes) else np.zeros(0, np.int64)
    for i, text in zip(at, np.searchsorted(offsets, at, "right") - 1):
        low, high = max(offsets[text], i - WINDOW), min(offsets[text + 1], i + WINDOW + 1)
        quoted = opens[codes[low:i + 1]].any() and closes[codes[i:high]].any()
        counts[text, 2 if quoted else match[codes[i]] - 1] += 1
    return np.column_stack(((counts[:, :2].sum(axis=1) > 0).astype(float), np.log1p(counts)))


def _by_slice(texts: pa.Array, work) -> np.ndarray:
    whole = pa.record_batch([texts], ["text"])
    return np.concatenate([work(part.column(0)) for part in slices([whole])] or [work(texts)])


def toxicity(text: str, model: ToxicityModel) -> Column:
    """The score of the column named `text`, 0 to 1. Null and empty texts get the score of no terms."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        x = _by_slice(texts, lambda part: features(part, model.terms, model.clean_words))
        return pa.array(1 / (1 + np.exp(-np.clip(x @ np.array(model.weights) + model.bias, -500, 500))))

    return score(text)


def _words_by_label(texts: DataFrame) -> DataFrame:
    """word, toxic and clean: the number of texts of each label that use a word."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, offsets = split_words(batch.column("text"))
            bare = _bare(words.dictionary).dictionary_encode()
            size = max(1, len(bare.dictionary))
            codes = bare.indices.to_numpy(zero_copy_only=False)[words.indices.to_numpy(zero_copy_only=False)]
            row, word = np.divmod(np.unique(np.repeat(np.arange(len(batch)), np.diff(offsets)) * size + codes), size)
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)[row] == 1
            n = [np.bincount(word[side], minlength=size)[:len(bare.dictionary)] for side in (toxic, ~toxic)]
            yield pa.record_batch([bare.dictionary, *map(pa.array, n)], ["word", "toxic", "clean"])

    return (texts.mapInArrow(count, "word string, toxic long, clean long")
            .filter("word != ''").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def _copy_key(texts: pa.Array) -> pa.Array:
    """The smallest shingle hash: equal for copies, and for near copies most of the time."""

    def smallest(part: pa.Array) -> np.ndarray:
        hashes, starts = shingles(part, 3)
        padded = np.append(hashes, np.uint64(0))
        return np.where(np.diff(starts) > 0, np.minimum.reduceat(padded, starts[:-1]), 0).view(np.int64)

    return pa.array(_by_slice(texts, smallest))


def learn_toxicity(texts: DataFrame, most_terms: int = 2000, least_share: float = 0.004,
                   least_odds: float = 50.0) -> ToxicityModel:
    """Learn from rows (text, toxic), where toxic is 1 or 0.

    `texts` is a bounded sample; see `labelled_sample`. A term occurs in at
    least `least_share` of the toxic texts, and its odds there are
    `least_odds` times those in clean texts; the `most_terms` most frequent
    such words are kept. Copies, most near copies too, count once. Without texts of both labels,
    or without any such word, the model finds nothing and scores every text near 0.
    """
    texts = (texts.filter("toxic IN (0, 1)").withColumn("copy_key", F.arrow_udf(_copy_key, "long")("text"))
             .dropDuplicates(["copy_key", "toxic"]).select("text", "toxic").checkpoint())
    n = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return ToxicityModel()
    words = _words_by_label(texts).checkpoint()
    odds = ((F.col("toxic") + 0.5) / (n[1] + 1)) / ((F.col("clean") + 0.5) / (n[0] + 1))
    kept = words.filter((odds >= least_odds) & (F.col("toxic") >= max(4, least_share * n[1])))
    terms = tuple(sorted(r["word"] for r in kept.orderBy(F.desc("toxic"), "word").limit(most_terms).collect()))
    if not terms:  # too few toxic texts to tell any word apart
        return ToxicityModel()

    def similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([_lexicon(terms).match(w) == 2 for w in batch.column(0).to_pylist()], pa.bool_()))

    clean_words = tuple(r[0] for r in words.filter("clean > toxic").select("word").mapInArrow(similar, "word string").collect())

    @F.arrow_udf("array<double>")
    def described(column: pa.Array) -> pa.Array:
        return pa.array(list(_by_slice(column, lambda part: features(part, terms, clean_words))), pa.list_(pa.float64()))

    rows = texts.select(F.col("toxic").cast("double").alias("label"), described("text").alias("x"))
    # Both labels weigh the same, and equal rows are one row with their number as weight.
    share = F.when(F.col("label") == 1, 0.5 / n[1]).otherwise(0.5 / n[0])
    rows = (rows.groupBy("label", "x").count()
            .select("label", array_to_vector("x").alias("features"), (F.col("count") * share).alias("weight")))
    fitted = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=50).fit(rows.coalesce(1).checkpoint())
    return ToxicityModel(terms, clean_words, tuple(map(float, fitted.coefficients)), float(fitted.intercept))


def labelled_sample(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """text and toxic of at most `most_rows` labelled documents, chosen by a hash of their id.

    Only these ids are sent to all tasks, so the documents aren't shuffled.
    """
    chosen = labels.select("doc_id", "toxic").filter("toxic IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
