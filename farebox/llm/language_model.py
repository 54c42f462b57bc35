"""Scoring documents with a stupid-backoff language model of the whole corpus.

The model is a table of n-gram counts, partitioned by the n-grams' hashes, and
scoring is a join with it. Most n-grams of a corpus are rare, so a row for each
would be many times the text. Documents are dealt to slices instead, and a row
holds all n-grams of one slice that belong to one partition of the counts: it
goes there, is counted with those of all other slices, and comes back as counts.
Each word then finds its own, and the scores are summed up per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.text import mix, word_hashes

#: What each step to a shorter context costs.
BACKOFF = 0.4
#: Characters in a slice of documents; as many partitions of the counts are made as slices.
SLICE = 16_000_000
#: Hashes have so many bits more than the number of n-grams has, up to 64, so at
#: most one n-gram in 2 ** SPARE is taken for another on average, whatever the corpus's size.
SPARE = 18


def _pack(values: np.ndarray) -> bytes:
    """64-bit numbers with their first bytes together, then their second bytes and so on, as these compress well."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def _ngrams(texts: pa.Array, order: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, of so many bits, of the n-grams ending at each word (a row for each n), which of them exist, and the offsets of the texts."""
    words, offsets = word_hashes(texts)
    at = np.arange(len(words)) - np.repeat(offsets[:-1], np.diff(offsets))
    grams = np.zeros((order, len(words)), np.uint64)
    grams[0] = mix(words)
    for n in range(1, order):
        grams[n, 1:] = mix(grams[n - 1, :-1] + mix(words[1:] + np.uint64(n)))
    return grams >> np.uint64(64 - bits), at >= np.arange(order)[:, None], offsets


def _counted(dealt: DataFrame, order: int, parts: int, bits: int) -> DataFrame:
    """slice, part and counts: how often the n-grams of a slice occur in the corpus, in order of their hashes."""

    def explode(docs: pa.Table) -> pa.Table:
        grams, exist, _ = _ngrams(docs["text"].combine_chunks(), order, bits)
        grams, times = np.unique(grams[exist], return_counts=True)
        cuts = np.searchsorted(grams, np.array([(i << bits) // parts for i in range(parts)], np.uint64)).tolist() + [len(grams)]
        # Distances of sorted hashes are smaller numbers than the hashes.
        steps = np.diff(grams, prepend=np.uint64(0))
        rows = [(docs["slice"][0].as_py(), part, int(grams[a]), _pack(steps[a:b]), _pack(times[a:b]))
                for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        kinds = (pa.int32(), pa.int32(), pa.uint64(), pa.binary(), pa.binary())
        columns = [pa.array(c, kind) for c, kind in zip(list(zip(*rows)) or [[]] * 5, kinds)]
        columns[2] = columns[2].view(pa.int64())
        return pa.table(columns, ["slice", "part", "first", "steps", "times"])

    def count(rows: pa.Table) -> pa.Table:
        grams = []
        for first, steps in zip(rows["first"].to_pylist(), rows["steps"].to_pylist()):
            steps = _unpack(steps)
            steps[0] = first & ((1 << 64) - 1)
            grams.append(np.cumsum(steps, dtype=np.uint64))
        ends = np.cumsum([len(g) for g in grams])[:-1]
        times = np.concatenate([_unpack(t) for t in rows["times"].to_pylist()])
        _, which = np.unique(np.concatenate(grams), return_inverse=True)
        counts = np.bincount(which, weights=times).astype(np.uint64)[which]
        return pa.table([rows["slice"], rows["part"], pa.array([_pack(c) for c in np.split(counts, ends)], pa.binary())],
                        ["slice", "part", "counts"])

    exploded = dealt.groupBy("slice").applyInArrow(explode, "slice int, part int, first long, steps binary, times binary")
    return exploded.groupBy("part").applyInArrow(count, "slice int, part int, counts binary")


def score_documents(docs: DataFrame, order: int = 3, least: int = 2) -> DataFrame:
    """The mean natural logarithm of the word scores of each document.

    `docs` has a unique doc_id and text; words are lower-case and separated by
    white space. A word scores the count of the longest n-gram ending in it
    that occurs at least `least` times in the corpus, divided by the count of
    that n-gram without the word. Each word the n-gram falls short of `order`,
    or of the words there are, costs a factor of BACKOFF. A single word's count
    is divided by the number of words in the corpus, however rare it is.

    Returns doc_id, n_words and score; null, empty and blank texts have no
    words and a null score. Rows with one doc_id are scored as one document.
    """
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // SLICE))
    bits = min(64, (order * size // 2).bit_length() + SPARE)  # a word takes two characters at least, with its space
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int").alias("slice"))

    def score(docs: pa.Table, counted: pa.Table) -> pa.Table:
        grams, exist, offsets = _ngrams(docs["text"].combine_chunks(), order, bits)
        counts = np.zeros(grams.shape)
        if exist.any():
            found = np.concatenate([_unpack(c) for c in counted.sort_by("part")["counts"].to_pylist()])
            counts[exist] = found[np.unique(grams[exist], return_inverse=True)[1]]
        length, scores = np.ones(grams.shape[1]), np.log(counts[0])
        for n in range(1, order):
            known = np.flatnonzero(exist[n] & (counts[n] >= least))
            length[known] = n + 1
            scores[known] = np.log(counts[n, known] / counts[n - 1, known - 1])
        scores += (exist.sum(axis=0) - length) * np.log(BACKOFF)
        owner = np.repeat(np.arange(len(docs)), np.diff(offsets))
        sums = [np.bincount(owner, weights=w, minlength=len(docs)).astype(float) for w in (scores, length == 1)]
        return pa.table([docs["doc_id"], pa.array(np.diff(offsets)), pa.array(sums[0]), pa.array(sums[1])],
                        ["doc_id", "n_words", "total", "single"])

    scored = (dealt.groupBy("slice").cogroup(_counted(dealt, order, parts, bits).groupBy("slice"))
              .applyInArrow(score, "doc_id long, n_words long, total double, single double")
              .groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_words", "total", "single"))).checkpoint())
    # Single words are measured against all words, whose number is known by now.
    words = scored.agg(F.sum("n_words")).first()[0] or 1
    return scored.select("doc_id", "n_words", F.when(F.col("n_words") > 0, (F.col("total") - F.col("single") * F.log(F.lit(float(words))))
                                                     / F.col("n_words")).alias("score"))
