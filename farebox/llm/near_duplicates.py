"""Near-duplicate documents: a join on the Jaccard similarity of word shingles.

Candidates come from banded MinHash. Every text gets a fixed number of labels,
each a hash of a few MinHash values, and texts with an equal label are
candidates. All labels take equally many values, the most with which a pair at
the threshold shares a label with the target recall. All candidates are then
compared exactly, in blocks of bounded size, so that links are counted without
listing every pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.text import mix, shingles, slices
from farebox.operators.graph import connected_components

TREES, DEPTH = 24, 10
#: Shingles in a block of texts that are compared at once.
BLOCK = 150_000
#: Shingles that a text counts for at least, which bounds the texts in a block and with them its table of pairs.
_LEAST = 100
#: Shingles in a column block of the comparison, to bound its memory.
_COLUMNS = 4096


def prefix_length(similarity: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix that finds pairs of this similarity with this recall.

    A pair shares a prefix of n values in one tree with probability
    similarity ** n. Starting at the full depth, the prefix is shortened until
    the pair is found in at least one tree often enough.
    """
    while depth > 1 and 1 - (1 - similarity ** depth) ** trees < recall:
        depth -= 1
    return depth


def _factors(n: int) -> np.ndarray:
    return np.random.default_rng(5).integers(1 << 62, size=n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _signatures(docs: DataFrame, width: int, prefix: int) -> DataFrame:
    """doc_id, same (equal for equal sets of shingles), size (shingles) and nodes (one per tree)."""
    factors = _factors(TREES * prefix)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, starts = shingles(batch.column("text"), width)
            full = np.flatnonzero(np.diff(starts))
            # Distinct shingles of each text; sorting by text keeps them together.
            owner = np.repeat(np.arange(len(batch)), np.diff(starts))
            order = np.lexsort((hashes, owner))
            hashes, owner = hashes[order], owner[order]
            new = np.ones(len(hashes), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
            hashes, owner = hashes[new], owner[new]
            at = np.searchsorted(owner, full)
            nodes = np.empty((len(full), TREES), np.uint64)
            if len(full):
                same = np.add.reduceat(mix(hashes), at)
                size = np.diff(np.append(at, len(hashes)))
                for tree in range(TREES):
                    label = np.full(len(full), tree, np.uint64)
                    for factor in factors[tree * prefix:(tree + 1) * prefix]:
                        label = mix(label + np.minimum.reduceat(hashes * factor, at))
                    nodes[:, tree] = label
                yield pa.record_batch(
                    [batch.column("doc_id").take(pa.array(full)), pa.array(same.view(np.int64)), pa.array(size),
                     pa.array(list(nodes.view(np.int64)), pa.list_(pa.int64()))], ["doc_id", "same", "size", "nodes"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, same long, size long, nodes array<long>")


def _compare(width: int, similarity: float):
    """Compare the texts of two blocks, or of one with itself, and count and connect the links."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["side", "doc_id"], ignore_index=True)
        hashes, starts = shingles(pa.array(rows["text"], pa.string()), width)
        pairs = pd.DataFrame({"owner": np.repeat(np.arange(len(rows)), np.diff(starts)), "hash": hashes}).drop_duplicates()
        size = np.bincount(pairs["owner"], minlength=len(rows)).astype(np.float32)
        shared = pairs[pairs.duplicated("hash", keep=False)]
        code, _ = pd.factorize(shared["hash"])
        order = np.argsort(code, kind="stable")
        code, owner = code[order], shared["owner"].to_numpy()[order]
        left = int((rows["side"] == 0).sum())
        one = left == len(rows)
        right = slice(0, None) if one else slice(left, None)
        common = np.zeros((left, len(rows) if one else len(rows) - left), np.float32)
        for low in range(0, code[-1] + 1 if len(code) else 0, _COLUMNS):
            a, b = np.searchsorted(code, (low, low + _COLUMNS))
            has = np.zeros((len(rows), _COLUMNS), np.float32)
            has[owner[a:b], code[a:b] - low] = 1
            common += has[:left] @ has[right].T
        linked = common >= similarity * (size[:left, None] + size[right] - common) - 1e-3
        if one:
            np.fill_diagonal(linked, False)
        copies = rows["copies"].to_numpy()
        links = np.concatenate((linked @ copies[right], np.zeros(0, np.int64) if one else copies[:left] @ linked))
        # Every text points to the first one it is connected with.
        label = np.arange(len(rows))
        while True:
            old = label.copy()
            low = np.where(linked, label[right], len(rows)).min(axis=1, initial=len(rows))
            label[:left] = np.minimum(label[:left], low)
            if not one:
                up = np.where(linked, label[:left, None], len(rows)).min(axis=0, initial=len(rows))
                label[left:] = np.minimum(label[left:], up)
            label = label[label]
            if (label == old).all():
                break
        ids = rows["doc_id"].to_numpy()
        return pd.DataFrame({"doc_id": ids, "links": links, "first": ids[label]})

    return compare


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Group documents by chains of near-duplicate links.

    `docs` has doc_id and text. Two documents are linked if the sets
    of their runs of `width` lower-case words have at least this Jaccard
    similarity; `recall` is the chance to find a link at the threshold, and
    closer ones are found more surely. Texts of fewer words have one run.

    Returns one row per document: doc_id, class_id (the smallest doc_id of its
    group) and links (how many other documents it is linked to). Texts without
    words, null ones included, are linked to nothing. Rows with one doc_id are one
    document with the text of any of them; each has a row in the result.
    """
    docs = docs.select("doc_id", "text")
    signed = _signatures(docs, width, prefix_length(similarity, recall)).dropDuplicates(["doc_id"]).checkpoint()

    # Texts with equal sets are one from here on, so copies cost nothing more.
    sets = signed.groupBy("same", "size").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).checkpoint()
    nodes = signed.join(sets.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select("doc_id", F.explode("nodes").alias("node"))
    heads = nodes.groupBy("node").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).filter("n > 1").select("node", "head")
    together = connected_components(nodes.join(heads, "node").filter("doc_id != head").select("doc_id", "head").distinct(), "doc_id", "head")

    # Candidates that hang together are dealt to blocks of bounded size, and each pair of blocks is compared once.
    members = together.join(sets.withColumnRenamed("first", "node"), "node").select(F.col("node").alias("doc_id"), "component", "copies", "size")
    blocks = members.groupBy("component").agg(F.ceil(F.sum(F.greatest("size", F.lit(_LEAST))) / BLOCK).cast("int").alias("blocks"))
    placed = members.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    texts = placed.join(docs, "doc_id").withColumn("other", other).select(
        "doc_id", "copies", "text", "component",
        F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), (F.col("own") > F.col("other")).cast("int").alias("side"))
    found = (texts.groupBy("component", "a", "b")
             .applyInPandas(_compare(width, similarity), "doc_id long, links long, first long").checkpoint())

    groups = connected_components(found.filter("doc_id != first").select("doc_id", "first").distinct(), "doc_id", "first")
    links = found.groupBy("doc_id").agg(F.sum("links").alias("links"))
    classes = (sets.join(links.withColumnRenamed("doc_id", "first"), "first", "left")
               .join(groups.withColumnRenamed("node", "first"), "first", "left")
               .select("same", "size", "copies", F.coalesce("component", "first").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")))
    return (docs.select("doc_id").join(signed.select("doc_id", "same", "size").join(classes, ["same", "size"]), "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("links")))
