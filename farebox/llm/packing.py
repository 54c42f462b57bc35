"""Packing documents into sequences of tokens, similar ones side by side.

Every token has a random direction in a space of few dimensions, and a document
lies at the mean of its tokens' directions. A Hilbert curve through that space
puts documents in an order in which neighbours are alike. The documents are cut
into ranges of this order, and each task fills sequences with its ranges.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.text import slices

DIMENSIONS, BITS = 4, 12
#: Documents, chosen by a hash of their id, on which the ranges are fitted.
SAMPLE = 10_000
#: Words whose ids a task remembers.
_REMEMBERED = 400_000

#: How the byte-level vocabulary splits text before merging bytes, and its special token, the last id.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


class PieceEncoder(dict):
    """Token ids, as bytes, of words after a space, remembered while there is room.

    The tokenizer always begins a token at a space before a visible character,
    so a text may be cut there and its parts encoded one by one.
    """

    def __init__(self, ranks: bytes):
        super().__init__()
        tokens = dict(line.split() for line in ranks.splitlines() if line.strip())
        tokens = {base64.b64decode(token): int(rank) for token, rank in tokens.items()}
        self.vocabulary = max(tokens.values()) + 2
        self._tokenizer = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=tokens,
                                            special_tokens={END_OF_TEXT: self.vocabulary - 1})

    def _ids(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, allowed_special="all"), np.uint32).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _REMEMBERED:
            self.clear()
        ids = self[word] = self._ids(" " + word)
        return ids

    def encode(self, text: str) -> np.ndarray:
        # Only a space before white space or the end is no place to cut.
        first, *words = re.split(r" (?=\S)", text) if re.search(r" (?!\S)", text) else text.split(" ")
        return np.frombuffer(self._ids(first) + b"".join([self[word] for word in words]), np.uint32)


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> PieceEncoder:
    return PieceEncoder(ranks)


@lru_cache(maxsize=1)
def _directions(size: int) -> np.ndarray:
    return np.random.default_rng(11).uniform(-1, 1, (size, DIMENSIONS)).astype(np.float32)


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions along a Hilbert curve of points with whole coordinates below 2 ** bits."""
    x = points.T.astype(np.int64).copy()
    n = len(x)
    bit = 1 << (bits - 1)
    while bit > 1:  # undo the turns of the curve, from large to small cubes
        low = bit - 1
        for i in range(n):
            turned = (x[i] & bit) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << b), (1 << b) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> b) & 1)
    return key


def _tokenized(docs: DataFrame, ranks: bytes, end: int, cuts: list[int]) -> DataFrame:
    """doc_id, stretch (the number of the range), place (on the curve) and ids of each document."""
    cuts = np.array(cuts, np.int64)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        width = np.uint16 if max(encoder.vocabulary, end + 1) <= 1 << 16 else np.uint32
        directions = _directions(max(encoder.vocabulary, end + 1))
        for batch in slices(batches):
            ids = [np.append(encoder.encode(t or ""), np.uint32(end)) for t in batch.column("text").to_pylist()]
            means = np.array([directions[x].mean(axis=0) for x in ids])
            place = hilbert_key(((means + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64))
            # Many copies have one place, which may make up several ranges: deal them out.
            low, high = (np.searchsorted(cuts, place, side) for side in ("left", "right"))
            stretch = low + batch.column("spread").to_numpy() % (high - low + 1)
            yield pa.record_batch([batch.column("doc_id"), pa.array(stretch, pa.int64()), pa.array(place),
                                   pa.array([x.astype(width).tobytes() for x in ids], pa.binary())],
                                  ["doc_id", "stretch", "place", "ids"])

    spread = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)).alias("spread")
    return docs.select("doc_id", "text", spread).mapInArrow(encode, "doc_id long, stretch long, place long, ids binary")


def _fill(waiting: list[tuple], sizes: Iterable[int], number: int) -> Iterator[tuple]:
    """Cut waiting documents (doc_id, start, ids, all tokens) into sequences of the given sizes."""
    for size in sizes:
        offset = 0
        while offset < size:
            doc_id, start, ids, tokens = waiting.pop()
            part = ids[:size - offset]
            if len(part) < len(ids):
                waiting.append((doc_id, start + len(part), ids[len(part):], tokens))
            yield doc_id, start, len(part), part.astype("<u4").tobytes(), tokens, number, offset
            offset += len(part)
        number += 1


def pack_documents(docs: DataFrame, vocabulary: str, length: int = 1024, end: int = 0) -> DataFrame:
    """Pack whole documents into sequences of `length` tokens, a power of two.

    `docs` has doc_id and text; `vocabulary` is the path of a rank
    file of byte-level tokens: a base64 token and its id in each line.
    Each document is followed by the id `end`; a null or empty text is just
    that. Documents are cut where a sequence is full. What remains at the end
    of a task fills sequences whose lengths are smaller powers of two, so
    nothing has to be padded. Repeated rows are packed each on their own, in
    different sequences.

    Returns one row per piece: doc_id, start (tokens of the document before
    it), length, ids (little-endian 32-bit numbers), doc_tokens, sequence_id
    and offset in the sequence.
    """
    ranks = Path(vocabulary).read_bytes()
    stretches = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    step = max(1, docs.count() // SAMPLE)
    sample = _tokenized(docs.filter(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(step)) == 0), ranks, end, [])
    places = sample.agg(F.percentile_approx("place", [i / stretches for i in range(1, stretches)], 10 * stretches)).first()[0]
    placed = _tokenized(docs, ranks, end, places or [])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        width = np.uint16 if max(_encoder(ranks).vocabulary, end + 1) <= 1 << 16 else np.uint32
        # The nth copy of a document, next to the others in this order, goes to the nth lane,
        # so that no sequence has a document twice.
        lanes: list[list[tuple]] = []
        last, lane, number = None, 0, None

        def rows(pieces: Iterable[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces)) or [[]] * len(names)
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in slices(batches):
            if number is None:  # a range belongs to one task, so its number makes ids unique
                number = batch.column("stretch")[0].as_py() << 32
            new: list[list[tuple]] = [[] for _ in lanes]
            for d, b in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                last, lane = d, lane + 1 if d is not None and d == last else 0
                if lane >= len(new):
                    new.append([])
                    lanes.append([])
                new[lane].append((d, 0, ids := np.frombuffer(b, width), len(ids)))
            for i, docs in enumerate(new):
                waiting = lanes[i] = docs[::-1] + lanes[i]
                full = sum(len(x[2]) for x in waiting) // length
                yield rows(_fill(waiting, [length] * full, number))
                number += full
        for waiting in lanes:
            rest = sum(len(x[2]) for x in waiting)
            yield rows(_fill(waiting, [1 << b for b in range(length.bit_length(), -1, -1) if rest >> b & 1], number))
            number += rest.bit_count()

    return (placed.repartition(max(1, stretches // 4), "stretch").sortWithinPartitions("stretch", "place", "doc_id")
            .mapInArrow(pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"))
