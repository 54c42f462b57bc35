"""Document fingerprints by Order MinHash, sensitive to edit distance.

Each part of a fingerprint stands for one random order of the text's k-mers,
where equal k-mers are told apart by their number of occurrence. It hashes the
first k-mers in that order, put back in the order they have in the text. Two
texts agree in a part only if they share these k-mers and their sequence, so
moving or replacing passages lowers the likeness where a bag of k-mers would
see none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from farebox.llm.text import mix, slices

#: Characters in a k-mer.
K = 5
#: Parts of a fingerprint; each is written as eight hexadecimal digits.
PARTS = 64
#: K-mers numbered and ranked at once; bounds the memory a long text takes.
_BLOCK = 1 << 13
#: Low bits of a k-mer's hash that give way to its place in the text.
_PLACE_BITS = 24

_FACTORS = np.random.default_rng(7).integers(1 << 31, size=PARTS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _numbered_kmers(text: str) -> np.ndarray:
    """A 32-bit hash of each k-mer and its number of occurrence, in text order."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    n = max(1, len(chars) - K + 1)
    code = np.zeros(n, np.uint64)
    for i in range(min(K, len(chars))):
        code = mix(code + chars[i:i + n])
    kmer = code >> np.uint64(_PLACE_BITS)
    if n >> _PLACE_BITS:
        place = np.argsort(kmer, kind="stable")
        kmer = kmer[place]
    else:  # the same order, sorted faster as one number of hash and place
        at = np.sort((kmer << np.uint64(_PLACE_BITS)) | np.arange(n, dtype=np.uint64))
        kmer, place = at >> np.uint64(_PLACE_BITS), (at & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    new = np.concatenate(([True], kmer[1:] != kmer[:-1]))
    number = np.arange(n) - np.maximum.accumulate(np.where(new, np.arange(n), 0))
    out = np.empty(n, np.uint32)
    out[place] = mix(kmer + number.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)
    return out


def fingerprint(text: str) -> str:
    """The fingerprint of one text; texts shorter than a k-mer count as one."""
    kmers = _numbered_kmers(text)
    first = np.full((2, PARTS), np.iinfo(np.uint32).max, np.uint32)
    place = np.full((2, PARTS), -1, np.int64)
    parts = np.arange(PARTS)
    for start in range(0, len(kmers), _BLOCK):
        order = kmers[start:start + _BLOCK] * _FACTORS[:, None]
        for _ in range(2):
            j = order.argmin(axis=1)
            value, at = order[parts, j], start + j
            order[parts, j] = np.iinfo(np.uint32).max
            for i in range(2):  # insert into the two smallest so far
                less = value < first[i]
                first[i], value = np.where(less, (value, first[i]), (first[i], value))
                place[i], at = np.where(less, (at, place[i]), (place[i], at))
    swap = place[0] > place[1]
    a, b = np.where(swap, first[::-1], first).astype(np.uint64)
    return (mix((a << np.uint64(32)) ^ mix(b)) >> np.uint64(32)).astype(">u4").tobytes().hex()


def with_fingerprints(df: DataFrame, **columns: str) -> DataFrame:
    """Add the fingerprints of text columns, given as new name = text column.

    A null text counts as empty, and all empty texts have one fingerprint, as
    all equal texts have. Texts that occur several times in a batch are worked
    out once. Other columns stay as they are.
    """
    schema = StructType([*df.schema])
    for name in columns:
        schema = schema.add(name, StringType())

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            known: dict[str | None, str] = {}
            for name, column in columns.items():
                texts = batch.column(column).to_pylist()
                for text in texts:
                    if text not in known:
                        known[text] = fingerprint(text or "")
                batch = batch.append_column(name, pa.array([known[t] for t in texts], pa.string()))
            yield batch

    return df.mapInArrow(add, schema)


def likeness(a: str, b: str) -> Column:
    """The share of parts, 0 to 1, in which two fingerprint columns agree."""
    same = F.filter(F.sequence(F.lit(1), F.lit(8 * PARTS), F.lit(8)),
                    lambda i: F.substr(F.col(a), i, F.lit(8)) == F.substr(F.col(b), i, F.lit(8)))
    return F.size(same) / F.lit(float(PARTS))
