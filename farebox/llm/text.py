"""Arrow helpers shared by the text operators: words, shingles and bounded slices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once inside a task; arrays derived from it are some ten times as large.
SLICE_BYTES = 4_000_000

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def slices(batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about `size` bytes, one row at least."""
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(31))) * _GOLDEN
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def split_words(texts: pa.Array, lower: bool = True) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts as a dictionary array, and the offsets of each text in it.

    Words are what white space separates; a null text has none.
    """
    texts = pc.utf8_trim_whitespace(pc.fill_null(texts, ""))
    lists = pc.utf8_split_whitespace(pc.utf8_lower(texts) if lower else texts)
    counts = np.where(pc.equal(texts, "").to_numpy(zero_copy_only=False), 0,
                      pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    words = lists.flatten()
    words = words.filter(pc.not_equal(words, "")).dictionary_encode()
    return words, np.concatenate(([0], np.cumsum(counts))).astype(np.int64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every lower-case word, and the offsets of each text in them."""
    words, offsets = split_words(texts)
    hashes = pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return hashes[words.indices.to_numpy(zero_copy_only=False)], offsets


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `width` words, and the offsets of each text in them.

    A text of fewer words has one shingle of all its words, an empty text none.
    """
    hashes, offsets = word_hashes(texts)
    n = np.diff(offsets)
    counts = np.where(n == 0, 0, np.maximum(n - width + 1, 1))
    starts = np.concatenate(([0], np.cumsum(counts))).astype(np.int64)
    first = np.arange(starts[-1]) - np.repeat(starts[:-1] - offsets[:-1], counts)
    last = np.repeat(offsets[1:], counts)
    padded = np.concatenate((hashes, np.zeros(width, np.uint64)))
    out = np.zeros(starts[-1], np.uint64)
    for i in range(width):
        out = mix(out * _GOLDEN + np.where(first + i < last, padded[first + i], np.uint64(i)))
    return out, starts
