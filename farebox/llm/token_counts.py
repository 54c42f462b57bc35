"""Token counts by greedy longest match, without building the tokens.

The vocabulary is a trie over bytes. A word is read once from left to right;
where the trie has no way on, a failure link says in which node to go on and
how many tokens are complete by then. Both are worked out beforehand for every
node and byte, so each byte of a word costs one table lookup.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.llm.text import SLICE_BYTES, split_words

#: A table entry holds the next node in its low bits and the completed tokens above them.
_NODE_BITS = 20


class LongestMatch:
    """The automaton for a vocabulary of byte strings."""

    def __init__(self, tokens: list[bytes]):
        """All 256 single bytes count as tokens, so every word can be cut."""
        tokens = [*tokens, *(bytes([b]) for b in range(256))]
        nodes: dict[bytes, int] = {b"": 0}
        for size in range(1, max(map(len, tokens)) + 1):
            for prefix in sorted({t[:size] for t in tokens if len(t) >= size}):
                nodes[prefix] = len(nodes)
        if len(nodes) >= 1 << _NODE_BITS:
            raise ValueError(f"a vocabulary of {len(nodes)} prefixes is too large")
        names = list(nodes)
        size = np.array([len(x) for x in names])
        parent = np.array([0, *(nodes[x[:-1]] for x in names[1:])])
        byte = np.array([0, *(x[-1] for x in names[1:])])
        whole = np.zeros(len(names), bool)
        whole[[nodes[t] for t in tokens if t]] = True

        self.table = np.zeros((len(names), 256), np.int32)
        fail, done = np.zeros(len(names), np.int32), np.zeros(len(names), np.int32)
        #: Tokens still to come if a word ends in a node.
        self.rest = np.zeros(len(names), np.int32)
        self.table[0, byte[size == 1]] = np.flatnonzero(size == 1)
        for level in range(1, size.max() + 1):
            at = np.flatnonzero(size == level)
            # A whole token is complete and reading starts anew; a part of one
            # goes where its parent's failure goes with the same byte.
            on = self.table[fail[parent[at]], byte[at]]
            fail[at] = np.where(whole[at], 0, on & ((1 << _NODE_BITS) - 1))
            done[at] = np.where(whole[at], 1, done[parent[at]] + (on >> _NODE_BITS))
            self.rest[at] = done[at] + self.rest[fail[at]]
            self.table[at] = self.table[fail[at]] + (done[at] << _NODE_BITS)[:, None]
            below = np.flatnonzero(size == level + 1)
            self.table[parent[below], byte[below]] = below

    def count(self, words: pa.Array) -> np.ndarray:
        """Tokens of each word, all words read in step. Words start with a space in the vocabulary."""
        words = words.cast(pa.large_string())
        starts = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        sizes = np.diff(starts)
        order = np.argsort(-sizes, kind="stable")
        starts, longest = starts[:-1][order], -sizes[order]
        first = self.table[0, ord(" ")]
        state = np.full(len(words), first & ((1 << _NODE_BITS) - 1))
        count = np.zeros(len(words), np.int64)
        for i in range(int(sizes.max(initial=0))):
            n = np.searchsorted(longest, -i)
            step = self.table[state[:n], data[starts[:n] + i]]
            state[:n] = step & ((1 << _NODE_BITS) - 1)
            count[:n] += step >> _NODE_BITS
        out = np.empty(len(words), np.int64)
        out[order] = count + self.rest[state]
        return out


@lru_cache(maxsize=1)
def _automaton(ranks: bytes) -> LongestMatch:
    return LongestMatch([base64.b64decode(line.split()[0]) for line in ranks.splitlines() if line.strip()])


def token_count(text: str, vocabulary: str) -> Column:
    """The number of greedy longest-match tokens in the column named `text`.

    `vocabulary` is the path of a rank file: a base64 token and a number in
    each line. Words are what white space separates, and each is cut as the
    vocabulary has it after a space; white space itself adds nothing. A null or
    blank text has 0 tokens.
    """
    ranks = Path(vocabulary).read_bytes()

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        out, rows = [], max(1, len(texts) * SLICE_BYTES // max(1, texts.nbytes))
        for at in range(0, len(texts), rows):
            words, offsets = split_words(texts.slice(at, rows), lower=False)
            each = _automaton(ranks).count(words.dictionary)[words.indices.to_numpy(zero_copy_only=False)]
            total = np.concatenate(([0], np.cumsum(each)))
            out.append(np.diff(total[offsets]))
        return pa.array(np.concatenate([*out, np.zeros(0, np.int64)]), pa.int64())

    return count(text)
