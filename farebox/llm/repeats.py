"""Removing passages that occur more than once in a corpus.

A suffix array of every byte would be as large as the corpus many times over.
Instead, each window of `length` bytes names one anchor in it, chosen by its
content alone, so equal windows have the same anchor at the same place. A window
reaches far to the left of its anchor or far to the right, so only suffixes at
anchors that have the bytes of one side in common with others are sorted. A scan
of their common prefixes with a stack gives the intervals of suffixes that begin alike;
in each, the bytes before the anchors tell how far the repeats reach to the
left, and all occurrences are reported. Where very many suffixes begin alike,
the windows around their anchors are counted instead, which needs no task that
holds them all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.text import mix, slices

#: Bytes that equal anchors have in common at least; a power of two.
GRAM = 64
#: Anchors with equal first bytes that are sorted together at most; around more, windows are counted.
CROWD = 10_000
#: Windows around an anchor that are first counted as one, by the bytes they share.
_RUN = 12
#: Window positions worked on at once; they have to fit in 20 bits with a window's length.
_BLOCK = 1 << 18
_PLACE = np.uint64((1 << 20) - 1)

_BYTES, _FACTORS = (np.random.default_rng(seed).integers(1 << 63, size=n, dtype=np.uint64) | np.uint64(1)
                    for seed, n in ((1, 256), (2, GRAM.bit_length() - 1)))


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins; nulls are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]


def find_anchors(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the anchors of all windows within a text, and a hash of the bytes there."""
    ends = np.repeat(starts[1:], np.diff(starts))
    places, grams = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for low in range(0, len(data) - length + 1, _BLOCK):
        codes = _BYTES[data[low:low + _BLOCK + length - 1]]
        for i, factor in enumerate(_FACTORS):
            codes = codes[:-(1 << i)] * factor + codes[1 << i:]
        codes = mix(codes)
        # The smallest hash in each window, with its place in the low bits.
        least = (codes & ~_PLACE) | np.arange(len(codes), dtype=np.uint64)
        window, size = length - GRAM + 1, 1
        while size < window:
            step = min(size, window - size)
            least = np.minimum(least[:-step], least[step:])
            size += step
        at = np.arange(low, low + len(least))
        chosen = np.unique(least[at + length <= ends[at]] & _PLACE).astype(np.int64)
        places.append(chosen + low)
        grams.append(codes[chosen])
    place, first = np.unique(np.concatenate(places), return_index=True)
    return place, np.concatenate(grams)[first]


def _context(data: memoryview, at: int, start: int, end: int) -> int:
    """A hash of the bytes from `start` to `end` around the anchor at `at`, as a signed integer."""
    code = xxhash.xxh3_64_intdigest(data[start:end], at - start)
    return code - (1 << 64) if code >> 63 else code


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    """The anchors of all texts: where they are, hashes of their first bytes and of all bytes a
    window with this anchor can have, and how far these reach to the left and right.

    `sides` holds two short hashes of the bytes that all windows reaching to the left
    or to the right have (upper and lower half), 0 if the text ends before.
    """
    room = length - GRAM
    side = room // 2

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, starts = _bytes(batch.column("text"))
            place, gram = find_anchors(data, starts, length)
            row = np.searchsorted(starts, place, "right") - 1
            low, high = np.maximum(place - room, starts[row]), np.minimum(place + length, starts[row + 1])
            view = memoryview(data)
            context = [_context(view, *span) for span in zip(place.tolist(), low.tolist(), high.tolist())]
            lefts = [_context(view, at, at - side, at + GRAM) >> 32 or 1 if at - side >= low else 0 for at, low in zip(place.tolist(), low.tolist())]
            rights = [_context(view, at, at, at + length - side) & 0xFFFFFFFF or 1 if at + length - side <= high else 0 for at, high in zip(place.tolist(), high.tolist())]
            yield pa.record_batch(
                [batch.column("doc_id").take(pa.array(row)), pa.array((place - starts[row]).astype(np.int32)),
                 pa.array(gram.view(np.int64)), pa.array(context, pa.int64()),
                 pa.array((place - low).astype(np.int32)), pa.array((high - place).astype(np.int32)),
                 pa.array([(a << 32) | b for a, b in zip(lefts, rights)], pa.int64())],
                ["doc_id", "at", "gram", "context", "left", "right", "sides"])

    return docs.select("doc_id", "text").mapInArrow(
        find, "doc_id long, at int, gram long, context long, left int, right int, sides long")


def _surroundings(docs: DataFrame, anchors: DataFrame, length: int) -> DataFrame:
    """The bytes before and after each of `anchors`, which has doc_id, at, side, context and copies."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, wanted in zip(batch.column("text").to_pylist(), batch.column("anchors").to_pylist()):
                data = (text or "").encode()
                for anchor in wanted:
                    at = anchor["at"]
                    low, high = max(at - length + GRAM, 0), min(at + length, len(data))
                    # Another text with the same doc_id has other bytes there.
                    if at < high and _context(memoryview(data), at, low, high) == anchor["context"]:
                        rows.append((anchor["side"], anchor["context"], anchor["copies"], data[low:at], data[at:high]))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                  ["side", "context", "copies", "before", "after"])

    lists = anchors.groupBy("doc_id").agg(F.collect_list(F.struct("at", "side", "context", "copies")).alias("anchors"))
    return (docs.select("doc_id", "text").join(lists, "doc_id").select("text", "anchors")
            .mapInArrow(read, "side long, context long, copies long, before binary, after binary"))


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


def intervals(common: list[int]) -> Iterator[tuple[int, int, int]]:
    """(first, last, prefix) of each interval of sorted suffixes, inner ones first.

    common[i] is the common prefix of suffixes i and i + 1.
    """
    stack: list[tuple[int, int]] = []  # (first suffix, prefix), growing prefixes
    for i, prefix in enumerate([*common, -1]):
        first = i
        while stack and stack[-1][1] > prefix:
            first, inner = stack.pop()
            yield first, i, inner
        if not stack or stack[-1][1] < prefix:
            stack.append((first, prefix))


def reach(before: list[bytes], after: list[bytes], copies: list[int], length: int) -> list[tuple[int, int]]:
    """How far each anchor's repeats of at least `length` bytes reach to its left and right.

    `after` is sorted; `before` has the bytes in front of the anchors, reversed.
    """
    out = [(len(b), len(a)) if n > 1 and len(a) + len(b) >= length else (0, 0) for b, a, n in zip(before, after, copies)]
    if len(after) == 1:
        return out
    rank = {i: r for r, i in enumerate(sorted(range(len(before)), key=before.__getitem__))}
    for first, last, prefix in intervals([_common(a, b) for a, b in zip(after, after[1:])]):
        # Those alike to the left are neighbours in the order of the bytes before.
        members = sorted(range(first, last + 1), key=rank.__getitem__)
        alike = [0, *(_common(before[i], before[j]) for i, j in zip(members, members[1:])), 0]
        for i, left in zip(members, map(max, alike, alike[1:])):
            if left + prefix >= length:
                out[i] = max(out[i][0], left), max(out[i][1], prefix)
    return out


def _counted(suffixes: DataFrame, length: int) -> DataFrame:
    """How far repeats reach around anchors, as `reach` tells, by counting equal windows.

    Only windows whose run shares its common bytes with another anchor's are
    counted one by one. Returns context, left and right.
    """
    room = length - GRAM
    suffixes = suffixes.select("context", "copies", F.length("before").alias("at"), F.concat("before", "after").alias("bytes"))

    def again(windows: DataFrame, run: int) -> DataFrame:
        """Those of windows from `low` bytes before the anchor, and up to run - 1 more, whose common bytes occur again."""
        high = F.least(F.col("low") + run - 1, F.lit(room))
        start, size = F.col("at") - F.col("low"), length - high + F.col("low")
        coded = (windows.filter((start >= 0) & (start + size <= F.length("bytes")))
                 .select("context", "low", "copies", F.xxhash64(F.substring("bytes", start + 1, size), "low").alias("code")))
        common = coded.groupBy("code").agg(F.sum("copies").alias("n")).filter("n > 1").select("code")
        return coded.join(common, "code", "left_semi").select("context", "low")

    runs = again(suffixes.withColumn("low", F.explode(F.sequence(F.lit(0), F.lit(room), F.lit(_RUN)))), _RUN)
    single = F.explode(F.sequence("low", F.least(F.col("low") + _RUN - 1, F.lit(room))))
    windows = again(suffixes.join(runs, "context").withColumn("low", single), 1)
    return windows.groupBy("context").agg(F.max("low").alias("left"), (length - F.min("low")).alias("right"))


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """doc_id and spans (start and end in bytes) that cover all repeats of `length` bytes.

    Spans of one document may overlap. Documents without repeats are left out.
    """
    anchors = _anchors(docs.filter("doc_id IS NOT NULL"), length)
    alike = Window.partitionBy("gram")  # one shuffle of the anchors, most of which occur once
    found = (anchors.withColumn("n", F.count("*").over(alike)).withColumn("differ", F.min("context").over(alike) != F.max("context").over(alike))
             .filter("n > 1").drop("n").checkpoint())

    # Where all surroundings are equal, everything around the anchors is
    # repeated. Bytes are compared for the others only, where one side occurs
    # again, and equal surroundings are one suffix, however often they occur.
    # Anchors with a side in common also begin alike, so a short hash will do beside theirs.
    left, right = F.shiftright("sides", 32), F.col("sides").bitwiseAND(0xFFFFFFFF)
    both = F.array(F.when(left != 0, F.xxhash64("gram", left, F.lit("left"))), F.when(right != 0, F.xxhash64("gram", right, F.lit("right"))))
    sides = (found.filter("differ").groupBy("context", "gram", "sides")
             .agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "at")).alias("first"))
             .select("first.*", "context", "copies", F.explode(F.array_compact(both)).alias("side")).checkpoint())
    alike = (sides.groupBy("side").agg(F.sum("copies").alias("n"), F.count("*").alias("suffixes"))
             .filter("n > 1").select("side", (F.col("suffixes") > CROWD).alias("crowded")))
    sides = sides.join(alike, "side")
    suffixes = _surroundings(docs, sides.filter("NOT crowded"), length)
    crowds = _surroundings(docs, sides.filter("crowded").dropDuplicates(["context"]), length)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def measured(rows: list[dict]) -> list[tuple]:
            spans = reach([r["before"][::-1] for r in rows], [r["after"] for r in rows],
                          [r["copies"] for r in rows], length)
            return [(r["context"], left, right) for r, (left, right) in zip(rows, spans) if right]

        def result(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[], [], []]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()))],
                                   ["context", "left", "right"])

        group: list[dict] = []
        for batch in slices(batches):
            out = []
            for row in batch.to_pylist():
                if group and group[0]["side"] != row["side"]:
                    out += measured(group)
                    group = []
                group.append(row)
            yield result(out)
        yield result(measured(group) if group else [])

    reached = (suffixes.repartition("side").sortWithinPartitions("side", "after")
               .mapInArrow(scan, "context long, left int, right int")
               .unionByName(_counted(crowds, length))
               .groupBy("context").agg(F.max("left").alias("left"), F.max("right").alias("right")))
    spans = (found.filter(~F.col("differ") & (F.col("left") + F.col("right") >= length)).select("doc_id", "at", "left", "right")
             .unionByName(found.filter("differ").select("doc_id", "at", "context").join(reached, "context").drop("context")))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct((F.col("at") - F.col("left")).alias("start"),
                                                               (F.col("at") + F.col("right")).alias("end"))).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 200, whole_characters: bool = False) -> DataFrame:
    """Remove every byte that lies in a string of `length` bytes found elsewhere too.

    `docs` has doc_id and text; each text is taken as its UTF-8 bytes, a null
    one as empty. A string counts as found elsewhere if it also starts at
    another byte of any document, the same one included. All occurrences are
    removed. With `whole_characters`, characters that are only removed in part
    stay. Repeated rows are copies of each other; rows with one doc_id but
    other texts share their spans, and rows without a doc_id are left whole.

    Returns the rows of `docs` with `kept` (the remaining bytes), `n_bytes`,
    `n_removed` and `n_spans` (runs removed) in place of any columns of these names.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("repeated_spans").to_pylist()):
                data = np.frombuffer((text or "").encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                for span in spans or []:
                    change[min(span["start"], len(data))] += 1
                    change[min(span["end"], len(data))] -= 1
                gone = np.cumsum(change)[:-1] > 0
                if whole_characters and gone.any():
                    first = np.flatnonzero((data & 0xC0) != 0x80)
                    gone = np.repeat(np.logical_and.reduceat(gone, first), np.diff(np.append(first, len(data))))
                runs = int(np.count_nonzero(np.diff(np.append(0, gone.astype(np.int8))) == 1))
                rows.append((data[~gone].tobytes(), len(data), int(gone.sum()), runs))
            kept, *counts = list(zip(*rows)) or [[]] * 4
            batch = batch.drop_columns(["repeated_spans"]).append_column("kept", pa.array(kept, pa.binary()))
            for name, column in zip(("n_bytes", "n_removed", "n_spans"), counts):
                batch = batch.append_column(name, pa.array(column, pa.int64()))
            yield batch

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    # With a row for every document this is an inner join, like the one that
    # finds the spans, and both can use the same shuffle of the texts.
    spans = docs.select("doc_id").filter("doc_id IS NOT NULL").distinct().join(
        repeated_spans(docs, length).withColumnRenamed("spans", "repeated_spans"), "doc_id", "left")
    nameless = docs.filter("doc_id IS NULL").withColumn("repeated_spans", F.lit(None).cast(spans.schema["repeated_spans"].dataType))
    return (docs.join(spans, "doc_id").select(*docs.columns, "repeated_spans").unionByName(nameless)
            .mapInArrow(cut, f"{schema}, kept binary, n_bytes long, n_removed long, n_spans long"))
