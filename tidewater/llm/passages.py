"""Repeated passages: words inside a long enough window that occurs elsewhere
are removed.

A count-min sketch decides which windows need an exact look. It counts each
window by its anchor, the smallest hash of the short shingles inside: windows
that are equal have equal anchors, so the sketch never counts too low, and there
are far fewer anchors than windows. Sketches are built per partition and merged
by block. The second pass groups the windows whose anchor may be repeated by their
anchor and a hash of all their words, 128 bits together, first within a batch and
then across the corpus. Neighbouring windows share their anchor and are shuffled
by it, so they stay side by side and compress well.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, IntegerType, LongType, StructField, StructType

from tidewater.llm.texts import rewrite_texts, split_words, utf8, with_row_key
from tidewater.operators.joins import estimated_bytes
from tidewater.session import materialize
from tidewater.sources.tables import read_table

WINDOW_WORDS = 35
#: Words of the shingles from which a window's anchor is chosen.
ANCHOR_WORDS = 8
#: Rows of the sketch, and cells of a row that are merged together.
DEPTH, BLOCK_BITS = 2, 20
#: Bounds of the sketch's width. The upper one bounds the broadcast: two rows of
#: 2^30 bits, 256 MB. Above about 1 TB of text the sketch fills up and lets more
#: windows through to the exact pass; the result stays the same.
MIN_BITS, MAX_BITS = 22, 30
#: Windows grouped at a time within a task.
_GROUPED = 500_000


def _hashes(joined: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    return np.array([xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in spans], np.uint64)


def _anchors(joined: bytes, starts: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every shingle, and for every window the shingle with the smallest
    hash, the first of equal ones."""
    size = min(ANCHOR_WORDS, window)
    hashes = _hashes(joined, starts[: len(starts) - size + 1], ends[size - 1 :])
    at, span, width = np.arange(len(hashes)), 1, window - size + 1
    while span < width:
        # Join each range with the one that ends the wider range.
        step = min(span, width - span)
        left, right = at[:-step], at[step:]
        at = np.where(hashes[right] < hashes[left], right, left)
        span += step
    return hashes, at


def _cells(anchors: np.ndarray, bits: int) -> np.ndarray:
    """The cell of each anchor in every row of the sketch."""
    mask = np.uint64((1 << bits) - 1)
    rows = [(anchors >> np.uint64(row * (64 - bits))) & mask for row in range(DEPTH)]
    return np.stack(rows).astype(np.int64) + (np.arange(DEPTH) << bits)[:, None]


def _repeated_cells(texts: DataFrame, window: int, bits: int) -> np.ndarray:
    """The merged sketch as one bit per cell: counted at least twice."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in utf8(batch.column(0)):
                joined, starts, ends = split_words(text)
                if len(starts) >= window:
                    hashes, at = _anchors(joined, starts, ends, window)
                    found.append(hashes[np.unique(at)])
            if not found:
                continue
            cells, counts = np.unique(_cells(np.concatenate(found), bits), return_counts=True)
            # Two entries stand for two or more.
            cells = np.repeat(cells, np.minimum(counts, 2))
            blocks, first = np.unique(cells >> BLOCK_BITS, return_index=True)
            parts = [(part & ((1 << BLOCK_BITS) - 1)).astype("<u4").tobytes() for part in np.split(cells, first[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), pa.array(parts, pa.binary())], names=["block", "cells"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed() -> pa.RecordBatch:
            bitmap = np.packbits(counts >= 2, bitorder="little").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([bitmap], pa.binary())], names=["block", "cells"])

        block, counts = None, np.zeros(1 << BLOCK_BITS, np.uint8)
        for batch in batches:
            for number, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if number != block:
                    if block is not None:
                        yield closed()
                    block, counts = number, np.zeros(1 << BLOCK_BITS, np.uint8)
                cells = np.frombuffer(part, "<u4")
                once = cells[np.append(cells[1:] != cells[:-1], True)]
                twice = cells[1:][cells[1:] == cells[:-1]]
                counts[once] = np.minimum(counts[once] + 1, 2)
                counts[twice] = 2
        if block is not None:
            yield closed()

    schema = StructType([StructField("block", LongType()), StructField("cells", BinaryType())])
    sketches = texts.mapInArrow(counted, schema)
    blocks = sketches.repartition("block").sortWithinPartitions("block").mapInArrow(merged, schema)
    bitmap = np.zeros(DEPTH << (bits - 3), np.uint8)
    for row in blocks.toLocalIterator():
        at = row.block << (BLOCK_BITS - 3)
        bitmap[at : at + (1 << (BLOCK_BITS - 3))] = np.frombuffer(row.cells, np.uint8)
    return bitmap


def _runs(starts: np.ndarray) -> list[int]:
    """Sorted numbers as first and last of each run of consecutive ones."""
    cuts = np.flatnonzero(np.diff(starts) > 1)
    return np.stack([starts[np.append(0, cuts + 1)], starts[np.append(cuts, len(starts) - 1)]], axis=1).ravel().tolist()


def _group(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One window of each hash, whether it occurs again here, and all that do."""
    order = np.lexsort((starts, docs, hashes[:, 1], hashes[:, 0]))
    ordered = hashes[order]
    new = np.append(True, (ordered[1:] != ordered[:-1]).any(axis=1))
    sizes = np.diff(np.append(np.flatnonzero(new), len(order)))
    one = order[new]
    in_text_order = np.argsort(one)
    return one[in_text_order], sizes[in_text_order] > 1, np.sort(order[np.repeat(sizes > 1, sizes)])


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """``(id, runs, starts)``: word positions where a window starts that starts
    somewhere else too, as runs ``first, last, first, last, ...`` and as single
    positions. Overlapping windows of one text count as different places."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    bits = min(MAX_BITS, max(MIN_BITS, math.ceil(math.log2(max(1, estimated_bytes(rows))))))
    sketch = rows.sparkSession.sparkContext.broadcast(_repeated_cells(rows.select("text"), window, bits))

    def candidates(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for i, text in enumerate(texts):
            joined, starts, ends = split_words(text)
            if len(starts) < window:
                continue
            hashes, at = _anchors(joined, starts, ends, window)
            cells = _cells(hashes, bits)
            repeated = ((sketch.value[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1).all(axis=0)
            found = np.flatnonzero(repeated[at])
            whole = _hashes(joined, starts[found], ends[found + window - 1])
            yield i, found, np.stack([hashes[at[found]], whole], axis=1).view(np.int64)

    id_field = rows.schema["id"]
    schema = StructType(
        [
            StructField("anchor", LongType()),
            StructField("whole", LongType()),
            id_field,
            StructField("start", IntegerType()),
            StructField("again", BooleanType()),
            StructField("runs", ArrayType(IntegerType())),
        ]
    )

    def grouped(ids: pa.Array, parts: list[tuple]) -> Iterator[pa.RecordBatch]:
        docs = np.concatenate([np.full(len(found), i) for i, found, _ in parts])
        starts = np.concatenate([found for _, found, _ in parts])
        hashes = np.concatenate([digests for *_, digests in parts])
        if not len(docs):
            return
        one, again, repeated = _group(hashes, docs, starts)
        n = len(one)
        columns = [hashes[one, 0], hashes[one, 1], ids.take(pa.array(docs[one])), starts[one], again]
        types = [pa.int64(), pa.int64(), ids.type, pa.int32(), pa.bool_(), pa.list_(pa.int32())]
        arrays = [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types, strict=False)]
        yield pa.RecordBatch.from_arrays([*arrays, pa.nulls(n, types[5])], names=schema.names)
        if len(repeated):
            first = np.append(0, np.flatnonzero(np.diff(docs[repeated])) + 1)
            runs = pa.array([_runs(part) for part in np.split(starts[repeated], first[1:])], types[5])
            owners = ids.take(pa.array(docs[repeated][first]))
            n = len(runs)
            # These need no grouping; the keys only spread them over the tasks.
            spread = pa.array(np.arange(n) * 0x1E3779B97F4A7C15, types[0])
            columns = [spread, pa.nulls(n, types[1]), owners, pa.nulls(n, types[3]), pa.nulls(n, types[4]), runs]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, size = [], 0
            for part in candidates(utf8(batch.column(1))):
                parts.append(part)
                size += len(part[1])
                if size >= _GROUPED:
                    yield from grouped(batch.column(0), parts)
                    parts, size = [], 0
            if parts:
                yield from grouped(batch.column(0), parts)

    # Stored, because what a task finds depends on the order of its rows, which can
    # change when it runs again after a shuffle.
    found = materialize(rows.mapInArrow(hashed, schema), "passages").repartition("anchor")
    places = F.count("start").over(Window.partitionBy("anchor", "whole"))
    found = found.withColumn("places", places).filter("runs is not null or places > 1 and not again")
    return found.groupBy("id").agg(F.flatten(F.collect_list("runs")).alias("runs"), F.collect_list("start").alias("starts"))


def drop_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """``docs`` with the words that are left, joined by one space, plus ``n_words``
    (before) and ``n_removed``.

    A word goes when a window of ``window`` words that covers it starts anywhere
    else, in the same text or another. Windows are judged on the input, so all
    copies of a passage go. Null texts have no words. Different texts that share an id
    are different documents; rows without an id are compared but keep their words.
    """

    def remaining(text: bytes, runs: list[int] | None, starts: list[int] | None) -> tuple[bytes, int, int]:
        words = text.split()
        if runs is None:
            return b" ".join(words), len(words), 0
        # +1 where a covered stretch begins and -1 after it ends.
        edges = np.zeros(len(words) + 1, np.int64)
        first = np.array([*runs[::2], *starts], np.int64)
        last = np.array([*runs[1::2], *starts], np.int64) + window
        np.add.at(edges, first, 1)
        np.add.at(edges, last, -1)
        kept = np.flatnonzero(np.cumsum(edges)[:-1] == 0)
        return b" ".join([words[i] for i in kept]), len(words), len(words) - len(kept)

    keyed, key = with_row_key(docs, id_col, text_col)
    found = repeated_windows(keyed, key, text_col, window)
    return rewrite_texts(keyed, found, key, text_col, remaining, ("n_words", "n_removed")).drop(key)


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document loses to repeated passages, and a digest of the
    rest."""
    kept = drop_repeated_passages(read_table(spark, folder, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
