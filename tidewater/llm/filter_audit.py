"""What each quality filter removes, and how the filters overlap, in every order.

A document either fails a filter or not, so five bits say all about it and counts of
documents with equal bits answer every question, for all orders at once. Only the search
for repeated texts needs other documents. It is prepared by a counting Bloom filter over
text hashes, merged from one sketch for each batch: a text with a cell that no other
text has is unique for sure. Only the remaining texts are shuffled and compared whole.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from tidewater.llm.texts import utf8
from tidewater.operators.joins import checked_broadcast
from tidewater.session import materialize
from tidewater.sources.tables import read_table

#: A: too few words; B: too few different words; C: too many capitals; D: symbols;
#: E: repeats the text of a smaller id.
FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT = 50, 65, 5
SYMBOLS = b"#$%&*|"

#: Cells of the Bloom filter for each text, and how many of them the text counts in.
CELLS_PER_TEXT, CELLS_OF_TEXT = 16, 4
#: Texts of one Bloom filter. More are split by hash into several filters that are used
#: one after the other, so each takes at most 2^28 cells or 32 MB of bits.
TEXTS_PER_SKETCH = 1 << 24
_BLOCK_BITS = 20
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))


def _bits(text: bytes) -> int:
    """Which of the filters A to D a text fails, A being the lowest bit."""
    words = text.split()
    # Bytes that continue a character don't count as code points.
    chars = len(text) if text.isascii() else len(text.decode())
    fails = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * (len(text) - len(text.translate(None, _CAPITALS))) > MAX_CAPITAL_PERCENT * chars,
        len(text) > len(text.translate(None, SYMBOLS)),
    )
    return sum(fail << i for i, fail in enumerate(fails))


def _cells(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The cells of each hash, a row for each of them. The upper half of the hash is the
    first cell, the lower half the step to the next ones."""
    hashes = hashes.view(np.uint64)
    first, step = hashes >> np.uint64(32), (hashes & np.uint64(0xFFFFFFFF)) | np.uint64(1)
    rows = np.arange(CELLS_OF_TEXT, dtype=np.uint64)[:, None]
    return ((first + rows * step) & np.uint64((1 << bits) - 1)).astype(np.int64)


def _shared_cells(hashes: DataFrame, bits: int) -> np.ndarray:
    """The merged filter over ``hashes (hash)`` as one bit per cell, set where at least
    two texts count."""
    block = min(bits, _BLOCK_BITS)
    schema = StructType([StructField("block", IntegerType()), StructField("counts", BinaryType())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A text counts once in a cell, also if it meets it twice.
            cells = np.sort(_cells(batch.column(0).to_numpy(), bits), axis=0)
            once = np.vstack([np.ones((1, cells.shape[1]), bool), cells[1:] != cells[:-1]])
            cells, counts = np.unique(cells[once], return_counts=True)
            blocks, starts = np.unique(cells >> block, return_index=True)
            parts = []
            for at, n in zip(np.split(cells & ((1 << block) - 1), starts[1:]), np.split(counts, starts[1:]), strict=True):
                dense = np.zeros(1 << block, np.uint8)
                dense[at] = np.minimum(n, 2)
                parts.append(zlib.compress(dense.tobytes(), 1))
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array(parts, pa.binary())], names=schema.names)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, total = None, np.zeros(1 << block, np.uint8)

        def closed() -> pa.RecordBatch:
            shared = np.packbits(total > 1, bitorder="little").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([shared], pa.binary())], names=schema.names)

        for batch in batches:
            for key, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if key != number:
                    if number is not None:
                        yield closed()
                    number, total = key, np.zeros(1 << block, np.uint8)
                total = np.minimum(total + np.frombuffer(zlib.decompress(part), np.uint8), 2)
        if number is not None:
            yield closed()

    blocks = hashes.mapInArrow(counted, schema).repartition("block").sortWithinPartitions("block").mapInArrow(merged, schema)
    shared = np.zeros(max(1, (1 << bits) >> 3), np.uint8)
    width = max(1, (1 << block) >> 3)
    for row in blocks.toLocalIterator():
        shared[row.block * width : (row.block + 1) * width] = np.frombuffer(row.counts, np.uint8)
    return shared


def _maybe_repeated(hashes: DataFrame, texts: int) -> Iterator[tuple[Column, Column]]:
    """For each Bloom filter over this many ``hashes (hash)``: which of them are in its
    range, and a test that only fails for texts that are unique."""
    sketches = max(1, math.ceil(texts / TEXTS_PER_SKETCH))
    bits = max(10, math.ceil(math.log2(CELLS_PER_TEXT * max(1, texts / sketches))))
    for sketch in range(sketches):
        in_range = F.pmod(F.shiftrightunsigned("hash", 7), F.lit(sketches)) == sketch
        shared = hashes.sparkSession.sparkContext.broadcast(_shared_cells(hashes.filter(in_range).select("hash"), bits))

        @pandas_udf("boolean")
        def repeated(found, shared=shared):
            cells = _cells(found.to_numpy(), bits)
            return type(found)((shared.value[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).all(axis=0))

        yield in_range, repeated(F.col("hash"))


def repeated_texts(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """``(id, hash)`` of the texts that occur under a smaller id too, from ``texts (id,
    text, hash)`` and the stored ``hashes (id, hash)`` of them all. A null id is larger
    than any other."""
    found, candidates = [], []
    for in_range, maybe in _maybe_repeated(hashes, hashes.count()):
        found.append(texts.filter(in_range).filter(maybe))
        candidates.append(hashes.filter(in_range).filter(maybe))
    # The first holder of each text, by comparing texts and not hashes. All others are
    # told by their own id, so no group of copies has to meet in one task.
    firsts = reduce(DataFrame.unionByName, found).groupBy("text").agg(F.min("id").alias("first"), F.min("hash").alias("h"))
    firsts = checked_broadcast(materialize(firsts.select("first", "h"), "filter_audit"))
    is_first = F.col("id").eqNullSafe(F.col("first")) & (F.col("hash") == F.col("h"))
    return reduce(DataFrame.unionByName, candidates).join(firsts, is_first, "left_anti")


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """``(id, part, fails)``: a bit for each of ``FILTERS`` that the text fails, A being
    the lowest. A null text is empty, and a null part is the empty string."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text.alias("text")
    ).withColumn("hash", F.xxhash64("text"))
    id_field = rows.schema["id"]
    schema = StructType([id_field, rows.schema["part"], StructField("hash", LongType()), StructField("fails", IntegerType())])

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fails = pa.array([_bits(text) for text in utf8(batch.column(3))], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], fails], names=schema.names)

    alone = materialize(rows.select("id", "part", "hash", "text").mapInArrow(judged, schema), "filter_audit")
    copies = materialize(repeated_texts(rows.select("id", "text", "hash"), alone.select("id", "hash")), "filter_audit")
    copies = checked_broadcast(copies.distinct().select(F.col("id").alias("i"), F.col("hash").alias("h")))
    joined = alone.join(copies, F.col("id").eqNullSafe(F.col("i")) & (F.col("hash") == F.col("h")), "left")
    repeats = F.when(F.col("h").isNotNull(), 1 << FILTERS.index("E")).otherwise(0)
    return joined.select("id", "part", (F.col("fails") + repeats).alias("fails"))


def filter_orders(fails: DataFrame) -> DataFrame:
    """The effect of every filter at every step of all orders, for each part, from
    ``fails (part, fails, good, toxic)``.

    ``kept`` documents are left after the step and ``removed`` ones go there;
    ``redundant`` ones fail its filter but went before, and ``unique_fails`` fail no
    other. ``good_lost`` and ``toxic_lost`` are the removed ones with these marks.
    ``shapley`` adds up what the filter removes over all orders.
    """
    masks = range(1 << len(FILTERS))
    marks = {"n": F.lit(1), "good": F.col("good").cast("int"), "toxic": F.col("toxic").cast("int")}
    counts = fails.groupBy("part", "fails").agg(*[F.sum(mark).alias(name) for name, mark in marks.items()])

    def left(name: str) -> Column:
        """How many documents pass all filters of a set, for every set."""
        return F.array(*[F.sum(F.when(F.col("fails").bitwiseAND(s) == 0, F.col(name)).otherwise(0)) for s in masks]).alias(name)

    alone = F.array(*[F.sum(F.when(F.col("fails") == 1 << i, F.col("n")).otherwise(0)) for i in range(len(FILTERS))])
    parts = counts.groupBy("part").agg(*map(left, marks), alone.alias("alone"))

    def removed(name: str, before: Column, bit: Column) -> Column:
        return F.get(name, before) - F.get(name, before.bitwiseOR(bit))

    # In how many orders the filters of a set come before another one, and no more.
    orders = [math.factorial(s.bit_count()) * math.factorial(max(0, len(FILTERS) - 1 - s.bit_count())) for s in masks]

    def over_all_orders(bit: Column) -> Column:
        sets = F.filter(F.array(*map(F.lit, masks)), lambda s: s.bitwiseAND(bit) == 0)
        weights = F.array(*map(F.lit, orders))
        return F.aggregate(sets, F.lit(0).cast("long"), lambda total, s: total + F.get(weights, s) * removed("n", s, bit))

    shapley = F.array(*[over_all_orders(F.lit(1 << i)) for i in range(len(FILTERS))])
    names = F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])
    steps = (
        parts.withColumn("shapley", shapley)
        .withColumn("filter_order", F.explode(names))
        .withColumn("step", F.explode(F.array(*[F.lit(i + 1) for i in range(len(FILTERS))])))
        .withColumn("which", F.instr(F.lit(FILTERS), F.substring("filter_order", F.col("step"), F.lit(1))) - 1)
    )
    earlier = F.transform(F.sequence(F.lit(1), F.col("step")), lambda i: F.substring("filter_order", i, F.lit(1)))
    through = F.aggregate(earlier, F.lit(0), lambda s, f: s + F.call_function("shiftleft", F.lit(1), F.instr(F.lit(FILTERS), f) - 1))
    bit = F.call_function("shiftleft", F.lit(1), F.col("which"))
    steps = steps.withColumn("bit", bit).withColumn("before", through - F.col("bit"))
    before, bit = F.col("before"), F.col("bit")
    return steps.select(
        "part",
        "filter_order",
        "step",
        F.get("n", before.bitwiseOR(bit)).alias("kept"),
        removed("n", before, bit).alias("removed"),
        (removed("n", F.lit(0), bit) - removed("n", before, bit)).alias("redundant"),
        F.get("alone", F.col("which")).alias("unique_fails"),
        removed("good", before, bit).alias("good_lost"),
        removed("toxic", before, bit).alias("toxic_lost"),
        F.get("shapley", F.col("which")).alias("shapley"),
    )


def filter_audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each filter does in every order, for each source of the documents."""
    fails = failed_filters(read_table(spark, folder, "documents", "doc_id", "text", "source"))
    labels = read_table(spark, folder, "labels").groupBy(F.col("doc_id").alias("label_id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    marked = fails.join(checked_broadcast(labels), F.col("id") == F.col("label_id"), "left")
    return filter_orders(marked.fillna(False, ["good", "toxic"]))
