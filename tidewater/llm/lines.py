"""Lines that several documents share stay in the first of them only.

Line hashes are range-partitioned and sorted by document, so the first
occurrence of a line comes first and the others follow it in one stream. What
comes back is a compressed bitmap of kept lines per document, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from tidewater.llm.columns import WHITESPACE
from tidewater.llm.texts import rewrite_texts, utf8, with_row_key
from tidewater.operators.joins import checked_broadcast
from tidewater.session import materialize
from tidewater.sources.tables import read_table

#: Shorter lines, in code points, may repeat.
MIN_CHARS = 10
_SPACE = WHITESPACE.encode()


def _hashed_lines(batch: pa.RecordBatch, min_chars: int) -> list[pa.Array]:
    """Two halves of a hash, id and place of every line that is long enough. A line that
    a smaller document of the batch has too is repeated whatever the rest of the corpus
    holds: it gets no hash."""
    ids = [tuple(i.values()) if isinstance(i, dict) else i for i in batch.column(0).to_pylist()]
    ranks = {doc_id: rank for rank, doc_id in enumerate(sorted({i for i in ids if i is not None}))}
    digests, rows, places = [], [], []
    for row, text in enumerate(utf8(batch.column(1))):
        if ids[row] is None:
            continue
        for place, line in enumerate(text.lower().split(b"\n")):
            key = line.strip(_SPACE)
            if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
                continue
            digests.append(xxhash.xxh3_128_digest(key))
            rows.append(row)
            places.append(place)
    high, low = np.frombuffer(b"".join(digests), ">i8").astype(np.int64).reshape(-1, 2).T
    rank = np.array([ranks.get(i, -1) for i in ids], np.int64)[np.array(rows, np.int64)]
    order = np.lexsort((rank, low, high))
    high, low, rank = high[order], low[order], rank[order]
    starts = np.ones(len(order), bool)
    starts[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    again = rank != rank[starts][np.cumsum(starts) - 1]
    found = batch.column(0).take(pa.array(np.array(rows, np.int64)[order]))
    return [pa.array(high, mask=again), pa.array(low, mask=again), found, pa.array(np.array(places, np.int32)[order])]


def shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``(id, keep, n_dropped)`` for documents that lose lines.

    ``keep`` is a zlib-compressed bitmap with one bit per line, 1 for kept; lines
    after its end are kept. A line's key is the line without white space at its
    ends, A-Z lower-cased. Keys of at least ``min_chars`` code points stay only in
    the smallest id that has them; ids can be structs. Null texts have one empty line.
    Rows sharing an id are one document, and rows without an id keep everything.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_field = rows.schema["id"]
    keyed = StructType([StructField("high", LongType()), StructField("low", LongType()), id_field, StructField("line", IntegerType())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(_hashed_lines(batch, min_chars), names=keyed.names)

    # Stored, because range partitioning reads its input twice.
    lines = materialize(rows.mapInArrow(hashed, keyed), "line_dedup")
    ordered = lines.filter("high is not null").repartitionByRange("high", "low")
    first = F.first("id").over(Window.partitionBy("high", "low").orderBy("id"))
    later = ordered.withColumn("first", first).filter(~F.col("id").eqNullSafe(F.col("first")))
    dropped = lines.filter("high is null").select("id", "line").unionByName(later.select("id", "line"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bitmaps, counts = [], []
            for lines in batch.column(1).to_pylist():
                bits = np.ones((max(lines) // 8 + 1) * 8, np.uint8)
                bits[lines] = 0
                bitmaps.append(zlib.compress(np.packbits(bits).tobytes()))
                counts.append(int(len(bits) - bits.sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bitmaps), pa.array(counts)], names=["id", "keep", "n"])

    per_document = dropped.groupBy("id").agg(F.collect_list("line").alias("lines"))
    schema = StructType([id_field, StructField("keep", BinaryType()), StructField("n", LongType())])
    return per_document.mapInArrow(packed, schema).toDF(id_col, "keep", "n_dropped")


def _kept(text: bytes, keep: bytes | None, n_dropped: int | None) -> tuple[bytes, int, int]:
    if keep is None:
        return text, text.count(b"\n") + 1, 0
    lines = text.split(b"\n")
    dropped = set(np.flatnonzero(np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8)) == 0).tolist())
    return b"\n".join(line for i, line in enumerate(lines) if i not in dropped), len(lines), n_dropped


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without the repeated lines, plus ``n_lines`` (before) and
    ``n_dropped``. A null text becomes empty. Different texts that share an id are
    different documents, and repeated rows are one."""
    keyed, key = with_row_key(docs, id_col, text_col)
    bitmaps = materialize(shared_lines(keyed, key, text_col, min_chars), "line_dedup")
    side = checked_broadcast(bitmaps, max_bytes=32 * 1024 * 1024)
    if side is bitmaps:
        # The texts stream past the bitmaps; a merge join would sort them first.
        side = bitmaps.hint("shuffle_hash")
    return rewrite_texts(keyed, side, key, text_col, _kept, ("n_lines", "n_dropped")).drop(key)


def line_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each document loses, and a digest of what stays."""
    kept = drop_shared_lines(read_table(spark, folder, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
