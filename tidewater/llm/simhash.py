"""Near duplicates by SimHash fingerprints.

Pairs are found by meeting in the middle: every distinct fingerprint is sent to
all values within half the allowed distance, so two fingerprints within the
whole distance meet at one of them. A value can only be reached by as many
fingerprints as it has neighbours, so no group is large, however many
documents look alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.llm.components import connected_components
from tidewater.llm.texts import split_words, utf8
from tidewater.session import materialize
from tidewater.sources.tables import read_table

BITS = 64
SEED = 42
#: Shingles hashed at a time, which bounds the memory that a long text takes.
_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Majority of the hash bits over all word shingles, as a signed integer.
    A text of fewer words is one shingle; one without words has fingerprint 0."""
    joined, starts, ends = split_words(text.lower())
    if not len(starts):
        return 0
    n = max(1, len(starts) - shingle_words + 1)
    first, last = starts[:n].tolist(), ends[-n:].tolist()
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, _BLOCK):
        spans = zip(first[at : at + _BLOCK], last[at : at + _BLOCK], strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint)`` for every row; a null text has no words."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([fingerprint(text, shingle_words) for text in utf8(batch.column(1))], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), values], names=["id", "fingerprint"])

    return rows.mapInArrow(hashed, StructType([rows.schema["id"], StructField("fingerprint", LongType())]))


def fingerprint_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all of ``distinct (fingerprint)`` within
    ``max_distance`` bits. Of those that meet at a value, each is linked to the
    smallest; when the distance is even they are all within it of each other."""
    half = (max_distance + 1) // 2
    flips = [sum(1 << i for i in bits) for k in range(half + 1) for bits in combinations(range(BITS), k)]
    masks = F.array(*(F.lit(m - (1 << BITS) if m >> (BITS - 1) else m) for m in flips))
    variants = distinct.select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant")
    )
    met = variants.withColumn("a", F.min("fingerprint").over(Window.partitionBy("variant")))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("fingerprint")))
    return met.filter(apart.between(1, max_distance)).select("a", F.col("fingerprint").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``(id, fingerprint, component_id)``.

    Documents whose fingerprints differ in at most ``max_distance`` bits (an even
    number) are linked, and ``component_id`` is the smallest id that can be
    reached. Documents without words share fingerprint 0. Repeated rows are each
    reported, and a null id takes part without becoming a ``component_id``.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    hashed = materialize(fingerprints(docs, shingle_words, id_col, text_col), "simhash")
    distinct = materialize(hashed.groupBy("fingerprint").agg(F.min("id").alias("first")), "simhash")
    roots = connected_components(fingerprint_links(distinct, max_distance)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    components = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = rooted.join(components, "root").select("fingerprint", "component_id")
    return hashed.join(labels, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, folder, "documents", "doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
