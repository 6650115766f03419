"""Table upkeep: file compaction, clustering for data skipping, statistics,
file inventories, verified copies and JDBC import/upsert.

Rewrites always go to a new path and never remove anything they did not
write in the same call.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.joins import estimated_bytes

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact_files(
    spark: SparkSession,
    src: str,
    dst: str,
    by: Sequence[str] = (),
    target_bytes: int = TARGET_FILE_BYTES,
    fmt: str = "parquet",
) -> DataFrame:
    """Rewrite the dataset at ``src`` into files of about ``target_bytes`` at
    ``dst`` (same rows). Rows per file are sized from the input's bytes per
    row; with ``by``, rows are gathered by partition folder, and a folder too large
    for one task is written by several."""
    df = spark.read.format(fmt).load(src)
    total = estimated_bytes(df)
    rows = df.count()
    per_row = max(1.0, total / rows) if rows else 1.0
    per_file = max(1, int(target_bytes / per_row))
    files = max(1, math.ceil(rows / per_file))
    shaped = df.hint("rebalance", *by) if by else df.repartition(files)
    writer = shaped.write.mode("errorifexists").format(fmt).option("maxRecordsPerFile", per_file)
    if by:
        writer = writer.partitionBy(*by)
    writer.save(dst)
    return spark.read.format(fmt).load(dst)


def cluster_by(df: DataFrame, cols: Sequence[Column], files: int) -> DataFrame:
    """Range-partition on ``cols`` and sort inside each partition, so each
    output file holds one contiguous key range and Parquet min/max
    statistics let filters on the leading column skip most files."""
    return df.repartitionByRange(files, *cols).sortWithinPartitions(*cols)


def zorder_key(cols: Sequence[Column], bits: int) -> Column:
    """The lowest ``bits`` bits of several non-negative whole numbers, interleaved: rows
    that are near in this order are near in every column."""
    key = F.lit(0).cast("bigint")
    for b in range(bits):
        for i, col in enumerate(cols):
            bit = F.shiftright(col.cast("bigint"), b).bitwiseAND(F.lit(1))
            key = key.bitwiseOR(F.shiftleft(bit, b * len(cols) + i))
    return key


#: Rows from which the borders of evenly filled ranges are taken, and bits of a range's
#: number. The sample only shapes the files, never the rows.
RANK_SAMPLE, RANK_BITS = 50_000, 6


def cluster_by_all(df: DataFrame, cols: Sequence[str], files: int) -> DataFrame:
    """``df`` in ``files`` partitions, each of which covers a narrow range of every one of
    ``cols``, so that a filter on any of them skips most files.

    Values are replaced by which of 64 ranges with equal numbers of rows they fall in,
    whatever their type and spread, and the numbers are interleaved. The columns also
    break ties, so equal numbers don't end in one file.
    """
    total = df.count()
    sample = df.select(*cols).sample(min(1.0, RANK_SAMPLE / max(1, total)), seed=1).collect()

    def rank(name: str) -> Column:
        values = sorted(row[name] for row in sample if row[name] is not None)
        borders = sorted({values[len(values) * i >> RANK_BITS] for i in range(1, 1 << RANK_BITS)}) if values else []
        if not borders:
            return F.lit(0)
        return F.size(F.filter(F.array(*map(F.lit, borders)), lambda b: b <= F.col(name)))

    keyed = df.withColumn("_z", zorder_key([rank(c) for c in cols], RANK_BITS))
    rest = [c for c in df.columns if c not in cols]
    return keyed.repartitionByRange(files, "_z", *cols, *rest).sortWithinPartitions("_z", *cols).drop("_z")


def file_inventory(spark: SparkSession, path: str, small_bytes: int = TARGET_FILE_BYTES // 4) -> DataFrame:
    """Files, bytes and small files per folder of a dataset, listed with the
    ``binaryFile`` source without reading file contents."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(path)
        .select("path", "length")
    )
    folder = F.regexp_replace(F.col("path"), "/[^/]*$", "")
    return files.groupBy(folder.alias("folder")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("bytes"),
        F.count_if(F.col("length") < small_bytes).alias("small_files"),
    )


def content_checksum(df: DataFrame) -> DataFrame:
    """Row count and an order-independent checksum: the sum of a 64-bit hash
    of every row, as an exact decimal."""
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")
    return df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row_hash), F.lit(0)).cast("string").alias("checksum"))


def copy_and_verify(spark: SparkSession, df: DataFrame, dst: str, fmt: str = "parquet") -> DataFrame:
    """Copy ``df`` to ``dst`` and compare counts and content checksums."""
    df.write.mode("errorifexists").format(fmt).save(dst)
    copy = spark.read.format(fmt).schema(df.schema).load(dst)
    src = content_checksum(df).first()
    tgt = content_checksum(copy).first()
    return spark.createDataFrame(
        [(src["rows"], tgt["rows"], src["checksum"], tgt["checksum"], src["rows"] == tgt["rows"] and src["checksum"] == tgt["checksum"])],
        "source_rows bigint, target_rows bigint, source_checksum string, target_checksum string, match boolean",
    )


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Multiset equality of two frames with the same columns."""
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def jdbc_import(
    spark: SparkSession, url: str, table: str, split_by: str, partitions: int, properties: dict | None = None
) -> DataFrame:
    """Parallel JDBC read split into ``partitions`` ranges of a numeric key;
    the bounds come from one MIN/MAX query pushed to the database."""
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN({split_by}) AS lo, MAX({split_by}) AS hi FROM {table}) b", properties=props).first()
    lo, hi = (bounds["LO"] if "LO" in bounds else bounds[0]), (bounds["HI"] if "HI" in bounds else bounds[1])
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=split_by, lowerBound=int(lo), upperBound=int(hi) + 1, numPartitions=partitions, properties=props
    )


def jdbc_upsert(spark: SparkSession, df: DataFrame, url: str, table: str, keys: Sequence[str], staging: str) -> None:
    """Idempotent upsert: write ``df`` to a staging table over JDBC, then one
    database-side MERGE on ``keys``. Running it again with the same rows
    leaves the target unchanged, so a replayed micro-batch is harmless."""
    df.write.mode("overwrite").jdbc(url, staging)
    cols = df.columns
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{c} = s.{c}" for c in cols if c not in keys)
    merge = (
        f"MERGE INTO {table} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({', '.join('s.' + c for c in cols)})"
    )
    jvm = spark.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url)
    try:
        conn.createStatement().executeUpdate(merge)
    finally:
        conn.close()


def check_quality(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Violations per named rule (a boolean Column true for a bad row),
    counted in one aggregate pass; returns ``rule, violations``."""
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()])
    return counts.unpivot([], list(rules), "rule", "violations")
