"""Keyed tables maintained by micro-batches, idempotent per batch id.

A stream's ``foreachBatch`` may run a batch again after a failure. Every
batch therefore writes a new version folder named by its batch id, derived
only from the previous version and the batch's rows: replaying batch ``n``
rewrites version ``n`` with the same content, and no version is ever written
over the folder it reads.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import materialize


def version_path(table: str, batch_id: int) -> str:
    return os.path.join(table, f"v={batch_id:012d}")


def latest_version(spark: SparkSession, table: str, before: int | None = None) -> str | None:
    """Folder of the newest version (optionally older than ``before``). Files that a
    write has not committed yet are not listed."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    try:
        files = listing.load(table).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    versions = {int(found[1]) for file in files if (found := re.search(r"/v=(\d+)/[^/]*$", file))}
    if before is not None:
        versions = {v for v in versions if v < before}
    return version_path(table, max(versions)) if versions else None


def read_latest(spark: SparkSession, table: str, schema) -> DataFrame:
    path = latest_version(spark, table)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _bucket_versions(spark: SparkSession, table: str, before: int | None = None) -> dict[int, int] | None:
    """Which batch wrote each bucket last, or None before the first batch."""
    path = latest_version(spark, os.path.join(table, "current"), before)
    return None if path is None else dict(map(tuple, spark.read.schema("bucket int, batch long").parquet(path).collect()))


def _read_versions(spark: SparkSession, table: str, schema, versions: dict[int, int]) -> DataFrame:
    paths = [os.path.join(version_path(os.path.join(table, "data"), batch), f"bucket={bucket}") for bucket, batch in versions.items()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_buckets(spark: SparkSession, table: str, schema) -> DataFrame:
    """The current rows of a table that ``bucketed_merge`` keeps."""
    return _read_versions(spark, table, schema, _bucket_versions(spark, table) or {})


def bucketed_merge(
    spark: SparkSession,
    table: str,
    schema,
    key: str,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    initial: DataFrame | None = None,
    buckets: int = 64,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps a table in which every ``key`` has its rows
    in one of ``buckets`` buckets. ``merge(rows, batch)`` gives the new rows for the keys
    of a batch; only buckets that the batch touches are read and written.

    A short list names the batch that wrote each bucket last. It is written after the
    data, so readers see a batch whole or not at all, and a batch that runs again
    starts from the list before it. ``initial`` is what the table holds at first.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")

    def write(rows: DataFrame, versions: dict[int, int], touched: set[int], batch_id: int) -> None:
        path = version_path(os.path.join(table, "data"), batch_id)
        rows = rows.withColumn("bucket", bucket)
        rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        files = spark.read.schema(rows.schema).parquet(path).inputFiles()
        written = {int(re.search(r"/bucket=(\d+)/[^/]*$", file)[1]) for file in files}
        current = {b: v for b, v in versions.items() if b not in touched} | dict.fromkeys(written, batch_id)
        listed = spark.createDataFrame(sorted(current.items()), "bucket int, batch long").coalesce(1)
        listed.write.mode("overwrite").parquet(version_path(os.path.join(table, "current"), batch_id))

    def run(batch: DataFrame, batch_id: int) -> None:
        versions = _bucket_versions(spark, table, before=batch_id)
        if versions is None:
            base = spark.createDataFrame([], schema) if initial is None else initial
            return write(merge(base, batch), {}, set(), batch_id)
        batch = materialize(batch, "bucketed_merge")
        touched = {r[0] for r in batch.select(bucket).distinct().collect()}
        if touched:
            base = _read_versions(spark, table, schema, {b: v for b, v in versions.items() if b in touched})
            write(merge(base, batch), versions, touched, batch_id)

    return run


def append_batch(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch as its own folder,
    so a replayed batch replaces its earlier attempt instead of doubling."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id:012d}"))

    return run


def appended_before(spark: SparkSession, path: str, schema, batch_id: int) -> DataFrame:
    """What ``append_batch`` wrote at ``path`` in earlier batches."""
    try:
        rows = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return rows.withColumn("batch", F.col("_metadata.file_path")).filter(
        F.regexp_extract("batch", r"/batch=(\d+)/[^/]*$", 1).cast("long") < batch_id
    ).drop("batch")


def complete_snapshot(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for complete-mode aggregates: each batch's
    full result is stored under its batch id; the newest is the current one."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(version_path(path, batch_id))

    return run
