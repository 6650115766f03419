"""Equi-joins: size-checked broadcast, hot-key salting and bucketed tables.

A side is broadcast only after its row count has been measured against a
limit; beyond the limit the join falls back to a shuffle (sort-merge) join,
which Spark's adaptive execution may still turn into a broadcast or split
into skew partitions at run time.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import materialize

# Rows and estimated bytes we are willing to ship to every executor for a
# lookup side.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
BUCKET_BYTES = 256 * 1024 * 1024
MAX_BUCKETS = "spark.sql.sources.bucketing.maxBuckets"


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (from file sizes and projections;
    no job runs)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def checked_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """``broadcast(df)`` when ``df`` is within both limits, else ``df``
    (left to a shuffle join, which adaptive execution may still broadcast if
    the side turns out small at run time).

    The byte estimate is checked first and costs nothing; the row count is
    an action, answered from file footers for a plain Parquet table.
    """
    if estimated_bytes(df) > max_bytes:
        return df
    return F.broadcast(df) if df.count() <= max_rows else df


def broadcast_join(
    big: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "inner", max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Lookup join that ships ``small`` to every task when its size allows,
    so ``big`` is never shuffled."""
    return big.join(checked_broadcast(small, max_rows), on=on, how=how)


def shuffle_join(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Large-to-large join: both sides hash-partitioned on the key and merged."""
    return left.hint("merge").join(right, on=on, how=how)


def key_salts(df: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """Keys of ``df`` with more than ``rows_per_task`` rows, and over how many tasks
    (``_salts``) to spread each. They are counted once; NULL joins nothing and is
    left out."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    heavy = counts.filter(F.col("_rows") > rows_per_task)
    return materialize(heavy.select(key, F.ceil(F.col("_rows") / rows_per_task).cast("int").alias("_salts")), "key_salts")


def salted_join(big: DataFrame, other: DataFrame, on: str, rows_per_task: int = 1_000_000) -> DataFrame:
    """Inner join that spreads a key of ``big`` over one task per ``rows_per_task``
    of its rows, so that a task's share doesn't grow with the table.

    A row's salt comes from a hash of its content (stable across task retries); the
    matching rows of ``other`` are repeated once per salt of their key. The result
    has exactly the rows of ``big.join(other, on)``.
    """
    salts = checked_broadcast(key_salts(big, on, rows_per_task))
    n = F.coalesce(F.col("_salts"), F.lit(1))
    big_s = big.join(salts, on, "left").withColumn("_salt", F.pmod(F.xxhash64(*big.columns), n).cast("int"))
    other_s = other.join(salts, on, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), n - 1)))
    return big_s.drop("_salts").join(other_s.drop("_salts"), [on, "_salt"]).drop("_salt")


def save_bucketed(
    spark: SparkSession, df: DataFrame, table: str, key: str, buckets: int, path: str
) -> DataFrame:
    """Write ``df`` once as a table bucketed and sorted by ``key`` at ``path``;
    later joins on ``key`` with a table of the same bucket count read both
    sides in place, with no shuffle."""
    (
        df.repartition(buckets, key)
        .write.format("parquet")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(table)
    )
    return spark.table(table)


def bucketed_join(
    spark: SparkSession,
    left: DataFrame,
    right: DataFrame,
    on: str,
    folder: str,
    names: tuple[str, str],
    buckets: int | None = None,
) -> DataFrame:
    """Bucket both sides by ``on`` into ``folder``, by default with about
    ``BUCKET_BYTES`` of the larger side in a bucket, and join the saved tables with a sort-merge join that reads the buckets in place: neither side is
    shuffled, however large (the size-based broadcast would otherwise bypass
    the bucket layout on small inputs)."""
    spark.conf.set("spark.sql.sources.bucketing.enabled", "true")
    if buckets is None:
        larger = max(estimated_bytes(left), estimated_bytes(right))
        buckets = max(spark.sparkContext.defaultParallelism, math.ceil(larger / BUCKET_BYTES))
        # Spark refuses tables with more buckets than this setting.
        spark.conf.set(MAX_BUCKETS, str(max(buckets, int(spark.conf.get(MAX_BUCKETS)))))
    lt = save_bucketed(spark, left, names[0], on, buckets, os.path.join(folder, names[0]))
    rt = save_bucketed(spark, right, names[1], on, buckets, os.path.join(folder, names[1]))
    return lt.hint("merge").join(rt, on=on, how="inner")


def union_rows(*frames: DataFrame, distinct: bool = False) -> DataFrame:
    """Concatenate by column name, keeping duplicates unless ``distinct``."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.distinct() if distinct else out
