"""Maintenance jobs over a keyed log in the shape of Spark's log source
(``key, value, topic, partition, offset, timestamp, timestampType``):
compaction, retention, consumer lag, partitioner buckets and line splitting.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compact_log(log: DataFrame, keys: Sequence[str] = ("topic", "partition", "key")) -> DataFrame:
    """Latest record per key by offset; a NULL value (tombstone) deletes the key.

    ``max_by`` runs as a partial aggregate, so each task forwards one record
    per key. Tombstones are dropped only *after* the latest record is chosen,
    otherwise an older value would resurface.
    """
    latest = log.filter(F.col("key").isNotNull()).groupBy(*keys).agg(
        F.max_by(F.struct("offset", "timestamp", "value"), "offset").alias("_last")
    )
    return latest.filter(F.col("_last.value").isNotNull()).select(
        *keys,
        F.col("_last.offset").alias("offset"),
        F.col("_last.timestamp").alias("timestamp"),
        F.col("_last.value").alias("value"),
    )


def apply_retention(log: DataFrame, as_of: Column, retention: Column) -> DataFrame:
    """Records appended within ``retention`` before ``as_of`` (both ends kept)."""
    ts = F.col("timestamp")
    return log.filter((ts >= as_of - retention) & (ts <= as_of))


def end_offsets(log: DataFrame) -> DataFrame:
    """Next offset to be written per (topic, partition)."""
    return log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def offset_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """End offset, latest committed offset and lag per group and partition.

    The latest commit is the one with the greatest ``commit_ts``, the greatest
    offset among commits at that instant. A partition with no records has
    end offset 0.
    """
    committed = commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by("committed_offset", F.struct("commit_ts", "committed_offset")).alias("committed_offset")
    )
    ends = end_offsets(log)
    return (
        committed.join(ends, ["topic", "partition"], "left")
        .withColumn("end_offset", F.coalesce(F.col("end_offset"), F.lit(0).cast("bigint")))
        .select(
            "group_id",
            "topic",
            "partition",
            "committed_offset",
            "end_offset",
            (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
        )
    )


def key_bucket(key: Column, n: int) -> Column:
    """Stable bucket in ``[0, n)`` from the key bytes alone (64-bit xxHash),
    the same in every run and on every machine."""
    return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")


def key_partition(log: DataFrame, n: int) -> DataFrame:
    """Records per distinct key with the key's partitioner bucket."""
    return (
        log.filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("records"))
        .withColumn("bucket", key_bucket(F.col("key"), n))
    )


def parse_keyed_lines(text: Column, sep: str = ":") -> tuple[Column, Column]:
    """Split ``key<sep>value`` text at the first separator only.

    Without a separator the key is NULL and the value is the whole text;
    nothing is trimmed.
    """
    parts = F.split(text, re.escape(sep), 2)
    has_sep = F.size(parts) == 2
    return F.when(has_sep, parts.getItem(0)), F.when(has_sep, parts.getItem(1)).otherwise(text)
