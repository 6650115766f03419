"""Jobs over the landed keyed log: compaction, retention, consumer lag,
partitioner buckets, console-line splitting and per-key price histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.events import ORDER_SCHEMA, declared_fields, json_object, utf8_text
from tidewater.operators.logs import apply_retention, compact_log, key_partition, offset_lag, parse_keyed_lines
from tidewater.sources.tables import read_table

RETENTION_AS_OF = "2026-03-30 00:00:00"


def order_log_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The orders topic compacted to the latest value per (partition, key)."""
    log = read_table(spark, sf_dir, "event_log", "topic", "partition", "key", "offset", "timestamp", "value")
    compacted = compact_log(log.filter(F.col("topic") == "orders"), keys=("partition", "key"))
    return compacted.select(
        "partition",
        F.col("key").cast("string").alias("key"),
        "offset",
        "timestamp",
        F.col("value").cast("string").alias("value"),
    )


ORDER_LOG_COMPACTION_SQL = """
SELECT "partition", decode(key) AS key, "offset", "timestamp", decode(value) AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY "partition", key ORDER BY "offset" DESC) AS rn
  FROM event_log WHERE topic = 'orders' AND key IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL
"""


def log_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records appended in the day up to 2026-03-30T00:00Z, all topics."""
    log = read_table(spark, sf_dir, "event_log", "topic", "partition", "offset", "timestamp", "key", "value")
    as_of = F.to_timestamp(F.lit(RETENTION_AS_OF))
    return apply_retention(log, as_of, F.expr("INTERVAL 1 DAY"))


LOG_RETENTION_SQL = """
SELECT topic, "partition", "offset", "timestamp", key, value FROM event_log
WHERE "timestamp" BETWEEN TIMESTAMPTZ '2026-03-29 00:00:00+00' AND TIMESTAMPTZ '2026-03-30 00:00:00+00'
"""


def consumer_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """End offset, committed offset and lag per consumer group and partition."""
    log = read_table(spark, sf_dir, "event_log", "topic", "partition", "offset")
    commits = read_table(spark, sf_dir, "offset_commits", "group_id", "topic", "partition", "committed_offset", "commit_ts")
    return offset_lag(log, commits)


CONSUMER_LAG_SQL = """
WITH c AS (
  SELECT group_id, topic, "partition", arg_max(committed_offset, (commit_ts, committed_offset)) AS committed_offset
  FROM offset_commits GROUP BY ALL),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM event_log GROUP BY ALL)
SELECT c.group_id, c.topic, c."partition", c.committed_offset, coalesce(e.end_offset, 0) AS end_offset,
       coalesce(e.end_offset, 0) - c.committed_offset AS lag
FROM c LEFT JOIN e USING (topic, "partition")
"""


def message_key_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records per message key and the key's stable bucket among 16."""
    log = read_table(spark, sf_dir, "event_log", "key")
    return key_partition(log, 16).select("key", "records", "bucket")


def console_line_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Console-produced ``key:value`` lines split at the first ':'."""
    log = read_table(spark, sf_dir, "event_log", "topic", "partition", "offset", "value")
    text = F.col("value").cast("string")
    key, value = parse_keyed_lines(text, ":")
    return log.filter(F.col("topic") == "console-input").select("partition", "offset", key.alias("key"), value.alias("value"))


CONSOLE_LINE_SPLIT_SQL = """
SELECT "partition", "offset",
  CASE WHEN strpos(t, ':') > 0 THEN substr(t, 1, strpos(t, ':') - 1) END AS key,
  CASE WHEN strpos(t, ':') > 0 THEN substr(t, strpos(t, ':') + 1) ELSE t END AS value
FROM (SELECT "partition", "offset", decode(value) AS t FROM event_log WHERE topic = 'console-input')
"""


def order_price_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per order key of the orders topic: messages sent, tombstones, distinct
    non-null prices seen, and the first and latest price by offset (keys
    whose price changed on resend have more than one distinct price)."""
    log = read_table(spark, sf_dir, "event_log", "topic", "partition", "key", "offset", "value").filter(
        (F.col("topic") == "orders") & F.col("key").isNotNull()
    )
    fields = F.explode(F.array(json_object(utf8_text(F.col("value"))))).alias("fields")
    messages = log.select("partition", F.col("key").cast("string").alias("key"), "offset", F.col("value").isNull().alias("tombstone"), fields)
    rows = messages.select("partition", "key", "offset", "tombstone", *declared_fields(F.col("fields"), ORDER_SCHEMA))
    priced = F.when(F.col("price").isNotNull(), F.struct("offset", "price"))
    return rows.groupBy("partition", "key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("tombstone").alias("tombstones"),
        F.countDistinct("price").alias("distinct_prices"),
        F.min(priced).getField("price").alias("first_price"),
        F.max(priced).getField("price").alias("latest_price"),
    )


ORDER_PRICE_CHANGES_SQL = """
WITH o AS (
  SELECT "partition", decode(key) AS key, "offset", value IS NULL AS tombstone,
    CASE WHEN coalesce(TRY(json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'), false)
          AND json_type(decode(value), '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(decode(value), '$.price') AS DOUBLE) END AS price
  FROM event_log WHERE topic = 'orders' AND key IS NOT NULL)
SELECT "partition", key, count(*) AS messages, count(*) FILTER (WHERE tombstone) AS tombstones,
  count(DISTINCT price) AS distinct_prices,
  arg_min(price, "offset") FILTER (WHERE price IS NOT NULL) AS first_price,
  arg_max(price, "offset") FILTER (WHERE price IS NOT NULL) AS latest_price
FROM o GROUP BY 1, 2
"""
