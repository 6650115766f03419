"""Batch reports over the ``events`` topic of the landed log: per-user and
per-time summaries, rankings, counters, skew and quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.events import first_in_log_order, parse_event_payloads, parsed_events
from tidewater.operators.aggregate import global_aggregates, group_having, skew_profile, top_groups
from tidewater.operators.joins import salted_join
from tidewater.operators.rank import latest_per_key
from tidewater.operators.skew import sliced_lag_lead, sliced_rank
from tidewater.plans.event_sql import FIRST_USER_EVENTS_SQL, PARSED_EVENT_LOG_SQL, USER_EVENTS_SQL
from tidewater.sources.tables import read_table

LOG_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp")


def _log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "event_log", *LOG_COLUMNS)


def first_user_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parsed user events with an id, each id once (its first log row)."""
    ev = parsed_events(_log(spark, sf_dir)).filter(F.col("id").isNotNull())
    return first_in_log_order(
        ev, "id", ["id", "user_id", "event_type", "event_time", "value", "timestamp", "partition", "offset"]
    )


def user_daily_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Events, views, clicks, purchases and value sum per user and UTC day."""
    ev = parsed_events(_log(spark, sf_dir))
    return ev.groupBy("user_id", F.to_date("event_time").alias("dt")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "view").alias("views"),
        F.count_if(F.col("event_type") == "click").alias("clicks"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("value_sum"),
    )


USER_DAILY_SUMMARY_SQL = USER_EVENTS_SQL + """
SELECT user_id, CAST(event_time AS DATE) AS dt, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(value), 0.0) AS value_sum
FROM pe GROUP BY 1, 2
"""


def hourly_activity_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Events and distinct active users per UTC hour."""
    ev = parsed_events(_log(spark, sf_dir))
    return ev.groupBy(F.date_trunc("hour", "event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users")
    )


HOURLY_ACTIVITY_SERIES_SQL = USER_EVENTS_SQL + """
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS events, count(DISTINCT user_id) AS users
FROM pe GROUP BY 1
"""


def top_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 users with the most events, ties by user id."""
    ev = parsed_events(_log(spark, sf_dir))
    top = top_groups(ev, ["user_id"], F.count(F.lit(1)), "events", 10)
    return top.select("rank", "user_id", "events")


TOP_ACTIVE_USERS_SQL = USER_EVENTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank, user_id, events
FROM (SELECT user_id, count(*) AS events FROM pe GROUP BY 1) ORDER BY events DESC, user_id LIMIT 10
"""


def latest_events_per_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each user's five newest distinct events."""
    ev = first_user_events(spark, sf_dir)
    top = latest_per_key(ev, ["user_id"], [F.col("event_time").desc(), F.col("id").desc()], 5)
    return top.select("user_id", "rank", "id", "event_type", "event_time", "value")


LATEST_EVENTS_PER_USER_SQL = FIRST_USER_EVENTS_SQL + """
SELECT user_id, CAST(rank AS INTEGER) AS rank, id, event_type, event_time, value FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, id DESC) AS rank FROM fe)
WHERE rank <= 5
"""


def event_counters_per_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counter per (user, event type): the sum of one increment per event."""
    ev = parse_event_payloads(_log(spark, sf_dir)).filter(F.col("is_object") & F.col("user_id").isNotNull())
    return ev.groupBy("user_id", "event_type").agg(F.sum(F.lit(1).cast("bigint")).alias("counter"))


EVENT_COUNTERS_PER_USER_SQL = "WITH " + PARSED_EVENT_LOG_SQL + """
SELECT user_id, event_type, count(*) AS counter FROM ev WHERE is_object AND user_id IS NOT NULL GROUP BY ALL
"""


def event_gap_per_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Previous and next event time per user, and seconds since the previous."""
    ev = first_user_events(spark, sf_dir)
    with_neighbours = sliced_lag_lead(ev, "user_id", ["event_time", "id"], "event_time")
    return with_neighbours.select(
        "user_id",
        "id",
        "event_time",
        F.col("prev_event_time").alias("prev_time"),
        F.col("next_event_time").alias("next_time"),
        ((F.unix_micros("event_time") - F.unix_micros("prev_event_time")) / F.lit(1e6)).alias("gap_seconds"),
    )


EVENT_GAP_PER_USER_SQL = FIRST_USER_EVENTS_SQL + """
SELECT user_id, id, event_time,
  lag(event_time) OVER w AS prev_time, lead(event_time) OVER w AS next_time,
  (epoch_us(event_time) - epoch_us(lag(event_time) OVER w)) / 1e6 AS gap_seconds
FROM fe WINDOW w AS (PARTITION BY user_id ORDER BY event_time, id)
"""


def user_event_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each user's events ranked by value: row number, rank and dense rank."""
    ev = first_user_events(spark, sf_dir).filter(F.col("value").isNotNull())
    ranked = sliced_rank(ev, "user_id", "value", ["id"])
    return ranked.select("user_id", "id", "value", "row_number", "rank", "dense_rank")


USER_EVENT_RANKS_SQL = FIRST_USER_EVENTS_SQL + """
SELECT user_id, id, value,
  CAST(row_number() OVER (PARTITION BY user_id ORDER BY value DESC, id) AS INTEGER) AS row_number,
  CAST(rank() OVER (PARTITION BY user_id ORDER BY value DESC) AS INTEGER) AS rank,
  CAST(dense_rank() OVER (PARTITION BY user_id ORDER BY value DESC) AS INTEGER) AS dense_rank
FROM fe WHERE value IS NOT NULL
"""


def user_event_collections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per user: the sorted set of event types, event count, first and last seen."""
    ev = parsed_events(_log(spark, sf_dir))
    return ev.groupBy("user_id").agg(
        F.sort_array(F.collect_set("event_type")).alias("event_types"),
        F.count(F.lit(1)).alias("events"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


USER_EVENT_COLLECTIONS_SQL = USER_EVENTS_SQL + """
SELECT user_id, list_sort(list_distinct(list(event_type) FILTER (WHERE event_type IS NOT NULL))) AS event_types,
  count(*) AS events, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM pe GROUP BY 1
"""


def global_event_aggregates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, sum, average, min and max of event values over the whole topic."""
    ev = parse_event_payloads(_log(spark, sf_dir)).filter(F.col("is_object"))
    return global_aggregates(ev, "value")


GLOBAL_EVENT_AGGREGATES_SQL = "WITH " + PARSED_EVENT_LOG_SQL + """
SELECT count(*) AS rows, count(value) AS "values", sum(value) AS sum_value, avg(value) AS avg_value,
  min(value) AS min_value, max(value) AS max_value FROM ev WHERE is_object
"""


def frequent_buyers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Users with at least five purchase events, and their value sum."""
    ev = parse_event_payloads(_log(spark, sf_dir)).filter(
        F.col("is_object") & F.col("user_id").isNotNull() & (F.col("event_type") == "purchase")
    )
    return group_having(
        ev,
        ["user_id"],
        [F.count(F.lit(1)).alias("purchases"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("value_sum")],
        F.col("purchases") >= 5,
    )


FREQUENT_BUYERS_SQL = "WITH " + PARSED_EVENT_LOG_SQL + """
SELECT user_id, count(*) AS purchases, coalesce(sum(value), 0.0) AS value_sum
FROM ev WHERE is_object AND user_id IS NOT NULL AND event_type = 'purchase'
GROUP BY 1 HAVING count(*) >= 5
"""


def event_skew_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 heaviest message keys of the whole log and their share of rows."""
    log = read_table(spark, sf_dir, "event_log", "key")
    total = log.count()
    prof = skew_profile(log, "key", 10, total)
    return prof.select("rank", F.col("key").cast("string").alias("key"), "rows", "share")


EVENT_SKEW_PROFILE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, key) AS INTEGER) AS rank, decode(key) AS key, rows,
  rows / (SELECT count(*) FROM event_log) AS share
FROM (SELECT key, count(*) AS rows FROM event_log WHERE key IS NOT NULL GROUP BY 1)
ORDER BY rows DESC, key LIMIT 10
"""


def _all_object_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return parse_event_payloads(_log(spark, sf_dir)).filter(F.col("is_object"))


def salted_profile_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Events joined to profiles by user, with hot users spread over tasks."""
    ev = _all_object_events(spark, sf_dir).select("id", "user_id", "event_type", "event_time")
    profiles = read_table(spark, sf_dir, "user_profiles", "user_id", "username", "country")
    joined = salted_join(ev, profiles, "user_id")
    return joined.select("id", "user_id", "event_type", "event_time", "username", "country")


SALTED_PROFILE_JOIN_SQL = "WITH " + PARSED_EVENT_LOG_SQL + """
SELECT e.id, e.user_id, e.event_type, e.event_time, p.username, p.country
FROM ev e JOIN user_profiles p ON e.user_id = p.user_id WHERE e.is_object
"""


QUALITY_RULES = (
    "not_json",
    "missing_id",
    "missing_user_id",
    "missing_event_type",
    "missing_event_time",
    "bad_event_time",
    "null_value",
    "duplicate_row",
)


def event_quality_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Violations per data-quality rule over the events topic, in one pass.

    Every rule is evaluated map-side on the parsed row. Duplicates are found
    by grouping on the log coordinates plus a 64-bit hash of the whole row,
    so the shuffle carries a few numbers and flags per row instead of the
    payloads; the per-rule counts are then summed in one global aggregate.
    """
    log = read_table(spark, sf_dir, "event_log").filter(F.col("topic") == "events")
    row_hash = F.xxhash64(*[F.col(c) for c in log.columns]).alias("_h")
    ev = parse_event_payloads(log.select("*", row_hash), topic=None, keep=("_h",))
    obj = F.col("is_object")
    time_text = F.col("event_time_text")
    flags = {
        "not_json": ~obj,
        "missing_id": obj & F.col("id").isNull(),
        "missing_user_id": obj & F.col("user_id").isNull(),
        "missing_event_type": obj & F.col("event_type").isNull(),
        "missing_event_time": obj & (time_text.isNull() | (time_text == "")),
        "bad_event_time": obj & time_text.isNotNull() & (time_text != "") & F.col("event_time").isNull(),
        "null_value": obj & ~F.col("has_value"),
    }
    per_row = ev.select("partition", "offset", "_h", *[c.cast("int").alias(n) for n, c in flags.items()])
    groups = per_row.groupBy("partition", "offset", "_h").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(n).alias(n) for n in flags]
    )
    sums = [F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in flags]
    sums.append(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_row"))
    return groups.agg(*sums).unpivot([], list(QUALITY_RULES), "rule", "violations")


EVENT_QUALITY_CHECKS_SQL = "WITH " + PARSED_EVENT_LOG_SQL + """,
d AS (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM event_log WHERE topic = 'events')) AS n
      FROM event_log WHERE topic = 'events'),
f AS (SELECT
  count(*) FILTER (WHERE NOT is_object) AS not_json,
  count(*) FILTER (WHERE is_object AND id IS NULL) AS missing_id,
  count(*) FILTER (WHERE is_object AND user_id IS NULL) AS missing_user_id,
  count(*) FILTER (WHERE is_object AND event_type IS NULL) AS missing_event_type,
  count(*) FILTER (WHERE is_object AND (event_time_text IS NULL OR event_time_text = '')) AS missing_event_time,
  count(*) FILTER (WHERE is_object AND event_time_text <> '' AND event_time IS NULL) AS bad_event_time,
  count(*) FILTER (WHERE is_object AND value IS NULL) AS null_value
  FROM ev)
SELECT 'not_json' AS rule, not_json AS violations FROM f
UNION ALL SELECT 'missing_id', missing_id FROM f
UNION ALL SELECT 'missing_user_id', missing_user_id FROM f
UNION ALL SELECT 'missing_event_type', missing_event_type FROM f
UNION ALL SELECT 'missing_event_time', missing_event_time FROM f
UNION ALL SELECT 'bad_event_time', bad_event_time FROM f
UNION ALL SELECT 'null_value', null_value FROM f
UNION ALL SELECT 'duplicate_row', n FROM d
"""
