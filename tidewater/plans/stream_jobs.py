"""Streaming jobs over the landed keyed log: raw landing, parsed archive,
dead letters, late-row routing, de-duplication, previews, enrichment,
stream-stream joins, custom state, running aggregates, partial-count
appends, batch/speed reconciliation and per-batch upserts.

Every job reads the log folder as a file stream (the same shape as Spark's
log source), runs to the end of the available input with a checkpoint, and
returns its committed output read back as a batch DataFrame.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.events import (
    ORDER_SCHEMA,
    VIEW_SCHEMA,
    first_in_log_order,
    lenient_utf8_text,
    parse_event_payloads,
    parse_topic,
)
from tidewater.operators.aggregate import top_k
from tidewater.operators.changes import cell_state_events, change_events, fold_cells, materialize, snapshot_events
from tidewater.operators.joins import checked_broadcast, estimated_bytes
from tidewater.plans.event_sql import PARSED_EVENT_LOG_SQL
from tidewater.session import materialize as materialize_once
from tidewater.session import new_run_dir
from tidewater.sources.files import write_partitioned
from tidewater.sources.tables import read_table, stream_table
from tidewater.streaming.carts import abandoned_carts as abandoned_carts_in
from tidewater.streaming.first_events import SCHEMA as FIRST_EVENTS
from tidewater.streaming.first_events import land_first_events
from tidewater.streaming.routing import flag_late
from tidewater.streaming.sinks import SHUFFLE_PARTITIONS, drain, sized_to_table, start_file_sink, start_foreach_batch
from tidewater.operators.skew import sliced_running_totals
from tidewater.streaming.tables import (
    append_batch,
    bucketed_merge,
    complete_snapshot,
    read_buckets,
    read_latest,
)

LOG = "event_log"
# How long a joined stream waits for late events before it forgets their partners.
LATENESS = "7 days"
RECONCILE_CUTOFF = "2026-03-16 00:00:00"


def _log_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stream_table(spark, sf_dir, LOG)


def _paths(spark: SparkSession, job: str) -> tuple[str, str]:
    run = new_run_dir(spark, job)
    return os.path.join(run, "out"), os.path.join(run, "checkpoint")


def _sink_and_read(spark: SparkSession, stream: DataFrame, job: str, partition_by=(), mode: str = "append") -> DataFrame:
    out, ckpt = _paths(spark, job)
    drain(start_file_sink(stream, out, ckpt, output_mode=mode, partition_by=partition_by))
    return spark.read.schema(stream.schema).parquet(out).select(*stream.columns)


@sized_to_table("event_log")
def raw_log_landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every raw log record landed unchanged as Parquet by topic and append date."""
    raw = _log_stream(spark, sf_dir).select(
        "topic", "partition", "offset", "timestamp", "key", "value", F.to_date("timestamp").alias("dt")
    )
    return _sink_and_read(spark, raw, "raw_log_landing", partition_by=("topic", "dt"))


RAW_LOG_LANDING_SQL = """
SELECT topic, "partition", "offset", "timestamp", key, value, CAST("timestamp" AS DATE) AS dt FROM event_log
"""


@sized_to_table("event_log")
def parsed_event_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parsed events archived as Parquet partitioned by event date."""
    ev = parse_event_payloads(_log_stream(spark, sf_dir)).filter(F.col("is_object") & F.col("event_time").isNotNull())
    out = ev.select(
        "id",
        "user_id",
        "event_type",
        "value",
        "event_time",
        F.to_date("event_time").alias("dt"),
        F.year("event_time").alias("year"),
        F.month("event_time").alias("month"),
        F.dayofmonth("event_time").alias("day"),
    )
    return _sink_and_read(spark, out, "parsed_event_archive", partition_by=("dt",))


PARSED_EVENT_ARCHIVE_SQL = "WITH " + PARSED_EVENT_LOG_SQL + """
SELECT id, user_id, event_type, value, event_time, CAST(event_time AS DATE) AS dt,
  CAST(year(event_time) AS INTEGER) AS year, CAST(month(event_time) AS INTEGER) AS month, CAST(day(event_time) AS INTEGER) AS day
FROM ev WHERE is_object AND event_time IS NOT NULL
"""


def classify_events(parsed: DataFrame, numeric_value: bool = False) -> DataFrame:
    """Good records keep their parsed fields; dead letters keep the raw
    payload and the first failing reason. With ``numeric_value``, a value that is no
    number is a reason too."""
    reason = (
        F.when(~F.col("is_object"), F.lit("not_json"))
        .when(F.col("id").isNull() | F.col("user_id").isNull() | F.col("event_type").isNull(), F.lit("missing_field"))
        .when(F.col("event_time").isNull(), F.lit("bad_time"))
    )
    if numeric_value:
        reason = reason.when(F.col("has_value") & F.col("value").isNull(), F.lit("bad_value"))
    good = reason.isNull()
    return parsed.select(
        "timestamp",
        "partition",
        "offset",
        reason.alias("reason"),
        F.when(~good, lenient_utf8_text(F.col("raw_value"))).alias("payload"),
        *[F.when(good, F.col(c)).alias(c) for c in ("id", "user_id", "event_type", "event_time", "value")],
        F.when(good, F.lit("events")).otherwise(F.lit("dead_letters")).alias("route"),
    )


@sized_to_table("event_log")
def event_dead_letter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The events topic split into parsed events and dead letters; one
    streaming write routes each record to exactly one of two folders."""
    routed = classify_events(parse_event_payloads(_log_stream(spark, sf_dir)))
    landed = _sink_and_read(spark, routed, "event_dead_letter", partition_by=("route",))
    return landed.drop("route", "timestamp")


EVENT_DEAD_LETTER_SQL = "WITH " + PARSED_EVENT_LOG_SQL + """,
r AS (SELECT *, CASE WHEN NOT is_object THEN 'not_json'
    WHEN id IS NULL OR user_id IS NULL OR event_type IS NULL THEN 'missing_field'
    WHEN event_time IS NULL THEN 'bad_time' END AS reason FROM ev)
SELECT "partition", "offset", reason,
  CASE WHEN reason IS NOT NULL AND raw_value IS NOT NULL THEN coalesce(t, decode(raw_value)) END AS payload,
  CASE WHEN reason IS NULL THEN id END AS id, CASE WHEN reason IS NULL THEN user_id END AS user_id,
  CASE WHEN reason IS NULL THEN event_type END AS event_type, CASE WHEN reason IS NULL THEN event_time END AS event_time,
  CASE WHEN reason IS NULL THEN value END AS value
FROM r
"""


def late_event_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Events more than 10 minutes behind the event-time high mark of the
    log before them go to a side table; the rest to the main output."""
    log = read_table(spark, sf_dir, LOG, "topic", "partition", "offset", "timestamp", "key", "value")
    ev = parse_event_payloads(log).filter(F.col("is_object") & F.col("event_time").isNotNull())
    rows = ev.select("id", "user_id", "event_type", "event_time", "value", "partition", "offset", "timestamp")
    # One slice is sorted in one task: about 64 MB of input each.
    slices = max(spark.sparkContext.defaultParallelism, math.ceil(estimated_bytes(rows) / (64 * 1024 * 1024)))
    flagged = flag_late(rows, ["timestamp", "partition", "offset"], "event_time", 600, slices)
    out = os.path.join(new_run_dir(spark, "late_event_split"), "routed")
    flagged.write.mode("overwrite").partitionBy("is_late").parquet(out)
    return spark.read.schema(flagged.schema).parquet(out).select(*flagged.columns)


LATE_EVENT_SPLIT_SQL = "WITH " + PARSED_EVENT_LOG_SQL + """,
te AS (SELECT * FROM ev WHERE is_object AND event_time IS NOT NULL),
h AS (SELECT *, max(event_time) OVER (ORDER BY "timestamp", "partition", "offset"
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE TIES) AS high FROM te)
SELECT id, user_id, event_type, event_time, value, "partition", "offset", "timestamp",
  coalesce(event_time < high - INTERVAL 10 MINUTE, false) AS is_late
FROM h
"""


@sized_to_table("event_log")
def stream_event_dedupe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every event once, as it was first delivered: redelivered and re-landed copies are
    left out, also when they come in another batch."""
    landed = land_first_events(
        spark, _log_stream(spark, sf_dir), new_run_dir(spark, "stream_event_dedupe"), F.col("event_time").isNotNull()
    )
    events = spark.read.schema(FIRST_EVENTS).parquet(landed).filter("id is not null")
    return events.select("id", "user_id", "event_type", "event_time", "value")


STREAM_EVENT_DEDUPE_SQL = "WITH " + PARSED_EVENT_LOG_SQL + """
SELECT id, user_id, event_type, event_time, value FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") AS rn
  FROM ev WHERE is_object AND id IS NOT NULL AND event_time IS NOT NULL) WHERE rn = 1
"""


@sized_to_table("event_log")
def stream_preview_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A live preview of the parsed event stream that stops after 20 rows."""
    ev = parse_event_payloads(_log_stream(spark, sf_dir)).filter(F.col("is_object"))
    preview = ev.select("id", "user_id", "event_type", "value").limit(20)
    return _sink_and_read(spark, preview, "stream_preview_count")


def _profiles(spark: SparkSession, sf_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, sf_dir, "user_profiles", *cols)


@sized_to_table("event_log")
def stream_profile_enrichment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each parsed event enriched with the user's profile (left join to the
    static snapshot, broadcast after a size check)."""
    ev = parse_event_payloads(_log_stream(spark, sf_dir)).filter(F.col("is_object"))
    profiles = checked_broadcast(_profiles(spark, sf_dir, "user_id", "username", "country", "age"))
    enriched = ev.select("id", "user_id", "event_type", "event_time", "value").join(profiles, "user_id", "left")
    out = enriched.select("id", "user_id", "event_type", "event_time", "value", "username", "country", "age")
    return _sink_and_read(spark, out, "stream_profile_enrichment")


STREAM_PROFILE_ENRICHMENT_SQL = "WITH " + PARSED_EVENT_LOG_SQL + """
SELECT e.id, e.user_id, e.event_type, e.event_time, e.value, p.username, p.country, p.age
FROM ev e LEFT JOIN user_profiles p ON e.user_id = p.user_id WHERE e.is_object
"""


@sized_to_table("event_log")
def view_purchase_stream_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Purchases by the same user within the hour after a view. The log's events are
    landed once each; a stream-stream join over them keeps views and purchases until the
    watermark says that no partner can come."""
    run = new_run_dir(spark, "view_purchase_stream_join")
    known = F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    landed = land_first_events(spark, _log_stream(spark, sf_dir), run, known)
    once = spark.readStream.schema(FIRST_EVENTS).parquet(landed).withWatermark("event_time", LATENESS)
    # A purchase at most an hour after a view falls in the view's hour or the
    # next one. Joining on (user, hour) with each view in both of its hours
    # finds every pair exactly once and spreads a busy user's state over
    # hours instead of one task.
    hour = F.floor(F.unix_seconds(F.col("event_time")) / 3600)
    views = once.filter(F.col("event_type") == "view").select(
        F.col("user_id").alias("v_user"),
        F.col("id").alias("view_id"),
        F.col("event_time").alias("view_time"),
        F.explode(F.array(hour, hour + 1)).alias("v_hour"),
    )
    buys = once.filter(F.col("event_type") == "purchase").select(
        F.col("user_id").alias("p_user"),
        F.col("id").alias("purchase_id"),
        F.col("event_time").alias("purchase_time"),
        hour.alias("p_hour"),
    )
    cond = (
        (F.col("v_user") == F.col("p_user"))
        & (F.col("v_hour") == F.col("p_hour"))
        & (F.col("purchase_time") >= F.col("view_time"))
        & (F.col("purchase_time") <= F.col("view_time") + F.expr("INTERVAL 1 HOUR"))
    )
    joined = views.join(buys, cond, "inner").select(
        F.col("v_user").alias("user_id"), "view_id", "view_time", "purchase_id", "purchase_time"
    )
    return _sink_and_read(spark, joined, "view_purchase_stream_join")


VIEW_PURCHASE_STREAM_JOIN_SQL = "WITH " + PARSED_EVENT_LOG_SQL + """,
fe AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") AS rn
       FROM ev WHERE is_object AND id IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL) WHERE rn = 1)
SELECT v.user_id, v.id AS view_id, v.event_time AS view_time, p.id AS purchase_id, p.event_time AS purchase_time
FROM fe v JOIN fe p ON v.user_id = p.user_id AND p.event_time >= v.event_time AND p.event_time <= v.event_time + INTERVAL 1 HOUR
WHERE v.event_type = 'view' AND p.event_type = 'purchase'
"""


def watch_carts(spark: SparkSession, log: DataFrame, folder: str) -> DataFrame:
    """Run the log stream into ``folder`` and return all carts found abandoned so far.
    Another run on the same ``folder`` goes on where the last one stopped."""
    landed = land_first_events(spark, log, folder, F.col("user_id").isNotNull())
    carts = abandoned_carts_in(spark.readStream.schema(FIRST_EVENTS).parquet(landed))
    out = os.path.join(folder, "carts")
    drain(start_file_sink(carts, out, os.path.join(folder, "carts-checkpoint")))
    return spark.read.schema(carts.schema).parquet(out)


@sized_to_table("event_log")
def abandoned_carts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shopping carts left for more than an hour without a purchase, to remind their
    users."""
    return watch_carts(spark, _log_stream(spark, sf_dir), new_run_dir(spark, "abandoned_carts"))


ABANDONED_CARTS_SQL = "WITH " + PARSED_EVENT_LOG_SQL + """,
fe AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") AS rn
       FROM ev WHERE id IS NOT NULL AND user_id IS NOT NULL) WHERE rn = 1),
c AS (SELECT *, event_type = 'add_to_cart' AS adds FROM fe WHERE event_type IN ('add_to_cart', 'purchase')),
n AS (SELECT *, lag("timestamp") OVER w AS prev_ts, lag(adds) OVER w AS prev_adds,
        lead("timestamp") OVER w AS next_ts FROM c
      WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp", "partition", "offset")),
g AS (SELECT *, sum(CASE WHEN prev_adds AND "timestamp" <= prev_ts + INTERVAL 1 HOUR THEN 0 ELSE 1 END)
        OVER (PARTITION BY user_id ORDER BY "timestamp", "partition", "offset") AS cart FROM n WHERE adds),
t AS (SELECT user_id, min("timestamp") AS opened_at, max("timestamp") AS last_added_at, count(*) AS additions,
        arg_max(next_ts, ("timestamp", "partition", "offset")) AS next_ts,
        arg_max(next_ts IS NULL, ("timestamp", "partition", "offset")) AS is_last FROM g GROUP BY user_id, cart)
SELECT user_id, opened_at, last_added_at, additions FROM t
WHERE CASE WHEN is_last THEN (SELECT max("timestamp") FROM event_log WHERE topic = 'events') ELSE next_ts END
      > last_added_at + INTERVAL 1 HOUR
"""


RUNNING_STATE_SCHEMA = "user_id string, count long, total double"


@sized_to_table("event_log")
def per_user_running_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running count and total of event values per user, emitted with every
    event, with the per-user state kept across micro-batches.

    The state is a keyed table with the count and total of each user, of which a
    batch rewrites only the buckets of its users. Each micro-batch computes its own
    running values (hot users cut into slices, so no task holds a whole user), adds the
    state before it, and emits the rows to a folder named by the batch id. A replayed
    batch rewrites the same folders, and a restart goes on from the state, so nothing
    is lost or counted twice.
    """
    ev = parse_event_payloads(_log_stream(spark, sf_dir)).filter(F.col("is_object") & F.col("user_id").isNotNull())
    rows = ev.select("user_id", "id", "partition", "offset", "timestamp", "value")
    run = new_run_dir(spark, "per_user_running_total")
    state, out = os.path.join(run, "state"), os.path.join(run, "out")
    slices = int(spark.conf.get(SHUFFLE_PARTITIONS))

    def step(batch: DataFrame, batch_id: int) -> None:
        # Parsed once; the running values and the new state both read it.
        batch = materialize_once(batch, "per_user_running_total")
        added = batch.groupBy("user_id").agg(
            F.count(F.lit(1)).alias("count"), F.sum(F.coalesce(F.col("value"), F.lit(0.0))).alias("total")
        )

        def emit_and_add(prior: DataFrame, added: DataFrame) -> DataFrame:
            running = sliced_running_totals(batch, "user_id", ["timestamp", "partition", "offset"], "value", slices)
            emitted = running.join(prior, "user_id", "left").select(
                "user_id", "id", "partition", "offset", "timestamp", "value",
                (F.col("running_count") + F.coalesce(F.col("count"), F.lit(0))).alias("running_count"),
                (F.col("running_total") + F.coalesce(F.col("total"), F.lit(0.0))).alias("running_total"),
            )
            emitted.write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id:012d}"))
            return prior.unionByName(added).groupBy("user_id").agg(
                F.sum("count").cast("long").alias("count"), F.sum("total").alias("total")
            )

        bucketed_merge(spark, state, RUNNING_STATE_SCHEMA, "user_id", emit_and_add)(added, batch_id)

    drain(start_foreach_batch(rows, step, os.path.join(run, "checkpoint")))
    schema = (
        "user_id string, id string, partition int, offset long, timestamp timestamp, value double, "
        "running_count long, running_total double"
    )
    return spark.read.schema(schema).parquet(out).select(*[c.split()[0] for c in schema.split(", ")])


PER_USER_RUNNING_TOTAL_SQL = "WITH " + PARSED_EVENT_LOG_SQL + """
SELECT user_id, id, "partition", "offset", "timestamp", value,
  count(*) OVER w AS running_count, coalesce(sum(value) OVER w, 0.0) AS running_total
FROM ev WHERE is_object AND user_id IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp", "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


@sized_to_table("event_log")
def running_order_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-item order count and average price, updated continuously; each
    micro-batch stores the complete aggregate under its batch id."""
    parsed = parse_topic(_log_stream(spark, sf_dir), "orders", ORDER_SCHEMA)
    # Prices are summed as decimals so the mean does not depend on the order
    # in which partial sums meet.
    price = F.col("price").cast("decimal(38,10)")
    stats = parsed.groupBy("item").agg(
        F.count(F.lit(1)).alias("order_count"),
        (F.sum(price) / F.count(price)).cast("double").alias("avg_price"),
    )
    run = new_run_dir(spark, "running_order_stats")
    out = os.path.join(run, "state")
    drain(start_foreach_batch(stats, complete_snapshot(out), os.path.join(run, "checkpoint"), output_mode="complete"))
    return read_latest(spark, out, stats.schema)


RUNNING_ORDER_STATS_SQL = """
SELECT item, count(*) AS order_count, avg(price) AS avg_price FROM (
  SELECT json_extract_string(t, '$.item') AS item,
    CASE WHEN json_type(t, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(t, '$.price') AS DOUBLE) END AS price
  FROM (SELECT TRY(decode(value)) AS t FROM event_log WHERE topic = 'orders' AND value IS NOT NULL)
  WHERE coalesce(TRY(json_valid(t) AND json_type(t) = 'OBJECT'), false))
GROUP BY 1
"""


def _views(log: DataFrame) -> DataFrame:
    return parse_topic(log, "product-views", VIEW_SCHEMA).filter(F.col("event") == "view")


@sized_to_table("event_log")
def product_view_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Views per (user, product): each micro-batch appends its own partial
    counts to a results table (stateless, idempotent per batch id); the
    current counts are the sum of the appended partials."""
    views = _views(_log_stream(spark, sf_dir))
    run = new_run_dir(spark, "product_view_counts")
    results = os.path.join(run, "results")

    def append_partial(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy(F.col("user_id").alias("user"), "product").agg(F.count(F.lit(1)).alias("views"))
        append_batch(results)(partial, batch_id)

    drain(start_foreach_batch(views, append_partial, os.path.join(run, "checkpoint")))
    schema = "user string, product string, views long"
    partials = spark.read.schema(schema).parquet(results)
    return partials.groupBy("user", "product").agg(F.sum("views").cast("bigint").alias("views"))


_VIEWS_SQL = """
WITH v AS (
  SELECT json_extract_string(t, '$.user_id') AS user_id, json_extract_string(t, '$.product') AS product
  FROM (SELECT TRY(decode(value)) AS t FROM event_log WHERE topic = 'product-views')
  WHERE coalesce(TRY(json_valid(t) AND json_type(t) = 'OBJECT'), false) AND json_extract_string(t, '$.event') = 'view')
"""

PRODUCT_VIEW_COUNTS_SQL = _VIEWS_SQL + "SELECT user_id AS \"user\", product, count(*) AS views FROM v GROUP BY 1, 2"


def product_view_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """User-level view counts rolled up to product totals."""
    log = read_table(spark, sf_dir, LOG, "topic", "value")
    per_user = _views(log).groupBy("user_id", "product").agg(F.count(F.lit(1)).alias("views"))
    return per_user.groupBy("product").agg(F.sum("views").cast("bigint").alias("total_views"))


PRODUCT_VIEW_TOTALS_SQL = _VIEWS_SQL + "SELECT product, count(*) AS total_views FROM v GROUP BY 1"


def top_view_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 (user, product) pairs with the most views."""
    log = read_table(spark, sf_dir, LOG, "topic", "value")
    v = _views(log).filter(F.col("user_id").isNotNull() & F.col("product").isNotNull())
    counts = v.groupBy(F.col("user_id").alias("user"), "product").agg(F.count(F.lit(1)).alias("views"))
    order = [F.col("views").desc(), F.col("user").asc(), F.col("product").asc()]
    return top_k(counts, order, 10).select("rank", "user", "product", "views")


TOP_VIEW_PAIRS_SQL = _VIEWS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY views DESC, "user", product) AS INTEGER) AS rank, "user", product, views FROM (
  SELECT user_id AS "user", product, count(*) AS views FROM v WHERE user_id IS NOT NULL AND product IS NOT NULL GROUP BY 1, 2)
ORDER BY views DESC, "user", product LIMIT 10
"""


def _hourly(events: DataFrame) -> DataFrame:
    return events.groupBy(F.date_trunc("hour", "event_time").alias("hour_start"), "event_type").agg(
        F.count(F.lit(1)).alias("count")
    )


@sized_to_table("event_log")
def batch_speed_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hourly counts per event type served from the batch layer before the
    cutoff and from the streaming speed layer after it, as one view."""
    cutoff = F.to_timestamp(F.lit(RECONCILE_CUTOFF))
    batch_log = read_table(spark, sf_dir, LOG, "topic", "partition", "offset", "timestamp", "key", "value")
    batch_ev = parse_event_payloads(batch_log).filter(F.col("is_object") & (F.col("event_time") < cutoff))
    batch_view = _hourly(batch_ev).withColumn("source", F.lit("batch"))

    speed_ev = parse_event_payloads(_log_stream(spark, sf_dir)).filter(
        F.col("is_object") & (F.col("event_time") >= cutoff)
    )
    speed = _hourly(speed_ev)
    run = new_run_dir(spark, "batch_speed_reconcile")
    out = os.path.join(run, "speed")
    drain(start_foreach_batch(speed, complete_snapshot(out), os.path.join(run, "checkpoint"), output_mode="complete"))
    speed_view = read_latest(spark, out, speed.schema).withColumn("source", F.lit("speed"))
    return batch_view.unionByName(speed_view)


BATCH_SPEED_RECONCILE_SQL = "WITH " + PARSED_EVENT_LOG_SQL + """
SELECT date_trunc('hour', event_time) AS hour_start, event_type, count(*) AS count,
  CASE WHEN date_trunc('hour', event_time) < TIMESTAMP '2026-03-16 00:00:00' THEN 'batch' ELSE 'speed' END AS source
FROM ev WHERE is_object AND event_time IS NOT NULL GROUP BY 1, 2
"""


PROFILE_COLUMNS = ("username", "email", "age", "city")


@sized_to_table("profile_changes")
def stream_profile_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Captured profile changes merged micro-batch by micro-batch into a
    keyed cell table. A batch folds its changes into the cells of the buckets that
    its users are in and leaves the others alone; the fold ignores arrival order and
    repeated change ids, so replaying a batch changes nothing."""
    changes = stream_table(spark, sf_dir, "profile_changes").select(
        "user_id", "op", "seq", "commit_ts", "written", *PROFILE_COLUMNS
    )
    snap = read_table(spark, sf_dir, "user_profiles", "user_id", "username", "email", "age", "address").select(
        "user_id", "username", "email", "age", F.col("address.city").alias("city")
    )
    initial = fold_cells(snapshot_events(snap, "user_id", PROFILE_COLUMNS), "user_id", PROFILE_COLUMNS)
    cells_schema = initial.schema

    def merge(base: DataFrame, batch: DataFrame) -> DataFrame:
        events = cell_state_events(base, "user_id", PROFILE_COLUMNS).unionByName(
            change_events(batch, "user_id", PROFILE_COLUMNS)
        )
        return fold_cells(events, "user_id", PROFILE_COLUMNS)

    run = new_run_dir(spark, "stream_profile_upsert")
    table = os.path.join(run, "cells")
    drain(
        start_foreach_batch(
            changes, bucketed_merge(spark, table, cells_schema, "user_id", merge, initial), os.path.join(run, "checkpoint")
        )
    )
    cells = read_buckets(spark, table, cells_schema)
    types = {"username": "string", "email": "string", "age": "int", "city": "string"}
    return materialize(cells, "user_id", PROFILE_COLUMNS, types).select("user_id", *PROFILE_COLUMNS, "last_seq")


def summarise_clicks(spark: SparkSession, log: DataFrame, profiles: DataFrame, folder: str) -> DataFrame:
    """Run the log stream into ``folder`` and return the summary per user and day of
    all its valid events, also kept there by day.

    The stream writes each record once, valid ones by day and the others aside with
    payload and reason. Nothing expires, so an event counts however late it comes.
    The summary is taken from the written events: another run on the same
    ``folder`` goes on where the last one stopped and replaces the days.
    """
    parsed = parse_event_payloads(log)
    routed = classify_events(parsed, numeric_value=True).withColumn("dt", F.to_date("event_time"))
    out = os.path.join(folder, "records")
    drain(start_file_sink(routed, out, os.path.join(folder, "checkpoint"), partition_by=("route", "dt")))
    events = spark.read.schema(routed.schema).parquet(out).filter(F.col("route") == "events")
    columns = ["id", "user_id", "event_type", "event_time", "value"]
    days = first_in_log_order(events, "id", columns).groupBy("user_id", F.to_date("event_time").alias("dt")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("value_sum"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    summary = days.join(checked_broadcast(profiles.select("user_id", "country")), "user_id", "left")
    table = os.path.join(folder, "summary")
    write_partitioned(summary, table, ["dt"], mode="overwrite")
    return spark.read.schema(summary.schema).parquet(table).select(*summary.columns)


@sized_to_table("event_log")
def clickstream_daily_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Activity per user and day with the user's country, from the valid events of the
    stream, each id once; invalid records are set aside."""
    profiles = _profiles(spark, sf_dir, "user_id", "country")
    return summarise_clicks(spark, _log_stream(spark, sf_dir), profiles, new_run_dir(spark, "clickstream_daily_summary"))


CLICKSTREAM_DAILY_SUMMARY_SQL = "WITH " + PARSED_EVENT_LOG_SQL + """,
v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") AS rn
      FROM ev WHERE is_object AND id IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL
        AND event_time IS NOT NULL
        AND (value IS NOT NULL OR coalesce(json_type(t, '$.value'), 'NULL') = 'NULL')) WHERE rn = 1)
SELECT v.user_id, CAST(v.event_time AS DATE) AS dt, count(*) AS events,
  count(*) FILTER (WHERE v.event_type = 'purchase') AS purchases, coalesce(sum(v.value), 0.0) AS value_sum,
  min(v.event_time) AS first_event, max(v.event_time) AS last_event, any_value(p.country) AS country
FROM v LEFT JOIN user_profiles p ON v.user_id = p.user_id GROUP BY 1, 2
"""


RECORD = ["topic", "partition", "offset"]


def deliver_unread(spark: SparkSession, log: DataFrame, commits: DataFrame, folder: str) -> DataFrame:
    """Run the log stream into ``folder`` for every consumer group of ``commits``,
    each from its committed offsets on, and return all that the groups have got.

    Another run on the same ``folder`` goes on where the last one stopped. A record
    landed twice may be written twice, in different batches; it is returned once.
    """
    latest = F.max_by("committed_offset", F.struct("commit_ts", "committed_offset"))
    starts = materialize_once(commits.groupBy("group_id", "topic", "partition").agg(latest.alias("start")), "starts")
    subscribed = starts.groupBy("topic", "group_id").agg(
        F.map_from_entries(F.collect_list(F.struct("partition", "start"))).alias("starts")
    )
    unread = log.join(checked_broadcast(subscribed), "topic").filter(
        F.col("offset") >= F.coalesce(F.try_element_at("starts", F.col("partition")), F.col("offset"))
    )
    columns = ["group_id", *RECORD, "key", "value", "timestamp"]
    out = os.path.join(folder, "delivered")
    delivered = unread.select(*columns)
    drain(start_file_sink(delivered, out, os.path.join(folder, "checkpoint")))
    return spark.read.schema(delivered.schema).parquet(out).dropDuplicates(["group_id", *RECORD]).select(*columns)


@sized_to_table("event_log")
def consumer_catch_up(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The log records that each consumer group has not read yet."""
    commits = read_table(spark, sf_dir, "offset_commits", "group_id", "topic", "partition", "committed_offset", "commit_ts")
    return deliver_unread(spark, _log_stream(spark, sf_dir), commits, new_run_dir(spark, "consumer_catch_up"))


CONSUMER_CATCH_UP_SQL = """
WITH s AS (SELECT group_id, topic, "partition", arg_max(committed_offset, (commit_ts, committed_offset)) AS start
           FROM offset_commits GROUP BY ALL),
g AS (SELECT DISTINCT group_id, topic FROM s),
l AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM event_log)
SELECT g.group_id, l.topic, l."partition", l."offset", l.key, l.value, l."timestamp"
FROM l JOIN g ON g.topic = l.topic
LEFT JOIN s ON s.group_id = g.group_id AND s.topic = l.topic AND s."partition" = l."partition"
WHERE s.start IS NULL OR l."offset" >= s.start
"""
