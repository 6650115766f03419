"""Streaming jobs over the ``events`` topic of the landed log.

Each job reads the log folder as a file stream from the earliest file,
runs to the end of the available input (``availableNow``), commits its
output through a checkpointed sink, and returns the sink read back as a
batch DataFrame. Rerunning with the same checkpoint resumes where the last
run stopped, so nothing is lost or written twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.events import parse_event_payloads
from tidewater.plans.event_sql import PARSED_EVENT_LOG_SQL
from tidewater.session import new_run_dir
from tidewater.sources.tables import stream_table
from tidewater.streaming.sinks import drain, sized_to_table, start_file_sink
from tidewater.streaming.windows import sliding_counts, windowed_counts


def timed_events(log_stream: DataFrame) -> DataFrame:
    """Event records that are JSON objects with a parseable UTC event time."""
    return parse_event_payloads(log_stream).filter(
        F.col("is_object") & F.col("event_time").isNotNull()
    )


def run_windowed_counts(
    spark: SparkSession,
    log_folder: str,
    out_dir: str,
    window: str = "5 minutes",
    slide: str | None = None,
    watermark: str = "10 minutes",
    trigger: str | None = "availableNow",
):
    """Count events per type in event-time windows and append each window to
    Parquet once the watermark closes it. Returns the started query."""
    events = timed_events(stream_table(spark, log_folder, "event_log"))
    counts = windowed_counts(events, window=window, slide=slide, watermark=watermark)
    return start_file_sink(
        counts,
        path=os.path.join(out_dir, "counts"),
        checkpoint=os.path.join(out_dir, "checkpoint"),
        trigger=trigger,
    ), counts.schema


@sized_to_table("event_log")
def windowed_event_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flagship: 5-minute tumbling counts per event type, 10-minute watermark,
    closed windows appended to Parquet."""
    out = new_run_dir(spark, "windowed_event_counts")
    query, schema = run_windowed_counts(spark, sf_dir, out)
    drain(query)
    return spark.read.schema(schema).parquet(os.path.join(out, "counts"))


@sized_to_table("event_log")
def sliding_event_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """10-minute windows sliding every 5 minutes, 10-minute watermark."""
    out = new_run_dir(spark, "sliding_event_counts")
    events = timed_events(stream_table(spark, sf_dir, "event_log"))
    counts = sliding_counts(events, window="10 minutes", slide="5 minutes", watermark="10 minutes")
    drain(
        start_file_sink(
            counts,
            path=os.path.join(out, "counts"),
            checkpoint=os.path.join(out, "checkpoint"),
        )
    )
    return spark.read.schema(counts.schema).parquet(os.path.join(out, "counts"))


WINDOWED_EVENT_COUNTS_SQL = "WITH " + PARSED_EVENT_LOG_SQL + """,
te AS (SELECT * FROM ev WHERE is_object AND event_time IS NOT NULL),
c AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
         time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
         event_type, count(*) AS count
  FROM te GROUP BY ALL
)
SELECT * FROM c WHERE window_end <= (SELECT max(event_time) FROM te) - INTERVAL 10 MINUTE
"""

SLIDING_EVENT_COUNTS_SQL = "WITH " + PARSED_EVENT_LOG_SQL + """,
te AS (SELECT * FROM ev WHERE is_object AND event_time IS NOT NULL),
w AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS b, event_type FROM te
  UNION ALL
  SELECT time_bucket(INTERVAL 5 MINUTE, event_time) - INTERVAL 5 MINUTE AS b, event_type FROM te
),
c AS (
  SELECT b AS window_start, b + INTERVAL 10 MINUTE AS window_end, event_type, count(*) AS count
  FROM w GROUP BY ALL
)
SELECT * FROM c WHERE window_end <= (SELECT max(event_time) FROM te) - INTERVAL 10 MINUTE
"""
