"""Event-time window aggregates that run unchanged on batch and streaming input.

On a stream the watermark bounds state: a window is emitted once, in append
mode, when the watermark (greatest event time seen minus the allowed delay)
passes its end, and its state is then dropped. On a batch the watermark is a
no-op and every window is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def windowed_counts(
    events: DataFrame,
    time_col: str = "event_time",
    key: str = "event_type",
    window: str = "5 minutes",
    slide: str | None = None,
    watermark: str | None = "10 minutes",
) -> DataFrame:
    """Count rows per ``key`` per tumbling (or, with ``slide``, hopping)
    event-time window aligned to the epoch.

    Returns ``window_start, window_end, <key>, count``. The aggregate is
    partial before the shuffle, so each task sends one row per window and
    key, whatever the skew of the key.
    """
    if watermark:
        events = events.withWatermark(time_col, watermark)
    win = F.window(time_col, window, slide) if slide else F.window(time_col, window)
    return (
        events.groupBy(win.alias("window"), F.col(key))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            F.col(key),
            F.col("count"),
        )
    )


def sliding_counts(
    events: DataFrame,
    time_col: str = "event_time",
    key: str = "event_type",
    window: str = "10 minutes",
    slide: str = "5 minutes",
    watermark: str | None = "10 minutes",
) -> DataFrame:
    """Overlapping windows: each row falls in ``window / slide`` windows."""
    return windowed_counts(events, time_col, key, window, slide, watermark)

