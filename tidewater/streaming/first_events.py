"""Each event of a log once: its first delivery, in batches and across them.

What has been written is the memory: a batch takes the first row of each of its ids and
leaves out ids that earlier batches wrote. Only recent rows are looked up, because
redeliveries reach the log soon after the original, so the look-up doesn't grow with the
archive.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.events import first_in_log_order, parse_event_payloads
from tidewater.streaming.sinks import drain, start_foreach_batch
from tidewater.streaming.tables import append_batch, appended_before

#: An event that comes again later than this counts as another one.
REDELIVERED_WITHIN = "1 day"
SCHEMA = (
    "id string, user_id string, event_type string, event_time timestamp, value double, "
    "timestamp timestamp, partition int, offset long"
)
_COLUMNS = [field.split()[0] for field in SCHEMA.split(", ")]


def land_first_events(
    spark: SparkSession, log: DataFrame, folder: str, valid: Column, within: str = REDELIVERED_WITHIN
) -> str:
    """Run the log stream into ``folder`` and return the path of its events there, with
    the columns of ``SCHEMA``.

    Of the ``valid`` parsed records with an id, the first in log order of each id is
    written. Every batch also adds a row without an id that has the latest log time
    of all its records, so that readers know how far the log has come. Another run on
    the same ``folder`` goes on where the last one stopped, and a batch that runs again
    replaces what it wrote.
    """
    events = os.path.join(folder, "events")
    parsed = parse_event_payloads(log).select(*_COLUMNS, (valid & F.col("id").isNotNull()).alias("valid"))

    def land(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter("valid")
        start, end = batch.agg(F.min("timestamp"), F.max("timestamp")).first()
        if end is None:
            return
        recent = appended_before(spark, events, SCHEMA, batch_id).filter(F.col("timestamp") >= F.lit(start) - F.expr(f"INTERVAL {within}"))
        firsts = first_in_log_order(rows, "id", _COLUMNS).join(recent.select("id"), "id", "left_anti")
        clock = spark.createDataFrame([(end,)], "timestamp timestamp")
        append_batch(events)(firsts.unionByName(clock, allowMissingColumns=True).select(_COLUMNS), batch_id)

    drain(start_foreach_batch(parsed, land, os.path.join(folder, "events-checkpoint")))
    return events
