"""Starting, draining and stopping streaming queries.

Sinks always carry a checkpoint so that a restart resumes from the last
committed offsets: the file sink commits each micro-batch atomically through
its metadata log, which makes Parquet appends exactly-once.
"""

from __future__ import annotations

import functools
import math
import signal
import threading
from collections.abc import Callable, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.joins import estimated_bytes
from tidewater.sources.tables import table_path


def _trigger(writer, trigger: str | None):
    if trigger is None or trigger == "availableNow":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def start_file_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    output_mode: str = "append",
    partition_by: Sequence[str] = (),
    trigger: str | None = "availableNow",
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a checkpointed file sink (Parquet, JSON, CSV or text)."""
    writer = (
        stream.writeStream.format(fmt)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, trigger).start()


def start_foreach_batch(
    stream: DataFrame,
    fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    trigger: str | None = "availableNow",
) -> StreamingQuery:
    """Start a checkpointed ``foreachBatch`` query; ``fn`` must be idempotent
    per ``batch_id`` because a batch can be replayed after a failure."""
    writer = (
        stream.writeStream.foreachBatch(fn)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
    )
    return _trigger(writer, trigger).start()


def drain(query: StreamingQuery) -> StreamingQuery:
    """Wait for a one-shot (available-now) query to finish; re-raise its error."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


def run_until_signal(query: StreamingQuery, signals=(signal.SIGINT, signal.SIGTERM)) -> None:
    """Keep a continuous query running until SIGINT or SIGTERM, then stop it
    between micro-batches so the checkpoint stays consistent."""
    stop = threading.Event()

    def _handler(signum, frame):
        stop.set()

    previous = {s: signal.signal(s, _handler) for s in signals}
    try:
        while query.isActive and not stop.is_set():
            stop.wait(1.0)
    finally:
        if query.isActive:
            query.stop()
        for s, h in previous.items():
            signal.signal(s, h)


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def state_partitions(spark, input_bytes: int, bytes_per_partition: int = 64 * 1024 * 1024) -> int:
    """Shuffle (and state-store) partitions for a stream over ``input_bytes``:
    about one per ``bytes_per_partition`` and at least the default parallelism,
    whatever the session's own setting. Streaming queries keep this number for
    life (it is stored in the checkpoint) and get no adaptive coalescing."""
    return max(1, spark.sparkContext.defaultParallelism, math.ceil(input_bytes / bytes_per_partition))


@contextmanager
def shuffle_partitions(spark, n: int):
    """Run a block with ``spark.sql.shuffle.partitions`` set to ``n``."""
    previous = spark.conf.get(SHUFFLE_PARTITIONS, None)
    spark.conf.set(SHUFFLE_PARTITIONS, str(n))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(SHUFFLE_PARTITIONS)
        else:
            spark.conf.set(SHUFFLE_PARTITIONS, previous)


def sized_to_table(table: str):
    """Decorate a stream job ``job(spark, folder)`` so that the queries it
    starts get state partitions sized to ``<folder>/<table>.parquet``."""

    def wrap(job):
        @functools.wraps(job)
        def run(spark, folder: str):
            size = estimated_bytes(spark.read.parquet(table_path(folder, table)))
            with shuffle_partitions(spark, state_partitions(spark, size)):
                return job(spark, folder)

        return run

    return wrap
