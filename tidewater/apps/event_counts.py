"""Continuous windowed event counts.

Follows the landed event log as a stream, counts events per type in
event-time windows with a watermark, appends each closed window to Parquet,
and keeps running until SIGINT or SIGTERM, when it stops between
micro-batches. The checkpoint makes a restart resume where it stopped:

    python -m tidewater.apps.event_counts --input /landing --output /counts \
        --checkpoint /checkpoints/event_counts --trigger "30 seconds"
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tidewater.functions.events import parse_event_payloads
from tidewater.sources.tables import stream_table
from tidewater.streaming.sinks import run_until_signal, start_file_sink
from tidewater.streaming.windows import windowed_counts


def parse_args(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    p.add_argument("--input", required=True, help="folder receiving event_log.parquet files")
    p.add_argument("--output", required=True, help="Parquet folder for closed windows")
    p.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
    p.add_argument("--window", default="5 minutes")
    p.add_argument("--watermark", default="10 minutes")
    p.add_argument("--trigger", default="30 seconds", help="processing-time interval, or 'availableNow'")
    p.add_argument("--max-files-per-trigger", type=int, default=None)
    return p.parse_args(argv)


def main(argv=None) -> SparkSession:
    """Run the stream until it ends (available-now) or a stop signal arrives;
    returns the session so the caller decides when to stop it."""
    args = parse_args(argv)
    spark = SparkSession.builder.appName("tidewater-event-counts").getOrCreate()
    log = stream_table(spark, args.input, "event_log", args.max_files_per_trigger)
    events = parse_event_payloads(log).filter("is_object AND event_time IS NOT NULL")
    counts = windowed_counts(events, window=args.window, watermark=args.watermark)
    query = start_file_sink(counts, args.output, args.checkpoint, trigger=args.trigger, query_name="event_counts")
    if args.trigger == "availableNow":
        query.awaitTermination()
    else:
        run_until_signal(query)
    return spark


if __name__ == "__main__":
    main().stop()
