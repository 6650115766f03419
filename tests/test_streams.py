"""Stream semantics: a rerun from the same checkpoint adds nothing, a stream
over the whole table equals the batch form restricted to closed windows,
and replaying a micro-batch merge leaves the keyed table unchanged."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
import tempfile

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewater.functions.events import parse_event_payloads
from tidewater.plans import stream_jobs
from tidewater.plans.event_streams import run_windowed_counts
from tidewater.plans.profiles import PROFILE_COLUMNS
from tidewater.sources.files import write_partitioned
from tidewater.sources.tables import read_table, stream_table
from tidewater.streaming.carts import advance_carts
from tidewater.streaming.first_events import SCHEMA, land_first_events
from tidewater.streaming.routing import LOWEST, _with_prev_high
from tidewater.streaming.sinks import drain
from tidewater.streaming.tables import bucketed_merge, read_buckets
from tidewater.streaming.windows import windowed_counts
from tidewater.operators.changes import cell_state_events, change_events, fold_cells, materialize, snapshot_events


def _copy_log(src_folder: str, dst_folder: str, name: str) -> None:
    os.makedirs(dst_folder, exist_ok=True)
    shutil.copy(os.path.join(src_folder, "event_log.parquet"), os.path.join(dst_folder, name))


def test_rerun_from_checkpoint_adds_nothing(spark, small_dir):
    out = tempfile.mkdtemp(prefix="windowed-")
    q, schema = run_windowed_counts(spark, small_dir, out)
    drain(q)
    first = sorted(map(tuple, spark.read.schema(schema).parquet(os.path.join(out, "counts")).collect()))
    q, _ = run_windowed_counts(spark, small_dir, out)
    drain(q)
    second = sorted(map(tuple, spark.read.schema(schema).parquet(os.path.join(out, "counts")).collect()))
    assert first == second and first


def test_stream_equals_batch_on_closed_windows(spark, small_dir):
    out = tempfile.mkdtemp(prefix="windowed-")
    q, schema = run_windowed_counts(spark, small_dir, out)
    drain(q)
    streamed = sorted(map(tuple, spark.read.schema(schema).parquet(os.path.join(out, "counts")).collect()))
    ev = parse_event_payloads(read_table(spark, small_dir, "event_log")).filter(
        F.col("is_object") & F.col("event_time").isNotNull()
    )
    high = ev.agg(F.max("event_time")).first()[0]
    batch = windowed_counts(ev, watermark=None).filter(
        F.col("window_end") <= F.lit(high) - F.expr("INTERVAL 10 MINUTES")
    )
    assert streamed == sorted(map(tuple, batch.collect()))


def test_rerun_over_copied_landing_folder_is_stable(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="windowed-")
    _copy_log(small_dir, folder, "event_log.parquet")
    q, schema = run_windowed_counts(spark, folder, out)
    drain(q)
    before = spark.read.schema(schema).parquet(os.path.join(out, "counts")).count()
    q, _ = run_windowed_counts(spark, folder, out)
    drain(q)
    assert spark.read.schema(schema).parquet(os.path.join(out, "counts")).count() == before


def test_replayed_batch_merge_is_idempotent(spark, small_dir):
    snap = read_table(spark, small_dir, "user_profiles", "user_id", "username", "email", "age", "address").select(
        "user_id", "username", "email", "age", F.col("address.city").alias("city")
    )
    changes = read_table(spark, small_dir, "profile_changes", "user_id", "op", "seq", "commit_ts", "written", *PROFILE_COLUMNS)
    initial = fold_cells(snapshot_events(snap, "user_id", PROFILE_COLUMNS), "user_id", PROFILE_COLUMNS)

    def merge(base, batch):
        events = cell_state_events(base, "user_id", PROFILE_COLUMNS).unionByName(change_events(batch, "user_id", PROFILE_COLUMNS))
        return fold_cells(events, "user_id", PROFILE_COLUMNS)

    table = tempfile.mkdtemp(prefix="cells-")
    run = bucketed_merge(spark, table, initial.schema, "user_id", merge, initial, buckets=64)
    halves = changes.randomSplit([0.5, 0.5], seed=3)
    run(halves[0], 0)
    run(halves[1], 1)
    once = sorted(map(tuple, materialize(read_buckets(spark, table, initial.schema), "user_id", PROFILE_COLUMNS).collect()))
    run(halves[1], 1)
    again = sorted(map(tuple, materialize(read_buckets(spark, table, initial.schema), "user_id", PROFILE_COLUMNS).collect()))
    assert once == again

    def files():
        return set(read_buckets(spark, table, initial.schema).inputFiles())

    before = files()
    run(changes.filter(F.col("user_id") == changes.first().user_id), 2)
    assert len(before - files()) == len(files() - before) == 1 and len(before) > 30


def test_event_counts_application_one_shot(spark, small_dir):
    from tidewater.apps.event_counts import main

    run = tempfile.mkdtemp(prefix="app-")
    main(["--input", small_dir, "--output", os.path.join(run, "out"), "--checkpoint", os.path.join(run, "ck"),
          "--trigger", "availableNow"])
    lib_out = tempfile.mkdtemp(prefix="windowed-")
    q, schema = run_windowed_counts(spark, small_dir, lib_out)
    drain(q)
    app_rows = sorted(map(tuple, spark.read.schema(schema).parquet(os.path.join(run, "out")).collect()))
    lib_rows = sorted(map(tuple, spark.read.schema(schema).parquet(os.path.join(lib_out, "counts")).collect()))
    assert app_rows == lib_rows and app_rows


def test_daily_summary_is_the_same_in_one_batch_and_in_several(spark, small_dir, tmp_path):
    from tidewater.plans.stream_jobs import summarise_clicks
    from tidewater.sources.tables import read_table

    log = read_table(spark, small_dir, "event_log")
    profiles = read_table(spark, small_dir, "user_profiles")

    def run(name, *parts):
        source = str(tmp_path / name / "log")
        for part in parts:
            part.coalesce(1).write.mode("append").parquet(source)
            stream = spark.readStream.schema(log.schema).parquet(source)
            summary = summarise_clicks(spark, stream, profiles, str(tmp_path / name / "run"))
        return sorted((*r[:4], round(r[4], 9), *r[5:]) for r in summary.orderBy("user_id", "dt").select(
            "user_id", "dt", "events", "purchases", "value_sum", "first_event", "last_event").collect())

    # The newest third of the log comes first, the oldest last.
    bounds = log.select(F.percentile_approx(F.unix_micros("timestamp"), [0.33, 0.67])).first()[0]
    at = F.unix_micros("timestamp")
    thirds = [log.filter(at > bounds[1]), log.filter((at > bounds[0]) & (at <= bounds[1])), log.filter(at <= bounds[0])]
    assert run("several", *thirds) == run("one", log)


def _in_batches(spark, folder, parts, job):
    """``job(stream, folder)`` again after each of ``parts`` has arrived."""
    source = os.path.join(folder, "log")
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(source)
        result = job(spark.readStream.schema(part.schema).parquet(source), os.path.join(folder, "run"))
    return result


def test_first_delivery_of_an_event_counts_over_batches_and_restarts(spark, tmp_path):
    # Made-up events; every delivery of an id has another value.
    deliveries = [("a", 3, 1.0), ("a", 1, 2.0), ("b", 2, 3.0), ("a", 60, 4.0), ("b", 61, 5.0), ("c", 62, 6.0), ("c", 120, 7.0), ("a", 5000, 8.0)]
    log = spark.createDataFrame(
        [(None, json.dumps({"id": i, "value": v}).encode(), "events", 0, m, dt.datetime(2026, 3, 5) + dt.timedelta(minutes=m)) for i, m, v in deliveries],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )

    def landed(stream, folder):
        return spark.read.schema(SCHEMA).parquet(land_first_events(spark, stream, folder, F.lit(True)))

    parts = [log.filter(f"offset between {a} and {b}") for a, b in ((0, 9), (10, 99), (100, 999), (1000, 9999))]
    found = _in_batches(spark, str(tmp_path), parts, landed)
    # The last delivery comes days later, so it is another event.
    assert sorted((r.id, r.value) for r in found.filter("id is not null").collect()) == [("a", 2.0), ("a", 8.0), ("b", 3.0), ("c", 6.0)]
    assert found.filter("id is null").count() == 4


def test_abandoned_carts_do_not_depend_on_the_batches(spark, small_dir, tmp_path):
    log = read_table(spark, small_dir, "event_log")
    bounds = log.select(F.percentile_approx(F.unix_micros("timestamp"), [0.2, 0.21, 0.7])).first()[0]
    at = F.unix_micros("timestamp")
    parts = [log.filter((at > low) & (at <= high)) for low, high in zip([0, *bounds], [*bounds, 2**62], strict=True)]

    def carts(stream, folder):
        return sorted(map(tuple, stream_jobs.watch_carts(spark, stream, folder).collect()))

    several = _in_batches(spark, str(tmp_path / "several"), parts, carts)
    assert several == _in_batches(spark, str(tmp_path / "one"), [log], carts) and several


def test_carts_at_the_limit():
    def carts(*rows):
        return pd.DataFrame(rows, columns=["user", "opened", "at", "additions"])

    events = carts(("u", 20, 20, 0), ("v", 21, 21, 0), ("w", 5, 5, 1), ("w", 15, 15, 1), ("x", 14, 14, 1)).assign(partition=0, offset=0)
    gone, still_open = advance_carts(carts(("u", 3, 10, 2), ("v", 4, 10, 1), ("y", 1, 14, 3)), events, clock=25, limit=10)
    assert gone.to_numpy().tolist() == [["v", 4, 10, 1], ["x", 14, 14, 1], ["y", 1, 14, 3]]
    assert still_open.to_numpy().tolist() == [["w", 5, 15, 2]]


def test_state_partitions_follow_input_within_bounds(spark):
    from tidewater.streaming.sinks import shuffle_partitions, state_partitions

    before = spark.conf.get("spark.sql.shuffle.partitions")
    parallelism = spark.sparkContext.defaultParallelism
    with shuffle_partitions(spark, 200):
        assert state_partitions(spark, 0) == parallelism
        assert state_partitions(spark, 100 * 64 * 1024 * 1024) == 100
        assert state_partitions(spark, 1000 * 64 * 1024 * 1024) == 1000
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


@pytest.mark.parametrize(
    "job", [stream_jobs.raw_log_landing, stream_jobs.event_dead_letter, stream_jobs.product_view_counts, stream_jobs.stream_event_dedupe]
)
def test_table_of_several_files_gives_the_same_rows(job, spark, small_dir):
    folder = tempfile.mkdtemp(prefix="landing-")
    for name in os.listdir(small_dir):
        table = spark.read.parquet(os.path.join(small_dir, name))
        if name in ("event_log.parquet", "user_profiles.parquet"):
            table.repartition(4).write.parquet(os.path.join(folder, name))
    one, several = (sorted(map(repr, job(spark, d).collect())) for d in (small_dir, folder))
    assert one == several and one


@pytest.mark.parametrize("layout", ["file", "folder"])
def test_files_that_arrive_later_are_read_once(layout, spark, small_dir):
    folder = tempfile.mkdtemp(prefix="landing-")
    within = os.path.join(folder, "event_log.parquet") if layout == "folder" else folder
    out, checkpoint = tempfile.mkdtemp(prefix="landed-"), tempfile.mkdtemp(prefix="checkpoint-")
    counts = []
    for name in ("event_log.parquet", "event_log-2.parquet"):
        _copy_log(small_dir, within, name if layout == "file" else f"part-{len(counts)}.parquet")
        stream = stream_table(spark, folder, "event_log").writeStream.trigger(availableNow=True)
        stream.option("checkpointLocation", checkpoint).option("path", out).format("parquet").start().awaitTermination()
        counts.append(spark.read.parquet(out).count())
    assert counts[0] > 0 and counts[1] == 2 * counts[0]


def test_large_partition_is_written_by_several_tasks(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="partitioned-"), "t")
    rows = spark.range(200_000).selectExpr("id", "uuid() AS u", "1 AS p")
    previous = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        write_partitioned(rows, out, ["p"])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", previous)
    assert len(spark.read.parquet(out).inputFiles()) > 1


def test_high_mark_is_carried_from_batch_to_batch():
    times, order, read = [5, 9, 7, 20, 8, 30], [1, 2, 2, 2, 3, 4], []

    def batches():
        for start in range(0, 6, 2):
            read.append(start)
            yield pa.RecordBatch.from_pydict({"o": order[start : start + 2], "t": times[start : start + 2]})

    found = _with_prev_high(["o"], "t")(batches())
    high = next(found)["_prev_high"].to_pylist()
    assert read == [0]
    assert high + [h for batch in found for h in batch["_prev_high"].to_pylist()] == [LOWEST, 5, 5, 5, 20, 20]
