"""Jobs whose results are checked against a plain walk over the same rows, and the
load, delivery and text-export steps that leave files behind."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import _norm, duck_connect, spark_rows
from tidewater.operators.asof import as_of_join
from tidewater.plans import profiles
from tidewater.plans.stream_jobs import deliver_unread
from tidewater.plans.text_exports import join_customer_orders, write_records

COLUMNS = ("username", "email", "age", "city")


def walk_history(con) -> list[tuple]:
    """Versions of every profile, found by applying one change after the other."""
    current, versions, done, out = {}, {}, set(), []
    for user, *values in con.execute("SELECT user_id, username, email, age, address.city FROM user_profiles").fetchall():
        current[user], versions[user] = (1, values, None), 1
    changes = con.execute(
        "SELECT change_id, user_id, op, commit_ts, written, username, email, age, city FROM profile_changes ORDER BY seq, change_id"
    ).fetchall()
    for change_id, user, op, at, written, *new in changes:
        if change_id in done:
            continue
        done.add(change_id)
        version, values, since = current.get(user, (None, [None] * 4, None))
        if op == "D":
            if current.pop(user, None):
                out.append((user, version, *values, since, at))
            continue
        merged = [n if c in written else v for c, n, v in zip(COLUMNS, new, values)]
        if version and merged == values:
            continue
        if version:
            out.append((user, version, *values, since, at))
        versions[user] = versions.get(user, 0) + 1
        current[user] = (versions[user], merged, at)
    out += [(user, version, *values, since, None) for user, (version, values, since) in current.items()]
    return sorted((tuple(_norm(v) for v in row) for row in out), key=repr)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_profile_history_matches_a_walk_over_the_changes(spark, folder, request):
    path = request.getfixturevalue(folder)
    history = profiles.profile_history(spark, path)
    assert spark_rows(history) == walk_history(duck_connect(path))
    state = profiles.apply_profile_changes(spark, path).select("user_id", *COLUMNS)
    assert spark_rows(history.filter("valid_to IS NULL").select("user_id", *COLUMNS)) == spark_rows(state)


def test_login_diff_tells_renamed_from_new(spark, sf_dir):
    old = {r.user_id: r for r in profiles.profile_snapshot(spark, sf_dir).collect() if r.username is not None}
    new = {r.user_id: r for r in profiles.current_profiles(spark, sf_dir).collect() if r.username is not None}
    want = []
    for user in old.keys() | new.keys():
        a, b = old.get(user), new.get(user)
        if a is None:
            want.append((user, "+", b.username, None))
        elif b is None:
            want.append((user, "-", a.username, None))
        elif a.username != b.username:
            want.append((user, "R", a.username, b.username))
        elif any(a[c] != b[c] for c in COLUMNS):
            want.append((user, "M", a.username, None))
    assert spark_rows(profiles.login_directory_diff(spark, sf_dir)) == sorted(want, key=repr)


def test_catch_up_goes_on_after_a_restart(spark, tmp_path):
    at = dt.datetime(2026, 3, 2)
    schema = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp"
    commits = spark.createDataFrame(
        [("g", "t", 0, 5, at), ("g", "t", 0, 2, at - dt.timedelta(1)), ("h", "t", 1, 9, at)],
        "group_id string, topic string, partition int, committed_offset long, commit_ts timestamp",
    )
    log, folder = str(tmp_path / "log"), str(tmp_path / "run")

    def land(*records):
        spark.createDataFrame([(t, p, o, None, b"v", at) for t, p, o in records], schema).write.mode("append").parquet(log)
        got = deliver_unread(spark, spark.readStream.schema(schema).parquet(log), commits, folder)
        return sorted((r.group_id, r.partition, r.offset) for r in got.collect())

    first = land(("t", 0, 4), ("t", 0, 5), ("t", 0, 5), ("t", 1, 1), ("other", 0, 7))
    assert first == [("g", 0, 5), ("g", 1, 1), ("h", 0, 4), ("h", 0, 5)]
    assert land(("t", 0, 5), ("t", 1, 9)) == sorted([*first, ("g", 1, 9), ("h", 1, 9)])


def test_text_exports_keep_names_exactly(spark, tmp_path):
    # Made-up names with everything that delimited text can trip over.
    names = ["a,b", 'say "x"', "two\nlines", "cr\rlf\r\n", "  outer  ", "\\", '\\"', "", None, "Ünï", '"', "NULL", "#1"]
    customers = spark.createDataFrame(list(enumerate(names)), "ID long, Name string")
    orders = spark.createDataFrame([(i, i / 3) for i in range(len(names))] * 2 + [(None, 1.0), (99, 2.0), (0, None)], "ID long, Amount double")
    paths = [str(tmp_path / n) for n in ("customers", "orders", "joined")]
    write_records(customers, paths[0])
    write_records(orders, paths[1])
    got = join_customer_orders(spark, *paths)
    want = orders.join(customers.withColumn("Name", F.nullif("Name", F.lit(""))), "ID").select("ID", "Name", "Amount")
    assert spark_rows(got) == spark_rows(want)


def test_as_of_join_at_borders_and_for_a_busy_key(spark):
    day = [dt.datetime(2026, 3, d) for d in range(1, 30)]
    versions = [("a", 1, None, day[5]), ("a", 2, day[5], day[5]), ("a", 3, day[5], day[8]), ("a", 4, day[9], None), ("b", 1, day[3], None)]
    versions = spark.createDataFrame(versions, "k string, n int, since timestamp, until timestamp")
    facts = [("a", day[i % 12], i) for i in range(3000)] + [("b", day[2], -1), ("b", day[3], -2), ("c", day[3], -3), ("a", None, -4)]
    facts = spark.createDataFrame(facts, "k string, at timestamp, i int").repartition(7)
    got = {r.i: r.held.n for r in as_of_join(facts, versions, "k", "at", "since", "until", "n").collect()}
    assert got == {-2: 1} | {i: 1 if i % 12 < 5 else 3 if i % 12 < 8 else 4 for i in range(3000) if i % 12 != 8}
