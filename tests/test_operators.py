"""Operators on small rows built here, including odd ones (NULLs, repeats,
ties, bad encodings). All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tidewater.functions.avro_codec import decode_record, encode_record, parse_schema, resolve
from tidewater.functions.delimited import split_fields
from tidewater.operators.avro import frame_header
from tidewater.plans.filings import decimal_number
from tidewater.functions.events import (
    EVENT_SCHEMA,
    ORDER_SCHEMA,
    VIEW_SCHEMA,
    parse_event_payloads,
    parse_topic,
    parse_utc_time,
)
from tidewater.functions.text import fold_case, tokens
from tidewater.operators.changes import apply_changes, snapshot_diff
from tidewater.operators.joins import salted_join
from tidewater.operators.logs import compact_log, parse_keyed_lines
from tidewater.streaming.routing import flag_late

UTC = dt.timezone.utc


def test_event_time_shapes(spark):
    df = spark.createDataFrame(
        [
            ("2026-03-05T10:00:00Z",),
            ("2026-03-05T10:00:00.123Z",),
            ("2026-03-05T10:00:00.123456+00:00",),
            ("2026-03-05 10:00:00",),
            ("2026-03-05T10:00:00+02:00",),
            ("2026-03-05T10:00:00",),
            ("2026-02-30T10:00:00Z",),
            ("unknown",),
            ("",),
            (None,),
        ],
        "t string",
    )
    got = [r[0] for r in df.select(parse_utc_time(F.col("t"))).collect()]
    base = dt.datetime(2026, 3, 5, 10, 0, 0)
    assert got[:4] == [
        base,
        base.replace(microsecond=123000),
        base.replace(microsecond=123456),
        base,
    ]
    assert got[4:] == [None] * 6


def test_payload_validity(spark):
    rows = [
        (b'{"id":"a","user_id":"u","event_type":"view","event_time":"2026-03-05T10:00:00Z","value":0.5}',),
        (b'{"id":"b"',),
        (b"null",),
        (b"[1,2]",),
        (b"\xff\xfe{}",),
        (b"",),
        (None,),
        (b'{"user_id":"u","value":null,"source":"x"}',),
        (b'{"id":"a"} trailing',),
        (b"{'id':'a'}",),
        (b'{"id":"a"},{"id":"b"}',),
        (b'{"id":"a","id":"b","value":"abc"}',),
    ]
    log = spark.createDataFrame(
        [(r[0], "events", 0, i, dt.datetime(2026, 3, 5, tzinfo=UTC), None) for i, r in enumerate(rows)],
        "value binary, topic string, partition int, offset long, timestamp timestamp, key binary",
    )
    got = parse_event_payloads(log).orderBy("offset").select("is_object", "id", "value", "has_value").collect()
    assert [r["is_object"] for r in got] == [True, *[False] * 6, True, False, False, False, True]
    assert got[11]["id"] == "a" and got[11]["value"] is None and got[11]["has_value"] and not got[7]["has_value"]
    assert got[0]["id"] == "a" and got[0]["value"] == 0.5
    assert got[7]["id"] is None and got[7]["value"] is None


@pytest.mark.parametrize(
    "topic, schema, good, bad",
    [
        ("events", EVENT_SCHEMA, {"id": "a", "value": 0.12345678901234567}, {"id": 5, "user_id": {"x": 1}, "value": "12"}),
        ("events", EVENT_SCHEMA, {"user_id": "5", "value": 3}, {"event_type": ["view"], "event_time": True, "value": "NaN"}),
        ("orders", ORDER_SCHEMA, {"order_id": 7, "item": "tea", "price": 2.5}, {"order_id": "7", "item": 1, "price": "2.5"}),
        ("product-views", VIEW_SCHEMA, {"user_id": "u", "event": "view"}, {"user_id": 1, "product": 2.0, "event": None}),
    ],
)
def test_topics_are_read_by_their_declared_types(topic, schema, good, bad, spark):
    texts = [json.dumps(good), json.dumps(bad), json.dumps(good) + " x", str(good), '{"value": NaN}', "null", "[{}]"]
    log = spark.createDataFrame([(topic, i, t.encode()) for i, t in enumerate(texts)], "topic string, offset long, value binary")
    rows = {r.offset: r.asDict() for r in parse_topic(log, topic, schema, "offset").collect()}
    # Text after the object, single quotes and bare NaN are no JSON.
    assert set(rows) == {0, 1}
    assert {k: v for k, v in rows[0].items() if v is not None} == {"offset": 0, **good}
    assert {k for k, v in rows[1].items() if v is not None} == {"offset"}


def test_split_fields_quotes_and_widths(spark):
    df = spark.createDataFrame(
        [('a,"b, c",d',), ('"x ""q"" y",,z',), ("",), ("one",), ('1,"",3',)], "line string"
    )
    got = [r[0] for r in df.select(split_fields(F.col("line"))).collect()]
    assert got == [["a", "b, c", "d"], ['x "q" y', "", "z"], [""], ["one"], ["1", "", "3"]]


def test_tokens_and_case_folding(spark):
    df = spark.createDataFrame([("  ΟΔΟΣ\tHello world\n\nend  ",)], "t string")
    toks = df.select(tokens(F.col("t"))).first()[0]
    assert toks == ["ΟΔΟΣ", "Hello world", "end"]
    assert df.select(fold_case(F.lit("ΟΔΟΣ"))).first()[0] == "οδοσ"


def test_keyed_line_split(spark):
    df = spark.createDataFrame([("k:v",), ("k:v:w",), (":v",), ("plain",), ("",), (None,)], "t string")
    key, value = parse_keyed_lines(F.col("t"))
    got = [tuple(r) for r in df.select(key, value).collect()]
    assert got == [("k", "v"), ("k", "v:w"), ("", "v"), (None, "plain"), (None, ""), (None, None)]


def test_compaction_keeps_latest_and_drops_tombstones(spark):
    log = spark.createDataFrame(
        [(b"a", b"1", 0), (b"b", b"2", 1), (b"a", b"3", 2), (b"b", None, 3), (b"a", b"3", 2), (None, b"x", 4)],
        "key binary, value binary, offset long",
    ).withColumn("topic", F.lit("t")).withColumn("partition", F.lit(0)).withColumn(
        "timestamp", F.current_timestamp()
    )
    got = [(bytes(r["key"]), bytes(r["value"]), r["offset"]) for r in compact_log(log).collect()]
    assert got == [(b"a", b"3", 2)]


def _changes_rows():
    ts = dt.datetime(2026, 3, 1, tzinfo=UTC)

    def mk(cid, u, op, seq, w, **v):
        return (cid, u, op, seq, ts + dt.timedelta(hours=seq), v.get("username"), v.get("email"), v.get("age"), v.get("city"), w)

    return [
        mk(1, "u1", "U", 1, ["email"], email=None),
        mk(2, "u1", "U", 2, ["age"], age=41),
        mk(3, "u2", "D", 3, []),
        mk(4, "u2", "I", 4, ["username", "email", "age", "city"], username="new2", email="e2", age=5, city="c2"),
        mk(5, "u3", "U", 5, ["city"], city="c3"),
        mk(6, "u4", "D", 6, []),
        mk(7, "u1", "D", 7, []),
        mk(8, "u1", "U", 8, ["username"], username="back"),
    ]


def test_change_application_is_order_free_and_idempotent(spark):
    snap = spark.createDataFrame(
        [("u1", "a", "a@x", 40, "c"), ("u2", "b", "b@x", 30, "d"), ("u4", "z", None, None, None)],
        "user_id string, username string, email string, age int, city string",
    )
    schema = (
        "change_id long, user_id string, op string, seq long, commit_ts timestamp, username string, "
        "email string, age int, city string, written array<string>"
    )
    rows = _changes_rows()
    want = None
    for perm in [rows, list(reversed(rows)), rows + rows[:3]]:
        ch = spark.createDataFrame(perm, schema)
        got = sorted(tuple(r) for r in apply_changes(snap, ch, "user_id", ["username", "email", "age", "city"]).select(
            "user_id", "username", "email", "age", "city", "last_seq").collect())
        want = want or got
        assert got == want
    assert want == [
        ("u1", "back", None, None, None, 8),
        ("u2", "new2", "e2", 5, "c2", 4),
        ("u3", None, None, None, "c3", 5),
    ]


def test_snapshot_diff_marks(spark):
    old = spark.createDataFrame([("a", 1), ("b", 2), ("c", None)], "k string, v int")
    new = spark.createDataFrame([("a", 1), ("c", 3), ("d", 4)], "k string, v int")
    got = sorted((r["k"], r["mark"], r["changed"]) for r in snapshot_diff(old, new, "k", ["v"]).collect())
    assert got == [("b", "-", []), ("c", "M", ["v"]), ("d", "+", [])]


def test_salted_join_equals_plain_join(spark):
    rnd = random.Random(7)
    big = spark.createDataFrame(
        [(f"e{i}", "hot" if rnd.random() < 0.4 else f"u{rnd.randrange(20)}") for i in range(2000)] + [("x", None)],
        "id string, user_id string",
    )
    other = spark.createDataFrame([(f"u{i}", i) for i in range(15)] + [("hot", 99)], "user_id string, n int")
    plain = sorted(tuple(r) for r in big.join(other, "user_id").select("id", "user_id", "n").collect())
    salted = sorted(tuple(r) for r in salted_join(big, other, "user_id", rows_per_task=10).select("id", "user_id", "n").collect())
    assert salted == plain


def test_flag_late_matches_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2026, 3, 5, tzinfo=UTC)
    rows = []
    for i in range(400):
        ts = base + dt.timedelta(seconds=i // 3)
        lag = rnd.choice([0, 5, 30, 900, 4000])
        rows.append((ts, i % 3, i, ts - dt.timedelta(seconds=lag)))
    rows.append(rows[10])
    df = spark.createDataFrame(rows, "timestamp timestamp, partition int, offset long, event_time timestamp")
    got = sorted(
        (r["offset"], r["is_late"])
        for r in flag_late(df, ["timestamp", "partition", "offset"], "event_time", 600, 5).collect()
    )
    want = []
    for r in rows:
        key = (r[0], r[1], r[2])
        prior = [o[3] for o in rows if (o[0], o[1], o[2]) < key]
        high = max(prior) if prior else None
        want.append((r[2], bool(high is not None and r[3] < high - dt.timedelta(minutes=10))))
    assert got == sorted(want)


V1 = (
    '{"type":"record","name":"E","fields":[{"name":"id","type":"string"},{"name":"n","type":"long"},'
    '{"name":"value","type":["null","double"],"default":null},{"name":"f","type":"float"}]}'
)


@settings(max_examples=200, deadline=None)
@given(
    st.text(),
    st.integers(min_value=-(2**63), max_value=2**63 - 1),
    st.one_of(st.none(), st.floats(allow_nan=False)),
    st.floats(width=32, allow_nan=False),
)
def test_avro_codec_round_trip(s, n, v, f):
    fields = parse_schema(V1)
    rec = {"id": s, "n": n, "value": v, "f": f}
    assert decode_record(fields, encode_record(fields, rec)) == rec


def test_avro_resolution_defaults():
    fields = parse_schema(V1)
    reader = parse_schema(V1.replace('{"name":"f","type":"float"}', '{"name":"email","type":["null","string"],"default":null}'))
    rec = decode_record(fields, encode_record(fields, {"id": "x", "n": 1, "value": None, "f": 1.5}))
    assert resolve(rec, reader) == {"id": "x", "n": 1, "value": None, "email": None}


def test_frame_ids_are_signed(spark):
    frames = spark.createDataFrame([(b"\x00\x00\x00\x00\x07x",), (b"\x00\xff\xff\xff\xfex",), (b"\x00\x01",)], "value binary")
    assert [r[0] for r in frames.select(frame_header()[1]).collect()] == [7, -2, None]


def test_decimal_numbers(spark):
    texts = ["12", " -1.5e3 ", ".5", "NaN", "12f", "true", "", "1.2.3", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(decimal_number(F.col("t"))).collect()
    assert [r[0] for r in got] == [12.0, -1500.0, 0.5, *[None] * 6]


def test_inverted_index_groups_only_repeated_documents(spark):
    from tidewater.operators.text import inverted_index

    df = spark.createDataFrame([(1, "b a  b\n"), (2, " "), (3, None), (4, "b"), (4, "B b")], "id int, body string")
    want = {("a", 1, 1), ("b", 1, 2), ("b", 4, 2), ("B", 4, 1)}
    assert {tuple(r) for r in inverted_index(df, "id", "body").collect()} == want
    once = inverted_index(df.filter("id < 4"), "id", "body", unique=True)
    assert {tuple(r) for r in once.collect()} == {w for w in want if w[1] < 4}
    assert "Aggregate" not in once._jdf.queryExecution().executedPlan().toString()
