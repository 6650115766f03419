"""Queries whose result SQL cannot state, checked against brute-force
Python over the same tables, exact round trips, or model-quality laws."""

from __future__ import annotations

import math
import os
import re
import unicodedata
from collections import Counter

import duckdb
import numpy as np
import pytest

from tidewater.functions.avro_codec import decode_record, parse_schema
from tidewater.plans import avro_jobs, event_reports, filings, log_jobs, prices, profiles
from tidewater.plans import sales_models, stream_jobs, table_jobs


def _table(folder: str, name: str):
    return duckdb.sql(f"SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')").fetchall()


def _cols(folder: str, name: str, cols: str):
    return duckdb.sql(f"SELECT {cols} FROM read_parquet('{os.path.join(folder, name)}.parquet')").fetchall()


SEPARATORS = re.compile("[ \t\n\r\f]+")


def _bodies(folder):
    return [b for (b,) in _cols(folder, "user_posts", "body") if b is not None]


def _lower(text: str) -> str:
    # Per-character lower case (no final-sigma context rule).
    return "".join(ch.lower() if ch != "Σ" else "σ" for ch in text)


def test_message_key_buckets_are_stable_and_counted(spark, sf_dir):
    a = {bytes(r["key"]): (r["records"], r["bucket"]) for r in log_jobs.message_key_buckets(spark, sf_dir).collect()}
    b = {bytes(r["key"]): (r["records"], r["bucket"]) for r in log_jobs.message_key_buckets(spark, sf_dir).collect()}
    assert a == b
    want = Counter(bytes(k) for (k,) in _cols(sf_dir, "event_log", "key") if k is not None)
    assert {k: v[0] for k, v in a.items()} == dict(want)
    assert all(0 <= v[1] < 16 for v in a.values())


def test_stream_preview_returns_parsed_rows(spark, sf_dir):
    rows = stream_jobs.stream_preview_count(spark, sf_dir).collect()
    assert len(rows) == 20
    assert len({tuple(r) for r in rows}) >= 1


def test_avro_encode_round_trips(spark, sf_dir):
    schema_text = [t for sid, t in _cols(sf_dir, "avro_schemas", "schema_id, schema_text") if sid == 1][0]
    fields = parse_schema(schema_text)
    out = avro_jobs.avro_event_encode(spark, sf_dir).collect()
    assert out
    for r in out[:500]:
        v = bytes(r["value"])
        assert v[0] == 0 and int.from_bytes(v[1:5], "big") == 1
        rec = decode_record(fields, v[5:])
        assert rec["user_id"].encode() == bytes(r["key"])


def test_avro_decode_statuses_and_static_email(spark, sf_dir):
    dec = avro_jobs.avro_event_decode(spark, sf_dir)
    statuses = {r["status"] for r in dec.select("status").distinct().collect()}
    assert statuses <= {"ok", "bad_magic", "unknown_schema", "bad_body"}
    assert dec.count() == duckdb.sql(
        f"SELECT count(*) FROM read_parquet('{sf_dir}/event_log.parquet') WHERE topic = 'user-events-avro'"
    ).fetchall()[0][0]
    bad = dec.filter("status <> 'ok'").filter("id IS NOT NULL OR email IS NOT NULL").count()
    assert bad == 0
    static = avro_jobs.static_user_email(spark, sf_dir)
    per_user = static.groupBy("user_id").agg({"static_email": "count"}).collect()
    assert per_user
    assert static.select("user_id", "static_email").distinct().count() == static.select("user_id").distinct().count()


def test_compatibility_audit(spark, sf_dir):
    rows = {r["schema_id"]: r for r in avro_jobs.schema_compatibility_audit(spark, sf_dir).collect()}
    assert set(rows) == {1, 2, 3}
    for r in rows.values():
        assert r["none_ok"] and not r["backward_ok"] and r["forward_ok"] and not r["full_ok"]


def test_filing_variant_load_parses_back(spark, sf_dir):
    import json

    got = filings.filing_variant_load(spark, sf_dir).collect()
    want = []
    for fname, dataset, body in _cols(sf_dir, "filing_files", "file_name, dataset, body"):
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if isinstance(doc, list):
            want += [((fname, i), e) for i, e in enumerate(doc)]
    got_n = {(r["file_name"], r["element_index"]): json.loads(r["record"]) for r in got}
    assert len(got_n) == len(got) == len(want)
    # Same JSON values: numbers compare by value, strings exactly.
    assert all(got_n[k] == e for k, e in want)


def test_ticker_daily_return_brute_force(spark, sf_dir):
    got = [tuple(r) for r in prices.ticker_daily_return(spark, sf_dir).collect()]
    meta = {t: n for t, n in _cols(sf_dir, "company_meta", "primary_ticker, company_name") if n and "Heron" in n}
    series = {}
    for t, d, var, v in _cols(sf_dir, "price_history", "ticker, date, variable_name, value"):
        if var == "Post-Market Close" and t in meta:
            series.setdefault(t, []).append((d, v))
    rows = []
    for t, vals in series.items():
        vals.sort(key=lambda x: x[0])
        prev = None
        for d, v in vals:
            ret = None if prev is None or v is None or prev == 0 else (v - prev) / prev
            rows.append((t, meta[t], d, v, prev, ret))
            prev = v
    rows.sort(key=lambda r: (r[0], -r[2].toordinal()))
    assert [r[:4] for r in got] == [r[:4] for r in rows[:20]]


def test_price_table_stats(spark, sf_dir):
    got = {(r["variable_name"], r["column"]): r for r in prices.price_table_stats(spark, sf_dir).collect()}
    data = _cols(sf_dir, "price_history", "variable_name, ticker, date, value")
    for var in {d[0] for d in data}:
        vals = [d[3] for d in data if d[0] == var]
        r = got[(var, "value")]
        nn = [v for v in vals if v is not None]
        assert r["rows"] == len(vals) and r["nulls"] == len(vals) - len(nn)
        assert r["distinct_values"] == len(set(nn))
        assert float(r["min_value"]) == min(nn) and float(r["max_value"]) == max(nn)
        assert r["min_value"] == repr(min(nn))


def test_sales_linear_regression_matches_least_squares(spark, sf_dir):
    rows = sales_models.sales_linear_regression(spark, sf_dir).collect()
    x = np.array([[1.0, r["Quantity"], r["StoreID"]] for r in rows])
    y = np.array([r["SalesAmount"] for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    pred = np.array([r["prediction"] for r in rows])
    assert np.allclose(pred, x @ beta, rtol=1e-6, atol=1e-6)


def test_sales_model_tuning_reports_every_setting(spark, sf_dir):
    rows = sales_models.sales_model_tuning(spark, sf_dir).collect()
    assert len(rows) == 6 and sum(r["best"] for r in rows) == 1
    assert all(r["avg_rmse"] > 0 for r in rows)


def test_sales_mapper_reducer_equals_sum(spark, sf_dir):
    got = {r["ProductID"]: float(r["total_sales"]) for r in sales_models.sales_mapper_reducer(spark, sf_dir).collect()}
    want = Counter()
    for fname, line in _cols(sf_dir, "retail_csv", "file_name, line"):
        if not fname.startswith("retail/sales/"):
            continue
        f = line.rstrip("\r").split(",")
        if len(f) < 6:
            continue
        p, a = f[3].strip('"'), f[5].strip('"')
        try:
            av = float(a)
            int(p)
        except ValueError:
            continue
        want[p] += av
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_copy_and_format_round_trips(spark, sf_dir):
    c = table_jobs.copy_and_verify(spark, sf_dir).first()
    assert c["match"] and c["source_rows"] == c["target_rows"] == len(_cols(sf_dir, "retail_csv", "1"))
    fr = {r["format"]: r for r in table_jobs.format_roundtrip(spark, sf_dir).collect()}
    assert set(fr) == {"parquet", "orc", "json"} and all(r["equal"] for r in fr.values())


def test_publish_profiles_json_parses_back(spark, sf_dir):
    from pyspark.sql import functions as F

    from tidewater.sources.tables import read_table

    src = read_table(spark, sf_dir, "user_profiles")
    msgs = table_jobs.publish_profiles_json(spark, sf_dir)
    back = msgs.select(F.from_json("value", src.schema).alias("r")).select("r.*")
    assert msgs.count() == src.count()
    assert back.exceptAll(src).isEmpty() and src.exceptAll(back).isEmpty()


def test_profile_changes_since_is_diff_of_states(spark, sf_dir):
    rows = profiles.profile_changes_since(spark, sf_dir).collect()
    before = {r["user_id"]: r for r in profiles.profiles_as_of(spark, sf_dir).collect()}
    after = {r["user_id"]: r for r in profiles.apply_profile_changes(spark, sf_dir).collect()}
    cols = ("username", "email", "age", "city")
    want = {}
    for u in set(before) | set(after):
        if u not in before:
            want[u] = "I"
        elif u not in after:
            want[u] = "D"
        elif any(before[u][c] != after[u][c] for c in cols):
            want[u] = "U"
    assert {r["user_id"]: r["change"] for r in rows} == want


def test_file_inventory_counts_written_files(spark, sf_dir):
    inv = table_jobs.file_inventory(spark, sf_dir).collect()
    assert inv and all(r["files"] >= 1 and r["bytes"] > 0 for r in inv)


def test_global_and_skew_on_small(spark, small_dir):
    assert event_reports.global_event_aggregates(spark, small_dir).count() == 1
    assert event_reports.event_skew_profile(spark, small_dir).count() <= 10


@pytest.mark.parametrize("fn", [stream_jobs.stream_preview_count])
def test_preview_on_small(spark, small_dir, fn):
    assert fn(spark, small_dir).count() <= 20


def test_compaction_is_idempotent(spark, sf_dir):
    from pyspark.sql import functions as F

    from tidewater.operators.logs import compact_log
    from tidewater.sources.tables import read_table

    log = read_table(spark, sf_dir, "event_log").filter(F.col("topic") == "orders")
    once = compact_log(log, keys=("partition", "key"))
    twice = compact_log(once.withColumn("topic", F.lit("orders")), keys=("partition", "key"))
    cols = ["partition", "key", "offset", "timestamp", "value"]
    assert sorted(map(tuple, once.select(cols).collect())) == sorted(map(tuple, twice.select(cols).collect()))
