"""User-function operators, clustering keys and builders on small rows made
up for the tests."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tidewater.operators.upkeep import cluster_by, zorder_key
from tidewater.sources.files import delimited_table, stream_files, write_text
from tidewater.streaming.sinks import drain, start_file_sink


def _double(s: pd.Series) -> pd.Series:
    return s * 2


def _add_rank(batches):
    for pdf in batches:
        yield pdf.assign(r=pdf["x"].rank(method="first").astype("int64"))


def _total(pdf: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"k": [pdf["k"].iloc[0]], "s": [int(pdf["x"].sum())]})


def test_zorder_interleaves_bits(spark):
    row = spark.createDataFrame([(3, 0), (0, 3), (1, 1)], "a int, b int").select(zorder_key([F.col("a"), F.col("b")], bits=2).alias("z"))
    assert [r[0] for r in row.collect()] == [5, 10, 3]


def test_cluster_by_orders_within_files(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(100)], "k int, v int")
    parts = cluster_by(df, [F.col("k"), F.col("v")], 4).rdd.glom().collect()
    firsts = [p[0]["k"] for p in parts if p]
    assert firsts == sorted(firsts)
    for p in parts:
        assert [(r["k"], r["v"]) for r in p] == sorted((r["k"], r["v"]) for r in p)


def test_delimited_table_and_file_stream(spark):
    folder = tempfile.mkdtemp(prefix="delimited-")
    df = spark.createDataFrame([("1", "Ana"), ("2", "Bo")], "id string, name string")
    write_text(df, os.path.join(folder, "t"), "id", "name", sep=",")
    table = delimited_table(spark, "people_delimited_test", "id int, name string", os.path.join(folder, "t"))
    assert sorted(map(tuple, table.collect())) == [(1, "Ana"), (2, "Bo")]
    stream = stream_files(spark, os.path.join(folder, "t"), "text", "value string")
    out = os.path.join(folder, "out")
    drain(start_file_sink(stream, out, os.path.join(folder, "ck")))
    assert spark.read.parquet(out).count() == 2
