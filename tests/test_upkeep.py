"""Datasets that are laid out, summed up or copied so that later reads stay small."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from tests.compare import spark_rows
from tidewater.operators.sync import sync_partitions


def _opened(files, low, high, values):
    """The mean share of files whose range holds a value."""
    return np.mean([sum(f[low] <= v <= f[high] for f in files) for v in values]) / len(files)


def test_sync_touches_only_partitions_that_differ(spark, tmp_path):
    # Partition 1 is equal, 2 has a value in another column, 3 a row too often, 4 is missing.
    source = [("a", None, 1), ("a", None, 1), ("b", None, 2), ("c", "c", 3), ("d", "d", 4), ("e", "e", None)]
    copy = [("a", None, 1), ("a", None, 1), (None, "b", 2), ("c", "c", 3), ("c", "c", 3), ("e", "e", None)]
    schema, path = "x string, y string, p int", str(tmp_path / "copy")
    source = spark.createDataFrame(source, schema)
    spark.createDataFrame(copy, schema).write.partitionBy("p").parquet(path)

    def files():
        return {f for f in spark.read.parquet(path).inputFiles() if "/p=1/" in f or "DEFAULT" in f}

    before = files()
    report = sync_partitions(source, spark.read.schema(schema).parquet(path), path, ["p"])
    want = {1: (2, 2, "same"), 2: (1, 1, "replaced"), 3: (1, 2, "replaced"), 4: (1, 0, "added"), None: (1, 1, "same")}
    assert {r.p: tuple(r)[1:] for r in report.collect()} == want and files() == before
    now = spark.read.schema(schema).parquet(path)
    assert spark_rows(now) == spark_rows(source)
    assert {r.action for r in sync_partitions(source, now, path, ["p"]).collect()} == {"same"}
