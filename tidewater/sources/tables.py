"""Loading named Parquet tables from a folder, batch or as a file stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import configure
from tidewater.sources.files import stream_files


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; naming columns prunes the scan.

    A table that arrives in fewer input splits than the session's default
    parallelism (a small file written as one row group) is spread
    round-robin over that many partitions, so per-row parsing does not run
    in a single task. Large tables already have many splits and are left as
    they are.
    """
    configure(spark)
    df = spark.read.parquet(table_path(folder, name))
    if columns:
        df = df.select(*columns)
    parallelism = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        df = df.repartition(parallelism)
    return df


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the table ``<folder>/<name>.parquet`` as a file stream, oldest file
    first, with the schema it has now.

    A table that is a folder is followed for new files. One that is a single
    file is followed for further files beside it, named ``<name>`` and then
    ``-`` or ``.`` and anything else, such as ``<name>-2.parquet``.

    When there are fewer files than the session's default parallelism, each
    micro-batch is spread round-robin before any per-row work, as a log
    source's minimum-partitions setting would; a landing folder with many
    files is read split by split as it is.
    """
    configure(spark)
    path = table_path(folder, name)
    table = spark.read.parquet(path)
    files = table.inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        beside = {"pathGlobFilter": f"{name}[-.]*"}
        stream = stream_files(spark, folder, "parquet", table.schema, max_files_per_trigger, **beside)
    else:
        stream = stream_files(spark, path, "parquet", table.schema, max_files_per_trigger)
    parallelism = spark.sparkContext.defaultParallelism
    if len(files) < parallelism:
        stream = stream.repartition(parallelism)
    return stream
