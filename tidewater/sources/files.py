"""File and catalog readers and writers.

Writers refuse to write over an existing path unless the caller asks for
another mode; callers pass ``overwrite`` only for folders they created
themselves. Partitioned overwrites use dynamic partition overwrite, so only
the partitions present in the data are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_files(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists", **options) -> None:
    """Write ``df`` as Parquet, ORC, JSON or CSV."""
    df.write.mode(mode).format(fmt).options(**options).save(path)


def write_partitioned(
    df: DataFrame, path: str, by: Sequence[str], mode: str = "errorifexists", fmt: str = "parquet", max_records_per_file: int | None = None
) -> None:
    """One directory per value of ``by``. Rows are clustered by the partition
    columns first, so each task writes few files; adaptive execution splits
    directories that are too large for one task. With ``mode="overwrite"``
    only the partitions present in ``df`` are replaced (dynamic partition
    overwrite); other partitions stay as they are."""
    writer = (
        df.hint("rebalance", *by)
        .write.mode(mode)
        .format(fmt)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
    )
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.save(path)


def write_text(
    df: DataFrame, path: str, key: str, value: str, sep: str = "\t", single_file: bool = False, mode: str = "errorifexists"
) -> None:
    """``key<sep>value`` text lines. ``single_file`` merges the parts into
    one file through a single task, so use it for small results only."""
    lines = df.select(F.concat_ws(sep, F.col(key).cast("string"), F.col(value).cast("string")).alias("value"))
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode(mode).text(path)


def save_table(df: DataFrame, name: str, mode: str = "errorifexists", path: str | None = None, fmt: str = "parquet") -> None:
    """Create a catalog table; ``overwrite`` creates or replaces it and
    ``append`` adds rows to it."""
    writer = df.write.mode(mode).format(fmt)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def external_table(
    spark: SparkSession, name: str, schema_ddl: str, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet"
) -> DataFrame:
    """Register existing files as a catalog table without copying them, then
    discover their partitions from the folder layout."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({schema_ddl}) USING {fmt} {parts} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def delimited_table(spark: SparkSession, name: str, schema_ddl: str, path: str, sep: str = ",") -> DataFrame:
    """Typed table over delimited text; fields bind by position."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({schema_ddl}) USING csv OPTIONS (sep '{sep}') LOCATION '{path}'")
    return spark.table(name)


def stream_files(
    spark: SparkSession,
    path: str,
    fmt: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
    **options,
) -> DataFrame:
    """New files of a folder as a stream (text, JSON, CSV, Parquet, ORC) with
    a declared schema; whole files only, oldest first."""
    reader = spark.readStream.format(fmt).schema(schema).option("latestFirst", "false").options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
