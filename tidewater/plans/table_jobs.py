"""Table layout and upkeep jobs over the landed log and reference tables:
partitioned writes with dynamic overwrite, external tables with partition
discovery, clustering, inventories, verified copies, format round trips,
catalog tables, a star schema and log publishing."""

from __future__ import annotations

import math
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tidewater.functions.events import first_in_log_order, parse_event_payloads
from tidewater.operators.joins import checked_broadcast, estimated_bytes
from tidewater.operators.upkeep import TARGET_FILE_BYTES, cluster_by
from tidewater.operators.upkeep import copy_and_verify as verified_copy
from tidewater.operators.upkeep import file_inventory as inventory
from tidewater.operators.upkeep import same_rows
from tidewater.plans.event_sql import PARSED_EVENT_LOG_SQL
from tidewater.session import materialize, new_run_dir
from tidewater.sources.files import external_table, save_table, write_partitioned
from tidewater.sources.tables import read_table, table_path

LOG_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def _log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "event_log", *LOG_COLUMNS)


def write_log_by_topic_and_date(spark: SparkSession, log: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """The log as Parquet partitioned by topic and UTC append date."""
    write_partitioned(log.withColumn("dt", F.to_date("timestamp")), path, ["topic", "dt"], mode=mode)


def event_log_partitioned_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the log partitioned by topic and date, then rewrite one date in
    overwrite mode: dynamic partition overwrite replaces only that date's
    partitions and leaves every other partition as it was."""
    log = _log(spark, sf_dir)
    path = os.path.join(new_run_dir(spark, "event_log_partitioned_write"), "log")
    write_log_by_topic_and_date(spark, log, path)
    first_day = log.agg(F.min(F.to_date("timestamp"))).first()[0]
    if first_day is not None:
        write_log_by_topic_and_date(spark, log.filter(F.to_date("timestamp") == F.lit(first_day)), path, "overwrite")
    schema = StructType(log.schema.fields + [StructField("dt", DateType())])
    return spark.read.schema(schema).parquet(path).select(*LOG_COLUMNS, "dt")


EVENT_LOG_PARTITIONED_WRITE_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType, CAST("timestamp" AS DATE) AS dt FROM event_log
"""


def external_event_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register the partitioned log folder as a catalog table without copying
    it, recover its partitions, and count rows per (topic, dt)."""
    path = os.path.join(new_run_dir(spark, "external_event_table"), "log")
    write_log_by_topic_and_date(spark, _log(spark, sf_dir), path)
    name = f"event_log_by_day_{uuid.uuid4().hex[:8]}"
    ddl = "key binary, value binary, partition int, offset bigint, timestamp timestamp, timestampType int, topic string, dt date"
    table = external_table(spark, name, ddl, path, ["topic", "dt"])
    return table.groupBy("topic", "dt").agg(F.count(F.lit(1)).alias("rows"))


EXTERNAL_EVENT_TABLE_SQL = """
SELECT topic, CAST("timestamp" AS DATE) AS dt, count(*) AS rows FROM event_log GROUP BY 1, 2
"""


def cluster_event_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rewrite the log into key-ranged files sorted by (key, timestamp) so a
    filter on key reads few files."""
    log = _log(spark, sf_dir)
    src_bytes = estimated_bytes(spark.read.parquet(table_path(sf_dir, "event_log")))
    files = max(spark.sparkContext.defaultParallelism, math.ceil(src_bytes / TARGET_FILE_BYTES))
    out = os.path.join(new_run_dir(spark, "cluster_event_files"), "clustered")
    cluster_by(log, [F.col("key").asc_nulls_first(), F.col("timestamp").asc()], files).write.parquet(out)
    return spark.read.schema(log.schema).parquet(out)


CLUSTER_EVENT_FILES_SQL = 'SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM event_log'


def file_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Files, bytes and small files per folder of the log written by topic and date."""
    path = os.path.join(new_run_dir(spark, "file_inventory"), "log")
    write_log_by_topic_and_date(spark, _log(spark, sf_dir), path)
    return inventory(spark, path)


def copy_and_verify(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy the staged retail lines to another store and verify the copy by
    row count and content checksum."""
    src = read_table(spark, sf_dir, "retail_csv")
    dst = os.path.join(new_run_dir(spark, "copy_and_verify"), "copy")
    return verified_copy(spark, src, dst)


PROFILE_JSON_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def format_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profiles written as Parquet, ORC and JSON, read back with the declared
    schema, and compared with the input as multisets."""
    profiles = read_table(spark, sf_dir, "user_profiles")
    run = new_run_dir(spark, "format_roundtrip")
    out = []
    for fmt in ("parquet", "orc", "json"):
        path = os.path.join(run, fmt)
        opts = {"timestampFormat": PROFILE_JSON_TIME} if fmt == "json" else {}
        profiles.write.mode("overwrite").format(fmt).options(**opts).save(path)
        back = spark.read.format(fmt).schema(profiles.schema).options(**opts).load(path)
        out.append((fmt, back.count(), same_rows(profiles, back)))
    return spark.createDataFrame(out, "format string, rows bigint, equal boolean")


def company_table_save(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create or replace a catalog table from company reference data, append
    the inactive companies as a second load, describe it and read it back."""
    companies = read_table(spark, sf_dir, "company_meta")
    name = f"company_reference_{uuid.uuid4().hex[:8]}"
    path = os.path.join(new_run_dir(spark, "company_table_save"), name)
    save_table(companies, name, "overwrite", path)
    save_table(companies.filter(F.col("status") == "Inactive"), name, "append", path)
    spark.sql(f"DESCRIBE TABLE {name}").collect()
    return spark.table(name).select(*companies.columns)


COMPANY_TABLE_SAVE_SQL = "SELECT * FROM company_meta UNION ALL SELECT * FROM company_meta WHERE status = 'Inactive'"


def publish_profiles_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profiles published as keyed JSON messages to log-shaped files
    (``key``, ``value`` bytes and ``topic``), read back as text."""
    profiles = read_table(spark, sf_dir, "user_profiles")
    messages = profiles.select(
        F.lit("profiles").alias("topic"),
        F.col("user_id").alias("key"),
        F.to_json(F.struct(*profiles.columns), {"timestampFormat": PROFILE_JSON_TIME}).alias("value"),
    )
    out = os.path.join(new_run_dir(spark, "publish_profiles_json"), "log")
    messages.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "topic"
    ).write.partitionBy("topic").parquet(out)
    landed = spark.read.parquet(out)
    return landed.select("topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def _surrogate(name: str) -> Column:
    """A key that stands for a natural key, null included, wide enough never to be shared."""
    return F.md5(F.coalesce(F.concat(F.lit("="), name), F.lit("")))


def event_star_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw events to a fact table with user, event-type and date dimensions.

    Surrogate keys are 128-bit hashes of the natural keys, so dimensions and
    facts are built independently without a global numbering pass. The
    parsed, de-duplicated events are staged once and every table is derived
    from the staged rows. The fact table is written partitioned by year,
    month and day; the result is the fact joined back to its dimensions."""
    log = _log(spark, sf_dir)
    ev = parse_event_payloads(log).filter(
        F.col("is_object") & F.col("id").isNotNull() & F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    )
    events = materialize(
        first_in_log_order(ev, "id", ["id", "user_id", "event_type", "event_time", "value"]).withColumn(
            "dt", F.to_date("event_time")
        ),
        "event_star_schema_staging",
    )
    profiles = read_table(spark, sf_dir, "user_profiles", "user_id", "country")
    run = new_run_dir(spark, "event_star_schema")

    dim_user = (
        events.select("user_id").distinct().join(checked_broadcast(profiles), "user_id", "left")
        .withColumn("user_key", _surrogate("user_id"))
    )
    dim_type = events.select("event_type").distinct().withColumn("event_type_key", _surrogate("event_type"))
    dim_date = (
        events.select("dt").distinct()
        .withColumn("date_key", F.date_format("dt", "yyyyMMdd").cast("int"))
        .withColumn("year", F.year("dt"))
        .withColumn("month", F.month("dt"))
        .withColumn("day", F.dayofmonth("dt"))
    )
    fact = events.select(
        "id",
        _surrogate("user_id").alias("user_key"),
        _surrogate("event_type").alias("event_type_key"),
        F.date_format("dt", "yyyyMMdd").cast("int").alias("date_key"),
        "value",
        F.year("dt").alias("year"),
        F.month("dt").alias("month"),
        F.dayofmonth("dt").alias("day"),
    )
    paths = {n: os.path.join(run, n) for n in ("dim_user", "dim_event_type", "dim_date", "fact_events")}
    dim_user.write.parquet(paths["dim_user"])
    dim_type.write.parquet(paths["dim_event_type"])
    dim_date.write.parquet(paths["dim_date"])
    write_partitioned(fact, paths["fact_events"], ["year", "month", "day"])

    f = spark.read.schema(fact.schema).parquet(paths["fact_events"])
    u = spark.read.parquet(paths["dim_user"])
    t = spark.read.parquet(paths["dim_event_type"])
    d = spark.read.parquet(paths["dim_date"]).drop("year", "month", "day")
    joined = f.join(u, "user_key").join(t, "event_type_key").join(d, "date_key")
    return joined.select("id", "user_id", "country", "event_type", "dt", "year", "month", "day", "value")


EVENT_STAR_SCHEMA_SQL = """
WITH """ + PARSED_EVENT_LOG_SQL + """,
fe AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") AS rn
       FROM ev WHERE is_object AND id IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL) WHERE rn = 1)
SELECT fe.id, fe.user_id, p.country, fe.event_type, CAST(fe.event_time AS DATE) AS dt,
  CAST(year(fe.event_time) AS INTEGER) AS year, CAST(month(fe.event_time) AS INTEGER) AS month,
  CAST(day(fe.event_time) AS INTEGER) AS day, fe.value
FROM fe LEFT JOIN user_profiles p ON fe.user_id = p.user_id
"""
