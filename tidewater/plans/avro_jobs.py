"""Jobs over framed Avro messages in the log and the schema registry table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.avro_codec import Field
from tidewater.functions.events import parse_event_payloads
from tidewater.operators.avro import can_read, decode_messages, encode_messages, frame_header, registry
from tidewater.operators.joins import broadcast_join
from tidewater.session import materialize, new_run_dir
from tidewater.sources.tables import read_table

SUBJECT = "user-events-value"
TOPIC = "user-events-avro"


def _schemas(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "avro_schemas", "schema_id", "subject", "version", "schema_text")


def reader_schema(writers: dict[int, list[Field]], order: list[int]) -> list[Field]:
    """One reader covering every field any version wrote, each optional with
    a NULL default, in the order the versions introduced them."""
    seen: dict[str, Field] = {}
    for sid in order:
        for f in writers[sid]:
            if f.name not in seen:
                t = f.type if isinstance(f.type, list) else ["null", f.type]
                seen[f.name] = Field(f.name, t, True, None)
    return list(seen.values())


def decoded_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    schemas = _schemas(spark, sf_dir)
    writers = registry(schemas, SUBJECT)
    versions = [r["schema_id"] for r in schemas.filter(F.col("subject") == SUBJECT).orderBy("version").collect()]
    reader = reader_schema(writers, versions)
    log = read_table(spark, sf_dir, "event_log", "topic", "partition", "offset", "timestamp", "value").filter(
        F.col("topic") == TOPIC
    )
    return decode_messages(log, writers, reader, keep=("partition", "offset", "timestamp"))


def avro_event_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixed-version Avro topic decoded under one reader schema; frames
    that do not decode are also written to a dead-letter folder."""
    decoded = decoded_events(spark, sf_dir).drop("timestamp")
    run = new_run_dir(spark, "avro_event_decode")
    routed = decoded.withColumn("route", F.when(F.col("status") == "ok", "decoded").otherwise("dead_letters"))
    out = os.path.join(run, "messages")
    routed.write.mode("overwrite").partitionBy("route").parquet(out)
    return spark.read.schema(routed.schema).parquet(out).drop("route").select(*decoded.columns)


def avro_event_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parsed JSON events encoded as framed Avro messages with writer schema 1,
    keyed by user."""
    writers = registry(_schemas(spark, sf_dir), SUBJECT)
    log = read_table(spark, sf_dir, "event_log", "topic", "partition", "offset", "timestamp", "key", "value")
    ev = parse_event_payloads(log).filter(
        F.col("is_object")
        & F.col("id").isNotNull()
        & F.col("user_id").isNotNull()
        & F.col("event_type").isNotNull()
        & F.col("event_time_text").isNotNull()
    )
    rows = ev.select("id", "user_id", "event_type", F.col("event_time_text").alias("event_time"), "value")
    return encode_messages(rows, writers[1], 1, "user_id")


def static_user_email(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every decoded event of a user with the user's latest known email. The
    decoded rows are written once and read by both the per-user lookup and
    the final join, so messages are decoded a single time."""
    ok = materialize(decoded_events(spark, sf_dir).filter(F.col("status") == "ok"), "static_user_email")
    latest = (
        ok.filter(F.col("email").isNotNull())
        .groupBy("user_id")
        .agg(F.max_by("email", F.struct("timestamp", "partition", "offset")).alias("static_email"))
    )
    return broadcast_join(ok, latest, "user_id", "left").select("partition", "offset", "user_id", "id", "static_email")


def schema_compatibility_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored messages per writer version, and whether a candidate (version 1
    plus a required int ``quantity``) breaks it under each compatibility mode."""
    schemas = _schemas(spark, sf_dir).filter(F.col("subject") == SUBJECT)
    writers = registry(schemas, SUBJECT)
    candidate = list(writers[min(writers)]) + [Field("quantity", "int", False, None)]
    flags = [
        (sid, True, can_read(candidate, fields), can_read(fields, candidate)) for sid, fields in writers.items()
    ]
    compat = spark.createDataFrame(flags, "schema_id int, none_ok boolean, backward_ok boolean, forward_ok boolean")
    magic_ok, schema_id = frame_header()
    log = read_table(spark, sf_dir, "event_log", "topic", "value").filter(F.col("topic") == TOPIC)
    counts = log.filter(magic_ok).groupBy(schema_id.alias("schema_id")).agg(F.count(F.lit(1)).alias("messages"))
    return (
        schemas.select("schema_id", "version")
        .join(counts, "schema_id", "left")
        .join(compat, "schema_id", "left")
        .select(
            "schema_id",
            "version",
            F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
            "none_ok",
            "backward_ok",
            "forward_ok",
            (F.col("backward_ok") & F.col("forward_ok")).alias("full_ok"),
        )
    )

