"""Column expressions for JSON event payloads carried in a keyed log.

A log record's ``value`` is bytes. A record is usable when those bytes are
valid UTF-8 holding a JSON *object*; anything else (free text, ``null``, a cut
object, an array) is junk. Event times arrive as ISO-8601 text; only UTC forms
are accepted: ``...T..:..:..[.fff]Z``, ``...+00:00`` or a plain
``yyyy-MM-dd HH:mm:ss`` read as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Declared payloads of the JSON topics.
EVENT_SCHEMA = "id string, user_id string, event_type string, event_time string, value double"
ORDER_SCHEMA = "order_id int, item string, price double"
VIEW_SCHEMA = "user_id string, product string, event string, timestamp string"

# Accepted event-time shapes: ISO-8601 in UTC with optional fraction, or a
# plain date-time taken as UTC.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|\+00:00)$"
PLAIN_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def utf8_text(value: Column) -> Column:
    """Bytes as text, or NULL when they are not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.call_function("is_valid_utf8", text), text)


def lenient_utf8_text(value: Column) -> Column:
    """Bytes as text with invalid sequences replaced by U+FFFD."""
    return F.call_function("make_valid_utf8", value.cast("string"))


def json_object(text: Column) -> Column:
    """The fields of a JSON object with their JSON types, NULL unless ``text`` is exactly
    one valid object. Read as the only element of an array, so that text after the
    object is an error and not ignored."""
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,variant>>", options)
    return F.when(F.size(items) == 1, F.get(items, 0))


def declared_fields(fields: Column, schema: str) -> list[Column]:
    """The fields that ``schema`` declares, from a ``json_object``. One that is missing
    or has another JSON type is NULL: the number 5 is no id, and the text "12" no
    value."""

    def typed(name: str, kind) -> Column:
        json_type, text = F.schema_of_variant(fields[name]), F.try_variant_get(fields[name], "$", "string")
        if isinstance(kind, StringType):
            return F.when(json_type == "STRING", text)
        number = F.when(json_type.rlike("^(BIGINT|DECIMAL|FLOAT|DOUBLE)"), text.try_cast(kind))
        # A number too large for a double is infinite.
        return F.when(F.abs(number) < float("inf"), number)

    return [typed(f.name, f.dataType).alias(f.name) for f in StructType.fromDDL(schema)]


def parse_topic(log: DataFrame, topic: str, schema: str, *keep: str) -> DataFrame:
    """The declared fields of a topic's JSON objects, after the columns ``keep``. Other
    records are left out."""
    fields = F.explode(F.array(json_object(utf8_text(F.col("value"))))).alias("_fields")
    objects = log.filter(F.col("topic") == topic).select(*keep, fields).filter("_fields is not null")
    return objects.select(*keep, *declared_fields(F.col("_fields"), schema))


def parse_utc_time(text: Column) -> Column:
    """Parse an accepted UTC event-time string; NULL for anything else.

    The result does not depend on the session time zone: the zone suffix is
    normalised to ``+00:00`` and parsed with an explicit offset.
    """
    shaped = text.rlike(ISO_UTC_PATTERN) | text.rlike(PLAIN_UTC_PATTERN)
    bare = F.regexp_replace(F.regexp_replace(text, r"(Z|\+00:00)$", ""), "T", " ")
    parsed = F.try_to_timestamp(
        F.concat(bare, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]XXX")
    )
    return F.when(shaped, parsed)


def parse_event_payloads(log: DataFrame, topic: str | None = "events", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse the JSON payloads of one topic of a keyed log.

    Keeps the envelope (``partition``, ``offset``, ``timestamp``, ``key``) and
    adds ``is_object``, the fields of ``EVENT_SCHEMA`` (the event time as
    ``event_time_text``), ``has_value`` (there is one, of whatever type) and the parsed
    ``event_time``. Rows are not filtered here apart from the topic, so callers decide
    which validity rule applies. ``keep`` names further input columns to carry through.

    Each payload is parsed exactly once; a repeated key counts with its first value.
    The parse sits under a one-element ``explode`` so that filters on the parsed fields
    cannot be pushed beneath it and re-parse the text.
    """
    if topic is not None:
        log = log.filter(F.col("topic") == topic)
    envelope = ["partition", "offset", "timestamp", "key"]
    staged = log.select(
        *envelope,
        F.col("value").alias("raw_value"),
        *keep,
        F.explode(F.array(json_object(utf8_text(F.col("value"))))).alias("_m"),
    )
    m = F.col("_m")
    # The typed fields and the event time come from further one-element generators, for
    # the same reason.
    fields = F.explode(F.array(F.struct(*declared_fields(m, EVENT_SCHEMA)))).alias("_f")
    typed = staged.select("*", fields)
    timed = typed.select("*", F.explode(F.array(parse_utc_time(F.col("_f.event_time")))).alias("_t"))
    return timed.select(
        *envelope,
        "raw_value",
        m.isNotNull().alias("is_object"),
        "_f.id",
        "_f.user_id",
        "_f.event_type",
        F.col("_f.event_time").alias("event_time_text"),
        "_f.value",
        (m["value"].isNotNull() & ~F.is_variant_null(m["value"])).alias("has_value"),
        F.col("_t").alias("event_time"),
        *keep,
    )


def parsed_events(log: DataFrame) -> DataFrame:
    """Events that are JSON objects with a user and a parseable UTC time.

    This is the common input of the per-user and per-time reports; every
    qualifying row counts, repeats and redeliveries included.
    """
    return parse_event_payloads(log).filter(
        F.col("is_object") & F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    )


def log_order() -> list[Column]:
    """Total order of a keyed log as landed: append time, partition, offset."""
    return [F.col("timestamp"), F.col("partition"), F.col("offset")]


def first_in_log_order(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: the one that comes first in log order.

    Runs as a hash aggregate with a map-side partial ``min_by``, so repeated
    keys are reduced before the shuffle and no sort of the full input is
    needed.
    """
    order = F.struct(*log_order())
    payload = F.struct(*[F.col(c) for c in columns])
    return (
        df.groupBy(key)
        .agg(F.min_by(payload, order).alias("_first"))
        .select(key, *[F.col("_first").getField(c).alias(c) for c in columns if c != key])
    )
