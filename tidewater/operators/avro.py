"""Framed Avro messages as DataFrame operators: encode, decode with each
message's own writer schema under one reader schema, and schema
compatibility audits.

Frame headers (magic byte, schema id) are read with native column functions;
only bodies pass through the Python codec, a partition at a time. The
registry is a small table: its schemas are read once on the driver and
shipped to the tasks inside the function closure, never fetched per message.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.avro_codec import AvroError, Field, decode_record, encode_record, parse_schema, resolve, type_key

AVRO_TO_SPARK = {
    "string": "string",
    "double": "double",
    "float": "float",
    "int": "int",
    "long": "bigint",
    "boolean": "boolean",
    "bytes": "binary",
}


def spark_type(field: Field) -> str:
    """Spark type of a field: its non-null branch (unions are nullable)."""
    branches = field.type if isinstance(field.type, list) else [field.type]
    return AVRO_TO_SPARK[[b for b in branches if b != "null"][0]]


def registry(schemas: DataFrame, subject: str) -> dict[int, list[Field]]:
    """Parsed schemas of one subject by id (a registry holds a handful)."""
    rows = schemas.filter(F.col("subject") == subject).select("schema_id", "schema_text").collect()
    return {int(r["schema_id"]): parse_schema(r["schema_text"]) for r in rows}


def frame_header(value: str = "value") -> tuple:
    """(magic byte ok, schema id) columns of a framed message; the id is NULL
    for frames shorter than the 5-byte header."""
    v = F.col(value)
    long_enough = F.coalesce(F.length(v) >= 5, F.lit(False))
    magic_ok = long_enough & (F.substring(v, 1, 1) == F.unhex(F.lit("00")))
    unsigned = F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("bigint")
    # The id is a signed 32-bit number.
    schema_id = F.when(long_enough, (unsigned - F.when(unsigned >= 2**31, 2**32).otherwise(0)).cast("int"))
    return magic_ok, schema_id


def encode_messages(df: DataFrame, fields: list[Field], schema_id: int, key: str) -> DataFrame:
    """Rows to ``key, value`` messages framed with ``schema_id``."""
    names = [f.name for f in fields]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            bodies = [
                encode_record(fields, {n: (None if pd.isna(r[n]) else r[n]) for n in names})
                for r in pdf[names].to_dict("records")
            ]
            yield pd.DataFrame({"key": pdf[key].map(lambda s: s.encode("utf-8")), "body": bodies})

    staged = df.select(*set(names) | {key})
    bodies = staged.mapInPandas(encode, "key binary, body binary")
    header = F.concat(F.unhex(F.lit("00")), F.unhex(F.lit(f"{schema_id:08x}")))
    return bodies.select("key", F.concat(header, F.col("body")).alias("value"))


def decode_messages(
    log: DataFrame,
    writers: dict[int, list[Field]],
    reader: list[Field],
    keep: Sequence[str] = ("partition", "offset"),
) -> DataFrame:
    """One row per message: ``schema_id``, ``status`` (ok, bad_magic,
    unknown_schema, bad_body) and the reader's fields, resolved from the
    message's own writer schema (NULL unless ok)."""
    magic_ok, schema_id = frame_header()
    staged = log.select(*keep, "value", magic_ok.alias("_magic"), schema_id.alias("schema_id"))
    out_fields = ", ".join(f"{f.name} {spark_type(f)}" for f in reader)
    keep_schema = StructType([staged.schema[c] for c in keep])
    out_schema = StructType(
        keep_schema.fields
        + StructType.fromDDL(f"schema_id int, status string, {out_fields}").fields
    )
    names = [f.name for f in reader]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            statuses, records = [], []
            for value, magic, sid in zip(pdf["value"], pdf["_magic"], pdf["schema_id"]):
                if not magic:
                    statuses.append("bad_magic")
                    records.append({})
                    continue
                writer = writers.get(int(sid))
                if writer is None:
                    statuses.append("unknown_schema")
                    records.append({})
                    continue
                try:
                    rec = resolve(decode_record(writer, bytes(value)[5:]), reader)
                    statuses.append("ok")
                    records.append(rec)
                except AvroError:
                    statuses.append("bad_body")
                    records.append({})
            out = pdf[list(keep)].copy()
            out["schema_id"] = pdf["schema_id"].astype("Int32")
            out["status"] = statuses
            for n in names:
                out[n] = [r.get(n) for r in records]
            yield out

    return staged.mapInPandas(decode, out_schema)


def can_read(reader: list[Field], writer: list[Field]) -> bool:
    """A reader can read a writer's data when every reader field without a
    default exists in the writer with the same type."""
    w = {f.name: type_key(f.type) for f in writer}
    return all(f.has_default or w.get(f.name) == type_key(f.type) for f in reader)


def evolve_records(frames: Sequence[DataFrame], reader: list[Field]) -> DataFrame:
    """Read record sets written under different schema versions as one
    table: each reader field a frame lacks takes its default (NULL when it
    has none), fields the reader lacks are dropped."""
    out = None
    for df in frames:
        cols = []
        for f in reader:
            t = spark_type(f)
            if f.name in df.columns:
                cols.append(F.col(f.name).cast(t).alias(f.name))
            else:
                cols.append(F.lit(f.default if f.has_default else None).cast(t).alias(f.name))
        shaped = df.select(*cols)
        out = shaped if out is None else out.unionByName(shaped)
    return out
