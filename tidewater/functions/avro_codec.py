"""Avro binary encoding of flat records, for framed log messages.

Supports the types event payloads use: null, boolean, int, long, float,
double, string, bytes and unions of them (either branch order). Nested
records, arrays, maps, enums and fixed are rejected plainly. This runs inside
Spark tasks, one partition at a time, because the Avro connector functions
are not available on every cluster.
"""

from __future__ import annotations

import json
import struct
from dataclasses import dataclass
from typing import Any

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "string", "bytes")


class AvroError(ValueError):
    """The bytes do not decode under the schema."""


@dataclass(frozen=True)
class Field:
    name: str
    type: Any  # a primitive name or a list of primitive names (a union)
    has_default: bool
    default: Any


def parse_schema(text: str) -> list[Field]:
    """Fields of a flat Avro record schema given as JSON text."""
    doc = json.loads(text)
    if doc.get("type") != "record":
        raise AvroError("only record schemas are supported")
    fields = []
    for f in doc["fields"]:
        t = f["type"]
        branches = t if isinstance(t, list) else [t]
        for b in branches:
            if b not in PRIMITIVES:
                raise AvroError(f"unsupported type {b!r} in field {f['name']}")
        fields.append(Field(f["name"], t, "default" in f, f.get("default")))
    return fields


def type_key(t: Any) -> str:
    """Canonical text of a field type, for comparing schemas."""
    return json.dumps(t, separators=(",", ":"))


# --- encoding -------------------------------------------------------------


def _zigzag(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _encode_value(t: str, v: Any) -> bytes:
    if t == "null":
        return b""
    if t == "boolean":
        return b"\x01" if v else b"\x00"
    if t in ("int", "long"):
        return _zigzag(int(v))
    if t == "float":
        return struct.pack("<f", float(v))
    if t == "double":
        return struct.pack("<d", float(v))
    if t == "string":
        raw = str(v).encode("utf-8")
        return _zigzag(len(raw)) + raw
    if t == "bytes":
        raw = bytes(v)
        return _zigzag(len(raw)) + raw
    raise AvroError(f"unsupported type {t!r}")


def encode_record(fields: list[Field], record: dict) -> bytes:
    out = bytearray()
    for f in fields:
        v = record.get(f.name)
        if isinstance(f.type, list):
            branch = "null" if v is None else next((b for b in f.type if b != "null"), None)
            if branch not in f.type:
                raise AvroError(f"no branch of {f.type} for {f.name}")
            out += _zigzag(f.type.index(branch)) + _encode_value(branch, v)
        else:
            if v is None and f.type != "null":
                raise AvroError(f"required field {f.name} is null")
            out += _encode_value(f.type, v)
    return bytes(out)


# --- decoding -------------------------------------------------------------


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    shift, z = 0, 0
    while True:
        if pos >= len(buf):
            raise AvroError("truncated varint")
        b = buf[pos]
        pos += 1
        z |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
        if shift > 63:
            raise AvroError("varint too long")
    return (z >> 1) ^ -(z & 1), pos


def _take(buf: bytes, pos: int, n: int) -> tuple[bytes, int]:
    if n < 0 or pos + n > len(buf):
        raise AvroError("truncated value")
    return buf[pos : pos + n], pos + n


def _decode_value(t: str, buf: bytes, pos: int) -> tuple[Any, int]:
    if t == "null":
        return None, pos
    if t == "boolean":
        raw, pos = _take(buf, pos, 1)
        return raw != b"\x00", pos
    if t in ("int", "long"):
        return _read_long(buf, pos)
    if t == "float":
        raw, pos = _take(buf, pos, 4)
        return struct.unpack("<f", raw)[0], pos
    if t == "double":
        raw, pos = _take(buf, pos, 8)
        return struct.unpack("<d", raw)[0], pos
    if t in ("string", "bytes"):
        n, pos = _read_long(buf, pos)
        raw, pos = _take(buf, pos, n)
        if t == "bytes":
            return raw, pos
        try:
            return raw.decode("utf-8"), pos
        except UnicodeDecodeError as e:
            raise AvroError("invalid UTF-8 string") from e
    raise AvroError(f"unsupported type {t!r}")


def decode_record(fields: list[Field], body: bytes) -> dict:
    """Decode a whole body; every byte must be used."""
    pos, out = 0, {}
    for f in fields:
        if isinstance(f.type, list):
            idx, pos = _read_long(body, pos)
            if not 0 <= idx < len(f.type):
                raise AvroError("union branch out of range")
            out[f.name], pos = _decode_value(f.type[idx], body, pos)
        else:
            out[f.name], pos = _decode_value(f.type, body, pos)
    if pos != len(body):
        raise AvroError("trailing bytes")
    return out


def resolve(record: dict, reader: list[Field]) -> dict:
    """Schema resolution: reader fields the writer lacks take their default
    (NULL when none); writer fields the reader lacks are dropped."""
    return {f.name: record.get(f.name, f.default if f.has_default else None) for f in reader}


MAGIC = b"\x00"


def frame(schema_id: int, body: bytes) -> bytes:
    """Wire frame: magic byte 0, 4-byte big-endian schema id, Avro body."""
    return MAGIC + struct.pack(">I", schema_id) + body
