"""Column expressions for delimited text lines (staged CSV files held as lines).

Fields are split at separators outside double quotes; a quoted field loses
its enclosing quotes and ``""`` inside it becomes ``"``. Everything runs as
built-in regular-expression and higher-order array functions, so the parse
stays inside whole-stage code generation.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _field_pattern(sep: str) -> str:
    s = re.escape(sep)
    # One field followed by its separator: a quoted run (with "" escapes) or
    # any run of non-separator characters.
    return f'(?:"(?:[^"]|"")*"|[^{s}]*){s}'


def strip_one_cr(line: Column) -> Column:
    """Remove a single trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def unquote(field: Column) -> Column:
    """Strip enclosing double quotes and undouble inner ones; unquoted text
    is returned as is."""
    quoted = field.rlike(r'^"(?:[^"]|"")*"$')
    body = field.substr(F.lit(2), F.length(field) - F.lit(2))
    return F.when(quoted, F.regexp_replace(body, '""', '"')).otherwise(field)


def split_fields(line: Column, sep: str = ",") -> Column:
    """Array of unquoted fields of one delimited line (a blank line gives one
    empty field)."""
    raw = F.regexp_extract_all(F.concat(line, F.lit(sep)), F.lit(_field_pattern(sep)), 0)
    trimmed = F.transform(raw, lambda f: f.substr(F.lit(1), F.length(f) - F.lit(len(sep))))
    return F.transform(trimmed, unquote)


def field(fields: Column, i: int) -> Column:
    """0-based field ``i``; NULL when the line is shorter."""
    return F.get(fields, i)


def null_if(value: Column, tokens: Sequence[str]) -> Column:
    """NULL when ``value`` equals one of ``tokens`` (exact match)."""
    return F.when(~value.isin(*tokens), value)


INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def to_int(value: Column, type_: str = "int") -> Column:
    """Integer text to ``int``/``bigint``; NULL when it does not parse or overflows."""
    return F.when(value.rlike(INT_PATTERN), value.try_cast(type_))


def to_decimal(value: Column, precision: int = 18, scale: int = 2) -> Column:
    """Plain decimal text to ``decimal(p, s)``, rounded half up; NULL otherwise."""
    return F.when(value.rlike(DECIMAL_PATTERN), value.try_cast(f"decimal({precision},{scale})"))


def to_date(value: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """``yyyy-MM-dd`` text to a date; NULL for other shapes or impossible dates."""
    return F.when(value.rlike(DATE_PATTERN), F.try_to_timestamp(value, F.lit(fmt)).cast("date"))
