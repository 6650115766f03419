"""Column expressions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Elements whose running total is built by one fold. A fold copies what it
#: has built so far, so long arrays are cut into blocks of this many elements.
_BLOCK = 512


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    return F.translate(text, UPPER, UPPER.lower())


def once(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed a single time, however often
    ``body`` mentions it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _totals(values: Column, first: Column) -> Column:
    start = F.struct(first.cast("long").alias("total"), F.array().cast("array<bigint>").alias("before"))

    def add(acc: Column, value: Column) -> Column:
        return F.struct(
            (acc["total"] + value).alias("total"), F.concat(acc["before"], F.array(acc["total"])).alias("before")
        )

    return F.aggregate(values, start, add)["before"]


def totals_before(values: Column) -> Column:
    """For each element of an array of integers, the sum of all earlier ones."""

    def in_blocks(values: Column) -> Column:
        last = ((F.size(values) - 1) / _BLOCK).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(values, b * _BLOCK + 1, _BLOCK))

        def offsets(blocks: Column) -> Column:
            sums = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0).cast("long"), lambda a, v: a + v))
            return F.flatten(F.zip_with(blocks, _totals(sums, F.lit(0)), _totals))

        return once(blocks, offsets)

    return once(F.transform(values, lambda v: v.cast("long")), in_blocks)
