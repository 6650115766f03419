"""Routing rows aside instead of losing them: late rows and dead letters.

``flag_late`` decides lateness against the event-time high mark of all rows
strictly earlier in log order. That is a running maximum over a total order,
computed without funnelling the log through one task: the log is range
partitioned on its order, each task computes a local exclusive running
maximum over its sorted slice as it streams by, the per-slice maxima (one
row per slice) give each slice its carried-in maximum, and the two are
combined.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.operators.joins import checked_broadcast
from tidewater.session import materialize

#: The high mark before any row.
LOWEST = -(2**63)


def _with_prev_high(order: Sequence[str], time_col: str):
    """A function for ``mapInArrow`` that adds to rows sorted by ``order`` the greatest
    ``time_col`` of the rows strictly before. It holds one batch at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last row's order, the high mark before the rows equal to it, and the one so far.
        last, before, high = None, LOWEST, LOWEST
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in order])
            starts = np.ones(len(keys), dtype=bool)
            starts[0] = last is None or (keys[0] != last).any()
            starts[1:] = (keys[1:] != keys[:-1]).any(axis=1)
            times = batch.column(time_col).to_numpy(zero_copy_only=False)
            highs = np.maximum.accumulate(np.concatenate([[high], times]))
            # Rows equal in log order share the maximum of the rows before all of them.
            prev = np.concatenate([[before], highs[:-1][starts]])[np.cumsum(starts)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prev)], names=[*batch.schema.names, "_prev_high"])
            last, before, high = keys[-1], prev[-1], highs[-1]

    return run


def flag_late(
    df: DataFrame,
    order: Sequence[str],
    time_col: str,
    delay_seconds: int,
    slices: int,
) -> DataFrame:
    """Add ``is_late``: ``time_col`` is more than ``delay_seconds`` behind the
    greatest ``time_col`` of all rows strictly before it in ``order``.
    ``order`` columns must be timestamps or integers."""
    types = dict(df.dtypes)

    def us(c: str):
        return F.unix_micros(F.col(c)) if types[c] == "timestamp" else F.col(c).cast("bigint")

    keyed = df.withColumn("_t", us(time_col))
    for i, c in enumerate(order):
        keyed = keyed.withColumn(f"_o{i}", us(c))
    okeys = [f"_o{i}" for i in range(len(order))]
    ranged = keyed.repartitionByRange(slices, *okeys).withColumn("_slice", F.spark_partition_id())
    schema = StructType([*ranged.schema.fields, StructField("_prev_high", LongType())])
    # Written once: the slice maxima and the rows must come from the same
    # range partitioning, and the sort per slice should run a single time.
    local = materialize(ranged.sortWithinPartitions(*okeys).mapInArrow(_with_prev_high(okeys, "_t"), schema), "flag_late")
    highs = local.groupBy("_slice").agg(F.max("_t").alias("_high"))
    carried = highs.withColumn(
        "_carried", F.max("_high").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_slice", "_carried")
    joined = local.join(checked_broadcast(carried), "_slice", "left")
    high = F.greatest(F.col("_prev_high"), F.coalesce(F.col("_carried"), F.lit(LOWEST)))
    has_high = high > F.lit(LOWEST)
    late = has_high & (F.col("_t") < high - F.lit(delay_seconds * 1_000_000))
    return joined.withColumn("is_late", late).drop("_t", *okeys, "_slice", "_prev_high", "_carried")
