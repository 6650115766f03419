"""Keeping a second copy of a partitioned dataset up to date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.joins import checked_broadcast
from tidewater.session import materialize
from tidewater.sources.files import write_partitioned


def partition_digests(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows and checksums of each partition. The checksums add up two hashes of every
    row, so neither the order of rows nor the layout of files matters, but how often a
    row occurs does."""
    # A hash passes over nulls; the second argument says where they are.
    row = [*df.columns, F.array(*[F.col(c).isNull() for c in df.columns])]
    seeds = [F.xxhash64(*row), F.xxhash64(F.lit("again"), *row)]
    sums = [F.sum(h.cast("decimal(20,0)")).alias(f"sum{i}") for i, h in enumerate(seeds)]
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), *sums)


def sync_partitions(source: DataFrame, copy: DataFrame, path: str, by: Sequence[str]) -> DataFrame:
    """Make ``copy``, which lies at ``path`` in partitions ``by``, equal to ``source``, and
    return what was done: ``(*by, source_rows, copy_rows, action)``.

    Each side is summed up where it is and only the sums are compared. Partitions that
    differ in any value or in how often a row occurs are written anew (``replaced``), and
    missing ones ``added``; rows of equal ones (``same``) don't leave their store and
    their files stay. Partitions that only the copy has are neither reported nor removed.
    """
    columns = [c for c in source.columns if c in copy.columns]
    ours = partition_digests(source.select(columns), by)
    theirs = partition_digests(copy.select(columns), by).select(*[F.col(c).alias(f"_{c}") for c in [*by, "rows", "sum0", "sum1"]])
    match = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by]
    condition = match[0]
    for more in match[1:]:
        condition &= more
    equal = (F.col("rows") == F.col("_rows")) & (F.col("sum0") == F.col("_sum0")) & (F.col("sum1") == F.col("_sum1"))
    action = F.when(F.col("_rows").isNull(), "added").when(equal, "same").otherwise("replaced")
    found = ours.join(theirs, condition, "left").select(
        *by, F.col("rows").alias("source_rows"), F.coalesce("_rows", F.lit(0)).alias("copy_rows"), action.alias("action")
    )
    # Stored before the copy changes.
    report = materialize(found, "sync_partitions")
    stale = report.filter("action != 'same'").select(*[F.col(c).alias(f"_{c}") for c in by])
    if not stale.isEmpty():
        write_partitioned(source.join(checked_broadcast(stale), condition, "left_semi"), path, by, mode="overwrite")
    return report
