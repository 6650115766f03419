"""Grouped and global aggregates.

All of these are hash aggregates that Spark splits into a partial step before
the shuffle and a final step after it (the map-side combiner), so a hot key
costs one partial row per task rather than all its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_aggregates(df: DataFrame, column: str) -> DataFrame:
    """COUNT(*), COUNT(col), SUM, AVG, MIN, MAX with no grouping key."""
    c = F.col(column)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(c).alias("values"),
        F.sum(c).alias("sum_value"),
        F.avg(c).alias("avg_value"),
        F.min(c).alias("min_value"),
        F.max(c).alias("max_value"),
    )


def group_having(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column], having: Column) -> DataFrame:
    """Group, aggregate, then keep only the groups that satisfy ``having``."""
    return df.groupBy(*keys).agg(*aggs).filter(having)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its
    own top k and only those reach the final merge. The rank is numbered over
    those k rows alone.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_groups(
    df: DataFrame,
    keys: Sequence[str],
    measure: Column,
    measure_name: str,
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Aggregate per key, then the ``k`` largest groups, ties by key ascending."""
    grouped = df.groupBy(*keys).agg(measure.alias(measure_name))
    order = [F.col(measure_name).desc()] + [F.col(k_).asc_nulls_last() for k_ in keys]
    return top_k(grouped, order, k, rank_name)


def skew_profile(df: DataFrame, key: str, k: int, total_rows: int) -> DataFrame:
    """The ``k`` heaviest non-null keys with their share of ``total_rows``."""
    counted = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    top = top_k(counted, [F.col("rows").desc(), F.col(key).asc()], k)
    return top.withColumn("share", F.col("rows") / F.lit(float(total_rows)) if total_rows else F.lit(None).cast("double"))


def record_counters(df: DataFrame, **predicates: Column) -> DataFrame:
    """Named counters over one pass: the total row count plus, per keyword,
    the rows where the predicate holds (one partial count per task)."""
    return df.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.coalesce(p, F.lit(False))).alias(name) for name, p in predicates.items()],
    )
