"""Window functions: numbering, ranking, neighbours and per-key limits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column], n: int, rank_name: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of every key by ``order``.

    ``row_number() <= n`` lets Spark insert a partial WindowGroupLimit before
    the shuffle, so each task forwards at most ``n`` rows per key, however
    hot the key is.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).filter(F.col(rank_name) <= n)
