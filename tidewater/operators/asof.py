"""Joining facts to the version of something that held at their time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.skew import sliced_last_values


def as_of_join(
    facts: DataFrame, versions: DataFrame, key: str, at: str, valid_from: str, valid_to: str, number: str, name: str = "held"
) -> DataFrame:
    """``facts`` with the row of ``versions`` that is valid at the time ``at``, as the
    struct column ``name``. Facts without one are left out.

    A version holds from ``valid_from`` (null: since ever) until before ``valid_to``
    (null: for ever). Those of one key don't overlap and are ordered by ``number``. Both
    sides are merged in time order and the last version is carried forward, so the work
    doesn't grow with versions times facts of a key, and a key with very many rows is
    cut into slices.
    """

    def placed(time: str, kind: int, tiebreak: Column) -> Column:
        # At the same moment, versions come before facts.
        return F.struct(F.col(time).alias("time"), F.lit(kind).alias("kind"), tiebreak.cast("long").alias("number")).alias("_order")

    starts = versions.select(F.col(key).alias("_owner"), placed(valid_from, 0, F.col(number)), F.struct(*versions.columns).alias("_version"))
    rows = facts.filter(F.col(at).isNotNull()).select(F.col(key).alias("_owner"), placed(at, 1, F.lit(0)), F.struct(*facts.columns).alias("_fact"))
    merged = starts.unionByName(rows, allowMissingColumns=True)
    held = sliced_last_values(merged, "_owner", ["_order"], ["_version"]).filter("_fact is not null and _version is not null")
    end = F.col("_version")[valid_to]
    return held.filter(end.isNull() | (F.col("_fact")[at] < end)).select("_fact.*", F.col("_version").alias(name))
