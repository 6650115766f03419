"""Shopping carts left without a purchase, found while the clickstream runs.

Open carts are kept in Spark's state store. Users are dealt to a fixed number of groups
that share a state entry, so Python runs once for a group and batch and not once for a
user. Rows that carry the log's time go to every group, which is how a cart whose user
doesn't come back is noticed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Groups that users are dealt to. It is part of the stored state: a stream that has
#: started keeps its number.
GROUPS = 256
CART_SCHEMA = "user_id string, opened_at timestamp, last_added_at timestamp, additions long"
_STATE = "users array<string>, opened array<long>, last array<long>, additions array<long>"
_OPEN = ["user", "opened", "at", "additions"]


def advance_carts(carts: pd.DataFrame, events: pd.DataFrame, clock: int, limit: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The carts that are abandoned by now and those still open.

    ``carts (user, opened, at, additions)`` were open before and ``events (user, opened,
    at, additions, partition, offset)`` came since, in any order; a purchase has no
    additions. Times are in microseconds. A cart is abandoned when more than ``limit``
    passes after its last addition without a purchase.
    """
    rows = pd.concat([carts.assign(partition=-1, offset=-1), events], ignore_index=True)
    rows = rows.sort_values(["user", "at", "partition", "offset"], ignore_index=True)
    before, after = rows.shift(1), rows.shift(-1)
    is_add = rows.additions > 0
    follows = (before.user == rows.user) & (before.additions > 0) & (rows["at"] - before["at"] <= limit)
    rows["cart"] = (is_add & ~follows).cumsum()
    # What comes after the row: another one of its user, in time or not, or nothing yet.
    has_next = after.user == rows.user
    in_time = has_next & (after["at"] - rows["at"] <= limit)
    rows["ends"] = ~in_time
    rows["gone"] = ~in_time & (has_next | (clock - rows["at"] > limit))
    found = rows[is_add].groupby("cart", sort=False).agg(
        user=("user", "first"), opened=("opened", "first"), at=("at", "last"), additions=("additions", "sum"),
        ends=("ends", "last"), gone=("gone", "last"),
    )
    return found.loc[found.gone, _OPEN], found.loc[found.ends & ~found.gone, _OPEN]


def abandoned_carts(events: DataFrame, minutes: int = 60, groups: int = GROUPS) -> DataFrame:
    """A stream of carts that were left for more than ``minutes``, from ``events
    (user_id, event_type, timestamp, partition, offset)`` in which rows without a user
    only tell the time. Batches have to come in log order.

    Decided carts leave the state, so it holds the carts of the last ``minutes`` only.
    A task holds the additions and purchases that one batch has for a group.
    """
    limit = minutes * 60_000_000
    own = F.array(F.pmod(F.xxhash64("user_id"), F.lit(groups)).cast("int"))
    everyone = F.sequence(F.lit(0), F.lit(groups - 1))
    rows = events.filter("user_id is null or event_type in ('add_to_cart', 'purchase')").select(
        F.explode(F.when(F.col("user_id").isNull(), everyone).otherwise(own)).alias("group"),
        F.col("user_id").alias("user"),
        F.unix_micros("timestamp").alias("at"),
        F.when(F.col("event_type") == "add_to_cart", 1).otherwise(0).alias("additions"),
        "partition",
        "offset",
    )

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        came = pd.concat(batches, ignore_index=True)
        clock = int(came["at"].max())
        carts = pd.DataFrame(dict(zip(_OPEN, map(list, state.get), strict=True)) if state.exists else {c: [] for c in _OPEN})
        new = came[came.user.notna()].assign(opened=lambda rows: rows["at"])
        if len(carts) + len(new) == 0:
            return
        gone, still_open = advance_carts(carts, new.drop(columns="group"), clock, limit)
        if len(still_open):
            state.update(tuple(still_open[c].tolist() for c in _OPEN))
        elif state.exists:
            state.remove()
        if len(gone):
            times = {name: pd.to_datetime(gone[column].astype("int64"), unit="us") for name, column in (("opened_at", "opened"), ("last_added_at", "at"))}
            yield pd.DataFrame({"user_id": gone.user, **times, "additions": gone.additions.astype("int64")})

    return rows.groupBy("group").applyInPandasWithState(step, CART_SCHEMA, _STATE, "append", GroupStateTimeout.NoTimeout)
