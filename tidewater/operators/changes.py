"""Table changes as DataFrame transforms: change application, cell-level
upserts, merges, point-in-time state, diffs, TTL views and DML rewrites.

Change application is a fold of *cell events*. Every change row (and every
row of a starting snapshot) becomes an event ``(key, seq, op, ts, written,
values)``; for each column the surviving cell is the latest event that either
wrote the column or deleted the row, and the row exists when the latest event
of the key is not a delete. Both are ``max_by`` aggregates, so:

* the fold is one aggregate with a map-side partial step, so a hot key costs
  one partial row per task;
* arrival order does not matter, and replaying a change (same ``seq``)
  changes nothing, so micro-batches can be merged idempotently;
* the folded cells are themselves events, so a stored state can be merged
  with later changes by the same aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ordering value of snapshot cells: older than any captured change.
SNAPSHOT_SEQ = -(2**63)


def snapshot_events(snapshot: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """A starting table as events that wrote every column, before any change."""
    return snapshot.select(
        F.col(key),
        F.lit(SNAPSHOT_SEQ).cast("bigint").alias("seq"),
        F.lit("S").alias("op"),
        F.lit(None).cast("timestamp").alias("commit_ts"),
        F.array(*[F.lit(c) for c in columns]).alias("written"),
        *[F.col(c) for c in columns],
    )


def change_events(changes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Captured changes (``op`` in I, U, D; ``written`` lists set columns)."""
    return changes.select(
        F.col(key), F.col("seq").cast("bigint").alias("seq"), "op", "commit_ts", "written", *[F.col(c) for c in columns]
    )


def _latest_cells(columns: Sequence[str], seq: Column, prefix: str = "") -> list[Column]:
    is_del = F.col("op") == "D"
    aggs = [F.max_by(F.struct("seq", "op", "commit_ts"), seq).alias(f"{prefix}_last")]
    for c in columns:
        touches = is_del | F.array_contains(F.col("written"), F.lit(c))
        cell = F.struct(F.col("seq"), is_del.alias("deleted"), F.col(c).alias("value"), F.col("commit_ts").alias("ts"))
        aggs.append(F.max_by(cell, F.when(touches, seq)).alias(f"{prefix}_cell_{c}"))
    return aggs


def fold_cells(events: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per key: the latest event (``_last``) and, per column, the latest
    event that wrote it or deleted the row (``_cell_<col>``)."""
    return events.groupBy(key).agg(*_latest_cells(columns, F.col("seq")))


def cell_state_events(cells: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Re-express folded cells as events so they can be folded again with
    newer changes (merging a stored state with a micro-batch)."""
    last = F.col("_last")
    rows = [
        cells.select(
            F.col(key),
            last.seq.alias("seq"),
            last.op.alias("op"),
            last.commit_ts.alias("commit_ts"),
            F.array().cast("array<string>").alias("written"),
            *[F.lit(None).alias(c) for c in columns],
        )
    ]
    for c in columns:
        cell = F.col(f"_cell_{c}")
        rows.append(
            cells.filter(cell.isNotNull()).select(
                F.col(key),
                cell.seq.alias("seq"),
                F.when(cell.deleted, F.lit("D")).otherwise(F.lit("W")).alias("op"),
                cell.ts.alias("commit_ts"),
                F.when(cell.deleted, F.array()).otherwise(F.array(F.lit(c))).cast("array<string>").alias("written"),
                *[(cell.value if other == c else F.lit(None)).alias(other) for other in columns],
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def materialize(cells: DataFrame, key: str, columns: Sequence[str], types: Mapping[str, str] | None = None) -> DataFrame:
    """Current rows from folded cells: keys whose latest event is not a
    delete, each column's surviving value, the column's write time
    (``<col>_ts``; NULL for snapshot values or cells reset by a delete),
    ``last_seq`` and ``write_time`` of the last applied change (NULL when the
    row is untouched since the snapshot)."""
    last = F.col("_last")
    out = []
    for c in columns:
        cell = F.col(f"_cell_{c}")
        value = F.when(~cell.deleted, cell.value)
        if types and c in types:
            value = value.cast(types[c])
        out.append(value.alias(c))
        out.append(F.when(~cell.deleted, cell.ts).alias(f"{c}_ts"))
    from_change = last.seq != F.lit(SNAPSHOT_SEQ)
    return cells.filter(last.op != "D").select(
        F.col(key),
        *out,
        F.when(from_change, last.seq).alias("last_seq"),
        F.when(from_change, last.commit_ts).alias("write_time"),
    )


def apply_changes(
    table: DataFrame,
    changes: DataFrame,
    key: str,
    columns: Sequence[str],
    at: Column | None = None,
) -> DataFrame:
    """Table state after applying ``changes`` (optionally only those with
    ``commit_ts <= at``) to ``table``; see ``materialize`` for the columns."""
    if at is not None:
        changes = changes.filter(F.col("commit_ts") <= at)
    events = snapshot_events(table, key, columns).unionByName(change_events(changes, key, columns))
    types = dict(table.select(*columns).dtypes)
    return materialize(fold_cells(events, key, columns), key, columns, types)


def merge_upsert(target: DataFrame, source: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """MERGE: matched target rows take the source values, unmatched source
    rows are inserted, other target rows stay; ``action`` says which.
    ``source`` must hold one row per key."""
    t = target.select(key, *columns).withColumn("_t", F.lit(True))
    s = source.select(key, *[F.col(c).alias(f"_s_{c}") for c in columns]).withColumn("_s", F.lit(True))
    j = t.join(s, on=key, how="full_outer")
    action = (
        F.when(F.col("_t") & F.col("_s"), F.lit("updated"))
        .when(F.col("_s"), F.lit("inserted"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select(
        key,
        *[F.when(F.col("_s"), F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) for c in columns],
        action.alias("action"),
    )


def latest_by(df: DataFrame, key: str, order: str, columns: Sequence[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order``."""
    agg = df.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in columns]), order).alias("_r"))
    return agg.select(key, *[F.col("_r").getField(c).alias(c) for c in columns])


def update_where(table: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """UPDATE ... SET ... WHERE: one projection in which every right-hand
    side reads the old row; a NULL predicate leaves the row unchanged."""
    hit = F.coalesce(predicate, F.lit(False))
    return table.select(
        *[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c) for c in table.columns]
    )


def delete_keys(table: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Remove the rows whose ``on`` value appears in ``keys`` (anti join)."""
    return table.join(keys.select(on).distinct(), on=on, how="left_anti")


def insert_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """INSERT: append rows; columns they lack are NULL."""
    return table.unionByName(rows.select(*[c for c in rows.columns if c in table.columns]), allowMissingColumns=True)


def snapshot_diff(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Rows created (``+``), deleted (``-``) or modified (``M``) between two
    snapshots, with the differing column names (NULL equals NULL)."""
    o = old.select(key, *[F.col(c).alias(f"_o_{c}") for c in columns]).withColumn("_o", F.lit(True))
    n = new.select(key, *[F.col(c).alias(f"_n_{c}") for c in columns]).withColumn("_n", F.lit(True))
    return _marked(o.join(n, on=key, how="full_outer"), key, columns)


def net_changes(table: DataFrame, changes: DataFrame, key: str, columns: Sequence[str], since: Column) -> DataFrame:
    """``snapshot_diff`` of the table as it stood at ``since`` and as it is after all
    ``changes``. One aggregate gives both states, so nothing is read or joined twice."""
    events = snapshot_events(table, key, columns).unionByName(change_events(changes, key, columns))
    early = F.when((F.col("op") == "S") | (F.col("commit_ts") <= since), F.col("seq"))
    folded = events.groupBy(key).agg(*_latest_cells(columns, early, "_o"), *_latest_cells(columns, F.col("seq"), "_n"))

    def state(prefix: str) -> list[Column]:
        exists = F.col(f"{prefix}_last.op") != "D"
        cells = {c: F.col(f"{prefix}_cell_{c}") for c in columns}
        values = [F.when(exists & ~cell.deleted, cell.value).alias(f"{prefix}_{c}") for c, cell in cells.items()]
        return [F.when(exists, F.lit(True)).alias(prefix), *values]

    states = folded.select(key, *state("_o"), *state("_n"))
    return _marked(states.filter(F.coalesce("_o", "_n").isNotNull()), key, columns)


def _marked(j: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    changed = F.filter(
        F.array(*[F.when(~F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}")), F.lit(c)) for c in columns]),
        lambda x: x.isNotNull(),
    )
    mark = F.when(F.col("_o").isNull(), F.lit("+")).when(F.col("_n").isNull(), F.lit("-")).otherwise(F.lit("M"))
    both = F.col("_o").isNotNull() & F.col("_n").isNotNull()
    out = j.select(
        key,
        mark.alias("mark"),
        F.when(both, changed).otherwise(F.array().cast("array<string>")).alias("changed"),
        *[F.col(f"_o_{c}") for c in columns],
        *[F.col(f"_n_{c}") for c in columns],
    )
    return out.filter((F.col("mark") != "M") | (F.size("changed") > 0))


def alter_columns(table: DataFrame, add: Mapping[str, str] | None = None, retype: Mapping[str, str] | None = None) -> DataFrame:
    """ALTER TABLE: add NULL columns and change column types (the data is
    rewritten by whoever stores the result)."""
    out = table
    for c, t in (retype or {}).items():
        out = out.withColumn(c, F.col(c).cast(t))
    for c, t in (add or {}).items():
        out = out.withColumn(c, F.lit(None).cast(t))
    return out


def ttl_view(table: DataFrame, write_ts: str, ttl_seconds: int, as_of: Column) -> DataFrame:
    """Remaining life per row under a time-to-live; rows without a write
    time never expire, expired rows are hidden."""
    elapsed_us = F.unix_micros(as_of) - F.unix_micros(F.col(write_ts))
    remaining = F.floor((F.lit(ttl_seconds * 1_000_000) - elapsed_us) / F.lit(1_000_000)).cast("bigint")
    out = table.withColumn("remaining_seconds", F.when(F.col(write_ts).isNotNull(), remaining))
    return out.filter(F.col("remaining_seconds").isNull() | (F.col("remaining_seconds") > 0))
