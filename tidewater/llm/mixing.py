"""Mixing sources to target weights by words.

Every document gets a hash-random key. The documents of a source, in key
order, are taken from the start until the source's word budget is used up,
going round again when the budget exceeds the source. The position of a
document comes from a distributed prefix sum: the key space is cut into equal
ranges, which hold about equally many documents because keys are uniform, so
a source of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import materialize
from tidewater.sources.tables import read_table

#: Documents per key range, on average.
RANGE_ROWS = 10_000
#: No document is taken more often than this.
MAX_EPOCHS = 3
#: Weights given to the sources in turn, in the order of their names.
WEIGHTS = (1, 2, 3)


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(source: Column) -> Column:
    """1, 2, 3, 1, 2, ... over the sources by code point, null last."""
    turn = (F.row_number().over(Window.orderBy(source.isNull(), source)) - 1) % len(WEIGHTS)
    return F.element_at(F.array(*map(F.lit, WEIGHTS)), turn + 1)


def source_targets(sizes: DataFrame, weight=cyclic_weights, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``(source, source_size, target)`` from one row per source.

    All words together are shared out by weight. A target stops at
    ``max_epochs`` times its source, and what is left over goes to the others
    by weight, until none is above. The result of that is a common level ``l``
    with ``target = min(max_epochs * size, l * weight)``. Sources that stop are
    those with the least words per weight, so running sums in that order give
    the level. There is one row per source name, so this table is small.
    """
    weighted = sizes.select("source", "source_size", weight(F.col("source")).cast("double").alias("weight"))
    cap = F.col("source_size") * F.lit(float(max_epochs))
    by_ratio = Window.orderBy(cap / F.col("weight"), F.col("source").isNull(), "source")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # The level if exactly the sources before this one stop.
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighted.withColumns({"cap": cap, "level": left / open_weight})
    # Stopping a source raises the level while it is above that source's own,
    # and lowers it from then on, so the right one is the highest.
    level = F.max("level").over(everything)
    return levels.select(
        "source", "source_size", F.least("cap", F.coalesce(level, F.lit(0.0)) * F.col("weight")).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weight=cyclic_weights,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 7,
) -> DataFrame:
    """One row per document: ``(id, size, source_size, target, taken)``.

    ``taken`` is the number of words that the mix takes from the document,
    repeats included. A source's ``taken`` add up to its target, rounded down:
    the last document of the last round is cut at the budget. The choice
    depends on ids, sizes and ``seed`` only, so a rerun takes the same.

    A null source is a source of its own. Documents without words are kept with
    ``taken`` 0, and repeated rows count as often as they occur.
    """
    documents = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            F.xxhash64(F.lit(seed), F.col(id_col)).alias("key"),
        ),
        "mixing",
    )
    ranges = max(1, documents.count() // RANGE_ROWS)
    # The upper 31 bits of the key, scaled to the number of ranges.
    key_range = F.floor((F.shiftright("key", 33) + 2**30) * ranges / 2**31)
    documents = documents.withColumn("key_range", key_range)

    per_range = materialize(documents.groupBy("source", "key_range").agg(F.sum("size").alias("range_size")), "mixing")
    earlier = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_range.select(
        "source", "key_range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("range_start")
    )
    targets = source_targets(per_range.groupBy("source").agg(F.sum("range_size").alias("source_size")), weight, max_epochs)

    s, t = starts.alias("s"), targets.alias("t")
    plan = s.join(t, F.col("s.source").eqNullSafe(F.col("t.source"))).select("s.*", "source_size", "target")
    d, p = documents.alias("d"), plan.alias("p")
    placed = d.join(
        p, F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.key_range") == F.col("p.key_range"))
    ).select("d.*", "range_start", "source_size", "target")
    in_range = (
        Window.partitionBy("source", "key_range").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    )
    before = F.col("range_start") + F.coalesce(F.sum("size").over(in_range), F.lit(0))
    budget = F.floor("target")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - rounds * F.col("source_size")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - before))
    return placed.select(F.col("id").alias(id_col), "size", "source_size", "target", taken.cast("long").alias("taken"))


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes from every document."""
    return mix_sources(read_table(spark, folder, "documents", "doc_id", "source", "text"))
