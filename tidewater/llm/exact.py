"""Exact duplicates: of texts that differ in white space only, one row stays.

Frequent texts are treated apart, so that no task gets all copies of one: a
Misra-Gries style sketch names the digests that may be frequent, their winners
are settled exactly by a partial aggregation and joined to the rows map-side,
and only the remaining digests, each of few rows, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.columns import WHITESPACE
from tidewater.session import materialize
from tidewater.sources.tables import read_table

#: Frequent digests settled map-side. This also bounds what is broadcast: one
#: row of about 100 bytes for each.
FREQUENT = 1000
#: Counters of the sketch. It finds every digest with more than about one row
#: in this many.
COUNTERS = 16384


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``(id, digest, keep_id, group_size)``.

    Texts are equal when they are identical without their ASCII white space; a
    null text counts as empty, and all empty texts are equal. Of equal texts
    the longest original stays, and of those the smallest id; a row stays where
    ``keep_id`` is its own id. Repeated rows are counted and reported each.
    Rows with a null id are compared too and only stay when no other row does.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digests = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.sha2(F.translate(text, WHITESPACE, ""), 256).alias("digest"),
            F.length(text).alias("length"),
        ),
        "exact_dedup",
    )
    # The longest original wins, then the smallest id. Ids of any type order
    # by the minimum, so the length is negated.
    winner = F.min(F.struct((-F.col("length")).alias("length"), F.col("id").isNull().alias("no_id"), F.col("id")))["id"]
    group = [winner.alias("keep_id"), F.count(F.lit(1)).alias("group_size")]

    sketch = digests.select(F.expr(f"approx_top_k(digest, {FREQUENT}, {COUNTERS})").alias("top"))
    frequent = sketch.select(F.explode("top").alias("top")).filter("top.count > 1").select(F.col("top.item").alias("digest"))
    frequent = materialize(
        digests.join(F.broadcast(frequent), "digest", "left_semi").groupBy("digest").agg(*group), "exact_dedup"
    )
    settled = digests.join(F.broadcast(frequent), "digest")
    rest = digests.join(F.broadcast(frequent), "digest", "left_anti")
    rest = rest.join(rest.groupBy("digest").agg(*group), "digest")
    columns = [F.col("id").alias(id_col), "digest", "keep_id", "group_size"]
    return settled.select(*columns).unionByName(rest.select(*columns))


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which copy of its text stays and how many there are."""
    found = exact_duplicates(read_table(spark, folder, "documents", "doc_id", "text"))
    return found.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
