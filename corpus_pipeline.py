"""Turns raw documents into a training mix, stage by stage.

Every stage takes what the one before it kept and is written as Parquet under the
session's shared folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.decontamination import find_contamination, is_contaminated
from tidewater.llm.lines import drop_shared_lines
from tidewater.llm.mixing import mix_sources
from tidewater.llm.quality import classify_quality
from tidewater.llm.simhash import near_duplicates
from tidewater.operators.joins import checked_broadcast
from tidewater.session import materialize
from tidewater.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without those in ``ids (doc_id)``. Only ids are written and, where
    they are few enough, broadcast."""
    return docs.join(checked_broadcast(materialize(ids, "pipeline")), "doc_id", "left_anti").select(docs.columns)


def _identified(docs: DataFrame) -> DataFrame:
    """``docs`` with an id of its own for every text. Repeated rows become one. Documents
    without an id, and all but one of different texts under one id, get a hash of id
    and text. Only these rows are shuffled."""
    counts = docs.groupBy(F.col("doc_id").alias("shared")).count()
    shared = materialize(counts.filter("count > 1 or shared is null").select("shared"), "pipeline")
    same = F.col("doc_id").eqNullSafe(F.col("shared"))
    if shared.isEmpty():
        return docs
    shared = checked_broadcast(shared)
    rows = docs.join(shared, same, "left_semi").groupBy("doc_id", "text").agg(F.min(F.struct(*docs.columns)).alias("row"))
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy("text")) == 1
    small = docs.schema["doc_id"].dataType.simpleString() == "int"
    made = (F.hash if small else F.xxhash64)("doc_id", "text").cast(docs.schema["doc_id"].dataType)
    own = F.when(first & F.col("doc_id").isNotNull(), F.col("doc_id")).otherwise(made)
    rows = rows.select(F.col("row").withField("doc_id", own).alias("row")).select("row.*")
    return docs.join(shared, same, "left_anti").unionByName(rows)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject, each under an id of its
    own."""
    docs = _identified(docs)
    judged = classify_quality(docs, read_table(spark, sf_dir, "labels"))
    return _without(docs, judged.filter("rejected").select("doc_id"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one has. Those left without any
    text go."""
    kept = drop_shared_lines(docs).select(docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long")).filter(F.trim("text") != "")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    docs = _identified(docs)
    groups = near_duplicates(docs)
    return _without(docs, groups.filter("doc_id != component_id").select("doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't hold benchmark text."""
    found = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _without(docs, found.filter(is_contaminated()).select("doc_id"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix takes words from, with how many (``taken``) of how
    many (``size``); a document can be taken several times."""
    taken = mix_sources(docs).filter("taken > 0").select("doc_id", "size", "taken")
    return docs.join(checked_broadcast(materialize(taken, "pipeline")), "doc_id")


STAGES = [
    ("quality", keep_good_documents),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
