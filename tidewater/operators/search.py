"""Full-text search through a stored inverted index.

The index has one row for each word and block of documents: the places of the documents
in the block as gaps to the one before, which compress well, and how often the word
occurs in each. Rows are sorted by word, so Parquet's own statistics let a search open
only the parts with its words.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.text import fold_case, strip_non_alnum, tokens
from tidewater.operators.joins import checked_broadcast

#: Documents of a block, so also the longest list in a row.
BLOCK = 1 << 16
#: How soon further occurrences of a word stop adding to the score, and how much longer
#: documents are marked down.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def search_words(text: Column) -> Column:
    """The words of a text for searching: case-folded, without punctuation around."""
    return F.filter(F.transform(tokens(text), lambda t: fold_case(strip_non_alnum(t))), lambda t: t != "")


def build_index(docs: DataFrame, text: str, path: str) -> None:
    """Index ``docs`` by the words of the column ``text`` at ``path``. The other columns
    are kept to be returned by searches. A null text has no words."""
    spark = docs.sparkSession
    words = F.coalesce(search_words(F.col(text)), F.array().cast("array<string>"))
    numbered = docs.withColumn("_words", words).drop(text).withColumn("_doc", F.monotonically_increasing_id())
    # Stored with the words, so that the generated numbers stay with their documents.
    documents = os.path.join(path, "documents")
    numbered.withColumn("_length", F.size("_words")).write.parquet(documents)
    found = spark.read.parquet(documents).select("_doc", F.explode("_words").alias("word"))
    block, place = F.shiftright("_doc", 16).alias("block"), F.col("_doc").bitwiseAND(BLOCK - 1).cast("int").alias("place")
    counts = found.groupBy("word", "_doc").agg(F.count(F.lit(1)).cast("int").alias("count")).select("word", block, place, "count")
    lists = counts.groupBy("word", "block").agg(F.sort_array(F.collect_list(F.struct("place", "count"))).alias("found"))
    places = F.col("found.place")
    before = F.concat(F.array(F.lit(0)), F.slice(places, F.lit(1), F.size(places) - 1))
    postings = lists.select("word", "block", F.zip_with(places, before, lambda a, b: a - b).alias("gaps"), F.col("found.count").alias("counts"))
    postings.repartitionByRange("word", "block").sortWithinPartitions("word", "block").write.parquet(os.path.join(path, "postings"))


def word_postings(spark: SparkSession, path: str, words: Sequence[str]) -> DataFrame:
    """``(word, _doc, count)`` for these words, from their rows of the index only."""
    rows = spark.read.parquet(os.path.join(path, "postings")).filter(F.col("word").isin(*words))
    flat = rows.select("word", "block", F.posexplode(F.arrays_zip("gaps", "counts")).alias("at", "entry"))
    place = F.sum("entry.gaps").over(Window.partitionBy("word", "block").orderBy("at"))
    return flat.select("word", (F.shiftleft("block", 16) + place).alias("_doc"), F.col("entry.counts").alias("count"))


def search_index(spark: SparkSession, path: str, query: Sequence[str]) -> DataFrame:
    """The documents that have all words of ``query``, with a ``score``: a word counts
    for more the fewer documents have it and the more often it occurs in this one,
    for its length (BM25)."""
    wanted = spark.range(1).select(F.array_distinct(search_words(F.lit(" ".join(query)))).alias("w")).first().w
    documents = spark.read.parquet(os.path.join(path, "documents")).drop("_words")
    if not wanted:
        return documents.drop("_doc", "_length").withColumn("score", F.lit(0.0)).limit(0)
    total, mean = documents.agg(F.count(F.lit(1)), F.avg("_length")).first()
    found = word_postings(spark, path, wanted)
    holders = {r.word: r.n for r in found.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    rarity = F.lit(0.0)
    for word, n in holders.items():
        rarity = F.when(F.col("word") == word, F.log1p(F.lit((total - n + 0.5) / (n + 0.5)))).otherwise(rarity)
    hits = found.groupBy("_doc").agg(F.collect_list(F.struct("word", "count", rarity.alias("rarity"))).alias("hits"))
    hits = documents.join(checked_broadcast(hits.filter(F.size("hits") == len(wanted))), "_doc")
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("_length") / F.lit(mean))

    def add(score: Column, hit: Column) -> Column:
        return score + hit["rarity"] * (SATURATION + 1) * hit["count"] / (hit["count"] + damping)

    # Added up in the order of the words, so that equal documents score alike.
    return hits.withColumn("score", F.aggregate(F.sort_array("hits"), F.lit(0.0), add)).drop("_doc", "_length", "hits")
