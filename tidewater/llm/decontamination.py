"""Benchmark decontamination with a positional inverted index.

A benchmark item is looked for as phrases of 13 consecutive words. The corpus
is indexed by position for the words that matter: the rarest ones of each
phrase. Their position lists, moved by the word's offset in the phrase, are
intersected per document. What is left are places where the phrase may start,
and these are compared with the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.columns import lower_ascii, once
from tidewater.operators.joins import checked_broadcast
from tidewater.session import materialize
from tidewater.sources.tables import read_table

PHRASE_WORDS = 13
#: Position lists intersected for each phrase, rarest word first.
ANCHORS = 3
#: Words that may be missing or added between two anchors of a near match.
SLOP = 2


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased;
    none for null."""
    found = F.array_remove(F.split(lower_ascii(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
    return F.coalesce(found, F.array().cast("array<string>"))


def benchmark_phrases(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``(phrase, words, items)``: each distinct phrase with the items that have
    it. An item of fewer than 13 words is one phrase; one without words has none."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - PHRASE_WORDS + 1, F.lit(1)))
    phrases = items.filter(F.size("w") > 0).select(
        "item", F.explode(F.transform(starts, lambda s: F.slice("w", s, PHRASE_WORDS))).alias("words")
    )
    distinct = phrases.groupBy("words").agg(F.collect_set("item").alias("items"))
    # Stored, so that the generated numbers stay with their phrases.
    return materialize(distinct.select(F.monotonically_increasing_id().alias("phrase"), "words", "items"), "phrases")


def _anchors(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """``(phrase, anchor, offset, word, anchors)``: the words of each phrase that
    are rarest in ``docs (id, text)``. Phrases with a word that no document has
    are left out."""
    terms = phrases.select("phrase", F.size("words").alias("length"), F.posexplode("words").alias("offset", "word"))
    vocabulary = checked_broadcast(materialize(terms.select("word").distinct(), "phrases"))
    counts = docs.select(F.explode(words(F.col("text"))).alias("word")).join(vocabulary, "word").groupBy("word").count()
    rarity = Window.partitionBy("phrase").orderBy("count", "offset")
    ranked = terms.join(counts, "word").withColumns(
        {"anchor": F.row_number().over(rarity), "known": F.count(F.lit(1)).over(Window.partitionBy("phrase"))}
    )
    anchors = ranked.filter((F.col("known") == F.col("length")) & (F.col("anchor") <= ANCHORS))
    return materialize(
        anchors.select("phrase", "anchor", "offset", "word", F.least("length", F.lit(ANCHORS)).alias("anchors")), "phrases"
    )


def phrase_matches(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """``(id, phrase, exact, near)`` for documents ``(id, text)``: the word
    positions where all anchors of a phrase are in place, and those where they
    are within ``SLOP`` words of it but not in place.

    Lists are kept per document and phrase, so they are never longer than a
    document, however often a phrase occurs in the corpus.
    """
    anchors = _anchors(docs, phrases)
    postings = docs.select("id", F.posexplode(words(F.col("text"))).alias("position", "word")).join(
        checked_broadcast(anchors), "word"
    )
    start = F.col("position") - F.col("offset")
    lists = [F.collect_set(F.when(F.col("anchor") == k, start)).alias(f"list{k}") for k in range(1, ANCHORS + 1)]
    grouped = postings.groupBy("id", "phrase", "anchors").agg(*lists).filter(F.size("list1") > 0)

    def around(starts: Column) -> Column:
        return F.flatten(F.transform(starts, lambda s: F.sequence(s - SLOP, s + SLOP)))

    exact, near = F.col("list1"), F.col("list1")
    for k in range(2, ANCHORS + 1):
        used, found = F.col("anchors") >= k, F.col(f"list{k}")
        exact = F.when(used, F.array_intersect(exact, found)).otherwise(exact)
        near = F.when(used, F.array_intersect(near, around(found))).otherwise(near)
    matches = grouped.select("id", "phrase", exact.alias("exact"), near.alias("near"))
    matches = matches.withColumn("near", F.array_except("near", "exact"))
    return matches.filter((F.size("exact") > 0) | (F.size("near") > 0))


def _covered(matches: Column) -> Column:
    """Number of positions covered by ``(start, length, ...)`` sorted by start."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))

    def add(acc: Column, m: Column) -> Column:
        end = F.greatest(acc["end"], m["start"] + m["length"])
        return F.struct(end.alias("end"), (acc["total"] + end - F.greatest(acc["end"], F.least(m["start"], end))).alias("total"))

    return F.aggregate(matches, zero, add)["total"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document: ``(id, n_words, n_hit, items, n_near)``.

    ``n_hit`` words lie in a phrase of a benchmark item, ``items`` are the ids of
    these items as sorted strings, and ``n_near`` counts places where the rarest
    words of a phrase are close together without the phrase. Null and empty
    texts have no words. Rows that share an id, or have none, are each compared with
    what was found under it. Items without an id count for hits but are not listed.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    phrases = benchmark_phrases(benchmark, item_col, item_text_col)
    matches = phrase_matches(texts, phrases).join(checked_broadcast(phrases), "phrase")
    places = matches.groupBy("id").agg(
        F.flatten(
            F.collect_list(
                F.transform(
                    "exact",
                    lambda s: F.struct(s.alias("start"), F.size("words").alias("length"), F.xxhash64("words").alias("hash"), F.col("items")),
                )
            )
        ).alias("places"),
        F.sum(F.size("near")).alias("n_near"),
    )
    places = checked_broadcast(materialize(places, "contamination"), max_bytes=32 * 1024 * 1024)
    read = texts.join(places.withColumnRenamed("id", "found_in"), F.col("id").eqNullSafe(F.col("found_in")), "left").select("id", words(F.col("text")).alias("w"), "places", "n_near")

    def confirmed(w: Column) -> Column:
        same = F.filter("places", lambda p: (p["start"] >= 0) & (F.xxhash64(F.slice(w, p["start"] + 1, p["length"])) == p["hash"]))
        return F.struct(F.size(w).cast("long").alias("n_words"), F.array_sort(same).alias("places"))

    found = read.select("id", "n_near", once(F.col("w"), confirmed).alias("found")).select("id", "n_near", "found.*")
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("places", lambda p: p["items"]))))
    return found.select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce(_covered(F.col("places")), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(items, F.array().cast("array<string>")).alias("items"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
    )


def is_contaminated() -> Column:
    """At least one word in twenty belongs to a benchmark phrase."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark text found in every document."""
    found = find_contamination(
        read_table(spark, folder, "documents", "doc_id", "text"), read_table(spark, folder, "benchmark", "item_id", "text")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "n_near",
    )
