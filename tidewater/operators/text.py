"""Text aggregations: word counts, inverted indexes and keyword search.

Tokens are exploded and counted with a hash aggregate; Spark's partial
aggregate plays the combiner, so each task ships one partial count per
distinct word rather than one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import fold_case, strip_non_alnum, tokens


def word_count(df: DataFrame, col: str, lower: bool = False) -> DataFrame:
    """Occurrences per whitespace token of ``col`` (NULL text skipped);
    ``lower`` folds case first."""
    text = F.col(col)
    words = df.filter(text.isNotNull()).select(F.explode(tokens(text)).alias("word"))
    if lower:
        words = words.select(fold_case(F.col("word")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def _runs(words: Column) -> Column:
    """Array of ``(word, occurrences)`` for a sorted array of words."""
    places = F.transform(words, lambda _, i: i)
    first = F.filter(places, lambda i: ~F.get(words, i).eqNullSafe(F.get(words, i - 1)))
    last = F.filter(places, lambda i: ~F.get(words, i).eqNullSafe(F.get(words, i + 1)))
    return F.zip_with(
        first, last, lambda a, b: F.struct(F.get(words, a).alias("word"), (b - a + 1).cast("long").alias("occurrences"))
    )


def inverted_index(df: DataFrame, doc_id: str, col: str, unique: bool = False) -> DataFrame:
    """Postings ``(word, doc_id, occurrences)``: one row per word and
    document. A word's full id list is the group of its postings; building
    it as one string would put an unbounded list in one row for common words,
    so ``posting_lists`` is offered separately for bounded vocabularies.

    Words are counted inside each row. Rows that share an id are one document, whose
    counts are then added up; with ``unique``, the caller knows that there are none, and
    the postings, many times the texts in number, are not grouped again."""
    rows = df.filter(F.col(col).isNotNull()).select(doc_id, F.sort_array(tokens(F.col(col))).alias("_words"))
    postings = rows.select(doc_id, F.inline(_runs(F.col("_words")))).select("word", doc_id, "occurrences")
    return postings if unique else postings.groupBy("word", doc_id).agg(F.sum("occurrences").alias("occurrences"))


def posting_lists(postings: DataFrame, doc_id: str, sep: str = ",") -> DataFrame:
    """Word -> sorted, distinct, ``sep``-joined document ids."""
    return postings.groupBy("word").agg(
        F.array_join(F.sort_array(F.collect_set(F.col(doc_id).cast("string"))), sep).alias("documents")
    )


def keyword_matches(text: Column, term: str) -> Column:
    """Number of tokens of ``text`` equal to ``term`` once case and
    surrounding punctuation are ignored."""
    folded = F.transform(tokens(text), lambda t: fold_case(strip_non_alnum(t)))
    return F.size(F.filter(folded, lambda t: t == F.lit(term.lower())))


def keyword_search(df: DataFrame, col: str, term: str) -> DataFrame:
    """Rows whose ``col`` holds ``term`` as a whole word, with the number of
    matches. A cheap case-insensitive substring test runs first so that only
    candidate rows are tokenised."""
    candidates = df.filter(F.lower(F.col(col)).contains(term.lower()))
    return candidates.withColumn("occurrences", keyword_matches(F.col(col), term).cast("bigint")).filter(
        F.col("occurrences") > 0
    )
