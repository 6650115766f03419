"""Searches through stored indexes against a look at every row."""

from __future__ import annotations

import math
import re
import tracemalloc
import unicodedata
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidewater.operators import search


def _words(text):
    found = []
    for token in re.split("[ \t\n\r\f]+", text):
        inside = [i for i, c in enumerate(token) if unicodedata.category(c)[0] in "LN"]
        if inside:
            word = token[inside[0] : inside[-1] + 1]
            found.append("".join("σ" if c == "Σ" else c.lower() for c in word))
    return found


def _scan(rows, query):
    """BM25 of the texts that have all words, by reading every text."""
    words = {i: Counter(_words(text)) for i, text in rows.items()}
    mean = sum(c.total() for c in words.values()) / len(words)
    scores = {}
    for i, counts in words.items():
        if all(counts[q] for q in query):
            scores[i] = 0.0
            for q in query:
                n, f = sum(c[q] > 0 for c in words.values()), counts[q]
                rarity = math.log(1 + (len(words) - n + 0.5) / (n + 0.5))
                scores[i] += rarity * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * counts.total() / mean))
    return scores


def test_search_reads_only_the_rows_of_its_words(spark, tmp_path):
    docs = spark.range(150_000).select("id", F.concat_ws(" ", F.lit("All,"), F.concat(F.lit("W"), F.col("id") % 997)).alias("text"))
    search.build_index(docs.repartition(2), "text", str(tmp_path / "i"))
    found = search.word_postings(spark, str(tmp_path / "i"), ["w5"])
    assert "PushedFilters: [In(word, [w5])]" in found._jdf.queryExecution().executedPlan().toString().replace("EqualTo(word,w5)", "In(word, [w5])").replace("IsNotNull(word), ", "")
    rows = spark.read.parquet(str(tmp_path / "i" / "postings"))
    assert rows.filter("word = 'w5'").count() < 10 and rows.agg(F.max(F.size("gaps"))).first()[0] <= search.BLOCK
    got = {r.id for r in search.search_index(spark, str(tmp_path / "i"), ["ALL", "w5!"]).collect()}
    assert got == {i for i in range(150_000) if i % 997 == 5}
    assert search.search_index(spark, str(tmp_path / "i"), ["absent"]).count() == search.search_index(spark, str(tmp_path / "i"), ["!"]).count() == 0


def _recall(exact, found, k):
    """The share of places whose neighbour is as near as the last of the exact search."""
    last = {i: min(s for _, s in rows) for i, rows in exact.items()}
    right = sum(s >= last[i] - 1e-9 for i, rows in found.items() for _, s in rows)
    return right / sum(map(len, exact.values()))


def _by_query(rows):
    out = {}
    for r in rows.collect():
        out.setdefault(r.vec_id, []).append((r.neighbor_id, r.cosine))
    assert all(i not in dict(found) and len(dict(found)) == len(found) for i, found in out.items())
    return out
