from collections import defaultdict

import pytest

from tidewater.llm import mixing


def fill(sizes):
    """Targets by repeated sharing, source by source."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, left, still_open = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-6 and still_open:
        total = sum(weight[s] for s in still_open)
        for s in still_open:
            target[s] += left * weight[s] / total
        over = {s for s in still_open if target[s] > 3 * sizes[s]}
        left = sum(target[s] - 3 * sizes[s] for s in over)
        target.update({s: 3.0 * sizes[s] for s in over})
        still_open -= over
    return target


def check(rows, sizes_of):
    sizes = defaultdict(int)
    for doc_id, source, size in sizes_of:
        sizes[source] += size
    target, taken = fill(sizes), defaultdict(int)
    source_of = {doc_id: (source, size) for doc_id, source, size in sizes_of}
    assert len(rows) == len(sizes_of)
    for r in rows:
        source, size = source_of[r.doc_id]
        assert (r.size, r.source_size) == (size, sizes[source])
        assert r.target == pytest.approx(target[source])
        assert 0 <= r.taken <= 3 * size
        taken[source] += r.taken
    for source, words in taken.items():
        assert abs(words - target[source]) <= 1


def test_small_sources_repeat_and_stop(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 50)
    docs = [(i, ("big", "tiny", "mid", None, "void")[i % 5 if i > 400 else 0], i % 7) for i in range(600)]
    docs = [(i, s, 0 if s == "void" else n) for i, s, n in docs]
    texts = [(i, s, " a" * n if n else (None if i % 2 else "\n"), "x") for i, s, n in docs]
    frame = spark.createDataFrame(texts, "doc_id long, source string, text string, size string")
    first = mixing.mix_sources(frame.repartition(3)).collect()
    check(first, docs)
    assert {tuple(r) for r in first} == {tuple(r) for r in mixing.mix_sources(frame.repartition(7)).collect()}


def test_empty_table_and_no_words(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0
    rows = mixing.mix_sources(spark.createDataFrame([(1, "a", None)], "doc_id long, source string, text string")).collect()
    assert [(r.size, r.target, r.taken) for r in rows] == [(0, 0.0, 0)]


def test_report_over_tables(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
        sizes = [(d.doc_id, d.source, len((d.text or "").encode().split())) for d in docs]
        check(mixing.source_mix_report(spark, folder).collect(), sizes)
