import hashlib
import random
from collections import Counter

from tidewater.llm import passages


def expected(rows, window=35):
    texts = {i: (t or "").encode().split() for i, t in rows}
    seen = Counter(tuple(w[s : s + window]) for w in texts.values() for s in range(len(w) - window + 1))
    out = {}
    for i, w in texts.items():
        gone = set()
        for s in range(len(w) - window + 1):
            if seen[tuple(w[s : s + window])] > 1:
                gone.update(range(s, s + window))
        out[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    return out


def test_shared_passages_at_any_place(spark, monkeypatch):
    monkeypatch.setattr(passages, "_GROUPED", 200)
    rng = random.Random(3)

    def some(n):
        return " ".join(rng.choice("abcdefghijklmnop") + str(rng.randrange(50)) for _ in range(n))

    shared = some(60)
    rows = [(i, f"{some(rng.randrange(80))}  {shared if i % 3 == 0 else some(34)}\n{some(40)}") for i in range(40)]
    rows += [(50, None), (51, ""), (52, "du " * 200), (53, "one two " * 17), (54, some(35)), (55, some(4000))]
    rows += [(56, rows[-1][1]), (57, " ".join(rows[-1][1].split()[100:134])), (58, "É x " * 40)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, runs int")
    for parts in (1, 5):
        got = passages.drop_repeated_passages(docs.repartition(parts)).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == expected(rows)


def test_empty_table(spark):
    assert passages.drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_report_over_tables(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
        want = {i: (n, d, hashlib.sha256(t.encode()).hexdigest()) for i, (n, d, t) in expected(rows).items()}
        got = passages.repeated_passage_report(spark, folder).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == want


def test_two_texts_under_one_id(spark):
    long = " ".join(f"w{i}" for i in range(200))
    other = " ".join(f"v{i}" for i in range(90))
    docs = spark.createDataFrame([(1, long), (1, other), (2, long)], "doc_id long, text string")
    got = sorted((r.doc_id, r.n_words, r.n_removed) for r in passages.drop_repeated_passages(docs).collect())
    assert got == [(1, 90, 0), (1, 200, 200), (2, 200, 200)]


def test_windows_are_stored_before_they_are_shuffled(spark):
    # A second run of the task that finds them could send them elsewhere.
    docs = spark.createDataFrame([(1, "a b " * 40)], "doc_id long, text string").repartition(2)
    plan = passages.repeated_windows(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" not in plan
