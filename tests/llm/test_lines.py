import hashlib
from collections import defaultdict

from tidewater.llm import lines
from tidewater.llm.lines import drop_shared_lines, line_duplicate_report

SPACE = " \t\n\x0b\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows):
    where = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            where[line.strip(SPACE).translate(LOWER)].add(doc_id)
    out = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keys = [line.strip(SPACE).translate(LOWER) for line in lines]
        kept = [a for a, k in zip(lines, keys) if len(k) < 10 or min(where[k]) == doc_id]
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_first_document_keeps_a_line(spark):
    shared = "A line that many documents share"
    rows = [(i, f"own line number {i}\n{shared}\n {shared.upper()}\t\nshort\n") for i in range(50)]
    rows += [(100, None), (101, ""), (102, shared), (103, "é" * 9 + "\nÉÉÉÉÉÉÉÉÉÉ"), (104, "é" * 9 + "\nÉÉÉÉÉÉÉÉÉÉ\n" + "x\n" * 30)]
    rows += [(-5, f"{shared}\n{shared}\n" + "\n".join(f"line {i} of a long text" for i in range(20_000)))]
    rows += [(105, "\n".join(f"line {i} of a long text" for i in range(20_000)))]
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in rows], "doc_id long, text string, keep string, id long")
    got = drop_shared_lines(docs.repartition(4))
    assert got.columns == ["doc_id", "text", "keep", "id", "n_lines", "n_dropped"]
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in got.collect()} == expected(rows)


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a line of some length"), (1, "a line of some length")], "doc_id long, text string")
    assert sorted(r.text for r in drop_shared_lines(docs).collect()) == ["a line of some length"] * 2
    assert drop_shared_lines(docs.limit(0)).count() == 0


def test_different_texts_under_one_id(spark):
    rows = [(1, "only in the first text\nshared by both texts"), (1, "shared by both texts\nonly in the second text"), (2, "twice the same row")]
    docs = spark.createDataFrame([*rows, rows[2]], "doc_id long, text string")
    texts = sorted(r.text for r in drop_shared_lines(docs).collect())
    assert texts[2:] == ["twice the same row"] * 2
    assert sorted("\n".join(texts[:2]).split("\n")) == ["only in the first text", "only in the second text", "shared by both texts"]


def test_large_texts_are_not_sorted(spark, monkeypatch):
    monkeypatch.setattr(lines, "checked_broadcast", lambda df, **_: df)
    rows = [(i, f"own line number {i}\na line that all documents share") for i in range(30)]
    got = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in got.collect()} == expected(rows)


def test_report_over_tables(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
        want = {i: (n, d, hashlib.sha256(t.encode()).hexdigest()) for i, (n, d, t) in expected(rows).items()}
        got = line_duplicate_report(spark, folder).collect()
        assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in got} == want
