import hashlib
import re

from tidewater.llm.exact import exact_duplicate_report, exact_duplicates


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", text or ""), []).append((-len(text or ""), doc_id))
    return {
        doc_id: (min(group)[1], len(group), hashlib.sha256(key.encode()).hexdigest())
        for key, group in groups.items()
        for _, doc_id in group
    }


def check(df, rows):
    want = expected(rows)
    got = {r.doc_id: (r.keep_id, r.group_size, r.digest) for r in df.collect()}
    assert got == want


def test_frequent_and_rare_copies(spark):
    rows = [(i, "same text" + " " * (i % 3)) for i in range(300)]
    rows += [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "a b"), (1004, "ab"), (1005, "a b"), (1006, "x" * 200_000)]
    docs = spark.createDataFrame([(*r, "d") for r in rows], "doc_id long, text string, digest string").repartition(5)
    check(exact_duplicates(docs), rows)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_report_over_tables(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
        want = expected(rows)
        got = exact_duplicate_report(spark, folder).collect()
        assert len(got) == len(rows)
        for r in got:
            assert (r.keep_id, r.group_size, r.text_sha256) == want[r.doc_id]
            assert r.kept == (r.doc_id == r.keep_id)
