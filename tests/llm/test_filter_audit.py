import re
from collections import Counter
from itertools import permutations

import pytest

from tidewater.llm import filter_audit


def failed(rows):
    """``{row: letters}`` by reading the rules one by one."""
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    out = []
    for i, text, part in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": text in first and (i is None or first[text] < i),
        }
        out.append((i, part or "", frozenset(f for f in fails if fails[f])))
    return out


def expected(rows, good, toxic):
    out = {}
    documents = failed(rows)
    for part in {p for _, p, _ in documents}:
        inside = [(i, f) for i, p, f in documents if p == part]
        total = Counter()
        for order in permutations("ABCDE"):
            left = inside
            for step, letter in enumerate(order, 1):
                gone = [i for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                total[letter] += len(gone)
                failing = [f for _, f in inside if letter in f]
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(len(f) == 1 for f in failing),
                    sum(i in good for i in gone), sum(i in toxic for i in gone),
                ]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return {key: tuple(row) for key, row in out.items()}


@pytest.mark.parametrize("texts_per_sketch", [1 << 24, 150])
def test_report_over_tables(texts_per_sketch, spark, small_dir, odd_dir, monkeypatch):
    monkeypatch.setattr(filter_audit, "TEXTS_PER_SKETCH", texts_per_sketch)
    for folder in (small_dir, odd_dir):
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()]
        labels = spark.read.parquet(f"{folder}/labels.parquet").collect()
        want = expected(rows, {r.doc_id for r in labels if r.quality == 1}, {r.doc_id for r in labels if r.toxic == 1})
        got = filter_audit.filter_audit_report(spark, folder).collect()
        assert len(got) == len(want)
        assert {tuple(r[:3]): tuple(r[3:]) for r in got} == want


def test_copies_with_odd_ids_and_texts(spark):
    long = "Wort É " * 30_000
    rows = [(i, "same text here") for i in range(200, 500)] + [(1, None), (2, ""), (None, ""), (3, long), (4, long + "x"), (5, long)]
    rows += [(6, "under one id"), (6, "under one id"), (7, "under one id"), (8, "first"), (9, "second"), (9, "first"), (None, "alone")]
    rows = [(i, t, None if i == 4 else "s") for i, t in rows]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, hash int").repartition(7)
    got = filter_audit.failed_filters(docs).collect()
    letters = [(r.id, r.part, frozenset(f for k, f in enumerate("ABCDE") if r.fails >> k & 1)) for r in got]
    assert Counter(letters) == Counter(failed(rows))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    fails = filter_audit.failed_filters(docs).selectExpr("*", "true AS good", "false AS toxic")
    assert filter_audit.filter_orders(fails).count() == 0
