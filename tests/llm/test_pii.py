"""Personal-data spans against a plain search with Python's own patterns.
All addresses, numbers and accounts are made up for the test."""

import hashlib
import re

from tidewater.llm.pii import find_personal_data, personal_data_report

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d if d < 5 else 2 * d - 9)
    return total % 10 == 0


def valid(kind, span):
    digits = re.sub("[^0-9]", "", span)
    if kind == "ip":
        return all(int(p) <= 255 for p in span.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def brute_force(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        found += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


TEXTS = [
    None,
    "",
    "write to é😀 a.b+c@mail.example.com_x@d.example or a@b",
    "@@ a@b.c@d.e x@y.z.1.2.3.4.5.6.7.8 300.1.1.1 00001.2.3.4 9999999999999999999999999999999999999999999.1.1.1",
    "4111 1111 1111 1111, 4111-1111-1111-1112 and 41111111111111114111111111111111",
    "+1 (988) 555-2485 or +49 30 1234567 then +1 22",
    " me@host.example  10.0.0.1",
    "a@b.c" + ".d" * 20000 + " " + "9" * 5000 + "." + "x" * 5000 + "@",
    " ".join(f"user{i}@example.org" for i in range(3000)),
]


def test_base_spans_equal_a_plain_search(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, spans string")
    rows = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    for i, text in enumerate(TEXTS):
        assert [f"{s.kind}:{s.start}:{s.end}" for s in rows[i] if s.rank < 4] == brute_force(text)


def test_checksums_and_context_decide_weaker_kinds(spark):
    texts = [
        "pay to GB82 WEST 1234 5698 7654 32 today",
        "pay to GB82 WEST 1234 5698 7654 33 today",
        "my SSN is 123-45-6789",
        "part 123-45-6789",
        "call (555) 123-4567",
        "lot 555-123-4567",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = [[s.kind for s in r.spans] for r in find_personal_data(docs).orderBy("doc_id").collect()]
    assert kinds == [["iban"], [], ["national_id"], [], ["local_phone"], []]


def test_report_over_tables(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
        rows = personal_data_report(spark, folder).collect()
        assert len(rows) == len(texts)
        for r in rows:
            base = brute_force(texts[r.doc_id])
            assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
            assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(b.startswith(k) for b in base) for k in PATTERNS]


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
