import hashlib
import re
from collections import defaultdict

from tidewater.llm.decontamination import contamination_report, find_contamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(UPPER))


def expected(docs, items):
    phrases = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            phrases[tuple(w[i : i + 13])].add(str(item))
    lengths, out = {len(p) for p in phrases}, {}
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if (p := tuple(w[i : i + n])) in phrases:
                    hit.update(range(i, i + n))
                    found |= phrases[p]
        out[doc_id] = (len(w), len(hit), sorted(found))
    return out


PHRASE = "one two three four Five six seven eight nine ten eleven twelve thirteen fourteen É"


def test_phrases_short_items_and_overlaps(spark):
    items = [(1, PHRASE), (2, "two, THREE!"), (3, "the"), (4, None), (5, "?!"), (6, "du " * 20), (10, PHRASE), (11, "never seen")]
    docs = [
        (1, f"x {PHRASE.upper()} y"),
        (2, f"x {PHRASE} y " * 3),
        (3, "one two three four extra five six seven eight nine ten eleven twelve thirteen"),
        (4, "the the a"),
        (5, None),
        (6, ""),
        (7, "du " * 5000),
        (8, "twothree two-three"),
        (9, PHRASE.replace("É", "é")),
    ]
    got = find_contamination(
        spark.createDataFrame([(*d, "w") for d in docs], "doc_id long, text string, w string"),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == expected(docs, items)
    assert {r.doc_id: r.n_near > 0 for r in got}[3]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_contamination(docs, items).collect()] == [(1, 2, 0, [], 0)]
    assert find_contamination(docs.limit(0), items).count() == 0


def test_report_over_tables(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        docs, items = (
            [tuple(r) for r in spark.read.parquet(f"{folder}/{t}.parquet").select(i, "text").collect()]
            for t, i in (("documents", "doc_id"), ("benchmark", "item_id"))
        )
        want, rows = expected(docs, items), contamination_report(spark, folder).collect()
        assert len(rows) == len(docs)
        for r in rows:
            n_words, n_hit, found = want[r.doc_id]
            digest = hashlib.sha256(",".join(found).encode()).hexdigest()
            assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (n_words, n_hit, len(found), digest)
            assert r.contaminated == (n_hit > 0 and 20 * n_hit >= n_words)
