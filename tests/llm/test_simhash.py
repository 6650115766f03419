import xxhash

from tidewater.llm.components import connected_components
from tidewater.llm.simhash import fingerprint_links, near_duplicate_report


def simhash(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_long_chain_is_one_component(spark):
    links = [(i, i + 1) for i in range(0, 300)] + [(1000, 1002), (1002, 1001), (5, 5)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(301), 0), 1000: 1000, 1001: 1000, 1002: 1000}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_connect_what_is_within_distance(spark):
    base = 0x0F0F_1234_5678_9ABC
    values = [base, base ^ 1, base ^ 3, base ^ 7, base ^ (0b11 << 60), -1, -1 ^ (1 << 62), 0, 5, base ^ 0b11110000]
    links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 2).collect()
    near = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2]
    assert groups([tuple(r) for r in links], values) == groups(near, values)


def test_report_over_tables(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        docs = {r.doc_id: simhash(r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        ids = sorted(docs)
        near = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1 :] if (docs[a] ^ docs[b]).bit_count() <= 2]
        want = groups(near, ids)
        got = near_duplicate_report(spark, folder).collect()
        assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{docs[i]:016x}", want[i]) for i in ids}
