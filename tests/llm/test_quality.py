"""Quality decisions on documents made up for the test, and on labels held out
from fitting."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm.quality import _copy_keys, _forms, _marker_counts, _traits, _words, classify_quality


def test_markers_and_origin(spark):
    rng = random.Random(5)

    def text(bad):
        words = [rng.choice("abcdefgh") * rng.randrange(1, 5) for _ in range(60)]
        return " ".join([*words, "spamword"] if bad else words)

    rows = [(i, text(i % 4 == 0), f"s{i % 5}", "en" if i % 2 else None) for i in range(800)]
    rows += [(900, None, None, None), (901, "", "new", "en"), (902, "spamword " * 30_000, "new", "en")]
    docs = spark.createDataFrame([(*r, 0.0) for r in rows], "doc_id long, text string, source string, lang string, prior double")
    marks = [(i, int(i % 4 != 0), 0) for i in range(400)] + [(401, None, None), (5000, 0, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.rejected for r in classify_quality(docs, labels).collect()}
    assert got == {i: i == 902 or i < 900 and i % 4 == 0 for i, *_ in rows}
    assert not any(r.rejected for r in classify_quality(docs, labels.limit(0)).collect())
    assert classify_quality(docs.limit(0), labels).count() == 0


def test_only_copies_share_a_key():
    rng = random.Random(2)
    shared = " ".join(str(rng.random()) for _ in range(40))
    texts = [f"{shared} {' '.join(str(rng.random()) for _ in range(160))}" for _ in range(60)]
    keys = [_copy_keys(text.encode()) for text in texts]
    assert len({key for found in keys for key in found}) == sum(map(len, keys))
    assert all(set(found) & set(_copy_keys(f"{text} end".encode())) for found, text in zip(keys, texts, strict=True))


def test_held_out_labels(spark, sf_dir):
    # Markers need some thousand labels to be found.
    large = sf_dir.replace("sf0.01", "sf0.1")
    docs, labels = (spark.read.parquet(f"{large}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.xxhash64("doc_id") % 3 == 0
    judged = classify_quality(docs, labels.filter(~held_out)).join(labels.filter(held_out), "doc_id")
    judged = judged.join(docs.select("doc_id", "lang"), "doc_id").collect()
    bad = [r.rejected for r in judged if r.quality == 0 or r.toxic == 1]
    good = [r.rejected for r in judged if r.quality == 1 and r.toxic == 0]
    assert sum(bad) >= 0.9 * len(bad) and sum(good) <= 0.02 * len(good)
    for lang in {r.lang for r in judged}:
        toxic = [r.rejected for r in judged if r.toxic == 1 and r.lang == lang]
        assert sum(toxic) >= 0.8 * len(toxic), lang


def test_marker_counts_equal_a_plain_count():
    texts = ["", "abcd abcde abcdefghij ABCD x", "abcdef!!! abcdzz abcd", "so so so so", "x"]
    poor = [False, True, False, True, False]
    names, counts = _marker_counts(texts, np.stack([np.ones(5, bool), np.array(poor)], axis=1))
    found = [_traits(text).union(*map(_forms, _words(text))) for text in texts]
    everywhere = Counter(name for names in found for name in names)
    in_poor = Counter(name for names, is_poor in zip(found, poor, strict=True) if is_poor for name in names)
    assert dict(zip(names, counts.tolist(), strict=True)) == {name: [n, in_poor[name]] for name, n in everywhere.items()}
    assert _marker_counts([""], np.ones((1, 2), bool))[0] == []
