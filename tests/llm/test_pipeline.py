import pytest
from pyspark.sql import functions as F


import corpus_pipeline
from tidewater.session import materialize


def test_every_stage_keeps_columns_and_drops_only_its_cases(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        columns, before = docs.columns, docs.count()
        for name, stage in corpus_pipeline.STAGES:
            docs = materialize(stage(spark, docs, folder), "test")
            after = docs.count()
            assert 0.5 * before < after <= before, name
            assert docs.columns == columns or name == "mixing"
            before = after
        assert docs.filter("taken > 3 * size or taken <= 0").count() == 0


def test_run_on_one_document_table(spark, sf_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{sf_dir}/{name}.parquet").limit(1 if name == "documents" else 0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 1


@pytest.mark.parametrize("kind", ["bigint", "int", "string"])
def test_every_text_gets_an_id_of_its_own(kind, spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/documents.parquet").limit(60).collect()
    texts = [r.text for r in rows]
    # Repeated rows, other texts under a known id, and texts without an id.
    more = [*rows[:5], *((r.doc_id, f"{r.text[::-1]} again", *r[2:]) for r in rows[5:10]), *((None, f"{r.text[::-1]} {r.doc_id}", *r[2:]) for r in rows[10:15])]
    docs = spark.createDataFrame([*map(tuple, rows), *map(tuple, more)], spark.read.parquet(f"{sf_dir}/documents.parquet").schema)
    docs = docs.withColumn("doc_id", F.col("doc_id").cast(kind))
    named = materialize(corpus_pipeline._identified(docs), "test")
    assert named.schema == docs.schema and named.count() == named.select("doc_id").distinct().count() == 70
    assert {r.text for r in named.collect()} == {*texts, *(r[1] for r in more)}
    kept = materialize(corpus_pipeline.keep_one_of_near_copies(spark, docs, sf_dir), "test")
    assert kept.count() == kept.select("doc_id").distinct().count() > 50
    mixed = corpus_pipeline.mix_to_weights(spark, kept, sf_dir)
    assert mixed.count() == mixed.select("doc_id").distinct().count() > 0
