"""Table functions, quality rules, counters and record evolution on small rows made
up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F


class Words:
    def eval(self, text: str):
        for w in (text or "").split():
            yield (w,)


def test_counters_and_record_evolution(spark):
    from tidewater.functions.avro_codec import parse_schema
    from tidewater.operators.aggregate import record_counters
    from tidewater.operators.avro import evolve_records

    df = spark.createDataFrame([(1,), (5,), (None,)], "n int")
    row = record_counters(df, big=F.col("n") > 2, missing=F.col("n").isNull()).first()
    assert (row["total"], row["big"], row["missing"]) == (3, 1, 1)
    reader = parse_schema(
        '{"type":"record","name":"E","fields":[{"name":"id","type":"string"},'
        '{"name":"value","type":["null","double"],"default":null},{"name":"email","type":["null","string"],"default":null}]}'
    )
    v1 = spark.createDataFrame([("a", 1.5)], "id string, value double")
    v3 = spark.createDataFrame([("b", "extra")], "id string, note string")
    got = sorted(map(tuple, evolve_records([v1, v3], reader).collect()))
    assert got == [("a", 1.5, None), ("b", None, None)]
