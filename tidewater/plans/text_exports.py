"""Jobs over delimited text exports of other systems' tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.joins import salted_join
from tidewater.session import materialize

# Fields may hold commas, quotes, line breaks and outer white space, so every field
# is quoted and a quote inside is doubled.
CSV_OPTIONS = {
    "header": "false",
    "quoteAll": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A file whose fields hold line breaks is read by one task.
RECORDS_PER_FILE = 1_000_000


def write_records(df: DataFrame, path: str) -> None:
    """Write ``df`` as delimited text; NULL becomes an empty field."""
    df.write.options(**CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE).csv(path)


def read_records(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Records of ``path`` as text columns; an empty field is NULL."""
    text = spark.read.options(**CSV_OPTIONS).schema(", ".join(f"{n} string" for n in names)).csv(path)
    return text.select(*[F.when(F.col(n) != "", F.col(n)).alias(n) for n in names])


def join_customer_orders(spark: SparkSession, customers: str, orders: str, target: str) -> DataFrame:
    """Orders (``ID,Amount``) with their customer's name (``ID,Name``), also written
    to ``target`` as ``ID,Name,Amount``."""
    number = F.col("ID").try_cast("bigint").alias("ID")
    names = read_records(spark, customers, ["ID", "Name"]).select(number, "Name")
    amounts = read_records(spark, orders, ["ID", "Amount"]).select(number, F.col("Amount").try_cast("double").alias("Amount"))
    joined = materialize(salted_join(amounts, names, "ID").select("ID", "Name", "Amount"), "customer_orders")
    write_records(joined, target)
    return joined
