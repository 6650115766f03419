"""Daily price analytics and table statistics over the long-format price history."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.aggregate import top_k
from tidewater.operators.joins import broadcast_join
from tidewater.operators.udf import reduce_groups
from tidewater.session import new_run_dir
from tidewater.sources.tables import read_table

CLOSE = "Post-Market Close"
NAME_PATTERN = "%Heron%"
# Weight of the newest close in the smoothed one.
SMOOTHING = 0.1


def daily_return(prev: str, value: str):
    """(value - prev) / prev; NULL when either is NULL or prev is 0."""
    p, v = F.col(prev), F.col(value)
    return F.when(p.isNotNull() & v.isNotNull() & (p != 0), (v - p) / p)


def daily_returns_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Close-to-close return for every ticker and trading day; repeated rows count once."""
    prices = read_table(spark, sf_dir, "price_history", "ticker", "date", "variable_name", "value")
    closes = prices.filter(F.col("variable_name") == CLOSE).dropDuplicates(["ticker", "date"])
    w = Window.partitionBy("ticker").orderBy("date")
    with_prev = closes.select("ticker", "date", F.col("value").alias("close"), F.lag("value").over(w).alias("prev_close"))
    return with_prev.withColumn("daily_return", daily_return("prev_close", "close"))


DAILY_RETURNS_ALL_SQL = """
SELECT ticker, date, close, prev_close,
  CASE WHEN prev_close IS NOT NULL AND close IS NOT NULL AND prev_close <> 0 THEN (close - prev_close) / prev_close END AS daily_return
FROM (SELECT ticker, date, value AS close, lag(value) OVER (PARTITION BY ticker ORDER BY date) AS prev_close
      FROM (SELECT DISTINCT ticker, date, value FROM price_history WHERE variable_name = 'Post-Market Close'))
"""


def ticker_daily_return(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily returns of companies named like '%Heron%': the first 20 rows by
    ticker, newest date first. The name and variable filters run before the
    window; the small company table is broadcast after a size check."""
    prices = read_table(spark, sf_dir, "price_history", "ticker", "date", "variable_name", "value")
    meta = read_table(spark, sf_dir, "company_meta", "primary_ticker", "company_name").filter(
        F.col("company_name").like(NAME_PATTERN)
    )
    closes = prices.filter(F.col("variable_name") == CLOSE)
    joined = broadcast_join(closes, meta.withColumnRenamed("primary_ticker", "ticker"), "ticker")
    w = Window.partitionBy("ticker").orderBy("date")
    rows = joined.select(
        F.col("ticker").alias("PRIMARY_TICKER"),
        F.col("company_name").alias("COMPANY_NAME"),
        F.col("date").alias("DATE"),
        F.col("value").alias("CLOSE_PRICE"),
        F.lag("value").over(w).alias("PREV_CLOSE"),
    ).withColumn("DAILY_RETURN", daily_return("PREV_CLOSE", "CLOSE_PRICE"))
    top = top_k(rows, [F.col("PRIMARY_TICKER").asc(), F.col("DATE").desc()], 20, "_rank")
    return top.drop("_rank")


def _shortest_repr(values: pd.Series) -> pd.Series:
    """Shortest text that reads back as the same double."""
    return values.map(lambda v: None if v is None or pd.isna(v) else repr(float(v)))


def shortest_repr(col: str):
    return F.pandas_udf(_shortest_repr, "string")(F.col(col))


def table_stats(df: DataFrame, by: str, columns: list[str]) -> DataFrame:
    """Rows, NULLs, distinct values, min and max per value of ``by`` and per
    column, in one aggregate; min and max are rendered as text. The Python
    formatter only sees the final few rows, never the table."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.countDistinct(c).alias(f"{c}__distinct"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
        ]
    stats = df.groupBy(by).agg(*aggs)
    per_col = None
    for c in columns:
        part = stats.select(
            by,
            F.lit(c).alias("column"),
            "rows",
            F.col(f"{c}__nulls").alias("nulls"),
            F.col(f"{c}__distinct").alias("distinct_values"),
            F.col(f"{c}__min").alias("_min"),
            F.col(f"{c}__max").alias("_max"),
        )
        dtype = dict(df.dtypes)[c]
        if dtype in ("double", "float"):
            part = part.withColumn("min_value", shortest_repr("_min")).withColumn("max_value", shortest_repr("_max"))
        elif dtype == "date":
            part = part.withColumn("min_value", F.date_format("_min", "yyyy-MM-dd")).withColumn("max_value", F.date_format("_max", "yyyy-MM-dd"))
        else:
            part = part.withColumn("min_value", F.col("_min").cast("string")).withColumn("max_value", F.col("_max").cast("string"))
        part = part.drop("_min", "_max")
        per_col = part if per_col is None else per_col.unionByName(part)
    return per_col


def price_table_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Column statistics per partition of the price table, stored partitioned
    by variable name."""
    prices = read_table(spark, sf_dir, "price_history", "ticker", "date", "variable_name", "value")
    path = os.path.join(new_run_dir(spark, "price_table_stats"), "prices")
    prices.write.mode("overwrite").partitionBy("variable_name").parquet(path)
    stored = spark.read.schema(prices.schema).parquet(path)
    return table_stats(stored, "variable_name", ["ticker", "date", "value"])


def _smooth(closes: pd.DataFrame) -> pd.DataFrame:
    ordered = closes.sort_values("date")
    return ordered.assign(smoothed=ordered["close"].ewm(alpha=SMOOTHING, adjust=False).mean())


def smoothed_closes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exponentially smoothed close of every ticker and trading day; days without a
    close are left out. Each value needs the one before it, so a reducer walks through
    a ticker's days, of which there are some hundreds a year at most."""
    prices = read_table(spark, sf_dir, "price_history", "ticker", "date", "variable_name", "value")
    closes = prices.filter((F.col("variable_name") == CLOSE) & F.col("ticker").isNotNull() & F.col("date").isNotNull())
    daily = closes.groupBy("ticker", "date").agg(F.max("value").alias("close")).filter(F.col("close").isNotNull())
    return reduce_groups(daily, ["ticker"], _smooth, "ticker string, date date, close double, smoothed double")


SMOOTHED_CLOSES_SQL = """
WITH RECURSIVE d AS (
  SELECT ticker, date, max(value) AS close, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n
  FROM price_history WHERE variable_name = 'Post-Market Close' AND value IS NOT NULL AND ticker IS NOT NULL AND date IS NOT NULL
  GROUP BY ticker, date
),
s AS (
  SELECT ticker, date, close, n, close AS smoothed FROM d WHERE n = 1
  UNION ALL
  SELECT d.ticker, d.date, d.close, d.n, s.smoothed + 0.1::DOUBLE * (d.close - s.smoothed) FROM s JOIN d ON d.ticker = s.ticker AND d.n = s.n + 1
)
SELECT ticker, date, close, smoothed FROM s
"""
