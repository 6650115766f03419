"""Models and user-script jobs over the staged retail sales lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.ml import linear_regression, tune_pipeline
from tidewater.operators.udf import streaming_map_reduce
from tidewater.sources.staged import sales_lines
from tidewater.sources.tables import read_table

SCRIPTS = os.path.join(os.path.dirname(os.path.dirname(__file__)), "scripts")


def _training_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    sales = sales_lines(read_table(spark, sf_dir, "retail_csv", "file_name", "line_no", "line"))
    return sales.filter(
        F.col("Quantity").isNotNull() & F.col("StoreID").isNotNull() & F.col("SalesAmount").isNotNull()
    ).select("file_name", "line_no", "Quantity", "StoreID", F.col("SalesAmount").cast("double").alias("SalesAmount"))


def sales_linear_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """OLS of SalesAmount on Quantity and StoreID, scoring the training rows."""
    scored, _ = linear_regression(_training_rows(spark, sf_dir), ["Quantity", "StoreID"], "SalesAmount")
    return scored.select("file_name", "line_no", "Quantity", "StoreID", "SalesAmount", "prediction")


def sales_model_tuning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-validated search over regularisation settings of a
    Quantity/StoreID sales regression pipeline; one row per setting with its
    mean RMSE over 3 folds, the best flagged."""
    rows = _training_rows(spark, sf_dir)
    model, grid = tune_pipeline(rows, ["Quantity", "StoreID"], "SalesAmount", [0.0, 0.1, 1.0], [0.0, 0.5], folds=3)
    metrics = list(model.avgMetrics)
    best = min(range(len(metrics)), key=metrics.__getitem__)
    out = []
    for i, params in enumerate(grid):
        named = {p.name: v for p, v in params.items()}
        out.append((float(named["regParam"]), float(named["elasticNetParam"]), float(metrics[i]), i == best))
    return spark.createDataFrame(out, "reg_param double, elastic_net double, avg_rmse double, best boolean")


def sales_mapper_reducer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sales amount per product computed by piping the raw sales lines through
    a user mapper and a summing reducer (also used as combiner)."""
    lines = read_table(spark, sf_dir, "retail_csv", "file_name", "line").filter(
        F.col("file_name").startswith("retail/sales/")
    ).select(F.col("line").alias("value"))
    out = streaming_map_reduce(
        lines,
        mapper=os.path.join(SCRIPTS, "sales_mapper.py"),
        reducer=os.path.join(SCRIPTS, "sum_reducer.py"),
        combiner=os.path.join(SCRIPTS, "sum_reducer.py"),
    )
    return out.select(F.col("key").alias("ProductID"), F.col("value").alias("total_sales"))
