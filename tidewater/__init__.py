"""tidewater: DataFrame-in, DataFrame-out operators for event streams, keyed logs,
staged files, change capture, table upkeep and MLlib models on Apache Spark.

Every operator is a plain function over DataFrames, so Catalyst sees the whole
plan: filters and projections reach the scan, aggregations are split into a
map-side partial and a shuffled final step, and Python only runs where Spark
has no built-in expression for the job (framed Avro bodies, user scripts,
custom per-key state).
"""

__version__ = "0.1.0"
