"""Semi-structured filing data: staged JSON array files loaded into a VARIANT
column, typed views extracted by path, and a revenue average per company."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import materialize, new_run_dir
from tidewater.sources.files import write_files
from tidewater.sources.tables import read_table

REVENUE_TAG = "Revenues"


def _vget(record: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(record, path, type_)


def load_variant(files: DataFrame, body: str = "body") -> tuple[DataFrame, DataFrame]:
    """Strip the outer JSON array of each file body: one VARIANT ``record``
    per element, with its 0-based ``element_index``. Returns the records and
    the files that failed to parse as a JSON array (the load errors).

    A file is parsed by one task, so a single body must fit in memory; the
    files themselves are spread over all tasks.
    """
    parsed = files.withColumn("_v", F.try_parse_json(F.col(body)))
    elements = _vget(F.col("_v"), "$", "array<variant>")
    staged = parsed.withColumn("_elements", elements)
    errors = staged.filter(F.col("_elements").isNull()).select(
        "file_name", F.lit("not a JSON array").alias("error")
    )
    records = staged.filter(F.col("_elements").isNotNull()).select(
        *[c for c in files.columns if c != body],
        F.posexplode("_elements").alias("element_index", "record"),
    )
    return records.withColumn("element_index", F.col("element_index").cast("int")), errors


def _records(spark: SparkSession, sf_dir: str, dataset: str | None = None) -> DataFrame:
    files = read_table(spark, sf_dir, "filing_files", "file_name", "dataset", "body")
    if dataset:
        files = files.filter(F.col("dataset") == dataset)
    return load_variant(files)[0]


def filing_variant_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per element of each staged JSON array file, with the element
    as JSON text; files that fail to parse are written to a load-error report."""
    files = read_table(spark, sf_dir, "filing_files", "file_name", "dataset", "body")
    records, errors = load_variant(files)
    write_files(errors, os.path.join(new_run_dir(spark, "filing_variant_load"), "load_errors"), "parquet")
    return records.select("file_name", "dataset", "element_index", F.to_json("record").alias("record"))


def utc_timestamp(text: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse local text as UTC regardless of the session time zone."""
    return F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit(fmt + "XXX"))


def decimal_number(text: Column) -> Column:
    """Text that is a decimal number, sign and exponent allowed, else NULL. A cast
    alone would also take ``NaN`` and ``12f``."""
    return F.when(text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), text.try_cast("double"))


def filing_index_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed view of index records: CIK, company, accession number, form, time."""
    r = F.col("record")
    return _records(spark, sf_dir, "index").select(
        "file_name",
        "element_index",
        _vget(r, "$.CIK", "string").alias("CIK"),
        _vget(r, "$.COMPANY_NAME", "string").alias("COMPANY_NAME"),
        _vget(r, "$.ADSH", "string").alias("ADSH"),
        _vget(r, "$.FORM_TYPE", "string").alias("FORM_TYPE"),
        utc_timestamp(_vget(r, "$.TIMESTAMP_ACCEPTED", "string")).alias("TIMESTAMP_ACCEPTED"),
    )


def filing_attribute_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed view of attribute records: accession, CIK, tag, unit, value, period end."""
    r = F.col("record")
    return _records(spark, sf_dir, "attributes").select(
        "file_name",
        "element_index",
        _vget(r, "$.ADSH", "string").alias("ADSH"),
        _vget(r, "$.CIK", "string").alias("CIK"),
        _vget(r, "$.TAG", "string").alias("TAG"),
        _vget(r, "$.UNIT", "string").alias("UNIT"),
        decimal_number(_vget(r, "$.VALUE", "string")).alias("VALUE"),
        F.try_to_timestamp(_vget(r, "$.PERIOD_END_DATE", "string"), F.lit("yyyy-MM-dd")).cast("date").alias("PERIOD_END_DATE"),
    )


def filing_metric_avg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average reported revenue per company: attribute facts joined to the
    index made distinct on (CIK, company) first, so a company's value is not
    repeated once per filing."""
    companies = filing_index_view(spark, sf_dir).filter(F.col("CIK").isNotNull()).select("CIK", "COMPANY_NAME").distinct()
    facts = filing_attribute_view(spark, sf_dir).filter((F.col("TAG") == REVENUE_TAG) & F.col("VALUE").isNotNull())
    return (
        facts.join(companies, "CIK", "inner")
        .groupBy("CIK", "COMPANY_NAME")
        .agg(F.avg("VALUE").alias("AVG_REVENUE"))
    )


_ELEMENTS_SQL = """
WITH f AS (SELECT file_name, dataset, body FROM filing_files WHERE json_valid(body) AND json_type(body) = 'ARRAY'),
e AS (SELECT file_name, dataset, CAST(i AS INTEGER) AS element_index, json_extract(body, '$[' || i || ']') AS rec
      FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM f))
"""

FILING_INDEX_VIEW_SQL = _ELEMENTS_SQL + """
SELECT file_name, element_index, json_extract_string(rec, '$.CIK') AS CIK, json_extract_string(rec, '$.COMPANY_NAME') AS COMPANY_NAME,
  json_extract_string(rec, '$.ADSH') AS ADSH, json_extract_string(rec, '$.FORM_TYPE') AS FORM_TYPE,
  CAST(try_strptime(json_extract_string(rec, '$.TIMESTAMP_ACCEPTED'), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS TIMESTAMP_ACCEPTED
FROM e WHERE dataset = 'index'
"""

FILING_ATTRIBUTE_VIEW_SQL = _ELEMENTS_SQL + """
SELECT file_name, element_index, json_extract_string(rec, '$.ADSH') AS ADSH, json_extract_string(rec, '$.CIK') AS CIK,
  json_extract_string(rec, '$.TAG') AS TAG, json_extract_string(rec, '$.UNIT') AS UNIT,
  TRY_CAST(json_extract_string(rec, '$.VALUE') AS DOUBLE) AS VALUE,
  CAST(try_strptime(json_extract_string(rec, '$.PERIOD_END_DATE'), '%Y-%m-%d') AS DATE) AS PERIOD_END_DATE
FROM e WHERE dataset = 'attributes'
"""

FILING_METRIC_AVG_SQL = _ELEMENTS_SQL + """,
c AS (SELECT DISTINCT json_extract_string(rec, '$.CIK') AS CIK, json_extract_string(rec, '$.COMPANY_NAME') AS COMPANY_NAME
      FROM e WHERE dataset = 'index' AND json_extract_string(rec, '$.CIK') IS NOT NULL),
a AS (SELECT json_extract_string(rec, '$.CIK') AS CIK, TRY_CAST(json_extract_string(rec, '$.VALUE') AS DOUBLE) AS VALUE
      FROM e WHERE dataset = 'attributes' AND json_extract_string(rec, '$.TAG') = 'Revenues')
SELECT c.CIK, c.COMPANY_NAME, avg(a.VALUE) AS AVG_REVENUE FROM a JOIN c ON a.CIK = c.CIK
WHERE a.VALUE IS NOT NULL GROUP BY 1, 2
"""


# Statement lines and the tags that report them.
STATEMENT_TAGS = {"revenues": "Revenues", "net_income": "NetIncomeLoss", "assets": "Assets", "liabilities": "Liabilities"}


def company_financials(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenues, net income, assets and liabilities per company and period, each as
    last reported. The typed index and attribute views stay usable in the session,
    as ``filing_index`` and ``filing_attributes``."""
    index = materialize(filing_index_view(spark, sf_dir), "filing_index")
    attributes = materialize(filing_attribute_view(spark, sf_dir), "filing_attributes")
    index.createOrReplaceTempView("filing_index")
    attributes.createOrReplaceTempView("filing_attributes")

    accepted = index.groupBy("ADSH").agg(F.max("TIMESTAMP_ACCEPTED").alias("accepted"))
    key = ["CIK", "PERIOD_END_DATE", "TAG", "ADSH"]
    facts = (
        attributes.filter(F.col("TAG").isin(*STATEMENT_TAGS.values()))
        .dropna(subset=[*key, "VALUE"])
        .groupBy(*key)
        .agg(F.max("VALUE").alias("VALUE"))
        .join(accepted, "ADSH", "left")
    )
    newest = F.struct("accepted", "ADSH", "VALUE")
    lines = [
        F.max(F.when(F.col("TAG") == tag, newest)).getField("VALUE").alias(name) for name, tag in STATEMENT_TAGS.items()
    ]
    margin = F.when(F.col("revenues") != 0, F.col("net_income") / F.col("revenues"))
    return facts.groupBy("CIK", "PERIOD_END_DATE").agg(*lines).withColumn("net_margin", margin)


COMPANY_FINANCIALS_SQL = _ELEMENTS_SQL + """,
i AS (SELECT json_extract_string(rec, '$.ADSH') AS ADSH,
        max(try_strptime(json_extract_string(rec, '$.TIMESTAMP_ACCEPTED'), '%Y-%m-%d %H:%M:%S')) AS accepted
      FROM e WHERE dataset = 'index' GROUP BY 1),
a AS (SELECT json_extract_string(rec, '$.ADSH') AS ADSH, json_extract_string(rec, '$.CIK') AS CIK, json_extract_string(rec, '$.TAG') AS TAG,
        TRY_CAST(json_extract_string(rec, '$.VALUE') AS DOUBLE) AS VALUE,
        CAST(try_strptime(json_extract_string(rec, '$.PERIOD_END_DATE'), '%Y-%m-%d') AS DATE) AS PERIOD_END_DATE
      FROM e WHERE dataset = 'attributes'),
r AS (SELECT a.*, row_number() OVER (PARTITION BY a.CIK, PERIOD_END_DATE, TAG
        ORDER BY accepted DESC NULLS LAST, a.ADSH DESC, VALUE DESC) AS rn
      FROM a LEFT JOIN i ON a.ADSH = i.ADSH
      WHERE a.ADSH IS NOT NULL AND CIK IS NOT NULL AND PERIOD_END_DATE IS NOT NULL AND VALUE IS NOT NULL
        AND TAG IN ('Revenues', 'NetIncomeLoss', 'Assets', 'Liabilities')),
p AS (SELECT CIK, PERIOD_END_DATE, max(VALUE) FILTER (WHERE TAG = 'Revenues') AS revenues,
        max(VALUE) FILTER (WHERE TAG = 'NetIncomeLoss') AS net_income, max(VALUE) FILTER (WHERE TAG = 'Assets') AS assets,
        max(VALUE) FILTER (WHERE TAG = 'Liabilities') AS liabilities
      FROM r WHERE rn = 1 GROUP BY 1, 2)
SELECT *, CASE WHEN revenues <> 0 THEN net_income / revenues END AS net_margin FROM p
"""
