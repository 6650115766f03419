"""Warehouse reports over the order, line-item, customer, supplier, part and
nation tables: joins of large and small tables, grouped filters, per-key
maxima, top-k, ranks, unions and line arithmetic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.aggregate import group_having, top_k
from tidewater.operators.joins import broadcast_join, shuffle_join, union_rows
from tidewater.operators.skew import sliced_rank
from tidewater.session import configure
from tidewater.sources.tables import read_table, table_path


def _money(c: str):
    return F.col(c).cast("decimal(18,2)")


def _net_price():
    """Extended price after discount, exact to the cent products."""
    return _money("l_extendedprice") * (F.lit(1) - F.col("l_discount").cast("decimal(4,2)"))


def nation_revenue_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Net line revenue and order count per customer nation and order year,
    keeping groups with positive revenue. Line items and orders (both large)
    meet in a shuffle join on the order key; customers and nations are
    lookups broadcast after a size check."""
    lines = read_table(spark, sf_dir, "lineitem", "l_orderkey", "l_extendedprice", "l_discount")
    orders = read_table(spark, sf_dir, "orders", "o_orderkey", "o_custkey", "o_orderdate")
    customers = read_table(spark, sf_dir, "customer", "c_custkey", "c_nationkey")
    nations = read_table(spark, sf_dir, "nation", "n_nationkey", "n_name")
    lo = shuffle_join(lines.withColumnRenamed("l_orderkey", "o_orderkey"), orders, "o_orderkey")
    with_cust = broadcast_join(lo, customers.withColumnRenamed("c_custkey", "o_custkey"), "o_custkey")
    with_nation = broadcast_join(with_cust, nations.withColumnRenamed("n_nationkey", "c_nationkey"), "c_nationkey")
    return group_having(
        with_nation.withColumn("year", F.year("o_orderdate")),
        ["n_name", "year"],
        [
            F.countDistinct("o_orderkey").alias("orders"),
            F.sum(_net_price()).cast("decimal(38,4)").alias("revenue"),
        ],
        F.col("revenue") > 0,
    ).withColumnRenamed("n_name", "nation")


NATION_REVENUE_BY_YEAR_SQL = """
SELECT n.n_name AS nation, CAST(year(o.o_orderdate) AS INTEGER) AS year, count(DISTINCT o.o_orderkey) AS orders,
  CAST(sum(CAST(l.l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l.l_discount AS DECIMAL(4,2)))) AS DECIMAL(38,4)) AS revenue
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey JOIN customer c ON o.o_custkey = c.c_custkey
JOIN nation n ON c.c_nationkey = n.n_nationkey
GROUP BY 1, 2 HAVING sum(CAST(l.l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l.l_discount AS DECIMAL(4,2)))) > 0
"""


def yearly_max_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Largest order total and order count per order year (max per key)."""
    orders = read_table(spark, sf_dir, "orders", "o_orderdate", "o_totalprice")
    return orders.groupBy(F.year("o_orderdate").alias("year")).agg(
        F.max("o_totalprice").alias("max_totalprice"), F.count(F.lit(1)).alias("orders")
    )


YEARLY_MAX_ORDER_SQL = """
SELECT CAST(year(o_orderdate) AS INTEGER) AS year, max(o_totalprice) AS max_totalprice, count(*) AS orders
FROM orders GROUP BY 1
"""


def top_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 largest orders by total price, ties by order key."""
    orders = read_table(spark, sf_dir, "orders", "o_orderkey", "o_custkey", "o_totalprice")
    order = [F.col("o_totalprice").desc(), F.col("o_orderkey").asc()]
    return top_k(orders, order, 10).select("rank", "o_orderkey", "o_custkey", "o_totalprice")


TOP_ORDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY o_totalprice DESC, o_orderkey) AS INTEGER) AS rank, o_orderkey, o_custkey, o_totalprice
FROM orders ORDER BY o_totalprice DESC, o_orderkey LIMIT 10
"""


def part_price_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parts ranked by retail price within their brand: position (ties by
    part key), rank with gaps and dense rank. Brands are few and large, so
    each is cut into value slices instead of one task per brand."""
    parts = read_table(spark, sf_dir, "part", "p_partkey", "p_brand", "p_retailprice").filter(
        F.col("p_brand").isNotNull()
    )
    ranked = sliced_rank(parts, "p_brand", "p_retailprice", ["p_partkey"])
    return ranked.select("p_brand", "p_partkey", "p_retailprice", "row_number", "rank", "dense_rank")


PART_PRICE_RANKS_SQL = """
SELECT p_brand, p_partkey, p_retailprice,
  CAST(row_number() OVER (PARTITION BY p_brand ORDER BY p_retailprice DESC, p_partkey) AS INTEGER) AS row_number,
  CAST(rank() OVER (PARTITION BY p_brand ORDER BY p_retailprice DESC) AS INTEGER) AS rank,
  CAST(dense_rank() OVER (PARTITION BY p_brand ORDER BY p_retailprice DESC) AS INTEGER) AS dense_rank
FROM part WHERE p_brand IS NOT NULL
"""


def business_contacts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers and suppliers as one contact list (duplicates kept)."""
    customers = read_table(spark, sf_dir, "customer", "c_custkey", "c_name", "c_nationkey", "c_acctbal").select(
        F.lit("customer").alias("kind"),
        F.col("c_custkey").alias("key"),
        F.col("c_name").alias("name"),
        F.col("c_nationkey").alias("nationkey"),
        F.col("c_acctbal").alias("acctbal"),
    )
    suppliers = read_table(spark, sf_dir, "supplier", "s_suppkey", "s_name", "s_nationkey", "s_acctbal").select(
        F.lit("supplier").alias("kind"),
        F.col("s_suppkey").alias("key"),
        F.col("s_name").alias("name"),
        F.col("s_nationkey").alias("nationkey"),
        F.col("s_acctbal").alias("acctbal"),
    )
    return union_rows(customers, suppliers)


BUSINESS_CONTACTS_SQL = """
SELECT 'customer' AS kind, c_custkey AS key, c_name AS name, c_nationkey AS nationkey, c_acctbal AS acctbal FROM customer
UNION ALL
SELECT 'supplier', s_suppkey, s_name, s_nationkey, s_acctbal FROM supplier
"""


def line_charge_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantities, base, discounted and charged prices per return flag and
    line status, with averages and counts (line arithmetic, exact sums)."""
    lines = read_table(
        spark, sf_dir, "lineitem", "l_returnflag", "l_linestatus", "l_quantity", "l_extendedprice", "l_discount", "l_tax"
    )
    net = _net_price()
    charge = net * (F.lit(1) + F.col("l_tax").cast("decimal(4,2)"))
    return lines.groupBy("l_returnflag", "l_linestatus").agg(
        F.sum(F.col("l_quantity").cast("decimal(18,2)")).cast("decimal(38,2)").alias("sum_qty"),
        F.sum(_money("l_extendedprice")).cast("decimal(38,2)").alias("sum_base_price"),
        F.sum(net).cast("decimal(38,4)").alias("sum_disc_price"),
        F.sum(charge).cast("decimal(38,6)").alias("sum_charge"),
        F.avg("l_quantity").alias("avg_qty"),
        F.avg("l_extendedprice").alias("avg_price"),
        F.avg("l_discount").alias("avg_disc"),
        F.count(F.lit(1)).alias("count_order"),
    )


LINE_CHARGE_SUMMARY_SQL = """
SELECT l_returnflag, l_linestatus,
  CAST(sum(CAST(l_quantity AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS sum_qty,
  CAST(sum(CAST(l_extendedprice AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS sum_base_price,
  CAST(sum(CAST(l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l_discount AS DECIMAL(4,2)))) AS DECIMAL(38,4)) AS sum_disc_price,
  CAST(sum(CAST(l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l_discount AS DECIMAL(4,2))) * (1 + CAST(l_tax AS DECIMAL(4,2)))) AS DECIMAL(38,6)) AS sum_charge,
  avg(l_quantity) AS avg_qty, avg(l_extendedprice) AS avg_price, avg(l_discount) AS avg_disc, count(*) AS count_order
FROM lineitem GROUP BY 1, 2
"""


def order_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders still to be delivered, per priority: how many, their value and the
    oldest. The SQL reads the order files themselves; no table is declared."""
    configure(spark)
    files = table_path(sf_dir, "orders").replace("`", "``")
    return spark.sql(f"""
        SELECT o_orderpriority AS priority, count(*) AS orders, min(o_orderdate) AS oldest,
          CAST(sum(CAST(o_totalprice AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS value
        FROM parquet.`{files}` WHERE o_orderstatus IN ('O', 'P') GROUP BY o_orderpriority""")


ORDER_BACKLOG_SQL = """
SELECT o_orderpriority AS priority, count(*) AS orders, min(o_orderdate) AS oldest,
  CAST(sum(CAST(o_totalprice AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS value
FROM orders WHERE o_orderstatus IN ('O', 'P') GROUP BY 1
"""

_VALUE_BANDS = """
WITH spend AS (
  SELECT o_custkey, CAST(sum(CAST(o_totalprice AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS total FROM {orders} GROUP BY o_custkey
),
banded AS (
  SELECT c_mktsegment AS segment, coalesce(total, 0) AS total,
    CASE WHEN total >= 2000000 THEN 'high' WHEN total >= 500000 THEN 'middle' WHEN total > 0 THEN 'low' ELSE 'none' END AS band
  FROM {customers} LEFT JOIN spend ON o_custkey = c_custkey
)
SELECT segment, band, count(*) AS customers, CAST(sum(total) AS DECIMAL(38,2)) AS spent FROM banded GROUP BY segment, band
"""
CUSTOMER_VALUE_BANDS_SQL = _VALUE_BANDS.format(orders="orders", customers="customer")


def customer_value_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers of each market segment by how much they have ordered in all: SQL over
    views of the tables."""
    orders = read_table(spark, sf_dir, "orders", "o_custkey", "o_totalprice")
    customers = read_table(spark, sf_dir, "customer", "c_custkey", "c_mktsegment")
    return spark.sql(_VALUE_BANDS, orders=orders, customers=customers)
