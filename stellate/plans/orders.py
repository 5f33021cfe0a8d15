"""A star whose dimension is nearly as large as its fact: order lines and their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.plans.common import fresh_root, load_table
from stellate.sources.buckets import bucket_count, write_bucketed


def build_order_lines(spark: SparkSession, data_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Store the order lines and the orders in equal buckets of the order key."""
    lines, orders = load_table(spark, data_dir, "lineitem"), load_table(spark, data_dir, "orders")
    buckets = bucket_count(spark, lines.count())
    return (write_bucketed(lines, f"{root}/fact", "l_orderkey", buckets),
            write_bucketed(orders, f"{root}/orders", "o_orderkey", buckets))


def revenue_by_priority(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, lines and revenue per order priority and year.

    Lines are added up per order and joined inside their buckets; only the sums
    per priority and year are shuffled.
    """
    # decimal sums do not depend on the order in which rows are added
    worth = (F.col("l_extendedprice") * (1 - F.col("l_discount"))).cast("decimal(28,8)")
    per_order = lines.groupBy("l_orderkey").agg(F.count("*").alias("n"), F.sum(worth).alias("worth"))
    placed = per_order.join(orders.hint("merge"), F.col("l_orderkey") == F.col("o_orderkey"), "left")
    return placed.groupBy("o_orderpriority", F.year("o_orderdate").alias("order_year")).agg(
        F.count("*").alias("n_orders"), F.sum("n").alias("n_lines"),
        F.coalesce(F.sum("worth").cast("double"), F.lit(0.0)).alias("revenue"))


def order_line_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by order priority and year, from order lines and orders stored in equal buckets."""
    return revenue_by_priority(*build_order_lines(spark, data_dir, fresh_root(spark, "order_lines")))


# ---- reference SQL (DuckDB) stating the expected result -------------------

REVENUE_BY_PRIORITY_SQL = (
    "SELECT o_orderpriority, CAST(year(o_orderdate) AS INTEGER) AS order_year, count(DISTINCT l_orderkey) AS n_orders, "
    "count(*) AS n_lines, coalesce(CAST(sum(CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(28,8))) AS DOUBLE), 0.0) AS revenue "
    "FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey GROUP BY ALL")
