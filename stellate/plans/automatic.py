"""A star built from one flat table without naming a dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stellate.operators.build import build_star
from stellate.operators.dependencies import choose_dimensions, column_summary, determined_columns
from stellate.plans.common import fresh_root, load_table
from stellate.sources.sizes import if_small
from stellate.sources.storage import drop_staged, stage
from stellate.sources.warehouse import Warehouse

SALES_COLUMNS = ("o_custkey", "c_name", "c_mktsegment", "n_name", "r_name", "l_partkey", "p_name", "p_brand", "p_type",
                 "p_size", "l_suppkey", "s_name", "o_orderpriority", "l_returnflag", "l_shipdate", "l_quantity",
                 "l_extendedprice")


def flat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with their order, customer, part and supplier in one flat table."""
    t = {n: load_table(spark, data_dir, n) for n in
         ("lineitem", "orders", "customer", "nation", "region", "part", "supplier")}
    # Order lines are by far the most rows: they are shuffled for their part and their order only.
    orders = (t["orders"].join(if_small(t["customer"]), F.expr("o_custkey = c_custkey"))
              .join(t["nation"], F.expr("c_nationkey = n_nationkey"))
              .join(t["region"], F.expr("n_regionkey = r_regionkey")))
    return (t["lineitem"].join(if_small(t["supplier"]), F.expr("l_suppkey = s_suppkey"))
            .join(if_small(t["part"]), F.expr("l_partkey = p_partkey"))
            .join(orders, F.expr("l_orderkey = o_orderkey")).select(*SALES_COLUMNS))


def build_automatic_star(df: DataFrame, root: str) -> Warehouse:
    """Find the dimensions of ``df`` and store it as a star in ``root``."""
    seen, copies = Observation(), {}
    rows, path = stage(df.observe(seen, *column_summary(df)), "flat_source")
    try:
        dimensions = choose_dimensions(rows.columns, determined_columns(rows, seen.get, copies))
        # The distinct values compared for a dimension's head hold all its members.
        member_rows = {d.name: min((v for v in copies.values() if set(d.attrs) <= set(v.columns)),
                                   key=lambda v: len(v.columns)) for d in dimensions}
        return build_star(rows, dimensions, root, member_rows=member_rows)
    finally:
        for copy in (path, *copies):
            drop_staged(df.sparkSession, copy)


def auto_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each column of the flat sales table went: its dimension and that one's members, or the fact."""
    wh = build_automatic_star(flat_sales(spark, data_dir), fresh_root(spark, "automatic_star"))
    members = {n: d.count() for n, d in wh.dimensions.items()}
    home = {a: n for n in members for a in wh.attributes(n)}
    return spark.createDataFrame([(i, c, home.get(c), members.get(home.get(c))) for i, c in enumerate(SALES_COLUMNS)],
                                 "position int, column_name string, dimension string, members bigint")
