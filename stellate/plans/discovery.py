"""Jobs that find out how undocumented tables are written and joined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.operators.discovery import date_orders, join_columns
from stellate.plans.common import load_table

DATED_TABLES = ("observations", "case_records")
TRADE_TABLES = ("region", "nation", "customer", "supplier", "part", "orders", "lineitem")


def date_order_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text column of the reports and the case list: whether dates are written month or day first."""
    first, second = (date_orders(load_table(spark, data_dir, t)).select(F.lit(t).alias("table_name"), "*")
                     for t in DATED_TABLES)
    return first.unionAll(second)


def join_column_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the trade tables refer to which key columns."""
    return join_columns({t: load_table(spark, data_dir, t) for t in TRADE_TABLES})


# ---- reference SQL (DuckDB) stating the expected result -------------------

_SHAPE = (r"([0-9]{1,2})([/.-])([0-9]{1,2})([/.-])([0-9]{4})"
          r"([ T]([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9])(\.([0-9]{1,6}))?)?)?")


def _orders_of(table: str, exclude: str) -> str:
    part = lambda i: f"regexp_extract(trim(v), '{_SHAPE}', {i})"
    real = lambda m, d: f"try_strptime({part(m)} || '/' || {part(d)} || '/' || {part(5)}, '%m/%d/%Y') IS NOT NULL"
    return (f"SELECT '{table}' AS table_name, column_name, {part(2)} AS separator, {real(1, 3)} AS m, {real(3, 1)} AS d "
            f"FROM (SELECT * {exclude} FROM {table}) UNPIVOT (v FOR column_name IN (COLUMNS(*))) "
            f"WHERE regexp_full_match(trim(v), '{_SHAPE}') AND {part(2)} = {part(4)}")


DATE_ORDERS_SQL = (
    f"WITH f AS ({_orders_of('observations', 'EXCLUDE (ingested_at)')} UNION ALL {_orders_of('case_records', '')}), "
    "n AS (SELECT table_name, column_name, separator, count(*) FILTER (m AND NOT d) AS month_first, "
    "count(*) FILTER (d AND NOT m) AS day_first, count(*) FILTER (m AND d) AS both_ways, "
    "count(*) FILTER (NOT m AND NOT d) AS impossible FROM f GROUP BY ALL) "
    "SELECT *, CASE WHEN month_first > 0 AND day_first > 0 THEN 'mixed' WHEN month_first > 0 THEN 'month_first' "
    "WHEN day_first > 0 THEN 'day_first' ELSE 'undecidable' END AS date_order FROM n")
