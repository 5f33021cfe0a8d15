"""Correction jobs: quarantine, batch upsert into the reports, version history, an
incremental merge of corrections into a stored star, and the drift of its members.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.functions.parsing import to_double, to_whole
from stellate.functions.text import clean, col
from stellate.operators import corrections as corr
from stellate.operators.build import finish_root, refuse_input_root
from stellate.operators.dimensions import Dimension, attach_key, extract_members
from stellate.operators.inference import convert_column
from stellate.operators.keys import dense_keys
from stellate.plans import sql_text as sql
from stellate.plans.common import fresh_root, load_table
from stellate.plans.stars import REPORTS_DIMENSIONS, REPORTS_FILTER, build_reports_star, ranked
from stellate.sources import storage
from stellate.sources.ingest import filter_rows
from stellate.sources.sizes import write_measured
from stellate.sources.warehouse import BUILDING_MARKER, FACT_TABLE, Warehouse


def corrections_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correction rows that cannot be applied, with the first reason, written aside."""
    bad = corr.quarantine(load_table(spark, data_dir, "report_corrections"))
    path = f"{fresh_root(spark, 'corrections_quarantine')}/quarantine"
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("correction_id", "reason")


def upsert_reports(spark: SparkSession, reports: DataFrame, corrections: DataFrame, root: str) -> DataFrame:
    """Merge corrections into the reports; write merged and quarantined rows under ``root``."""
    corr.quarantine(corrections).write.mode("overwrite").parquet(f"{root}/quarantine")
    winners = corr.latest_per_sno(corr.valid_corrections(corrections))
    corr.apply_winners(reports, winners).write.mode("overwrite").parquet(f"{root}/merged")
    return spark.read.parquet(f"{root}/merged")


def corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily reports after applying every valid correction, latest first."""
    return upsert_reports(spark, load_table(spark, data_dir, "observations"),
                          load_table(spark, data_dir, "report_corrections"), fresh_root(spark, "upsert"))


def _as_stored(name: str, kind: str) -> Column:
    """A raw text column converted to the type a stored table uses; ``7.0`` fits a whole-number column."""
    if kind not in ("int", "bigint"):
        return convert_column(name, kind)
    whole = to_whole(clean(name))
    return F.coalesce(convert_column(name, kind),
                      F.when(whole == to_double(clean(name)), whole.try_cast(kind))).alias(name)


def corrected_reports(reports: DataFrame, winners: DataFrame) -> DataFrame:
    """The reports that winning updates and inserts set, in the columns of ``reports``.

    Every copy of a repeated report is corrected.  Columns that corrections do
    not carry come from the report, or are NULL when there is none.
    """
    setting = winners.where(F.col("change").isin("update", "insert")).select("sno", *corr.CORRECTED_FIELDS)
    others = reports.select(*[c for c in reports.columns if c not in corr.CORRECTED_FIELDS])
    return setting.join(others, "sno", "left").select(*reports.columns)


def _extended(stored: DataFrame, rows: DataFrame, dim: Dimension, staged_paths: list[str]) -> DataFrame:
    """Stored members plus new ones from ``rows``; old keys stay, new keys follow the largest."""
    same = reduce(lambda x, y: x & y, [F.col(f"f.{a}").eqNullSafe(F.col(f"s.{a}")) for a in dim.attrs])
    fresh = extract_members(rows, dim.attrs).alias("f").join(stored.alias("s"), same, "left_anti")
    top = stored.agg(F.coalesce(F.max(dim.key), F.lit(-1))).scalar()
    added = dense_keys(fresh, dim.attrs, "__rank", staged_paths)
    return stored.unionByName(added.select(*dim.attrs, (F.col("__rank") + top + 1).alias(dim.key)))


def merge_into_star(spark: SparkSession, wh: Warehouse, reports: DataFrame, corrections: DataFrame, root: str,
                    dimensions: Sequence[Dimension] = REPORTS_DIMENSIONS,
                    where: str | Column | None = REPORTS_FILTER) -> Warehouse:
    """Apply corrections to a stored star of ``reports`` whose fact keeps ``sno`` as text.

    ``dimensions`` and ``where`` are those that the star was built with.
    Untouched fact rows keep their stored keys and are not joined to any
    dimension.  Corrected serials leave the fact; their updated or inserted
    rows, completed from ``reports``, pass the filter, are typed like the stored
    tables and get keys, new members following the existing ones.  The merged
    star is written to a new ``root``.
    """
    refuse_input_root(spark, wh.fact, root, [wh.root])
    winners = corr.latest_per_sno(corr.valid_corrections(corrections))
    stored = [wh.fact] + [wh.dimension(d.name) for d in dimensions]
    kinds = {f.name: f.dataType.simpleString() for table in stored for f in table.schema.fields}
    changed = filter_rows(corrected_reports(reports, winners), where)
    typed = changed.select(*[_as_stored(c, kinds[c]) if kind == "string" else col(c)
                             for c, kind in changed.dtypes if c in kinds])
    rows, path = storage.stage(typed, "corrected_reports")
    copies, sizes = [path], {}
    try:
        storage.write_text(spark, f"{root}/{BUILDING_MARKER}", "building\n")
        for dim in dimensions:
            table = f"{root}/{dim.name}"
            sizes[dim.name] = write_measured(_extended(wh.dimension(dim.name), rows, dim, copies), table)
            rows = attach_key(rows, spark.read.parquet(table), dim.attrs, dim.key, sizes[dim.name])
        kept = wh.fact.join(winners.select("sno"), "sno", "left_anti")
        fact = kept.unionByName(rows).select(*wh.fact.columns)
        fact.write.mode("overwrite").parquet(f"{root}/{FACT_TABLE}")
    finally:
        for copy in copies:
            storage.drop_staged(spark, copy)
    finish_root(spark, root, dimensions, sizes=sizes)
    return Warehouse.load(spark, root)


def star_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrections into a stored report star; per table, rows before and after."""
    base = build_reports_star(spark, data_dir, drop=("last_update",), overrides={"sno": "string"})
    merged = merge_into_star(spark, base, load_table(spark, data_dir, "observations"),
                             load_table(spark, data_dir, "report_corrections"), fresh_root(spark, "star_merge"))
    parts = []
    for name in ["fact"] + merged.dimension_names:
        before = base.table(name).agg(F.count(F.lit(1))).scalar()
        parts.append(merged.table(name).agg(F.lit(name).alias("table_name"),
                                            before.alias("rows_before"),
                                            F.count(F.lit(1)).alias("rows_after")))
    return reduce(DataFrame.unionAll, parts)


def member_drift(before: DataFrame, after: DataFrame, dim: Dimension) -> DataFrame:
    """Members that only one of two stored dimensions has, with their key there; keys are not compared."""
    old = before.select(*dim.attrs, F.col(dim.key).alias("old"), F.lit(None).cast("bigint").alias("new"))
    new = after.select(*dim.attrs, F.lit(None).cast("bigint").alias("old"), F.col(dim.key).alias("new"))
    met = old.unionAll(new).groupBy(*dim.attrs).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    return met.where(F.col("old").isNull() | F.col("new").isNull()).select(
        F.lit(dim.name).alias("dimension"), F.when(F.col("old").isNull(), "added").otherwise("vanished").alias("change"),
        F.coalesce("old", "new").alias("member_id"), *dim.attrs)


def dimension_member_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members that the report star gains or loses once corrections are applied to the reports."""
    first = build_reports_star(spark, data_dir)
    root = fresh_root(spark, "corrected_reports")
    upsert_reports(spark, load_table(spark, data_dir, "observations"),
                   load_table(spark, data_dir, "report_corrections"), root)
    second = build_reports_star(spark, data_dir, source=f"{root}/merged")
    drift = [member_drift(first.dimension(d.name), second.dimension(d.name), d) for d in REPORTS_DIMENSIONS]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), drift)


def version_history(reports: DataFrame, corrections: DataFrame, arrival: str | None = None) -> DataFrame:
    """Every version of each report with the span in which it held.

    The report itself comes first, valid from the time in its column ``arrival``,
    or from NULL without one.  Each valid correction ends the version before it;
    updates and inserts start the next one.
    """
    arrived = F.col(arrival) if arrival else F.lit(None).cast("timestamp_ntz")
    change = F.struct("correction_id", "change", *corr.CORRECTED_FIELDS)
    events = (corr.valid_corrections(corrections).groupBy("sno", "delivered_at").agg(F.max(change).alias("c"))
              .select("sno", "delivered_at", "c.change", *[f"c.{f}" for f in corr.CORRECTED_FIELDS]))
    originals = reports.select("sno", F.lit(None).cast("timestamp_ntz").alias("delivered_at"),
                               F.lit("report").alias("change"), *corr.CORRECTED_FIELDS,
                               arrived.alias("arrived")).dropDuplicates(["sno"])
    in_order = Window.partitionBy("sno").orderBy(F.col("delivered_at").asc_nulls_first())
    spans = originals.unionByName(events, allowMissingColumns=True).withColumn(
        "valid_to", F.lead("delivered_at").over(in_order))
    return spans.where("change <> 'delete'").select(
        "sno", F.row_number().over(in_order).alias("version"),
        F.coalesce("delivered_at", "arrived").alias("valid_from"), "valid_to", *corr.CORRECTED_FIELDS)


def report_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history of every daily report through its corrections."""
    history = version_history(load_table(spark, data_dir, "observations"),
                              load_table(spark, data_dir, "report_corrections"))
    path = f"{fresh_root(spark, 'report_history')}/history"
    history.write.parquet(path)
    return spark.read.parquet(path)


# ---- reference SQL (DuckDB) stating the expected results -------------------

_REASON = (
    "CASE WHEN change IS NULL OR trim(change) = '' THEN 'no_change' "
    "WHEN lower(trim(change)) NOT IN ('update', 'delete', 'insert') THEN 'unknown_change' "
    "WHEN NOT regexp_full_match(trim(sno), '[0-9]{1,19}') THEN 'bad_sno' "
    f"WHEN {sql.date('trim(observation_date)', ('M/d/yyyy',))} IS NULL THEN 'bad_date' "
    "WHEN lower(trim(change)) IN ('update', 'insert') AND (confirmed IS NULL OR trim(confirmed) = '') "
    "THEN 'no_counts' END")

QUARANTINED_CORRECTIONS_SQL = (
    f"SELECT correction_id, reason FROM (SELECT DISTINCT *, {_REASON} AS reason FROM report_corrections) "
    "WHERE reason IS NOT NULL")

_FIELDS = ("observation_date", "province_state", "country_region", "confirmed", "deaths", "recovered")

MERGED_REPORTS_SQL = (
    "WITH v AS (SELECT trim(sno) AS sno, lower(trim(change)) AS change, delivered_at, correction_id, "
    f"{', '.join(_FIELDS)} FROM (SELECT DISTINCT *, {_REASON} AS reason FROM report_corrections) "
    "WHERE reason IS NULL), "
    "w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sno ORDER BY delivered_at DESC, "
    "correction_id DESC) AS rn FROM v) WHERE rn = 1), "
    f"b AS (SELECT DISTINCT sno, {', '.join(_FIELDS)} FROM observations) "
    "SELECT coalesce(b.sno, w.sno) AS sno, "
    + ", ".join(f"CASE WHEN w.change IN ('update', 'insert') THEN w.{c} ELSE b.{c} END AS {c}" for c in _FIELDS)
    + ", coalesce(w.change IN ('update', 'insert'), false) AS corrected "
      "FROM b FULL OUTER JOIN w ON b.sno = w.sno WHERE coalesce(w.change, '') <> 'delete'")

_VALID = (f"SELECT trim(sno) AS sno, lower(trim(change)) AS change, delivered_at, correction_id, {', '.join(_FIELDS)} "
          f"FROM (SELECT DISTINCT *, {_REASON} AS reason FROM report_corrections) WHERE reason IS NULL")

REPORT_VERSIONS_SQL = (
    f"WITH e AS (SELECT DISTINCT sno, NULL::TIMESTAMP AS valid_from, 'report' AS change, {', '.join(_FIELDS)} "
    f"FROM observations UNION ALL SELECT sno, delivered_at, change, {', '.join(_FIELDS)} FROM ({_VALID}) "
    "QUALIFY row_number() OVER (PARTITION BY sno, delivered_at ORDER BY correction_id DESC) = 1), "
    "s AS (SELECT *, lead(valid_from) OVER (PARTITION BY sno ORDER BY valid_from NULLS FIRST) AS valid_to FROM e) "
    "SELECT sno, CAST(row_number() OVER (PARTITION BY sno ORDER BY valid_from NULLS FIRST) AS INTEGER) AS version, "
    f"valid_from, valid_to, {', '.join(_FIELDS)} FROM s WHERE change <> 'delete'")


def _members(source: str, columns: list[str]) -> str:
    day = f"{sql.date('trim(observation_date)')} AS observation_date"
    return ranked(f"SELECT DISTINCT {', '.join(columns)} FROM (SELECT {day}, country_region, province_state "
                  f"FROM {source} WHERE {REPORTS_FILTER})", columns, "member_id")


_DAY, _PLACE = ["observation_date"], ["country_region", "province_state"]
MEMBER_DRIFT_SQL = (
    f"WITH merged AS ({MERGED_REPORTS_SQL}), t1 AS ({_members('observations', _DAY)}), "
    f"t2 AS ({_members('merged', _DAY)}), l1 AS ({_members('observations', _PLACE)}), "
    f"l2 AS ({_members('merged', _PLACE)}) "
    + " UNION ALL ".join(
        f"SELECT '{name}' AS dimension, '{change}' AS change, member_id, {values} FROM {a} WHERE NOT EXISTS "
        f"(SELECT 1 FROM {b} WHERE " + " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in cols) + ")"
        for name, cols, values, before, after in (
            ("time", _DAY, "observation_date, NULL AS country_region, NULL AS province_state", "t1", "t2"),
            ("location", _PLACE, "NULL AS observation_date, country_region, province_state", "l1", "l2"))
        for change, a, b in (("added", after, before), ("vanished", before, after))))
