"""Star builds over the daily reports, case list, capacity and flat orders,
and the queries and checks that run on the stored stars.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions.text import col
from stellate.operators.build import StarBuild, build_star
from stellate.operators.checks import duplicate_count, multiset_difference
from stellate.operators.dimensions import Dimension, check_specs, extract_members
from stellate.operators.inference import auto_format
from stellate.operators.keys import assign_keys
from stellate.operators.passes import SourcePasses
from stellate.plans import sql_text as sql
from stellate.plans.common import fresh_root, load_table
from stellate.plans.jobs import StarJob
from stellate.sources import storage
from stellate.sources.ingest import PRECISE_TIMESTAMP_TEXT, read_source, write_text_copy
from stellate.sources.warehouse import UnfinishedRootError, Warehouse

# The daily-report star: provinces spelled 'null' or 'Unknown' (and NULL ones,
# since the comparison is then NULL) are left out.
REPORTS_FILTER = "province_state <> 'null' AND province_state <> 'Unknown'"
REPORTS_DIMENSIONS = (
    Dimension("time", ("observation_date",)),
    Dimension("location", ("country_region", "province_state")),
)
REPORTS_DROP = ("sno", "last_update")


def reports_star_job(data_dir: str, root: str, **changes) -> StarJob:
    """Job config of the daily-report star."""
    conf = dict(source=f"{data_dir.rstrip('/')}/observations.parquet", root=root, format="parquet",
                filter=REPORTS_FILTER, dimensions=REPORTS_DIMENSIONS, drop=REPORTS_DROP)
    conf.update(changes)
    return StarJob(**conf)


def build_reports_star(spark: SparkSession, data_dir: str, root: str | None = None, **changes) -> Warehouse:
    """Build the daily-report star into ``root`` (a fresh folder by default)."""
    job = reports_star_job(data_dir, root or fresh_root(spark, "reports_star"), **changes)
    return job.builder(spark).run()


def typed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filtered, typed daily reports that the star is built from."""
    return reports_star_job(data_dir, root="").read(spark)


def make_dimension(df: DataFrame, dim: Dimension, keys: str = "dense") -> DataFrame:
    """Members of ``dim`` in ``df`` with their keys, without storing them."""
    return assign_keys(extract_members(df, dim.attrs), dim.attrs, dim.key, keys)


def observations_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily-report star and return its fact as reloaded from storage."""
    return build_reports_star(spark, data_dir).fact


def build_from_csv(spark: SparkSession, data_dir: str, root: str) -> tuple[Warehouse, DataFrame]:
    """The daily-report star, built from a header-CSV copy that is staged once as Parquet.

    Returns the star and how often each source was read through: the CSV copy
    and its stage here, and the Parquet table in the direct build.
    """
    reports = load_table(spark, data_dir, "observations")
    text = read_source(spark, write_text_copy(reports, f"{root}/csv", timestamp_format=PRECISE_TIMESTAMP_TEXT),
                       "csv", options={"multiLine": "true"})
    csv, staged, direct = SourcePasses(), SourcePasses(), SourcePasses()
    csv.watch(text).write.parquet(f"{root}/stage")
    wh = reports_star_job(data_dir, f"{root}/star", source=f"{root}/stage").builder(spark, staged).run()
    other = reports_star_job(data_dir, f"{root}/direct").builder(spark, direct).run()
    read = [("csv stage", "csv", csv.passes(spark.read.parquet(f"{root}/stage").count())),
            ("csv stage", "stage", staged.passes(wh.fact.count())),
            ("direct", "parquet", direct.passes(other.fact.count()))]
    return wh, spark.createDataFrame(read, "build string, source string, passes double")


def star_build_from_csv_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact of the star built from a staged CSV copy; the passes over its sources are stored beside it."""
    root = fresh_root(spark, "csv_stage_star")
    wh, passes = build_from_csv(spark, data_dir, root)
    passes.write.parquet(f"{root}/source_passes")
    return wh.fact


def star_source_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the staged and the direct build of the report star read through their sources."""
    return build_from_csv(spark, data_dir, fresh_root(spark, "source_passes"))[1]


def reports_with_members(wh: Warehouse) -> DataFrame:
    """Every report of a star whose fact keeps ``sno``, with its keys and the members they stand for."""
    keyed = wh.fact.select("*", F.col("time_id").alias("of_time"), F.col("location_id").alias("of_location"))
    return wh.restore(rows=keyed).select(
        "sno", "observation_date", "country_region", "province_state", "confirmed", "deaths", "recovered",
        F.col("of_time").alias("time_id"), F.col("of_location").alias("location_id"))


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct typed observation dates with chronological dense keys."""
    return make_dimension(typed_reports(spark, data_dir), REPORTS_DIMENSIONS[0])


def dense_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient profiles (sex, age, chronic_disease) as raw text with dense keys."""
    cases = load_table(spark, data_dir, "case_records")
    return make_dimension(cases, Dimension("profile", ("sex", "age", "chronic_disease")))


def dimension_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw (country_region, province_state) pairs, NULLs included."""
    return extract_members(load_table(spark, data_dir, "observations"), ("country_region", "province_state"))


def key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital capacity with its place attributes swapped for a stored location key."""
    capacity = load_table(spark, data_dir, "hospital_capacity")
    wh = build_star(capacity, [Dimension("location", ("country_region", "province_state"))],
                    fresh_root(spark, "key_join"))
    return wh.fact


def confirmed_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and peak cumulative confirmed per country and month, from the stored star."""
    wh = build_reports_star(spark, data_dir).reload()
    per_key = wh.fact.groupBy("time_id", "location_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("confirmed").alias("peak"))
    return wh.restore(rows=per_key).groupBy(
        col("country_region"), F.trunc("observation_date", "month").alias("obs_month")
    ).agg(F.sum("n").alias("n_reports"), F.max("peak").alias("peak_confirmed"))


def fact_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and active cases (confirmed - deaths - recovered) from the reloaded fact."""
    wh = build_reports_star(spark, data_dir).reload()
    return wh.select("time_id", "location_id",
                     (F.col("confirmed") - F.col("deaths") - F.col("recovered")).alias("active"))


# Probe values for the single-value lookup: exact, case-changed, NULL and absent.
LOOKUP_PROBES = [("Valoria", ""), ("valoria", ""), ("Valoria", None), ("Nowhere", "Nothing")]


def value_to_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location keys of a few probe values, NULL for members that do not exist."""
    wh = build_reports_star(spark, data_dir)
    return wh.lookup("location", LOOKUP_PROBES)


def bulk_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach stored location keys to every case record, keeping unmatched ones."""
    wh = build_reports_star(spark, data_dir)
    cases = load_table(spark, data_dir, "case_records").select("case_id", "country_region", "province_state")
    return wh.lookup("location", cases).select("case_id", "location_id")


def _add_strays(spark: SparkSession, root: str) -> None:
    storage.write_text(spark, f"{root}/notes.txt", "not a table\n")
    storage.write_text(spark, f"{root}/_tmp/part.txt", "scratch\n")
    storage.write_text(spark, f"{root}/.hidden/part.txt", "scratch\n")


def warehouse_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables of a stored star root, ignoring stray files and hidden folders."""
    root = build_reports_star(spark, data_dir).root
    _add_strays(spark, root)
    other = build_reports_star(spark, data_dir, dimensions=REPORTS_DIMENSIONS[:1]).root
    first = Warehouse.load(spark, root)
    Warehouse.load(spark, other)
    again = first.reload()
    if again.dimension_names != first.dimension_names:
        raise AssertionError("reloading a root changed its dimensions")
    return again.listing()


def star_rebuild_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a build between dimensions and fact, check the root is refused, rerun it."""
    root = fresh_root(spark, "rebuild")
    # An earlier build with another spec leaves a table the new manifest omits.
    reports_star_job(data_dir, root, dimensions=(Dimension("source", ("source_file",)),)).builder(spark).run()
    stopped = reports_star_job(data_dir, root).builder(spark)
    stopped.start()
    stopped.write_dimensions()
    try:
        Warehouse.load(spark, root)
    except UnfinishedRootError:
        pass
    else:
        raise AssertionError("an unfinished root was opened")
    finished = reports_star_job(data_dir, root).builder(spark).run()
    clean = build_reports_star(spark, data_dir)
    for name in ["fact"] + clean.dimension_names:
        diff = multiset_difference(clean.table(name), finished.table(name)).first()
        if diff["missing"] or diff["extra"]:
            raise AssertionError(f"table {name} differs from a clean build")
    return finished.listing()


def key_stability_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense keys built from 1, 3 and 8 shuffled partitions agree with each other."""
    attrs = [a for dim in REPORTS_DIMENSIONS for a in dim.attrs]
    dealt = typed_reports(spark, data_dir).select(*attrs).repartition(F.rand(seed=1))
    # Sorted before they are gathered into few partitions, so that no task has to sort them all
    shuffled, path = storage.stage(dealt.sortWithinPartitions(F.rand(seed=2)), "shuffled_reports")
    made = {dim: {n: make_dimension(shuffled.repartition(n), dim) for n in (1, 3, 8)} for dim in REPORTS_DIMENSIONS}
    storage.drop_staged(spark, path)
    parts = []
    for dim, builds in made.items():
        ref = builds[1].withColumnRenamed(dim.key, "ref_key")
        for n, members in builds.items():
            cond = reduce(lambda x, y: x & y, [members[a].eqNullSafe(ref[a]) for a in dim.attrs])
            joined = members.join(ref, cond, "left")
            parts.append(joined.agg(
                F.lit(dim.name).alias("dimension"), F.lit(n).alias("partitions"),
                F.count(F.lit(1)).alias("members"),
                F.count_if(~members[dim.key].eqNullSafe(F.col("ref_key"))).alias("differing")))
    return reduce(DataFrame.unionAll, parts)


def star_roundtrip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joining the stored fact back to its dimensions restores the typed source rows."""
    wh = build_reports_star(spark, data_dir)
    source = reports_star_job(data_dir, root="").read(spark, untyped=REPORTS_DROP).drop(*REPORTS_DROP)
    restored = wh.restore()
    diff = multiset_difference(source, restored, source.columns)
    return diff.select(F.col("left_rows").alias("source_rows"), F.col("right_rows").alias("restored_rows"),
                       "missing", "extra")


def orphan_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored fact key resolves to a stored member, with dense and sparse keys."""
    parts = []
    for mode in ("dense", "monotonic"):
        wh = build_reports_star(spark, data_dir, keys=mode)
        for dim in REPORTS_DIMENSIONS:
            members = wh.dimension(dim.name).select(dim.key, F.lit(True).alias("hit"))
            joined = wh.fact.select(dim.key).join(members, dim.key, "left")
            parts.append(joined.agg(
                F.lit(mode).alias("key_mode"), F.lit(dim.key).alias("key_column"),
                F.count_if(F.col(dim.key).isNull()).alias("null_keys"),
                F.count_if(F.col(dim.key).isNotNull() & F.col("hit").isNull()).alias("orphan_rows")))
    return reduce(DataFrame.unionAll, parts)


def dimension_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and attribute tuples are each unique in every stored dimension."""
    wh = build_reports_star(spark, data_dir)
    parts = []
    for dim in REPORTS_DIMENSIONS:
        table = wh.dimension(dim.name)
        counts = table.agg(F.count(F.lit(1)).alias("members"))
        keys = duplicate_count(table, [dim.key]).withColumnRenamed("duplicates", "duplicate_keys")
        tuples = duplicate_count(table, dim.attrs).withColumnRenamed("duplicates", "duplicate_tuples")
        parts.append(counts.select(
            F.lit(dim.name).alias("dimension"), "members",
            keys.scalar().alias("duplicate_keys"), tuples.scalar().alias("duplicate_tuples")))
    return reduce(DataFrame.unionAll, parts)


# Spec lists checked against the daily reports' columns; all but two are invalid.
SPEC_CASES = {
    "good": [Dimension("time", ["observation_date"]), Dimension("location", ["country_region", "province_state"])],
    "reserved": [Dimension("fact", ["fips"])],
    "empty": [Dimension("place", [])],
    "twice": [Dimension("a", ["fips"]), Dimension("a", ["source_file"])],
    "shared": [Dimension("a", ["fips"]), Dimension("b", ["fips", "source_file"])],
    "unknown": [Dimension("a", ["nowhere"])],
    "path": [Dimension("a/b", ["fips"])],
    "all": [Dimension("a", ["sno", "observation_date", "province_state", "country_region", "last_update",
                            "confirmed", "deaths", "recovered", "fips", "incidence_rate", "source_file",
                            "ingested_at"])],
}


def star_spec_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each spec list, with the reason, before anything is written.

    Accepted lists are built over the whole table (a list that takes every
    column gives a keys-only fact with one row per source row); rejected lists
    must leave their root unwritten.
    """
    source = load_table(spark, data_dir, "observations")
    source_rows, rows = source.count(), []
    for name, specs in SPEC_CASES.items():
        accepted, reason = check_specs(specs, source.columns)
        root = fresh_root(spark, "spec_validation")
        if accepted:
            built = StarBuild(source, specs, root).run()
            if built.fact.count() != source_rows:
                raise AssertionError(f"spec list {name!r} lost fact rows")
        else:
            try:
                StarBuild(source, specs, root)
            except ValueError:
                pass
            if storage.exists(spark, root):
                raise AssertionError(f"a rejected spec list wrote to {root}")
        rows.append((name, accepted, reason))
    return spark.createDataFrame(rows, "case_name string, accepted boolean, reason string")


def star_build_drop_null_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build with NULL-attribute rows removed first; count rows holding NULLs per table."""
    wh = build_reports_star(spark, data_dir, nulls="drop")
    checks = {
        "time": ["observation_date", "time_id"],
        "location": ["country_region", "province_state", "location_id"],
        "fact": ["time_id", "location_id"],
    }
    parts = []
    for name, cols in checks.items():
        any_null = reduce(lambda x, y: x | y, [F.col(c).isNull() for c in cols])
        parts.append(wh.table(name).agg(F.lit(name).alias("table_name"),
                                        F.count(F.lit(1)).alias("row_count"),
                                        F.count_if(any_null).alias("null_rows")))
    return reduce(DataFrame.unionAll, parts)


def star_build_monotonic_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build with sparse keys; per location member, its fact rows and unresolved times."""
    wh = build_reports_star(spark, data_dir, keys="monotonic")
    times = wh.dimension("time").select("time_id", F.lit(True).alias("hit"))
    per_key = (wh.fact.select("time_id", "location_id").join(times, "time_id", "left")
               .groupBy("location_id")
               .agg(F.count(F.lit(1)).alias("fact_rows"), F.count_if(F.col("hit").isNull()).alias("unresolved_time")))
    return (wh.dimension("location").join(per_key, "location_id", "left")
            .select("country_region", "province_state",
                    F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
                    F.coalesce("unresolved_time", F.lit(0)).alias("unresolved_time")))


def partitioned_fact_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact partitioned by observation year and month; rows per partition."""
    job = reports_star_job(data_dir, fresh_root(spark, "partitioned_fact"), partition_by=("obs_year", "obs_month"))
    derive = {"obs_year": F.year("observation_date"), "obs_month": F.month("observation_date")}
    wh = job.builder(spark, derive=derive).run()
    return wh.fact.groupBy(F.col("obs_year").cast("int").alias("obs_year"),
                           F.col("obs_month").cast("int").alias("obs_month")).agg(
        F.count(F.lit(1)).alias("rows"))


def snowflake_place_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country dimension, then a place dimension on province and country key."""
    job = reports_star_job(data_dir, fresh_root(spark, "snowflake"), filter=None, drop=(),
                           dimensions=(Dimension("country", ("country_region",)),
                                       Dimension("place", ("province_state", "country_id"))))
    return job.builder(spark).run().dimension("place")


def case_records_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star from the case line list with a day-first date layout added."""
    job = StarJob(source=f"{data_dir.rstrip('/')}/case_records.parquet",
                  root=fresh_root(spark, "case_star"),
                  dimensions=(Dimension("time", ("reported_date",)),
                              Dimension("location", ("country_region", "province_state")),
                              Dimension("profile", ("sex", "age", "chronic_disease"))),
                  layouts={"reported_date": ("dd.MM.yyyy",)})
    return job.builder(spark).run().fact


def build_capacity_star(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build and store the star of the typed capacity table."""
    capacity = auto_format(load_table(spark, data_dir, "hospital_capacity"))
    return build_star(capacity, [Dimension("time", ("week_start",)),
                                 Dimension("location", ("country_region", "province_state"))],
                      fresh_root(spark, "capacity_star"))


def capacity_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star from the typed capacity table; nested and typed columns pass through."""
    return build_capacity_star(spark, data_dir).fact


def warehouse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema and exact row count of every table of the stored capacity star."""
    return build_capacity_star(spark, data_dir).reload().summary()


def warehouse_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to twenty rows of every table of the stored report star, in one table."""
    wh = build_reports_star(spark, data_dir).reload()
    attributes = [a for d in REPORTS_DIMENSIONS for a in d.attrs]
    return wh.preview().select("table_name", *attributes, *wh.fact.columns)


# The flat orders table: one row per order with its customer, nation and region.
FLAT_ORDERS_FILTER = "o_orderpriority <> '4-NOT SPECIFIED'"
FLAT_ORDERS_DIMENSIONS = (
    Dimension("time", ("order_date",)),
    Dimension("location", ("r_name", "n_name")),
)


def flat_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders joined to customer, nation and region, every value rendered as text."""
    orders = load_table(spark, data_dir, "orders")
    customer = load_table(spark, data_dir, "customer")
    nation = load_table(spark, data_dir, "nation")
    region = load_table(spark, data_dir, "region")
    joined = (orders.join(customer, orders.o_custkey == customer.c_custkey)
              .join(nation, F.col("c_nationkey") == F.col("n_nationkey"))
              .join(region, F.col("n_regionkey") == F.col("r_regionkey")))
    return joined.select(
        F.col("o_orderkey").cast("string").alias("o_orderkey"),
        F.date_format("o_orderdate", "M/d/yyyy").alias("order_date"),
        "r_name", "n_name", "c_mktsegment", "o_orderstatus", "o_orderpriority",
        F.col("o_totalprice").cast("string").alias("o_totalprice"))


def build_flat_orders_star(spark: SparkSession, data_dir: str) -> Warehouse:
    """Write the flat orders as header CSV, then build its star from that file."""
    run = fresh_root(spark, "flat_orders")
    csv_path = write_text_copy(flat_orders(spark, data_dir), f"{run}/source_csv", "csv")
    job = StarJob(source=csv_path, root=f"{run}/star", format="csv", filter=FLAT_ORDERS_FILTER,
                  dimensions=FLAT_ORDERS_DIMENSIONS, drop=("o_orderkey",))
    return job.builder(spark).run()


def flat_orders_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star from orders flattened to text with their region and nation; returns the stored fact."""
    return build_flat_orders_star(spark, data_dir).fact


def revenue_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and order count by region and year, from the reloaded flat-orders star."""
    wh = build_flat_orders_star(spark, data_dir).reload()
    per_key = wh.fact.groupBy("time_id", "location_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("o_totalprice").cast("decimal(18,2)")).alias("total"))
    return wh.restore(rows=per_key).groupBy(col("r_name"), F.year("order_date").alias("order_year")).agg(
        F.sum("n").alias("n_orders"), F.sum("total").cast("double").alias("revenue"))


# ---- reference SQL (DuckDB) stating the expected results -------------------

def ranked(members: str, cols: list[str], key: str) -> str:
    order = ", ".join(f"{c} NULLS FIRST" for c in cols)
    return f"SELECT {', '.join(cols)}, row_number() OVER (ORDER BY {order}) - 1 AS {key} FROM ({members})"


def _null_safe(a: str, b: str, cols: list[str]) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in cols)


_TYPED_REPORTS = (
    f"SELECT {sql.number('trim(confirmed)')} AS confirmed, {sql.number('trim(deaths)')} AS deaths, "
    f"{sql.number('trim(recovered)')} AS recovered, fips, {sql.number('trim(incidence_rate)')} AS incidence_rate, "
    f"source_file, ingested_at, {sql.date('trim(observation_date)')} AS observation_date, "
    f"country_region, province_state FROM observations WHERE {REPORTS_FILTER}")
_LOC = ["country_region", "province_state"]
_FACT_COLS = "typed.confirmed, typed.deaths, typed.recovered, typed.fips, typed.incidence_rate, " \
             "typed.source_file, typed.ingested_at"


def _report_star(typed: str) -> str:
    return (f"WITH typed AS ({typed}), "
            f"t AS ({ranked('SELECT DISTINCT observation_date FROM typed', ['observation_date'], 'time_id')}), "
            f"l AS ({ranked('SELECT DISTINCT country_region, province_state FROM typed', _LOC, 'location_id')}), "
            f"fact AS (SELECT {_FACT_COLS}, t.time_id, l.location_id FROM typed "
            f"JOIN t ON {_null_safe('typed', 't', ['observation_date'])} "
            f"JOIN l ON {_null_safe('typed', 'l', _LOC)}) ")


REPORT_STAR = _report_star(_TYPED_REPORTS)

REPORT_FACT_SQL = REPORT_STAR + "SELECT * FROM fact"
# Empty text reads back from CSV as NULL, so rows with an empty province fail the filter.
STAGED_REPORT_FACT_SQL = _report_star(
    _TYPED_REPORTS.replace("fips,", "nullif(fips, '') AS fips,") + " AND province_state <> ''") + "SELECT * FROM fact"
SOURCE_PASSES_SQL = ("SELECT * FROM (VALUES ('csv stage', 'csv', 1.0::DOUBLE), ('csv stage', 'stage', 4.0), "
                     "('direct', 'parquet', 4.0)) AS v(build, source, passes)")
REPORT_TIME_MEMBERS_SQL = REPORT_STAR + "SELECT * FROM t"
PROFILE_MEMBERS_SQL = ranked("SELECT DISTINCT sex, age, chronic_disease FROM case_records",
                              ["sex", "age", "chronic_disease"], "profile_id")
RAW_PLACES_SQL = "SELECT DISTINCT country_region, province_state FROM observations"
CAPACITY_KEYED_SQL = (
    f"WITH l AS ({ranked('SELECT DISTINCT country_region, province_state FROM hospital_capacity', _LOC, 'location_id')}) "
    "SELECT c.record_id, c.week_start, c.beds, c.icu_beds, c.occupancy_rate, c.tags, c.source, c.reported_at, "
    f"l.location_id FROM hospital_capacity c JOIN l ON {_null_safe('c', 'l', _LOC)}")
MONTHLY_PEAKS_SQL = (
    "SELECT country_region, CAST(date_trunc('month', observation_date) AS DATE) AS obs_month, "
    "count(*) AS n_reports, max(confirmed) AS peak_confirmed "
    f"FROM ({_TYPED_REPORTS}) GROUP BY ALL")
ACTIVE_CASES_SQL = REPORT_STAR + "SELECT time_id, location_id, confirmed - deaths - recovered AS active FROM fact"
PROBE_KEYS_SQL = (
    REPORT_STAR + ", probes(country_region, province_state) AS (VALUES "
    + ", ".join("(" + ", ".join("NULL" if v is None else f"'{v}'" for v in p) + ")" for p in LOOKUP_PROBES)
    + f") SELECT p.country_region, p.province_state, l.location_id FROM probes p LEFT JOIN l "
      f"ON {_null_safe('p', 'l', _LOC)}")
CASE_LOCATION_KEYS_SQL = (REPORT_STAR + "SELECT c.case_id, l.location_id FROM case_records c LEFT JOIN l "
                          f"ON {_null_safe('c', 'l', _LOC)}")
REPORT_TABLE_LISTING_SQL = (
    REPORT_STAR
    + "SELECT 'fact' AS table_name, 'fact' AS role, CAST(NULL AS INTEGER) AS position, "
      "CAST(9 AS INTEGER) AS column_count, (SELECT count(*) FROM fact) AS row_count "
      "UNION ALL SELECT 'location', 'dimension', 0, 3, (SELECT count(*) FROM l) "
      "UNION ALL SELECT 'time', 'dimension', 1, 2, (SELECT count(*) FROM t)")
KEY_STABILITY_SQL = (
    REPORT_STAR
    + "SELECT d AS dimension, CAST(p AS INTEGER) AS partitions, CASE d WHEN 'time' THEN (SELECT count(*) FROM t) "
      "ELSE (SELECT count(*) FROM l) END AS members, CAST(0 AS BIGINT) AS differing "
      "FROM (VALUES ('time'), ('location')) AS a(d), (VALUES (1), (3), (8)) AS b(p)")
ROUNDTRIP_SQL = (f"SELECT count(*) AS source_rows, count(*) AS restored_rows, CAST(0 AS BIGINT) AS missing, "
                 f"CAST(0 AS BIGINT) AS extra FROM ({_TYPED_REPORTS})")
ORPHAN_KEYS_SQL = ("SELECT m AS key_mode, k AS key_column, CAST(0 AS BIGINT) AS null_keys, "
                   "CAST(0 AS BIGINT) AS orphan_rows FROM (VALUES ('dense'), ('monotonic')) AS a(m), "
                   "(VALUES ('time_id'), ('location_id')) AS b(k)")
DIMENSION_UNIQUENESS_SQL = (
    REPORT_STAR + "SELECT 'time' AS dimension, count(*) AS members, CAST(0 AS BIGINT) AS duplicate_keys, "
    "CAST(0 AS BIGINT) AS duplicate_tuples FROM t UNION ALL SELECT 'location', count(*), 0, 0 FROM l")
SPEC_DECISIONS_SQL = (
    "SELECT * FROM (VALUES ('good', true, 'ok'), ('reserved', false, 'reserved_name'), "
    "('empty', false, 'no_attributes'), ('twice', false, 'duplicate_name'), "
    "('shared', false, 'shared_attribute'), ('unknown', false, 'unknown_attribute'), "
    "('path', false, 'bad_name'), ('all', true, 'ok')) AS v(case_name, accepted, reason)")
_NO_NULL_STAR = _report_star(f"SELECT * FROM ({_TYPED_REPORTS}) WHERE observation_date IS NOT NULL "
                             "AND country_region IS NOT NULL AND province_state IS NOT NULL")
NO_NULL_MEMBER_COUNTS_SQL = (
    _NO_NULL_STAR + "SELECT 'time' AS table_name, count(*) AS row_count, CAST(0 AS BIGINT) AS null_rows FROM t "
    "UNION ALL SELECT 'location', count(*), 0 FROM l UNION ALL SELECT 'fact', count(*), 0 FROM fact")
MEMBER_FACT_ROWS_SQL = ("SELECT country_region, province_state, count(*) AS fact_rows, "
                        f"CAST(0 AS BIGINT) AS unresolved_time FROM ({_TYPED_REPORTS}) GROUP BY ALL")
PARTITION_ROWS_SQL = ("SELECT CAST(year(observation_date) AS INTEGER) AS obs_year, "
                      "CAST(month(observation_date) AS INTEGER) AS obs_month, count(*) AS rows "
                      f"FROM ({_TYPED_REPORTS}) GROUP BY ALL")
PLACE_MEMBERS_SQL = (
    f"WITH c AS ({ranked('SELECT DISTINCT country_region FROM observations', ['country_region'], 'country_id')}), "
    f"p AS (SELECT DISTINCT o.province_state, c.country_id FROM observations o "
    f"JOIN c ON o.country_region = c.country_region) "
    + ranked("SELECT * FROM p", ["province_state", "country_id"], "place_id"))
_CASE_LAYOUTS = sql.DEFAULT_LAYOUTS + ("dd.MM.yyyy",)
_PROFILE = ["sex", "age", "chronic_disease"]
CASE_FACT_SQL = (
    f"WITH typed AS (SELECT {sql.whole('trim(case_id)', 64)} AS case_id, "
    f"{sql.date('trim(reported_date)', _CASE_LAYOUTS)} AS reported_date, * EXCLUDE (case_id, reported_date) "
    "FROM case_records), "
    f"t AS ({ranked('SELECT DISTINCT reported_date FROM typed', ['reported_date'], 'time_id')}), "
    f"l AS ({ranked('SELECT DISTINCT country_region, province_state FROM typed', _LOC, 'location_id')}), "
    f"p AS ({ranked('SELECT DISTINCT sex, age, chronic_disease FROM typed', _PROFILE, 'profile_id')}) "
    "SELECT typed.case_id, typed.symptom_onset, typed.symptoms, typed.travel_history, typed.outcome, "
    f"t.time_id, l.location_id, p.profile_id FROM typed JOIN t ON {_null_safe('typed', 't', ['reported_date'])} "
    f"JOIN l ON {_null_safe('typed', 'l', _LOC)} JOIN p ON {_null_safe('typed', 'p', _PROFILE)}")
CAPACITY_FACT_SQL = (
    f"WITH t AS ({ranked('SELECT DISTINCT week_start FROM hospital_capacity', ['week_start'], 'time_id')}), "
    f"l AS ({ranked('SELECT DISTINCT country_region, province_state FROM hospital_capacity', _LOC, 'location_id')}) "
    "SELECT c.record_id, c.beds, c.icu_beds, c.occupancy_rate, c.tags, c.source, c.reported_at, t.time_id, "
    f"l.location_id FROM hospital_capacity c JOIN t ON {_null_safe('c', 't', ['week_start'])} "
    f"JOIN l ON {_null_safe('c', 'l', _LOC)}")
_FLAT_ORDERS = (
    "SELECT CAST(o_orderdate AS DATE) AS order_date, r_name, n_name, c_mktsegment, o_orderstatus, "
    "o_orderpriority, o_totalprice FROM orders JOIN customer ON o_custkey = c_custkey "
    "JOIN nation ON c_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey "
    f"WHERE {FLAT_ORDERS_FILTER}")
FLAT_ORDERS_FACT_SQL = (
    f"WITH f AS ({_FLAT_ORDERS}), "
    f"t AS ({ranked('SELECT DISTINCT order_date FROM f', ['order_date'], 'time_id')}), "
    f"l AS ({ranked('SELECT DISTINCT r_name, n_name FROM f', ['r_name', 'n_name'], 'location_id')}) "
    "SELECT f.c_mktsegment, f.o_orderstatus, f.o_orderpriority, f.o_totalprice, t.time_id, l.location_id "
    f"FROM f JOIN t ON {_null_safe('f', 't', ['order_date'])} JOIN l ON {_null_safe('f', 'l', ['r_name', 'n_name'])}")
REVENUE_BY_REGION_YEAR_SQL = (
    "SELECT r_name, CAST(year(order_date) AS INTEGER) AS order_year, count(*) AS n_orders, "
    f"CAST(sum(CAST(o_totalprice AS DECIMAL(18,2))) AS DOUBLE) AS revenue FROM ({_FLAT_ORDERS}) GROUP BY ALL")
CAPACITY_SUMMARY_SQL = (
    "WITH c AS (SELECT 'fact' AS table_name, (SELECT count(*) FROM hospital_capacity) AS n UNION ALL "
    "SELECT 'location', count(*) FROM (SELECT DISTINCT country_region, province_state FROM hospital_capacity) "
    "UNION ALL SELECT 'time', count(*) FROM (SELECT DISTINCT week_start FROM hospital_capacity)) "
    "SELECT table_name, position, column_name, data_type, n AS row_count FROM c JOIN (VALUES "
    "('fact', 0, 'record_id', 'bigint'), ('fact', 1, 'beds', 'int'), ('fact', 2, 'icu_beds', 'int'), "
    "('fact', 3, 'occupancy_rate', 'double'), ('fact', 4, 'tags', 'array<string>'), "
    "('fact', 5, 'source', 'struct<agency:string,file:string>'), ('fact', 6, 'reported_at', 'timestamp_ntz'), "
    "('fact', 7, 'time_id', 'bigint'), ('fact', 8, 'location_id', 'bigint'), "
    "('location', 0, 'country_region', 'string'), ('location', 1, 'province_state', 'string'), "
    "('location', 2, 'location_id', 'bigint'), ('time', 0, 'week_start', 'date'), ('time', 1, 'time_id', 'bigint')"
    ") AS v(table_name, position, column_name, data_type) USING (table_name)")
