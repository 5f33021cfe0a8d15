"""Analytics over the raw daily reports: cleaned places, daily changes,
duplicates, conflicts, late arrivals, skew, capacity, quantiles and aliases.

Copies of a report (rows sharing a serial number) are identical, so measures
that are insensitive to repeats (max, min, distinct counts) need no separate
de-duplication pass; where a count must see each report once, rows are first
reduced to one per serial number inside the same aggregation tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.functions.parsing import parse_date, to_double
from stellate.functions.text import clean, col, has_text, name_key, province_key
from stellate.operators.keys import dense_keys
from stellate.operators.graph import connected_components
from stellate.plans import sql_text as sql
from stellate.plans.common import load_table
from stellate.sources.storage import size_bytes

# Lookup tables up to this stored size are broadcast to joins.
LOOKUP_BROADCAST_BYTES = 16 * 1024 * 1024


def cleaned_reports(obs: DataFrame) -> DataFrame:
    """Reports with place keys, typed date and counts, and a numeric serial."""
    return obs.select(
        col("sno"),
        name_key("country_region").alias("country_key"),
        province_key("province_state").alias("province_key"),
        parse_date(clean("observation_date")).alias("obs_date"),
        to_double(clean("confirmed")).alias("confirmed"),
        to_double(clean("deaths")).alias("deaths"),
        to_double(clean("recovered")).alias("recovered"),
        col("ingested_at"),
    )


def _place_day_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest confirmed per (place, day), over rows with a date and a count."""
    rows = cleaned_reports(load_table(spark, data_dir, "observations"))
    rows = rows.where(F.col("obs_date").isNotNull() & F.col("confirmed").isNotNull())
    return rows.groupBy("country_key", "province_key", "obs_date").agg(F.max("confirmed").alias("confirmed"))


def daily_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place and day: cumulative confirmed and the change since the previous day."""
    peak = _place_day_peak(spark, data_dir)
    w = Window.partitionBy("country_key", "province_key").orderBy("obs_date")
    return peak.select("country_key", "province_key", "obs_date", "confirmed",
                       (F.col("confirmed") - F.lag("confirmed").over(w)).alias("new_cases"))


def seven_day_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """New confirmed cases of the last seven days per 100,000 people, per country and reported day."""
    per_day = daily_new_cases(spark, data_dir).groupBy("country_key", "obs_date").agg(F.sum("new_cases").alias("n"))
    day = F.datediff("obs_date", F.lit("1970-01-01").cast("date"))
    week = Window.partitionBy("country_key").orderBy(day).rangeBetween(-6, Window.currentRow)
    weekly = per_day.select("country_key", "obs_date", F.coalesce(F.sum("n").over(week), F.lit(0.0)).alias("new_cases_7d"))
    countries = load_table(spark, data_dir, "countries").groupBy(name_key("country_region").alias("country_key")).agg(
        F.min_by(F.struct("iso_code", "population"), "country_id").alias("c"))
    people = F.col("c.population")
    return weekly.join(countries, "country_key", "left").select(
        "country_key", "obs_date", "c.iso_code", "c.population", "new_cases_7d",
        F.try_divide(F.col("new_cases_7d") * 100000, people).alias("incidence_7d"))


AREA_LEVELS = {"all": None, "continent": "continent", "country": "country_key", "place": "province_key"}
PERIOD_LEVELS = {"all": None, "year": "year", "month": "month"}


def _with_levels(rows: DataFrame, kept: list[str], levels: dict[str, str | None], name: str,
                 *totals: Column) -> DataFrame:
    """``totals`` per ``kept`` and every level of a hierarchy; the column ``name`` says which level a row is of."""
    path = [c for c in levels.values() if c]
    depth = sum((1 - F.grouping(c) for c in path), F.lit(0))
    sets = [[F.col(c) for c in kept + path[:n]] for n in range(len(path) + 1)]
    return rows.groupingSets(sets, *kept, *path).agg(
        F.element_at(F.array(*map(F.lit, levels)), (depth + 1).cast("int")).alias(name), *totals)


def new_cases_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """New cases, places and reported days of every area in every period, with all subtotals.

    Places and days are counted without a distinct aggregate: a place has one row
    per period before areas are added up, and the days of a month are the bits of
    a number, combined over areas before months are added up.
    """
    continents = load_table(spark, data_dir, "countries").groupBy(name_key("country_region").alias("country_key")).agg(
        F.min_by("continent", "country_id").alias("continent"))
    area, period = ([c for c in levels.values() if c] for levels in (AREA_LEVELS, PERIOD_LEVELS))
    cases = F.sum("new_cases").alias("new_cases")
    day = F.call_function("shiftleft", F.lit(1), F.dayofmonth("obs_date") - 1)
    months = daily_new_cases(spark, data_dir).join(continents, "country_key", "left").groupBy(
        *area, F.year("obs_date").alias("year"), F.month("obs_date").alias("month")).agg(
        cases, F.bit_or(day).alias("days"))
    by_area = _with_levels(months, period, AREA_LEVELS, "area_level", cases, F.bit_count(F.bit_or("days")).alias("days"))
    days = _with_levels(by_area, ["area_level", *area], PERIOD_LEVELS, "period_level", cases,
                        F.sum("days").alias("days"))
    by_period = _with_levels(months, area, PERIOD_LEVELS, "period_level")
    places = _with_levels(by_period, ["period_level", *period], AREA_LEVELS, "area_level", F.count("*").alias("places"))
    return days.unionByName(places, allowMissingColumns=True).groupBy("area_level", "period_level", *area, *period).agg(
        F.coalesce(F.sum("new_cases"), F.lit(0.0)).alias("new_cases"), F.sum("places").alias("places"),
        F.sum("days").alias("days"))


def latest_location_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place: the latest day's best report and the number of reporting days."""
    rows = cleaned_reports(load_table(spark, data_dir, "observations")).where(F.col("obs_date").isNotNull())
    # Within a day: largest confirmed (NULL last), then largest serial number.
    best = F.struct(F.col("confirmed").isNotNull().alias("has"), F.col("confirmed").alias("c"),
                    clean("sno").try_cast("decimal(38,0)").alias("s"),
                    F.col("deaths").alias("d"), F.col("recovered").alias("r"))
    days = rows.groupBy("country_key", "province_key", "obs_date").agg(F.max(best).alias("best"))
    latest = days.groupBy("country_key", "province_key").agg(
        F.max(F.struct("obs_date", "best")).alias("last"), F.count(F.lit(1)).alias("n_days"))
    return latest.select("country_key", "province_key", F.col("last.obs_date").alias("obs_date"),
                         F.col("last.best.c").alias("confirmed"), F.col("last.best.d").alias("deaths"),
                         F.col("last.best.r").alias("recovered"), "n_days")


def duplicate_report_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serial numbers loaded more than once, and whether all their copies agree."""
    obs = load_table(spark, data_dir, "observations")
    whole = F.struct(*[col(c) for c in obs.columns])
    return (obs.groupBy("sno")
            .agg(F.count(F.lit(1)).alias("copies"), F.min(whole).alias("lo"), F.max(whole).alias("hi"))
            .where(F.col("copies") > 1)
            .select("sno", "copies", F.col("lo").eqNullSafe(F.col("hi")).alias("identical")))


def conflicting_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places and days reported under several serials with different confirmed counts."""
    rows = cleaned_reports(load_table(spark, data_dir, "observations")).where(F.col("obs_date").isNotNull())
    keys = ["country_key", "province_key", "obs_date"]
    per_report = rows.groupBy(*keys, "sno").agg(F.max("confirmed").alias("confirmed"))
    per_day = per_report.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.min("confirmed").alias("min_confirmed"), F.max("confirmed").alias("max_confirmed"))
    return per_day.where((F.col("n_reports") >= 2) & (F.col("min_confirmed") < F.col("max_confirmed")))


# A report is late when it arrives more than this long after its day began.
LATE_AFTER_DAYS = 30


def _is_late(day: Column, arrival: Column) -> Column:
    return arrival > F.date_add(day, LATE_AFTER_DAYS).cast("timestamp_ntz")


def late_report_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports that reached the platform more than thirty days after their day."""
    rows = cleaned_reports(load_table(spark, data_dir, "observations"))
    first = rows.groupBy("sno").agg(F.max("obs_date").alias("obs_date"), F.min("ingested_at").alias("ingested_at"))
    seconds = F.timestamp_diff("SECOND", F.col("obs_date").cast("timestamp_ntz"), F.col("ingested_at"))
    return (first.where(F.col("obs_date").isNotNull() & _is_late(F.col("obs_date"), F.col("ingested_at")))
            .select("sno", "obs_date", "ingested_at", F.floor(seconds / 86400).cast("int").alias("delay_days")))


def top_locations_by_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The places with the most report rows and their share of all rows."""
    obs = load_table(spark, data_dir, "observations")
    counts = obs.groupBy(name_key("country_region").alias("country_key"),
                         province_key("province_state").alias("province_key")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    top = counts.orderBy(F.col("n_rows").desc(), F.col("country_key").asc_nulls_first(),
                         F.col("province_key").asc_nulls_first()).limit(n)
    total = counts.agg(F.sum("n_rows")).scalar()
    rank = F.row_number().over(Window.orderBy(F.col("n_rows").desc(), F.col("country_key").asc_nulls_first(),
                                              F.col("province_key").asc_nulls_first()))
    return top.select(rank.cast("int").alias("rank"), "country_key", "province_key", "n_rows",
                      (F.col("n_rows") / total).alias("share"))


def week_start(d: Column) -> Column:
    """Monday on or before date ``d``."""
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def capacity_vs_reports_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and week: capacity beds beside distinct reports and peak confirmed."""
    rows = cleaned_reports(load_table(spark, data_dir, "observations")).where(F.col("obs_date").isNotNull())
    keys = ["country_key", "week_start"]
    per_report = rows.groupBy("country_key", week_start(F.col("obs_date")).alias("week_start"), "sno").agg(
        F.max("confirmed").alias("confirmed"))
    reports = per_report.groupBy(*keys).agg(F.count(F.lit(1)).alias("reports"),
                                            F.max("confirmed").alias("peak_confirmed"))
    capacity = load_table(spark, data_dir, "hospital_capacity")
    beds = capacity.groupBy(name_key("country_region").alias("country_key"), "week_start").agg(
        F.sum("beds").cast("bigint").alias("beds"))
    joined = beds.join(reports, keys, "full_outer")
    return joined.select("country_key", "week_start", "beds",
                         F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports"), "peak_confirmed")


# Relative rank error of the quantile sketch: 1 / accuracy of n.
QUANTILE_ACCURACY = 10000


def measure_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of confirmed per country."""
    rows = cleaned_reports(load_table(spark, data_dir, "observations")).where(F.col("confirmed").isNotNull())
    q = F.percentile_approx("confirmed", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("country_key").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "country_key", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


# Countries holding at least this share of all rows are heavy hitters.
HEAVY_SHARE = 0.05


def heavy_hitter_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries with at least 5% of all report rows, with their row counts.

    Counting per country is a single pass with map-side partial counts; the
    shuffle carries one small row per country and partition, and the counts
    are exact, which is within any approximation bound.
    """
    obs = load_table(spark, data_dir, "observations")
    counts = obs.groupBy(name_key("country_region").alias("country_key")).agg(F.count(F.lit(1)).alias("n_rows"))
    total = counts.agg(F.sum("n_rows")).scalar()
    return counts.where(F.col("n_rows") >= F.lit(HEAVY_SHARE) * total)


def normalized_locations(obs: DataFrame) -> DataFrame:
    """Location members on cleaned names, with keys, display spellings and dense ids."""
    ck = name_key("country_region")
    pk = province_key("province_state")
    spelled = obs.groupBy(
        ck.alias("country_key"), pk.alias("province_key"),
        clean("country_region").alias("cs"),
        F.when(pk.isNotNull(), clean("province_state")).alias("ps"),
    ).agg(F.count(F.lit(1)).alias("n"))
    keys = ["country_key", "province_key"]
    # Most frequent spelling; ties go to the smallest by code point.
    country = spelled.groupBy(*keys, "cs").agg(F.sum("n").alias("n")).groupBy(*keys).agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("cs").alias("s"))).alias("pick"),
        F.sum("n").alias("n_rows"))
    province = spelled.groupBy(*keys, "ps").agg(F.sum("n").alias("n")).groupBy(*keys).agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("ps").alias("s"))).alias("pick"))
    members = country.alias("c").join(
        province.alias("p"),
        F.col("c.country_key").eqNullSafe(F.col("p.country_key"))
        & F.col("c.province_key").eqNullSafe(F.col("p.province_key")),
    ).select(F.col("c.country_key").alias("country_key"), F.col("c.province_key").alias("province_key"),
             F.col("c.pick.s").alias("country_region"), F.col("p.pick.s").alias("province_state"),
             F.col("c.n_rows").alias("n_rows"))
    return dense_keys(members, keys, "location_id")


def location_dimension_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location members on cleaned names, so case and blanks do not split them."""
    members = normalized_locations(load_table(spark, data_dir, "observations"))
    return members.select("country_region", "province_state", "n_rows", "location_id")


def country_enrichment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned location members with their country's attributes from the lookup table."""
    members = normalized_locations(load_table(spark, data_dir, "observations"))
    countries = load_table(spark, data_dir, "countries")
    lookup = countries.select(name_key("country_region").alias("country_key"), "country_id", "iso_code",
                              "continent", "population")
    if sum(size_bytes(spark, f) for f in countries.inputFiles()) <= LOOKUP_BROADCAST_BYTES:
        lookup = F.broadcast(lookup)
    return members.join(lookup, "country_key", "left").select(
        "location_id", "country_region", "province_state", "country_id", "iso_code", "continent", "population")


def location_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group raw place spellings linked by equal cleaned names or a shared area code."""
    obs = load_table(spark, data_dir, "observations")
    rows = obs.select(
        F.struct(col("country_region").alias("c"), col("province_state").alias("p")).alias("node"),
        F.struct(name_key("country_region").alias("c"), province_key("province_state").alias("p")).alias("key"),
        F.when(has_text("fips"), clean("fips")).alias("fips"),
    ).where(F.col("key.p").isNotNull())
    by_name = rows.select("node", F.to_json(F.struct(F.lit("name").alias("kind"), F.col("key").alias("v"))).alias("hub"))
    by_code = rows.where(F.col("fips").isNotNull()).select(
        "node", F.to_json(F.struct(F.lit("fips").alias("kind"), F.col("fips").alias("v"))).alias("hub"))
    links = by_name.unionByName(by_code).distinct()
    groups = connected_components(links, node="node", hub="hub")
    return groups.select(F.col("node.c").alias("country_region"), F.col("node.p").alias("province_state"),
                         F.col("label.c").alias("group_country"), F.col("label.p").alias("group_province"))


# Days of history used for the trend, and days forecast after the last report.
FORECAST_HISTORY_DAYS = 14
FORECAST_HORIZON_DAYS = 7


def case_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each place's cumulative confirmed for the days after its last report.

    A least-squares line is fitted per place to the peak confirmed of its last
    reported days (``regr_slope``/``regr_intercept`` aggregates), and the
    forecast never drops below the last reported cumulative count.
    """
    peak = _place_day_peak(spark, data_dir)
    x = F.datediff("obs_date", F.lit("2020-01-01").cast("date"))
    latest_first = Window.partitionBy("country_key", "province_key").orderBy(F.col("obs_date").desc())
    recent = (peak.withColumn("x", x).withColumn("nth", F.row_number().over(latest_first))
              .where(F.col("nth") <= FORECAST_HISTORY_DAYS))
    fit = recent.groupBy("country_key", "province_key").agg(
        F.regr_slope("confirmed", "x").alias("slope"), F.regr_intercept("confirmed", "x").alias("intercept"),
        F.max("x").alias("last_x"), F.max_by("confirmed", "x").alias("last_confirmed"),
        F.max("obs_date").alias("last_date"), F.count(F.lit(1)).alias("history_days"))
    ahead = fit.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(FORECAST_HORIZON_DAYS))))
    trend = F.col("intercept") + F.col("slope") * (F.col("last_x") + F.col("horizon"))
    forecast = F.greatest(F.coalesce(trend, F.col("last_confirmed")), F.col("last_confirmed"))
    return ahead.select("country_key", "province_key", "last_date", "last_confirmed",
                        F.date_add("last_date", F.col("horizon")).alias("forecast_date"),
                        F.col("horizon").cast("int").alias("horizon_days"),
                        F.round(forecast, 1).alias("forecast_confirmed"), "history_days")


def capacity_occupancy_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned country and week: beds, beds with a known occupancy, and beds in use.

    ``occupied_share`` is the bed-weighted occupancy over the rows that report
    one (NULL when none do), so large hospitals weigh more than small ones;
    it is rounded to six decimals so the result does not depend on the order
    in which partial sums are combined.
    """
    capacity = load_table(spark, data_dir, "hospital_capacity")
    known = F.col("occupancy_rate").isNotNull()
    per_week = capacity.groupBy(name_key("country_region").alias("country_key"), "week_start").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("beds").cast("bigint").alias("beds"),
        F.sum(F.when(known, F.col("beds"))).cast("bigint").alias("reported_beds"),
        F.sum(F.when(known, F.col("beds") * F.col("occupancy_rate"))).alias("beds_in_use"))
    return per_week.select("country_key", "week_start", "records", "beds", "reported_beds",
                           F.round(F.try_divide("beds_in_use", "reported_beds"), 6).alias("occupied_share"))


def source_file_ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered daily file: rows, distinct serials, repeated rows, arrival span and late rows.

    A row is late when it arrived more than thirty days after its report day
    began; rows whose day cannot be read are counted as undated.
    """
    obs = load_table(spark, data_dir, "observations")
    day = parse_date(clean("observation_date"))
    per_file = obs.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("sno").alias("serials"),
        F.min("ingested_at").alias("first_arrival"),
        F.max("ingested_at").alias("last_arrival"),
        F.count_if(day.isNull()).alias("undated_rows"),
        F.count_if(_is_late(day, F.col("ingested_at"))).alias("late_rows"))
    return per_file.select("source_file", "rows", "serials", (F.col("rows") - F.col("serials")).alias("repeated_rows"),
                           "first_arrival", "last_arrival", "undated_rows", "late_rows")


# ---- reference SQL (DuckDB) stating the expected results -------------------

_CLEAN_REPORTS = (
    f"SELECT sno, {sql.country_key()} AS country_key, {sql.province_key()} AS province_key, "
    f"{sql.date('trim(observation_date)')} AS obs_date, {sql.number('trim(confirmed)')} AS confirmed, "
    f"{sql.number('trim(deaths)')} AS deaths, {sql.number('trim(recovered)')} AS recovered, ingested_at "
    "FROM observations")
_PLACE = "country_key, province_key"

DAILY_NEW_CASES_SQL = (
    f"WITH p AS (SELECT {_PLACE}, obs_date, max(confirmed) AS confirmed FROM ({_CLEAN_REPORTS}) "
    "WHERE obs_date IS NOT NULL AND confirmed IS NOT NULL GROUP BY ALL) "
    f"SELECT {_PLACE}, obs_date, confirmed, confirmed - lag(confirmed) OVER "
    f"(PARTITION BY {_PLACE} ORDER BY obs_date) AS new_cases FROM p")

SEVEN_DAY_INCIDENCE_SQL = (
    f"WITH d AS (SELECT country_key, obs_date, sum(new_cases) AS n FROM ({DAILY_NEW_CASES_SQL}) GROUP BY ALL), "
    "w AS (SELECT country_key, obs_date, coalesce(sum(n) OVER (PARTITION BY country_key ORDER BY obs_date "
    "RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW), 0) AS new_cases_7d FROM d), "
    f"c AS (SELECT {sql.country_key()} AS country_key, iso_code, population FROM countries "
    f"QUALIFY row_number() OVER (PARTITION BY {sql.country_key()} ORDER BY country_id) = 1) "
    "SELECT w.country_key, obs_date, iso_code, population, new_cases_7d, "
    "new_cases_7d * 100000 / nullif(population, 0) AS incidence_7d FROM w LEFT JOIN c ON w.country_key = c.country_key")

NEW_CASES_SUBTOTALS_SQL = (
    f"WITH c AS (SELECT {sql.country_key()} AS country_key, continent FROM countries "
    f"QUALIFY row_number() OVER (PARTITION BY {sql.country_key()} ORDER BY country_id) = 1), "
    "d AS (SELECT n.*, continent, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month "
    f"FROM ({DAILY_NEW_CASES_SQL}) n LEFT JOIN c ON n.country_key = c.country_key) "
    "SELECT CASE WHEN grouping(province_key) = 0 THEN 'place' WHEN grouping(country_key) = 0 THEN 'country' "
    "WHEN grouping(continent) = 0 THEN 'continent' ELSE 'all' END AS area_level, "
    "CASE WHEN grouping(month) = 0 THEN 'month' WHEN grouping(year) = 0 THEN 'year' ELSE 'all' END AS period_level, "
    "continent, country_key, province_key, year, month, coalesce(sum(new_cases), 0) AS new_cases, "
    "count(DISTINCT concat(country_key, chr(1), coalesce(province_key, chr(2)))) AS places, "
    "count(DISTINCT obs_date) AS days "
    "FROM d GROUP BY ROLLUP (continent, country_key, province_key), ROLLUP (year, month)")

LATEST_PLACE_TOTALS_SQL = (
    f"WITH r AS (SELECT *, TRY_CAST(trim(sno) AS DECIMAL(38,0)) AS sno_n FROM ({_CLEAN_REPORTS}) "
    "WHERE obs_date IS NOT NULL), "
    f"d AS (SELECT {_PLACE}, count(DISTINCT obs_date) AS n_days FROM r GROUP BY ALL), "
    f"b AS (SELECT *, row_number() OVER (PARTITION BY {_PLACE} ORDER BY obs_date DESC, "
    "confirmed DESC NULLS LAST, sno_n DESC) AS rn FROM r) "
    "SELECT b.country_key, b.province_key, b.obs_date, b.confirmed, b.deaths, b.recovered, d.n_days "
    "FROM b JOIN d ON b.country_key = d.country_key AND b.province_key IS NOT DISTINCT FROM d.province_key "
    "WHERE b.rn = 1")

DUPLICATE_SERIALS_SQL = (
    "SELECT sno, count(*) AS copies, count(DISTINCT o) = 1 AS identical FROM "
    "(SELECT sno, o FROM observations AS o) GROUP BY sno HAVING count(*) > 1")

CONFLICTING_DAYS_SQL = (
    f"WITH per AS (SELECT {_PLACE}, obs_date, sno, max(confirmed) AS c FROM ({_CLEAN_REPORTS}) "
    "WHERE obs_date IS NOT NULL GROUP BY ALL) "
    f"SELECT {_PLACE}, obs_date, count(*) AS n_reports, min(c) AS min_confirmed, max(c) AS max_confirmed "
    "FROM per GROUP BY ALL HAVING count(*) >= 2 AND count(DISTINCT c) >= 2")

LATE_REPORTS_SQL = (
    "WITH s AS (SELECT sno, max(obs_date) AS obs_date, min(ingested_at) AS ingested_at "
    f"FROM ({_CLEAN_REPORTS}) GROUP BY sno), "
    "d AS (SELECT *, date_diff('second', CAST(obs_date AS TIMESTAMP), ingested_at) AS secs FROM s "
    "WHERE obs_date IS NOT NULL) "
    f"SELECT sno, obs_date, ingested_at, CAST(floor(secs / 86400) AS INTEGER) AS delay_days FROM d "
    f"WHERE ingested_at > CAST(obs_date AS TIMESTAMP) + INTERVAL {LATE_AFTER_DAYS} DAY")

TOP_PLACES_SQL = (
    f"WITH c AS (SELECT {_PLACE}, count(*) AS n_rows FROM ({_CLEAN_REPORTS}) GROUP BY ALL) "
    f"SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, country_key NULLS FIRST, province_key NULLS FIRST) "
    f"AS INTEGER) AS rank, {_PLACE}, n_rows, n_rows / (SELECT count(*) FROM observations) AS share FROM c "
    "ORDER BY n_rows DESC, country_key NULLS FIRST, province_key NULLS FIRST LIMIT 10")

WEEKLY_CAPACITY_SQL = (
    "WITH per AS (SELECT country_key, CAST(date_trunc('week', obs_date) AS DATE) AS week_start, sno, "
    f"max(confirmed) AS c FROM ({_CLEAN_REPORTS}) WHERE obs_date IS NOT NULL GROUP BY ALL), "
    "rep AS (SELECT country_key, week_start, count(*) AS reports, max(c) AS peak_confirmed FROM per "
    "GROUP BY ALL), "
    f"cap AS (SELECT {sql.country_key()} AS country_key, week_start, CAST(sum(beds) AS BIGINT) AS beds "
    "FROM hospital_capacity GROUP BY ALL) "
    "SELECT coalesce(cap.country_key, rep.country_key) AS country_key, "
    "coalesce(cap.week_start, rep.week_start) AS week_start, cap.beds, "
    "CAST(coalesce(rep.reports, 0) AS BIGINT) AS reports, rep.peak_confirmed FROM cap FULL OUTER JOIN rep "
    "ON cap.country_key = rep.country_key AND cap.week_start = rep.week_start")

HEAVY_COUNTRIES_SQL = (
    f"SELECT {sql.country_key()} AS country_key, count(*) AS n_rows FROM observations GROUP BY 1 "
    f"HAVING count(*) >= {HEAVY_SHARE} * (SELECT count(*) FROM observations)")

_NORMALIZED = (
    f"WITH r AS (SELECT {sql.country_key()} AS ck, {sql.province_key()} AS pk, trim(country_region) AS cs, "
    f"CASE WHEN {sql.province_key()} IS NOT NULL THEN trim(province_state) END AS ps FROM observations), "
    "cc AS (SELECT ck, pk, cs, count(*) AS n FROM r GROUP BY ALL), "
    "pc AS (SELECT ck, pk, ps, count(*) AS n FROM r GROUP BY ALL), "
    "c1 AS (SELECT ck, pk, cs, row_number() OVER (PARTITION BY ck, pk ORDER BY n DESC, cs) AS rn FROM cc), "
    "p1 AS (SELECT ck, pk, ps, row_number() OVER (PARTITION BY ck, pk ORDER BY n DESC, ps NULLS FIRST) AS rn "
    "FROM pc), "
    "tot AS (SELECT ck, pk, count(*) AS n_rows FROM r GROUP BY ALL), "
    "m AS (SELECT tot.ck, tot.pk, c1.cs AS country_region, p1.ps AS province_state, tot.n_rows, "
    "row_number() OVER (ORDER BY tot.ck NULLS FIRST, tot.pk NULLS FIRST) - 1 AS location_id FROM tot "
    "JOIN c1 ON c1.ck = tot.ck AND c1.pk IS NOT DISTINCT FROM tot.pk AND c1.rn = 1 "
    "JOIN p1 ON p1.ck = tot.ck AND p1.pk IS NOT DISTINCT FROM tot.pk AND p1.rn = 1) ")

NORMALIZED_LOCATIONS_SQL = _NORMALIZED + "SELECT country_region, province_state, n_rows, location_id FROM m"

ENRICHED_LOCATIONS_SQL = (
    _NORMALIZED + "SELECT m.location_id, m.country_region, m.province_state, c.country_id, c.iso_code, "
    f"c.continent, c.population FROM m LEFT JOIN countries c ON {sql.country_key('c.country_region')} = m.ck")

ALIAS_GROUPS_SQL = (
    f"WITH RECURSIVE r AS (SELECT country_region AS c, province_state AS p, {sql.country_key()} AS ck, "
    f"{sql.province_key()} AS pk, trim(fips) AS fips FROM observations), "
    "hub AS (SELECT DISTINCT c, p, 'name:' || ck || '|' || pk AS h FROM r WHERE pk IS NOT NULL "
    "UNION SELECT DISTINCT c, p, 'fips:' || fips FROM r WHERE pk IS NOT NULL AND fips <> ''), "
    "edge AS (SELECT DISTINCT a.c AS c1, a.p AS p1, b.c AS c2, b.p AS p2 FROM hub a JOIN hub b ON a.h = b.h), "
    "reach(c1, p1, c2, p2) AS (SELECT * FROM edge UNION "
    "SELECT reach.c1, reach.p1, edge.c2, edge.p2 FROM reach JOIN edge ON reach.c2 = edge.c1 AND reach.p2 = edge.p1) "
    "SELECT c1 AS country_region, p1 AS province_state, min({'c': c2, 'p': p2}).c AS group_country, "
    "min({'c': c2, 'p': p2}).p AS group_province FROM reach GROUP BY c1, p1")

OCCUPANCY_WEEKLY_SQL = (
    f"SELECT {sql.country_key()} AS country_key, week_start, count(*) AS records, "
    "CAST(sum(beds) AS BIGINT) AS beds, "
    "CAST(sum(beds) FILTER (WHERE occupancy_rate IS NOT NULL) AS BIGINT) AS reported_beds, "
    "round(sum(beds * occupancy_rate) FILTER (WHERE occupancy_rate IS NOT NULL) "
    "/ nullif(sum(beds) FILTER (WHERE occupancy_rate IS NOT NULL), 0), 6) AS occupied_share "
    "FROM hospital_capacity GROUP BY ALL")

FILE_INGEST_SQL = (
    f"WITH r AS (SELECT source_file, sno, ingested_at, {sql.date('trim(observation_date)')} AS d FROM observations) "
    "SELECT source_file, count(*) AS rows, count(DISTINCT sno) AS serials, count(*) - count(DISTINCT sno) "
    "AS repeated_rows, min(ingested_at) AS first_arrival, max(ingested_at) AS last_arrival, "
    "count(*) FILTER (WHERE d IS NULL) AS undated_rows, "
    f"count(*) FILTER (WHERE ingested_at > CAST(d AS TIMESTAMP) + INTERVAL {LATE_AFTER_DAYS} DAY) "
    "AS late_rows FROM r GROUP BY source_file")
