"""Zone series jobs: daily aggregates, every grain, roll-ups, history, records and directories."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climetrics.operators.aggregate import (DAILY_LEVELS, GRAINS, climate_series, daily_series, filter_days,
                                            order_series, period_summary, rollup, station_history, station_window,
                                            zone_days)
from climetrics.operators.records import period_records, record_cards
from climetrics.session import materialize, new_work_dir
from climetrics.sources.archive import read_station_archive, write_station_archive
from climetrics.sources.geography import load_geography_reference
from climetrics.sources.stations import CORSICA_NAME, dated_observations, observations
from climetrics.sources.store import has_daily, read_daily, write_daily
from climetrics.tables import GRAIN_SERIES_COLUMNS, SERIES_COLUMNS


def daily_aggregates(obs: DataFrame) -> DataFrame:
    """Daily series of the nation, every region and every department, with the rain-day flag."""
    return daily_aggregates_of(zone_days(obs, DAILY_LEVELS))


def daily_aggregates_of(days: DataFrame) -> DataFrame:
    """Zone-days in the form in which they are stored."""
    return daily_series(days, extra=[F.col("rain").isNotNull().cast("long").alias("rain_days")])


def materialize_daily(spark: SparkSession, obs: DataFrame, path: str, force: bool = False) -> DataFrame:
    """The stored daily aggregates at ``path``, computed and stored first when absent.

    A stored copy is reused only when it was stored whole.
    """
    if force or not has_daily(spark, path):
        write_daily(daily_aggregates(obs), path)
    return read_daily(spark, path, internal=True)


def build_daily_aggregates(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Build and store the daily series of every zone from the station observations."""
    store = store or new_work_dir(spark, "daily")
    daily = materialize_daily(spark, dated_observations(spark, data_dir), store)
    return daily.select(*SERIES_COLUMNS)


def climate_series_all_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature and rainfall per zone at every level and grain, in one job."""
    return climate_series(dated_observations(spark, data_dir)).select(*GRAIN_SERIES_COLUMNS)


def rollup_daily_series(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Roll the stored daily series up to months and years without rereading station rows."""
    store = store or new_work_dir(spark, "daily")
    daily = materialize_daily(spark, dated_observations(spark, data_dir), store)
    return rollup(daily, ["month", "year"]).select(*GRAIN_SERIES_COLUMNS)


def series_window(days: DataFrame, start, end, grain: str, levels: Sequence[str] = DAILY_LEVELS,
                  rain_col: str = "rain") -> DataFrame:
    """The two-stage series over the days in [start, end] only (end widened at year grain)."""
    kept = filter_days(days.where(F.col("level").isin(*levels)), start, end, grain)
    return rollup(kept, [grain], rain_col=rain_col, count_rain_days=True)


class EmptySeriesError(ValueError):
    """A requested series has no rows, or only missing values."""


def check_series(series: DataFrame) -> None:
    """Reject a series (with ``n_rain_days``) without rows, or without any temperature or rain reading."""
    counts = series.agg(F.count(F.lit(1)).alias("n"), F.count("temp_mean").alias("t"),
                        F.count_if(F.col("n_rain_days") > 0).alias("p")).first()
    if counts["n"] == 0:
        raise EmptySeriesError("no data for the chosen zone and dates")
    if counts["t"] == 0 and counts["p"] == 0:
        raise EmptySeriesError("every value is missing for the chosen zone and dates")


@dataclass
class HistoryView:
    """Everything the history view shows for one date range and grain."""
    series: DataFrame
    records: DataFrame
    summary: DataFrame
    trend: DataFrame | None

    def check(self) -> None:
        """Reject an empty series or one whose values are all missing."""
        check_series(self.series)


def history_view(days: DataFrame, start, end, grain: str, levels: Sequence[str] = DAILY_LEVELS,
                 rain_col: str = "rain") -> HistoryView:
    """Series, records, summary figure and (at year grain) trend line over one date range."""
    from climetrics.operators.trend import loess_trend

    series = series_window(days, start, end, grain, levels, rain_col)
    records = period_records(series, ["level", "zone", "grain"])
    summary = period_summary(series)
    trend = loess_trend(series) if grain == "year" else None
    return HistoryView(series, records, summary, trend)


def history_series(spark: SparkSession, data_dir: str, start: str = "2000-03-15", end: str = "2024-06-10",
                   grain: str = "year", levels: Sequence[str] = DAILY_LEVELS) -> DataFrame:
    """Every zone's series over a date range at one grain, ordered by level, period and zone.

    Raises EmptySeriesError when the range has no rows or no readings.
    """
    days = zone_days(dated_observations(spark, data_dir), levels)
    series = materialize(series_window(days, start, end, grain, levels))
    check_series(series)
    return series.select(*SERIES_COLUMNS).orderBy("level", "period", "zone")


def history_cards(spark: SparkSession, data_dir: str, start: str = "2000-03-15", end: str = "2024-06-10") -> DataFrame:
    """The record and summary figures of every zone over a date range, for each grain.

    The zone-days of the range are computed once for all grains, as only the year
    grain moves the end of the range.
    """
    days = materialize(filter_days(zone_days(dated_observations(spark, data_dir), DAILY_LEVELS), start, end, "year"))
    finer = rollup(filter_days(days, start, end), ["day", "month"], rain_col="rain")
    return record_cards(finer.unionByName(rollup(days, ["year"], rain_col="rain")))


def station_history_series(spark: SparkSession, data_dir: str, start: str = "2000-03-15", end: str = "2024-06-10",
                           grain: str = "year") -> DataFrame:
    """Every station's readings over a date range at one grain, as the history view shows a station.

    Stations are identified by name with no spatial mean; rows are ordered
    by period, then station name.
    """
    series = station_window(dated_observations(spark, data_dir), start, end, grain)
    return order_series(series.select(*SERIES_COLUMNS))


def _zone_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate_series(dated_observations(spark, data_dir), DAILY_LEVELS, GRAINS)


def zone_period_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's hottest, coldest, wettest and driest day, month and year."""
    return period_records(_zone_series(spark, data_dir), ["level", "zone", "grain"])


def zone_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone and grain: mean temperatures over its periods and its total rain."""
    return period_summary(_zone_series(spark, data_dir))


def station_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw daily readings per station name, with their monthly and yearly roll-up.

    The readings are stored by station first, so that they are parsed once for all grains.
    """
    archive = new_work_dir(spark, "stations")
    write_station_archive(dated_observations(spark, data_dir), archive)
    return station_history(read_station_archive(spark, archive)).select(*GRAIN_SERIES_COLUMNS)


def station_period_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record months and years of every station name, from its raw readings."""
    hist = station_history(dated_observations(spark, data_dir), ["month", "year"])
    return period_records(hist, ["zone", "grain"])


def coverage(days: DataFrame, geography: DataFrame, first_year: int = 1950, last_year: int = 2025) -> DataFrame:
    """For every region and department (Corsica included) and year: no rows, all missing, or usable."""
    zones = (geography.select(F.lit("region").alias("level"), F.col("region_name").alias("zone"))
             .unionByName(geography.select(F.lit("department").alias("level"), F.col("dept_name").alias("zone")))
             .unionByName(geography.sparkSession.createDataFrame(
                 [("region", CORSICA_NAME), ("department", CORSICA_NAME)], "level string, zone string"))
             .distinct())
    keys = zones.select("level", "zone", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year"))
    counts = (days.where(F.col("level").isin("region", "department"))
              .groupBy("level", "zone", F.year("period").alias("year"))
              .agg(F.count(F.lit(1)).alias("n_days"),
                   F.count("temp_mean").alias("n_temp_days"),
                   F.count("rain").alias("n_rain_days")))
    joined = keys.join(counts, ["level", "zone", "year"], "left")

    def status(n):
        return (F.when(F.col("n_days") == 0, "no_rows").when(F.col(n) == 0, "all_missing").otherwise("usable"))

    filled = joined.select("level", "zone", "year",
                           *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                             for c in ("n_days", "n_temp_days", "n_rain_days")])
    return filled.select("*", status("n_temp_days").alias("temp_status"),
                         status("n_rain_days").alias("rain_status"))


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each region and department has rows, only missing values, or usable values per year."""
    days = zone_days(dated_observations(spark, data_dir), ["region", "department"])
    return coverage(days, load_geography_reference(spark, data_dir))


def zone_names(obs: DataFrame) -> DataFrame:
    """Distinct non-NULL department, region and station names, for zone pickers."""
    pairs = F.array(F.struct(F.lit("department").alias("level"), F.col("dept_name").alias("zone")),
                    F.struct(F.lit("region").alias("level"), F.col("region_name").alias("zone")),
                    F.struct(F.lit("station").alias("level"), F.col("station").alias("zone")))
    return obs.select(F.inline(pairs)).where(F.col("zone").isNotNull()).distinct()


def zone_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted department, region and station names that have observations."""
    return zone_names(observations(spark, data_dir)).orderBy("level", "zone")


def station_numbers(obs: DataFrame) -> DataFrame:
    """One row per station number: names used, departments, active dates and counts."""
    return obs.groupBy("num_poste").agg(
        F.array_sort(F.collect_set("station")).alias("names"),
        F.array_sort(F.collect_set("dept_code")).alias("dept_codes"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.count_distinct("obs_date").alias("n_days"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station number with its names, departments, active dates and row counts."""
    return station_numbers(observations(spark, data_dir))


def repeated_days(obs: DataFrame) -> DataFrame:
    """Station-days reported more than once, and whether the copies disagree.

    Copies agree when their (tm, tn, tx, rr) are identical, a NULL matching
    only a NULL: the smallest and largest value tuples of the group are equal.
    """
    values = F.struct("tm", "tn", "tx", "rr")
    grouped = (obs.where(F.col("obs_date").isNotNull())
               .groupBy("dept_code", "station", "obs_date")
               .agg(F.count(F.lit(1)).alias("n_rows"),
                    F.count_distinct("source_file").alias("n_files"),
                    F.min(values).alias("_lo"),
                    F.max(values).alias("_hi"),
                    F.max("span").alias("latest_span")))
    return (grouped.where(F.col("n_rows") > 1)
            .select("dept_code", "station", "obs_date", "n_rows", "n_files",
                    (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("values_differ"), "latest_span"))


def repeated_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days reported more than once, across or within files."""
    return repeated_days(observations(spark, data_dir))


# Reference SQL (DuckDB) over the input tables, registered as views under their names.

def _levels_sql(levels=("national", "region", "department")) -> str:
    zone = {"national": "'ALL'", "region": "region_name", "department": "dept_name", "station": "station"}
    return "\n  UNION ALL ".join(
        f"SELECT '{lv}' AS level, {zone[lv]} AS zone, obs_date, tm, tn, tx, rr FROM obs WHERE obs_date IS NOT NULL"
        for lv in levels)


def _stage_one_sql(levels) -> str:
    from climetrics.sources.stations import OBSERVATIONS_SQL

    return f"""obs AS ({OBSERVATIONS_SQL}),
lv AS ({_levels_sql(levels)}),
d AS (SELECT level, zone, obs_date, avg(tm) AS tm, avg(tn) AS tn, avg(tx) AS tx, avg(rr) AS rr
      FROM lv GROUP BY level, zone, obs_date)"""


DAILY_AGGREGATES_SQL = f"""
WITH {_stage_one_sql(DAILY_LEVELS)}
SELECT level, zone, obs_date AS period, tm AS temp_mean, tn AS temp_min, tx AS temp_max,
       coalesce(rr, 0.0) AS precip_mm, CAST(1 AS BIGINT) AS n_days
FROM d
"""


def _grains_sql(source: str, grains) -> str:
    expr = {"day": "obs_date", "month": "CAST(date_trunc('month', obs_date) AS DATE)",
            "year": "CAST(date_trunc('year', obs_date) AS DATE)"}
    return "\n  UNION ALL ".join(f"SELECT *, '{g}' AS grain, {expr[g]} AS period FROM {source}" for g in grains)


def _rollup_sql(source: str, grains) -> str:
    return f"""SELECT level, zone, grain, period, avg(tm) AS temp_mean, avg(tn) AS temp_min, avg(tx) AS temp_max,
       coalesce(sum(rr), 0.0) AS precip_mm, count(*) AS n_days
FROM ({_grains_sql(source, grains)}) GROUP BY level, zone, grain, period"""


CLIMATE_SERIES_SQL = f"""
WITH {_stage_one_sql(("national", "region", "department", "station"))}
{_rollup_sql("d", ("day", "month", "year"))}
"""

ZONE_SERIES_SQL = f"""
WITH {_stage_one_sql(DAILY_LEVELS)}
{_rollup_sql("d", ("day", "month", "year"))}
"""

ROLLUP_DAILY_SQL = f"""
WITH daily AS ({DAILY_AGGREGATES_SQL}),
d AS (SELECT level, zone, period AS obs_date, temp_mean AS tm, temp_min AS tn, temp_max AS tx,
             precip_mm AS rr FROM daily)
{_rollup_sql("d", ("month", "year"))}
"""

HISTORY_SERIES_SQL = f"""
WITH {_stage_one_sql(DAILY_LEVELS)},
kept AS (SELECT * FROM d WHERE obs_date BETWEEN DATE '2000-03-15' AND DATE '2024-12-31')
SELECT level, zone, period, temp_mean, temp_min, temp_max, precip_mm, n_days
FROM ({_rollup_sql("kept", ("year",))})
"""


def _records_sql(series: str, keys: str) -> str:
    metrics = ("temp_mean", "temp_min", "temp_max", "precip_mm")
    long = "\n  UNION ALL ".join(
        f"SELECT {keys}, period, '{m}' AS metric, {m} AS value FROM s WHERE {m} IS NOT NULL" for m in metrics)
    return f"""WITH s AS ({series}),
l AS ({long}),
r AS (SELECT *, row_number() OVER (PARTITION BY {keys}, metric ORDER BY round(value, 9) DESC, period) AS hi,
               row_number() OVER (PARTITION BY {keys}, metric ORDER BY round(value, 9), period) AS lo FROM l)
SELECT {keys}, metric,
       max(CASE WHEN hi = 1 THEN period END) AS max_period, max(value) AS max_value,
       max(CASE WHEN lo = 1 THEN period END) AS min_period, min(value) AS min_value
FROM r GROUP BY {keys}, metric"""


ZONE_RECORDS_SQL = _records_sql(ZONE_SERIES_SQL, "level, zone, grain")

def _cards_sql() -> str:
    rows = []
    for metric in ("temp_mean", "temp_min", "temp_max", "precip_mm"):
        of_metric = f"FROM s WHERE {metric} IS NOT NULL GROUP BY level, zone, grain"
        for card, order in (("max", f"-round({metric}, 9)"), ("min", f"round({metric}, 9)")):
            rows.append(f"SELECT level, zone, grain, '{metric}' AS metric, '{card}' AS card, {card}({metric}) AS value, "
                        f"first(period ORDER BY {order}, period) AS period {of_metric}")
        mean = "sum" if metric == "precip_mm" else "avg"
        rows.append(f"SELECT level, zone, grain, '{metric}', 'mean', {mean}({metric}), NULL {of_metric}")
    return f"""
WITH {_stage_one_sql(DAILY_LEVELS)},
finer AS (SELECT * FROM d WHERE obs_date BETWEEN DATE '2000-03-15' AND DATE '2024-06-10'),
yearly AS (SELECT * FROM d WHERE obs_date BETWEEN DATE '2000-03-15' AND DATE '2024-12-31'),
s AS ({_rollup_sql("finer", ("day", "month"))} UNION ALL {_rollup_sql("yearly", ("year",))})
SELECT *, CASE grain WHEN 'day' THEN strftime(period, '%d/%m/%Y') WHEN 'month' THEN strftime(period, '%m/%Y')
                  ELSE strftime(period, '%Y') END AS date_label
FROM ({" UNION ALL ".join(rows)})
"""


HISTORY_CARDS_SQL = _cards_sql()

ZONE_SUMMARY_SQL = f"""
SELECT level, zone, grain, avg(temp_mean) AS mean_temp_mean, avg(temp_min) AS mean_temp_min,
       avg(temp_max) AS mean_temp_max, sum(precip_mm) AS total_precip_mm, count(*) AS n_periods
FROM ({ZONE_SERIES_SQL}) GROUP BY level, zone, grain
"""


def _station_history_sql() -> str:
    from climetrics.sources.stations import OBSERVATIONS_SQL

    return f"""
WITH obs AS ({OBSERVATIONS_SQL}), o AS (SELECT * FROM obs WHERE obs_date IS NOT NULL)
SELECT 'station' AS level, station AS zone, 'day' AS grain, obs_date AS period, tm AS temp_mean,
       tn AS temp_min, tx AS temp_max, rr AS precip_mm, CAST(1 AS BIGINT) AS n_days FROM o
UNION ALL
SELECT 'station', station, grain, period, avg(tm), avg(tn), avg(tx), coalesce(sum(rr), 0.0),
       count(DISTINCT obs_date)
FROM ({_grains_sql("o", ("month", "year"))}) GROUP BY station, grain, period
"""


STATION_HISTORY_SQL = _station_history_sql()

STATION_RECORDS_SQL = _records_sql(
    f"SELECT * FROM ({STATION_HISTORY_SQL}) WHERE grain <> 'day'", "zone, grain")

COVERAGE_SQL = f"""
WITH {_stage_one_sql(("region", "department"))},
zones AS (SELECT DISTINCT 'region' AS level, region.nom AS zone FROM departments
          UNION SELECT DISTINCT 'department', nom FROM departments
          UNION SELECT 'region', 'Corse' UNION SELECT 'department', 'Corse'),
keys AS (SELECT level, zone, CAST(y AS INTEGER) AS year FROM zones, range(1950, 2026) t(y)),
c AS (SELECT level, zone, CAST(year(obs_date) AS INTEGER) AS year, count(*) AS n_days,
             count(tm) AS n_temp_days, count(rr) AS n_rain_days FROM d GROUP BY ALL),
j AS (SELECT k.level, k.zone, k.year, coalesce(c.n_days, 0) AS n_days,
             coalesce(c.n_temp_days, 0) AS n_temp_days, coalesce(c.n_rain_days, 0) AS n_rain_days
      FROM keys k LEFT JOIN c ON k.level = c.level AND k.zone = c.zone AND k.year = c.year)
SELECT *, CASE WHEN n_days = 0 THEN 'no_rows' WHEN n_temp_days = 0 THEN 'all_missing' ELSE 'usable' END
            AS temp_status,
          CASE WHEN n_days = 0 THEN 'no_rows' WHEN n_rain_days = 0 THEN 'all_missing' ELSE 'usable' END
            AS rain_status
FROM j
"""


def _obs_sql() -> str:
    from climetrics.sources.stations import OBSERVATIONS_SQL

    return OBSERVATIONS_SQL


ZONE_DIRECTORY_SQL = f"""
WITH obs AS ({_obs_sql()})
SELECT * FROM (SELECT 'department' AS level, dept_name AS zone FROM obs
               UNION SELECT 'region', region_name FROM obs
               UNION SELECT 'station', station FROM obs)
WHERE zone IS NOT NULL ORDER BY level, zone
"""

STATION_DIRECTORY_SQL = f"""
WITH obs AS ({_obs_sql()})
SELECT num_poste,
       coalesce(list(DISTINCT station ORDER BY station) FILTER (WHERE station IS NOT NULL), []) AS names,
       coalesce(list(DISTINCT dept_code ORDER BY dept_code) FILTER (WHERE dept_code IS NOT NULL), [])
         AS dept_codes,
       min(obs_date) AS first_date, max(obs_date) AS last_date, count(DISTINCT obs_date) AS n_days,
       count(*) AS n_rows
FROM obs GROUP BY num_poste
"""

REPEATED_DAYS_SQL = f"""
WITH obs AS ({_obs_sql()})
SELECT dept_code, station, obs_date, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
       count(DISTINCT {{'tm': tm, 'tn': tn, 'tx': tx, 'rr': rr}}) > 1 AS values_differ, max(span) AS latest_span
FROM obs WHERE obs_date IS NOT NULL
GROUP BY dept_code, station, obs_date HAVING count(*) > 1
"""

STATION_HISTORY_WINDOW_SQL = f"""
WITH obs AS ({_obs_sql()}),
o AS (SELECT * FROM obs WHERE obs_date BETWEEN DATE '2000-03-15' AND DATE '2024-12-31')
SELECT 'station' AS level, station AS zone, CAST(date_trunc('year', obs_date) AS DATE) AS period, avg(tm) AS temp_mean,
       avg(tn) AS temp_min, avg(tx) AS temp_max, coalesce(sum(rr), 0.0) AS precip_mm,
       count(DISTINCT obs_date) AS n_days
FROM o GROUP BY station, CAST(date_trunc('year', obs_date) AS DATE)
"""
