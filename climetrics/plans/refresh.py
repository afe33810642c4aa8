"""Refreshing recent spans, merging the daily aggregates, and a session's first load.

A refresh reloads the recent station files (spans starting in 2025 or later)
into an existing observation table. Only partitions whose file was read
successfully are replaced; older spans stay untouched; a stored span that a
replaced wider span of the same department covers is retired so its rows do
not count twice. The daily aggregates are then merged: only the years that the
replaced partitions have days in are added up anew, from stored sums. Readers see each of the two
tables change in one step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climetrics.operators.aggregate import DAILY_LEVELS, zone_days_of_sums
from climetrics.plans.ingest import INGEST_STATUS_SQL, check_files, ingest, load_files, stored_codes, superseded_by
from climetrics.plans.series import daily_aggregates_of, materialize_daily
from climetrics.session import materialize, new_work_dir, write_completed
from climetrics.sources.boundaries import load_boundaries
from climetrics.sources.catalog import RECENT_SPAN_START, select_station_resources
from climetrics.sources.daily_sums import prepare_sums, read_sums
from climetrics.sources.projections import projection_rows, scenario_means
from climetrics.sources.store import (has_daily, read_daily, read_observations, stored_partitions, write_daily,
                                      write_small_table)
from climetrics.sources.versions import latest_version, publish
from climetrics.tables import SERIES_COLUMNS, read_table


@dataclass
class RefreshResult:
    """What a refresh did."""
    replaced: list
    retired: list
    status: DataFrame


def reload_files(spark: SparkSession, data_dir: str, table: str, files: DataFrame) -> RefreshResult:
    """Read ``files`` again into the observation table at ``table``.

    Only the partitions of files that can be read are replaced, and spans that
    they cover are retired, all in one step.
    """
    raw = read_table(spark, data_dir, "station_days")
    checked = check_files(raw, files)
    replaced = checked.partitions
    retired = superseded_by({*stored_partitions(spark, table), *replaced}, replaced)
    load_files(spark, data_dir, raw, checked, table, retired)
    return RefreshResult(replaced, retired, checked.status)


def refresh(spark: SparkSession, data_dir: str, table: str, since: int = RECENT_SPAN_START) -> RefreshResult:
    """Reload the recent station files, those whose span starts in ``since`` or later (see :func:`reload_files`)."""
    files = select_station_resources(spark, data_dir).where(F.col("start_year") >= since)
    return reload_files(spark, data_dir, table, files)


def refresh_recent_spans(spark: SparkSession, data_dir: str, table: str | None = None,
                         daily_path: str | None = None) -> DataFrame:
    """Reload the recent spans of an observation table and return the whole table afterwards.

    Without ``table`` the observation table is first built from ``data_dir``. The
    daily aggregates at ``daily_path`` (by default beside the table, ending in
    ``-daily``) are merged, or built where there are none. A status row for each
    refreshed file is stored beside the table, ending in ``-status``.
    """
    if table is None:
        table = new_work_dir(spark, "observations")
        ingest(spark, data_dir, table)
    daily_path = daily_path or f"{table}-daily"
    result = refresh(spark, data_dir, table)
    update_daily(spark, table, daily_path)
    write_small_table(result.status, f"{table}-status")
    return read_observations(spark, table)


def update_daily(spark: SparkSession, table: str, daily_path: str) -> None:
    """Bring the daily aggregates at ``daily_path`` up to date with the observation table.

    Sums of each day, department and span are kept beside them (ending in ``-sums``).
    Only observation partitions that have changed are read; the years in which their
    sums have days, before or after, are added up anew and published in one step.
    Without these sums the whole table is built. The sums are published last, so a
    job that stops in between is caught up by the next one.
    """
    sums_path = f"{daily_path}-sums"
    known = has_daily(spark, daily_path) and latest_version(spark, sums_path) is not None
    update = prepare_sums(spark, table, sums_path)
    if not known:
        write_daily(daily_aggregates_of(zone_days_of_sums(read_sums(spark, sums_path, update.parts))), daily_path)
    elif update.changed:
        year = F.year("obs_date")
        years = sorted(row[0] for row in read_sums(spark, sums_path, update.changed).select(year).distinct().collect())
        sums = read_sums(spark, sums_path, update.parts, f"{years[0]:04d}-01-01", f"{years[-1]:04d}-12-31").where(year.isin(years))
        write_daily(daily_aggregates_of(zone_days_of_sums(sums)), daily_path,
                    replaced=[(level, year) for level in DAILY_LEVELS for year in years])
    if update.changed or not known:
        publish(spark, sums_path, update.parts)


def upsert_daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build observations and daily aggregates, refresh the recent spans, merge, and return the merged table."""
    table, daily_path = new_work_dir(spark, "observations"), new_work_dir(spark, "daily")
    ingest(spark, data_dir, table)
    update_daily(spark, table, daily_path)
    refresh(spark, data_dir, table)
    update_daily(spark, table, daily_path)
    return read_daily(spark, daily_path)


def republished_files(selected: DataFrame, pages: DataFrame, listing: DataFrame) -> DataFrame:
    """Selected files that were published again after they had been stored, with both times.

    ``listing`` is that of the output folder (path, size_bytes, modified_at), where a file is
    stored as a non-empty ``meteo_<code>_<span>.parquet``. Of several copies the earliest
    counts, and of several entries in the dataset listing the latest. Files without a
    publication time are taken as unchanged.
    """
    expected = selected.select("*", F.explode(stored_codes(F.col("dept_code"))).alias("code")).withColumn(
        "path", F.concat(F.lit("meteo_"), "code", F.lit("_"), "span", F.lit(".parquet")))
    stored = (expected.join(listing.where("size_bytes > 0").select("path", "modified_at"), "path")
              .groupBy(*selected.columns).agg(F.min("modified_at").alias("stored_at")))
    published = (pages.select(F.inline("resources")).groupBy(F.col("id").alias("resource_id"))
                 .agg(F.max("last_modified").alias("published_at")))
    return stored.join(published, "resource_id").where("published_at > stored_at")


def reload_republished_files(spark: SparkSession, data_dir: str, table: str | None = None,
                             daily_path: str | None = None) -> DataFrame:
    """Reload the stored station files that the publisher has replaced, with a row for each of them.

    A file that can't be read leaves its partition in the observation ``table`` as it was; the
    rest replace theirs in one step. Then the daily aggregates are merged, or built where there
    are none. Without ``table`` a new one gets the reloaded files.
    """
    table = table or new_work_dir(spark, "observations")
    daily_path = daily_path or f"{table}-daily"
    stale = materialize(republished_files(select_station_resources(spark, data_dir), read_table(spark, data_dir, "resource_pages"),
                                          read_table(spark, data_dir, "stored_files")))
    result = reload_files(spark, data_dir, table, stale)
    update_daily(spark, table, daily_path)
    return (stale.join(result.status.select("resource_id", "status", "rows_written"), "resource_id")
            .select("resource_id", "dept_code", "span", "stored_at", "published_at", "status", "rows_written"))


@dataclass
class SessionData:
    """What a session opens: observations, daily aggregates, scenario means and boundaries."""
    observations: DataFrame
    daily: DataFrame
    scenario_means: DataFrame
    boundaries: DataFrame


def open_session_data(spark: SparkSession, data_dir: str, store: str) -> SessionData:
    """A session's first load from ``store``; anything missing or incomplete is built and stored first.

    A second call with the same store finds every part complete and
    computes nothing.
    """
    table = f"{store}/observations"
    loaded = ingest(spark, data_dir, table).loaded_partitions  # what is missing, after an interrupted run too
    obs = read_observations(spark, table)
    daily = materialize_daily(spark, obs, f"{store}/daily", force=bool(loaded))
    means_path = f"{store}/scenario_means"
    if not write_completed(spark, means_path):
        write_small_table(scenario_means(projection_rows(spark, data_dir)), means_path)
    means = spark.read.schema("scenario string, year int, temp_mean double, temp_min double, temp_max double") \
        .parquet(means_path)
    return SessionData(obs, daily, means, load_boundaries(spark, data_dir))


def initial_data_load(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """A session's first load; returns the daily aggregates."""
    store = store or new_work_dir(spark, "session")
    return open_session_data(spark, data_dir, store).daily.select(*SERIES_COLUMNS)


# Reference SQL (DuckDB).

REPUBLISHED_FILES_SQL = f"""
WITH status AS ({INGEST_STATUS_SQL}),
stored AS (SELECT s.resource_id, min(f.modified_at) AS stored_at
           FROM status s JOIN stored_files f
             ON f.size_bytes > 0 AND list_contains(CASE WHEN s.dept_code = '20'
                  THEN ['meteo_2A_' || s.span || '.parquet', 'meteo_2B_' || s.span || '.parquet']
                  ELSE ['meteo_' || s.dept_code || '_' || s.span || '.parquet'] END, f.path)
           GROUP BY s.resource_id),
published AS (SELECT r.id AS resource_id, max(r.last_modified) AS published_at
              FROM (SELECT unnest(resources) AS r FROM resource_pages) GROUP BY r.id)
SELECT resource_id, dept_code, span, stored_at, published_at, status, rows_written
FROM status JOIN stored USING (resource_id) JOIN published USING (resource_id) WHERE published_at > stored_at
"""
