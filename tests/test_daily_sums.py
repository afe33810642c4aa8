"""Daily sums that follow an observation table, and observations stored by station."""

import datetime as dt
import re

import pytest

from climetrics.operators.aggregate import station_history
from climetrics.plans.refresh import update_daily
from climetrics.plans.series import daily_aggregates
from climetrics.sources.archive import read_station_archive, write_station_archive
from climetrics.sources.daily_sums import prepare_sums
from climetrics.sources.store import (append_observations, compact_observations, read_daily, read_observations, retire_partitions,
                                      write_observations)
from climetrics.sources.versions import all_parts
from climetrics.tables import OBSERVATIONS, SERIES_COLUMNS
from tests.helpers import assert_same_rows


def _observations(spark, *rows):
    """Made-up readings: (station, day, tm, department, span)."""
    return spark.createDataFrame([(station, "1", day and dt.date.fromisoformat(day), tm, None, 9.0, 1.0, None, None, code, f"D{code}", "R", "R",
                                   span, f"{code}-{span}") for station, day, tm, code, span in rows], OBSERVATIONS)


def _assert_daily_is_current(spark, table, daily):
    expected = daily_aggregates(read_observations(spark, table)).select(*SERIES_COLUMNS)
    assert_same_rows(read_daily(spark, daily).toPandas(), expected.toPandas())


def test_update_reads_changed_partitions_only(spark, scratch):
    table, daily = f"{scratch}/obs", f"{scratch}/daily"
    old = [("A", "2020-01-01", 1.0, "01", "1950-2024"), ("B", "2020-01-01", 4.0, "02", "1950-2024"), ("B", "2021-01-01", None, "02", "1950-2024")]
    write_observations(_observations(spark, *old, ("A", "2025-01-01", 2.0, "01", "2025-2026"), (None, None, 7.0, "02", "1950-2024")), table)
    update_daily(spark, table, daily)
    _assert_daily_is_current(spark, table, daily)
    assert prepare_sums(spark, table, f"{daily}-sums").changed == []

    write_observations(_observations(spark, ("A", "2024-12-31", 5.0, "01", "2025-2026")), table)
    changed = prepare_sums(spark, table, f"{daily}-sums").changed  # not published: the next update finds the same
    assert {part.keys[:2] for part in changed} == {("2025-2026", "01")} and len(changed) == 2
    before = {part.folder for part in all_parts(spark, daily) if part.keys[1] in ("2020", "2021")}
    update_daily(spark, table, daily)
    _assert_daily_is_current(spark, table, daily)
    assert before <= {part.folder for part in all_parts(spark, daily)}


def test_updates_follow_any_change_of_the_table(spark, scratch):
    table, daily = f"{scratch}/obs", f"{scratch}/daily"
    write_observations(_observations(spark, ("A", "2020-01-01", 1.0, "01", "1950-2024"), ("B", "2020-01-01", 4.0, "02", "2020-2020")), table)
    update_daily(spark, table, daily)
    append_observations(_observations(spark, ("C", "2020-01-01", 7.0, "01", "1950-2024")).selectExpr("*", "true AS dated"), table, "late")
    update_daily(spark, table, daily)
    _assert_daily_is_current(spark, table, daily)
    compact_observations(spark, table)
    retire_partitions(spark, table, [("2020-2020", "02")])
    update_daily(spark, table, daily)
    _assert_daily_is_current(spark, table, daily)
    assert "D02" not in {row["zone"] for row in read_daily(spark, daily).collect()}


def test_station_archive_reads_one_bucket_and_rolls_up_in_place(spark, scratch):
    obs = _observations(spark, *[(f"S{n % 7}" if n % 7 else None, f"20{10 + n % 9}-0{1 + n % 9}-11", float(n), "01", "1950-2024") for n in range(100)])
    write_station_archive(obs, f"{scratch}/archive", buckets=5)
    with pytest.raises(FileExistsError):
        write_station_archive(obs, f"{scratch}/archive", buckets=5)
    for table in spark.catalog.listTables():
        if table.name.startswith("station_archive_"):
            spark.sql(f"DROP TABLE {table.name}")  # as in a new session: the files stay
    archive = read_station_archive(spark, f"{scratch}/archive")
    assert_same_rows(station_history(archive).toPandas(), station_history(obs).toPandas())

    def plan(df):
        return df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))

    one = plan(station_history(archive.where("station = 'S3'"), ["month", "year"]))
    assert re.search(r"SelectedBucketsCount: 1 out of 5", one) and "Exchange" not in one
    assert "Exchange" not in plan(station_history(archive, ["month", "year"]))
