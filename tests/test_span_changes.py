"""Loads over time: widened spans, emptied years, reloaded partitions and landed files. All readings are made up."""

import datetime as dt
import gzip
import os
import subprocess
import sys

import pytest

from climetrics.operators.aggregate import filter_zone, zone_days
from climetrics.operators.snapshot import EmptySnapshotError, check_snapshot, territory_rows
from climetrics.plans import refresh as R
from climetrics.plans.ingest import ingest, ingest_landed_files, update_store
from climetrics.plans.series import EmptySeriesError, check_series, daily_aggregates, series_window
from climetrics.sources.store import read_daily, read_observations, retire_partitions, stored_partitions
from climetrics.streaming.ingest import stream_station_ingest
from climetrics.tables import SCHEMAS, SERIES_COLUMNS, read_table
from tests.helpers import assert_same_rows


def _inputs(spark, small_dir, path, files):
    """Tables with one station per listed file: {(code, span): [(day, tm), ...]}."""
    resources, rows = [], []
    for (code, span), days in files.items():
        url = f"http://files.example/QUOT_{code}_{span}.csv.gz"
        resources.append((f"{code}-{span}", f"QUOT_departement_{code}_periode_{span}_RR-T-Vent.csv.gz", url, "csv", 1, None))
        rows += [{"source_file": url, "num_poste": f"{code}000001", "nom_usuel": f"POSTE {code}", "aaaammjj": day,
                  "tm": str(tm), "rr": "1.0"} for day, tm in days]
    spark.createDataFrame([(1, 50, "d", resources)], SCHEMAS["resource_pages"]).write.parquet(f"{path}/resource_pages.parquet")
    spark.createDataFrame([tuple(row.get(c) for c in SCHEMAS["station_days"].names) for row in rows],
                          SCHEMAS["station_days"]).write.parquet(f"{path}/station_days.parquet")
    for name in ("departments", "projection_rows", "boundaries"):
        read_table(spark, small_dir, name).write.parquet(f"{path}/{name}.parquet")
    return path


def _days(spark, table):
    return sorted((r["dept_code"], str(r["obs_date"]), r["tm"]) for r in read_observations(spark, table).collect())


def test_overlapping_spans_keep_all_rows_on_a_load(spark, small_dir, scratch):
    data = _inputs(spark, small_dir, f"{scratch}/a", {("01", "2000-2023"): [("20230105", 3.0), ("20000105", 1.0)],
                                                      ("01", "1950-2024"): [("20230105", 3.0), ("19500105", 0.0)]})
    expected = [("01", "1950-01-05", 0.0), ("01", "2000-01-05", 1.0), ("01", "2023-01-05", 3.0), ("01", "2023-01-05", 3.0)]
    ingest(spark, data, f"{scratch}/obs")
    assert _days(spark, f"{scratch}/obs") == expected
    stream_station_ingest(spark, data, f"{scratch}/streamed")
    assert _days(spark, f"{scratch}/streamed") == expected
    assert R.open_session_data(spark, data, f"{scratch}/session").daily.count() == 9


def test_update_replaces_covered_spans_of_files_that_load(spark, small_dir, scratch):
    """Department 01 gets a wider span; that of 02 has no date column, and 03's narrow span is stored for the first time."""
    old = {("01", "1950-2023"): [("20230105", 3.0)], ("02", "1950-2023"): [("20230105", 5.0)]}
    new = {("01", "1950-2024"): [("20230105", 3.5), ("20240105", 4.0)], ("02", "1950-2024"): [(None, 9.0)],
           ("03", "2000-2023"): [("20230105", 7.0)], ("03", "1950-2024"): [("20230105", 7.0)]}
    table, listing = f"{scratch}/obs", _inputs(spark, small_dir, f"{scratch}/b", new)
    ingest(spark, _inputs(spark, small_dir, f"{scratch}/a", old), table)
    expected = [("01", "2023-01-05", 3.5), ("01", "2024-01-05", 4.0), ("02", "2023-01-05", 5.0), ("03", "2023-01-05", 7.0)]
    for _ in range(2):
        update_store(spark, listing, table)
        assert _days(spark, table) == expected
        assert not ingest(spark, listing, table).loaded_partitions
    status = {tuple(row) for row in spark.read.parquet(f"{table}-status").select("dept_code", "span", "status").collect()}
    assert ("02", "1950-2024", "no_date_column") in status and len(status) == 4


def test_overlapping_spans_in_one_refresh_count_once(spark, small_dir, scratch):
    data = _inputs(spark, small_dir, f"{scratch}/a", {("01", "2025-2026"): [("20250105", 3.0)],
                                                      ("01", "2025-2027"): [("20250105", 3.0)]})
    table = f"{scratch}/obs"
    R.refresh_recent_spans(spark, data, table)
    assert _days(spark, table) == [("01", "2025-01-05", 3.0)]
    status = spark.read.parquet(f"{table}-status")
    assert status.count() == 2 and read_daily(spark, f"{table}-daily").count() == 3


def test_retired_partition_that_is_written_again_is_read(spark, small_dir, scratch):
    data = _inputs(spark, small_dir, f"{scratch}/a", {("01", "2025-2026"): [("20250105", 3.0)]})
    table = f"{scratch}/obs"
    ingest(spark, data, table)
    retire_partitions(spark, table, [("2025-2026", "01")])
    assert stored_partitions(spark, table) == []
    R.refresh(spark, data, table)
    assert _days(spark, table) == [("01", "2025-01-05", 3.0)]


@pytest.mark.parametrize("left", [{}, {("33", "2025-2026"): [("20260101", 5.0)]}])
def test_merge_drops_years_that_lost_their_rows(spark, small_dir, scratch, left):
    """A year empties for one region and department, or for every level."""
    old = {("01", "2025-2026"): [("20250105", 3.0), ("20260101", 4.0)], ("33", "1950-2024"): [("20200101", 0.1)]}
    new = {**old, ("01", "2025-2026"): [("20260101", 4.5)], **left}
    table, daily = f"{scratch}/obs", f"{scratch}/daily"
    ingest(spark, _inputs(spark, small_dir, f"{scratch}/a", old), table)
    R.update_daily(spark, table, daily)
    R.refresh(spark, _inputs(spark, small_dir, f"{scratch}/b", new), table)
    R.update_daily(spark, table, daily)
    expected = daily_aggregates(read_observations(spark, table)).select(*SERIES_COLUMNS).toPandas()
    assert 2025 not in {day.year for day in expected["period"]}
    assert_same_rows(read_daily(spark, daily).toPandas(), expected)


def test_many_small_landed_files_are_all_loaded(spark, small_dir, scratch):
    files = {(f"{code:02d}", "2025-2026"): [("20250105", float(code))] for code in range(1, 41) if code != 20}
    data = _inputs(spark, small_dir, f"{scratch}/a", files)
    os.makedirs(f"{scratch}/landed")
    for code, span in files:
        header, first = ("NUM_POSTE;NOM_USUEL;TM;RR", "") if code == "40" else ("NUM_POSTE;NOM_USUEL;AAAAMMJJ;TM;RR", "20250105;")
        with gzip.open(f"{scratch}/landed/QUOT_{code}_{span}.csv.gz", "wt") as out:
            out.write(f"{header}\n{code}000001;POSTE {code};{first}{float(code)};1.0\n")
    result, skipped = ingest_landed_files(spark, data, f"{scratch}/landed", f"{scratch}/obs")
    assert len(result.loaded_partitions) == 38 and len(skipped) == 1 and "QUOT_40" in skipped[0]
    assert _days(spark, f"{scratch}/obs") == [(c, "2025-01-05", float(c)) for c, _ in sorted(files) if c != "40"]


def test_guards_reject_missing_readings(spark):
    """Rain that was never read is shown as 0 but is no reading."""
    columns = "station string, dept_name string, region_name string, obs_date date, tm double, tn double, tx double, rr double"
    none = (None,) * 4
    empty = zone_days(spark.createDataFrame([("A", "Ain", "Rhone", dt.date(2025, 7, 1), *none)], columns))
    with pytest.raises(EmptySeriesError):
        check_series(series_window(empty, "2025-01-01", "2025-12-31", "year"))
    with pytest.raises(EmptySnapshotError):
        check_snapshot(territory_rows(empty, ["month"], rain_col="rain"), ["precip_mm"])
    with pytest.raises(EmptySnapshotError):
        check_snapshot(territory_rows(empty, ["month"], rain_col="rain"))


def test_local_session_without_a_shared_folder_can_store(tmp_path):
    code = ("from climetrics.session import build_session, materialize\n"
            "spark = build_session('local[1]')\nassert materialize(spark.range(3)).count() == 3")
    environment = {k: v for k, v in os.environ.items() if k not in ("SPARK_CONF_DIR", "PYSPARK_SUBMIT_ARGS")}
    subprocess.run([sys.executable, "-c", code], check=True, timeout=120, env=environment | {"SPARK_CONF_DIR": str(tmp_path)})


def test_filter_zone(spark):
    series = spark.createDataFrame([("national", "France"), ("region", "Corse"), ("region", None)], "level string, zone string")
    assert filter_zone(series, "national", "ignored").count() == 1
    assert filter_zone(series, "region", None).count() == 2
    assert filter_zone(series, "region", "Corse").count() == 1
