"""Ingest jobs: reference SQL, idempotent reloads and resuming after an interrupted load."""

import os

import pytest

from climetrics.plans import ingest as I
from climetrics.sources.stations import OBSERVATIONS_SQL, observations_sql
from climetrics.sources.store import read_observations, stored_partitions
from climetrics.tables import read_table
from tests.helpers import assert_same_rows


def _files(path):
    out = []
    for root, _, names in os.walk(path):
        for n in names:
            p = os.path.join(root, n)
            out.append((os.path.relpath(p, path), os.path.getmtime(p)))
    return sorted(out)


def test_ingest_writes_partitioned_table_and_rerun_changes_nothing(spark, sf_dir, duck, scratch):
    target = f"{scratch}/obs"
    first = I.ingest(spark, sf_dir, target)
    assert first.loaded_partitions
    got = read_observations(spark, target)
    assert_same_rows(got.toPandas(), duck.execute(OBSERVATIONS_SQL).df())
    assert all("/span=" in p and "/dept_code=" in p for p, _ in _files(target) if p.endswith(".parquet") and not p.startswith("_"))
    before = _files(target)
    second = I.ingest(spark, sf_dir, target)
    assert second.loaded_partitions == []
    assert _files(target) == before


def test_registered_ingest_and_year_span(spark, sf_dir, duck):
    assert_same_rows(I.ingest_station_files(spark, sf_dir).toPandas(), duck.execute(OBSERVATIONS_SQL).df())
    got = I.ingest_year_span(spark, sf_dir).toPandas()
    assert_same_rows(got, duck.execute(observations_sql("full", 2024)).df())
    assert set(got.span) <= {"1950-2024"}


@pytest.mark.parametrize("name,sql", [
    ("ingest_status_report", I.INGEST_STATUS_SQL),
    ("quarantine_station_rows", I.QUARANTINE_SQL),
    ("resume_ingest_after_stop", I.RESUME_SQL),
    ("prune_superseded_spans", I.PRUNE_SQL),
    ("station_row_quality_report", I.QUALITY_SQL),
])
def test_jobs_match_sql(spark, sf_dir, duck, name, sql):
    assert_same_rows(getattr(I, name)(spark, sf_dir).toPandas(), duck.execute(sql).df())


@pytest.mark.parametrize("name,sql", [
    ("ingest_status_report", I.INGEST_STATUS_SQL),
    ("quarantine_station_rows", I.QUARANTINE_SQL),
    ("station_row_quality_report", I.QUALITY_SQL),
])
def test_jobs_on_odd_tables(spark, odd_dir, duck_odd, name, sql):
    assert_same_rows(getattr(I, name)(spark, odd_dir).toPandas(), duck_odd.execute(sql).df())


def test_status_flags_files_without_dates(spark, sf_dir):
    status = I.ingest_status_report(spark, sf_dir).toPandas()
    assert set(status.status) <= {"loaded", "missing", "no_date_column"}
    nodate = status[status.status == "no_date_column"]
    assert (nodate.rows_written == 0).all() and (nodate.rows_read > 0).all()


def test_resume_loads_only_pending(spark, sf_dir, scratch):
    listing = read_table(spark, sf_dir, "stored_files")
    target = f"{scratch}/obs"
    I.resume_ingest(spark, sf_dir, target, listing)
    pending = {(r.span, r.dept_code) for r in I.resume_ingest_after_stop(spark, sf_dir).collect()}
    loaded = set(stored_partitions(spark, target))
    assert loaded <= pending
    full = I.ingest_station_files(spark, sf_dir)
    expected = full.join(spark.createDataFrame(sorted(loaded), "span string, dept_code string"),
                         ["span", "dept_code"], "left_semi").select(*full.columns)
    assert_same_rows(read_observations(spark, target).toPandas(), expected.toPandas())


def test_quality_report_moves_short_lines(spark, sf_dir):
    """Lines are grouped by a short digest and the number of their file, not by the name of the file."""
    from tests.test_plans import plan

    exchanges = [block for block in plan(I.station_row_quality_report(spark, sf_dir)).split("\n\n") if ") Exchange" in block and "digest#" in block]
    assert exchanges and not any("source_file#" in block for block in exchanges)
