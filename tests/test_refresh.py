"""Refresh, daily merge and first load: laws checked against full rebuilds."""

import os

from pyspark.sql import functions as F

from climetrics.plans import refresh as R
from climetrics.plans.ingest import ingest
from climetrics.plans.series import daily_aggregates
from climetrics.sources.store import read_daily, read_observations, stored_partitions, write_observations
from climetrics.tables import SERIES_COLUMNS, read_table
from tests.helpers import assert_same_rows


def _files(path):
    out = []
    for root, _, names in os.walk(path):
        for n in names:
            p = os.path.join(root, n)
            out.append((os.path.relpath(p, path), os.path.getmtime(p)))
    return sorted(out)


def test_refresh_of_fresh_table_changes_nothing(spark, sf_dir, scratch):
    table = f"{scratch}/obs"
    ingest(spark, sf_dir, table)
    before = read_observations(spark, table).toPandas()
    result = R.refresh(spark, sf_dir, table)
    assert result.replaced and not result.retired
    assert_same_rows(read_observations(spark, table).toPandas(), before)
    R.refresh(spark, sf_dir, table)
    assert_same_rows(R.refresh_recent_spans(spark, sf_dir, table).toPandas(), before)


def _altered_inputs(spark, sf_dir, path):
    """A copy of the inputs whose recent files carry other readings and fewer rows (made up for the test)."""
    for t in ("resource_pages", "departments", "projection_rows", "boundaries", "stored_files"):
        read_table(spark, sf_dir, t).write.parquet(f"{path}/{t}.parquet")
    raw = read_table(spark, sf_dir, "station_days")
    recent = F.col("source_file").contains("2025-2026")
    altered = (raw.where(~recent | (F.xxhash64("num_poste", "aaaammjj", "date") % 3 != 0))
               .withColumn("tm", F.when(recent, F.lit("1.0")).otherwise(F.col("tm"))))
    altered.write.parquet(f"{path}/station_days.parquet")
    return path


def test_refresh_and_merge_equal_a_rebuild(spark, sf_dir, scratch):
    old_dir = _altered_inputs(spark, sf_dir, f"{scratch}/inputs")
    table, daily_path = f"{scratch}/obs", f"{scratch}/daily"
    ingest(spark, old_dir, table)
    # A stored one-year span that the recent two-year span covers: it must be retired by the refresh.
    recent = read_observations(spark, table).where("span = '2025-2026' AND year = 2025")
    code = recent.select("dept_code").first()["dept_code"]
    write_observations(recent.where(F.col("dept_code") == code).withColumn("span", F.lit("2025-2025")), table)
    assert ("2025-2025", code) in stored_partitions(spark, table)
    R.update_daily(spark, table, daily_path)
    result = R.refresh(spark, sf_dir, table)
    assert ("2025-2025", code) in result.retired
    assert ("2025-2025", code) not in stored_partitions(spark, table)
    # The refreshed table equals a load of the current inputs from scratch.
    rebuilt = f"{scratch}/rebuilt"
    ingest(spark, sf_dir, rebuilt)
    assert_same_rows(read_observations(spark, table).toPandas(), read_observations(spark, rebuilt).toPandas())
    R.update_daily(spark, table, daily_path)
    expected = daily_aggregates(read_observations(spark, rebuilt)).select(*SERIES_COLUMNS)
    assert_same_rows(read_daily(spark, daily_path).toPandas(), expected.toPandas())


def test_registered_upsert_equals_daily_rebuild(spark, sf_dir):
    from climetrics.plans.series import build_daily_aggregates

    assert_same_rows(R.upsert_daily_aggregates(spark, sf_dir).toPandas(),
                     build_daily_aggregates(spark, sf_dir).toPandas())


def test_initial_load_reuses_everything_on_second_run(spark, sf_dir, scratch):
    store = f"{scratch}/session"
    first = R.initial_data_load(spark, sf_dir, store).toPandas()
    files = _files(store)
    second = R.initial_data_load(spark, sf_dir, store).toPandas()
    assert _files(store) == files
    assert_same_rows(second, first)
    data = R.open_session_data(spark, sf_dir, store)
    assert data.scenario_means.count() > 0 and data.boundaries.count() > 0
