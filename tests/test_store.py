"""The stored observation table: versions, date ranges, small files and republished files. All readings are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from climetrics.plans import refresh as R
from climetrics.plans.ingest import ingest
from climetrics.sources import store
from climetrics.sources.versions import latest_version
from climetrics.tables import OBSERVATIONS, SCHEMAS, read_table
from tests.helpers import assert_same_rows
from tests.test_span_changes import _days, _inputs


def _observations(spark, rows):
    """Observations (department code, span, day, tm)."""
    full = [{"station": f"POSTE {code}", "num_poste": f"{code}000001", "obs_date": dt.date.fromisoformat(day), "tm": tm,
             "year": int(day[:4]), "dept_code": code, "span": span, "source_file": f"{code}-{span}"} for code, span, day, tm in rows]
    return spark.createDataFrame([tuple(row.get(name) for name in OBSERVATIONS.names) for row in full], OBSERVATIONS)


@pytest.fixture
def batched(spark, scratch):
    """A table that three micro-batches have filled, with a repeated line."""
    rows = [(code, "2025-2026", f"2025-01-{day:02d}", float(day)) for code in ("01", "33") for day in range(1, 10)]
    for batch in range(3):
        own = _observations(spark, rows[batch::3] + rows[:1]).repartition(2).withColumn("dated", F.lit(True))
        store.append_observations(own, f"{scratch}/obs", f"batch-{batch}")
        store.append_observations(own, f"{scratch}/obs", f"batch-{batch}")  # a replayed batch
    return f"{scratch}/obs"


def test_compaction_merges_files_once_and_keeps_rows(spark, batched):
    before = store.read_observations(spark, batched).toPandas()
    assert len(before) == 21
    report = store.compact_observations(spark, batched).toPandas()
    assert (report.files_before >= 3).all() and (report.files_after == 1).all() and report.n_rows.sum() == 21
    assert_same_rows(store.read_observations(spark, batched).toPandas(), before)
    version = latest_version(spark, batched)
    again = store.compact_observations(spark, batched).toPandas()
    assert latest_version(spark, batched) == version and (again.files_before == again.files_after).all()


def test_rewrite_that_stops_half_way_loses_nothing(spark, batched, monkeypatch):
    before = store.read_observations(spark, batched).toPandas()

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(store, "publish", stopped)
        for change in (store.compact_observations, lambda s, path: store.write_observations(_observations(s, [("01", "2025-2026", "2025-01-01", 0.0)]), path)):
            with pytest.raises(KeyboardInterrupt):
                change(spark, batched)
            assert_same_rows(store.read_observations(spark, batched).toPandas(), before)
    store.compact_observations(spark, batched)
    assert_same_rows(store.read_observations(spark, batched).toPandas(), before)


def test_date_range_opens_only_partitions_that_have_it(spark, scratch):
    """One row of the old span is dated outside it and must be found."""
    rows = [("01", "1950-2024", "1990-05-01", 1.0), ("01", "1950-2024", "2025-03-01", 2.0), ("33", "1950-2024", "1991-05-01", 3.0),
            ("33", "2025-2026", "2025-04-01", 4.0)]
    store.write_observations(_observations(spark, rows), f"{scratch}/obs")
    recent = store.read_observations(spark, f"{scratch}/obs", start="2025-01-01", end="2025-12-31")
    assert sorted(row["tm"] for row in recent.collect()) == [2.0, 4.0]
    opened = {tuple(part.partition("=")[2] for part in name.split("/") if part.startswith(("span=", "dept_code="))) for name in recent.inputFiles()}
    assert opened == {("1950-2024", "01"), ("2025-2026", "33")}
    assert store.read_observations(spark, f"{scratch}/obs", end="1900-01-01").count() == 0


def test_daily_merge_that_stops_leaves_the_old_table(spark, scratch, monkeypatch):
    obs = _observations(spark, [("01", "2025-2026", "2025-01-01", 1.0), ("01", "2025-2026", "2026-01-01", 2.0)])
    path = f"{scratch}/daily"
    R.materialize_daily(spark, obs, path)
    before = store.read_daily(spark, path).toPandas()
    with monkeypatch.context() as patch:
        patch.setattr(store, "publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.write_daily(store.read_daily(spark, path, internal=True).limit(0), path, replaced=[("national", 2025)])
    assert_same_rows(store.read_daily(spark, path).toPandas(), before)
    store.write_daily(store.read_daily(spark, path, internal=True).limit(0), path, replaced=[("national", 2025)])
    assert_same_rows(store.read_daily(spark, path).toPandas(), before[(before.level != "national") | (before.period.astype(str) > "2025-12-31")])


def test_republished_files_replace_what_can_be_read(spark, small_dir, scratch):
    """01 was published again, 02 too but without a date column, 20 before it was stored; 33 has no publication time."""
    old = {(code, "1950-2024"): [("20230105", 1.0)] for code in ("01", "02", "20", "33")}
    new = {(code, "1950-2024"): [("20230105" if code != "02" else None, 2.0)] for code in ("01", "02", "20", "33")}
    data = _inputs(spark, small_dir, f"{scratch}/b", new)
    times = {"01": dt.datetime(2026, 1, 2), "02": dt.datetime(2026, 1, 2), "20": dt.datetime(2026, 1, 1)}
    page = read_table(spark, data, "resource_pages").first().asDict(recursive=True)
    for resource in page["resources"]:
        resource["last_modified"] = times.get(resource["id"][:2])
    changed = f"{scratch}/c"
    spark.createDataFrame([page], SCHEMAS["resource_pages"]).write.parquet(f"{changed}/resource_pages.parquet")
    spark.createDataFrame([(f"meteo_{code}_1950-2024.parquet", 9, dt.datetime(2026, 1, 1)) for code in ("01", "02", "2A", "33")],
                          SCHEMAS["stored_files"]).write.parquet(f"{changed}/stored_files.parquet")
    for name in ("station_days", "departments"):
        read_table(spark, data, name).write.parquet(f"{changed}/{name}.parquet")
    table = f"{scratch}/obs"
    ingest(spark, _inputs(spark, small_dir, f"{scratch}/a", old), table)
    report = {row["dept_code"]: (row["status"], row["rows_written"]) for row in R.reload_republished_files(spark, changed, table).collect()}
    assert report == {"01": ("loaded", 1), "02": ("no_date_column", 0)}
    assert [tm for _, _, tm in _days(spark, table)] == [2.0, 1.0, 1.0, 1.0]
    assert store.read_daily(spark, f"{table}-daily").where("level = 'national'").first()["temp_mean"] == 1.25


def test_sorting_leaves_long_texts_out(spark, small_dir, scratch, monkeypatch):
    """With the places of their files, rows are stored as before, but only the file's number is sorted along."""
    from climetrics.sources import stations, store
    from climetrics.sources.catalog import select_station_resources
    from climetrics.sources.geography import flatten_geography
    from climetrics.tables import read_table
    from tests.test_plans import plan

    plans, write = [], store.write_run
    monkeypatch.setattr(store, "write_run", lambda rows, *more: (plans.append(plan(rows)), write(rows, *more))[1])
    rows = stations.observations(spark, small_dir)
    places = stations.file_places(select_station_resources(spark, small_dir), flatten_geography(read_table(spark, small_dir, "departments")))
    store.write_observations(rows, f"{scratch}/narrow", places=places)
    sort = next(block for block in plans[0].split("\n\n") if ") Sort" in block and "obs_date#" in block)
    assert "number#" in sort and "source_file#" not in sort and "region_name#" not in sort
    found = store.read_observations(spark, f"{scratch}/narrow")
    assert found.exceptAll(rows).isEmpty() and rows.exceptAll(found).isEmpty()


def test_files_tell_the_range_of_stations_and_days_only_where_it_helps(spark, scratch):
    import glob

    import pyarrow.parquet as pq

    store.write_observations(_observations(spark, [("01", "2025-2026", "2025-01-01", 1.0), ("01", "2025-2026", "2025-01-02", 2.0)]), f"{scratch}/obs")
    names = glob.glob(f"{scratch}/obs/run=*/**/*.parquet", recursive=True)
    assert names
    for name in names:
        group = pq.ParquetFile(name).metadata.row_group(0)
        ranged = {group.column(n).path_in_schema for n in range(group.num_columns)
                  if group.column(n).statistics is not None and group.column(n).statistics.has_min_max}
        assert {"station", "obs_date"} <= ranged and "source_file" not in ranged
