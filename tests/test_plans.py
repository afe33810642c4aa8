"""Physical plans: filters reach the scan, dimensions are broadcast, Python runs only where needed."""

import contextlib
import io

import pytest

from climetrics.operators import snapshot as SN
from climetrics.operators.aggregate import climate_series
from climetrics.operators.neighbours import neighbour_shifts
from climetrics.operators.trend import loess_band, loess_trend
from climetrics.plans.series import materialize_daily
from climetrics.sources.stations import dated_observations
from climetrics.sources.store import read_daily


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def obs(spark, small_dir):
    return dated_observations(spark, small_dir)


def test_snapshot_on_stored_daily_prunes_and_pushes_down(spark, obs, scratch):
    path = f"{scratch}/daily"
    materialize_daily(spark, obs, path)
    days = read_daily(spark, path, internal=True, start="2025-07-01", end="2025-07-31")
    snapshot = SN.territory_snapshot(days, ["region", "department"], "2025-07-15", "month")
    text = plan(snapshot)
    assert days.inputFiles() and all("/year=2025/" in name for name in days.inputFiles())
    assert "PushedFilters: [IsNotNull(period), GreaterThanOrEqual(period,2025-07-01)" in text
    assert "level" in text.split("PartitionFilters:")[1].split("\n")[0]


def test_station_rows_meet_only_broadcast_joins(obs):
    text = plan(obs)
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text and "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_one_parse_of_station_rows_per_series_job(obs):
    text = plan(climate_series(obs))
    station_scans = [block for block in text.split("\n\n") if "Scan parquet" in block and "station_days" in block]
    assert len(station_scans) == 1
    assert "Union" not in text


def test_neighbours_never_meet_reading_by_reading(spark, obs):
    """A row for each reading and neighbour would grow with the square of the stations."""
    positions = spark.createDataFrame([("1", 45.0, 5.0)], "num_poste string, lat double, lon double")
    text = plan(neighbour_shifts(obs.select("num_poste", "obs_date", "tm"), positions))
    assert "neighbour#" not in text
    assert text.index("collect_list") and text.count("FlatMapGroupsInArrow") == 2


def test_python_runs_only_in_the_band(spark):
    import datetime as dt
    rows = [("department", "Z", dt.date(1950 + i, 1, 1), float(i), float(i), float(i)) for i in range(10)]
    s = spark.createDataFrame(rows, "level string, zone string, period date, temp_mean double, temp_min double, "
                                    "temp_max double")
    python_nodes = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
    trend_plan = plan(loess_trend(s))
    assert not any(node in trend_plan for node in python_nodes)
    assert "FlatMapGroupsInPandas" in plan(loess_band(s))
