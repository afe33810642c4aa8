"""Snapshot jobs against reference SQL, plus Corsica, overseas and guard cases on built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from climetrics.operators import snapshot as SN
from climetrics.plans import snapshots as P
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("name,sql", [
    ("territory_snapshot", P.TERRITORY_SNAPSHOT_SQL),
    ("snapshots_all_periods", P.SNAPSHOTS_ALL_SQL),
    ("snapshot_summary", P.SNAPSHOT_SUMMARY_SQL),
    ("snapshot_extremes", P.SNAPSHOT_EXTREMES_SQL),
    ("snapshot_guard", P.SNAPSHOT_GUARD_SQL),
    ("snapshot_map_layer", P.SNAPSHOT_MAP_SQL),
])
def test_jobs_match_sql(spark, sf_dir, duck, name, sql):
    assert_same_rows(getattr(P, name)(spark, sf_dir).toPandas(), duck.execute(sql).df())


def test_odd_tables(spark, odd_dir, duck_odd):
    assert_same_rows(P.snapshots_all_periods(spark, odd_dir).toPandas(), duck_odd.execute(P.SNAPSHOTS_ALL_SQL).df())
    assert_same_rows(P.snapshot_extremes(spark, odd_dir).toPandas(), duck_odd.execute(P.SNAPSHOT_EXTREMES_SQL).df())


@pytest.fixture
def days(spark):
    # Daily department rows made up for the test.
    rows = [("department", "Ain", "2020-01-01", 3.0, 10.0), ("department", "Ain", "2020-01-02", 9.0, 3.0),
            ("department", "Isère", "2020-01-01", 0.0, 6.0), ("department", "Isère", "2020-01-02", None, 0.0),
            ("department", "Corse", "2020-01-01", 10.0, 4.0), ("department", "Guadeloupe", "2020-01-01", 26.0, 5.0),
            ("department", None, "2020-01-01", 5.0, 1.0), ("region", None, "2020-01-01", 5.0, 1.0)]
    return spark.createDataFrame(rows, "level string, zone string, d string, temp_mean double, precip_mm double") \
        .select("level", "zone", F.to_date("d").alias("period"), "temp_mean", F.col("temp_mean").alias("temp_min"),
                F.col("temp_mean").alias("temp_max"), "precip_mm")


def test_corsica_split_and_overseas(days):
    snap = SN.territory_snapshot(days, "department", "2020-01-15", "month")
    got = {r.zone: (r.temp_mean, r.precip_mm, r.n_days) for r in snap.collect()}
    assert got == {"Ain": (6.0, 13.0, 2), "Isère": (0.0, 6.0, 2), "Corse-du-Sud": (10.0, 4.0, 1),
                   "Haute-Corse": (10.0, 4.0, 1)}
    summary = SN.snapshot_summary(snap, ["level", "period"]).first()
    assert (summary.temp_mean_value, summary.precip_value, summary.precip_zone_mean) == (6.5, 27.0, 6.75)
    ext = {r.metric: r for r in SN.snapshot_extremes(snap, ["level", "period"]).collect()}
    assert (ext["temp_mean"].max_zone, ext["temp_mean"].min_zone) == ("Corse-du-Sud", "Isère")
    regions = SN.territory_snapshot(days, "region", "2020-01-15", "month").collect()
    assert [r.zone for r in regions] == [None]


def test_guard_statuses(spark, days):
    snap = SN.territory_rows(days, ["month", "year"])
    guard = SN.snapshot_guard(spark, snap, dt.date(2019, 12, 1), dt.date(2020, 1, 1))
    got = {(r.level, r.grain, r.period): (r.n_zones, r.status_temp, r.status_rain) for r in guard.collect()}
    assert got[("department", "month", dt.date(2020, 1, 1))] == (4, "usable", "usable")
    assert got[("department", "month", dt.date(2019, 12, 1))] == (0, "no_rows", "no_rows")
    view = SN.snapshot_view(days, spark.createDataFrame([], "level string, zone string, zone_code string, "
                                                            "geometry string"), "department", "2019-12-05")
    with pytest.raises(SN.EmptySnapshotError):
        view.check()


def test_map_scale(spark, days):
    snap = SN.territory_snapshot(days, "department", "2020-01-15", "month")
    # Boundary features made up for the test; Paris has no data.
    b = spark.createDataFrame([("department", "Ain", "01", "{}"), ("department", "Isère", "38", "{}"),
                               ("department", "Paris", "75", "{}")],
                              "level string, zone string, zone_code string, geometry string")
    layer = {r.zone: r.scale_pos for r in SN.map_layer(b, snap, dt.date(2020, 1, 1)).collect()}
    assert layer == {"Ain": 1.0, "Isère": 0.0, "Paris": None}
