"""Projection jobs against reference SQL, plus the calibration rules on built rows."""

import pytest
from pyspark.sql import functions as F

from climetrics.operators import calibration as C
from climetrics.plans import projections as P
from climetrics.sources.projections import PROJECTION_MEANS_SQL, scenario_means
from tests.helpers import assert_same_rows


def test_means_are_stored_and_match_sql(spark, sf_dir, duck, scratch):
    got = P.load_projection_means(spark, sf_dir, target=f"{scratch}/means")
    assert_same_rows(got.toPandas(), duck.execute(PROJECTION_MEANS_SQL).df())


@pytest.mark.parametrize("name,sql", [
    ("zone_calibration", P.ZONE_CALIBRATION_SQL),
    ("projection_calibration", P.PROJECTION_CALIBRATION_SQL),
    ("warming_outlook", P.WARMING_OUTLOOK_SQL),
    ("projection_trajectory", P.PROJECTION_TRAJECTORY_SQL),
    ("observed_anomaly_vs_normal", P.OBSERVED_ANOMALY_SQL),
    ("warming_extremes", P.WARMING_EXTREMES_SQL),
])
def test_jobs_match_sql(spark, sf_dir, duck, name, sql):
    assert_same_rows(getattr(P, name)(spark, sf_dir).toPandas(), duck.execute(sql).df())


def test_calibration_fallbacks_and_thresholds(spark):
    # Scenario rows and annual history made up for the test.
    raw = spark.createDataFrame(
        [("Historique", "REF", 9.0, 5.0, 13.0), ("Historique", "REF", 11.0, 7.0, 15.0),
         ("RCP2.6", "H3", 13.0, 9.0, 17.0), ("RCP4.5", "H1", 11.0, 7.0, 15.0), ("RCP4_5", "H3", 15.0, 11.0, 19.0),
         ("RCP8.5", "H2", 13.0, 9.0, 17.0), ("RCP8.5", "2070", 14.0, 10.0, 18.0),
         ("RCP8.5", "H3", 16.0, 12.0, 20.0)],
        "contexte string, periode string, temp_moy double, temp_min double, temp_max double")
    means = scenario_means(raw)
    assert means.count() == 7
    annual = spark.createDataFrame(
        [("department", "A", 1980, 11.0), ("department", "A", 2000, 13.0), ("department", "A", 2010, 13.0),
         ("department", "B", 2022, 14.0), ("department", "B", 2023, 16.0),
         ("department", "C", 1980, 8.0), ("department", "C", 2023, 12.0)],
        "level string, zone string, year int, temp_mean double")
    cal = {r.zone: r for r in C.zone_calibration(annual, means).collect()}
    assert (cal["A"].baseline, cal["A"].normal, cal["A"].bias_offset) == (12.0, 13.0, 2.0)
    assert (cal["B"].baseline, cal["B"].normal, cal["B"].bias_offset) == (15.0, 15.0, 5.0)
    assert (cal["C"].baseline, cal["C"].normal, cal["C"].bias_offset) == (8.0, 8.0, -2.0)
    out = {(r.zone, r.scenario): r for r in C.warming_outlook(C.zone_calibration(annual, means), means).collect()}
    assert {r.last_year for r in out.values()} == {2085}
    assert [(out[("A", s)].delta, out[("A", s)].warming_class) for s in ("rcp26", "rcp45", "rcp85")] == \
        [(2.0, "low"), (4.0, "medium"), (5.0, "high")]
    assert [out[("B", s)].warming_class for s in ("rcp26", "rcp45", "rcp85")] == ["medium", "high", "high"]
    corrected = C.bias_correct(C.zone_calibration(annual, means), means)
    at_ref = corrected.where((F.col("year") == 2005)).collect()
    assert {r.zone: r.temp_mean for r in at_ref} == {"A": 12.0, "B": 15.0, "C": 8.0}


def test_missing_reference_year_gives_null_offset(spark):
    means = spark.createDataFrame([("rcp45", 2085, 15.0, 11.0, 19.0)],
                                  "scenario string, year int, temp_mean double, temp_min double, temp_max double")
    annual = spark.createDataFrame([("region", "A", 1980, 11.0)], "level string, zone string, year int, temp_mean double")
    row = C.zone_calibration(annual, means).first()
    assert row.bias_offset is None
    out = C.warming_outlook(C.zone_calibration(annual, means), means).collect()
    assert all(r.delta is None and r.warming_class is None for r in out)


@pytest.mark.parametrize("name,sql", [
    ("zone_calibration", P.ZONE_CALIBRATION_SQL),
    ("projection_trajectory", P.PROJECTION_TRAJECTORY_SQL),
    ("observed_anomaly_vs_normal", P.OBSERVED_ANOMALY_SQL),
])
def test_jobs_on_odd_tables(spark, odd_dir, duck_odd, name, sql):
    assert_same_rows(getattr(P, name)(spark, odd_dir).toPandas(), duck_odd.execute(sql).df())


def test_projection_view_for_one_zone(spark, sf_dir):
    annual, means, cal = P._inputs(spark, sf_dir)
    zone = cal.where("level = 'region' AND zone IS NOT NULL").orderBy("zone").first().zone
    view = C.projection_view(annual, means, "region", zone, "rcp45")
    assert {r.zone for r in view.calibration.collect()} == {zone}
    assert view.outlook.count() == 3
    flagged = view.trajectory.where("is_selected").select("scenario").distinct().collect()
    assert [r.scenario for r in flagged] == ["rcp45"]
