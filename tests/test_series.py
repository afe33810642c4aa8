"""Zone series jobs against reference SQL, plus roll-up laws and ordering."""

import pytest
from pyspark.sql import functions as F

from climetrics.operators.aggregate import climate_series, rollup, zone_days
from climetrics.plans import series as S
from climetrics.sources.stations import observations
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def obs(spark, sf_dir):
    return observations(spark, sf_dir).cache()


def test_daily_aggregates_match_sql(spark, sf_dir, duck, scratch):
    got = S.build_daily_aggregates(spark, sf_dir, store=f"{scratch}/daily")
    assert_same_rows(got.toPandas(), duck.execute(S.DAILY_AGGREGATES_SQL).df())


def test_daily_store_is_reused_only_when_complete(spark, obs, scratch):
    path = f"{scratch}/daily"
    first = S.materialize_daily(spark, obs, path)
    n = first.count()
    # A second call finds the completed write and reads it back unchanged.
    again = S.materialize_daily(spark, obs.limit(0), path)
    assert again.count() == n


def test_all_grains_match_sql(spark, sf_dir, duck):
    assert_same_rows(S.climate_series_all_grains(spark, sf_dir).toPandas(), duck.execute(S.CLIMATE_SERIES_SQL).df())


def test_rollup_matches_sql_and_series(spark, sf_dir, duck, scratch, obs):
    got = S.rollup_daily_series(spark, sf_dir, store=f"{scratch}/daily")
    assert_same_rows(got.toPandas(), duck.execute(S.ROLLUP_DAILY_SQL).df())
    direct = climate_series(obs, ["national", "region", "department"], ["month", "year"])
    assert_same_rows(got.toPandas(), direct.select(*got.columns).toPandas())


def test_monthly_rain_sums_to_annual(obs):
    s = climate_series(obs, ["region"], ["month", "year"])
    m = (s.where("grain = 'month'").groupBy("zone", F.trunc("period", "year").alias("period"))
         .agg(F.sum("precip_mm").alias("m")))
    y = s.where("grain = 'year'").select("zone", "period", F.col("precip_mm").alias("y"))
    bad = m.join(y, ["zone", "period"], "full").where(F.abs(F.col("m") - F.col("y")) > 1e-6)
    assert bad.count() == 0


def test_history_matches_sql_and_is_ordered(spark, sf_dir, duck):
    got = S.history_series(spark, sf_dir).toPandas()
    assert_same_rows(got, duck.execute(S.HISTORY_SERIES_SQL).df())
    keys = list(zip(got.level, got.period, got.zone.fillna("")))
    assert keys == sorted(keys)


def test_records_and_summary_match_sql(spark, sf_dir, duck):
    assert_same_rows(S.zone_period_records(spark, sf_dir).toPandas(), duck.execute(S.ZONE_RECORDS_SQL).df())
    assert_same_rows(S.zone_period_summary(spark, sf_dir).toPandas(), duck.execute(S.ZONE_SUMMARY_SQL).df())


def test_station_history_and_records_match_sql(spark, sf_dir, duck):
    assert_same_rows(S.station_raw_history(spark, sf_dir).toPandas(), duck.execute(S.STATION_HISTORY_SQL).df())
    assert_same_rows(S.station_period_records(spark, sf_dir).toPandas(), duck.execute(S.STATION_RECORDS_SQL).df())


def test_coverage_matches_sql(spark, sf_dir, duck):
    assert_same_rows(S.coverage_report(spark, sf_dir).toPandas(), duck.execute(S.COVERAGE_SQL).df())


def test_directories_match_sql(spark, sf_dir, duck):
    got = S.zone_directory(spark, sf_dir).toPandas()
    exp = duck.execute(S.ZONE_DIRECTORY_SQL).df()
    assert_same_rows(got, exp)
    assert list(zip(got.level, got.zone)) == sorted(zip(got.level, got.zone))
    assert_same_rows(S.station_directory(spark, sf_dir).toPandas(), duck.execute(S.STATION_DIRECTORY_SQL).df())
    assert_same_rows(S.repeated_station_days(spark, sf_dir).toPandas(), duck.execute(S.REPEATED_DAYS_SQL).df())


def test_odd_tables(spark, odd_dir, duck_odd):
    assert_same_rows(S.climate_series_all_grains(spark, odd_dir).toPandas(),
                     duck_odd.execute(S.CLIMATE_SERIES_SQL).df())
    assert_same_rows(S.repeated_station_days(spark, odd_dir).toPandas(), duck_odd.execute(S.REPEATED_DAYS_SQL).df())
    assert_same_rows(S.station_directory(spark, odd_dir).toPandas(), duck_odd.execute(S.STATION_DIRECTORY_SQL).df())


def test_two_stage_rule_on_built_rows(spark):
    # Observation rows made up for the test: two stations in one department on 2020-01-01.
    rows = [("ALPHA", "2020-01-01", 2.0, 0.0, 4.0, 10.0, "Ain", "ARA"),
            ("BRAVO", "2020-01-01", 4.0, 2.0, 8.0, 20.0, "Ain", "ARA"),
            ("ALPHA", "2020-01-02", 9.0, 5.0, 12.0, 3.0, "Ain", "ARA"),
            ("ALPHA", "2020-02-01", 6.0, 1.0, 11.0, None, "Ain", "ARA"),
            ("CHARLIE", "2020-01-01", 0.0, -4.0, 3.0, 6.0, "Isère", "ARA"),
            ("CHARLIE", "2020-01-02", None, None, None, 0.0, "Isère", "ARA")]
    obs = spark.createDataFrame(rows, "station string, d string, tm double, tn double, tx double, rr double, "
                                      "dept_name string, region_name string").withColumn("obs_date", F.to_date("d"))
    s = {(r.level, r.zone, r.grain, str(r.period)): r for r in climate_series(obs).collect()}
    jan = s[("department", "Ain", "month", "2020-01-01")]
    assert (jan.temp_mean, jan.temp_min, jan.temp_max, jan.precip_mm, jan.n_days) == (6.0, 3.0, 9.0, 18.0, 2)
    feb = s[("department", "Ain", "month", "2020-02-01")]
    assert (feb.temp_mean, feb.precip_mm, feb.n_days) == (6.0, 0.0, 1)
    isere = s[("department", "Isère", "month", "2020-01-01")]
    assert (isere.temp_mean, isere.precip_mm, isere.n_days) == (0.0, 6.0, 2)
    day = s[("department", "Ain", "day", "2020-01-01")]
    assert (day.temp_mean, day.temp_min, day.temp_max, day.precip_mm) == (3.0, 1.0, 6.0, 15.0)
    reg = s[("region", "ARA", "month", "2020-01-01")]
    assert (reg.temp_mean, reg.precip_mm) == (5.5, 13.5)
    days = zone_days(obs, ["department"])
    assert_same_rows(rollup(days, ["month"], rain_col="rain").toPandas(),
                     climate_series(obs, ["department"], ["month"]).toPandas())


def test_station_history_window_matches_sql(spark, sf_dir, duck):
    got = S.station_history_series(spark, sf_dir).toPandas()
    assert_same_rows(got, duck.execute(S.STATION_HISTORY_WINDOW_SQL).df())
    keys = list(zip(got.period, got.zone.fillna("")))
    assert keys == sorted(keys)


def test_select_metric(spark):
    from climetrics.operators.aggregate import select_metric

    s = spark.createDataFrame([("a", 1.0, 0.0, 2.0, 5.0)], "zone string, temp_mean double, temp_min double, "
                                                             "temp_max double, precip_mm double")
    assert select_metric(s, "temperature", "max").first().value == 2.0
    assert select_metric(s, "temperature", "bogus").first().value == 1.0
    row = select_metric(s, "temperature", "all").first()
    assert (row.value, row.low, row.high) == (1.0, 0.0, 2.0)
    assert select_metric(s, "precipitation").first().value == 5.0


def test_history_view_bundle(spark, obs):
    days = zone_days(obs)
    view = S.history_view(days, "1990-01-01", "2020-12-31", "year")
    view.check()
    assert view.trend is not None and view.trend.count() > 0
    assert view.records.where("grain = 'year'").count() > 0
    assert view.summary.count() == view.series.select("level", "zone").distinct().count()
    with pytest.raises(S.EmptySeriesError):
        S.history_view(days, "1800-01-01", "1800-12-31", "month").check()


def test_command_line_lists_every_registered_job():
    from climetrics.__main__ import jobs

    names = set(jobs())
    for name in ("climate_series_all_grains", "territory_snapshot", "warming_outlook", "trend_as_rendered",
                 "stream_daily_aggregates", "ingest_station_files", "refresh_recent_spans"):
        assert name in names
