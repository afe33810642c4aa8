"""Property checks on generated observation rows: roll-up laws and independence from partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from climetrics.operators.aggregate import climate_series, rollup, zone_days
from tests.helpers import assert_same_rows

SCHEMA = ("station string, obs_date date, tm double, tn double, tx double, rr double, dept_name string, "
          "region_name string")

measure = st.one_of(st.none(), st.integers(-40, 160).map(lambda v: v / 4))
row = st.tuples(
    st.sampled_from(["ALPHA", "BRAVO", "CHARLIE", "ALPHA "]),
    st.dates(dt.date(1999, 11, 1), dt.date(2001, 2, 28)),
    measure, measure, measure, measure,
    st.sampled_from(["Ain", "Isère", None]),
    st.sampled_from(["ARA", None]),
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=60))
def test_rollup_of_daily_equals_direct_series(spark, rows):
    obs = spark.createDataFrame(rows, SCHEMA)
    direct = climate_series(obs, ["national", "region", "department", "station"], ["month", "year"])
    via_days = rollup(zone_days(obs, ["national", "region", "department", "station"]), ["month", "year"],
                      rain_col="rain")
    assert_same_rows(via_days.toPandas(), direct.toPandas())
    shuffled = climate_series(obs.repartition(7, "obs_date").union(obs.limit(0)))
    assert_same_rows(shuffled.toPandas(), climate_series(obs.coalesce(1)).toPandas())
    monthly = direct.where("grain = 'month'").groupBy("level", "zone", F.trunc("period", "year").alias("y")) \
        .agg(F.sum("precip_mm").alias("m"))
    yearly = direct.where("grain = 'year'").select("level", "zone", F.col("period").alias("y"),
                                                    F.col("precip_mm").alias("a"))
    joined = monthly.join(yearly, [monthly.level == yearly.level, monthly.zone.eqNullSafe(yearly.zone),
                                   monthly.y == yearly.y])
    assert joined.where(F.abs(F.col("m") - F.col("a")) > 1e-9).count() == 0
    assert joined.count() == yearly.count()
