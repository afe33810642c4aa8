"""Trend jobs: smoothed annual temperature trends and their confidence band, for every zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climetrics.operators.aggregate import DAILY_LEVELS, climate_series
from climetrics.operators.trend import loess_band, loess_trend, rendered_trend
from climetrics.session import materialize
from climetrics.sources.stations import dated_observations


def annual_zone_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year rows of the nation, every region and every department (small: zones x years), computed once."""
    return materialize(
        climate_series(dated_observations(spark, data_dir), DAILY_LEVELS, ["year"]).where(F.col("grain") == "year"))


def annual_trend_loess(spark: SparkSession, data_dir: str) -> DataFrame:
    """A smoothed trend line through each zone's annual temperatures."""
    return loess_trend(annual_zone_series(spark, data_dir))


def trend_confidence_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard error and 95% band around each zone's smoothed annual trend."""
    return loess_band(annual_zone_series(spark, data_dir))


def trend_as_rendered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The annual trend of every zone as the history chart renders it, with its interpolated surface.

    The local fit is evaluated at the vertices of a k-d tree over the years
    (value and slope) and blended by cubic Hermite interpolation in between;
    the band uses the traces of that interpolated operator.
    """
    return rendered_trend(annual_zone_series(spark, data_dir))


# Reference SQL (DuckDB).

def _trend_sql() -> str:
    from climetrics.plans.series import ZONE_SERIES_SQL

    pts = "\n  UNION ALL ".join(
        f"SELECT level, zone, '{m}' AS metric, CAST(period - DATE '1970-01-01' AS DOUBLE) AS x, {m} AS y "
        f"FROM s WHERE {m} IS NOT NULL" for m in ("temp_mean", "temp_min", "temp_max"))
    return f"""WITH s AS (SELECT * FROM ({ZONE_SERIES_SQL}) WHERE grain = 'year'),
pts AS ({pts}),
st AS (SELECT level, zone, metric, min(x) AS x_min, max(x) AS x_max, count(*) AS n FROM pts
       GROUP BY level, zone, metric HAVING count(*) >= 3),
grid AS (SELECT level, zone, metric, n, CAST(t.p AS INTEGER) AS point,
                x_min + (t.p - 1) * ((x_max - x_min) / 79.0) AS x0
         FROM st, range(1, 81) t(p)),
pairs AS (SELECT g.level, g.zone, g.metric, g.n, g.point, g.x0, p.x, p.y, abs(p.x - g.x0) AS d
          FROM grid g JOIN pts p ON g.level = p.level AND g.zone IS NOT DISTINCT FROM p.zone
                                AND g.metric = p.metric),
ranked AS (SELECT *, row_number() OVER (PARTITION BY level, zone, metric, point ORDER BY d, x) AS rk FROM pairs),
hh AS (SELECT *, max(CASE WHEN rk = floor(n * 0.75) THEN d END)
                   OVER (PARTITION BY level, zone, metric, point) AS h FROM ranked),
uw AS (SELECT level, zone, metric, point, x0, y, (x - x0) / h AS u,
              CASE WHEN abs((x - x0) / h) < 1 THEN pow(1 - pow(abs((x - x0) / h), 3), 3) ELSE 0.0 END AS w
       FROM hh),
m AS (SELECT level, zone, metric, point, x0,
             sum(w) AS s0, sum(w * u) AS s1, sum(w * u * u) AS s2, sum(w * pow(u, 3)) AS s3,
             sum(w * pow(u, 4)) AS s4, sum(w * y) AS t0, sum(w * u * y) AS t1, sum(w * u * u * y) AS t2,
             count(*) FILTER (WHERE w > 0) AS n_pos
      FROM uw GROUP BY level, zone, metric, point, x0),
dd AS (SELECT *, s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2) AS det,
              t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2) AS det0 FROM m)
SELECT level, zone, metric, point, x0 AS x_days, CASE WHEN n_pos >= 3 AND det <> 0 THEN det0 / det END AS fit
FROM dd"""


ANNUAL_TREND_SQL = _trend_sql()
