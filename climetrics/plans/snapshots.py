"""Snapshot jobs: territory comparisons for one period or for every month and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climetrics.operators import snapshot as SN
from climetrics.operators.aggregate import zone_days
from climetrics.session import materialize
from climetrics.sources.boundaries import load_boundaries
from climetrics.sources.stations import dated_observations


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_days(dated_observations(spark, data_dir), SN.SNAPSHOT_LEVELS)


def territory_snapshot(spark: SparkSession, data_dir: str, day: str = "2025-07-15", grain: str = "month") -> DataFrame:
    """All regions and all departments compared for the period of ``grain`` containing ``day``.

    Raises EmptySnapshotError when the period has no zone or no readings.
    """
    snap = materialize(SN.territory_snapshot(_days(spark, data_dir), SN.SNAPSHOT_LEVELS, day, grain, rain_col="rain"))
    SN.check_snapshot(snap)
    return snap.select(*SN.SNAPSHOT_COLUMNS)


def _all_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return SN.territory_rows(_days(spark, data_dir), ["month", "year"], rain_col="rain")


def snapshots_all_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The territory snapshot of every month and every year of the record, in one job."""
    return _all_periods(spark, data_dir).select(*SN.ALL_PERIODS_COLUMNS)


def snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The national figure of every snapshot: mean temperatures and summed rain over zones."""
    return SN.snapshot_summary(_all_periods(spark, data_dir))


def snapshot_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hottest, coldest, wettest and driest zone of every snapshot."""
    return SN.snapshot_extremes(_all_periods(spark, data_dir))


def snapshot_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every snapshot key: empty, all missing, or usable."""
    return SN.snapshot_guard(spark, _all_periods(spark, data_dir))


def snapshot_map_layer(spark: SparkSession, data_dir: str, day: str = "2025-07-15", grain: str = "month") -> DataFrame:
    """Snapshot values on the region and department boundaries, with a 0-1 colour position."""
    snap = territory_snapshot(spark, data_dir, day, grain)
    start, _ = SN.period_bounds(day, grain)
    return SN.map_layer(load_boundaries(spark, data_dir), snap, start).select(*SN.MAP_COLUMNS)


# Reference SQL (DuckDB).

def _snapshot_rows_sql(where: str, grains) -> str:
    from climetrics.plans.series import _grains_sql, _stage_one_sql

    return f"""{_stage_one_sql(("region", "department"))},
kept AS (SELECT * FROM d WHERE {where}),
r AS (SELECT level, zone, grain, period, avg(tm) AS temp_mean, avg(tn) AS temp_min, avg(tx) AS temp_max,
             coalesce(sum(rr), 0.0) AS precip_mm, count(*) AS n_days, count(rr) AS n_rain_days
      FROM ({_grains_sql("kept", grains)}) GROUP BY level, zone, grain, period),
sp AS (SELECT * FROM r WHERE NOT (level = 'department' AND zone IS NOT DISTINCT FROM 'Corse')
       UNION ALL
       SELECT level, n.name, grain, period, temp_mean, temp_min, temp_max, precip_mm, n_days, n_rain_days
       FROM r, (VALUES ('Corse-du-Sud'), ('Haute-Corse')) n(name)
       WHERE level = 'department' AND zone = 'Corse'),
snap AS (SELECT * FROM sp
         WHERE (zone IS NULL OR zone NOT IN ('Guadeloupe', 'Martinique', 'Guyane', 'La Réunion', 'Mayotte'))
           AND NOT (level = 'department' AND zone IS NULL))"""


TERRITORY_SNAPSHOT_SQL = f"""WITH {_snapshot_rows_sql("obs_date >= DATE '2025-07-01' AND obs_date < DATE '2025-08-01'",
                                                   ("month",))}
SELECT level, zone, period, temp_mean, temp_min, temp_max, precip_mm, n_days FROM snap
"""

_ALL = _snapshot_rows_sql("true", ("month", "year"))

SNAPSHOTS_ALL_SQL = f"""WITH {_ALL}
SELECT level, grain, period, zone, temp_mean, temp_min, temp_max, precip_mm, n_days FROM snap
"""

SNAPSHOT_SUMMARY_SQL = f"""WITH {_ALL}
SELECT level, grain, period, avg(temp_mean) AS temp_mean_value, avg(temp_min) AS temp_min_value,
       avg(temp_max) AS temp_max_value, sum(precip_mm) AS precip_value, avg(precip_mm) AS precip_zone_mean,
       count(*) AS n_zones
FROM snap GROUP BY level, grain, period
"""

SNAPSHOT_EXTREMES_SQL = f"""WITH {_ALL},
l AS (SELECT level, grain, period, zone, 'temp_mean' AS metric, temp_mean AS value FROM snap
      UNION ALL SELECT level, grain, period, zone, 'temp_min', temp_min FROM snap
      UNION ALL SELECT level, grain, period, zone, 'temp_max', temp_max FROM snap
      UNION ALL SELECT level, grain, period, zone, 'precip_mm', precip_mm FROM snap),
rk AS (SELECT *, row_number() OVER (PARTITION BY level, grain, period, metric
                                   ORDER BY round(value, 9) DESC, zone IS NULL, zone) AS hi,
               row_number() OVER (PARTITION BY level, grain, period, metric
                                   ORDER BY round(value, 9), zone IS NULL, zone) AS lo
      FROM l WHERE value IS NOT NULL)
SELECT level, grain, period, metric, max(CASE WHEN hi = 1 THEN zone END) AS max_zone, max(value) AS max_value,
       max(CASE WHEN lo = 1 THEN zone END) AS min_zone, min(value) AS min_value
FROM rk GROUP BY level, grain, period, metric
"""

SNAPSHOT_GUARD_SQL = f"""WITH {_ALL},
keys AS (SELECT l.level, g.grain, CAST(p.period AS DATE) AS period
         FROM (VALUES ('region'), ('department')) l(level),
              (SELECT 'month' AS grain, unnest(generate_series(DATE '1950-01-01', DATE '2026-01-01',
                                                               INTERVAL 1 MONTH)) AS period
               UNION ALL
               SELECT 'year', unnest(generate_series(DATE '1950-01-01', DATE '2026-01-01', INTERVAL 1 YEAR))) p,
              (SELECT 'month' AS grain UNION ALL SELECT 'year') g
         WHERE p.grain = g.grain),
c AS (SELECT level, grain, period, count(*) AS n_zones, count(temp_mean) AS n_temp,
             count(*) FILTER (WHERE n_rain_days > 0) AS n_rain FROM snap GROUP BY ALL),
j AS (SELECT k.level, k.grain, k.period, coalesce(c.n_zones, 0) AS n_zones, coalesce(c.n_temp, 0) AS n_temp,
             coalesce(c.n_rain, 0) AS n_rain
      FROM keys k LEFT JOIN c ON k.level = c.level AND k.grain = c.grain AND k.period = c.period)
SELECT *, CASE WHEN n_zones = 0 THEN 'no_rows' WHEN n_temp = 0 THEN 'all_missing' ELSE 'usable' END AS status_temp,
          CASE WHEN n_zones = 0 THEN 'no_rows' WHEN n_rain = 0 THEN 'all_missing' ELSE 'usable' END AS status_rain
FROM j
"""


def _map_sql() -> str:
    from climetrics.sources.boundaries import BOUNDARIES_SQL

    return f"""WITH {_snapshot_rows_sql("obs_date >= DATE '2025-07-01' AND obs_date < DATE '2025-08-01'", ("month",))},
b AS ({BOUNDARIES_SQL}),
j AS (SELECT b.level, b.zone, b.zone_code, DATE '2025-07-01' AS period, s.temp_mean, s.precip_mm,
             s.temp_mean AS value, b.geometry
      FROM b LEFT JOIN snap s ON b.level = s.level AND b.zone = s.zone),
w AS (SELECT *, min(value) OVER (PARTITION BY level) AS value_min, max(value) OVER (PARTITION BY level) AS value_max
      FROM j)
SELECT level, zone, zone_code, period, temp_mean, precip_mm, value, value_min, value_max,
       CASE WHEN value IS NULL THEN NULL WHEN value_min = value_max THEN 0.5
            ELSE (value - value_min) / (value_max - value_min) END AS scale_pos, geometry
FROM w
"""


SNAPSHOT_MAP_SQL = _map_sql()
