"""Projection jobs: scenario means, calibration, corrected curves, warming and trajectories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climetrics.operators import calibration as C
from climetrics.operators.aggregate import DAILY_LEVELS, climate_series
from climetrics.operators.local_zones import ZONE, align_local_means, local_means
from climetrics.session import materialize, new_work_dir
from climetrics.sources.boundaries import load_boundaries
from climetrics.sources.projections import SCENARIO_SQL, YEAR_SQL, label_mapping, projection_rows, scenario_means
from climetrics.sources.stations import dated_observations
from climetrics.sources.store import write_small_table


def load_projection_means(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Reduce the raw scenario rows to mean temperatures per scenario and year, stored as a small table."""
    target = target or new_work_dir(spark, "scenario-means")
    means = scenario_means(projection_rows(spark, data_dir))
    write_small_table(means, target)
    return spark.read.schema(means.schema).parquet(target)


def projection_label_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw scenario label and horizon maps to a scenario and a year."""
    return label_mapping(projection_rows(spark, data_dir))


def annual_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed annual temperatures of the nation, every region and every department."""
    return C.annual_rows(climate_series(dated_observations(spark, data_dir), DAILY_LEVELS, ["year"]))


def _inputs(spark: SparkSession, data_dir: str):
    # Both are small (zones x years, scenarios x years) and read by several branches.
    annual = materialize(annual_series(spark, data_dir))
    means = materialize(scenario_means(projection_rows(spark, data_dir)))
    return annual, means, C.zone_calibration(annual, means)


def zone_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone: observed baseline, climate normal and model offset."""
    return _inputs(spark, data_dir)[2].select(*C.CALIBRATION_COLUMNS)


def projection_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-corrected scenario temperatures for every zone."""
    _, means, cal = _inputs(spark, data_dir)
    return C.bias_correct(cal, means).select(*C.CORRECTED_COLUMNS)


def warming_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected warming per zone and emission scenario, with its class."""
    _, means, cal = _inputs(spark, data_dir)
    return C.warming_outlook(cal, means).select(*C.OUTLOOK_COLUMNS)


def projection_trajectory(spark: SparkSession, data_dir: str, scenario: str = "rcp45") -> DataFrame:
    """Observed and corrected projected temperatures per zone, with ``scenario`` flagged."""
    annual, means, cal = _inputs(spark, data_dir)
    return C.trajectory(annual, C.bias_correct(cal, means), cal, scenario)


def observed_anomaly_vs_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each observed year's mean temperature against the zone's climate normal."""
    annual, _, cal = _inputs(spark, data_dir)
    return C.anomalies(annual, cal)


def warming_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per level and scenario, the zones with the most and the least projected warming."""
    _, means, cal = _inputs(spark, data_dir)
    return C.warming_extremes(C.warming_outlook(cal, means))


def local_projections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenario temperatures of each region and department from the grid points inside it, aligned with its observed history."""
    zones = load_boundaries(spark, data_dir).select(*ZONE, "geometry")
    means = materialize(local_means(projection_rows(spark, data_dir), zones))
    calibration = C.zone_calibration(annual_series(spark, data_dir), means)
    return align_local_means(means, calibration)


# Reference SQL (DuckDB).

def _calibration_sql() -> str:
    from climetrics.plans.series import ZONE_SERIES_SQL
    from climetrics.sources.projections import PROJECTION_MEANS_SQL

    return f"""annual AS (SELECT level, zone, CAST(year(period) AS INTEGER) AS year, temp_mean, temp_min, temp_max
           FROM ({ZONE_SERIES_SQL}) WHERE grain = 'year'),
means AS ({PROJECTION_MEANS_SQL}),
z AS (SELECT level, zone,
             coalesce(avg(CASE WHEN year BETWEEN 1976 AND 2005 THEN temp_mean END), avg(temp_mean)) AS baseline,
             avg(CASE WHEN year BETWEEN 1991 AND 2020 THEN temp_mean END) AS n_window
      FROM annual GROUP BY level, zone),
cal AS (SELECT level, zone, baseline, coalesce(n_window, baseline) AS normal,
               baseline - (SELECT avg(temp_mean) FROM means WHERE year = 2005) AS bias_offset FROM z),
corrected AS (SELECT c.level, c.zone, m.scenario, m.year, m.temp_mean + c.bias_offset AS temp_mean,
                     m.temp_min + c.bias_offset AS temp_min, m.temp_max + c.bias_offset AS temp_max
              FROM cal c, means m WHERE m.year IS NOT NULL),
last AS (SELECT max(year) AS last_year FROM means),
outlook AS (SELECT c.level, c.zone, s.scenario, (SELECT last_year FROM last) AS last_year, c.normal,
                   (m.temp_mean + c.bias_offset) - c.normal AS delta
            FROM cal c CROSS JOIN (VALUES ('rcp26'), ('rcp45'), ('rcp85')) s(scenario)
            LEFT JOIN means m ON m.scenario = s.scenario AND m.year = (SELECT last_year FROM last)),
classed AS (SELECT *, CASE WHEN delta IS NULL THEN NULL WHEN delta > 4 THEN 'high'
                           WHEN delta > 2 THEN 'medium' ELSE 'low' END AS warming_class FROM outlook)"""


ZONE_CALIBRATION_SQL = f"WITH {_calibration_sql()}\nSELECT level, zone, baseline, normal, bias_offset FROM cal"
PROJECTION_CALIBRATION_SQL = f"WITH {_calibration_sql()}\nSELECT * FROM corrected"
WARMING_OUTLOOK_SQL = f"WITH {_calibration_sql()}\nSELECT * FROM classed"
PROJECTION_TRAJECTORY_SQL = f"""WITH {_calibration_sql()}
SELECT a.level, a.zone, 'observed' AS source, CAST(NULL AS VARCHAR) AS scenario, a.year, a.temp_mean, a.temp_min,
       a.temp_max, false AS is_selected
FROM annual a WHERE EXISTS (SELECT 1 FROM cal c WHERE c.level = a.level AND c.zone IS NOT DISTINCT FROM a.zone)
UNION ALL
SELECT level, zone, 'projected', scenario, year, temp_mean, temp_min, temp_max, coalesce(scenario = 'rcp45', false)
FROM corrected
"""
OBSERVED_ANOMALY_SQL = f"""WITH {_calibration_sql()}
SELECT a.level, a.zone, a.year, a.temp_mean, c.normal, a.temp_mean - c.normal AS anomaly
FROM annual a JOIN cal c ON a.level = c.level AND a.zone IS NOT DISTINCT FROM c.zone
"""
WARMING_EXTREMES_SQL = f"""WITH {_calibration_sql()},
r AS (SELECT *, row_number() OVER (PARTITION BY level, scenario ORDER BY round(delta, 9) DESC, zone IS NULL, zone)
                 AS hi,
               row_number() OVER (PARTITION BY level, scenario ORDER BY round(delta, 9), zone IS NULL, zone) AS lo
      FROM classed WHERE delta IS NOT NULL)
SELECT level, scenario, max(CASE WHEN hi = 1 THEN zone END) AS max_zone, max(delta) AS max_delta,
       max(CASE WHEN lo = 1 THEN zone END) AS min_zone, min(delta) AS min_delta,
       count(*) FILTER (WHERE warming_class = 'high') AS n_high,
       count(*) FILTER (WHERE warming_class = 'medium') AS n_medium,
       count(*) FILTER (WHERE warming_class = 'low') AS n_low
FROM r GROUP BY level, scenario
"""

# Each point against every edge of every boundary.
LOCAL_PROJECTIONS_SQL = f"""WITH {_calibration_sql()},
zone AS (SELECT DISTINCT CASE layer WHEN 'regions' THEN 'region' ELSE 'department' END AS level, properties.nom AS zone,
                properties.code AS zone_code, geometry FROM boundaries),
poly AS (SELECT level, zone, zone_code, unnest(CASE json_extract_string(geometry, '$.type')
           WHEN 'Polygon' THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
           WHEN 'MultiPolygon' THEN CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]) END) AS rings FROM zone),
ring AS (SELECT * EXCLUDE (rings), unnest(rings) AS r FROM (SELECT *, row_number() OVER () AS polygon FROM poly)),
edge AS (SELECT * EXCLUDE (r, i), r[i][1] AS x1, r[i][2] AS y1, r[i % len(r) + 1][1] AS x2, r[i % len(r) + 1][2] AS y2
         FROM (SELECT *, unnest(range(1, len(r) + 1)) AS i FROM ring)),
hit AS (SELECT longitude, latitude, level, zone, zone_code, polygon FROM (SELECT DISTINCT longitude, latitude FROM projection_rows), edge
        WHERE (y1 > latitude) <> (y2 > latitude) AND longitude < x1 + (latitude - y1) / (y2 - y1) * (x2 - x1)
        GROUP BY ALL HAVING count(*) % 2 = 1),
held AS (SELECT DISTINCT longitude, latitude, level, zone, zone_code FROM hit),
m AS (SELECT h.level, h.zone, h.zone_code, p.scenario, p.year, count(DISTINCT point_id) AS n_points,
             avg(temp_moy) AS t, avg(temp_min) AS lo, avg(temp_max) AS hi
      FROM (SELECT *, {SCENARIO_SQL} AS scenario, {YEAR_SQL} AS year FROM projection_rows) p JOIN held h USING (longitude, latitude)
      WHERE p.year IS NOT NULL GROUP BY ALL),
ref AS (SELECT level, zone, zone_code, avg(t) FILTER (year = 2005) AS t FROM m GROUP BY ALL),
shift AS (SELECT r.level, r.zone, r.zone_code, z.baseline - r.t AS bias_offset FROM ref r LEFT JOIN z ON z.level = r.level
          AND z.zone = CASE WHEN r.level = 'department' AND r.zone IN ('Corse-du-Sud', 'Haute-Corse') THEN 'Corse' ELSE r.zone END)
SELECT m.level, m.zone, m.zone_code, scenario, year, n_points, t AS model_mean, bias_offset, t + bias_offset AS temp_mean,
       lo + bias_offset AS temp_min, hi + bias_offset AS temp_max
FROM m JOIN shift s ON s.level = m.level AND s.zone IS NOT DISTINCT FROM m.zone AND s.zone_code IS NOT DISTINCT FROM m.zone_code
"""
