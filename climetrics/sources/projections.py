"""Gridded scenario rows: label audit and the per-scenario, per-year means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climetrics.functions.labels import horizon_year, scenario_label
from climetrics.tables import read_table

MEANS_COLUMNS = ["scenario", "year", "temp_mean", "temp_min", "temp_max"]
LABEL_COLUMNS = ["contexte", "periode", "n_rows", "scenario", "year", "status"]


def scenario_means(raw: DataFrame) -> DataFrame:
    """Mean temperatures per scenario and year over every raw row (repeats included).

    Grid points, positions and every other column are averaged away; rows with
    an unreadable horizon form one group with a NULL year.
    """
    labelled = raw.select(
        scenario_label("contexte").alias("scenario"),
        horizon_year("periode").alias("year"),
        "temp_moy", "temp_min", "temp_max",
    )
    return (labelled.groupBy("scenario", "year")
            .agg(F.avg("temp_moy").alias("temp_mean"),
                 F.avg("temp_min").alias("temp_min"),
                 F.avg("temp_max").alias("temp_max"))
            .select(*MEANS_COLUMNS))


def label_mapping(raw: DataFrame) -> DataFrame:
    """How each raw (label, horizon) pair maps to a scenario and a year."""
    pairs = raw.groupBy("contexte", "periode").agg(F.count(F.lit(1)).alias("n_rows"))
    year = horizon_year("periode")
    return pairs.select(
        "contexte", "periode", "n_rows",
        scenario_label("contexte").alias("scenario"),
        year.alias("year"),
        F.when(year.isNull(), "unknown_period").otherwise("ok").alias("status"),
    )


def projection_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "projection_rows")


SCENARIO_SQL = """CASE WHEN regexp_matches(contexte, '2.6') THEN 'rcp26'
            WHEN regexp_matches(contexte, '4.5') THEN 'rcp45'
            WHEN regexp_matches(contexte, '8.5') THEN 'rcp85'
            ELSE 'historique' END"""
YEAR_SQL = """CASE periode WHEN 'REF' THEN 2005 WHEN 'H1' THEN 2025 WHEN 'H2' THEN 2055 WHEN 'H3' THEN 2085
            ELSE CASE WHEN regexp_full_match(trim(periode), '[+-]?[0-9]+') THEN TRY_CAST(trim(periode) AS INTEGER) END
       END"""

PROJECTION_MEANS_SQL = f"""
SELECT scenario, year, avg(temp_moy) AS temp_mean, avg(temp_min) AS temp_min, avg(temp_max) AS temp_max
FROM (SELECT {SCENARIO_SQL} AS scenario, {YEAR_SQL} AS year, temp_moy, temp_min, temp_max
      FROM projection_rows)
GROUP BY scenario, year
"""

PROJECTION_LABELS_SQL = f"""
SELECT contexte, periode, n_rows, {SCENARIO_SQL} AS scenario, {YEAR_SQL} AS year,
       CASE WHEN ({YEAR_SQL}) IS NULL THEN 'unknown_period' ELSE 'ok' END AS status
FROM (SELECT contexte, periode, count(*) AS n_rows FROM projection_rows GROUP BY contexte, periode)
"""
