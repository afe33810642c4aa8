"""Landed daily station files: selection, cleaning and geography.

The raw rows keep every field as text. Cleaning stamps each row with the
department and span of the listed file it came from, parses the date and the
four measures, and adds department and region names. No row is dropped for a
bad value; only files that carry no date column at all are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climetrics.functions.parsing import date_text, parse_date, parse_decimal
from climetrics.operators.joins import is_small
from climetrics.sources.catalog import CORSICA_FILE_CODE, selected_resources_sql, select_station_resources
from climetrics.sources.geography import flatten_geography
from climetrics.tables import OBSERVATION_COLUMNS, read_table

# Name given to Corsica's station rows (file code 20) at department and region level.
CORSICA_NAME = "Corse"


def dated_files(raw: DataFrame) -> DataFrame:
    """Source files with at least one row carrying a date (either date column).

    A map-side partial aggregate: at most one row per file leaves each task.
    """
    return (raw.where(F.col("aaaammjj").isNotNull() | F.col("date").isNotNull())
            .select("source_file").distinct())


def selected_rows(raw: DataFrame, selected: DataFrame, skip_undated: bool = True) -> DataFrame:
    """Raw rows of the selected files, stamped with the file's department code and span.

    The selection (one row per listed file) is broadcast after its size is
    checked. The files that carry dates are found among the selected rows, so
    that set is no larger than the selection and is broadcast too.
    """
    sel = selected.select(F.col("url").alias("source_file"), "dept_code", "span")
    small = is_small(sel)
    rows = raw.join(F.broadcast(sel) if small else sel, "source_file", "inner")
    if skip_undated:
        dated = dated_files(rows)
        rows = rows.join(F.broadcast(dated) if small else dated, "source_file", "left_semi")
    return rows


def clean_rows(rows: DataFrame, geography: DataFrame, *further: str) -> DataFrame:
    """Typed observations from stamped raw rows, with department and region names, and ``further`` columns as they are."""
    obs_date = parse_date(date_text())
    typed = rows.select(
        F.col("nom_usuel").alias("station"),
        "num_poste",
        obs_date.alias("obs_date"),
        parse_decimal("tm").alias("tm"),
        parse_decimal("tn").alias("tn"),
        parse_decimal("tx").alias("tx"),
        parse_decimal("rr").alias("rr"),
        F.year(obs_date).alias("year"),
        F.month(obs_date).alias("month"),
        "dept_code", "span", "source_file", *further,
    )
    enriched = typed.join(geography, "dept_code", "left")
    corsica = F.col("dept_code") == CORSICA_FILE_CODE
    return enriched.select(
        *[F.when(corsica, F.lit(CORSICA_NAME)).otherwise(F.col(c)).alias(c)
          if c in ("dept_name", "region_name") else F.col(c)
          for c in [*OBSERVATION_COLUMNS, *further]]
    )


def file_places(selected: DataFrame, geography: DataFrame) -> DataFrame:
    """What all rows that :func:`clean_rows` makes of a file share, apart from its department code and span."""
    corsica = F.col("dept_code") == CORSICA_FILE_CODE
    return selected.where("url IS NOT NULL").join(geography, "dept_code", "left").select(
        F.col("url").alias("source_file"), F.when(corsica, F.lit(CORSICA_NAME)).otherwise(F.col("dept_name")).alias("dept_name"),
        "region_code", F.when(corsica, F.lit(CORSICA_NAME)).otherwise(F.col("region_name")).alias("region_name"))


def observations(spark: SparkSession, data_dir: str, mode: str = "full",
                 year: int | None = None) -> DataFrame:
    """Cleaned observations of every selected station file of ``data_dir`` (not stored)."""
    raw = read_table(spark, data_dir, "station_days")
    selected = select_station_resources(spark, data_dir, mode=mode, year=year)
    geo = flatten_geography(read_table(spark, data_dir, "departments"))
    return clean_rows(selected_rows(raw, selected), geo)


def dated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observations that have a day, in a single scan: such a row proves that its file carries dates."""
    selected = select_station_resources(spark, data_dir)
    geo = flatten_geography(read_table(spark, data_dir, "departments"))
    rows = selected_rows(read_table(spark, data_dir, "station_days"), selected, skip_undated=False)
    return clean_rows(rows, geo).where(F.col("obs_date").isNotNull())


_DECIMAL = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"


def _measure_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), {_DECIMAL}) THEN TRY_CAST(trim({c}) AS DOUBLE) END"


def parsed_date_sql(text: str) -> str:
    """Reference SQL for the date rule applied to the text expression ``text``."""
    t = f"trim({text})"
    return (f"coalesce(CASE WHEN regexp_full_match({t}, '[0-9]{{8}}') THEN CAST(try_strptime({t}, '%Y%m%d') AS DATE) "
            f"END, CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)")


def unreadable_sql(c: str) -> str:
    return f"coalesce(length(trim({c})) > 0 AND NOT regexp_full_match(trim({c}), {_DECIMAL}), false)"


def measure_sql(c: str) -> str:
    return _measure_sql(c)


def observations_sql(mode: str = "full", year: int | None = None) -> str:
    """Reference SQL for the cleaned observations of the selected files."""
    return f"""
WITH selected AS ({selected_resources_sql(mode, year)}),
dated AS (SELECT DISTINCT source_file FROM station_days WHERE aaaammjj IS NOT NULL OR date IS NOT NULL),
picked AS (
  SELECT s.*, sel.dept_code AS sel_code, sel.span AS sel_span, trim(coalesce(s.aaaammjj, s.date)) AS dt
  FROM station_days s JOIN selected sel ON s.source_file = sel.url
  WHERE s.source_file IN (SELECT source_file FROM dated)),
typed AS (
  SELECT nom_usuel AS station, num_poste,
         coalesce(CASE WHEN regexp_full_match(dt, '[0-9]{{8}}') THEN CAST(try_strptime(dt, '%Y%m%d') AS DATE) END,
                  CASE WHEN regexp_full_match(dt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                       THEN CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) END) AS obs_date,
         {_measure_sql('tm')} AS tm, {_measure_sql('tn')} AS tn,
         {_measure_sql('tx')} AS tx, {_measure_sql('rr')} AS rr,
         sel_code AS dept_code, sel_span AS span, source_file
  FROM picked)
SELECT t.station, t.num_poste, t.obs_date, t.tm, t.tn, t.tx, t.rr,
       CAST(year(t.obs_date) AS INTEGER) AS year, CAST(month(t.obs_date) AS INTEGER) AS month,
       t.dept_code,
       CASE WHEN t.dept_code = '20' THEN 'Corse' ELSE d.nom END AS dept_name,
       d.region.code AS region_code,
       CASE WHEN t.dept_code = '20' THEN 'Corse' ELSE d.region.nom END AS region_name,
       t.span, t.source_file
FROM typed t LEFT JOIN departments d ON t.dept_code = d.code
"""


OBSERVATIONS_SQL = observations_sql()
