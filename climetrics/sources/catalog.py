"""The dataset listing: flattening its pages and choosing station files to load."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climetrics.functions.titles import is_station_title, title_dept_code, title_span
from climetrics.tables import read_table

# Corsica's two departments share one station file, listed under code 20.
CORSICA_FILE_CODE = "20"
CORSICA_DEPARTMENTS = ("2A", "2B")
# Oldest year a station file must reach to be loaded, and the first year of the recent spans.
FIRST_LOADED_YEAR = 1950
RECENT_SPAN_START = 2025

CATALOG_COLUMNS = ["resource_id", "title", "url", "dept_code", "span", "start_year", "end_year",
                   "is_station_file"]
SELECTED_COLUMNS = ["resource_id", "dept_code", "span", "start_year", "end_year", "url"]


def flatten_catalog(pages: DataFrame) -> DataFrame:
    """One row per distinct listed resource, with department code and span parsed from its title."""
    items = pages.select(F.inline("resources")).dropDuplicates(["id"])
    span = title_span("title")
    return items.select(
        F.col("id").alias("resource_id"),
        "title",
        "url",
        title_dept_code("title").alias("dept_code"),
        span.alias("span"),
        F.substring(span, 1, 4).cast("int").alias("start_year"),
        F.substring(span, 6, 4).cast("int").alias("end_year"),
        is_station_title("title").alias("is_station_file"),
    )


def load_resource_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flattened dataset listing of ``data_dir``."""
    return flatten_catalog(read_table(spark, data_dir, "resource_pages"))


def searched_file_code(code):
    """File code searched for a requested department: Corsica's departments search '20'."""
    up = F.upper(code)
    return F.when(up.isin(*CORSICA_DEPARTMENTS), F.lit(CORSICA_FILE_CODE)).otherwise(up)


def select_resources(catalog: DataFrame, codes: DataFrame | Iterable[str],
                     mode: str = "full", year: int | None = None) -> DataFrame:
    """Listed daily station files to load for the requested departments.

    ``codes`` is a list of department codes or a one-column DataFrame of them.
    Mode ``'light'`` keeps only spans starting in 2025 or later; ``year`` keeps
    only spans containing that year. Each kept resource appears once, however
    many requested codes lead to it.
    """
    if mode not in ("full", "light"):
        raise ValueError(f"unknown load mode {mode!r}")
    cond = (F.col("is_station_file") & F.col("span").isNotNull()
            & (F.col("end_year") >= FIRST_LOADED_YEAR))
    if mode == "light":
        cond = cond & (F.col("start_year") >= RECENT_SPAN_START)
    if year is not None:
        cond = cond & F.lit(int(year)).between(F.col("start_year"), F.col("end_year"))
    kept = catalog.where(cond)
    if isinstance(codes, DataFrame):
        searched = codes.select(searched_file_code(F.col(codes.columns[0])).alias("_code"))
        kept = kept.join(searched, F.upper(kept["dept_code"]) == searched["_code"], "left_semi")
    else:
        wanted = sorted({(CORSICA_FILE_CODE if str(c).upper() in CORSICA_DEPARTMENTS else str(c).upper())
                         for c in codes})
        kept = kept.where(F.upper("dept_code").isin(wanted))
    return kept.select(*SELECTED_COLUMNS)


def select_station_resources(spark: SparkSession, data_dir: str, mode: str = "full",
                             year: int | None = None, codes: Iterable[str] | None = None) -> DataFrame:
    """Station files to load; by default every department of the geography reference."""
    catalog = load_resource_catalog(spark, data_dir)
    if codes is None:
        codes = read_table(spark, data_dir, "departments").select("code")
    return select_resources(catalog, codes, mode=mode, year=year)


RESOURCE_CATALOG_SQL = r"""
SELECT resource_id, title, url, dept_code, span,
       CAST(substr(span, 1, 4) AS INTEGER) AS start_year,
       CAST(substr(span, 6, 4) AS INTEGER) AS end_year,
       is_station_file
FROM (
  SELECT DISTINCT r.id AS resource_id, r.title AS title, r.url AS url,
         CASE WHEN regexp_matches(r.title, '(?i)departement_([^_]*)_')
              THEN regexp_extract(r.title, '(?i)departement_([^_]*)_', 1) END AS dept_code,
         CASE WHEN regexp_matches(r.title, 'periode_([0-9]{4}-[0-9]{4})')
              THEN regexp_extract(r.title, 'periode_([0-9]{4}-[0-9]{4})', 1) END AS span,
         coalesce(contains(r.title, 'RR-T-Vent'), false) AS is_station_file
  FROM (SELECT unnest(resources) AS r FROM resource_pages)
)
"""


def selected_resources_sql(mode: str = "full", year: int | None = None) -> str:
    """Reference SQL for the station-file selection over every listed department."""
    extra = ""
    if mode == "light":
        extra += f" AND start_year >= {RECENT_SPAN_START}"
    if year is not None:
        extra += f" AND start_year <= {int(year)} AND {int(year)} <= end_year"
    return f"""
WITH catalog AS ({RESOURCE_CATALOG_SQL}),
searched AS (
  SELECT DISTINCT CASE WHEN upper(code) IN ('2A', '2B') THEN '20' ELSE upper(code) END AS code
  FROM departments)
SELECT resource_id, dept_code, span, start_year, end_year, url
FROM catalog
WHERE is_station_file AND span IS NOT NULL AND end_year >= {FIRST_LOADED_YEAR}{extra}
  AND upper(dept_code) IN (SELECT code FROM searched)
"""


SELECTED_RESOURCES_SQL = selected_resources_sql()
