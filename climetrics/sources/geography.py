"""The department reference: departments with their regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climetrics.tables import read_table

GEOGRAPHY_COLUMNS = ["dept_code", "dept_name", "region_code", "region_name"]


def flatten_geography(departments: DataFrame) -> DataFrame:
    """One row per department with its region code and name, copied unchanged."""
    return departments.select(
        F.col("code").alias("dept_code"),
        F.col("nom").alias("dept_name"),
        F.col("region.code").alias("region_code"),
        F.col("region.nom").alias("region_name"),
    )


def load_geography_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flattened department reference of ``data_dir``."""
    return flatten_geography(read_table(spark, data_dir, "departments"))


GEOGRAPHY_SQL = """
SELECT code AS dept_code, nom AS dept_name, region.code AS region_code, region.nom AS region_name
FROM departments
"""
