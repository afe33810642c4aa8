"""Zone boundaries: one GeoJSON feature per row, geometry kept as opaque text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climetrics.tables import read_table

# Boundary layers and the zone level each serves.
LAYER_LEVELS = {"regions": "region", "departements": "department"}
BOUNDARY_COLUMNS = ["level", "zone", "zone_code", "geometry_type", "geometry"]


def layer_level(layer):
    expr = F.lit(None).cast("string")
    for name, level in LAYER_LEVELS.items():
        expr = F.when(layer == name, F.lit(level)).otherwise(expr)
    return expr


def zone_boundaries(features: DataFrame) -> DataFrame:
    """Boundary features as a zone table: level, name and code, geometry type, geometry."""
    return features.select(
        layer_level(F.col("layer")).alias("level"),
        F.col("properties.nom").alias("zone"),
        F.col("properties.code").alias("zone_code"),
        F.get_json_object("geometry", "$.type").alias("geometry_type"),
        "geometry",
    )


def load_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region and department boundaries of ``data_dir``."""
    return zone_boundaries(read_table(spark, data_dir, "boundaries"))


BOUNDARIES_SQL = """
SELECT CASE layer WHEN 'regions' THEN 'region' WHEN 'departements' THEN 'department' END AS level,
       properties.nom AS zone, properties.code AS zone_code,
       json_extract_string(geometry, '$.type') AS geometry_type, geometry
FROM boundaries
"""
