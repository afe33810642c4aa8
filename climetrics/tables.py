"""Schemas of the input tables, and a reader that applies them.

Every input is read with a declared schema: nothing is inferred, columns are
selected by name, and extra columns in the files are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of a landed daily station file, every field kept as text.
STATION_DAY_COLUMNS = [
    "source_file", "num_poste", "nom_usuel", "lat", "lon", "alti", "aaaammjj", "date",
    "rr", "qrr", "tn", "qtn", "htn", "tx", "qtx", "htx", "tm", "qtm", "tntxm", "qtntxm",
    "ffm", "qffm", "fxy", "qfxy", "dxy", "qdxy", "hxy",
]

_ZONE_REF = T.StructType([T.StructField("code", T.StringType()), T.StructField("nom", T.StringType())])

RESOURCE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("filesize", T.LongType()),
    T.StructField("last_modified", T.TimestampNTZType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "station_days": T.StructType([T.StructField(c, T.StringType()) for c in STATION_DAY_COLUMNS]),
    "projection_rows": T.StructType([
        T.StructField("point_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("contexte", T.StringType()),
        T.StructField("periode", T.StringType()),
        T.StructField("temp_moy", T.DoubleType()),
        T.StructField("temp_min", T.DoubleType()),
        T.StructField("temp_max", T.DoubleType()),
    ]),
    "departments": T.StructType([
        T.StructField("code", T.StringType()),
        T.StructField("nom", T.StringType()),
        T.StructField("region", _ZONE_REF),
    ]),
    "boundaries": T.StructType([
        T.StructField("layer", T.StringType()),
        T.StructField("properties", _ZONE_REF),
        T.StructField("geometry", T.StringType()),
    ]),
    "resource_pages": T.StructType([
        T.StructField("page", T.LongType()),
        T.StructField("page_size", T.LongType()),
        T.StructField("dataset_id", T.StringType()),
        T.StructField("resources", T.ArrayType(RESOURCE)),
    ]),
    "stored_files": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]),
}

# The typed observation table written by the load.
OBSERVATIONS = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("num_poste", T.StringType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("tm", T.DoubleType()),
    T.StructField("tn", T.DoubleType()),
    T.StructField("tx", T.DoubleType()),
    T.StructField("rr", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("dept_code", T.StringType()),
    T.StructField("dept_name", T.StringType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("span", T.StringType()),
    T.StructField("source_file", T.StringType()),
])
OBSERVATION_COLUMNS = [f.name for f in OBSERVATIONS.fields]

# A zone series: one row per level, zone and period.
SERIES_COLUMNS = ["level", "zone", "period", "temp_mean", "temp_min", "temp_max", "precip_mm", "n_days"]
GRAIN_SERIES_COLUMNS = ["level", "zone", "grain", "period", "temp_mean", "temp_min", "temp_max",
                        "precip_mm", "n_days"]
METRICS = ["temp_mean", "temp_min", "temp_max", "precip_mm"]
TEMPERATURES = ["temp_mean", "temp_min", "temp_max"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
