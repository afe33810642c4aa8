"""Observations stored by station, for histories of single stations.

The table is bucketed by station name: a filter on one name reads one bucket, and
sums per station need no shuffle. It complements the observation table, which is
partitioned by span and department.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from climetrics.session import folder_names
from climetrics.tables import OBSERVATION_COLUMNS, OBSERVATIONS

_FOLDER = "buckets-"


def _table_name(path: str) -> str:
    return f"station_archive_{hashlib.sha256(path.encode()).hexdigest()[:16]}"


def write_station_archive(obs: DataFrame, path: str, buckets: int | None = None) -> None:
    """Store observations by station at ``path``, which must not hold an archive yet.

    ``buckets`` is the number of files, by default that of the session's shuffle
    partitions; choose it so that a file holds some hundred megabytes. Each file is
    sorted by station and date by one task, which spills to disk where it must.
    """
    spark = obs.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if folder_names(spark, path):
        raise FileExistsError(f"{path} holds an archive already")
    (obs.select(*OBSERVATION_COLUMNS).repartition(buckets, "station")
     .write.bucketBy(buckets, "station").sortBy("station", "obs_date")
     .option("path", f"{path}/{_FOLDER}{buckets}").saveAsTable(_table_name(path)))


def read_station_archive(spark: SparkSession, path: str) -> DataFrame:
    """The observations at ``path``. Any session can read them: the table is registered in its catalog when needed."""
    name = _table_name(path)
    if not spark.catalog.tableExists(name):
        folder = next(f for f in folder_names(spark, path) if f.startswith(_FOLDER))
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in OBSERVATIONS.fields)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (station) SORTED BY (station, obs_date) "
                  f"INTO {int(folder.removeprefix(_FOLDER))} BUCKETS LOCATION '{path}/{folder}'")
    return spark.table(name)
