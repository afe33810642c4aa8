"""Partitioned tables that change in one step.

Each write goes to a new ``run=<name>`` folder below the table, partitioned as usual.
Readers don't list these folders: they follow the table's latest version, a small
list of partition folders with their size and range of days. A write becomes
visible when a version that names it is committed. Until then, and if the job
stops half-way, readers see the table as it was.

Folders that no version names any more are left for the owner of the storage to
remove, once no reader needs them. One job changes a table at a time: of two that
commit the same version, the second fails.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climetrics.session import folder_names, write_completed

VERSIONS = "_versions"


class Part(NamedTuple):
    """One partition of one run: its folder below the table, partition values and statistics.

    ``retired`` parts aren't read; they tell that the partition was stored and has been replaced.
    """
    folder: str
    keys: tuple[str, ...]
    n_rows: int
    n_files: int
    n_bytes: int
    first_day: dt.date | None
    last_day: dt.date | None
    retired: bool = False


PARTS = T.StructType([
    T.StructField("folder", T.StringType()), T.StructField("keys", T.ArrayType(T.StringType())),
    T.StructField("n_rows", T.LongType()), T.StructField("n_files", T.LongType()), T.StructField("n_bytes", T.LongType()),
    T.StructField("first_day", T.DateType()), T.StructField("last_day", T.DateType()), T.StructField("retired", T.BooleanType()),
])


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """Number of the last committed version (``before`` another one); None where there is none."""
    for name in sorted(folder_names(spark, f"{path}/{VERSIONS}"), reverse=True):
        if (before is None or int(name) < before) and write_completed(spark, f"{path}/{VERSIONS}/{name}"):
            return int(name)
    return None


def all_parts(spark: SparkSession, path: str, version: int | None = None) -> list[Part]:
    """The parts of a version (by default the latest), retired ones included."""
    version = latest_version(spark, path) if version is None else version
    if version is None:
        return []
    rows = spark.read.schema(PARTS).parquet(f"{path}/{VERSIONS}/{version:08d}").collect()
    return sorted((Part(**row.asDict() | {"keys": tuple(row["keys"])}) for row in rows), key=lambda part: part.folder)


def publish(spark: SparkSession, path: str, parts: Iterable[Part]) -> None:
    """Commit ``parts`` as the table's next version."""
    numbers = [int(name) for name in folder_names(spark, f"{path}/{VERSIONS}")]
    (spark.createDataFrame([tuple(part) for part in parts], PARTS).coalesce(1)
     .write.mode("error").parquet(f"{path}/{VERSIONS}/{max(numbers, default=0) + 1:08d}"))


def write_run(rows: DataFrame, path: str, keys: Sequence[str], day: str, run: str | None = None,
              unranged: Sequence[str] = ()) -> list[Part]:
    """Write ``rows`` partitioned by ``keys`` in a folder of their own, and return the parts. No reader sees them yet.

    A ``run`` that is named, such as a micro-batch, replaces what an earlier attempt of it wrote. Of the columns
    ``unranged`` the files don't keep the smallest and largest value, which takes long to find for long texts.
    """
    folder = f"run={run or uuid.uuid4().hex}"
    (rows.write.mode("overwrite" if run else "error").option("partitionOverwriteMode", "static")
     .options(**{f"parquet.column.statistics.enabled#{name}": "false" for name in unranged})
     .partitionBy(*keys).parquet(f"{path}/{folder}"))
    written = rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/{folder}")
    files = (written.groupBy(F.col("_metadata.file_path").alias("file"), *keys)
             .agg(F.count(F.lit(1)).alias("n_rows"), F.max("_metadata.file_size").alias("n_bytes"),
                  F.min(day).alias("first_day"), F.max(day).alias("last_day")))
    below = F.regexp_extract("file", f"/{folder}/(.*)/[^/]+$", 1)  # once a file, not once a row
    parts = (files.groupBy(below.alias("folder"), *[F.col(key).cast("string").alias(key) for key in keys])
             .agg(F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_files"), F.sum("n_bytes").alias("n_bytes"),
                  F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")))
    return [Part(f"{folder}/{row['folder']}", tuple(row[key] for key in keys), row["n_rows"],
                 row["n_files"], row["n_bytes"], row["first_day"], row["last_day"]) for row in parts.collect()]


def read_parts(spark: SparkSession, path: str, schema: T.StructType, parts: Iterable[Part]) -> DataFrame:
    """The rows of these parts that aren't retired."""
    folders = [f"{path}/{part.folder}" for part in parts if not part.retired]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.names)


def within_days(parts: Iterable[Part], start=None, end=None) -> list[Part]:
    """The parts that may hold a day between ``start`` and ``end`` (inclusive; None: no limit)."""
    low, high = (None if day is None else dt.date.fromisoformat(str(day)) for day in (start, end))
    return [part for part in parts if low is None and high is None or part.first_day is not None
            and (low is None or part.last_day >= low) and (high is None or part.first_day <= high)]
