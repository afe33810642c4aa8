"""Stored tables: the observation table and the daily zone series.

Both are versioned (see :mod:`climetrics.sources.versions`): readers see a load, a
refresh or a merge whole or not at all. Observations are partitioned by ``span`` and
``dept_code``, one folder per landed file's department and span, so a reload
replaces exactly the partitions it read. Rows are sorted by station and date inside
each task before writing, without a shuffle, which keeps Parquet row-group statistics
tight for station and date filters. The version also knows the first and last day
of each partition, so that a date range opens only those that have it.

A span that a wider one replaces is retired in the same step: it isn't read any
more, but counts as stored, so that it isn't loaded again.

A continuous load adds to partitions instead of replacing them, in small files that
:func:`compact_observations` merges. Rows without a date text wait in partitions of
their own (``dated=false``): they count once their file is known to carry dates.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climetrics.operators.joins import bounded
from climetrics.sources.versions import (Part, all_parts, latest_version, publish, read_parts, within_days, write_run)
from climetrics.tables import OBSERVATION_COLUMNS, OBSERVATIONS, SERIES_COLUMNS

OBSERVATION_KEYS = ["span", "dept_code", "dated"]
STORED_OBSERVATIONS = T.StructType(OBSERVATIONS.fields + [T.StructField("dated", T.BooleanType())])
# Long texts that readers don't filter by.
UNRANGED = ["source_file"]
FILE_BYTES = 128 << 20

DAILY_SCHEMA = T.StructType([
    T.StructField("level", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("period", T.DateType()),
    T.StructField("temp_mean", T.DoubleType()),
    T.StructField("temp_min", T.DoubleType()),
    T.StructField("temp_max", T.DoubleType()),
    T.StructField("precip_mm", T.DoubleType()),
    T.StructField("n_days", T.LongType()),
    T.StructField("rain_days", T.LongType()),
])
DAILY_COLUMNS = [f.name for f in DAILY_SCHEMA.fields]


def _partition(part: Part) -> tuple[str, str]:
    return part.keys[:2]


def _write_sorted(rows: DataFrame, path: str, run: str | None = None, places: DataFrame | None = None) -> list[Part]:
    """Write rows sorted by partition, station and day.

    A task holds its rows while it sorts them. With ``places`` (see ``sources.stations.file_places``), which
    has every file of ``rows``, only the number of the file is sorted along, and its long texts are looked up afterwards.
    """
    order = [*OBSERVATION_KEYS, "station", "obs_date"]
    known = [] if places is None else places.distinct().collect()  # no more than the listing
    if not known or len({row["source_file"] for row in known}) < len(known):
        return write_run(rows.select(*STORED_OBSERVATIONS.names).sortWithinPartitions(*order), path, OBSERVATION_KEYS, "obs_date", run, UNRANGED)
    numbered = rows.sparkSession.createDataFrame([(number, *row) for number, row in enumerate(known)],
                                                 T.StructType([T.StructField("number", T.IntegerType()), *places.schema.fields]))
    looked_up = [*places.columns, "year", "month"]
    files = numbered.select("number", F.col("source_file").alias("known_file"))
    by_number = numbered.agg(F.array_sort(F.collect_list(F.struct("*")))).scalar()
    ordered = (rows.join(bounded(files), F.expr("source_file = known_file"))
               .select("number", *[name for name in STORED_OBSERVATIONS.names if name not in looked_up]).sortWithinPartitions(*order))
    full = ordered.withColumns({name: F.get(by_number, F.col("number"))[name] for name in places.columns}
                               | {"year": F.year("obs_date"), "month": F.month("obs_date")})
    return write_run(full.select(*STORED_OBSERVATIONS.names), path, OBSERVATION_KEYS, "obs_date", run, UNRANGED)


def write_observations(obs: DataFrame, path: str, retired: Iterable[tuple[str, str]] = (),
                       places: DataFrame | None = None) -> list[tuple[str, str]]:
    """Store observations in place of the partitions (span, dept_code) that they have, and return these.

    The partitions in ``retired`` are retired in the same step, written ones included. With the ``places`` of their
    files (see ``sources.stations.file_places``) tasks need less memory.
    """
    written, retired = _write_sorted(obs.withColumn("dated", F.lit(True)), path, places=places), set(retired)
    replaced = {_partition(part) for part in written}
    kept = [part for part in all_parts(obs.sparkSession, path) if _partition(part) not in replaced]
    publish(obs.sparkSession, path, [part._replace(retired=part.retired or _partition(part) in retired) for part in kept + written])
    return sorted(replaced)


def append_observations(rows: DataFrame, path: str, run: str, places: DataFrame | None = None) -> None:
    """Add observations with the flag ``dated`` to their partitions. A ``run`` that has been added before changes nothing.

    ``places`` are as in :func:`write_observations`.
    """
    current = all_parts(rows.sparkSession, path)
    if not any(part.folder.startswith(f"run={run}/") for part in current):
        publish(rows.sparkSession, path, current + _write_sorted(rows, path, run, places))


def stored_partitions(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """(span, dept_code) of the partitions that readers see."""
    return sorted({_partition(part) for part in all_parts(spark, path) if not part.retired})


def partition_states(spark: SparkSession, path: str) -> dict[tuple[str, str], str]:
    """A short text for each partition with dated rows that readers see; it changes whenever the partition is written."""
    folders: dict[tuple[str, str], list[str]] = {}
    for part in all_parts(spark, path):
        if not part.retired:
            folders.setdefault(_partition(part), []).append(part.folder if part.first_day else "")
    return {key: hashlib.sha256("\n".join(sorted(names)).encode()).hexdigest()[:16] for key, names in folders.items() if any(names)}


def retired_partitions(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """Partitions that a wider span replaced."""
    return sorted({_partition(part) for part in all_parts(spark, path) if part.retired})


def retire_partitions(spark: SparkSession, path: str, keys: Iterable[tuple[str, str]]) -> None:
    """Hide the partitions ``keys`` from readers until they are written again."""
    keys, current = set(keys), all_parts(spark, path)
    if any(_partition(part) in keys and not part.retired for part in current):
        publish(spark, path, [part._replace(retired=part.retired or _partition(part) in keys) for part in current])


def read_observations(spark: SparkSession, path: str, start=None, end=None,
                      partitions: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """The observation table at ``path``.

    With ``start`` or ``end`` (inclusive dates) only the days between them are read, from
    the partitions that have such days; ``partitions`` names those (span, dept_code) to read.
    """
    parts = [part for part in all_parts(spark, path) if not part.retired]
    if partitions is not None:
        wanted = set(partitions)
        parts = [part for part in parts if _partition(part) in wanted]
    waiting = {_partition(part) for part in parts if part.keys[2] == "false"}
    in_range = within_days(parts, start, end)
    rows = read_parts(spark, path, STORED_OBSERVATIONS, in_range)
    if start is not None:
        rows = rows.where(F.col("obs_date") >= F.lit(dt.date.fromisoformat(str(start))))
    if end is not None:
        rows = rows.where(F.col("obs_date") <= F.lit(dt.date.fromisoformat(str(end))))
    if any(part.keys[2] == "false" for part in in_range):
        files = (read_parts(spark, path, STORED_OBSERVATIONS, [p for p in parts if _partition(p) in waiting and p.keys[2] == "true"])
                 .select(F.col("source_file").alias("dated_file")).distinct())
        settled = rows.where("NOT dated").join(files, F.expr("source_file = dated_file"), "left_semi")
        rows = rows.where("dated").unionByName(settled)
    return rows.select(*OBSERVATION_COLUMNS)


def compact_observations(spark: SparkSession, path: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the small files of each partition into files of about ``file_bytes``, without changing a row.

    Returns a row (span, dept_code, n_rows, files_before, files_after) for each partition that has
    dated rows. A partition is rewritten when rows were added since it was last written whole and it has
    more files than it needs. Rows that wait for their file's first date are left where they are.
    """
    groups: dict[tuple[str, str], list[Part]] = {}
    current = all_parts(spark, path)
    for part in current:
        if not part.retired and part.keys[2] == "true":
            groups.setdefault(_partition(part), []).append(part)
    slots = {key: math.ceil(sum(part.n_bytes for part in parts) / file_bytes) for key, parts in groups.items()
             if len({part.folder.partition("/")[0] for part in parts}) > 1}
    slots = {key: count for key, count in slots.items() if count < sum(part.n_files for part in groups[key])}
    after = {key: parts for key, parts in groups.items() if key not in slots}
    if slots:
        wanted = spark.createDataFrame([(*key, count) for key, count in slots.items()], "_span string, _code string, _slots int")
        rows = (read_parts(spark, path, STORED_OBSERVATIONS, [part for key in slots for part in groups[key]])
                .join(F.broadcast(wanted), F.expr("span <=> _span AND dept_code <=> _code"))
                .withColumn("_slot", F.pmod(F.xxhash64("station", "obs_date"), F.col("_slots")))
                .repartition(sum(slots.values()), "span", "dept_code", "_slot"))
        written = _write_sorted(rows, path)
        publish(spark, path, [part for part in current if part.keys[2] != "true" or part.retired or _partition(part) not in slots]
                + written)
        for part in written:
            after.setdefault(_partition(part), []).append(part)
    report = [(*key, sum(part.n_rows for part in after[key]), sum(part.n_files for part in parts),
               sum(part.n_files for part in after[key])) for key, parts in sorted(groups.items())]
    return spark.createDataFrame(report, "span string, dept_code string, n_rows long, files_before long, files_after long")


DAILY_STORED_SCHEMA = T.StructType(DAILY_SCHEMA.fields + [T.StructField("year", T.IntegerType())])


def has_daily(spark: SparkSession, path: str) -> bool:
    """Whether a daily zone series has been stored at ``path``."""
    return latest_version(spark, path) is not None


def write_daily(daily: DataFrame, path: str, replaced: Iterable[tuple[str, int]] | None = None) -> None:
    """Store a daily zone series partitioned by level, then by year.

    Without ``replaced`` it becomes the whole table. Otherwise it takes the place of
    these (level, year) partitions only, and those that it has no row of disappear.
    ``daily`` may be made from the table itself.
    """
    rows = (daily.select(*DAILY_COLUMNS, F.year("period").alias("year")).repartition("level", "year")
            .sortWithinPartitions("level", "year", "zone", "period"))
    written = write_run(rows, path, ["level", "year"], "period")
    kept = []
    if replaced is not None:
        gone = {(level, str(year)) for level, year in replaced}
        kept = [part for part in all_parts(daily.sparkSession, path) if part.keys not in gone]
    publish(daily.sparkSession, path, kept + written)


def read_daily(spark: SparkSession, path: str, internal: bool = False, start=None, end=None) -> DataFrame:
    """A stored daily zone series (``internal`` keeps the rain-day flag).

    With ``start`` and ``end`` (inclusive dates) only those days are read, from the
    years that have them.
    """
    rows = read_parts(spark, path, DAILY_STORED_SCHEMA, within_days(all_parts(spark, path), start, end))
    if start is not None:
        rows = rows.where(F.col("period") >= F.lit(dt.date.fromisoformat(str(start))))
    if end is not None:
        rows = rows.where(F.col("period") <= F.lit(dt.date.fromisoformat(str(end))))
    return rows.select(*(DAILY_COLUMNS if internal else SERIES_COLUMNS))


def write_small_table(df: DataFrame, path: str) -> None:
    """Store a small bounded table (scenario means, status rows) as a single file."""
    df.coalesce(1).write.mode("overwrite").parquet(path)
