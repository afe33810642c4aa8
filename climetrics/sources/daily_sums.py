"""Sums and counts of each day, department and span, kept beside an observation table.

Sums can be added, so daily zone series are made from them without the station rows.
Each partition remembers the state of the observation partition that it was made
from: an update reads only partitions that have changed since, whichever job changed them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from climetrics.operators.aggregate import DAILY_MEANS, area_sums
from climetrics.operators.joins import join_on_keys
from climetrics.sources.store import partition_states, read_observations
from climetrics.sources.versions import Part, all_parts, read_parts, within_days, write_run

SUM_KEYS = ["span", "dept_code", "state"]
SUMS = T.StructType([
    T.StructField("obs_date", T.DateType()), T.StructField("region_name", T.StringType()), T.StructField("dept_name", T.StringType()),
    *[T.StructField(f"{m}_sum", T.DoubleType()) for m in DAILY_MEANS], *[T.StructField(f"{m}_count", T.LongType()) for m in DAILY_MEANS],
    *[T.StructField(key, T.StringType()) for key in SUM_KEYS],
])


class SumsUpdate(NamedTuple):
    """What a table of sums will consist of, and the parts in which that differs from what it is now."""
    parts: list[Part]
    changed: list[Part]


def prepare_sums(spark: SparkSession, table: str, path: str) -> SumsUpdate:
    """Sum the partitions of the observation ``table`` that have changed since the sums at ``path`` were published.

    The new sums are written, but not published: publish ``parts`` once everything made from them is stored.
    """
    states, stored = partition_states(spark, table), all_parts(spark, path)
    kept = [part for part in stored if states.get(part.keys[:2]) == part.keys[2]]
    missing = states.keys() - {part.keys[:2] for part in kept}
    written = []
    if missing:
        state = spark.createDataFrame([(*key, states[key]) for key in missing], "span string, dept_code string, state string")
        sums = area_sums(read_observations(spark, table, partitions=missing), keys=["span", "dept_code"])
        written = write_run(join_on_keys(sums, state, ["span", "dept_code"]).select(*SUMS.names).repartition(*SUM_KEYS),
                            path, SUM_KEYS, "obs_date")
    return SumsUpdate(kept + written, [part for part in stored if part not in kept] + written)


def read_sums(spark: SparkSession, path: str, parts: list[Part], start=None, end=None) -> DataFrame:
    """The sums in ``parts``, from those that may hold a day between ``start`` and ``end``."""
    return read_parts(spark, path, SUMS, within_days(parts, start, end))
