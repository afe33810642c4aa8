"""Published monthly and yearly zone figures, release by release.

A release becomes visible in one step once it is complete (see
:mod:`climetrics.sources.versions`); earlier releases stay readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climetrics.sources.versions import all_parts, latest_version, publish, read_parts, write_run
from climetrics.tables import GRAIN_SERIES_COLUMNS, METRICS

FIGURES = T.StructType([
    T.StructField("level", T.StringType()), T.StructField("zone", T.StringType()), T.StructField("grain", T.StringType()),
    T.StructField("period", T.DateType()), *[T.StructField(m, T.DoubleType()) for m in METRICS], T.StructField("n_days", T.LongType()),
])
KEYS = ["level", "zone", "grain", "period"]
# Differences up to this share of the old value (of 1 where that is smaller) come from summing in another order.
TOLERANCE = 1e-9


def publish_figures(figures: DataFrame, path: str) -> None:
    """Publish zone figures as the next release at ``path``."""
    rows = figures.select(*GRAIN_SERIES_COLUMNS).repartition("level", "grain")
    publish(figures.sparkSession, path, write_run(rows, path, ["level", "grain"], "period"))


def read_figures(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The figures of a release, by default the latest."""
    return read_parts(spark, path, FIGURES, all_parts(spark, path, version))


def figure_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every figure that was added, removed or changed, with its old and new values.

    Both sides are grouped by key instead of joined, so that a NULL zone meets itself.
    """
    values = [*METRICS, "n_days"]
    both = (before.select(*KEYS, F.struct(*values).alias("before"), F.lit(None).alias("after"))
            .unionByName(after.select(*KEYS, F.lit(None).alias("before"), F.struct(*values).alias("after"))))
    rows = both.groupBy(*KEYS).agg(F.max("before").alias("before"), F.max("after").alias("after"))

    def differs(name):
        old, new = F.col(f"before.{name}"), F.col(f"after.{name}")
        apart = F.abs(new - old) > TOLERANCE * F.greatest(F.lit(1.0), F.abs(old))
        return (old.isNull() != new.isNull()) | F.coalesce(apart, F.lit(False))

    changed = differs(values[0])
    for name in values[1:]:
        changed = changed | differs(name)
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").when(changed, "changed")
    pairs = [F.col(f"{side}.{name}").alias(f"{name}_{side}") for name in values for side in ("before", "after")]
    return rows.select(*KEYS, change.alias("change"), *pairs).where("change IS NOT NULL")


def latest_changes(spark: SparkSession, path: str) -> DataFrame:
    """What the latest release changed in the one before it; all its figures are added where it is the first."""
    latest = latest_version(spark, path)
    if latest is None:
        raise FileNotFoundError(f"no release at {path}")
    previous = latest_version(spark, path, before=latest)
    before = spark.createDataFrame([], FIGURES) if previous is None else read_figures(spark, path, previous)
    return figure_changes(before, read_figures(spark, path, latest))
