"""Records: the extreme period of each zone and the extreme zone of each period.

Both are hash aggregates (partial aggregation runs map-side): the arg-max is a
``min_by`` over a struct whose later fields break ties, so no window sort over
a whole group is needed. Values are compared rounded to 9 decimals: sums of the
same readings added in another order differ in the last bit, and such noise
must not decide a tie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetrics.tables import METRICS

TIE_DECIMALS = 9


def tie_value(c="value"):
    """The value as compared for ranking: rounded so that summation noise is a tie."""
    return F.round(F.col(c) if isinstance(c, str) else c, TIE_DECIMALS)


def stack_metrics(df: DataFrame, keys: Sequence[str], metrics: Sequence[str] = METRICS,
                  carry: Sequence[str] = ()) -> DataFrame:
    """One row per key, carried column and metric, with the metric's value; NULL values dropped."""
    ids = list(keys) + list(carry)
    long = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        ids, list(metrics), "metric", "value")
    return long.where(F.col("value").isNotNull())


def period_records(series: DataFrame, keys: Sequence[str], metrics: Sequence[str] = METRICS) -> DataFrame:
    """Per key and metric: the period with the highest and with the lowest value.

    Missing values are ignored; ties go to the earliest period.
    """
    long = stack_metrics(series, keys, metrics, carry=["period"])
    return (long.groupBy(*keys, "metric")
            .agg(F.min_by("period", F.struct(-tie_value(), F.col("period"))).alias("max_period"),
                 F.max("value").alias("max_value"),
                 F.min_by("period", F.struct(tie_value(), F.col("period"))).alias("min_period"),
                 F.min("value").alias("min_value"))
            .select(*keys, "metric", "max_period", "max_value", "min_period", "min_value"))


def record_cards(series: DataFrame) -> DataFrame:
    """Three rows per level, zone, grain and metric: its highest, lowest and mean value ('max', 'min' and 'mean').

    Records carry their period and its date as shown: dd/MM/yyyy, MM/yyyy or
    yyyy by grain. Each period weighs the same in the mean; rain is summed instead.
    """
    keys = ["level", "zone", "grain", "metric"]
    by_metric = stack_metrics(series, keys[:3], carry=["period"]).groupBy(*keys).agg(
        F.min_by("period", F.struct(-tie_value(), F.col("period"))).alias("max_period"),
        F.min_by("period", F.struct(tie_value(), F.col("period"))).alias("min_period"),
        F.max("value").alias("max_value"), F.min("value").alias("min_value"),
        F.when(F.col("metric") == "precip_mm", F.sum("value")).otherwise(F.avg("value")).alias("mean_value"))
    cards = F.array(*[F.struct(F.lit(card).alias("card"), F.col(f"{card}_value").alias("value"), period.alias("period"))
                      for card, period in (("max", F.col("max_period")), ("min", F.col("min_period")),
                                           ("mean", F.lit(None).cast("date")))])
    label = (F.when(F.col("grain") == "day", F.date_format("period", "dd/MM/yyyy"))
             .when(F.col("grain") == "month", F.date_format("period", "MM/yyyy"))
             .otherwise(F.date_format("period", "yyyy")))
    return by_metric.select(*keys, F.inline(cards)).withColumn("date_label", label)


def zone_extremes(snapshot: DataFrame, keys: Sequence[str], metrics: Sequence[str] = METRICS,
                  zone_col: str = "zone", value_prefix: str = "") -> DataFrame:
    """Per key and metric: the zone with the highest and with the lowest value.

    Ties go to the smallest zone name in code-point order; a NULL zone loses
    every tie.
    """
    long = stack_metrics(snapshot, keys, metrics, carry=[zone_col])
    z = F.col(zone_col)
    return (long.groupBy(*keys, "metric")
            .agg(F.min_by(z, F.struct(-tie_value(), z.isNull(), z)).alias("max_zone"),
                 F.max("value").alias(f"max_{value_prefix}value"),
                 F.min_by(z, F.struct(tie_value(), z.isNull(), z)).alias("min_zone"),
                 F.min("value").alias(f"min_{value_prefix}value")))
