"""Territory snapshots: all regions or all departments compared for one period.

Snapshots roll the daily zone series up by the rules of the series (mean of
daily temperatures, sum of daily rain). At department level Corsica's station
rows, held once under zone 'Corse', are shown as two full copies, one per
Corsican department (values are not halved); overseas zones are left out.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climetrics.operators.aggregate import rollup
from climetrics.operators.records import zone_extremes
from climetrics.tables import METRICS

SNAPSHOT_LEVELS = ("region", "department")
# Overseas zones, dropped from snapshots (compared exactly).
OVERSEAS_ZONES = ("Guadeloupe", "Martinique", "Guyane", "La Réunion", "Mayotte")
# Corsica's station rows and the two departments they are shown under.
CORSICA_ZONE = "Corse"
CORSICA_DEPARTMENT_NAMES = ("Corse-du-Sud", "Haute-Corse")

SNAPSHOT_COLUMNS = ["level", "zone", "period", "temp_mean", "temp_min", "temp_max", "precip_mm", "n_days"]
ALL_PERIODS_COLUMNS = ["level", "grain", "period", "zone", "temp_mean", "temp_min", "temp_max", "precip_mm",
                       "n_days"]
MAP_COLUMNS = ["level", "zone", "zone_code", "period", "temp_mean", "precip_mm", "value", "value_min",
               "value_max", "scale_pos", "geometry"]


def period_bounds(day, grain: str) -> tuple[dt.date, dt.date]:
    """First day of the period of ``grain`` containing ``day``, and the first day after it."""
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    if grain == "day":
        return d, d + dt.timedelta(days=1)
    if grain == "month":
        start = d.replace(day=1)
        return start, (start.replace(year=start.year + 1, month=1) if start.month == 12
                       else start.replace(month=start.month + 1))
    if grain == "year":
        return dt.date(d.year, 1, 1), dt.date(d.year + 1, 1, 1)
    raise ValueError(f"unknown grain {grain!r}")


def split_corsica(df: DataFrame) -> DataFrame:
    """Replace every department row of zone 'Corse' by one full copy per Corsican department."""
    z = F.col("zone")
    names = F.when((F.col("level") == "department") & (z == CORSICA_ZONE),
                   F.array(*[F.lit(n) for n in CORSICA_DEPARTMENT_NAMES])).otherwise(F.array(z))
    return df.select(*[c for c in df.columns if c != "zone"], F.explode(names).alias("zone"))


def exclude_zones(df: DataFrame, zones: Sequence[str] = OVERSEAS_ZONES) -> DataFrame:
    """Drop the listed zones; a NULL zone is kept (it is not in the list)."""
    return df.where(~F.coalesce(F.col("zone").isin(*zones), F.lit(False)))


def territory_rows(days: DataFrame, grains: Sequence[str], rain_col: str = "precip_mm") -> DataFrame:
    """Snapshot rows of every region and department for every period of ``grains``.

    Carries ``n_rain_days``, the days of the period with a rain value.
    """
    rows = rollup(days.where(F.col("level").isin(*SNAPSHOT_LEVELS)), grains, rain_col=rain_col,
                  count_rain_days=True)
    rows = exclude_zones(split_corsica(rows))
    return rows.where(~((F.col("level") == "department") & F.col("zone").isNull()))


def territory_snapshot(days: DataFrame, level: str | Sequence[str], day, grain: str = "month",
                       rain_col: str = "precip_mm") -> DataFrame:
    """All zones of ``level`` (one level or several, in one pass) for the period of ``grain`` containing ``day``.

    The period is a half-open range of date literals, so on a stored daily
    table the filter prunes Parquet row groups.
    """
    levels = [level] if isinstance(level, str) else list(level)
    bad = [lv for lv in levels if lv not in SNAPSHOT_LEVELS]
    if bad or not levels:
        raise ValueError(f"snapshots compare regions or departments, not {bad or levels!r}")
    start, end = period_bounds(day, grain)
    kept = days.where(F.col("level").isin(*levels) & (F.col("period") >= F.lit(start))
                      & (F.col("period") < F.lit(end)))
    return territory_rows(kept, [grain], rain_col)


def snapshot_summary(snap: DataFrame, keys: Sequence[str] = ("level", "grain", "period")) -> DataFrame:
    """The figure shown as the national value: mean temperatures and summed rain over the zones.

    Rain is summed over zones (so both Corsican copies count); its mean over
    zones is returned beside it.
    """
    return snap.groupBy(*keys).agg(
        F.avg("temp_mean").alias("temp_mean_value"),
        F.avg("temp_min").alias("temp_min_value"),
        F.avg("temp_max").alias("temp_max_value"),
        F.sum("precip_mm").alias("precip_value"),
        F.avg("precip_mm").alias("precip_zone_mean"),
        F.count(F.lit(1)).alias("n_zones"))


def snapshot_extremes(snap: DataFrame, keys: Sequence[str] = ("level", "grain", "period")) -> DataFrame:
    """Hottest, coldest, wettest and driest zone of each snapshot."""
    return zone_extremes(snap, list(keys), METRICS)


def status_of(n_rows, n_values):
    return F.when(n_rows == 0, "no_rows").when(n_values == 0, "all_missing").otherwise("usable")


def snapshot_guard(spark: SparkSession, snap: DataFrame, first: dt.date = dt.date(1950, 1, 1),
                   last: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """For every month and year from ``first`` to ``last`` and both levels: empty, all missing, or usable."""
    one = spark.range(1)
    months = one.select(F.lit("month").alias("grain"), F.explode(
        F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("period"))
    years = one.select(F.lit("year").alias("grain"), F.explode(
        F.sequence(F.lit(first.replace(month=1)), F.lit(last.replace(month=1)),
                   F.expr("INTERVAL 1 YEAR"))).alias("period"))
    keys = months.unionByName(years).select(
        F.explode(F.array(*[F.lit(lv) for lv in SNAPSHOT_LEVELS])).alias("level"), "grain", "period")
    counts = snap.groupBy("level", "grain", "period").agg(
        F.count(F.lit(1)).alias("n_zones"),
        F.count("temp_mean").alias("n_temp"),
        F.count_if(F.col("n_rain_days") > 0).alias("n_rain"))
    j = keys.join(counts, ["level", "grain", "period"], "left").select(
        "level", "grain", "period", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                      for c in ("n_zones", "n_temp", "n_rain")])
    return j.select("*", status_of(F.col("n_zones"), F.col("n_temp")).alias("status_temp"),
                    status_of(F.col("n_zones"), F.col("n_rain")).alias("status_rain"))


def map_layer(boundaries: DataFrame, snap: DataFrame, period, metric: str = "temp_mean") -> DataFrame:
    """Attach snapshot values to boundary features by exact zone name, on a 0-1 colour scale.

    Features without data keep NULL values; snapshot zones without a feature
    are left out. The scale spans the layer's non-NULL values; equal values
    sit at 0.5. The window runs over one layer, whose size is the fixed
    number of boundary features.
    """
    values = snap.select("level", "zone", "temp_mean", "precip_mm", F.col(metric).alias("value"))
    joined = boundaries.join(values, ["level", "zone"], "left")
    layer = Window.partitionBy("level")
    lo, hi = F.min("value").over(layer), F.max("value").over(layer)
    with_range = joined.select("*", lo.alias("value_min"), hi.alias("value_max"))
    v, a, b = F.col("value"), F.col("value_min"), F.col("value_max")
    scale = F.when(v.isNull(), F.lit(None).cast("double")).when(a == b, F.lit(0.5)).otherwise((v - a) / (b - a))
    return with_range.select("level", "zone", "zone_code", F.lit(period).cast("date").alias("period"), "temp_mean",
                             "precip_mm", "value", "value_min", "value_max", scale.alias("scale_pos"), "geometry")


class EmptySnapshotError(ValueError):
    """A snapshot has no zone, or every value is missing."""


def check_snapshot(zones: DataFrame, metrics: Sequence[str] = METRICS) -> None:
    """Reject a snapshot (with ``n_rain_days``) without zones, or without a reading of any of ``metrics``."""
    readings = [F.col("n_rain_days") > 0 if metric == "precip_mm" else F.col(metric).isNotNull() for metric in metrics]
    zone_count, *found = zones.agg(F.count(F.lit(1)), *map(F.count_if, readings)).first()
    if zone_count == 0:
        raise EmptySnapshotError("no zone has data for this period")
    if not any(found):
        raise EmptySnapshotError("every zone's value is missing for this period")


@dataclass
class SnapshotView:
    """Everything the map view shows for one level and period."""
    zones: DataFrame
    extremes: DataFrame
    summary: DataFrame
    layer: DataFrame

    def check(self, metric: str = "temp_mean") -> None:
        """Reject an empty snapshot or one whose values are all missing, before it is mapped."""
        check_snapshot(self.zones, [metric])


def snapshot_view(days: DataFrame, boundaries: DataFrame, level: str, day, grain: str = "month",
                  rain_col: str = "precip_mm", metric: str = "temp_mean") -> SnapshotView:
    """Snapshot zones, extremes, national figure and map layer for one level and period."""
    snap = territory_snapshot(days, level, day, grain, rain_col)
    start, _ = period_bounds(day, grain)
    return SnapshotView(snap, snapshot_extremes(snap, ["level", "grain", "period"]),
                        snapshot_summary(snap), map_layer(boundaries.where(F.col("level") == level), snap, start,
                                                          metric))
