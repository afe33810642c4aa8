"""Spatial then temporal aggregation of station observations.

The rule throughout: first average the stations of a zone for each day (every
measure skipping its own missing values, rain included); then, over a month or
a year, average the daily temperatures and sum the daily rain. A day with many
stations weighs the same as a day with one, and nothing is area-weighted.

Every level is answered in one job: the observation rows are expanded once per
requested level and grouped by (level, zone, day), so the scan is shared and
the partial aggregation runs map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS = ("national", "region", "department", "station")
DAILY_LEVELS = ("national", "region", "department")
GRAINS = ("day", "month", "year")
NATIONAL_ZONE = "ALL"
# Measures of an observation and the names of their daily means.
DAILY_MEANS = {"tm": "temp_mean", "tn": "temp_min", "tx": "temp_max", "rr": "rain"}

_ZONE_OF_LEVEL = {
    "national": lambda station_col: F.lit(NATIONAL_ZONE),
    "region": lambda station_col: F.col("region_name"),
    "department": lambda station_col: F.col("dept_name"),
    "station": lambda station_col: F.col(station_col),
}


def _check(values: Sequence[str], allowed: Sequence[str], what: str) -> None:
    bad = [v for v in values if v not in allowed]
    if bad or not values:
        raise ValueError(f"unknown {what}: {bad or values!r}; expected some of {list(allowed)}")


def zone_column(level: str, station_col: str = "station") -> Column:
    """The zone name of an observation row at ``level``."""
    _check([level], LEVELS, "level")
    return _ZONE_OF_LEVEL[level](station_col).cast("string")


def expand_levels(obs: DataFrame, levels: Sequence[str], measures: Sequence[str] = ("tm", "tn", "tx", "rr"),
                  station_col: str = "station") -> DataFrame:
    """One row per observation and requested level, with ``level`` and ``zone`` columns."""
    _check(levels, LEVELS, "level")
    pairs = F.array(*[F.struct(F.lit(lv).alias("level"), zone_column(lv, station_col).alias("zone"))
                      for lv in levels])
    return obs.select(F.inline(pairs), "obs_date", *measures)


def zone_days(obs: DataFrame, levels: Sequence[str] = DAILY_LEVELS, station_col: str = "station") -> DataFrame:
    """Stage one: per level, zone and day, the mean of each measure over the zone's rows.

    Columns: level, zone, period, temp_mean, temp_min, temp_max, rain. ``rain``
    is the mean daily rain and stays NULL when no row of the day reports rain.
    Rows without a date are left out; a NULL zone name is a zone of its own.
    """
    _check(levels, LEVELS, "level")
    if "station" not in levels:  # departments' sums and counts first: the levels are made of few rows
        return zone_days_of_sums(area_sums(obs, levels), levels)
    # Nearly every row is a station-day of its own.
    rows = expand_levels(obs.where(F.col("obs_date").isNotNull()), levels, station_col=station_col)
    return (rows.groupBy("level", "zone", F.col("obs_date").alias("period"))
            .agg(*[F.avg(m).alias(name) for m, name in DAILY_MEANS.items()]))


def area_sums(obs: DataFrame, levels: Sequence[str] = DAILY_LEVELS, keys: Sequence[str] = ()) -> DataFrame:
    """Sum and count of each measure per day and area, and per ``keys``. Sums of separate rows can be added."""
    areas = [c for c, needed in (("region_name", "region"), ("dept_name", "department")) if needed in levels]
    return (obs.where(F.col("obs_date").isNotNull()).groupBy(*keys, "obs_date", *areas)
            .agg(*(F.sum(m).alias(f"{m}_sum") for m in DAILY_MEANS), *(F.count(m).alias(f"{m}_count") for m in DAILY_MEANS)))


def zone_days_of_sums(sums: DataFrame, levels: Sequence[str] = DAILY_LEVELS) -> DataFrame:
    """The rows of :func:`zone_days` from those of :func:`area_sums`."""
    rows = expand_levels(sums, levels, [f"{m}_{part}" for m in DAILY_MEANS for part in ("sum", "count")])
    means = [F.try_divide(F.sum(f"{m}_sum"), F.sum(f"{m}_count")).alias(name) for m, name in DAILY_MEANS.items()]
    return rows.groupBy("level", "zone", F.col("obs_date").alias("period")).agg(*means)


def daily_series(days: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Stage-one rows in the published daily form: missing rain counts as 0, one day each."""
    return days.select(
        "level", "zone", "period", "temp_mean", "temp_min", "temp_max",
        F.coalesce(F.col("rain"), F.lit(0.0)).alias("precip_mm"),
        F.lit(1).cast("long").alias("n_days"),
        *extra,
    )


def period_start(grain: str | Column, day: str | Column = "period") -> Column:
    """First day of the period of ``grain`` that contains ``day``."""
    d = F.col(day) if isinstance(day, str) else day
    if isinstance(grain, str):
        _check([grain], GRAINS, "grain")
        return d if grain == "day" else F.trunc(d, grain)
    return (F.when(grain == "month", F.trunc(d, "month"))
            .when(grain == "year", F.trunc(d, "year"))
            .otherwise(d))


def rollup(days: DataFrame, grains: Sequence[str], keys: Sequence[str] = ("level", "zone"),
           rain_col: str = "precip_mm", count_rain_days: bool = False) -> DataFrame:
    """Stage two: roll a daily zone series up to the requested grains.

    ``days`` holds one row per key and day, in column ``period``, with the
    daily ``temp_mean``, ``temp_min``, ``temp_max`` and the daily rain in
    ``rain_col``. Temperatures are averaged over the period's days (skipping
    missing ones), rain is summed (0 when no day has any) and ``n_days``
    counts the days. Every grain comes out of one aggregation over the rows
    expanded once per grain, so the daily input is computed once. With
    ``count_rain_days``, ``n_rain_days`` counts days with a rain value.
    """
    _check(grains, GRAINS, "grain")
    keys = list(keys)
    extra = [F.count(rain_col).alias("n_rain_days")] if count_rain_days else []
    grain = F.explode(F.array(*[F.lit(g) for g in grains])).alias("grain")
    exploded = days.select(*keys, grain, "period", "temp_mean", "temp_min", "temp_max", rain_col)
    return (exploded.groupBy(*keys, "grain", period_start(F.col("grain")).alias("period"))
            .agg(F.avg("temp_mean").alias("temp_mean"),
                 F.avg("temp_min").alias("temp_min"),
                 F.avg("temp_max").alias("temp_max"),
                 F.coalesce(F.sum(rain_col), F.lit(0.0)).alias("precip_mm"),
                 F.count(F.lit(1)).alias("n_days"),
                 *extra))


def climate_series(obs: DataFrame, levels: Sequence[str] = LEVELS, grains: Sequence[str] = GRAINS,
                   station_col: str = "station") -> DataFrame:
    """Temperature and rainfall per level, zone, grain and period, in one job."""
    days = zone_days(obs, levels, station_col=station_col)
    return rollup(days, grains, rain_col="rain")


def filter_days(days: DataFrame, start, end, grain: str = "day", column: str = "period") -> DataFrame:
    """Keep days with ``start <= day <= end``; at year grain the end moves to 31 December.

    The bounds are date literals, so on a stored table the filter reaches the
    Parquet scan. The start is never floored: a first partial period stays
    partial, and ``n_days`` shows it.
    """
    _check([grain], GRAINS, "grain")
    lo = F.lit(start).cast("date")
    hi = F.lit(end).cast("date")
    if grain == "year":
        hi = F.make_date(F.year(hi), F.lit(12), F.lit(31))
    return days.where(F.col(column).between(lo, hi))


def filter_zone(series: DataFrame, level: str, zone: str | None) -> DataFrame:
    """Rows of one zone; no filter at national level or when ``zone`` is empty."""
    out = series.where(F.col("level") == level)
    if level == "national" or not zone:
        return out
    return out.where(F.col("zone") == zone)


def period_summary(series: DataFrame, keys: Sequence[str] = ("level", "zone", "grain")) -> DataFrame:
    """Over a zone's periods: mean of each temperature and total rain; each period weighs the same."""
    return (series.groupBy(*keys)
            .agg(F.avg("temp_mean").alias("mean_temp_mean"),
                 F.avg("temp_min").alias("mean_temp_min"),
                 F.avg("temp_max").alias("mean_temp_max"),
                 F.sum("precip_mm").alias("total_precip_mm"),
                 F.count(F.lit(1)).alias("n_periods")))


def station_history(obs: DataFrame, grains: Sequence[str] = GRAINS, station_col: str = "station") -> DataFrame:
    """A station's raw readings and their roll-ups, stations identified by name.

    No spatial mean: at day grain every reading is a row of its own (repeats
    and namesakes included); a month or a year pools every reading of the name
    in the period, so namesakes' rain adds up.
    """
    _check(grains, GRAINS, "grain")
    rows = obs.where(F.col("obs_date").isNotNull())
    parts = []
    if "day" in grains:
        parts.append(rows.select(
            F.lit("station").alias("level"), F.col(station_col).alias("zone"), F.lit("day").alias("grain"),
            F.col("obs_date").alias("period"), F.col("tm").alias("temp_mean"), F.col("tn").alias("temp_min"),
            F.col("tx").alias("temp_max"), F.col("rr").alias("precip_mm"), F.lit(1).cast("long").alias("n_days")))
    coarse = [g for g in grains if g != "day"]
    if coarse:
        # Sums and counts per name and day first, so distinct days come out of a plain count.
        per_day = (rows.groupBy(F.col(station_col).alias("zone"), F.col("obs_date").alias("day"))
                   .agg(*[agg for m in ("tm", "tn", "tx", "rr")
                          for agg in (F.sum(m).alias(f"s_{m}"), F.count(m).alias(f"c_{m}"))]))
        grain = F.explode(F.array(*[F.lit(g) for g in coarse])).alias("grain")
        per_period = (per_day.select("*", grain)
                      .groupBy("zone", "grain", period_start(F.col("grain"), "day").alias("period"))
                      .agg(*[agg for m in ("tm", "tn", "tx", "rr")
                             for agg in (F.sum(f"s_{m}").alias(f"s_{m}"), F.sum(f"c_{m}").alias(f"c_{m}"))],
                           F.count(F.lit(1)).alias("n_days")))

        def mean(m):
            return F.when(F.col(f"c_{m}") > 0, F.col(f"s_{m}") / F.col(f"c_{m}"))

        parts.append(per_period.select(
            F.lit("station").alias("level"), "zone", "grain", "period",
            mean("tm").alias("temp_mean"), mean("tn").alias("temp_min"), mean("tx").alias("temp_max"),
            F.when(F.col("c_rr") > 0, F.col("s_rr")).otherwise(F.lit(0.0)).alias("precip_mm"),
            "n_days"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


METRIC_CHOICES = ("mean", "min", "max", "all")


def select_metric(series: DataFrame, variable: str = "temperature", metric: str = "mean") -> DataFrame:
    """The series with the chosen measure as ``value``.

    Temperature: 'max', 'min' or 'mean' picks that column; 'all' keeps the
    min-max envelope (``low``, ``high``) with the mean as ``value``; an
    unknown metric means the mean. Precipitation: the period's rain.
    """
    if variable == "precipitation":
        return series.withColumn("value", F.col("precip_mm"))
    if variable != "temperature":
        raise ValueError(f"unknown variable {variable!r}")
    if metric == "all":
        return series.select("*", F.col("temp_mean").alias("value"), F.col("temp_min").alias("low"),
                             F.col("temp_max").alias("high"))
    column = {"max": "temp_max", "min": "temp_min"}.get(metric, "temp_mean")
    return series.withColumn("value", F.col(column))


def order_series(series: DataFrame) -> DataFrame:
    """Chronological order of a result, then zone; meant as the last step of a query."""
    return series.orderBy("period", "zone")


def station_window(obs: DataFrame, start, end, grain: str, station: str | None = None,
                   station_col: str = "station") -> DataFrame:
    """A station's readings over [start, end] (end widened to 31 December at year grain), at one grain.

    No spatial mean: namesakes keep separate rows at day grain and pool at
    month and year grain. Without ``station`` every station name is answered.
    """
    rows = filter_days(obs, start, end, grain, column="obs_date")
    if station:
        rows = rows.where(F.col(station_col) == station)
    return station_history(rows, [grain], station_col=station_col)
