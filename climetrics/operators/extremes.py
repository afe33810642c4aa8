"""Spells and yearly indices: what daily values look like over consecutive calendar days.

A run of consecutive days is found without comparing rows: among the days that
count, numbered in order, the day number minus the row number stays the same
exactly as long as no day is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climetrics.operators.calibration import NORMAL_YEARS
from climetrics.operators.records import tie_value

SPELL_DAYS = 3
HEAT_QUANTILE, COLD_QUANTILE = 0.95, 0.05


def temperature_spells(days: DataFrame, normal_years=NORMAL_YEARS, min_days: int = SPELL_DAYS) -> DataFrame:
    """Heat waves and cold spells of each zone in a daily series (level, zone, period, temp_mean).

    A day is hot above the zone's 95th percentile of daily means over ``normal_years``
    and cold below the 5th; a zone without readings in these years is measured by
    all its years. At least ``min_days`` hot or cold days in a row make a spell, which a missing
    day or value ends. The peak is the earliest of the most extreme days.

    A zone's days meet in one task, one row a day.
    """
    t, zone = F.col("temp_mean"), Window.partitionBy("level", "zone")
    normal = F.when(F.year("period").between(*normal_years), t)

    def limit(quantile):
        return F.coalesce(F.percentile(normal, F.lit(quantile)).over(zone), F.percentile(t, F.lit(quantile)).over(zone))

    marked = (days.where(t.isNotNull()).select("level", "zone", "period", "temp_mean", limit(HEAT_QUANTILE).alias("hot"),
                                               limit(COLD_QUANTILE).alias("cold"))
              .withColumn("kind", F.when(t > F.col("hot"), "heat").when(t < F.col("cold"), "cold")).where("kind IS NOT NULL"))
    order = Window.partitionBy("level", "zone", "kind").orderBy("period")
    runs = marked.withColumn("run", F.unix_date("period") - F.row_number().over(order))
    is_heat = F.col("kind") == "heat"
    rank = F.struct(F.when(is_heat, -tie_value(t)).otherwise(tie_value(t)), F.col("period"))
    spells = runs.groupBy("level", "zone", "kind", "run").agg(
        F.min("period").alias("start_date"), F.max("period").alias("end_date"), F.count(F.lit(1)).alias("n_days"),
        F.first(F.when(is_heat, F.col("hot")).otherwise(F.col("cold"))).alias("threshold"), F.avg(t).alias("mean_temp"),
        F.min_by(F.struct("temp_mean", "period"), rank).alias("peak"))
    return spells.where(F.col("n_days") >= min_days).select(
        "level", "zone", "kind", "start_date", "end_date", "n_days", "threshold", "mean_temp",
        F.col("peak.temp_mean").alias("peak_temp"), F.col("peak.period").alias("peak_date"))


def station_indices(readings: DataFrame) -> DataFrame:
    """Yearly climate indices of each station from one reading a day (num_poste, obs_date, tn, tx, rr).

    Counts of days are NULL in a year without any value of their measure. The wettest
    five days are consecutive, all have a value, and belong to the year of the last
    one. A dry spell stays within its year, and a day without a value ends it.
    """
    day, station = F.unix_date("obs_date"), Window.partitionBy("num_poste")
    last_five = station.orderBy(day).rangeBetween(-4, 0)
    dry = F.col("rr") < 1
    dry_before = F.count_if(dry).over(station.orderBy(day).rowsBetween(Window.unboundedPreceding, 0))
    rows = readings.select(
        "num_poste", F.year("obs_date").alias("year"), "tn", "tx", "rr",
        F.when(F.count("rr").over(last_five) == 5, F.sum("rr").over(last_five)).alias("five_days"),
        F.when(dry, day - dry_before).alias("dry_run"))
    counts = {"frost_days": F.col("tn") < 0, "ice_days": F.col("tx") < 0, "summer_days": F.col("tx") > 25,
              "tropical_nights": F.col("tn") > 20, "wet_days": F.col("rr") >= 1}
    source = {"frost_days": "n_tn", "ice_days": "n_tx", "summer_days": "n_tx", "tropical_nights": "n_tn", "wet_days": "n_rr"}
    # First by dry run (one row for all days that are not dry), then by year.
    runs = rows.groupBy("num_poste", "year", "dry_run").agg(
        *[F.count_if(condition).alias(name) for name, condition in counts.items()],
        F.max("rr").alias("max_day_rain"), F.max("five_days").alias("max_5day_rain"),
        F.count_if(dry).alias("dry_days"), *[F.count(m).alias(f"n_{m}") for m in ("tn", "tx", "rr")])
    years = runs.groupBy("num_poste", "year").agg(
        *[F.sum(name).alias(name) for name in [*counts, "n_tn", "n_tx", "n_rr"]],
        *[F.max(name).alias(name) for name in ("max_day_rain", "max_5day_rain", "dry_days")])
    return years.select("num_poste", "year", *[F.when(F.col(n) > 0, F.col(name)).alias(name) for name, n in source.items()],
                        "max_day_rain", "max_5day_rain", F.when(F.col("n_rr") > 0, F.col("dry_days")).alias("longest_dry_spell"),
                        "n_tn", "n_tx", "n_rr")
