"""Bias correction of scenario projections against each zone's observed history.

The scenario model has no geography: every zone gets the same curve, shifted
by one offset per zone (observed baseline minus the model's value at the
reference year). The model's reference value and its curve are small
aggregates of the scenario means, attached to each zone as scalar subqueries
(computed once, then shipped with the plan), so zones are never paired with
the model through a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetrics.functions.labels import EMISSION_SCENARIOS, warming_class
from climetrics.operators.joins import join_on_keys
from climetrics.operators.records import tie_value

# Observed reference windows (inclusive) and the model's reference year.
BASELINE_YEARS = (1976, 2005)
NORMAL_YEARS = (1991, 2020)
MODEL_REFERENCE_YEAR = 2005

CALIBRATION_COLUMNS = ["level", "zone", "baseline", "normal", "bias_offset"]
CORRECTED_COLUMNS = ["level", "zone", "scenario", "year", "temp_mean", "temp_min", "temp_max"]
OUTLOOK_COLUMNS = ["level", "zone", "scenario", "last_year", "normal", "delta", "warming_class"]


def annual_rows(series: DataFrame) -> DataFrame:
    """Year-grain rows of a zone series, with the calendar year."""
    return series.where(F.col("grain") == "year").select(
        "level", "zone", F.year("period").alias("year"), "temp_mean", "temp_min", "temp_max")


def zone_calibration(annual: DataFrame, means: DataFrame, baseline_years=BASELINE_YEARS,
                     normal_years=NORMAL_YEARS, reference_year: int = MODEL_REFERENCE_YEAR) -> DataFrame:
    """Per zone: observed baseline, climate normal and the model offset.

    The baseline averages annual means over the baseline window, or over all
    years when the window has none; the normal averages the normal window, or
    falls back to the baseline. The offset is NULL when the model has no row
    at the reference year.
    """
    t, y = F.col("temp_mean"), F.col("year")
    per_zone = annual.groupBy("level", "zone").agg(
        F.avg(F.when(y.between(*baseline_years), t)).alias("_b_window"),
        F.avg(t).alias("_b_all"),
        F.avg(F.when(y.between(*normal_years), t)).alias("_n_window"))
    model_ref = means.where(F.col("year") == reference_year).select(F.avg("temp_mean")).scalar()
    baseline = F.coalesce(F.col("_b_window"), F.col("_b_all"))
    return per_zone.select(
        "level", "zone",
        baseline.alias("baseline"),
        F.coalesce(F.col("_n_window"), baseline).alias("normal"),
        (baseline - model_ref).alias("bias_offset"))


def model_curve(means: DataFrame):
    """The scenario means with a year, as one array value (a scalar subquery)."""
    return (means.where(F.col("year").isNotNull())
            .select(F.sort_array(F.collect_list(F.struct("scenario", "year", "temp_mean", "temp_min",
                                                         "temp_max"))))
            .scalar())


def bias_correct(calibration: DataFrame, means: DataFrame) -> DataFrame:
    """Every zone's corrected scenario temperatures: the model curve plus the zone's offset."""
    curve = calibration.select("level", "zone", "bias_offset", F.inline(model_curve(means)))
    off = F.col("bias_offset")
    return curve.select("level", "zone", "scenario", "year",
                        *[(F.col(c) + off).alias(c) for c in ("temp_mean", "temp_min", "temp_max")])


def warming_outlook(calibration: DataFrame, means: DataFrame) -> DataFrame:
    """Per zone and emission scenario: corrected warming at the last projected year over the normal.

    The last year is taken over all scenarios; a scenario without a row there
    gives a NULL delta and class (no extrapolation).
    """
    last_year = means.where(F.col("year").isNotNull()).select(F.max("year")).scalar()
    at_last = means.where(F.col("year") == last_year).select(
        F.map_from_entries(F.collect_list(F.struct("scenario", "temp_mean")))).scalar()
    rows = calibration.select("level", "zone", "normal", "bias_offset",
                              F.explode(F.array(*[F.lit(s) for s in EMISSION_SCENARIOS])).alias("scenario"))
    corrected = F.element_at(at_last, F.col("scenario")) + F.col("bias_offset")
    delta = corrected - F.col("normal")
    return rows.select("level", "zone", "scenario", last_year.alias("last_year"), "normal",
                       delta.alias("delta"), warming_class(delta).alias("warming_class"))


def trajectory(annual: DataFrame, corrected: DataFrame, calibration: DataFrame, scenario: str) -> DataFrame:
    """Observed annual temperatures and every corrected scenario in one table, the chosen one flagged.

    Years present in both keep both rows.
    """
    zones = calibration.select("level", "zone")
    observed = join_on_keys(annual, zones, ["level", "zone"], "left_semi").select(
        "level", "zone", F.lit("observed").alias("source"), F.lit(None).cast("string").alias("scenario"),
        "year", "temp_mean", "temp_min", "temp_max", F.lit(False).alias("is_selected"))
    projected = corrected.select(
        "level", "zone", F.lit("projected").alias("source"), "scenario", "year", "temp_mean", "temp_min",
        "temp_max", F.coalesce(F.col("scenario") == scenario, F.lit(False)).alias("is_selected"))
    return observed.unionByName(projected)


def anomalies(annual: DataFrame, calibration: DataFrame) -> DataFrame:
    """Each observed year's departure of mean temperature from the zone's normal."""
    return join_on_keys(annual, calibration.select("level", "zone", "normal"), ["level", "zone"]).select(
        "level", "zone", "year", "temp_mean", "normal", (F.col("temp_mean") - F.col("normal")).alias("anomaly"))


def warming_extremes(outlook: DataFrame) -> DataFrame:
    """Per level and scenario: the zones warming most and least, and zones per warming class."""
    rows = outlook.where(F.col("delta").isNotNull())
    z, d = F.col("zone"), F.col("delta")
    return rows.groupBy("level", "scenario").agg(
        F.min_by(z, F.struct(-tie_value(d), z.isNull(), z)).alias("max_zone"),
        F.max(d).alias("max_delta"),
        F.min_by(z, F.struct(tie_value(d), z.isNull(), z)).alias("min_zone"),
        F.min(d).alias("min_delta"),
        F.count_if(F.col("warming_class") == "high").alias("n_high"),
        F.count_if(F.col("warming_class") == "medium").alias("n_medium"),
        F.count_if(F.col("warming_class") == "low").alias("n_low"))


@dataclass
class ProjectionView:
    """Everything the projection view shows for one zone and scenario."""
    calibration: DataFrame
    corrected: DataFrame
    outlook: DataFrame
    trajectory: DataFrame


def projection_view(annual: DataFrame, means: DataFrame, level: str, zone: str | None, scenario: str) -> ProjectionView:
    """Calibration, corrected curves, warming outlook and trajectory of one zone (national: zone 'ALL')."""
    zones = annual.where(F.col("level") == level)
    if level != "national" and zone:
        zones = zones.where(F.col("zone") == zone)
    cal = zone_calibration(zones, means)
    corrected = bias_correct(cal, means)
    return ProjectionView(cal, corrected, warming_outlook(cal, means), trajectory(zones, corrected, cal, scenario))
