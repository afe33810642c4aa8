"""Scenario labels, projection horizons and warming classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Named projection horizons and the year each stands for (matched exactly).
HORIZON_YEARS = {"REF": 2005, "H1": 2025, "H2": 2055, "H3": 2085}

# Scenario patterns, tried in order; '.' is a regex wildcard, so 'RCP4_5' matches '4.5'.
SCENARIO_PATTERNS = [("2.6", "rcp26"), ("4.5", "rcp45"), ("8.5", "rcp85")]
DEFAULT_SCENARIO = "historique"
EMISSION_SCENARIOS = ["rcp26", "rcp45", "rcp85"]

# Warming thresholds in degrees: above HIGH is 'high', above MEDIUM is 'medium'.
WARMING_HIGH = 4.0
WARMING_MEDIUM = 2.0


def horizon_year(periode: str | Column) -> Column:
    """Year of a horizon code, else the trimmed text as a whole number, else NULL."""
    p = F.col(periode) if isinstance(periode, str) else periode
    t = F.trim(p)
    expr = F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))
    for code, year in reversed(list(HORIZON_YEARS.items())):
        expr = F.when(p == F.lit(code), F.lit(year)).otherwise(expr)
    return expr


def scenario_label(contexte: str | Column) -> Column:
    """Scenario of a raw label; the first matching pattern wins, NULL gives the default.

    Apply it to raw labels only: its output ('rcp45') would not map to itself.
    """
    c = F.col(contexte) if isinstance(contexte, str) else contexte
    expr = F.lit(DEFAULT_SCENARIO)
    for pattern, name in reversed(SCENARIO_PATTERNS):
        expr = F.when(F.coalesce(c.rlike(pattern), F.lit(False)), F.lit(name)).otherwise(expr)
    return expr


def warming_class(delta: str | Column) -> Column:
    """'high' above 4 degrees, 'medium' above 2, else 'low'; NULL stays NULL."""
    d = F.col(delta) if isinstance(delta, str) else delta
    return (F.when(d.isNull(), F.lit(None).cast("string"))
            .when(d > WARMING_HIGH, "high")
            .when(d > WARMING_MEDIUM, "medium")
            .otherwise("low"))
