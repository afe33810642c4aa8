"""Joins against small tables.

Dimension tables read straight from small input files (departments, the
dataset listing, boundaries, the output listing) need no hint: Spark's planner
broadcasts them when their size estimate, taken from the file sizes, is under
``spark.sql.autoBroadcastJoinThreshold``, and otherwise plans a shuffle join.

Where a derived table meets the large station-row table (the chosen station
files), :func:`bounded` makes the decision explicit: the side is broadcast only
after its row count has been checked against a limit, and beyond the limit the
join is left to the planner and to adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is broadcast without asking the planner.
BROADCAST_ROW_LIMIT = 200_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows (counts at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def join_on_keys(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a NULL key matches a NULL key (a NULL zone is a zone of its own).

    Spark plans null-safe equality as an ordinary hash or sort-merge join key.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"_r_{k}" for k in keys])
