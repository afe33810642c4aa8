"""Stations compared with the stations around them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climetrics.operators.joins import bounded

EARTH_RADIUS_KM = 6371.0
NEIGHBOUR_KM = 100.0
# Side of the cubes in which stations are compared, in greatest distances. Larger ones repeat fewer stations.
CUBE_SIDE = 8
CUBE = ["cx", "cy", "cz"]
# Stations that are held against all others of a cube at once.
BLOCK = 256


def _placed(positions: DataFrame, max_km: float) -> DataFrame:
    """Each station's point on a globe of radius 1, for the cube that holds it (``is_own``) and for those within ``max_km``.

    A chord is never longer than its arc, so all neighbours of a cube's own stations are there.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    points = positions.select("num_poste", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    reach = 1.000001 * max_km / EARTH_RADIUS_KM
    side, is_own = CUBE_SIDE * reach, F.lit(True)
    for axis, cube in zip("xyz", CUBE):
        points = points.withColumn(cube, F.explode(F.sequence(F.floor((F.col(axis) - reach) / side), F.floor((F.col(axis) + reach) / side))))
        is_own = is_own & (F.col(cube) == F.floor(F.col(axis) / side))
    return points.withColumn("is_own", is_own)


def _near(group: pa.Table, max_km: float):
    """Own stations of a cube, block by block: their row numbers, and for each whether every station is a neighbour."""
    points = [group.column(axis).to_numpy() for axis in "xyz"]
    own = np.flatnonzero(group.column("is_own").to_numpy())
    for start in range(0, len(own), BLOCK):
        rows = own[start:start + BLOCK]
        chord = np.sqrt(sum((axis[rows, None] - axis) ** 2 for axis in points))
        near = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chord / 2, 1.0)) <= max_km
        near[np.arange(len(rows)), rows] = False
        yield rows, near


def neighbour_pairs(positions: DataFrame, max_km: float = NEIGHBOUR_KM) -> DataFrame:
    """Pairs (num_poste, neighbour) of stations at most ``max_km`` apart along the great circle, both ways.

    ``positions`` has one row (num_poste, lat, lon) per station.
    """
    def pairs(group: pa.Table) -> pa.Table:
        names, found = group.column("num_poste"), [np.empty((0, 2), int)]
        for rows, near in _near(group, max_km):
            one, other = np.nonzero(near)
            found.append(np.column_stack([rows[one], other]))
        one, other = np.concatenate(found).T
        return pa.table({"num_poste": names.take(pa.array(one)), "neighbour": names.take(pa.array(other))})

    return _placed(positions, max_km).groupBy(*CUBE).applyInArrow(pairs, "num_poste string, neighbour string")


def _departures(group: pa.Table, max_km: float) -> pa.Table:
    """A year's departures of a cube's own stations, each day's sums over neighbours being one product of matrices."""
    year, stations = group.column("year")[0].as_py(), group.column("num_poste")
    days = group.column("days").combine_chunks()
    places = pc.list_parent_indices(days).to_numpy(), pc.list_flatten(days).to_numpy()
    values, reported = np.zeros((group.num_rows, 367)), np.zeros((group.num_rows, 367), np.float32)
    values[places] = pc.list_flatten(group.column("readings").combine_chunks()).to_numpy()
    reported[places] = 1
    endless = np.flatnonzero(~np.isfinite(values).all(axis=0))  # a number too long for a double, which would spoil products
    finite = np.where(np.isfinite(values), values, 0.0)
    parts = []
    for rows, near in _near(group, max_km):
        total, count = near.astype(float) @ finite, near.astype(np.float32) @ reported
        for day in endless:
            total[:, day] = np.where(near, values[:, day], 0.0).sum(axis=1)
        met = (reported[rows] > 0) & (count > 0)
        n_days = met.sum(axis=1)
        n_neighbours = (near & (reported[rows] @ reported.T > 0)).sum(axis=1)
        departure = np.where(met, values[rows] - total / np.maximum(count, 1), 0.0).sum(axis=1) / np.maximum(n_days, 1)
        kept = n_days > 0
        parts.append([rows[kept], n_days[kept], n_neighbours[kept], departure[kept]])
    rows, n_days, n_neighbours, departure = map(np.concatenate, zip(*parts)) if parts else [np.empty(0, int)] * 3 + [np.empty(0)]
    return pa.table({"num_poste": stations.take(pa.array(rows)), "year": pa.array([year] * len(rows), pa.int32()),
                     "n_days": n_days, "n_neighbours": n_neighbours, "mean_departure": departure})


def neighbour_shifts(readings: DataFrame, positions: DataFrame, max_km: float = NEIGHBOUR_KM) -> DataFrame:
    """How far each station's daily means lie from those of its neighbours, year by year.

    ``readings`` has one row (num_poste, obs_date, tm) per station and day. A day's departure is the
    station's ``tm`` minus the plain average of the neighbours that report that day. ``shift`` is the
    change of the yearly average since the station's latest earlier year with a departure.

    What moves between tasks is a station's readings of a year in one row, never a pair of readings.
    """
    reading = F.struct(F.dayofyear("obs_date").alias("day"), "tm")
    years = (readings.where(F.col("tm").isNotNull()).groupBy("num_poste", F.year("obs_date").alias("year"))
             .agg(F.collect_list(reading).alias("found"))
             .select("num_poste", "year", F.col("found.day").alias("days"), F.col("found.tm").alias("readings")))
    departures = (years.join(bounded(_placed(positions, max_km)), "num_poste").groupBy("year", *CUBE)
                  .applyInArrow(lambda group: _departures(group, max_km),
                                "num_poste string, year int, n_days long, n_neighbours long, mean_departure double"))
    before = F.lag("mean_departure").over(Window.partitionBy("num_poste").orderBy("year"))
    return departures.select("*", (F.col("mean_departure") - before).alias("shift"))
