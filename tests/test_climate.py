"""Spells, station indices, neighbours, local projections and releases against reference SQL, on clean and on odd tables."""

import datetime as dt
import json

import numpy as np
import pytest

from climetrics.operators.extremes import station_indices, temperature_spells
from climetrics.operators.neighbours import neighbour_pairs, neighbour_shifts
from climetrics.operators.local_zones import positions_in_zones
from climetrics.plans.projections import LOCAL_PROJECTIONS_SQL, local_projections
from climetrics.sources.releases import FIGURES, latest_changes, publish_figures, read_figures
from climetrics.sources.versions import write_run
from tests.conftest import duck_for
from tests.helpers import assert_same_rows


def test_spells_cross_new_year_and_end_at_gaps(spark):
    """Made-up days: hot from 30 December to 2 January, then a gap, then two more hot days."""
    first = dt.date(2000, 1, 1)
    days = {first + dt.timedelta(n): 10.0 + n % 7 / 10 for n in range(700)}
    days |= {dt.date(2000, 12, 30): 30.0, dt.date(2000, 12, 31): 31.0, dt.date(2001, 1, 1): 31.0, dt.date(2001, 1, 2): 30.0,
             dt.date(2001, 1, 3): None, dt.date(2001, 1, 4): 30.0, dt.date(2001, 1, 5): 30.0}
    rows = spark.createDataFrame([("region", None, day, t) for day, t in days.items()], "level string, zone string, period date, temp_mean double")
    heat = temperature_spells(rows).where("kind = 'heat'").collect()
    assert [(r["zone"], r["start_date"], r["n_days"], r["peak_date"]) for r in heat] == [(None, dt.date(2000, 12, 30), 4, dt.date(2000, 12, 31))]


def test_five_days_of_rain_may_begin_in_the_year_before(spark):
    rain = [5.0, 5.0, 5.0, 5.0, 5.0, 0.0, None, 0.0, 0.5]
    rows = [("1", dt.date(2000, 12, 29) + dt.timedelta(n), None, 1.0, r) for n, r in enumerate(rain)]
    got = {r["year"]: r for r in station_indices(spark.createDataFrame(rows, "num_poste string, obs_date date, tn double, tx double, rr double")).collect()}
    assert got[2000]["max_5day_rain"] is None and got[2001]["max_5day_rain"] == 25.0
    assert got[2001]["longest_dry_spell"] == 2 and got[2000]["longest_dry_spell"] == 0 and got[2001]["frost_days"] is None


def test_neighbours_across_the_date_line_and_near_a_pole(spark):
    rows = [("a", 0.0, 179.9), ("b", 0.0, -179.9), ("c", 0.0, 178.0), ("d", 89.9, 0.0), ("e", 89.9, 180.0), ("f", 0.0, 179.9)]
    pairs = neighbour_pairs(spark.createDataFrame(rows, "num_poste string, lat double, lon double")).collect()
    assert sorted(map(tuple, pairs)) == [("a", "b"), ("a", "f"), ("b", "a"), ("b", "f"), ("d", "e"), ("e", "d"), ("f", "a"), ("f", "b")]


def test_shifts_over_many_stations_and_an_endless_reading(spark):
    """Made-up stations on a line 50 km apart, so that each has up to four neighbours; one reading is too long for a double."""
    rows = [(str(s), dt.date(year, 12, 30 + d), float(s * s + d * year)) for s in range(60) for year in (2000, 2001) for d in range(2) if (s + d) % 7]
    rows.append(("0", dt.date(2002, 1, 1), float("inf")))
    rows += [(str(s), dt.date(2002, 1, 1), 1.0) for s in (1, 2, 30, 31)]
    tm = {(int(s), day): t for s, day, t in rows}
    expected = {}
    for (s, day), t in tm.items():
        around = {n: tm[n, day] for n in range(s - 2, s + 3) if n != s and (n, day) in tm}
        if around:
            departures, met = expected.setdefault((str(s), day.year), ([], set()))
            departures.append(t - sum(around.values()) / len(around))
            met.update(around)
    positions = spark.createDataFrame([(str(s), 0.0, s * 0.449) for s in range(60)], "num_poste string, lat double, lon double")
    found = neighbour_shifts(spark.createDataFrame(rows, "num_poste string, obs_date date, tm double"), positions).collect()
    assert {(r["num_poste"], r["year"]): (r["n_days"], r["n_neighbours"], pytest.approx(r["mean_departure"])) for r in found} == {
        key: (len(departures), len(met), sum(departures) / len(departures)) for key, (departures, met) in expected.items()}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_local_projections_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(local_projections(spark, path).toPandas(), duck_for(path).execute(LOCAL_PROJECTIONS_SQL).df())


def test_points_in_holes_and_overlapping_polygons(spark):
    """Made-up zones: a square with a hole, and two overlapping squares, one of them given twice."""
    def square(low, high):
        return [[low, low], [high, low], [high, high], [low, high], [low, low]]
    shapes = {"ring": {"type": "Polygon", "coordinates": [square(0, 3), square(1, 2)]},
              "pair": {"type": "MultiPolygon", "coordinates": [[square(0, 2)], [square(1, 3)]]},
              "line": {"type": "LineString", "coordinates": square(0, 3)}, "empty": {"type": "Polygon", "coordinates": []}}
    rows = [("region", name, name, json.dumps(shape)) for name, shape in shapes.items()]
    zones = spark.createDataFrame([*rows, rows[0], ("region", "none", None, None)], "level string, zone string, zone_code string, geometry string")
    points = spark.createDataFrame([(0.5, 0.5), (1.5, 1.5), (2.5, 2.5), (0.5, 2.5), (4.0, 1.5), (None, 1.5)], "longitude double, latitude double")
    got = sorted((r["longitude"], r["latitude"], r["zone"]) for r in positions_in_zones(points, zones).collect())
    assert got == [(0.5, 0.5, "pair"), (0.5, 0.5, "ring"), (0.5, 2.5, "ring"), (1.5, 1.5, "pair"), (2.5, 2.5, "pair"), (2.5, 2.5, "ring")]


def test_release_changes(spark, scratch):
    """Made-up figures: the old release with its changes applied is the new one, and a repeated release changes nothing."""
    def figures(*rows):
        return spark.createDataFrame([("region", zone, "year", dt.date(year, 1, 1), t, None, 9.0, 1.0, 365) for zone, year, t in rows], FIGURES)
    path = f"{scratch}/figures"
    publish_figures(figures((None, 2020, 1.0), ("A", 2020, 2.0), ("A", 2021, None), ("B", 2020, 3.0)), path)
    assert {r["change"] for r in latest_changes(spark, path).collect()} == {"added"}
    new = figures((None, 2020, 1.5), ("A", 2020, 2.0 + 1e-12), ("A", 2021, 4.0), ("C", 2020, 3.0))
    publish_figures(new, path)
    got = {(r["zone"], r["period"].year): (r["change"], r["temp_mean_before"], r["temp_mean_after"]) for r in latest_changes(spark, path).collect()}
    assert got == {(None, 2020): ("changed", 1.0, 1.5), ("A", 2021): ("changed", None, 4.0), ("B", 2020): ("removed", 3.0, None),
                   ("C", 2020): ("added", None, 3.0)}
    write_run(figures(("A", 2020, 9.0)), path, ["level", "grain"], "period")  # a release that stopped before it was published
    assert_same_rows(read_figures(spark, path).toPandas(), new.toPandas())
    publish_figures(new, path)
    assert latest_changes(spark, path).count() == 0 and read_figures(spark, path, 1).count() == 4
