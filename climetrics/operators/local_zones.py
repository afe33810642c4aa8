"""Scenario temperatures of each zone from the grid points inside its own boundary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetrics.functions.labels import horizon_year, scenario_label
from climetrics.operators.calibration import MODEL_REFERENCE_YEAR
from climetrics.operators.joins import bounded
from climetrics.sources.stations import CORSICA_NAME

# Height in degrees of the strips of latitude in which points meet boundary edges.
STRIP = 0.05
# Departments whose observed history is that of all Corsica.
CORSICAN_DEPARTMENTS = ("Corse-du-Sud", "Haute-Corse")
ZONE = ["level", "zone", "zone_code"]

_RING = "array<array<array<double>>>"


def boundary_edges(boundaries: DataFrame) -> DataFrame:
    """Edges of every polygon of the zones: zone columns, polygon, and the ends (x1, y1) and (x2, y2).

    ``boundaries`` has the zone columns and a GeoJSON ``geometry``. Other geometry than
    Polygon and MultiPolygon has no edges; equal features count once.
    """
    kind = F.get_json_object("geometry", "$.type")
    coordinates = F.get_json_object("geometry", "$.coordinates")
    polygons = (F.when(kind == "Polygon", F.array(F.from_json(coordinates, _RING)))
                .when(kind == "MultiPolygon", F.from_json(coordinates, f"array<{_RING}>")))
    rings = (boundaries.select(*ZONE, "geometry").distinct()
             .select(*ZONE, F.sha2("geometry", 256).alias("feature"), F.posexplode(polygons).alias("number", "rings"))
             .select(*ZONE, F.struct("feature", "number").alias("polygon"), F.explode("rings").alias("ring")))
    ends = F.expr("transform(ring, (p, i) -> struct(get(p, 0) AS x1, get(p, 1) AS y1,"
                  " get(ring[(i + 1) % size(ring)], 0) AS x2, get(ring[(i + 1) % size(ring)], 1) AS y2))")
    return rings.select(*ZONE, "polygon", F.inline(ends))


def positions_in_zones(positions: DataFrame, boundaries: DataFrame) -> DataFrame:
    """The zones (``level``, ``zone``, ``zone_code``) that hold each distinct position (longitude, latitude).

    A position is inside a polygon when a line from it to the east crosses its edges, holes included,
    an odd number of times. Positions and edges meet in strips of latitude, so a
    position is compared with edges at its own height only.
    """
    def strip(y):
        return F.floor(F.col(y) / STRIP)

    edges = boundary_edges(boundaries).where("y1 <> y2")
    edges = edges.withColumn("strip", F.explode(F.sequence(F.least(strip("y1"), strip("y2")), F.greatest(strip("y1"), strip("y2")))))
    x, y = F.col("longitude"), F.col("latitude")
    met = (positions.select("longitude", "latitude", strip("latitude").alias("strip")).join(bounded(edges), "strip")
           .where(((F.col("y1") > y) != (F.col("y2") > y))
                  & (x < F.col("x1") + (y - F.col("y1")) / (F.col("y2") - F.col("y1")) * (F.col("x2") - F.col("x1")))))
    inside = met.groupBy("longitude", "latitude", *ZONE, "polygon").agg(F.count(F.lit(1)).alias("crossed")).where("crossed % 2 = 1")
    return inside.select("longitude", "latitude", *ZONE).distinct()


def local_means(raw: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Mean scenario temperatures over the raw rows inside each zone, per scenario and year, with the number of grid points.

    Rows are first added up per grid point, scenario and year. Rows without a readable year are left out.
    """
    measures = {"temp_moy": "temp_mean", "temp_min": "temp_min", "temp_max": "temp_max"}
    points = (raw.select("point_id", "longitude", "latitude", scenario_label("contexte").alias("scenario"),
                         horizon_year("periode").alias("year"), *measures).where("year IS NOT NULL")
              .groupBy("point_id", "longitude", "latitude", "scenario", "year")
              .agg(*[F.sum(m).alias(f"{m}_sum") for m in measures], *[F.count(m).alias(f"{m}_count") for m in measures]))
    zones = positions_in_zones(raw.select("longitude", "latitude").distinct(), boundaries)
    return (points.join(zones, ["longitude", "latitude"]).groupBy(*ZONE, "scenario", "year")
            .agg(F.count_distinct("point_id").alias("n_points"),
                 *[F.try_divide(F.sum(f"{m}_sum"), F.sum(f"{m}_count")).alias(name) for m, name in measures.items()]))


def align_local_means(means: DataFrame, calibration: DataFrame, reference_year: int = MODEL_REFERENCE_YEAR) -> DataFrame:
    """Local scenario means shifted so that the zone's own model meets its observed baseline at the reference year."""
    is_corsican = (F.col("level") == "department") & F.col("zone").isin(*CORSICAN_DEPARTMENTS)
    own = means.groupBy(*ZONE).agg(F.avg(F.when(F.col("year") == reference_year, F.col("temp_mean"))).alias("model_reference"))
    observed = calibration.select("level", F.col("zone").alias("history"), "baseline")
    offsets = (own.withColumn("history", F.when(is_corsican, F.lit(CORSICA_NAME)).otherwise(F.col("zone")))
               .join(observed, ["level", "history"], "left")
               .select(*[F.col(c).alias(f"_{c}") for c in ZONE], (F.col("baseline") - F.col("model_reference")).alias("bias_offset")))
    same = F.lit(True)
    for c in ZONE:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    shifted = [(F.col(c) + F.col("bias_offset")).alias(c) for c in ("temp_mean", "temp_min", "temp_max")]
    return means.join(offsets, same).select(*ZONE, "scenario", "year", "n_points", F.col("temp_mean").alias("model_mean"), "bias_offset", *shifted)
