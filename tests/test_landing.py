"""Landed-file readers: round trips through files written by the test."""

import gzip
import json
import os

from pyspark.sql import functions as F

from climetrics.sources import landing as L
from climetrics.sources.boundaries import zone_boundaries
from climetrics.sources.catalog import flatten_catalog
from climetrics.sources.geography import flatten_geography
from climetrics.sources.projections import scenario_means
from climetrics.tables import STATION_DAY_COLUMNS, read_table
from tests.helpers import assert_same_rows


def _write_csv(path, header, rows, gz=True):
    text = ";".join(header) + "\n" + "\n".join(";".join("" if v is None else v for v in r) for r in rows) + "\n"
    opener = gzip.open if gz else open
    with opener(path, "wt", encoding="utf-8") as f:
        f.write(text)


def test_station_csv_binds_columns_by_name(spark, scratch):
    # Station lines made up for the test; the second file lists its columns in another order.
    _write_csv(f"{scratch}/a.csv.gz", ["NUM_POSTE", "NOM_USUEL", "AAAAMMJJ", "RR", "TN", "TX", "TM"],
               [["01000001", "ALPHA", "20240229", "0", "-2", "6", "1.5"],
                ["01000001", "ALPHA", "20240230", "1,5", "", "NaN", "x"]])
    _write_csv(f"{scratch}/b.csv.gz", ["NOM_USUEL", "NUM_POSTE", "TX", "TN", "DATE", "RR", "TM"],
               [["BRAVO", "01000002", "9", "1", "2024-03-01", "0.2", " 2.5 "]])
    _write_csv(f"{scratch}/c.csv", ["NUM_POSTE", "NOM_USUEL", "RR"], [["01000003", "CHARLIE", "3"]], gz=False)
    got = L.read_station_csv(spark, [f"{scratch}/a.csv.gz", f"{scratch}/b.csv.gz", f"{scratch}/c.csv"])
    assert [os.path.basename(p) for p in got.skipped] == ["c.csv"]
    rows = {r.nom_usuel + (r.aaaammjj or r.date): r for r in got.rows.collect()}
    assert got.rows.columns == STATION_DAY_COLUMNS
    assert (rows["BRAVO2024-03-01"].tx, rows["BRAVO2024-03-01"].tn, rows["BRAVO2024-03-01"].tm) == ("9", "1", " 2.5 ")
    assert rows["ALPHA20240230"].rr == "1,5" and rows["ALPHA20240230"].date is None
    assert rows["BRAVO2024-03-01"].source_file.endswith("b.csv.gz")


def test_quoted_fields_keep_separators_quotes_and_line_breaks(spark, scratch):
    # Names made up to hold whatever a field may hold.
    names = ['A "B"; C\nD', "  padded  ", "plain", "\r\n", '"']
    lines = "".join('01;"{}";20240101;\n'.format(name.replace('"', '""')) for name in names)
    with gzip.open(f"{scratch}/a.csv.gz", "wb") as f:
        f.write(("\ufeff\"NUM_POSTE\";NOM_USUEL;AAAAMMJJ;RR\n" + lines).encode())
    rows = L.read_station_csv(spark, f"{scratch}/a.csv.gz").rows.collect()
    assert sorted(row.nom_usuel for row in rows) == sorted(names)
    assert {(row.num_poste, row.aaaammjj, row.rr) for row in rows} == {("01", "20240101", None)}


def test_station_csv_round_trip_of_table_rows(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "station_days")
    files = [r.source_file for r in raw.select("source_file").distinct().orderBy("source_file").limit(3).collect()]
    cols = [c for c in STATION_DAY_COLUMNS if c != "source_file"]
    expected = []
    for i, f in enumerate(files):
        part = raw.where(F.col("source_file") == f).toPandas()
        header = [c.upper() for c in cols]
        # Empty text cannot be told apart from a missing field in CSV: compare on rows without it.
        part = part[[all(v != "" for v in row) for row in part[cols].itertuples(index=False)]]
        _write_csv(f"{scratch}/f{i}.csv.gz", header, part[cols].itertuples(index=False, name=None))
        part = part.copy()
        part["source_file"] = f"f{i}.csv.gz"
        expected.append(part)
    got = L.read_station_csv(spark, f"{scratch}/*.csv.gz").rows.withColumn(
        "source_file", F.element_at(F.split("source_file", "/"), -1)).toPandas()
    import pandas as pd
    exp = pd.concat(expected)[STATION_DAY_COLUMNS]
    has_date = exp.aaaammjj.notna() | exp.date.notna()
    assert_same_rows(got, exp[exp.source_file.isin(exp[has_date].source_file)])


def test_projection_csv(spark, scratch):
    # Scenario rows made up for the test.
    with open(f"{scratch}/p.csv", "w") as f:
        f.write("Contexte;Periode;Temp_moy;Temp_min;Temp_max\nHistorique;REF;9;5;13\nHistorique;REF;11;7;15\n"
                "RCP4_5;H3;15;11;19\nRCP8.5;2070;x;10;18\n")
    raw = L.read_projection_csv(spark, f"{scratch}/p.csv")
    means = {(r.scenario, r.year): r.temp_mean for r in scenario_means(raw).collect()}
    assert means == {("historique", 2005): 10.0, ("rcp45", 2085): 15.0, ("rcp85", 2070): None}


def test_json_sources(spark, scratch):
    # Listing, reference and boundaries made up for the test.
    page = {"page": 1, "page_size": 50, "dataset_id": "d", "resources": [
        {"id": "r1", "title": "QUOT_departement_01_periode_1950-2024_RR-T-Vent.csv.gz", "url": "u1"}]}
    with open(f"{scratch}/pages.json", "w") as f:
        json.dump(page, f)
    cat = flatten_catalog(L.read_resource_pages_json(spark, f"{scratch}/pages.json")).first()
    assert (cat.dept_code, cat.span, cat.is_station_file) == ("01", "1950-2024", True)
    with open(f"{scratch}/geo.json", "w") as f:
        json.dump([{"code": "2A", "nom": "Corse-du-Sud", "region": {"code": "94", "nom": "Corse"}},
                   {"code": "01", "nom": "Ain", "region": {"code": "84", "nom": "Auvergne-Rhône-Alpes"}}], f)
    geo = {r.dept_code: r for r in flatten_geography(L.read_departments_json(spark, f"{scratch}/geo.json")).collect()}
    assert geo["2A"].region_name == "Corse" and geo["01"].dept_name == "Ain"
    square = {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]}
    multi = {"type": "MultiPolygon", "coordinates": [[[[0, 0], [1, 0], [1, 1], [0, 0]]]]}
    with open(f"{scratch}/dep.geojson", "w") as f:
        json.dump({"type": "FeatureCollection", "features": [
            {"type": "Feature", "properties": {"code": "01", "nom": "Ain"}, "geometry": square},
            {"type": "Feature", "properties": {"code": "38", "nom": "Isère"}, "geometry": multi}]}, f)
    b = zone_boundaries(L.read_boundaries_geojson(spark, f"{scratch}/dep.geojson", "departements")).collect()
    assert {(r.level, r.zone, r.geometry_type) for r in b} == {("department", "Ain", "Polygon"),
                                                                ("department", "Isère", "MultiPolygon")}
    assert json.loads(b[0].geometry)["type"] in ("Polygon", "MultiPolygon")
