"""Sources and cleaning rules, checked against reference SQL over the same tables."""

import datetime as dt

from climetrics.sources.boundaries import BOUNDARIES_SQL, load_boundaries
from climetrics.sources.catalog import RESOURCE_CATALOG_SQL, SELECTED_RESOURCES_SQL, flatten_catalog, \
    load_resource_catalog, select_resources, select_station_resources, selected_resources_sql
from climetrics.sources.geography import GEOGRAPHY_SQL, load_geography_reference
from climetrics.sources.projections import PROJECTION_LABELS_SQL, PROJECTION_MEANS_SQL, label_mapping, \
    scenario_means
from climetrics.sources.stations import OBSERVATIONS_SQL, observations, observations_sql
from climetrics.tables import read_table
from tests.helpers import assert_same_rows


def test_catalog_matches_sql(spark, sf_dir, duck):
    assert_same_rows(load_resource_catalog(spark, sf_dir).toPandas(), duck.execute(RESOURCE_CATALOG_SQL).df())


def test_selection_matches_sql(spark, sf_dir, duck):
    assert_same_rows(select_station_resources(spark, sf_dir).toPandas(), duck.execute(SELECTED_RESOURCES_SQL).df())
    light = select_station_resources(spark, sf_dir, mode="light").toPandas()
    assert_same_rows(light, duck.execute(selected_resources_sql("light")).df())
    assert (light.start_year >= 2025).all()
    y = select_station_resources(spark, sf_dir, year=2024).toPandas()
    assert_same_rows(y, duck.execute(selected_resources_sql("full", 2024)).df())


def test_selection_rules_on_built_titles(spark):
    # Listing entries made up for the test.
    titles = [
        ("r1", "QUOT_departement_01_periode_1852-1949_RR-T-Vent"),
        ("r2", "QUOT_departement_01_periode_1950-2024_RR-T-Vent"),
        ("r3", "QUOT_departement_01_periode_2025-2026_RR-T-Vent"),
        ("r4", "QUOT_departement_01_periode_2025-2026_autres-parametres"),
        ("r5", "QUOT_DEPARTEMENT_20_periode_2025-2026_RR-T-Vent"),
        ("r6", "QUOT_departement_01_RR-T-Vent"),
        ("r7", "QUOT_departement_971_periode_2025-2026_RR-T-Vent"),
        ("r8", None),
    ]
    pages = spark.createDataFrame(
        [(1, 50, "d", [(i, t, f"u/{i}", "csv", None, None) for i, t in titles[:5]]),
         (2, 50, "d", [(i, t, f"u/{i}", "csv", None, None) for i, t in titles[4:]])],
        read_table.__globals__["SCHEMAS"]["resource_pages"])
    catalog = flatten_catalog(pages)
    assert catalog.count() == 8
    full = {r.resource_id for r in select_resources(catalog, ["01", "2A", "2B"]).collect()}
    assert full == {"r2", "r3", "r5"}
    light = {r.resource_id for r in select_resources(catalog, ["01", "2a", "2B"], mode="light").collect()}
    assert light == {"r3", "r5"}
    y = {r.resource_id for r in select_resources(catalog, ["01", "2A"], year=2024).collect()}
    assert y == {"r2"}
    null_title = catalog.where("resource_id = 'r8'").first()
    assert null_title.dept_code is None and null_title.span is None and null_title.is_station_file is False


def test_geography_and_boundaries_match_sql(spark, sf_dir, duck):
    assert_same_rows(load_geography_reference(spark, sf_dir).toPandas(), duck.execute(GEOGRAPHY_SQL).df())
    assert_same_rows(load_boundaries(spark, sf_dir).toPandas(), duck.execute(BOUNDARIES_SQL).df())


def test_observations_match_sql(spark, sf_dir, duck):
    assert_same_rows(observations(spark, sf_dir).toPandas(), duck.execute(OBSERVATIONS_SQL).df())


def test_observations_on_odd_tables(spark, odd_dir, duck_odd):
    assert_same_rows(observations(spark, odd_dir).toPandas(), duck_odd.execute(OBSERVATIONS_SQL).df())
    assert_same_rows(observations(spark, odd_dir, year=2024).toPandas(),
                     duck_odd.execute(observations_sql("full", 2024)).df())


def test_dirty_row_parsing(spark):
    from pyspark.sql import functions as F

    from climetrics.functions.parsing import date_text, parse_date, parse_decimal

    rows = [("20240229", None, "1.5", "-2"), ("20240230", None, "x", "NaN"), (None, "2024-03-01", " 2.5 ", "1,5"),
            ("0", None, "", "+3"), (" 20240101 ", None, ".5", "5."), ("2024-03-02", None, None, "1e5")]
    df = spark.createDataFrame(rows, "aaaammjj string, date string, tm string, rr string")
    out = df.select(parse_date(date_text()).alias("d"), parse_decimal("tm").alias("tm"),
                    parse_decimal("rr").alias("rr")).collect()
    assert [r.d for r in out] == [dt.date(2024, 2, 29), None, dt.date(2024, 3, 1), None, dt.date(2024, 1, 1),
                                  dt.date(2024, 3, 2)]
    assert [r.tm for r in out] == [1.5, None, 2.5, None, 0.5, None]
    assert [r.rr for r in out] == [-2.0, None, None, 3.0, 5.0, None]
    assert df.select(F.count(F.lit(1))).first()[0] == 6


def test_projection_means_and_labels_match_sql(spark, sf_dir, duck):
    raw = read_table(spark, sf_dir, "projection_rows")
    assert_same_rows(scenario_means(raw).toPandas(), duck.execute(PROJECTION_MEANS_SQL).df())
    assert_same_rows(label_mapping(raw).toPandas(), duck.execute(PROJECTION_LABELS_SQL).df())


def test_scenario_labels_apply_once(spark):
    from climetrics.functions.labels import horizon_year, scenario_label

    df = spark.createDataFrame([("RCP4_5", "REF"), ("rcp85", "ref"), ("  RCP4.5 ", " 2070 "), (None, "H4"),
                                ("RCP2.6", "H3"), ("rcp8.5", "n/a")], "c string, p string")
    out = df.select(scenario_label("c").alias("s"), horizon_year("p").alias("y")).collect()
    assert [r.s for r in out] == ["rcp45", "historique", "rcp45", "historique", "rcp26", "rcp85"]
    assert [r.y for r in out] == [2005, None, 2070, None, 2085, None]
