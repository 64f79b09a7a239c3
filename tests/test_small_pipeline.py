"""A six-parcel, seven-building case run through prepare, the queries and the loads."""

import datetime

import pytest
from pyspark.sql import functions as F

from landgrid import session
from landgrid.plans import analytics, prepare, serving
from landgrid.schemas import BUILDINGS_SCHEMA, PARCELS_SCHEMA

X0, Y0 = 480000.0, 5880000.0  # offset placing the boxes in EPSG:25832


def box(x0, y0, x1, y1):
    pts = [(x0, y0), (x0, y1), (x1, y1), (x1, y0), (x0, y0)]
    return [[[{"x": X0 + x, "y": Y0 + y} for x, y in pts]]]


PARCELS = [  # OID, source, box, registered area, district
    ("lot1", "A", (0, 0, 20, 20), 400.0, "Nord"),
    ("lot2", "A", (30, 0, 40, 10), 100.0, "Nord"),
    ("lot3", "A", (50, 0, 70, 10), 200.0, "Süd"),
    ("lot4", "A", (55, 0, 75, 10), 200.0, "Süd"),
    ("lot5", "A", (80, 0, 90, 10), 100.0, None),
    ("lot6", "B", (100, 0, 110, 10), 100.0, "Nord"),
]
BUILDINGS = [  # OID, source, box, type
    ("bld1", "A", (1, 1, 6, 5), "Wohnhaus"),
    ("bld2", "A", (10, 10, 15, 16), "Garage"),
    ("bld3", "A", (31, 1, 36, 3), "Wohnhaus"),
    ("bld4", "A", (18, 1, 32, 3), "Wohnhaus"),
    ("bld5", "A", (56, 1, 60, 6), "Schule"),
    ("bld6", "A", (81, 1, 84, 4), "Garage"),
    ("bld7", "B", (2, 12, 4, 14), "Garage"),
]


@pytest.fixture(scope="module")
def layers(spark):
    session.ship_package(spark)
    parcel_rows = [("src" + s, oid, "2024-04-01", oid, area, f"Weg {i}", f"{i:012d}", d, "Stadt", 25832, box(*b))
                   for i, (oid, s, b, area, d) in enumerate(PARCELS)]
    building_rows = [("src" + s, oid, "2024-04-01", t, 2, "x", 25832, box(*b)) for oid, s, b, t in BUILDINGS]
    shape = "array<array<array<struct<x:double,y:double>>>>"
    parcels = spark.createDataFrame(parcel_rows, "source_id string, OID string, AKTUALIT string, IDFLURST string, "
                                    f"FLAECHE double, LAGEBEZTXT string, FLSTKENNZ string, GEMARKUNG string, "
                                    f"GEMEINDE string, srid int, shape {shape}")
    buildings = spark.createDataFrame(building_rows, "source_id string, OID string, AKTUALIT string, "
                                      f"FUNKTION string, ANZAHLGS int, LAGEBEZTXT string, srid int, shape {shape}")
    return buildings, parcels


def test_join_prepare_and_queries(spark, layers):
    buildings, parcels = layers
    pairs = {(r.b_OID, r.p_OID) for r in prepare.matched_pairs(buildings, parcels).collect()}
    assert pairs == {("bld1", "lot1"), ("bld2", "lot1"), ("bld3", "lot2"), ("bld5", "lot3"),
                     ("bld5", "lot4"), ("bld6", "lot5")}
    rows = prepare.prepare_rows(buildings, parcels).cache()
    assert rows.count() == 5
    areas = {r.building_identifier: r.building_area for r in rows.collect()}
    assert areas == pytest.approx({"bld1": 20.0, "bld2": 30.0, "bld3": 10.0, "bld5": 20.0})
    assert [tuple(r) for r in analytics.dominant_land_use(rows).collect()] == [
        ("Nord", "Garage", 30.0), ("Süd", "Schule", 40.0)]
    potential = [(r.district, round(r.area_ratio, 6)) for r in analytics.building_potential(rows).collect()]
    assert potential == [("Nord", 15.0), ("Süd", 10.0)]
    once = [(r.district, round(r.area_ratio, 6)) for r in analytics.building_potential_parcels_once(rows).collect()]
    assert once == [("Süd", 10.0), ("Nord", 8.333333)]
    assert [tuple(r) for r in analytics.land_use_breakdown(rows).collect()] == [
        ("Nord", "Garage", 30.0), ("Nord", "Wohnhaus", 30.0), ("Süd", "Schule", 40.0)]
    assert [tuple(r) for r in prepare.dropped_null_district_rows(buildings, parcels).collect()] == [
        ("srcA", "bld6", "lot5")]
    reasons = {r.OID: r.reason for r in prepare.unmatched_buildings(buildings, parcels).collect()}
    assert reasons == {"bld4": "no_parcel", "bld7": "no_parcel"}
    assert {r.OID for r in prepare.parcels_without_buildings(buildings, parcels).collect()} == {"lot6"}

    # The same rows under a second day: sums double, the listing and the ratios do not change.
    two_days = rows.unionByName(rows.withColumn("day", F.lit("20240901")))
    assert [tuple(r) for r in analytics.dominant_land_use(two_days).collect()] == [
        ("Nord", "Garage", 60.0), ("Süd", "Schule", 80.0)]
    assert [(r.district, round(r.area_ratio, 6)) for r in analytics.building_potential(two_days).collect()] == potential
    assert analytics.list_cadastral(two_days).count() == 5

    # Loading the day: bld5 takes lot4 (greatest parcel id); lot1 carries bld2's footprint.
    sync = datetime.datetime(2024, 8, 1)
    b = {r.identifier: r for r in serving.upsert(spark.createDataFrame([], BUILDINGS_SCHEMA), rows,
                                                  "buildings", sync).collect()}
    p = {r.identifier: r for r in serving.upsert(spark.createDataFrame([], PARCELS_SCHEMA), rows,
                                                  "parcels", sync).collect()}
    assert set(b) == {"bld1", "bld2", "bld3", "bld5"} and b["bld5"].on_parcel == "lot4"
    assert set(p) == {"lot1", "lot2", "lot3", "lot4"}
    footprints = {r.building_identifier: r.geometry for r in rows.collect()}
    assert p["lot1"].geometry[9:] == footprints["bld2"]
