import os
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from landgrid import session
from landgrid.functions.geometry import SHAPE_TYPE, shape_area
from landgrid.operators.spatial_join import within_join
from landgrid.plans import prepare as P
from tests.geometry_cases import PARCEL_AREAS, WITHIN_CASES, to_rows, to_wkt


def _jts(spark):
    jvm = spark.sparkContext._jvm
    return jvm.org.locationtech.jts.io.WKTReader(jvm.org.locationtech.jts.geom.GeometryFactory())


def test_hand_cases_through_the_grid_join(spark):
    session.ship_package(spark)
    parcels = spark.createDataFrame(
        [("s", name, to_rows(shape)) for name, (shape, _) in PARCEL_AREAS.items()]
        + [("other", "square_elsewhere", to_rows(PARCEL_AREAS["square"][0]))],
        f"source_id string, p_OID string, p_shape {SHAPE_TYPE.simpleString()}",
    )
    buildings = spark.createDataFrame(
        [("s", f"b{i}", to_rows(b)) for i, (_, b, _) in enumerate(WITHIN_CASES)]
        + [("s", "null_shape", None)],
        f"source_id string, b_OID string, b_shape {SHAPE_TYPE.simpleString()}",
    )
    got = {(r.b_OID, r.p_OID) for r in within_join(buildings, parcels).collect()}
    # Hand cases are tested against their own parcel; check each expectation.
    for i, (parcel, _, expected) in enumerate(WITHIN_CASES):
        assert ((f"b{i}", parcel) in got) == expected, (i, parcel)
    assert not any(p == "square_elsewhere" for _, p in got)
    assert not any(b == "null_shape" for b, _ in got)


def test_area_of_hand_shapes(spark):
    df = spark.createDataFrame(
        [(name, to_rows(shape)) for name, (shape, _) in PARCEL_AREAS.items()] + [("empty", []), ("null", None)],
        f"name string, shape {SHAPE_TYPE.simpleString()}",
    )
    got = {r.name: r.area for r in df.select("name", shape_area(F.col("shape")).alias("area")).collect()}
    for name, (_, area) in PARCEL_AREAS.items():
        assert got[name] == pytest.approx(area)
    assert got["empty"] == 0.0 and got["null"] is None


def _brute_force(spark, buildings, parcels):
    """All same-source pairs tested one by one with JTS."""
    reader = _jts(spark)
    by_source = defaultdict(list)
    for p in parcels:
        if p["shape"]:
            by_source[p["source_id"]].append((p["OID"], reader.read(to_wkt(p["shape"]))))
    out = set()
    for b in buildings:
        if not b["shape"]:
            continue
        bg = reader.read(to_wkt(b["shape"]))
        for poid, pg in by_source[b["source_id"]]:
            if bg.within(pg):
                out.add((b["source_id"], b["OID"], poid))
    return out


def test_planar_join_matches_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = {tuple(r) for r in P.run_spatial_join_within(spark, folder).collect()}
    b = spark.read.parquet(f"{folder}/building_layer.parquet").select("source_id", "OID", "shape").collect()
    p = spark.read.parquet(f"{folder}/parcel_layer.parquet").select("source_id", "OID", "shape").collect()
    b = [r.asDict(recursive=True) for r in b]
    p = [r.asDict(recursive=True) for r in p]
    assert got == _brute_force(spark, b, p)
    assert len(got) > 100


def test_reprojected_matches_brute_force(spark, data_dir):
    """Prepare's matching (after reprojection, CRS rules) equals a brute-force JTS join."""
    from landgrid.functions.geometry import reproject_to_wgs84

    folder = os.path.join(data_dir, "sf0.001")
    session.ship_package(spark)
    bl = spark.read.parquet(f"{folder}/building_layer.parquet")
    pl = spark.read.parquet(f"{folder}/parcel_layer.parquet")
    ok = {r.source_id for r in P.sources_with_crs(bl, pl).collect()}
    proj = lambda df: [r.asDict(recursive=True) for r in df.select(
        "source_id", "OID", reproject_to_wgs84(F.col("shape"), F.col("srid")).alias("shape")).collect()
        if r.source_id in ok]
    expected = _brute_force(spark, proj(bl), proj(pl))
    got = {(r.source_id, r.b_OID, r.p_OID) for r in P.matched_pairs(bl, pl).select("source_id", "b_OID", "p_OID").collect()}
    assert got == expected and len(got) > 100


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
def test_unmatched_reasons(spark, data_dir, folder_name):
    folder = os.path.join(data_dir, folder_name)
    b = spark.read.parquet(f"{folder}/building_layer.parquet")
    p = spark.read.parquet(f"{folder}/parcel_layer.parquet")
    # A source that exists only in the building layer: its buildings lie in no parcel.
    lonely = b.limit(3).withColumn("source_id", F.lit("extra.zip/only_buildings"))
    got = {(r.source_id, r.OID): r.reason for r in P.unmatched_buildings(b.unionByName(lonely), p).collect()}
    assert {got[("extra.zip/only_buildings", r.OID)] for r in lonely.collect()} <= {"no_parcel", "no_shape"}
    missing = {r.source_id for r in P.sources_missing_crs(b, p).collect()}
    matched = {(r.source_id, r.b_OID) for r in P.matched_pairs(b, p).select("source_id", "b_OID").collect()}
    for (source, oid), reason in got.items():
        assert (source, oid) not in matched
        if reason == "no_crs":
            assert source in missing
        if reason == "no_parcel":
            assert source not in missing
    if folder_name == "sf0.001":
        assert "no_parcel" in set(got.values()) and "no_crs" in set(got.values())


def test_grid_join_equals_testing_every_pair_of_a_source(spark, data_dir):
    from landgrid.functions.geometry import is_empty_shape, shape_within
    from landgrid.plans.prepare import _prefixed
    from tests.oracle import normalise

    session.ship_package(spark)
    folder = os.path.join(data_dir, "odd")
    b = _prefixed(spark.read.parquet(f"{folder}/building_layer.parquet"), "b_")
    p = _prefixed(spark.read.parquet(f"{folder}/parcel_layer.parquet"), "p_")
    cols = ["source_id", "b_OID", "b_AKTUALIT", "p_OID", "p_GEMARKUNG"]
    every_pair = b.where(~is_empty_shape(F.col("b_shape"))).join(
        p.where(~is_empty_shape(F.col("p_shape"))), "source_id").where(shape_within(F.col("b_shape"), F.col("p_shape")))
    got = normalise([tuple(r) for r in within_join(b, p).select(*cols).collect()])
    assert got == normalise([tuple(r) for r in every_pair.select(*cols).collect()]) and len(got) > 1000


def test_parcel_and_multi_parcel_reports_match_brute_force(spark, data_dir):
    from collections import Counter

    from landgrid.functions.geometry import reproject_to_wgs84

    folder = os.path.join(data_dir, "sf0.001")
    session.ship_package(spark)
    bl = spark.read.parquet(f"{folder}/building_layer.parquet")
    pl = spark.read.parquet(f"{folder}/parcel_layer.parquet")
    ok = {r.source_id for r in P.sources_with_crs(bl, pl).collect()}
    proj = lambda df: [r.asDict(recursive=True) for r in df.select(
        "source_id", "OID", reproject_to_wgs84(F.col("shape"), F.col("srid")).alias("shape")).collect()
        if r.source_id in ok]
    matches = _brute_force(spark, proj(bl), proj(pl))
    per_building = Counter((s, b) for s, b, _ in {(s, b, p) for s, b, p in matches})
    expected_multi = {(s, b, n) for (s, b), n in per_building.items() if n >= 2}
    got_multi = {(r.source_id, r.OID, r.parcels) for r in P.multi_parcel_buildings(bl, pl).collect()}
    assert got_multi == expected_multi and expected_multi
    all_parcels = {(r.source_id, r.OID) for r in pl.select("source_id", "OID").collect()}
    expected_empty = all_parcels - {(s, p) for s, _, p in matches}
    got_empty = {(r.source_id, r.OID) for r in P.parcels_without_buildings(bl, pl).collect()}
    assert got_empty == expected_empty and expected_empty
