"""Round trips for column functions that have no SQL statement of their result."""

import os
import struct

import numpy as np
from pyspark.sql import functions as F

from landgrid import session
from landgrid.functions import kernels
from landgrid.plans import layers, serving
from landgrid.schemas import PREPARED_SCHEMA


def test_reprojection_round_trips_through_the_forward_projection(spark, data_dir):
    session.ship_package(spark)
    tables = os.path.join(data_dir, "odd")
    original = {(r.source_id, r.OID, i): r.shape for i, r in enumerate(
        spark.read.parquet(f"{tables}/building_layer.parquet").where(F.col("srid") == 25832)
        .orderBy("source_id", "OID", "AKTUALIT", "FUNKTION", "LAGEBEZTXT", "ANZAHLGS").collect())}
    projected = layers.run_reproject_wgs84(spark, tables)
    rows = projected.collect()
    assert len(rows) == spark.read.parquet(f"{tables}/building_layer.parquet").where(
        F.col("srid").isin(25832, 25833)).count()
    by_key = {}
    for r in rows:
        by_key.setdefault((r.source_id, r.OID), []).append(r.shape)
    checked = 0
    for (source, oid, _), shape in original.items():
        candidates = by_key[(source, oid)]
        if shape is None:
            assert any(c is None for c in candidates)
            continue
        flat = [(p["x"], p["y"]) for poly in shape for ring in poly for p in ring]
        shape_of = lambda s: [[len(ring) for ring in poly] for poly in s]
        matches = [c for c in candidates if c is not None and shape_of(c) == shape_of(shape)]
        assert matches
        ok = False
        for c in matches:
            ll = np.array([(p["x"], p["y"]) for poly in c for ring in poly for p in ring]).reshape(-1, 2)
            e, n = kernels.lonlat_to_utm(ll[:, 0], ll[:, 1], 9.0)
            if np.allclose(np.column_stack([e, n]), np.array(flat).reshape(-1, 2), atol=1e-6, rtol=0):
                ok = True
        assert ok
        checked += 1
    assert checked > 1000


def test_multipolygon_conversion_keeps_coordinates_and_rejects_others(spark):
    session.ship_package(spark)
    ring = np.array([[8.0, 53.0], [8.0, 53.1], [8.1, 53.1], [8.0, 53.0]])
    polygon = kernels.encode_wkb([[ring]], multi=False)
    multi = kernels.encode_wkb([[ring], [ring + 1]], multi=True)
    point = struct.pack("<BIdd", 1, 1, 8.0, 53.0)  # a point, made up for the test
    truncated = polygon[:-5]
    base = (None, "p", None, 1.0, 1, "p", 1.0, "x", "c", "D", "M", None, "t", "20240801")
    rows = []
    for oid, geom in (("poly", polygon), ("multi", multi), ("point", point), ("cut", truncated)):
        r = list(base)
        r[0], r[2] = oid, geom
        rows.append(tuple(r))
    ok, rejects = serving.geometry_to_multipolygon(spark.createDataFrame(rows, PREPARED_SCHEMA))
    got = {r.building_identifier: bytes(r.geometry) for r in ok.collect()}
    assert got["poly"] == bytes.fromhex("010600000001000000") + polygon
    assert got["multi"] == multi
    assert {r.building_identifier: r.reason for r in rejects.collect()} == {
        "point": "not_polygonal", "cut": "unreadable"}
    _, parts = kernels.decode_wkb(got["poly"])
    assert np.array_equal(parts[0][0], ring)


def test_shape_wkb_shape_round_trip(spark, data_dir):
    from landgrid.functions.geometry import shape_to_wkb, wkb_to_shape

    session.ship_package(spark)
    layer = spark.read.parquet(os.path.join(data_dir, "odd", "building_layer.parquet"))
    back = layer.select("shape", wkb_to_shape(shape_to_wkb(F.col("shape"))).alias("again"))
    rows = back.collect()
    for r in rows:
        if r.shape:
            assert r.again == r.shape
        else:
            assert r.again is None
    assert sum(1 for r in rows if r.shape) > 1000
