"""Reprojection from zones other than the usual two, by symmetry between zones and hemispheres."""

import pytest

from landgrid.functions.geometry import reproject_to_wgs84


def test_zones_differ_by_their_meridian_and_hemispheres_by_sign(spark):
    square = [[[(x, y) for x, y in ((450000.0, 5e6), (450000.0, 5.001e6), (451000.0, 5.001e6), (450000.0, 5e6))]]]
    south = [[[(x, 1e7 - y) for x, y in square[0][0]]]]
    rows = [(25832, square), (32632, square), (25831, square), (32732, south), (27700, square)]
    frame = spark.createDataFrame(rows, "srid int, shape array<array<array<struct<x:double,y:double>>>>")
    found = {r.srid: r.shape for r in frame.select("srid", reproject_to_wgs84("shape", "srid").alias("shape")).collect()}
    point = lambda srid: found[srid][0][0][0]
    assert point(32632) == point(25832) and found[27700] is None
    assert point(25831).x == pytest.approx(point(25832).x - 6) and point(25831).y == pytest.approx(point(25832).y)
    assert point(32732).x == pytest.approx(point(25832).x) and point(32732).y == pytest.approx(-point(25832).y)
