"""Containment of shapes whose edges are not parallel to the axes, against JTS."""

import math
import random

import pyarrow as pa

from landgrid.functions.geometry import _arrow_shape_type, _flat
from landgrid.functions.within_batch import within_many
from landgrid.functions.geometry import reproject_to_wgs84
from landgrid.sources.tables import read_table
from tests.geometry_cases import to_wkt


def _turned(points, angle, x0, y0):
    c, s = math.cos(angle), math.sin(angle)
    ring = [(x0 + c * x - s * y, y0 + s * x + c * y) for x, y in points]
    return [[[{"x": x, "y": y} for x, y in [*ring, ring[0]]]]]


def _against_jts(spark, pairs):
    reader = spark.sparkContext._jvm.org.locationtech.jts.io.WKTReader()
    expected = [bool(reader.read(to_wkt(b)).within(reader.read(to_wkt(p)))) for b, p in pairs]
    kind = _arrow_shape_type()
    found = within_many(*(_flat(pa.array([pair[i] for pair in pairs], kind)) for i in (0, 1)))
    assert [i for i, (a, b) in enumerate(zip(found, expected)) if a != b] == []
    return expected


def test_turned_shapes_that_are_equal_or_touch(spark):
    draw, pairs = random.Random(4), []
    for _ in range(150):
        angle, x0, y0 = draw.uniform(0, 3), draw.uniform(3e5, 7e5), draw.uniform(5e6, 6e6)
        w, h = draw.uniform(5, 60), draw.uniform(5, 60)
        parcel = _turned([(0, 0), (0, h), (w, h), (w, 0)], angle, x0, y0)
        corner = _turned([(0, 0), (0, h / 2), (w / 3, h / 2), (w / 3, 0)], angle, x0, y0)
        edge = _turned([(w / 4, 0), (w / 4, h / 2), (w / 2, h / 2), (w / 2, 0)], angle, x0, y0)
        beside = _turned([(0, 0), (0, -h), (w, -h), (w, 0)], angle, x0, y0)
        half = _turned([(0, 0), (0, h), (w, h)], angle, x0, y0)
        pairs += [(parcel, parcel), (corner, parcel), (edge, parcel), (beside, parcel), (half, parcel), (parcel, half)]
    expected = _against_jts(spark, pairs)
    assert all(expected[::6]) and all(expected[4::6]) and not any(expected[3::6])


def test_every_valid_parcel_is_within_itself_after_reprojection(spark, data_dir):
    layer = read_table(spark, f"{data_dir}/sf0.001", "parcel_layer").where("srid is not null and shape is not null")
    rows = layer.select(reproject_to_wgs84("shape", "srid").alias("shape")).where("size(shape) > 0").collect()
    shapes = [[[[{"x": p.x, "y": p.y} for p in ring] for ring in polygon] for polygon in r.shape] for r in rows]
    assert len(shapes) > 50
    _against_jts(spark, [(s, s) for s in shapes])
