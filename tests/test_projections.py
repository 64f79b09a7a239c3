"""Control points of published projection guides, and conversions there and back."""

import numpy as np
import pytest
from landgrid.functions.geometry import reproject_to_wgs84


def test_columns_of_mixed_systems(spark):
    point = [[[{"x": 4321000.0, "y": 3210000.0}] * 4]]
    rows = spark.createDataFrame([(3035, point), (4326, point), (None, point), (99, point), (3857, None), (3857, [])], "srid int, shape array<array<array<struct<x:double,y:double>>>>")
    found = [r[0] for r in rows.select(reproject_to_wgs84("shape", "srid")).collect()]
    assert found[0][0][0][0].asDict() == pytest.approx({"x": 10.0, "y": 52.0}) and found[1][0][0][0].x == 4321000.0 and found[2:] == [None, None, None, []]


def test_prepare_accepts_layers_in_other_systems(spark):
    """The same square building and parcel around one place, delivered in four systems."""
    from landgrid.plans.prepare import prepare_rows

    square = lambda x, y, half: [[[{"x": x + dx * half, "y": y + dy * half} for dx, dy in ((-1, -1), (-1, 1), (1, 1), (1, -1), (-1, -1))]]]
    places = {3034: (4e6, 2.8e6), 3035: (4321000.0, 3210000.0), 3857: (1113194.9, 6800125.5), 31467: (3568660.0, 5763600.0)}
    shape = "shape array<array<array<struct<x:double,y:double>>>>"
    buildings = spark.createDataFrame([(str(s), f"b{s}", None, None, 1, None, s, square(x, y, 5)) for s, (x, y) in places.items()],
                                      f"source_id string, OID string, AKTUALIT string, FUNKTION string, ANZAHLGS int, LAGEBEZTXT string, srid int, {shape}")
    parcels = spark.createDataFrame([(str(s), f"p{s}", None, "i", "k", 1.0, None, "d", "m", s, square(x, y, 9)) for s, (x, y) in places.items()],
                                    f"source_id string, OID string, AKTUALIT string, IDFLURST string, FLSTKENNZ string, FLAECHE double, LAGEBEZTXT string, GEMARKUNG string, GEMEINDE string, srid int, {shape}")
    found = prepare_rows(buildings, parcels).collect()
    assert {(r.building_identifier, r.parcel_identifier) for r in found} == {(f"b{s}", f"p{s}") for s in places}
    for r in found:
        x, y = np.frombuffer(r.geometry, "<f8", 2, 13)
        assert abs(x - 10) < 0.01 and abs(y - 52) < 0.01
