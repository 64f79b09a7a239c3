"""Building allocation and development sites against counts of unit squares.

Shapes are made of whole unit squares, so areas and distances can be counted; turning and moving
everything changes neither, but gives sloped edges and large coordinates.
"""

import math
import random

import pytest

from geometry_cases import CONCAVE, HOLED, box
from landgrid.functions.geometry import shape_distance, shared_area
from landgrid.operators.components import connected_components
from landgrid.plans.parcel_use import allocate_buildings, development_sites

SHAPE = "array<array<array<struct<x:double,y:double>>>>"
BUILDINGS = f"source_id string, OID string, shape {SHAPE}, box int"
PARCELS = f"source_id string, OID string, shape {SHAPE}, FLAECHE double"


def placed(shape, angle=0.3):
    """The shape turned by an angle and moved to where projected coordinates are."""
    if shape is None:
        return None
    turn = lambda x, y: {"x": 412_345.678 + x * math.cos(angle) - y * math.sin(angle), "y": 5_512_345.678 + x * math.sin(angle) + y * math.cos(angle)}
    return [[[turn(x, y) for x, y in ring] for ring in polygon] for polygon in shape]


def squares(shape) -> set:
    """Lower left corners of the unit squares that a shape of axis-parallel rings covers."""
    inside = lambda ring, x, y: sum((a[1] > y) != (b[1] > y) and a[0] > x for a, b in zip(ring, ring[1:])) % 2
    found = set()
    for rings in shape or []:
        xs, ys = zip(*rings[0])
        found |= {(x, y) for x in range(int(min(xs)), int(max(xs))) for y in range(int(min(ys)), int(max(ys)))
                  if inside(rings[0], x + 0.5, y + 0.5) and not any(inside(hole, x + 0.5, y + 0.5) for hole in rings[1:])}
    return found


def apart(a: set, b: set) -> float:
    return min(math.hypot(max(0, abs(x - u) - 1), max(0, abs(y - v) - 1)) for x, y in a for u, v in b)


def some_shape(draw, extent, size):
    x, y = draw.randrange(extent), draw.randrange(extent)
    kind = draw.random()
    if kind < 0.2:
        return [[[(x + px, y + py) for px, py in ring] for ring in polygon] for polygon in draw.choice((HOLED, CONCAVE))]
    parts = [box(x, y, x + draw.randint(1, size), y + draw.randint(1, size))]
    if kind > 0.8:  # a second part that may overlap or touch the first
        parts.append(box(x + 2, y + 1, x + 2 + draw.randint(1, size), y + 1 + draw.randint(1, size)))
    return parts


def test_areas_and_distances_equal_counted_squares(spark):
    draw = random.Random(3)
    shapes = [(some_shape(draw, 16, 9), some_shape(draw, 16, 9)) for _ in range(400)] + [(None, CONCAVE), ([], CONCAVE), (CONCAVE, None)]
    table = spark.createDataFrame([(i, placed(a), placed(b)) for i, (a, b) in enumerate(shapes)], f"i int, a {SHAPE}, b {SHAPE}")
    for r in table.select("i", shared_area("a", "b").alias("area"), shape_distance("a", "b").alias("distance")).collect():
        a, b = map(squares, shapes[r.i])
        assert r.area == pytest.approx(len(a & b), abs=1e-6)
        assert r.distance == (pytest.approx(apart(a, b), abs=1e-6) if a and b else None)


def test_allocation_equals_brute_force(spark):
    draw = random.Random(4)
    buildings = [(f"s{i % 2}", f"b{i}", some_shape(draw, 60, 6), i) for i in range(150)]
    buildings += [buildings[3], ("s0", "none", None, 0), ("s0", "empty", [], 0), ("s9", "elsewhere", [box(1, 1, 3, 3)], 0), ("s0", "large", [box(-5, -5, 90, 90)], 0)]
    parcels = [(f"s{i % 2}", f"p{i // 2}", some_shape(draw, 60, 14), 1.0) for i in range(120)]
    parcels += [parcels[5], ("s0", "a twin", parcels[10][2], 2.0), ("s1", "void", None, None)]
    expected = []
    for source, name, shape, _ in buildings:
        own, best = squares(shape), (1e-9, None)
        for other, parcel, outline, _ in parcels:
            share = len(own & squares(outline)) / len(own) if own and other == source else 0
            if share > best[0] or share == best[0] and best[1] and parcel < best[1]:
                best = share, parcel
        expected.append((source, name, best[1] or "", round(best[0], 6) if best[1] else -1))
    found = allocate_buildings(
        spark.createDataFrame([(s, n, placed(g), b) for s, n, g, b in buildings], BUILDINGS), spark.createDataFrame([(s, n, placed(g), f) for s, n, g, f in parcels], PARCELS))
    assert found.columns == ["source_id", "building_identifier", "parcel_identifier", "share"]
    assert sorted((a, b, c or "", -1 if d is None else round(d, 6)) for a, b, c, d in found.collect()) == sorted(expected)
    assert allocate_buildings(spark.createDataFrame([], BUILDINGS), spark.createDataFrame([], PARCELS)).count() == 0


def test_sites_equal_brute_force(spark):
    draw = random.Random(5)
    parcels = [(f"s{i % 2}", f"p{i // 2:03}", some_shape(draw, 150, 9), draw.choice((None, 5.0, 7.0))) for i in range(160)]
    parcels += [parcels[1], ("s0", "p001", [box(150, 150, 155, 155)], 9.0), ("s0", "none", None, 4.0)]
    buildings = [(f"s{i % 2}", f"b{i}", some_shape(draw, 150, 4), 0) for i in range(60)]
    land, areas = {}, {}
    for source, name, shape, area in parcels:
        if shape:
            land.setdefault((source, name), set()).update(squares(shape))
            areas.setdefault((source, name), []).append(area)
    for source, _, shape, _ in buildings:
        land = {key: own for key, own in land.items() if key[0] != source or not own & squares(shape)}
    root = {key: key for key in land}
    near = [(a, b) for a in land for b in land if a < b and a[0] == b[0] and apart(land[a], land[b]) <= 5]
    while any(root[a] != root[b] for a, b in near):
        for a, b in near:
            root[a] = root[b] = min(root[a], root[b])
    expected = {}
    for key, (source, site) in root.items():
        known = [a for a in areas[key] if a is not None]
        n, total = expected.get((source, site), (0, None))
        expected[source, site] = n + 1, (total or 0) + max(known) if known else total
    found = development_sites(
        spark.createDataFrame([(s, n, placed(g), f) for s, n, g, f in parcels], PARCELS), spark.createDataFrame([(s, n, placed(g), b) for s, n, g, b in buildings], BUILDINGS), gap=5)
    assert found.columns == ["source_id", "site", "parcels", "registered_area"]
    assert {(r.source_id, r.site): (r.parcels, r.registered_area) for r in found.collect()} == expected


def test_long_chains_are_one_site_and_a_building_in_a_hole_builds_nothing(spark):
    parcels = [("s", f"p{i:03}", [box(25 * i, 0, 25 * i + 10, 10)], 1.0) for i in range(60)]  # exactly 15 m apart
    parcels += [("s", "q", [[[(x + 3000, y) for x, y in ring] for ring in HOLED[0]]], 8.0), ("s", "r", [box(1485.001 + 15, 0, 1510, 10)], 1.0)]
    buildings = [("s", "b", [box(3004, 4, 3006, 6)], 0), ("s", "edge", [box(3010, 0, 3012, 4)], 0)]
    found = development_sites(spark.createDataFrame([(s, n, placed(g, 0), f) for s, n, g, f in parcels], PARCELS),
                              spark.createDataFrame([(s, n, placed(g, 0), b) for s, n, g, b in buildings], BUILDINGS)).collect()
    assert {(r.site, r.parcels, r.registered_area) for r in found} == {("p000", 60, 60.0), ("q", 1, 8.0), ("r", 1, 1.0)}


def test_components_of_a_long_chain_and_a_star_by_name(spark):
    links = spark.createDataFrame([(f"{i:03}", f"{i + 1:03}") for i in range(40)] + [("x", f"x{i}") for i in range(60)], "a string, b string")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {f"{i:03}": "000" for i in range(41)} | {"x": "x"} | {f"x{i}": "x" for i in range(60)}
