"""Hand-made polygons for containment and area checks (planar coordinates)."""


def box(x0, y0, x1, y1):
    return [[(x0, y0), (x0, y1), (x1, y1), (x1, y0), (x0, y0)]]


SQUARE = [box(0, 0, 10, 10)]
HOLED = [box(0, 0, 10, 10) + [[(4, 4), (4, 6), (6, 6), (6, 4), (4, 4)]]]
CONCAVE = [[[(0, 0), (10, 0), (10, 10), (7, 10), (7, 3), (3, 3), (3, 10), (0, 10), (0, 0)]]]
TWO_PART = [box(0, 0, 4, 4), box(6, 0, 10, 4)]

PARCEL_AREAS = {"square": (SQUARE, 100.0), "holed": (HOLED, 96.0), "concave": (CONCAVE, 72.0),
                "two_part": (TWO_PART, 32.0)}

# (parcel, building, within)
WITHIN_CASES = [
    ("square", [box(2, 2, 4, 4)], True),
    ("square", [box(0, 0, 4, 4)], True),
    ("square", [box(0, 0, 10, 10)], True),
    ("square", [box(8, 2, 12, 4)], False),
    ("square", [box(10, 0, 12, 2)], False),
    ("square", [], False),
    ("holed", [box(1, 1, 3, 3)], True),
    ("holed", [box(4.5, 4.5, 5.5, 5.5)], False),
    ("holed", [box(3, 3, 7, 7)], False),
    ("holed", [box(4, 4, 6, 6)], False),
    ("concave", [box(1, 5, 9, 7)], False),
    ("concave", [box(3, 3, 7, 10)], False),
    ("concave", [box(1, 1, 9, 3)], True),
    ("two_part", [box(7, 1, 9, 3)], True),
    ("two_part", [box(1, 1, 9, 3)], False),
    ("two_part", [box(1, 1, 3, 3), box(7, 1, 9, 3)], True),
]


def to_rows(shape):
    return [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in poly] for poly in shape]


def to_wkt(shape) -> str:
    def rings(poly):
        return "(" + ", ".join("(" + ", ".join(f"{p['x']!r} {p['y']!r}" for p in ring) + ")" for ring in poly) + ")"
    if not shape:
        return "MULTIPOLYGON EMPTY"
    return "MULTIPOLYGON (" + ", ".join(rings(p) for p in shape) + ")"
