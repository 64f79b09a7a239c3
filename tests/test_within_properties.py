"""Batch containment test against JTS on random shapes with many touching edges."""

import numpy as np
import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from landgrid.functions.geometry import _arrow_shape_type, _flat
from landgrid.functions.within_batch import within_many
from tests.geometry_cases import to_wkt


def _box(x0, y0, w, h):
    return [(x0, y0), (x0, y0 + h), (x0 + w, y0 + h), (x0 + w, y0), (x0, y0)]


def _l_shape(x0, y0, w, h, cw, ch):
    # Rectangle with its top-right corner cut away (clockwise).
    return [(x0, y0), (x0, y0 + h), (x0 + w - cw, y0 + h), (x0 + w - cw, y0 + h - ch),
            (x0 + w, y0 + h - ch), (x0 + w, y0), (x0, y0)]


coord = st.integers(0, 6)
size = st.integers(1, 5)


@st.composite
def polygon(draw):
    x0, y0, w, h = draw(coord), draw(coord), draw(size), draw(size)
    kind = draw(st.sampled_from(["box", "l", "holed"]))
    if kind == "l" and w > 1 and h > 1:
        return [_l_shape(x0, y0, w, h, draw(st.integers(1, w - 1)), draw(st.integers(1, h - 1)))]
    if kind == "holed" and w > 2 and h > 2:
        hx, hy = draw(st.integers(x0 + 1, x0 + w - 2)), draw(st.integers(y0 + 1, y0 + h - 2))
        hole = list(reversed(_box(hx, hy, 1, 1)))
        return [_box(x0, y0, w, h), hole]
    return [_box(x0, y0, w, h)]


shape = st.lists(polygon(), min_size=1, max_size=2)


def _rows(shape_):
    return [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in poly] for poly in shape_]


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(shape, shape), min_size=1, max_size=25))
def test_batch_kernel_matches_jts(spark, pairs):
    jvm = spark.sparkContext._jvm
    reader = jvm.org.locationtech.jts.io.WKTReader(jvm.org.locationtech.jts.geom.GeometryFactory())
    t = _arrow_shape_type()
    b = pa.array([_rows(p[0]) for p in pairs], type=t)
    p = pa.array([_rows(p[1]) for p in pairs], type=t)
    got = within_many(_flat(b), _flat(p))
    for i, (bs, ps) in enumerate(pairs):
        bg = reader.read(to_wkt(_rows(bs)))
        pg = reader.read(to_wkt(_rows(ps)))
        if not (bg.isValid() and pg.isValid()):
            continue
        assert bool(got[i]) == bool(bg.within(pg)), (to_wkt(_rows(bs)), to_wkt(_rows(ps)))


def test_sliced_batches_decode_like_fresh_ones(data_dir):
    import os

    import pyarrow.parquet as pq

    from landgrid.functions.geometry import shapes_from_arrow

    path = os.path.join(data_dir, "sf0.01", "building_layer.parquet")
    column = pq.read_table(path, columns=["shape"]).column("shape").combine_chunks()
    for start in (0, 3, 1001):
        part = column.slice(start, 300)
        fresh = pa.array(part.to_pylist(), type=part.type)
        assert within_many(_flat(part), _flat(part)).tolist() == within_many(_flat(fresh), _flat(fresh)).tolist()
        for a, b in zip(shapes_from_arrow(part), shapes_from_arrow(fresh)):
            assert (a is None) == (b is None)
            if a is not None:
                assert [[r.tolist() for r in p] for p in a] == [[r.tolist() for r in p] for p in b]
