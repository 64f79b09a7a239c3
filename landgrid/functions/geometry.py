"""Geometry column functions.

Shapes travel as ``array<array<array<struct<x:double,y:double>>>>`` (polygons,
then rings with the shell first, then closed point lists) and are stored as
WKB ``binary``.  Area and bounding boxes are built-in Spark expressions; the
functions that need real numerics (reprojection, WKB/WKT, exact containment)
are Arrow UDFs that work on whole column batches with NumPy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from landgrid.functions import kernels, projections

POINT_TYPE = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
SHAPE_TYPE = ArrayType(ArrayType(ArrayType(POINT_TYPE)))

# EPSG codes of the coordinate systems that shapes can be reprojected from.
SUPPORTED_SRIDS = tuple(projections.TO_DEGREES)


# ---------------------------------------------------------------------------
# Built-in expressions
# ---------------------------------------------------------------------------


def _ring_area(ring: Column) -> Column:
    """Absolute shoelace area of a closed ring, relative to its first point."""
    x0 = ring[0]["x"]
    y0 = ring[0]["y"]
    twice = F.aggregate(
        F.sequence(F.lit(0), F.size(ring) - 2),
        F.lit(0.0),
        lambda acc, i: acc
        + (ring[i]["x"] - x0) * (ring[i + 1]["y"] - y0)
        - (ring[i + 1]["x"] - x0) * (ring[i]["y"] - y0),
    )
    return F.when(F.size(ring) >= 3, F.abs(twice) / 2.0).otherwise(F.lit(0.0))


def shape_area(shape: Column) -> Column:
    """Planar area in coordinate units: shells add, holes subtract, parts add.

    Null stays null and a shape without polygons has area 0.
    """
    polygon_area = lambda rings: F.when(
        F.size(rings) == 0, F.lit(0.0)
    ).otherwise(
        _ring_area(rings[0])
        - F.aggregate(F.slice(rings, 2, F.greatest(F.size(rings) - 1, F.lit(0))), F.lit(0.0),
                      lambda acc, r: acc + _ring_area(r))
    )
    return F.aggregate(F.transform(shape, polygon_area), F.lit(0.0), lambda acc, a: acc + a)


def shape_points(shape: Column) -> Column:
    return F.flatten(F.flatten(shape))


def shape_bbox(shape: Column) -> Column:
    """Struct of xmin, ymin, xmax, ymax; null for null or empty shapes."""
    pts = shape_points(shape)
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return F.when(F.size(pts) > 0, F.struct(
        F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax"),
    ))


def is_empty_shape(shape: Column) -> Column:
    """True for null shapes and shapes without any point."""
    return shape.isNull() | (F.size(shape_points(shape)) == 0)


# ---------------------------------------------------------------------------
# Arrow helpers
# ---------------------------------------------------------------------------


def _unnest(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Zero-based offsets of a list array and exactly the child values they cover."""
    if not len(lists):  # an array without lists may lack even its first offset
        return np.zeros(1, np.int64), lists.values.slice(0, 0)
    off = lists.offsets.to_numpy().astype(np.int64)
    child = lists.values.slice(int(off[0]), int(off[-1] - off[0]))
    return off - off[0], child


def _levels(arr: pa.Array):
    """Offsets of the three list levels and the flat x/y arrays, for any slicing."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    poly_off, rings = _unnest(arr)
    ring_off, points = _unnest(rings)
    pt_off, pts = _unnest(points)
    xs = pts.field("x").to_numpy(zero_copy_only=False).astype(np.float64)
    ys = pts.field("y").to_numpy(zero_copy_only=False).astype(np.float64)
    return arr, poly_off, ring_off, pt_off, xs, ys


def shapes_from_arrow(arr: pa.Array) -> list:
    """Per row: None or a list of polygons, each a list of (n, 2) ring arrays."""
    arr, poly_off, ring_off, pt_off, xs, ys = _levels(arr)
    xy = np.column_stack([xs, ys]) if xs.shape[0] else np.empty((0, 2))
    valid = arr.is_valid().to_numpy(zero_copy_only=False)
    out = []
    for i in range(len(arr)):
        if not valid[i]:
            out.append(None)
            continue
        polygons = []
        for p in range(poly_off[i], poly_off[i + 1]):
            polygons.append([xy[pt_off[r]:pt_off[r + 1]] for r in range(ring_off[p], ring_off[p + 1])])
        out.append(polygons)
    return out


def _arrow_shape_type() -> pa.DataType:
    point = pa.struct([pa.field("x", pa.float64()), pa.field("y", pa.float64())])
    return pa.list_(pa.list_(pa.list_(point)))


def shapes_to_arrow(shapes: list) -> pa.Array:
    return pa.array(
        [None if s is None else [[[{"x": float(x), "y": float(y)} for x, y in r] for r in p] for p in s]
         for s in shapes],
        type=_arrow_shape_type(),
    )


# ---------------------------------------------------------------------------
# Arrow UDFs
# ---------------------------------------------------------------------------


@arrow_udf(SHAPE_TYPE)
def _reproject_batch(shape: pa.Array, srid: pa.Array) -> pa.Array:
    """Every vertex from its system (by EPSG code) to lon/lat degrees.

    Keeps the nesting and point counts; rows with an unsupported or null
    code come back null, and EPSG:4326 passes through unchanged.
    """
    arr, poly_off, ring_off, pt_off, xs, ys = _levels(shape)
    codes = np.where(pc.is_null(srid).to_numpy(zero_copy_only=False), -1, srid.to_numpy(zero_copy_only=False)).astype(np.int64)
    point_code = np.repeat(codes, np.diff(pt_off[ring_off[poly_off]]))
    lon, lat = np.full(len(xs), np.nan), np.full(len(xs), np.nan)
    for code in np.intersect1d(codes, SUPPORTED_SRIDS):
        mine = point_code == code
        lon[mine], lat[mine] = projections.TO_DEGREES[int(code)](xs[mine], ys[mine])
    pts = pa.StructArray.from_arrays([pa.array(lon), pa.array(lat)], names=["x", "y"])
    ring_arr = pa.ListArray.from_arrays(pa.array(pt_off, type=pa.int32()), pts)
    poly_arr = pa.ListArray.from_arrays(pa.array(ring_off, type=pa.int32()), ring_arr)
    row_ok = arr.is_valid().to_numpy(zero_copy_only=False) & np.isin(codes, SUPPORTED_SRIDS)
    row_offsets = pa.array(poly_off, type=pa.int32())
    return pa.ListArray.from_arrays(row_offsets, poly_arr, mask=pa.array(~row_ok))


# Marked non-deterministic only so the optimizer never copies it below a
# filter or exchange: pushed-down filters on its output would otherwise make
# Spark evaluate the reprojection twice.
reproject_to_wgs84 = _reproject_batch.asNondeterministic()


@arrow_udf(BinaryType())
def shape_to_wkb(shape: pa.Array) -> pa.Array:
    """Little-endian WKB: a polygon for one part, else a multipolygon."""
    out = []
    for polygons in shapes_from_arrow(shape):
        if polygons is None or len(polygons) == 0:
            out.append(None)
        else:
            out.append(kernels.encode_wkb(polygons, multi=len(polygons) > 1))
    return pa.array(out, type=pa.binary())


def _format_numbers(values: np.ndarray) -> pa.Array:
    """Shortest plain decimals that read back to the same doubles, without '.0'."""
    text = pc.cast(pa.array(values, type=pa.float64()), pa.string())
    scientific = np.asarray(pc.match_substring(text, "e").to_numpy(zero_copy_only=False), dtype=bool)
    if scientific.any():
        fixed = text.to_numpy(zero_copy_only=False).astype(object)
        for i in np.nonzero(scientific)[0]:
            fixed[i] = kernels.format_number(values[i])
        text = pa.array(fixed, type=pa.string())
    return text


def _wrap(text: pa.Array, left: str, right: str) -> pa.Array:
    return pc.binary_join_element_wise(left, text, right, "")


def wkt_batch(values: list) -> pa.Array:
    """WKT of a list of WKB values, built with Arrow list joins over all coordinates at once."""
    kinds, xs, ys = [], [], []
    ring_sizes, poly_sizes, row_sizes = [], [], []
    for data in values:
        if data is None:
            kinds.append(None)
            row_sizes.append(0)
            continue
        try:
            gtype, polygons = kernels.decode_wkb(data)
        except kernels.WkbError:
            kinds.append(None)
            row_sizes.append(0)
            continue
        kinds.append(gtype)
        row_sizes.append(len(polygons))
        for rings in polygons:
            poly_sizes.append(len(rings))
            for ring in rings:
                ring_sizes.append(ring.shape[0])
                xs.append(ring[:, 0])
                ys.append(ring[:, 1])
    x = np.concatenate(xs) if xs else np.empty(0)
    y = np.concatenate(ys) if ys else np.empty(0)
    points = pc.binary_join_element_wise(_format_numbers(x), _format_numbers(y), " ")

    def grouped(items: pa.Array, sizes: list) -> pa.Array:
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int32))
        return _wrap(pc.binary_join(pa.ListArray.from_arrays(offsets, items), ", "), "(", ")")

    rings_text = grouped(points, ring_sizes)
    polys_text = grouped(rings_text, poly_sizes)
    rows_text = grouped(polys_text, row_sizes).to_pylist()
    out = []
    for kind, text in zip(kinds, rows_text):
        if kind is None:
            out.append(None)
        elif kind == kernels.WKB_POLYGON:
            out.append("POLYGON EMPTY" if text == "()" else "POLYGON " + text[1:-1])
        else:
            out.append("MULTIPOLYGON EMPTY" if text == "()" else "MULTIPOLYGON " + text)
    return pa.array(out, type=pa.string())


@arrow_udf(StringType())
def wkb_to_wkt(wkb: pa.Array) -> pa.Array:
    """WKT text of polygon and multipolygon WKB; null for null or unreadable bytes."""
    return wkt_batch(wkb.to_pylist())


@arrow_udf(BinaryType())
def canonical_wkb(wkb: pa.Array) -> pa.Array:
    """Little-endian re-encoding of polygon and multipolygon WKB, type kept.

    Two footprints print as the same WKT exactly when their canonical bytes
    are equal; unreadable bytes are passed through unchanged.
    """
    out = []
    for data in wkb.to_pylist():
        if data is None:
            out.append(None)
            continue
        try:
            gtype, polygons = kernels.decode_wkb(data)
            if gtype == kernels.WKB_POLYGON:
                out.append(kernels.encode_wkb(polygons, multi=False))
            else:
                out.append(kernels.encode_wkb(polygons, multi=True))
        except (kernels.WkbError, ValueError):
            out.append(data)
    return pa.array(out, type=pa.binary())


MULTIPOLYGON_RESULT = StructType([
    StructField("geometry", BinaryType()),
    StructField("error", StringType()),
])


@arrow_udf(MULTIPOLYGON_RESULT)
def wkb_to_multipolygon(wkb: pa.Array) -> pa.Array:
    """Polygon or multipolygon WKB as little-endian multipolygon WKB.

    Returns ``(geometry, error)``: a reason in ``error`` for other types or
    unreadable bytes; null input gives null geometry and no error.
    """
    geoms, errors = [], []
    for data in wkb.to_pylist():
        if data is None:
            geoms.append(None)
            errors.append(None)
            continue
        try:
            _, polygons = kernels.decode_wkb(data)
            geoms.append(kernels.encode_wkb(polygons, multi=True))
            errors.append(None)
        except kernels.WkbError as exc:
            geoms.append(None)
            errors.append("not_polygonal" if "not polygonal" in str(exc) else "unreadable")
    return pa.StructArray.from_arrays(
        [pa.array(geoms, type=pa.binary()), pa.array(errors, type=pa.string())],
        names=["geometry", "error"],
    )


@arrow_udf(ArrayType(ArrayType(ArrayType(POINT_TYPE))))
def wkb_to_shape(wkb: pa.Array) -> pa.Array:
    """Polygonal WKB back to the nested shape form; null when unreadable."""
    shapes = []
    for data in wkb.to_pylist():
        if data is None:
            shapes.append(None)
            continue
        try:
            shapes.append(kernels.decode_wkb(data)[1])
        except kernels.WkbError:
            shapes.append(None)
    return shapes_to_arrow(shapes)


def _flat(arr: pa.Array):
    """Offsets, coordinates and validity of a shape column, for the batch kernels."""
    arr, poly_off, ring_off, pt_off, xs, ys = _levels(arr)
    valid = arr.is_valid().to_numpy(zero_copy_only=False)
    return poly_off.astype(np.int64), ring_off.astype(np.int64), pt_off.astype(np.int64), xs, ys, valid


def _points_per_row(levels) -> np.ndarray:
    poly_off, ring_off, pt_off = levels[0], levels[1], levels[2]
    return np.diff(pt_off[ring_off[poly_off]])


@arrow_udf(BooleanType())
def shape_within(building: pa.Array, parcel: pa.Array) -> pa.Array:
    """Exact planar test: the building lies within the parcel (see within_batch).

    Rows are processed in chunks whose (building points x parcel points)
    work stays bounded, so parcels with many vertices cannot blow up memory.
    """
    from landgrid.functions import within_batch

    if isinstance(building, pa.ChunkedArray):
        building = building.combine_chunks()
    if isinstance(parcel, pa.ChunkedArray):
        parcel = parcel.combine_chunks()
    n = len(building)
    out = np.zeros(n, dtype=bool)
    if n == 0:
        return pa.array(out)
    work = (_points_per_row(_flat(building)) + 1) * (_points_per_row(_flat(parcel)) + 1)
    bounds = np.cumsum(work)
    start = 0
    while start < n:
        base = bounds[start - 1] if start else 0
        stop = int(np.searchsorted(bounds, base + within_batch.MAX_CHUNK_WORK, side="right"))
        stop = min(max(stop, start + 1), n)
        out[start:stop] = within_batch.within_many(
            _flat(building.slice(start, stop - start)), _flat(parcel.slice(start, stop - start)))
        start = stop
    return pa.array(out, type=pa.bool_())


def _overlay(measure: str, first: pa.Array, second: pa.Array) -> np.ndarray:
    """A measure of ``overlay`` for all rows, some thousand points at a time."""
    from landgrid.functions import overlay

    first, second = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in (first, second))
    points = np.cumsum(_points_per_row(_flat(first)) + _points_per_row(_flat(second)) + 1) if len(first) else np.zeros(0)
    cuts = np.flatnonzero(np.diff(points // OVERLAY_POINTS, prepend=0, append=np.inf))
    found, start = [np.zeros(0)], 0
    for end in np.minimum(cuts + 1, len(first)):
        if end > start:
            found.append(getattr(overlay, measure)(_flat(first.slice(start, end - start)), _flat(second.slice(start, end - start))))
            start = end
    return np.concatenate(found)


# Points of both shapes that are measured together.
OVERLAY_POINTS = 20_000


@arrow_udf(DoubleType())
def shared_area(first: pa.Array, second: pa.Array) -> pa.Array:
    """Planar area that two shapes have in common; 0 for null and empty shapes."""
    return pa.array(_overlay("shared_areas", first, second))


@arrow_udf(DoubleType())
def shape_distance(first: pa.Array, second: pa.Array) -> pa.Array:
    """Shortest planar distance between two shapes, 0 if they touch or overlap; null for null and empty shapes."""
    return pa.array(_overlay("distances", first, second), from_pandas=True)
