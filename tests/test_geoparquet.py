"""GeoParquet exports read with another reader, and compared with the rows that went in."""

import glob
import json
import os
import struct

import pyarrow.parquet as pq
import pytest

from landgrid.functions.kernels import WkbError, describe_wkb
from landgrid.schemas import PREPARED_SCHEMA

POINT = struct.pack("<BIdd", 1, 1, 8.5, 49.5)
EMPTY = struct.pack("<BII", 1, 6, 0)
NAMES = ["Tal/Berg", "tal/berg", "Süd ", "Süd ", "a=b%c", ""]


def polygon(x, y, parts=0):
    ring = struct.pack("<II10d", 1, 5, x, y, x, y + 1, x + 1, y + 1, x + 1, y, x, y)
    return struct.pack("<BII", 1, 6, parts) + (struct.pack("<BI", 1, 3) + ring) * parts if parts else struct.pack("<BI", 1, 3) + ring


def rows_of(spark, geometries):
    """One row for each district and geometry, the first one twice."""
    rows = [(f"b{i}", "p", g, 1.5, i, None, None, "x", "c", name, None, None, "t", "20240801") for name in NAMES for i, g in enumerate(geometries)]
    return spark.createDataFrame(rows + rows[:1], PREPARED_SCHEMA)


def files_below(folder):
    return {path: pq.ParquetFile(path) for path in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def test_descriptions_of_unreadable_geometries():
    assert describe_wkb(polygon(0, 0, 2))[0] == "MultiPolygon" and len(describe_wkb(EMPTY)[1]) == 0
    for data in (b"", POINT[:-1], POINT + b"x", struct.pack("<BI", 1, 99), struct.pack("<BII", 1, 3, 4_000_000_000)):
        with pytest.raises(WkbError):
            describe_wkb(data)
