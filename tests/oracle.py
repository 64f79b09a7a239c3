"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb

ORACLE_TABLES = (
    "archive_members", "parcel_layer", "building_layer", "prepared_rows",
    "building_registry", "parcel_registry",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in ORACLE_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if glob.glob(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", float(f"{value:.12g}"))
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("b", bytes(value))
    if isinstance(value, datetime.datetime):
        return ("t", value.replace(tzinfo=None))
    return ("v", value)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_order_key)


def _order_key(row):
    """Sort by the exact columns first, so float noise cannot reorder rows."""
    return (repr(tuple(v for v in row if v[0] != "f")), repr(row))


def _close(a, b) -> bool:
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(got, expected) -> bool:
    return len(got) == len(expected) and all(
        len(r) == len(e) and all(_close(a, b) for a, b in zip(r, e)) for r, e in zip(got, expected))


def assert_same_rows(spark_df, tables_dir: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(tables_dir, sql)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    if ordered:
        assert same_rows([tuple(_norm(v) for v in r) for r in got], [tuple(_norm(v) for v in r) for r in expected])
    else:
        assert len(got) == len(expected), (len(got), len(expected))
        assert same_rows(normalise(got), normalise(expected))
