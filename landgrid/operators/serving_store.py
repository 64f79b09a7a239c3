"""Versioned Parquet tables for the serving layer.

Each table lives in ``root/<table>/`` as numbered versions ``v=000001``,
``v=000002``...; the current table is the highest version.  A new version is
written under ``root/<table>/_staging/<unique>`` and renamed to the next
number, so a table is never overwritten while it is read, readers never see
a half-written version, and a second writer racing for the same number
fails instead of clobbering.  Old versions stay for rollback and are not
deleted here.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landgrid.schemas import SERVING_SCHEMAS

_VERSION = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    Path = jvm.org.apache.hadoop.fs.Path
    return Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), Path


def table_root(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def versions(spark: SparkSession, root: str, table: str) -> list[int]:
    fs, Path = _fs(spark, root)
    path = Path(table_root(root, table))
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        m = _VERSION.match(status.getPath().getName())
        if m and status.isDirectory():
            found.append(int(m.group(1)))
    return sorted(found)


def current_path(spark: SparkSession, root: str, table: str) -> str | None:
    vs = versions(spark, root, table)
    return f"{table_root(root, table)}/v={vs[-1]:06d}" if vs else None


def read(spark: SparkSession, root: str, table: str, schema: StructType | None = None) -> DataFrame:
    path = current_path(spark, root, table)
    if path is None:
        raise FileNotFoundError(f"serving table {table} does not exist under {root}")
    return spark.read.schema(schema or SERVING_SCHEMAS[table]).parquet(path)


def commit(spark: SparkSession, df: DataFrame, root: str, table: str) -> str:
    """Write ``df`` as the next version of ``table`` and make it current."""
    fs, Path = _fs(spark, root)
    staged = f"{table_root(root, table)}/_staging/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staged)
    vs = versions(spark, root, table)
    target = f"{table_root(root, table)}/v={(vs[-1] + 1 if vs else 1):06d}"
    if fs.exists(Path(target)) or not fs.rename(Path(staged), Path(target)):
        raise IOError(f"another writer committed {target} first")
    return target


def create_if_missing(spark: SparkSession, root: str, table: str, initial: DataFrame | None = None) -> bool:
    """Create the namespace folder and the table (empty, or from ``initial``) when missing.

    Returns True when the table was created; an existing table is left alone.
    """
    fs, Path = _fs(spark, root)
    fs.mkdirs(Path(root))
    if versions(spark, root, table):
        return False
    schema = SERVING_SCHEMAS[table]
    df = initial.select(*schema.names) if initial is not None else spark.createDataFrame([], schema)
    commit(spark, df, root, table)
    return True


def register(spark: SparkSession, root: str, table: str, database: str = "serving", repoint: bool = False) -> str:
    """Create the namespace and a catalog table over the current version when missing.

    Lets users query ``serving.buildings`` by name. A table that exists is left
    alone unless ``repoint`` is set: a load sets it, to move the table's
    location to the version it committed.
    """
    path = current_path(spark, root, table)
    if path is None:
        raise FileNotFoundError(f"serving table {table} does not exist under {root}")
    name = f"{database}.{table}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root.rstrip('/')}/_catalog'")
    if spark.catalog.tableExists(name):
        if not repoint:
            return name
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SERVING_SCHEMAS[table].fields)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{path}'")
    return name
