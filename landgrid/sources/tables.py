"""Readers for the stored tables of one data folder.

Every table is a Parquet dataset named ``<folder>/<table>.parquet``; the
prepared store may also be a ``day=YYYYMMDD`` partitioned folder, in which
case ``day`` is read as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landgrid.schemas import PREPARED_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_prepared(spark: SparkSession, folder: str, day: str | None = None) -> DataFrame:
    """The prepared store; with ``day`` only that snapshot (a partition filter)."""
    df = spark.read.schema(PREPARED_SCHEMA).parquet(table_path(folder, "prepared_rows"))
    if day is not None:
        df = df.where(F.col("day") == F.lit(day))
    return df
