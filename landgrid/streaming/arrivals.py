"""Announcements of finished units: complete days, sources or fetches.

A table may be stored in any number of files, and a unit may be spread over
several of them, so files say nothing about what is complete. Whoever finishes
a unit announces it: one small row in a folder of its own. The streams read
that folder and take each announced unit whole from its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def announce(units: DataFrame, folder: str) -> None:
    """Announce the distinct rows of ``units`` as finished."""
    units.distinct().write.mode("append").parquet(folder)


def announce_in_order(units: DataFrame, folder: str) -> None:
    """Announce the distinct values of one column (such as days, few by nature) in ascending order, each by itself."""
    for unit in units.distinct().orderBy(units.columns[0]).collect():
        units.sparkSession.createDataFrame([unit], units.schema).coalesce(1).write.mode("append").parquet(folder)


def announcements(spark: SparkSession, folder: str, schema: str, one_by_one: bool = False) -> DataFrame:
    """The announced units as a stream; ``one_by_one`` gives each announcement a batch, and so a checkpoint, of its own."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", 1) if one_by_one else reader).parquet(folder)


def whole_units(table: DataFrame, batch: DataFrame) -> DataFrame:
    """All rows of ``table`` that belong to a unit of ``batch``, matched on the columns of ``batch``."""
    return table.join(batch.distinct(), batch.columns, "left_semi").select(*table.columns)
