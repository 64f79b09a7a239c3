"""Intermediate tables on the session's shared storage, and joins that move little text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landgrid import session


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the checkpoint folder and read it back, so later steps and lost executors reread files."""
    path = session.work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: The membership filter has FILTER_PARTS bitmaps of 32,768 bits: 8 MB, however many keys go in.
FILTER_PARTS = 2048


def split_by_keys(df: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose key may be in ``keys`` (one long column), and rows whose key certainly is not.

    The test is a bitmap of fixed size, so it is safe to broadcast. It only
    spares rows a shuffle: callers join the first part exactly.
    """
    spot = lambda column: F.pmod(F.xxhash64(column), F.lit(FILTER_PARTS * 32768))
    part, bit = (lambda s: F.floor(s / 32768).cast("int")), (lambda s: (s % 32768).cast("int"))
    marked = spot(F.col(keys.columns[0]))
    bitmaps = (
        keys.select(part(marked).alias("_part"), bit(marked).cast("long").alias("_bit"))
        .groupBy("_part").agg(F.expr("bitmap_construct_agg(_bit)").alias("_bitmap"))
    )
    own = spot(key)
    byte = F.conv(F.hex(F.substring("_bitmap", F.floor(bit(own) / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = df.withColumn("_part", part(own)).join(F.broadcast(bitmaps), "_part", "left").withColumn(
        "_maybe", F.coalesce(F.getbit(byte, bit(own) % 8) == 1, F.lit(False)))
    columns = [F.col(f"`{c}`") for c in df.columns]
    return found.where("_maybe").select(*columns), found.where("not _maybe").select(*columns)
