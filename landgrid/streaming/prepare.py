"""Prepare sources as they arrive, appending each to the day's store.

The stream carries announcements of sources whose layers are both complete.
A batch takes those sources whole from the two layers, runs the same matching as
the batch prepare and writes the rows under ``root/day=D/source_id=<id>/district=X``:
each source is staged and moved into place with one rename, so readers see
whole sources only, and a source already in place is never written again,
which makes a replayed batch after a restart a no-op.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from landgrid import session
from landgrid.operators.snapshots import _fs
from landgrid.plans.prepare import prepare_rows
from landgrid.schemas import DEFAULT_DAY, PREPARED_COLUMNS, PREPARED_SCHEMA
from landgrid.sources.tables import read_table
from landgrid.streaming import arrivals


def _commit_sources(spark: SparkSession, staged: str, day_dir: str) -> None:
    fs, Path = _fs(spark, staged)
    if not fs.exists(Path(staged)):
        return
    fs.mkdirs(Path(day_dir))
    for status in fs.listStatus(Path(staged)):
        name = status.getPath().getName()
        if not name.startswith("source_id="):
            continue
        target = Path(f"{day_dir}/{name}")
        if not fs.exists(target):
            fs.rename(status.getPath(), target)


def start_prepare_stream(finished_sources: DataFrame, buildings: Callable[[], DataFrame],
                         parcels: Callable[[], DataFrame], store_root: str,
                         checkpoint_dir: str, day: str = DEFAULT_DAY,
                         available_now: bool = True) -> StreamingQuery:
    spark = finished_sources.sparkSession
    day_dir = f"{store_root.rstrip('/')}/day={day}"

    def prepare_batch(batch: DataFrame, batch_id: int) -> None:
        rows = prepare_rows(arrivals.whole_units(buildings(), batch), arrivals.whole_units(parcels(), batch), day, keep_source=True)
        staged = f"{store_root.rstrip('/')}/_staging/batch-{batch_id}-{uuid.uuid4().hex[:8]}"
        rows.drop("day").write.partitionBy("source_id", "district").parquet(staged)
        _commit_sources(spark, staged, day_dir)

    writer = finished_sources.writeStream.foreachBatch(prepare_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_stream_store(spark: SparkSession, store_root: str, day: str | None = None) -> DataFrame:
    """Prepared rows written by the stream; the source level is dropped."""
    schema = StructType(PREPARED_SCHEMA.fields + [StructField("source_id", StringType())])
    df = spark.read.schema(schema).option("basePath", store_root).parquet(store_root).select(*PREPARED_SCHEMA.names)
    return df if day is None else df.where(F.col("day") == day)


def run_stream_prepare_sources(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    session.ship_package(spark)
    root = session.work_dir(spark, "prepared-stream")
    layers = [lambda name=name: read_table(spark, tables_dir, name) for name in ("building_layer", "parcel_layer")]
    arrivals.announce(layers[0]().select("source_id"), f"{root}/_sources")
    query = start_prepare_stream(
        arrivals.announcements(spark, f"{root}/_sources", "source_id string"), *layers, root, f"{root}/_checkpoint", day)
    query.awaitTermination()
    return read_stream_store(spark, root, day).select(*PREPARED_COLUMNS, "day")
