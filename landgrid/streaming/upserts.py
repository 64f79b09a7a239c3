"""Keep the serving tables current from a stream of arriving prepared days.

The stream carries announcements of finished days.  A batch takes those days
whole from the prepared rows, however they are split into files, and loads
them in day order with the same keyed upsert as the batch load (the latest day's
winner per key), and each table is committed as a new version.  Loading a
batch is idempotent, so when a restart replays the last batch the tables
end up the same: Spark's checkpoint holds the stream position, and no day
is skipped or applied twice with a different result.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from landgrid import session
from landgrid.operators import serving_store
from landgrid.plans.serving import upsert
from landgrid.sources.tables import read_prepared, read_table
from landgrid.streaming import arrivals


def start_serving_upserts(finished_days: DataFrame, prepared: Callable[[], DataFrame], serving_root: str, checkpoint_dir: str,
                          sync_time: datetime.datetime, tables=("parcels", "buildings"),
                          available_now: bool = True) -> StreamingQuery:
    """Start the stream; each batch upserts its days into ``tables`` under ``serving_root``.

    ``finished_days`` streams announced days (column ``day``); ``prepared``
    opens the prepared rows as they are when a batch begins.
    """
    spark = finished_days.sparkSession

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        rows = arrivals.whole_units(prepared(), batch)
        for table in tables:
            serving_store.create_if_missing(spark, serving_root, table)
            current = serving_store.read(spark, serving_root, table)
            serving_store.commit(spark, upsert(current, rows, table, sync_time, by_day=True),
                                 serving_root, table)

    writer = finished_days.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_stream_snapshot_upserts(spark: SparkSession, tables_dir: str,
                                sync_time: datetime.datetime | None = None) -> DataFrame:
    """Stream the stored prepared days into a copy of the registry; return the parcels table."""
    session.ship_package(spark)
    root = session.work_dir(spark, "serving-stream")
    serving_store.create_if_missing(spark, root, "parcels", read_table(spark, tables_dir, "parcel_registry"))
    serving_store.create_if_missing(spark, root, "buildings", read_table(spark, tables_dir, "building_registry"))
    sync_time = sync_time or datetime.datetime(2024, 8, 1)
    arrivals.announce_in_order(read_prepared(spark, tables_dir).select("day"), f"{root}/_days")
    query = start_serving_upserts(
        arrivals.announcements(spark, f"{root}/_days", "day string", one_by_one=True), lambda: read_prepared(spark, tables_dir), root, f"{root}/_checkpoint", sync_time)
    query.awaitTermination()
    return serving_store.read(spark, root, "parcels")
