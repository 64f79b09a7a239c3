"""Ingest archive fetch results as they arrive.

The stream carries announcements of finished fetches (an archive and the time
it was fetched).  A batch takes those fetches whole from the archive listing,
which has a row per member or one for a failed fetch, and decides, with the same rules as the
batch ingest, which members the batch's latest successful fetch of each
archive provides; an archive fetched again replaces its member list, so the
extracted table always reflects each archive's latest successful fetch.
Rejects are appended per batch.  Every batch commits a new version of both
tables and is idempotent, so a restart that replays a batch adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from landgrid import session
from landgrid.operators import serving_store
from landgrid.sources import archives
from landgrid.sources.tables import table_path
from landgrid.streaming import arrivals

EXTRACTED_COLUMNS = ["archive_uri", "member_path", "source_id", "layer", "extension", "member_size"]
REJECT_SCHEMA = StructType([
    StructField("level", StringType()), StructField("subject", StringType()),
    StructField("layer", StringType()), StructField("reason", StringType()),
])


def _extracted_schema() -> StructType:
    """Extracted members plus the fetch time of the archive they came from."""
    return StructType([
        StructField("archive_uri", StringType()), StructField("member_path", StringType()),
        StructField("source_id", StringType()), StructField("layer", StringType()),
        StructField("extension", StringType()), StructField("member_size", LongType()),
        StructField("fetched_at", TimestampNTZType()),
    ])


def _read_or_empty(spark: SparkSession, root: str, table: str, schema: StructType) -> DataFrame:
    if serving_store.current_path(spark, root, table) is None:
        return spark.createDataFrame([], schema)
    return serving_store.read(spark, root, table, schema)


def start_ingest_stream(finished_fetches: DataFrame, listing: Callable[[], DataFrame], state_root: str, checkpoint_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    spark = finished_fetches.sparkSession
    extracted_schema = _extracted_schema()

    def ingest_batch(fetches: DataFrame, batch_id: int) -> None:
        batch = arrivals.whole_units(listing(), fetches)
        latest = (batch.where(F.col("http_status") == 200)
                  .groupBy("archive_uri").agg(F.max("fetched_at").alias("fetched_at")))
        selected = archives.ingest_selection(batch).join(latest, "archive_uri")
        current = _read_or_empty(spark, state_root, "extracted", extracted_schema)
        # Archives fetched successfully in this batch replace their members,
        # unless the stored fetch is newer (a replayed or late batch).
        stored_time = current.groupBy("archive_uri").agg(F.max("fetched_at").alias("stored_at"))
        newer = latest.join(stored_time, "archive_uri", "left").where(
            F.col("stored_at").isNull() | (F.col("fetched_at") >= F.col("stored_at"))).select("archive_uri")
        kept = current.join(newer, "archive_uri", "left_anti")
        fresh = selected.join(newer, "archive_uri", "left_semi")
        serving_store.commit(spark, kept.unionByName(fresh).select(*extracted_schema.names), state_root, "extracted")
        rejects = _read_or_empty(spark, state_root, "rejects", REJECT_SCHEMA)
        serving_store.commit(spark, rejects.unionByName(archives.member_rejects(batch)).distinct(),
                             state_root, "rejects")

    writer = finished_fetches.writeStream.foreachBatch(ingest_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def extracted_members(spark: SparkSession, state_root: str) -> DataFrame:
    return serving_store.read(spark, state_root, "extracted", _extracted_schema()).select(*EXTRACTED_COLUMNS)


def run_stream_ingest_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = session.work_dir(spark, "ingest-stream")
    listing = lambda: spark.read.schema(archives.LISTING_SCHEMA).parquet(table_path(tables_dir, "archive_members"))
    arrivals.announce(listing().select("archive_uri", "fetched_at"), f"{root}/_fetches")
    query = start_ingest_stream(
        arrivals.announcements(spark, f"{root}/_fetches", "archive_uri string, fetched_at timestamp_ntz"), listing,
        root, f"{root}/_checkpoint")
    query.awaitTermination()
    return extracted_members(spark, root)


def start_archive_file_stream(spark: SparkSession, archive_dir: str, raw_root: str, day: str,
                              checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Ingest ZIP files as they land in ``archive_dir``: list, select and extract each batch.

    Extraction writes each member under a temporary name and moves it into
    place, so a batch replayed after a restart rewrites the same files and
    adds nothing.  Rejected archives and members are kept with the state
    under ``raw_root/_ingest``.
    """
    stream = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("pathGlobFilter", "*.zip").load(archive_dir)
        .select(F.col("path").alias("archive_uri"),
                F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"), "content")
    )
    state_root = f"{raw_root.rstrip('/')}/_ingest"

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        listing = archives.list_zip_members(batch)
        selection = archives.ingest_selection(listing)
        archives.extract_members(batch, selection, raw_root, day).collect()
        rejects = _read_or_empty(spark, state_root, "rejects", REJECT_SCHEMA)
        serving_store.commit(spark, rejects.unionByName(archives.member_rejects(listing)).distinct(),
                             state_root, "rejects")

    writer = stream.writeStream.foreachBatch(ingest_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
