import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F
from landgrid.plans import analytics, prepare, serving
from landgrid.sources.tables import read_prepared, read_table
from landgrid.streaming import arrivals as finished
from landgrid.streaming import ingest as stream_ingest
from landgrid.streaming import prepare as stream_prepare
from landgrid.streaming import upserts as stream_upserts
from tests.oracle import normalise


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_export_positions_match_pages(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, "sf0.01")
    exported = analytics.run_export_cadastral_listing(spark, tables, os.path.join(scratch_dir, "listing"))
    n = exported.count()
    positions = sorted(r.row_position for r in exported.select("row_position").collect())
    assert positions == list(range(n))
    for page in (0, 3):
        expected = analytics.run_list_cadastral(spark, tables, num_results=100, page=page)
        got = exported.where(F.col("row_position").between(100 * page, 100 * page + 99)).orderBy(
            "row_position").drop("row_position")
        assert [tuple(r) for r in got.collect()] == [tuple(r) for r in expected.collect()]


def test_paging_rejects_negative_values(spark, data_dir):
    with pytest.raises(ValueError):
        analytics.run_list_cadastral(spark, os.path.join(data_dir, "sf0.001"), num_results=-1)
    assert analytics.run_list_cadastral(spark, os.path.join(data_dir, "sf0.001"), page=10_000).count() == 0


def test_prepare_rerun_gives_the_same_day(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, "sf0.001")
    store = os.path.join(scratch_dir, "prepared")
    first = _rows(prepare.run_prepare_snapshot(spark, tables, store_root=store))
    second = _rows(prepare.run_prepare_snapshot(spark, tables, store_root=store))
    assert first == second and len(first) > 100


def test_stream_prepare_equals_batch(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    b, p = read_table(spark, tables, "building_layer"), read_table(spark, tables, "parcel_layer")
    assert _rows(stream_prepare.run_stream_prepare_sources(spark, tables)) == _rows(prepare.prepare_rows(b, p))


def test_stream_upserts_equal_day_by_day_loads(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    streamed = stream_upserts.run_stream_snapshot_upserts(spark, tables)
    import datetime

    current = read_table(spark, tables, "parcel_registry")
    prepared = read_prepared(spark, tables)
    for day in sorted(r.day for r in prepared.select("day").distinct().collect()):
        current = serving.upsert(current, prepared.where(F.col("day") == day), "parcels",
                                 datetime.datetime(2024, 8, 1))
    assert _rows(streamed) == _rows(current)


def test_streams_do_not_depend_on_how_tables_are_split(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, "sf0.001")
    for name in ("prepared_rows", "parcel_registry", "building_registry", "building_layer", "parcel_layer", "archive_members"):
        read_table(spark, tables, name).repartition(5).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    for run in (stream_prepare.run_stream_prepare_sources, stream_upserts.run_stream_snapshot_upserts, stream_ingest.run_stream_ingest_archives):
        assert _rows(run(spark, scratch_dir)) == _rows(run(spark, tables))


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def test_stream_upserts_resume_after_a_stop(spark, data_dir, scratch_dir):
    import datetime

    from landgrid.operators import serving_store
    from landgrid.schemas import PREPARED_SCHEMA

    tables = os.path.join(data_dir, "sf0.001")
    prepared = read_prepared(spark, tables)
    days = sorted(r.day for r in prepared.select("day").distinct().collect())
    arrivals = os.path.join(scratch_dir, "arrivals")
    root = os.path.join(scratch_dir, "serving")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    serving_store.create_if_missing(spark, root, "parcels", read_table(spark, tables, "parcel_registry"))
    sync = datetime.datetime(2024, 8, 1)

    stored = os.path.join(scratch_dir, "prepared")

    def arrive(day):  # every day is spread over several files
        prepared.where(F.col("day") == day).repartition(3).write.mode("append").parquet(stored)
        finished.announce(prepared.where(F.col("day") == day).select("day"), arrivals)

    def run_stream():
        stream_upserts.start_serving_upserts(
            finished.announcements(spark, arrivals, "day string"), lambda: spark.read.schema(PREPARED_SCHEMA).parquet(stored),
            root, checkpoint, sync, tables=("parcels",)).awaitTermination()

    for day in days[:2]:
        arrive(day)
    run_stream()
    versions_after_stop = len(serving_store.versions(spark, root, "parcels"))
    for day in days[2:]:
        arrive(day)
    run_stream()
    run_stream()  # nothing new: a restart adds nothing
    assert len(serving_store.versions(spark, root, "parcels")) == versions_after_stop + 1
    expected = read_table(spark, tables, "parcel_registry")
    for day in days:
        expected = serving.upsert(expected, prepared.where(F.col("day") == day), "parcels", sync)
    assert _rows(serving_store.read(spark, root, "parcels")) == _rows(expected)


def test_archive_file_stream_extracts_new_archives_after_a_restart(spark, scratch_dir):
    from landgrid import session
    from landgrid.operators import serving_store

    session.ship_package(spark)
    # Archive contents are made up for the test.
    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(incoming)
    raw = os.path.join(scratch_dir, "raw")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    with open(os.path.join(incoming, "north.zip"), "wb") as fh:
        fh.write(_zip({"n/GebaeudeBauwerk.shp": b"a", "n/GebaeudeBauwerk.dbf": b"b", "n/Liesmich.txt": b"c"}))
    stream_ingest.start_archive_file_stream(spark, incoming, raw, "20240801", checkpoint).awaitTermination()
    with open(os.path.join(incoming, "south.zip"), "wb") as fh:
        fh.write(_zip({"s/Flurstueck.shp": b"d", "../escape/Flurstueck.dbf": b"e"}))
    with open(os.path.join(incoming, "broken.zip"), "wb") as fh:
        fh.write(b"PK\x03\x04 not a zip")
    stream_ingest.start_archive_file_stream(spark, incoming, raw, "20240801", checkpoint).awaitTermination()
    day = os.path.join(raw, "day=20240801")
    assert sorted(os.listdir(os.path.join(day, "north.zip", "n"))) == ["GebaeudeBauwerk.dbf", "GebaeudeBauwerk.shp"]
    assert os.listdir(os.path.join(day, "south.zip", "s")) == ["Flurstueck.shp"]
    rejects = {(r.level, r.reason) for r in serving_store.read(
        spark, os.path.join(raw, "_ingest"), "rejects", stream_ingest.REJECT_SCHEMA).collect()}
    assert rejects == {("archive", "fetch_failed"), ("member", "path_escapes")}


def test_stream_prepare_writes_each_source_once_across_restarts(spark, data_dir, scratch_dir):
    from landgrid import session

    session.ship_package(spark)
    tables = os.path.join(data_dir, "sf0.001")
    buildings = read_table(spark, tables, "building_layer")
    parcels = read_table(spark, tables, "parcel_layer")
    sources = sorted(r.source_id for r in buildings.select("source_id").distinct().collect())
    arrivals = os.path.join(scratch_dir, "arrivals")
    store = os.path.join(scratch_dir, "prepared")
    checkpoint = os.path.join(scratch_dir, "checkpoint")

    stored = os.path.join(scratch_dir, "buildings")

    def arrive(source):  # every source is spread over several files
        buildings.where(F.col("source_id") == source).repartition(3).write.mode("append").parquet(stored)
        finished.announce(buildings.where(F.col("source_id") == source).select("source_id"), arrivals)

    def run_stream():
        stream_prepare.start_prepare_stream(
            finished.announcements(spark, arrivals, "source_id string"),
            lambda: spark.read.schema(buildings.schema).parquet(stored), lambda: parcels, store, checkpoint).awaitTermination()

    arrive(sources[0])
    run_stream()
    for source in sources[1:]:
        arrive(source)
    run_stream()
    run_stream()  # nothing new: a restart adds nothing
    got = stream_prepare.read_stream_store(spark, store, "20240801")
    assert _rows(got) == _rows(prepare.prepare_rows(buildings, parcels))


def test_deep_pages_match_the_exported_positions(spark, data_dir, scratch_dir):
    from landgrid.operators import paging

    tables = os.path.join(data_dir, "sf0.01")
    exported = analytics.run_export_cadastral_listing(spark, tables, os.path.join(scratch_dir, "listing"))
    old = paging._LARGEST_INT
    paging._LARGEST_INT = 50
    try:
        page = analytics.run_list_cadastral(spark, tables, num_results=100, page=7)
        rows = [tuple(r) for r in page.collect()]
    finally:
        paging._LARGEST_INT = old
    expected = exported.where(F.col("row_position").between(700, 799)).orderBy("row_position").drop("row_position")
    assert rows == [tuple(r) for r in expected.collect()] and len(rows) == 100


def test_a_page_far_past_the_end_is_empty(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    for page in (10_000, 10**9):
        assert analytics.run_list_cadastral(spark, tables, num_results=100, page=page).count() == 0


def test_creating_serving_tables_leaves_an_existing_one_alone(spark, scratch_dir):
    spark.sql(f"CREATE DATABASE own_tables LOCATION '{scratch_dir}/own'")
    spark.createDataFrame([("mine",)], "identifier string").write.saveAsTable("own_tables.buildings")
    serving.create_serving_tables(spark, f"{scratch_dir}/store", "own_tables")
    assert [r.identifier for r in spark.table("own_tables.buildings").collect()] == ["mine"]


def test_streamed_days_are_loaded_one_by_one(spark, data_dir, scratch_dir):
    from landgrid.streaming import arrivals

    days = spark.createDataFrame([("20240301",), ("20240101",), ("20240201",), ("20240101",)], "day string")
    arrivals.announce_in_order(days, f"{scratch_dir}/days")
    batches = []
    query = arrivals.announcements(spark, f"{scratch_dir}/days", "day string", one_by_one=True).writeStream.foreachBatch(
        lambda batch, _: batches.append([r.day for r in batch.collect()])).option("checkpointLocation", f"{scratch_dir}/progress").trigger(availableNow=True).start()
    query.awaitTermination()
    assert batches == [["20240101"], ["20240201"], ["20240301"]]
