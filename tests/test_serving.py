import datetime
import os

import pytest

from landgrid.plans import serving as S
from landgrid.schemas import BUILDINGS_SCHEMA
from tests.oracle import assert_same_rows

CASES = [
    ("upsert_buildings", S.run_upsert_buildings, S.UPSERT_BUILDINGS_SQL),
    ("upsert_parcels", S.run_upsert_parcels, S.UPSERT_PARCELS_SQL),
    ("load_snapshot", S.run_load_snapshot, S.LOAD_SNAPSHOT_SQL),
    ("backfill_serving_tables", S.run_backfill_serving_tables, S.BACKFILL_BUILDINGS_SQL),
    ("geometry_to_wkt", S.run_geometry_to_wkt, S.GEOMETRY_TO_WKT_SQL),
    ("create_serving_tables", S.run_create_serving_tables, S.CREATE_SERVING_TABLES_SQL),
    ("building_registry_drift", S.run_building_registry_drift, S.BUILDING_REGISTRY_DRIFT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, data_dir, folder, name, job, sql):
    tables = os.path.join(data_dir, folder)
    assert_same_rows(job(spark, tables), tables, sql)


def test_upsert_is_idempotent_and_keeps_other_rows(spark, scratch_dir):
    from landgrid.operators import serving_store
    from landgrid.schemas import PREPARED_SCHEMA

    sync = datetime.datetime(2024, 8, 1)
    root = os.path.join(scratch_dir, "serving")
    registry = spark.createDataFrame(
        [("b1", None, 1.0, 1, "x", "old", None, datetime.datetime(2020, 1, 1)),
         ("b9", None, 9.0, 9, "y", "keep", None, datetime.datetime(2020, 1, 1))],
        BUILDINGS_SCHEMA)
    serving_store.create_if_missing(spark, root, "buildings", registry)
    import numpy as np

    from landgrid.functions.kernels import encode_wkb

    poly = encode_wkb([[np.array([[0, 0], [0, 1], [1, 1], [0, 0]], float)]], multi=False)
    row = lambda b, p, t: (b, p, poly, 2.0, None, "on", 5.0, "loc", "c", "D", "M", None, t, "20240801")
    prepared = spark.createDataFrame(
        [row("b1", "p1", "new"), row("b1", "p2", "newer"), row("b2", "p1", None)], PREPARED_SCHEMA)
    first = {r.identifier: r for r in S.upsert_table(spark, prepared, root, "buildings", "20240801", sync).collect()}
    second = {r.identifier: r for r in S.upsert_table(spark, prepared, root, "buildings", "20240801", sync).collect()}
    assert first == second
    assert first["b1"].on_parcel == "on" and first["b1"].type == "newer" and first["b1"].num_floors is None
    assert first["b1"].geometry[:9] == bytes.fromhex("010600000001000000")
    assert first["b9"].type == "keep" and first["b9"].fast_api_sync == datetime.datetime(2020, 1, 1)
    assert first["b2"].fast_api_sync == sync
    empty = spark.createDataFrame([], PREPARED_SCHEMA)
    third = {r.identifier: r for r in S.upsert_table(spark, empty, root, "buildings", "20240801", sync).collect()}
    assert third == first


def test_loading_a_day_twice_equals_loading_it_once(spark, data_dir, scratch_dir):
    from landgrid.operators import serving_store
    from landgrid.sources.tables import read_prepared, read_table
    from tests.oracle import normalise

    tables = os.path.join(data_dir, "odd")
    root = os.path.join(scratch_dir, "serving")
    serving_store.create_if_missing(spark, root, "parcels", read_table(spark, tables, "parcel_registry"))
    prepared = read_prepared(spark, tables)
    sync = datetime.datetime(2024, 8, 1, 12, 30)
    once = normalise([tuple(r) for r in S.upsert_table(spark, prepared, root, "parcels", "20240801", sync).collect()])
    twice = normalise([tuple(r) for r in S.upsert_table(spark, prepared, root, "parcels", "20240801", sync).collect()])
    assert once == twice
    assert len(serving_store.versions(spark, root, "parcels")) == 3


def test_catalog_tables_follow_each_commit(spark, data_dir, scratch_dir):
    from landgrid.operators import serving_store
    from landgrid.sources.tables import read_prepared, read_table

    tables = os.path.join(data_dir, "sf0.001")
    root = os.path.join(scratch_dir, "serving")
    serving_store.create_if_missing(spark, root, "buildings", read_table(spark, tables, "building_registry"))
    names = S.create_serving_tables(spark, root, database="serving_test")
    before = spark.table("serving_test.buildings").count()
    assert before == read_table(spark, tables, "building_registry").count()
    assert S.create_serving_tables(spark, root, database="serving_test") == names
    assert spark.table("serving_test.buildings").count() == before
    S.upsert_table(spark, read_prepared(spark, tables), root, "buildings", "20240801")
    serving_store.register(spark, root, "buildings", "serving_test", repoint=True)
    assert spark.table("serving_test.buildings").count() == serving_store.read(spark, root, "buildings").count()


def test_load_day_points_catalog_tables_at_the_new_versions(spark, data_dir, scratch_dir):
    from landgrid.operators import serving_store
    from landgrid.sources.tables import read_prepared

    tables = os.path.join(data_dir, "sf0.001")
    root = os.path.join(scratch_dir, "serving")
    report = S.load_day(spark, read_prepared(spark, tables), root, "20240801", database="serving_load_test")
    totals = {r.serving_table: r.total for r in report.collect()}
    for table in ("buildings", "parcels"):
        assert spark.table(f"serving_load_test.{table}").count() == totals[table]
        assert serving_store.read(spark, root, table).count() == totals[table]


def test_day_by_day_backfill_resumes_and_equals_one_pass(spark, data_dir, scratch_dir):
    from pyspark.sql import functions as F

    from landgrid.operators import serving_store
    from landgrid.sources.tables import read_prepared, read_table
    from tests.oracle import normalise

    tables = os.path.join(data_dir, "sf0.001")
    prepared = read_prepared(spark, tables)
    registries = {"buildings": read_table(spark, tables, "building_registry"),
                  "parcels": read_table(spark, tables, "parcel_registry")}
    sync = datetime.datetime(2024, 8, 1)
    one_pass = os.path.join(scratch_dir, "one")
    S.backfill(spark, prepared, one_pass, sync, current=registries)
    by_day = os.path.join(scratch_dir, "by_day")
    days = sorted(r.day for r in prepared.select("day").distinct().collect())
    # A stop after the first two days: only those are visible to the first run.
    first = S.backfill_by_day(spark, prepared.where(F.col("day").isin(days[:2])), by_day, sync, current=registries)
    rest = S.backfill_by_day(spark, prepared, by_day, sync, current=registries)
    assert first == days[:2] and rest == days[2:]
    assert S.backfill_by_day(spark, prepared, by_day, sync, current=registries) == []
    for table in ("buildings", "parcels"):
        a = normalise([tuple(r) for r in serving_store.read(spark, one_pass, table).collect()])
        b = normalise([tuple(r) for r in serving_store.read(spark, by_day, table).collect()])
        assert a == b


def test_a_stopped_backfill_job_goes_on_with_the_first_missing_day(spark, data_dir, scratch_dir, monkeypatch):
    tables, commit, done = os.path.join(data_dir, "sf0.001"), S.serving_store.commit, []

    def stop_after_three(*args, **kwargs):
        if len(done) == 3:
            raise RuntimeError("stopped")
        done.append(commit(*args, **kwargs))

    monkeypatch.setattr(S.serving_store, "commit", stop_after_three)
    with pytest.raises(RuntimeError):
        S.run_backfill_serving_tables(spark, tables, root=scratch_dir)
    monkeypatch.setattr(S.serving_store, "commit", lambda *args, **kwargs: done.append(commit(*args, **kwargs)))
    assert_same_rows(S.run_backfill_serving_tables(spark, tables, root=scratch_dir), tables, S.BACKFILL_BUILDINGS_SQL)
    assert len(done) == 3 + 2 * 3  # the second day again, and the two after it
