"""Delivered archives, snapshot history and parcel outlines."""

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F
from landgrid.plans import history, outlines
from landgrid.schemas import PREPARED_COLUMNS, PREPARED_SCHEMA
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_matches_sql(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    assert_same_rows(history.run_prepared_history(spark, tables), tables, history.PREPARED_HISTORY_SQL)


def test_history_splits_a_record_that_returns(spark, data_dir):
    rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", "prepared_rows.parquet")).limit(1)
    stored = rows.withColumn("day", F.explode(F.array(*map(F.lit, ["20240101", "20240301", "20240501"])))).unionByName(
        rows.select(*[F.lit("other").alias(c) if c == "type" else F.col(c) for c in PREPARED_COLUMNS],
                    F.lit("20240401").alias("day")))
    got = {(r.type == "other", r.valid_from, r.valid_to) for r in history.prepared_history(stored).collect()}
    assert got == {(False, "20240101", "20240301"), (False, "20240501", "20240501"), (True, "20240401", "20240401")}


def test_history_gathers_no_whole_day_in_one_task(spark):
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in PREPARED_SCHEMA if f.name not in ("building_identifier", "day")]
    stored = spark.range(400).select(F.col("id").cast("string").alias("building_identifier"), *columns,
                                     F.when(F.col("id") < 390, "20240101").otherwise("20240201").alias("day"))
    setting = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(setting)
    try:
        # No table counts as small, as with a large store.
        spark.conf.set(setting, "-1")
        found = history.prepared_history(stored)
        days = found.groupBy("valid_from", "valid_to").count().collect()
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, old)
    assert sorted(map(tuple, days)) == [("20240101", "20240101", 390), ("20240201", "20240201", 10)]
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_parcels_take_their_own_outline(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    before = {r.identifier: r for r in spark.read.parquet(f"{tables}/parcel_registry.parquet").collect()}
    after = outlines.run_parcel_outlines(spark, tables).collect()
    assert {r.identifier for r in after} == set(before) and len(after) == len(before)
    usable = {r.OID for r in spark.read.parquet(f"{tables}/parcel_layer.parquet").where(
        F.col("srid").isNotNull() & (F.size("shape") > 0)).select("OID").collect()}
    changed = {r.identifier for r in after if r.geometry != before[r.identifier].geometry}
    assert changed == usable & set(before) and changed
    assert all(r == before[r.identifier] for r in after if r.identifier not in changed)
