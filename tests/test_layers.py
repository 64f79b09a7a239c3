import os

import pytest

from landgrid.plans import layers as L
from tests.oracle import assert_same_rows

CASES = [
    ("geometry_area", L.run_geometry_area, L.GEOMETRY_AREA_SQL),
    ("conform_types", L.run_conform_types, L.CONFORM_TYPES_SQL),
    ("duplicate_layer_records", L.run_duplicate_layer_records, L.DUPLICATE_LAYER_RECORDS_SQL),
    ("cross_source_districts", L.run_cross_source_districts, L.CROSS_SOURCE_DISTRICTS_SQL),
    ("archive_fetch_status", L.run_archive_fetch_status, L.ARCHIVE_FETCH_STATUS_SQL),
    ("ingest_archives", L.run_ingest_archives, L.INGEST_ARCHIVES_SQL),
    ("layer_pairing", L.run_layer_pairing, L.LAYER_PAIRING_SQL),
    ("bad_input_rejects", L.run_bad_input_rejects, L.BAD_INPUT_REJECTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, data_dir, folder, name, job, sql):
    tables = os.path.join(data_dir, folder)
    assert_same_rows(job(spark, tables), tables, sql)


def test_rejects_keep_the_raw_values(spark, data_dir):
    from pyspark.sql import functions as F

    from landgrid import session

    session.ship_package(spark)
    buildings = spark.read.parquet(os.path.join(data_dir, "odd", "building_layer.parquet"))
    conformed = L.conform_building_types(buildings)
    rejects = L.conform_rejects(conformed).collect()
    flagged = conformed.where("rejected").count()
    assert len(rejects) == flagged > 0
    assert all(r.raw_value is not None and r.raw_value.strip() != "" for r in rejects)
    rows, crs_rejects = L.reproject_layer(buildings, L.REGISTRY_SRIDS)
    assert rows.count() + crs_rejects.count() == buildings.count()
    reasons = {r.reason for r in crs_rejects.collect()}
    assert reasons <= {"missing_crs", "unsupported_crs"} and "missing_crs" in reasons
    assert crs_rejects.where(F.col("reason") == "missing_crs").count() == buildings.where("srid IS NULL").count()
