"""Physical plans: the join is an equi-join, scans prune columns and partitions."""

import os

import numpy as np
import pytest

from landgrid.functions import kernels
from landgrid.plans import analytics, prepare


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_spatial_join_is_an_equi_join(spark, data_dir):
    plan = _plan(prepare.run_spatial_join_within(spark, os.path.join(data_dir, "sf0.001")))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_analytics_read_only_the_columns_they_need(spark, data_dir):
    df = analytics.run_building_potential_for_day(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "geometry" not in read_schema and "building_area" in read_schema
    assert "PushedFilters: [IsNotNull(day), EqualTo(day,20240801)]" in plan


# Control points for EPSG:25832 to EPSG:4326: easting, northing, longitude, latitude.
CONTROL_POINTS = [
    (500000, 0, 9.000000000, 0.000000000),
    (500000, 5880000, 9.000000000, 53.069483145),
    (480000, 5880000, 8.701506258, 53.069108790),
    (487000, 5881000, 8.805937826, 53.078314246),
    (472000, 5933000, 8.577434000, 53.545151697),
]


@pytest.mark.parametrize("easting,northing,lon,lat", CONTROL_POINTS)
def test_reprojection_control_points(easting, northing, lon, lat):
    got_lon, got_lat = kernels.utm_to_lonlat(np.array([easting], float), np.array([northing], float), 9.0)
    assert abs(got_lon[0] - lon) < 1e-8 and abs(got_lat[0] - lat) < 1e-8
    back_e, back_n = kernels.lonlat_to_utm(got_lon, got_lat, 9.0)
    assert abs(back_e[0] - easting) < 1e-6 and abs(back_n[0] - northing) < 1e-6


def test_results_do_not_depend_on_partition_count(spark, data_dir):
    from tests.oracle import normalise

    tables = os.path.join(data_dir, "sf0.001")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append((
                [tuple(r) for r in analytics.run_list_cadastral(spark, tables).collect()],
                normalise([tuple(r) for r in analytics.run_top_type_per_district(spark, tables).collect()]),
                normalise([tuple(r) for r in prepare.run_spatial_join_within(spark, tables).collect()]),
            ))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]
