import os

import pytest

from landgrid.plans import analytics as A
from tests.oracle import assert_same_rows

CASES = [
    ("distinct_records", A.run_distinct_records, A.DISTINCT_RECORDS_SQL, False),
    ("district_area_totals", A.run_district_area_totals, A.DISTRICT_AREA_TOTALS_SQL, False),
    ("building_potential", A.run_building_potential, A.BUILDING_POTENTIAL_SQL, True),
    ("building_potential_for_day", A.run_building_potential_for_day, A.BUILDING_POTENTIAL_FOR_DAY_SQL, True),
    ("building_potential_parcels_once", A.run_building_potential_parcels_once,
     A.BUILDING_POTENTIAL_PARCELS_ONCE_SQL, True),
    ("top_type_per_district", A.run_top_type_per_district, A.TOP_TYPE_PER_DISTRICT_SQL, False),
    ("dominant_land_use", A.run_dominant_land_use, A.DOMINANT_LAND_USE_SQL, True),
    ("dominant_land_use_for_day", A.run_dominant_land_use_for_day, A.DOMINANT_LAND_USE_FOR_DAY_SQL, True),
    ("land_use_breakdown", A.run_land_use_breakdown, A.LAND_USE_BREAKDOWN_SQL, True),
    ("land_use_breakdown_for_day", A.run_land_use_breakdown_for_day, A.LAND_USE_BREAKDOWN_FOR_DAY_SQL, True),
    ("district_day_summary", A.run_district_day_summary, A.DISTRICT_DAY_SUMMARY_SQL, False),
    ("snapshot_changes", A.run_snapshot_changes, A.SNAPSHOT_CHANGES_SQL, False),
    ("list_cadastral", A.run_list_cadastral, A.LIST_CADASTRAL_SQL, True),
    ("list_cadastral_for_day", A.run_list_cadastral_for_day, A.LIST_CADASTRAL_FOR_DAY_SQL, True),
    ("parcel_site_coverage", A.run_parcel_site_coverage, A.PARCEL_SITE_COVERAGE_SQL, False),
    ("district_floor_area", A.run_district_floor_area, A.DISTRICT_FLOOR_AREA_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, data_dir, folder, name, job, sql, ordered):
    tables = os.path.join(data_dir, folder)
    assert_same_rows(job(spark, tables), tables, sql, ordered=ordered)
