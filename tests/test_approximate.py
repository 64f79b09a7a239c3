"""Approximate queries against exact answers computed by brute force in DuckDB."""

import math
import os

import pytest

from landgrid.plans import analytics as A
from tests.oracle import duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    got = {r.district: r.approx_buildings for r in A.run_approx_distinct_buildings_by_district(spark, tables).collect()}
    _, exact = duckdb_rows(tables, "SELECT district, COUNT(DISTINCT building_identifier) FROM prepared_rows "
                                   "GROUP BY district")
    assert set(got) == {d for d, _ in exact}
    for district, n in exact:
        assert got[district] >= 0
        assert abs(got[district] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_tolerance(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    got = {r.district: r for r in A.run_building_area_quantiles_by_district(spark, tables).collect()}
    _, pairs = duckdb_rows(tables, "SELECT DISTINCT district, building_identifier, building_area "
                                   "FROM prepared_rows WHERE day = '20240801'")
    by_district = {}
    for district, _, area in pairs:
        by_district.setdefault(district, []).append(area)
    assert set(got) == set(by_district)
    for district, areas in by_district.items():
        areas.sort()
        n = len(areas)
        assert got[district].buildings == n
        for q, value in ((0.5, got[district].p50), (0.9, got[district].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, a in enumerate(areas) if a == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1
