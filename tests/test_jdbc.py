from landgrid.sources.jdbc import merge_statement


def test_merge_statement_updates_every_non_key_column():
    sql = merge_statement("serving.buildings", "serving.buildings_staging",
                          ["identifier", "geometry", "area", "fast_api_sync"])
    assert sql.startswith("INSERT INTO serving.buildings (identifier, geometry, area, fast_api_sync)")
    assert "ST_Multi(ST_GeomFromWKB(geometry, 4326))" in sql
    assert "ON CONFLICT (identifier) DO UPDATE SET geometry = EXCLUDED.geometry, area = EXCLUDED.area, " \
           "fast_api_sync = EXCLUDED.fast_api_sync" in sql
    assert "identifier = EXCLUDED.identifier" not in sql
