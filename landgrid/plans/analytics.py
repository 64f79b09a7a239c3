"""District-level questions over the prepared store.

All of these read every stored day unless a ``day`` is given, so snapshots add
up (a building present on four days counts four times in the sums).  Each
query is a DataFrame function of the prepared rows plus a job of
``(spark, tables_dir)`` that reads the store and runs it.  The ``*_SQL``
constants state the same results in DuckDB SQL over the stored tables and are
used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landgrid import session
from landgrid.functions.geometry import canonical_wkb, wkb_to_wkt
from landgrid.operators.paging import ascending, number_rows, paginate, validate_page
from landgrid.schemas import DEFAULT_DAY, LISTING_COLUMNS, PREPARED_COLUMNS
from landgrid.sources.tables import read_prepared


def _rows(prepared: DataFrame, day: str | None) -> DataFrame:
    return prepared if day is None else prepared.where(F.col("day") == F.lit(day))


# ---------------------------------------------------------------------------
# Distinct records and the cadastral listing
# ---------------------------------------------------------------------------


def distinct_records(prepared: DataFrame) -> DataFrame:
    """One row per distinct record over all days (``day`` is not part of it)."""
    return prepared.select(*PREPARED_COLUMNS).distinct()


DISTINCT_RECORDS_SQL = """
SELECT DISTINCT building_identifier, parcel_identifier, geometry, building_area, num_floors,
       on_parcel, parcel_area, location_text, cadastral_identifier, district, municipal,
       building_date, type
FROM prepared_rows
"""

# Listing order: district, both identifiers, then the other columns as listed.
LISTING_ORDER = ["district", "building_identifier", "parcel_identifier"] + [
    c for c in LISTING_COLUMNS if c not in ("district", "building_identifier", "parcel_identifier")
]


def cadastral_listing(prepared: DataFrame, day: str | None = None) -> DataFrame:
    """Distinct listing rows with the footprint as WKT text.

    Footprints are first brought to canonical little-endian WKB, which maps
    one-to-one to WKT, so a single de-duplication on compact bytes (one
    shuffle, combined map-side) gives the distinct listing; only distinct
    rows are formatted.
    """
    rows = _rows(prepared, day).select(*PREPARED_COLUMNS).withColumn(
        "geometry", canonical_wkb(F.col("geometry")))
    rows = rows.distinct().withColumn("geometry", wkb_to_wkt(F.col("geometry")))
    return rows.select(*LISTING_COLUMNS)


PAGE_KEY = ["district", "building_identifier", "parcel_identifier"]


def list_cadastral(prepared: DataFrame, num_results: int = 100, page: int = 0,
                   day: str | None = None) -> DataFrame:
    """One page of the distinct listing, ordered by district then identifiers.

    Only rows that can reach the page are formatted as WKT: each distinct
    (district, building, parcel) key gives at least one listing row, so the
    page lies within the first ``offset + limit`` keys.  Those keys select
    the candidate rows (a semi-join that Spark broadcasts when the key set is
    small and shuffles otherwise), which are formatted, de-duplicated and
    ordered.
    """
    offset = validate_page(num_results, page)
    rows = _rows(prepared, day).select(*PREPARED_COLUMNS).distinct()
    keys = paginate(rows.select(*PAGE_KEY).distinct(), ascending(PAGE_KEY), offset + num_results, 0)
    candidates = rows.join(keys, rows[PAGE_KEY[0]].eqNullSafe(keys[PAGE_KEY[0]])
                           & rows[PAGE_KEY[1]].eqNullSafe(keys[PAGE_KEY[1]])
                           & rows[PAGE_KEY[2]].eqNullSafe(keys[PAGE_KEY[2]]), "left_semi")
    listing = candidates.withColumn("geometry", wkb_to_wkt(F.col("geometry"))).select(*LISTING_COLUMNS).distinct()
    return paginate(listing, ascending(LISTING_ORDER), num_results, page)


def export_cadastral_listing(spark: SparkSession, prepared: DataFrame, out_dir: str) -> DataFrame:
    """Write the whole listing in page order with a 0-based ``row_position``.

    The listing is range-partitioned and sorted by the page order, checkpointed
    so its partitions are fixed, numbered without moving data and written as
    files in position order.  Returns the written files read back.
    """
    session.checkpoint_root(spark)
    ordered = cadastral_listing(prepared).orderBy(*ascending(LISTING_ORDER)).checkpoint(eager=True)
    numbered = number_rows(ordered).select("row_position", *LISTING_COLUMNS)
    numbered.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


LISTING_SQL_TEMPLATE = """
SELECT * FROM (
  SELECT DISTINCT building_identifier, ST_AsText(ST_GeomFromWKB(geometry)) AS geometry,
         building_area, num_floors, on_parcel, type, building_date, parcel_identifier,
         location_text, parcel_area, cadastral_identifier, municipal, district
  FROM prepared_rows {where}
)
ORDER BY district, building_identifier, parcel_identifier, geometry, building_area, num_floors,
         on_parcel, type, building_date, location_text, parcel_area, cadastral_identifier, municipal
LIMIT {limit} OFFSET {offset}
"""


# ---------------------------------------------------------------------------
# Area totals and ratios
# ---------------------------------------------------------------------------


def district_area_totals(prepared: DataFrame, day: str | None = None) -> DataFrame:
    """Summed registered parcel area and built area per district, with their ratio.

    A parcel counts once per building row and per day, as the joined rows carry it.
    """
    totals = _rows(prepared, day).groupBy("district").agg(
        F.sum("parcel_area").alias("total_parcel_area"),
        F.sum("building_area").alias("total_building_area"),
    )
    return totals.withColumn(
        "area_ratio",
        F.when(F.col("total_building_area") != 0,
               F.col("total_parcel_area") / F.col("total_building_area")),
    )


DISTRICT_AREA_TOTALS_SQL = """
SELECT district, SUM(parcel_area) AS total_parcel_area, SUM(building_area) AS total_building_area,
       SUM(parcel_area) / NULLIF(SUM(building_area), 0) AS area_ratio
FROM prepared_rows GROUP BY district
"""


def top_ratio_districts(totals: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("area_ratio").desc_nulls_last(), F.col("district").asc_nulls_last()]
    return totals.orderBy(*order).limit(k).select("district", "area_ratio")


def building_potential(prepared: DataFrame, day: str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` districts with the most registered parcel area per unit of built area."""
    return top_ratio_districts(district_area_totals(prepared, day), k)


BUILDING_POTENTIAL_SQL_TEMPLATE = """
SELECT district, SUM(parcel_area) / NULLIF(SUM(building_area), 0) AS area_ratio
FROM prepared_rows {where}
GROUP BY district
ORDER BY area_ratio DESC NULLS LAST, district ASC
LIMIT 10
"""


def building_potential_parcels_once(prepared: DataFrame, k: int = 10) -> DataFrame:
    """Building potential counting each matched parcel's area once per district.

    A parcel's area is its largest registered value in the district; the
    built area still sums every row.  Two partial aggregations, no join.
    """
    per_parcel = prepared.groupBy("district", "parcel_identifier").agg(
        F.max("parcel_area").alias("parcel_area"),
        F.sum("building_area").alias("building_area"),
    )
    totals = per_parcel.groupBy("district").agg(
        F.sum("parcel_area").alias("total_parcel_area"),
        F.sum("building_area").alias("total_building_area"),
    ).withColumn(
        "area_ratio",
        F.when(F.col("total_building_area") != 0,
               F.col("total_parcel_area") / F.col("total_building_area")),
    )
    return top_ratio_districts(totals, k)


BUILDING_POTENTIAL_PARCELS_ONCE_SQL = """
WITH parcels AS (
  SELECT district, parcel_identifier, MAX(parcel_area) AS parcel_area
  FROM prepared_rows GROUP BY district, parcel_identifier
), built AS (
  SELECT district, SUM(building_area) AS total_building_area FROM prepared_rows GROUP BY district
), parcel_totals AS (
  SELECT district, SUM(parcel_area) AS total_parcel_area FROM parcels GROUP BY district
)
SELECT b.district, p.total_parcel_area / NULLIF(b.total_building_area, 0) AS area_ratio
FROM built b JOIN parcel_totals p ON b.district IS NOT DISTINCT FROM p.district
ORDER BY area_ratio DESC NULLS LAST, b.district ASC
LIMIT 10
"""


# ---------------------------------------------------------------------------
# Land use
# ---------------------------------------------------------------------------


def land_use_totals(prepared: DataFrame, day: str | None = None) -> DataFrame:
    """Built area per (district, type); a null type is its own group."""
    return _rows(prepared, day).groupBy("district", "type").agg(
        F.sum("building_area").alias("total_building_area")
    )


def top_type_per_district(prepared: DataFrame, day: str | None = None) -> DataFrame:
    """Per district the type with the largest built area.

    Ties go to the smallest type, a null type last.  Picked with one
    aggregation of ``min(struct(-total, type is null, type))`` per district,
    which combines map-side instead of sorting each district.
    """
    totals = land_use_totals(prepared, day)
    best = totals.groupBy("district").agg(
        F.min(F.struct(
            (-F.col("total_building_area")).alias("neg_total"),
            F.col("type").isNull().alias("type_is_null"),
            F.col("type").alias("type"),
            F.col("total_building_area").alias("total"),
        )).alias("best")
    )
    return best.select(
        "district",
        F.col("best.type").alias("most_popular_land_type"),
        F.col("best.total").alias("total_building_area"),
    )


TOP_TYPE_SQL_TEMPLATE = """
WITH totals AS (
  SELECT district, type, SUM(building_area) AS total_building_area
  FROM prepared_rows {where} GROUP BY district, type
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY district
            ORDER BY total_building_area DESC, type ASC NULLS LAST) AS rn
  FROM totals
)
SELECT district, type AS most_popular_land_type, total_building_area
FROM ranked WHERE rn = 1
"""


def dominant_land_use(prepared: DataFrame, num_results: int = 1000, page: int = 0,
                      day: str | None = None) -> DataFrame:
    """Each district's dominant type, paged by its built area ascending."""
    validate_page(num_results, page)
    order = [F.col("total_building_area").asc_nulls_last(), F.col("district").asc_nulls_last()]
    return paginate(top_type_per_district(prepared, day), order, num_results, page)


def land_use_breakdown(prepared: DataFrame, day: str | None = None) -> DataFrame:
    """Built area for every district and type, by district then largest area."""
    order = [
        F.col("district").asc_nulls_last(),
        F.col("total_building_area").desc_nulls_last(),
        F.col("type").asc_nulls_last(),
    ]
    return land_use_totals(prepared, day).orderBy(*order)


LAND_USE_BREAKDOWN_SQL_TEMPLATE = """
SELECT district, type, SUM(building_area) AS total_building_area
FROM prepared_rows {where}
GROUP BY district, type
ORDER BY district ASC NULLS LAST, total_building_area DESC NULLS LAST, type ASC NULLS LAST
"""


# ---------------------------------------------------------------------------
# Monitoring the store
# ---------------------------------------------------------------------------


def district_day_summary(prepared: DataFrame) -> DataFrame:
    """Per (day, district): rows, distinct buildings and parcels, built area."""
    return prepared.groupBy("day", "district").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("building_identifier").alias("buildings"),
        F.countDistinct("parcel_identifier").alias("parcels"),
        F.sum("building_area").alias("total_building_area"),
    )


DISTRICT_DAY_SUMMARY_SQL = """
SELECT day, district, COUNT(*) AS row_count, COUNT(DISTINCT building_identifier) AS buildings,
       COUNT(DISTINCT parcel_identifier) AS parcels, SUM(building_area) AS total_building_area
FROM prepared_rows GROUP BY day, district
"""


def approx_distinct_buildings_by_district(prepared: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buildings per district (1% standard error)."""
    return prepared.groupBy("district").agg(
        F.approx_count_distinct("building_identifier", rsd).cast("double").alias("approx_buildings")
    )


def building_area_quantiles_by_district(prepared: DataFrame, day: str = DEFAULT_DAY,
                                        accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of footprint area per district.

    Over the day's distinct (building, area) pairs of each district; the
    quantile sketch keeps rank errors below ``n / accuracy``.
    """
    pairs = _rows(prepared, day).select("district", "building_identifier", "building_area").distinct()
    return pairs.groupBy("district").agg(
        F.count(F.lit(1)).alias("buildings"),
        F.percentile_approx("building_area", [0.5, 0.9], accuracy).alias("q"),
    ).select(
        "district", "buildings",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
    )


def snapshot_changes(prepared: DataFrame, day_a: str = "20240701", day_b: str = "20240801") -> DataFrame:
    """Buildings added, removed or changed between two days.

    A building changed when its set of distinct records differs between the
    days.  Records are first reduced to one row per distinct record with a
    flag per day (a map-side combined aggregation), then per building.
    """
    rows = prepared.where(F.col("day").isin(day_a, day_b)).select(
        *PREPARED_COLUMNS,
        (F.col("day") == day_a).alias("in_a"),
        (F.col("day") == day_b).alias("in_b"),
    )
    records = rows.groupBy(*PREPARED_COLUMNS).agg(
        F.max("in_a").alias("in_a"), F.max("in_b").alias("in_b")
    )
    per_building = records.groupBy("building_identifier").agg(
        F.max("in_a").alias("present_a"),
        F.max("in_b").alias("present_b"),
        F.max(F.col("in_a") != F.col("in_b")).alias("differs"),
    )
    return per_building.where("differs").select(
        "building_identifier",
        F.when(~F.col("present_a"), "added")
        .when(~F.col("present_b"), "removed")
        .otherwise("changed").alias("change_kind"),
    )


SNAPSHOT_CHANGES_SQL = """
WITH a AS (
  SELECT DISTINCT building_identifier, parcel_identifier, geometry, building_area, num_floors, on_parcel,
         parcel_area, location_text, cadastral_identifier, district, municipal, building_date, type
  FROM prepared_rows WHERE day = '20240701'
), b AS (
  SELECT DISTINCT building_identifier, parcel_identifier, geometry, building_area, num_floors, on_parcel,
         parcel_area, location_text, cadastral_identifier, district, municipal, building_date, type
  FROM prepared_rows WHERE day = '20240801'
), diff AS (
  (SELECT * FROM a EXCEPT SELECT * FROM b) UNION ALL (SELECT * FROM b EXCEPT SELECT * FROM a)
), ids AS (SELECT DISTINCT building_identifier FROM diff)
SELECT i.building_identifier,
       CASE WHEN i.building_identifier NOT IN (SELECT building_identifier FROM a) THEN 'added'
            WHEN i.building_identifier NOT IN (SELECT building_identifier FROM b) THEN 'removed'
            ELSE 'changed' END AS change_kind
FROM ids i
"""


# ---------------------------------------------------------------------------
# Site coverage and floor area
# ---------------------------------------------------------------------------


def parcel_site_coverage(prepared: DataFrame, day: str = DEFAULT_DAY) -> DataFrame:
    """Share of each parcel's registered area covered by buildings on one day.

    Per (district, parcel): distinct buildings on it, their summed footprint
    (each building once, even if its row repeats) and the registered parcel
    area (the largest value seen); ``coverage`` is footprint over parcel area,
    null when the parcel area is missing or zero.  Two aggregations that
    combine map-side; a parcel with very many buildings never gathers rows.
    """
    per_building = _rows(prepared, day).groupBy("district", "parcel_identifier", "building_identifier").agg(
        F.max("building_area").alias("building_area"),
        F.max("parcel_area").alias("parcel_area"),
    )
    per_parcel = per_building.groupBy("district", "parcel_identifier").agg(
        F.count(F.lit(1)).alias("buildings"),
        F.sum("building_area").alias("built_area"),
        F.max("parcel_area").alias("parcel_area"),
    )
    return per_parcel.withColumn(
        "coverage", F.when(F.col("parcel_area") != 0, F.col("built_area") / F.col("parcel_area")))


PARCEL_SITE_COVERAGE_SQL = f"""
WITH b AS (
  SELECT district, parcel_identifier, building_identifier,
         MAX(building_area) AS building_area, MAX(parcel_area) AS parcel_area
  FROM prepared_rows WHERE day = '{DEFAULT_DAY}'
  GROUP BY district, parcel_identifier, building_identifier
)
SELECT district, parcel_identifier, COUNT(*) AS buildings, SUM(building_area) AS built_area,
       MAX(parcel_area) AS parcel_area, SUM(building_area) / NULLIF(MAX(parcel_area), 0) AS coverage
FROM b GROUP BY district, parcel_identifier
"""


def district_floor_area(prepared: DataFrame, day: str = DEFAULT_DAY) -> DataFrame:
    """Gross floor area (footprint times storeys) per district on one day.

    Each building counts once per district (its largest footprint and storey
    count of the day); buildings without a storey count are reported apart.
    """
    per_building = _rows(prepared, day).groupBy("district", "building_identifier").agg(
        F.max("building_area").alias("building_area"),
        F.max("num_floors").alias("num_floors"),
    )
    return per_building.groupBy("district").agg(
        F.count(F.lit(1)).alias("buildings"),
        F.sum(F.col("building_area") * F.col("num_floors")).alias("floor_area"),
        F.sum(F.when(F.col("num_floors").isNull(), 1).otherwise(0)).cast("bigint").alias("buildings_without_floors"),
    )


DISTRICT_FLOOR_AREA_SQL = f"""
WITH b AS (
  SELECT district, building_identifier, MAX(building_area) AS building_area, MAX(num_floors) AS num_floors
  FROM prepared_rows WHERE day = '{DEFAULT_DAY}' GROUP BY district, building_identifier
)
SELECT district, COUNT(*) AS buildings, SUM(building_area * num_floors) AS floor_area,
       SUM(CASE WHEN num_floors IS NULL THEN 1 ELSE 0 END) AS buildings_without_floors
FROM b GROUP BY district
"""


# ---------------------------------------------------------------------------
# Jobs over a tables folder
# ---------------------------------------------------------------------------


def _where_day(day: str | None) -> str:
    return "" if day is None else f"WHERE day = '{day}'"


def run_parcel_site_coverage(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return parcel_site_coverage(read_prepared(spark, tables_dir, day), day)


def run_district_floor_area(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return district_floor_area(read_prepared(spark, tables_dir, day), day)


def run_distinct_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_records(read_prepared(spark, tables_dir))


def run_district_area_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return district_area_totals(read_prepared(spark, tables_dir))


def run_building_potential(spark: SparkSession, tables_dir: str) -> DataFrame:
    return building_potential(read_prepared(spark, tables_dir))


def run_building_potential_for_day(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return building_potential(read_prepared(spark, tables_dir, day), day)


def run_building_potential_parcels_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    return building_potential_parcels_once(read_prepared(spark, tables_dir))


def run_top_type_per_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_type_per_district(read_prepared(spark, tables_dir))


def run_dominant_land_use(spark: SparkSession, tables_dir: str, num_results: int = 1000,
                          page: int = 0) -> DataFrame:
    return dominant_land_use(read_prepared(spark, tables_dir), num_results, page)


def run_dominant_land_use_for_day(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                                  num_results: int = 1000, page: int = 0) -> DataFrame:
    return dominant_land_use(read_prepared(spark, tables_dir, day), num_results, page, day)


def run_land_use_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return land_use_breakdown(read_prepared(spark, tables_dir))


def run_land_use_breakdown_for_day(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return land_use_breakdown(read_prepared(spark, tables_dir, day), day)


def run_list_cadastral(spark: SparkSession, tables_dir: str, num_results: int = 100,
                       page: int = 0) -> DataFrame:
    session.ship_package(spark)
    return list_cadastral(read_prepared(spark, tables_dir), num_results, page)


def run_list_cadastral_for_day(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                               num_results: int = 100, page: int = 0) -> DataFrame:
    session.ship_package(spark)
    return list_cadastral(read_prepared(spark, tables_dir, day), num_results, page, day)


def run_export_cadastral_listing(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    session.ship_package(spark)
    out_dir = out_dir or session.work_dir(spark, "cadastral-listing")
    return export_cadastral_listing(spark, read_prepared(spark, tables_dir), out_dir)


def run_district_day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return district_day_summary(read_prepared(spark, tables_dir))


def run_approx_distinct_buildings_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_buildings_by_district(read_prepared(spark, tables_dir))


def run_building_area_quantiles_by_district(spark: SparkSession, tables_dir: str,
                                            day: str = DEFAULT_DAY) -> DataFrame:
    return building_area_quantiles_by_district(read_prepared(spark, tables_dir, day), day)


def run_snapshot_changes(spark: SparkSession, tables_dir: str, day_a: str = "20240701",
                         day_b: str = "20240801") -> DataFrame:
    return snapshot_changes(read_prepared(spark, tables_dir), day_a, day_b)


# DuckDB SQL stating the expected result of each job above with default parameters.
LIST_CADASTRAL_SQL = LISTING_SQL_TEMPLATE.format(where="", limit=100, offset=0)
LIST_CADASTRAL_FOR_DAY_SQL = LISTING_SQL_TEMPLATE.format(where=_where_day(DEFAULT_DAY), limit=100, offset=0)
BUILDING_POTENTIAL_SQL = BUILDING_POTENTIAL_SQL_TEMPLATE.format(where="")
BUILDING_POTENTIAL_FOR_DAY_SQL = BUILDING_POTENTIAL_SQL_TEMPLATE.format(where=_where_day(DEFAULT_DAY))
TOP_TYPE_PER_DISTRICT_SQL = TOP_TYPE_SQL_TEMPLATE.format(where="")
DOMINANT_LAND_USE_SQL = (
    "SELECT * FROM (" + TOP_TYPE_SQL_TEMPLATE.format(where="")
    + ") ORDER BY total_building_area, district LIMIT 1000 OFFSET 0"
)
DOMINANT_LAND_USE_FOR_DAY_SQL = (
    "SELECT * FROM (" + TOP_TYPE_SQL_TEMPLATE.format(where=_where_day(DEFAULT_DAY))
    + ") ORDER BY total_building_area, district LIMIT 1000 OFFSET 0"
)
LAND_USE_BREAKDOWN_SQL = LAND_USE_BREAKDOWN_SQL_TEMPLATE.format(where="")
LAND_USE_BREAKDOWN_FOR_DAY_SQL = LAND_USE_BREAKDOWN_SQL_TEMPLATE.format(where=_where_day(DEFAULT_DAY))
