"""Prepare: measure, reproject and join the raw layers into one day's prepared table.

For every source that has both layers with a CRS, buildings are measured in
their own units, both layers are reprojected to EPSG:4326, and each building
is joined to every parcel of its source that wholly contains it.  The
diagnostic queries below reuse the same matching so they report exactly what
the prepared table leaves out.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landgrid import session
from landgrid.functions.dates import parse_layer_date
from landgrid.functions.geometry import (
    SUPPORTED_SRIDS,
    is_empty_shape,
    reproject_to_wgs84,
    shape_area,
    shape_to_wkb,
)
from landgrid.operators import snapshots
from landgrid.operators.spatial_join import within_join
from landgrid.schemas import DEFAULT_DAY, PREPARED_COLUMNS
from landgrid.sources.tables import read_table


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select("source_id", *[F.col(c).alias(prefix + c) for c in df.columns if c != "source_id"])


def sources_with_crs(buildings: DataFrame, parcels: DataFrame) -> DataFrame:
    """Sources whose building and parcel rows all carry a CRS code."""
    def ok(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("source_id").agg(F.max(F.col("srid").isNull()).alias(name))

    both = ok(buildings, "b_missing").join(ok(parcels, "p_missing"), "source_id")
    return both.where(~F.col("b_missing") & ~F.col("p_missing")).select("source_id")


def matched_pairs(buildings: DataFrame, parcels: DataFrame, reproject: bool = True) -> DataFrame:
    """Every (building row, parcel row) of one source with the building within the parcel.

    Columns are the layers' own, prefixed ``b_`` and ``p_`` (``source_id``
    shared), plus ``b_area`` measured before reprojection.  With
    ``reproject`` only sources with a CRS in both layers take part and the
    test runs in lon/lat; without it, the test is planar in source units.
    """
    b = _prefixed(buildings, "b_").withColumn("b_area", shape_area(F.col("b_shape")))
    p = _prefixed(parcels, "p_")
    if reproject:
        ok = sources_with_crs(buildings, parcels)
        # Empty shapes and unsupported CRS codes match nothing: drop them before reprojecting.
        b = b.join(ok, "source_id", "left_semi").where(
            ~is_empty_shape(F.col("b_shape")) & F.col("b_srid").isin(*SUPPORTED_SRIDS)
        ).withColumn("b_shape", reproject_to_wgs84(F.col("b_shape"), F.col("b_srid")))
        p = p.join(ok, "source_id", "left_semi").where(
            ~is_empty_shape(F.col("p_shape")) & F.col("p_srid").isin(*SUPPORTED_SRIDS)
        ).withColumn("p_shape", reproject_to_wgs84(F.col("p_shape"), F.col("p_srid")))
    return within_join(b, p)


def prepared_rows_from_pairs(pairs: DataFrame, day: str, keep_source: bool = False,
                             keep_without_district: bool = False) -> DataFrame:
    """Map matched pairs to the prepared columns; rows without a district are left out.

    With ``keep_without_district`` they are kept (for a writer that sets them aside).
    """
    rows = pairs if keep_without_district else pairs.where(
        F.col("p_GEMARKUNG").isNotNull() & (F.col("p_GEMARKUNG") != ""))
    source = [F.col("source_id")] if keep_source else []
    return rows.select(
        *source,
        F.col("b_OID").alias("building_identifier"),
        F.col("p_OID").alias("parcel_identifier"),
        shape_to_wkb(F.col("b_shape")).alias("geometry"),
        F.col("b_area").alias("building_area"),
        F.col("b_ANZAHLGS").cast("int").alias("num_floors"),
        F.col("p_IDFLURST").alias("on_parcel"),
        F.col("p_FLAECHE").cast("double").alias("parcel_area"),
        F.col("p_LAGEBEZTXT").alias("location_text"),
        F.col("p_FLSTKENNZ").alias("cadastral_identifier"),
        F.col("p_GEMARKUNG").alias("district"),
        F.col("p_GEMEINDE").alias("municipal"),
        parse_layer_date(F.col("b_AKTUALIT")).alias("building_date"),
        F.col("b_FUNKTION").alias("type"),
        F.lit(day).alias("day"),
    )


def prepare_rows(buildings: DataFrame, parcels: DataFrame, day: str = DEFAULT_DAY,
                 keep_source: bool = False) -> DataFrame:
    """The prepared rows of one day (not yet written); optionally with ``source_id``."""
    return prepared_rows_from_pairs(matched_pairs(buildings, parcels), day, keep_source)


def prepare_snapshot(spark: SparkSession, buildings: DataFrame, parcels: DataFrame,
                     store_root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Prepare one day and swap it into the store; returns the stored day read back.

    The day is written beside the store and swapped in whole, so readers
    never see a half-written day and districts that vanished are gone.  In
    the same pass, matches without a district are set aside under
    ``_reports/day=D/dropped_null_district``, and skipped layers (no CRS, or
    a source missing one layer) are written with their reason to
    ``_reports/day=D/rejects``.
    """
    from landgrid.plans.layers import layer_rejects

    session.ship_package(spark)
    rows = prepared_rows_from_pairs(matched_pairs(buildings, parcels), day, keep_without_district=True)
    snapshots.replace_day(spark, rows.drop("day"), store_root, day)
    staged = f"{store_root.rstrip('/')}/_staging/rejects-{day}-{uuid.uuid4().hex[:12]}"
    layer_rejects(buildings, parcels).write.parquet(staged)
    snapshots.swap_in(spark, staged, f"{snapshots.reports_path(store_root, day)}/rejects", store_root)
    return snapshots.read_store(spark, store_root, day)


def dropped_null_district_rows(buildings: DataFrame, parcels: DataFrame) -> DataFrame:
    """Matches left out of the prepared table because the parcel has no district."""
    pairs = matched_pairs(buildings, parcels)
    return pairs.where(F.col("p_GEMARKUNG").isNull() | (F.col("p_GEMARKUNG") == "")).select(
        "source_id", F.col("b_OID").alias("building_identifier"), F.col("p_OID").alias("parcel_identifier")
    )


def spatial_join_within(buildings: DataFrame, parcels: DataFrame) -> DataFrame:
    """Distinct (source, building, parcel) with the building within the parcel, in source units."""
    pairs = matched_pairs(buildings, parcels, reproject=False)
    return pairs.select(
        "source_id", F.col("b_OID").alias("building_identifier"), F.col("p_OID").alias("parcel_identifier")
    ).distinct()


def _match_keys(buildings: DataFrame, parcels: DataFrame) -> DataFrame:
    return matched_pairs(buildings, parcels).select("source_id", "b_OID", "p_OID").distinct()


def multi_parcel_buildings(buildings: DataFrame, parcels: DataFrame) -> DataFrame:
    """Buildings inside two or more distinct parcels."""
    return (
        _match_keys(buildings, parcels)
        .groupBy("source_id", F.col("b_OID").alias("OID"))
        .agg(F.count(F.lit(1)).alias("parcels"))
        .where(F.col("parcels") >= 2)
    )


def parcels_without_buildings(buildings: DataFrame, parcels: DataFrame) -> DataFrame:
    """Parcels (source, OID) none of whose rows contains a building of their source."""
    matched = _match_keys(buildings, parcels).select("source_id", F.col("p_OID").alias("OID"))
    return parcels.select("source_id", "OID").distinct().join(matched, ["source_id", "OID"], "left_anti")


def sources_missing_crs(buildings: DataFrame, parcels: DataFrame) -> DataFrame:
    """Sources with a row lacking a CRS code in either layer."""
    def missing(df: DataFrame) -> DataFrame:
        return df.where(F.col("srid").isNull()).select("source_id")

    return missing(buildings).unionByName(missing(parcels)).distinct()


def unmatched_buildings(buildings: DataFrame, parcels: DataFrame) -> DataFrame:
    """Buildings (source, OID) that match no parcel, with the reason.

    ``no_shape`` when every row of the building has no shape, else ``no_crs``
    when a row of its source lacks a CRS in either layer, else ``no_parcel``.
    """
    matched = _match_keys(buildings, parcels).select("source_id", F.col("b_OID").alias("OID"))
    no_crs = sources_missing_crs(buildings, parcels).withColumn("no_crs", F.lit(True))
    per_building = buildings.groupBy("source_id", "OID").agg(
        F.min(is_empty_shape(F.col("shape"))).alias("no_shape")
    )
    return (
        per_building.join(matched, ["source_id", "OID"], "left_anti")
        .join(no_crs, "source_id", "left")
        .select(
            "source_id", "OID",
            F.when(F.col("no_shape"), "no_shape")
            .when(F.col("no_crs").isNotNull(), "no_crs")
            .otherwise("no_parcel").alias("reason"),
        )
    )


# ---------------------------------------------------------------------------
# Jobs over a tables folder
# ---------------------------------------------------------------------------


def _layers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    session.ship_package(spark)
    return (session.spread(read_table(spark, tables_dir, "building_layer")),
            session.spread(read_table(spark, tables_dir, "parcel_layer")))


def run_spatial_join_within(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial_join_within(*_layers(spark, tables_dir))


def run_prepare_snapshot(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                         store_root: str | None = None) -> DataFrame:
    buildings, parcels = _layers(spark, tables_dir)
    store_root = store_root or session.work_dir(spark, "prepared")
    return prepare_snapshot(spark, buildings, parcels, store_root, day)


def run_dropped_null_district_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dropped_null_district_rows(*_layers(spark, tables_dir))


def run_multi_parcel_buildings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return multi_parcel_buildings(*_layers(spark, tables_dir))


def run_parcels_without_buildings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parcels_without_buildings(*_layers(spark, tables_dir))


def run_unmatched_buildings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_buildings(*_layers(spark, tables_dir))


def write_prepared_by_district(spark: SparkSession, day_rows: DataFrame, store_root: str,
                               day: str = DEFAULT_DAY) -> DataFrame:
    """Write one day's rows with one partition per district; rows per written district.

    Every row is kept: equal district names from several sources share a
    partition, and names with '/', spaces or umlauts are escaped in the path.
    The counts are read back from the written day.
    """
    snapshots.replace_day(spark, day_rows.drop("day"), store_root, day)
    return snapshots.read_store(spark, store_root, day).groupBy("district").agg(
        F.count(F.lit(1)).alias("row_count"))


def run_write_prepared_by_district(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                                   store_root: str | None = None) -> DataFrame:
    from landgrid.sources.tables import read_prepared

    store_root = store_root or session.work_dir(spark, "prepared")
    return write_prepared_by_district(spark, read_prepared(spark, tables_dir, day), store_root, day)


WRITE_PREPARED_BY_DISTRICT_SQL = f"""
SELECT district, COUNT(*) AS row_count FROM prepared_rows WHERE day = '{DEFAULT_DAY}' GROUP BY district
"""


def prepare_from_raw(spark: SparkSession, raw_day_dir: str, store_root: str,
                     day: str = DEFAULT_DAY, records_per_partition: int = 50000) -> DataFrame:
    """Raw zone to one stored prepared day: pair layers, scan shapefiles, prepare, swap in.

    Each source folder under ``raw_day_dir`` (``<archive>/<inner path>``) is
    one ``source_id``; folders with only one layer give no rows.  Layer files
    the scan skips are listed in ``_reports/day=D/scan_problems``.
    """
    from landgrid.schemas import BUILDING_LAYER, PARCEL_LAYER
    from landgrid.sources import archives
    from landgrid.sources.shapefile import layer_problems, read_layer

    session.ship_package(spark)
    pairs = archives.pair_layers_in_raw_zone(spark, raw_day_dir).select("source_id")
    buildings = read_layer(spark, raw_day_dir, BUILDING_LAYER, records_per_partition).join(
        pairs, "source_id", "left_semi")
    parcels = read_layer(spark, raw_day_dir, PARCEL_LAYER, records_per_partition).join(
        pairs, "source_id", "left_semi")
    stored = prepare_snapshot(spark, buildings, parcels, store_root, day)
    # One row per skipped file: a short list of paths, built on the driver.
    problems = spark.createDataFrame(
        layer_problems(raw_day_dir, BUILDING_LAYER) + layer_problems(raw_day_dir, PARCEL_LAYER),
        "layer_path string, reason string")
    staged = f"{store_root.rstrip('/')}/_staging/scan-{day}-{uuid.uuid4().hex[:12]}"
    problems.coalesce(1).write.parquet(staged)
    snapshots.swap_in(spark, staged, f"{snapshots.reports_path(store_root, day)}/scan_problems", store_root)
    return stored
