"""Surveyed outlines for the ``parcels`` serving table."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landgrid import session
from landgrid.functions.dates import parse_layer_date
from landgrid.functions.geometry import is_empty_shape, reproject_to_wgs84, shape_to_wkb, wkb_to_multipolygon
from landgrid.operators import serving_store
from landgrid.plans.serving import default_sync_time
from landgrid.schemas import DEFAULT_DAY, PARCELS_SCHEMA
from landgrid.sources.archive_layers import NORTHERN_UTM
from landgrid.sources.tables import read_table


def parcel_outlines(registry: DataFrame, parcel_layer: DataFrame, sync_time: datetime.datetime) -> DataFrame:
    """The registry with each parcel's own outline in place of a building footprint.

    Of several layer records with a parcel's id the latest wins, then the
    greater values of the columns in stored order.  Parcels without a usable
    record stay as they are.
    """
    usable = parcel_layer.where(F.col("srid").isin(*NORTHERN_UTM) & ~is_empty_shape(F.col("shape")))
    latest = usable.groupBy(F.col("OID").alias("identifier")).agg(
        F.max(F.struct(parse_layer_date(F.col("AKTUALIT")).alias("_date"), *parcel_layer.columns)).alias("best"))
    outlines = latest.join(registry.select("identifier"), "identifier", "left_semi").select(
        "identifier",
        wkb_to_multipolygon(shape_to_wkb(reproject_to_wgs84(F.col("best.shape"), F.col("best.srid"))))["geometry"]
        .alias("outline"))
    new = {
        "geometry": F.coalesce("outline", "geometry"),
        "fast_api_sync": F.when(F.col("outline").isNotNull(), F.lit(sync_time.isoformat(sep=" ")).cast("timestamp_ntz"))
        .otherwise(F.col("fast_api_sync")),
    }
    return registry.join(outlines, "identifier", "left").select(
        *[new.get(c, F.col(c)).alias(c) for c in PARCELS_SCHEMA.names])


def run_parcel_outlines(spark: SparkSession, tables_dir: str,
                        sync_time: datetime.datetime | None = None) -> DataFrame:
    """Write the parcels table with outlines as a new version and make it current."""
    session.ship_package(spark)
    root = session.work_dir(spark, "serving")
    table = parcel_outlines(read_table(spark, tables_dir, "parcel_registry"),
                            read_table(spark, tables_dir, "parcel_layer"), sync_time or default_sync_time(DEFAULT_DAY))
    serving_store.commit(spark, table, root, "parcels")
    return serving_store.read(spark, root, "parcels")
