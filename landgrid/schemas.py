"""Column lists and types of the layers, the prepared table and the serving tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BUILDING_LAYER = "GebaeudeBauwerk"
PARCEL_LAYER = "Flurstueck"
LAYER_NAMES = (BUILDING_LAYER, PARCEL_LAYER)

# The prepared table, in stored order; ``day`` is the snapshot partition.
PREPARED_COLUMNS = [
    "building_identifier",
    "parcel_identifier",
    "geometry",
    "building_area",
    "num_floors",
    "on_parcel",
    "parcel_area",
    "location_text",
    "cadastral_identifier",
    "district",
    "municipal",
    "building_date",
    "type",
]

PREPARED_SCHEMA = StructType([
    StructField("building_identifier", StringType()),
    StructField("parcel_identifier", StringType()),
    StructField("geometry", BinaryType()),
    StructField("building_area", DoubleType()),
    StructField("num_floors", IntegerType()),
    StructField("on_parcel", StringType()),
    StructField("parcel_area", DoubleType()),
    StructField("location_text", StringType()),
    StructField("cadastral_identifier", StringType()),
    StructField("district", StringType()),
    StructField("municipal", StringType()),
    StructField("building_date", DateType()),
    StructField("type", StringType()),
    StructField("day", StringType()),
])

# The listing served to users: prepared columns in the order the API returns them.
LISTING_COLUMNS = [
    "building_identifier",
    "geometry",
    "building_area",
    "num_floors",
    "on_parcel",
    "type",
    "building_date",
    "parcel_identifier",
    "location_text",
    "parcel_area",
    "cadastral_identifier",
    "municipal",
    "district",
]

BUILDINGS_SCHEMA = StructType([
    StructField("identifier", StringType()),
    StructField("geometry", BinaryType()),
    StructField("area", DoubleType()),
    StructField("num_floors", IntegerType()),
    StructField("on_parcel", StringType()),
    StructField("type", StringType()),
    StructField("building_date", DateType()),
    StructField("fast_api_sync", TimestampNTZType()),
])

PARCELS_SCHEMA = StructType([
    StructField("identifier", StringType()),
    StructField("geometry", BinaryType()),
    StructField("area", DoubleType()),
    StructField("location_text", StringType()),
    StructField("cadastral_identifier", StringType()),
    StructField("district", StringType()),
    StructField("municipal", StringType()),
    StructField("fast_api_sync", TimestampNTZType()),
])

SERVING_SCHEMAS = {"buildings": BUILDINGS_SCHEMA, "parcels": PARCELS_SCHEMA}

DEFAULT_DAY = "20240801"
