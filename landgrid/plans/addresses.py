"""A directory of addresses: which parcels lie at each, and how many buildings stand there."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from landgrid import session
from landgrid.schemas import DEFAULT_DAY
from landgrid.sources.tables import read_prepared

#: Street, then a number with at most one letter.
HOUSE_NUMBER = r"^(.*) ([0-9]+(?: ?[a-z])?)$"


@arrow_udf(StringType())
def composed(text: pa.Array) -> pa.Array:
    """Text in composed Unicode form (NFC), so that equal letters have equal bytes."""
    return pa.array([None if t is None else unicodedata.normalize("NFC", t) for t in text.to_pylist()], pa.string())


def addresses(text: Column) -> Column:
    """The distinct addresses of a comma-separated text, alike in case, spacing and Unicode form."""
    plain = F.regexp_replace(F.replace(F.lower(composed(text)), F.lit("ß"), F.lit("ss")), r"(?U)\s+", " ")
    return F.array_distinct(F.filter(F.transform(F.split(plain, ","), lambda address: F.trim(address)), lambda address: address != ""))


def address_directory(prepared_day: DataFrame) -> DataFrame:
    """One row per municipality, street, house number and parcel, with the number of buildings.

    An address without a house number at its end is a street as a whole. Null and blank texts give nothing.
    """
    session.ship_package(prepared_day.sparkSession)
    rows = prepared_day.select("municipal", "location_text", "parcel_identifier", "building_identifier").distinct()
    found = rows.withColumn("address", F.explode(addresses(F.col("location_text"))))
    numbered = F.col("address").rlike(HOUSE_NUMBER)
    part = lambda i: F.regexp_extract("address", HOUSE_NUMBER, i)
    return found.select(
        "municipal", F.when(numbered, part(1)).otherwise(F.col("address")).alias("street"),
        F.when(numbered, F.replace(part(2), F.lit(" "), F.lit(""))).alias("house_number"), "parcel_identifier", "building_identifier",
    ).groupBy("municipal", "street", "house_number", "parcel_identifier").agg(F.count_distinct("building_identifier").alias("buildings"))


def run_address_directory(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The directory of one stored day."""
    return address_directory(read_prepared(spark, tables_dir, day).where(F.col("day") == day))


ADDRESS_DIRECTORY_SQL = f"""
WITH texts AS (
  SELECT municipal, parcel_identifier, building_identifier,
         unnest(string_split(replace(lower(nfc_normalize(location_text)), 'ß', 'ss'), ',')) AS part
  FROM prepared_rows WHERE day = '{DEFAULT_DAY}'
), found AS (
  SELECT *, trim(regexp_replace(part, '\\s+', ' ', 'g')) AS address FROM texts
), split AS (
  SELECT *, regexp_matches(address, '{HOUSE_NUMBER}') AS numbered FROM found WHERE address <> ''
)
SELECT municipal, CASE WHEN numbered THEN regexp_extract(address, '{HOUSE_NUMBER}', 1) ELSE address END AS street,
       CASE WHEN numbered THEN replace(regexp_extract(address, '{HOUSE_NUMBER}', 2), ' ', '') END AS house_number,
       parcel_identifier, count(DISTINCT building_identifier) AS buildings
FROM split GROUP BY ALL
"""
