"""Checks and measures over the raw building and parcel layers and the archive listing.

These report what the prepare job would otherwise drop silently: failed
downloads, corrupt or escaping members, layers without a CRS, sources with
one layer, repeated object ids and districts spread over several sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landgrid.functions.dates import parse_layer_date, unreadable_date
from landgrid import session
from landgrid.functions.geometry import SUPPORTED_SRIDS, reproject_to_wgs84, shape_area
from landgrid.schemas import BUILDING_LAYER, PARCEL_LAYER
from landgrid.sources import archives
from landgrid.sources.tables import read_table


def geometry_area(layer: DataFrame) -> DataFrame:
    """Planar area of every record in its source units (before reprojection)."""
    return layer.select("source_id", "OID", shape_area(F.col("shape")).alias("area"))


def conform_building_types(buildings: DataFrame) -> DataFrame:
    """Building date and storeys coerced to their declared types.

    ``rejected`` marks non-blank date text that is not a date; those rows are
    also available with their raw value from ``conform_rejects``.
    """
    return buildings.select(
        "source_id", "OID", "AKTUALIT",
        parse_layer_date(F.col("AKTUALIT")).alias("building_date"),
        F.col("ANZAHLGS").cast("int").alias("num_floors"),
        unreadable_date(F.col("AKTUALIT")).alias("rejected"),
    )


def conform_rejects(conformed: DataFrame) -> DataFrame:
    return conformed.where("rejected").select(
        "source_id", "OID", F.col("AKTUALIT").alias("raw_value"), F.lit("unreadable_date").alias("reason")
    )


def duplicate_layer_records(buildings: DataFrame, parcels: DataFrame) -> DataFrame:
    """Object ids with several rows in a layer, with how many distinct versions.

    Versions are counted by a map-side combined aggregation over whole rows,
    so a heavily repeated record collapses before the shuffle.
    """
    def per_layer(df: DataFrame, layer: str) -> DataFrame:
        cols = df.columns
        versions = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        return (
            versions.groupBy("source_id", "OID")
            .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("copies") > 1)
            .select(F.lit(layer).alias("layer"), "source_id", "OID", "copies", "versions")
        )

    return per_layer(buildings, BUILDING_LAYER).unionByName(per_layer(parcels, PARCEL_LAYER))


def cross_source_districts(parcels: DataFrame) -> DataFrame:
    """Districts whose parcels come from more than one source."""
    named = parcels.where(F.col("GEMARKUNG").isNotNull() & (F.col("GEMARKUNG") != ""))
    per_source = named.groupBy("GEMARKUNG", "source_id").agg(
        F.countDistinct("OID").alias("parcels")
    )
    return (
        per_source.groupBy(F.col("GEMARKUNG").alias("district"))
        .agg(F.count(F.lit(1)).alias("sources"), F.sum("parcels").cast("bigint").alias("parcels"))
        .where(F.col("sources") >= 2)
    )


def layer_rejects(buildings: DataFrame, parcels: DataFrame) -> DataFrame:
    """Layers without a CRS, or with one that prepare cannot reproject, and sources that lack one of the two layers."""
    def crs(df: DataFrame, layer: str) -> DataFrame:
        return (
            df.where(F.col("srid").isNull() | ~F.col("srid").isin(*SUPPORTED_SRIDS))
            .select(F.lit("layer").alias("level"), F.col("source_id").alias("subject"), F.lit(layer).alias("layer"),
                    F.when(F.col("srid").isNull(), "missing_crs").otherwise("unsupported_crs").alias("reason")).distinct()
        )

    b = buildings.select("source_id").distinct().withColumn("has_b", F.lit(True))
    p = parcels.select("source_id").distinct().withColumn("has_p", F.lit(True))
    both = b.join(p, "source_id", "full_outer")
    missing = both.where(F.col("has_b").isNull() | F.col("has_p").isNull()).select(
        F.lit("layer").alias("level"), F.col("source_id").alias("subject"),
        F.when(F.col("has_b").isNull(), F.lit(BUILDING_LAYER)).otherwise(F.lit(PARCEL_LAYER)).alias("layer"),
        F.lit("missing_layer").alias("reason"),
    )
    return crs(buildings, BUILDING_LAYER).unionByName(crs(parcels, PARCEL_LAYER)).unionByName(missing)


def bad_input_rejects(listing: DataFrame, buildings: DataFrame, parcels: DataFrame) -> DataFrame:
    """Every archive, member and layer that ingest and prepare skip for what is missing or broken, with a reason.

    Layers that are whole but in a coordinate system without support are only in the report of prepare.
    """
    broken = layer_rejects(buildings, parcels).where("reason != 'unsupported_crs'")
    return archives.member_rejects(listing).unionByName(broken).distinct()


# ---------------------------------------------------------------------------
# Jobs over a tables folder
# ---------------------------------------------------------------------------


#: ETRS89 / UTM zones 32N and 33N, in which the land registry delivers its layers.
REGISTRY_SRIDS = (25832, 25833)


def reproject_layer(layer: DataFrame, srids: tuple[int, ...] = SUPPORTED_SRIDS) -> tuple[DataFrame, DataFrame]:
    """Every vertex to EPSG:4326 for rows in one of the given systems, and the other rows as rejects with a reason."""
    supported = F.col("srid").isin(*srids)
    rows = layer.where(supported).select(
        "source_id", "OID", "srid", reproject_to_wgs84(F.col("shape"), F.col("srid")).alias("shape"))
    rejects = layer.where(~F.coalesce(supported, F.lit(False))).select(
        "source_id", "OID", "srid",
        F.when(F.col("srid").isNull(), "missing_crs").otherwise("unsupported_crs").alias("reason"))
    return rows, rejects


def run_reproject_wgs84(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The building layer in longitude and latitude; rows that cannot be converted are stored as a report."""
    session.ship_package(spark)
    rows, rejects = reproject_layer(read_table(spark, tables_dir, "building_layer"), REGISTRY_SRIDS)
    session.stored(rejects, "reproject-rejects")
    return rows.drop("srid")


def run_geometry_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geometry_area(read_table(spark, tables_dir, "building_layer"))


def run_conform_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed building attributes; rows with an unreadable date are also stored as a report with their raw value."""
    conformed = conform_building_types(read_table(spark, tables_dir, "building_layer"))
    session.stored(conform_rejects(conformed), "conform-rejects")
    return conformed


def run_duplicate_layer_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_layer_records(read_table(spark, tables_dir, "building_layer"),
                                   read_table(spark, tables_dir, "parcel_layer"))


def run_cross_source_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cross_source_districts(read_table(spark, tables_dir, "parcel_layer"))


def run_bad_input_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bad_input_rejects(read_table(spark, tables_dir, "archive_members"),
                             read_table(spark, tables_dir, "building_layer"),
                             read_table(spark, tables_dir, "parcel_layer"))


def run_archive_fetch_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archives.archive_fetch_status(read_table(spark, tables_dir, "archive_members"))


def run_ingest_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members the ingest job extracts, from the stored archive listing."""
    return archives.ingest_selection(read_table(spark, tables_dir, "archive_members"))


def run_layer_pairing(spark: SparkSession, tables_dir: str) -> DataFrame:
    extracted = archives.ingest_selection(read_table(spark, tables_dir, "archive_members"))
    return archives.layer_pairing(extracted)


GEOMETRY_AREA_SQL = """
WITH rings AS (
  SELECT source_id, OID, rid, pidx, ring, ridx FROM (
    SELECT source_id, OID, rid, pidx, UNNEST(poly) AS ring, generate_subscripts(poly, 1) AS ridx
    FROM (SELECT source_id, OID, rid, UNNEST(shape) AS poly, generate_subscripts(shape, 1) AS pidx
          FROM (SELECT *, row_number() OVER () AS rid FROM building_layer))
  )
), ring_area AS (
  SELECT source_id, OID, rid, ridx,
         abs(list_sum(list_transform(range(1, len(ring)), lambda i:
            (ring[i].x - ring[1].x) * (ring[i + 1].y - ring[1].y)
            - (ring[i + 1].x - ring[1].x) * (ring[i].y - ring[1].y)))) / 2 AS a
  FROM rings
)
SELECT b.source_id, b.OID,
       CASE WHEN b.shape IS NULL THEN NULL
            ELSE COALESCE((SELECT SUM(CASE WHEN r.ridx = 1 THEN r.a ELSE -r.a END)
                           FROM ring_area r WHERE r.rid = b.rid), 0.0) END AS area
FROM (SELECT *, row_number() OVER () AS rid FROM building_layer) b
"""

CONFORM_TYPES_SQL = """
WITH parsed AS (
  SELECT source_id, OID, AKTUALIT, ANZAHLGS,
         CASE WHEN regexp_matches(AKTUALIT, '^\\d{4}-\\d{2}-\\d{2}$') THEN try_strptime(AKTUALIT, '%Y-%m-%d')
              WHEN regexp_matches(AKTUALIT, '^\\d{8}$') THEN try_strptime(AKTUALIT, '%Y%m%d')
              WHEN regexp_matches(AKTUALIT, '^\\d{2}\\.\\d{2}\\.\\d{4}$') THEN try_strptime(AKTUALIT, '%d.%m.%Y')
         END::DATE AS building_date
  FROM building_layer
)
SELECT source_id, OID, AKTUALIT, building_date, ANZAHLGS AS num_floors,
       (AKTUALIT IS NOT NULL AND trim(AKTUALIT) <> '' AND building_date IS NULL) AS rejected
FROM parsed
"""

DUPLICATE_LAYER_RECORDS_SQL = """
SELECT 'GebaeudeBauwerk' AS layer, source_id, OID, COUNT(*) AS copies,
       COUNT(DISTINCT (source_id, OID, AKTUALIT, FUNKTION, ANZAHLGS, LAGEBEZTXT, srid, shape)) AS versions
FROM building_layer GROUP BY source_id, OID HAVING COUNT(*) > 1
UNION ALL
SELECT 'Flurstueck' AS layer, source_id, OID, COUNT(*) AS copies,
       COUNT(DISTINCT (source_id, OID, AKTUALIT, IDFLURST, FLAECHE, LAGEBEZTXT, FLSTKENNZ, GEMARKUNG,
                       GEMEINDE, srid, shape)) AS versions
FROM parcel_layer GROUP BY source_id, OID HAVING COUNT(*) > 1
"""

CROSS_SOURCE_DISTRICTS_SQL = """
SELECT GEMARKUNG AS district, COUNT(DISTINCT source_id) AS sources,
       COUNT(DISTINCT (source_id, OID)) AS parcels
FROM parcel_layer WHERE GEMARKUNG IS NOT NULL AND GEMARKUNG <> ''
GROUP BY GEMARKUNG HAVING COUNT(DISTINCT source_id) >= 2
"""

ARCHIVE_FETCH_STATUS_SQL = """
SELECT archive_uri, COUNT(DISTINCT fetched_at) AS attempts,
       COALESCE(bool_or(http_status = 200), false) AS succeeded,
       MAX(fetched_at) AS last_fetched_at,
       arg_max_null(http_status, (fetched_at, http_status IS NULL, http_status <> 200)) AS last_status,
       COUNT(DISTINCT CASE WHEN http_status = 200 THEN member_path END) AS members
FROM archive_members GROUP BY archive_uri
"""

# Members of each archive's latest successful fetch, with the selection columns.
_MEMBERS_SQL = """
WITH ok AS (SELECT * FROM archive_members WHERE http_status = 200),
latest AS (SELECT archive_uri, MAX(fetched_at) AS t FROM ok GROUP BY archive_uri),
m AS (
  SELECT ok.*, regexp_extract(member_path, '([^/]*)$', 1) AS base,
         regexp_extract(member_path, '^(.*)/[^/]*$', 1) AS dir,
         string_split(member_path, '/') AS segs
  FROM ok {latest_join}
  WHERE member_path IS NOT NULL
)
SELECT *, CASE WHEN contains(base, '.') THEN regexp_extract(base, '^(.*)\\.[^.]*$', 1) ELSE base END AS layer,
       regexp_extract(base, '(\\.[^.]*)$', 1) AS extension,
       regexp_extract(archive_uri, '([^/]*)$', 1) || CASE WHEN dir = '' THEN '' ELSE '/' || dir END AS source_id,
       list_bool_or(list_transform(range(1, len(segs) + 1), lambda k:
           len(list_filter(segs[1:k], lambda x: x = '..'))
           > len(list_filter(segs[1:k], lambda x: x NOT IN ('', '.', '..'))))) AS escapes
FROM m
"""

_LATEST = "JOIN latest ON ok.archive_uri = latest.archive_uri AND ok.fetched_at = latest.t"

INGEST_ARCHIVES_SQL = (
    "WITH sel AS (" + _MEMBERS_SQL.format(latest_join=_LATEST) + """)
SELECT archive_uri, member_path, MAX(source_id) AS source_id, MAX(layer) AS layer,
       MAX(extension) AS extension, MAX(member_size) AS member_size
FROM sel
WHERE layer IN ('GebaeudeBauwerk', 'Flurstueck') AND crc_ok IS TRUE AND NOT escapes
GROUP BY archive_uri, member_path
""")

LAYER_PAIRING_SQL = (
    "WITH ing AS (" + INGEST_ARCHIVES_SQL + """)
SELECT source_id, MIN(CASE WHEN layer = 'GebaeudeBauwerk' THEN member_path END) AS building_path,
       MIN(CASE WHEN layer = 'Flurstueck' THEN member_path END) AS parcel_path
FROM ing WHERE lower(extension) = '.shp'
GROUP BY source_id
HAVING building_path IS NOT NULL AND parcel_path IS NOT NULL
""")

BAD_INPUT_REJECTS_SQL = (
    "WITH sel AS (" + _MEMBERS_SQL.format(latest_join="") + """)
SELECT DISTINCT 'archive' AS level, archive_uri AS subject, NULL::VARCHAR AS layer, 'fetch_failed' AS reason
FROM archive_members GROUP BY archive_uri HAVING NOT COALESCE(bool_or(http_status = 200), false)
UNION
SELECT DISTINCT 'member', member_path, NULL,
       CASE WHEN escapes THEN 'path_escapes' ELSE 'corrupt_member' END
FROM sel WHERE layer IN ('GebaeudeBauwerk', 'Flurstueck') AND (escapes OR crc_ok IS NOT TRUE)
UNION
SELECT DISTINCT 'layer', source_id, 'GebaeudeBauwerk', 'missing_crs' FROM building_layer WHERE srid IS NULL
UNION
SELECT DISTINCT 'layer', source_id, 'Flurstueck', 'missing_crs' FROM parcel_layer WHERE srid IS NULL
UNION
SELECT DISTINCT 'layer', source_id, 'Flurstueck', 'missing_layer' FROM building_layer
WHERE source_id NOT IN (SELECT source_id FROM parcel_layer)
UNION
SELECT DISTINCT 'layer', source_id, 'GebaeudeBauwerk', 'missing_layer' FROM parcel_layer
WHERE source_id NOT IN (SELECT source_id FROM building_layer)
""")
