"""Loading prepared days into the ``buildings`` and ``parcels`` serving tables.

A load is a keyed upsert: every key present in the day replaces its row
(nulls included) and is stamped with the sync time; other rows stay.  Within
one day a key can arrive several times (a parcel once per building on it, a
building once per containing parcel); the winner is picked with a single
``max(struct(...))`` aggregation, which combines map-side so a very hot key
never gathers in one task.  The merge itself is an anti-join plus a union on
the key.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landgrid import session
from landgrid.functions.geometry import wkb_to_multipolygon, wkb_to_wkt
from landgrid.operators import serving_store
from landgrid.schemas import DEFAULT_DAY, PREPARED_COLUMNS, SERVING_SCHEMAS
from landgrid.sources.tables import read_prepared, read_table

# Columns each serving table takes from the winning prepared row.
BUILDING_FIELDS = {
    "identifier": "building_identifier",
    "geometry": "geometry",
    "area": "building_area",
    "num_floors": "num_floors",
    "on_parcel": "on_parcel",
    "type": "type",
    "building_date": "building_date",
}
PARCEL_FIELDS = {
    "identifier": "parcel_identifier",
    "geometry": "geometry",
    "area": "parcel_area",
    "location_text": "location_text",
    "cadastral_identifier": "cadastral_identifier",
    "district": "district",
    "municipal": "municipal",
}
TABLE_FIELDS = {"buildings": BUILDING_FIELDS, "parcels": PARCEL_FIELDS}
# The column that decides among several rows of one key, before the rest.
TIE_BREAKER = {"buildings": "parcel_identifier", "parcels": "building_identifier"}
KEY_COLUMN = {"buildings": "building_identifier", "parcels": "parcel_identifier"}


def default_sync_time(day: str) -> datetime.datetime:
    """Midnight (UTC wall clock) of a snapshot day: a repeatable stamp for reruns."""
    return datetime.datetime.strptime(day, "%Y%m%d")


def _winner_order(table: str, by_day: bool) -> list[str]:
    first = TIE_BREAKER[table]
    rest = [c for c in PREPARED_COLUMNS if c not in (KEY_COLUMN[table], first)]
    return (["day"] if by_day else []) + [first] + rest


def winners(prepared: DataFrame, table: str, by_day: bool = False) -> DataFrame:
    """One prepared row per key of ``table``.

    The greatest tie-breaker identifier wins, then the greater value of the
    other columns in stored order, nulls lowest.  With ``by_day`` the latest
    day wins first, which equals loading the days one after another.
    """
    key = KEY_COLUMN[table]
    order = _winner_order(table, by_day)
    best = prepared.groupBy(key).agg(F.max(F.struct(*order)).alias("w"))
    return best.select(key, *[F.col(f"w.{n}").alias(n) for n in order])


def serving_rows(winning: DataFrame, table: str, sync_time: datetime.datetime) -> DataFrame:
    """Winning prepared rows mapped to the serving table; footprints become multipolygons."""
    fields = TABLE_FIELDS[table]
    schema = SERVING_SCHEMAS[table]
    cols = []
    for target in schema.names:
        if target == "fast_api_sync":
            # Built from text so the session time zone cannot shift the wall-clock value.
            cols.append(F.lit(sync_time.isoformat(sep=" ")).cast("timestamp_ntz").alias(target))
        elif target == "geometry":
            cols.append(wkb_to_multipolygon(F.col(fields[target]))["geometry"].alias(target))
        else:
            cols.append(F.col(fields[target]).cast(schema[target].dataType).alias(target))
    return winning.select(*cols)


def merge(current: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Keyed merge: new rows replace current rows with the same identifier."""
    kept = current.join(new_rows.select("identifier"), "identifier", "left_anti")
    return kept.unionByName(new_rows)


def upsert(current: DataFrame, prepared_day: DataFrame, table: str,
           sync_time: datetime.datetime, by_day: bool = False) -> DataFrame:
    """The full serving table after loading ``prepared_day`` on top of ``current``."""
    new_rows = serving_rows(winners(prepared_day, table, by_day), table, sync_time)
    return merge(current.select(*SERVING_SCHEMAS[table].names), new_rows)


def load_counts(current: DataFrame, prepared_day: DataFrame, table: str) -> DataFrame:
    """Keys inserted, updated and kept by a load, and the table size after it."""
    key = KEY_COLUMN[table]
    day_keys = prepared_day.select(F.col(key).alias("identifier")).distinct().withColumn("in_day", F.lit(True))
    before = current.select("identifier").withColumn("before", F.lit(True))
    both = day_keys.join(before, "identifier", "full_outer")
    return both.agg(
        F.sum(F.when(F.col("in_day") & F.col("before").isNull(), 1).otherwise(0)).cast("bigint").alias("inserted"),
        F.sum(F.when(F.col("in_day") & F.col("before"), 1).otherwise(0)).cast("bigint").alias("updated"),
        F.sum(F.when(F.col("in_day").isNull() & F.col("before"), 1).otherwise(0)).cast("bigint").alias("kept"),
    ).select(F.lit(table).alias("serving_table"), "*",
             (F.col("inserted") + F.col("updated") + F.col("kept")).alias("total"))


def registry_drift(registry: DataFrame, prepared_day: DataFrame, table: str = "buildings") -> DataFrame:
    """Keys whose serving row differs from what loading ``prepared_day`` would write.

    One row per key of the day: ``missing`` when the table lacks it,
    ``differs`` when any value column differs (nulls equal, sync time
    ignored).  Keys that agree give no row.  One aggregation and one join.
    """
    names = [c for c in SERVING_SCHEMAS[table].names if c not in ("identifier", "fast_api_sync")]
    expected = serving_rows(winners(prepared_day, table), table, datetime.datetime(1970, 1, 1)).select(
        "identifier", *[F.col(c).alias(f"new_{c}") for c in names])
    joined = expected.join(registry.select("identifier", *names).withColumn("_present", F.lit(True)),
                           "identifier", "left")
    same = None
    for c in names:
        cond = F.col(c).eqNullSafe(F.col(f"new_{c}"))
        same = cond if same is None else same & cond
    return joined.where(F.col("_present").isNull() | ~same).select(
        "identifier", F.when(F.col("_present").isNull(), "missing").otherwise("differs").alias("drift"))


def geometry_to_multipolygon(prepared_day: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct (building, footprint) as multipolygon WKB, and the rejected ones."""
    pairs = prepared_day.select("building_identifier", "geometry").distinct()
    converted = pairs.select("building_identifier", wkb_to_multipolygon(F.col("geometry")).alias("m"))
    ok = converted.where(F.col("m.error").isNull() & F.col("m.geometry").isNotNull()).select(
        "building_identifier", F.col("m.geometry").alias("geometry"))
    rejects = converted.where(F.col("m.error").isNotNull()).select(
        "building_identifier", F.col("m.error").alias("reason"))
    return ok, rejects


def geometry_to_wkt(registry: DataFrame) -> DataFrame:
    return registry.select("identifier", wkb_to_wkt(F.col("geometry")).alias("wkt"))


def create_serving_tables(spark: SparkSession, root: str, database: str = "serving") -> list[str]:
    """Create the namespace and both serving tables when missing; existing rows stay.

    The tables are also registered in the catalog as ``<database>.buildings``
    and ``<database>.parcels`` over their current versions.
    """
    names = []
    for table in ("buildings", "parcels"):
        serving_store.create_if_missing(spark, root, table)
        names.append(serving_store.register(spark, root, table, database))
    return names


def describe_serving_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per column of each catalog serving table, in declared order."""
    rows = []
    for name in names:
        schema = spark.table(name).schema
        for pos, field in enumerate(schema.fields, start=1):
            rows.append((name.split(".")[-1], pos, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(
        rows, "serving_table string, row_position int, column_name string, data_type string")


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def _current(spark: SparkSession, root: str, table: str, given: dict | None) -> DataFrame:
    """The table to load on top of: a given DataFrame, else the store's current version."""
    if given and table in given:
        return given[table]
    serving_store.create_if_missing(spark, root, table)
    return serving_store.read(spark, root, table)


def load_day(spark: SparkSession, prepared: DataFrame, root: str, day: str,
             sync_time: datetime.datetime | None = None, current: dict | None = None,
             database: str | None = None) -> DataFrame:
    """Load one prepared day into both serving tables under ``root``; report counts.

    ``current`` may supply the tables to load on top of (for example tables
    kept elsewhere); the results become the next versions under ``root``.
    With ``database``, the catalog tables ``<database>.buildings`` and
    ``<database>.parcels`` are pointed at the new versions.
    """
    session.ship_package(spark)
    sync_time = sync_time or default_sync_time(day)
    day_rows = prepared.where(F.col("day") == F.lit(day))
    reports = []
    for table in ("buildings", "parcels"):
        current_table = _current(spark, root, table, current)
        counts = load_counts(current_table, day_rows, table).collect()
        serving_store.commit(spark, upsert(current_table, day_rows, table, sync_time), root, table)
        if database:
            serving_store.register(spark, root, table, database, repoint=True)
        reports.extend(counts)
    return spark.createDataFrame(
        reports, "serving_table string, inserted bigint, updated bigint, kept bigint, total bigint")


def backfill(spark: SparkSession, prepared: DataFrame, root: str,
             sync_time: datetime.datetime, current: dict | None = None) -> None:
    """Load every stored day in day order on top of the current tables, in one pass.

    Loading days one after another leaves each key with the winner of the
    latest day that has it, so one aggregation with the day as the leading
    sort key gives the same tables; each table is committed once.
    """
    session.ship_package(spark)
    for table in ("buildings", "parcels"):
        current_table = _current(spark, root, table, current)
        serving_store.commit(spark, upsert(current_table, prepared, table, sync_time, by_day=True), root, table)


def _read_progress(spark: SparkSession, root: str) -> str | None:
    """The last day that a backfill finished: each leaves a file of its name."""
    fs, Path = serving_store._fs(spark, root)
    path = Path(f"{root.rstrip('/')}/_backfill")
    days = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return max(days, default=None)


def _write_progress(spark: SparkSession, root: str, day: str) -> None:
    fs, Path = serving_store._fs(spark, root)
    fs.createNewFile(Path(f"{root.rstrip('/')}/_backfill/{day}"))


def backfill_by_day(spark: SparkSession, prepared: DataFrame, root: str,
                    sync_time: datetime.datetime, current: dict | None = None) -> list[str]:
    """Load the stored days one after another, resuming after a stop.

    Each day is committed to both tables and then recorded in
    ``_backfill/``; a rerun starts from the first day after the last one there.
    Gives the same tables as ``backfill`` (one pass), at one commit per day;
    returns the days loaded by this run.  The day list is one row per
    stored day.
    """
    session.ship_package(spark)
    done = _read_progress(spark, root)
    days = sorted(r["day"] for r in prepared.select("day").distinct().collect())
    loaded = []
    for day in days:
        if done is not None and day <= done:
            continue
        day_rows = prepared.where(F.col("day") == F.lit(day))
        for table in ("buildings", "parcels"):
            base = current if (current and not loaded and done is None) else None
            current_table = _current(spark, root, table, base)
            serving_store.commit(spark, upsert(current_table, day_rows, table, sync_time), root, table)
        _write_progress(spark, root, day)
        loaded.append(day)
    return loaded


def _seeded_store(spark: SparkSession, tables_dir: str) -> str:
    """A new serving store holding the stored registry tables as their first version."""
    session.ship_package(spark)
    root = session.work_dir(spark, "serving")
    serving_store.create_if_missing(spark, root, "buildings",
                                    read_table(spark, tables_dir, "building_registry"))
    serving_store.create_if_missing(spark, root, "parcels",
                                    read_table(spark, tables_dir, "parcel_registry"))
    return root


def upsert_table(spark: SparkSession, prepared: DataFrame, root: str, table: str, day: str,
                 sync_time: datetime.datetime | None = None, current: DataFrame | None = None) -> DataFrame:
    """Load one day into one serving table: write the new version, then make it current."""
    session.ship_package(spark)
    current_table = _current(spark, root, table, None if current is None else {table: current})
    day_rows = prepared.where(F.col("day") == F.lit(day))
    serving_store.commit(spark, upsert(current_table, day_rows, table, sync_time or default_sync_time(day)),
                         root, table)
    return serving_store.read(spark, root, table)


def _registries(spark: SparkSession, tables_dir: str) -> dict:
    """The stored serving tables, as the state to load on top of."""
    return {"buildings": read_table(spark, tables_dir, "building_registry"),
            "parcels": read_table(spark, tables_dir, "parcel_registry")}


def run_upsert_buildings(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                         sync_time: datetime.datetime | None = None) -> DataFrame:
    root = session.work_dir(spark, "serving")
    return upsert_table(spark, read_prepared(spark, tables_dir, day), root, "buildings", day, sync_time,
                        current=read_table(spark, tables_dir, "building_registry"))


def run_upsert_parcels(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                       sync_time: datetime.datetime | None = None) -> DataFrame:
    root = session.work_dir(spark, "serving")
    return upsert_table(spark, read_prepared(spark, tables_dir, day), root, "parcels", day, sync_time,
                        current=read_table(spark, tables_dir, "parcel_registry"))


def run_load_snapshot(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                      sync_time: datetime.datetime | None = None) -> DataFrame:
    root = session.work_dir(spark, "serving")
    return load_day(spark, read_prepared(spark, tables_dir), root, day, sync_time,
                    current=_registries(spark, tables_dir))


def run_backfill_serving_tables(spark: SparkSession, tables_dir: str, sync_time: datetime.datetime | None = None,
                                root: str | None = None) -> DataFrame:
    """All stored days on top of the stored registry; a rerun with the ``root`` of a stopped run goes on where that ended."""
    root = root or session.work_dir(spark, "serving")
    prepared = read_prepared(spark, tables_dir)
    if sync_time is None:
        last_day = prepared.agg(F.max("day")).collect()[0][0] or DEFAULT_DAY
        sync_time = default_sync_time(last_day)
    backfill_by_day(spark, prepared, root, sync_time, current=_registries(spark, tables_dir))
    return serving_store.read(spark, root, "buildings")


def run_create_serving_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _seeded_store(spark, tables_dir)
    # Running it on the existing tables leaves them and their rows alone.
    names = create_serving_tables(spark, root)
    names = create_serving_tables(spark, root)
    return describe_serving_tables(spark, names)


def run_building_registry_drift(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    session.ship_package(spark)
    return registry_drift(read_table(spark, tables_dir, "building_registry"),
                          read_prepared(spark, tables_dir, day), "buildings")


def run_geometry_to_multipolygon(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Footprints of one day as multipolygons; those that are none are stored as a report with the reason."""
    session.ship_package(spark)
    ok, rejects = geometry_to_multipolygon(read_prepared(spark, tables_dir, day))
    session.stored(rejects, "multipolygon-rejects")
    return ok


def run_geometry_to_wkt(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.ship_package(spark)
    return geometry_to_wkt(read_table(spark, tables_dir, "building_registry"))


_SYNC = "TIMESTAMP '2024-08-01 00:00:00'"

UPSERT_BUILDINGS_SQL = f"""
WITH day_rows AS (SELECT * FROM prepared_rows WHERE day = '{DEFAULT_DAY}'),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY building_identifier ORDER BY
    parcel_identifier DESC NULLS LAST, geometry DESC NULLS LAST, building_area DESC NULLS LAST,
    num_floors DESC NULLS LAST, on_parcel DESC NULLS LAST, parcel_area DESC NULLS LAST,
    location_text DESC NULLS LAST, cadastral_identifier DESC NULLS LAST, district DESC NULLS LAST,
    municipal DESC NULLS LAST, building_date DESC NULLS LAST, type DESC NULLS LAST) AS rn
  FROM day_rows
), new_rows AS (
  SELECT building_identifier AS identifier,
         CASE WHEN substr(hex(geometry), 1, 10) = '0103000000'
              THEN unhex('010600000001000000') || geometry ELSE geometry END AS geometry,
         building_area AS area, num_floors, on_parcel, type, building_date, {_SYNC} AS fast_api_sync
  FROM ranked WHERE rn = 1
)
SELECT * FROM building_registry WHERE identifier NOT IN (SELECT identifier FROM new_rows)
UNION ALL SELECT * FROM new_rows
"""

UPSERT_PARCELS_SQL = f"""
WITH day_rows AS (SELECT * FROM prepared_rows WHERE day = '{DEFAULT_DAY}'),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY parcel_identifier ORDER BY
    building_identifier DESC NULLS LAST, geometry DESC NULLS LAST, building_area DESC NULLS LAST,
    num_floors DESC NULLS LAST, on_parcel DESC NULLS LAST, parcel_area DESC NULLS LAST,
    location_text DESC NULLS LAST, cadastral_identifier DESC NULLS LAST, district DESC NULLS LAST,
    municipal DESC NULLS LAST, building_date DESC NULLS LAST, type DESC NULLS LAST) AS rn
  FROM day_rows
), new_rows AS (
  SELECT parcel_identifier AS identifier,
         CASE WHEN substr(hex(geometry), 1, 10) = '0103000000'
              THEN unhex('010600000001000000') || geometry ELSE geometry END AS geometry,
         parcel_area AS area, location_text, cadastral_identifier, district, municipal,
         {_SYNC} AS fast_api_sync
  FROM ranked WHERE rn = 1
)
SELECT * FROM parcel_registry WHERE identifier NOT IN (SELECT identifier FROM new_rows)
UNION ALL SELECT * FROM new_rows
"""

LOAD_SNAPSHOT_SQL = f"""
WITH d AS (SELECT * FROM prepared_rows WHERE day = '{DEFAULT_DAY}'),
b AS (SELECT DISTINCT building_identifier AS k FROM d),
p AS (SELECT DISTINCT parcel_identifier AS k FROM d)
SELECT 'buildings' AS serving_table,
       (SELECT COUNT(*) FROM b WHERE k NOT IN (SELECT identifier FROM building_registry)) AS inserted,
       (SELECT COUNT(*) FROM b WHERE k IN (SELECT identifier FROM building_registry)) AS updated,
       (SELECT COUNT(*) FROM building_registry WHERE identifier NOT IN (SELECT k FROM b)) AS kept,
       (SELECT COUNT(*) FROM (SELECT k FROM b UNION SELECT identifier FROM building_registry)) AS total
UNION ALL
SELECT 'parcels',
       (SELECT COUNT(*) FROM p WHERE k NOT IN (SELECT identifier FROM parcel_registry)),
       (SELECT COUNT(*) FROM p WHERE k IN (SELECT identifier FROM parcel_registry)),
       (SELECT COUNT(*) FROM parcel_registry WHERE identifier NOT IN (SELECT k FROM p)),
       (SELECT COUNT(*) FROM (SELECT k FROM p UNION SELECT identifier FROM parcel_registry))
"""

GEOMETRY_TO_WKT_SQL = """
SELECT identifier, ST_AsText(ST_GeomFromWKB(geometry)) AS wkt FROM building_registry
"""

BACKFILL_BUILDINGS_SQL = """
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY building_identifier ORDER BY day DESC,
    parcel_identifier DESC NULLS LAST, geometry DESC NULLS LAST, building_area DESC NULLS LAST,
    num_floors DESC NULLS LAST, on_parcel DESC NULLS LAST, parcel_area DESC NULLS LAST,
    location_text DESC NULLS LAST, cadastral_identifier DESC NULLS LAST, district DESC NULLS LAST,
    municipal DESC NULLS LAST, building_date DESC NULLS LAST, type DESC NULLS LAST) AS rn
  FROM prepared_rows
), new_rows AS (
  SELECT building_identifier AS identifier,
         CASE WHEN substr(hex(geometry), 1, 10) = '0103000000'
              THEN unhex('010600000001000000') || geometry ELSE geometry END AS geometry,
         building_area AS area, num_floors, on_parcel, type, building_date,
         (SELECT strptime(MAX(day), '%Y%m%d') FROM prepared_rows) AS fast_api_sync
  FROM ranked WHERE rn = 1
)
SELECT * FROM building_registry WHERE identifier NOT IN (SELECT identifier FROM new_rows)
UNION ALL SELECT * FROM new_rows
"""

CREATE_SERVING_TABLES_SQL = """
SELECT * FROM (VALUES
  ('buildings', 1, 'identifier', 'string'), ('buildings', 2, 'geometry', 'binary'),
  ('buildings', 3, 'area', 'double'), ('buildings', 4, 'num_floors', 'int'),
  ('buildings', 5, 'on_parcel', 'string'), ('buildings', 6, 'type', 'string'),
  ('buildings', 7, 'building_date', 'date'), ('buildings', 8, 'fast_api_sync', 'timestamp_ntz'),
  ('parcels', 1, 'identifier', 'string'), ('parcels', 2, 'geometry', 'binary'),
  ('parcels', 3, 'area', 'double'), ('parcels', 4, 'location_text', 'string'),
  ('parcels', 5, 'cadastral_identifier', 'string'), ('parcels', 6, 'district', 'string'),
  ('parcels', 7, 'municipal', 'string'), ('parcels', 8, 'fast_api_sync', 'timestamp_ntz')
) AS t(serving_table, row_position, column_name, data_type)
"""

BUILDING_REGISTRY_DRIFT_SQL = f"""
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY building_identifier ORDER BY
    parcel_identifier DESC NULLS LAST, geometry DESC NULLS LAST, building_area DESC NULLS LAST,
    num_floors DESC NULLS LAST, on_parcel DESC NULLS LAST, parcel_area DESC NULLS LAST,
    location_text DESC NULLS LAST, cadastral_identifier DESC NULLS LAST, district DESC NULLS LAST,
    municipal DESC NULLS LAST, building_date DESC NULLS LAST, type DESC NULLS LAST) AS rn
  FROM prepared_rows WHERE day = '{DEFAULT_DAY}'
), new_rows AS (
  SELECT building_identifier AS identifier,
         CASE WHEN substr(hex(geometry), 1, 10) = '0103000000'
              THEN unhex('010600000001000000') || geometry ELSE geometry END AS geometry,
         building_area AS area, num_floors, on_parcel, type, building_date
  FROM ranked WHERE rn = 1
)
SELECT n.identifier, CASE WHEN r.identifier IS NULL THEN 'missing' ELSE 'differs' END AS drift
FROM new_rows n LEFT JOIN building_registry r ON n.identifier = r.identifier
WHERE r.identifier IS NULL
   OR r.geometry IS DISTINCT FROM n.geometry OR r.area IS DISTINCT FROM n.area
   OR r.num_floors IS DISTINCT FROM n.num_floors OR r.on_parcel IS DISTINCT FROM n.on_parcel
   OR r.type IS DISTINCT FROM n.type OR r.building_date IS DISTINCT FROM n.building_date
"""
