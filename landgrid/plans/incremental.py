"""Serving tables kept up to date load by load, with a log of what each load really changed."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landgrid import session
from landgrid.operators import keyed_table
from landgrid.plans.serving import default_sync_time, serving_rows, winners
from landgrid.sources.tables import read_prepared, read_table


def load_days(spark: SparkSession, prepared: DataFrame, root: str, table: str = "buildings",
              sync_time: datetime.datetime | None = None) -> list[str]:
    """Load each stored day, in order, into the keyed table under ``root``; returns the days loaded by this run.

    Days that an earlier run finished are skipped. Each row is stamped with ``sync_time``, or with its day.
    """
    session.ship_package(spark)
    done = keyed_table.state(spark, root).loads
    loaded = []
    for day in sorted(r.day for r in prepared.select("day").distinct().collect()):
        if day in done:
            continue
        day_rows = serving_rows(winners(prepared.where(F.col("day") == day), table), table, sync_time or default_sync_time(day))
        if keyed_table.upsert(spark, root, session.stored(day_rows, "load"), day, stamps=("fast_api_sync",)):
            loaded.append(day)
    return loaded


def run_incremental_loads(spark: SparkSession, tables_dir: str, sync_time: datetime.datetime | None = None,
                          root: str | None = None) -> DataFrame:
    """What each stored day changed in the buildings table; a rerun with the ``root`` of a stopped run goes on where that ended."""
    root = root or session.work_dir(spark, "buildings")
    keyed_table.create(spark, root, read_table(spark, tables_dir, "building_registry"), "identifier")
    load_days(spark, read_prepared(spark, tables_dir), root, "buildings", sync_time)
    return keyed_table.changes(spark, root).withColumnRenamed("load", "day")


INCREMENTAL_LOADS_SQL = """
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY day, building_identifier ORDER BY
    parcel_identifier DESC NULLS LAST, geometry DESC NULLS LAST, building_area DESC NULLS LAST,
    num_floors DESC NULLS LAST, on_parcel DESC NULLS LAST, parcel_area DESC NULLS LAST,
    location_text DESC NULLS LAST, cadastral_identifier DESC NULLS LAST, district DESC NULLS LAST,
    municipal DESC NULLS LAST, building_date DESC NULLS LAST, type DESC NULLS LAST) AS rn
  FROM prepared_rows
), states AS (
  SELECT day, building_identifier AS identifier,
         CASE WHEN substr(hex(geometry), 1, 10) = '0103000000'
              THEN unhex('010600000001000000') || geometry ELSE geometry END AS geometry,
         building_area AS area, num_floors, on_parcel, type, building_date
  FROM ranked WHERE rn = 1
  UNION ALL
  SELECT '' AS day, identifier, geometry, area, num_floors, on_parcel, type, building_date FROM building_registry
), steps AS (
  SELECT day, identifier, lag(day) OVER w AS before, list_filter([
    CASE WHEN geometry IS DISTINCT FROM lag(geometry) OVER w THEN 'geometry' END,
    CASE WHEN area IS DISTINCT FROM lag(area) OVER w THEN 'area' END,
    CASE WHEN num_floors IS DISTINCT FROM lag(num_floors) OVER w THEN 'num_floors' END,
    CASE WHEN on_parcel IS DISTINCT FROM lag(on_parcel) OVER w THEN 'on_parcel' END,
    CASE WHEN type IS DISTINCT FROM lag(type) OVER w THEN 'type' END,
    CASE WHEN building_date IS DISTINCT FROM lag(building_date) OVER w THEN 'building_date' END], lambda x: x IS NOT NULL) AS changed
  FROM states WINDOW w AS (PARTITION BY identifier ORDER BY day)
)
SELECT day, identifier, CASE WHEN before IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       CASE WHEN before IS NULL THEN [] ELSE changed END AS changed
FROM steps WHERE day <> '' AND (before IS NULL OR len(changed) > 0)
"""
