"""All stored snapshot days as one history table with validity ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landgrid.schemas import PREPARED_COLUMNS
from landgrid.sources.tables import read_prepared


def prepared_history(prepared: DataFrame) -> DataFrame:
    """One row per distinct record and unbroken run of stored days that hold it.

    The rows valid on a stored day are exactly that day's distinct records.
    Each record gathers its days as one set, at most one entry per stored day.
    """
    # Numbering the days sorts one row per stored day.
    days = prepared.select("day").distinct().withColumn("at", F.row_number().over(Window.orderBy("day")))
    held = F.sort_array(F.collect_set(F.struct("at", "day")))
    # Sending every task the few days leaves the rows where they are: joined by key, a whole day would meet in one task.
    records = prepared.join(F.broadcast(days), "day").groupBy(*PREPARED_COLUMNS).agg(held.alias("held"))
    at = lambda i: F.get("held", i)["at"]
    first = F.filter("held", lambda d, i: (i == 0) | (at(i - 1) < d["at"] - 1))
    last = F.filter("held", lambda d, i: (i == F.size("held") - 1) | (at(i + 1) > d["at"] + 1))
    runs = F.arrays_zip(first["day"].alias("valid_from"), last["day"].alias("valid_to"))
    return records.select(*PREPARED_COLUMNS, F.inline(runs))


def run_prepared_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared_history(read_prepared(spark, tables_dir))


PREPARED_HISTORY_SQL = f"""
WITH days AS (SELECT day, row_number() OVER (ORDER BY day) AS place FROM (SELECT DISTINCT day FROM prepared_rows)),
records AS (SELECT DISTINCT * FROM prepared_rows),
runs AS (
  SELECT r.*, place - row_number() OVER (PARTITION BY {", ".join(PREPARED_COLUMNS)} ORDER BY place) AS run
  FROM records r JOIN days USING (day)
)
SELECT {", ".join(PREPARED_COLUMNS)}, min(day) AS valid_from, max(day) AS valid_to
FROM runs GROUP BY {", ".join(PREPARED_COLUMNS)}, run
"""
