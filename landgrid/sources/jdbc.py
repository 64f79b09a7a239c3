"""Delivering serving-table loads to an external database over JDBC.

The rows are written in parallel to a staging table with Spark's JDBC
writer, then one ``INSERT ... ON CONFLICT`` statement merges the staging
table into the target inside a single transaction on the database, so a
failed batch leaves the target untouched.  Geometry arrives as WKB and is
turned into a multipolygon in EPSG:4326 by the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def merge_statement(target: str, staging: str, columns: list[str], key: str = "identifier",
                    geometry: str | None = "geometry", srid: int = 4326) -> str:
    """PostgreSQL/PostGIS upsert from ``staging`` into ``target`` on ``key``."""
    def select_expr(c: str) -> str:
        if c == geometry:
            return f"ST_Multi(ST_GeomFromWKB({c}, {srid}))"
        return c

    cols = ", ".join(columns)
    values = ", ".join(select_expr(c) for c in columns)
    updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in columns if c != key)
    return (f"INSERT INTO {target} ({cols}) SELECT {values} FROM {staging} "
            f"ON CONFLICT ({key}) DO UPDATE SET {updates}")


def deliver(rows: DataFrame, url: str, target: str, properties: dict, key: str = "identifier",
            batch_size: int = 10000) -> None:
    """Write ``rows`` to a staging table and merge them into ``target`` in one transaction."""
    spark = rows.sparkSession
    staging = f"{target}_staging"
    (rows.write.mode("overwrite").option("batchsize", batch_size)
     .option("truncate", "true").jdbc(url, staging, properties=properties))
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(merge_statement(target, staging, rows.columns, key))
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
