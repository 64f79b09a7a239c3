"""Ordered paging and positional numbering of a sorted DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landgrid import session

_LARGEST_INT = 2**31 - 1


def validate_page(num_results: int, page: int) -> int:
    """Check paging parameters; return the zero-based offset of the page."""
    if num_results < 0 or page < 0:
        raise ValueError("num_results and page must not be negative")
    return num_results * page


def ascending(columns: Sequence[str]) -> list[Column]:
    """Ascending order with nulls last, as served to users."""
    return [F.col(c).asc_nulls_last() for c in columns]


def paginate(df: DataFrame, order: Sequence[Column], num_results: int, page: int) -> DataFrame:
    """Rows ``num_results*page+1`` to ``num_results*(page+1)`` of ``order``; past the end there are none.

    Spark plans this as a top-N while ``offset + limit`` rows fit
    ``spark.sql.execution.topKSortFallbackThreshold``, and as a distributed
    sort beyond it.
    """
    offset = validate_page(num_results, page)
    if offset + num_results > _LARGEST_INT:  # Spark's own limit and offset are 32-bit numbers
        session.checkpoint_root(df.sparkSession)
        rows = number_rows(df.orderBy(*order).checkpoint())
        return rows.where(F.col("row_position").between(offset, offset + num_results - 1)).orderBy("row_position").drop("row_position")
    ordered = df.orderBy(*order)
    return (ordered.offset(offset) if offset else ordered).limit(num_results)


def number_rows(sorted_df: DataFrame) -> DataFrame:
    """Add ``row_position`` (0-based, consecutive) to a globally sorted DataFrame.

    The input must already be sorted across partitions (``orderBy``) and be
    materialised (checkpointed) so its partitioning is fixed.  Positions come
    from per-partition row counts (one small aggregate, one row per partition)
    plus the index within the partition, so no data moves.
    """
    pid = F.spark_partition_id()
    counts = sorted_df.groupBy(pid.alias("pid")).count().collect()
    if not counts:
        return sorted_df.withColumn("row_position", F.lit(None).cast("bigint"))
    starts, running = [0] * (1 + max(row["pid"] for row in counts)), 0
    for row in sorted(counts, key=lambda r: r["pid"]):
        starts[row["pid"]] = running
        running += row["count"]
    start = F.lit(starts).cast("array<bigint>")[F.spark_partition_id()]
    # monotonically_increasing_id puts the partition id in the upper 31 bits
    # and the row's index within the partition in the lower 33.
    index_in_partition = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return sorted_df.withColumn("row_position", start + index_in_partition)
