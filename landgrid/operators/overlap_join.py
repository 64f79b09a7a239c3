"""Distributed join of shapes whose bounding boxes meet, or come within a distance of each other.

Unlike a containment join, either shape may be the larger one, so both sides go onto a grid of several
levels. A shape's own level has the smallest cells that are at least as large as its box. It is also put on every coarser level
that the other side uses, and covers at most four cells on each. Two shapes meet on the coarser of their own levels,
in the one cell that holds the lower left corner of their common box, so no pair is missed or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landgrid.functions.geometry import is_empty_shape, shape_bbox

# Cells measure a power of LEVEL_BASE coordinate units; the levels span any coordinate system.
LEVEL_BASE = 4.0
MIN_LEVEL, MAX_LEVEL = -20, 20


def with_box(df: DataFrame, shape: str, margin: float = 0.0) -> DataFrame:
    """Rows with a non-empty ``shape``, its ``box`` widened by ``margin`` on all sides, and the grid ``level`` of that box."""
    df = df.where(~is_empty_shape(F.col(shape))).withColumn("box", shape_bbox(F.col(shape)))
    df = df.withColumn("box", F.struct(*[(F.col(f"box.{c}") + F.lit(sign * margin)).alias(c) for c, sign in (("xmin", -1), ("ymin", -1), ("xmax", 1), ("ymax", 1))]))
    extent = F.greatest(F.col("box.xmax") - F.col("box.xmin"), F.col("box.ymax") - F.col("box.ymin"))
    level = F.when(extent > 0, F.ceil(F.log(LEVEL_BASE, extent))).otherwise(MIN_LEVEL)
    # One level more where rounding in the logarithm left the box larger than the cell.
    level = level + F.when(F.pow(F.lit(LEVEL_BASE), level) < extent, 1).otherwise(0)
    return df.withColumn("level", F.least(F.greatest(level, F.lit(MIN_LEVEL)), F.lit(MAX_LEVEL)).cast("int"))


def _cells(side: DataFrame, others: list[int]) -> DataFrame:
    """One row for each cell that a box covers, on its own level and on the coarser ones among ``others``."""
    levels = F.array_union(F.array("level"), F.filter(F.array(*map(F.lit, others)).cast("array<int>"), lambda x: x > F.col("level")))
    size = F.pow(F.lit(LEVEL_BASE), F.col("at"))
    side = side.select("*", F.explode(levels).alias("at"))
    for axis in ("x", "y"):
        side = side.withColumn(f"c{axis}", F.explode(F.sequence(F.floor(F.col(f"box.{axis}min") / size), F.floor(F.col(f"box.{axis}max") / size))))
    return side


def box_pairs(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left_id`` and ``right_id`` of all pairs of one ``key`` whose boxes meet, each once.

    Both sides have ``key``, ``id``, ``box`` and ``level`` (see ``with_box``).
    """
    used = lambda df: sorted(r.level for r in df.select("level").distinct().collect())  # a few numbers at most
    a = _cells(left.select(key, "id", "box", "level"), used(right)).alias("a")
    b = _cells(right.select(key, "id", "box", "level"), used(left)).alias("b")
    size = F.pow(F.lit(LEVEL_BASE), F.col("a.at"))
    corner = {axis: F.floor(F.greatest(F.col(f"a.box.{axis}min"), F.col(f"b.box.{axis}min")) / size) for axis in ("x", "y")}
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in (key, "at", "cx", "cy")]
    meet = [F.col(f"a.box.{axis}min") <= F.col(f"b.box.{axis}max") for axis in ("x", "y")] + [
        F.col(f"b.box.{axis}min") <= F.col(f"a.box.{axis}max") for axis in ("x", "y")]
    once = [F.col("a.at") == F.greatest("a.level", "b.level"), F.col("a.cx") == corner["x"], F.col("a.cy") == corner["y"]]
    condition = same[0]
    for part in same[1:] + meet + once:
        condition = condition & part
    return a.join(b, condition).select(F.col("a.id").alias("left_id"), F.col("b.id").alias("right_id"))
