"""Distributed "building within parcel" join.

Spark has no spatial join, and a bare containment condition plans as a
nested-loop join.  This operator turns it into an equi-join on grid cells
(a partition-based spatial join):

* Each parcel gets a grid level from its own bounding box: the smallest
  power of four ``4**level`` that is at least its width and height.  At
  that level its box covers at most 2 x 2 cells, so it is copied at most
  four times, whatever its size (roads and rivers land on coarse levels).
  Steps of four keep the number of levels, and so the number of probes per
  building, small; the few extra candidates per cell are dropped by the box
  filter inside the join.
* Each building probes, at every level present among the parcels that is
  not finer than itself, only the cell holding its box's lower-left corner.
  A building inside a parcel has that corner inside the parcel's box, so
  the pair meets in exactly one cell: nothing is missed or repeated.
* The equi-join runs on ``(key, level, cx, cy)``; a box filter and then the
  exact polygon test (an Arrow UDF) keep the true pairs.

The key (normally ``source_id``) keeps sources apart.  Cells are small, so a
source holding most of the data still spreads over many join partitions;
repeated records that pile into one cell are split by adaptive skew-join
handling, which is why the join keeps Spark's own shuffle.  Callers with a
small input should spread it first (``session.spread``) so the per-row work
runs in parallel.

Each side is stored once with a row id, so whatever computed it (reading
shapefiles, reprojection) runs once.  Only ids and boxes go through the grid;
the rows of the pairs that remain are fetched by id for the exact test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landgrid import session
from landgrid.functions.geometry import is_empty_shape, shape_bbox, shape_within

# Cells are powers of LEVEL_BASE coordinate units; the level range bounds
# the list of levels a building probes (4**-20 to 4**20 spans any CRS unit).
LEVEL_BASE = 4.0
MIN_LEVEL = -20
MAX_LEVEL = 20


def _with_box(df: DataFrame, shape: str, prefix: str) -> DataFrame:
    bb = shape_bbox(F.col(shape))
    return (
        df.where(~is_empty_shape(F.col(shape)))
        .withColumn(f"{prefix}box", bb)
        .withColumn(
            f"{prefix}extent",
            F.greatest(F.col(f"{prefix}box.xmax") - F.col(f"{prefix}box.xmin"),
                       F.col(f"{prefix}box.ymax") - F.col(f"{prefix}box.ymin")),
        )
    )


def _level(extent) -> F.Column:
    raw = F.ceil(F.log(LEVEL_BASE, extent)).cast("int")
    return F.least(F.greatest(raw, F.lit(MIN_LEVEL)), F.lit(MAX_LEVEL))


def _cell_size(level) -> F.Column:
    return F.pow(F.lit(LEVEL_BASE), level)


def _levelled(parcels: DataFrame) -> DataFrame:
    """Parcels (with ``_pextent``) and their grid level; those without any extent contain nothing."""
    p = parcels.where(F.col("_pextent") > 0).withColumn("_level", _level(F.col("_pextent")))
    # Rounding in the logarithm must never leave a parcel larger than its cell.
    return p.withColumn("_level", F.when(_cell_size(F.col("_level")) < F.col("_pextent"), F.col("_level") + 1)
                        .otherwise(F.col("_level")))


def parcel_cells(parcels: DataFrame) -> DataFrame:
    """Parcels (with ``_pbox`` and ``_pextent``), one row per covered cell of their grid level."""
    p = _levelled(parcels)
    size = _cell_size(F.col("_level"))
    return (
        p.withColumn("_cx", F.explode(F.sequence(
            F.floor(F.col("_pbox.xmin") / size), F.floor(F.col("_pbox.xmax") / size))))
        .withColumn("_cy", F.explode(F.sequence(
            F.floor(F.col("_pbox.ymin") / size), F.floor(F.col("_pbox.ymax") / size))))
    )


def grid_levels(parcels: DataFrame) -> list[int]:
    """Levels present among the parcels (at most MAX_LEVEL - MIN_LEVEL + 1 values)."""
    return sorted(r["_level"] for r in _levelled(parcels).select("_level").distinct().collect())


def building_probes(b: DataFrame, levels: list[int]) -> DataFrame:
    """One row per building and probed level, with the cell of its lower-left corner."""
    if not levels:
        return b.where(F.lit(False)).withColumn("_level", F.lit(0)).withColumn(
            "_cx", F.lit(0).cast("bigint")).withColumn("_cy", F.lit(0).cast("bigint"))
    probe = F.filter(F.array(*[F.lit(lv) for lv in levels]),
                     lambda lv: _cell_size(lv) >= F.col("_bextent"))
    b = b.withColumn("_level", F.explode(probe))
    size = _cell_size(F.col("_level"))
    return (
        b.withColumn("_cx", F.floor(F.col("_bbox.xmin") / size))
        .withColumn("_cy", F.floor(F.col("_bbox.ymin") / size))
    )


def within_join(
    buildings: DataFrame,
    parcels: DataFrame,
    key: str = "source_id",
    building_shape: str = "b_shape",
    parcel_shape: str = "p_shape",
) -> DataFrame:
    """Inner join of building rows to the parcel rows of the same key containing them.

    Both inputs keep all their columns (their names must not clash, except
    ``key``); null or empty shapes match nothing.  Repeated input rows give
    repeated output rows.
    """
    b = session.stored(_with_box(buildings, building_shape, "_b").withColumn(
        "_bid", F.monotonically_increasing_id()), "join-buildings")
    p = session.stored(_with_box(parcels, parcel_shape, "_p").withColumn(
        "_pid", F.monotonically_increasing_id()), "join-parcels")
    cells = parcel_cells(p.select(key, "_pid", "_pbox", "_pextent"))
    probes = building_probes(b.select(key, "_bid", "_bbox", "_bextent"), grid_levels(p))
    in_box = (
        (F.col("_bbox.xmin") >= F.col("_pbox.xmin")) & (F.col("_bbox.xmax") <= F.col("_pbox.xmax"))
        & (F.col("_bbox.ymin") >= F.col("_pbox.ymin")) & (F.col("_bbox.ymax") <= F.col("_pbox.ymax"))
    )
    # The join's own shuffle (not a fixed repartition) lets adaptive execution
    # split a cell crowded with repeated records across tasks.
    candidates = probes.join(cells, [key, "_level", "_cx", "_cy"]).where(in_box).select("_bid", "_pid")
    return (
        candidates.join(b.drop("_bbox", "_bextent"), "_bid")
        .join(p.drop(key, "_pbox", "_pextent"), "_pid")
        .where(shape_within(F.col(building_shape), F.col(parcel_shape)))
        .drop("_bid", "_pid")
    )
