"""Which parcel a building stands on, and which parcels next to each other are free to build on.

Both questions look at areas in source coordinates: a building belongs to a parcel as far as their
footprints overlap, and a parcel is free if no building covers any area of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landgrid import session
from landgrid.functions.geometry import shape_distance, shared_area
from landgrid.functions.overlay import LEAST_AREA
from landgrid.operators.components import connected_components
from landgrid.operators.overlap_join import box_pairs, with_box
from landgrid.sources.tables import read_table

#: Shares closer together than this are equal, and no greater share is none.
LEAST_SHARE = 1e-9
#: Free parcels up to this far apart, in metres, form one site; about the width of a street.
GAP = 15.0


def _overlaps(buildings: DataFrame, parcels: DataFrame) -> DataFrame:
    """``left_id``, ``right_id`` and shared ``area`` of each building and parcel of one source whose boxes meet (stored, with boxes)."""
    pairs = box_pairs(buildings, parcels, "source_id")
    pairs = pairs.join(buildings.select(F.col("id").alias("left_id"), F.col("shape").alias("left_shape")), "left_id")
    pairs = pairs.join(parcels.select(F.col("id").alias("right_id"), F.col("shape").alias("right_shape")), "right_id")
    return pairs.select("left_id", "right_id", shared_area("left_shape", "right_shape").alias("area"))


def allocate_buildings(buildings: DataFrame, parcels: DataFrame) -> DataFrame:
    """Every building row with the parcel of its source under most of its footprint, and that part of the footprint as ``share``.

    ``buildings`` and ``parcels`` have ``source_id``, ``OID`` and ``shape``. Of parcels with equal
    shares the least OID wins. Each parcel record counts by itself, also where several have one OID.
    Both results are null for buildings that are on no parcel or have no shape. Repeated rows give repeated results.
    """
    session.ship_package(buildings.sparkSession)
    rows = session.stored(buildings.select("source_id", "OID", "shape").withColumn("id", F.monotonically_increasing_id()), "buildings")
    boxed = with_box(rows, "shape")
    records = parcels.select("source_id", "OID", "shape").distinct().withColumn("id", F.monotonically_increasing_id())
    records = session.stored(with_box(records, "shape"), "parcels")

    whole = boxed.select(F.col("id").alias("left_id"), shared_area("shape", "shape").alias("whole"))
    shares = _overlaps(boxed, records).where("area > 0").join(whole, "left_id").select("left_id", "right_id", F.least(F.col("area") / F.col("whole"), F.lit(1.0)).alias("share"))
    shares = shares.where(F.col("share") > LEAST_SHARE).join(records.select(F.col("id").alias("right_id"), F.col("OID").alias("parcel")), "right_id")
    greatest = F.max("share").over(Window.partitionBy("left_id"))
    best = shares.withColumn("greatest", greatest).where(F.col("share") >= F.col("greatest") - LEAST_SHARE).groupBy("left_id").agg(
        F.min(F.struct("parcel", (-F.col("share")).alias("less"))).alias("best"))
    return rows.join(best, rows.id == best.left_id, "left").select(
        "source_id", F.col("OID").alias("building_identifier"), F.col("best.parcel").alias("parcel_identifier"), (-F.col("best.less")).alias("share"))


def development_sites(parcels: DataFrame, buildings: DataFrame, gap: float = GAP) -> DataFrame:
    """Sites of neighbouring unbuilt parcels: ``source_id``, ``site`` (its least OID), ``parcels`` and ``registered_area``.

    A parcel is one ``OID`` of a source with all shapes of its records, and is left out without any. It is
    unbuilt if no building of its source covers area of it. Unbuilt parcels whose distance, in whole
    millimetres, is at most ``gap`` are in one site, and so are chains of them. A parcel's area is the greatest
    ``FLAECHE`` of its records; a site without any has a null. Repeated rows change nothing.
    """
    session.ship_package(parcels.sparkSession)
    records = parcels.select("source_id", "OID", "shape").distinct().withColumn("id", F.monotonically_increasing_id())
    records = session.stored(with_box(records, "shape"), "parcels")
    footprints = buildings.select("source_id", "shape").distinct().withColumn("id", F.monotonically_increasing_id())
    footprints = session.stored(with_box(footprints, "shape"), "buildings")

    covered = _overlaps(footprints, records).where(F.col("area") > LEAST_AREA).select(F.col("right_id").alias("id")).distinct()
    built = records.join(covered, "id").select("source_id", "OID").distinct()
    free = session.stored(records.join(built, ["source_id", "OID"], "left_anti").drop("box", "level"), "unbuilt")

    # Half the gap around each box, and a little for rounding to millimetres.
    boxed = with_box(free, "shape", margin=gap / 2 + 0.001)
    pairs = box_pairs(boxed, boxed, "source_id").where("left_id < right_id")
    for side in ("left", "right"):
        pairs = pairs.join(free.select(F.col("id").alias(f"{side}_id"), F.struct("source_id", "OID").alias(side), F.col("shape").alias(f"{side}_shape")), f"{side}_id")
    near = F.round(shape_distance("left_shape", "right_shape"), 3) <= F.lit(float(gap))
    sites = connected_components(pairs.where("left != right").where(near).select("left", "right"))

    single = free.select(F.struct("source_id", "OID").alias("node")).distinct()
    rooted = single.join(sites, "node", "left").select("node.source_id", "node.OID", F.coalesce("root.OID", "node.OID").alias("site"))
    areas = parcels.groupBy("source_id", "OID").agg(F.max("FLAECHE").alias("area"))
    return rooted.join(areas, ["source_id", "OID"]).groupBy("source_id", "site").agg(
        F.count("*").alias("parcels"), F.sum("area").alias("registered_area"))


def _layers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tuple(session.spread(read_table(spark, tables_dir, name)) for name in ("building_layer", "parcel_layer"))


def run_allocate_buildings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored building with the parcel under most of it."""
    return allocate_buildings(*_layers(spark, tables_dir))


def run_development_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites of free land over all stored parcels."""
    buildings, parcels = _layers(spark, tables_dir)
    return development_sites(parcels, buildings)
