"""A cell crowded with repeated records is split across tasks by adaptive execution."""

import os

from pyspark.sql import functions as F

from landgrid import session
from landgrid.operators.spatial_join import within_join
from landgrid.plans.prepare import _prefixed


def test_hot_repeated_building_is_split_and_kept_whole(spark, data_dir):
    session.ship_package(spark)
    folder = os.path.join(data_dir, "sf0.001")
    buildings = _prefixed(spark.read.parquet(f"{folder}/building_layer.parquet"), "b_")
    parcels = _prefixed(spark.read.parquet(f"{folder}/parcel_layer.parquet"), "p_")
    # One matched building repeated 20,000 times: a hot group of copies in one grid cell.
    base = within_join(buildings, parcels)
    hot_oid = base.groupBy("b_OID").count().orderBy("b_OID").first()["b_OID"]
    copies = 20_000
    hot = buildings.where(F.col("b_OID") == hot_oid).limit(1).withColumn(
        "_copy", F.explode(F.sequence(F.lit(2), F.lit(copies)))).drop("_copy")
    skewed = buildings.unionByName(hot).repartition(16)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        per_key = within_join(skewed, parcels).groupBy("b_OID").count()
        counts = per_key.collect()
        plan = per_key._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    per_building = {r.b_OID: r["count"] for r in counts}
    expected = {r.b_OID: r["count"] for r in base.groupBy("b_OID").count().collect()}
    matches_of_hot = expected[hot_oid]
    expected[hot_oid] = matches_of_hot * copies
    assert per_building == expected
    assert "skew=true" in plan or "isSkewJoin=true" in plan
