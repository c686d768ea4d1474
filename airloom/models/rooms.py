"""Group devices by their air readings: co-location detection and climate clustering."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.functions.numbers import all_finite
from airloom.functions.times import MINUTE_S, slot_number
from airloom.operators.components import connected_components
from airloom.operators.overlaps import find_links
from airloom.operators.ranks import exact_median, sorted_groups
from airloom.sources.folders import checkpoint
from airloom.sources.tables import distinct_snapshots, read_table

logger = logging.getLogger(__name__)

_MAX_ITERATIONS = 1000

# Devices in the same room agree on pressure, CO2 and humidity to within roughly these bin widths.
_AIR_BIN_WIDTHS = {"dps_pressure": 20, "scd_co2": 50, "scd_humidity": 2}
_CLIMATE_FEATURES = {
    "scd_temperature": "temperature",
    "scd_humidity": "humidity",
    "scd_co2": "co2",
}


def _floor_double(value: Column) -> Column:
    """Round down as a double, since ``floor`` saturates for values outside the integer range."""
    rounded = F.rint(value)
    return F.when(rounded > value, rounded - 1).otherwise(rounded) + 0.0


def colocated_device_groups(
    spark: SparkSession, data_dir: str, *, min_minutes: int = 5
) -> DataFrame:
    """Find groups of devices that have shared a room, based on matching simultaneous readings.

    Two devices are linked if their binned readings match in at least ``min_minutes`` distinct
    minutes. Each group is a connected component, identified by its smallest device id.
    """
    snapshots = read_table(spark, data_dir, "cycle_snapshots")
    node = F.col("device_id").alias("node")
    bins = [
        _floor_double(F.col(name) / width).alias(name)
        for name, width in _AIR_BIN_WIDTHS.items()
    ]
    fingerprint = F.struct(slot_number("ts", MINUTE_S).alias("occasion"), *bins).alias(
        "mark"
    )
    fingerprints = snapshots.where(all_finite(*_AIR_BIN_WIDTHS)).select(
        node, fingerprint
    )

    degrees, edges = find_links(fingerprints, min_minutes)
    members = checkpoint(connected_components(edges).join(degrees, "node"))
    groups = members.groupBy("component").agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    assignments = members.join(checkpoint(groups), "component")
    return (
        snapshots.select(node)
        .distinct()
        .join(assignments, "node", "left")
        .select(
            F.col("node").alias("device_id"),
            F.coalesce("first", "node").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
            F.zeroifnull("n_links").alias("n_links"),
        )
    )


def device_climate_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 4, restarts: int = 3
) -> DataFrame:
    """Cluster devices into room types by their median temperature, humidity and CO2.

    Runs k-means on the standardised medians with several seeds and keeps the lowest-cost model.
    Clusters are numbered from coldest to warmest.
    """
    snapshots = distinct_snapshots(spark, data_dir, *_CLIMATE_FEATURES)
    snapshots = checkpoint(snapshots.where(all_finite(*_CLIMATE_FEATURES)))
    quantities = [
        F.col(name).cast("double").alias(alias)
        for name, alias in _CLIMATE_FEATURES.items()
    ]
    feature_cols = list(_CLIMATE_FEATURES.values())
    readings = snapshots.unpivot(
        ["snapshot_id", "device_id"], quantities, "quantity", "value"
    )
    medians = sorted_groups(
        readings, ["device_id", "quantity"], "value", "snapshot_id"
    ).agg(exact_median("value").alias("median"))
    device_medians = checkpoint(
        medians.groupBy("device_id").pivot("quantity", feature_cols).max("median")
    )
    if device_medians.isEmpty():
        return device_medians.withColumn("cluster_id", F.lit(0))

    features_df = VectorAssembler(
        inputCols=feature_cols, outputCol="medians"
    ).transform(device_medians)
    scaler = StandardScaler(inputCol="medians", outputCol="features", withMean=True)
    features_df = scaler.fit(features_df).transform(features_df)
    kmeans = KMeans(k=clusters, maxIter=_MAX_ITERATIONS)
    models = [kmeans.fit(features_df, {kmeans.seed: seed}) for seed in range(restarts)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= _MAX_ITERATIONS:
        logger.warning("the clusters of the boards' climates did not converge")
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    temperature_ranks = F.lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    cluster_id = temperature_ranks[F.col("prediction")].alias("cluster_id")
    return best_model.transform(features_df).select(*device_medians.columns, cluster_id)
