"""Per-device multivariate anomaly scoring of polling cycles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.functions.numbers import all_finite
from airloom.sources.folders import stage_as_parquet
from airloom.sources.tables import distinct_snapshots

CLIMATE_COLUMNS = (
    "dps_temperature",
    "dps_pressure",
    "scd_co2",
    "scd_temperature",
    "scd_humidity",
)

_N_FEATURES = len(CLIMATE_COLUMNS)
_LOWER_TRIANGLE = [
    (row, column) for row in range(_N_FEATURES) for column in range(row + 1)
]


def _factor(row: int, column: int) -> Column:
    return F.col(f"factor_{row}_{column}")


def _fit_device_models(
    snapshots: DataFrame, ridge: float, min_snapshots: int
) -> DataFrame:
    """Compute each device's means and the Cholesky factor of its ridge-regularised covariance."""
    means = [F.avg(name).alias(f"mean_{name}") for name in CLIMATE_COLUMNS]
    covariances = [
        F.covar_samp(CLIMATE_COLUMNS[row], CLIMATE_COLUMNS[column]).alias(
            f"factor_{row}_{column}"
        )
        for row, column in _LOWER_TRIANGLE
    ]
    models = snapshots.groupBy("device_id").agg(
        F.count("*").alias("n"), *means, *covariances
    )
    models = models.where(F.col("n") >= min_snapshots)
    for row, column in _LOWER_TRIANGLE:
        dot_product = sum(_factor(row, k) * _factor(column, k) for k in range(column))
        residual = _factor(row, column) - dot_product
        if row == column:
            # Only rounding error could push a pivot below the ridge term.
            entry = F.sqrt(F.greatest(residual, F.lit(0.0)) + ridge)
        else:
            entry = residual / _factor(column, column)
        models = models.withColumn(f"factor_{row}_{column}", entry)
    return models


def snapshot_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 25.0,
    ridge: float = 0.01,
    min_snapshots: int = 50,
) -> DataFrame:
    """Score each cycle by its squared Mahalanobis distance from its device's mean climate readings.

    ``ridge`` is added to each variance so a frozen sensor cannot make the covariance singular.
    """
    snapshots = distinct_snapshots(spark, data_dir, *CLIMATE_COLUMNS)
    snapshots = snapshots.where(all_finite(*CLIMATE_COLUMNS))
    scored = snapshots.join(
        stage_as_parquet(_fit_device_models(snapshots, ridge, min_snapshots)),
        "device_id",
    )
    for row, name in enumerate(CLIMATE_COLUMNS):
        dot_product = sum(_factor(row, k) * F.col(f"surprise_{k}") for k in range(row))
        whitened_residual = (
            F.col(name) - F.col(f"mean_{name}") - dot_product
        ) / _factor(row, row)
        scored = scored.withColumn(f"surprise_{row}", whitened_residual)
    score = sum(F.col(f"surprise_{row}") ** 2 for row in range(_N_FEATURES))
    is_anomalous = (score > threshold).alias("anomalous")
    return scored.select(
        "snapshot_id", "device_id", "ts", score.alias("score"), is_anomalous
    )
