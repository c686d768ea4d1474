"""Two-way fixed effects model: a level per period and an offset per unit, fit by ridge regression.

Given the levels, each unit's offset has a closed form. Substituting it leaves one equation per
period, regardless of the number of units. These equations are aggregated over units on the
executors. Only the reduced system, whose size is bounded by the time range, is solved on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.operators.tasks import register_pickle_by_value
from airloom.sources.folders import checkpoint

# Up to this many periods, the coefficient matrix (32 MB) is built in one pass. Larger systems use
# conjugate gradients, which take more passes but store only a few values per period.
MAX_DIRECT_SOLVE_PERIODS = 2_048
_TOLERANCE = 1e-12
_UNITS_PER_BATCH = 256


def fit_offsets(
    observations: DataFrame,
    ridge: float,
    max_direct_periods: int = MAX_DIRECT_SOLVE_PERIODS,
) -> DataFrame:
    """Fit ``value = level[period] + offset[unit]``, penalising the offsets by ``ridge``.

    ``observations`` has one row per ``unit`` and integer ``period``. Returns one row per unit with
    ``n_periods``, ``offset`` and ``typical`` (the offset plus the mean of all levels).
    """
    # A unit has at most one observation per period, so the number of periods bounds its list.
    units = checkpoint(
        observations.groupBy("unit").agg(
            F.collect_list(F.struct("period", "value")).alias("cells"),
            F.sum("value").alias("total"),
            (1 / (F.count("*") + ridge)).alias("weight"),
        )
    )
    unit_observations = units.select("unit", "total", "weight", F.inline("cells"))
    period_sums = unit_observations.groupBy("period").agg(
        F.count("*").alias("count"),
        F.sum("value").alias("values"),
        F.sum("weight").alias("weights"),
        F.sum(F.col("value") - F.col("total") * F.col("weight")).alias("target"),
    )
    periods, counts, values, weights, rhs = (
        column.to_numpy() for column in period_sums.toArrow().sort_by("period").columns
    )

    def apply_matrix(vectors: np.ndarray) -> np.ndarray:
        return counts[:, None] * vectors - _compute_coupling_product(
            units, periods, vectors
        )

    # Centre on the global mean to reduce rounding error.
    global_mean = values.sum() / max(counts.sum(), 1)
    rhs = rhs - global_mean * ridge * weights
    if len(periods) <= max_direct_periods:
        levels = global_mean + np.linalg.solve(apply_matrix(np.eye(len(periods))), rhs)
    else:
        levels = global_mean + _conjugate_gradients(apply_matrix, counts - weights, rhs)

    levels_df = observations.sparkSession.createDataFrame(
        pa.table({"period": periods, "level": levels})
    )
    offset = F.sum((F.col("value") - F.col("level")) * F.col("weight"))
    typical = offset + float(levels.sum() / max(len(levels), 1))
    return (
        unit_observations.join(levels_df, "period")
        .groupBy("unit")
        .agg(
            F.count("*").alias("n_periods"),
            offset.alias("offset"),
            typical.alias("typical"),
        )
    )


def _compute_coupling_product(
    units: DataFrame, periods: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Multiply ``vectors`` by the period coupling matrix obtained by eliminating unit offsets."""
    register_pickle_by_value(_compute_partial_products)
    multiply_partition = partial(
        _compute_partial_products, periods=periods, vectors=vectors
    )
    partial_products = units.select("cells.period", "weight").mapInArrow(
        multiply_partition, "place long, part double"
    )
    entries = (
        partial_products.groupBy("place").agg(F.sum("part").alias("sum")).toArrow()
    )
    result = np.zeros(vectors.shape)
    result.flat[entries["place"].to_numpy()] = entries["sum"].to_numpy()
    return result


def _compute_partial_products(
    batches: Iterator[pa.RecordBatch], periods: np.ndarray, vectors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    result = np.zeros(vectors.shape)
    for batch in batches:
        for start in range(0, len(batch), _UNITS_PER_BATCH):
            unit_periods, weights = batch.slice(start, _UNITS_PER_BATCH).columns
            row_indices = np.repeat(
                np.arange(len(unit_periods)), unit_periods.value_lengths().to_numpy()
            )
            incidence = np.zeros((len(unit_periods), len(periods)))
            incidence[
                row_indices, np.searchsorted(periods, unit_periods.flatten().to_numpy())
            ] = 1
            result += incidence.T @ (
                weights.to_numpy()[:, None] * (incidence @ vectors)
            )
    nonzero_indices = np.flatnonzero(result)
    yield pa.record_batch(
        {"place": nonzero_indices, "part": result.flat[nonzero_indices]}
    )


def _conjugate_gradients(
    apply_matrix: Callable[[np.ndarray], np.ndarray],
    diagonal: np.ndarray,
    rhs: np.ndarray,
) -> np.ndarray:
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / diagonal
    rho = residual @ direction
    while np.linalg.norm(residual) > _TOLERANCE * np.linalg.norm(rhs):
        product = apply_matrix(direction[:, None])[:, 0]
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        rho, rho_prev = residual @ (residual / diagonal), rho
        direction = residual / diagonal + rho / rho_prev * direction
    return solution
