"""Linear models trained with MLlib, persisted as JSON and evaluated as column expressions."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.sources.folders import Folder

logger = logging.getLogger(__name__)

# Default cutoff: models train on data before this time and score data at or after it.
TRAIN_UNTIL = datetime(2024, 3, 2, tzinfo=UTC)

_MODEL_FILE = "model.json"
_SAVED_MARKER = "_SAVED"
_MIN_ROWS_PER_WEIGHT = 5
_MAX_ITERATIONS = 1000
# A robust fit has converged once an iteration reduces the loss by less than this fraction.
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column. A model without weights is a fallback."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    def value(self) -> Column:
        """Return the linear predictor as an expression over the feature columns."""
        terms = (weight * F.col(name) for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        """Convert the linear predictor from log-odds to a probability."""
        return 1 / (1 + F.exp(-self.value()))


def load_or_fit(
    spark: SparkSession,
    path: str,
    train_until: datetime,
    fit: Callable[[], LinearModel],
) -> LinearModel:
    """Load the model saved at ``path`` for this training cutoff, or fit and save a new one.

    Fallback models are not saved, so a later run can train once there is enough data.
    """
    folder = Folder(spark, path)
    cutoff = train_until.astimezone(UTC).isoformat()
    if folder.exists(_SAVED_MARKER) and folder.read_text(_SAVED_MARKER) == cutoff:
        return LinearModel(**json.loads(folder.read_text(_MODEL_FILE)))
    model = fit()
    if model.weights:
        folder.write_text(_SAVED_MARKER, "")
        folder.write_text(_MODEL_FILE, json.dumps(asdict(model), indent=2))
        folder.write_text(_SAVED_MARKER, cutoff)
    else:
        logger.warning(
            "too little data before %s to train on; %s is not saved", cutoff, path
        )
    return model


def _assemble_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)


def _to_linear_model(mllib_model, feature_cols: Sequence[str]) -> LinearModel:
    weights = dict(zip(feature_cols, mllib_model.coefficients.tolist(), strict=True))
    return LinearModel(mllib_model.intercept, weights)


def fit_logistic(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearModel:
    """Fit a logistic regression on a Boolean label.

    If either class is missing, return an intercept-only fallback with the smoothed log-odds.
    """
    n_positive, n_negative = df.agg(
        F.count_if(label_col), F.count_if(~F.col(label_col))
    ).first()
    if not n_positive or not n_negative:
        return LinearModel(math.log((n_positive + 1) / (n_negative + 1)))
    train_df = _assemble_features(df, feature_cols).withColumn(
        "label", F.col(label_col).cast("double")
    )
    mllib_model = LogisticRegression(
        regParam=0.003, tol=1e-4, maxIter=_MAX_ITERATIONS
    ).fit(train_df)
    if mllib_model.summary.totalIterations >= _MAX_ITERATIONS:
        logger.warning("the logistic regression on %s did not converge", label_col)
    return _to_linear_model(mllib_model, feature_cols)


def fit_robust(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, delta: float
) -> LinearModel:
    """Fit a linear regression with Huber loss, which penalises errors above ``delta`` linearly.

    Runs iteratively reweighted least squares until the loss converges. If there are too few rows
    to estimate the weights, returns a fallback model that always predicts zero.
    """

    def abs_error(model: LinearModel) -> Column:
        return F.abs(F.col(label_col) - model.value())

    def compute_loss(model: LinearModel) -> float:
        clipped_error = F.least(abs_error(model), F.lit(delta))
        return df.agg(
            F.avg(clipped_error * (abs_error(model) - clipped_error / 2))
        ).first()[0]

    model = LinearModel()
    if df.count() < _MIN_ROWS_PER_WEIGHT * len(feature_cols):
        return model
    estimator = LinearRegression(
        labelCol=label_col, weightCol="trust", solver="normal", regParam=0.01
    )
    prev_loss, loss = math.inf, compute_loss(model)
    while loss < (1 - _TOLERANCE) * prev_loss:
        weighted = df.withColumn(
            "trust", delta / F.greatest(abs_error(model), F.lit(delta))
        )
        model = _to_linear_model(
            estimator.fit(_assemble_features(weighted, feature_cols)), feature_cols
        )
        prev_loss, loss = loss, compute_loss(model)
    return model
