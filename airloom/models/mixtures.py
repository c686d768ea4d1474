"""Two-component binomial mixture that separates failing from healthy units by event counts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from airloom.sources.folders import stage_as_parquet

# Aggregate on the driver up to this many distinct count rows, otherwise in Spark. Results match.
MAX_LOCAL_ROWS = 400_000

# A fit has converged once no rate or mixing weight changes by more than this relative tolerance.
_TOLERANCE = 1e-9
_COUNT_COLUMNS = ("units", "events", "checks")
_Sums = Row(*_COUNT_COLUMNS, *(f"all_{name}" for name in _COUNT_COLUMNS))
_Mixtures = dict[str, list[float]]


def with_failure_probability(
    symptom_counts: DataFrame, local_rows: int = MAX_LOCAL_ROWS
) -> DataFrame:
    """Fit a binomial mixture per ``symptom`` to each row's ``events`` out of ``checks``.

    Adds the symptom's ``healthy_rate`` and ``failing``, the probability that the unit is failing.
    Expectation-maximisation starts by treating units above twice the mean rate as failing, and
    runs until both rates and the mixing weight converge. Rows with identical counts are collapsed
    into one weighted row for fitting.
    """
    counts = stage_as_parquet(
        symptom_counts.groupBy("symptom", "events", "checks").agg(
            F.count("*").alias("units")
        )
    )
    rate = F.col("events") / F.col("checks")
    units = F.col("units")
    mean_rates = counts.groupBy("symptom").agg(
        (F.sum(units * rate) / F.sum(units)).alias("usual")
    )
    is_suspect = (rate > 2 * F.col("usual")).cast("double")
    initial_sums = _compute_expected_sums(
        counts.join(mean_rates, "symptom").withColumn("failing", is_suspect)
    )
    e_step = _build_e_step(counts, local_rows)
    mixtures = {symptom: _mixture(sums) for symptom, sums in initial_sums.items()}
    unconverged = dict(mixtures)
    while unconverged:
        updated = {
            symptom: _next(unconverged[symptom], sums)
            for symptom, sums in e_step(unconverged).items()
        }
        unconverged = {
            symptom: mixture
            for symptom, mixture in updated.items()
            if not np.allclose(
                mixture, mixtures[symptom], _TOLERANCE, atol=0, equal_nan=True
            )
        }
        mixtures |= updated
    return _with_posteriors(symptom_counts, mixtures)


def _build_e_step(
    counts: DataFrame, local_rows: int
) -> Callable[[_Mixtures], dict[str, Row]]:
    """Build the E-step function, which maps mixtures to their expected sufficient statistics."""
    if counts.count() > local_rows:
        return lambda mixtures: _compute_expected_sums(
            _with_posteriors(counts, mixtures)
        )
    arrays_by_symptom = {
        symptom: [group[name].to_numpy(float) for name in _COUNT_COLUMNS]
        for symptom, group in counts.toPandas().groupby("symptom")
    }

    def compute_sums(symptom: str, mixture: list[float]) -> Row:
        units, events, checks = arrays_by_symptom[symptom]
        prior, event_llr, non_event_llr = _log_odds(mixture)
        log_odds = prior + event_llr * events + non_event_llr * (checks - events)
        failure_prob = np.exp(-np.logaddexp(0, -log_odds))
        weighted_counts = np.array([units, units * events, units * checks])
        return _Sums(
            *(weighted_counts * failure_prob).sum(1).tolist(),
            *weighted_counts.sum(1).tolist(),
        )

    return lambda mixtures: {
        symptom: compute_sums(symptom, mixture) for symptom, mixture in mixtures.items()
    }


def _compute_expected_sums(posteriors: DataFrame) -> dict[str, Row]:
    """Sum units, events and checks per symptom, in total and weighted by failure probability."""
    units = F.col("units")
    weighted_counts = {
        "units": units,
        "events": units * F.col("events"),
        "checks": units * F.col("checks"),
    }
    sums = posteriors.groupBy("symptom").agg(
        *(
            F.sum(F.col("failing") * count).alias(name)
            for name, count in weighted_counts.items()
        ),
        *(F.sum(count).alias(f"all_{name}") for name, count in weighted_counts.items()),
    )
    return {row.symptom: row for row in sums.collect()}


def _mixture(sums: Row) -> list[float]:
    """Estimate the healthy event rate, failing event rate and failing mixing weight (M-step)."""

    def smoothed_ratio(count: float, total: float) -> float:
        return (count + 0.5) / (total + 1)

    healthy_rate = smoothed_ratio(
        sums.all_events - sums.events, sums.all_checks - sums.checks
    )
    failing_rate = max(smoothed_ratio(sums.events, sums.checks), healthy_rate)
    return [healthy_rate, failing_rate, smoothed_ratio(sums.units, sums.all_units)]


def _next(before: list[float], sums: Row) -> list[float]:
    """Return the next iteration's mixture, or the limit of the fit if its two rates are merging.

    Once the rates are within one standard error over all checks, only the 0.5 pseudocounts move
    the mixing weight. It tends to 0.5, but would take many iterations per unit to get there.
    """
    healthy_rate, failing_rate, _ = mixture = _mixture(sums)
    standard_error = np.sqrt(healthy_rate * (1 - healthy_rate) / (sums.all_checks + 1))
    if failing_rate - healthy_rate <= before[1] - before[0] < standard_error:
        totals = [sums[f"all_{name}"] for name in _COUNT_COLUMNS]
        return _mixture(_Sums(*(total / 2 for total in totals), *totals))
    return mixture


def _log_odds(mixture: list[float]) -> list[float]:
    """Return the prior failure log-odds and the event and non-event log-likelihood ratios (LLR)."""
    healthy_rate, failing_rate, mixing_weight = mixture
    prior_odds = mixing_weight / (1 - mixing_weight)
    non_event_ratio = (1 - failing_rate) / (1 - healthy_rate)
    return np.log([prior_odds, failing_rate / healthy_rate, non_event_ratio]).tolist()


def _with_posteriors(counts: DataFrame, mixtures: _Mixtures) -> DataFrame:
    """Filter to the symptoms in ``mixtures`` and add ``healthy_rate`` and ``failing``."""
    all_params = [[mixture[0], *_log_odds(mixture)] for mixture in mixtures.values()]
    params_by_symptom = F.map_from_arrays(F.lit(list(mixtures)), F.lit(all_params))
    params = params_by_symptom.cast("map<string, array<double>>")[F.col("symptom")]
    healthy_rate, prior, event_llr, non_event_llr = (params[i] for i in range(4))
    log_odds = (
        prior
        + event_llr * F.col("events")
        + non_event_llr * (F.col("checks") - F.col("events"))
    )
    return counts.where(F.col("symptom").isin(list(mixtures))).withColumns(
        {"healthy_rate": healthy_rate, "failing": 1 / (1 + F.exp(-log_odds))}
    )
