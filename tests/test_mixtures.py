"""Test the binomial mixture model. All event counts are synthetic."""

from unittest.mock import patch

import numpy as np
import pytest

from airloom.models import mixtures
from airloom.models.mixtures import with_failure_probability
from tests.support import frame


def get_failing_probabilities(spark, events, checks, **options):
    rows = [(unit, "dropout", int(n), checks) for unit, n in enumerate(events)]
    counts = frame(spark, rows, "unit long, symptom string, events long, checks long")
    return [
        row.failing
        for row in sorted(with_failure_probability(counts, **options).collect())
    ]


def fit_reference_mixture(events, checks):
    """Return failure probabilities from per-unit EM, iterating well past convergence."""
    p_fail = (events > 2 * events.mean()).astype(float)
    for _ in range(5000):
        low, high = (
            (w @ events + 0.5) / (w.sum() * checks + 1) for w in (1 - p_fail, p_fail)
        )
        prior = (p_fail.sum() + 0.5) / (len(events) + 1)
        healthy, faulty = (
            rate**events * (1 - rate) ** (checks - events) for rate in (low, high)
        )
        p_fail = prior * faulty / (prior * faulty + (1 - prior) * healthy)
    return p_fail


@pytest.mark.parametrize("copies", [1, 20])
def test_overlapping_rates_are_fitted_to_convergence(spark, copies):
    rates = np.repeat([0.02, 0.045], [130, 70])
    events = np.tile(np.random.default_rng(1).binomial(300, rates), copies)
    assert get_failing_probabilities(spark, events, 300) == pytest.approx(
        fit_reference_mixture(events, 300), abs=1e-6
    )


def test_distributed_fit_matches_reference(spark):
    events = np.array([0, 1, 1, 1, 2, 2, 3, 6, 19, 22, 22])
    actual = get_failing_probabilities(spark, events, 100, local_rows=0)
    assert actual == pytest.approx(fit_reference_mixture(events, 100), abs=1e-8)


def test_handles_zero_events_and_empty_input(spark):
    assert max(get_failing_probabilities(spark, [0] * 50, 100)) <= 0.5
    assert get_failing_probabilities(spark, [], 100) == []


def test_converges_quickly_when_component_rates_merge(spark):
    with patch.object(mixtures, "_mixture", wraps=mixtures._mixture) as mixture_spy:
        assert set(
            get_failing_probabilities(spark, [13, *np.tile([4, 5, 6, 7, 8], 4000)], 300)
        ) == {0.5}
    assert mixture_spy.call_count < 5000
