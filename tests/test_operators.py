"""Test operators against brute-force results, with and without splitting large key groups."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from airloom.operators import throttle
from airloom.operators.components import connected_components
from airloom.operators.lookups import as_of_join, with_trailing_mean
from airloom.operators.overlaps import find_links
from airloom.operators.pieces import GROUP_ROWS_SETTING
from airloom.operators.polylines import simplify_polyline
from airloom.operators.ranks import exact_median, sorted_groups, with_rank
from airloom.operators.smoothing import exponential_average
from airloom.operators.thinning import downsample
from airloom.operators.throttle import find_timer_resets
from airloom.operators.timeline import Timeline
from airloom.operators.two_way import fit_offsets
from airloom.sources.folders import stage_as_parquet
from tests.support import naive_timestamp, frame, collect_sorted_rows, settings

DDL = "key string, ts timestamp, seq long, value double"


def generate_points(seed, count=400, horizon=3_000):
    """Return time-ordered (key, seconds, seq, value) rows with one hot key and many tied times."""
    rng = random.Random(seed)
    points = [
        (
            rng.choice("aaaabc"),
            rng.randrange(-100, horizon),
            seq,
            float(rng.randrange(100)),
        )
        for seq in range(count)
    ]
    return sorted(points, key=lambda point: point[1:])


def make_points_df(spark, rows):
    return frame(
        spark,
        [(key, naive_timestamp(time), seq, value) for key, time, seq, value in rows],
        DDL,
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_nearest_row_and_breaks_ties_by_highest_id(
    spark, any_pieces, forward
):
    left = generate_points(1, horizon=100)
    right = generate_points(2, 120, horizon=90)
    actual = as_of_join(
        make_points_df(spark, left),
        make_points_df(spark, right),
        ["key"],
        {"mark": F.col("seq")},
        probe_id="seq",
        mark_id="seq",
        forward=forward,
    )
    sign = -1 if forward else 1

    def find_nearest(key, time):
        matches = [
            (sign * t, seq)
            for k, t, seq, _ in right
            if k == key and sign * t <= sign * time
        ]
        return max(matches)[1] if matches else None

    assert dict(collect_sorted_rows(actual, "seq", "mark")) == {
        seq: find_nearest(k, t) for k, t, seq, _ in left
    }


def test_outlier_does_not_affect_trailing_mean_after_leaving_window(spark, any_pieces):
    rows = [("a", 0, -1, 1e300), *[("a", 1 + 3 * i, i, 0.1) for i in range(300)]]
    readings = make_points_df(spark, rows)
    means = dict(
        collect_sorted_rows(
            with_trailing_mean(readings, readings, ["key"]), "ts", "mean_value"
        )
    )
    assert means[298] > 1e297
    assert [mean for time, mean in means.items() if time > 300] == pytest.approx(
        [0.1] * 200
    )


@pytest.mark.parametrize(("gap", "horizon"), [(30, 20_000), (3, 1_500), (1, 400)])
def test_timer_resets_match_sequential_scan(spark, any_pieces, gap, horizon):
    rows = generate_points(3, 2_000, horizon)
    last_reset = {}
    expected = []
    for key, time, seq, _ in rows:
        if key not in last_reset or time > last_reset[key] + gap:
            expected.append((seq, key in last_reset))
            last_reset[key] = time
    resets = find_timer_resets(make_points_df(spark, rows), ["key"], ["seq"], gap)
    assert collect_sorted_rows(resets, "seq", "emits") == sorted(expected)


@pytest.mark.parametrize("tau", [300, 2, 0.05])
def test_exponential_average_matches_recurrence(spark, any_pieces, tau):
    rows = [("a", -200, -1, 1e200), *generate_points(4)]
    state = {}
    expected = {}
    for key, time, seq, value in rows:
        prev_time, smoothed = state.get(key, (time, value))
        weight = math.exp((prev_time - time) / tau)
        expected[seq] = weight * smoothed + (1 - weight) * value
        state[key] = time, expected[seq]
    actual = exponential_average(
        Timeline.of(make_points_df(spark, rows), ["key"], ["ts", "seq"]), tau
    )
    assert dict(collect_sorted_rows(actual, "seq", "smoothed")) == pytest.approx(
        expected, rel=1e-9
    )


def test_exact_median_of_odd_even_and_constant_groups(spark, any_pieces):
    rows = [
        *generate_points(5),
        ("one", 0, 0, 3.0),
        ("two", 0, 0, 1.0),
        ("two", 0, 1, 2.0),
    ]
    rows += [("flat", 0, seq, 7.0) for seq in range(100)]
    actual = sorted_groups(make_points_df(spark, rows), ["key"], "value", "seq").agg(
        exact_median("value")
    )
    assert {key: median for key, median in actual.collect()} == {
        key: statistics.median(value for k, _, _, value in rows if k == key)
        for key, *_ in rows
    }


def test_equal_scores_share_a_rank(spark, any_pieces):
    rows = [
        (key, time, seq, value // 30) for key, time, seq, value in generate_points(6)
    ]
    ranked = with_rank(make_points_df(spark, rows), ["key"], "value", "rank")
    assert dict(collect_sorted_rows(ranked, "seq", "rank")) == {
        seq: 1 + sum(k == key and v > value for k, _, _, v in rows)
        for key, _, seq, value in rows
    }


def test_simplified_long_zigzag_is_within_tolerance():
    times = np.arange(40_000)
    values = times * (-1.0) ** times
    indices = simplify_polyline(times, values, 100)
    assert (
        np.abs(np.interp(times, times[indices], values[indices]) - values).max() <= 100
    )


def downsample_reference(values, tolerance):
    """Return Douglas-Peucker indices, adding the maximum-error point until within tolerance."""
    indices = {0, len(values) - 1}
    segments = [(0, len(values) - 1)]
    while segments:
        left, right = segments.pop()
        line = np.linspace(values[left], values[right], right - left + 1)
        errors = np.abs(values[left : right + 1] - line)
        if errors.max() > tolerance:
            indices.add(split_index := left + int(errors.argmax()))
            segments += [(left, split_index), (split_index, right)]
    return sorted(indices)


def test_convex_hull_search_finds_max_error_points():
    values = np.random.default_rng(1).normal(size=70_000).cumsum()
    assert list(
        simplify_polyline(np.arange(70_000), values, 9)
    ) == downsample_reference(values, 9)


@pytest.mark.parametrize("group_rows", ["400000", "1500"], ids=["whole", "cut"])
def test_downsample_is_deterministic_and_meets_error_and_size_bounds(spark, group_rows):
    times = np.arange(11_100)
    rng = np.random.default_rng(2)
    signals = {
        "constant": 0.0 * times,
        "square": 500.0 * (times // 37 % 2),
        "slow_square": 500.0 * (times // 900 % 2),
        "jitter": np.r_[0, rng.uniform(-19, 19, len(times) - 2), 0],
        "walk": rng.normal(0, 3, len(times)).cumsum(),
    }
    rows = [
        (key, i, i, value)
        for key, values in signals.items()
        for i, value in enumerate(values)
    ]
    readings = stage_as_parquet(make_points_df(spark, rows)).withColumn(
        "allowed", F.lit(20.0)
    )
    with settings(spark, {GROUP_ROWS_SETTING: group_rows}):
        first_run, second_run = (
            collect_sorted_rows(
                downsample(Timeline.of(readings, ["key"], ["ts"]), "allowed"),
                "key",
                "seq",
            )
            for _ in range(2)
        )
    assert first_run == second_run
    for key, values in signals.items():
        indices = [seq for row_key, seq in first_run if row_key == key]
        assert (indices[0], indices[-1]) == (0, len(values) - 1)
        assert (
            np.abs(np.interp(times, indices, values[indices]) - values).max()
            <= 20 + 1e-9
        )
        assert len(indices) <= 2 * len(downsample_reference(values, 20))


def test_throttling_dense_burst_respects_group_size_limit(spark, monkeypatch):
    rows = [("a", i / 64, i, 0.0) for i in range(8_000)] + [
        ("b", 40 * i, i, 0.0) for i in range(3)
    ]
    original_apply = throttle.apply_to_groups
    group_sizes = []

    def record_group_sizes(df, group_keys, *args, **kwargs):
        group_sizes.extend(
            count for *_, count in df.groupBy(*group_keys).count().collect()
        )
        return original_apply(df, group_keys, *args, **kwargs)

    monkeypatch.setattr(throttle, "apply_to_groups", record_group_sizes)
    with settings(spark, {GROUP_ROWS_SETTING: "1000"}):
        resets = collect_sorted_rows(
            find_timer_resets(make_points_df(spark, rows), ["key"], ["seq"], 30),
            "key",
            "seq",
        )
    assert resets == [
        *(("a", i) for i in range(0, 8_000, 1_921)),
        ("b", 0),
        ("b", 1),
        ("b", 2),
    ]
    assert max(group_sizes) <= 1_000


def test_connected_components_of_long_chain_star_and_pairs(spark, any_pieces):
    chain = list(range(300))
    star = list(range(1_000, 1_100))
    star_edges = [(star[0], leaf) for leaf in star[1:]]
    edges = [*itertools.pairwise(chain), *star_edges, (-1, -2), (-3, -4)]
    members = defaultdict(set)
    for node, component in collect_sorted_rows(
        connected_components(frame(spark, edges, "a long, b long"))
    ):
        members[component].add(node)
    assert sorted(map(sorted, members.values())) == [[-4, -3], [-2, -1], chain, star]
    assert all(component in nodes for component, nodes in members.items())


def find_connected_components(edges):
    components = []
    for edge in map(set, edges):
        overlapping = [nodes for nodes in components if nodes & edge]
        components = [nodes for nodes in components if not nodes & edge] + [
            edge.union(*overlapping)
        ]
    return sorted(map(sorted, components))


def test_links_match_pairwise_comparison(spark, any_pieces):
    rng = random.Random(7)
    features = {
        node: {
            (100, 0),
            *[(rng.randrange(9), node % 3 * 10 + rng.randrange(2)) for _ in range(8)],
        }
        for node in range(90)
    }
    expected_links = [
        (a, b)
        for a, b in itertools.permutations(features, 2)
        if len({occasion for occasion, _ in features[a] & features[b]}) >= 5
    ]
    rows = [
        (node, feature)
        for node, feature_set in features.items()
        for feature in feature_set
    ]
    degrees, edges = find_links(
        frame(spark, rows * 2, "node long, mark struct<occasion: long, air: long>"), 5
    )
    assert dict(collect_sorted_rows(degrees)) == Counter(a for a, _ in expected_links)
    assert find_connected_components(
        collect_sorted_rows(edges)
    ) == find_connected_components(expected_links)
    assert len(find_connected_components(expected_links)) >= 3


def test_large_cliques_are_not_expanded_into_pairs(spark):
    """Each of 30,000 nodes lacks one of six occasions; a self-join would give 1.9 billion pairs."""
    features = (
        spark.range(30_000)
        .selectExpr("id AS node", "explode(sequence(0, 5)) AS occasion")
        .where("occasion <> node % 6")
        .selectExpr("node", "struct(occasion) AS mark")
    )
    degrees, edges = find_links(features, 5)
    assert collect_sorted_rows(degrees.groupBy("n_links").count()) == [(4_999, 30_000)]
    assert edges.count() < 10 * 30_000


@pytest.mark.parametrize("direct_periods", [100, 0], ids=["direct", "iterative"])
def test_offsets_match_ridge_solution_including_disconnected_units(
    spark, direct_periods
):
    rng = random.Random(8)
    cells = [
        (unit, unit // 3 + step)
        for unit in range(21)
        for step in range(rng.randint(1, 3))
    ]
    cells = [
        (unit, period, rng.gauss(96_000, 500)) for unit, period in [*cells, (21, 50)]
    ]
    periods = sorted({period for _, period, _ in cells})
    design = np.zeros((len(cells) + 22, 22 + len(periods)))
    for row, (unit, period, _) in enumerate(cells):
        design[row, [unit, 22 + periods.index(period)]] = 1
    design[len(cells) :, :22] = 0.1 * np.eye(22)
    solution = np.linalg.lstsq(design, [*(value for *_, value in cells), *[0] * 22])[0]

    cells_df = frame(spark, cells, "unit long, period long, value double")
    fit = fit_offsets(cells_df, 0.01, direct_periods)
    _, offsets, typical = zip(
        *collect_sorted_rows(fit, "unit", "offset", "typical"), strict=True
    )
    assert offsets == pytest.approx(solution[:22], abs=1e-4)
    assert typical == pytest.approx(solution[:22] + solution[22:].mean(), abs=1e-4)
