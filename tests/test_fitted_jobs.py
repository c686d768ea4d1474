"""Jobs that SQL cannot state, against brute force, their error bounds or held-out data."""

import random
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from airloom.definitions import sql_definition
from airloom.functions.series import CO2
from airloom.models.agreement import (
    fleet_pressure_offsets,
    lux_factor_fit,
    temperature_imputation,
)
from airloom.models.air import co2_forecast
from airloom.models.anomalies import CLIMATE_COLUMNS, snapshot_anomaly_scores
from airloom.models.faults import sensor_fault_model
from airloom.models.linear import TRAIN_UNTIL
from airloom.models.presence import occupancy_classifier
from airloom.models.rooms import device_climate_clusters
from airloom.plans.co2 import co2_change_points
from airloom.plans.history import ALLOWED_ERRORS, compress_series
from airloom.plans.quality import clipped_baselines
from airloom.plans.sketches import (
    active_devices_between,
    approx_active_devices,
    approx_daily_quantiles,
)
from airloom.streaming.windowed import stream_approx_co2_spread
from tests.support import (
    assert_same_rows,
    naive_timestamp,
    utc_timestamp,
    collect_dicts,
    collect_sorted_rows,
    run_sql,
    make_series_rows,
)

SERIES_KEYS = ["device_id", "sensor", "metric"]
FIVE_MINUTES = pd.Timedelta(minutes=5)
CUTOFF = TRAIN_UNTIL.replace(tzinfo=None)


@pytest.fixture(params=["sample", "odd rows, cut"])
def data_dir(request, sample_data):
    if request.param == "sample":
        return str(sample_data / "sf0.01")
    request.getfixturevalue("small_pieces")
    return request.getfixturevalue("odd_fleet")


def load(name, data_dir):
    return run_sql(sql_definition(name), data_dir).to_pandas()


def to_pandas(result):
    return pd.DataFrame(collect_dicts(result), columns=result.columns)


def assert_matches_pandas(result, expected):
    assert expected
    rows = [dict(zip(result.columns, row, strict=True)) for row in expected]
    assert_same_rows(result, pa.Table.from_pylist(rows))


def test_clipped_baselines(spark, data_dir):
    expected = []
    for key, values in load("finite_readings", data_dir).groupby(SERIES_KEYS)["value"]:
        kept, removals = values, 0
        while removals < 10 and kept.nunique() > 1:
            near = kept[(kept - kept.mean()).abs() <= 3 * kept.std()]
            if len(near) == len(kept):
                break
            kept, removals = near, removals + 1
        spread = kept.std() if kept.nunique() > 1 else 0.0
        expected.append((*key, len(values), len(kept), kept.mean(), spread, removals))
    assert_matches_pandas(clipped_baselines(spark, data_dir), expected)


def test_clipping_stops_after_ten_passes_and_spares_equal_values(
    spark, data, any_pieces
):
    ladder = [*[0.1] * 100, *[10.0**power for power in range(1, 13)]]
    data.add("sensor_readings", make_series_rows(enumerate(ladder), ("A", "x")))
    data.add(
        "sensor_readings", make_series_rows(enumerate([0.1] * 99), ("B", "x"), seq=500)
    )
    baselines = clipped_baselines(spark, data.path)
    found = collect_sorted_rows(
        baselines, "sensor", "n_kept", "n_rounds", "stddev_value"
    )
    assert found == [
        ("A", 102, 10, pytest.approx(np.std(ladder[:102], ddof=1))),
        ("B", 99, 0, 0.0),
    ]


def test_change_points(spark, data_dir):
    def cost(values):
        return values.var() * len(values)

    def segments(rows):
        values = rows["value"].to_numpy()
        cuts = range(20, len(values) - 19)
        gains = [
            round(cost(values) - cost(values[:k]) - cost(values[k:]), 4) for k in cuts
        ]
        if max(gains, default=0) <= 200_000:
            return [rows]
        cut = cuts[np.argmax(gains)]
        return segments(rows.iloc[:cut]) + segments(rows.iloc[cut:])

    readings = load("co2_readings", data_dir).query("300 <= value <= 5000")
    expected = [
        (
            int(part.seq.iloc[0]),
            device,
            part.ts.min(),
            part.ts.max(),
            len(part),
            part.value.mean(),
        )
        for (device, _), day in readings.groupby(["device_id", readings.ts.dt.date])
        for part in segments(day.sort_values(["ts", "seq"]))
    ]
    assert_matches_pandas(co2_change_points(spark, data_dir), expected)


def test_of_equally_good_cuts_the_earliest_wins(spark, data, any_pieces):
    data.add(
        "sensor_readings",
        make_series_rows(enumerate([400] * 25 + [900] * 10 + [1400] * 25), CO2),
    )
    assert collect_sorted_rows(
        co2_change_points(spark, data.path), "first_seq", "n"
    ) == [(0, 25), (25, 35)]


def test_thinned_series_keep_their_bound_with_few_readings(spark, data_dir):
    def needed_between(times, values, allowed):
        errors = np.abs(values - np.interp(times, times[[0, -1]], values[[0, -1]]))
        if errors.max() <= allowed:
            return 0
        halves = slice(None, errors.argmax() + 1), slice(errors.argmax(), None)
        return 1 + sum(
            needed_between(times[half], values[half], allowed) for half in halves
        )

    kept = to_pandas(compress_series(spark, data_dir))
    budget = 0
    readings = load("readings_without_resends", data_dir).sort_values("ts")
    readings = readings[readings.metric.isin(ALLOWED_ERRORS)]
    assert len(kept.merge(readings)) == len(kept) == kept.seq.nunique()
    for (_, _, metric), rows in readings.groupby(SERIES_KEYS):
        times, values = rows.ts.astype("int64").to_numpy(), rows.value.to_numpy()
        is_kept = rows.seq.isin(kept.seq).to_numpy()
        assert is_kept[0] and is_kept[-1]
        errors = np.abs(values - np.interp(times, times[is_kept], values[is_kept]))
        assert errors.max() <= ALLOWED_ERRORS[metric] + 1e-6
        budget += min(len(rows), 2) + needed_between(
            times, values, ALLOWED_ERRORS[metric]
        )
    assert len(kept) <= 1.25 * budget


def test_lux_gain_is_the_first_zero_of_the_gradient(spark, data_dir):
    snapshots = load("distinct_snapshots", data_dir)
    usable = snapshots.query("10 <= bh_lux <= 2000 and 10 <= rpr_lux <= 2000")
    expected = []
    for device, rows in usable.groupby("device_id"):
        low, high = 0.0, 300.0
        for _ in range(80):
            gain = (low + high) / 2
            gradient = (
                rows.bh_lux * (gain * rows.bh_lux - rows.rpr_lux).clip(-20, 20)
            ).sum()
            low, high = (gain, high) if gradient < 0 else (low, gain)
        if len(rows) >= 20:
            expected.append((device, len(rows), high, 2.3 * high))
    assert_matches_pandas(lux_factor_fit(spark, data_dir), expected)


def test_of_equally_good_gains_the_smallest_wins(spark, data):
    rows = [
        (i, "d1", naive_timestamp(i), 100.1, [100.1, 900.9][i % 2], *[None] * 6)
        for i in range(20)
    ]
    data.add("cycle_snapshots", rows)
    assert collect_sorted_rows(lux_factor_fit(spark, data.path), "gain") == [
        (pytest.approx(120.1 / 100.1),)
    ]


def test_anomaly_scores(spark, data_dir):
    snapshots = load("distinct_snapshots", data_dir)
    snapshots = snapshots[np.isfinite(snapshots[list(CLIMATE_COLUMNS)]).all(axis=1)]
    expected = []
    for _, rows in snapshots.groupby("device_id"):
        if len(rows) >= 50:
            values = rows[list(CLIMATE_COLUMNS)].to_numpy()
            centred = values - values.mean(axis=0)
            inverse = np.linalg.inv(np.cov(values.T) + 0.01 * np.eye(5))
            scores = (centred @ inverse * centred).sum(axis=1)
            columns = rows.snapshot_id, rows.device_id, rows.ts, scores, scores > 25
            expected += zip(*columns, strict=True)
    assert_matches_pandas(snapshot_anomaly_scores(spark, data_dir), expected)


def test_pressure_offsets(spark, data_dir):
    readings = load("finite_readings", data_dir).query(
        "sensor == 'DPS310' and metric == 'air_pressure' and 30000 <= value <= 120000"
    )
    cells = (
        readings.groupby(["device_id", readings.ts.dt.floor("h")])
        .value.median()
        .reset_index()
    )
    boards = pd.get_dummies(cells.device_id)
    hours = pd.get_dummies(cells.ts)
    design = np.hstack([boards, hours]).astype(float)
    count = boards.shape[1]
    penalty = 0.1 * np.eye(count, design.shape[1])
    solution = np.linalg.lstsq(
        np.vstack([design, penalty]), [*cells.value, *[0] * count]
    )[0]

    found = (
        to_pandas(fleet_pressure_offsets(spark, data_dir))
        .set_index("device_id")
        .sort_index()
    )
    assert found.n_hours.to_dict() == boards.sum().to_dict()
    assert found.offset_pa.to_numpy() == pytest.approx(solution[:count], abs=1e-3)
    typical = solution[:count] + solution[count:].mean()
    assert found.typical_pa.to_numpy() == pytest.approx(typical, abs=1e-3)


def assert_quantile(values, estimate, share, slack):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (share + slack) * len(values) + 1
    assert (values <= estimate).sum() >= (share - slack) * len(values) - 1


def test_daily_quantiles_keep_their_rank_error(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    readings = load("finite_readings", data_dir)
    days = readings.groupby(
        [readings.sensor.str.upper(), "metric", readings.ts.dt.date]
    ).value
    found = collect_dicts(approx_daily_quantiles(spark, data_dir))
    assert len(found) == days.ngroups
    for row in found:
        values = days.get_group((row["sensor"], row["metric"], row["reading_date"]))
        assert row["n"] == len(values)
        for percent in (5, 50, 95, 99):
            assert_quantile(values, row[f"p{percent:02d}"], percent / 100, 0.002)


def test_co2_spread_keeps_its_error_bounds(spark, data_dir):
    readings = load("broker_readings", data_dir).query("metric == 'co2'")
    found = collect_dicts(stream_approx_co2_spread(spark, data_dir))
    assert sum(row["n"] for row in found) == 10 * len(readings)
    for row in found:
        end = row["window_end"]
        window = readings[readings.ts.between(end - FIVE_MINUTES, end, "left")]
        assert row["n"] == len(window)
        assert row["n_devices"] == pytest.approx(window.device_id.nunique(), abs=1)
        assert_quantile(window.value, row["p50"], 0.5, 0.002)
        assert_quantile(window.value, row["p95"], 0.95, 0.002)


def test_active_devices_for_any_range_of_hours_come_from_the_sketches(spark, data, out):
    active = {
        0: range(30_000),
        1: range(20_000, 40_000),
        23: range(5),
        24: range(50_000, 50_003),
    }
    rows = [
        (0, f"d{n}", "S", "m", naive_timestamp(3600 * hour), None)
        for hour in active
        for n in active[hour]
    ]
    data.add("sensor_readings", rows)
    found = collect_sorted_rows(approx_active_devices(spark, data.path, out))
    hours, counts, own, day = zip(*found, strict=True)
    assert hours == (0, 3600, 23 * 3600, 24 * 3600)
    assert counts == (30_000, 20_000, 5, 3)
    assert own == pytest.approx(counts, rel=0.03)
    assert day == pytest.approx((30_000, 40_000, 40_000, 20_008), rel=0.03)
    stored = spark.read.parquet(f"{out}/hourly_devices")
    assert collect_sorted_rows(
        active_devices_between(stored, utc_timestamp(7200), utc_timestamp(90_000))
    ) == [(8,)]


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_climate_clusters_are_tight_and_stable(spark, sample_data, size):
    data_dir = str(sample_data / size)
    names = ["scd_temperature", "scd_humidity", "scd_co2"]
    snapshots = load("distinct_snapshots", data_dir)
    complete = snapshots[np.isfinite(snapshots[names]).all(axis=1)]
    medians = complete.groupby("device_id")[names].median()
    found = (
        to_pandas(device_climate_clusters(spark, data_dir))
        .set_index("device_id")
        .sort_index()
    )
    assert found[["temperature", "humidity", "co2"]].to_numpy() == pytest.approx(
        medians.to_numpy()
    )

    points = (medians - medians.mean()) / medians.std()
    centres = points.groupby(found.cluster_id).mean()
    distances = ((points.to_numpy()[:, None] - centres.to_numpy()) ** 2).sum(axis=2)
    assert list(centres.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == found.cluster_id).all()
    assert distances.min(axis=1).sum() <= 0.4 * (points.to_numpy() ** 2).sum()


def test_fewer_distinct_climates_give_fewer_clusters(spark, data):
    rows = [
        (i, f"d{i}", naive_timestamp(0), *[None] * 5, 500, 20.0 + i % 2, 40.0)
        for i in range(6)
    ]
    data.add("cycle_snapshots", rows)
    found = (
        device_climate_clusters(spark, data.path)
        .select("temperature", "cluster_id")
        .distinct()
    )
    assert sorted(cluster for _, cluster in found.collect()) == [0, 1]


def compute_roc_auc(labels, scores):
    yes, no = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - yes * (yes + 1) / 2) / (yes * no)


def test_the_classifier_beats_the_proximity_rule_on_later_days(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    later = load("distinct_snapshots", data_dir).query("ts >= @CUTOFF")
    found = to_pandas(occupancy_classifier(spark, data_dir)).merge(
        later, validate="1:1"
    )
    assert len(found) == len(later)
    assert found.probability.between(0, 1).all()
    assert (found.predicted == (found.probability >= 0.5)).all()
    found = found.dropna(subset="actual").astype({"actual": bool})
    assert compute_roc_auc(found.actual, found.probability) > 0.9
    assert compute_roc_auc(found.actual, found.rpr_proximity > 5) < 0.8


@pytest.mark.parametrize(("size", "share"), [("sf0.01", 1.0), ("sf0.1", 0.8)])
def test_the_forecast_beats_assuming_no_change(spark, sample_data, size, share):
    data_dir = str(sample_data / size)
    usable = load("distinct_snapshots", data_dir).query(
        "300 <= scd_co2 <= 5000 and ts >= @CUTOFF"
    )
    means = (
        usable.groupby(["device_id", usable.ts.dt.floor("5min")])
        .scd_co2.mean()
        .to_dict()
    )
    found = to_pandas(co2_forecast(spark, data_dir)).set_index(
        ["device_id", "slot_start"]
    )
    assert found.current_mean.to_dict() == pytest.approx(means)
    following = [
        means.get((board, slot + FIVE_MINUTES), np.nan) for board, slot in found.index
    ]
    assert found.next_mean.tolist() == pytest.approx(following, nan_ok=True)
    assert np.isfinite(found.forecast).all()
    errors = (
        found[["forecast", "current_mean"]].sub(found.next_mean, axis=0).abs().mean()
    )
    assert errors.forecast < share * errors.current_mean


def test_imputed_temperatures_are_close_to_the_measured_ones(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    later = load("distinct_snapshots", data_dir).query("ts >= @CUTOFF")
    found = to_pandas(temperature_imputation(spark, data_dir))
    wanted = later[np.isfinite(later.dps_temperature)]
    assert sorted(found.snapshot_id) == sorted(wanted.snapshot_id)
    assert np.isfinite(found.estimate).all()
    assert (found.filled == found.measured.fillna(found.estimate)).all()
    assert (found.estimate - found.measured).abs().median() < 0.2


@pytest.mark.parametrize(
    ("job", "output", "spoilt"),
    [
        (occupancy_classifier, "probability", ["occupied"]),
        (
            temperature_imputation,
            "estimate",
            ["scd_temperature", "scd_humidity", "scd_co2"],
        ),
    ],
)
def test_what_is_to_be_predicted_does_not_leak_in(
    spark, sample_data, data, job, output, spoilt
):
    source = sample_data / "sf0.01"
    snapshots = pq.read_table(source / "cycle_snapshots.parquet")
    later_ids = snapshots.filter(pc.field("ts") >= TRAIN_UNTIL)["snapshot_id"]
    for name in ("cycle_snapshots", "occupancy_labels"):
        table = pq.read_table(source / f"{name}.parquet")
        is_later = pc.is_in(table["snapshot_id"], later_ids.combine_chunks())
        for column in set(spoilt) & set(table.column_names):
            wrong = pc.if_else(
                is_later, pa.scalar(1).cast(table[column].type), table[column]
            )
            table = table.set_column(table.column_names.index(column), column, wrong)
        data.add(name, table)
    honest = job(spark, str(source))
    blind = job(spark, data.path)
    assert_same_rows(
        blind.select("snapshot_id", output), honest.select("snapshot_id", output)
    )


def test_a_forecast_uses_nothing_after_its_slot(spark, sample_data, data):
    source = sample_data / "sf0.01"
    full = co2_forecast(spark, str(source)).drop("next_mean")
    slots = full.toArrow()["slot_start"].sort()
    now = slots[len(slots) // 2].as_py()
    so_far = pq.read_table(
        source / "cycle_snapshots.parquet", filters=[("ts", "<", now)]
    )
    data.add("cycle_snapshots", so_far)
    early = co2_forecast(spark, data.path).drop("next_mean")
    assert_same_rows(early, full.where(full.slot_start < now))


@pytest.mark.parametrize("job", [occupancy_classifier, co2_forecast])
def test_a_saved_model_scores_without_training_data(spark, sample_data, data, out, job):
    source = sample_data / "sf0.01"
    trained = job(spark, str(source), out).drop("actual").toArrow()
    assert Path(out, "model", "model.json").exists()
    recent = [("ts", ">=", TRAIN_UNTIL - FIVE_MINUTES)]
    data.add(
        "cycle_snapshots",
        pq.read_table(source / "cycle_snapshots.parquet", filters=recent),
    )
    assert_same_rows(job(spark, data.path, out).drop("actual"), trained)


@pytest.mark.parametrize(
    ("job", "output"),
    [
        (occupancy_classifier, "probability"),
        (co2_forecast, "forecast"),
        (temperature_imputation, "estimate"),
    ],
)
@pytest.mark.parametrize(
    "train_until",
    [utc_timestamp(-9_000), utc_timestamp(1_200)],
    ids=["untrained", "trained"],
)
def test_odd_rows_get_finite_predictions(spark, odd_fleet, job, output, train_until):
    predictions = to_pandas(job(spark, odd_fleet, train_until=train_until))[output]
    assert len(predictions) and np.isfinite(predictions).all()


def test_planted_faults_come_first_for_service(spark, data):
    # The boards and their faults are made up; each faulty board is named after its symptom.
    rng, snapshots, frames = random.Random(3), [], []
    faults = ["drift", "frozen", "spike", "dropout", "damaged", "unready"]
    for board in [*faults, *[f"sound{number}" for number in range(30)]]:
        for poll in range(120):
            shows = {
                name: rng.random() < (0.2 if name == board else 0.004)
                for name in faults
            }
            warmth = rng.gauss(21, 0.05)
            climate = (
                None if shows["dropout"] else warmth,
                rng.gauss(96_000, 5),
                5_000 if shows["spike"] else round(rng.gauss(600, 10)),
                warmth + 1.2 + (poll / 30 if board == "drift" else 0),
                40.0 if board == "frozen" and poll > 60 else rng.gauss(40, 0.2),
            )
            snapshots.append(
                (
                    len(snapshots),
                    board,
                    naive_timestamp(15 * poll),
                    100.0,
                    90.0,
                    0,
                    *climate,
                )
            )
            scd = b"\xbe\xef\x92" * 2 + (
                b"\xbe\xef\x00" if shows["damaged"] else b"\xbe\xef\x92"
            )
            registers = (bytes(2), bytes(3), bytes(3), bytes(6), scd)
            polls = [] if shows["unready"] else [b"\x80\x06\x04"]
            frames.append(
                (len(frames), board, naive_timestamp(15 * poll), *registers, polls)
            )
    data.add("cycle_snapshots", snapshots)
    data.add("sensor_frames", frames)
    ranked = to_pandas(sensor_fault_model(spark, data.path)).sort_values("service_rank")
    worst, rest = ranked[:6], ranked[6:]
    assert sorted(worst.device_id) == sorted(faults)
    assert (worst.main_symptom == worst.device_id).all()
    assert worst.fault_probability.min() > 0.99
    assert rest.fault_score.max() < worst.fault_score.min() / 5


def test_drift_is_a_change_over_time_and_not_a_bias(spark, data):
    gaps = {
        "biased": lambda _: 6.0,
        "drifting": lambda hour: hour / 4.5,
        "sound": lambda _: 1.0,
    }
    cycles = [(board, hour) for board in gaps for hour in range(10)]
    data.add(
        "cycle_snapshots",
        [
            (
                i,
                board,
                naive_timestamp(3_600 * hour),
                0,
                0,
                0,
                20,
                96e3,
                500,
                20 + gaps[board](hour),
                40,
            )
            for i, (board, hour) in enumerate(cycles)
        ],
    )
    rates = collect_sorted_rows(
        sensor_fault_model(spark, data.path), "device_id", "drift_rate"
    )
    assert rates == [("biased", 0), ("drifting", 0.5), ("sound", 0)]


@pytest.mark.parametrize("job", [occupancy_classifier, co2_forecast])
def test_only_a_trained_model_is_saved_and_only_for_its_own_cutoff(
    spark, sample_data, data, out, job
):
    saved = Path(out, "model", "model.json")
    source = str(sample_data / "sf0.01")
    job(spark, data.path, out)
    assert not saved.exists()
    job(spark, source, out)
    first = saved.read_text()
    job(spark, source, out, train_until=TRAIN_UNTIL + 288 * FIVE_MINUTES)
    assert saved.read_text() != first
