"""Test column expressions for numbers, timestamps, topics and sensor registers."""

import math
from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airloom.functions import numbers, registers, series, times, topics
from tests.support import frame, collect_dicts


@pytest.fixture(scope="module")
def x(spark):
    """Return the input column used by ``evaluate_expression``."""
    return F.col("x")


def evaluate_expression(spark, data_type, inputs, expression):
    df = frame(spark, [(value,) for value in inputs], f"x {data_type}")
    return [row["y"] for row in collect_dicts(df.select(expression.alias("y")))]


def decode(spark, expression, *hex_strings):
    return evaluate_expression(
        spark, "binary", [bytes.fromhex(text) for text in hex_strings], expression
    )


def test_number_parsing_accepts_only_finite_decimals(spark, x):
    valid = {
        "701": 701,
        " +7.01e2\r\n": 701,
        "1.": 1,
        ".5": 0.5,
        "-0": 0,
        "\t1E-999": 0,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "1e",
        "NaN",
        "Infinity",
        "1e999",
        "1.5d",
        "1_000",
        "0x1p3",
        "1\n2",
    ]
    assert evaluate_expression(
        spark, "string", [*valid, *invalid], numbers.is_number(x)
    ) == [
        *[True] * len(valid),
        *[False] * len(invalid),
    ]
    assert evaluate_expression(spark, "string", valid, numbers.to_number(x)) == list(
        valid.values()
    )


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=30))
def test_short_decimal_rounds_shortest_repr_half_even(spark, x, samples):
    values = [
        *samples,
        0.125,
        2.675,
        0.005,
        0.015,
        -0.004,
        100.0,
        21.5,
        12345678.9,
        2e23,
        -1e300,
    ]

    def format_expected(value):
        rounded = Decimal(repr(value)).quantize(
            Decimal("0.01"), ROUND_HALF_EVEN, Context(400)
        )
        return f"{rounded if rounded else abs(rounded):f}".removesuffix("0")

    actual = evaluate_expression(
        spark, "double", values, numbers.format_short_decimal(x)
    )
    assert actual == [format_expected(value) for value in values]


def test_two_decimals_uses_fixed_notation_and_ignores_floating_point_error(spark, x):
    values = [15, -2.5, 1e9, 0.125, math.nextafter(0.125, 0), 0.1249]
    expected = ["15.00", "-2.50", "1000000000.00", "0.13", "0.13", "0.12"]
    assert (
        evaluate_expression(spark, "double", values, numbers.format_two_decimals(x))
        == expected
    )


def test_slots_and_dates_round_down_before_and_after_epoch(spark, x):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2024, 3, 1, 23, 59, 30),
    ]
    assert evaluate_expression(
        spark, "timestamp", timestamps, times.slot_start(x, 30)
    ) == [
        datetime(1969, 12, 31, 23, 59, 30),
        timestamps[1],
    ]
    expected_dates = [date(1969, 12, 31), date(2024, 3, 1)]
    assert (
        evaluate_expression(spark, "timestamp", timestamps, times.utc_date(x))
        == expected_dates
    )


def test_flag_requires_number_strictly_above_threshold(spark, x):
    flags = evaluate_expression(
        spark, "double", [700, 700.001, math.nan, None], series.flag_of(x)
    )
    assert flags == ["no", "yes", "no", "no"]


def test_warning_light_blinks_only_on_exact_yes(spark, x):
    commands = evaluate_expression(
        spark,
        "binary",
        [b"yes", b"YES", b"yes ", b"", None],
        series.warning_light_command(x),
    )
    assert commands == ["blink", "off", "off", "off", "off"]


def test_topic_kinds(spark, x):
    kinds = {
        "iot-sensors-d1-SCD41-co2": "series",
        "iot-sensors-d1-SCD41-co2-extra\n": "series",
        "iot-sensors-d1-analytics2-co2": "series",
        "iot-sensors-d1-analytics-output": "output",
        "iot-sensors-d1-co2_threshold-crossed": "output",
        "iot-actuators-d1-co2_threshold-crossed": "actuator",
        "iot-sensors-d1-SCD41-": "other",
        "iot-sensors--SCD41-co2": "other",
        "old.iot-sensors-d1-SCD41-co2": "other",
        "iot-allsensors": "other",
    }
    assert evaluate_expression(spark, "string", kinds, topics.topic_kind(x)) == list(
        kinds.values()
    )


def test_topic_prefix_is_matched_literally(spark, x):
    names = ["a.b-sensors-d1-SCD41-co2", "axb-sensors-d1-SCD41-co2"]
    assert evaluate_expression(spark, "string", names, topics.topic_kind(x, "a.b")) == [
        "series",
        "other",
    ]
    assert evaluate_expression(
        spark, "string", ["a/b/sensors/d7/x"], topics.topic_device(x, "a/b")
    ) == ["d7"]
    with pytest.raises(ValueError, match="shift"):
        topics.series_pattern("a-b")


def test_topic_folder_names_are_sanitized_and_unique(spark, x):
    names = ["iot-sensors-d1-analytics-output", "x" * 300, "x" * 301, "室温", "a/b", ""]
    folders = evaluate_expression(spark, "string", names, topics.folder_name(x))
    assert folders[0] == names[0]
    assert len(set(folders)) == len(names)
    assert all(
        name.isascii() and 0 < len(name) < 200 and "/" not in name for name in folders
    )


def test_bh1750_decoding(spark, x):
    lux = decode(spark, registers.bh1750_lux(x), "0000", "0078", "FFFF", "78", "000078")
    assert lux == [0, 100, 54612.5, None, None]


def test_rpr0521_switches_lux_formula_exactly_at_ratio_thresholds(spark, x):
    frames = [
        "FFFF00000500",
        "060064002C00",
        "060064002D00",
        "060064004000",
        "060064005500",
    ]
    assert decode(spark, registers.rpr0521_proximity(x), *frames) == [4095, 6, 6, 6, 6]
    lux = decode(spark, F.round(registers.rpr0521_lux(x), 2), *frames, "0600")
    assert lux == [0, 77.14, 147.78, 29.06, 0, None]


def test_scd41_decoding(spark, x):
    conversions = (
        registers.scd41_co2,
        registers.scd41_temperature,
        registers.scd41_humidity,
    )
    values = F.array(*[convert(x) for convert in conversions])
    assert decode(spark, values, "032000600000080000", "0320006000000800") == [
        [800, 20.625, 3.125],
        [None, None, None],
    ]


def test_checksum_detects_every_single_bit_error(spark, x):
    valid = int("BEEF92" * 3, 16)
    corrupted = [f"{valid ^ 1 << bit:018X}" for bit in range(72)]
    failures = decode(
        spark, registers.scd41_checksum_fails(x), f"{valid:X}", "BEEF00", *corrupted
    )
    assert failures == [False, False, *[True] * 72]


def test_first_ready_poll_checks_only_first_ten_polls(spark, x):
    busy, ready = b"\x80\x08\x00", b"\x80\x06\x00"
    polls = [
        [busy, ready],
        [None, b"\x07", ready[:2]],
        [busy] * 9 + [ready],
        [busy] * 10 + [ready],
    ]
    positions = evaluate_expression(
        spark, "array<binary>", [*polls, [], None], registers.first_ready_poll(x)
    )
    assert positions == [2, 3, 10, None, None, None]


@pytest.mark.parametrize(
    ("raw_pressure", "setting"), [("FC0000", None), ("FE1000", 12)]
)
def test_dps310_decoding(spark, x, raw_pressure, setting):
    coefficients_hex = "0C8EFC13880F2928F83005DCD8F00064FC18"
    osr = F.lit(setting).cast("int")
    fields = registers.dps310_coefficients(x) | registers.dps310_scales(osr, osr)
    calibration = F.struct(*[column.alias(name) for name, column in fields.items()])
    raw_p, raw_t = (
        registers.dps310_raw(F.unhex(F.lit(text))) for text in (raw_pressure, "020000")
    )
    values = F.array(
        registers.dps310_pressure(raw_p, raw_t, calibration, calibration),
        registers.dps310_temperature(raw_t, calibration, calibration),
    )
    (decoded,) = decode(spark, calibration, coefficients_hex)
    assert list(decoded.values())[:9] == [
        200,
        -260,
        80000,
        -55000,
        -2000,
        1500,
        -10000,
        100,
        -1000,
    ]
    assert decode(spark, values, coefficients_hex) == [[104443.75, 35]]
