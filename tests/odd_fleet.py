"""Edge-case test data for a small fleet of devices.

All data is synthetic, including the corrupted topics, payloads, lines and registers.
Timestamps lie on a coarse grid with small jitter, so ties and exact boundary values are common.
Values cluster around the thresholds. Half of the rows belong to one device, and the data spans
midnight. Rows are listed in arrival order, at most ``MAX_DELAY_S`` after their event time.
"""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from functools import cache

from airloom.functions.series import CO2, CYCLE_SERIES, LIGHT
from tests.support import naive_timestamp

MAX_DELAY_S = 200

DEVICES = ["d1"] * 5 + ["d9", "d10", "d10", "é1", "D1"]
SENSOR_METRIC_PAIRS = [
    *CYCLE_SERIES.values(),
    *[CO2, LIGHT, CYCLE_SERIES["rpr_proximity"]] * 4,
    ("scd41", "co2"),
    ("SCD41", "Co2"),
    ("QX91", "proximity"),
    ("SCD41", "室温"),
]
TYPICAL_VALUES = {
    "co2": [420, 650, 650.5, 699, 700, 700, 701, 701, 900, 1500, 1501, 65535],
    "proximity": [0, 5, 5.5, 6, 6, 40, 4095],
    "illumination": [0, 0.125, 200, 200.01, 350, 351.5, 352, 353.25, 54612.5],
    "air_pressure": [0, 96000, 96010.5, 96020, 96400],
}
EDGE_CASE_PAYLOADS = [
    *(
        None,
        b"",
        b" ",
        b"NaN",
        b"inf",
        b"-Infinity",
        b"1e999",
        b"1.5d",
        b"1_000",
        b"0x10",
        b"yes",
    ),
    *(
        b"\xff701",
        b"1,5",
        b"7 01",
        b".",
        b"1e",
        "７０１".encode(),
        b"701\x00",
        b"\x0b701",
    ),
    *(b" 701\r\n", b"\t+7.01e2", b"701.", b".5", b"-0", b"1e-999", b"9" * 3000 + b"x"),
]
COMMANDS = [b"yes"] * 5 + [b"no"] * 3 + [b"YES", b"yes\n", b"", None, b"\xfe"]


def _random_timestamps(rng: random.Random, count: int) -> list[datetime]:
    """Generate event times in bursts separated by gaps, sorted in arrival order."""
    burst_starts = [-1500, -300, 0, 420, 1200, 5400]
    seconds = [
        rng.choice(burst_starts)
        + 5 * rng.randrange(61)
        + rng.choice([0] * 8 + [1e-6, -1e-6, 1, 0.25])
        for _ in range(count)
    ]
    seconds.sort(
        key=lambda second: second + rng.choice([0, 0, 0, rng.uniform(0, MAX_DELAY_S)])
    )
    return [naive_timestamp(second) for second in seconds]


def _random_value(rng: random.Random, metric: str) -> float:
    return float(rng.choice(TYPICAL_VALUES.get(metric, [-5.25] * 12 + [-2.675])))


def _maybe_edge_case(rng: random.Random, default, *edge_cases, share: float = 0.06):
    return rng.choice(edge_cases) if rng.random() < share else default


def _random_payload(rng: random.Random, metric: str) -> bytes | None:
    return _maybe_edge_case(
        rng, str(_random_value(rng, metric)).encode(), *EDGE_CASE_PAYLOADS, share=0.12
    )


def _random_topic(rng: random.Random, separator: str) -> tuple[str, str]:
    device, (sensor, metric) = rng.choice(DEVICES), rng.choice(SENSOR_METRIC_PAIRS)
    fields = _maybe_edge_case(
        rng,
        ["iot", "sensors", device, sensor, metric],
        ["iot", "sensors", device, sensor, metric, "extra"],
        ["iot", "sensors", device, sensor, metric, ""],
        ["iot", "sensors", device, sensor, metric + "\n"],
        ["iot", "sensors", device, sensor, "m" * 300],
        ["iot", "sensors", device, sensor, ""],
        ["iot", "sensors", "", sensor, metric],
        ["iot", "sensors", "lab-7", sensor, metric],
        ["iot", "sensors", device, "BH1750_avg", "illumination"],
        ["iot", "sensors", device, "analytics2", metric],
        ["iot", "sensors", device, "analytics"],
        ["iot", "actuators", device, "co2_threshold", "crossed"],
        ["IOT", "sensors", device, sensor, metric],
        ["iot", "sensors", device],
        ["iot", "sensors", ""],
        ["iot", "sensors", "#"],
        ["iot", "allsensors"],
        [""],
        share=0.15,
    )
    return separator.join(fields), metric


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return [row for row in rows for _ in range(rng.choice([1] * 12 + [2, 3]))]


def _generate_readings(rng: random.Random) -> list[tuple]:
    rows = []
    for seq, ts in enumerate(_random_timestamps(rng, 3000)):
        sensor, metric = rng.choice(SENSOR_METRIC_PAIRS)
        value = _maybe_edge_case(
            rng, _random_value(rng, metric), None, math.nan, math.inf, -math.inf, -0.0
        )
        rows.append(
            (3 * seq - 50, rng.choice([*DEVICES, ""]), sensor, metric, ts, value)
        )
    return rows


def _generate_kafka_records(rng: random.Random) -> list[tuple]:
    rows, offsets = [], Counter()
    for ts in _random_timestamps(rng, 1500):
        (topic, metric), partition = _random_topic(rng, "-"), rng.choice([0, 0, 1])
        offsets[topic, partition] += rng.choice([1] * 8 + [2, 50])
        rows.append(
            (
                topic,
                partition,
                offsets[topic, partition],
                ts,
                _random_payload(rng, metric),
            )
        )
    return _with_duplicates(rng, rows)


def _generate_deliveries(rng: random.Random) -> list[tuple]:
    """Generate deliveries, including bad timestamps and late redeliveries with a new payload."""
    records = _generate_kafka_records(rng)
    rows = []
    received_at = naive_timestamp(-2000)
    bad_timestamps = [
        datetime(1970, 1, 1),
        datetime(1970, 1, 1, 0, 0, 1),
        naive_timestamp(3e7),
        naive_timestamp(-86_400),
    ]
    for i, (*record_id, ts, payload) in enumerate(records):
        received_at = max(received_at, ts)
        ts = _maybe_edge_case(
            rng,
            ts,
            received_at + timedelta(microseconds=1),
            *bad_timestamps,
            share=0.02,
        )
        rows.append((len(rows), received_at, *record_id, ts, payload))
        if rng.random() < 0.03:
            rows.append(
                (
                    len(rows),
                    received_at,
                    *rng.choice(records[: i + 1])[:3],
                    received_at,
                    b"999",
                )
            )
    return rows


def _generate_envelope_lines(rng: random.Random) -> list[tuple]:
    rows = []
    for seq, ts in enumerate(_random_timestamps(rng, 500)):
        topic, metric = _random_topic(rng, "-")
        ms = str(int(ts.replace(tzinfo=UTC).timestamp() * 1000))
        ms = _maybe_edge_case(
            rng, ms, "", "soon", f"-{ms}", f"0{ms}", f" {ms}", f"{ms[1:]}\n", "١٢٣"
        )
        line = f"{topic},{ms},{(_random_payload(rng, metric) or b'').decode(errors='replace')}"
        line = _maybe_edge_case(rng, line, None, "", "701", ",,", line[:30], line * 2)
        rows.append((seq, seq // 3, line))
    return rows


def _generate_messages(rng: random.Random) -> list[tuple]:
    rows = []
    for seq, ts in enumerate(_random_timestamps(rng, 1500)):
        topic, metric = _random_topic(rng, "/")
        payload = _random_payload(rng, metric)
        if rng.random() < 0.4:
            topic = f"iot/actuators/{rng.choice([*DEVICES, ''])}{rng.choice(['', '/led', '/led'])}"
            payload = rng.choice(COMMANDS)
        origin = _maybe_edge_case(
            rng, rng.choice(["local", "local", "remote"]), "LOCAL", ""
        )
        rows.append((seq, origin, topic, ts, payload))
    return rows


def _generate_subscriptions(rng: random.Random) -> list[tuple]:
    filters = [
        *(
            "iot/#",
            "iot/sensors/#",
            "iot/sensors/d1/#",
            "iot/sensors/d1",
            "iot/sensors/d1#",
            "#",
        ),
        *(
            "iot/sensors/d1/SCD41/co2",
            "iot/sensors/+/SCD41/co2",
            "iot/sensors//#",
            "/#",
            "",
            None,
        ),
    ]
    brokers = ["local", "remote"]
    return [
        (rng.choice("abcd"), rng.choice(brokers), rng.choice(filters))
        for _ in range(40)
    ]


def _maybe_corrupt_register(rng: random.Random, content: bytes) -> bytes | None:
    return _maybe_edge_case(
        rng, content, None, b"", content[:-1], content + b"\x00", share=0.04
    )


def _generate_frames(rng: random.Random) -> list[tuple]:
    busy, ready = b"\x80\x08\x00", b"\x80\x06\x04"
    slow_polls = [[busy] * count + [ready] for count in (9, 10)]
    edge_case_polls = [None, [], [None, b"\x07", b"", ready[:2]], *slow_polls]
    valid_checksums = b"\xbe\xef\x92" * 3
    rounding_ties = bytes.fromhex("032000600000080000")
    rows = []
    for frame_id, ts in enumerate(_random_timestamps(rng, 600)):
        channels = list(
            map(rng.choice, [range(65536), [0, 100, 100], [44, 45, 64, 84, 85]])
        )
        co2 = int(_random_value(rng, "co2")).to_bytes(2) + rng.randbytes(7)
        contents = [
            rng.randbytes(2),
            rng.randbytes(3),
            rng.randbytes(3),
            b"".join(word.to_bytes(2, "little") for word in channels),
            _maybe_edge_case(rng, co2, valid_checksums, rounding_ties, share=0.2),
        ]
        polls = _maybe_edge_case(
            rng, [busy] * rng.randrange(3) + [ready], *edge_case_polls, share=0.2
        )
        registers = [_maybe_corrupt_register(rng, content) for content in contents]
        rows.append(
            (frame_id, rng.choice([*DEVICES, "", "a/b"]), ts, *registers, polls)
        )
    return rows


def _generate_blocks(rng: random.Random) -> list[tuple]:
    contents = [rng.randbytes(18) for _ in range(2)]
    return [
        (
            block_id,
            rng.choice(DEVICES[:-1]),
            ts,
            _maybe_edge_case(
                rng, rng.choice(contents), None, b"", bytes(19), share=0.15
            ),
            rng.choice([None, 0, 8, 8, 5]),
            rng.choice([None, 0, 0, 0, -1]),
        )
        for block_id, ts in enumerate(_random_timestamps(rng, 160)[20:])
    ]


def _generate_snapshots(rng: random.Random) -> list[tuple]:
    def maybe_corrupt(value: float) -> float | None:
        return _maybe_edge_case(
            rng, value, None, math.nan, math.inf, -0.001, 2.675, 0.125, share=0.03
        )

    rows = []
    for snapshot_id, ts in enumerate(_random_timestamps(rng, 900)):
        lux = rng.uniform(5, 900)
        temperature = rng.gauss(21, 2)
        rows.append(
            (
                snapshot_id,
                rng.choice(DEVICES),
                ts,
                maybe_corrupt(lux),
                maybe_corrupt(lux * rng.choice([0.8, 0.8, 0.8, 0.3]) + rng.gauss(0, 8)),
                rng.choice([0] * 20 + [5, 6, None]),
                maybe_corrupt(temperature),
                maybe_corrupt(rng.gauss(96_000, 14)),
                _maybe_edge_case(rng, int(rng.gauss(800, 25)), None, 0, 65535),
                maybe_corrupt(temperature + round(rng.gauss(1.2, 0.2), 1)),
                maybe_corrupt(rng.gauss(41, 1)),
            )
        )
    return _with_duplicates(rng, rows)


def _generate_labels(rng: random.Random) -> list[tuple]:
    return [(rng.randrange(950), rng.choice([True, False, None])) for _ in range(700)]


@cache
def odd_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "sensor_readings": _generate_readings(rng),
        "kafka_records": _generate_kafka_records(rng),
        "envelope_lines": _generate_envelope_lines(rng),
        "mqtt_messages": _generate_messages(rng),
        "mqtt_subscriptions": _generate_subscriptions(rng),
        "sensor_frames": _generate_frames(rng),
        "calibration_blocks": _generate_blocks(rng),
        "cycle_snapshots": _generate_snapshots(rng),
        "occupancy_labels": _generate_labels(rng),
        "series_catalog": [
            (*pair, "unit", 0.0, 1500.0) for pair in CYCLE_SERIES.values()
        ],
        "kafka_deliveries": _generate_deliveries(rng),
    }
