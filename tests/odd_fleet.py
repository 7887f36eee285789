"""A small fleet dataset of data quality edge cases. All data, even malformed payloads, is synthetic."""

import json
import random
from datetime import UTC, datetime
from itertools import accumulate

from tests.building import INF, NAN, TEMP, VIBRATION, minute, make_payload, make_reading

MINUTES_PER_DAY = 24 * 60
DOCK_SITE = "dock 4/east"
SENSORS = [
    ("a", "mill"),
    ("A", "mill"),
    ("", "mill"),
    (' "ü" ', DOCK_SITE),
    ("b", None),
    ("b", ""),
]
# Gaps between readings, chosen to fall on and near the operators' thresholds.
GAP_MINUTES = [0, 0.01, 1, 5, 5, 5, 10, 15, 15, 30, 31, 60, 120, 121]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the rows of every table in a capture, keyed by table name."""
    rng = random.Random(7)
    readings = _generate_readings(rng)
    messages = _generate_messages(rng)
    return {
        "silver_readings": readings,
        "late_readings": _generate_late_readings(rng, readings),
        "bronze_events": [
            (rng.randrange(5), payload, arrival_ts) for payload, arrival_ts in messages
        ],
        "topic_records": _generate_topic_records(rng, messages),
        "dedup_ledger": [
            (key,)
            for key in ("", "a", "2024-01-30T00:00:00Z", "a#2024-01-30T00:00:00Z")
            + (
                "A#2024-01-30T00:05:00Z",
                "gone#2024-01-02T00:00:00Z",
                "x#2024-13-45T00:00:00Z",
            )
        ],
        "threshold_rules": [
            (1, TEMP, None, None, -5.0, 55.0),
            (2, TEMP, None, minute(0), None, 70.0),
            (3, TEMP, DOCK_SITE, minute(-300), 0.0, 20.0),
            (4, TEMP, DOCK_SITE, minute(-300), 0.0, 22.0),
            (5, VIBRATION, "mill", None, None, None),
            (6, VIBRATION, "", None, None, 1.0),
            (7, "absent", None, minute(900 * MINUTES_PER_DAY), 0.0, 1.0),
        ],
        "model_nodes": [
            *[(3, 1, 0, 60.0, 8), (3, 2, 1, 0.5, 7), (3, 3, None, None, 1)],
            *[(3, 4, None, None, 5), (3, 5, 0, None, 2)],
            *[(9, 1, 2, 0.0, 8), (9, 2, None, 1.0, 1), (9, 3, 0, -3.5, 7)],
            *[(9, 6, None, None, 1), (9, 7, None, None, 6), (12, 1, None, None, 8)],
        ],
        "model_codes": [
            *[("metric", TEMP, 0), ("metric", VIBRATION, 1)],
            *[("site", "closed", 0), ("site", "mill", 1)],
        ],
        "model_meta": [(3, 8, 0.05, 0.55, ["value", "metric_id", "site_id"])],
    }


def _generate_readings(rng: random.Random) -> list[tuple]:
    """Generate regular sensors, a skewed device with over a third of all rows, and edge cases."""
    rows = _generate_sensor_readings(
        rng, "rig", "mill", 250, [0, 0.001, 0.25, 1, 5, 15]
    )
    for device, site in SENSORS:
        rows += _generate_sensor_readings(rng, device, site, 36, GAP_MINUTES)
    rows += [make_reading(10 * step - 200, 0.1, "flat") for step in range(32)]
    rows += [
        make_reading(step - MINUTES_PER_DAY, 20 + step % 3, "early")
        for step in range(10)
    ]
    rows += [make_reading(5, value) for value in (None, NAN, INF, -INF, -9999)]
    rows += [make_reading(7, 99, metric=metric) for metric in (None, "", "TEMP_C")]
    rows += [
        make_reading(None, 80),
        make_reading(3, 80, None),
        (None,) * 5,
        make_reading(9, 61, "lonely"),
    ]
    outlier_timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 5, UTC) for year in (1969, 2036)
    ]
    rows += [("a", ts, TEMP, 70.0, "mill") for ts in outlier_timestamps]
    rows += rng.choices(rows, k=40)
    rng.shuffle(rows)
    return rows


def _generate_sensor_readings(
    rng: random.Random, device, site, count: int, gaps: list[float]
) -> list[tuple]:
    """Generate two metrics with normal, stuck, near-threshold and faulty phases around midnight."""
    rows = []
    for step, offset in enumerate(accumulate(rng.choices(gaps, k=count), initial=-480)):
        phase = step // 7 % 5
        if phase == 2:
            temperature, vibration = 21.5, 3.0
        elif phase == 3:
            temperature = rng.choice([-10.01, -10, 58, 59, 60, 60.01, 75, 90])
            vibration = rng.choice([23, 24, 25, 25.01, 40])
        else:
            temperature = rng.gauss(21, 1)
            vibration = rng.gauss(rng.choice([2, 9]), 0.5)
        rows.append(make_reading(offset, round(temperature, 2), device, TEMP, site))
        if rng.random() < 0.9:
            vibration_offset = offset + rng.choice([0, 0, 0, 5, 30])
            rows.append(
                make_reading(
                    vibration_offset, round(vibration, 2), device, VIBRATION, site
                )
            )
    return rows


def _generate_late_readings(
    rng: random.Random, existing_rows: list[tuple]
) -> list[tuple]:
    rows = rng.sample(existing_rows, 10)
    rows += [
        (*row[:3], rng.choice([-50.0, 500.0]), row[4])
        for row in rng.sample(existing_rows, 10)
    ]
    rows += [
        make_reading(rng.randrange(-300, 300) / 7, 65, rng.choice(["rig", "a"]))
        for _ in range(20)
    ]
    rows += [
        make_reading(-5 * MINUTES_PER_DAY, value, "new")
        for value in (NAN, None, 70, 71)
    ]
    rows += [
        make_reading(None, 99),
        make_reading(1, 99, None),
        make_reading(7, 1, metric=""),
    ]
    return [(*row, minute(MINUTES_PER_DAY + rng.randrange(3))) for row in rows]


def _generate_messages(rng: random.Random) -> list[tuple[str | None, datetime]]:
    """Generate (payload, arrival time) pairs. A third are duplicates of a single payload."""
    messages = []
    for _ in range(150):
        offset = rng.choice([-5 * MINUTES_PER_DAY, -720, -360, -1, 0, 0.01, 5, 400])
        device, site = rng.choice(SENSORS)
        value = rng.choice(
            [20, 20.5, 60, 61.5, None, NAN, INF, -INF, "61.5", "NaN", True]
        )
        payload = make_payload(
            offset, value, device, rng.choice([TEMP, TEMP, VIBRATION, None, ""]), site
        )
        messages.append(
            (payload, minute(offset + rng.choice([-61, -60, 0, rng.random(), 60, 61])))
        )

    timestamps = [
        "2024-01-30 00:09:00",
        "2024-01-29T23:30:00-02:00",
        "2024-02-30T00:00:00Z",
        "soon",
    ]
    timestamps += [1706572800, "1706572800500", None, ""]
    edge_cases = [make_payload(ts=ts, value=70) for ts in timestamps]
    edge_cases += [
        None,
        "",
        " \t\n",
        "{}",
        "[]",
        "7",
        "plain text",
        make_payload()[:-9],
        f"[{make_payload()}]",
    ]
    edge_cases += [
        make_payload(device=None),
        make_payload(11, extra={"value": [1]}, tags=[], Value=2),
    ]
    edge_cases += [
        json.dumps(
            json.loads(make_payload(12, device="ü")), indent=1, ensure_ascii=False
        )
    ]
    messages += [(payload, minute(20)) for payload in edge_cases]
    return messages + [
        (make_payload(2, 80, "rig"), minute(2 + step / 7)) for step in range(85)
    ]


def _generate_topic_records(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    encoded = [
        (None if payload is None else payload.encode(), arrival_ts)
        for payload, arrival_ts in messages
    ]
    encoded.append(
        (make_payload(13, 70, "x?").encode().replace(b"?", b"\xff"), minute(13))
    )
    encoded.sort(key=lambda record: record[1].timestamp() + rng.uniform(0, 9_000))
    offsets = accumulate(rng.choices([1, 1, 1, 4], k=len(encoded)), initial=2**33)
    return [
        (rng.choice([0, 0, 1, 5]), offset, *record)
        for offset, record in zip(offsets, encoded)
    ]
