"""Test parsing, anomaly flagging, encoding and deduplication. Malformed payloads are synthetic."""

import json
from datetime import timedelta

from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions.limits import Limits
from sensorlake.operators import dedup, ingest
from tests.building import (
    INF,
    NAN,
    TEMP,
    VIBRATION,
    frame,
    minute,
    make_payload,
    make_reading,
    silver,
)
from tests.comparing import assert_same_rows, to_sorted_rows


def parse_payloads(spark, payloads):
    events = frame(
        spark, [(0, payload, minute(0)) for payload in payloads], schemas.BRONZE_EVENT
    )
    return ingest.parse_readings(events)


def test_parses_only_json_numbers_as_values(spark):
    numeric_cases = [
        (make_payload(value=value), float(value))
        for value in (7, -1e300, NAN, INF, -INF)
    ]
    invalid_cases = [
        (make_payload(value=value), None)
        for value in ("9.5", "NaN", "Infinity", True, [1], {})
    ]
    invalid_literals = "+INF", "-INF", "+Infinity"
    invalid_cases += [
        (make_payload(value=7).replace("7", literal), None)
        for literal in invalid_literals
    ]
    numeric_cases += [(make_payload(value=INF, note="+INF"), INF)]
    parsed_df = parse_payloads(spark, dict(numeric_cases + invalid_cases))
    assert_same_rows(parsed_df.select("json", "value"), numeric_cases + invalid_cases)
    assert_same_rows(parsed_df.select("device_id", "site").distinct(), [("a", "mill")])


def test_timestamps_normalize_to_utc_and_keys_truncate_to_seconds(spark):
    invalid_timestamps = ["2024-02-30T00:00:00Z", "2024", "12:30:00", "now", 1706572800]
    cases = {
        "2024-01-30T00:00:00.900Z": (minute(0.015), "a#2024-01-30T00:00:00Z"),
        "2024-01-29T23:30:00-02:00": (minute(90), "a#2024-01-30T01:30:00Z"),
        "2024-01-30 00:05:00": (minute(5), "a#2024-01-30T00:05:00Z"),
        **dict.fromkeys(invalid_timestamps, (None, "a")),
    }
    expected = [
        (make_payload(ts=ts), *expected_fields) for ts, expected_fields in cases.items()
    ]
    parsed_df = parse_payloads(spark, [payload for payload, *_ in expected])
    assert_same_rows(parsed_df.select("json", "event_ts", "pk"), expected)


def test_rejected_records_get_first_matching_reason(spark):
    reasons = {
        **dict.fromkeys([None, "", " \t\r\n"], "empty_payload"),
        **dict.fromkeys(
            [make_payload()[:-1], "[]", f"[{make_payload()}]", "null", '"a"'],
            "not_an_object",
        ),
        **dict.fromkeys(
            ["{}", '{"value": NaN}', make_payload(device=None, ts="")], "no_device_id"
        ),
        make_payload(ts=None): "bad_time",
    }
    valid_payloads = [
        make_payload(device=""),
        make_payload(value="x", metric=None, site=None),
    ]
    rejected_df = ingest.select_rejects(
        parse_payloads(spark, [*reasons, *valid_payloads])
    )
    assert_same_rows(rejected_df.select("json", "reason"), reasons.items())


def test_anomaly_flag_uses_strict_limits_and_exact_metric_names(spark):
    normal = [(TEMP, -10), (TEMP, 60), (TEMP, None), (VIBRATION, 25), (VIBRATION, -INF)]
    normal += [("TEMP_C", 99), (" temp_c", 99), (None, 99), ("humidity_pct", NAN)]
    anomalous = [
        (TEMP, -10.01),
        (TEMP, 60.01),
        (TEMP, NAN),
        (TEMP, -INF),
        (VIBRATION, 25.01),
    ]
    df = silver(
        spark,
        [make_reading(0, value, metric=metric) for metric, value in normal + anomalous],
    )
    assert_same_rows(df.where("is_anomaly").select("metric", "value"), anomalous)
    assert df.where("NOT is_anomaly").count() == len(normal)


def test_anomaly_flag_accepts_custom_limits(spark):
    df = silver(
        spark, [make_reading(0, 99), make_reading(0, 99, metric="humidity_pct")]
    )
    flagged_df = ingest.with_anomaly_flag_and_date(
        df, {"humidity_pct": Limits(high=90)}
    )
    assert_same_rows(
        flagged_df.where("is_anomaly").select("metric"), [("humidity_pct",)]
    )


def test_readings_round_trip_through_message_encoding(spark):
    rows = [make_reading(1, value) for value in (None, NAN, INF, -INF, 21.37, 1e20)]
    rows += [
        make_reading(2, NAN, device) for device in ("", 'ü"\\\n', ',"value":"NaN"')
    ]
    rows += [(None,) * 5, rows[0]]
    messages = ingest.encode_messages(silver(spark, rows))
    parsed_df = ingest.parse_readings(ingest.to_bronze_records(messages))
    assert_same_rows(parsed_df.select(ingest.READING_COLUMNS), rows)


def test_encoded_payload_uses_whole_seconds_and_two_decimals(spark):
    [(payload, timestamp)] = to_sorted_rows(
        ingest.encode_messages(silver(spark, [make_reading(0.015, 0.125)]))
    )
    assert list(json.loads(payload).items()) == list(
        json.loads(make_payload(0, 0.12)).items()
    )
    assert timestamp == minute(0.015)


def test_bronze_replaces_invalid_utf8_and_truncates_timestamps(spark):
    record = (b"a\xffb", minute(7 * 60) + timedelta(microseconds=1_999))
    bronze_df = ingest.to_bronze_records(frame(spark, [record], schemas.MESSAGE))
    expected = ("a�b", minute(7 * 60) + timedelta(milliseconds=1), minute(7 * 60), "07")
    assert_same_rows(
        bronze_df.select("json", "timestamp", "ingestion_ts", "hour"), [expected]
    )


def test_deduplicates_by_first_batch_and_by_arrival(spark):
    messages = [
        (0, make_payload(0, 25.0)),
        (0, make_payload(0, 25.5)),
        (0, make_payload(0, 30.0, metric=VIBRATION)),
        (0, make_payload(2, 61.0, "b")),
        (1, make_payload(0.015, 26.0)),
        (1, make_payload(2, 27.0, "b", VIBRATION)),
        (1, make_payload(-90_000, 20.0, "c")),
    ]
    events = frame(
        spark, [(*message, minute(0)) for message in messages], schemas.BRONZE_EVENT
    )
    readings = ingest.parse_keyed_readings(events)

    def collect_sorted_values(df):
        return df.agg(F.sort_array(F.collect_list("value"))).first()[0]

    assert collect_sorted_values(dedup.filter_to_first_batch(readings)) == [
        20,
        25,
        25.5,
        30,
        61,
    ]
    deduped_df = dedup.deduplicate_by_arrival(readings, "batch_id")
    assert collect_sorted_values(deduped_df) == [20, 25, 27, 30, 61]
    assert collect_sorted_values(
        dedup.deduplicate_by_arrival(deduped_df.union(readings), "batch_id")
    ) == collect_sorted_values(deduped_df)
