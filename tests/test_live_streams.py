"""Tests that streaming output is independent of micro-batch boundaries, restarts and replays."""

from functools import partial
from itertools import batched

import pytest

from sensorlake import schemas
from sensorlake.errors import MissingInputError
from sensorlake.functions.times import MILLISECOND
from sensorlake.queries import live, live_sql
from sensorlake.queries.capture import TABLES
from sensorlake.sources.models import get_current_version, load_model, save_model
from sensorlake.sources.topic import EARLIEST
from sensorlake.streaming import (
    dedup,
    matching,
    scoring,
    series_state,
    sessions,
    windows,
)
from sensorlake.streaming.runner import AVAILABLE_NOW
from tests.building import (
    TODAY,
    add_parquet_file,
    delete_last_commit,
    minute,
    make_payload,
    make_reading,
    write_capture,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    to_sorted_rows,
    run_sql,
)

ARBITRARY_ORDER = "hash(whole)"
# Exercises both series code paths: updating from saved state and recomputing from the log.
TEMPERATURES_IN_ORDER = """if(
    metric = 'temp_c', percent_rank() OVER (ORDER BY event_ts), hash(whole) % 1000 / 1000)"""


@pytest.fixture(scope="module")
def outputs(side_by_side, odd_fleet, tmp_path_factory):
    """Each job's output after three input batches, restarting for each and replaying the second."""
    root = tmp_path_factory.mktemp("live")
    start_series = partial(series_state.start_series_state, trim_every=2)
    start_bounded = partial(
        dedup.start_bounded_dedup, untimely=f"{root}/bounded/output-untimely"
    )
    start_scoring = partial(
        scoring.start_record_scoring, model=odd_fleet, starting=EARLIEST
    )
    jobs = {
        "kpis": (windows.start_window_kpis, "silver_readings", ARBITRARY_ORDER),
        "rates": (windows.start_anomaly_rates, "silver_readings", ARBITRARY_ORDER),
        "sessions": (
            sessions.start_anomaly_sessions,
            "silver_readings",
            ARBITRARY_ORDER,
        ),
        "series": (start_series, "silver_readings", TEMPERATURES_IN_ORDER),
        "matches": (
            matching.start_heat_vibration_match,
            "silver_readings",
            ARBITRARY_ORDER,
        ),
        "silences": (sessions.start_silence_alerts, "bronze_events", ARBITRARY_ORDER),
        "dedup": (dedup.start_dedup, "bronze_events", ARBITRARY_ORDER),
        "bounded": (start_bounded, "bronze_events", ARBITRARY_ORDER),
        "hits": (start_scoring, "topic_records", ARBITRARY_ORDER),
    }

    def run_job(session, case: str) -> str:
        start_query, table, order_by = jobs[case]
        output = f"{root}/{case}/output"
        checkpoint = f"{root}/{case}/state"
        source = f"{root}/{case}/{table}.parquet"
        rows = run_sql(f"FROM {table} whole ORDER BY {order_by}", odd_fleet).to_pylist()
        options = {"output": output, "checkpoint": checkpoint, "trigger": AVAILABLE_NOW}
        for batch_index, batch in enumerate(batched(rows, len(rows) // 3 + 1)):
            add_parquet_file(
                source, [tuple(row.values()) for row in batch], TABLES[table]
            )
            start_query(session, source, **options).awaitTermination()
            if batch_index == 1:
                delete_last_commit(checkpoint)
        return output

    return side_by_side(run_job)


@pytest.fixture
def output(outputs, case) -> str:
    return outputs[case].result()


def parametrize_job(case: str):
    """Select the job whose output path the `output` fixture returns."""
    return pytest.mark.parametrize("case", [case])


def assert_one_candidate_per_key(
    deduplicated, candidates_sql: str, data_dir: str
) -> None:
    deduplicated = to_sorted_rows(deduplicated.select(schemas.KEYED_READING.names))
    candidates = set(to_sorted_rows(run_sql(candidates_sql, data_dir)))
    assert set(deduplicated) <= candidates
    assert_same_rows([row[:2] for row in deduplicated], {row[:2] for row in candidates})


@parametrize_job("kpis")
def test_window_kpis(spark, odd_fleet, output):
    kpis_df = windows.window_kpi_table(spark, output).read().drop("event_date")
    assert_matches_sql(kpis_df, live_sql.STREAM_WINDOW_KPIS, odd_fleet)


@parametrize_job("rates")
def test_sliding_anomaly_rates(spark, odd_fleet, output):
    high_rates_df = windows.filter_high_anomaly_rates(
        windows.anomaly_rate_table(spark, output).read()
    ).drop("event_date")
    assert_matches_sql(high_rates_df, live_sql.STREAM_SLIDING_ANOMALY_RATE, odd_fleet)


@parametrize_job("sessions")
def test_anomaly_sessions(spark, odd_fleet, output):
    sessions_df = sessions.session_table(spark, output).read().drop("period")
    assert_matches_sql(sessions_df, live_sql.STREAM_ANOMALY_SESSIONS, odd_fleet)


@parametrize_job("series")
def test_series_state(spark, odd_fleet, output):
    state_df = series_state.read_series_state(spark, output)
    assert_matches_sql(state_df, live_sql.STREAM_SERIES_STATE, odd_fleet)


@parametrize_job("matches")
def test_heat_and_vibration_matches(spark, odd_fleet, output):
    matches_df = matching.match_table(spark, output).read().drop("event_date")
    assert_matches_sql(matches_df, live_sql.STREAM_HEAT_VIBRATION_MATCH, odd_fleet)


@parametrize_job("silences")
def test_silence_alerts(spark, odd_fleet, output):
    silences_df = sessions.silence_table(spark, output).read().drop("period")
    assert_matches_sql(silences_df, live_sql.STREAM_SILENCE_ALERTS, odd_fleet)


@parametrize_job("dedup")
def test_dedup_state_persists_across_restarts(spark, odd_fleet, output):
    for deduplicated_df in (
        spark.read.parquet(output),
        live.stream_dedup(spark, odd_fleet),
    ):
        assert_one_candidate_per_key(
            deduplicated_df, live_sql.DEDUP_CANDIDATES, odd_fleet
        )


@parametrize_job("bounded")
def test_bounded_dedup_routes_rows_outside_horizon_to_side_output(
    spark, odd_fleet, output
):
    on_time_sql = live_sql.TIMELY_DEDUP_CANDIDATES
    for deduplicated_df in (
        spark.read.parquet(output),
        live.stream_dedup_horizon(spark, odd_fleet),
    ):
        assert_one_candidate_per_key(deduplicated_df, on_time_sql, odd_fleet)
    side_output_df = spark.read.parquet(f"{output}-untimely").select(
        schemas.KEYED_READING.names
    )
    assert_matches_sql(
        side_output_df,
        f"{live_sql.DEDUP_CANDIDATES} EXCEPT ALL {on_time_sql}",
        odd_fleet,
    )


@parametrize_job("hits")
def test_record_scoring(spark, odd_fleet, output):
    anomalies_df = spark.read.parquet(output).drop("event_date")
    assert_matches_sql(anomalies_df, live_sql.STREAM_MODEL_SCORING, odd_fleet)


def test_silence_alert_stays_open_until_device_reports_again(spark, at):
    def ingest_and_read_silences(*events):
        rows = [(0, payload, minute(arrival)) for payload, arrival in events]
        bronze_path = add_parquet_file(at("bronze.parquet"), rows, schemas.BRONZE_EVENT)
        sessions.start_silence_alerts(
            spark, bronze_path, at("output"), at("state"), trigger=AVAILABLE_NOW
        ).awaitTermination()
        return to_sorted_rows(
            sessions.silence_table(spark, at("output")).read().drop("period")
        )

    assert ingest_and_read_silences((make_payload(), 0), ("{}", 360)) == []
    assert ingest_and_read_silences(("{}", 361)) == [("a", minute(0), None)]
    assert ingest_and_read_silences((make_payload(), 500)) == [
        ("a", minute(0), minute(500))
    ]


def test_bounded_dedup_keeps_on_time_readings_after_far_future_record(spark, at):
    for offsets in ((0, 1, 6e6), (2, 3, 1)):
        events = [(0, make_payload(offset), minute(offset)) for offset in offsets]
        bronze_path = add_parquet_file(
            at("bronze.parquet"), events, schemas.BRONZE_EVENT
        )
        dedup.start_bounded_dedup(
            spark,
            bronze_path,
            at("output"),
            at("untimely"),
            at("state"),
            trigger=AVAILABLE_NOW,
        ).awaitTermination()
    on_time_df = dedup.timely_table(spark, at("output")).read().select("event_ts")
    assert_same_rows(on_time_df, [(minute(offset),) for offset in (0, 1, 2, 3, 6e6)])


def test_scoring_does_not_start_without_a_model(spark, at):
    paths = at("input"), at("model"), at("output"), at("state")
    with pytest.raises(MissingInputError, match="No saved model"):
        scoring.start_record_scoring(spark, *paths)
    with pytest.raises(MissingInputError, match="No saved model"):
        scoring.score_and_retrain(spark, *paths)


def test_retrained_model_is_hot_swapped(spark, at):
    # The initial model flags every value >= 50; retraining on the fleet data changes that.
    history = [
        ("a", minute(-1 - step), "temp_c", 70 + step % 7 / 10, "mill")
        for step in range(99)
    ]
    history += [("a", minute(-500), "temp_c", 10.0, "mill")]
    today_rows = [("a", minute(1), "temp_c", value, "mill") for value in (70.3, 9.0)]
    anomalies_df = live.stream_model_swap(
        spark, write_capture(at("in"), silver_readings=history + today_rows)
    )
    assert anomalies_df.where("model_version = 1").count() == 99
    v2_anomalies_df = anomalies_df.where("model_version = 2").select(
        "event_date", "value"
    )
    assert_same_rows(v2_anomalies_df, [(TODAY, 9.0)])


def test_model_is_retrained_while_stream_is_active(spark, odd_fleet, at):
    save_model(load_model(spark, odd_fleet), at("model"))
    paths = (
        f"{odd_fleet}/silver_readings.parquet",
        at("model"),
        at("output"),
        at("state"),
    )
    scoring.score_and_retrain(
        spark, *paths, retrain_every=MILLISECOND, trigger=AVAILABLE_NOW
    )
    assert get_current_version(spark, at("model")) > 1
    assert not scoring.versioned_anomaly_table(spark, at("output")).read().isEmpty()


def test_each_retrained_model_scores_next_batch(spark, at):
    day_offsets = [-3_000, -1_000, 100]
    normal_rows = [
        make_reading(offset + step, 20 + step % 7 / 10)
        for offset in day_offsets
        for step in range(60)
    ]
    capture = write_capture(
        at("in"),
        silver_readings=normal_rows
        + [make_reading(offset, 99) for offset in day_offsets],
    )
    anomalies_df = live.stream_model_swap(spark, capture).where("value = 99")
    expected = [
        (minute(offset), version) for version, offset in enumerate(day_offsets, 1)
    ]
    assert_same_rows(anomalies_df.select("event_ts", "model_version"), expected)


def test_replayed_micro_batch_uses_original_model_version(spark, at):
    paths = (
        add_parquet_file(at("in"), [make_reading(0, 70)]),
        at("model"),
        at("output"),
        at("state"),
    )
    for run in range(2):
        save_model(load_model(spark, write_capture(at(f"capture {run}"))), at("model"))
        scoring.start_live_scoring(spark, *paths, AVAILABLE_NOW).awaitTermination()
        delete_last_commit(at("state"))
    anomalies_df = scoring.versioned_anomaly_table(spark, at("output")).read()
    assert_same_rows(anomalies_df.select("event_date", "model_version"), [(TODAY, 1)])
