"""DuckDB reference SQL for the final results of the `live` queries."""

from sensorlake.queries.shared_sql import (
    DECODED_TOPIC,
    FIELDS,
    HAS_KEY,
    KEYED_EVENTS,
    PARSED_EVENTS,
    SERIES_KEYS,
    SILVER,
    features_sql,
    parse_readings_sql,
    scores_sql,
)

_QUARTER_HOUR_BUCKET = "time_bucket(INTERVAL 15 MINUTE, event_ts)"

# Deduplication keeps an arbitrary row per key, so these queries return all candidate rows.
DEDUP_CANDIDATES = (
    f"SELECT pk, metric, device_id, event_ts, value, site FROM {KEYED_EVENTS}"
)
TIMELY_DEDUP_CANDIDATES = f"""
    {DEDUP_CANDIDATES} WHERE abs(epoch_us(timestamp) - epoch_us(event_ts)) <= 3600000000"""

STREAM_WINDOW_KPIS = f"""
    SELECT {_QUARTER_HOUR_BUCKET} AS window_start, site, metric, count(*) AS readings,
           count(*) FILTER (is_anomaly) AS anomalies,
           min(value) FILTER (isfinite(value)) AS min_value,
           max(value) FILTER (isfinite(value)) AS max_value,
           avg(value) FILTER (isfinite(value)) AS avg_value
    FROM {SILVER} WHERE event_ts IS NOT NULL GROUP BY ALL"""

STREAM_SLIDING_ANOMALY_RATE = f"""
    SELECT site, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS readings,
           count(*) FILTER (is_anomaly) AS anomalies, anomalies / readings AS anomaly_rate
    FROM (
        SELECT *, {_QUARTER_HOUR_BUCKET} - to_minutes(unnest([0, 15, 30, 45])) AS window_start
        FROM {SILVER} WHERE event_ts IS NOT NULL)
    GROUP BY site, window_start HAVING anomalies >= 3 AND 10 * anomalies >= readings"""

STREAM_ANOMALY_SESSIONS = f"""
    SELECT device_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS anomalies,
           count(*) FILTER (metric = 'temp_c') AS temp_anomalies
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY event_ts) AS session
        FROM (
            SELECT *, event_ts - INTERVAL 30 MINUTE
                      > lag(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts) AS opens
            FROM {SILVER} WHERE is_anomaly AND {HAS_KEY}))
    GROUP BY device_id, session"""

STREAM_SILENCE_ALERTS = f"""
    SELECT device_id, timestamp AS last_heard,
           lead(timestamp) OVER (PARTITION BY device_id ORDER BY timestamp) AS resumed_at
    FROM (SELECT DISTINCT device_id, timestamp FROM {PARSED_EVENTS} WHERE device_id IS NOT NULL)
    QUALIFY coalesce(resumed_at, (SELECT max(timestamp) FROM bronze_events))
            > last_heard + INTERVAL 6 HOUR"""

STREAM_SERIES_STATE = f"""
    SELECT * EXCLUDE (event_date) FROM ({features_sql("silver_readings")})
    QUALIFY event_ts = max(event_ts) OVER (PARTITION BY {SERIES_KEYS})"""

STREAM_HEAT_VIBRATION_MATCH = """
    SELECT h.device_id, h.event_ts, max(h.value) AS temperature, max(s.value) AS peak_vibration
    FROM silver_readings h JOIN silver_readings s
      ON h.device_id = s.device_id AND abs(epoch_us(h.event_ts) - epoch_us(s.event_ts)) <= 300000000
    WHERE h.metric = 'temp_c' AND h.value > 60 AND isfinite(h.value)
      AND s.metric = 'vibration_mm_s' AND s.value > 25 AND isfinite(s.value)
    GROUP BY ALL"""

STREAM_MODEL_SCORING = f"""
    SELECT partition_id, record_offset, {FIELDS}, score
    FROM {scores_sql(parse_readings_sql(DECODED_TOPIC))} WHERE is_hit AND {HAS_KEY}"""
