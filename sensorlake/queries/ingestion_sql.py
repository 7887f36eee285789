"""DuckDB reference SQL for the `ingestion` queries."""

from sensorlake.queries.shared_sql import (
    DECODED_TOPIC,
    FIELDS,
    HAS_KEY,
    KEY,
    KEYED_EVENTS,
    PARSED_EVENTS,
    silver_rows_sql,
    first_arrivals_sql,
    with_anomaly_flag_sql,
    kpis_sql,
    parse_readings_sql,
)

_DEDUPED_EVENTS = f"""(
    SELECT * FROM {silver_rows_sql(KEYED_EVENTS)} ANTI JOIN dedup_ledger USING (pk)
    QUALIFY batch_id = min(batch_id) OVER (PARTITION BY pk))"""

BRONZE_INGEST_STREAM = f"""
    SELECT json, timestamp, date_trunc('second', timestamp) AS ingestion_ts,
           timestamp::DATE AS ingestion_date, strftime(timestamp, '%H') AS hour
    FROM {DECODED_TOPIC}"""

TOPIC_SUBSCRIBE_LATEST = """
    SELECT partition_id, count(*) FILTER (NOT lands) AS skipped, count(*) FILTER (lands) AS landed,
           min(record_offset) FILTER (lands) AS first_offset,
           max(record_offset) FILTER (lands) AS last_offset
    FROM (
        SELECT *, coalesce(
            record_offset > max(record_offset) FILTER (timestamp < DATE '2024-01-26')
                            OVER (PARTITION BY partition_id),
            true) AS lands
        FROM topic_records)
    GROUP BY partition_id"""

PARSE_READINGS = f"SELECT batch_id, {FIELDS}, pk FROM {PARSED_EVENTS}"

QUARANTINE_REJECTS = rf"""
    SELECT batch_id, json, timestamp,
           CASE WHEN json IS NULL OR regexp_full_match(json, '[ \t\r\n]*') THEN 'empty_payload'
                WHEN object IS NULL THEN 'not_an_object'
                WHEN device_id IS NULL THEN 'no_device_id'
                ELSE 'bad_time' END AS reason
    FROM {PARSED_EVENTS} WHERE NOT ({HAS_KEY})"""

LEDGER_RECORD_KEYS = f"""
    SELECT coalesce(k.pk, l.pk) AS pk,
           CASE WHEN k.pk IS NULL THEN 'untouched' WHEN l.pk IS NULL THEN 'added'
                ELSE 'seen' END AS status,
           first_batch_id
    FROM (SELECT pk, min(batch_id) AS first_batch_id FROM {KEYED_EVENTS} GROUP BY pk) k
    FULL JOIN dedup_ledger l ON k.pk = l.pk"""

SILVER_BATCH_ALERTS = f"""
    SELECT batch_id, count(*) AS anomalies,
           printf('[IoT Silver] Detected %d anomalies in batch %d.', anomalies, batch_id) AS message
    FROM {_DEDUPED_EVENTS} WHERE is_anomaly GROUP BY batch_id"""

SILVER_INGEST_STREAM = f"SELECT {FIELDS}, is_anomaly, event_date FROM {_DEDUPED_EVENTS}"

SILVER_CRASH_REPLAY = f"""
    WITH kept AS MATERIALIZED {_DEDUPED_EVENTS}
    SELECT event_date, count(*) AS silver_rows, count(*) FILTER (is_anomaly) AS anomalies,
           count(DISTINCT pk) AS new_keys,
           (SELECT count(DISTINCT batch_id) FROM kept WHERE is_anomaly) AS alerts,
           (SELECT count(*) FROM kept WHERE is_anomaly) AS alerted_anomalies
    FROM kept GROUP BY event_date"""

TOPIC_TO_GOLD_RUN = kpis_sql(
    first_arrivals_sql(parse_readings_sql(DECODED_TOPIC), "timestamp")
)

BRONZE_SILVER_RECONCILE = f"""
    SELECT timestamp::DATE AS ingestion_date, strftime(timestamp, '%H') AS hour,
           count(*) AS line_count,
           count(*) FILTER (fate = 'rejected') AS rejected,
           count(*) FILTER (fate = 'known') AS known,
           count(*) FILTER (fate = 'repeated') AS repeated,
           count(*) FILTER (fate = 'kept') AS kept
    FROM (
        SELECT timestamp,
               CASE WHEN NOT ({HAS_KEY}) THEN 'rejected'
                    WHEN pk IN (SELECT pk FROM dedup_ledger) THEN 'known'
                    WHEN batch_id > min(batch_id) FILTER ({HAS_KEY}) OVER (PARTITION BY pk)
                    THEN 'repeated' ELSE 'kept' END AS fate
        FROM {PARSED_EVENTS})
    GROUP BY ALL"""

DEDUP_KEY_AUDIT = f"""
    WITH events AS MATERIALIZED (
        SELECT *, min(batch_id) OVER (PARTITION BY pk) AS first_batch FROM {KEYED_EVENTS}),
    per_metric AS (
        SELECT pk, count(DISTINCT value) > 1 AS conflicts, min(batch_id) > min(first_batch) AS lost
        FROM events GROUP BY pk, metric)
    SELECT * FROM (
        SELECT pk, count(*) AS copies, count(DISTINCT batch_id) AS batches FROM events GROUP BY pk)
    JOIN (
        SELECT pk, count(*) AS metrics, count(*) FILTER (conflicts) AS conflicting_metrics,
               count(*) FILTER (lost) AS lost_metrics
        FROM per_metric GROUP BY pk) USING (pk)
    WHERE conflicting_metrics > 0 OR lost_metrics > 0"""

ARRIVAL_LATENESS = f"""
    SELECT timestamp::DATE AS ingestion_date, site, count(*) AS readings,
           count(*) FILTER (lag < 0) AS ahead, count(*) FILTER (lag > 3600) AS late,
           quantile_cont(lag, 0.5) AS median_lag, quantile_cont(lag, 0.99) AS p99_lag,
           count(*) FILTER (is_anomaly AND event_date < timestamp::DATE) AS missed_anomalies
    FROM (
        SELECT *, (epoch_us(timestamp) - epoch_us(event_ts)) / 1e6 AS lag
        FROM {with_anomaly_flag_sql(KEYED_EVENTS)})
    GROUP BY ALL"""

PAYLOAD_FIELD_CENSUS = f"""
    SELECT field, json_type, count(*) AS payloads,
           min(timestamp) AS first_seen, max(timestamp) AS last_seen,
           field IN ('device_id', 'ts', 'metric', 'site') AND json_type = 'string'
               OR field = 'value' AND json_type = 'number' AS expected
    FROM (
        SELECT timestamp, field,
               CASE WHEN kind = 'VARCHAR' THEN 'string'
                    WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
                    ELSE lower(kind) END AS json_type
        FROM (
            SELECT timestamp, unnest(json_keys(object)) AS field,
                   unnest(json_type(object, '$.*')) AS kind
            FROM {PARSED_EVENTS}))
    GROUP BY field, json_type"""

_EPOCH_READINGS = rf"""(
    SELECT * REPLACE ({KEY} AS pk) FROM (
        SELECT * REPLACE (
            make_timestamptz(try_cast(rpad(object ->> 'ts', 16, '0') AS BIGINT)) AS event_ts)
        FROM {PARSED_EVENTS} WHERE regexp_full_match(object ->> 'ts', '\d{{10}}|\d{{13}}')))"""

QUARANTINE_RECOVERY = f"""
    SELECT {FIELDS}, is_anomaly, event_date FROM {first_arrivals_sql(_EPOCH_READINGS, "timestamp")}"""

DEVICE_CLOCK_OFFSETS = f"""
    SELECT device_id, count(*) AS readings,
           median((epoch_us(timestamp) - epoch_us(event_ts)) / 1e6) AS median_lag,
           CASE WHEN median_lag < -60 THEN 'ahead' WHEN median_lag > 60 THEN 'behind'
                ELSE 'ok' END AS clock
    FROM {KEYED_EVENTS} GROUP BY device_id"""

TOPIC_OFFSET_AUDIT = """
    SELECT partition_id, count(*) AS records,
           max(record_offset) - min(record_offset) + 1 - records AS missing_offsets,
           count(*) FILTER (step > 1) AS gaps, coalesce(max(step) - 1, 0) AS longest_gap,
           count(*) FILTER (back > 0) AS steps_back,
           greatest(max(back), 0) / 1e6 AS max_seconds_back
    FROM (
        SELECT *, record_offset - lag(record_offset) OVER w AS step,
               epoch_us(lag(timestamp) OVER w) - epoch_us(timestamp) AS back
        FROM topic_records WINDOW w AS (PARTITION BY partition_id ORDER BY record_offset))
    GROUP BY partition_id"""
