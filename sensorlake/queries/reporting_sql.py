"""DuckDB reference SQL for the `reporting` queries."""

from sensorlake.queries.shared_sql import (
    AS_OF,
    FIELDS,
    HAS_KEY,
    POINTS,
    SCORED,
    SERIES_KEYS,
    SILVER,
    silver_rows_sql,
    with_anomaly_flag_sql,
    kpis_sql,
    scores_sql,
)

_LATEST_POINTS = f"""(
    SELECT * FROM {with_anomaly_flag_sql(POINTS)} WHERE event_date <= {AS_OF}
    QUALIFY event_date = max(event_date) OVER ())"""

GOLD_AGGREGATES_BUILD = kpis_sql(SILVER)

GOLD_ANOMALIES_BUILD = f"""
    SELECT {FIELDS}, is_anomaly, event_date, score, threshold FROM {SCORED} WHERE is_hit"""

GOLD_HOURLY_DEVICE_KPIS = f"""
    SELECT {SERIES_KEYS}, date_trunc('hour', event_ts) AS hour_start, count(*) AS readings,
           count(*) FILTER (is_anomaly) AS anomalies,
           min(value) FILTER (isfinite(value)) AS min_value,
           max(value) FILTER (isfinite(value)) AS max_value,
           avg(value) FILTER (isfinite(value)) AS avg_value,
           first(value ORDER BY event_ts DESC, value) FILTER (isfinite(value)) AS last_value
    FROM {SILVER} WHERE {HAS_KEY} GROUP BY ALL"""

GOLD_KPI_ROLLUP = f"""
    SELECT event_date, site, metric, grouping(event_date) = 1 AS all_dates,
           grouping(site) = 1 AS all_sites, grouping(metric) = 1 AS all_metrics,
           count(*) AS readings, count(*) FILTER (is_anomaly) AS anomalies,
           anomalies / readings AS anomaly_rate, count(DISTINCT device_id) AS devices,
           count(DISTINCT device_id) FILTER (is_anomaly) AS anomalous_devices
    FROM {SILVER} GROUP BY CUBE (event_date, site, metric) HAVING count(*) > 0"""

TOP_ANOMALOUS_DEVICES = f"""
    SELECT event_date, site,
           (row_number() OVER (PARTITION BY event_date, site ORDER BY anomalies DESC, device_id)
           )::INTEGER AS place,
           device_id, anomalies, readings
    FROM (
        SELECT event_date, site, device_id, count(*) FILTER (is_anomaly) AS anomalies,
               count(*) AS readings
        FROM {SILVER} WHERE {HAS_KEY} GROUP BY ALL)
    WHERE anomalies > 0 QUALIFY place <= 5"""

SITE_WIDE_INCIDENTS = f"""
    WITH bad_hours AS (
        SELECT site, date_trunc('hour', event_ts) AS hour,
               list(DISTINCT device_id) FILTER (is_anomaly) AS affected,
               len(affected) / count(DISTINCT device_id) AS share
        FROM {SILVER} WHERE {HAS_KEY} AND site IS NOT NULL
        GROUP BY site, hour HAVING len(affected) >= 2 AND share >= 0.25)
    SELECT site, min(hour) AS start_ts, max(hour) + INTERVAL 1 HOUR AS end_ts,
           list_unique(flatten(list(affected)))::BIGINT AS devices, max(share) AS peak_share
    FROM (
        SELECT *, epoch(hour) / 3600 - row_number() OVER (PARTITION BY site ORDER BY hour) AS run
        FROM bad_hours)
    GROUP BY site, run"""

DAILY_RULE_MONITOR = f"""
    SELECT {AS_OF} AS as_of, count(*) AS anomalies,
           printf('Detected %d anomalies in Silver today.', nullif(anomalies, 0)) AS message
    FROM {SILVER} WHERE is_anomaly AND event_date = {AS_OF}"""

MODEL_MONITOR = f"""
    SELECT event_date, count(*) AS scored, count(*) FILTER (is_hit) AS hits,
           count(DISTINCT device_id) FILTER (is_hit) AS devices,
           max(score) FILTER (is_hit) AS max_score,
           printf('The model found %d anomalies on %s.', nullif(hits, 0), event_date::VARCHAR)
               AS message
    FROM {scores_sql(_LATEST_POINTS)} GROUP BY event_date"""

SILVER_SQL_ANOMALY_LIST = f"""
    SELECT {FIELDS}, event_date FROM {silver_rows_sql("silver_readings")}
    WHERE is_anomaly AND event_date BETWEEN DATE '2024-01-28' AND {AS_OF}"""

LAKE_TABLES_REGISTER = f"""
    SELECT table_name, event_date, count(*) AS row_count
    FROM (
        SELECT 'silver' AS table_name, event_date FROM {SILVER}
        UNION ALL SELECT 'features', event_ts::DATE FROM {POINTS}
        UNION ALL SELECT 'gold_aggregates', event_date FROM ({GOLD_AGGREGATES_BUILD})
        UNION ALL SELECT 'gold_anomalies', event_date FROM ({GOLD_ANOMALIES_BUILD}))
    GROUP BY ALL"""
