"""DuckDB reference SQL for the `upkeep` queries."""

from sensorlake.queries.shared_sql import (
    AS_OF,
    FIELDS,
    HAS_KEY,
    KEY,
    SILVER,
    READINGS_WITH_LATE,
    silver_rows_sql,
    features_sql,
    first_arrivals_sql,
    with_anomaly_flag_sql,
    kpis_sql,
    parse_readings_sql,
)

_STORED_SILVER = silver_rows_sql("silver_readings")


def _daily_alerts_sql(source: str) -> str:
    return f"""
        SELECT 'daily' AS kind, event_date::VARCHAR AS scope, count(*) AS anomalies,
               'IoT Anomaly Detected' AS subject,
               printf('Detected %d anomalies in Silver today.', anomalies) AS message
        FROM {with_anomaly_flag_sql(source)} WHERE is_anomaly AND event_date IS NOT NULL GROUP BY event_date"""


SILVER_BACKFILL = f"""
    SELECT {FIELDS}, is_anomaly, event_date
    FROM {first_arrivals_sql(parse_readings_sql("bronze_events"), "batch_id")}"""

SILVER_MERGE_LATE = f"""
    SELECT {FIELDS}, is_anomaly, event_date FROM {_STORED_SILVER}
    UNION ALL
    SELECT {FIELDS}, is_anomaly, event_date FROM {silver_rows_sql("late_readings")} late
    WHERE {HAS_KEY} AND NOT EXISTS (
        SELECT 1 FROM {_STORED_SILVER} old
        WHERE old.device_id = late.device_id AND old.metric IS NOT DISTINCT FROM late.metric
          AND date_trunc('second', old.event_ts) = date_trunc('second', late.event_ts))
    QUALIFY 1 = row_number() OVER (
        PARTITION BY device_id, date_trunc('second', event_ts), metric
        ORDER BY arrived_at, event_ts, value, site)"""

SILVER_REFLAG = f"""
    SELECT * FROM (
        SELECT device_id, event_ts, r.metric, value, r.site, rule_id, r.is_anomaly AS was_anomaly,
               coalesce(value < low OR value > high, false) AS is_anomaly
        FROM (SELECT *, row_number() OVER () AS line FROM {_STORED_SILVER}) r
        LEFT JOIN threshold_rules t
               ON t.metric = r.metric AND (t.site IS NULL OR t.site = r.site)
              AND (valid_from IS NULL OR valid_from <= event_ts)
        QUALIFY 1 = row_number() OVER (
            PARTITION BY line ORDER BY t.site IS NULL, valid_from DESC NULLS LAST, rule_id DESC))
    WHERE was_anomaly <> is_anomaly"""

# File counts depend on how the rows were written, so this query covers only the other columns.
SILVER_PARTITION_CONTENTS = f"""
    SELECT metric, site, event_date, count(*) AS readings, count(DISTINCT device_id) AS devices,
           sum(value) FILTER (isfinite(value)) AS value_sum
    FROM {_STORED_SILVER} GROUP BY ALL"""

LEDGER_REPAIR = rf"""
    SELECT nullif(
               regexp_extract(coalesce(s.pk, l.pk), '#(\d{{4}}-\d\d-\d\d)T\d\d:\d\d:\d\dZ$', 1), ''
           ) AS key_date,
           count(*) FILTER (s.pk = l.pk) AS matched, count(*) FILTER (l.pk IS NULL) AS added,
           count(*) FILTER (s.pk IS NULL) AS ledger_only
    FROM (SELECT DISTINCT {KEY} AS pk FROM silver_readings WHERE {HAS_KEY}) s
    FULL JOIN dedup_ledger l ON s.pk = l.pk
    GROUP BY key_date"""

SILVER_RETENTION_RUN = f"""
    WITH hours AS (
        SELECT [event_date::VARCHAR, site, metric] AS place,
               count(DISTINCT (device_id, date_trunc('hour', event_ts))) AS hours
        FROM {silver_rows_sql(READINGS_WITH_LATE)} GROUP BY place)
    SELECT event_date, site, metric, if(event_date < {AS_OF}, 0, readings) AS raw_rows,
           if(event_date < {AS_OF}, hours, 0) AS summaries,
           readings, devices, min_value, max_value, avg_value, std_value, anomalies
    FROM ({kpis_sql(silver_rows_sql(READINGS_WITH_LATE))})
    JOIN hours ON place = [event_date::VARCHAR, site, metric]"""

GOLD_REFRESH_LATE = f"""
    SELECT *, EXISTS (
        SELECT 1 FROM late_readings WHERE event_ts::DATE IS NOT DISTINCT FROM event_date
    ) AS refreshed
    FROM ({kpis_sql(with_anomaly_flag_sql(READINGS_WITH_LATE))})"""

FEATURE_REFRESH_LATE = features_sql(READINGS_WITH_LATE)

DAILY_ALERTS_BACKFILL = (
    f"SELECT * EXCLUDE (subject) FROM ({_daily_alerts_sql(READINGS_WITH_LATE)})"
)

LATE_DELIVERY_RUN = kpis_sql(f"({SILVER_MERGE_LATE})")

ALERT_NOTIFICATIONS = f"{_daily_alerts_sql('silver_readings')} UNION {_daily_alerts_sql(READINGS_WITH_LATE)}"

UNION_READING_SETS = "FROM silver_readings UNION ALL BY NAME FROM late_readings"

SILVER_QUALITY_PROFILE = f"""
    SELECT event_date, count(*) AS readings,
           readings - count(device_id) AS null_device, readings - count(metric) AS null_metric,
           readings - count(site) AS null_site, readings - count(value) AS null_value,
           count(*) FILTER (NOT isfinite(value)) AS non_finite,
           readings - count(DISTINCT ({FIELDS})) AS surplus_rows,
           readings - count(DISTINCT (device_id, metric, date_trunc('second', event_ts)))
               AS surplus_keys
    FROM {SILVER} GROUP BY event_date"""
