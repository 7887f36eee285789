"""DuckDB reference SQL for the `signals` queries."""

from sensorlake.queries.shared_sql import (
    AS_OF,
    IS_ANOMALY,
    HAS_KEY,
    SERIES_WINDOW,
    POINTS,
    SERIES_KEYS,
    SILVER,
    features_sql,
)

_POINT_COLUMNS = f"{SERIES_KEYS}, event_ts, value"


def _runs_sql(state_expr: str) -> str:
    """Build a gaps-and-islands subquery that adds `state`, a per-state `run` ID and `next_ts`."""
    return f"""(
        SELECT *, lead(event_ts) OVER ({SERIES_WINDOW}) AS next_ts,
               row_number() OVER ({SERIES_WINDOW})
               - row_number() OVER (PARTITION BY {SERIES_KEYS}, state ORDER BY event_ts) AS run
        FROM (SELECT *, {state_expr} AS state FROM {POINTS}))"""


FEATURE_TABLE_BUILD = features_sql("silver_readings")

TRAILING_HOUR_FEATURES = f"""
    SELECT {_POINT_COLUMNS}, count(*) OVER frame AS hour_points, avg(value) OVER frame AS hour_mean,
           min(value) OVER frame AS hour_min, max(value) OVER frame AS hour_max,
           (value - lag(value) OVER w) / ((us - lag(us) OVER w) / 6e7) AS rate_per_minute
    FROM (SELECT *, epoch_us(event_ts) AS us FROM {POINTS})
    WINDOW w AS ({SERIES_WINDOW}),
           frame AS (PARTITION BY {SERIES_KEYS} ORDER BY us RANGE 3599999999 PRECEDING)"""

RESAMPLE_SERIES = f"""
    SELECT {SERIES_KEYS}, event_ts AS grid_ts, value, false AS interpolated
    FROM {POINTS} WHERE event_ts = time_bucket(INTERVAL 15 MINUTE, event_ts)
    UNION ALL
    SELECT {SERIES_KEYS}, grid_ts,
           value + (next_value - value) * (epoch_us(grid_ts) - epoch_us(event_ts))
                                        / (epoch_us(next_ts) - epoch_us(event_ts)),
           true
    FROM (
        SELECT *, unnest(range(
                   time_bucket(INTERVAL 15 MINUTE, event_ts) + INTERVAL 15 MINUTE,
                   next_ts, INTERVAL 15 MINUTE)) AS grid_ts
        FROM (
            SELECT *, lead(event_ts) OVER w AS next_ts, lead(value) OVER w AS next_value
            FROM {POINTS} WINDOW w AS ({SERIES_WINDOW})
            QUALIFY next_ts <= event_ts + INTERVAL 2 HOUR))"""

ALIGN_VIBRATION_TEMPERATURE = f"""
    WITH points AS MATERIALIZED {POINTS}
    SELECT v.device_id, v.site, v.event_ts, v.value AS vibration,
           max(t.event_ts) AS temp_ts, arg_max(t.value, t.event_ts) AS temperature
    FROM (FROM points WHERE metric = 'vibration_mm_s') v
    LEFT JOIN (FROM points WHERE metric = 'temp_c') t
           ON t.device_id = v.device_id AND t.site IS NOT DISTINCT FROM v.site
          AND epoch_us(v.event_ts) - epoch_us(t.event_ts) BETWEEN 0 AND 1800000000
    GROUP BY ALL"""

REPORTING_GAPS = f"""
    SELECT device_id, gap_start, gap_end, gap / 1e6 AS gap_seconds, usual / 1e6 AS usual_seconds
    FROM (
        SELECT *, median(gap::DOUBLE) OVER (PARTITION BY device_id) AS usual
        FROM (
            SELECT device_id, event_ts AS gap_end,
                   lag(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts) AS gap_start,
                   epoch_us(gap_end) - epoch_us(gap_start) AS gap
            FROM (SELECT DISTINCT device_id, event_ts FROM silver_readings WHERE {HAS_KEY})))
    WHERE gap > 600e6 AND gap > 5 * usual"""

_HOLD_DURATIONS = f"""(
    SELECT *, least(epoch_us(until), epoch_us(event_date + 1))
              - greatest(epoch_us(event_ts), epoch_us(event_date)) AS held
    FROM (
        SELECT *, unnest([event_ts::DATE, event_ts::DATE + 1]) AS event_date
        FROM (
            SELECT *,
                   least(lead(event_ts) OVER ({SERIES_WINDOW}), event_ts + INTERVAL 1 HOUR) AS until
            FROM {POINTS}))
    WHERE held > 0)"""

TIME_OUT_OF_RANGE = f"""
    SELECT {SERIES_KEYS}, event_date, sum(held) / 1e6 AS covered_seconds,
           sum(if({IS_ANOMALY}, held, 0)) / 1e6 AS out_seconds,
           sum(held * value) / sum(held) AS weighted_mean
    FROM {_HOLD_DURATIONS} GROUP BY ALL"""

MEAN_KINETIC_TEMPERATURE = f"""
    SELECT device_id, site, event_date, sum(held * value) / sum(held) AS weighted_mean,
           -10000 / ln(nullif(sum(held * exp(-10000 / (value + 273.15))) / sum(held), 0)) - 273.15
               AS kinetic_mean
    FROM {_HOLD_DURATIONS} WHERE metric = 'temp_c' AND value > -273.15 GROUP BY ALL"""

ANOMALY_EPISODES = f"""
    SELECT {SERIES_KEYS}, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS points,
           min(value) AS min_value, max(value) AS max_value,
           last(next_ts ORDER BY event_ts) AS recovered_ts
    FROM {_runs_sql(IS_ANOMALY)} WHERE state GROUP BY {SERIES_KEYS}, run"""

_ALARM_CLEAR_CONDITION = "metric = 'temp_c' AND value BETWEEN -8 AND 58 OR metric = 'vibration_mm_s' AND value <= 23"
_LAST_ALARM_STATE = f"""last_value(
    CASE WHEN {IS_ANOMALY} THEN true WHEN {_ALARM_CLEAR_CONDITION} THEN false END IGNORE NULLS
) OVER ({SERIES_WINDOW})"""

DEADBAND_ALARMS = f"""
    SELECT {SERIES_KEYS}, min(event_ts) AS raised_ts, last(next_ts ORDER BY event_ts) AS cleared_ts,
           count(*) AS points, count(*) FILTER ({IS_ANOMALY}) AS breaches
    FROM {_runs_sql(_LAST_ALARM_STATE)} WHERE state GROUP BY {SERIES_KEYS}, run"""

DEVICE_SITE_HISTORY = f"""
    SELECT device_id, site, min(event_ts) AS first_seen, max(event_ts) AS last_seen,
           lead(min(event_ts)) OVER (PARTITION BY device_id ORDER BY min(event_ts)) AS left_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_ts)
                  - row_number() OVER (PARTITION BY device_id, site ORDER BY event_ts) AS stay
        FROM (
            SELECT device_id, event_ts, min(site) AS site
            FROM silver_readings WHERE {HAS_KEY} AND site <> '' GROUP BY ALL))
    GROUP BY device_id, site, stay"""

STUCK_SENSOR_RUNS = f"""
    SELECT {SERIES_KEYS}, min(event_ts) AS start_ts, max(event_ts) AS end_ts, state AS value,
           count(*) AS points, bool_or(next_ts IS NULL) AS ongoing
    FROM {_runs_sql("value + 0.0")} GROUP BY {SERIES_KEYS}, state, run HAVING count(*) >= 6"""

ROLLING_ZSCORE_SPIKES = f"""
    SELECT {_POINT_COLUMNS}, avg(value) OVER w AS prior_mean, stddev_samp(value) OVER w AS prior_std,
           (value - prior_mean) / prior_std AS z
    FROM {POINTS} WINDOW w AS ({SERIES_WINDOW} ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER w = 10 AND min(value) OVER w < max(value) OVER w AND abs(z) > 5"""

ROBUST_SERIES_OUTLIERS = f"""
    SELECT *, median(abs(value - median_value)) OVER w AS mad,
           0.6745 * (value - median_value) / mad AS robust_z
    FROM (SELECT *, median(value) OVER (PARTITION BY {SERIES_KEYS}) AS median_value FROM {POINTS})
    WINDOW w AS (PARTITION BY {SERIES_KEYS})
    QUALIFY count(*) OVER w >= 20 AND mad > 0 AND abs(robust_z) > 3.5"""

HOURLY_BASELINE_OUTLIERS = f"""
    SELECT r.device_id, r.event_ts, r.metric, r.value, r.site, baseline_mean, baseline_std,
           (value - baseline_mean) / baseline_std AS z
    FROM {SILVER} r
    JOIN (
        SELECT site, metric, hour(event_ts) AS hour, avg(value) AS baseline_mean,
               stddev_samp(value) AS baseline_std
        FROM {SILVER} WHERE isfinite(value) AND event_date BETWEEN {AS_OF} - 6 AND {AS_OF} - 1
        GROUP BY ALL HAVING count(*) >= 10 AND min(value) < max(value)) b
      ON b.site IS NOT DISTINCT FROM r.site AND b.metric IS NOT DISTINCT FROM r.metric
     AND b.hour = hour(event_ts)
    WHERE isfinite(value) AND event_date = {AS_OF} AND abs(z) > 3"""

SITE_PEER_DEVIATION = f"""
    SELECT {SERIES_KEYS}, count(*) AS hours, avg(deviation) AS mean_deviation,
           max(abs(deviation)) AS max_abs_deviation
    FROM (
        SELECT *, level - avg(level) OVER peers AS deviation
        FROM (
            SELECT {SERIES_KEYS}, date_trunc('hour', event_ts) AS hour, avg(value) AS level
            FROM silver_readings WHERE COLUMNS(*) IS NOT NULL AND isfinite(value) GROUP BY ALL)
        WINDOW peers AS (
            PARTITION BY site, metric, hour
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
        QUALIFY count(*) OVER peers >= 2)
    GROUP BY ALL"""

VALUE_DRIFT_REPORT = f"""
    SELECT site, metric, count(*) FILTER (NOT today) AS baseline_rows,
           count(*) FILTER (today) AS current_rows,
           avg(value) FILTER (NOT today) AS baseline_mean,
           avg(value) FILTER (today) AS current_mean, max(abs(gap)) AS distance
    FROM (
        SELECT *, sum(today::INT) OVER below / sum(today::INT) OVER whole
                  - sum(1 - today::INT) OVER below / sum(1 - today::INT) OVER whole AS gap
        FROM (SELECT *, event_date = {AS_OF} AS today FROM {SILVER})
        WHERE isfinite(value) AND event_date BETWEEN {AS_OF} - 6 AND {AS_OF}
        WINDOW whole AS (PARTITION BY site, metric),
               below AS (PARTITION BY site, metric ORDER BY value))
    GROUP BY site, metric HAVING baseline_rows > 0 AND current_rows > 0"""

CUSUM_SHIFT_ALARMS = f"""
    WITH RECURSIVE scored AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY {SERIES_KEYS}) AS series,
               row_number() OVER ({SERIES_WINDOW}) AS n,
               (value - avg(value) OVER w) / stddev_samp(value) OVER w AS z
        FROM {POINTS} WINDOW w AS (PARTITION BY {SERIES_KEYS})
        QUALIFY count(*) OVER w >= 30 AND min(value) OVER w < max(value) OVER w),
    sums AS (
        SELECT series, 0::BIGINT AS n, 0e0 AS up, 0e0 AS down FROM scored WHERE n = 1
        UNION ALL
        SELECT p.series, p.n, greatest(0, if(greatest(up, down) > 5, 0, up) + z - 0.5),
               greatest(0, if(greatest(up, down) > 5, 0, down) - z - 0.5)
        FROM sums s JOIN scored p ON p.series = s.series AND p.n = s.n + 1)
    SELECT {_POINT_COLUMNS}, if(up >= down, 'up', 'down') AS direction, greatest(up, down) AS strength
    FROM scored JOIN sums USING (series, n) WHERE strength > 5"""

ALERT_COOLDOWN = f"""
    WITH RECURSIVE flagged AS MATERIALIZED (
        SELECT device_id, event_ts, epoch_us(event_ts) AS us
        FROM {SILVER} WHERE is_anomaly AND {HAS_KEY}),
    alerts AS (
        SELECT device_id, min(us) AS since, 1::BIGINT AS alert_no FROM flagged GROUP BY device_id
        UNION ALL
        SELECT device_id, min(us), alert_no + 1 FROM alerts JOIN flagged USING (device_id)
        WHERE us >= since + 3600000000 GROUP BY device_id, alert_no)
    SELECT device_id, min(event_ts) AS alert_ts, alert_no, count(*) AS anomalies
    FROM alerts JOIN flagged USING (device_id)
    WHERE us >= since AND us < since + 3600000000 GROUP BY device_id, alert_no"""

SIGMA_CLIPPED_LIMITS = """
    WITH RECURSIVE clips AS (
        SELECT site, metric, count(*) AS readings, list(value) AS kept, 0 AS clips
        FROM silver_readings WHERE isfinite(value) GROUP BY site, metric HAVING count(*) >= 30
        UNION ALL
        SELECT site, metric, readings, fewer, clips + 1
        FROM (
            SELECT *, [v FOR v IN kept IF abs(v - mean) <= 3 * std] AS fewer
            FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS std FROM clips))
        WHERE clips < 10 AND list_min(kept) < list_max(kept) AND len(fewer) < len(kept))
    SELECT site, metric, readings, len(c.kept) AS kept, c.clips AS rounds,
           list_avg(c.kept) AS mean_value, list_stddev_samp(c.kept) AS std_value,
           mean_value - 3 * std_value AS low, mean_value + 3 * std_value AS high
    FROM clips c QUALIFY c.clips = max(c.clips) OVER (PARTITION BY site, metric)"""

VIBRATION_OPERATING_MODES = f"""
    WITH RECURSIVE passes AS (
        SELECT device_id, site, list(value) AS vs, 0 AS pass, avg(value) AS idle_level,
               avg(value) AS loaded_level, 0::BIGINT AS loaded_points
        FROM {POINTS} WHERE metric = 'vibration_mm_s' AND value <= 25
        GROUP BY device_id, site HAVING count(*) >= 20
        UNION ALL
        SELECT device_id, site, vs, pass + 1, list_avg([v FOR v IN vs IF v <= edge]),
               list_avg([v FOR v IN vs IF v > edge]), len([v FOR v IN vs IF v > edge])
        FROM (SELECT *, (idle_level + loaded_level) / 2 + 1e-9 AS edge FROM passes)
        WHERE pass < 20)
    SELECT device_id, site, len(vs) AS points, idle_level, loaded_level,
           (idle_level + loaded_level) / 2 AS boundary, loaded_points
    FROM passes WHERE pass = 20 AND loaded_points > 0"""

SERIES_TREND = f"""
    SELECT * EXCLUDE (upper),
           CASE WHEN end_level >= upper THEN 0
                WHEN slope_per_day > 0.01 THEN (upper - end_level) / slope_per_day
           END AS days_to_limit
    FROM (
        SELECT {SERIES_KEYS}, count(*) AS points, regr_slope(value, day) AS slope_per_day,
               regr_intercept(value, day) AS end_level,
               CASE metric WHEN 'temp_c' THEN 60 WHEN 'vibration_mm_s' THEN 25 END AS upper
        FROM (SELECT *, (epoch_us(event_ts) - epoch_us({AS_OF} + 1)) / 86400e6 AS day FROM {POINTS})
        WHERE day >= -7 AND day < 0 GROUP BY {SERIES_KEYS} HAVING count(*) >= 20)"""

# Inputs to the forecasting and clustering models, which the tests refit with NumPy.
FORECAST_EXAMPLES = f"""
    SELECT *, event_ts::DATE AS event_date, lag(value, 1) OVER w AS lag_1,
           lag(value, 2) OVER w AS lag_2, lag(value, 3) OVER w AS lag_3
    FROM {POINTS} WINDOW w AS ({SERIES_WINDOW}) QUALIFY lag_3 IS NOT NULL"""

TEMPERATURE_PROFILES = f"""
    SELECT device_id, site, avg(value) AS mean_value, stddev_samp(value) AS std_value,
           avg(step) AS mean_step
    FROM (SELECT *, abs(value - lag(value) OVER ({SERIES_WINDOW})) AS step FROM {POINTS})
    WHERE metric = 'temp_c' GROUP BY ALL HAVING count(*) >= 20"""
