"""Shared definitions for the reference SQL queries, which run on DuckDB in the UTC time zone.

The SQL is deliberately naive, using whole-series windows, pairwise joins and recursive CTEs, so
that it validates the Spark operators with an independent implementation.
"""

AS_OF = "DATE '2024-01-30'"
IS_ANOMALY = """coalesce(
    metric = 'temp_c' AND (value < -10 OR value > 60) OR metric = 'vibration_mm_s' AND value > 25,
    false)"""
HAS_KEY = "device_id IS NOT NULL AND event_ts IS NOT NULL"
KEY = "concat_ws('#', device_id, strftime(event_ts, '%Y-%m-%dT%H:%M:%SZ'))"
FIELDS = "device_id, event_ts, metric, value, site"
SERIES_KEYS = "device_id, metric, site"
SERIES_WINDOW = f"PARTITION BY {SERIES_KEYS} ORDER BY event_ts"
READINGS_WITH_LATE = f"(SELECT {FIELDS} FROM silver_readings UNION ALL SELECT {FIELDS} FROM late_readings)"


def with_anomaly_flag_sql(source: str) -> str:
    """Build a subquery that adds `is_anomaly` and `event_date`."""
    return f"(SELECT *, {IS_ANOMALY} AS is_anomaly, event_ts::DATE AS event_date FROM {source})"


def silver_rows_sql(source: str) -> str:
    """Apply `with_anomaly_flag_sql` after normalizing empty metric and site values to null."""
    null_replacements = "nullif(metric, '') AS metric, nullif(site, '') AS site"
    return with_anomaly_flag_sql(
        f"(SELECT * REPLACE ({null_replacements}) FROM {source})"
    )


def points_sql(source: str) -> str:
    """Build a subquery that keeps the minimum finite value per series and timestamp."""
    return f"""(
        SELECT {SERIES_KEYS}, event_ts, min(value) AS value
        FROM {source} WHERE {HAS_KEY} AND isfinite(value) GROUP BY ALL)"""


def kpis_sql(source: str) -> str:
    """Build the Gold aggregates query over the output of `with_anomaly_flag_sql`."""
    return f"""
        SELECT event_date, site, metric, count(*) AS readings, count(DISTINCT device_id) AS devices,
               min(value) FILTER (isfinite(value)) AS min_value,
               max(value) FILTER (isfinite(value)) AS max_value,
               avg(value) FILTER (isfinite(value)) AS avg_value,
               stddev_samp(value) FILTER (isfinite(value)) AS std_value,
               count(*) FILTER (is_anomaly) AS anomalies, anomalies / readings AS anomaly_rate
        FROM {source} GROUP BY event_date, site, metric"""


def features_sql(source: str) -> str:
    """Build the rolling features query. The EMA is computed row by row in a recursive CTE."""
    return f"""
        WITH RECURSIVE numbered AS MATERIALIZED (
            SELECT *, dense_rank() OVER (ORDER BY {SERIES_KEYS}) AS series,
                   row_number() OVER ({SERIES_WINDOW}) AS n
            FROM {points_sql(source)}),
        averages AS (
            SELECT series, n, value AS ema FROM numbered WHERE n = 1
            UNION ALL
            SELECT p.series, p.n, 0.25 * p.value + 0.75 * a.ema
            FROM averages a JOIN numbered p ON p.series = a.series AND p.n = a.n + 1)
        SELECT {SERIES_KEYS}, event_ts, value, event_ts::DATE AS event_date,
               avg(value) OVER (w ROWS 9 PRECEDING) AS rolling_mean,
               stddev_samp(value) OVER (w ROWS 9 PRECEDING) AS rolling_std, ema,
               value - lag(value, 1) OVER w AS delta_1,
               value - lag(value, 2) OVER w AS delta_2,
               value - lag(value, 3) OVER w AS delta_3
        FROM numbered JOIN averages USING (series, n) WINDOW w AS ({SERIES_WINDOW})"""


def _expected_path_length_sql(size: str) -> str:
    return f"""CASE WHEN {size} <= 2 THEN {size} - 1
        ELSE 2 * (ln({size} - 1) + 0.5772156649) - 2 * ({size} - 1) / {size} END"""


def scores_sql(source: str) -> str:
    """Build a subquery of finite rows with the saved model's codes, `score` and `is_hit`."""
    return f"""(
        WITH RECURSIVE encoded AS MATERIALIZED (
            SELECT r.*, coalesce(m.code, -1) AS metric_id, coalesce(s.code, -1) AS site_id
            FROM {source} r
            LEFT JOIN model_codes m ON m.column_name = 'metric' AND m.category = r.metric
            LEFT JOIN model_codes s ON s.column_name = 'site' AND s.category = r.site
            WHERE isfinite(r.value)),
        walk AS (
            SELECT *, unnest((SELECT list(DISTINCT tree_id) FROM model_nodes)) AS tree_id,
                   1::BIGINT AS node_pos, 0 AS steps
            FROM (SELECT DISTINCT value, metric_id, site_id FROM encoded)
            UNION ALL
            SELECT value, metric_id, site_id, tree_id,
                   2 * node_pos + if([value, metric_id, site_id][feature + 1] < split, 0, 1),
                   steps + 1
            FROM walk JOIN model_nodes USING (tree_id, node_pos)
            WHERE feature IS NOT NULL AND split IS NOT NULL),
        scores AS (
            SELECT value, metric_id, site_id,
                   pow(2, -avg(steps + {_expected_path_length_sql("size")})
                          / (SELECT {_expected_path_length_sql("sample_size")} FROM model_meta)) AS score
            FROM walk JOIN model_nodes USING (tree_id, node_pos)
            WHERE feature IS NULL OR split IS NULL GROUP BY value, metric_id, site_id)
        SELECT encoded.*, round(score, 12) AS score,
               (SELECT threshold FROM model_meta) AS threshold,
               score > (SELECT m.threshold FROM model_meta m) AS is_hit
        FROM encoded JOIN scores USING (value, metric_id, site_id))"""


def parse_readings_sql(source: str) -> str:
    """Build a subquery that parses the JSON payload into `object`, the reading columns and `pk`."""
    return rf"""(
        SELECT *, {KEY} AS pk FROM (
            SELECT *, object ->> 'device_id' AS device_id,
                   CASE WHEN regexp_full_match(
                            object ->> 'ts',
                            '\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?')
                        THEN coalesce(
                            try_cast((object ->> 'ts') || 'Z' AS TIMESTAMPTZ),
                            try_cast(object ->> 'ts' AS TIMESTAMPTZ)) END AS event_ts,
                   object ->> 'metric' AS metric,
                   CASE WHEN json_type(object, 'value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                        THEN (object ->> 'value')::DOUBLE END AS value,
                   object ->> 'site' AS site
            FROM (
                SELECT *, CASE WHEN json_valid(json) AND regexp_matches(json, '^\s*\{{')
                               THEN json END AS object
                FROM {source})))"""


def first_arrivals_sql(source: str, arrival_order: str) -> str:
    """Deduplicate `parse_readings_sql` output, keeping the first arrival per key and metric."""
    return f"""(
        SELECT * FROM {silver_rows_sql(source)} WHERE {HAS_KEY}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY pk, metric ORDER BY {arrival_order}, event_ts, value, site))"""


SILVER = with_anomaly_flag_sql("silver_readings")
POINTS = points_sql("silver_readings")
SCORED = scores_sql(SILVER)
PARSED_EVENTS = parse_readings_sql("bronze_events")
KEYED_EVENTS = f"(SELECT * FROM {PARSED_EVENTS} WHERE {HAS_KEY})"
# Payloads that are not valid UTF-8 are treated as ASCII, with non-ASCII bytes replaced by U+FFFD.
DECODED_TOPIC = r"""(
    SELECT partition_id, record_offset, date_trunc('millisecond', timestamp) AS timestamp,
           coalesce(
               try(decode(value)),
               decode(regexp_replace(value::VARCHAR, '\\x[89A-F].', '\\xEF\\xBF\\xBD', 'g')::BLOB)
           ) AS json
    FROM topic_records)"""
