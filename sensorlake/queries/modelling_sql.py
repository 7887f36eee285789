"""DuckDB reference SQL for the `modelling` queries that use no random sampling."""

from sensorlake.queries.shared_sql import FIELDS, SCORED

SCORE_READINGS = f"SELECT {FIELDS}, metric_id, site_id, score, is_hit FROM {SCORED}"

SCORE_CUTOFF = f"""
    WITH scores AS MATERIALIZED (SELECT score FROM {SCORED})
    SELECT *, (SELECT count(*) FROM scores WHERE score > cutoff + 1e-14) AS hits
    FROM (
        SELECT unnest([0.01, 0.05, 0.1]::DOUBLE[]) AS contamination, count(*) AS scored,
               unnest(quantile_cont(score, [0.99, 0.95, 0.9])) AS cutoff
        FROM scores)"""

RULE_MODEL_AGREEMENT = f"""
    SELECT site, metric, count(*) FILTER (is_anomaly AND is_hit) AS rule_and_model,
           count(*) FILTER (is_anomaly AND NOT is_hit) AS rule_only,
           count(*) FILTER (NOT is_anomaly AND is_hit) AS model_only,
           count(*) FILTER (NOT is_anomaly AND NOT is_hit) AS neither,
           rule_and_model / nullif(rule_and_model + rule_only, 0) AS model_recall,
           rule_and_model / nullif(rule_and_model + model_only, 0) AS model_precision
    FROM {SCORED} GROUP BY site, metric"""

MODEL_CODE_COVERAGE = """
    WITH fresh AS (
        SELECT column_name, category, count(*) AS readings,
               if(category IS NULL, -1,
                  row_number() OVER (PARTITION BY column_name ORDER BY category) - 1) AS code
        FROM (
            SELECT unnest(['metric', 'site']) AS column_name, unnest([metric, site]) AS category
            FROM silver_readings WHERE isfinite(value))
        GROUP BY column_name, category)
    SELECT coalesce(f.column_name, s.column_name) AS column_name,
           coalesce(f.category, s.category) AS category, coalesce(readings, 0) AS readings,
           f.code::INTEGER AS fresh_code, s.code AS stored_code
    FROM fresh f
    FULL JOIN model_codes s ON f.column_name = s.column_name AND f.category = s.category"""

MODEL_RANKING_QUALITY = f"""
    SELECT site, metric, count(*) FILTER (is_anomaly) AS flagged, count(*) - flagged AS unflagged,
           (sum(place) FILTER (is_anomaly) - flagged * (flagged + 1) / 2)
               / nullif(flagged * unflagged, 0) AS auc
    FROM (
        SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS place
        FROM {SCORED} WINDOW w AS (PARTITION BY site, metric ORDER BY score))
    GROUP BY site, metric"""

MODEL_VERDICT_RANGES = f"""
    SELECT site, metric, min(value) AS low, max(value) AS high, is_hit, count(*) AS readings,
           max(score) AS max_score
    FROM (
        SELECT *, dense_rank() OVER (PARTITION BY site, metric ORDER BY value)
                  - dense_rank() OVER (PARTITION BY site, metric, is_hit ORDER BY value) AS run
        FROM {SCORED})
    GROUP BY site, metric, is_hit, run"""
