"""Anomaly flagging from a rules table of effective-dated limits per metric and site."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.limits import is_out_of_range

_MIN_EPOCH_MICROS = -(2**63)


def apply_rules(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Set `is_anomaly` using the rule in effect for each reading, and add its `rule_id`.

    Site-specific rules take precedence over global rules. Within each scope, the latest `valid_from`
    applies, with ties broken by the highest ID. Readings with no matching rule are not flagged.
    """
    rule_intervals = _with_validity_intervals(rules)
    site_rules = rule_intervals.where(F.col("site").isNotNull()).select(
        F.struct("*").alias("_local")
    )
    global_rules = rule_intervals.where(F.col("site").isNull()).select(
        F.struct("*").alias("_general")
    )
    rule = F.coalesce("_local", "_general")
    return (
        readings.join(
            site_rules,
            _rule_join_condition("_local") & (F.col("site") == F.col("_local.site")),
            "left",
        )
        .join(global_rules, _rule_join_condition("_general"), "left")
        .withColumn("rule_id", rule["rule_id"])
        .withColumn(
            "is_anomaly", is_out_of_range(F.col("value"), rule["low"], rule["high"])
        )
        .drop("_local", "_general")
    )


def _with_validity_intervals(rules: DataFrame) -> DataFrame:
    """End each rule's validity where the next rule starts, so a join matches at most one rule."""
    version_window = Window.partitionBy("metric", "site").orderBy("since", "rule_id")
    rules_with_start = rules.withColumn("since", _epoch_micros_or_min("valid_from"))
    return rules_with_start.withColumn("until", F.lead("since").over(version_window))


def _rule_join_condition(rule_col: str) -> Column:
    rule = F.col(rule_col)
    event_micros = _epoch_micros_or_min("event_ts")
    not_expired = rule["until"].isNull() | (event_micros < rule["until"])
    return (
        (F.col("metric") == rule["metric"])
        & (event_micros >= rule["since"])
        & not_expired
    )


def _epoch_micros_or_min(ts_col: str) -> Column:
    return F.coalesce(F.unix_micros(ts_col), F.lit(_MIN_EPOCH_MICROS))
