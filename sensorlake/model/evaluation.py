"""Evaluate a deployed model on current readings and compare it with a candidate model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.limits import is_flagged
from sensorlake.model.encoding import CATEGORIES, category_counts, drop_missing_values
from sensorlake.model.scoring import Model
from sensorlake.model.training import score_histogram
from sensorlake.operators.ingest import READING_COLUMNS
from sensorlake.primitives.groups import Groups, apply_per_group
from sensorlake.primitives.quantiles import (
    WEIGHT,
    exact_quantiles,
    histogram,
    weighted_count_if,
)
from sensorlake.primitives.relational import alias_columns, union_all
from sensorlake.primitives.runs import find_runs
from sensorlake.primitives.scratch import materialize

_GROUP_KEY = ["site", "metric"]


def weighted_scores(readings: DataFrame, model: Model) -> DataFrame:
    """Score each distinct (value, metric, site) once, with its row count as `weight`."""
    grouped = drop_missing_values(readings).groupBy("value", *CATEGORIES)
    return model.score(grouped.agg(F.count("*").alias(WEIGHT)))


def score_cutoffs(
    readings: DataFrame,
    model: Model,
    contaminations: Sequence[float] = (0.01, 0.05, 0.1),
) -> DataFrame:
    """Compute the exact score cutoff and resulting hit count for each contamination rate."""
    rates = {f"cutoff_{index}": rate for index, rate in enumerate(contaminations)}
    scores = score_histogram(weighted_scores(readings, model))
    quantiles = {name: 1 - rate for name, rate in rates.items()}
    cutoffs = exact_quantiles(scores, [], "score", quantiles, scored=F.sum(WEIGHT))
    # The global aggregation returns a row of nulls even when no readings were scored.
    rows = [
        F.struct(
            F.lit(rate).alias("contamination"),
            F.zeroifnull(F.max("scored")).alias("scored"),
            F.max(name).alias("cutoff"),
            F.zeroifnull(F.max(f"{name}_exceeded")).alias("hits"),
        )
        for name, rate in rates.items()
    ]
    return cutoffs.agg(F.array(rows).alias("rows")).select(F.inline("rows"))


def daily_score_cutoffs(
    silver: DataFrame, model: Model, contamination: float = 0.05, accuracy: int = 5_000
) -> DataFrame:
    """Compute the hit count and approximate score cutoff for each event date.

    The cutoff would flag a `contamination` fraction of the readings, to within 1/`accuracy`.
    """
    return (
        model.score(silver)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("scored"),
            F.count_if("is_hit").alias("hits"),
            F.percentile_approx("score", 1 - contamination, accuracy).alias("cutoff"),
        )
    )


def rule_agreement(readings: DataFrame, model: Model) -> DataFrame:
    """Compute the model's confusion matrix, recall and precision per site and metric.

    Rule flags are treated as the ground truth.
    """
    rule, hit = is_flagged(), F.col("is_hit")
    counts = {
        "rule_and_model": weighted_count_if(rule & hit),
        "rule_only": weighted_count_if(rule & ~hit),
        "model_only": weighted_count_if(~rule & hit),
        "neither": weighted_count_if(~rule & ~hit),
    }
    ratios = {
        "model_recall": F.try_divide(counts["rule_and_model"], weighted_count_if(rule)),
        "model_precision": F.try_divide(
            counts["rule_and_model"], weighted_count_if(hit)
        ),
    }
    return (
        weighted_scores(readings, model)
        .groupBy("site", "metric")
        .agg(*alias_columns(counts | ratios))
    )


def roc_auc_by_group(readings: DataFrame, model: Model) -> DataFrame:
    """Compute the exact ROC AUC per site and metric, using rule flags as labels.

    AUC is the probability that a flagged reading scores higher than an unflagged one, with ties
    counting as half. Unlike `rule_agreement`, it distinguishes a poor model from a poorly chosen
    threshold.
    """
    counts = histogram(
        weighted_scores(readings, model),
        *_GROUP_KEY,
        # Round to preserve ties: summation order can make equal path lengths differ slightly.
        F.round("score", 12).alias("score"),
        flagged=weighted_count_if(is_flagged()),
        unflagged=weighted_count_if(~is_flagged()),
    )

    def compute_auc(scores: Groups) -> DataFrame:
        ranked = scores.with_running(through=(F.sum, F.col("unflagged"))).rows
        u_statistic = F.sum(
            F.col("flagged") * (F.col("through") - F.col("unflagged") / 2)
        )
        flagged = F.sum("flagged")
        unflagged = F.sum("unflagged")
        auc = F.try_divide(u_statistic, flagged.cast("double") * unflagged)
        return ranked.groupBy(_GROUP_KEY).agg(
            *alias_columns({"flagged": flagged, "unflagged": unflagged, "auc": auc})
        )

    return apply_per_group(counts, _GROUP_KEY, "score", compute_auc)


def prediction_ranges(readings: DataFrame, model: Model) -> DataFrame:
    """Find contiguous ranges of observed values with the same prediction, per site and metric."""
    counts = materialize(weighted_scores(readings, model))

    def compute_ranges(values: Groups) -> DataFrame:
        ranges = find_runs(
            values,
            F.col("is_hit"),
            is_hit=F.max("is_hit"),
            readings=F.sum(WEIGHT),
            max_score=F.max("score"),
        )
        bounds = F.col("start").alias("low"), F.col("end").alias("high")
        return ranges.select(*_GROUP_KEY, *bounds, "is_hit", "readings", "max_score")

    return apply_per_group(counts, _GROUP_KEY, "value", compute_ranges)


def code_coverage(readings: DataFrame, codes: DataFrame) -> DataFrame:
    """Compare recomputed category codes with a model's stored codes to find unseen categories."""
    fresh = category_counts(drop_missing_values(readings)).withColumnRenamed(
        "code", "fresh_code"
    )
    return (
        union_all([fresh, codes.withColumnRenamed("code", "stored_code")])
        .where(F.col("column_name").isin(*CATEGORIES))
        .groupBy("column_name", "category")
        .agg(
            F.zeroifnull(F.max("readings")).alias("readings"),
            F.max("fresh_code").alias("fresh_code"),
            F.max("stored_code").alias("stored_code"),
        )
    )


def compare_models(readings: DataFrame, stored: Model, candidate: Model) -> DataFrame:
    """Score valid readings with both models, each using its own category codes."""
    baseline = stored.score(readings).select(
        *READING_COLUMNS,
        F.col("score").alias("stored_score"),
        F.col("is_hit").alias("stored_hit"),
    )
    return candidate.score(baseline).select(
        *baseline.columns,
        F.col("score").alias("new_score"),
        F.lit(candidate.threshold).alias("new_threshold"),
        F.col("is_hit").alias("new_hit"),
    )
