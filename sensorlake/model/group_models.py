"""One isolation forest per site and metric, so each group is scored against its own baseline.

Forests stay in a DataFrame and are cogrouped with their rows, so any number of them is supported.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.model.encoding import drop_missing_values
from sensorlake.model.training import DEFAULT_FOREST, ForestSpec, grow_trees
from sensorlake.model.trees import Forest
from sensorlake.primitives.groups import max_group_rows
from sensorlake.primitives.quantiles import WEIGHT, histogram
from sensorlake.primitives.sampling import draw_samples
from sensorlake.primitives.scratch import materialize

GROUP_KEY = ["site", "metric"]


@dataclass(frozen=True)
class GroupModels:
    """The tree nodes and score `threshold` for each site and metric."""

    nodes: DataFrame
    thresholds: DataFrame

    def score(self, counts: DataFrame) -> DataFrame:
        """Add `score`, `threshold` and `is_outlier` to `value_counts` rows that have a model."""
        return self.mark_outliers(score_values(counts, self.nodes))

    def mark_outliers(self, scored: DataFrame) -> DataFrame:
        """Add `threshold` and `is_outlier` to rows that are already scored."""
        with_threshold = scored.join(self.thresholds, GROUP_KEY)
        return with_threshold.withColumn(
            "is_outlier", F.col("score") > F.col("threshold")
        )


def value_counts(readings: DataFrame) -> DataFrame:
    """Count occurrences of each finite value per non-null site and metric, as `weight`."""
    return histogram(
        drop_missing_values(readings).dropna(subset=GROUP_KEY), *GROUP_KEY, "value"
    )


def fit_group_forests(
    counts: DataFrame, spec: ForestSpec = DEFAULT_FOREST
) -> DataFrame:
    """Fit a forest on `value` for each group in `value_counts` and return the nodes.

    Groups with fewer than `spec.sample_size` readings are skipped.
    """
    sizes = counts.groupBy(GROUP_KEY).agg(F.sum(WEIGHT).alias("rows"))
    eligible = counts.join(
        sizes.where(F.col("rows") >= spec.sample_size), GROUP_KEY, "left_semi"
    )
    samples = draw_samples(
        eligible, spec.sample_size, spec.seed, spec.trees, GROUP_KEY, WEIGHT
    )
    return materialize(grow_trees(samples, ["value"], spec.seed, GROUP_KEY))


def score_values(counts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add a `score` to each value using its group's forest.

    Groups with many distinct values are salted, and the forest is replicated to each bucket.
    """
    salted_key = [*GROUP_KEY, "part"]
    max_rows = max_group_rows(counts.sparkSession)
    bucket_counts = materialize(
        counts.groupBy(GROUP_KEY).agg(F.ceil(F.count("*") / max_rows).alias("parts"))
    )
    values = counts.join(bucket_counts, GROUP_KEY).select(
        *counts.columns, F.pmod(F.xxhash64("value"), "parts").alias("part")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    replicated_nodes = nodes.join(bucket_counts, GROUP_KEY).select(
        *nodes.columns, all_salts
    )
    schema = schemas.struct(values.schema, score=schemas.DOUBLE)
    cogrouped = values.groupBy(salted_key).cogroup(replicated_nodes.groupBy(salted_key))
    return cogrouped.applyInArrow(_score_partition, schema).drop("part")


def _score_partition(values: pa.Table, nodes: pa.Table) -> pa.Table:
    if not nodes.num_rows or not values.num_rows:
        return values.slice(0, 0).append_column("score", pa.array([], pa.float64()))
    sample_size = nodes["size"].to_numpy().max()
    scores = Forest(nodes, sample_size).score([values["value"].to_numpy()])
    return values.append_column("score", pa.array(scores))
