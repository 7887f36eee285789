"""Model scoring for batch and streaming DataFrames. Scoring requires no shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.values import is_finite
from sensorlake.model.encoding import (
    CODE_COLUMNS,
    get_categorical_columns,
    encode_categories,
)
from sensorlake.model.trees import Forest, LeafMasks, ScoreGrid

# Cap the forest size because every task gets a copy. The default forest has at most 51,100 nodes.
MAX_NODES = 2_000_000


def collect_forest(nodes: DataFrame, sample_size: int) -> Forest:
    """Collect a node table to the driver, validate its size and build a `Forest` for tasks."""
    table = nodes.limit(MAX_NODES + 1).toArrow()
    if not 0 < table.num_rows <= MAX_NODES:
        raise ValueError(f"A forest must have between 1 and {MAX_NODES} nodes")
    return Forest(table, sample_size)


def forest_score(nodes: DataFrame, sample_size: int, features: Sequence[str]) -> Column:
    """Build an anomaly score column with values between 0 and 1. All `features` must be finite."""
    is_categorical = [name in CODE_COLUMNS for name in features]
    scorer = ScoreGrid.if_small(collect_forest(nodes, sample_size), is_categorical)
    if isinstance(scorer, Forest):
        scorer = LeafMasks.if_small(scorer)

    def isolation_score(*columns: pa.Array) -> pa.Array:
        return pa.array(scorer.score([column.to_numpy() for column in columns]))

    # Mark the UDF nondeterministic so Spark does not evaluate it twice when filtering on the score.
    return F.arrow_udf(isolation_score, "double").asNondeterministic()(*features)


@dataclass(frozen=True)
class Model:
    """An isolation forest with the metadata needed to reproduce its training-time encoding."""

    nodes: DataFrame
    codes: DataFrame
    features: tuple[str, ...]
    trees: int
    sample_size: int
    contamination: float
    threshold: float

    @cached_property
    def _score(self) -> Column:
        return forest_score(self.nodes, self.sample_size, self.features)

    def can_score(self) -> Column:
        """Return a predicate that is true when all of a row's numeric features are finite."""
        numeric_features = (name for name in self.features if name not in CODE_COLUMNS)
        return reduce(and_, map(is_finite, numeric_features), F.lit(True))

    def score(self, df: DataFrame) -> DataFrame:
        """Filter to rows with finite features and add category codes, `score` and `is_hit`."""
        df = df.where(self.can_score())
        encoded = encode_categories(
            df, self.codes, get_categorical_columns(self.features)
        )
        scored = encoded.withColumn("score", self._score)
        return scored.withColumn("is_hit", F.col("score") > self.threshold)

    def mark_outliers(self, scored: DataFrame) -> DataFrame:
        """Add `threshold` and `is_outlier` to rows that are already scored."""
        cols = {
            "threshold": F.lit(self.threshold),
            "is_outlier": F.col("score") > self.threshold,
        }
        return scored.withColumns(cols)

    def hits(self, df: DataFrame) -> DataFrame:
        """Return rows that score strictly above the threshold, with `score` and `threshold`."""
        threshold = F.lit(self.threshold).alias("threshold")
        return self.score(df).where("is_hit").select(*df.columns, "score", threshold)
