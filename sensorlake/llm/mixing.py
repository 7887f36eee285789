"""Mix data sources to target weights using hierarchical token budgets.

A token budget is allocated top-down over a hierarchy such as domain, language, source. Each node
splits its budget among its children by weight. A child that cannot fill its share is capped at its
capacity. The shortfall is redistributed to its siblings first, and to other branches only once the
siblings are exhausted. Each leaf then samples its documents in seeded epochs up to its budget.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.steps import salted_join, stored, with_exclusive_prefix_sum
from sensorlake.llm.words import WORD_PATTERN
from sensorlake.primitives.relational import null_safe_join


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy: a column and the weights of its values relative to siblings.

    A weight key is either a column value or a full path such as `("web", "en")`, which takes
    precedence. Null is treated as a regular value. Nodes with weight 0 are never sampled.
    """

    column: str
    weights: Mapping[str | None | tuple[str | None, ...], float] = field(
        default_factory=dict
    )
    default_weight: float = 1.0

    def __post_init__(self):
        if min([self.default_weight, *self.weights.values()]) < 0:
            raise ValueError("Weights cannot be negative")


@dataclass(frozen=True)
class Mixture:
    """Sampling config. The budget is `tokens` if set, else `corpus_share` of the corpus tokens."""

    levels: Sequence[Level]
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    @property
    def path(self) -> list[str]:
        return [level.column for level in self.levels]


def sample_mixture(
    documents: DataFrame, mixture: Mixture, token_count: Column | None = None
) -> DataFrame:
    """Sample documents according to `mixture`, returning one row per sampled document and epoch.

    The output has `doc_id`, the leaf's path columns, `epoch`, `n_tokens` and `tokens_used`.
    `token_count` gives a document's token count and defaults to its word count. Only a leaf's last
    document can be truncated, so that `tokens_used` sums exactly to the leaf's budget.

    Sampling depends on the seed and the ids, not on partitioning. Documents with a null id or no
    tokens are never sampled, and a document longer than an entire budget is truncated. Duplicate
    rows count separately, other columns are ignored, and empty input produces empty output.
    """
    token_count = (
        F.regexp_count("text", F.lit(WORD_PATTERN))
        if token_count is None
        else token_count
    )
    doc_sizes = documents.select(
        "doc_id", *mixture.path, token_count.cast("long").alias("n_tokens")
    )
    doc_sizes = stored(doc_sizes).where(
        F.col("doc_id").isNotNull() & (F.col("n_tokens") > 0)
    )
    leaf_key = F.struct(*mixture.path).alias("_leaf")
    leaves = leaf_budgets(doc_sizes, mixture).select(
        leaf_key,
        F.col("documents").alias("matches"),
        F.expr("budget div supply").alias("_whole_epochs"),
        (F.col("budget") % F.col("supply")).alias("_rest"),
    )
    with_budgets = salted_join(
        doc_sizes.select("*", leaf_key), stored(leaves), ["_leaf"], ["doc_id"]
    )
    # Full epochs include every document, so only the final partial epoch needs sorting.
    ordered_docs = with_budgets.withColumn(
        "_draw", epoch_sort_key(mixture.seed, F.col("_whole_epochs"))
    )
    ordered_docs = with_exclusive_prefix_sum(
        ordered_docs, ["_draw", "doc_id"], F.col("n_tokens"), "_before", ["_leaf"]
    )

    full_epochs = F.col("_whole_epochs")
    remaining_tokens = F.col("_rest") - F.col("_before")
    last_epoch = (
        F.when(remaining_tokens > 0, full_epochs).otherwise(full_epochs - 1).cast("int")
    )
    tokens_used = F.when(
        F.col("epoch") == full_epochs, F.least("n_tokens", remaining_tokens)
    ).otherwise(F.col("n_tokens"))
    return (
        ordered_docs.where(last_epoch >= 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .select(
            "doc_id",
            *mixture.path,
            "epoch",
            "n_tokens",
            tokens_used.alias("tokens_used")
        )
    )


def epoch_sort_key(seed: int, epoch: Column) -> Column:
    """Return the seeded sort key that orders a leaf's documents within an epoch."""
    return F.xxhash64(F.lit(seed), epoch.cast("long"), F.col("doc_id").cast("long"))


def leaf_budgets(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each leaf's `documents` count, token `supply` and `budget` from `n_tokens`."""
    path = mixture.path
    weights = [
        _weight(level, path[: depth + 1]) for depth, level in enumerate(mixture.levels)
    ]
    has_positive_weight = F.least(F.lit(1.0), *weights) > 0
    leaves = stored(
        doc_sizes.groupBy(path)
        .agg(F.count("*").alias("documents"), F.sum("n_tokens").alias("supply"))
        .withColumn(
            "capacity",
            F.when(has_positive_weight, F.col("supply") * mixture.max_epochs).otherwise(
                0
            ),
        )
    )
    target_tokens = F.round(F.sum("supply") * mixture.corpus_share)
    if mixture.tokens is not None:
        target_tokens = F.lit(mixture.tokens)
    total_budget = leaves.agg(
        F.least(target_tokens.cast("long"), F.sum("capacity"))
    ).first()[0]

    budgets = None
    for depth, weight in enumerate(weights):
        nodes = (
            leaves.where(F.col("capacity") > 0)
            .groupBy(path[: depth + 1])
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("documents", "supply", "capacity")
                )
            )
            .withColumn("weight", weight)
        )
        if budgets is None:
            nodes = nodes.withColumn("pot", F.lit(total_budget).cast("long"))
        else:
            parent_budgets = budgets.select(*path[:depth], F.col("budget").alias("pot"))
            nodes = null_safe_join(nodes, parent_budgets, path[:depth])
        budgets = _allocate_budgets(nodes, path[:depth], path[depth])
    return budgets.select(*path, "documents", "supply", "budget")


def _weight(level: Level, path: Sequence[str]) -> Column:
    def matches_key(key) -> Column:
        pairs = (
            zip(path, key, strict=True)
            if isinstance(key, tuple)
            else [(level.column, key)]
        )
        return F.least(
            F.lit(True), *(F.col(name).eqNullSafe(value) for name, value in pairs)
        )

    keys = sorted(level.weights, key=lambda key: not isinstance(key, tuple))
    weight_cases = [F.when(matches_key(key), float(level.weights[key])) for key in keys]
    return F.coalesce(*weight_cases, F.lit(float(level.default_weight)))


def _allocate_budgets(
    nodes: DataFrame, parent_cols: Sequence[str], child_col: str
) -> DataFrame:
    """Split each parent's budget (`pot`) into integer child budgets by weight, capped at capacity.

    Sorting by capacity per unit weight puts the saturated children first. A child is saturated if
    its capacity is at most its share of the budget left by the preceding siblings. The unsaturated
    children split the remainder.
    """
    capacity = F.col("capacity")
    weight = F.col("weight")
    parent_budget = F.col("pot")
    sibling_window = Window.partitionBy(*parent_cols).orderBy(
        capacity / weight, child_col
    )
    running_window = sibling_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    remaining_budget = parent_budget - F.sum(capacity).over(running_window) + capacity
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    nodes = nodes.withColumn(
        "short", capacity * remaining_weight <= remaining_budget * weight
    )

    is_saturated = F.col("short")
    remainder = parent_budget - F.sum(F.when(is_saturated, capacity).otherwise(0)).over(
        full_window
    )
    unsaturated_weight = F.sum(F.when(is_saturated, 0.0).otherwise(weight))
    # Round the running total rather than each share, so the shares sum exactly to the remainder.
    cumulative_budget = F.round(
        remainder
        * F.try_divide(
            unsaturated_weight.over(running_window),
            unsaturated_weight.over(full_window),
        )
    )
    nodes = nodes.withColumn(
        "given", F.coalesce(cumulative_budget.cast("long"), F.lit(0))
    )
    share = F.col("given") - F.lag("given", 1, 0).over(sibling_window)
    return nodes.withColumn(
        "budget", F.when(is_saturated, capacity).otherwise(F.least(share, capacity))
    )
