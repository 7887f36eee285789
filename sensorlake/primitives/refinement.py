"""Iterative estimation over each group's values.

An estimator is defined once, as column expressions. If a group's distinct values fit in one
task, all its iterations run in a single stage. Larger groups need one aggregation per iteration.
"""

from collections.abc import Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.primitives.groups import dispatch_by_group_size
from sensorlake.primitives.quantiles import WEIGHT
from sensorlake.primitives.relational import (
    null_safe_join,
    alias_columns,
    repartition_for_parallelism,
)
from sensorlake.primitives.scratch import materialize


class IterativeEstimator(Protocol):
    """An estimator whose state struct has a numeric `centre` and a `done` flag to stop iterating."""

    @property
    def max_passes(self) -> int: ...

    def start(self, rows: Column, mean: Column) -> Column:
        """Return the initial state, given the group's row count and mean value."""

    def covers(self, state: Column, value: Column) -> Column:
        """Return whether `value` is included in the next iteration."""

    def step(self, state: Column, sums: Column) -> Column:
        """Return the next state, given a struct of this iteration's sums.

        `rows` and `value` are the count and sum of the included values. `offset` and `square`
        are the sums of their deviations and squared deviations from the state's `centre`.
        """


def refine(
    counts: DataFrame, keys: Sequence[str], estimate: IterativeEstimator
) -> DataFrame:
    """Run the estimator on a histogram of `value` and return each group's final state fields."""
    states = dispatch_by_group_size(
        counts,
        keys,
        small=partial(_refine_in_place, keys=keys, estimate=estimate),
        large=partial(_refine_by_aggregation, keys=keys, estimate=estimate),
    )
    return states.select(*keys, F.inline(F.array("state"))).drop("done")


def _initial_state(estimate: IterativeEstimator) -> Column:
    row_count = F.sum(WEIGHT)
    return estimate.start(
        row_count, F.sum(F.col("value") * F.col(WEIGHT)) / row_count
    ).alias("state")


def _terms(centre: Column, value: Column, weight: Column) -> dict[str, Column]:
    offset = value - centre
    factors = {
        "rows": F.lit(1.0),
        "value": value,
        "offset": offset,
        "square": offset * offset,
    }
    return {name: factor * weight for name, factor in factors.items()}


def _refine_in_place(
    counts: DataFrame, keys: Sequence[str], estimate: IterativeEstimator
) -> DataFrame:
    def run_iteration(state: Column, _: Column) -> Column:
        def accumulate(acc: Column, entry: Column) -> Column:
            terms = _terms(state["centre"], entry["value"], entry[WEIGHT])
            updated = F.struct(
                alias_columns({name: acc[name] + term for name, term in terms.items()})
            )
            return F.when(estimate.covers(state, entry["value"]), updated).otherwise(
                acc
            )

        zeros = F.struct(alias_columns(_terms(*[F.lit(0.0)] * 3)))
        next_state = F.aggregate(
            "entries", zeros, accumulate, lambda sums: estimate.step(state, sums)
        )
        return F.when(state["done"], state).otherwise(next_state)

    entries = F.sort_array(F.collect_list(F.struct("value", WEIGHT))).alias("entries")
    iterations = F.sequence(F.lit(1), F.lit(estimate.max_passes))
    return (
        repartition_for_parallelism(counts, *keys)
        .groupBy(*keys)
        .agg(entries, _initial_state(estimate))
        .select(*keys, F.aggregate(iterations, "state", run_iteration).alias("state"))
    )


def _refine_by_aggregation(
    counts: DataFrame, keys: Sequence[str], estimate: IterativeEstimator
) -> DataFrame:
    state, value = F.col("state"), F.col("value")
    terms = _terms(state["centre"], value, F.col(WEIGHT)).items()
    included_terms = {
        name: F.when(estimate.covers(state, value), term).otherwise(0.0)
        for name, term in terms
    }
    sums = F.struct(
        alias_columns({name: F.sum(term) for name, term in included_terms.items()})
    )
    next_state = F.when(state["done"], state).otherwise(
        estimate.step(state, F.col("sums"))
    )

    states = materialize(counts.groupBy(*keys).agg(_initial_state(estimate)))
    for _ in range(estimate.max_passes):
        active_states = states.where(~state["done"])
        if active_states.isEmpty():
            break
        sums_df = (
            null_safe_join(counts, active_states, keys)
            .groupBy(*keys)
            .agg(sums.alias("sums"))
        )
        updated_states = null_safe_join(states, sums_df, keys, "left").select(
            *keys, next_state.alias("state")
        )
        states = materialize(updated_states)
    return states
