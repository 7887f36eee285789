"""Size-balanced sharding that keeps duplicate texts together (minimax contiguous partitioning).

Documents are grouped by text and the groups are ordered by SHA-256, which also shuffles the
corpus. A shard capacity is feasible if greedy packing assigns every group, and a binary search
finds the minimum feasible capacity. A group that exceeds the capacity gets its own shard, which
still minimises the largest shard and keeps the remaining shards balanced.

The feasibility check only needs the group end offsets near the shard boundaries, so Spark
aggregates the offsets into cells and the search optimistically assumes that unknown offsets
within a cell are ideally placed. Cells near the boundaries are refined until every boundary falls
on a known offset. The result is exact, and each pass collects a bounded number of cells per shard
regardless of corpus size. Executors run built-in functions only.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.steps import (
    select_id_and_text,
    salted_join,
    stored,
    with_exclusive_prefix_sum,
)

# Each refinement pass splits a cell into at most 2 ** SPLIT_BITS subcells.
SPLIT_BITS = 8


class Cell(NamedTuple):
    """The minimum, maximum and count of the group end offsets in one byte range."""

    first: int
    last: int
    ends: int

    @property
    def bits(self) -> int:
        """The number of low bits to drop to get the prefix shared only by this cell's offsets."""
        return (self.first ^ self.last).bit_length()

    def is_unclear_at(self, position: int) -> bool:
        """Return whether the last end offset at or before `position` may be unknown."""
        return self.ends > 2 and self.first <= position < self.last


def assign_shards(documents: DataFrame, shards: int) -> DataFrame:
    """Return each document's `size`, `text_crc32`, `shard` and consecutive `slot` in that shard.

    A document's size is its UTF-8 byte length plus one. Null text is treated as empty, duplicate
    rows each get a slot, and rows with a null id are dropped. A text or duplicate group larger
    than the other shards gets its own shard. Trailing shards stay empty if there are too few
    groups to fill them. Other columns are ignored, and empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    text_bytes = F.col("text").cast("binary")
    sized_df = stored(
        select_id_and_text(documents).select(
            "doc_id",
            (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
            F.crc32(text_bytes).alias("text_crc32"),
            F.unhex(F.sha2(text_bytes, 256)).alias("digest"),
        )
    )
    groups_df = sized_df.groupBy("digest").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("matches")
    )
    groups_df = stored(
        with_exclusive_prefix_sum(
            groups_df, ["digest"], F.col("bytes"), "start"
        ).select("digest", "matches", (F.col("start") + F.col("bytes")).alias("end"))
    )
    total = groups_df.agg(F.max("end")).first()[0] or 0
    boundaries = minimax_cuts(
        total, shards, lambda cells: _refine_cells(groups_df, cells)
    )
    assignments_df = groups_df.select(
        "digest", "matches", _shard_index(F.col("end"), boundaries).alias("shard")
    )
    sharded_df = salted_join(sized_df, assignments_df, ["digest"], ["doc_id"])
    indexed_df = with_exclusive_prefix_sum(
        sharded_df, ["doc_id", "digest"], F.lit(1), "slot", within=["shard"]
    )
    return indexed_df.drop("digest")


def minimax_cuts(
    total: int, shards: int, refine: Callable[[Collection[Cell]], list[Cell]]
) -> list[int]:
    """Return each shard's end offset at the minimum feasible capacity.

    `refine` aggregates the group end offsets in the given cells into finer cells.
    """
    cells = sorted([Cell(0, 0, 1), *refine([Cell(0, total, total)])])
    while True:
        boundaries = _greedy_cuts(cells, shards, _smallest_capacity(cells, shards))
        if not any(
            cells[_find_cell_index(cells, boundary)].is_unclear_at(boundary)
            for boundary in boundaries
        ):
            return boundaries
        coarse_cells = _coarse_cells_around(cells, boundaries)
        cells = sorted([*set(cells) - coarse_cells, *refine(coarse_cells)])


def _smallest_capacity(cells: list[Cell], shards: int) -> int:
    total = cells[-1].last

    def is_feasible(capacity: int) -> bool:
        return _greedy_cuts(cells, shards, capacity)[-1] == total

    return bisect_left(range(total + 1), True, key=is_feasible)


def _greedy_cuts(cells: list[Cell], shards: int, capacity: int) -> list[int]:
    """Return shard boundaries from greedy packing, taking at least one group per shard."""
    boundaries, boundary = [], 0
    for _ in range(shards):
        limit = boundary + capacity
        cell = cells[_find_cell_index(cells, limit)]
        if not cell.is_unclear_at(limit):
            limit = cell.last if limit >= cell.last else cell.first
        boundary = max(limit, _next_known_end(cells, boundary))
        boundaries.append(boundary)
    return boundaries


def _next_known_end(cells: list[Cell], position: int) -> int:
    index = _find_cell_index(cells, position)
    use_next_cell = position >= cells[index].last and index + 1 < len(cells)
    return cells[index + 1].first if use_next_cell else cells[index].last


def _coarse_cells_around(cells: list[Cell], boundaries: Sequence[int]) -> set[Cell]:
    """Return cells with unknown offsets at or near each boundary, as refinement can shift it."""
    cumulative_counts = [0, *accumulate(cell.ends for cell in cells)]
    margin = 1 << SPLIT_BITS
    coarse_cells = set()
    for index in {_find_cell_index(cells, boundary) for boundary in boundaries}:
        start = max(
            bisect_right(cumulative_counts, cumulative_counts[index] - margin) - 1, 0
        )
        end = bisect_left(cumulative_counts, cumulative_counts[index + 1] + margin)
        coarse_cells.update(cell for cell in cells[start:end] if cell.ends > 2)
    return coarse_cells


def _find_cell_index(cells: list[Cell], position: int) -> int:
    return bisect_right(cells, position, key=lambda cell: cell.first) - 1


def _refine_cells(groups_df: DataFrame, cells: Collection[Cell]) -> list[Cell]:
    prefixes = defaultdict(list)
    for cell in cells:
        prefixes[cell.bits].append(cell.first >> cell.bits)

    def get_subcell_start(bits: int) -> Column:
        is_in_cell = F.shiftright("end", bits).isin(prefixes[bits])
        return F.when(
            is_in_cell, F.col("end").bitwiseAND(-1 << max(bits - SPLIT_BITS, 0))
        )

    summary_df = (
        groups_df.select(
            "end", F.coalesce(*map(get_subcell_start, prefixes)).alias("cell")
        )
        .dropna()
        .groupBy("cell")
        .agg(F.min("end"), F.max("end"), F.count("*"))
    )
    return [Cell(*row[1:]) for row in summary_df.collect()]


def _shard_index(
    end: Column, boundaries: Sequence[int], first_shard: int = 0
) -> Column:
    """Build a balanced comparison tree that finds the first shard ending at or after `end`."""
    if len(boundaries) == 1:
        return F.lit(first_shard)
    mid = len(boundaries) // 2
    left = _shard_index(end, boundaries[:mid], first_shard)
    right = _shard_index(end, boundaries[mid:], first_shard + mid)
    return F.when(end <= boundaries[mid - 1], left).otherwise(right)
