"""Test that sharding finds the optimal contiguous partitioning from bounded-size summaries."""

import hashlib
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlake.llm import sharding
from sensorlake.llm.sharding import Cell, assign_shards, minimax_cuts
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    encode_valid_rows,
    generate_text,
    with_edge_case_rows,
)


def compute_optimal_capacity(sizes: list[int], num_shards: int) -> int:
    @cache
    def min_capacity(start: int, remaining_shards: int) -> int:
        if remaining_shards == 1:
            return sum(sizes[start:])
        ends = range(start, len(sizes) + 1)
        return min(
            max(sum(sizes[start:end]), min_capacity(end, remaining_shards - 1))
            for end in ends
        )

    return min_capacity(0, num_shards)


def compute_cuts_from_summaries(sizes, num_shards: int) -> tuple[list[int], list[int]]:
    """Return the shard boundaries and the number of cells produced by each pass."""
    ends = np.cumsum(sizes, dtype=np.int64)
    cells_per_pass = []

    def split_cell(cell: Cell) -> list[Cell]:
        cell_ends = ends[slice(*np.searchsorted(ends, [cell.first, cell.last + 1]))]
        buckets = cell_ends >> max(cell.bits - sharding.SPLIT_BITS, 0)
        _, first_indices, counts = np.unique(
            buckets, return_index=True, return_counts=True
        )
        rows = np.column_stack(
            [cell_ends[first_indices], cell_ends[first_indices + counts - 1], counts]
        )
        return [Cell(*row) for row in rows.tolist()]

    def refine_cells(cells) -> list[Cell]:
        subcells = [subcell for cell in cells for subcell in split_cell(cell)]
        cells_per_pass.append(len(subcells))
        return subcells

    return minimax_cuts(int(sum(sizes)), num_shards, refine_cells), cells_per_pass


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.integers(1, 40) | st.integers(1, 5_000), max_size=40), st.integers(1, 7)
)
def test_coarse_summaries_produce_optimal_cuts(sizes, num_shards):
    with patch.object(sharding, "SPLIT_BITS", 1):
        cuts, _ = compute_cuts_from_summaries(sizes, num_shards)
    with patch.object(sharding, "SPLIT_BITS", 20):
        assert cuts == compute_cuts_from_summaries(sizes, num_shards)[0]
    assert set(cuts) <= {0, *accumulate(sizes)} and cuts[-1] == sum(sizes)
    assert max(
        end - start for start, end in pairwise([0, *cuts])
    ) == compute_optimal_capacity(sizes, num_shards)


@pytest.mark.parametrize("share", [0, 0.03, 0.06, 0.5])
def test_summaries_stay_bounded_and_shards_non_empty_under_skew(share):
    rng = np.random.default_rng(0)
    sizes = rng.lognormal(7, 1.2, 1_000_000).astype(int) + 1
    base_total = sizes.sum()
    sizes[rng.integers(len(sizes))] += int(base_total * share)
    cuts, cells_per_pass = compute_cuts_from_summaries(sizes, 16)
    shard_sizes = sorted(np.diff([0, *cuts]))
    assert len(cells_per_pass) <= 6 and sum(cells_per_pass) < 30_000
    assert shard_sizes[0] > 0 and shard_sizes[-2] < base_total / 13.9


@pytest.mark.parametrize("copies", [2, 900])
def test_assigns_contiguous_slots_and_colocates_duplicates(spark, copies, capsys):
    rows = with_edge_case_rows(
        [generate_text(0, 80)] * copies
        + [generate_text(n, 90 * n) for n in range(1, 70)]
    )
    assignments = assign_shards(make_documents_df(spark, rows), 5)
    assignments.explain()
    assert "Python" not in capsys.readouterr().out
    assignments, texts = assignments.collect(), dict(encode_valid_rows(rows))
    assert_same_rows(
        [(row.doc_id, row.size, row.text_crc32) for row in assignments],
        [
            (doc_id, len(text) + 1, zlib.crc32(text))
            for doc_id, text in encode_valid_rows(rows)
        ],
    )

    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    group_sizes = Counter()
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
        group_sizes[hashlib.sha256(texts[row.doc_id]).digest(), row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len(group_sizes) == len(set(texts.values()))
    assert max(shard_sizes.values()) == compute_optimal_capacity(
        [group_sizes[key] for key in sorted(group_sizes)], 5
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(make_documents_df(spark, []), 16).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark, []), 0)
