"""Tests for isolation tree structure and scoring, checked against a reference traversal."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlake import schemas
from sensorlake.model.trees import (
    Forest,
    LeafMasks,
    ScoreGrid,
    expected_path_length,
    grow_tree,
)
from tests.building import ONE_SPLIT_MODEL, make_arrow_table

VALUES = st.floats(-1e300, 1e300) | st.sampled_from([0.0, 1.0, math.nextafter(1, 2)])
ROWS = st.lists(st.tuples(VALUES, st.integers(-1, 3)), min_size=2, max_size=40)
DETERMINISTIC_SETTINGS = settings(deadline=None, derandomize=True, database=None)


def build_tree_table(sample: list[tuple], seed: int) -> pa.Table:
    nodes = grow_tree(np.array(sample, dtype=float), np.random.default_rng(seed))
    return pa.table({"tree_id": [seed] * len(nodes["node_pos"]), **nodes})


def path_length(tree: pa.Table, row: tuple) -> float:
    nodes = {node["node_pos"]: node for node in tree.to_pylist()}
    position = 1
    while (node := nodes[position])["feature"] is not None:
        position = 2 * position + (row[node["feature"]] >= node["split"])
    return position.bit_length() - 1 + expected_path_length(node["size"])


def test_expected_path_lengths():
    lengths = expected_path_length(np.array([1, 2, 3, 4, 256]))
    assert lengths == pytest.approx([0, 1, 1.207392, 1.851656, 10.244771], abs=1e-6)


def test_single_tree_scores_match_hand_computed_values():
    forest = Forest(
        make_arrow_table(ONE_SPLIT_MODEL["model_nodes"], schemas.MODEL_NODES), 4
    )
    scores = forest.score([np.array([25.0, 50.0, 90.0])])
    assert scores == pytest.approx([0.437660, 0.687744, 0.687744], abs=1e-6)


@DETERMINISTIC_SETTINGS
@given(ROWS, st.integers(0, 99))
def test_nodes_split_until_max_depth_or_identical_rows(sample, seed):
    rows_by_node = {1: sample}
    max_depth = math.ceil(math.log2(len(sample)))
    for node in build_tree_table(sample, seed).sort_by("node_pos").to_pylist():
        position, feature = node["node_pos"], node["feature"]
        rows = rows_by_node.pop(position)
        assert node["size"] == len(rows) > 0
        assert (feature is None) == (
            position.bit_length() > max_depth or len(set(rows)) == 1
        )
        if feature is not None:
            rows_by_node[2 * position] = [
                row for row in rows if row[feature] < node["split"]
            ]
            rows_by_node[2 * position + 1] = [
                row for row in rows if row[feature] >= node["split"]
            ]
    assert not rows_by_node
    assert build_tree_table(sample[::-1], seed) == build_tree_table(sample, seed)


@DETERMINISTIC_SETTINGS
@given(ROWS, ROWS)
def test_forest_and_grid_scores_match_reference_traversal(sample, extra_rows):
    trees = [build_tree_table(sample, seed) for seed in range(3)]
    nodes = pa.concat_tables(trees)
    rows = (
        sample
        + extra_rows
        + [(split, 0) for split in nodes["split"].drop_null().to_pylist()]
    )
    lengths = np.array([[path_length(tree, row) for row in rows] for tree in trees])
    expected = 2 ** (-lengths.mean(axis=0) / expected_path_length(len(sample)))

    forest = Forest(nodes, len(sample))
    columns = [np.array(column) for column in zip(*rows)]
    grid = ScoreGrid.if_small(forest, is_code=[False, True])
    assert isinstance(grid, ScoreGrid)
    assert forest.score(columns) == pytest.approx(expected, abs=1e-12)
    assert grid.score(columns).tolist() == forest.score(columns).tolist()


@pytest.mark.parametrize("size", [2, 40, 600])
def test_leaf_mask_scores_match_forest_exactly(size, monkeypatch):
    rng = np.random.default_rng(size)
    samples = [*(rng.random((size, 7)).round(2) for _ in range(20)), np.ones((size, 7))]
    forest = Forest(
        pa.concat_tables(
            build_tree_table(rows, seed) for seed, rows in enumerate(samples)
        ),
        size,
    )
    split_values = rng.choice(forest.split[np.isfinite(forest.split)], (7, 300))
    features = np.hstack([rng.uniform(-0.2, 1.2, (7, 300)), split_values])
    masks = LeafMasks.if_small(forest)
    assert masks is not forest
    for row_count in (0, 1, 2, 257, 600):
        columns = list(features[:, :row_count])
        assert masks.score(columns).tolist() == forest.score(columns).tolist()

    monkeypatch.setattr(LeafMasks, "MAX_BYTES", 100)
    assert LeafMasks.if_small(forest) is forest
