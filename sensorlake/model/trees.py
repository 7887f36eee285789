"""NumPy routines that run inside a task to fit one isolation tree or score one batch of rows.

A tree's root has position 1, and position p has the children 2p (smaller values) and 2p + 1.
"""

import math
from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa

EULER_GAMMA = 0.5772156649

# Indices are always in range; "clip" mode is only used to skip NumPy's slower bounds check.
_take = partial(np.take, mode="clip")


def expected_path_length(size):
    """Return the mean depth at which a random tree isolates one of `size` rows."""
    n = np.maximum(size, 2.0)
    path_length = 2 * (np.log(n - 1) + EULER_GAMMA) - 2 * (n - 1) / n
    return np.where(size > 2, path_length, size - 1.0)


def grow_tree(sample: np.ndarray, rng: np.random.Generator) -> dict[str, pa.Array]:
    """Grow one isolation tree level by level and return its node columns."""
    max_depth = math.ceil(math.log2(len(sample)))
    position = np.ones(len(sample), dtype=np.int64)
    levels = []
    while len(sample):
        order = np.argsort(position)
        sample, position = sample[order], position[order]
        nodes, starts, sizes = np.unique(
            position, return_index=True, return_counts=True
        )
        lows, highs = np.minimum.reduceat(sample, starts), np.maximum.reduceat(
            sample, starts
        )
        is_splittable = highs > lows
        is_leaf = ~is_splittable.any(axis=1) | (len(levels) == max_depth)

        feature = np.where(is_splittable, rng.random(is_splittable.shape), -1).argmax(
            axis=1
        )
        low, high = (bounds[np.arange(len(nodes)), feature] for bounds in (lows, highs))
        fraction = rng.random(len(nodes))
        # Keep the split strictly above the minimum so that neither child is empty.
        split = np.clip(
            low * (1 - fraction) + high * fraction, np.nextafter(low, np.inf), high
        )
        levels.append((nodes, feature, split, sizes, is_leaf))

        node = np.arange(len(nodes)).repeat(sizes)
        position = 2 * position + (
            sample[np.arange(len(sample)), feature[node]] >= split[node]
        )
        sample = sample[~is_leaf[node]]
        position = position[~is_leaf[node]]

    nodes, feature, split, sizes, is_leaf = map(np.concatenate, zip(*levels))
    return {
        "node_pos": pa.array(nodes),
        "feature": pa.array(feature, pa.int32(), mask=is_leaf),
        "split": pa.array(split, mask=is_leaf),
        "size": pa.array(sizes, pa.int32()),
    }


class Forest:
    """A node table as flat arrays. Leaves point to themselves to allow vectorised traversal."""

    def __init__(self, nodes: pa.Table, sample_size: int):
        nodes = nodes.sort_by([("tree_id", "ascending"), ("node_pos", "ascending")])
        position = nodes["node_pos"].to_numpy()
        depth = np.frexp(position)[1] - 1
        is_leaf = (
            nodes["feature"].is_null().to_numpy() | nodes["split"].is_null().to_numpy()
        )
        node_key = np.cumsum(position == 1) * (2 * position.max() + 2) + position

        self.roots = np.flatnonzero(position == 1)
        self.height = depth.max()
        self.feature = np.where(is_leaf, 0, nodes["feature"].to_numpy()).astype(np.intp)
        self.split = np.where(is_leaf, np.inf, nodes["split"].to_numpy())
        self.left = np.searchsorted(
            node_key, np.where(is_leaf, node_key, node_key + position)
        )
        self.path = depth + expected_path_length(nodes["size"].to_numpy())
        self.typical_total = len(self.roots) * expected_path_length(sample_size)

    def score(self, columns: list[np.ndarray]) -> np.ndarray:
        """Score rows given as one array of finite values per feature. Higher is more anomalous."""
        total = sum(_take(self.path, leaves) for leaves in self._leaves(columns))
        return np.exp2(-total / self.typical_total)

    def credits(self, columns: list[np.ndarray]) -> np.ndarray:
        """Return the reduction in mean path length due to each feature's splits, per row."""
        contribs = np.zeros((len(self.path), len(columns)))
        splits = np.flatnonzero(self.left != np.arange(len(self.left)))
        for _ in range(self.height):
            for children in (self.left[splits], self.left[splits] + 1):
                contribs[children] = contribs[splits]
                contribs[children, self.feature[splits]] += (
                    self.path[splits] - self.path[children]
                )
        return sum(contribs[leaves] for leaves in self._leaves(columns)) / len(
            self.roots
        )

    def _leaves(self, columns: list[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the leaf index that each row reaches, one array per tree."""
        rows = np.arange(len(columns[0]))
        flat_values = np.concatenate(columns, dtype=float)
        column_offsets = self.feature * len(rows)
        for node in self.roots:
            for _ in range(self.height):
                value = _take(flat_values, _take(column_offsets, node) + rows)
                node = _take(self.left, node) + (value >= _take(self.split, node))
            yield np.broadcast_to(node, rows.shape)


class ScoreGrid:
    """A lookup table of precomputed scores, binned by a forest's split thresholds.

    The table is small for one numeric feature and a few categorical ones. It gives the same
    results as `Forest.score` using one binary search per feature instead of traversing each tree.
    """

    MAX_CELLS = 2_000_000

    def __init__(self, forest: Forest, split: np.ndarray, cuts: list[np.ndarray]):
        self.cuts = cuts
        edge = np.choose(
            forest.feature, [np.searchsorted(c, split, side="right") for c in cuts]
        )
        totals = np.zeros([len(feature_cuts) + 1 for feature_cuts in cuts])
        left, feature, edge = (
            forest.left.tolist(),
            forest.feature.tolist(),
            edge.tolist(),
        )

        def add_path_lengths(node: int, region: tuple[slice, ...]) -> None:
            if left[node] == node:
                totals[region] += forest.path[node]
                return
            axis, span = feature[node], region[feature[node]]
            boundary = min(max(edge[node], span.start), span.stop)
            for child, bins in enumerate(
                (slice(span.start, boundary), slice(boundary, span.stop))
            ):
                add_path_lengths(
                    left[node] + child, (*region[:axis], bins, *region[axis + 1 :])
                )

        for root in forest.roots:
            add_path_lengths(root, tuple(slice(0, length) for length in totals.shape))
        self.scores = np.exp2(-totals / forest.typical_total)

    @classmethod
    def if_small(cls, forest: Forest, is_code: list[bool]) -> "ScoreGrid | Forest":
        """Return a grid if it has at most `MAX_CELLS` cells, otherwise the original forest."""
        # All splits between two consecutive category codes are equivalent.
        split = np.where(
            np.take(is_code, forest.feature), np.ceil(forest.split), forest.split
        )
        cuts = [
            np.unique(split[forest.feature == axis]) for axis in range(len(is_code))
        ]
        num_cells = math.prod(len(feature_cuts) + 1 for feature_cuts in cuts)
        return cls(forest, split, cuts) if num_cells <= cls.MAX_CELLS else forest

    def score(self, columns: list[np.ndarray]) -> np.ndarray:
        bins = (
            np.searchsorted(c, column, side="right")
            for c, column in zip(self.cuts, columns)
        )
        return self.scores[tuple(bins)]


class LeafMasks:
    """Per-feature lookup tables of leaf bitmasks (based on Lucchese et al., 2015).

    Each feature value excludes some leaves, so intersecting a row's masks selects one leaf per
    tree. This gives the same results as `Forest.score` using one lookup per feature instead of
    traversing each tree.
    """

    MAX_BYTES = 64 * 2**20
    # Rows per chunk, chosen so that their masks fit in the CPU cache.
    _ROWS = 256

    def __init__(self, forest: Forest):
        self.forest = forest
        self.is_leaf = forest.left == np.arange(len(forest.left))
        # Trees never share a 64-bit word, so a row's final mask has at most one set bit per word.
        self.words = -(-np.add.reduceat(self.is_leaf, forest.roots) // 64)

    @classmethod
    def if_small(cls, forest: Forest) -> "LeafMasks | Forest":
        """Return masks if they fit in roughly `MAX_BYTES`, otherwise the original forest."""
        masks = cls(forest)
        return (
            masks
            if 8 * masks.words.sum() * (~masks.is_leaf).sum() <= cls.MAX_BYTES
            else forest
        )

    def score(self, columns: list[np.ndarray]) -> np.ndarray:
        path_lengths, tables = self._tables
        bins = [
            np.searchsorted(cuts, columns[axis], side="right")
            for axis, cuts, _ in tables
        ]
        word_offsets = np.arange(0, path_lengths.size, path_lengths.shape[1])[:, None]
        total = np.empty(len(columns[0]))
        for start in range(0, len(total), self._ROWS):
            rows = slice(start, start + self._ROWS)
            masks = (
                _take(table, bin_idx[rows], 0)
                for (*_, table), bin_idx in zip(tables, bins)
            )
            reachable = next(masks)
            for mask in masks:
                reachable &= mask
            reachable -= np.uint64(1)
            lengths = _take(
                path_lengths, np.bitwise_count(reachable).T.copy() + word_offsets
            )
            # NumPy would use pairwise summation for a single row, which rounds differently.
            total[rows] = lengths.sum(axis=0) if lengths.shape[1] > 1 else sum(lengths)
        return np.exp2(-total / self.forest.typical_total)

    @cached_property
    def _tables(self) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray]]]:
        """Path lengths indexed by word and bit, and each feature's (index, cuts, per-bin masks)."""
        forest = self.forest
        leaves = np.flatnonzero(self.is_leaf)
        tree = np.searchsorted(forest.roots, leaves, side="right") - 1
        word, bit = np.divmod(np.arange(len(leaves)) - np.searchsorted(tree, tree), 64)
        word += (np.cumsum(self.words) - self.words)[tree]
        # A word with no set bits maps to the last column, which is always zero.
        path_lengths = np.zeros((self.words.sum(), 65))
        path_lengths[word, bit] = forest.path[leaves]

        tables = []
        for axis in np.unique(forest.feature):
            cuts = np.unique(forest.split[~self.is_leaf & (forest.feature == axis)])
            low, high = (bounds[leaves] for bounds in self._spans(axis, cuts))
            bit_flips = np.zeros((len(cuts) + 2, len(path_lengths)), np.uint64)
            for bin_idx in (low, np.maximum(low, high)):
                np.bitwise_xor.at(
                    bit_flips, (bin_idx, word), np.uint64(1) << bit.astype(np.uint64)
                )
            tables.append((axis, cuts, np.bitwise_xor.accumulate(bit_flips)))
        return path_lengths, tables

    def _spans(self, axis: int, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open range [low, high) of a feature's bins that can reach each node."""
        forest = self.forest
        splits = np.flatnonzero(~self.is_leaf)
        left = forest.left[splits]
        uses_feature = forest.feature[splits] == axis
        edge = np.searchsorted(cuts, forest.split[splits], side="right")
        low, high = np.zeros((2, len(forest.left)), np.intp)
        high[forest.roots] = len(cuts) + 1
        for _ in range(forest.height):
            low[left], high[left + 1] = low[splits], high[splits]
            high[left] = np.where(
                uses_feature, np.minimum(high[splits], edge), high[splits]
            )
            low[left + 1] = np.where(
                uses_feature, np.maximum(low[splits], edge), low[splits]
            )
        return low, high
