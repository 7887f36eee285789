"""A BM25 inverted index that uses block-max WAND to find all entries meeting a score threshold.

Follows Ding and Suel (SIGIR 2011), with blocks aligned to entry id ranges as in Dimopoulos,
Nepomnyachiy and Suel (WSDM 2013). Cursor movement is vectorized across queries.
"""

from collections.abc import Iterator

import numpy as np

from sensorlake.llm.arrays import counts_to_group_ids, concat_ranges, run_starts

# Standard BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75
BLOCK = 8
CURSORS_PER_STEP = 1 << 17

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


class BlockMaxIndex:
    """An index over entries given as consecutive slices of `terms` (dense, zero-based term ids).

    Each BM25 score is normalized by the entry's score against itself. A query containing all of
    an entry's terms scores 1, so the same threshold works for short and long entries.
    """

    def __init__(self, terms: np.ndarray, lengths: np.ndarray):
        self._blocks = -(-len(lengths) // BLOCK)
        term_stride = self._blocks * BLOCK
        posting_keys = terms * term_stride + counts_to_group_ids(lengths)
        self._postings, term_freq = np.unique(posting_keys, return_counts=True)
        terms, entries = np.divmod(self._postings, term_stride)

        doc_freq = np.bincount(terms)
        idf = np.log1p((len(lengths) - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = K1 * (1 - B + B * lengths / lengths.mean())
        weights = idf[terms] * term_freq * (K1 + 1) / (term_freq + length_norm[entries])
        self._impacts = weights / np.bincount(entries, weights)[entries]

        block_starts = run_starts(self._postings // BLOCK)
        self._block_bounds = np.append(block_starts, len(terms))
        self._block_numbers = entries[block_starts] // BLOCK
        self._block_maxima = np.maximum.reduceat(self._impacts, block_starts)
        self._term_bounds = np.searchsorted(
            terms[block_starts], np.arange(len(doc_freq) + 1)
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Yield (query, entry, score) arrays for all hits.

        The input (query, term) pairs must be distinct and sorted by query.
        """
        block_counts = np.diff(self._term_bounds)[terms]
        query_starts = run_starts(queries)
        batch_starts = query_starts[
            run_starts(np.cumsum(block_counts)[query_starts] // CURSORS_PER_STEP)
        ]
        for batch in map(slice, batch_starts, [*batch_starts[1:], None]):
            query_ids, query_indices = np.unique(queries[batch], return_inverse=True)
            blocks = concat_ranges(self._term_bounds[terms[batch]], block_counts[batch])
            query_block_keys = np.repeat(
                query_indices * self._blocks, block_counts[batch]
            )
            query_block_keys += self._block_numbers[blocks]
            # Prune blocks whose score upper bound is below the threshold without reading them.
            is_candidate = (
                np.bincount(query_block_keys, self._block_maxima[blocks]) >= threshold
            )
            candidates = np.flatnonzero(is_candidate[query_block_keys])
            lane_queries, lane_blocks = np.divmod(
                np.flatnonzero(is_candidate), self._blocks
            )
            lanes = (np.cumsum(is_candidate) - 1)[query_block_keys[candidates]]
            for lane, offset, score in self._walk(lanes, blocks[candidates], threshold):
                yield query_ids[lane_queries[lane]], lane_blocks[
                    lane
                ] * BLOCK + offset, score

    def _walk(
        self, lanes: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Run WAND on each lane, a (query, candidate block) pair with one cursor per term."""
        cursors = self._block_bounds[blocks]

        def filter_cursors(mask: np.ndarray) -> list[np.ndarray]:
            active = np.flatnonzero(mask & (cursors < self._block_bounds[blocks + 1]))
            return [array[active] for array in (lanes, blocks, cursors)]

        while len(cursors):
            # The pivot is the first entry whose cumulative score upper bound meets the threshold.
            offsets = self._postings[cursors] % BLOCK
            size = (lanes.max() + 1) * BLOCK
            upper_bounds = np.bincount(
                lanes * BLOCK + offsets, self._block_maxima[blocks], size
            )
            meets_threshold = (
                upper_bounds.reshape(-1, BLOCK).cumsum(axis=1) >= threshold
            )
            pivots = meets_threshold.argmax(axis=1)
            lanes, blocks, cursors = filter_cursors(meets_threshold[lanes, -1])

            lag = pivots[lanes] - self._postings[cursors] % BLOCK
            lagging = np.flatnonzero(lag > 0)
            cursors[lagging] = np.searchsorted(
                self._postings, self._postings[cursors[lagging]] + lag[lagging]
            )
            lanes, blocks, cursors = filter_cursors(True)

            on_pivot = self._postings[cursors] % BLOCK == pivots[lanes]
            scores = np.bincount(lanes, self._impacts[cursors] * on_pivot)
            hits = np.flatnonzero(scores >= threshold)
            yield hits, pivots[hits], scores[hits]
            cursors = cursors + on_pivot
            lanes, blocks, cursors = filter_cursors(True)
