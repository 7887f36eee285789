"""Exact substring deduplication: remove long repeated byte strings using suffix arrays.

`stretches` partitions candidate text into blocks so that identical substrings always land in the
same block. In a block's suffix array, suffixes with the same prefix are adjacent, and the longest
common prefix (LCP) of adjacent suffixes identifies the group boundaries.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sensorlake.llm.arrays import (
    Batches,
    counts_to_offsets,
    unflatten_bytes,
    key_change_mask,
    chunk_batches,
    uint64_windows,
    flatten_bytes,
    ngram_hashes,
    concat_ranges,
)
from sensorlake.llm.stretches import Matcher, covered_units, with_repeats
from sensorlake.llm.suffix_array import adjacent_common_prefixes, suffix_array

LONGEST_WINDOW = 100_000
RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
)


@dataclass(frozen=True)
class SuffixMatcher(Matcher):
    """Matches fixed-length byte windows using a suffix array."""

    window: int
    max_anchor_units: int = Matcher.max_anchor_units

    @property
    def anchor_width(self) -> int:
        return max(self.window // 4, min(self.window, 24))

    def grams(self, texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        n_packed = min(width, 8)
        return (
            ngram_hashes(
                uint64_windows(data)[:-n_packed] << 8 * (8 - n_packed), width, n_packed
            ),
            offsets,
        )

    def excerpts(
        self, texts: pa.Array, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        absolute_starts = offsets[rows] + starts
        spans = map(slice, absolute_starts.tolist(), (absolute_starts + sizes).tolist())
        return pa.array([data[span].tobytes() for span in spans], pa.binary())

    def classes(self, texts: pa.Array, copy_counts: np.ndarray) -> np.ndarray:
        data, offsets = flatten_bytes(texts)
        order = suffix_array(data)
        class_ids = np.empty(len(data), np.int64)
        class_ids[order] = np.cumsum(
            adjacent_common_prefixes(data, order) < self.window
        )
        return class_ids[
            concat_ranges(offsets[:-1], np.diff(offsets) - self.window + 1)
        ]


def remove_repeated_bytes(
    documents: DataFrame,
    min_length: int = 400,
    max_anchor_bytes: int = Matcher.max_anchor_units,
) -> DataFrame:
    """Remove every substring of at least `min_length` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and repeats within a single document.
    Matches never cross document boundaries. Returns `doc_id`, `n_bytes`, the maximal removed
    `spans` and the `kept` bytes; a removal may split a multi-byte character. Texts are never
    truncated, and null is treated as empty. Rows with the same id are separate documents, and rows
    with a null id are dropped. Other columns are ignored, and empty input gives empty output.
    """
    if not 1 <= min_length <= LONGEST_WINDOW:
        raise ValueError(f"The length must be between 1 and {LONGEST_WINDOW} bytes")

    def remove_repeats(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches, "text"):
            data, offsets = flatten_bytes(chunk["text"])
            is_removed = covered_units(chunk["runs"], offsets, min_length)
            is_edge = np.append(key_change_mask(is_removed), True)
            is_edge[offsets] = True
            edges = np.flatnonzero(is_edge)
            starts = edges[:-1][is_removed[edges[:-1]]]
            ends = edges[1:][is_removed[edges[:-1]]]

            span_offsets = np.searchsorted(starts, offsets)
            doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
            spans = pa.StructArray.from_arrays(
                [starts - doc_starts, ends - doc_starts], ["start", "end"]
            )
            kept_offsets = offsets - counts_to_offsets(ends - starts)[span_offsets]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_bytes": np.diff(offsets),
                    "spans": pa.ListArray.from_arrays(
                        span_offsets.astype(np.int32), spans
                    ),
                    "kept": unflatten_bytes(data[~is_removed], kept_offsets),
                }
            )

    matcher = SuffixMatcher(min_length, max_anchor_bytes)
    return with_repeats(documents, matcher).mapInArrow(remove_repeats, RESULT_SCHEMA)
