"""Array utilities for Python workers: Arrow batch chunking, run detection and rolling hashes."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# Small enough for the arrays derived from a chunk to fit in the CPU cache.
CHUNK_BYTES = 1 << 18
# Odd multipliers with good bit mixing: the golden ratio constant and a SplitMix64 constant.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
SCATTER = np.uint64(0xBF58476D1CE4E5B9)


def chunk_batches(
    batches: Batches, column: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about `limit` bytes of `column`. The last value may overrun the limit."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64) + 1
        )
        chunk_starts = run_starts((np.cumsum(sizes) - sizes) // limit)
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values' concatenated bytes and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buf, data = values.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rebuild a binary array from the output of `flatten_bytes` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Return each element's group id, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each (start, count) pair."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def key_change_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key changes."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    return np.flatnonzero(key_change_mask(*keys))


def uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read a uint64 at each byte offset from 0 through `len(data)`, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash mixer in which every input bit affects every output bit."""
    mixed = values * GOLDEN
    mixed ^= mixed >> np.uint64(32)
    mixed *= SCATTER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def sliding_reduce(
    values: np.ndarray, width: int, combine: Callable, span: int = 1
) -> np.ndarray:
    """Reduce each sliding window of `width` elements by repeated doubling.

    Each input value already aggregates `span` elements. Partial windows can overlap, so `combine`
    may receive some elements twice.
    """
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def ngram_hashes(hashes: np.ndarray, width: int, span: int = 1) -> np.ndarray:
    """Compute an order-sensitive hash for each n-gram of `width` elements."""
    return mix64(
        sliding_reduce(hashes, width, lambda left, right: mix64(left) + right, span)
    )
