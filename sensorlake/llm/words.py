"""Vectorised word splitting, with words stored as offsets into one UTF-8 byte array."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sensorlake.llm.arrays import (
    counts_to_offsets,
    unflatten_bytes,
    uint64_windows,
    flatten_bytes,
    ngram_hashes,
    concat_ranges,
    mix64,
)

# A word is a maximal run with no space, tab, line feed, vertical tab, form feed or carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = 0x20
LONG_WORD = 64


@dataclass(frozen=True)
class Words:
    """Word i is `data[starts[i]:ends[i]]`, and text t has words `bounds[t]:bounds[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, deterministic across processes."""
        byte_windows = uint64_windows(self.data)
        lengths = self.ends - self.starts

        def read_block(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            return byte_windows[starts] << (
                8 * np.maximum(8 - remaining_bytes, 0)
            ).view(np.uint64)

        hashes = mix64(
            mix64(lengths.view(np.uint64)) + read_block(self.starts, lengths)
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, LONG_WORD, 8):
            remaining_bytes = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                + read_block(self.starts[pending] + offset, remaining_bytes)
            )
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def strings(self) -> pa.Array:
        """Return each word as bytes."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return unflatten_bytes(self.data, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )

    def joined(self, indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the words at `indices` with single spaces, in consecutive groups of `counts`."""
        groups = pa.LargeListArray.from_arrays(
            counts_to_offsets(counts), self.strings().take(indices)
        )
        return pc.binary_join(groups, b" ")

    def grams(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `width`-word n-grams, and the n-gram count of each text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return (
            ngram_hashes(self.hashes(), width)[concat_ranges(self.bounds[:-1], counts)],
            counts,
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts into unnormalised `WORD_PATTERN` matches. Null text yields no words."""
    data, offsets = _flatten_with_spaces(texts)
    return _words_from_mask(
        data, offsets, (data != SPACE) & ((data < 0x09) | (data > 0x0D))
    )


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric terms, for matching that ignores formatting."""
    data, offsets = _flatten_with_spaces(
        pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    )
    is_word_byte = (data >= 0x80) | between(data, "a", "z") | between(data, "0", "9")
    # Also split on Latin-1 (U+0080-00BF), general (U+2000-207F) and CJK (U+3000-303F) punctuation.
    latin1_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero((data | 1) == 0xE3)
    three_byte_starts = three_byte_starts[
        data[three_byte_starts + 1]
        <= np.where(data[three_byte_starts] == 0xE2, 0x81, 0x80)
    ]
    is_word_byte[
        np.concatenate(
            [
                latin1_starts,
                latin1_starts + 1,
                three_byte_starts,
                three_byte_starts + 1,
                three_byte_starts + 2,
            ]
        )
    ] = False
    return _words_from_mask(data, offsets, is_word_byte)


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return (data >= ord(first)) & (data <= ord(last))


def _flatten_with_spaces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Apply `flatten_bytes` with a space appended to each text, so words never span texts."""
    binary_texts = texts.cast(pa.binary()).fill_null(b"")
    return flatten_bytes(pc.binary_join_element_wise(binary_texts, b"", b" "))


def _words_from_mask(
    data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray
) -> Words:
    starts, ends = (
        np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Words(data, starts, ends, np.searchsorted(starts, offsets))
