"""Feature extraction for the quality classifiers' two views: text and metadata."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from sensorlake.llm.arrays import (
    key_change_mask,
    chunk_batches,
    flatten_bytes,
    counts_to_group_ids,
)
from sensorlake.llm.cue_words import term_hashes
from sensorlake.llm.stop_words import STOP_WORDS
from sensorlake.llm.words import split_words

WORD_HASH_BUCKETS = 64
METADATA_HASH_BUCKETS = 128
CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#$%&*+<=>@\\^_`|~[]{}",
    b"\n",
)
# Smoothing terms added to ratio denominators so very short texts do not give extreme values.
PADDING_WORDS, PADDING_BYTES = 8, 48
OVERLONG_BYTES = 20
# Character-class and four word ratios, their square roots, three length features and hash buckets.
NUM_COMPOSITION_FEATURES = 2 * (len(CHARACTER_CLASSES) + 4) + 3 + WORD_HASH_BUCKETS
# Cue-word features saturate at these ratios, so even sparse cue words give a strong signal.
CUE_SHARES = np.array([0.002, 0.01, 0.05])


@dataclass(frozen=True)
class TextView:
    """Text feature extractor. `cues` holds the hashes of each aspect's cue words."""

    cues: Sequence[np.ndarray]

    @property
    def width(self) -> int:
        return NUM_COMPOSITION_FEATURES + len(self.cues) * len(CUE_SHARES)

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return a row per full text: composition, hashed word frequencies and cue-word ratios."""
        chunks = (
            batch["text"]
            for batch in chunk_batches([pa.record_batch({"text": texts})], "text")
        )
        matrices = [
            np.hstack([_composition_features(chunk), *self._cue_shares(chunk)])
            for chunk in chunks
        ]
        return np.vstack(matrices, dtype=np.float32)

    def _cue_shares(self, texts: pa.Array) -> Iterator[np.ndarray]:
        rows, hashes = term_hashes(texts)
        n_words = np.bincount(rows, minlength=len(texts)) + PADDING_WORDS
        for cue_hashes in self.cues:
            is_cue = pc.is_in(hashes, pa.array(cue_hashes)).to_numpy(
                zero_copy_only=False
            )
            cue_ratio = np.bincount(rows[is_cue], minlength=len(texts)) / n_words
            yield np.minimum(cue_ratio[:, None] / CUE_SHARES, 1)


def hash_metadata(documents: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each column's value to a bucket. Numbers are log2-binned; null is its own category."""

    def hash_column(name: str) -> Column:
        value = F.col(name)
        if isinstance(documents.schema[name].dataType, NumericType):
            value = F.floor(F.log2(value.cast("double") + 1))
        return F.pmod(F.hash(F.lit(name), value), F.lit(METADATA_HASH_BUCKETS))

    return F.array(*map(hash_column, columns)).cast("array<int>")


def metadata_features(buckets: pa.Array) -> np.ndarray:
    """Multi-hot encode the metadata hash buckets, with one row per document."""
    features = np.zeros((len(buckets), METADATA_HASH_BUCKETS), np.float32)
    features[
        pc.list_parent_indices(buckets).to_numpy(), pc.list_flatten(buckets).to_numpy()
    ] = 1
    return features


def _composition_features(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    text_bytes = np.split(data, offsets[1:-1])
    histograms = np.array([np.bincount(text, minlength=256) for text in text_bytes])
    char_counts = [
        histograms[:, list(char_class)].sum(axis=1) for char_class in CHARACTER_CLASSES
    ]

    words = split_words(pc.ascii_lower(texts))
    rows = counts_to_group_ids(words.counts)
    hashes = words.hashes()

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.bincount(rows, mask, len(texts))

    stop_hashes = split_words(pa.array(sorted(STOP_WORDS))).hashes()
    sorted_keys = np.sort(rows << 40 | (hashes >> 24).view(np.int64))
    is_stop_word = pc.is_in(hashes, pa.array(stop_hashes)).to_numpy(
        zero_copy_only=False
    )
    is_adjacent_dup = ~key_change_mask(rows, hashes)
    is_dup = ~key_change_mask(sorted_keys)
    is_overlong = words.ends - words.starts > OVERLONG_BYTES
    word_counts = list(
        map(count_per_text, (is_stop_word, is_adjacent_dup, is_dup, is_overlong))
    )
    buckets = rows * WORD_HASH_BUCKETS + (hashes % WORD_HASH_BUCKETS).view(np.int64)
    frequencies = np.bincount(
        buckets, minlength=len(texts) * WORD_HASH_BUCKETS
    ).reshape(-1, WORD_HASH_BUCKETS)

    n_words = words.counts + PADDING_WORDS
    ratios = np.vstack(
        [char_counts / (np.diff(offsets) + PADDING_BYTES), word_counts / n_words]
    )
    length_stats = [
        np.log(n_words),
        PADDING_WORDS / n_words,
        np.log1p(np.diff(offsets) / n_words),
    ]
    return np.vstack([ratios, np.sqrt(ratios), length_stats, frequencies.T / n_words]).T
