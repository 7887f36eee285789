"""MinHash sketches and exact Jaccard similarity verification for sets of word shingles."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sensorlake.llm.arrays import Batches, chunk_batches, ngram_hashes, mix64
from sensorlake.llm.words import split_words

SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, halves array<long>"
SHINGLES_PER_STEP = 2048


@dataclass(frozen=True)
class MinHashSpec:
    """MinHash LSH parameters. Documents match if their Jaccard similarity is at least `percent`%.

    A sketch has `halves` half-bands of `half_width` minhashes, and each pair of half-bands forms
    the key of one LSH table. With the defaults, 72 minhashes replace the 1,656 needed for 276
    independent tables of width six.
    """

    shingle_words: int = 5
    percent: int = 80
    halves: int = 24
    half_width: int = 3
    seed: int = 0

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no LSH bucket."""
        match_prob = similarity**self.half_width
        return (1 - match_prob) ** self.halves + self.halves * match_prob * (
            1 - match_prob
        ) ** (self.halves - 1)


def shingle_hashes(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text with fewer than `width` words forms a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    ngrams = ngram_hashes(word_hashes, width)

    def get_distinct_shingles(start: int, end: int) -> np.ndarray:
        if end - start < width:
            return ngram_hashes(word_hashes[start:end], end - start)
        sorted_hashes = np.sort(ngrams[start : end - width + 1])
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]

    return [
        get_distinct_shingles(start, end)
        for start, end in pairwise(words.bounds.tolist())
    ]


def sketch(batches: Batches, spec: MinHashSpec) -> Batches:
    """Compute each document's shingle count, shingle set digest and one hash per half-band."""
    shape = (spec.halves, spec.half_width, 1)
    rng = np.random.default_rng(spec.seed)
    multipliers = rng.integers(1 << 64, size=shape, dtype=np.uint64) | 1
    for chunk in chunk_batches(batches, "text"):
        shingle_sets = shingle_hashes(chunk["text"], spec.shingle_words)
        signatures = np.full(
            (len(shingle_sets), *shape[:2]), np.iinfo(np.uint64).max, np.uint64
        )
        for signature, shingles in zip(signatures, shingle_sets):
            for start in range(0, len(shingles), SHINGLES_PER_STEP):
                permuted = multipliers * shingles[start : start + SHINGLES_PER_STEP]
                np.minimum(signature, permuted.min(axis=2), out=signature)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "halves": list(mix64(signatures).sum(axis=2).view(np.int64)),
            }
        )


def verify_pairs(batches: Batches, spec: MinHashSpec) -> Batches:
    """Keep the (`left`, `right`) pairs whose unhashed shingles meet the Jaccard threshold."""
    cached_text, left_shingles = None, set()
    for batch in batches:
        match_mask = []
        for left_text, right_text in zip(batch["left_text"], batch["right_text"]):
            if left_text != cached_text:
                cached_text = left_text
                left_shingles = _shingles(left_text.as_py(), spec.shingle_words)
            right_shingles = _shingles(right_text.as_py(), spec.shingle_words)
            overlap = len(left_shingles & right_shingles)
            match_mask.append(
                100 * overlap
                >= spec.percent * (len(left_shingles) + len(right_shingles) - overlap)
            )
        yield batch.select(["left", "right"]).filter(pa.array(match_mask, pa.bool_()))


def _shingles(text: bytes, width: int) -> set[bytes]:
    words = text.lower().split()
    return set(
        map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(width, len(words))))),
        )
    )
