"""Phrase deduplication: remove passages seen in an earlier document using Aho-Corasick automata.

`stretches` partitions candidate text so that identical phrases land in the same shard. Each shard
counts fingerprints to find the repeated phrases, compiles them into an automaton and scans its text
with it. Occurrences are therefore matched on the actual words rather than on their hashes.
"""

from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.arrays import Batches, chunk_batches, ngram_hashes, concat_ranges
from sensorlake.llm.stretches import Matcher, covered_units, with_repeats
from sensorlake.llm.words import Words, split_words

MAX_ANCHOR_WORDS = 1 << 15
# The automaton scans a state's transitions linearly, so each word is encoded as two code points
# from small alphabets. The alphabets are disjoint, so a match can only start at a word boundary.
FIRST_LETTERS = 48


@dataclass(frozen=True)
class PhraseMatcher(Matcher):
    """Matches word n-grams using an Aho-Corasick automaton built from the repeated ones."""

    window: int
    max_anchor_units: int = MAX_ANCHOR_WORDS

    @property
    def anchor_width(self) -> int:
        return max(self.window // 4, min(self.window, 5))

    def grams(self, texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        return ngram_hashes(words.hashes(), width), words.bounds

    def excerpts(
        self, texts: pa.Array, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> pa.Array:
        words = split_words(texts)
        return words.joined(concat_ranges(words.bounds[rows] + starts, sizes), sizes)

    def classes(self, texts: pa.Array, copy_counts: np.ndarray) -> np.ndarray:
        words = split_words(texts)
        fingerprints, counts = words.grams(self.window)
        starts = concat_ranges(words.bounds[:-1], counts)
        _, first_idx, inverse = np.unique(
            fingerprints, return_index=True, return_inverse=True
        )
        repeat_starts = starts[
            first_idx[np.bincount(inverse, np.repeat(copy_counts, counts)) > 1]
        ]

        class_ids = np.arange(words.bounds[-1])
        if len(repeat_starts):
            encoded_text = _encode_as_code_points(words)
            automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            for start in repeat_starts.tolist():
                automaton.add_word(
                    encoded_text[2 * start : 2 * (start + self.window)], start
                )
            automaton.make_automaton()
            matches = np.fromiter(
                chain.from_iterable(automaton.iter(encoded_text)), np.int64
            )
            end_indices, phrase_ids = matches.reshape(-1, 2).T
            class_ids[end_indices // 2 - self.window + 1] = phrase_ids
        return class_ids[starts]


def remove_repeated_phrases(
    documents: DataFrame, window: int = 13, max_anchor_words: int = MAX_ANCHOR_WORDS
) -> DataFrame:
    """Remove every n-gram of `window` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. The first document to
    contain a passage keeps all its occurrences. Returns `doc_id`, `n_words`, `n_removed` and `text`
    (the remaining words joined by single spaces). Texts are never truncated, and null is treated as
    empty. Rows with the same id are not deduplicated against each other, and rows with a null id
    are dropped. Other columns are ignored, and empty input gives empty output.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")

    def remove_repeats(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches, "text"):
            words = split_words(chunk["text"])
            kept_indices = np.flatnonzero(
                ~covered_units(chunk["runs"], words.bounds, window)
            )
            kept_counts = np.diff(np.searchsorted(kept_indices, words.bounds))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_words": words.counts,
                    "n_removed": words.counts - kept_counts,
                    "text": words.joined(kept_indices, kept_counts),
                }
            )

    return (
        with_repeats(
            documents, PhraseMatcher(window, max_anchor_words), earlier_only=True
        )
        .mapInArrow(
            remove_repeats, "doc_id long, n_words long, n_removed long, text binary"
        )
        .withColumn("text", F.col("text").cast("string"))
    )


def _encode_as_code_points(words: Words) -> str:
    word_ids = words.strings().dictionary_encode().indices.to_numpy()
    code_points = (
        np.column_stack(
            [word_ids % FIRST_LETTERS, FIRST_LETTERS + word_ids // FIRST_LETTERS]
        )
        + 1
    )
    return code_points.astype("<u4").tobytes().decode("utf-32-le")
