"""Learn cue words that are predictive of bad documents from labelled texts.

A few toxic or spam words barely affect a text's overall statistics, so the text view also counts
words that occur in documents labelled bad but rarely in good ones. There is no built-in word list.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.arrays import (
    Batches,
    key_change_mask,
    chunk_batches,
    counts_to_group_ids,
)
from sensorlake.llm.steps import top_n_rows
from sensorlake.llm.words import split_terms

# Minimum fraction of the documents containing a cue word that must be labelled bad.
MIN_PRECISION = 0.8
# An uninformative word reaches this score with probability below e^-10 (Chernoff bound).
MIN_EVIDENCE = 10.0
COUNT_SCHEMA = "aspect string, word long, holders long, bad long"


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word, ignoring case and surrounding punctuation."""
    terms = split_terms(texts)
    return counts_to_group_ids(terms.counts), terms.hashes().view(np.int64)


def learn_cue_words(
    labelled_df: DataFrame, good_priors: Mapping[str, float], most: int
) -> list[np.ndarray]:
    """Return cue word hashes per aspect, keeping the top `most` by evidence across all aspects.

    `labelled_df` has a valid UTF-8 `text` column and a label per aspect: 1 (good), 0 (bad) or null.
    Each word is counted once per document.
    """
    aspects = list(good_priors)

    def count_doc_frequencies(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches, "text"):
            rows, hashes = term_hashes(chunk["text"])
            order = np.argsort(hashes, kind="stable")
            distinct = order[key_change_mask(hashes[order], rows[order])]
            words, word_indices = np.unique(hashes[distinct], return_inverse=True)
            for aspect in aspects:
                labels = chunk[aspect].fill_null(-1).to_numpy()[rows[distinct]]
                doc_freq = np.bincount(word_indices[labels >= 0], minlength=len(words))
                bad_count = np.bincount(word_indices[labels == 0], minlength=len(words))
                columns = {"word": words, "holders": doc_freq, "bad": bad_count}
                yield pa.record_batch(
                    {"aspect": pa.repeat(aspect, len(words)), **columns}
                )

    counts = (
        labelled_df.select("text", *aspects)
        .mapInArrow(count_doc_frequencies, COUNT_SCHEMA)
        .groupBy("aspect", "word")
        .agg(F.sum("holders").alias("holders"), F.sum("bad").alias("bad"))
        .where((F.col("bad") > 0) & (F.col("bad") >= MIN_PRECISION * F.col("holders")))
    )
    doc_freq = F.col("holders")
    bad_count = F.col("bad")
    prior_map = F.create_map(
        *(F.lit(part) for pair in good_priors.items() for part in pair)
    )
    expected_good = doc_freq * prior_map[F.col("aspect")]
    good_count = doc_freq - bad_count
    evidence = bad_count * F.log(bad_count / (doc_freq - expected_good))
    evidence += good_count * F.log(F.greatest(good_count, F.lit(1)) / expected_good)
    significant_words = counts.where(
        (good_count < expected_good) & (evidence >= MIN_EVIDENCE)
    )
    cues = top_n_rows(
        significant_words, most, evidence.desc(), "aspect", "word"
    ).toArrow()
    return [
        cues.filter(pc.field("aspect") == aspect)["word"].to_numpy()
        for aspect in aspects
    ]
