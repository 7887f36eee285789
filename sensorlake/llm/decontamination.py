"""Detect benchmark contamination in training documents using BM25 retrieval and n-gram overlap.

Benchmark items are indexed, with long items split into multiple entries. Each document passage is
a query, and passages overlap so that a copied entry is fully contained in one of them. Items with
an entry that meets the threshold are then compared with the full document, scoring the question
and answer separately. A question that is only a small part of its item is also indexed on its own,
so it is detected even when the long answer is missing or paraphrased.

The corpus is scanned without a shuffle. The index is broadcast, and a benchmark over the size
limit is sharded into multiple indexes, each with its own term statistics and corpus scan.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from sensorlake.llm.arrays import (
    Batches,
    key_change_mask,
    chunk_batches,
    ngram_hashes,
    counts_to_group_ids,
    concat_ranges,
)
from sensorlake.llm.block_max import BlockMaxIndex
from sensorlake.llm.steps import select_id_and_text, stored, with_exclusive_prefix_sum
from sensorlake.llm.words import Words, split_terms
from sensorlake.primitives.relational import (
    empty_frame,
    partition_values,
    repartition_if_few_splits,
    union_all,
)

MATCH_SCHEMA = StructType(
    [StructField(name, LongType()) for name in ("doc_id", "item_id")]
    + [
        StructField(name, DoubleType())
        for name in ("bm25", "overlap", "question_overlap", "answer_overlap")
    ]
)
MATCHES = to_arrow_schema(MATCH_SCHEMA)
ITEM_PARTS = ("question", "answer")
# A question with less than this fraction of its item's words cannot reliably retrieve the item.
DOMINANT_SHARE = 0.75
# Applied to reversed text: captures the last sentence or line, if a boundary precedes it.
REVERSED_LAST_SENTENCE_PATTERN = r"(?s)^(\s*\S.*?)(?:\s[.?!]|\n)"


@dataclass(frozen=True)
class LeakSpec:
    """Thresholds and index settings for leak detection.

    An item has leaked if at least `min_overlap` of its words are covered by n-grams of length
    `gram_words` shared with a document. It has also leaked if `min_question_overlap` of its
    question is covered, unless the question is shorter than `min_question_words` and therefore
    too generic. `min_score` is the normalized BM25 score a passage needs to retrieve an entry.
    """

    min_score: float = 0.5
    min_overlap: float = 0.5
    min_question_overlap: float = 0.8
    min_question_words: int = 13
    gram_words: int = 4
    entry_words: int = 64
    max_index_bytes: int = 1 << 24


def split_question_answer(benchmark: DataFrame) -> DataFrame:
    """Split each item's `text` into `question` and `answer`; the last sentence is the answer."""
    answer = F.reverse(
        F.regexp_extract(F.reverse("text"), REVERSED_LAST_SENTENCE_PATTERN, 1)
    )
    question = F.left("text", F.length("text") - F.length(answer))
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    documents: DataFrame, items: DataFrame, spec: LeakSpec = LeakSpec()
) -> DataFrame:
    """Return one row per document and leaked item, with its best `bm25` score and overlap ratios.

    Items have `item_id`, `question` and `answer`. Matching ignores case, punctuation and spacing.
    A question or answer without words has a null overlap, and an item or document without words
    never matches. Texts are not truncated. Items are deduplicated, but documents are not.
    Documents with a null id are skipped, other columns are ignored, and empty input yields no rows.
    """
    text_cols = [
        F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
        for name in ITEM_PARTS
    ]
    item_bytes = F.octet_length("question") + F.octet_length("answer") + 1
    items = items.select(F.col("item_id").cast("long"), *text_cols).distinct()
    items = with_exclusive_prefix_sum(items, items.columns, item_bytes, "shard")
    items = stored(
        items.withColumn("shard", F.floor(F.col("shard") / spec.max_index_bytes))
    )
    spark, texts = documents.sparkSession, repartition_if_few_splits(
        select_id_and_text(documents)
    )
    texts = texts.withColumn("text", F.make_valid_utf8("text"))

    def find_shard_leaks(shard: int) -> DataFrame:
        finder = _LeakFinder(items.where(F.col("shard") == shard).toArrow(), spec)
        return stored(texts.mapInArrow(finder.find, MATCH_SCHEMA))

    shard_leaks = [
        find_shard_leaks(shard) for shard in partition_values(items, "shard")
    ]
    return union_all([empty_frame(spark, MATCH_SCHEMA), *shard_leaks])


def flag_leaks(
    documents: DataFrame, items: DataFrame, spec: LeakSpec = LeakSpec()
) -> DataFrame:
    """Return a `contaminated` flag and the highest-overlap leak, if any, for each document.

    Ties are broken by the smallest `item_id`. Documents with a null id are skipped.
    """
    leaks = find_leaks(documents, items, spec)
    details = F.struct(*leaks.drop("doc_id").columns)
    top_leak = F.min_by(details, F.struct(-F.col("overlap"), "item_id")).alias("leak")
    return (
        select_id_and_text(documents)
        .join(leaks.groupBy("doc_id").agg(top_leak), "doc_id", "left")
        .select("doc_id", F.col("leak").isNotNull().alias("contaminated"), "leak.*")
    )


class _LeakFinder:
    """An index over one shard of benchmark items. Spark broadcasts it with the task closure."""

    def __init__(self, items: pa.Table, spec: LeakSpec):
        self._spec = spec
        self._item_ids = items["item_id"].to_pylist()
        self._question_lengths = split_terms(items["question"].combine_chunks()).counts
        texts = pc.binary_join_element_wise(items["question"], items["answer"], " ")
        words = split_terms(texts.combine_chunks())
        encoded = words.strings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._bounds = words.bounds
        self._terms = encoded.indices.to_numpy().astype(np.int64)

        self._is_telling = self._question_lengths >= max(spec.min_question_words, 1)
        is_minor_question = self._question_lengths < DOMINANT_SHARE * words.counts
        question_indices = np.flatnonzero(self._is_telling & is_minor_question)
        # Each item and each separately indexed question is a span, split evenly into entries.
        span_items = np.append(np.arange(len(items)), question_indices)
        span_lengths = np.append(words.counts, self._question_lengths[question_indices])
        entry_counts = -(-span_lengths // spec.entry_words)
        span_ids = counts_to_group_ids(entry_counts)
        ordinals = concat_ranges(np.zeros_like(entry_counts), entry_counts)
        entry_lengths = (span_lengths[span_ids] + ordinals) // entry_counts[span_ids]
        entry_terms = self._terms[concat_ranges(words.bounds[span_items], span_lengths)]
        self._entry_items = span_items[span_ids]
        self._index = (
            BlockMaxIndex(entry_terms, entry_lengths) if len(entry_lengths) else None
        )

    def find(self, batches: Batches) -> Batches:
        """Yield the leaks found in the given document batches."""
        for chunk in chunk_batches(batches, "text") if self._index else ():
            words = split_terms(chunk["text"])
            terms = (
                pc.index_in(words.strings(), self._vocabulary).fill_null(-1).to_numpy()
            )
            leaks = []
            for (row, item), score in self._retrieve(words, terms).items():
                overlaps = self._overlaps(
                    item, terms[words.bounds[row] : words.bounds[row + 1]]
                )
                if self._has_leaked(item, *overlaps[:2]):
                    doc_id = chunk["doc_id"][row].as_py()
                    leaks.append((doc_id, self._item_ids[item], score, *overlaps))
            if leaks:
                yield pa.record_batch(list(map(list, zip(*leaks))), schema=MATCHES)

    def _has_leaked(
        self, item: int, overlap: float, question_overlap: float | None
    ) -> bool:
        if overlap >= self._spec.min_overlap:
            return True
        return (
            self._is_telling[item]
            and question_overlap >= self._spec.min_question_overlap
        )

    def _retrieve(
        self, words: Words, terms: np.ndarray
    ) -> dict[tuple[int, int], float]:
        """Return the best score for each (document, item) pair that meets the threshold.

        Passages are sliding windows of `2 * entry_words` words with a stride of `entry_words`.
        """
        stride = self._spec.entry_words
        vocab_size = len(self._vocabulary)
        passage_counts = np.maximum(-(-words.counts // stride) - 1, 1)
        rows = counts_to_group_ids(passage_counts)
        starts = words.bounds[rows] + stride * concat_ranges(
            np.zeros_like(passage_counts), passage_counts
        )
        ends = np.minimum(starts + 2 * stride, words.bounds[rows + 1])

        in_vocab = np.flatnonzero(terms >= 0)
        lo, hi = np.searchsorted(in_vocab, [starts, ends])
        passage_term_keys = (
            counts_to_group_ids(hi - lo) * vocab_size
            + terms[in_vocab][concat_ranges(lo, hi - lo)]
        )
        passage_term_keys.sort()
        best_scores: dict[tuple[int, int], float] = {}
        queries = np.divmod(
            passage_term_keys[key_change_mask(passage_term_keys)], vocab_size
        )
        for passages, entries, scores in self._index.search(
            *queries, self._spec.min_score
        ):
            doc_item_pairs = zip(
                rows[passages].tolist(), self._entry_items[entries].tolist()
            )
            for pair, score in zip(doc_item_pairs, scores.tolist()):
                best_scores[pair] = max(best_scores.get(pair, 0.0), score)
        return best_scores

    def _overlaps(self, item: int, doc_terms: np.ndarray) -> list[float | None]:
        """Return the fractions of item, question and answer words covered by shared n-grams."""
        item_terms = self._terms[self._bounds[item] : self._bounds[item + 1]]
        width = min(self._spec.gram_words, len(item_terms))
        item_ngrams, doc_ngrams = (
            ngram_hashes((terms + 1).astype(np.uint64), width)
            for terms in (item_terms, doc_terms)
        )
        coverage_mask = (
            np.convolve(np.isin(item_ngrams, doc_ngrams), np.ones(width)) > 0
        )
        masks = coverage_mask, *np.split(coverage_mask, [self._question_lengths[item]])
        return [float(mask.mean()) if len(mask) else None for mask in masks]
