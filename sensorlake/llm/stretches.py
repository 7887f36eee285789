"""Minimizer-based blocking that co-locates every occurrence of a window in one small block.

A window is a fixed number of consecutive units, such as bytes or words. Its anchor (minimizer) is
the minimum hash of its shorter n-grams, so identical windows share an anchor at any position.
Consecutive windows with the same anchor form a segment (Roberts et al., 2004).

A segment whose anchor occurs once in the corpus cannot contain a repeat, so its text is never
shuffled. Identical segments are deduplicated and shuffled once with their count. The rest are
grouped by anchor into blocks for exact matching. Segments of an oversized anchor are split again
using longer n-grams, and finally whole windows, so block size is independent of corpus size.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake.llm.arrays import (
    Batches,
    key_change_mask,
    chunk_batches,
    counts_to_group_ids,
    concat_ranges,
    run_starts,
    sliding_reduce,
)
from sensorlake.llm.steps import (
    select_id_and_text,
    key_counts,
    salted_join,
    stored,
    stores_its_result,
)
from sensorlake.primitives.relational import (
    repartition_if_few_splits,
    repartition_for_parallelism,
)

CONTENT_KEY = ["anchor", "digest"]
SEGMENT_SCHEMA = """copies long, first_doc long, start int, windows int, anchor long, digest long,
    periodic boolean"""
EXCERPT_SCHEMA = """anchor long, digest long, crowded boolean, matches long, copies long,
    first_doc long, windows int, text binary"""
REPEAT_SCHEMA = "anchor long, digest long, offset int, windows int, first_doc long"
# Each recursive split shortens segments by this factor.
SHRINK_FACTOR = 8


class Matcher(ABC):
    """Defines the unit of text and how repeats are detected within a block."""

    window: int
    anchor_width: int
    block_bytes = 1 << 17
    max_anchor_units = 1 << 16

    @abstractmethod
    def grams(self, texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the `width`-gram starting at each unit, and per-text unit offsets."""

    @abstractmethod
    def excerpts(
        self, texts: pa.Array, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> pa.Array:
        """Extract ranges of units from the given rows, as bytes."""

    @abstractmethod
    def classes(self, texts: pa.Array, copies: np.ndarray) -> np.ndarray:
        """Return a class id per window, in text order. Ids match exactly when the windows do."""


def with_repeats(
    documents: DataFrame, matcher: Matcher, earlier_only: bool = False
) -> DataFrame:
    """Return each document's `doc_id`, binary `text` and `runs` of repeated windows (or null).

    A run has a `start` and a number of `windows`. A window is repeated if it also occurs at any
    other position or, with `earlier_only`, in a document with a smaller id.
    """
    texts = select_id_and_text(documents)
    key, doc_id = F.col("doc_id"), F.col("id")
    if not key_counts(texts, "doc_id").where(F.col("matches") > 1).isEmpty():
        key = F.struct("doc_id", F.xxhash64("text").alias("version"))
        doc_id = F.col("id.doc_id")
    texts = texts.select("doc_id", key.alias("id"), F.col("text").cast("binary"))

    # When the first occurrence is irrelevant, a constant `first_doc` produces longer runs.
    first_doc = F.col("doc_id") if earlier_only else F.lit(0)
    provenance_columns = {
        "copies": F.lit(1).cast("long"),
        "first_doc": first_doc.cast("long"),
    }
    repeats_df = _find_repeats(
        repartition_if_few_splits(texts).withColumns(provenance_columns),
        matcher,
        matcher.anchor_width,
    )
    if earlier_only:
        repeats_df = repeats_df.where(F.col("first_doc") < doc_id)
    runs_df = repeats_df.groupBy("id").agg(
        F.collect_list(F.struct("start", "windows")).alias("runs")
    )
    return texts.join(runs_df, "id", "left").drop("id")


def covered_units(runs: pa.Array, offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return a boolean mask of the units covered by any window in `runs`."""
    starts, window_counts = (field.to_numpy() for field in runs.flatten().flatten())
    starts = starts + offsets[runs.value_parent_indices().to_numpy()]
    start_counts = np.bincount(starts, minlength=offsets[-1] + 1)
    end_counts = np.bincount(
        starts + window_counts + window_size - 1, minlength=offsets[-1] + 1
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _find_repeats(texts: DataFrame, matcher: Matcher, width: int) -> DataFrame:
    """Find runs of repeated windows. Each text occurs `copies` times, first in `first_doc`."""
    candidates_df = _find_candidate_segments(texts, matcher, width)
    excerpts_df = stored(_distinct_excerpts(texts, candidates_df, matcher))
    repeats_df = (
        repartition_for_parallelism(excerpts_df.where(~F.col("crowded")), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(lambda batches: _match_excerpts(batches, matcher), REPEAT_SCHEMA)
    )
    repeats_df = stored(repeats_df)
    oversized_df = excerpts_df.where("crowded")
    if not oversized_df.isEmpty():
        segments_df = oversized_df.select(
            F.struct(*CONTENT_KEY).alias("id"), "copies", "first_doc", "text"
        )
        subsegment_runs_df = _find_repeats(
            segments_df,
            matcher,
            matcher.window - (matcher.window - width) // SHRINK_FACTOR,
        )
        repeats_df = repeats_df.unionByName(stored(_merge_runs(subsegment_runs_df)))
    occurrences_df = candidates_df.select("id", "start", *CONTENT_KEY)
    return salted_join(
        occurrences_df, repeats_df, CONTENT_KEY, ["id", "start"], counts=excerpts_df
    ).select(
        "id", (F.col("start") + F.col("offset")).alias("start"), "windows", "first_doc"
    )


def _merge_runs(subsegment_runs_df: DataFrame) -> DataFrame:
    """Merge adjacent subsegment runs into maximal runs within each parent segment."""
    window_spec = Window.partitionBy("id", "first_doc").orderBy("start")
    cumulative_gap = (
        F.col("start") + F.col("windows") - F.sum("windows").over(window_spec)
    )
    return (
        subsegment_runs_df.withColumn("run", cumulative_gap)
        .groupBy("id", "first_doc", "run")
        .agg(
            F.min("start").alias("offset"),
            F.sum("windows").cast("int").alias("windows"),
        )
        .select("id.*", "offset", "windows", "first_doc")
    )


@stores_its_result
def _find_candidate_segments(
    texts: DataFrame, matcher: Matcher, width: int
) -> DataFrame:
    """Return segments whose anchor occurs more than once, marking oversized anchors `crowded`."""
    schema = StructType([texts.schema["id"], *StructType.fromDDL(SEGMENT_SCHEMA)])
    segments_df = stored(
        texts.mapInArrow(
            lambda batches: _split_into_segments(batches, matcher, width), schema
        )
    )
    total_units = F.sum(F.col("windows") + matcher.window - 1)
    anchor_stats_df = segments_df.groupBy("anchor").agg(
        F.count("*").alias("matches"),
        F.sum(F.col("copies") + F.col("periodic").cast("int")).alias("occurrences"),
        (
            (total_units > matcher.max_anchor_units) & F.lit(width < matcher.window)
        ).alias("crowded"),
    )
    repeated_anchors_df = stored(
        anchor_stats_df.where(F.col("occurrences") > 1).drop("occurrences")
    )
    return salted_join(
        segments_df.drop("periodic"), repeated_anchors_df, ["anchor"], ["id", "start"]
    )


def _split_into_segments(batches: Batches, matcher: Matcher, width: int) -> Batches:
    ngrams_per_window = matcher.window - width + 1
    for chunk in chunk_batches(batches, "text"):
        hashes, offsets = matcher.grams(chunk["text"], width)
        anchors = sliding_reduce(hashes, ngrams_per_window, np.minimum)
        rows, starts, counts = _anchor_runs(
            anchors, offsets, matcher.window, ngrams_per_window
        )
        segment_slices = map(
            slice, starts.tolist(), (starts + counts + ngrams_per_window - 1).tolist()
        )
        digests = map(
            xxhash.xxh3_64_intdigest,
            map(memoryview(hashes).__getitem__, segment_slices),
        )
        # A segment can only repeat internally if it extends past its anchor's first occurrence.
        anchor_recurrences = np.flatnonzero(hashes[: len(anchors)][:-1] == anchors[1:])
        count_before_first, count_before_last = np.searchsorted(
            anchor_recurrences, [starts, starts + counts - 1]
        )
        yield pa.record_batch(
            {
                **{
                    name: chunk[name].take(rows)
                    for name in ("id", "copies", "first_doc")
                },
                "start": (starts - offsets[rows]).astype(np.int32),
                "windows": counts.astype(np.int32),
                "anchor": anchors[starts].view(np.int64),
                "digest": np.fromiter(digests, np.uint64, len(starts)).view(np.int64),
                "periodic": count_before_last > count_before_first,
            }
        )


def _anchor_runs(
    anchors: np.ndarray, offsets: np.ndarray, window_size: int, max_windows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's text index, start and window count. Segments never span texts."""
    window_ends = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    is_boundary = np.zeros(offsets[-1] + 1, bool)
    is_boundary[: len(anchors)] = key_change_mask(anchors)
    is_boundary[offsets] = is_boundary[window_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    segment_counts = np.where(
        boundaries[:-1] < window_ends[rows], -(-np.diff(boundaries) // max_windows), 0
    )
    run_ids = counts_to_group_ids(segment_counts)
    starts = boundaries[run_ids] + max_windows * concat_ranges(
        np.zeros_like(segment_counts), segment_counts
    )
    return (
        rows[run_ids],
        starts,
        np.minimum(boundaries[run_ids + 1] - starts, max_windows),
    )


def _distinct_excerpts(
    texts: DataFrame, candidates_df: DataFrame, matcher: Matcher
) -> DataFrame:
    """Deduplicate segments and extract the text of each from one of its occurrences."""
    distinct_df = candidates_df.groupBy(*CONTENT_KEY, "crowded").agg(
        F.count("*").alias("matches"),
        F.sum("copies").alias("copies"),
        F.min("first_doc").alias("first_doc"),
        F.min("windows").alias("windows"),
        F.min_by("start", "id").alias("start"),
        F.min("id").alias("id"),
    )
    requested_segments = F.collect_list(
        F.struct(*distinct_df.drop("id").columns)
    ).alias("wanted")

    def extract_excerpts(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches, "text"):
            segments = pa.RecordBatch.from_struct_array(chunk["wanted"].flatten())
            rows = chunk["wanted"].value_parent_indices().to_numpy()
            sizes = segments["windows"].to_numpy() + matcher.window - 1
            excerpts = matcher.excerpts(
                chunk["text"], rows, segments["start"].to_numpy(), sizes
            )
            yield segments.drop_columns("start").append_column("text", excerpts)

    requests_df = texts.select("id", "text").join(
        distinct_df.groupBy("id").agg(requested_segments), "id"
    )
    return requests_df.drop("id").mapInArrow(extract_excerpts, EXCERPT_SCHEMA)


def _match_excerpts(batches: Batches, matcher: Matcher) -> Batches:
    for block in _blocks(batches, matcher.block_bytes):
        counts = block["windows"].to_numpy()
        copies = block["copies"].to_numpy()
        rows, class_ids = counts_to_group_ids(counts), matcher.classes(
            block["text"], copies
        )
        first_docs = np.full(class_ids.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(first_docs, class_ids, block["first_doc"].to_numpy()[rows])
        is_repeated = np.bincount(class_ids, copies[rows])[class_ids] > 1
        first_docs = first_docs[class_ids]

        starts = run_starts(rows, is_repeated, first_docs)
        lengths = np.diff(starts, append=len(rows))[is_repeated[starts]]
        starts = starts[is_repeated[starts]]
        yield pa.record_batch(
            {
                **{name: block[name].take(rows[starts]) for name in CONTENT_KEY},
                "offset": (starts - np.searchsorted(rows, rows[starts])).astype(
                    np.int32
                ),
                "windows": lengths.astype(np.int32),
                "first_doc": first_docs[starts],
            }
        )


def _blocks(batches: Batches, target_bytes: int) -> Iterator[pa.RecordBatch]:
    """Rebatch anchor-sorted rows into blocks of about `target_bytes`, never splitting an anchor."""
    buffer: list[pa.RecordBatch] = []
    for chunk in chunk_batches(batches, "text", target_bytes):
        anchors = chunk["anchor"].to_numpy()
        last_group_start = run_starts(anchors)[-1]
        if last_group_start or (
            buffer and buffer[-1]["anchor"][-1].as_py() != anchors[0]
        ):
            yield pa.concat_batches([*buffer, chunk.slice(0, last_group_start)])
            buffer = []
        buffer.append(chunk.slice(last_group_start))
    if buffer:
        yield pa.concat_batches(buffer)
