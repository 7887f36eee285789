"""Cluster near-duplicate documents using MinHash with tensored banding (Andoni and Indyk, 2006).

Documents with identical shingle sets are collapsed to one representative. In each LSH bucket, every
member is verified against the pivot (the smallest id), which connects a near-duplicate cluster with
one comparison per member. A bucket that still spans several components may contain more matches.
Its members go through an exact similarity join on their rarest shingles (prefix filtering), so no
bucket is capped or expanded into all pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.arrays import Batches, chunk_batches, counts_to_group_ids
from sensorlake.llm.components import connected_components
from sensorlake.llm.minhash import (
    SKETCH_SCHEMA,
    MinHashSpec,
    verify_pairs,
    shingle_hashes,
    sketch,
)
from sensorlake.llm.steps import (
    select_id_and_text,
    key_counts,
    salted_join,
    stored,
    stores_its_result,
)
from sensorlake.primitives.relational import repartition_if_few_splits


@stores_its_result
def near_duplicate_groups(
    documents: DataFrame, /, spec: MinHashSpec = MinHashSpec()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each document.

    `component_id` is the smallest id in the connected component, and that document is kept. Only
    ASCII letters are lowercased. Every match is verified on the full shingle sets; by default, the
    false-negative rate at the threshold is below one in a million. Texts that are null or have no
    words match nothing, and long texts are not truncated. Rows with the same id share a component,
    and their matches are verified on their lexicographically greatest text. Rows with a null id are
    dropped, other columns are ignored, and empty input produces empty output.
    """
    texts = repartition_if_few_splits(select_id_and_text(documents))
    sketches = stored(
        texts.mapInArrow(lambda batches: sketch(batches, spec), SKETCH_SCHEMA)
    )
    distinct = stored(
        sketches.groupBy("digest").agg(
            F.min("doc_id").alias("id"),
            F.count("*").alias("matches"),
            F.first(F.when(F.col("n_shingles") > 0, F.col("halves"))).alias("halves"),
        )
    )
    memberships = _bucket_memberships(distinct)
    candidate_texts = texts.withColumnRenamed("doc_id", "id").join(
        memberships.select("id").distinct(), "id"
    )
    candidate_texts = stored(
        candidate_texts.groupBy("id").agg(F.max("text").alias("text"))
    )

    pivot_pairs = memberships.where(F.col("id") != F.col("pivot")).select("pivot", "id")
    components = connected_components(
        _verify_candidates(pivot_pairs, candidate_texts, spec)
    )
    unresolved = candidate_texts.join(
        _unresolved_members(memberships, components), "id"
    )
    extra_edges = _verify_candidates(
        _prefix_filter_pairs(unresolved, spec), candidate_texts, spec
    )
    if not extra_edges.isEmpty():
        components = connected_components(components.union(extra_edges))

    labels = _with_component(distinct.drop("halves"), components)
    members = salted_join(
        sketches.drop("halves"), labels, ["digest"], ["doc_id"], counts=distinct
    )
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(
        F.col("doc_id")
    )
    is_kept = component == F.col("doc_id")
    return members.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_kept.alias("kept")
    )


@stores_its_result
def _bucket_memberships(distinct: DataFrame) -> DataFrame:
    """Return (`id`, `bucket`) rows for non-singleton buckets, with their `size` and `pivot`."""
    # A half-band unique to one set cannot be part of a shared key. Dropping these prunes most keys.
    half_bands = distinct.select("id", F.explode("halves").alias("half"))
    shared_counts = stored(key_counts(half_bands, "half").where(F.col("matches") > 1))
    shared_half_bands = salted_join(half_bands, shared_counts, ["half"], ["id"])
    bucket_keys = stored(
        shared_half_bands.groupBy("id")
        .agg(F.collect_list("half").alias("halves"))
        .select("id", "halves", F.explode("halves").alias("one"))
        .select("id", "one", F.explode("halves").alias("other"))
        .where(F.col("one") < F.col("other"))
        .select("id", F.xxhash64("one", "other").alias("bucket"))
    )
    buckets = bucket_keys.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("id").alias("pivot")
    )
    buckets = stored(
        buckets.where(F.col("size") > 1).withColumn("matches", F.col("size"))
    )
    return salted_join(bucket_keys, buckets, ["bucket"], ["id"])


def _verify_candidates(
    pairs: DataFrame, texts: DataFrame, spec: MinHashSpec
) -> DataFrame:
    """Return the distinct pairs (two id columns) whose exact similarity meets the threshold."""
    with_texts = pairs = stored(pairs.toDF("left", "right").distinct())
    for side, other_side in (("left", "right"), ("right", "left")):
        side_texts = texts.select("id", F.col("text").cast("binary")).toDF(
            side, f"{side}_text"
        )
        with_texts = salted_join(
            with_texts, side_texts, [side], [other_side], counts=key_counts(pairs, side)
        )
    verified_pairs = with_texts.mapInArrow(
        lambda batches: verify_pairs(batches, spec), "left long, right long"
    )
    return stored(verified_pairs)


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )


def _unresolved_members(memberships: DataFrame, components: DataFrame) -> DataFrame:
    """Return member `id` and `component` for buckets where untested pairs may merge components."""
    labelled = stored(_with_component(memberships.where(F.col("size") > 2), components))
    spans_components = F.min("component") != F.max("component")
    buckets = labelled.groupBy("bucket").agg(
        F.count("*").alias("matches"), spans_components.alias("split")
    )
    members = salted_join(labelled, stored(buckets.where("split")), ["bucket"], ["id"])
    return members.select("id", "component").distinct()


def _prefix_filter_pairs(members: DataFrame, spec: MinHashSpec) -> DataFrame:
    """Generate cross-component candidate pairs by prefix filtering (Xiao et al., WWW 2008).

    With shingles sorted by ascending frequency, the overlap of two sets is bounded by the smaller
    suffix length (`rest`), counted from their first common shingle.
    """
    prefixes = _prefix_shingles(members, spec)
    shingle_stats = key_counts(prefixes, "shingle", "component").groupBy("shingle")
    shingle_stats = shingle_stats.agg(
        F.max_by("component", "matches").alias("largest"),
        F.count("*").alias("components"),
        F.sum("matches").alias("matches"),
    )
    shingle_stats = stored(shingle_stats.where(F.col("components") > 1))
    # The smaller set in a pair needs a suffix long enough to match a set of its own size.
    can_be_smaller = (
        F.col("rest") * (100 + spec.percent) >= F.col("size") * 2 * spec.percent
    )
    probe_flags = F.when(can_be_smaller, F.lit([True, False])).otherwise(F.lit([True]))
    minority_prefixes = (
        salted_join(prefixes, shingle_stats, ["shingle"], ["id"])
        .where(F.col("component") != F.col("largest"))
        .select(
            "shingle",
            F.explode(probe_flags).alias("smaller"),
            F.struct("id", "component", "size", "rest").alias("other"),
        )
    )
    flagged_prefixes = prefixes.withColumn("smaller", can_be_smaller)
    counts = shingle_stats.withColumn("smaller", F.explode(F.lit([True, False])))
    candidates = salted_join(
        flagged_prefixes, minority_prefixes, ["shingle", "smaller"], ["id"], counts
    )
    max_overlap = F.least("rest", "other.rest")
    total_size = F.col("size") + F.col("other.size")
    return (
        candidates.where(F.col("component") != F.col("other.component"))
        .where(max_overlap * (100 + spec.percent) >= total_size * spec.percent)
        .select(F.least("id", "other.id"), F.greatest("id", "other.id"))
    )


@stores_its_result
def _prefix_shingles(members: DataFrame, spec: MinHashSpec) -> DataFrame:
    """Return each set's prefix: the shingles that could be the first it shares with a match."""

    def explode_shingles(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches, "text"):
            shingle_sets = shingle_hashes(chunk["text"], spec.shingle_words)
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            row_indices = counts_to_group_ids(sizes)
            columns = {
                name: chunk[name].take(row_indices) for name in ("id", "component")
            }
            shingles = np.concatenate(shingle_sets).view(np.int64)
            yield pa.record_batch(
                {**columns, "size": sizes[row_indices], "shingle": shingles}
            )

    schema = "id long, component long, size long, shingle long"
    shingles = stored(members.mapInArrow(explode_shingles, schema))
    shared_counts = key_counts(shingles, "shingle").where(F.col("matches") > 1)
    shared_counts = stored(shared_counts.withColumn("frequency", F.col("matches")))
    suffix_window = Window.partitionBy("id").orderBy(
        F.desc("frequency"), F.desc("shingle")
    )
    return (
        salted_join(shingles, shared_counts, ["shingle"], ["id"])
        .withColumn("rest", F.row_number().over(suffix_window).cast("long"))
        .where(F.col("rest") * 100 >= F.col("size") * spec.percent)
        .drop("frequency")
    )
