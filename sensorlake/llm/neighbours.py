"""Approximate nearest neighbour search by inner product, for any number of vectors and queries.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Hashing on
the id prevents skew from duplicate vectors. Each task searches one shard for one query block using
`projected_search`. No broadcast or training step is needed.

Shards are searched in rounds of increasing size, and each query carries its current k-th best
result into the next round. Early stopping therefore uses the best results across all shards
searched so far, and a query produces a small multiple of k rows per round instead of k per shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sensorlake.llm.projected_search import ProjectedIndex, chi_square_quantile
from sensorlake.llm.steps import stored, task_count
from sensorlake.primitives.relational import empty_frame

QUERIES_PER_STEP = 2_048
RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SearchSpec:
    """Parameters for approximate nearest neighbour search.

    `confidence` is the minimum probability of finding a true neighbour, so it bounds the recall.
    The first round searches `round_growth` shards, and each later round multiplies the total
    searched by that factor.
    """

    projections: int = 8
    confidence: float = 0.97
    leaf_size: int = 64
    shard_components: int = 1 << 20
    block_queries: int = 16_384
    round_growth: int = 8
    seed: int = 0

    def __post_init__(self):
        if self.round_growth < 2 or not 0 < self.confidence < 1:
            raise ValueError(
                f"Need round_growth >= 2 and 0 < confidence < 1, not {self}"
            )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, spec: SearchSpec = SearchSpec()
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, `rank`, `vec_id` and exact `score`.

    Both inputs need `vec_id` and `embedding`. A query never matches its own id, and ties go to the
    smaller id. Rows with a null id are dropped, as are vectors that are null, all zero or contain a
    null or non-finite component. Shorter vectors are zero-padded. Queries are deduplicated, but
    vectors are not. Other columns are ignored, and an empty input produces empty output.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries).distinct()
    (vector_count, vector_dim), (query_count, query_dim) = _count_and_dimension(
        vectors
    ), _count_and_dimension(queries)
    dim = max(vector_dim, query_dim)
    num_shards = max(1, math.ceil(vector_count * dim / spec.shard_components))
    num_blocks = max(1, math.ceil(query_count / spec.block_queries))
    projection = np.random.default_rng(spec.seed).standard_normal(
        (dim + 1, spec.projections)
    )
    quantile = chi_square_quantile(spec.confidence, spec.projections)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return RESULT_SCHEMA.empty_table()
        index = ProjectedIndex(
            *_to_ids_and_matrix(shard.sort_by("id"), dim), projection, spec.leaf_size
        )
        offsets = range(0, len(block), QUERIES_PER_STEP)
        return pa.concat_tables(
            search_batch(index, block.slice(offset, QUERIES_PER_STEP))
            for offset in offsets
        )

    def search_batch(index: ProjectedIndex, query_batch: pa.Table) -> pa.Table:
        query_ids, query_vectors = _to_ids_and_matrix(query_batch, dim)
        kth_best = (
            query_batch["id_to_beat"].to_numpy(),
            query_batch["score_to_beat"].to_numpy(),
        )
        ids, scores, _ = index.search(query_ids, query_vectors, k, quantile, kth_best)
        rows, cols = np.nonzero(scores > -np.inf)
        return pa.table(
            [query_ids[rows], ids[rows, cols], scores[rows, cols]], schema=RESULT_SCHEMA
        )

    def group_by_tile(df: DataFrame, shard: Column, block: Column):
        tiled = df.select("*", shard.alias("shard"), block.alias("block"))
        num_partitions = task_count(df.sparkSession)
        return tiled.repartition(num_partitions, "shard", "block").groupBy(
            "shard", "block"
        )

    schema = from_arrow_schema(RESULT_SCHEMA)
    top_k = _rank_top_k(empty_frame(vectors.sparkSession, schema), k)
    for shard_range in _shard_ranges_by_round(num_shards, spec.round_growth):
        round_vectors = vectors.where(
            _hash_bucket(num_shards).between(shard_range[0], shard_range[-1])
        )
        candidates = (
            group_by_tile(
                round_vectors,
                _hash_bucket(num_shards),
                _explode_range(range(num_blocks)),
            )
            .cogroup(
                group_by_tile(
                    _with_kth_best(queries, top_k, k),
                    _explode_range(shard_range),
                    _hash_bucket(num_blocks),
                )
            )
            .applyInArrow(search_shard, schema)
        )
        top_k = _rank_top_k(candidates.unionByName(top_k.drop("rank")), k)
        if shard_range.stop < num_shards:
            top_k = stored(top_k)
    return top_k


def _shard_ranges_by_round(num_shards: int, growth_factor: int) -> Iterator[range]:
    start, end = 0, growth_factor
    while start < num_shards:
        yield range(start, min(end, num_shards))
        start, end = end, end * growth_factor


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _with_kth_best(queries: DataFrame, top_k: DataFrame, k: int) -> DataFrame:
    """Add each query's k-th best result as `id_to_beat` and `score_to_beat`.

    The score is -inf for queries with fewer than `k` results, so any candidate qualifies.
    """
    kth_best = top_k.where(F.col("rank") == k).withColumnRenamed("query_id", "id")
    return queries.join(kth_best, "id", "left").select(
        *queries.columns,
        F.coalesce("vec_id", "id").alias("id_to_beat"),
        F.coalesce("score", F.lit(-math.inf)).alias("score_to_beat"),
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    valid_vectors = df.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    # Rename the columns to avoid ambiguous references when both inputs come from the same table.
    return valid_vectors.select(F.col("vec_id").cast("long"), "embedding").toDF(
        "id", "parts"
    )


def _count_and_dimension(df: DataFrame) -> tuple[int, int]:
    count, dim = df.agg(F.count("*"), F.max(F.size("parts"))).first()
    return count, dim or 0


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_buckets)).cast("int")


def _explode_range(values: range) -> Column:
    return F.explode(F.sequence(F.lit(values[0]), F.lit(values[-1])))


def _to_ids_and_matrix(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and a zero-padded float64 matrix of their vectors."""
    matrix = np.zeros((len(table), dim))
    value_mask = (
        np.arange(dim) < pc.list_value_length(table["parts"]).to_numpy()[:, None]
    )
    matrix[value_mask] = pc.list_flatten(table["parts"]).to_numpy()
    return table["id"].to_numpy(), matrix
