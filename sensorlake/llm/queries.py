"""Queries running each corpus operator with production settings on a `<table>.parquet` directory.

The tables are `documents`, `labels`, `benchmark`, `pages` and `embeddings`. Results that would be
as large as the corpus are reported as sizes and checksums.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.decontamination import flag_leaks, split_question_answer
from sensorlake.llm.main_text import extract_main_text
from sensorlake.llm.minhash import MinHashSpec
from sensorlake.llm.mixing import Mixture, sample_mixture
from sensorlake.llm.near_duplicates import near_duplicate_groups
from sensorlake.llm.neighbours import nearest_neighbours
from sensorlake.llm.recipe import (
    MIXING_LEVELS,
    read_table,
    train_quality_model,
    write_and_digest_tokens,
    with_domain,
)
from sensorlake.llm.repeated_bytes import remove_repeated_bytes
from sensorlake.llm.repeated_phrases import remove_repeated_phrases
from sensorlake.llm.sharding import assign_shards
from sensorlake.primitives.relational import repartition_if_few_splits


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and summarise the result per document."""
    deduplicated = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_length=400
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def minimax_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    return assign_shards(read_table(spark, data_dir, "documents"), shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the question and answer overlap."""
    items = split_question_answer(read_table(spark, data_dir, "benchmark"))
    return flag_leaks(read_table(spark, data_dir, "documents"), items)


def seekable_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read them back and summarise each document."""
    return write_and_digest_tokens(read_table(spark, data_dir, "documents"))


def projected_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(repartition_if_few_splits(pages))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the target weights at the same word count, in up to three epochs."""
    documents = with_domain(read_table(spark, data_dir, "documents"))
    return sample_mixture(
        documents, Mixture(MIXING_LEVELS, corpus_share=1.0, max_epochs=3)
    )


def repeated_phrase_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams seen in an earlier document and summarise the result per document."""
    deduplicated = remove_repeated_phrases(
        read_table(spark, data_dir, "documents"), window=13
    )
    return deduplicated.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs with at least 80% Jaccard similarity on 4-word shingles."""
    spec = MinHashSpec(shingle_words=4, percent=80)
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), spec)


def co_trained_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `keep` flag with its per-aspect and per-view quality scores."""
    documents = read_table(spark, data_dir, "documents")
    model = train_quality_model(documents, read_table(spark, data_dir, "labels"))
    scored = model.score(repartition_if_few_splits(documents))
    aspect_columns = [f"{aspect}_score" for aspect in model.spec.aspects]
    return scored.select(
        "doc_id", "keep", *aspect_columns, "text_score", "metadata_score"
    )
