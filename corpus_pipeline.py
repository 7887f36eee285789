"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All but the last preserve the input schema. Texts are never truncated, and every stage accepts
an empty DataFrame.

Run it as `spark-submit --conf spark.checkpoint.dir=<shared> corpus_pipeline.py <corpus> <tokens>`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from sensorlake.llm.decontamination import find_leaks, split_question_answer
from sensorlake.llm.minhash import MinHashSpec
from sensorlake.llm.mixing import Mixture, sample_mixture
from sensorlake.llm.near_duplicates import near_duplicate_groups
from sensorlake.llm.recipe import (
    MIXING_LEVELS,
    read_table,
    train_quality_model,
    write_and_digest_tokens,
    with_domain,
)
from sensorlake.llm.steps import stored
from sensorlake.primitives.relational import repartition_if_few_splits
from sensorlake.session import build_session

TOKEN_FOLDER = "spark.sensorlake.tokenFolder"


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out junk and toxic documents with a classifier co-trained on `docs` and `labels`.

    Each row is classified independently. Null text is treated as empty.
    """
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return model.accepted(repartition_if_few_splits(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of documents that share 80% of their five-word shingles.

    Documents without words are kept. Rows are also deduplicated by id, and null ids are dropped.
    """
    groups = near_duplicate_groups(docs, MinHashSpec(shingle_words=5, percent=80))
    return _join_on_doc_id(docs, groups.where("kept"), "left_semi").dropDuplicates(
        ["doc_id"]
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a `benchmark` item. Rows with a null text or id are kept."""
    items = split_question_answer(read_table(spark, sf_dir, "benchmark"))
    return _join_on_doc_id(docs, find_leaks(docs, items), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the words by the target weights, as whole documents without replacement.

    A null language or source forms its own group. Documents without words or an id are dropped.
    """
    mixture = Mixture(MIXING_LEVELS, corpus_share=0.8, max_epochs=1)
    return _join_on_doc_id(
        docs, sample_mixture(with_domain(docs), mixture), "left_semi"
    )


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token files, then read them back and return a per-document report.

    Files are written to the directory configured by `TOKEN_FOLDER`, or to a scratch directory.
    Null text is written as empty, duplicate rows are preserved, and null ids are dropped.
    """
    return write_and_digest_tokens(docs, spark.conf.get(TOKEN_FOLDER, None))


STAGES = [
    ("quality_filter", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("tokens", help="new folder for the token files")
    args = parser.parse_args()
    spark = build_session("corpus pipeline", settings={TOKEN_FOLDER: args.tokens})
    run(spark, args.corpus).agg({"doc_id": "count", "n_tokens": "sum"}).show()


def _join_on_doc_id(docs: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
    ids = stored(other_df.select("doc_id"))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)


if __name__ == "__main__":
    main()
