"""Production settings and helpers for reading, filtering, mixing and writing a corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.mixing import Level
from sensorlake.llm.quality import CoTrainingSpec, QualityModel, co_train
from sensorlake.llm.steps import use_small_batches
from sensorlake.llm.token_files import (
    default_tokenizer_file,
    read_token_files,
    write_token_files,
)
from sensorlake.primitives.scratch import scratch_folder

END_OF_DOCUMENT = 2
# Label values that mark a document as suitable for training.
GOOD_LABELS = {"quality": 1, "toxic": 0}
# Sources by domain. Unlisted and null sources default to "web".
DOMAIN_SOURCES = {
    "books": ["src1", "src2", "src3", "src4"],
    "news": ["src5", "src6", "src7", "src8", "src9"],
}
MIXING_LEVELS = (
    Level("domain", {"web": 0.5, "books": 0.25, "news": 0.25}),
    Level("lang", {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}, default_weight=0.05),
    Level("source"),
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table, configuring the session to use small batches for its large rows."""
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def train_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Co-train on each aspect of `GOOD_LABELS` that `labels` has a column for."""
    aspects = {
        name: target for name, target in GOOD_LABELS.items() if name in labels.columns
    }
    if not aspects:
        raise ValueError(f"The labels need one of the columns {', '.join(GOOD_LABELS)}")
    return co_train(documents, labels, CoTrainingSpec(aspects))


def with_domain(documents: DataFrame) -> DataFrame:
    """Set each document's `domain` from its source."""
    cases = [
        F.when(F.col("source").isin(sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    ]
    return documents.withColumn("domain", F.coalesce(*cases, F.lit("web")))


def write_and_digest_tokens(
    documents: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Write token files and return each stored document's `start`, `n_tokens` and `ids_crc32`.

    `output_dir` defaults to a shared scratch directory that exists for the duration of the run.
    """
    spark = documents.sparkSession
    output_dir = output_dir or scratch_folder(spark, "tokens")
    write_token_files(documents, output_dir, default_tokenizer_file(), END_OF_DOCUMENT)
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
