"""Model persistence. A model is stored as three Parquet tables: nodes, category codes and metadata.

Each save creates a numbered version and writes its completion marker last. Loading defaults to the
latest complete version, so models are swapped atomically, even while a streaming query is running.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.errors import MissingInputError
from sensorlake.model.group_models import GROUP_KEY, GroupModels
from sensorlake.model.scoring import Model
from sensorlake.primitives import files
from sensorlake.sources.lake import read_parquet

NODES = "model_nodes.parquet"
CODES = "model_codes.parquet"
META = "model_meta.parquet"
THRESHOLDS_FILE = "model_thresholds.parquet"

_COMPLETE_MARKER = "_COMPLETE"
_GROUP_SCHEMA = schemas.struct(**dict.fromkeys(GROUP_KEY, schemas.STRING))
_GROUP_NODES_SCHEMA = schemas.struct(_GROUP_SCHEMA, schemas.MODEL_NODES)
_GROUP_THRESHOLDS_SCHEMA = schemas.struct(_GROUP_SCHEMA, threshold=schemas.DOUBLE)


def save_model(model: Model, path: str) -> int:
    """Save `model` as the current version at `path` and return its version number."""
    metadata_df = model.nodes.sparkSession.range(1, numPartitions=1).select(
        F.lit(model.trees).cast("long").alias("trees"),
        F.lit(model.sample_size).alias("sample_size"),
        F.lit(model.contamination).alias("contamination"),
        F.lit(model.threshold).alias("threshold"),
        F.lit(list(model.features)).alias("features"),
    )
    return _save_version(
        path, {NODES: model.nodes, CODES: model.codes, META: metadata_df}
    )


def load_model(spark: SparkSession, path: str, version: int | None = None) -> Model:
    """Load the given `version`, or else the current one, or else an unversioned model at `path`."""
    model_path = _resolve_version_path(spark, path, version)
    if not files.has_data(spark, f"{model_path}/{META}"):
        raise MissingInputError(f"No saved model found at {model_path}")
    metadata = (
        read_parquet(spark, f"{model_path}/{META}", schemas.MODEL_META).first().asDict()
    )
    return Model(
        nodes=read_parquet(spark, f"{model_path}/{NODES}", schemas.MODEL_NODES),
        codes=read_parquet(spark, f"{model_path}/{CODES}", schemas.MODEL_CODES),
        features=tuple(metadata.pop("features")),
        **metadata,
    )


def save_group_models(models: GroupModels, path: str) -> int:
    """Save each group's trees and threshold, keyed by site and metric, and return the version."""
    return _save_version(
        path, {NODES: models.nodes, THRESHOLDS_FILE: models.thresholds}
    )


def load_group_models(spark: SparkSession, path: str) -> GroupModels:
    """Load the latest models for each site and metric from `path`."""
    model_path = _resolve_version_path(spark, path, None)
    return GroupModels(
        nodes=read_parquet(spark, f"{model_path}/{NODES}", _GROUP_NODES_SCHEMA),
        thresholds=read_parquet(
            spark, f"{model_path}/{THRESHOLDS_FILE}", _GROUP_THRESHOLDS_SCHEMA
        ),
    )


def get_current_version(spark: SparkSession, path: str) -> int | None:
    """Return the latest complete version at `path`, or None if there is none."""
    for version in reversed(_list_versions(spark, path)):
        if files.exists(spark, f"{path}/v{version}/{_COMPLETE_MARKER}"):
            return version
    return None


def _list_versions(spark: SparkSession, path: str) -> list[int]:
    names = files.glob_names(spark, path, "v*")
    return sorted(int(name[1:]) for name in names if name[1:].isdigit())


def _resolve_version_path(spark: SparkSession, path: str, version: int | None) -> str:
    version = version or get_current_version(spark, path)
    return f"{path}/v{version}" if version else path


def _save_version(path: str, tables: Mapping[str, DataFrame]) -> int:
    spark = tables[NODES].sparkSession
    version = max(_list_versions(spark, path), default=0) + 1
    for name, df in tables.items():
        df.write.parquet(f"{path}/v{version}/{name}")
    files.touch(spark, f"{path}/v{version}/{_COMPLETE_MARKER}")
    return version
