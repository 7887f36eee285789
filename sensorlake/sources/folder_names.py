"""Encoding of partition values as directory names.

Some strings, especially long ones, are not valid directory names. These are replaced with a short
hashed placeholder, and each affected row stores the original value in a `<name>_text` column.
"""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake import schemas

NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
PLACEHOLDER_PREFIX = "~~"
# Escaping can triple a value's length, and most file systems limit names to 255 bytes.
MAX_BYTES = 80
# Characters that Spark escapes as %XX in partition directory names.
ESCAPED_CHARS = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def glob_by_last_partition_column(
    partition_cols: Sequence[str], values: Iterable[object]
) -> str:
    """Build a glob matching partitions whose last partition column is in `values`.

    The slashes inside the braces make Hadoop look up each path instead of listing its parent.
    """
    *parent_cols, last_col = partition_cols
    alternatives = ",".join(
        f"{last_col}={_partition_value_glob(value)}/" for value in values
    )
    return "/".join([*(f"{name}=*" for name in parent_cols), f"{{{alternatives}}}"])


def placeholder_globs(
    partition_cols: Sequence[str], columns: Sequence[str]
) -> list[str]:
    """Build one glob for each of `columns`, matching its placeholder directories."""
    parent_col_lists = (
        partition_cols[: partition_cols.index(column)] for column in columns
    )
    return [
        "/".join(
            [*(f"{name}=*" for name in parent_cols), f"{column}={PLACEHOLDER_PREFIX}*"]
        )
        for parent_cols, column in zip(parent_col_lists, columns)
    ]


def with_text_columns(schema: StructType, columns: Sequence[str]) -> StructType:
    """Extend `schema` with the `<name>_text` columns added by `with_placeholders`."""
    return schemas.struct(
        schema, **{f"{name}_text": schemas.STRING for name in columns}
    )


def with_placeholders(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace unsafe partition values with placeholders, keeping the originals in `<name>_text`."""
    updates = {}
    for name in columns:
        value = F.col(name)
        is_unsafe = (
            (F.octet_length(value) > MAX_BYTES)
            | value.contains("\0")
            | (value == NULL_PARTITION_VALUE)
        )
        placeholder = F.concat(F.lit(PLACEHOLDER_PREFIX), F.sha2(value, 256))
        updates[name] = F.when(is_unsafe, placeholder).otherwise(value)
        updates[f"{name}_text"] = F.when(is_unsafe, value)
    return df.withColumns(updates)


def restore_partition_values(stored_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace placeholders with their original values and drop the `<name>_text` columns.

    Partitions without placeholders are read separately so that partition pruning still applies.
    """
    originals = {name: F.coalesce(f"{name}_text", name) for name in columns}
    has_placeholder = reduce(or_, map(_is_placeholder, columns))
    df = stored_df.where(~has_placeholder).unionByName(
        stored_df.where(has_placeholder).withColumns(originals)
    )
    return df.drop(*(f"{name}_text" for name in columns))


def restore_listing_values(
    stored_df: DataFrame, listing_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace placeholders in a partition listing with the original values from `stored_df`."""
    column_order = listing_df.columns
    for name in columns:
        original_value = F.max(f"{name}_text").alias("_text")
        lookup_df = (
            stored_df.where(_is_placeholder(name)).groupBy(name).agg(original_value)
        )
        listing_df = listing_df.join(lookup_df, name, "left").withColumn(
            name, F.coalesce("_text", name)
        )
        listing_df = listing_df.select(column_order)
    return listing_df


def _is_placeholder(name: str) -> Column:
    return F.col(name).startswith(PLACEHOLDER_PREFIX).eqNullSafe(True)


def _partition_value_glob(value: object) -> str:
    """Escape a partition value, replacing the glob delimiters `,` and `}` with a `?` wildcard."""
    if value is None or value == "":
        return NULL_PARTITION_VALUE
    name = ESCAPED_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", str(value))
    return re.sub("[,}]", "?", name)
