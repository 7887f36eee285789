"""Encoding and decoding of the JSON payload that a device sends per reading."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions.times import format_iso_second
from sensorlake.functions.values import is_finite


def decode_text(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def encode_payload() -> Column:
    """Serialize a reading as device JSON, with a whole-second timestamp and a two-decimal value."""
    payload = F.to_json(
        F.struct(
            "device_id",
            format_iso_second("event_ts").alias("ts"),
            "metric",
            F.bround("value", 2).alias("value"),
            "site",
        )
    )
    # Spark quotes NaN and +/-Infinity. Unquote them so they are read as numbers.
    unquoted = F.regexp_replace(payload, r'([{,]"value":)"(NaN|-?Infinity)"', "$1$2")
    return F.when(~is_finite(), unquoted).otherwise(payload)


def parse_payload(payload: Column) -> Column:
    """Parse the five payload fields into a struct. Anything but a JSON object yields nulls."""
    return F.from_json(payload, schemas.PAYLOAD)


def numeric_value(payload: Column, parsed: Column) -> Column:
    """Return `parsed` for a JSON number or an unquoted NaN, Infinity or -Infinity, else null.

    Spark also accepts the quoted forms, as well as +Infinity, +INF and -INF, so non-finite values
    are revalidated against the raw payload.
    """
    masked_payload = F.regexp_replace(payload, r"\+Infinity|[+-]INF", "true")
    raw_type = F.schema_of_variant(
        F.from_json(masked_payload, "value variant")["value"]
    )
    is_invalid = raw_type.isin("STRING", "BOOLEAN")
    return F.when(
        ~is_finite(parsed), F.when(is_invalid, None).otherwise(parsed)
    ).otherwise(parsed)


def is_blank(payload: Column) -> Column:
    """Check if a payload is null, empty or only JSON whitespace."""
    return payload.isNull() | ~payload.rlike(r"[^ \t\r\n]")


def is_object(payload: Column) -> Column:
    """Check if a payload is a well-formed JSON object."""
    return F.from_json(payload, "map<string, string>").isNotNull()


def top_level_fields(payload: Column) -> Column:
    """Parse a JSON object into a map of field name to variant. Other payloads yield null."""
    return F.from_json(payload, "map<string, variant>")


def json_type(variant: Column) -> Column:
    """Return a variant's JSON type: string, number, boolean, null, object or array."""
    sql_type = F.coalesce(F.schema_of_variant(variant), F.lit("VOID"))
    return (
        F.when(sql_type == "STRING", "string")
        .when(sql_type == "BOOLEAN", "boolean")
        .when(sql_type == "VOID", "null")
        .when(sql_type.startswith("OBJECT"), "object")
        .when(sql_type.startswith("ARRAY"), "array")
        .otherwise("number")
    )
