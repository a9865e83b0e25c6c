"""Serialize reports to JSON messages and deserialize messages into events."""

from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    format_string,
    from_json,
    get,
    inline_outer,
    lit,
    raise_error,
    schema_of_variant,
    struct,
    to_json,
    when,
    xxhash64,
)

from clearlane.functions.numbers import parse_decimal

OnInvalid = Literal["quarantine", "fail"]

# Maps report columns to JSON message keys.
MESSAGE_KEYS = {
    "street": "Street",
    "severity": "Severity",
    "start_lat": "Start_Lat",
    "start_lng": "Start_Lng",
    "visibility_mi": "Visibility",
}

_NUMERIC_EVENT_FIELDS = {"lat": "Start_Lat", "lon": "Start_Lng", "severity": "Severity"}

# Numbers are read as strings because producers may quote them. Street is a variant so its JSON type can be validated.
_PARSED_SCHEMA = "array<struct<Street variant, Start_Lat string, Start_Lng string, Severity string, seal bigint>>"


def select_message_fields(reports: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select `passthrough_cols`, followed by the five report columns aliased to their message keys."""
    return reports.select(
        *passthrough_cols,
        *(col(column).alias(key) for column, key in MESSAGE_KEYS.items()),
    )


def encode_reports(reports: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Serialize each report to a JSON `payload` column, preceded by `passthrough_cols`."""
    payload = to_json(struct(*MESSAGE_KEYS.values()))
    return select_message_fields(reports, *passthrough_cols).select(
        *passthrough_cols, payload.alias("payload")
    )


def decode_reports(messages: DataFrame) -> DataFrame:
    """Parse the output of `encode_reports`, returning each payload with its five fields."""
    schema = ", ".join(
        f"{key} {'string' if key == 'Street' else 'double'}"
        for key in MESSAGE_KEYS.values()
    )
    parsed = messages.select("payload", from_json("payload", schema).alias("fields"))
    return parsed.selectExpr(
        "payload", *(f"fields.{key} AS {key.lower()}" for key in MESSAGE_KEYS.values())
    )


def with_parsed_fields(messages: DataFrame) -> DataFrame:
    """Add `fields`, the four keys that scoring reads; null unless the payload is one whole JSON object.

    Spark's parser stops after the first value and overlooks what follows. So the payload is parsed as
    the first item of an array that ends in its checksum: only a lone, whole value leaves that second.
    """
    checksum = xxhash64("payload")
    wrapped = concat(
        lit("["), "payload", lit(',{"seal":'), checksum.cast("string"), lit("}]")
    )
    parsed = messages.withColumn(
        "items", from_json(wrapped, _PARSED_SCHEMA, {"allowSingleQuotes": "false"})
    )
    return parsed.withColumn(
        "fields", when(get("items", 1)["seal"] == checksum, get("items", 0))
    ).drop("items")


def decode(messages: DataFrame, on_invalid: OnInvalid = "quarantine") -> DataFrame:
    """Parse and validate messages, adding `valid`, `street`, `lat`, `lon`, `severity` and `reason`.

    A valid message has a string for Street and finite numbers, optionally quoted, for coordinates and
    severity. Other keys are ignored. Depending on `on_invalid`, an invalid message either gets a
    rejection reason and null values or fails the job.
    """
    if on_invalid not in get_args(OnInvalid):
        raise ValueError(
            f"on_invalid must be 'quarantine' or 'fail', not {on_invalid!r}"
        )
    street = col("fields.Street")
    field_exprs = {
        "street": when(schema_of_variant(street) == "STRING", street.try_cast("string"))
    }
    field_exprs |= {
        column: parse_decimal(f"fields.{key}")
        for column, key in _NUMERIC_EVENT_FIELDS.items()
    }

    reason = (
        when(col("payload").isNull(), "no payload")
        .when(col("fields").isNull(), "not one whole JSON object")
        .when(col("street").isNull(), "Street is missing or not a string")
    )
    for column, key in _NUMERIC_EVENT_FIELDS.items():
        reason = reason.when(
            col(column).isNull(), f"{key} is missing or not a finite number"
        )
    if on_invalid == "fail":
        error_message = format_string("invalid message %s: %s", "message_id", reason)
        reason = when(reason.isNotNull(), raise_error(error_message)).cast("string")

    is_valid = col("reason").isNull()
    result = struct(
        is_valid.alias("valid"),
        *(when(is_valid, col(c)).alias(c) for c in field_exprs),
        "reason",
    )
    validated = (
        with_parsed_fields(messages)
        .withColumns(field_exprs)
        .withColumn("reason", reason)
    )
    # Unpack with a generator to block predicate pushdown, which would parse the JSON again for downstream filters.
    return validated.select(*messages.columns, inline_outer(array(result)))


def select_valid_events(decoded: DataFrame) -> DataFrame:
    """Return valid messages projected to the event table schema."""
    columns = (
        col("message_id").alias("event_id"),
        "arrived_at",
        "sent_at",
        "street",
        "lat",
        "lon",
        "severity",
    )
    return decoded.filter("valid").select(*columns)


def select_invalid_messages(decoded: DataFrame) -> DataFrame:
    """Return invalid messages projected to the quarantine schema."""
    return decoded.filter(~col("valid")).select(
        "message_id", "arrived_at", "payload", "reason"
    )
