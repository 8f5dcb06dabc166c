"""Parse and validate JSON messages from field terminals against an explicit schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.columns import DATE_COL, MONEY_TYPE, ORDER_COL, TIMESTAMP_COL
from tallywatch.functions.times import parse_time

FEED_TABLE = "transaction_feed"
FEED_SCHEMA = "message_id bigint, received_at timestamp_ntz, payload string"
QUARANTINE_SCHEMA = f"{FEED_SCHEMA}, reason string"

# Variant fields preserve the JSON type, which distinguishes 12 from "12".
PAYLOAD_FIELDS = "transaction_id variant, orderservice variant, transaction_timestamp variant, amount variant"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_INTEGER_TYPES = ["BIGINT"]
_NUMERIC_TYPES = ["BIGINT", "DECIMAL", "DOUBLE"]
_STRING_TYPES = ["STRING"]


def _parse_with_sentinel(payload: Column) -> Column:
    """Parse ``[payload, {"end_mark": checksum}]``.

    ``from_json`` stops after the first value and ignores trailing content. The sentinel is parsed
    as the second element only if the payload is exactly one complete JSON value.
    """
    wrapped = F.concat(
        F.lit("["), payload, F.lit(',{"end_mark":"'), _checksum(payload), F.lit('"}]')
    )
    schema = f"array<struct<{PAYLOAD_FIELDS}, end_mark string>>"
    return F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def _checksum(payload: Column) -> Column:
    return F.xxhash64(payload).cast("string")


def _cast_json_field(
    field: Column, allowed_types: list[str], spark_type: str
) -> Column:
    """Cast to ``spark_type``, returning null if the JSON type is not allowed or the cast fails."""
    json_type = F.substring_index(F.schema_of_variant(field), "(", 1)
    return F.when(json_type.isin(allowed_types), field.try_cast(spark_type))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed transaction fields and, for invalid messages, a rejection ``reason``.

    The reason is ``malformed`` unless the payload is one complete JSON object, ``bad_id`` unless
    both IDs are unquoted 64-bit integers, and ``bad_time`` unless the timestamp is a parseable
    string. An invalid amount becomes null without rejecting the message.
    """
    payload = F.col("payload")
    message = F.get("parsed", 0)
    sentinel = F.get("parsed", 1)["end_mark"]
    fields = F.struct(
        (message.isNotNull() & sentinel.eqNullSafe(_checksum(payload))).alias(
            "well_formed"
        ),
        _cast_json_field(message["transaction_id"], _INTEGER_TYPES, "bigint").alias(
            "transaction_id"
        ),
        _cast_json_field(message[ORDER_COL], _INTEGER_TYPES, "bigint").alias(ORDER_COL),
        parse_time(
            _cast_json_field(message[TIMESTAMP_COL], _STRING_TYPES, "string")
        ).alias(TIMESTAMP_COL),
        _cast_json_field(message["amount"], _NUMERIC_TYPES, MONEY_TYPE).alias("amount"),
    )
    reason = (
        F.when(~F.col("well_formed"), "malformed")
        .when(F.col("transaction_id").isNull() | F.col(ORDER_COL).isNull(), "bad_id")
        .when(F.col(TIMESTAMP_COL).isNull(), "bad_time")
    )
    # Flatten with a generator to block predicate pushdown. Otherwise, downstream filters would
    # reparse the payload for every field they reference.
    return (
        messages.withColumn("parsed", _parse_with_sentinel(payload))
        .select(*messages.columns, F.inline(F.array(fields)))
        .withColumns({DATE_COL: F.col(TIMESTAMP_COL).cast("date"), "reason": reason})
        .drop("well_formed")
    )


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the messages with a rejection reason, projected to the quarantine schema."""
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        "message_id", "received_at", "payload", "reason"
    )
