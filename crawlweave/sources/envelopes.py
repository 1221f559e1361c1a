"""Decoding of push deliveries: JSON envelopes whose message contains a base64-encoded event."""

from pyspark.sql import DataFrame

from crawlweave.functions import json_values, sql, text
from crawlweave.sources.json_documents import with_parsed_json

EVENT_FIELDS = (
    "crawl_id",
    "snapshot_id",
    "gcs_path",
    "platform",
    "competitor",
    "brand",
    "category",
)

_JSON_OBJECT_TYPE = "map<string, variant>"


def _is_null_or_empty(map_expr: str) -> str:
    return f"({map_expr} IS NULL OR size({map_expr}) = 0)"


def _from_base64(encoded: str) -> str:
    # Spark's decoder ignores invalid characters, so validate the standard alphabet and padding first.
    is_valid_base64 = f"{text.matches_fully(encoded, '[A-Za-z0-9+/]*+={0,2}')} AND octet_length({encoded}) % 4 = 0"
    return f"if({is_valid_base64}, try_validate_utf8(cast(try_to_binary({encoded}, 'base64') AS string)), NULL)"


def event_text(key: str) -> str:
    """Return SQL that extracts a top-level field of the decoded event as a string."""
    return json_values.text(f"event[{sql.literal(key)}]")


def decode_envelopes(envelopes_df: DataFrame) -> DataFrame:
    """Decode the ``body`` of each delivery into new columns. Supports batch and streaming DataFrames.

    ``reject_reason`` is null for a valid crawl event, which also gets ``event_time`` and the ``EVENT_FIELDS``.
    ``message_id`` and ``event``, a map of JSON values, are populated whenever they can be parsed.
    """
    message = "_envelope['message']"
    event_data = "event['data']"
    reject_reason = sql.label(
        {
            "no_body": _is_null_or_empty("_envelope"),
            "no_message": _is_null_or_empty(json_values.entries(message)),
            "no_data": "_encoded IS NULL",
            "undecodable": "event IS NULL",
            "no_event_data": _is_null_or_empty(json_values.entries(event_data)),
        }
    )
    parsed_df = with_parsed_json(envelopes_df, "_envelope", "body", _JSON_OBJECT_TYPE)
    encoded_df = parsed_df.select(
        "*",
        *sql.to_aliased_columns(
            _encoded=json_values.first_non_empty_text(
                json_values.member(message, "data")
            )
        ),
    )
    decoded_df = encoded_df.select(
        "*", sql.evaluate_once("_decoded", _from_base64("_encoded"))
    )
    return with_parsed_json(
        decoded_df, "event", "_decoded", _JSON_OBJECT_TYPE, exact_numbers=True
    ).select(
        *envelopes_df.columns,
        "event",
        *sql.to_aliased_columns(
            reject_reason=reject_reason,
            message_id=json_values.text(json_values.member(message, "messageId")),
            event_time=f"if(reject_reason IS NULL, {event_text('timestamp')}, NULL)",
            **{
                name: json_values.text(json_values.member(event_data, name))
                for name in EVENT_FIELDS
            },
        ),
    )
