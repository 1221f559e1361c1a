"""Outbox of JSON messages for other services, stored in a table partitioned by topic for a relay to deliver."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from crawlweave.functions import json_values, sql, text
from crawlweave.settings import SERVICE_NAME
from crawlweave.sinks.table import Layout

MESSAGE_VERSION = "2.0"

OUTBOX_LAYOUT = Layout({"topic": "topic"}, rebalance=False)


def topic_for_event(event_type: str) -> str:
    return f"concat({sql.literal(SERVICE_NAME + '-')}, {event_type})"


def build_messages(
    df: DataFrame,
    run_time: datetime,
    *,
    event_type: str,
    event_id: str,
    data: str,
    route_by: Sequence[str] = ("crawl_id", "platform"),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build one message per row, with ``topic``, ``event_id``, ``attributes``, ``message`` and ``data_size``.

    ``event_type``, ``event_id`` and ``data`` are SQL expressions. The ``route_by`` columns become routing
    attributes, and the ``keep`` columns are passed through unchanged.
    """
    source = sql.literal(SERVICE_NAME)
    body = sql.struct(
        event_type=event_type,
        timestamp=sql.literal(run_time),
        source=source,
        version=sql.literal(MESSAGE_VERSION),
        data=data,
    )
    attributes = {"event_type": event_type, "event_id": event_id, "source": source}
    attributes |= {name: text.or_empty(name) for name in route_by}
    messages_df = df.select(
        *keep,
        *sql.to_aliased_columns(
            topic=topic_for_event(event_type),
            event_id=event_id,
            attributes="map("
            + ", ".join(f"'{name}', {value}" for name, value in attributes.items())
            + ")",
            message=json_values.restore_raw_json(json_values.serialize(body)),
        ),
    )
    return messages_df.select(
        "*", *sql.to_aliased_columns(data_size="bigint(octet_length(message))")
    )
