"""Log entries and messages that report the outcome of a load."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from crawlweave.functions import sql
from crawlweave.functions.text import or_unknown
from crawlweave.operators.ordering import with_running_total
from crawlweave.platforms import by_platform
from crawlweave.sinks.outbox import build_messages
from crawlweave.sources.raw_posts import CRAWL_CONTEXT

TARGET_TABLE = by_platform(lambda platform: sql.literal(platform.table))


def _event_id(suffix: str) -> str:
    return f"concat_ws('_', {or_unknown('crawl_id')}, {or_unknown('snapshot_id')}, {suffix})"


def build_lifecycle_messages(
    results: DataFrame, run_time: datetime, keep: Sequence[str] = ()
) -> DataFrame:
    """Build a completed or failed message for each load result.

    ``results`` must have the crawl context columns, processed_posts, failed_step and error_message. A row with a
    null ``failed_step`` counts as completed. ``keep`` may also include ``status`` and ``target_table``.
    """
    status_df = results.select(
        "*",
        *sql.to_aliased_columns(
            status="if(failed_step IS NULL, 'completed', 'failed')",
            target_table=f"if(failed_step IS NULL, {TARGET_TABLE}, NULL)",
        ),
    )
    return build_messages(
        status_df,
        run_time,
        event_type="concat('data-processing-', status)",
        event_id=_event_id("status"),
        data=sql.struct(*CRAWL_CONTEXT, "status", "processed_posts"),
        route_by=(
            "crawl_id",
            "platform",
            "target_table",
            "failed_step",
            "error_message",
        ),
        keep=keep,
    )


def build_insertion_messages(results: DataFrame, run_time: datetime) -> DataFrame:
    """Build a message with the table name and inserted row count for each completed table load."""
    return build_messages(
        results.select("*", *sql.to_aliased_columns(table_name=TARGET_TABLE)),
        run_time,
        event_type="'table-insertion-completed'",
        event_id=_event_id("'inserted'"),
        data=sql.struct(
            "crawl_id",
            "platform",
            "table_name",
            rows_inserted="processed_posts",
            status="'completed'",
        ),
        route_by=("table_name", "platform"),
    )


def build_log_entries(
    steps: DataFrame,
    run_time: datetime,
    event_id: str,
    seconds: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build a processing log entry for each row of crawl_id, step, processed_posts, media_count and error_message.

    Crawls are loaded together, so each crawl's share of the duration, ``seconds``, is often well under a second.
    That value is stored in exact_duration_seconds. The integer processing_duration_seconds is the increase in
    the rounded running total, so rounding errors do not accumulate when it is summed.
    """
    entries_df = steps.select(
        *sql.to_aliased_columns(
            event_id=event_id,
            crawl_id="crawl_id",
            event_type="step",
            event_timestamp=sql.literal(run_time),
            post_count="processed_posts",
            media_count="media_count",
            success="error_message IS NULL",
            error_message="string(error_message)",
            exact_duration_seconds=f"double({seconds})",
        ),
        *keep,
    )
    duration_ns = "bigint(exact_duration_seconds * 1e9)"
    sort_key = "xxhash64(event_id)"
    cumulative_df = with_running_total(
        entries_df,
        "nanoseconds",
        [],
        f"{sort_key}, event_id",
        f"shiftright({sort_key}, 56)",
        duration_ns,
    )
    rounded_seconds = f"bigint(round(nanoseconds / 1e9) - round((nanoseconds - {duration_ns}) / 1e9)) AS processing_duration_seconds"
    return cumulative_df.selectExpr(
        *entries_df.columns[:4], rounded_seconds, *entries_df.columns[4:]
    )
