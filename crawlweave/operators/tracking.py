"""Media item status tracking: detected, then processing, then completed or failed."""

from datetime import datetime

from pyspark.sql import DataFrame

from crawlweave.functions import media, sql, text
from crawlweave.operators.grouping import explode_records, union_all
from crawlweave.operators.joins import look_up, prefilter_with_bloom_filter
from crawlweave.operators.ordering import with_running_total
from crawlweave.settings import SERVICE_NAME
from crawlweave.sources.tables import PROCESSING_METADATA_TYPE

DEFAULT_STALLED_MINUTES = 30

IS_TRACKABLE = " AND ".join(map(text.is_filled, ("post_id", "crawl_id", "competitor")))


def _latest_value(column: str, condition: str = "true") -> str:
    return f"max(if({condition}, struct(updated_at, update_id, {column}), NULL))"


# Aggregates over a media item's status updates. Each is a max, so arrival order and duplicate
# updates do not affect the result, and Spark can partially aggregate before the shuffle.
LATEST_REPORT_AGGREGATES = {
    "last_report": _latest_value("status"),
    "last_start": "max(if(status = 'processing', updated_at, NULL))",
    "last_end": "max(if(status IN ('completed', 'failed'), updated_at, NULL))",
    "last_error": _latest_value(
        "error_message", "status = 'failed' AND error_message <> ''"
    ),
    "last_result": _latest_value(
        "processing_metadata", "processing_metadata IS NOT NULL"
    ),
}


def detected_items(
    posts: DataFrame, run_time: datetime, row_id_expr: str = "bigint(NULL)"
) -> DataFrame:
    """Build a new tracking row for each media link in the trackable posts.

    ``posts`` must have the ``LINKS_WITH_CONTEXT`` and crawl context columns. ``row_id_expr`` is the SQL expression
    for the raw post's row id, which later runs use to detect that its links are already tracked.
    """
    links = explode_records(posts.filter(IS_TRACKABLE).drop("position"), "links")
    return links.select(
        *sql.to_aliased_columns(
            media_id=media.tracking_id(
                "crawl_id", "post_id", "media_type", "media_url"
            ),
            **{name: name for name in ("media_url", "post_id", "crawl_id")},
            status="'detected'",
            **{
                name: name
                for name in (
                    "media_type",
                    "platform",
                    "competitor",
                    "brand",
                    "category",
                )
            },
            detection_timestamp=sql.literal(run_time),
            processing_start_timestamp="cast(NULL AS timestamp)",
            processing_end_timestamp="cast(NULL AS timestamp)",
            last_status_update=sql.literal(run_time),
            retry_count="0L",
            error_message="cast(NULL AS string)",
            processing_metadata=f"cast(NULL AS {PROCESSING_METADATA_TYPE})",
            priority="'medium'",
            processing_queue="concat(platform, '_media_processing')",
            media_metadata=sql.struct(
                attachment_id="media_id",
                attachment_url="attachment_url",
                content_type=media.content_type("media_url", "media_type"),
                platform_metadata="platform_metadata",
            ),
            created_by=sql.literal(SERVICE_NAME),
            raw_row_id=row_id_expr,
        )
    )


def get_latest_item_states(tracking: DataFrame, *columns: str) -> DataFrame:
    """Each crawl_id and media_id once: its last_status_update, retry_count, status and these columns.

    Of an item's rows the latest counts, then the one with the most retries, then the first by status.
    """
    state = sql.struct(
        age="-unix_micros(last_status_update)",
        fewer_retries="-coalesce(retry_count, 0)",
        **{name: name for name in ("status", *columns)},
    )
    return (
        tracking.groupBy("crawl_id", "media_id")
        .agg(
            *sql.to_aliased_columns(
                last_status_update="max(last_status_update)", state=f"min({state})"
            )
        )
        .selectExpr(
            "* EXCEPT (state)",
            "-state.fewer_retries AS retry_count",
            *(f"state.{name}" for name in ("status", *columns)),
        )
    )


def aggregate_current_status(updates: DataFrame) -> DataFrame:
    """Compute each item's current state from its status updates alone, in batch or streaming mode.

    Only failures are counted, so only their ids need to be kept in deduplication state. They are deduplicated
    within each input partition first, so a heavily duplicated update cannot skew a single task.
    """
    failures = updates.filter("status = 'failed'").selectExpr(
        "*", "spark_partition_id() AS _input"
    )
    failures = (
        failures.dropDuplicates(["update_id", "_input"])
        .drop("_input")
        .dropDuplicates(["update_id"])
    )
    combined_updates = union_all([failures, updates.filter("status <> 'failed'")])
    aggregated = combined_updates.groupBy("media_id").agg(
        *sql.to_aliased_columns(
            LATEST_REPORT_AGGREGATES, retry_count="count_if(status = 'failed')"
        )
    )
    return aggregated.select(
        "media_id",
        *sql.to_aliased_columns(
            status="last_report.status",
            last_status_update="last_report.updated_at",
            processing_start_timestamp="last_start",
            processing_end_timestamp="last_end",
            retry_count="retry_count",
            error_message="last_error.error_message",
            file_size="last_result.processing_metadata.file_size",
        ),
    )


def _count_later_failures(tracking: DataFrame, updates: DataFrame) -> DataFrame:
    """For each media_id and last_status_update, the number of failures reported after that time.

    Tracked times and failures share one timeline per item and are counted from its end, so an item
    with many rows on both sides is never joined row by row.
    """
    failures = (
        updates.filter("status = 'failed'")
        .select("media_id", "update_id", "updated_at")
        .distinct()
    )
    tracking_with_failures = look_up(
        tracking, failures.select("media_id").distinct(), ["media_id"], "left_semi"
    )
    events = union_all(
        [
            failures.selectExpr("media_id", "updated_at AS moment", "update_id"),
            tracking_with_failures.selectExpr(
                "media_id", "last_status_update AS moment"
            ),
        ]
    )
    timeline = events.groupBy("media_id", "moment").agg(
        *sql.to_aliased_columns(failures="count(update_id)")
    )
    running_totals = with_running_total(
        timeline,
        "since",
        ["media_id"],
        "moment DESC",
        "-(unix_seconds(moment) div 60)",
        "failures",
    )
    later_failures = running_totals.selectExpr(
        "media_id", "moment AS last_status_update", "since - failures AS later_failures"
    )
    return later_failures.filter("later_failures > 0")


def apply_updates(tracking: DataFrame, updates: DataFrame) -> DataFrame:
    """Every tracking row with the reports applied that are newer than its own last_status_update."""
    # Maps each column to the (timestamp, value) expressions of its latest update.
    latest_by_column = {
        "status": ("last_report.updated_at", "last_report.status"),
        "last_status_update": ("last_report.updated_at", "last_report.updated_at"),
        "processing_start_timestamp": ("last_start", "last_start"),
        "processing_end_timestamp": ("last_end", "last_end"),
        "error_message": ("last_error.updated_at", "last_error.error_message"),
        "processing_metadata": (
            "last_result.updated_at",
            "last_result.processing_metadata",
        ),
    }
    update_exprs = {
        name: f"if({timestamp} > last_status_update, {value}, {name})"
        for name, (timestamp, value) in latest_by_column.items()
    }
    update_exprs["retry_count"] = (
        "if(later_failures > 0, coalesce(retry_count, 0) + later_failures, retry_count)"
    )
    return (
        look_up(
            tracking,
            updates.groupBy("media_id").agg(
                *sql.to_aliased_columns(LATEST_REPORT_AGGREGATES)
            ),
            ["media_id"],
            "left",
        )
        .join(
            _count_later_failures(tracking, updates),
            ["media_id", "last_status_update"],
            "left",
        )
        .select(
            *sql.to_aliased_columns(
                {
                    name: update_exprs.get(name, sql.identifier(name))
                    for name in tracking.columns
                }
            )
        )
    )


def find_outdated_items(tracking: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the tracking rows that have a newer status update.

    A Bloom filter prunes items without any update before the shuffle.
    """
    latest_updates = updates.groupBy("media_id").agg(
        *sql.to_aliased_columns(reported_at="max(updated_at)")
    )
    candidates = prefilter_with_bloom_filter(tracking, updates, ["media_id"])
    return (
        look_up(candidates, latest_updates, ["media_id"])
        .filter("reported_at > last_status_update")
        .drop("reported_at")
    )
