"""Maintain the media tracking table, retry downloads and attach downloaded media to posts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from crawlweave.functions import sql
from crawlweave.operators import tracking
from crawlweave.operators.joins import look_up
from crawlweave.operators.media_links import LINKS_WITH_CONTEXT
from crawlweave.operators.media_requests import MAX_RETRIES
from crawlweave.operators.small_tables import collect_at_most
from crawlweave.plans.arrivals import IncrementalReader
from crawlweave.plans.handover import track_links
from crawlweave.session import materialize, staged
from crawlweave.settings import DEFAULT_RUN_TIME
from crawlweave.sinks.outbox import build_messages
from crawlweave.sinks.table import DAY_COLUMN, Table
from crawlweave.sinks.warehouse import Warehouse
from crawlweave.sources.stored_posts import POST_KEY, read_latest_posts
from crawlweave.sources.tables import read_source_table, read_table

_MAX_DAYS = 100_000

# Post-level media types; avatars and banners are excluded because they belong to an account.
_CONTENT_TYPES = ("video", "image", "thumbnail")


def _get_working_copy(warehouse: Warehouse, data_dir: str) -> Table:
    table = warehouse.media_tracking()
    table.start_from(read_source_table(table, data_dir, "media_tracking"))
    return table


def register_detected_media(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Add the media links of landed crawls to a working copy of the tracking table, and return the new rows.

    Links without a post ID, crawl ID or competitor are skipped and counted in ``registration_counts`` for the
    files read by each run. Runs are incremental: they read only new files and never register a post twice.
    """
    warehouse = Warehouse(spark, out_dir)
    _get_working_copy(warehouse, data_dir)
    reader = IncrementalReader(warehouse, data_dir, "media_tracking")
    new_posts = reader.posts(
        post_id=LINKS_WITH_CONTEXT["post_id"], links=LINKS_WITH_CONTEXT["links"]
    )
    with staged(new_posts, "links") as posts:
        counts = posts.groupBy("crawl_id").agg(
            *sql.to_aliased_columns(
                registered_links=f"sum(if({tracking.IS_TRACKABLE}, size(links), 0))",
                skipped_links=f"sum(if({tracking.IS_TRACKABLE}, 0, size(links)))",
            )
        )
        new_items = track_links(warehouse, posts, run_time)
        warehouse.table("registration_counts").append(
            counts.select("*", *sql.to_aliased_columns(logged_at=sql.literal(run_time)))
        )
    reader.commit()
    return new_items.select(
        "media_id",
        "media_url",
        "post_id",
        "crawl_id",
        "status",
        "media_type",
        "platform",
        "competitor",
        "brand",
        "category",
        "detection_timestamp",
        "last_status_update",
        "retry_count",
        "priority",
        "processing_queue",
    )


def apply_media_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge status updates from the download workers into a working copy of the tracking table, and return it.

    Only the detection-date partitions that contain outdated rows are overwritten. The merge is idempotent.
    """
    table = _get_working_copy(Warehouse(spark, out_dir), data_dir)
    updates = read_table(spark, data_dir, "media_updates")
    outdated_days = tracking.find_outdated_items(table.read(), updates).selectExpr(
        "string(to_date(detection_timestamp))"
    )
    if days := [
        day
        for (day,) in collect_at_most(
            outdated_days.distinct(), _MAX_DAYS, "the list of detection days"
        )
    ]:
        table.replace_partitions(
            tracking.apply_updates(table.read(sql.is_in(DAY_COLUMN, days)), updates)
        )
    return table.read().select(
        "media_id",
        "detection_timestamp",
        "status",
        "processing_start_timestamp",
        "processing_end_timestamp",
        "last_status_update",
        "retry_count",
        "error_message",
        "processing_metadata.file_size",
        "processing_metadata.storage_path",
    )


def retry_media_downloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    stalled_minutes: int = tracking.DEFAULT_STALLED_MINUTES,
) -> DataFrame:
    """Publish retry requests for failed or stalled media items that have retries left, and return those items.

    No request is sent if the URL was already downloaded for another item; ``reusable_path`` points to that file.
    Reruns are idempotent: each item is requested only once per retry count.
    """
    items = read_table(spark, data_dir, "media_tracking")
    context_columns = ("media_url", "media_type", "platform", "competitor")
    stall_cutoff = sql.literal(run_time - timedelta(minutes=stalled_minutes))
    retry_conditions = {
        "failed": "status = 'failed'",
        "stalled": f"status = 'processing' AND processing_start_timestamp <= {stall_cutoff}",
    }
    retryable = (
        tracking.get_latest_item_states(
            items, "processing_start_timestamp", *context_columns
        )
        .select(
            "crawl_id",
            "media_id",
            *context_columns,
            "retry_count",
            *sql.to_aliased_columns(cause=sql.label(retry_conditions)),
        )
        .filter(f"cause IS NOT NULL AND retry_count < {MAX_RETRIES}")
    )
    downloads_by_url = items.filter(
        "status = 'completed' AND processing_metadata.storage_path <> ''"
    ).groupBy("media_url")
    reusable_paths = downloads_by_url.agg(
        *sql.to_aliased_columns(reusable_path="min(processing_metadata.storage_path)")
    )
    retries = materialize(
        look_up(retryable, reusable_paths, ["media_url"], "left"), "retries"
    )
    requests = build_messages(
        retries.filter("reusable_path IS NULL"),
        run_time,
        event_type="'media-download-retry-requested'",
        event_id="concat_ws('_', media_id, 'retry', retry_count)",
        data=sql.struct(*retryable.columns, max_retries=str(MAX_RETRIES)),
        route_by=("platform", "media_type", "crawl_id", "competitor"),
    )
    Warehouse(spark, out_dir).outbox("media_retries").append_unknown(
        requests, ["event_id"], "retries"
    )
    return retries.select(*retryable.columns, "reusable_path")


def attach_media_to_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stored post with its video and image links, their downloaded files and a completeness status.

    A post's links are collected across all its crawls. Each URL resolves to its latest download for any post,
    with ties broken by storage path ascending, then file size descending. Both sides are deduplicated before
    the join to avoid skew from pinned posts and frequently used URLs.
    """
    items = read_table(spark, data_dir, "media_tracking")
    downloads = items.filter(
        "status = 'completed' AND processing_metadata.storage_path <> ''"
    )
    sort_key = "struct(-unix_micros(last_status_update), storage_path, file_size IS NULL, ~file_size, file_size)"
    latest_downloads = (
        downloads.select("media_url", "last_status_update", "processing_metadata.*")
        .groupBy("media_url")
        .agg(
            *sql.to_aliased_columns(
                {
                    name: f"min({sort_key}).{name}"
                    for name in ("storage_path", "file_size")
                }
            )
        )
    )
    links = (
        items.filter(sql.is_in("media_type", _CONTENT_TYPES))
        .select(*POST_KEY, "media_type", "media_url")
        .distinct()
    )
    aggregations = sql.to_aliased_columns(
        links="sort_array(collect_list(struct(media_type, media_url, storage_path, file_size)))",
        copies="count(storage_path)",
        bytes="try_sum(nvl(file_size, 0))",
    )
    post_media = (
        look_up(links, latest_downloads, ["media_url"], "left")
        .groupBy(*POST_KEY)
        .agg(*aggregations)
    )
    state_conditions = {
        "untracked": "links IS NULL",
        "complete": "copies = size(links)",
        "missing": "copies = 0",
    }
    posts = read_latest_posts(spark, data_dir, "competitor")
    return posts.join(post_media, list(POST_KEY), "left").select(
        *posts.columns,
        *sql.to_aliased_columns(
            media="nvl(links, array())",
            downloaded_links="nvl(copies, 0)",
            total_bytes="if(links IS NULL, 0, bytes)",
            media_state=sql.label(state_conditions, "partial"),
        ),
    )
