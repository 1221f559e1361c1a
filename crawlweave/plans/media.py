"""Jobs that extract media links from raw posts and publish download requests.

The publishing jobs are checkpointed (see ``arrivals``), so subsequent runs parse only new files.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crawlweave.attempts import RetryPolicy
from crawlweave.functions import media, payload, sql
from crawlweave.functions.text import or_unknown
from crawlweave.operators import media_links, media_requests
from crawlweave.operators.grouping import explode_records
from crawlweave.operators.ordering import with_running_total
from crawlweave.plans import handover
from crawlweave.plans.arrivals import IncrementalReader
from crawlweave.session import materialize, run_concurrently, staged
from crawlweave.settings import DEFAULT_RUN_TIME, to_utc
from crawlweave.sinks.outbox import build_messages
from crawlweave.sinks.table import Layout, new_load_name
from crawlweave.sinks.warehouse import Warehouse
from crawlweave.sources.raw_posts import CRAWL_CONTEXT, read_valid_posts

_ATTACHED_MEDIA = media.classify_attachments(payload.value("attachments"))


def extract_media_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per video, image, thumbnail, avatar and banner in the raw posts, with post metadata."""
    posts = read_valid_posts(
        spark,
        data_dir,
        **media_links.POST_CONTEXT,
        links=media_links.STANDARD_SCHEME.links("media_id", "thumbnail_url"),
    )
    return explode_records(posts, "links").selectExpr(
        "row_id",
        "position",
        "crawl_id",
        "platform",
        "media_type",
        "media_url",
        "media_id",
        "thumbnail_url",
        f"{or_unknown('post_id')} AS post_id",
        "post_url",
        "date_text",
    )


def extract_media_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the media links in the raw posts with their duration in seconds and dimensions in pixels."""
    posts = read_valid_posts(
        spark,
        data_dir,
        links=media_links.MEASUREMENT_SCHEME.links(
            "duration_seconds", "width", "height"
        ),
    )
    return explode_records(posts, "links").select(
        "row_id",
        "position",
        "platform",
        "media_type",
        "media_url",
        "duration_seconds",
        "width",
        "height",
    )


def detect_post_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each post's attachments as videos or images, and flag the posts that need media processing."""
    posts = read_valid_posts(spark, data_dir, attached=_ATTACHED_MEDIA)
    return posts.select(
        "row_id", *sql.to_aliased_columns(media.summarize_attachments("attached"))
    )


def plan_media_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a download queue per crawl and media category, with priority, processing order and expected size."""
    posts = read_valid_posts(
        spark,
        data_dir,
        links=media_links.STANDARD_SCHEME.links(),
        video_size=media_links.VIDEO_MEGABYTES,
    )
    plan_columns = sql.to_aliased_columns(
        media.build_download_plan("media_type", "video_size")
    )
    downloadable_links = explode_records(posts, "links").filter(
        sql.is_in("media_type", media.CATEGORIES)
    )
    links = downloadable_links.select(
        "row_id", "position", "crawl_id", "media_url", *plan_columns
    )
    numbered_links = with_running_total(
        materialize(links, "links"),
        "processing_order",
        ["crawl_id", "media_category"],
        order="row_id, position",
        slices=f"row_id div {media_requests.POSTS_PER_SLICE}",
    )
    return numbered_links.select(
        *links.columns[:-1], "processing_order", "expected_size_mb"
    )


def hand_over_media_items(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish and track every link with its download plan and metadata, and return the published batch items.

    Subsequent runs process only new posts. If the write to the tracking table fails, the batches are
    still published, ``tracked`` is false, and the next run backfills the tracking rows.
    """
    warehouse = Warehouse(spark, out_dir)
    reader = IncrementalReader(warehouse, data_dir, "media_items")
    with staged(reader.posts(**media_links.LINKS_WITH_CONTEXT), "links") as posts:
        publish = partial(handover.publish_batches, warehouse, posts, run_time)
        track_with_retry = partial(
            RetryPolicy().run, partial(handover.track_links, warehouse, posts, run_time)
        )
        if not run_concurrently(spark, [publish, track_with_retry])[1].error:
            reader.commit()
    published_items = handover.read_published_items(warehouse).withColumnRenamed(
        "post_order", "row_id"
    )
    tracked_posts = handover.read_tracked_posts(warehouse).selectExpr(
        "row_id", "true AS has_rows"
    )
    return published_items.join(tracked_posts, "row_id", "left").selectExpr(
        "row_id",
        "position",
        "crawl_id",
        "platform",
        "media_type",
        "media_url",
        "media_category",
        "priority",
        "processing_order",
        "expected_size_mb",
        "platform_metadata",
        "has_rows IS NOT NULL AS tracked",
    )


def publish_media_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish one batch download request per crawl, without republishing links, and return the batch summaries."""
    warehouse = Warehouse(spark, out_dir)
    reader = IncrementalReader(warehouse, data_dir, "media_batches")
    with staged(reader.posts(**media_links.LINKS_WITH_CONTEXT), "links") as posts:
        batches = handover.publish_batches(warehouse, posts, run_time)
    reader.commit()
    return batches.select(
        "crawl_id",
        "platform",
        "event_id",
        "total_posts",
        "posts_with_media",
        "total_media_items",
        "videos",
        "images",
        "thumbnails",
        "profile_images",
        "priority",
        "timeout_seconds",
        "parallel_downloads",
        "base_path",
    )


def publish_media_groups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish one request per crawl with its media split into five groups in download order, and return the groups."""
    warehouse = Warehouse(spark, out_dir)
    reader = IncrementalReader(warehouse, data_dir, "media_groups")
    to_messages = partial(media_requests.group_messages, run_time=run_time)
    with staged(reader.posts(**media_links.LINKS_WITH_CONTEXT), "links") as posts:
        crawl_summaries = handover.publish_requests(
            warehouse,
            "media_groups",
            posts,
            media_requests.group_summaries,
            to_messages,
        )
    reader.commit()
    return crawl_summaries.selectExpr(
        "crawl_id",
        "inline_outer(groups)",
        "batch_items",
        "timeout_seconds",
        "parallel_downloads",
    )


def publish_media_downloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish one download request per media link, with its storage path, and return all requests in the outbox."""
    partition_date = (
        f"coalesce({payload.UPLOAD_DATE}, {sql.literal(to_utc(run_time).date())})"
    )
    warehouse = Warehouse(spark, out_dir)
    outbox = warehouse.outbox("media_downloads")
    reader = IncrementalReader(warehouse, data_dir, "media_downloads")
    posts = reader.posts(
        post_id=or_unknown(payload.POST_ID),
        post_url=media_links.POST_CONTEXT["post_url"],
        folder=media.storage_folder("media", partition_date),
        links=media_links.SINGLE_DOWNLOAD_SCHEME.links("media_id"),
    )
    media_id = "coalesce(media_id, post_id)"
    event_id = f"concat_ws('_', crawl_id, post_id, {media_id}, media_type)"
    extension = media.file_extension("media_url", "media_type")
    request_fields = {
        "media_id": media_id,
        "media_type": "media_type",
        "media_url": "media_url",
        "storage_path": f"concat(folder, media_type, 's/', {media_id}, {extension})",
        "priority": "'normal'",
        "max_retries": str(media_requests.MAX_RETRIES),
        "timeout_seconds": str(media_requests.BASE_TIMEOUT_SECONDS),
    }
    context_columns = ("post_id", "post_url", *CRAWL_CONTEXT)
    links = explode_records(
        outbox.without_known(posts, ["row_id"], among=reader.records), "links"
    )
    messages = build_messages(
        links.select(
            "row_id",
            "position",
            *context_columns,
            *sql.to_aliased_columns(request_fields, event_id=event_id),
        ),
        run_time,
        event_type="'media-download-requested'",
        event_id="event_id",
        data=sql.struct(*request_fields, *context_columns, retry_count="0"),
        route_by=("platform", "media_type", "crawl_id", "competitor", "brand"),
        keep=("row_id", "position", *request_fields),
    )
    outbox.append(messages, new_load_name("downloads"))
    reader.commit()
    return outbox.read().select("row_id", "position", "event_id", *request_fields)


def request_media_processing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish a processing request for each crawl whose video and image attachment links are all valid.

    The post-to-media rows of those crawls are written to ``requested_media``, partitioned by media kind.
    The invalid links that blocked the other crawls are written to ``invalid_media_links``. Subsequent
    runs append new posts and publish a new request for their crawls.
    """
    is_valid = "startswith(url, 'http')"
    count_exprs = {"posts_with_media": "count_if(position = 0)"}
    count_exprs |= {
        f"{kind}_count": f"count_if(kind = '{kind}')" for kind in media.MEDIA_KINDS
    }
    for kind in media.MEDIA_KINDS:
        count_exprs[f"valid_{kind}s"] = f"count_if(kind = '{kind}' AND {is_valid})"
        count_exprs[f"invalid_{kind}s"] = (
            f"count_if(kind = '{kind}' AND NOT {is_valid})"
        )

    posts = read_valid_posts(
        spark, data_dir, post_id=payload.POST_ID, attached=_ATTACHED_MEDIA
    )
    warehouse = Warehouse(spark, out_dir)
    with staged(explode_records(posts, "attached"), "attachments") as attachments:
        requested_flag = {"requested": f"count_if(NOT {is_valid}) = 0"}
        crawl_summaries = materialize(
            attachments.groupBy(*CRAWL_CONTEXT).agg(
                *sql.to_aliased_columns(count_exprs | requested_flag)
            ),
            "crawl-media",
        )
        messages = build_messages(
            crawl_summaries.filter("requested"),
            run_time,
            event_type="'media-processing-requested'",
            event_id="concat(crawl_id, '_media_processing')",
            data=sql.struct(
                *CRAWL_CONTEXT,
                "posts_with_media",
                "video_count",
                "image_count",
                status="'requested'",
            ),
            keep=("crawl_id", "posts_with_media"),
        )
        requested_links = attachments.join(
            crawl_summaries.filter("requested"), "crawl_id", "left_semi"
        )
        requested_table = warehouse.table(
            "requested_media", Layout({"kind": "kind"}, rebalance=False)
        )
        invalid_links = attachments.filter(f"NOT {is_valid}")
        run_concurrently(
            spark,
            [
                lambda: requested_table.append_unknown(
                    requested_links, ["row_id"], "request"
                ),
                lambda: warehouse.table("invalid_media_links").append_unknown(
                    invalid_links, ["row_id"], "request"
                ),
            ],
        )
    warehouse.outbox("media_processing").append_unknown(
        messages, ["crawl_id", "posts_with_media"], "request"
    )
    return crawl_summaries.select("crawl_id", *count_exprs, "requested")
