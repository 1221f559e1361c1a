"""Reports on media download status and performance."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, spark_partition_id

from crawlweave.functions import sql, times
from crawlweave.operators.graph import connected_components
from crawlweave.operators.grouping import group_by_summary_level
from crawlweave.operators.joins import look_up
from crawlweave.operators.media_requests import MAX_RETRIES
from crawlweave.operators.ordering import (
    RANGE_COLUMN,
    with_range_id,
    with_running_total,
)
from crawlweave.operators.tracking import (
    DEFAULT_STALLED_MINUTES,
    get_latest_item_states,
)
from crawlweave.session import materialize
from crawlweave.settings import DEFAULT_RUN_TIME, to_utc
from crawlweave.sources.tables import read_table

# Avatars and banners belong to an account, so only these types are used to link posts.
POST_MEDIA_TYPES = ("video", "image", "thumbnail")

_PROCESSING_MICROS = times.micros_between(
    "processing_start_timestamp", "processing_end_timestamp"
)


def _count_recent_items(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime,
    hours_back: int,
    **wanted: str | None,
) -> DataFrame:
    """Count recently detected items per platform, status and media type."""
    since = to_utc(run_time) - timedelta(hours=hours_back)
    conditions = [f"detection_timestamp >= {sql.literal(since)}"]
    conditions += [
        f"{column} = {sql.literal(value)}" for column, value in wanted.items() if value
    ]
    return (
        read_table(spark, data_dir, "media_tracking", first_day=since.date())
        .filter(" AND ".join(conditions))
        .groupBy("platform", "status", "media_type")
        .agg(
            *sql.to_aliased_columns(
                items="count(*)",
                retried="count_if(retry_count > 0)",
                timed=f"count({_PROCESSING_MICROS})",
                seconds=f"sum({_PROCESSING_MICROS} div 1000000)",
            )
        )
    )


def tracking_statistics(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    hours_back: int = 24,
    platform: str | None = None,
    competitor: str | None = None,
) -> DataFrame:
    """Count recently detected media per platform and status, with mean processing time and retried items."""
    recent_counts = _count_recent_items(
        spark, data_dir, run_time, hours_back, platform=platform, competitor=competitor
    )
    return recent_counts.groupBy("platform", "status").agg(
        *sql.to_aliased_columns(
            item_count="sum(items)",
            avg_duration_seconds="try_divide(sum(seconds), sum(timed))",
            retried_items="sum(retried)",
            media_types="count(media_type)",
        )
    )


def tracking_rollup(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    hours_back: int = 24,
    platform: str | None = None,
    competitor: str | None = None,
) -> DataFrame:
    """Roll up recently detected media by platform, by status and overall.

    The average duration weights each (platform, status) mean by its total item count, including items without
    a duration. Groups whose mean is null or 0 are excluded from the average.
    """
    recent_counts = _count_recent_items(
        spark, data_dir, run_time, hours_back, platform=platform, competitor=competitor
    )
    window = "OVER (PARTITION BY platform, status)"
    with_means = recent_counts.selectExpr(
        "*", f"try_divide(sum(seconds) {window}, sum(timed) {window}) AS pair_mean"
    )
    return group_by_summary_level(with_means, platform="platform", status="status").agg(
        *sql.to_aliased_columns(
            total_media="coalesce(sum(items), 0L)",
            retried_items="coalesce(sum(retried), 0L)",
            media_types="count(DISTINCT media_type)",
            avg_duration_seconds="coalesce(try_divide(sum(pair_mean * items), sum(if(pair_mean <> 0, items, 0))), 0D)",
        )
    )


def stalled_media(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    threshold_minutes: int | None = None,
) -> DataFrame:
    """List items that have been processing for at least ``threshold_minutes`` (30 if None or 0), longest first."""
    stall_cutoff = run_time - timedelta(
        minutes=threshold_minutes or DEFAULT_STALLED_MINUTES
    )
    elapsed_micros = times.micros_between(
        "processing_start_timestamp", sql.literal(run_time)
    )
    return (
        read_table(spark, data_dir, "media_tracking")
        .filter(
            f"status = 'processing' AND processing_start_timestamp <= {sql.literal(stall_cutoff)}"
        )
        .selectExpr(
            "media_id",
            "media_url",
            "post_id",
            "crawl_id",
            "platform",
            "competitor",
            "processing_start_timestamp",
            f"{elapsed_micros} div 60000000 AS stalled_minutes",
            "retry_count",
            "error_message",
        )
        # The partition ID is only a salt: it lets the sort spread heavily duplicated rows across tasks.
        .orderBy("processing_start_timestamp", "media_id", spark_partition_id())
    )


def media_by_crawl(
    spark: SparkSession, data_dir: str, crawl_id: str | None = None
) -> DataFrame:
    """Rank tracked media within each crawl (or only ``crawl_id``), latest detection first; duplicates share a rank."""
    items = read_table(spark, data_dir, "media_tracking")
    if crawl_id is not None:
        items = items.filter(f"crawl_id = {sql.literal(crawl_id)}")
    rank_keys = ["crawl_id", "detection_timestamp", "media_id"]
    key_counts = with_range_id(
        items.groupBy(*rank_keys).count(),
        "crawl_id",
        desc("detection_timestamp"),
        "media_id",
    )
    running_totals = with_running_total(
        key_counts,
        "reached",
        ["crawl_id"],
        "detection_timestamp DESC, media_id",
        RANGE_COLUMN,
        "count",
    )
    return items.join(running_totals, rank_keys).selectExpr(
        "crawl_id",
        "reached - count + 1 AS list_position",
        "media_id",
        "media_url",
        "media_type",
        "status",
        "detection_timestamp",
        "retry_count",
        "processing_metadata.storage_path",
    )


def crawl_media_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the media items per crawl that are completed, open, retryable or out of retries."""
    items = get_latest_item_states(read_table(spark, data_dir, "media_tracking"))
    return items.groupBy("crawl_id").agg(
        *sql.to_aliased_columns(
            media_items="count(*)",
            completed_items="count_if(status = 'completed')",
            retryable_items=f"count_if(status = 'failed' AND retry_count < {MAX_RETRIES})",
            exhausted_items=f"count_if(status = 'failed' AND retry_count >= {MAX_RETRIES})",
            open_items="media_items - completed_items - retryable_items - exhausted_items",
            completion_rate="completed_items / media_items",
            finished_at="if(open_items + retryable_items = 0, max(last_status_update), NULL)",
        )
    )


def repeated_media_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs that were downloaded more than once, and the bytes wasted on duplicate downloads."""
    completed = read_table(spark, data_dir, "media_tracking").filter(
        "status = 'completed'"
    )
    # Grouping sets produce both the distinct downloads and the distinct crawls of each URL in a single pass.
    deduplicated = (
        completed.selectExpr(
            "media_url",
            "media_id",
            "crawl_id",
            "detection_timestamp",
            "processing_metadata.file_size",
        )
        .groupingSets(
            [["media_url", "media_id"], ["media_url", "crawl_id"]],
            "media_url",
            "media_id",
            "crawl_id",
        )
        .agg(
            *sql.to_aliased_columns(
                size="coalesce(max(file_size), 0L)", detected="min(detection_timestamp)"
            )
        )
    )
    download_size = "if(media_id IS NULL, NULL, size)"
    url_stats = deduplicated.groupBy("media_url").agg(
        *sql.to_aliased_columns(
            downloads="count(media_id)",
            crawl_count="count(crawl_id)",
            total_bytes=f"sum({download_size})",
            wasted_bytes=f"sum({download_size}) - max({download_size})",
            first_detected="min(detected)",
        )
    )
    return url_stats.filter("downloads >= 2")


def approx_duration_percentiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Estimate p50, p95 and p99 processing times of completed media; relative rank error is at most 1 / ``accuracy``."""
    durations = (
        read_table(spark, data_dir, "media_tracking")
        .filter(
            "status = 'completed' AND processing_end_timestamp >= processing_start_timestamp"
        )
        .selectExpr(
            "platform", "media_type", f"{_PROCESSING_MICROS} / 1000000 AS seconds"
        )
    )
    quantiles = f"percentile_approx(seconds, array(0.5, 0.95, 0.99), {accuracy:d})"
    return durations.groupBy("platform", "media_type").agg(
        *sql.to_aliased_columns(
            item_count="count(*)",
            p50_seconds=f"{quantiles}[0]",
            p95_seconds=f"{quantiles}[1]",
            p99_seconds=f"{quantiles}[2]",
            max_seconds="max(seconds)",
        )
    )


def shared_media_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster posts into campaigns: connected components of posts that share a media URL, directly or transitively.

    Each URL links its posts to the one with the minimum key, so a URL with n posts yields n edges rather than all pairs.
    """
    post_urls = (
        read_table(spark, data_dir, "media_tracking")
        .filter(sql.is_in("media_type", POST_MEDIA_TYPES))
        .select("platform", "post_id", "media_url")
        .distinct()
        .selectExpr("struct(platform, post_id) AS source", "media_url")
    )
    min_post_per_url = post_urls.groupBy("media_url").agg(
        *sql.to_aliased_columns(target="min(source)")
    )
    edges = materialize(
        look_up(post_urls, min_post_per_url, ["media_url"]).drop("media_url"),
        "shared-media",
    )
    posts = (
        edges.groupBy(*sql.to_aliased_columns(node="source"))
        .agg(*sql.to_aliased_columns(own_urls="count_if(source = target)"))
        .join(connected_components(edges), "node", "left")
        .selectExpr("node", "own_urls", "coalesce(component, node) AS component")
    )
    clusters = posts.groupBy("component").agg(
        *sql.to_aliased_columns(
            smallest="min(node)", cluster_posts="count(*)", cluster_urls="sum(own_urls)"
        )
    )
    return look_up(posts, clusters, ["component"]).selectExpr(
        "node.*",
        "smallest.platform AS cluster_platform",
        "smallest.post_id AS cluster_post_id",
        "cluster_posts",
        "cluster_urls",
    )
