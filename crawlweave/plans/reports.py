"""Data profiles, completeness checks and lookups for the stored tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from crawlweave.functions import metrics, sql
from crawlweave.operators.grouping import (
    group_by_summary_level,
    top_per_group,
    union_all,
)
from crawlweave.operators.ordering import with_row_number
from crawlweave.platforms import (
    FACEBOOK,
    PLATFORMS,
    TIKTOK,
    YOUTUBE,
    Platform,
    by_platform,
)
from crawlweave.settings import DEFAULT_RUN_TIME
from crawlweave.sources.stored_posts import RECENCY_ORDER, POST_KEY, read_stored_posts
from crawlweave.sources.tables import read_table

TEST_CRAWL_PREFIX = "test_"

_VOLUME_AGGREGATES = {
    "total_posts": "count(*)",
    "earliest_date": "min(grouped_date)",
    "latest_date": "max(grouped_date)",
}


def _read_platform_table(
    spark: SparkSession, data_dir: str, platform: Platform
) -> tuple[DataFrame, metrics.PostFields]:
    posts = read_table(spark, data_dir, platform.table)
    return posts, metrics.PostFields(posts.columns)


def _profile_table(rows: DataFrame, platform: Platform, **agg_exprs: str) -> DataFrame:
    return rows.agg(
        *sql.to_aliased_columns(
            platform=sql.literal(platform.name), **_VOLUME_AGGREGATES, **agg_exprs
        )
    )


def facebook_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row profile of the Facebook table: volume, date range, engagement, pages and text."""
    posts, fields = _read_platform_table(spark, data_dir, FACEBOOK)
    return _profile_table(
        posts,
        FACEBOOK,
        avg_total_reactions=f"avg({metrics.total_reactions(fields)})",
        avg_likes="avg(likes)",
        avg_comments="avg(comments)",
        avg_shares="avg(shares)",
        unique_pages="count(DISTINCT page_name)",
        verified_posts="count_if(page_verified)",
        avg_text_length=f"avg({metrics.text_length(fields)})",
        avg_hashtag_count=f"avg({metrics.hashtag_count(fields)})",
    )


def tiktok_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row profile of the TikTok table: volume, date range, engagement, authors, music and ads."""
    posts, fields = _read_platform_table(spark, data_dir, TIKTOK)
    return _profile_table(
        posts,
        TIKTOK,
        avg_engagement=f"avg({metrics.tiktok_engagement(fields)})",
        avg_play_count="avg(play_count)",
        unique_authors="count(DISTINCT author_name)",
        posts_with_music=f"count_if({metrics.has_music(fields)})",
        ad_posts="count_if(is_ad)",
        avg_duration_seconds="avg(duration_seconds)",
        avg_hashtag_count=f"avg({metrics.hashtag_count(fields)})",
    )


def youtube_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row profile of the YouTube table: volume, date range, engagement, channels, shorts and durations."""
    posts, fields = _read_platform_table(spark, data_dir, YOUTUBE)
    return _profile_table(
        posts.select(
            "*", *sql.to_aliased_columns(seconds=metrics.duration_seconds(fields))
        ),
        YOUTUBE,
        avg_engagement=f"avg({metrics.youtube_engagement(fields)})",
        avg_view_count="avg(view_count)",
        avg_like_count="avg(like_count)",
        avg_comment_count="avg(comment_count)",
        unique_channels="count(DISTINCT channel_name)",
        verified_posts="count_if(channel_verified)",
        shorts=f"count_if(seconds >= 1 AND seconds <= {metrics.SHORT_VIDEO_SECONDS})",
        avg_duration_seconds="avg(seconds)",
        avg_title_length=f"avg({metrics.title_length(fields)})",
    )


def quality_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, date range and average completeness score per platform."""
    posts = read_stored_posts(
        spark, data_dir, "platform", "grouped_date", "quality_score"
    )
    return posts.groupBy("platform").agg(
        *sql.to_aliased_columns(
            _VOLUME_AGGREGATES, avg_quality_score="avg(quality_score)"
        )
    )


def flag_low_quality_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows whose completeness score is below their platform's minimum."""
    min_score_expr = by_platform(lambda platform: sql.literal(platform.minimum_quality))
    posts = read_stored_posts(
        spark, data_dir, "platform", "row_id", "post_id", "crawl_id", "quality_score"
    )
    scored_posts = posts.selectExpr(
        "* EXCEPT (quality_score)",
        "quality_score AS data_quality_score",
        f"{min_score_expr} AS minimum_score",
    )
    return scored_posts.filter("data_quality_score < minimum_score")


def crawl_load_check(
    spark: SparkSession, data_dir: str, crawl_prefix: str | None = None
) -> DataFrame:
    """Return row and duplicate counts, posting time range and average score per crawl, optionally by ID prefix."""
    posts = read_stored_posts(
        spark, data_dir, *POST_KEY, "crawl_id", "posted_at", "quality_score"
    )
    if crawl_prefix:
        posts = posts.filter(f"startswith(crawl_id, {sql.literal(crawl_prefix)})")
    return posts.groupBy("platform", "crawl_id").agg(
        *sql.to_aliased_columns(
            row_count="count(*)",
            repeated_rows="count(*) - count(DISTINCT post_id)",
            earliest_posted="min(posted_at)",
            latest_posted="max(posted_at)",
            avg_quality_score="avg(quality_score)",
        )
    )


def table_freshness(
    spark: SparkSession,
    data_dir: str,
    since: datetime = DEFAULT_RUN_TIME - timedelta(days=7),
) -> DataFrame:
    """Report freshness (rows crawled at or after ``since``) and test data volume for each platform table."""
    is_test = f"startswith(crawl_id, {sql.literal(TEST_CRAWL_PREFIX)})"
    agg_columns = sql.to_aliased_columns(
        total_rows="count(*)",
        rows_since=f"count_if(crawl_date >= {sql.literal(since)})",
        test_rows=f"count_if({is_test})",
        oldest_test_record=f"min(if({is_test}, processed_date, NULL))",
        newest_test_record=f"max(if({is_test}, processed_date, NULL))",
        newest_record="max(processed_date)",
    )
    return union_all(
        read_table(spark, data_dir, platform.table).agg(
            lit(platform.name).alias("platform"), *agg_columns
        )
        for platform in PLATFORMS
    )


def approx_distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct post, account and hashtag counts per competitor, per platform and overall.

    HyperLogLog sketches (standard error 0.6%) are built in a single pass, then merged for each summary level.
    """
    posts = read_stored_posts(
        spark, data_dir, *POST_KEY, "competitor", "account_id", "hashtags"
    )
    exploded_posts = posts.selectExpr(
        "* EXCEPT (hashtags)", "posexplode_outer(hashtags) AS (place, hashtag)"
    )
    is_first_row = "coalesce(place, 0) = 0"
    sketch_inputs = {
        "distinct_posts": f"if({is_first_row}, concat(platform, ':', post_id), NULL)",
        "distinct_accounts": f"if({is_first_row}, concat(platform, ':', account_id), NULL)",
        "distinct_hashtags": "if(hashtag <> '', hashtag, NULL)",
    }
    sketches = exploded_posts.groupBy("platform", "competitor").agg(
        *sql.to_aliased_columns(
            {
                name: f"hll_sketch_agg({expr}, 15)"
                for name, expr in sketch_inputs.items()
            },
            rows=f"count_if({is_first_row})",
        )
    )
    estimate_exprs = {
        name: f"hll_sketch_estimate(hll_union_agg({name}, true))"
        for name in sketch_inputs
    }
    return group_by_summary_level(
        sketches, competitor="competitor", platform="platform"
    ).agg(
        *sql.to_aliased_columns(row_count="coalesce(sum(rows), 0L)", **estimate_exprs)
    )


def commerce_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average engagement rate of TikTok commerce accounts by region and business category."""
    posts, fields = _read_platform_table(spark, data_dir, TIKTOK)
    return (
        posts.filter("is_commerce_user")
        .groupBy("author_region", "business_category")
        .agg(
            *sql.to_aliased_columns(
                posts="count(*)",
                avg_engagement_rate=f"avg({metrics.tiktok_engagement_rate(fields)})",
            )
        )
    )


def commerce_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts of TikTok commerce accounts."""
    posts = read_table(spark, data_dir, TIKTOK.table).filter("is_commerce_user")
    return posts.select(
        "row_id",
        "video_id",
        "competitor",
        "author_name",
        "business_category",
        "hashtags",
        "is_ad",
        "duration_seconds",
    )


def _average_play_count(spark: SparkSession, data_dir: str, *group: str) -> DataFrame:
    posts = read_table(spark, data_dir, TIKTOK.table)
    return posts.groupBy(*group).agg(
        *sql.to_aliased_columns(posts="count(*)", avg_play_count="avg(play_count)")
    )


def format_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average TikTok play count by video definition and format."""
    return _average_play_count(spark, data_dir, "video_definition", "video_format")


def region_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average TikTok play count by author region."""
    return _average_play_count(spark, data_dir, "author_region")


def top_ads(
    spark: SparkSession, data_dir: str, minimum_rate: float = 0.01
) -> DataFrame:
    """Rank all TikTok ads with an engagement rate above ``minimum_rate`` by total engagement."""
    posts, fields = _read_platform_table(spark, data_dir, TIKTOK)
    ads = posts.filter("is_ad").select(
        "row_id",
        "video_id",
        "competitor",
        "description",
        *sql.to_aliased_columns(
            total_engagement=metrics.tiktok_engagement(fields),
            engagement_rate=metrics.tiktok_engagement_rate(fields),
        ),
    )
    qualifying_ads = ads.filter(f"engagement_rate > {sql.literal(minimum_rate)}")
    ranked_ads = with_row_number(
        qualifying_ads, "ad_rank", desc("total_engagement"), "row_id"
    )
    return ranked_ads.select("row_id", "ad_rank", *ads.columns[1:])


def recent_posts(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the most recently loaded rows per competitor, across platforms."""
    columns = (
        "platform",
        "row_id",
        "post_id",
        "crawl_id",
        "processed_date",
        "post_text",
    )
    posts = read_stored_posts(spark, data_dir, "competitor", *columns)
    ranked_posts = top_per_group(
        posts,
        "competitor",
        "processed_date DESC, platform, row_id DESC",
        top,
        "recency_rank",
    )
    return ranked_posts.select("competitor", "recency_rank", *columns)


def latest_tiktok_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded TikTok row with a description or plays, as a post-load sanity check."""
    return (
        read_table(spark, data_dir, TIKTOK.table)
        .filter("description IS NOT NULL OR play_count > 0")
        .select(
            "row_id",
            "video_id",
            "crawl_id",
            "processed_date",
            "description",
            "hashtags",
            "author_name",
            "play_count",
            "digg_count",
        )
        .orderBy(desc("processed_date"), desc("row_id"))
        .limit(1)
    )


def post_lookup(
    spark: SparkSession, data_dir: str, post_id: str = "9061803398874989"
) -> DataFrame:
    """Look up a post ID on every platform and return its stored row count and latest row."""
    columns = (
        "row_id",
        "crawl_id",
        "competitor",
        "posted_at",
        "post_text",
        "hashtags",
        "likes",
        "comments",
        "views",
    )
    latest_row_expr = f"max_by({sql.struct(*columns)}, {sql.struct(*RECENCY_ORDER)})"
    return (
        read_stored_posts(spark, data_dir, *POST_KEY, "crawl_date", *columns)
        .filter(f"post_id = {sql.literal(post_id)}")
        .groupBy(*POST_KEY)
        .agg(*sql.to_aliased_columns(stored_rows="count(*)", newest=latest_row_expr))
        .select(*POST_KEY, "stored_rows", "newest.*")
    )
