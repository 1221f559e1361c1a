"""Trend and engagement reports for competitors, hashtags, sounds, posts and accounts."""

from pyspark.sql import DataFrame, SparkSession

from crawlweave.functions import lists, payload, sql, times
from crawlweave.operators.graph import page_rank
from crawlweave.operators.grouping import explode_records, latest_per_key, top_per_group
from crawlweave.operators.joins import look_up
from crawlweave.operators.ordering import compute_medians, with_previous_row
from crawlweave.platforms import FACEBOOK, TIKTOK, YOUTUBE
from crawlweave.session import materialize
from crawlweave.sources.json_documents import with_parsed_json
from crawlweave.sources.raw_posts import read_valid_posts
from crawlweave.sources.stored_posts import (
    RECENCY_ORDER,
    POST_KEY,
    read_latest_posts,
    read_stored_posts,
)
from crawlweave.sources.tables import read_table


def competitor_weekly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each competitor's weekly share of posts and engagement within a product category, ranked by engagement."""
    weekly = (
        read_latest_posts(
            spark, data_dir, "week_start", "category", "competitor", "engagement"
        )
        .groupBy("week_start", "category", "competitor")
        .agg(*sql.to_aliased_columns(posts="count(*)", engagement="sum(engagement)"))
    )
    category_window = "PARTITION BY week_start, category"
    category_engagement = f"sum(engagement) OVER ({category_window})"
    return weekly.select(
        "*",
        *sql.to_aliased_columns(
            post_share=f"posts / sum(posts) OVER ({category_window})",
            engagement_share=f"if({category_engagement} > 0, engagement / {category_engagement}, NULL)",
            competitor_rank=f"rank() OVER ({category_window} ORDER BY engagement DESC)",
        ),
    )


def facebook_reaction_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each competitor's Facebook reactions by type, using the latest record for each post."""
    snapshots = read_table(spark, data_dir, FACEBOOK.table)
    posts = latest_per_key(
        snapshots, ["post_id"], RECENCY_ORDER, ["competitor", "reactions_by_type"]
    )
    reactions_array = lists.parse_reaction_types("parsed")
    return (
        with_parsed_json(posts, "parsed", "reactions_by_type")
        .selectExpr(
            "competitor", f"inline({reactions_array}) AS (reaction_type, count)"
        )
        .filter("count > 0")
        .groupBy("competitor", "reaction_type")
        .agg(*sql.to_aliased_columns(reactions="sum(count)"))
        .selectExpr(
            "*",
            "reactions / sum(reactions) OVER (PARTITION BY competitor) AS reaction_share",
        )
    )


def hashtag_weekly_trends(
    spark: SparkSession, data_dir: str, top: int = 20
) -> DataFrame:
    """Return the hashtags with the largest week-over-week increase in post count, per platform and week."""
    normalized_tags = "array_distinct(transform(hashtags, tag -> lower(tag)))"
    weekly = (
        read_latest_posts(spark, data_dir, "week_start", "competitor", "hashtags")
        .selectExpr(
            "platform",
            "week_start",
            "competitor",
            f"explode({normalized_tags}) AS hashtag",
        )
        .filter("hashtag <> ''")
        .groupBy("platform", "week_start", "hashtag")
        .agg(
            *sql.to_aliased_columns(
                posts="count(*)", competitors="count(DISTINCT competitor)"
            )
        )
    )
    previous_count = (
        f"coalesce({times.previous_week_value('posts', 'platform, hashtag')}, 0L)"
    )
    with_gain = weekly.selectExpr(
        "*", f"{previous_count} AS previous_posts"
    ).selectExpr("*", "posts - previous_posts AS gain")
    ranked = top_per_group(
        with_gain.filter("gain > 0"),
        "platform, week_start",
        "gain DESC, posts DESC, hashtag",
        top,
        "trend_rank",
    )
    return ranked.select(
        "platform",
        "week_start",
        "hashtag",
        "trend_rank",
        "posts",
        "previous_posts",
        "gain",
        "competitors",
    )


def trending_sounds(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the top TikTok sounds per week by video count, with the week each first appeared."""
    columns = [
        "grouped_date",
        "music_id",
        "music_title",
        "user_profile_id",
        "play_count",
    ]
    videos = latest_per_key(
        read_table(spark, data_dir, TIKTOK.table), ["video_id"], RECENCY_ORDER, columns
    )
    weekly = (
        videos.filter("music_id <> ''")
        .groupBy(
            *sql.to_aliased_columns(week_start=times.week_start("grouped_date")),
            "music_id",
        )
        .agg(
            *sql.to_aliased_columns(
                music_title="min(if(music_title <> '', music_title, NULL))",
                videos="count(*)",
                authors="count(DISTINCT user_profile_id)",
                plays="coalesce(sum(play_count), 0L)",
            )
        )
        .selectExpr("*", "min(week_start) OVER (PARTITION BY music_id) AS first_week")
    )
    ranked = top_per_group(
        weekly, "week_start", "videos DESC, plays DESC, music_id", top, "sound_rank"
    )
    return ranked.select(
        "week_start",
        "music_id",
        "sound_rank",
        "music_title",
        "videos",
        "authors",
        "plays",
        "first_week",
    )


def engagement_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's change in engagement and views between consecutive crawls."""
    metric_columns = ["engagement", "views"]
    posts = read_stored_posts(
        spark, data_dir, *POST_KEY, "crawl_date", "row_id", *metric_columns
    ).filter("crawl_date IS NOT NULL")
    snapshots = latest_per_key(
        posts, [*POST_KEY, "crawl_date"], ["row_id"], metric_columns
    )
    with_previous = with_previous_row(
        snapshots,
        ["crawl_date", *metric_columns],
        POST_KEY,
        "crawl_date",
        "unix_seconds(crawl_date) div 600",
    )
    elapsed_hours = (
        f"({times.micros_between('previous.crawl_date', 'crawl_date')} / 3600000000)"
    )
    return with_previous.filter("previous IS NOT NULL").select(
        *POST_KEY,
        "crawl_date",
        *sql.to_aliased_columns(
            previous_crawl_date="previous.crawl_date",
            engagement="engagement",
            engagement_gain="try_subtract(engagement, previous.engagement)",
            view_gain="try_subtract(views, previous.views)",
            gain_per_hour=f"engagement_gain / {elapsed_hours}",
        ),
    )


def engagement_anomalies(
    spark: SparkSession, data_dir: str, min_posts: int = 10, threshold: float = 10.0
) -> DataFrame:
    """Flag posts more than ``threshold`` median absolute deviations (MAD) from their account's median engagement."""
    account_keys = ["platform", "account_id"]
    group_keys = [*account_keys, "account_posts"]
    latest_posts = read_latest_posts(
        spark, data_dir, "account_id", "engagement"
    ).filter("account_id IS NOT NULL")
    posts = materialize(latest_posts, "account-posts")
    post_counts = (
        posts.groupBy(*account_keys)
        .agg(*sql.to_aliased_columns(account_posts="count(*)"))
        .filter(f"account_posts >= {min_posts:d}")
    )
    medians = compute_medians(
        look_up(posts, post_counts, account_keys),
        "median_engagement",
        group_keys,
        "engagement",
        "account_posts",
    )
    with_medians = posts.join(materialize(medians, "account-medians"), account_keys)
    abs_deviation = "abs(engagement - median_engagement)"
    median_deviations = compute_medians(
        with_medians,
        "median_deviation",
        [*group_keys, "median_engagement"],
        abs_deviation,
        "account_posts",
    )
    scored = look_up(
        posts, median_deviations.filter("median_deviation > 0"), account_keys
    ).selectExpr(
        *POST_KEY,
        "account_id",
        "account_posts",
        "engagement",
        "median_engagement",
        "median_deviation",
        "try_divide(engagement - median_engagement, median_deviation) AS anomaly_score",
    )
    return scored.filter(f"abs(anomaly_score) > {sql.literal(threshold)}")


def mention_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank TikTok accounts by PageRank over the mention graph."""

    def normalize_username(column: str) -> str:
        return f"if({column} <> '', lower({column}), NULL)"

    mentions = (
        read_table(spark, data_dir, TIKTOK.table)
        .selectExpr("user_username", "explode_outer(mentions) AS mention")
        .select(
            *sql.to_aliased_columns(
                source=normalize_username("user_username"),
                target=normalize_username("mention"),
            )
        )
    )
    mention_pairs = materialize(mentions.distinct(), "mentions")
    accounts = (
        mention_pairs.selectExpr(
            "source <> target AS is_edge",
            "posexplode(array(source, target)) AS (side, node)",
        )
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(
            *sql.to_aliased_columns(
                in_degree="count_if(is_edge AND side = 1)",
                out_degree="count_if(is_edge AND side = 0)",
            )
        )
    )
    ranks = page_rank(accounts, mention_pairs.filter("source <> target"))
    return accounts.join(ranks, "node").toDF(
        "account_name", "mentioned_by", "mentions_made", "influence"
    )


def youtube_keyword_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences, distinct videos and distinct channels for each keyword in the landed YouTube posts."""
    posts = read_valid_posts(
        spark,
        data_dir,
        YOUTUBE,
        video_id=payload.filled_text("id"),
        channel_id=payload.filled_text("channelId"),
        keywords=f"transform({lists.normalize_keywords(payload.value('keywords'))}, keyword -> struct(keyword))",
    )
    return (
        explode_records(posts, "keywords")
        .groupBy("keyword")
        .agg(
            *sql.to_aliased_columns(
                occurrences="count(*)",
                videos="count(DISTINCT video_id)",
                channels="count(DISTINCT channel_id)",
            )
        )
    )


def youtube_description_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the links from the descriptions of competitors' landed YouTube posts."""
    links = lists.parse_description_links(payload.value("descriptionLinks"))
    posts = read_valid_posts(
        spark, data_dir, YOUTUBE, video_id=payload.text("id"), links=links
    )
    return explode_records(posts, "links").selectExpr(
        "row_id", "position", "video_id", "competitor", "url", "text AS link_text"
    )
