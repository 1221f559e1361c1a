"""Readers that map the three platform tables to common column names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crawlweave.functions import metrics, numbers, sql, times
from crawlweave.operators.grouping import latest_per_key, union_all
from crawlweave.platforms import PLATFORMS, Platform
from crawlweave.sources.tables import read_table

POST_KEY = ("platform", "post_id")

# A post's latest row is the one with the latest crawl date (null is oldest); the highest row id breaks ties.
RECENCY_ORDER = ("crawl_date", "row_id")


def select_common_columns(
    df: DataFrame, platform: Platform, columns: Sequence[str]
) -> DataFrame:
    """Select columns from one platform's DataFrame by their cross-platform names.

    Accepts the names in ``Platform.columns``, the columns shared by all tables, and the derived columns
    ``platform``, ``engagement``, ``week_start`` and ``quality_score``.
    """
    platform_exprs = {
        "shares": "cast(NULL AS bigint)",
        "text_language": "cast(NULL AS string)",
        **platform.columns,
    }
    column_exprs = {
        **platform_exprs,
        "platform": sql.literal(platform.name),
        "engagement": numbers.total(
            platform_exprs["likes"],
            platform_exprs["comments"],
            platform_exprs["shares"],
        ),
        "week_start": times.week_start("grouped_date"),
        "quality_score": metrics.QUALITY_SCORERS[platform.name](
            metrics.PostFields(df.columns)
        ),
    }
    return df.selectExpr(
        *(f"{column_exprs.get(name, name)} AS {name}" for name in columns)
    )


def read_stored_posts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Union the stored rows of all platforms, without deduplicating posts."""
    return union_all(
        select_common_columns(
            read_table(spark, data_dir, platform.table), platform, columns
        )
        for platform in PLATFORMS
    )


def read_latest_posts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Deduplicate stored posts, returning the platform, post id and given columns of each post's latest row."""
    posts_df = read_stored_posts(
        spark, data_dir, *dict.fromkeys((*POST_KEY, *RECENCY_ORDER, *columns))
    )
    return latest_per_key(posts_df, POST_KEY, RECENCY_ORDER, columns)
