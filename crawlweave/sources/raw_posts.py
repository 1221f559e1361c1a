"""Crawled records joined with their crawl metadata.

A *valid post* is a record whose payload is a JSON object and whose crawl exists and belongs to a
supported platform. The crawls table grows with the data, so the join has no hint: Spark broadcasts
it while it is small, and otherwise shuffles and splits the skewed partitions of large crawls.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import VariantType

from crawlweave.functions import json_values, payload, sql
from crawlweave.operators.joins import prefilter_with_bloom_filter
from crawlweave.platforms import PLATFORM_BY_NAME, Platform
from crawlweave.sources.json_documents import with_parsed_json
from crawlweave.sources.tables import read_table

CRAWL_CONTEXT = (
    "crawl_id",
    "snapshot_id",
    "platform",
    "competitor",
    "brand",
    "category",
)

IS_OBJECT = f"{payload.DOCUMENT_COLUMN} IS NOT NULL"


def parse_payloads(records_df: DataFrame, expressions: Iterable[str]) -> DataFrame:
    """Parse the keys that ``expressions`` reference from ``payload``, a JSON string or VARIANT.

    ``IS_OBJECT`` then indicates whether the payload was a JSON object. If any expression outputs JSON,
    even the largest numbers are preserved exactly.
    """
    expressions = list(expressions)
    keys = payload.get_referenced_keys(expressions)
    if isinstance(records_df.schema["payload"].dataType, VariantType):
        document_expr = json_values.try_convert(
            "payload", json_values.object_schema(keys)
        )
        return records_df.select(
            "*", sql.evaluate_once(payload.DOCUMENT_COLUMN, document_expr)
        )
    return with_parsed_json(
        records_df,
        payload.DOCUMENT_COLUMN,
        "payload",
        keys,
        any(map(json_values.writes_json, expressions)),
    )


def read_supported_crawls(
    spark: SparkSession, data_dir: str, platform: Platform | None = None
) -> DataFrame:
    return read_table(spark, data_dir, "crawls").filter(
        sql.is_in("platform", [platform.name] if platform else PLATFORM_BY_NAME)
    )


def read_routed_records(
    spark: SparkSession, data_dir: str, platform: Platform | None = None
) -> DataFrame:
    """Read the unparsed records of supported crawls, joined with their crawl metadata."""
    return read_table(spark, data_dir, "raw_posts").join(
        read_supported_crawls(spark, data_dir, platform), "crawl_id"
    )


def read_platform_records(
    spark: SparkSession, data_dir: str, platform: Platform
) -> DataFrame:
    """Like ``read_routed_records`` for one platform, optimized for jobs that read each platform separately.

    A Bloom filter drops nearly all other records at scan time, so each payload is shuffled only once across the joins.
    """
    crawls_df = read_supported_crawls(spark, data_dir, platform)
    return prefilter_with_bloom_filter(
        read_table(spark, data_dir, "raw_posts"), crawls_df, ["crawl_id"]
    ).join(crawls_df, "crawl_id")


def read_valid_posts(
    spark: SparkSession,
    data_dir: str,
    platform: Platform | None = None,
    /,
    **expressions: str,
) -> DataFrame:
    """Read the row id, crawl metadata and given payload expressions for each valid post."""
    return posts_of(
        read_table(spark, data_dir, "raw_posts"),
        read_supported_crawls(spark, data_dir),
        platform,
        expressions,
    )


def posts_of(
    records_df: DataFrame,
    crawls_df: DataFrame,
    platform: Platform | None,
    expressions: Mapping[str, str],
) -> DataFrame:
    """Like ``read_valid_posts``, but for the given records and supported crawls.

    Payloads are parsed before the join, so only the keys that the expressions reference are shuffled.
    If ``platform`` is given, the join runs first so that other platforms' payloads are never parsed.
    """
    if platform:
        records_df = records_df.join(
            crawls_df.filter(crawls_df.platform == platform.name), "crawl_id"
        )
    parsed_df = parse_payloads(records_df, expressions.values()).filter(IS_OBJECT)
    posts_df = parsed_df if platform else parsed_df.join(crawls_df, "crawl_id")
    return posts_df.select(
        "row_id", *CRAWL_CONTEXT, "crawl_date", *sql.to_aliased_columns(expressions)
    )
