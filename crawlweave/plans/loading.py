"""Incremental load jobs that match raw posts against stored posts, then append or upsert them."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crawlweave.functions import payload, sql, text
from crawlweave.mapping.layout import table_schema
from crawlweave.mapping.post_mapper import PostMapper
from crawlweave.operators.dedup import (
    dedup_key,
    prefilter_stored_rows,
    mark_stored,
    get_upsert_changes,
    filter_new_posts,
    find_stored_keys,
)
from crawlweave.operators.grouping import union_all
from crawlweave.operators.joins import prefilter_with_bloom_filter
from crawlweave.operators.lifecycle import TARGET_TABLE
from crawlweave.operators.per_platform import for_each_platform, split_by_platform
from crawlweave.platforms import PLATFORMS, Platform
from crawlweave.session import ScratchSpace, materialize, staged
from crawlweave.settings import DEFAULT_RUN_TIME
from crawlweave.sinks.table import new_load_name
from crawlweave.sinks.warehouse import Warehouse
from crawlweave.sources.raw_posts import read_valid_posts
from crawlweave.sources.stored_posts import (
    POST_KEY,
    select_common_columns,
    read_latest_posts,
    read_stored_posts,
)
from crawlweave.sources.tables import read_source_table


def existing_post_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of raw posts that are already stored, with their raw and stored row counts."""
    posts = read_valid_posts(spark, data_dir, post_id=payload.POST_ID).filter(
        text.has_content("post_id")
    )
    candidates = materialize(
        posts.groupBy(*POST_KEY).agg(
            *sql.to_aliased_columns(candidate_rows="count(*)")
        ),
        "candidates",
    )
    stored_posts = read_stored_posts(
        spark, data_dir, *POST_KEY, "crawl_id", "processed_date"
    )
    stored_by_key = prefilter_stored_rows(candidates, stored_posts).groupBy(*POST_KEY)
    agg_columns = sql.to_aliased_columns(
        stored_rows="count(*)",
        stored_crawls="count(DISTINCT crawl_id)",
        first_processed="min(processed_date)",
    )
    return candidates.join(stored_by_key.agg(*agg_columns), list(POST_KEY))


def append_new_posts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    within_batch: bool = False,
) -> DataFrame:
    """Append new raw posts to working copies of the platform tables and return the appended posts.

    Posts without an ID are dropped, unless no post in their crawl has one. The incoming batch is only
    deduplicated if ``within_batch`` is set. Per-crawl counts are written to ``append_log``.
    The result is read back from this run's output. Only new posts are mapped, and stored IDs are
    prefiltered with a Bloom filter of the incoming IDs before the shuffle.
    """
    mapper = PostMapper.load(spark, data_dir, run_time, score_text=True)
    warehouse = Warehouse(spark, out_dir)
    load_name = new_load_name("append")
    tables = {
        platform.name: warehouse.posts(mapper.mapping(platform))
        for platform in PLATFORMS
    }

    def init_table_and_read_keys(platform: Platform) -> DataFrame:
        table = tables[platform.name]
        table.start_from(read_source_table(table, data_dir, platform.table))
        if not table.loads():
            table.create(table_schema(mapper.mapping(platform)))
        stored_posts = table.read()
        lineage_columns = ["raw_row_id"] if "raw_row_id" in stored_posts.columns else []
        return select_common_columns(
            stored_posts, platform, [*POST_KEY, "crawl_id", *lineage_columns]
        )

    stored_keys = union_all(for_each_platform(spark, init_table_and_read_keys))
    candidates = read_valid_posts(
        spark, data_dir, post_id=dedup_key(payload.POST_ID), payload="payload"
    )
    with ScratchSpace() as scratch:
        incoming_posts = scratch.enter_context(split_by_platform(candidates))
        incoming_keys = incoming_posts.select("row_id", "crawl_id", *POST_KEY)
        new_posts = filter_new_posts(
            mark_stored(incoming_keys, find_stored_keys(incoming_keys, stored_keys)),
            within_batch,
        )
        if "raw_row_id" in stored_keys.columns:
            # Null post IDs never match, so deduplicate those posts against earlier runs by crawl ID and raw row ID.
            lineage_keys = stored_keys.filter(
                f"{dedup_key('post_id')} IS NULL"
            ).selectExpr("crawl_id", "raw_row_id AS row_id")
            lineage_keys = prefilter_with_bloom_filter(
                lineage_keys,
                incoming_keys.filter("post_id IS NULL"),
                ["crawl_id", "row_id"],
            )
            null_id_posts = new_posts.filter("post_id IS NULL").join(
                lineage_keys, ["crawl_id", "row_id"], "left_anti"
            )
            new_posts = union_all(
                [new_posts.filter("post_id IS NOT NULL"), null_id_posts]
            )
        new_posts = incoming_posts.join(
            scratch.stage(new_posts.select("row_id"), "new-ids"), "row_id", "left_semi"
        )

        def append_platform_posts(platform: Platform) -> DataFrame:
            table = tables[platform.name]
            lineage_exprs = {
                "row_id": f"row_id + {table.next_row_id()}",
                "raw_row_id": "row_id",
                "raw_post_id": "post_id",
            }
            table.append(
                mapper.staging_in(scratch, read_once=True).map(
                    new_posts, platform, extra=lineage_exprs
                ),
                load_name,
            )
            return table.read_load(load_name).selectExpr(
                "raw_row_id AS row_id", "platform", "crawl_id", "raw_post_id AS post_id"
            )

        appended_posts = union_all(for_each_platform(spark, append_platform_posts))
        rows_by_crawl = union_all(
            [incoming_posts.select("crawl_id", "platform"), appended_posts]
        ).groupBy("crawl_id", "platform")
        log_columns = sql.to_aliased_columns(
            appended="count(row_id)",
            skipped="count(*) - 2 * count(row_id)",
            logged_at=sql.literal(run_time),
        )
        warehouse.table("append_log").append(rows_by_crawl.agg(*log_columns), load_name)
    return appended_posts.select(
        "*", *sql.to_aliased_columns(target_table=TARGET_TABLE)
    )


def upsert_current_posts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert raw posts into ``current_posts`` (the latest row per post) and return each row with its merge action.

    The comparison reads only the buckets of the incoming keys, and only changed buckets are rewritten.
    """
    mapper = PostMapper.load(spark, data_dir, run_time)
    merge_id = uuid.uuid4().hex
    context_columns = (
        "row_id",
        "crawl_id",
        "crawl_date",
        "competitor",
        "brand",
        "category",
    )
    post_fields = (
        "posted_at",
        "post_text",
        "account_id",
        "likes",
        "comments",
        "shares",
        "views",
    )

    table = Warehouse(spark, out_dir).keyed_table("current_posts", *POST_KEY)
    if not table.has_original():
        table.start_from(
            read_latest_posts(spark, data_dir, *context_columns, *post_fields)
        )
    field_exprs = {field: mapper.common_value(field) for field in post_fields}
    incoming_posts = read_valid_posts(
        spark, data_dir, post_id=payload.POST_ID, **field_exprs
    ).filter(text.has_content("post_id"))
    with staged(
        incoming_posts.select(*POST_KEY, *context_columns, *post_fields), "incoming"
    ) as staged_posts:
        table.upsert(
            get_upsert_changes(table.read_keys(staged_posts), staged_posts).withColumn(
                "merge_id", lit(merge_id)
            )
        )

    action_expr = (
        f"if(merge_id = {sql.literal(merge_id)}, merge_action, 'kept') AS merge_action"
    )
    return table.read().selectExpr(
        *POST_KEY, action_expr, "crawl_id", "crawl_date", "likes", "comments", "views"
    )
