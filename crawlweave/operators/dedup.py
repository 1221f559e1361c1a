"""Deduplicate newly crawled posts against stored posts by platform and exact post id."""

from pyspark.sql import DataFrame

from crawlweave.functions import sql, text
from crawlweave.operators.grouping import latest_per_key, union_all
from crawlweave.operators.joins import (
    look_up,
    prefilter_with_bloom_filter,
    push_down_key_filter,
    anti_join,
)
from crawlweave.sources.stored_posts import RECENCY_ORDER, POST_KEY


def dedup_key(post_id: str) -> str:
    """Return the post id unchanged, or null if it is missing or blank."""
    return f"if({text.has_content(post_id)}, {post_id}, NULL)"


def prefilter_stored_rows(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return all stored rows that match a candidate, plus a few false positives, without a shuffle.

    For a small candidate set, predicate pushdown skips the row groups that contain none of its ids.
    """
    return prefilter_with_bloom_filter(
        push_down_key_filter(stored, candidates, "post_id"), candidates, POST_KEY
    )


def find_stored_keys(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct stored keys that may match a candidate. Only the prefiltered rows are shuffled."""
    return prefilter_stored_rows(candidates, stored.select(*POST_KEY)).distinct()


def mark_stored(candidates: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Add an ``is_stored`` flag to the candidates, given their ``stored_keys`` from ``find_stored_keys``.

    The candidates must have platform and post_id columns, with post_id produced by ``dedup_key``.
    """
    joined_df = look_up(
        candidates,
        stored_keys.selectExpr(*POST_KEY, "true AS _taken"),
        POST_KEY,
        "left",
    )
    return joined_df.selectExpr(*candidates.columns, "_taken IS NOT NULL AS is_stored")


def filter_new_posts(marked_df: DataFrame, within_batch: bool = False) -> DataFrame:
    """Return the rows to append from the output of ``mark_stored``, which must also have row_id and crawl_id.

    A row with a key is new unless it is already stored; ``within_batch`` also deduplicates the batch, keeping the
    first row per key. Rows with a null key are new only if no candidate in the same crawl has a key.
    """
    keyed_df = marked_df.filter("post_id IS NOT NULL")
    new_df = keyed_df.filter("NOT is_stored")
    if within_batch:
        first_row_ids = new_df.groupBy(*POST_KEY).agg(
            *sql.to_aliased_columns(row_id="min(row_id)")
        )
        new_df = new_df.join(first_row_ids, "row_id", "left_semi")
    return union_all(
        [new_df, anti_join(marked_df.filter("post_id IS NULL"), keyed_df, ["crawl_id"])]
    )


def get_upsert_changes(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming rows to upsert into a one-row-per-post table, with merge_action 'inserted' or 'updated'.

    Only the latest incoming row per post is used, and only if its crawl is at least as recent as the stored one.
    """
    value_columns = [name for name in incoming.columns if name not in POST_KEY]
    latest_df = latest_per_key(incoming, POST_KEY, RECENCY_ORDER, value_columns)
    existing_df = current.selectExpr(
        *POST_KEY, "crawl_date AS _stored_date", "'updated' AS _action"
    )
    return (
        latest_df.join(existing_df, list(POST_KEY), "left")
        .filter("_stored_date IS NULL OR crawl_date >= _stored_date")
        .selectExpr(*incoming.columns, "coalesce(_action, 'inserted') AS merge_action")
    )
