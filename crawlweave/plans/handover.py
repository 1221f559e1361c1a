"""Publish the media links of landed posts to the download workers exactly once, even for late-arriving posts."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from crawlweave.functions import json_values
from crawlweave.operators import media_requests, tracking
from crawlweave.operators.grouping import union_all
from crawlweave.operators.joins import prefilter_with_bloom_filter
from crawlweave.operators.small_tables import create_literal_df
from crawlweave.session import staged
from crawlweave.sinks.table import written_by_job, new_load_name
from crawlweave.sinks.warehouse import Warehouse
from crawlweave.sources.json_documents import with_parsed_json

# Identifies this job's loads. The outboxes also receive requests for delivered files, whose posts have no row ids.
_JOB_NAME = "landed"


def publish_requests(
    warehouse: Warehouse,
    outbox_name: str,
    posts: DataFrame,
    build_summaries: Callable[[DataFrame], DataFrame],
    build_messages: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Publish requests for the posts not covered by an earlier one, and return the summaries of all requests so far.

    The ``requested/<outbox>`` ledger stores each part's row ids and counts, but not its links. New part numbers and
    header totals are derived from the ledger, so published messages never have to be reread or rebuilt.
    """
    outbox = warehouse.outbox(outbox_name)
    ledger = warehouse.table(f"requested/{outbox_name}")
    sent_parts = None
    if ledger.loads():
        sent_parts = prefilter_with_bloom_filter(
            ledger.read(ledger.confirmed_by(outbox)), posts, ["crawl_id"]
        )
        sent_row_ids = prefilter_with_bloom_filter(
            sent_parts.selectExpr("explode(post_orders) AS row_id"), posts, ["row_id"]
        )
        posts = posts.join(sent_row_ids, "row_id", "left_anti")
    with staged(
        media_requests.split_into_parts(posts, "row_id", sent=sent_parts), "parts"
    ) as parts:
        part_counts = [parts.drop("items")]
        if sent_parts is not None:
            part_counts.append(
                sent_parts.join(parts.filter("all_links > 0"), "crawl_id", "left_semi")
            )
        ledger.append(part_counts[0], load_name := new_load_name(_JOB_NAME))
        outbox.append(
            build_messages(build_summaries(union_all(part_counts)), parts), load_name
        )
    return build_summaries(ledger.read(ledger.confirmed_by(outbox)))


def publish_batches(
    warehouse: Warehouse, posts: DataFrame, run_time: datetime
) -> DataFrame:
    """Publish the links that have not been sent yet, and return the cumulative summary of each batch."""
    build_summaries = partial(media_requests.batch_summaries, run_time=run_time)
    build_messages = partial(media_requests.batch_messages, run_time=run_time)
    return publish_requests(
        warehouse, "media_batches", posts, build_summaries, build_messages
    )


def read_published_items(warehouse: Warehouse) -> DataFrame:
    """Parse the messages sent by ``publish_batches`` into one row per link, with its crawl_id and platform."""
    fields = media_requests.ITEM_FIELDS | {"platform_metadata": "variant"}
    item_schema = ", ".join(
        f"{name}: {data_type}" for name, data_type in fields.items()
    )
    items_expr = (
        json_values.try_convert(
            "body.data", f"struct<media_batch: array<struct<{item_schema}>>>"
        )
        + ".media_batch"
    )
    template_df = create_literal_df(
        warehouse.spark,
        [],
        "crawl_id string, part bigint, attributes map<string, string>, message string",
    )
    parts = (
        warehouse.outbox("media_batches")
        .known(template_df, written_by_job(_JOB_NAME))
        .filter("part >= 0")
    )
    metadata_expr = json_values.restore_raw_json("to_json(platform_metadata)")
    return (
        with_parsed_json(parts, "body", "message", ["data"], exact_numbers=True)
        .selectExpr(
            "crawl_id",
            "attributes['platform'] AS platform",
            f"inline_outer({items_expr})",
        )
        .selectExpr(
            "* EXCEPT (platform_metadata)", f"{metadata_expr} AS platform_metadata"
        )
    )


def track_links(
    warehouse: Warehouse, posts: DataFrame, run_time: datetime
) -> DataFrame:
    """Append a tracking row for each link of the trackable posts not yet tracked, and return the new rows."""
    table = warehouse.media_tracking(one_day_per_load=True)
    load_name = new_load_name(_JOB_NAME)
    untracked_posts = table.without_known(
        posts.withColumnRenamed("row_id", "raw_row_id"), ["raw_row_id"]
    )
    table.append(
        tracking.detected_items(untracked_posts, run_time, "raw_row_id"), load_name
    )
    return table.read_load(load_name)


def read_tracked_posts(warehouse: Warehouse) -> DataFrame:
    """Return the row_id of each landed post whose links have tracking rows."""
    raw_row_ids = warehouse.media_tracking().known(
        create_literal_df(warehouse.spark, [], "raw_row_id bigint")
    )
    return raw_row_ids.dropna().distinct().toDF("row_id")
