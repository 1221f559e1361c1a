"""Download requests covering all media in a crawl.

A crawl can have more links than fit in one message or task. Each request is therefore split into a small
header and any number of parts, each holding the links for a bounded range of posts. The header records the
part count. Late-arriving links are sent as additional parts, along with a header containing the updated totals.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crawlweave.functions import json_values, media, sql
from crawlweave.functions.text import or_unknown
from crawlweave.operators.grouping import union_all
from crawlweave.operators.joins import look_up
from crawlweave.operators.ordering import with_running_totals
from crawlweave.sinks.outbox import build_messages
from crawlweave.sources.raw_posts import CRAWL_CONTEXT

BATCH_EVENT = "batch-media-download-requested"
GROUPED_EVENT = "grouped-media-download-requested"

POSTS_PER_PART = 256
POSTS_PER_SLICE = 65536

# Schema of a link item in a message.
ITEM_FIELDS = {
    "post_order": "bigint",
    "position": "int",
    **dict.fromkeys(
        ("media_type", "media_url", "media_id", "thumbnail_url", "platform_metadata"),
        "string",
    ),
    **dict.fromkeys(
        ("post_id", "post_url", "date_text", "media_category", "priority"), "string"
    ),
    "expected_size_mb": "double",
    "processing_order": "bigint",
}

# Processing settings for the download workers.
MAX_RETRIES = 3
MAX_PARALLEL_DOWNLOADS = 10
BASE_TIMEOUT_SECONDS = 60
TIMEOUT_SECONDS_PER_ITEM = 30
MAX_BATCH_TIMEOUT_SECONDS = 1800
LARGE_BATCH_ITEMS = 50

# Media types in download order. Each group name is the media type with an 's' appended.
MEDIA_TYPES = ("video", "image", "thumbnail", "profile_image", "banner_image")


def _items_of_type(media_type: str) -> str:
    return f"filter(items, item -> item.media_type = '{media_type}')"


def _with_parsed_metadata(items: str) -> str:
    """Wrap each item's platform_metadata so that it serializes as a JSON object rather than a string."""
    fields = {name: f"item.{name}" for name in ITEM_FIELDS}
    fields["platform_metadata"] = json_values.wrap_raw_json("item.platform_metadata")
    return f"transform({items}, item -> {sql.struct(**fields)})"


def _timeout(item_count: str) -> str:
    return f"{BASE_TIMEOUT_SECONDS} + {TIMEOUT_SECONDS_PER_ITEM} * {item_count}"


def _request_id(suffix: str) -> str:
    return f"concat_ws('_', {or_unknown('crawl_id')}, {or_unknown('snapshot_id')}, {sql.literal(suffix)})"


def split_into_parts(
    posts: DataFrame,
    order: str,
    batch: Sequence[str] = CRAWL_CONTEXT,
    sent: DataFrame | None = None,
) -> DataFrame:
    """Group post links (``LINKS_WITH_CONTEXT``) into parts whose ``items`` hold each link and its download plan.

    The first ``batch`` column is the batch key, and ``order`` is an integer that is unique within a batch. Part
    numbers and queue positions continue from the previously ``sent`` parts. Each part also has its ``post_orders``
    and the link count and first URL per media type, so summaries do not need to read its items. Posts without links
    are grouped into rows with a null ``part``.
    """
    types_by_queue = {
        queue: [
            name for name, category in media.CATEGORIES.items() if category == queue
        ]
        for queue in media.CATEGORIES.values()
    }

    def count_queue_links(queue: str, links: str = "links") -> str:
        return f"size(filter({links}, other -> {sql.is_in('other.media_type', types_by_queue[queue])}))"

    slice_id = f"{order} div {POSTS_PER_SLICE}"
    queue_counts = {
        f"{queue}_queue": count_queue_links(queue) for queue in types_by_queue
    }
    cumulative_df = with_running_totals(
        posts,
        batch[:1],
        order,
        slice_id,
        linked_posts="int(size(links) > 0)",
        **queue_counts,
    )
    if sent is not None:
        offsets = {
            f"{queue}_queue": " + ".join(
                f"sum({name}_links)" for name in types_by_queue[queue]
            )
            for queue in types_by_queue
        }
        offsets["linked_posts"] = f"count(part) * {POSTS_PER_PART}"
        offsets_df = sent.groupBy(batch[0]).agg(
            *sql.to_aliased_columns(before=sql.struct(**offsets))
        )
        adjusted_totals = {
            name: expr(f"{name} + nvl(before.{name}, 0)") for name in offsets
        }
        cumulative_df = look_up(
            cumulative_df, offsets_df, batch[:1], "left"
        ).withColumns(adjusted_totals)
    download_plan = media.build_download_plan("link.media_type", "video_size")
    queue_positions = {
        queue: f"{queue}_queue - {count_queue_links(queue, 'slice(links, place + 2, size(links))')}"
        for queue in types_by_queue
    }
    item_fields = {name: f"link.{name}" for name in ITEM_FIELDS} | download_plan
    item_fields |= {
        "post_order": f"bigint({order})",
        "position": "place",
        "post_id": or_unknown("post_id"),
    }
    item_fields |= {"post_url": "post_url", "date_text": "date_text"}
    item_fields["processing_order"] = sql.case_by_value(
        download_plan["media_category"], queue_positions
    )
    post_items_df = cumulative_df.select(
        *batch,
        *sql.to_aliased_columns(
            post_order=f"bigint({order})",
            part=f"if(size(links) > 0, (linked_posts - 1) div {POSTS_PER_PART}, NULL)",
            stretch=f"if(size(links) > 0, NULL, {slice_id})",
            own=f"transform(links, (link, place) -> {sql.struct(**item_fields)})",
        ),
    )
    aggregations = sql.to_aliased_columns(
        post_orders="collect_list(post_order)",
        posts="count(*)",
        posts_with_media="count_if(size(own) > 0)",
        items="sort_array(flatten(collect_list(if(size(own) > 0, own, NULL))))",
    )
    link_stats = {"all_links": "size(items)"}
    for name in MEDIA_TYPES:
        first_link = f"get(transform({_items_of_type(name)}, item -> struct(item.post_order, item.media_url)), 0)"
        link_stats |= {
            f"{name}_links": f"size({_items_of_type(name)})",
            f"first_{name}": first_link,
        }
    return (
        post_items_df.groupBy(*batch, "part", "stretch")
        .agg(*aggregations)
        .drop("stretch")
        .select("*", *sql.to_aliased_columns(link_stats))
    )


def batch_summaries(
    parts: DataFrame, run_time: datetime, batch: Sequence[str] = CRAWL_CONTEXT
) -> DataFrame:
    """Return the counts, priority, timeout and storage path for each batch that has media."""
    totals_df = parts.groupBy(*batch).agg(
        *sql.to_aliased_columns(
            parts="count_if(all_links > 0)",
            total_posts="sum(posts)",
            posts_with_media="sum(posts_with_media)",
            total_media_items="sum(all_links)",
            videos="sum(video_links)",
            images="sum(image_links + thumbnail_links + profile_image_links)",
            thumbnails="sum(image_links + thumbnail_links)",
            profile_images="sum(profile_image_links)",
        )
    )
    return totals_df.filter("total_media_items > 0").select(
        "*",
        *sql.to_aliased_columns(
            event_id=_request_id("batch_media"),
            priority=f"if(2 * videos > total_media_items OR total_media_items > {LARGE_BATCH_ITEMS}, 'high', 'normal')",
            timeout_seconds=f"least({_timeout('total_media_items')}, {MAX_BATCH_TIMEOUT_SECONDS})",
            parallel_downloads=f"least(total_media_items, {MAX_PARALLEL_DOWNLOADS})",
            base_path=media.storage_folder("batch_media", sql.literal(run_time)),
        ),
    )


def batch_messages(
    summaries: DataFrame, parts: DataFrame, run_time: datetime
) -> DataFrame:
    """Build the header and part messages for each batch."""
    media_counts = sql.struct("videos", "images", "thumbnails", "profile_images")
    header = sql.struct(
        "parts",
        request_id=_request_id("batch_media"),
        batch_summary=sql.struct(
            "platform",
            "total_posts",
            "posts_with_media",
            "total_media_items",
            media_counts=media_counts,
        ),
        crawl_metadata=sql.struct(*CRAWL_CONTEXT),
        processing_config=sql.struct(
            "priority",
            "timeout_seconds",
            "parallel_downloads",
            max_retries=str(MAX_RETRIES),
        ),
        storage_config=sql.struct("base_path"),
    )
    items = _with_parsed_metadata("items")
    return _build_header_and_part_messages(
        BATCH_EVENT,
        "batch_media",
        summaries,
        header,
        parts,
        run_time,
        media_batch=items,
    )


def group_summaries(parts: DataFrame) -> DataFrame:
    """Return one row per crawl that has media, with each group's item count and first URL in download order."""
    groups = (
        sql.struct(
            media_group=sql.literal(f"{name}s"),
            priority_order=str(order),
            item_count=f"sum({name}_links)",
            first_url=f"min_by(first_{name}.media_url, first_{name}.post_order)",
        )
        for order, name in enumerate(MEDIA_TYPES, start=1)
    )
    totals_df = parts.groupBy(*CRAWL_CONTEXT).agg(
        *sql.to_aliased_columns(
            groups=sql.array(groups),
            batch_items="sum(all_links)",
            parts="count_if(all_links > 0)",
        )
    )
    return totals_df.filter("batch_items > 0").select(
        "*",
        *sql.to_aliased_columns(
            timeout_seconds=_timeout("batch_items"),
            parallel_downloads=f"least(batch_items, {MAX_PARALLEL_DOWNLOADS})",
        ),
    )


def group_messages(
    summaries: DataFrame, parts: DataFrame, run_time: datetime
) -> DataFrame:
    """Build the header and part messages for each crawl's grouped request. Parts list their links by media group."""
    header = sql.struct(
        "parts",
        request_id=_request_id("media_groups"),
        batch_summary=sql.struct("platform", "groups", total_media_items="batch_items"),
        crawl_metadata=sql.struct(*CRAWL_CONTEXT),
        processing_config=sql.struct(
            "timeout_seconds", "parallel_downloads", priority_order="groups.media_group"
        ),
    )
    grouped_items = sql.struct(
        **{
            f"{name}s": _with_parsed_metadata(_items_of_type(name))
            for name in MEDIA_TYPES
        }
    )
    return _build_header_and_part_messages(
        GROUPED_EVENT,
        "media_groups",
        summaries,
        header,
        parts,
        run_time,
        media_groups=grouped_items,
    )


def _build_header_and_part_messages(
    event_type: str,
    suffix: str,
    summaries: DataFrame,
    header: str,
    parts: DataFrame,
    run_time: datetime,
    **part_fields: str,
) -> DataFrame:
    """Build header and part messages, retaining crawl_id, delivery_id (if present), ``part`` and ``all_links``.

    Only parts have ``all_links``. A header's ``part`` is the negated part count so far, which keeps ``part``
    unique across the messages of a request.
    """
    request_id = _request_id(suffix)
    id_columns = [name for name in ("crawl_id", "delivery_id") if name in parts.columns]
    header_messages = build_messages(
        summaries.selectExpr("*", "-parts AS part"),
        run_time,
        event_type=sql.literal(event_type),
        event_id=request_id,
        data=header,
        keep=[*id_columns, "part"],
    )
    part_messages = build_messages(
        parts.filter("all_links > 0"),
        run_time,
        event_type=sql.literal(f"{event_type}-part"),
        event_id=f"concat({request_id}, '_part_', part)",
        data=sql.struct("part", request_id=request_id, **part_fields),
        keep=[*id_columns, "part", "all_links"],
    )
    return union_all([header_messages, part_messages])
