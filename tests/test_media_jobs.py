"""Tests for the messages and tables written by the media and tracking jobs."""

import json
from collections import Counter, defaultdict

import pytest

from crawlweave.operators.media_requests import POSTS_PER_PART
from crawlweave.plans import handover, media, tracking, tracking_reports
from crawlweave.plans.sql import duckdb_statements
from crawlweave.sinks.warehouse import Warehouse
from tests import by_hand
from tests.odd_rows import make_status_update, make_tracking_row
from tests.support import (
    ago,
    assert_same_rows,
    read_published_messages,
    query_duckdb,
    read_rows,
    collect_rows,
    write_tables,
    written_rows,
)

LATER_RUN_TIME = ago(days=-1)
LARGE_CRAWL_SIZE = 3 * POSTS_PER_PART + 1


@pytest.fixture(scope="module")
def two_crawls(tmp_path_factory) -> str:
    """Write one crawl too large for a single message and one small crawl with an invalid link."""

    def make_raw_post(row_id: int, crawl_id: str, scheme: str) -> dict:
        attachments = [
            {"type": "Photo", "url": f"{scheme}image/{row_id}"},
            {"video_url": f"http://video/{row_id}"},
        ]
        return {
            "row_id": row_id,
            "crawl_id": crawl_id,
            "payload": json.dumps(
                {"post_id": f"p{row_id}", "attachments": attachments}
            ),
        }

    return write_tables(
        tmp_path_factory.mktemp("two-crawls"),
        crawls=[
            {"crawl_id": "large", "platform": "facebook", "competitor": "acme"},
            {"crawl_id": "small", "platform": "facebook"},
        ],
        raw_posts=[
            make_raw_post(-1, "small", ""),
            *(
                make_raw_post(row_id, "large", "http://")
                for row_id in reversed(range(LARGE_CRAWL_SIZE))
            ),
        ],
    )


def _read_crawl_requests(out_dir: str, crawl_id: str) -> tuple[dict, list[dict]]:
    """Return a crawl's single header message and its parts, sorted by part number."""
    bodies = [
        message["data"]
        for message in read_published_messages(out_dir)
        if message["crawl_id"] == crawl_id
    ]
    (header,) = (body for body in bodies if "parts" in body)
    return header, sorted(
        (body for body in bodies if "part" in body), key=lambda body: body["part"]
    )


def test_batch_publishes_each_link_once_in_bounded_parts(spark, two_crawls, out_dir):
    media.publish_media_batches(spark, two_crawls, out_dir)
    media.publish_media_batches(spark, two_crawls, out_dir, LATER_RUN_TIME)
    header, parts = _read_crawl_requests(out_dir, "large")
    assert (
        header["parts"],
        len(parts),
        header["processing_config"]["max_retries"],
    ) == (4, 4, 3)
    assert max(len(part["media_batch"]) for part in parts) == 2 * POSTS_PER_PART
    published_items = [
        (item["post_id"], item["media_type"], item["media_url"])
        for part in parts
        for item in part["media_batch"]
    ]
    assert published_items == [
        (f"p{row_id}", media_type, f"http://{media_type}/{row_id}")
        for row_id in range(LARGE_CRAWL_SIZE)
        for media_type in ("image", "video")
    ]


def test_parts_are_split_by_rank_when_row_ids_are_sparse(spark, tmp_path, out_dir):
    posts = [
        {"row_id": 100_000 * i, "crawl_id": "c", "payload": '{"webVideoUrl": "v"}'}
        for i in range(50)
    ]
    data_dir = write_tables(
        tmp_path / "in",
        raw_posts=posts,
        crawls=[{"crawl_id": "c", "platform": "tiktok"}],
    )
    media.publish_media_batches(spark, data_dir, out_dir)
    _, (part,) = _read_crawl_requests(out_dir, "c")
    assert [item["processing_order"] for item in part["media_batch"]] == list(
        range(1, 51)
    )


def test_handover_items_include_download_plan_and_platform_metadata(
    spark, data_dir, model, out_dir
):
    def get_expected_metadata(post: by_hand.Post, link: dict) -> dict:
        if post.platform == "facebook":
            attachment_metadata = [
                {
                    key: item.get(key)
                    for key in ("media_type", "video_length")[: 2 if is_video else 1]
                }
                for item in by_hand.filter_by_type(
                    dict, post.payload.get("attachments")
                )
                if (is_video := by_hand.get_string_at(item, "video_url"))
                or (
                    by_hand.get_string_at(item, "url")
                    and by_hand.get_string_at(item, "type", "").lower()
                    in ("photo", "image")
                )
            ]
            return (
                attachment_metadata[link["position"]]
                if link["position"] < len(attachment_metadata)
                else {}
            )
        paths = {"duration": "duration", "title": "title", "view_count": "viewCount"}
        if post.platform == "tiktok":
            paths = {
                key: f"videoMeta.{key}"
                for key in ("duration", "width", "height", "format")
            }
        return {
            key: by_hand.at(post.payload, path)
            for key, path in paths.items()
            if link["media_type"] == "video"
        }

    items = collect_rows(media.hand_over_media_items(spark, data_dir, out_dir))
    planned_downloads = query_duckdb(
        data_dir, duckdb_statements()["plan_media_downloads"]
    ).to_pylist()
    assert_same_rows(
        [
            {name: item[name] for name in planned_downloads[0]}
            for item in items
            if item["priority"]
        ],
        planned_downloads,
    )
    assert (
        len(items)
        == query_duckdb(data_dir, duckdb_statements()["extract_media_items"]).num_rows
    )
    plan_columns = (
        "media_category",
        "priority",
        "processing_order",
        "expected_size_mb",
    )
    assert {
        item[name]
        for item in items
        if item["media_type"] == "banner_image"
        for name in plan_columns
    } == {None}

    posts_by_row_id = {post.row_id: post for post in model.posts}
    for item in items:
        expected = {
            key: None if type(value) is object else value
            for key, value in get_expected_metadata(
                posts_by_row_id[item["row_id"]], item
            ).items()
        }
        assert json.loads(item["platform_metadata"]) == expected
    tracking_rows = written_rows(f"{out_dir}/media_tracking")
    assert (
        len(tracking_rows)
        == query_duckdb(
            data_dir, duckdb_statements()["register_detected_media"]
        ).num_rows
    )
    assert_same_rows(
        [
            {
                "post": row["raw_row_id"],
                "metadata": json.loads(row["media_metadata"]["platform_metadata"]),
            }
            for row in tracking_rows
        ],
        [
            {"post": item["row_id"], "metadata": json.loads(item["platform_metadata"])}
            for item in items
            if item["tracked"]
        ],
    )


def test_handover_tolerates_tracking_failure_and_rerun_tracks_items(
    spark, two_crawls, out_dir, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(handover, "track_links", lambda *_: 1 / 0)
        untracked_items = collect_rows(
            media.hand_over_media_items(spark, two_crawls, out_dir)
        )
    assert Counter(item["tracked"] for item in untracked_items) == {
        False: 2 * LARGE_CRAWL_SIZE + 2
    }
    items = collect_rows(media.hand_over_media_items(spark, two_crawls, out_dir))
    assert Counter(item["tracked"] for item in items) == {
        True: 2 * LARGE_CRAWL_SIZE,
        False: 2,
    }


def test_grouped_request_lists_groups_in_priority_order(spark, two_crawls, out_dir):
    media.publish_media_groups(spark, two_crawls, out_dir)
    header, parts = _read_crawl_requests(out_dir, "large")
    urls_by_group = defaultdict(list)
    for part in parts:
        for group, items in part["media_groups"].items():
            urls_by_group[group] += [item["media_url"] for item in items]
    assert list(urls_by_group) == header["processing_config"]["priority_order"]
    assert (
        urls_by_group["videos"]
        == [f"http://video/{row_id}" for row_id in range(LARGE_CRAWL_SIZE)]
        and not urls_by_group["thumbnails"]
    )


def test_download_messages_include_context_and_routing_attributes(
    spark, two_crawls, out_dir
):
    media.publish_media_downloads(spark, two_crawls, out_dir)
    (message,) = (
        message
        for message in read_published_messages(out_dir)
        if message["event_id"] == "large_p7_unknown_video"
    )
    expected_attributes = {
        "platform": "facebook",
        "media_type": "video",
        "crawl_id": "large",
        "competitor": "acme",
        "brand": "",
    }
    assert expected_attributes.items() <= message["attributes"].items()
    assert {
        "post_id": "p7",
        "media_url": "http://video/7",
        "brand": None,
    }.items() <= message["data"].items()


def test_invalid_link_blocks_request_for_entire_crawl(spark, two_crawls, out_dir):
    media.request_media_processing(spark, two_crawls, out_dir)
    assert Counter(
        row["crawl_id"] for row in written_rows(f"{out_dir}/requested_media")
    ) == {"large": 2 * LARGE_CRAWL_SIZE}
    assert [row["url"] for row in written_rows(f"{out_dir}/invalid_media_links")] == [
        "image/-1"
    ]
    assert [
        message["attributes"]["crawl_id"]
        for message in read_published_messages(out_dir)
    ] == ["large"]


def test_registration_counts_skipped_links_and_is_idempotent(spark, odd_dir, out_dir):
    inserted_rows = collect_rows(
        tracking.register_detected_media(spark, odd_dir, out_dir)
    )
    counts = {
        row["crawl_id"]: (row["registered_links"], row["skipped_links"])
        for row in written_rows(f"{out_dir}/registration_counts")
    }
    assert (counts["odd-tiktok"], counts[""]) == ((3, 2), (0, 3))

    assert (
        collect_rows(
            tracking.register_detected_media(spark, odd_dir, out_dir, LATER_RUN_TIME)
        )
        == []
    )
    before = read_rows(odd_dir, "media_tracking")
    after = written_rows(f"{out_dir}/media_tracking")
    assert len(after) == len(before) + len(inserted_rows)
    assert_same_rows([row for row in after if "priority" not in row], before)


def test_updates_rewrite_only_affected_partitions_and_are_idempotent(
    spark, tmp_path, out_dir
):
    items = [
        make_tracking_row("touched"),
        make_tracking_row("same day"),
        make_tracking_row("other day", detection_timestamp=ago(days=9)),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        media_tracking=items,
        media_updates=[make_status_update(1, "touched", "failed", 1)],
    )
    merged_rows = collect_rows(tracking.apply_media_updates(spark, data_dir, out_dir))
    assert {row["media_id"]: row["retry_count"] for row in merged_rows} == {
        "touched": 1,
        "same day": None,
        "other day": None,
    }
    assert len(written_rows(out_dir)) == len(items) + 2

    assert_same_rows(
        tracking.apply_media_updates(spark, data_dir, out_dir), merged_rows
    )
    assert Warehouse(spark, out_dir).media_tracking().read().columns == list(
        read_rows(data_dir, "media_tracking")[0]
    )


def test_retries_only_items_without_stored_copy(spark, tmp_path, out_dir):
    items = [
        make_tracking_row("failed", "failed", retry_count=2),
        make_tracking_row("given up", "failed", retry_count=3),
        make_tracking_row(
            "stuck", "processing", processing_start_timestamp=ago(hours=1)
        ),
        make_tracking_row("twin", "failed", media_url="shared"),
        make_tracking_row(
            "done",
            "completed",
            media_url="shared",
            processing_metadata={"storage_path": "media/done.mp4"},
        ),
    ]
    tracking.retry_media_downloads(
        spark, write_tables(tmp_path / "in", media_tracking=items), out_dir
    )
    assert sorted(
        message["event_id"] for message in read_published_messages(out_dir)
    ) == ["failed_retry_2", "stuck_retry_0"]


def test_reports_apply_filter_parameters(spark, tmp_path):
    items = [
        make_tracking_row(
            "slow",
            "processing",
            processing_start_timestamp=ago(minutes=45),
            detection_timestamp=ago(hours=2),
        ),
        make_tracking_row(
            "slower",
            "processing",
            processing_start_timestamp=ago(minutes=90),
            competitor="o'hara",
            crawl_id="other",
        ),
        make_tracking_row("old", detection_timestamp=ago(hours=30), platform="youtube"),
    ]
    data_dir = write_tables(tmp_path, media_tracking=items)

    def count_items(**options) -> int:
        return sum(
            row["item_count"]
            for row in collect_rows(
                tracking_reports.tracking_statistics(spark, data_dir, **options)
            )
        )

    def get_stalled_ids(minutes: int) -> list[str]:
        return [
            row["media_id"]
            for row in collect_rows(
                tracking_reports.stalled_media(
                    spark, data_dir, threshold_minutes=minutes
                )
            )
        ]

    assert [
        count_items(hours_back=48),
        count_items(hours_back=48, platform="youtube"),
        count_items(competitor="o'hara"),
    ] == [3, 1, 1]
    assert (get_stalled_ids(0), get_stalled_ids(60)) == (["slower", "slow"], ["slower"])
    assert [
        row["media_id"]
        for row in collect_rows(
            tracking_reports.media_by_crawl(spark, data_dir, "other")
        )
    ] == ["slower"]
