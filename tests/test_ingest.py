"""Tests for push event ingestion: delivery outcomes, outputs, and recovery from interrupted runs and failed steps."""

import json
from collections import Counter
from pathlib import Path

import pytest

from crawlweave.operators import tracking
from crawlweave.plans import ingest, intake, operations, reports, tracking_reports
from crawlweave.plans.crawl_writer import DELIVERED_POST_COLUMNS, CrawlWriter
from crawlweave.platforms import PLATFORM_BY_NAME, PLATFORMS
from crawlweave.sinks.archive import Archive
from crawlweave.streaming.jobs import stream_processing_alerts
from tests import by_hand
from tests.odd_rows import TIKTOK_PAYLOADS, make_crawl_event
from tests.support import (
    add_input_file,
    ago,
    assert_same_rows,
    make_envelope,
    frame,
    read_json_lines,
    read_published_messages,
    collect_rows,
    write_tables,
    written_rows,
)


def _expected_outcome(model, delivery_id, event) -> dict:
    data = by_hand.only(dict, by_hand.at(event, "data"))
    posts = model.posts_named_by(event)
    outcome, status_code = (
        ("completed", 200) if posts else ("failed", 500) if data else ("rejected", 400)
    )
    return {
        "delivery_id": delivery_id,
        "crawl_id": by_hand.get_string_at(data, "crawl_id"),
        "outcome": outcome,
        "status_code": status_code,
        "processed_posts": len(posts),
        "archive_groups": len(
            {by_hand.Post(0, data, post).upload_date for post in posts}
        ),
        "media_count": sum(
            by_hand.count_links(data["platform"], post) for post in posts
        ),
    }


@pytest.fixture(scope="module")
def ingested(spark, data_dir, tmp_path_factory) -> tuple[list[dict], Path]:
    out_dir = tmp_path_factory.mktemp("ingested")
    return (
        collect_rows(ingest.ingest_crawl_events(spark, data_dir, str(out_dir))),
        out_dir,
    )


@pytest.fixture
def one_crawl(tmp_path) -> str:
    raw_file = {
        "gcs_path": "f",
        "written_at": ago(hours=1),
        "content": json.dumps(TIKTOK_PAYLOADS),
    }
    return write_tables(
        tmp_path / "in",
        raw_files=[raw_file],
        push_envelopes=[make_envelope(1, make_crawl_event("f", "tiktok"))],
    )


def test_each_delivery_has_expected_outcome(ingested, model):
    assert_same_rows(
        ingested[0],
        [_expected_outcome(model, *delivery) for delivery in model.events.items()],
    )


def test_tables_archive_and_manifest_contain_every_processed_post(ingested):
    outcomes, out_dir = ingested
    expected = +Counter(
        {row["delivery_id"]: row["processed_posts"] for row in outcomes}
    )
    stored_rows = [
        row for platform in PLATFORMS for row in written_rows(out_dir / platform.table)
    ]
    assert Counter(row["delivery_id"] for row in stored_rows) == expected
    assert (
        Counter(line["delivery_id"] for line in read_json_lines(out_dir / "archive"))
        == expected
    )

    manifest_counts = Counter()
    archive_counts = Counter()
    for row in written_rows(out_dir / "archive_manifest"):
        manifest_counts[row["folder"]] += row["record_count"]
    for path in out_dir.glob("archive/load=*/**/part-*"):
        archive_counts["/".join(path.parts[-8:-1])] += len(
            path.read_bytes().splitlines()
        )
    assert manifest_counts == archive_counts
    manifest_files = {
        out_dir / "archive" / name
        for row in written_rows(out_dir / "archive_manifest")
        for name in row["files"]
    }
    assert manifest_files == set(out_dir.glob("archive/load=*/**/part-*"))


def test_media_requests_log_and_lifecycle_events_match_outcomes(ingested):
    outcomes, out_dir = ingested
    payloads = [
        message["data"] for message in read_published_messages(out_dir, "media_batches")
    ]
    assert sum(len(payload.get("media_batch", [])) for payload in payloads) == sum(
        row["media_count"] for row in outcomes
    )
    counts = Counter(row["outcome"] for row in outcomes)
    assert Counter(
        (row["event_type"], row["success"])
        for row in written_rows(out_dir / "processing_log")
    ) == {
        ("table_load", True): counts["completed"],
        ("table_load", False): counts["failed"],
        ("archive_write", True): counts["completed"],
        ("media_batch", True): sum(row["media_count"] > 0 for row in outcomes),
    }
    assert Counter(
        message["attributes"]["event_type"]
        for message in read_published_messages(out_dir, "lifecycle")
    ) == {
        "data-processing-completed": counts["completed"],
        "table-insertion-completed": counts["completed"],
        "data-processing-failed": counts["failed"],
    }
    rejected_rows = [
        row
        for row in written_rows(out_dir / "deliveries")
        if row["verdict"] == "rejected"
    ]
    assert len(rejected_rows) == counts["rejected"] and all(
        row["reason"] for row in rejected_rows
    )


def test_logged_durations_sum_to_batch_duration(spark, ingested):
    entries = written_rows(ingested[1] / "processing_log")
    (batch_seconds,) = {entry["batch_duration_seconds"] for entry in entries}
    assert sum(entry["exact_duration_seconds"] for entry in entries) == pytest.approx(
        batch_seconds
    )
    assert sum(
        entry["processing_duration_seconds"] for entry in entries
    ) == pytest.approx(batch_seconds, abs=0.501)

    archive_entries = [
        entry for entry in entries if entry["event_type"] == "archive_write"
    ]
    total_posts, total_seconds = (
        sum(entry[name] for entry in archive_entries)
        for name in ("post_count", "exact_duration_seconds")
    )
    for entry in archive_entries:
        assert entry["exact_duration_seconds"] == pytest.approx(
            total_seconds * entry["post_count"] / total_posts
        )
        assert (
            entry["written_rows"] == total_posts
            and 0 < entry["step_seconds"] < batch_seconds
        )
    metrics_df = operations.daily_processing_metrics(spark, str(ingested[1])).filter(
        "event_type = 'archive_write'"
    )
    assert metrics_df.first().posts_per_second == pytest.approx(
        total_posts / total_seconds
    )


def test_reports_run_on_ingested_tables(spark, ingested):
    outcomes, out_dir = ingested
    profiles = collect_rows(reports.quality_by_platform(spark, str(out_dir)))
    assert sum(row["total_posts"] for row in profiles) == sum(
        row["processed_posts"] for row in outcomes
    )


def test_alert_stream_counts_failures_from_processing_log(spark, ingested):
    outcomes, out_dir = ingested
    (hourly_row,) = collect_rows(
        stream_processing_alerts(spark, str(out_dir)).filter(
            "event_type = 'table_load'"
        )
    )
    assert hourly_row["failures"] == sum(row["outcome"] == "failed" for row in outcomes)


@pytest.mark.parametrize(
    ("step", "owner", "method"),
    [("archive_write", Archive, "append"), ("table_load", CrawlWriter, "load_table")],
)
def test_failed_write_is_recorded_and_recovered_on_rerun(
    spark, one_crawl, out_dir, monkeypatch, step, owner, method
):
    def get_unrecovered_failures() -> list[tuple[str, str]]:
        failures = collect_rows(operations.unrecovered_crawl_failures(spark, out_dir))
        return [(row["event_type"], row["last_error"]) for row in failures]

    def read_lifecycle_events() -> list[tuple[str, str]]:
        events = (
            message["attributes"]
            for message in read_published_messages(out_dir, "lifecycle")
        )
        return sorted(
            (event["event_type"], event["failed_step"])
            for event in events
            if "failed_step" in event
        )

    with monkeypatch.context() as patch:
        patch.setattr(owner, method, lambda *_: 1 / 0)
        (outcome,) = collect_rows(
            ingest.ingest_crawl_events(spark, one_crawl, out_dir, retry_pause=0)
        )
    assert (outcome["outcome"], outcome["status_code"], outcome["processed_posts"]) == (
        "failed",
        500,
        0,
    )
    assert get_unrecovered_failures() == [(step, "ZeroDivisionError: division by zero")]
    assert read_lifecycle_events() == [("data-processing-failed", step)]
    assert bool(read_published_messages(out_dir, "media_batches")) == (
        step == "archive_write"
    )

    (outcome,) = collect_rows(ingest.ingest_crawl_events(spark, one_crawl, out_dir))
    assert outcome["outcome"] == "completed" and get_unrecovered_failures() == []
    assert read_lifecycle_events() == [
        ("data-processing-completed", ""),
        ("data-processing-failed", step),
    ]
    assert (
        len(written_rows(f"{out_dir}/tiktok_posts"))
        == len(read_json_lines(f"{out_dir}/archive"))
        == len(TIKTOK_PAYLOADS)
    )
    assert len(written_rows(f"{out_dir}/media_tracking")) == 3


def test_skip_stored_posts_deduplicates_table_but_still_archives(
    spark, one_crawl, out_dir
):
    ingest.ingest_crawl_events(spark, one_crawl, out_dir, skip_stored_posts=True)
    add_input_file(
        one_crawl, "push_envelopes", [make_envelope(2, make_crawl_event("f", "tiktok"))]
    )
    ingest.ingest_crawl_events(spark, one_crawl, out_dir, skip_stored_posts=True)
    assert sorted(
        row["video_id"] for row in written_rows(f"{out_dir}/tiktok_posts")
    ) == ["hot", "square"]
    assert len(read_json_lines(f"{out_dir}/archive")) == 2 * len(TIKTOK_PAYLOADS)


def test_media_step_failure_is_non_fatal_and_retried_on_rerun(
    spark, one_crawl, out_dir, monkeypatch
):
    def read_logged_attempts() -> list[tuple[str, bool]]:
        entries = written_rows(f"{out_dir}/processing_log")
        return sorted(
            (row["event_type"], row["success"])
            for row in entries
            if row["event_type"] != "archive_write"
        )

    with monkeypatch.context() as patch:
        patch.setattr(tracking, "detected_items", lambda *_: 1 / 0)
        (outcome,) = collect_rows(
            ingest.ingest_crawl_events(spark, one_crawl, out_dir, retry_pause=0)
        )
    assert outcome["outcome"] == "completed"
    assert read_logged_attempts() == [("media_batch", False)] * 3 + [
        ("table_load", True)
    ]

    assert collect_rows(ingest.ingest_crawl_events(spark, one_crawl, out_dir)) == [
        outcome
    ]
    assert read_logged_attempts() == [("media_batch", False)] * 3 + [
        ("media_batch", True),
        ("table_load", True),
    ]
    assert [
        row["item_count"]
        for row in collect_rows(tracking_reports.tracking_statistics(spark, out_dir))
    ] == [3]


def test_inline_events_load_embedded_posts(spark, data_dir, model):
    expected = []
    for delivery_id, event in model.events.items():
        platform = by_hand.get_string_at(event, "platform", "facebook")
        context = {
            key: by_hand.get_string_at(event, key)
            for key in ("crawl_id", "competitor", "brand")
        }
        inline_posts = (
            by_hand.filter_by_type(dict, by_hand.at(event, "posts"))
            if platform in PLATFORM_BY_NAME
            else []
        )
        for position, post in enumerate(inline_posts):
            mapped = model.mapped(platform, post)
            expected.append(
                {
                    "delivery_id": delivery_id,
                    "position": position,
                    "platform": platform,
                    **context,
                    "crawl_date": by_hand.to_timestamp(event.get("timestamp")),
                    "id": f"{by_hand.get_string_at(post, by_hand.ID_KEYS[platform], '')}_{context['crawl_id'] or ''}",
                    **dict(
                        zip(
                            ("posted_at", "post_text", "likes"),
                            map(mapped.get, by_hand.COMMON_FIELDS[platform]),
                        )
                    ),
                }
            )
    assert_same_rows(ingest.ingest_inline_events(spark, data_dir), expected)


def test_lifecycle_events_report_final_status_of_each_crawl(
    spark, data_dir, model, out_dir
):
    events = {
        row["crawl_id"]: row
        for row in collect_rows(
            ingest.publish_lifecycle_events(spark, data_dir, out_dir)
        )
    }
    valid_post_counts = Counter(post.crawl["crawl_id"] for post in model.posts)
    parseable_crawl_ids = {
        row["crawl_id"]
        for row in model.rows("raw_posts")
        if type(by_hand.parse(row["payload"])) is dict
    }
    assert (
        len(read_published_messages(out_dir))
        == len(events)
        == len(model.rows("crawls"))
    )
    for crawl in model.rows("crawls"):
        row, post_count = (
            events[crawl["crawl_id"]],
            valid_post_counts[crawl["crawl_id"]],
        )
        if post_count:
            expected = ("completed", PLATFORM_BY_NAME[crawl["platform"]].table, None)
        else:
            expected = (
                "failed",
                None,
                "map" if crawl["crawl_id"] in parseable_crawl_ids else "read",
            )
        assert (
            row["status"],
            row["target_table"],
            row["failed_step"],
            row["processed_posts"],
        ) == (*expected, post_count)
        message = json.loads(row["message"])
        context = {key: value for key, value in crawl.items() if key != "crawl_date"}
        assert (
            context | {"status": row["status"], "processed_posts": post_count}
        ).items() <= message["data"].items()
        assert row["topic"] == f"{message['source']}-{message['event_type']}" and row[
            "topic"
        ].endswith(row["status"])
        assert (message["version"], message["timestamp"]) == (
            "2.0",
            "2025-07-01T00:00:00.000000Z",
        )
        assert (
            row["data_size"] == len(row["message"].encode())
            and "\\u" not in row["message"]
        )


def test_raw_files_are_unpacked_into_posts(spark, data_dir, model):
    actual = {
        (row["gcs_path"], row["position"]): row
        for row in collect_rows(intake.unpack_raw_files(spark, data_dir))
    }
    expected = {
        (path, position): post
        for path, posts in model.files.items()
        for position, post in enumerate(posts)
    }
    assert {key: json.loads(row["payload"]) for key, row in actual.items()} == expected
    for key, post in expected.items():
        post_ref = (
            by_hand.get_string_at(post, "post_id")
            or by_hand.get_string_at(post, "id")
            or None
        )
        assert (actual[key]["post_ref"], actual[key]["key_count"]) == (
            post_ref,
            len(post),
        )


def test_raw_file_directory_is_unpacked_recursively(spark, tmp_path):
    (tmp_path / "deeper").mkdir()
    (tmp_path / "deeper" / "list.json").write_text(
        '[\n{"id": "a"},\n5,\n{"post_id": "b", "id": "c"}\n]'
    )
    (tmp_path / "single.json").write_text('{"id": "d"}')
    (tmp_path / "empty.json").write_text("")
    posts = collect_rows(
        intake.unpack_raw_files(spark, "unused", files_dir=str(tmp_path))
    )
    actual = {
        (Path(post["gcs_path"]).name, post["position"], post["post_ref"])
        for post in posts
    }
    assert actual == {
        ("list.json", 0, "a"),
        ("list.json", 1, "b"),
        ("single.json", 0, "d"),
    }


def test_row_ids_preserve_arrival_order_and_stay_unique_for_out_of_range_keys(spark):
    in_range_keys = [(0, 0), (0, 2**24 - 1), (1, 0), (2**38 - 1, 5)]
    source_keys = [
        *in_range_keys,
        (0, 2**24),
        (2**38, 0),
        (2**40, 0),
        (2**40 + 1, 0),
        (-1, 0),
        (2**63 - 1, 0),
    ]
    df = frame(
        spark,
        [
            {"delivery_id": delivery_id, "position": position}
            for delivery_id, position in source_keys
        ],
    )
    row_ids = [
        row[0] for row in df.selectExpr(DELIVERED_POST_COLUMNS["row_id"]).collect()
    ]
    assert len(set(row_ids)) == len(source_keys)
    assert row_ids[: len(in_range_keys)] == sorted(
        row_id for row_id in row_ids if row_id >= 0
    )


def test_ingest_avoids_caching_and_archive_reads_and_cleans_up_checkpoints(
    spark, one_crawl, monkeypatch
):
    monkeypatch.setattr(
        type(spark.range(0)), "persist", lambda *_: pytest.fail("rows were cached")
    )
    for read_method in ("_read", "lines"):
        monkeypatch.setattr(
            Archive, read_method, lambda *_: pytest.fail("the archive was read")
        )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    assert [
        row["outcome"]
        for row in collect_rows(ingest.ingest_crawl_events(spark, one_crawl))
    ] == ["completed"]
    assert {
        path.name.partition("-")[0]
        for path in set(checkpoint_dir.iterdir()) - existing_paths
    } <= {"output", "library"}
