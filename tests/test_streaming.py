"""Tests that streaming results do not depend on arrival order, micro-batch boundaries or restarts."""

import json
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from crawlweave.plans.crawl_loader import CrawlLoader
from crawlweave.plans.load_journal import STEPS
from crawlweave.plans.sql import duckdb_statements
from crawlweave.session import ROCKSDB_STATE_SETTINGS
from crawlweave.sinks.keyed_table import KeyedTable
from crawlweave.streaming import jobs
from tests import by_hand
from tests.odd_rows import TIKTOK_PAYLOADS, make_crawl_event
from tests.support import (
    add_input_file,
    ago,
    assert_same_rows,
    make_envelope,
    read_json_lines,
    read_published_messages,
    query_duckdb,
    read_rows,
    collect_rows,
    session_settings,
    write_tables,
    written_rows,
)


def _fail_after_batch_write(monkeypatch, target_class: type, method_name: str) -> None:
    """Fail after a micro-batch is written but before it is committed to the checkpoint, forcing a replay."""
    original_method = getattr(target_class, method_name)

    def write_then_fail(*args, **kwargs):
        original_method(*args, **kwargs)
        raise InterruptedError

    monkeypatch.setattr(target_class, method_name, write_then_fail)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.stream_dedup_deliveries, "push_envelopes"),
        (jobs.stream_media_status, "media_updates"),
        (jobs.stream_processing_alerts, "processing_log"),
    ],
)
def test_out_of_order_batches_and_restart_do_not_change_result(
    spark, odd_dir, tmp_path, out_dir, monkeypatch, job, table
):
    rows = read_rows(odd_dir, table)
    random.Random(7).shuffle(rows)
    input_dir = tmp_path / "in"
    add_input_file(input_dir, table, rows[0::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        _fail_after_batch_write(patch, KeyedTable, "upsert")
        job(spark, str(input_dir), out_dir)
    add_input_file(input_dir, table, rows[1::3])
    add_input_file(input_dir, table, rows[2::3])
    expected = query_duckdb(odd_dir, duckdb_statements()[job.__name__]).to_pylist()
    assert_same_rows(job(spark, str(input_dir), out_dir, files_per_batch=1), expected)


def test_media_status_stream_supports_rocksdb_state_store(spark, odd_dir):
    with session_settings(spark, ROCKSDB_STATE_SETTINGS):
        status_df = jobs.stream_media_status(spark, odd_dir)
    assert_same_rows(
        status_df,
        query_duckdb(odd_dir, duckdb_statements()["stream_media_status"]).to_pylist(),
    )


def test_stream_loads_each_crawl_exactly_once(spark, data_dir, model):
    posts_by_load_key = {}
    for event in model.events.values():
        if posts := model.posts_named_by(event):
            posts_by_load_key[
                tuple(
                    event["data"][key] for key in ("platform", "crawl_id", "gcs_path")
                )
            ] = posts
    expected = []
    for (platform, crawl_id, path), posts in posts_by_load_key.items():
        for position, payload in enumerate(posts):
            post = by_hand.Post(0, {"platform": platform}, payload)
            expected.append(
                {
                    "platform": platform,
                    "crawl_id": crawl_id,
                    "gcs_path": path,
                    "position": position,
                    "id": f"{post.post_id or ''}_{crawl_id}",
                    "upload_date": str(post.upload_date or "unknown"),
                    "likes": model.mapped(platform, payload)[
                        by_hand.COMMON_FIELDS[platform][2]
                    ],
                }
            )
    assert_same_rows(jobs.stream_ingest_crawls(spark, data_dir), expected)


def test_batch_replay_and_late_redelivery_create_no_duplicates(
    spark, tmp_path, out_dir, monkeypatch
):
    files = [
        {
            "gcs_path": path,
            "written_at": ago(hours=1),
            "content": json.dumps(TIKTOK_PAYLOADS),
        }
        for path in "ab"
    ]
    data_dir = write_tables(
        tmp_path / "in",
        raw_files=files,
        push_envelopes=[make_envelope(5, make_crawl_event("a", "tiktok"))],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        _fail_after_batch_write(patch, CrawlLoader, "load")
        jobs.stream_ingest_crawls(spark, data_dir, out_dir)
    add_input_file(
        data_dir,
        "push_envelopes",
        [
            make_envelope(1, make_crawl_event("a", "tiktok")),
            make_envelope(2, make_crawl_event("b", "tiktok")),
        ],
    )

    posts = collect_rows(jobs.stream_ingest_crawls(spark, data_dir, out_dir))
    assert sorted((row["gcs_path"], row["position"]) for row in posts) == [
        (path, position) for path in "ab" for position in range(3)
    ]
    out_path = Path(out_dir)
    outcomes = {
        row["delivery_id"]: row["outcome"]
        for row in written_rows(out_path / "delivery_outcomes")
    }
    assert outcomes == {5: "completed", 1: "duplicate", 2: "completed"}
    assert (
        len(read_json_lines(out_path / "archive")),
        len(read_published_messages(out_path, "media_batches")),
    ) == (6, 4)
    assert len(written_rows(out_path / "media_tracking")) == 6
    assert sorted(
        row["event_type"] for row in written_rows(out_path / "processing_log")
    ) == sorted(STEPS * 2)
