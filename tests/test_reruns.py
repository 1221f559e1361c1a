"""Tests that jobs sharing an output directory write each row exactly once across incremental runs."""

import hashlib
import json
from collections import Counter
from pathlib import Path

import pytest

from crawlweave.catalog import JOBS
from crawlweave.platforms import PLATFORMS
from crawlweave.sinks.archive import HASHED_NAME_PREFIX
from crawlweave.sinks.warehouse import Warehouse
from tests.odd_rows import make_crawl_event
from tests.support import (
    add_input_file,
    ago,
    make_envelope,
    read_json_lines,
    read_published_messages,
    read_rows,
    collect_rows,
    sample_dir,
    write_tables,
    written_rows,
)

# Each run's time and the (row_id, crawl_id) of the posts that arrive before it. Late posts may have lower row IDs.
RUNS = [
    (ago(days=0), [(5, "old")]),
    (ago(days=0), [(2, "old"), (7, "new")]),
    (ago(days=-1), [(9, "old")]),
]
POST_IDS = sorted(f"p{row_id}" for _, new_posts in RUNS for row_id, _ in new_posts)


def _post(row_id: int) -> dict:
    attachment = {"id": "a", "type": "video", "video_url": f"http://video/p{row_id}"}
    return {
        "post_id": f"p{row_id}",
        "url": "http://post",
        "date_posted": "2025-06-01",
        "attachments": [attachment],
    }


def _run_incrementally(
    spark, base_dir: Path, job: str
) -> tuple[list[list[dict]], Path]:
    crawls = [
        {"crawl_id": crawl_id, "platform": "facebook", "competitor": "acme"}
        for crawl_id in ("old", "new")
    ]
    data_dir = write_tables(base_dir / "in", crawls=crawls)
    results = []
    for run_time, new_posts in RUNS:
        records = [
            {
                "row_id": row_id,
                "crawl_id": crawl_id,
                "payload": json.dumps(_post(row_id)),
            }
            for row_id, crawl_id in new_posts
        ]
        add_input_file(data_dir, "raw_posts", records)
        add_input_file(
            data_dir,
            "push_envelopes",
            [
                make_envelope(row_id, {"posts": [_post(row_id)]})
                for row_id, _ in new_posts
            ],
        )
        results.append(
            collect_rows(JOBS[job](spark, data_dir, str(base_dir / "out"), run_time))
        )
    return results, base_dir / "out"


def _table_post_id_reader(table: str):
    return lambda out_dir: [row["post_id"] for row in written_rows(out_dir / table)]


def _read_published_items(out_dir: Path) -> list[dict]:
    parts = [message["data"] for message in read_published_messages(out_dir)]
    return [
        item
        for part in parts
        for item in part.get("media_batch")
        or part.get("media_groups", {}).get("videos", [])
    ]


def _read_published_post_ids(out_dir: Path) -> list[str]:
    return [item["post_id"] for item in _read_published_items(out_dir)]


def _count_all_run_rows(results: list[list[dict]]) -> int:
    return sum(map(len, results))


def _last_run_counter(column: str | None = None):
    return lambda results: sum(row[column] if column else 1 for row in results[-1])


# Maps each job to two functions: one reads the post IDs in its output, the other counts the posts its results report.
WRITERS = {
    "append_new_posts": (_table_post_id_reader("facebook_posts"), _count_all_run_rows),
    "ingest_inline_events": (
        _table_post_id_reader("facebook_posts"),
        _last_run_counter(),
    ),
    "load_crawls_all_or_nothing": (
        _table_post_id_reader("facebook_posts"),
        _last_run_counter("loaded_posts"),
    ),
    "load_nested_posts": (_table_post_id_reader("nested_posts"), _last_run_counter()),
    "load_media_files": (_table_post_id_reader("media_files"), _last_run_counter()),
    "archive_by_upload_date": (
        lambda out_dir: [
            record["post_id"] for record in read_json_lines(out_dir / "archive")
        ],
        _last_run_counter("record_count"),
    ),
    "register_detected_media": (
        _table_post_id_reader("media_tracking"),
        _count_all_run_rows,
    ),
    "request_media_processing": (
        _table_post_id_reader("requested_media"),
        _last_run_counter("video_count"),
    ),
    "publish_media_downloads": (
        lambda out_dir: [
            message["data"]["post_id"] for message in read_published_messages(out_dir)
        ],
        _last_run_counter(),
    ),
    "publish_media_batches": (
        _read_published_post_ids,
        _last_run_counter("total_media_items"),
    ),
    "publish_media_groups": (_read_published_post_ids, _last_run_counter("item_count")),
    "hand_over_media_items": (_read_published_post_ids, _last_run_counter("tracked")),
}


@pytest.mark.parametrize("job", WRITERS)
def test_late_arriving_posts_are_written_exactly_once(spark, tmp_path, job):
    read_post_ids, count_reported_posts = WRITERS[job]
    results, out_dir = _run_incrementally(spark, tmp_path, job)
    assert sorted(read_post_ids(out_dir)) == POST_IDS
    assert count_reported_posts(results) == len(POST_IDS)
    if read_post_ids is _read_published_post_ids:
        order_by_post_id = {
            item["post_id"]: item["processing_order"]
            for item in _read_published_items(out_dir)
        }
        assert order_by_post_id == {"p5": 1, "p2": 2, "p9": 3, "p7": 1}
        part_counts = [
            message["data"].get("parts")
            for message in read_published_messages(out_dir)
            if message["crawl_id"] == "old"
        ]
        assert sorted(filter(None, part_counts)) == [1, 2, 3]


def test_lifecycle_event_is_republished_only_when_crawl_result_changes(spark, tmp_path):
    results, out_dir = _run_incrementally(spark, tmp_path, "publish_lifecycle_events")
    assert sorted((row["crawl_id"], row["processed_posts"]) for row in results[-1]) == [
        ("new", 1),
        ("old", 3),
    ]
    published_events = sorted(
        (message["crawl_id"], message["processed_posts"])
        for message in read_published_messages(out_dir)
    )
    assert published_events == [
        ("new", 0),
        ("new", 1),
        ("old", 1),
        ("old", 2),
        ("old", 3),
    ]


@pytest.mark.parametrize("in_place", [False, True])
def test_output_tables_are_seeded_with_history_regardless_of_first_writer(
    spark, tmp_path, in_place
):
    history = {
        table: read_rows(sample_dir(), table)[:5]
        for table in ("media_tracking", *(p.table for p in PLATFORMS))
    }
    incoming_posts = [
        _post(1),
        _post(2) | {"post_id": history["facebook_posts"][0]["post_id"]},
    ]
    data_dir = write_tables(
        tmp_path / "in",
        crawls=[{"crawl_id": "c", "platform": "facebook", "competitor": "acme"}],
        raw_posts=[
            {"row_id": row_id, "crawl_id": "c", "payload": json.dumps(post)}
            for row_id, post in enumerate(incoming_posts)
        ],
        raw_files=[
            {
                "gcs_path": "f",
                "written_at": ago(hours=1),
                "content": json.dumps([_post(3)]),
            }
        ],
        push_envelopes=[make_envelope(1, make_crawl_event("f", "facebook"))],
        **history,
    )
    out_dir = data_dir if in_place else str(tmp_path / "out")

    def run_job(job: str) -> list[dict]:
        return collect_rows(JOBS[job](spark, data_dir, out_dir))

    run_job("create_platform_tables")
    run_job("ingest_crawl_events")
    assert [row["post_id"] for row in run_job("append_new_posts")] == ["p1"]
    assert len(run_job("register_detected_media")) == 2
    media_id_counts = Counter(row["media_id"] for row in run_job("apply_media_updates"))
    assert media_id_counts.total() == 5 + 1 + 2 and media_id_counts > Counter(
        row["media_id"] for row in history["media_tracking"]
    )
    assert [
        Warehouse(spark, out_dir).table(platform.table).read().count()
        for platform in PLATFORMS
    ] == [7, 5, 5]


def test_archive_includes_media_metadata_and_hashes_long_partition_values(
    spark, tmp_path, out_dir
):
    long_name = "é" * 121
    data_dir = write_tables(
        tmp_path / "in",
        crawls=[{"crawl_id": "c", "platform": "facebook", "competitor": long_name}],
        raw_posts=[{"row_id": 1, "crawl_id": "c", "payload": json.dumps(_post(1))}],
    )
    assert [
        row["competitor"]
        for row in collect_rows(
            JOBS["archive_by_upload_date"](spark, data_dir, out_dir)
        )
    ] == [long_name]
    (partition_dir,) = Path(out_dir).glob("archive/*/*/competitor=*")
    assert (
        partition_dir.name
        == f"competitor={HASHED_NAME_PREFIX}{hashlib.md5(long_name.encode()).hexdigest()}"
    )
    (record,) = read_json_lines(f"{out_dir}/archive")
    assert (record["competitor"], record["date_posted_missing"]) == (long_name, False)
    expected = {"media_count": 1, "has_video": True, "media_urls": ["http://video/p1"]}
    assert expected.items() <= record["media_metadata"].items()
