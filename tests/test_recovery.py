"""Tests that sink failures are isolated, failed writes are retried, and reruns perform only incomplete steps."""

import json
from collections import Counter
from pathlib import Path

import pytest

from crawlweave import attempts
from crawlweave.attempts import RetryPolicy
from crawlweave.folders import HadoopDirectory
from crawlweave.plans import ingest, operations
from crawlweave.plans.load_journal import Journal
from crawlweave.streaming import jobs
from tests.odd_rows import make_crawl_event
from tests.support import (
    ago,
    make_envelope,
    read_json_lines,
    read_published_messages,
    read_rows,
    sample_dir,
    write_tables,
    written_rows,
)

FILES = {
    "photo": ("facebook", [{"post_id": "f", "post_image": "http://image"}, 5, None]),
    "clips": (
        "tiktok",
        [{"id": name, "webVideoUrl": f"http://{name}"} for name in "ab"],
    ),
    "words": ("tiktok", [{"id": "c"}]),
    "blank": ("tiktok", ["no post"]),
}


def _write_input_tables(directory: Path, **extra_tables: list[dict]) -> str:
    files = [
        {"gcs_path": path, "written_at": ago(), "content": json.dumps(file[1])}
        for path, file in FILES.items()
    ]
    events = [make_crawl_event(path, file[0]) for path, file in FILES.items()] + [
        make_crawl_event("clips", "tiktok"),
        {},
    ]
    envelopes = [
        make_envelope(delivery_id, event) for delivery_id, event in enumerate(events)
    ]
    return write_tables(
        directory, raw_files=files, push_envelopes=envelopes, **extra_tables
    )


@pytest.fixture
def announced(tmp_path) -> str:
    return _write_input_tables(tmp_path / "in")


def _block_table_path(out_dir: str, table: str) -> Path:
    """Create a regular file at the table's directory path so that writes to the table fail."""
    (blocking_file := Path(out_dir, table)).parent.mkdir(parents=True, exist_ok=True)
    blocking_file.touch()
    return blocking_file


def _steps(report_df, run_number: int) -> dict[str, list[tuple]]:
    rows = report_df.filter(f"run_number = {run_number}").orderBy("step").collect()
    return {
        path: [
            (row.state, row.attempts, row.records, row.status_code)
            for row in rows
            if row.gcs_path == path
        ]
        for path in {row.gcs_path for row in rows}
    }


def test_retry_policy_backs_off_exponentially_and_limits_attempts(monkeypatch):
    delays = []
    monkeypatch.setattr(attempts.time, "sleep", delays.append)
    result = RetryPolicy(4, 0.5).run(lambda: 1 / 0)
    assert (delays, len(result.attempts), result.error) == (
        [0.5, 1, 2],
        4,
        "ZeroDivisionError: division by zero",
    )


def test_table_outage_is_isolated_and_recovered_on_rerun(spark, announced, out_dir):
    blocking_file = _block_table_path(out_dir, "tiktok_posts")
    first_report_df = ingest.recover_failed_deliveries(
        spark, announced, out_dir, retry_pause=0
    )
    # Steps are sorted by name: archive_write, media_batch, table_load.
    assert _steps(first_report_df, 1) == {
        "photo": [("completed", 1, 1, 200)] * 3,
        "clips": [
            ("completed", 1, 2, 500),
            ("skipped", 0, 0, 500),
            ("failed", 3, 0, 500),
        ],
        "words": [
            ("completed", 1, 1, 500),
            ("skipped", 0, 0, 500),
            ("failed", 3, 0, 500),
        ],
    }
    assert all(
        (row.state == "failed") == bool(row.error_message)
        for row in first_report_df.collect()
    )
    outcomes = sorted(
        written_rows(f"{out_dir}/delivery_outcomes"), key=lambda row: row["delivery_id"]
    )
    assert [
        (row["outcome"], row["reason"], row["dropped_elements"]) for row in outcomes
    ] == [
        ("completed", None, 2),
        ("failed", None, 0),
        ("failed", None, 0),
        ("failed", "no_posts", 1),
        ("duplicate", None, 0),
        ("rejected", "no_event_data", 0),
    ]
    committed_paths = {
        path
        for name in ("facebook_posts", "archive")
        for path in Path(out_dir, name).rglob("*")
    }

    blocking_file.unlink()
    assert _steps(ingest.recover_failed_deliveries(spark, announced, out_dir), 2) == {
        "photo": [("kept", 0, 1, 200)] * 3,
        "clips": [
            ("kept", 0, 2, 200),
            ("completed", 1, 2, 200),
            ("completed", 1, 2, 200),
        ],
        "words": [
            ("kept", 0, 1, 200),
            ("skipped", 0, 0, 200),
            ("completed", 1, 1, 200),
        ],
    }
    assert (
        _steps(ingest.recover_failed_deliveries(spark, announced, out_dir), 3)["clips"]
        == [("kept", 0, 2, 200)] * 3
    )
    assert committed_paths == {
        path
        for name in ("facebook_posts", "archive")
        for path in Path(out_dir, name).rglob("*")
    }

    log_rows = written_rows(f"{out_dir}/processing_log")
    assert len({row["event_id"] for row in log_rows}) == len(log_rows)
    assert Counter(
        (row["event_type"], row["success"])
        for row in log_rows
        if row["crawl_id"] == "crawl of clips"
    ) == {
        ("archive_write", True): 1,
        ("table_load", False): 3,
        ("table_load", True): 1,
        ("media_batch", True): 1,
    }
    unrecovered_failures = operations.unrecovered_crawl_failures(
        spark, out_dir
    ).collect()
    assert [row.crawl_id for row in unrecovered_failures] == ["crawl of blank"]
    assert Counter(
        message["attributes"]["event_type"]
        for message in read_published_messages(out_dir, "lifecycle")
    ) == {
        "data-processing-completed": 3,
        "table-insertion-completed": 3,
        "data-processing-failed": 3,
    }


def test_transient_write_failure_is_retried_in_same_run(
    spark, announced, out_dir, monkeypatch
):
    flaky_tables = {"archive_manifest", "tiktok_posts", "media_tracking"}
    original_rename = HadoopDirectory.rename

    def fail_once(directory: HadoopDirectory, *names: str) -> None:
        if (table := Path(directory.path).name) in flaky_tables:
            flaky_tables.remove(table)
            raise OSError("a made-up hiccup")
        original_rename(directory, *names)

    monkeypatch.setattr(HadoopDirectory, "rename", fail_once)
    report_df = ingest.recover_failed_deliveries(
        spark, announced, out_dir, retry_pause=0
    )
    assert _steps(report_df, 1)["clips"] == [("completed", 2, 2, 200)] * 3
    assert len(written_rows(f"{out_dir}/media_tracking")) == 3 and not list(
        Path(out_dir).rglob("_pending-*")
    )


def test_missing_mapping_fails_only_its_platform_and_crash_loses_no_log_rows(
    spark, tmp_path, out_dir, monkeypatch
):
    mappings = [
        row
        for row in read_rows(sample_dir(), "field_mappings")
        if row["platform"] == "facebook"
    ]
    data_dir = _write_input_tables(tmp_path / "in", field_mappings=mappings)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Journal, "_log_rows", lambda *_: 1 / 0)
        ingest.ingest_crawl_events(spark, data_dir, out_dir, retry_pause=0)
    outcomes = sorted(
        ingest.ingest_crawl_events(spark, data_dir, out_dir, retry_pause=0).collect()
    )
    assert [(row.status_code, row.processed_posts) for row in outcomes] == [
        (200, 1),
        *[(500, 0)] * 4,
        (400, 0),
    ]
    assert sum(row["success"] for row in written_rows(f"{out_dir}/processing_log")) == 3
    assert len(read_json_lines(f"{out_dir}/archive")) == 1


def test_stream_tolerates_table_outage_and_backfills_on_restart(
    spark, announced, out_dir
):
    def run_stream() -> list[str]:
        posts_df = jobs.stream_ingest_crawls(spark, announced, out_dir, retry_pause=0)
        return sorted(row.gcs_path for row in posts_df.collect())

    blocking_file = _block_table_path(out_dir, "facebook_posts")
    assert run_stream() == ["clips", "clips", "words"]
    blocking_file.unlink()
    assert run_stream() == ["clips", "clips", "photo", "words"]
    assert len(read_json_lines(f"{out_dir}/archive")) == 4
