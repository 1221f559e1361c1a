"""Tests for the CLI and ad hoc SQL queries."""

from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from crawlweave import cli
from crawlweave.views import run_sql
from tests.support import collect_rows


def test_passes_options_to_job_and_saves_result(spark, odd_dir, out_dir):
    cli.main(
        [
            "stalled_media",
            odd_dir,
            "--run-time",
            "2025-07-01T02:15:00+02:00",
            "--threshold-minutes",
            "45",
            "--save",
            out_dir,
        ]
    )
    assert (
        pq.read_table(out_dir, columns=["media_id", "stalled_minutes"]).to_pylist()
        == [{"media_id": "retried", "stalled_minutes": 45}] * 2
    )


def test_missing_table_exits_with_single_line_error(spark, tmp_path):
    with pytest.raises(
        SystemExit, match=r"^crawlweave region_plays: .*tiktok_posts.parquet.*\Z"
    ):
        cli.main(["region_plays", str(tmp_path)])


def test_write_job_requires_out_dir_and_defaults_run_time_to_now():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["ingest_crawl_events", "in"])
    options = cli.build_parser().parse_args(
        ["ingest_crawl_events", "in", "--out-dir", "out"]
    )
    assert (datetime.now(timezone.utc) - options.run_time).total_seconds() < 60


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.COMMANDS)


def test_sql_exposes_computed_fields_on_legacy_tables(spark, odd_dir):
    statement = "SELECT DISTINCT platform, total_engagement, engagement_rate, video_aspect_ratio FROM tiktok_posts"
    expected = {
        "platform": "tiktok",
        "total_engagement": 5_000_000_000,
        "engagement_rate": 5e7,
        "video_aspect_ratio": "unknown",
    }
    assert collect_rows(run_sql(spark, odd_dir, statement)) == [expected]
