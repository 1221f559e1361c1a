"""Tests for the physical plan properties that jobs need to scale to large inputs."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from crawlweave import session
from crawlweave.catalog import JOBS
from crawlweave.mapping.config import read_mappings
from crawlweave.operators.joins import look_up
from crawlweave.platforms import PLATFORMS
from crawlweave.sinks.archive import Archive
from crawlweave.sinks.table import Layout, Table
from crawlweave.sinks.warehouse import Warehouse
from crawlweave.sources.raw_posts import read_platform_records, read_valid_posts
from tests.support import (
    add_input_file,
    read_json_lines,
    collect_plan_metrics,
    collect_rows,
    session_settings,
)

# Settings that make Spark plan a small input as if it were large.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(job: str) -> str:
        with session_settings(spark, LARGE_DATA_CONF):
            JOBS[job](spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def _largest_task_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        row["task"] for row in collect_rows(df.withColumn("task", spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize(
    "job",
    ["extract_media_items", "existing_post_ids", "validate_date_groups"],
)
def test_payloads_are_parsed_once_and_udf_receives_only_rejected_payloads(
    plan_of, monkeypatch, job
):
    original_write = session._through_parquet
    monkeypatch.setattr(
        session,
        "_through_parquet",
        lambda df, *args: df.explain("formatted") or original_write(df, *args),
    )
    plan = plan_of(job)
    assert (
        plan.count("from_json(")
        == plan.count("read_rejected(_rejected#")
        == plan.count(") ArrowEvalPython")
        == 1
    )
    assert "if (isnull(_on_jvm#" in plan


@pytest.mark.parametrize("job", ["youtube_keyword_reach", "youtube_description_links"])
def test_single_platform_job_parses_only_its_own_payloads(plan_of, job):
    operator_details = plan_of(job).partition("\n\n")[2]
    assert operator_details.index("SortMergeJoin") < operator_details.index(
        "from_json("
    )


def test_job_parses_only_required_fields_and_does_not_shuffle_payloads(plan_of):
    plan = plan_of("upload_date_summary")
    assert set(re.findall(r"StructField\((\w+),VariantType", plan)) == {
        "date_posted",
        "createTimeISO",
        "date",
    }
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert exchange_inputs and not any(
        "payload" in columns for columns in exchange_inputs
    )


@pytest.mark.parametrize(
    ("job", "pushed", "unread"),
    [
        ("post_lookup", "EqualTo(video_id,", "music_title"),
        (
            "stalled_media",
            "LessThanOrEqual(processing_start_timestamp,",
            "processing_metadata",
        ),
        ("tracking_statistics", "GreaterThanOrEqual(detection_timestamp,", "media_url"),
        ("repeated_media_downloads", "EqualTo(status,completed)", "storage_path"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of, job, pushed, unread):
    plan = plan_of(job)
    assert pushed in plan and unread not in plan


@pytest.mark.parametrize(
    "job", ["recent_posts", "hashtag_weekly_trends", "trending_sounds"]
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(job))


def test_manifest_counts_are_computed_without_reading_archive(
    spark, odd_dir, out_dir, monkeypatch
):
    for method_name in ("_read", "lines"):
        monkeypatch.setattr(
            Archive, method_name, lambda *_: pytest.fail("the archive was read")
        )
    manifest_rows = collect_rows(
        JOBS["archive_by_upload_date"](spark, odd_dir, out_dir)
    )
    assert (
        sum(row["record_count"] for row in manifest_rows)
        == len(read_json_lines(f"{out_dir}/archive"))
        > 0
    )


def test_hot_key_is_split_when_joined_to_its_own_aggregate(spark):
    df = spark.range(0, 80_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )
    with session_settings(spark, LARGE_DATA_CONF):
        assert (
            _largest_task_share(look_up(df, df.groupBy("key").count(), ["key"])) < 0.2
        )


def test_skewed_crawl_is_split_when_joined_to_crawl_context(spark, tmp_path):
    add_input_file(
        tmp_path,
        "crawls",
        [{"crawl_id": str(i), "platform": "tiktok"} for i in range(200)],
    )
    for start in range(0, 16_000, 2_000):
        row_ids = range(start, start + 2_000)
        add_input_file(
            tmp_path,
            "raw_posts",
            [
                {
                    "row_id": row_id,
                    "crawl_id": str(row_id % 2 and row_id % 200),
                    "payload": "{}",
                }
                for row_id in row_ids
            ],
        )
    with session_settings(spark, LARGE_DATA_CONF):
        assert _largest_task_share(read_valid_posts(spark, str(tmp_path))) < 0.2


def test_each_platform_shuffles_only_its_own_records(spark, tmp_path):
    add_input_file(
        tmp_path,
        "crawls",
        [
            {"crawl_id": platform.name, "platform": platform.name}
            for platform in PLATFORMS
        ],
    )
    crawl_ids = [*(platform.name for platform in PLATFORMS), "not announced", None]
    add_input_file(
        tmp_path,
        "raw_posts",
        [
            {"row_id": row_id, "crawl_id": crawl_ids[row_id % 5]}
            for row_id in range(500)
        ],
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for first_row_id, platform in enumerate(PLATFORMS):
            records_df = read_platform_records(spark, str(tmp_path), platform)
            assert max(collect_plan_metrics(records_df, "shuffleRecordsWritten")) == 100
            assert sorted(row.row_id for row in records_df.collect()) == list(
                range(first_row_id, 500, 5)
            )


def test_write_splits_only_skewed_partition_across_tasks(spark, tmp_path):
    df = spark.range(0, 80_000, numPartitions=8).selectExpr(
        "id", "if(id % 10000 = 0, 'small', 'hot') AS size"
    )
    with session_settings(spark, LARGE_DATA_CONF):
        Table(spark, str(tmp_path), Layout({"size": "size"})).append(df)
    file_counts = {
        size: len(list(tmp_path.glob(f"*/size={size}/part-*")))
        for size in ("hot", "small")
    }
    assert file_counts == {"hot": 8, "small": 1}


def test_post_lookup_skips_row_groups_with_bloom_filter(spark, odd_dir, out_dir):
    mappings = read_mappings(spark, odd_dir)
    for platform in PLATFORMS:
        # Each of the five days has IDs from the whole range, so min/max statistics cannot prune any row groups.
        posts_df = spark.range(10_000).selectExpr(
            f"concat(md5(string(id)), '{platform.name}') AS {platform.columns['post_id']}",
            f"timestamp_seconds(id % 5 * 86400) AS {platform.columns['posted_at']}",
            *(
                f"'' AS {name}"
                for name in ("competitor", "brand", platform.columns["account_name"])
            ),
        )
        Warehouse(spark, out_dir).posts(mappings.get(platform.name, "1.0.0")).append(
            posts_df
        )
    post_id = posts_df.first()[0]
    assert [
        row.platform for row in JOBS["post_lookup"](spark, out_dir, post_id).collect()
    ] == [platform.name]
    rows_scanned = {}
    for enabled in ("true", "false"):
        with session_settings(spark, {"parquet.filter.bloom.enabled": enabled}):
            rows_scanned[enabled] = sum(
                collect_plan_metrics(
                    JOBS["post_lookup"](spark, out_dir, post_id), "numOutputRows"
                )[-3:]
            )
    assert rows_scanned["false"] == 30_000 and rows_scanned["true"] <= 4_000
