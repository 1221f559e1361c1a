"""Tests that incremental loads parse only new files and do not shuffle historical data."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crawlweave.catalog import JOBS
from crawlweave.operators import joins
from crawlweave.operators.dedup import find_stored_keys
from crawlweave.operators.field_paths import get_example_records
from crawlweave.operators.tracking import find_outdated_items
from crawlweave.plans.arrivals import IncrementalReader
from crawlweave.sinks.keyed_table import KeyedTable
from crawlweave.sinks.table import Layout, Table
from crawlweave.sinks.warehouse import Warehouse
from crawlweave.sources import json_documents
from tests.support import (
    add_input_file,
    assert_same_rows,
    collect_plan_metrics,
    read_published_messages,
    collect_rows,
    session_settings,
    write_tables,
)


def _make_crawl(name: str) -> dict:
    return {"crawl_id": name, "platform": "facebook", "competitor": "acme"}


def _make_raw_post(row_id: int, crawl_id: str, num_links: int = 1) -> dict:
    attachments = [
        {"type": "photo", "url": f"http://{row_id}/{index}"}
        for index in range(num_links)
    ]
    return {
        "row_id": row_id,
        "crawl_id": crawl_id,
        "payload": json.dumps({"post_id": "p", "attachments": attachments}),
    }


def test_each_record_is_read_once_and_deferred_until_its_crawl_exists(
    spark, tmp_path, out_dir
):
    def read_new_row_ids(commit: bool = True) -> list[int]:
        reader = IncrementalReader(Warehouse(spark, out_dir), data_dir, "job")
        row_ids = sorted(row.row_id for row in reader.posts().collect())
        if commit:
            reader.commit()
        return row_ids

    data_dir = write_tables(
        tmp_path / "in",
        crawls=[_make_crawl("a")],
        raw_posts=[_make_raw_post(1, "a"), _make_raw_post(2, "late")],
    )
    assert read_new_row_ids() == [1]
    add_input_file(data_dir, "raw_posts", [_make_raw_post(3, "a")])
    assert collect_plan_metrics(
        IncrementalReader(Warehouse(spark, out_dir), data_dir, "job").records,
        "numFiles",
    ) == [1]
    assert read_new_row_ids(commit=False) == [3]
    add_input_file(data_dir, "crawls", [_make_crawl("late")])
    assert read_new_row_ids() == [2, 3]
    assert read_new_row_ids() == []


@pytest.mark.parametrize(
    "job",
    [
        "publish_media_batches",
        "publish_media_downloads",
        "register_detected_media",
        "load_media_files",
        "archive_by_upload_date",
    ],
)
def test_incremental_run_parses_only_new_files_and_matches_full_run(
    spark, tmp_path, monkeypatch, job
):
    # This deliberately truncated payload triggers the Python fallback parser, which lets the test detect a re-parse.
    truncated_post = {"row_id": 0, "crawl_id": "a", "payload": "{"}
    initial_posts = [
        truncated_post,
        _make_raw_post(1, "a", 2),
        _make_raw_post(2, "b", 0),
        _make_raw_post(3, "c"),
    ]
    data_dir = write_tables(
        tmp_path / "in", crawls=list(map(_make_crawl, "abc")), raw_posts=initial_posts
    )
    out_dir = tmp_path / "out"
    first_run = collect_rows(JOBS[job](spark, data_dir, str(out_dir)))
    add_input_file(
        data_dir,
        "raw_posts",
        [_make_raw_post(4, "a"), _make_raw_post(5, "b", 3), _make_raw_post(6, "c", 0)],
    )
    with monkeypatch.context() as patch:
        patch.setattr(json_documents, "to_variant", lambda *_: 1 / 0)
        second_run = collect_rows(JOBS[job](spark, data_dir, str(out_dir)))
    assert_same_rows(
        JOBS[job](spark, data_dir),
        first_run + second_run if job == "register_detected_media" else second_run,
    )


def test_overwritten_input_file_does_not_create_duplicates(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path / "in",
        crawls=[_make_crawl("a")],
        raw_posts=[_make_raw_post(1, "a"), _make_raw_post(2, "a", 0)],
    )
    JOBS["publish_media_batches"](spark, data_dir, out_dir)
    (input_file,) = Path(data_dir).glob("raw_posts.parquet/*")
    pq.write_table(
        pa.Table.from_pylist(
            [_make_raw_post(1, "a"), _make_raw_post(2, "a", 0), _make_raw_post(3, "a")]
        ),
        input_file,
    )
    (batch,) = JOBS["publish_media_batches"](spark, data_dir, out_dir).collect()
    published = [
        item["post_order"]
        for message in read_published_messages(out_dir)
        for item in message["data"].get("media_batch", [])
    ]
    assert (batch.total_posts, sorted(published)) == (3, [1, 3])


def test_small_increment_does_not_shuffle_history(spark):
    stored_df = spark.range(300_000).selectExpr(
        "'tiktok' AS platform", "string(id) AS post_id"
    )
    candidates_df = spark.range(299_990, 300_010).selectExpr(
        "'tiktok' AS platform", "string(id) AS post_id"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        existing_keys_df = find_stored_keys(candidates_df, stored_df)
        assert (
            sum(collect_plan_metrics(existing_keys_df, "shuffleRecordsWritten")) <= 40
        )
    assert sorted(int(row.post_id) for row in existing_keys_df.collect()) == list(
        range(299_990, 300_000)
    )


def test_archive_marks_fully_read_files_as_processed(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path / "in",
        crawls=[_make_crawl("a")],
        raw_posts=[_make_raw_post(1, "a"), _make_raw_post(2, "late")],
    )
    JOBS["archive_by_upload_date"](spark, data_dir, out_dir)
    assert IncrementalReader(
        Warehouse(spark, out_dir), data_dir, "archive"
    ).records.isEmpty()
    add_input_file(data_dir, "crawls", [_make_crawl("late")])
    manifest = JOBS["archive_by_upload_date"](spark, data_dir, out_dir).collect()
    assert sorted((row.crawl_id, row.record_count) for row in manifest) == [
        ("a", 1),
        ("late", 1),
    ]


def test_small_increment_reads_only_matching_row_groups(spark, out_dir):
    def make_posts(*bounds: int):
        return spark.range(*bounds).selectExpr(
            "'tiktok' AS platform", "md5(string(id)) AS post_id", "id % 20 AS day"
        )

    table = Table(spark, out_dir, Layout({"day": "day"}, looked_up_by=("post_id",)))
    table.append(make_posts(60_000))
    # Ten of these 300 posts already exist, all in one of the twenty day partitions.
    existing_keys_df = find_stored_keys(make_posts(59_800, 65_800, 20), table.read())
    assert_same_rows(
        existing_keys_df, collect_rows(make_posts(59_800, 60_000, 20).drop("day"))
    )
    assert max(collect_plan_metrics(existing_keys_df, "numOutputRows")) <= 9_000


@pytest.mark.parametrize(
    "wanted, skips",
    [
        ("'b', 'b', NULL, 'absent'", True),
        (
            r"""'', ' a', 'it\'s', 'back\\slash', concat('$', '{name}'), concat('nul', chr(0)), 'é😀'""",
            True,
        ),
        ("string(NULL)", True),
        ("'b', repeat('long', 100)", False),
        ("'b', string(X'FF')", False),
        ("'b', '1', '2', '3', '4', '5', '6', '7', '8'", False),
    ],
)
def test_key_filter_pushdown_keeps_all_matching_rows(
    spark, out_dir, monkeypatch, wanted, skips
):
    monkeypatch.setattr(joins, "MAX_PUSHED_VALUES", 8)
    keys_df = spark.sql(f"SELECT explode(array({wanted})) AS key")
    stored_df = keys_df.filter("key <> 'absent'").distinct()
    stored_df.union(spark.sql("SELECT 'other'")).write.parquet(out_dir)
    filtered_df = joins.push_down_key_filter(
        spark.read.parquet(out_dir), keys_df, "key"
    )
    assert filtered_df.count() == stored_df.count() + (not skips)


def test_example_records_are_fetched_without_full_scan(spark, out_dir):
    spark.range(0, 50_000, numPartitions=2).selectExpr(
        "id AS row_id", "string(id) AS payload"
    ).write.options(**{"parquet.page.row.count.limit": "1000"}).parquet(out_dir)
    paths_df = spark.sql(
        "VALUES (7L, 49990L), (7L, 7L), (NULL, NULL) AS paths(first_row, last_row)"
    )
    examples_df = get_example_records(paths_df, spark.read.parquet(out_dir))
    assert sorted(row.payload for row in examples_df.collect()) == ["49990", "7"]
    assert max(collect_plan_metrics(examples_df, "numOutputRows")) <= 2_000


def test_keyed_table_lookup_prunes_buckets(spark, out_dir):
    table = KeyedTable(spark, out_dir, ["key"], buckets=16)
    table.upsert(spark.range(20_000).selectExpr("nullif(id, 0) AS key", "id AS value"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = table.read_keys(
            spark.sql("SELECT explode(array(5, 5, NULL, -1)) AS key")
        )
        assert (
            sum(collect_plan_metrics(matched_df, "numFiles")) <= 3
            and sum(collect_plan_metrics(matched_df, "shuffleRecordsWritten")) < 20
        )
    assert_same_rows(matched_df, [{"key": None, "value": 0}, {"key": 5, "value": 5}])


def test_upsert_with_narrower_key_type_preserves_other_rows(spark, out_dir):
    table = KeyedTable(spark, out_dir, ["key"], buckets=16)
    table.upsert(spark.range(200).selectExpr("id AS key", "'old' AS value"))
    table.upsert(spark.range(3).selectExpr("int(id) AS key", "'new' AS value"))
    assert_same_rows(
        table.read(),
        [{"key": key, "value": "new" if key < 3 else "old"} for key in range(200)],
    )


def test_small_report_batch_shuffles_only_matching_items(spark):
    tracked_df = spark.range(100_000).selectExpr(
        "string(id) AS media_id", "timestamp_seconds(id) AS last_status_update"
    )
    reports_df = spark.range(10).selectExpr(
        "string(id) AS media_id", "timestamp_seconds(4) AS updated_at"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        outdated_df = find_outdated_items(tracked_df, reports_df)
        assert sum(collect_plan_metrics(outdated_df, "shuffleRecordsWritten")) <= 50
    assert sorted(row.media_id for row in outdated_df.collect()) == ["0", "1", "2", "3"]


def test_undersized_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(joins, "FILTER_WORDS", 64)
    history_df = spark.range(10_000).selectExpr("int(id) AS key")
    candidates_df = spark.range(0, 10_000, 10).toDF("key")
    retained_keys = {
        row.key
        for row in joins.prefilter_with_bloom_filter(
            history_df, candidates_df, ["key"]
        ).collect()
    }
    assert retained_keys > set(range(0, 10_000, 10)) and len(retained_keys) < 5_000
