"""Tests for the output and idempotency of the loading jobs."""

import json
from collections import Counter
from pathlib import Path
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest

from crawlweave.plans import archiving, intake, loading, reshaping, table_layouts
from crawlweave.platforms import PLATFORMS
from crawlweave.sinks import landed_archive
from crawlweave.sinks.table import Table
from crawlweave.sinks.warehouse import Warehouse
from tests import by_hand, odd_rows
from tests.support import (
    add_input_file,
    ago,
    assert_same_rows,
    read_json_lines,
    read_rows,
    collect_rows,
    sample_dir,
    written_rows,
)

LATER_RUN_TIME = ago(days=-1)


def _recency_key(crawl_date, row_id=0) -> tuple:
    return (crawl_date.timestamp() if crawl_date else float("-inf"), row_id)


def test_append_preserves_existing_rows_and_is_idempotent(spark, odd_dir, out_dir):
    appended = collect_rows(loading.append_new_posts(spark, odd_dir, out_dir))
    assert Counter(
        row["post_id"] for row in appended if row["platform"] == "tiktok"
    ) == {"square": 1, None: 2}
    logged_counts = {
        row["crawl_id"]: (row["appended"], row["skipped"])
        for row in written_rows(f"{out_dir}/append_log")
    }
    assert logged_counts["odd-facebook"] == (4, 5)

    assert (
        collect_rows(loading.append_new_posts(spark, odd_dir, out_dir, LATER_RUN_TIME))
        == []
    )
    for platform in PLATFORMS:
        existing_rows, table_rows = read_rows(odd_dir, platform.table), collect_rows(
            Table(spark, f"{out_dir}/{platform.table}").read()
        )
        assert len({row["row_id"] for row in table_rows}) == len(table_rows)
        assert_same_rows(
            [
                {name: row[name] for name in existing_rows[0]}
                for row in table_rows
                if not row["id"]
            ],
            existing_rows,
        )
        appended_row_ids = [
            row["row_id"] for row in appended if row["platform"] == platform.name
        ]
        assert sorted(row["raw_row_id"] for row in table_rows if row["id"]) == sorted(
            appended_row_ids
        )


def test_rerun_does_not_treat_skipped_records_as_crawl_without_ids(
    spark, tmp_path, out_dir
):
    records = [
        {"row_id": row_id, "crawl_id": "c", "payload": payload}
        for row_id, payload in enumerate(['{"id": "a"}', "{}"])
    ]
    # No platform tables exist yet, as on the initial load.
    data_dir = str(tmp_path / "in")
    add_input_file(data_dir, "raw_posts", records)
    add_input_file(data_dir, "crawls", [{"crawl_id": "c", "platform": "tiktok"}])
    add_input_file(
        data_dir, "field_mappings", read_rows(sample_dir(), "field_mappings")
    )
    runs = [
        collect_rows(loading.append_new_posts(spark, data_dir, out_dir, run_time))
        for run_time in (ago(days=0), LATER_RUN_TIME)
    ]
    assert [[row["post_id"] for row in appended] for appended in runs] == [["a"], []]


def test_upsert_keeps_latest_row_per_post(spark, data_dir, model, out_dir):
    def make_expected_row(platform, post_id, action, crawl, values):
        counts = dict(
            zip(
                ("likes", "comments", "views"),
                map(values.get, by_hand.COMMON_FIELDS[platform][2:]),
            )
        )
        context = {"crawl_id": crawl["crawl_id"], "crawl_date": crawl["crawl_date"]}
        return (
            {"platform": platform, "post_id": post_id, "merge_action": action}
            | context
            | counts
        )

    existing = {}
    for platform in PLATFORMS:
        for row in sorted(
            model.rows(platform.table),
            key=lambda row: _recency_key(row["crawl_date"], row["row_id"]),
        ):
            key = platform.name, row[platform.columns["post_id"]]
            existing[key] = make_expected_row(*key, "kept", row, row)
    merged = dict(existing)
    for post in sorted(
        model.posts,
        key=lambda post: _recency_key(post.crawl["crawl_date"], post.row_id),
    ):
        key = post.platform, post.post_id
        is_recent = key not in existing or _recency_key(
            post.crawl["crawl_date"]
        ) >= _recency_key(existing[key]["crawl_date"])
        if by_hand.squeeze(post.post_id) and is_recent:
            action = "updated" if key in existing else "inserted"
            merged[key] = make_expected_row(
                *key, action, post.crawl, model.mapped(post.platform, post.payload)
            )

    assert_same_rows(
        loading.upsert_current_posts(spark, data_dir, out_dir), list(merged.values())
    )
    expected_on_rerun = [
        row | {"merge_action": row["merge_action"].replace("inserted", "updated")}
        for row in merged.values()
    ]
    assert_same_rows(
        loading.upsert_current_posts(spark, data_dir, out_dir, LATER_RUN_TIME),
        expected_on_rerun,
    )


def _expected_nested_row(post: by_hand.Post) -> dict:
    get_field = post.payload.get
    likes = by_hand.to_int(get_field("likes"))
    reactions = [
        {
            "type": by_hand.get_string_at(item, "type", ""),
            "count": by_hand.to_int(item.get("reaction_count")),
        }
        for item in by_hand.filter_by_type(dict, get_field("count_reactions_type"))
    ]
    if likes and not sum(item["count"] for item in reactions):
        reactions.append({"type": "Like", "count": likes})
    attachments = [
        {
            key: by_hand.get_string_at(item, key, "")
            for key in ("id", "type", "url", "attachment_url")
        }
        for item in by_hand.filter_by_type(dict, get_field("attachments"))
    ]
    attachment_types = {item["type"].lower() for item in attachments}
    return {
        "row_id": post.row_id,
        "id": f"{post.post_id or ''}_{post.crawl['crawl_id']}",
        "engagement_metrics": {
            "likes": likes,
            "comments": by_hand.to_int(get_field("num_comments")),
            "shares": by_hand.to_int(get_field("num_shares")),
            "reactions": sum(item["count"] for item in reactions),
            "reactions_by_type": reactions,
        },
        "media_metadata": {
            "media_count": len(attachments),
            "has_video": "video" in attachment_types,
            "has_image": bool(attachment_types & {"photo", "image"}),
            "attachments": attachments,
        },
        "page_metadata": {
            "page_address": by_hand.PREPROCESSORS["extract_address_from_about"](
                get_field("about")
            ),
            "page_reviews_score": by_hand.to_float(get_field("page_reviews_score")),
            "page_reviewers_count": by_hand.to_int(get_field("page_reviewers_amount")),
        },
    }


def test_nested_posts_match_reference_model(spark, data_dir, model):
    assert_same_rows(
        reshaping.load_nested_posts(spark, data_dir),
        [_expected_nested_row(post) for post in model.posts_of("facebook")],
    )


@pytest.mark.parametrize(
    ("job", "time_column", "cluster_by"),
    [
        (
            reshaping.conform_stored_posts,
            "posted_at",
            ("platform", "competitor", "brand"),
        ),
        (
            reshaping.load_media_files,
            "created_date",
            ("media_type", "processing_status"),
        ),
    ],
)
def test_tables_are_partitioned_by_day_and_clustered(
    spark, odd_dir, out_dir, job, time_column, cluster_by
):
    job(spark, odd_dir, out_dir)
    files = list(Path(out_dir).glob("*/load=*/*/part-*"))
    assert files
    for path in files:
        rows = pq.ParquetFile(path).read().to_pylist()
        assert {f"partition_day={row[time_column].date()}" for row in rows} == {
            path.parent.name
        }
        cluster_keys = [[row[name] for name in cluster_by] for row in rows]
        assert cluster_keys == sorted(cluster_keys)


def test_every_record_is_accepted_or_quarantined(spark, odd_dir, out_dir):
    quarantined = collect_rows(intake.quarantine_raw_posts(spark, odd_dir, out_dir))
    valid_row_ids = [
        row["row_id"]
        for path in Path(out_dir).glob("**/state=kept/*/part-*")
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    assert sorted(valid_row_ids) == [
        post.row_id for post in by_hand.ReferenceModel(Path(odd_dir)).posts
    ]
    assert len(valid_row_ids) + len(quarantined) == len(odd_rows.TABLES["raw_posts"])
    counts = {
        row["crawl_id"]: (row["kept"], row["dropped"])
        for row in written_rows(f"{out_dir}/screening_counts")
    }
    assert (counts["odd-broken"], counts["odd-misfiled"]) == (
        (0, len(odd_rows.MALFORMED_PAYLOADS)),
        (2, 0),
    )


def test_rejected_deliveries_are_quarantined_with_their_body(spark, odd_dir, out_dir):
    decoded = collect_rows(intake.decode_push_envelopes(spark, odd_dir, out_dir))
    bodies = {
        row["delivery_id"]: row["body"] for row in odd_rows.TABLES["push_envelopes"]
    }
    expected = {
        row["delivery_id"]: (row["reject_reason"], bodies[row["delivery_id"]])
        for row in decoded
        if row["reject_reason"]
    }
    quarantined = written_rows(f"{out_dir}/rejected_deliveries")
    assert {
        row["delivery_id"]: (row["reject_reason"], row["body"]) for row in quarantined
    } == expected


def test_archive_preserves_special_characters_and_recovers_from_interrupted_run(
    spark, odd_dir, out_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(landed_archive, "manifest", lambda *_: 1 / 0)
        archiving.archive_by_upload_date(spark, odd_dir, out_dir)
    manifest = collect_rows(
        archiving.archive_by_upload_date(
            spark, odd_dir, out_dir, LATER_RUN_TIME, audit=True
        )
    )

    posts = by_hand.ReferenceModel(Path(odd_dir)).posts
    assert sorted(line["row_id"] for line in read_json_lines(f"{out_dir}/archive")) == [
        post.row_id for post in posts
    ]
    assert sum(row["record_count"] for row in manifest) == len(posts)
    (path,) = Path(out_dir).glob(
        "archive/load=*/platform=facebook/*/*/*/year=2025/month=06/day=01/part-*"
    )
    assert [unquote(segment) for segment in path.parts[-7:-4]] == [
        "competitor=A/b=c %41 é",
        "brand=unknown",
        "category=unknown",
    ]
    assert (
        "ΟΔΟΣ" in path.read_text("utf-8")
        and json.loads(path.read_bytes())["brand"] == ""
    )


def test_backup_restores_every_column(spark, odd_dir, out_dir):
    archiving.replay_archive(spark, odd_dir, out_dir)
    for platform in PLATFORMS:
        assert_same_rows(
            written_rows(f"{out_dir}/restored/{platform.table}"),
            read_rows(odd_dir, platform.table),
        )


def test_recreating_table_truncates_it(spark, odd_dir, out_dir):
    table_layouts.create_platform_tables(spark, odd_dir, out_dir)
    table = Warehouse(spark, out_dir).table("youtube_videos")
    schema, layout = table.describe()
    assert (layout.partition_by, layout.cluster_by) == (
        {"partition_day": "to_date(published_at)"},
        ("competitor", "brand", "channel_name"),
    )
    assert not schema["video_id"].nullable and schema["description"].nullable

    table.append(spark.sql("SELECT 'x' AS video_id"), "by-hand")
    table_layouts.create_platform_tables(spark, odd_dir, out_dir)
    assert table.read().count() == 0


def test_layout_diff_reports_missing_extra_and_type_mismatched_columns(
    spark, data_dir, model
):
    type_names = {
        "string": "STRING",
        "int64": "INT64",
        "bool": "BOOL",
        "timestamp": "TIMESTAMP",
        "date32": "DATE",
        "list": "ARRAY<STRING>",
    }
    core_types = dict.fromkeys(
        "id crawl_id snapshot_id platform competitor brand category schema_version processing_version".split(),
        "STRING",
    )
    core_types |= {"crawl_date": "TIMESTAMP", "processed_date": "TIMESTAMP"}
    expected = []
    for platform in PLATFORMS:
        fields = [
            row
            for row in model.rows("field_mappings")
            if (row["platform"], row["schema_version"]) == (platform.name, "1.0.0")
        ]
        expected_types = core_types | {
            row["target_field"]: row["target_type"] for row in fields
        }
        schema = pq.read_table(f"{data_dir}/{platform.table}.parquet").schema
        actual_types = {
            column.name: next(
                name
                for prefix, name in type_names.items()
                if str(column.type).startswith(prefix)
            )
            for column in schema
        }
        differences = dict.fromkeys(
            expected_types.keys() - actual_types.keys(), "missing"
        ) | dict.fromkeys(actual_types.keys() - expected_types.keys(), "extra")
        differences |= {
            name: "type"
            for name in expected_types.keys() & actual_types.keys()
            if expected_types[name] != actual_types[name]
        }
        columns = (
            "platform",
            "column_name",
            "difference",
            "expected_type",
            "actual_type",
        )
        expected += [
            dict(
                zip(
                    columns,
                    (
                        platform.name,
                        name,
                        difference,
                        expected_types.get(name),
                        actual_types.get(name),
                    ),
                )
            )
            for name, difference in differences.items()
        ]
    assert_same_rows(table_layouts.diff_table_layouts(spark, data_dir), expected)
