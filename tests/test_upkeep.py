"""Tests for all-or-nothing crawl loading and table maintenance (purge and migration)."""

import json
from collections import Counter, defaultdict
from datetime import date, datetime, timezone

import pytest
import regex

from crawlweave import session
from crawlweave.plans import handover, strict_loading, upkeep
from crawlweave.platforms import PLATFORMS
from crawlweave.sinks.archive import Archive
from crawlweave.sinks.table import NULL_PARTITION, Layout, Table
from crawlweave.sinks.warehouse import Warehouse
from tests import by_hand
from tests.support import (
    CONFIGURATION_TABLES,
    add_input_file,
    assert_same_rows,
    read_json_lines,
    read_published_messages,
    collect_rows,
    write_tables,
    written_rows,
)


def test_crawl_with_rejected_post_is_archived_but_not_loaded(
    spark, data_dir, model, out_dir
):
    crawls = defaultdict(list)
    for post in model.posts:
        values = model.mapped(post.platform, post.payload) | {
            "competitor": post.crawl["competitor"]
        }
        required = [
            "competitor",
            *(
                name
                for name, field in model.fields(post.platform).items()
                if field["is_required"]
            ),
        ]
        null_fields = {name for name in required if values[name] is None}
        crawls[post.crawl["crawl_id"], post.platform].append(
            (null_fields, by_hand.count_links(post.platform, post.payload))
        )
    expected = []
    for (crawl_id, platform), posts in crawls.items():
        null_fields, link_counts = zip(*posts)
        failed = any(null_fields)
        expected.append(
            {
                "crawl_id": crawl_id,
                "platform": platform,
                "outcome": "failed" if failed else "completed",
                "failed_step": "table_load" if failed else None,
                "posts": len(posts),
                "refused_posts": sum(map(bool, null_fields)),
                "null_fields": sorted(set().union(*null_fields)),
                "archived_posts": len(posts),
                "loaded_posts": 0 if failed else len(posts),
                "requested_links": 0 if failed else sum(link_counts),
                "logged_failures": int(failed),
            }
        )
    assert_same_rows(
        strict_loading.load_crawls_all_or_nothing(spark, data_dir, out_dir), expected
    )
    status_counts = Counter(
        message["data"]["status"]
        for message in read_published_messages(out_dir, "lifecycle")
    )
    assert (
        status_counts == Counter(row["outcome"] for row in expected)
        and len(status_counts) == 2
    )


@pytest.mark.parametrize(
    ("step", "owner", "name", "held"),
    [
        ("archive_write", Archive, "append", (0, 1, 1)),
        ("table_load", Table, "next_row_id", (1, 0, 0)),
        ("media_batch", handover, "publish_batches", (1, 1, 0)),
    ],
)
def test_write_failure_is_isolated_to_its_step_and_recovers_on_rerun(
    spark, tmp_path, out_dir, monkeypatch, step, owner, name, held
):
    data_dir = write_tables(
        tmp_path / "in",
        crawls=[{"crawl_id": "c", "platform": "tiktok", "competitor": ""}],
        raw_posts=[
            {
                "row_id": 1,
                "crawl_id": "c",
                "payload": json.dumps({"id": "a", "webVideoUrl": "https://video"}),
            }
        ],
    )

    def run_load() -> tuple:
        (row,) = strict_loading.load_crawls_all_or_nothing(
            spark, data_dir, out_dir, retry_pause=0
        ).collect()
        return (
            row.failed_step,
            row.archived_posts,
            row.loaded_posts,
            row.requested_links,
            row.logged_failures,
        )

    with monkeypatch.context() as patch:
        patch.setattr(owner, name, lambda *_: 1 / 0)
        assert run_load() == (None if step == "media_batch" else step, *held, 1)
    assert run_load() == (None, 1, 1, 1, 1)
    assert len(read_json_lines(f"{out_dir}/archive")) == 1
    entries = written_rows(f"{out_dir}/processing_log")
    assert sorted(
        entry["success"] for entry in entries if entry["event_type"] == step
    ) == [False, True]


def test_late_arriving_rejected_post_fails_crawl_without_rolling_back_earlier_load(
    spark, tmp_path, out_dir
):
    def make_raw_post(row_id: int, **fields: str) -> dict:
        return {
            "row_id": row_id,
            "crawl_id": "c",
            "payload": json.dumps({"webVideoUrl": "https://video"} | fields),
        }

    crawls = [{"crawl_id": "c", "platform": "tiktok", "competitor": "acme"}]
    data_dir = write_tables(
        tmp_path / "in", crawls=crawls, raw_posts=[make_raw_post(1, id="a")]
    )
    strict_loading.load_crawls_all_or_nothing(spark, data_dir, out_dir)
    add_input_file(data_dir, "raw_posts", [make_raw_post(2, id="b"), make_raw_post(3)])
    (row,) = strict_loading.load_crawls_all_or_nothing(
        spark, data_dir, out_dir
    ).collect()
    assert (row.outcome, row.archived_posts, row.loaded_posts, row.requested_links) == (
        "failed",
        3,
        1,
        1,
    )


def test_all_or_nothing_load_does_not_stage_payload_column(
    spark, tmp_path, out_dir, monkeypatch
):
    posts = {
        "accepted": {"id": "a", "webVideoUrl": "https://video"},
        "refused": {"webVideoUrl": "https://video"},
    }
    data_dir = write_tables(
        tmp_path / "in",
        crawls=[
            {"crawl_id": crawl_id, "platform": "tiktok", "competitor": "acme"}
            for crawl_id in posts
        ],
        raw_posts=[
            {"row_id": row_id, "crawl_id": crawl_id, "payload": json.dumps(post)}
            for row_id, (crawl_id, post) in enumerate(posts.items())
        ],
    )
    original_write = session._through_parquet
    staged_columns = set()
    monkeypatch.setattr(
        session,
        "_through_parquet",
        lambda df, *args: staged_columns.update(df.columns)
        or original_write(df, *args),
    )
    results = strict_loading.load_crawls_all_or_nothing(
        spark, data_dir, out_dir
    ).collect()
    assert {row.crawl_id: row.loaded_posts for row in results} == {
        "accepted": 1,
        "refused": 0,
    }
    assert "video_id" in staged_columns and "payload" not in staged_columns


def test_purge_deduplicates_rows_with_null_crawl_id_and_logs_superseded_load(
    spark, tmp_path, model, out_dir
):
    data_dir = write_tables(tmp_path / "in")
    table = Warehouse(spark, out_dir).table("tiktok_posts")
    add_input_file(
        tmp_path,
        "tiktok_posts",
        [model.rows("tiktok_posts")[0] | {"row_id": row_id} for row_id in (1, 2)],
    )
    duplicates_df = spark.read.parquet(f"{tmp_path}/tiktok_posts.parquet")
    table.append(
        duplicates_df.selectExpr("* EXCEPT (crawl_id)", "string(NULL) AS crawl_id"),
        "inline",
    )
    upkeep.purge_stored_tables(spark, data_dir, out_dir, retention_days=None)
    assert [row.row_id for row in table.read().collect()] == [2]
    (entry,) = written_rows(f"{out_dir}/purge_log")
    assert entry["superseded_folders"] == [
        f"{out_dir}/tiktok_posts/load=00000001.append.inline"
    ]


def test_purge_retains_exactly_the_kept_rows_and_is_idempotent(
    spark, data_dir, model, out_dir
):
    actions = collect_rows(upkeep.purge_stored_tables(spark, data_dir, out_dir))
    kept_keys = {
        (row["platform"], row["row_id"]) for row in actions if row["action"] == "kept"
    }
    assert Counter(
        row["action"]
        for row in collect_rows(upkeep.purge_stored_tables(spark, data_dir, out_dir))
    ) == {"kept": len(kept_keys)}
    for platform in PLATFORMS:
        table = Warehouse(spark, out_dir).table(platform.table)
        assert len(table.loads()) == 1
        assert_same_rows(
            table.read(),
            [
                row
                for row in model.rows(platform.table)
                if (platform.name, row["row_id"]) in kept_keys
            ],
        )
    logged_counts = {
        (row["platform"], row["reason"]): row["removed_rows"]
        for row in written_rows(f"{out_dir}/purge_log")
    }
    assert logged_counts == Counter(
        (row["platform"], row["action"]) for row in actions if row["action"] != "kept"
    )


def test_purge_rewrites_only_affected_partitions(spark, tmp_path, model, out_dir):
    def make_post(
        row_id: int, day: int, crawl_id: str = "c", partition_day: int | None = None
    ) -> dict:
        posted_at = datetime(2025, 6, partition_day or day, tzinfo=timezone.utc)
        ids = {"row_id": row_id, "video_id": str(row_id), "crawl_id": crawl_id}
        return (
            model.rows("tiktok_posts")[0]
            | ids
            | {"grouped_date": date(2025, 6, day), "date_posted": posted_at}
        )

    def get_row_locations() -> dict[int, tuple]:
        rows = (
            table.read_with_folders()
            .selectExpr("row_id", "int(left(load, 8))", "day(partition_day)")
            .collect()
        )
        assert len(rows) == len({row[0] for row in rows})
        return {row_id: tuple(location) for row_id, *location in rows}

    data_dir = write_tables(tmp_path / "in")
    table = Warehouse(spark, out_dir).table(
        "tiktok_posts", Layout.by_day("date_posted")
    )
    loads = {
        "original": [
            make_post(1, 1),
            make_post(2, 2),
            make_post(3, 2, "test_a"),
            make_post(4, 3, "test_a"),
            make_post(5, 4),
            make_post(6, 6),
        ]
        + [make_post(20, 1), make_post(21, 1, "test_a")],
        "second": [make_post(7, 4), make_post(8, 6, partition_day=5), make_post(9, 7)],
    }
    # Rows with row_id >= 20 get null dates, which puts them in the null partition.
    date_exprs = (
        f"if(row_id < 20, {name}, NULL) AS {name}"
        for name in ("date_posted", "grouped_date")
    )
    columns = ["* EXCEPT (date_posted, grouped_date)", *date_exprs]
    for name, rows in loads.items():
        add_input_file(tmp_path / name, "tiktok_posts", rows)
        table.append(
            spark.read.parquet(f"{tmp_path}/{name}/tiktok_posts.parquet").selectExpr(
                *columns
            ),
            name,
        )

    expected = {
        1: (1, 1),
        2: (3, 2),
        5: (3, 4),
        6: (3, 6),
        7: (3, 4),
        8: (3, 6),
        9: (2, 7),
        20: (3, None),
    }
    for _ in range(2):
        upkeep.purge_stored_tables(spark, data_dir, out_dir)
        assert get_row_locations() == expected and len(table.loads()) == 3
    (entry,) = written_rows(f"{out_dir}/purge_log")
    superseded = [
        folder.rpartition(".append.")[2].split("/partition_day=")
        for folder in entry["superseded_folders"]
    ]
    assert superseded == [
        *(["original", f"2025-06-0{day}"] for day in (2, 3, 4, 6)),
        ["original", NULL_PARTITION],
        *(["second", f"2025-06-0{day}"] for day in (4, 5)),
    ]

    upkeep.purge_stored_tables(spark, data_dir, out_dir, max_loads=2)
    assert get_row_locations() == {
        row_id: (4, day) for row_id, (_, day) in expected.items()
    }


def _expected_migrated_row(model: by_hand.ReferenceModel, platform, row: dict) -> dict:
    type_defaults = {"INT64": 0, "STRING": "", "ARRAY<STRING>": []}
    fields = model.fields(platform.name)
    filled_values = {
        name: row.get(name) or type_defaults.get(field["target_type"])
        for name, field in fields.items()
    }
    views_match = regex.fullmatch(
        "[0-9]{1,18}", (row.get("channel_total_views") or "").replace(",", "")
    )
    return (
        row
        | model.computed(platform.name, filled_values)
        | {
            "platform": platform.name,
            "id": f"{row[platform.columns['post_id']]}_{row['crawl_id']}",
        }
        | {"schema_version": "1.0.0", "contains_sponsored": row.get("is_sponsored")}
        | {"channel_total_views": views_match and int(views_match[0])}
    )


def test_migration_preserves_values_backfills_computed_fields_and_is_idempotent(
    spark, data_dir, model, out_dir
):
    migrated_df = upkeep.migrate_stored_tables(spark, data_dir, out_dir)
    full_rows = [
        _expected_migrated_row(model, platform, row)
        for platform in PLATFORMS
        for row in model.rows(platform.table)
    ]
    expected = [
        {name: row.get(name) for name in migrated_df.columns} for row in full_rows
    ]
    assert_same_rows(migrated_df, expected)
    report = {
        (row["column_name"], row["change"])
        for row in written_rows(f"{out_dir}/migration_report")
    }
    assert {entry for entry in report if entry[1] != "added"} == {
        ("contains_sponsored", "renamed"),
        ("channel_total_views", "retyped"),
    }
    assert ("sentiment_score", "added") in report
    for name in CONFIGURATION_TABLES:
        add_input_file(f"{out_dir}/migrated", name, model.rows(name))
    assert_same_rows(
        upkeep.migrate_stored_tables(spark, f"{out_dir}/migrated"), expected
    )
