"""Tests for field discovery against a pure-Python reference that flattens every payload."""

import json
from collections import defaultdict

import pytest

from crawlweave.operators.field_paths import profile_paths
from crawlweave.plans import field_coverage
from crawlweave.sources.raw_posts import read_routed_records
from tests import by_hand
from tests.support import assert_same_rows, read_json_lines, collect_rows, write_tables


@pytest.fixture(scope="module")
def sightings(model) -> dict[tuple[str, str], list[tuple[by_hand.Post, object]]]:
    occurrences = defaultdict(list)
    for post in model.posts:
        # A key containing a dot can flatten to the same path as nested keys; a populated value takes precedence.
        for path, value in dict(
            sorted(
                by_hand.flatten_json(post.payload),
                key=lambda pair: _is_populated(pair[1]),
            )
        ).items():
            occurrences[post.platform, path].append((post, value))
    return occurrences


def _is_populated(value) -> bool:
    return value not in (None, "", [])


def _populated_values(occurrences) -> list:
    return [value for _, value in occurrences if _is_populated(value)]


def _mapped_source_fields(model, platform) -> set[str]:
    return {field["source_field"] for field in model.fields(platform).values()}


def test_field_path_coverage(spark, data_dir, model, sightings):
    actual = collect_rows(field_coverage.field_path_coverage(spark, data_dir))
    for row in actual:
        samples, populated = row.pop("sample_values"), _populated_values(
            sightings[row["platform"], row["field_path"]]
        )
        assert bool(populated) <= len(samples) <= 3
        assert all(
            sample in populated or json.loads(sample) in populated for sample in samples
        )
    expected = [
        {
            "platform": platform,
            "field_path": path,
            "present_posts": len(occurrences),
            "filled_posts": len(_populated_values(occurrences)),
            "coverage_percent": 100
            * len(_populated_values(occurrences))
            / len(model.posts_of(platform)),
        }
        for (platform, path), occurrences in sightings.items()
    ]
    assert_same_rows(actual, expected)


def test_mapping_coverage(spark, data_dir, model, sightings):
    expected = []
    for platform in {platform for platform, _ in sightings}:
        available = {
            path for path_platform, path in sightings if path_platform == platform
        }
        mapped = _mapped_source_fields(model, platform)
        expected.append(
            {
                "platform": platform,
                "available_paths": len(available),
                "mapped_paths": len(mapped),
                "unmapped": sorted(available - mapped),
                "unseen": sorted(mapped - available),
                "coverage_percent": 100 * len(mapped) / len(available),
                "needed_for_90": len(available) * 9 // 10 - len(mapped),
            }
        )
    assert_same_rows(field_coverage.mapping_coverage(spark, data_dir), expected)


def test_field_drift_by_day(spark, data_dir, model, sightings):
    def get_crawl_dates(posts):
        return [
            post.crawl["crawl_date"].date()
            for post in posts
            if post.crawl["crawl_date"]
        ]

    expected = []
    for (platform, path), occurrences in sightings.items():
        field_dates = get_crawl_dates(post for post, _ in occurrences)
        platform_dates = get_crawl_dates(model.posts_of(platform))
        if field_dates and (min(field_dates), max(field_dates)) != (
            min(platform_dates),
            max(platform_dates),
        ):
            expected.append(
                {
                    "platform": platform,
                    "field_path": path,
                    "first_day": min(field_dates),
                    "last_day": max(field_dates),
                    "posts": len(field_dates),
                    "appeared": min(field_dates) > min(platform_dates),
                    "vanished": max(field_dates) < max(platform_dates),
                    "is_mapped": path in _mapped_source_fields(model, platform),
                }
            )
    assert_same_rows(field_coverage.field_drift_by_day(spark, data_dir), expected)


def _expected_suggestion(rank: int, path: str, populated: list) -> dict:
    first_value = populated[0] if populated else ""
    data_type = {
        bool: "BOOL",
        int: "INT64",
        float: "FLOAT64",
        str: "STRING",
        list: "ARRAY<STRING>",
    }[type(first_value)]
    if type(first_value) is list and type(first_value[0]) is dict:
        data_type = "ARRAY<STRUCT>"
    entity = next(
        (
            name
            for name in ("author", "video", "music")
            if path.startswith(f"{name}Meta.")
        ),
        None,
    )
    target_group = {None: "additional", "music": "video"}.get(entity, entity)
    return {
        "field_path": path,
        "suggestion_rank": rank,
        "filled_posts": len(populated),
        "suggested_type": data_type,
        "field_category": f"{entity}_metadata" if entity else "other",
        "target_field": f"{target_group}_metadata.{path.split('.')[-1]}",
        "preprocessing": {"INT64": "safe_int", "STRING": "clean_text"}.get(data_type),
        "default_value": {"INT64": "0", "BOOL": "false"}.get(data_type),
    }


def test_suggestions_are_ranked_and_written_as_mapping_entries(
    spark, data_dir, model, sightings, out_dir
):
    mapped = _mapped_source_fields(model, "tiktok")
    unmapped = {
        path: _populated_values(occurrences)
        for (platform, path), occurrences in sightings.items()
        if platform == "tiktok" and path not in mapped
    }
    top_paths = sorted(unmapped, key=lambda path: (-len(unmapped[path]), path))[:20]
    expected = [
        _expected_suggestion(rank, path, unmapped[path])
        for rank, path in enumerate(top_paths, start=1)
    ]
    assert_same_rows(
        field_coverage.suggest_field_mappings(spark, data_dir, out_dir), expected
    )
    entries = read_json_lines(f"{out_dir}/mapping_suggestions")
    assert sorted(entry["source_field"] for entry in entries) == sorted(top_paths)


def test_profile_paths_handles_deep_nesting_and_duplicate_paths(spark, tmp_path):
    nested = {"end": 1}
    for level in range(200):
        nested = {
            "leaf": level,
            "in": [nested, {"later": 1}] if level % 50 == 0 else nested,
        }
    payloads = [nested, {"a.b": "", "a": {"b": "[]", "c": None, "d": [], "e": {}}}]
    records = [
        {"row_id": row_id, "crawl_id": "c", "payload": json.dumps(post)}
        for row_id, post in enumerate(payloads)
    ]
    data_dir = write_tables(
        tmp_path, raw_posts=records, crawls=[{"crawl_id": "c", "platform": "tiktok"}]
    )
    actual = collect_rows(profile_paths(read_routed_records(spark, data_dir)))
    expected = {path: (1, 1) for path, _ in by_hand.flatten_json(nested)} | {
        "a.b": (1, 1),
        "a.c": (1, 0),
        "a.d": (1, 0),
    }
    assert {
        row["field_path"]: (row["present_posts"], row["filled_posts"]) for row in actual
    } == expected
