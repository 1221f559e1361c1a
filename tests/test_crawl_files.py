"""Tests that splitting a crawl file preserves each post verbatim, regardless of the other posts in the file."""

import json
import random

import pytest

from crawlweave.plans import ingest, intake
from crawlweave.plans.crawl_writer import CrawlWriter
from crawlweave.sources.raw_files import split_file
from tests import by_hand
from tests.odd_rows import make_crawl_event
from tests.support import (
    ago,
    make_envelope,
    read_json_lines,
    collect_rows,
    write_tables,
    written_rows,
)

# Synthetic posts that are valid JSON but exceed the limits of Spark's parser.
OVERSIZED_POSTS = [
    '{"id": "deep", "x": '
    + '[{"a": ' * 20_000
    + '[], "b": {}}, 1]'
    + "}]" * 19_999
    + "}",
    '{"id": "digits", "x": ' + "7" * 5000 + "}",
    '{"id": "long", "text": "' + "a" * 21_000_000 + '"}',
]
EXTREME_NUMBERS_POST = '{"id": "extreme", "x": 1e400, "y": 123456789012345678901234567890123456789012, "z": 0.10000000000000000001}'


def _write_single_file_input(data_dir, posts: list[str]) -> str:
    file = {
        "gcs_path": "f",
        "written_at": ago(hours=1),
        "content": '{"posts": [' + ",\n".join(posts) + "]}",
    }
    return write_tables(
        data_dir,
        raw_files=[file],
        push_envelopes=[make_envelope(1, make_crawl_event("f", "tiktok"))],
    )


@pytest.mark.parametrize("depth", [0, 20_000])
def test_corrupt_file_detection_matches_strict_parser(depth):
    # Fuzz a synthetic JSON value with random mutations.
    valid_json = json.dumps([{"a": [1, -2.5e3, None, {}], "b": 'x"é'}, [], "y"])
    rng = random.Random(3)
    for _ in range(3000 if not depth else 60):
        start = rng.randrange(1, len(valid_json) - 1)
        mutated = (
            valid_json[:start]
            + rng.choice(["", " ", *'[]{},:"\\0e', "NaN"])
            + valid_json[start + rng.randrange(2) :]
        )
        shallow, deep = (
            '{"in": ' * levels + mutated + "}" * levels
            for levels in (min(depth, 3), depth)
        )
        assert (split_file(deep)[0] == "invalid") == (
            type(by_hand.parse(shallow)) not in (list, dict)
        ), mutated


def test_unpack_preserves_payloads_verbatim(spark, tmp_path):
    posts = ['{"id": "first"}', *OVERSIZED_POSTS, EXTREME_NUMBERS_POST]
    actual = sorted(
        collect_rows(
            intake.unpack_raw_files(spark, _write_single_file_input(tmp_path, posts))
        ),
        key=lambda row: row["position"],
    )
    assert [(row["post_ref"], row["key_count"]) for row in actual] == [
        ("first", 1),
        ("deep", 2),
        ("digits", 2),
        ("long", 2),
        ("extreme", 4),
    ]
    assert all(row["payload"] == post for row, post in zip(actual, posts))


def test_jvm_and_python_parsers_agree_on_post_ref_and_key_count(spark, tmp_path):
    # Synthetic posts whose keys and IDs are duplicated, empty, of the wrong type or unusually spelled.
    posts = [
        "{}",
        '{"id": "a", "id": "b", "ID": "c", "x": null}',
        '{"post_id": "", "id": "a"}',
        '{"post_id": "p", "id": "a", "x": {"id": "b"}}',
        '{"post_id": "p", "post_id": null, "id": 7}',
        r'{"id": "half \ud83d whole 😀", "\ud800": 1, "\ud801": 2, "?": 3, "": 4}',
    ]
    expected = [
        (None, 0),
        ("b", 3),
        ("a", 2),
        ("p", 3),
        (None, 2),
        ("half ? whole 😀", 5),
    ]
    fallback_posts = [
        post.replace("{", '{"digits": ' + "7" * 5000 + ",", 1).replace(",}", "}")
        for post in posts
    ]
    indexed_posts = enumerate([*posts, *fallback_posts])
    files = [
        {"gcs_path": f"{index:02d}", "written_at": ago(), "content": f"[{text}]"}
        for index, text in indexed_posts
    ]
    actual_df = intake.unpack_raw_files(
        spark, write_tables(tmp_path, raw_files=files)
    ).orderBy("gcs_path")
    expected += [(post_ref, key_count + 1) for post_ref, key_count in expected]
    assert [(row.post_ref, row.key_count) for row in actual_df.collect()] == expected


def test_large_file_is_mapped_in_parallel_and_keeps_oversized_posts(
    spark, tmp_path, out_dir, monkeypatch
):
    input_file_counts = []
    original_map = CrawlWriter.map

    def spy_map(writer, records_df, *args):
        input_file_counts.append(len(records_df.inputFiles()))
        original_map(writer, records_df, *args)

    monkeypatch.setattr(CrawlWriter, "map", spy_map)
    posts = [
        json.dumps(
            {"id": str(index), "text": random.Random(index).randbytes(500).hex()}
        )
        for index in range(1000)
    ]
    (outcome,) = collect_rows(
        ingest.ingest_crawl_events(
            spark,
            _write_single_file_input(tmp_path / "in", [*OVERSIZED_POSTS, *posts]),
            out_dir,
        )
    )
    assert (outcome["outcome"], outcome["processed_posts"]) == (
        "completed",
        1003,
    ) and input_file_counts[0] > 1
    descriptions = {
        row["video_id"]: row["description"]
        for row in written_rows(f"{out_dir}/tiktok_posts")
    }
    assert len(descriptions) == len(read_json_lines(f"{out_dir}/archive")) == 1003
    assert {"deep", "digits"} < descriptions.keys() and descriptions["long"].startswith(
        "aaa"
    )
