"""Tests that jobs handle valid JSON exceeding Spark's parser limits, and that ordinary JSON is parsed on the JVM."""

import json
import random
from decimal import Decimal

import pytest

from crawlweave.functions import json_values
from crawlweave.plans import field_coverage, ingest, intake, media, reshaping, trends
from crawlweave.sources import json_documents, raw_files, variants
from crawlweave.sources.json_documents import with_parsed_json
from crawlweave.sources.json_spans import values_by_path
from tests import by_hand
from tests.odd_rows import TIKTOK_PAYLOADS, make_crawl_event
from tests.support import (
    ago,
    make_envelope,
    frame,
    read_rows,
    collect_rows,
    sample_dir,
    write_tables,
    written_rows,
)

# Synthetic values, each of which makes Spark's parser reject the enclosing document.
DEEPLY_NESTED_ARRAY = "[" * 1100 + '"]"' + "]" * 1100
LONG_NUMBER = "7" * 1100
LONG_KEY = '"' + "k" * 60_000 + '"'

ATTACHMENTS = f'[{{"media_type":{DEEPLY_NESTED_ARRAY},"type":"video","video_length":{LONG_NUMBER},"video_url":"http://v"}},1e400]'
POSTS = [
    '{"post_id": "plain", "likes": 1}',
    f'{{"post_id": "deep", "likes": 2, "unmapped": {DEEPLY_NESTED_ARRAY}}}',
    f'{{"post_id": "digits", "likes": {LONG_NUMBER}}}',
    f'{{"post_id": "key", {LONG_KEY}: 0, "likes": 4.{LONG_NUMBER}}}',
    f'{{"post_id": "attached", "likes": "5", "attachments": {ATTACHMENTS}}}',
]
EXPECTED_LIKES = {"plain": 1, "deep": 2, "digits": 0, "key": 4, "attached": 5}


def _generate_json_value(rng: random.Random, depth: int = 3) -> str:
    scalars = [
        "null",
        "true",
        "false",
        "0",
        "-0.0",
        "1.50",
        "-12e2",
        "1E-3",
        str(2**63),
        str(-(2**63)),
        "9" * 37,
    ]
    scalars += [
        "0." + "1" * 38,
        "1." + "1" * 38,
        '""',
        r'"é😀\n\"\ud83d"',
        json.dumps("[" * 70),
    ]
    kind = rng.choice("sao") if depth else "s"
    if kind == "s":
        return rng.choice(scalars)
    members = [
        _generate_json_value(rng, depth - 1)
        for _ in range(rng.choice([0, 1, 2, 3, 40 if depth == 1 else 2]))
    ]
    if kind == "a":
        return f"[{', '.join(members)}]"
    keys = rng.sample(
        ["", "a", "A", "é", "😀", "Ａ", "a.b", *map(str, range(40))], len(members)
    )
    return (
        "{"
        + ", ".join(f'"{key}" : {member}' for key, member in zip(keys, members))
        + "}"
    )


@pytest.fixture(scope="module")
def extreme_dir(tmp_path_factory) -> str:
    payloads = [*POSTS, DEEPLY_NESTED_ARRAY, POSTS[1][:-1], POSTS[1] + "x"]
    inline_event = (
        f'{{"crawl_id": "c", "posts": [{DEEPLY_NESTED_ARRAY}, {", ".join(POSTS)}]}}'
    )
    crawl_event = (
        json.dumps(make_crawl_event("f", "facebook"))[:-1]
        + f', "trace": {DEEPLY_NESTED_ARRAY}}}'
    )
    stored_post = read_rows(sample_dir(), "facebook_posts")[0]
    reactions = f'[{{"type": "Like", "reaction_count": 3, "x": {DEEPLY_NESTED_ARRAY}}}]'
    return write_tables(
        tmp_path_factory.mktemp("extreme"),
        crawls=[{"crawl_id": "c", "platform": "facebook", "competitor": "acme"}],
        raw_posts=[
            {"row_id": row_id, "crawl_id": "c", "payload": text}
            for row_id, text in enumerate(payloads)
        ],
        push_envelopes=[
            make_envelope(1, inline_event.encode()),
            make_envelope(2, crawl_event.encode()),
        ],
        facebook_posts=[
            stored_post | {"attachments": ATTACHMENTS, "reactions_by_type": reactions}
        ],
    )


def test_python_fallback_matches_jvm_parser(spark, monkeypatch):
    rng = random.Random(2)
    texts = [_generate_json_value(rng) for _ in range(400)] + [
        '{"a": 1, "a": [2]}',
        "[1,]",
        "01",
        "NaN",
        "{} {}",
        '"\t"',
        "",
    ]
    df = frame(spark, [{"text": text} for text in texts])
    jvm_df = df.selectExpr("text", f"{json_values.parse('text')} AS parsed")
    monkeypatch.setattr(json_values, "parse", lambda *_: "NULL::variant")
    select_exprs = (
        "text",
        "to_json(parsed) AS json",
        "schema_of_variant(parsed) AS type",
        "to_json(parsed:['😀']) AS one",
    )
    python_df = with_parsed_json(df, "parsed", "text")
    assert collect_rows(python_df.selectExpr(*select_exprs)) == collect_rows(
        jvm_df.selectExpr(*select_exprs)
    )


def test_oversized_variant_field_becomes_null_and_other_fields_are_preserved(
    monkeypatch,
):
    monkeypatch.setattr(variants, "MAX_BYTES", 100)
    oversized_json = json.dumps({"id": "a", "text": "x" * 200})
    assert variants.to_variant(oversized_json, None, "") == variants.to_variant(
        '{"id": "a", "text": null}', None, ""
    )


def test_ordinary_files_events_and_posts_do_not_use_python_fallback(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(json_documents, "to_variant", lambda *_: 1 / 0)
    monkeypatch.setattr(raw_files, "split_file", lambda *_: 1 / 0)
    contents = {
        "list": TIKTOK_PAYLOADS,
        "wrapped": {"data": [5, *TIKTOK_PAYLOADS]},
        "one": {"id": "a"},
        "none": 1e-5,
    }
    files = [
        {"gcs_path": path, "written_at": ago(), "content": json.dumps(value)}
        for path, value in contents.items()
    ]
    deliveries = [
        make_envelope(delivery_id, make_crawl_event(path, "tiktok"))
        for delivery_id, path in enumerate(contents)
    ]
    outcomes_df = ingest.ingest_crawl_events(
        spark, write_tables(tmp_path, raw_files=files, push_envelopes=deliveries)
    )
    assert [row.processed_posts for row in sorted(outcomes_df.collect())] == [
        3,
        3,
        1,
        0,
    ]


def test_inline_event_exceeding_parser_limits_loads_all_posts(
    spark, extreme_dir, out_dir
):
    loaded_rows = (
        ingest.ingest_inline_events(spark, extreme_dir, out_dir)
        .orderBy("position")
        .collect()
    )
    assert [(row.id, row.likes) for row in loaded_rows] == [
        (f"{post_id}_c", likes) for post_id, likes in EXPECTED_LIKES.items()
    ]
    assert ATTACHMENTS in [
        row["attachments"] for row in written_rows(f"{out_dir}/facebook_posts")
    ]


def test_event_exceeding_parser_limits_is_decoded(spark, extreme_dir):
    decoded = sorted(intake.decode_push_envelopes(spark, extreme_dir).collect())
    assert [(row.reject_reason, row.gcs_path) for row in decoded] == [
        ("no_event_data", None),
        (None, "f"),
    ]


def test_only_malformed_or_non_object_payloads_are_quarantined(spark, extreme_dir):
    reasons = {
        row.row_id: row.reason
        for row in intake.quarantine_raw_posts(spark, extreme_dir).collect()
    }
    assert reasons == {5: "not_object", 6: "invalid_json", 7: "invalid_json"}


def test_stored_json_columns_remain_valid(spark, extreme_dir):
    (repaired,) = (
        reshaping.repair_json_columns(spark, extreme_dir)
        .filter("column_name = 'attachments'")
        .collect()
    )
    assert (
        repaired.json_kind,
        repaired.element_count,
        repaired.json_value == ATTACHMENTS,
    ) == ("array", 2, True)
    assert [
        row.reactions
        for row in trends.facebook_reaction_mix(spark, extreme_dir).collect()
    ] == [3]


def test_platform_metadata_is_passed_through_unchanged(spark, tmp_path, out_dir):
    video = (
        '{"id": "y", "url": "http://y", "duration": 1e400, "title": -'
        + "1" * 42
        + ', "viewCount": 1.5}'
    )
    data_dir = write_tables(
        tmp_path / "in",
        crawls=[
            {"crawl_id": name, "platform": name, "competitor": "acme"}
            for name in ("facebook", "youtube")
        ],
        raw_posts=[
            {"row_id": 1, "crawl_id": "facebook", "payload": POSTS[-1]},
            {"row_id": 2, "crawl_id": "youtube", "payload": video},
        ],
    )
    sent_metadata = [
        row.platform_metadata
        for row in sorted(
            media.hand_over_media_items(spark, data_dir, out_dir).collect()
        )
    ]
    assert (
        sent_metadata[0]
        == f'{{"media_type":{DEEPLY_NESTED_ARRAY},"video_length":{LONG_NUMBER}}}'
    )
    expected = {
        "duration": Decimal("1e400"),
        "title": -int("1" * 42),
        "view_count": Decimal("1.5"),
    }
    assert json.loads(sent_metadata[1], parse_float=Decimal) == expected
    tracked_metadata = [
        row["media_metadata"]["platform_metadata"]
        for row in written_rows(f"{out_dir}/media_tracking")
    ]
    assert sorted(tracked_metadata) == sorted(sent_metadata)


def test_field_path_coverage_handles_arbitrary_nesting_depth(spark, tmp_path):
    payload = (
        '{"a":' * 1200
        + f'{{"list": [{{"n": {LONG_NUMBER}}}], "none": ""}}'
        + "}" * 1200
    )
    data_dir = write_tables(
        tmp_path,
        crawls=[{"crawl_id": "c", "platform": "tiktok"}],
        raw_posts=[{"row_id": 1, "crawl_id": "c", "payload": payload}],
    )
    paths = field_coverage.field_path_coverage(spark, data_dir).collect()
    assert {
        row.field_path.removeprefix("a." * 1200): row.sample_values for row in paths
    } == {
        "list": [f'[{{"n": {LONG_NUMBER}}}]'.replace(" ", "")],
        "list[0].n": [LONG_NUMBER],
        "none": [],
    }


def test_values_by_path_matches_recursive_traversal():
    def flatten(value: dict, prefix: str = "") -> list[tuple[str, object]]:
        path_values = []
        for key, member in value.items():
            path_values += (
                flatten(member, f"{prefix}{key}.")
                if type(member) is dict
                else [(prefix + key, member)]
            )
            if type(member) is list and member and type(member[0]) is dict:
                path_values += flatten(member[0], f"{prefix}{key}[0].")
        return path_values

    rng = random.Random(4)
    for text in (f'{{"top": {_generate_json_value(rng, 4)}}}' for _ in range(300)):
        actual = [
            (path, by_hand.parse(raw_json)) for path, raw_json in values_by_path(text)
        ]
        assert sorted(actual, key=repr) == sorted(
            flatten(by_hand.parse(text)), key=repr
        )
