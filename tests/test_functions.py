"""Unit tests for row-level functions using hand-picked inputs."""

import json
import random
from datetime import date, datetime, timezone

import pytest

from crawlweave.functions import json_values, lists, media, numbers, sql, text, times
from tests import by_hand
from tests.support import frame, collect_rows


def _utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def _with_json_input(function):
    return lambda value: sql.let("given", json_values.parse(value), function("given"))


CASES = {
    "clean_text": (
        text.clean_text,
        {
            None: "",
            " a \tb\n": "a b",
            "a \U0001f600 b": "a  b",
            "é 5€ [ok]!": "e 5 [ok]!",
            "a​b\x1fc": "abc",
        },
    ),
    "strip": (text.strip, {"　a  b\u0085": "a  b", " ": "", None: None}),
    "truncate": (
        lambda value: text.truncate(value, 2),
        {"ab": "ab", "\U00020000bc": "\U00020000b...", None: None},
    ),
    "tokens": (text.tokens, {"Ünd 2x it's": ["ünd", "x", "it", "s"], None: []}),
    "trigrams": (
        text.letter_trigrams,
        {"Ab, \U00020000!": [" ab", "ab ", "b \U00020000", " \U00020000 "], "1": []},
    ),
    "timestamp": (
        times.timestamp,
        {
            "2025-06-01": _utc(2025, 6, 1),
            "2025-06-01T10:20Z": _utc(2025, 6, 1, 10, 20),
            "2025-06-01T23:00:00.25-05:00": _utc(2025, 6, 2, 4, 0, 0, 250_000),
            "2025-06-01T10Z": _utc(2025, 6, 1, 10),
            "2025-06-01T10+07:00": _utc(2025, 6, 1, 3),
            "20250601T101500Z": _utc(2025, 6, 1, 10, 15),
            "20250601T1015-0130": _utc(2025, 6, 1, 11, 45),
            "2025-06-01T10:15:00,5Z": _utc(2025, 6, 1, 10, 15, 0, 500_000),
            "20251301T10": None,
            "86400": _utc(1970, 1, 2),
            "2025-02-30T00:00:00Z": None,
            "2025-06": None,
            "2025-06-01\n": None,
            "9" * 30: None,
            "now": None,
        },
    ),
    "upload_date": (
        times.upload_date,
        {
            "2024-02-29T23:59:00-05:00": date(2024, 2, 29),
            "2024-02-29 at noon": date(2024, 2, 29),
            "2024-02-29 UTC": None,
            "2025-02-29": None,
            "2024-2-9": None,
            "0000-01-01": None,
        },
    ),
    "duration_seconds": (
        times.duration_seconds,
        {
            "PT4M13S": 253,
            "PT1H": 3600,
            "4:13": 253,
            "1:23:45": 5025,
            "45": 0,
            "PT1.5S": 0,
            "1:2:3:4": 0,
            f"{'9' * 30}:00": 0,
            None: 0,
        },
    ),
    "clock_seconds": (
        lambda value: times.clock_seconds(value, bare_seconds=True),
        {"45": 45.0, "0:59": 59.0, "PT1M": None},
    ),
    "safe_int": (
        _with_json_input(numbers.safe_int),
        {
            "12.7": 12,
            "-12.7": -12,
            '" -3 "': -3,
            '"12.5"': 0,
            "true": 1,
            "[1]": 0,
            "1e3": 1000,
            str(2**63 - 1): 2**63 - 1,
            str(2**63): 0,
        },
    ),
    "safe_float": (
        _with_json_input(numbers.safe_float),
        {"4": 4.0, '".5"': 0.5, '"NaN"': 0.0, '"1d"': 0.0, "true": 0.0, None: 0.0},
    ),
    "total": (
        lambda value: numbers.total(f"bigint({value})", "1", "NULL"),
        {"2": 3, None: 1, str(2**63 - 1): None},
    ),
    "kind": (
        _with_json_input(json_values.kind),
        {
            None: "absent",
            "null": "null",
            "false": "boolean",
            "1.5": "number",
            '"1"': "string",
            "[]": "array",
            "{}": "object",
        },
    ),
    "is_json": (
        lambda content: f"{json_values.parse(content)} IS NOT NULL",
        {
            ' {"a": 1, "a": 2}\n': True,
            "null": True,
            "[1,]": False,
            "NaN": False,
            "01": False,
            '"\t"': False,
            "1 2": False,
            '1,"b":2': False,
        },
    ),
    "texts": (
        _with_json_input(json_values.texts),
        {'["a", 1, null, {"b": "é"}]': ["a", "1", "null", '{"b":"é"}'], '"a"': None},
    ),
    "normalize_hashtags": (
        _with_json_input(lists.normalize_hashtags),
        {'["##A ", " #b", "#", 1]': ["a", "#b"], "{}": []},
    ),
    "video_megabytes": (
        _with_json_input(media.video_megabytes),
        {"0": 0.0, '" 2.5"': 2.5, '"1:05"': 65.0, '"PT2M"': 30.0, "true": 30.0},
    ),
    "file_extension": (
        lambda value: media.file_extension(value, "'video'"),
        {"a.png?b.JPEG": ".jpg", "a.webp": ".webp", "stream": ".mp4"},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_function(spark, name):
    function, expected = CASES[name]
    actual_df = frame(spark, [{"value": value} for value in expected]).selectExpr(
        "value", f"{function('value')} AS result"
    )
    assert {row["value"]: row["result"] for row in collect_rows(actual_df)} == expected


def test_json_validation_matches_strict_parser(spark):
    # Fuzz a synthetic JSON document with truncations and a few thousand random mutations.
    valid_json = json.dumps(
        {
            "read": {"list": [1, -2.5e3, None], "text": 'a"é'},
            "skipped": [{"flag": True}, "x"],
            "last": "z",
        }
    )
    rng = random.Random(11)
    mutations = {valid_json[offset:] for offset in range(len(valid_json))} | {
        valid_json[:offset] for offset in range(len(valid_json))
    }
    for _ in range(3000):
        start = rng.randrange(len(valid_json) + 1)
        mutations.add(
            valid_json[:start]
            + rng.choice(["", *"{}[],:\"\\ 0.e-\t'/"])
            + valid_json[start + rng.choice([0, 1, 1, 5]) :]
        )
    actual_df = frame(spark, [{"text": text} for text in mutations]).selectExpr(
        "text",
        f"{json_values.parse('text')} IS NOT NULL AS is_json",
        f"{json_values.parse('text', json_values.object_schema(['read', 'last']))} IS NOT NULL AS is_object",
    )
    for row in collect_rows(actual_df):
        parsed = by_hand.parse(row["text"])
        assert (row["is_json"], row["is_object"]) == (
            parsed is not by_hand.MISSING,
            type(parsed) is dict,
        ), row["text"]


def test_literals_and_identifiers_escape_special_characters(spark):
    special_strings = [
        "it's",
        "back\\slash\\",
        "\\u0041 \\% \\_",
        "${system:user.name}",
        "$\\{x}",
        "new\nline",
        "`tick`",
        "\U0001f600",
    ]
    actual_df = spark.range(1).select(
        *sql.to_aliased_columns(
            {
                f"`{index}. column": sql.literal(value)
                for index, value in enumerate(special_strings)
            }
        )
    )
    assert (
        list(actual_df.first()) == special_strings
        and actual_df.columns[0] == "`0. column"
    )


def test_json_keys_are_case_sensitive(spark):
    document = json_values.parse(
        sql.literal(json.dumps({"url": "a", "URL": "b"})),
        json_values.object_schema(["url", "URL"]),
    )
    actual_df = spark.sql(f"SELECT {document} AS post").selectExpr(
        json_values.text("post.url"), json_values.text("post.URL")
    )
    assert tuple(actual_df.first()) == ("a", "b")
