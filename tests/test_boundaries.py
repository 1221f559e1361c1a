"""Boundary tests for each report, using small synthetic inputs and manually computed expected results."""

import json
from datetime import date

import pytest

from crawlweave.catalog import JOBS
from tests.odd_rows import make_crawl_event, make_tracking_row
from tests.support import ago, assert_same_rows, make_envelope, write_tables

SUNDAY = date(2025, 6, 1)
MONDAY = date(2025, 6, 2)
MONDAY_AFTER_NEXT = date(2025, 6, 16)
PREVIOUS_MONDAY = date(2025, 5, 26)

LEXICON = [
    {"word": word, "lang": lang, "is_stopword": polarity is None, "polarity": polarity}
    for word, lang, polarity in [
        ("the", "en", None),
        ("an", "en", None),
        ("an", "de", None),
        ("good", "en", 1.0),
        ("good", "de", 0.5),
        ("flat", "en", 0.0),
    ]
]


def _make_post_table(
    table: str, id_column: str, rows: tuple[dict, ...], **defaults: object
) -> dict:
    """Build a post table with row IDs starting at 0 and a unique post ID per row, unless the row overrides them."""
    defaults |= {
        "crawl_id": "c",
        "competitor": "acme",
        "processed_date": ago(days=1),
        "grouped_date": MONDAY,
    }
    return {
        table: [
            defaults | {"row_id": index, id_column: str(index)} | row
            for index, row in enumerate(rows)
        ]
    }


def facebook_table(*rows: dict) -> dict:
    return _make_post_table(
        "facebook_posts", "post_id", rows, post_url="u", date_posted=ago(days=9)
    )


def tiktok(*rows: dict) -> dict:
    return _make_post_table(
        "tiktok_posts", "video_id", rows, video_url="u", date_posted=ago(days=9)
    )


def youtube_table(*rows: dict) -> dict:
    required = {"video_url": "u", "title": "", "channel_id": "", "channel_name": ""}
    return _make_post_table(
        "youtube_videos", "video_id", rows, published_at=ago(days=9), **required
    )


def make_rows(columns: str, *rows: object, **shared: object) -> list[dict]:
    """Build row dicts from space-separated column names and value tuples (bare values for a single column)."""
    names = columns.split()
    return [
        dict(zip(names, row if len(names) > 1 else [row], strict=True)) | shared
        for row in rows
    ]


def raw_post_tables(platform: str, *payloads: object) -> dict:
    records = [
        {"row_id": index, "crawl_id": "c", "payload": json.dumps(post)}
        for index, post in enumerate(payloads)
    ]
    return {"crawls": [{"crawl_id": "c", "platform": platform}], "raw_posts": records}


def processing_log_table(*rows: dict) -> dict:
    defaults = {
        "event_id": "e",
        "event_type": "table_load",
        "event_timestamp": ago(hours=1),
        "success": True,
    }
    return {"processing_log": [defaults | row for row in rows]}


def _make_completed_media(media_id: str, url: str, size: int | None) -> dict:
    return make_tracking_row(
        media_id, "completed", media_url=url, processing_metadata={"file_size": size}
    )


_FILES = {
    "a": '{"posts": null, "data": [{}]}',
    "b": '[{}, [{}], "{}"]',
    "c": "",
    "d": "5",
    "e": "{}",
    "f": "[{}] x",
}

# Maps each job name to (input tables, expected rows). Expected rows include only the columns under test.
CASES = {
    "audit_raw_files": (
        {
            "raw_files": make_rows(
                "gcs_path content", *_FILES.items(), written_at=ago(hours=1)
            ),
            "push_envelopes": [
                make_envelope(index, make_crawl_event(path, "tiktok"))
                for index, path in enumerate("aaA")
            ],
        },
        make_rows(
            "gcs_path file_state deliveries shape post_count dropped_elements",
            ("A", "lost", 1, None, None, None),
            ("a", "announced", 2, "posts", 0, 0),
            ("b", "unannounced", 0, "array", 1, 2),
            ("c", "unannounced", 0, "invalid", 0, 0),
            ("d", "unannounced", 0, "scalar", 0, 0),
            ("e", "unannounced", 0, "single", 1, 0),
            ("f", "unannounced", 0, "invalid", 0, 0),
        ),
    ),
    "brand_sentiment_weekly": (
        tiktok(
            *make_rows(
                "grouped_date description",
                (SUNDAY, "good"),
                (SUNDAY, ""),
                (MONDAY, "flat"),
                (MONDAY_AFTER_NEXT, ""),
            )
        ),
        make_rows(
            "week_start posts scored_posts avg_sentiment previous_avg_sentiment",
            (PREVIOUS_MONDAY, 2, 1, 0.375, None),
            (MONDAY, 1, 1, 0.0, 0.375),
            (MONDAY_AFTER_NEXT, 1, 0, 0.0, None),
        ),
    ),
    "build_account_history": (
        tiktok(
            *make_rows(
                "crawl_date author_name author_follower_count",
                (ago(days=5), None, None),
                (ago(days=4), "overruled", 1),
                (ago(days=4), "Ann", 10),
                (ago(days=3), "", None),
                (ago(days=2), None, 7),
                (None, "undated", 0),
                user_profile_id="a",
            )
        ),
        make_rows(
            "valid_from valid_to account_name followers follower_gain observations",
            (ago(days=5), ago(days=4), None, None, None, 1),
            (ago(days=4), ago(days=2), "Ann", 10, None, 2),
            (ago(days=2), None, "Ann", 7, -3, 1),
        ),
    ),
    "commerce_engagement": (
        tiktok(
            *make_rows(
                "author_region play_count",
                ("", 10),
                ("", -1),
                (None, 2),
                digg_count=1,
                is_commerce_user=True,
            ),
            {},
        ),
        make_rows(
            "author_region posts avg_engagement_rate", ("", 2, 0.05), (None, 1, 0.5)
        ),
    ),
    "commerce_posts": (
        tiktok(
            *make_rows(
                "is_commerce_user hashtags",
                (True, ["B", "", "B"]),
                (True, None),
                (False, []),
                (None, []),
            )
        ),
        make_rows("row_id hashtags", (0, ["B", "", "B"]), (1, None)),
    ),
    "competitor_weekly_share": (
        tiktok(
            *make_rows(
                "competitor category digg_count",
                ("a", None, 3),
                ("b", None, 3),
                ("c", None, -2),
                ("a", "x", 0),
            )
        ),
        make_rows(
            "competitor post_share engagement_share competitor_rank",
            ("a", 1 / 3, 0.75, 1),
            ("b", 1 / 3, 0.75, 1),
            ("c", 1 / 3, -0.5, 3),
            ("a", 1.0, None, 1),
        ),
    ),
    "crawl_load_check": (
        facebook_table(
            *make_rows(
                "post_id post_content attachments",
                ("a", " ", "[null]"),
                ("a", "", "[1"),
                ("A", None, "[]"),
            )
        ),
        make_rows("row_count repeated_rows avg_quality_score", (3, 1, 0.3)),
    ),
    "crawl_media_progress": (
        {
            "media_tracking": [
                make_tracking_row("tie", "failed"),
                make_tracking_row("tie", "completed", retry_count=0),
                make_tracking_row("spent", "failed", retry_count=3),
                make_tracking_row("again", "failed", retry_count=2, crawl_id="open"),
                make_tracking_row("capital", "Completed", crawl_id="open"),
            ]
        },
        make_rows(
            "completed_items retryable_items exhausted_items open_items finished_at",
            (1, 0, 1, 0, ago(hours=5)),
            (0, 1, 0, 1, None),
        ),
    ),
    "daily_processing_metrics": (
        processing_log_table(
            *make_rows(
                "success processing_duration_seconds post_count",
                *[(True, 2, 10)] * 2,
                (True, 0, 9),
                (False, 7, 9),
            )
        ),
        make_rows(
            "attempts success_rate avg_duration_seconds posts_per_second",
            (3, 2 / 3, 3.0, 5.0),
        ),
    ),
    "detect_post_language": (
        tiktok(*make_rows("description", "AN the2x", "an an", None)),
        make_rows(
            "language stopword_hits token_count",
            ("en", 2, 3),
            ("unknown", 2, 2),
            ("unknown", 0, 0),
        ),
    ),
    "detect_post_media": (
        raw_post_tables(
            "tiktok",
            {
                "attachments": [
                    {"url": "a.JPG"},
                    {"attachment_url": "/Video", "url": "v"},
                    {"type": "photo"},
                    5,
                ]
            },
            {},
        ),
        make_rows(
            "media_count has_video media_urls primary_image_url",
            (3, True, ["v", "a.JPG"], "a.JPG"),
            (0, False, [], None),
        ),
    ),
    "detect_post_platform": (
        raw_post_tables(
            "TikTok",
            {"id": 0, "webVideoUrl": "", "createTimeISO": False},
            {
                "post_id": "",
                "url": "",
                "date_posted": "",
                "id": "",
                "title": "",
                "channelId": "",
            },
            {"post_id": "", "url": "", "date_posted": None},
        ),
        make_rows(
            "detected_platform misfiled",
            ("tiktok", False),
            ("facebook", True),
            ("unknown", False),
        ),
    ),
    "detect_step_outages": (
        processing_log_table(
            *make_rows(
                "event_timestamp",
                *(ago(hours=hours) for hours in (90, 90, 5, 4, 3, 2)),
                success=False,
                event_type="archive_write",
            ),
            {"event_timestamp": ago(hours=4), "event_type": "archive_write"},
        ),
        make_rows(
            "first_failed_at recovered_at failures crawls failed_posts is_outage opened_at",
            (ago(hours=90), ago(hours=4), 3, 0, 0, True, ago(hours=4)),
            (ago(hours=3), None, 2, 0, 0, False, None),
        ),
    ),
    "engagement_anomalies": (
        tiktok(
            *make_rows(
                "digg_count",
                -1,
                9,
                9,
                10,
                10,
                10,
                11,
                11,
                20,
                21,
                user_profile_id="ten posts",
            ),
            *make_rows(
                "digg_count",
                9,
                9,
                9,
                10,
                10,
                11,
                11,
                11,
                999,
                user_profile_id="nine posts",
            ),
        ),
        make_rows(
            "engagement median_engagement median_deviation anomaly_score",
            (-1, 10.0, 1.0, -11.0),
            (21, 10.0, 1.0, 11.0),
        ),
    ),
    "engagement_growth": (
        tiktok(
            *make_rows(
                "crawl_date digg_count",
                (None, 0),
                (ago(hours=1), 99),
                (ago(hours=1), 5),
                (ago(hours=0.5), 2),
                video_id="a",
            )
        ),
        make_rows(
            "previous_crawl_date engagement_gain view_gain gain_per_hour",
            (ago(hours=1), -3, None, -6.0),
        ),
    ),
    "existing_post_ids": (
        raw_post_tables("tiktok", *make_rows("id", "a", "a", "B", " ", "c"))
        | tiktok(*make_rows("video_id", "a", "a", "a", "b", " "))
        | youtube_table({"video_id": "c"}),
        make_rows("post_id candidate_rows stored_rows stored_crawls", ("a", 2, 3, 1)),
    ),
    "extract_media_details": (
        raw_post_tables(
            "youtube",
            *make_rows(
                "duration",
                "1:02:03",
                "45",
                "PT2M9S",
                45,
                url="v",
                thumbnail="no fallback here",
            ),
        ),
        make_rows(
            "row_id duration_seconds", (0, 3723.0), (1, 45.0), (2, None), (3, None)
        ),
    ),
    "extract_media_items": (
        raw_post_tables(
            "facebook",
            {
                "post_id": "",
                "attachments": [5, {"video_url": "v", "url": "t"}, {"url": "x"}],
                "post_image": " ",
            },
        ),
        make_rows(
            "position media_url media_id thumbnail_url post_id",
            (0, "v", "fb_attach_1", "t", "unknown"),
            (1, " ", "post_featured_image", None, "unknown"),
        ),
    ),
    "facebook_profile": (
        facebook_table(
            {
                "likes": -4,
                "page_name": "",
                "post_content": "\U0001f600",
                "hashtags": ["", ""],
            },
            {},
        ),
        make_rows(
            "avg_likes avg_total_reactions avg_shares unique_pages avg_text_length avg_hashtag_count",
            (-4.0, -2.0, None, 1, 0.5, 1.0),
        ),
    ),
    "facebook_reaction_mix": (
        facebook_table(
            {
                "post_id": "a",
                "reactions_by_type": json.dumps(
                    make_rows("type reaction_count", ("wow", 50))
                ),
            },
            {
                "post_id": "a",
                "reactions_by_type": json.dumps(
                    make_rows(
                        "type reaction_count", ("like", "3"), ("wow", 1), ("sad", 0)
                    )
                ),
            },
            {"reactions_by_type": "[{"},
        ),
        make_rows(
            "reaction_type reactions reaction_share",
            ("like", 3, 0.75),
            ("wow", 1, 0.25),
        ),
    ),
    "flag_low_quality_posts": (
        facebook_table({"likes": 1}, {"page_name": "a"})
        | youtube_table(
            {"title": "a", "channel_name": "b"}, {"like_count": 1, "view_count": 1}
        ),
        make_rows(
            "platform row_id data_quality_score",
            ("facebook", 1, 0.2),
            ("youtube", 1, 0.35),
        ),
    ),
    "format_performance": (
        tiktok(
            *make_rows(
                "video_format play_count",
                ("mp4", -1),
                ("mp4", 0),
                ("mp4", None),
                ("MP4", None),
            )
        ),
        make_rows(
            "video_format posts avg_play_count", ("mp4", 3, -0.5), ("MP4", 1, None)
        ),
    ),
    "hashtag_weekly_trends": (
        tiktok(
            *make_rows(
                "grouped_date hashtags",
                (SUNDAY, ["A", "a", "", None]),
                (MONDAY, ["a", " a"]),
                (MONDAY_AFTER_NEXT, ["a"]),
            )
        ),
        make_rows(
            "week_start hashtag posts gain",
            (PREVIOUS_MONDAY, "a", 1, 1),
            (MONDAY, " a", 1, 1),
            (MONDAY_AFTER_NEXT, "a", 1, 1),
        ),
    ),
    "latest_tiktok_post": (
        tiktok(
            {"play_count": 1},
            {"description": ""},
            {"play_count": 0, "processed_date": ago(hours=1)},
        ),
        make_rows("row_id", 1),
    ),
    "post_lookup": (
        tiktok(
            *make_rows(
                "crawl_date digg_count",
                (ago(days=1), 5),
                (ago(days=1), None),
                (None, 7),
                video_id="9061803398874989",
            )
        ),
        make_rows("stored_rows row_id likes", (3, 1, None)),
    ),
    "posts_by_upload_date": (
        raw_post_tables(
            "YouTube",
            *make_rows(
                "date", "2025-06-01T23:00:00-09:00", "2025-06-01 x", "2025-02-30", 5
            ),
            [],
        ),
        make_rows(
            "upload_date total_posts youtube_count other_count",
            ("2025-06-01", 2, 2, 0),
            ("unknown", 2, 2, 0),
        ),
    ),
    "recent_posts": (
        facebook_table({}) | tiktok(*[{}] * 10),
        make_rows(
            "recency_rank platform row_id",
            (1, "facebook", 0),
            *((11 - row, "tiktok", row) for row in range(1, 10)),
        ),
    ),
    "recent_processing_events": (
        processing_log_table(
            *make_rows(
                "event_timestamp",
                *[ago(hours=1)] * 9,
                *[ago(hours=2)] * 3,
                ago(hours=3),
            )
        ),
        make_rows("recency_rank", *[1] * 9, *[10] * 3),
    ),
    "reconcile_crawl_loads": (
        tiktok(*make_rows("crawl_id", "same", "more", "more", "silent"))
        | processing_log_table(
            *make_rows("crawl_id", "same", "same", "more", "less", post_count=1),
            {"crawl_id": "silent", "success": False},
        ),
        make_rows(
            "crawl_id finding",
            ("same", "matches"),
            ("more", "extra_rows"),
            ("less", "missing_rows"),
            ("silent", "unlogged"),
        ),
    ),
    "region_plays": (
        tiktok(
            *make_rows(
                "author_region play_count",
                ("VN", 0),
                ("VN", -3),
                ("vn", None),
                ("", 1),
                (None, 2),
            )
        ),
        make_rows(
            "author_region posts avg_play_count",
            ("VN", 2, -1.5),
            ("vn", 1, None),
            ("", 1, 1.0),
            (None, 1, 2.0),
        ),
    ),
    "repair_json_columns": (
        youtube_table(
            *make_rows(
                "description_links", "", " ", "[1", "{} x", " [null, 1] ", "null"
            )
        ),
        make_rows(
            "json_kind element_count",
            ("empty", None),
            *[("invalid", None)] * 3,
            ("array", 2),
            ("scalar", None),
        ),
    ),
    "repeated_media_downloads": (
        {
            "media_tracking": [
                _make_completed_media(*row)
                for row in [
                    ("a", "u", 3),
                    ("a", "u", 5),
                    ("b", "u", 4),
                    ("c", "u", None),
                    ("d", "U", 9),
                ]
            ]
        },
        make_rows("media_url downloads total_bytes wasted_bytes", ("u", 3, 9, 4)),
    ),
    "score_post_sentiment": (
        tiktok(*make_rows("description", "Good,good flat the", "goodly", None)),
        make_rows("scored_tokens sentiment_score", (3, 0.5), (0, 0.0), (0, 0.0)),
    ),
    "shared_media_clusters": (
        {
            "media_tracking": [
                *(
                    make_tracking_row(post, media_url=url)
                    for post, url in ["c1", "b1", "b2", "a2"]
                ),
                make_tracking_row("d", media_url="3"),
                make_tracking_row("d", media_url="1", media_type="profile_image"),
            ]
        },
        make_rows(
            "post_id cluster_post_id cluster_posts cluster_urls",
            *((post, "a", 3, 2) for post in "abc"),
            ("d", "d", 1, 1),
        ),
    ),
    "table_freshness": (
        tiktok(
            *make_rows(
                "crawl_id crawl_date",
                ("test_a", ago(days=7)),
                ("testXa", ago(days=7, microseconds=1)),
                ("TEST_a", None),
            )
        ),
        make_rows(
            "total_rows rows_since test_rows newest_test_record",
            (3, 1, 1, ago(days=1)),
            *[(0, 0, 0, None)] * 2,
        ),
    ),
    "tiktok_profile": (
        tiktok(
            {"share_count": 3, "play_count": -2, "music_title": " ", "author_name": ""},
            {"music_id": ""},
        ),
        make_rows(
            "avg_engagement avg_play_count unique_authors posts_with_music avg_duration_seconds",
            (1.5, -2.0, 1, 1, None),
        ),
    ),
    "top_ads": (
        tiktok(
            *make_rows(
                "digg_count play_count",
                (1, 100),
                (1, 99),
                (1, 50),
                (2, 100),
                (9, 0),
                is_ad=True,
            )
        ),
        make_rows("row_id ad_rank", (3, 1), (1, 2), (2, 3)),
    ),
    "tracking_rollup": (
        {
            "media_tracking": [
                make_tracking_row(
                    "a",
                    "failed",
                    processing_start_timestamp=ago(seconds=4.9),
                    processing_end_timestamp=ago(seconds=0),
                ),
                make_tracking_row("b", "failed"),
                make_tracking_row(
                    "c",
                    processing_start_timestamp=ago(seconds=10),
                    processing_end_timestamp=ago(seconds=0),
                ),
                make_tracking_row(
                    "too old", detection_timestamp=ago(hours=24, microseconds=1)
                ),
            ]
        },
        make_rows(
            "summary_key total_media avg_duration_seconds",
            ("failed", 2, 4.0),
            ("detected", 1, 10.0),
            ("tiktok", 3, 6.0),
            ("all", 3, 6.0),
        ),
    ),
    "trending_sounds": (
        tiktok(
            *make_rows(
                "music_id music_title grouped_date play_count",
                ("b", "", SUNDAY, 0),
                ("b", "x", MONDAY, 1),
                ("a", None, MONDAY, None),
                ("", "y", MONDAY, 9),
            )
        ),
        make_rows(
            "music_id sound_rank music_title first_week",
            ("b", 1, None, PREVIOUS_MONDAY),
            ("b", 1, "x", PREVIOUS_MONDAY),
            ("a", 2, None, MONDAY),
        ),
    ),
    "unrecovered_crawl_failures": (
        processing_log_table(
            *make_rows(
                "crawl_id success error_message",
                ("tie", False, "x"),
                ("tie", True, None),
                *[("open", False, "b")] * 2,
                ("open", False, None),
            )
        ),
        make_rows("crawl_id open_failures last_error stored_rows", ("open", 2, "b", 0)),
    ),
    "upload_date_summary": (
        raw_post_tables(
            "youtube",
            *make_rows(
                "date", "2025-06-10", "2025-06-15T01:00", "2025-06-15", "", None
            ),
        ),
        make_rows(
            "total_posts unknown_dates valid_dates date_groups date_range_days",
            *[(5, 2, 2, 3, 6)] * 3,
        ),
    ),
    "validate_date_groups": (
        raw_post_tables(
            "youtube",
            *make_rows("id date", (" ", "2025-06-01"), ("", ""), ("a", "soon")),
            None,
        ),
        make_rows(
            "total_posts date_groups non_objects bad_dates warnings is_valid",
            (3, 2, 1, 1, 1, False),
        ),
    ),
    "youtube_description_links": (
        raw_post_tables(
            "youtube",
            {
                "descriptionLinks": [
                    "x",
                    {"url": ""},
                    {"url": "a", "text": ""},
                    {"url": "a", "text": "A"},
                ]
            },
        ),
        make_rows(
            "position video_id url link_text", (0, None, "a", "a"), (1, None, "a", "A")
        ),
    ),
    "youtube_keyword_reach": (
        raw_post_tables(
            "youtube",
            {"id": "a", "keywords": ["#A b\u3000", " #a b", " ", 5]},
            {"id": "", "keywords": ["#a b"]},
        ),
        make_rows("keyword occurrences videos channels", ("#a b", 3, 1, 0)),
    ),
    "youtube_profile": (
        youtube_table(*make_rows("duration", "PT1M", "1:01", "45", "pt1s", "0:0:1")),
        make_rows(
            "shorts avg_duration_seconds unique_channels avg_view_count",
            (2, 24.4, 1, None),
        ),
    ),
}


@pytest.mark.parametrize("job", CASES)
def test_boundaries(spark, tmp_path, job):
    tables, expected = CASES[job]
    assert_same_rows(
        JOBS[job](spark, write_tables(tmp_path, lexicon=LEXICON, **tables)).select(
            *expected[0]
        ),
        expected,
    )
