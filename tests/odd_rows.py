"""Edge-case rows appended to the sample tables. All data, including the corrupted text, is synthetic."""

import json
from datetime import date

from tests.support import ago, make_envelope

FACEBOOK_PAYLOADS = [
    {},
    {
        "post_id": 7,
        "url": 7,
        "date_posted": 1750000000,
        "content": ["x"],
        "likes": True,
        "attachments": {"type": "Video"},
    },
    {
        "post_id": "  ",
        "url": "HTTP://shouting.example",
        "date_posted": "",
        "content": " \U0001f600 ",
    },
    {
        "post_id": " padded ",
        "id": "spare",
        "url": "https://f.example/1",
        "post_url": "https://f.example/preferred",
        "date_posted": "2025-06-01T23:30-05:00",
        "content": "Café  costs 5€  + tax\u0085İ ΟΔΟΣ it's \\ ${fine}",
        "hashtags": ["##Two", " #Inner ", "#", 5, None, {"name": "x"}, "#Été　"],
        "likes": " +12\n",
        "num_comments": -12.9,
        "num_shares": "99999999999999999999",
        "video_view_count": 1e30,
        "page_likes": "1_000",
        "page_followers": "١٢",
        "page_reviews_score": " 4.50 ",
        "page_is_verified": "true",
        "page_email": "nobody@example",
        "page_phone": "+1 (555) 010-0000",
        "active_ads_urls": ["a", 2, {"b": [1]}, True],
        "count_reactions_type": [
            {"type": "Love", "reaction_count": "2"},
            {"reaction_count": -2},
            "junk",
        ],
        "about": [
            7,
            {"type": "address", "value": "no"},
            {"type": "ADDRESS", "value": 9},
            {"type": "ADDRESS", "value": "x"},
        ],
        "input": "not an object",
        "page_logo": "",
        "post_image": "img.example/no-scheme.JPEG?x=.png",
        "attachments": [
            "stray",
            {
                "type": "PHOTO",
                "url": "https://img.example/a.WEBP",
                "width": 10,
                "height": "20",
            },
            {
                "id": "",
                "video_url": "https://clip.example/v",
                "url": "",
                "video_length": 1500,
            },
            {
                "id": 3,
                "type": "Link",
                "url": "https://scontent.example/x",
                "attachment_url": "https://f.example/page",
            },
            {"type": "Link", "attachment_url": "https://f.example/VIDEOS/1"},
            {"type": "image", "url": None},
            [],
            {},
        ],
    },
    {
        "post_id": "twice",
        "url": "http://f.example/2",
        "date_posted": "2025-06-02 at noon",
        "content": "ab " * 17000,
    },
    {
        "post_id": "twice",
        "url": "http://f.example/2",
        "date_posted": "2025-06-02 UTC",
        "likes": 3,
    },
    {
        "id": "only-id",
        "date_posted": "2025-6-2",
        "page_logo": "https://img.example/logo",
    },
    {
        "post_id": "hot",
        "date_posted": "2024-02-29",
        "a.b": 1,
        "a": {"b": "", "c": {}, "d": [{"e": [{"f": {"g": 0}}]}, {"z": 1}]},
    },
    {
        "post_id": "far",
        "date_posted": "99999999999999",
        "attachments": [{"type": "Video", "url": "ftp://old.example/v"}],
    },
]
TIKTOK_PAYLOADS = [
    {
        "id": "",
        "video_url": "https://t.example/spare",
        "videoMeta": {"cover": "c", "duration": "1:05"},
        "authorMeta": "text",
    },
    {
        "id": "hot",
        "webVideoUrl": "https://t.example/1",
        "createTimeISO": "2025-06-30T23:59:59.123456+0530",
        "text": "\U00020000" * 2201,
        "hashtags": [
            {"name": "#Up "},
            {"name": None, "text": "no"},
            {"text": "Text"},
            {"name": "#"},
            {"name": ""},
            "",
            4,
        ],
        "mentions": [
            "@@Ana",
            {"username": "@Bo"},
            {"name": "Cy"},
            {"username": 5, "name": "no"},
        ],
        "playCount": 0,
        "diggCount": 4000000000,
        "videoMeta": {
            "duration": -3,
            "width": 576,
            "height": 1024,
            "coverUrl": "https://img.example/c.gif",
        },
        "authorMeta": {
            "id": "",
            "avatar": "https://img.example/a",
            "commerceUserInfo": None,
            "ratio": 0.5,
        },
        "musicMeta": {"musicName": "m" * 501, "album": [{"title": "t"}]},
    },
    {
        "id": "square",
        "createTimeISO": "1750000000",
        "videoMeta": {"width": 100, "height": 102, "duration": " 7.5 "},
    },
]
YOUTUBE_PAYLOADS = [
    {
        "video_id": "spare",
        "video_url": "https://y.example/spare",
        "thumbnail": "https://img.example/t",
        "publishedAt": "2025-06-03",
        "title": "✨",
        "duration": "45",
        "channel_metadata": {"avatar_url": "", "banner_url": "https://img.example/b"},
        "channelAvatarUrl": "https://img.example/av",
        "keywords": [" #Milk  Tea ", "#milk  tea", "", 1],
        "descriptionLinks": [
            {"url": ""},
            {"url": "shop.example", "text": ""},
            "x",
            {"url": "https://a.example", "text": "A"},
        ],
    },
    {
        "id": "hot",
        "url": "https://y.example/1",
        "title": "t" * 101,
        "channelId": "",
        "date": "2025-02-30",
        "duration": "PT",
    },
    {
        "id": "long",
        "url": "u",
        "title": None,
        "channelId": "c",
        "duration": "1:02:03",
        "likes": 1,
        "viewCount": "9",
    },
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"{}"',
    "[{}]",
    '{"id": "cut',
    '{"id": "a"} x',
    '{"id": "a"}}',
    "{'id': 'a'}",
    "{}{}",
]


def _make_crawl(crawl_id: str, platform: str | None, **overrides: object) -> dict:
    defaults = {
        "snapshot_id": "s",
        "competitor": "acme",
        "brand": "b",
        "category": "dairy",
        "crawl_date": ago(days=1),
    }
    return {"crawl_id": crawl_id, "platform": platform, **defaults, **overrides}


_CRAWL_PAYLOADS = [
    (
        _make_crawl(
            "odd-facebook",
            "facebook",
            competitor="A/b=c %41 é",
            brand="",
            category=None,
        ),
        FACEBOOK_PAYLOADS,
    ),
    (
        _make_crawl("odd-tiktok", "tiktok", snapshot_id=None, crawl_date=None),
        TIKTOK_PAYLOADS,
    ),
    (
        _make_crawl(
            "odd-youtube", "youtube", competitor="", brand="_hidden", category="n" * 300
        ),
        YOUTUBE_PAYLOADS,
    ),
    (_make_crawl("odd-broken", "facebook"), MALFORMED_PAYLOADS),
    (_make_crawl("odd-capital", "Tiktok"), TIKTOK_PAYLOADS),
    (
        _make_crawl("odd-misfiled", "youtube"),
        TIKTOK_PAYLOADS[1:2] + [' \n{"id": "spaced"}\t'],
    ),
    (_make_crawl("odd-no-platform", None), FACEBOOK_PAYLOADS[3:4]),
    (_make_crawl("odd-no-ids", "tiktok"), [{"id": " "}, {}]),
    (_make_crawl("", "tiktok"), TIKTOK_PAYLOADS[1:2]),
    (_make_crawl("odd-no-posts", "youtube"), []),
]
_RECORDS = [
    (crawl["crawl_id"], payload)
    for crawl, payloads in _CRAWL_PAYLOADS
    for payload in payloads
]

_FILES = {
    "odd/mixed.json": json.dumps([1, *FACEBOOK_PAYLOADS, "{}", [{}], None], indent=1),
    "odd/wrapped.json": json.dumps({"data": TIKTOK_PAYLOADS}),
    "odd/single.json": json.dumps(YOUTUBE_PAYLOADS[0]),
    "odd/null-posts.json": json.dumps({"posts": None, "data": [{}]}),
    "odd/object-posts.json": json.dumps({"posts": {"id": "x"}}),
    "odd/trailing.json": "[{}] []",
    "odd/null.json": "null",
    "odd/empty.json": "",
}


def make_crawl_event(path: object, platform: object, **overrides: object) -> dict:
    data = {
        "crawl_id": f"crawl of {path}",
        "snapshot_id": "s",
        "gcs_path": path,
        "platform": platform,
        "competitor": "acme",
    }
    return {"timestamp": "2025-06-30T12:00:00Z", "data": data | overrides}


_EVENTS = [
    *[make_crawl_event("odd/mixed.json", "facebook")] * 2,
    *[make_crawl_event("odd/single.json", "youtube", crawl_id="", competitor=None)]
    * 40,
    make_crawl_event("odd/wrapped.json", "tiktok", brand="\u0000", category=5),
    make_crawl_event("odd/wrapped.json", "youtube"),
    make_crawl_event("odd/wrapped.json", "Tiktok"),
    make_crawl_event("odd/wrapped.json", "tiktok", snapshot_id=5),
    *(
        make_crawl_event(path, "tiktok")
        for path in ("odd/null-posts.json", "odd/trailing.json", "odd/lost.json", None)
    ),
    {"data": {"other": None}},
    {"data": [1]},
    {},
    b'{"data": {"crawl_id": "x"}} trailing',
    b'{"data": {"crawl_id": "\xff"}}',
    {"posts": [1, *FACEBOOK_PAYLOADS[:4]], "platform": 5, "timestamp": "soon"},
    {
        "posts": TIKTOK_PAYLOADS,
        "platform": "tiktok",
        "crawl_id": "inline",
        "timestamp": "1750000000",
    },
    {"posts": [{}], "platform": ""},
]
_ENVELOPE_BODIES = [
    None,
    "{}",
    "[1]",
    '{"message": "text"}',
    '{"message": {"messageId": 5, "data": ""}}',
    '{"message": {"messageId": "", "data": "e30"}}',
    '{"message": {"messageId": "message-9000", "data": "e3 0="}}',
]


def _make_stored_row(row_id: int, **columns: object) -> dict:
    defaults = {
        "crawl_id": "test_odd",
        "competitor": "unknown",
        "processed_date": ago(days=2),
        "grouped_date": date(2025, 6, 1),
    }
    return {"row_id": 900_000 + row_id, **defaults, **columns}


def _make_post_history(**columns: object) -> list[dict]:
    """Build versions of one post: one with a null crawl date, two with the same date, and two a microsecond apart."""
    crawl_dates = [
        None,
        ago(days=3),
        ago(days=3),
        ago(days=1, microseconds=1),
        ago(days=1),
    ]
    brands = [None, "", "unknown", "a/b", None]
    hashtag_lists = [None, [], ["A", "a", "", None], ["İ"], [" a"]]
    return [
        _make_stored_row(
            index, crawl_date=crawl_date, brand=brand, hashtags=hashtags, **columns
        )
        for index, (crawl_date, brand, hashtags) in enumerate(
            zip(crawl_dates, brands, hashtag_lists)
        )
    ]


def make_tracking_row(
    media_id: str, status: str = "detected", **columns: object
) -> dict:
    defaults = {
        "media_url": f"url of {media_id}",
        "post_id": media_id,
        "crawl_id": "odd",
        "media_type": "video",
    }
    timestamps = {
        "detection_timestamp": ago(hours=24),
        "last_status_update": ago(hours=5),
    }
    return {
        "media_id": media_id,
        "status": status,
        "platform": "tiktok",
        "competitor": "acme",
        **defaults,
        **timestamps,
        **columns,
    }


def make_status_update(
    update_id: int, media_id: str, status: str, hours_ago: float, **columns: object
) -> dict:
    return {
        "update_id": update_id,
        "media_id": media_id,
        "status": status,
        "updated_at": ago(hours=hours_ago),
        **columns,
    }


def _make_log_row(success: bool, hours_ago: float, **columns: object) -> dict:
    defaults = {"event_id": "same", "crawl_id": "test_odd", "event_type": "table_load"}
    return {
        **defaults,
        "success": success,
        "event_timestamp": ago(hours=hours_ago),
        **columns,
    }


_SPECIAL_CHARS_TEXT = 'line\none\r\n"quoted" \\   \U0001f600 \x01 tho THO ge'

TABLES = {
    "crawls": [crawl for crawl, _ in _CRAWL_PAYLOADS],
    "raw_posts": [
        {
            "row_id": 65_530 + index,
            "crawl_id": crawl_id,
            "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        }
        for index, (crawl_id, payload) in enumerate(
            [*_RECORDS, ("odd-unknown", {"id": "x"})]
        )
    ],
    "raw_files": [
        {"gcs_path": path, "written_at": ago(hours=2), "content": content}
        for path, content in _FILES.items()
    ],
    "push_envelopes": [
        *(make_envelope(9000 + index, event) for index, event in enumerate(_EVENTS)),
        *(
            {"delivery_id": 9900 + index, "received_at": ago(days=9), "body": body}
            for index, body in enumerate(_ENVELOPE_BODIES)
        ),
    ],
    "facebook_posts": [
        *_make_post_history(
            post_id="hot",
            post_url="",
            date_posted=ago(days=30, microseconds=7),
            post_content=_SPECIAL_CHARS_TEXT,
            likes=-5,
        ),
        *(
            _make_stored_row(
                10 + index,
                post_id=" ",
                post_url="u",
                date_posted=ago(days=9),
                attachments=content,
            )
            for index, content in enumerate(
                [" [null] ", "[1] x", "[1]]", "{}", "null", '"[1]"', "['a']", " "]
            )
        ),
    ],
    "tiktok_posts": _make_post_history(
        video_id="hot",
        video_url="u",
        date_posted=ago(days=30),
        description=" ",
        user_username="Loner",
        mentions=["loner", "", None, "Ghost"],
        is_ad=True,
        play_count=100,
        digg_count=5_000_000_000,
        duration_seconds=-1,
    ),
    "youtube_videos": [
        _make_stored_row(
            index,
            video_id="hot",
            video_url="u",
            published_at=ago(days=4),
            title="",
            channel_id="",
            channel_name="",
            duration=duration,
        )
        for index, duration in enumerate(
            ["PT", "PT60S", "pt1m", "1:1", "1:00\n", "61", "PT1S1M", None]
        )
    ],
    "media_tracking": [
        *[
            make_tracking_row(
                "retried", "processing", processing_start_timestamp=ago(minutes=30)
            )
        ]
        * 2,
        make_tracking_row(
            "retried",
            "failed",
            last_status_update=ago(hours=3),
            retry_count=2,
            error_message="old",
        ),
        make_tracking_row(
            "retried", "failed", last_status_update=ago(hours=1), retry_count=3
        ),
        make_tracking_row(
            "almost",
            "processing",
            processing_start_timestamp=ago(minutes=30, microseconds=-1),
        ),
        make_tracking_row(
            "backwards",
            "completed",
            processing_start_timestamp=ago(seconds=1),
            processing_end_timestamp=ago(seconds=2.9),
        ),
        *(
            make_tracking_row(
                f"chain-{index}", media_url=f"link-{(index + offset) % 97}"
            )
            for index in range(0, 9)
            for offset in (0, 1)
        ),
    ],
    "media_updates": [
        *[make_status_update(900_001, "retried", "failed", 4, error_message="first")]
        * 2,
        make_status_update(900_002, "retried", "failed", 3, error_message=""),
        make_status_update(
            900_003,
            "retried",
            "Completed",
            2,
            processing_metadata={"storage_path": "p"},
        ),
        make_status_update(
            900_000, "retried", "failed", 2, processing_metadata={"file_size": 9}
        ),
        make_status_update(900_004, "almost", "completed", 5),
        make_status_update(900_005, "untracked", "cancelled", 1),
    ],
    "processing_log": [
        _make_log_row(False, 5),
        _make_log_row(True, 5),
        *[_make_log_row(False, 0, error_message="b")] * 11,
        _make_log_row(False, 0),
        _make_log_row(False, 1, error_message="a", processing_duration_seconds=301),
        _make_log_row(False, 1, crawl_id=None, event_type="other"),
    ],
}
