"""Pure-Python, row-by-row reference implementation of the job logic, used to verify the Spark results."""

import base64
import json
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import cached_property
from pathlib import Path
from statistics import fmean

import regex

from crawlweave.settings import DEFAULT_RUN_TIME
from tests.support import read_rows

MISSING = object()

ID_KEYS = {"facebook": "post_id", "tiktok": "id", "youtube": "id"}
DATE_KEYS = {"facebook": "date_posted", "tiktok": "createTimeISO", "youtube": "date"}
# The mapped fields that hold each platform's posting time, text, likes, comments and views.
COMMON_FIELDS = {
    "facebook": ("date_posted", "post_content", "likes", "comments", "video_views"),
    "tiktok": (
        "date_posted",
        "description",
        "digg_count",
        "comment_count",
        "play_count",
    ),
    "youtube": (
        "published_at",
        "description",
        "like_count",
        "comment_count",
        "view_count",
    ),
}
WHITESPACE_CHARS = "".join(
    regex.findall(r"\p{White_Space}", "".join(map(chr, range(0x3001))))
)


def parse(content):
    try:
        return json.loads(content, parse_constant=int)
    except (TypeError, ValueError):
        return MISSING


def at(value, path):
    for key in path.split("."):
        value = value.get(key, MISSING) if type(value) is dict else MISSING
    return value


def only(expected_type, value, default=None):
    return value if type(value) is expected_type else default


def get_string_at(value, path, default=None):
    return only(str, at(value, path), default)


def filter_by_type(expected_type, elements):
    return [
        element
        for element in only(list, elements, [])
        if type(element) is expected_type
    ]


def squeeze(value):
    return " ".join(regex.findall(r"\P{White_Space}+", only(str, value, "")))


def clean(value):
    return "".join(
        regex.findall(r"""[\p{L}\p{N} _.!?,;:()\[\]{}"'@#-]""", squeeze(value))
    )


def to_int(value):
    if type(value) is str and regex.fullmatch(
        r"[+-]?[0-9]+", value.strip(WHITESPACE_CHARS)
    ):
        value = int(value.strip(WHITESPACE_CHARS))
    number = int(value) if type(value) in (int, float, bool) else 0
    return number if -(2**63) <= number < 2**63 else 0


def to_float(value):
    is_decimal = type(value) is str and regex.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", value.strip(WHITESPACE_CHARS)
    )
    return float(value) if is_decimal or type(value) in (int, float) else 0.0


def to_timestamp(value, default=DEFAULT_RUN_TIME):
    value = only(str, value, "")
    try:
        if regex.fullmatch("[0-9]+", value):
            return datetime.fromtimestamp(int(value), timezone.utc)
        timestamp = datetime.fromisoformat(
            regex.fullmatch(r"\d{4}-\d\d-\d\d(T.*)?", value)[0]
        )
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    except (TypeError, ValueError, OverflowError):
        return default


def to_upload_date(value):
    value = only(str, value, "")
    date_part = value.partition("T")[0] if "T" in value else value[:10]
    try:
        return date(
            *map(
                int,
                regex.fullmatch("([0-9]{4})-([0-9]{2})-([0-9]{2})", date_part).groups(),
            )
        )
    except (AttributeError, ValueError):
        return None


def _extract_names(value, key, fallback_key, prefix):
    names = (
        (
            get_string_at(element, key if key in element else fallback_key) or None
            if type(element) is dict
            else only(str, element)
        )
        for element in only(list, value, [])
    )
    return [name.lstrip(prefix) for name in names if name is not None]


def to_json_text(value):
    """Return strings unchanged and serialize other values as compact, key-sorted JSON, matching Spark."""
    return only(
        str,
        value,
        json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":")),
    )


PREPROCESSORS = {
    "clean_text": clean,
    "remove_extra_whitespace": squeeze,
    "clean_username": squeeze,
    "safe_int": to_int,
    "safe_float": to_float,
    "parse_iso_timestamp": to_timestamp,
    "extract_date_only": lambda value: (
        to_upload_date(value) if only(str, value) else DEFAULT_RUN_TIME.date()
    ),
    "normalize_hashtags": lambda value: [
        *filter(
            None,
            (
                tag.lstrip("#").lower().strip(WHITESPACE_CHARS)
                for tag in filter_by_type(str, value)
            ),
        )
    ],
    "normalize_keywords": lambda value: [
        *filter(
            None,
            (tag.lower().strip(WHITESPACE_CHARS) for tag in filter_by_type(str, value)),
        )
    ],
    "extract_hashtag_names": lambda value: [
        name.lower() for name in _extract_names(value, "name", "text", "#")
    ],
    "extract_mention_names": lambda value: _extract_names(
        value, "username", "name", "@"
    ),
    "json_to_string": lambda value: (
        "" if value is MISSING or value is None else to_json_text(value)
    ),
    "extract_address_from_about": lambda value: next(
        (
            get_string_at(section, "value", "")
            for section in filter_by_type(dict, value)
            if section.get("type") == "ADDRESS"
        ),
        "",
    ),
}
VALIDATION_PATTERNS = {
    "non_empty_string": r".*\P{White_Space}",
    "url_format": "https?://",
    "email_format": r"(?=.*@).*\.",
}


def preprocessed(field, post, preprocessors=PREPROCESSORS):
    value = at(post, field["source_field"])
    for preprocessor in filter(None, map(preprocessors.get, field["preprocessing"])):
        value = preprocessor(value)
    return value


def passes_validation(field, value):
    pattern = VALIDATION_PATTERNS.get(field["validation"])
    return not pattern or (
        type(value) is str and regex.match(pattern, value, regex.DOTALL) is not None
    )


def exceeds_max_length(field, value):
    return type(value) is str and 0 < field["max_length"] < len(value)


def map_field_value(field, post, preprocessors=PREPROCESSORS):
    value = preprocessed(field, post, preprocessors)
    if not passes_validation(field, value):
        return field["default_value"] or None
    if exceeds_max_length(field, value):
        return f"{value[: field['max_length']]}..."
    if any(name in preprocessors for name in field["preprocessing"]):
        return value
    if field["target_type"] == "ARRAY<STRING>":
        return (
            [to_json_text(element) for element in value]
            if type(value) is list
            else None
        )
    return only({"STRING": str, "BOOL": bool}[field["target_type"]], value)


def flatten_json(value, name=None):
    """Flatten a JSON value into (path, value) pairs."""
    if type(value) is dict:
        return [
            pair
            for key, child in value.items()
            for pair in flatten_json(child, key if name is None else f"{name}.{key}")
        ]
    nested_pairs = (
        flatten_json(value[0], f"{name}[0]")
        if type(value) is list and value and type(value[0]) is dict
        else []
    )
    return [(name, value), *nested_pairs]


def parse_file_posts(content):
    document = parse(content)
    if type(document) is dict:
        document = next(
            (document[key] for key in ("posts", "data") if key in document), [document]
        )
    return filter_by_type(dict, document)


def decode_event(body):
    try:
        return only(
            dict,
            parse(
                base64.b64decode(
                    get_string_at(parse(body), "message.data"), validate=True
                ).decode()
            ),
        )
    except (TypeError, ValueError):
        return None


def count_links(platform, post):
    url_paths = {
        "facebook": ["page_logo", "post_image"],
        "tiktok": [
            "webVideoUrl video_url",
            "videoMeta.coverUrl videoMeta.cover",
            "authorMeta.avatar",
        ],
        "youtube": [
            "url video_url",
            "thumbnailUrl thumbnail",
            "channel_metadata.avatar_url",
            "channel_metadata.banner_url",
        ],
    }
    link_flags = [
        any(get_string_at(post, path) for path in candidate_paths.split())
        for candidate_paths in url_paths[platform]
    ]
    for attachment in (
        filter_by_type(dict, post.get("attachments")) if platform == "facebook" else []
    ):
        is_image = get_string_at(attachment, "type", "").lower() in ("photo", "image")
        link_flags.append(
            bool(
                get_string_at(attachment, "video_url")
                or (is_image and get_string_at(attachment, "url"))
            )
        )
    return sum(link_flags)


def tokenize_words(content):
    return regex.findall(r"\p{L}+", (content or "").lower())


def _seconds(duration):
    match = regex.fullmatch(
        r"(?|PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?|(?:(\d+):)?(\d+):(\d+))",
        duration,
        regex.ASCII,
    )
    return (
        sum(int(part or 0) * unit for part, unit in zip(match.groups(), (3600, 60, 1)))
        if match
        else 0
    )


def _classify_aspect_ratio(width, height):
    if min(width, height) <= 0:
        return "unknown"
    ratio_ranges = (("9:16", 0.55, 0.58), ("16:9", 1.75, 1.8), ("1:1", 0.98, 1.02))
    return next(
        (name for name, low, high in ratio_ranges if low <= width / height <= high),
        f"{width}:{height}",
    )


def _weighted_score(*criteria):
    return (1 + sum(weight for weight, is_met in criteria if is_met)) / 10


@dataclass
class Post:
    row_id: int
    crawl: dict
    payload: dict

    @property
    def platform(self) -> str:
        return self.crawl["platform"]

    @property
    def post_id(self) -> str | None:
        return get_string_at(self.payload, ID_KEYS[self.platform])

    @property
    def upload_date(self) -> date | None:
        return to_upload_date(self.payload.get(DATE_KEYS[self.platform]))


class ReferenceModel:
    """In-memory model of the tables in an input directory."""

    def __init__(self, folder: Path):
        self.folder = folder
        self._fields = defaultdict(dict)
        for field in sorted(
            self.rows("field_mappings"), key=lambda field: field["mapping_id"]
        ):
            if field["source_field"]:
                self._fields[field["platform"], field["schema_version"]][
                    field["target_field"]
                ] = field
        self._lexicon = defaultdict(list)
        for entry in self.rows("lexicon"):
            self._lexicon[entry["word"]].append(entry)

    def rows(self, name: str) -> list[dict]:
        return read_rows(self.folder, name)

    @cached_property
    def posts(self) -> list[Post]:
        crawls_by_id = {
            crawl["crawl_id"]: crawl
            for crawl in self.rows("crawls")
            if crawl["platform"] in ID_KEYS
        }
        records = [
            Post(
                row["row_id"], crawls_by_id.get(row["crawl_id"]), parse(row["payload"])
            )
            for row in self.rows("raw_posts")
        ]
        return sorted(
            (post for post in records if post.crawl and type(post.payload) is dict),
            key=lambda post: post.row_id,
        )

    def posts_of(self, platform: str) -> list[Post]:
        return [post for post in self.posts if post.platform == platform]

    @cached_property
    def files(self) -> dict[str, list[dict]]:
        return {
            row["gcs_path"]: parse_file_posts(row["content"])
            for row in self.rows("raw_files")
        }

    @cached_property
    def events(self) -> dict[int, dict | None]:
        return {
            row["delivery_id"]: decode_event(row["body"])
            for row in self.rows("push_envelopes")
        }

    def posts_named_by(self, event: dict | None) -> list[dict]:
        """Return the posts in the file that an event references, or an empty list if the event is not loadable."""
        has_required_ids = all(
            get_string_at(event, f"data.{key}") is not None
            for key in ("crawl_id", "snapshot_id")
        )
        is_loadable = (
            has_required_ids and get_string_at(event, "data.platform") in ID_KEYS
        )
        return (
            self.files.get(get_string_at(event, "data.gcs_path"), [])
            if is_loadable
            else []
        )

    def fields(self, platform: str, version: str = "1.0.0") -> dict[str, dict]:
        return self._fields[platform, version]

    def mapped(
        self,
        platform: str,
        payload: dict,
        version: str = "1.0.0",
        preprocessors=PREPROCESSORS,
    ) -> dict:
        return {
            name: map_field_value(field, payload, preprocessors)
            for name, field in self.fields(platform, version).items()
        }

    def polarity(self, word: str) -> float | None:
        polarities = [
            entry["polarity"]
            for entry in self._lexicon.get(word, [])
            if entry["polarity"] is not None
        ]
        return fmean(polarities) if polarities else None

    def text_scores(self, content: str) -> dict:
        stopword_counts = Counter(
            entry["lang"]
            for word in tokenize_words(content)
            for entry in self._lexicon.get(word, [])
            if entry["is_stopword"]
        )
        top_languages = [
            lang
            for lang, count in stopword_counts.items()
            if count == max(stopword_counts.values())
        ]
        polarities = [
            polarity
            for polarity in map(self.polarity, tokenize_words(content))
            if polarity is not None
        ]
        return {
            "text_length": len(content),
            "language": top_languages[0] if len(top_languages) == 1 else "unknown",
            "sentiment_score": fmean(polarities or [0]),
        }

    def computed(self, platform: str, row: dict) -> dict:
        """Derive a post's computed fields from its mapped fields."""
        if platform == "facebook":
            attachments = only(list, parse(row["attachments"]), [])
            attachment_types = {
                get_string_at(attachment, "type", "").lower()
                for attachment in attachments
            }
            has_engagement = max(row["likes"], row["comments"]) > 0
            return self.text_scores(row["post_content"]) | {
                "total_reactions": row["likes"],
                "media_count": len(attachments),
                "has_video": "video" in attachment_types,
                "has_image": not attachment_types.isdisjoint({"photo", "image"}),
                "data_quality_score": _weighted_score(
                    (4, row["post_content"]),
                    (2, has_engagement),
                    (2, attachments),
                    (1, row["page_name"]),
                ),
            }
        if platform == "tiktok":
            engagement = row["digg_count"] + row["comment_count"] + row["share_count"]
            has_engagement = max(row["digg_count"], row["comment_count"]) > 0
            is_playable = row["video_url"] and row["duration_seconds"]
            return {
                "total_engagement": engagement,
                "engagement_rate": (
                    engagement / row["play_count"] if row["play_count"] > 0 else 0.0
                ),
                "has_music": any((row["music_id"], row["music_title"])),
                "video_aspect_ratio": _classify_aspect_ratio(
                    row["video_width"], row["video_height"]
                ),
                "hashtag_count": len(row["hashtags"]),
                "data_quality_score": _weighted_score(
                    (3, row["description"]),
                    (3, has_engagement),
                    (2, is_playable),
                    (1, row["author_name"]),
                ),
            }
        engagement = row["like_count"] + row["comment_count"]
        return self.text_scores(row["description"]) | {
            "total_engagement": engagement,
            "engagement_rate": (
                engagement / row["view_count"] if row["view_count"] > 0 else 0.0
            ),
            "duration_seconds": _seconds(row["duration"]),
            "is_short": 1 <= _seconds(row["duration"]) <= 60,
            "title_length": len(row["title"]),
            "data_quality_score": _weighted_score(
                (2, row["title"]),
                (2, row["description"]),
                (2.5, min(row["like_count"], row["view_count"]) > 0),
                (1.5, row["thumbnail_url"] and row["duration"]),
                (1, row["channel_name"]),
            ),
        }
