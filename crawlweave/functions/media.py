"""Classify media as video or image, and derive file extensions, size estimates and storage paths."""

import re

from crawlweave.functions import json_values, numbers, sql, times
from crawlweave.functions.text import or_unknown

# Attachment types reported by providers, lowercased.
VIDEO_TYPES = ("video",)
IMAGE_TYPES = ("photo", "image")

# URL substrings that identify an image: file extensions, then hosts and paths.
IMAGE_EXTENSIONS = (".jpg", ".jpeg", ".png", ".gif", ".webp", ".bmp")
IMAGE_URL_MARKERS = (
    "scontent.",
    "fbcdn.net",
    "/photos/",
    "/profile_image/",
    "/cover_photo/",
    "/photo.php",
)

# Maps an extension found in a URL to the stored file's extension, in order of precedence.
STORED_EXTENSIONS = {
    ".mp4": ".mp4",
    ".jpg": ".jpg",
    ".jpeg": ".jpg",
    ".png": ".png",
    ".gif": ".gif",
    ".webp": ".webp",
}

# The MIME type of each stored extension.
CONTENT_TYPES = {
    ".mp4": "video/mp4",
    ".jpg": "image/jpeg",
    ".png": "image/png",
    ".gif": "image/gif",
    ".webp": "image/webp",
}

MEDIA_KINDS = ("video", "image")

# The download queue for each media type. Banners are excluded from batch downloads.
CATEGORIES = {
    "video": "video",
    "image": "image",
    "thumbnail": "image",
    "profile_image": "profile",
}

ESTIMATED_IMAGE_MB = 0.5
ESTIMATED_VIDEO_MB_PER_SECOND = 1.0
DEFAULT_VIDEO_SECONDS = 30.0


def has_type(declared_type: str, types: tuple[str, ...]) -> str:
    return sql.is_in(f"lower({declared_type})", types)


def is_image_url(url: str) -> str:
    pattern = "|".join(map(re.escape, IMAGE_EXTENSIONS + IMAGE_URL_MARKERS))
    return f"lower({url}) RLIKE {sql.literal(pattern)}"


def classify_attachments(value: str) -> str:
    """Return a (kind, url, attachment_id) struct for each 'video' or 'image' attachment. Empty URLs become null."""
    declared_type, url, attachment_url = (
        json_values.text(f"item.{key}") for key in ("type", "url", "attachment_url")
    )
    has_video_url = f"{json_values.first_non_empty_text('item.video_url')} IS NOT NULL"
    kind = sql.label(
        {
            "video": f"{has_type(declared_type, VIDEO_TYPES)} OR {has_video_url} OR contains(lower({attachment_url}), 'video')",
            "image": f"{has_type(declared_type, IMAGE_TYPES)} OR {is_image_url(url)}",
        }
    )
    classified = sql.struct(
        kind=kind,
        url=json_values.first_non_empty_text("item.video_url", "item.url"),
        attachment_id=json_values.text("item.id"),
    )
    attachments = json_values.parse_objects_or_nulls(
        value, "id", "type", "url", "video_url", "attachment_url"
    )
    return f"filter(transform({attachments}, item -> {classified}), item -> item.kind IS NOT NULL)"


def summarize_attachments(attachments: str) -> dict[str, str]:
    """Summarize a post's classified attachments: count, media flags, URLs (videos first) and primary image."""
    video_urls, image_urls = (
        f"filter({attachments}, item -> item.kind = '{kind}' AND item.url IS NOT NULL).url"
        for kind in MEDIA_KINDS
    )
    return {
        "media_count": f"bigint(size({attachments}))",
        "has_video": f"array_contains({attachments}.kind, 'video')",
        "has_image": f"array_contains({attachments}.kind, 'image')",
        "processing_requested": f"size({attachments}) > 0",
        "media_urls": f"concat({video_urls}, {image_urls})",
        "primary_image_url": f"get({image_urls}, 0)",
    }


def media_metadata(attachments: str) -> str:
    """Classify a JSON array of attachments and return the ``summarize_attachments`` fields as one struct."""
    return sql.let(
        "attached",
        classify_attachments(attachments),
        sql.struct(**summarize_attachments("attached")),
    )


def build_download_plan(media_type: str, video_size_mb: str) -> dict[str, str]:
    """Build a link's media_category, priority and expected_size_mb. All are null if its type has no download queue."""

    def case_by_media_type(video_value: str, non_video_value: str) -> str:
        return sql.case_by_value(
            media_type,
            {
                name: video_value if name == "video" else non_video_value
                for name in CATEGORIES
            },
        )

    return {
        "media_category": sql.case_by_value(
            media_type, {name: sql.literal(queue) for name, queue in CATEGORIES.items()}
        ),
        "priority": case_by_media_type("'high'", "'normal'"),
        "expected_size_mb": case_by_media_type(
            video_size_mb, sql.literal(ESTIMATED_IMAGE_MB)
        ),
    }


def content_type(url: str, media_type: str) -> str:
    """Return the MIME type of the stored file for a link."""
    return f"{sql.constant(CONTENT_TYPES, 'map<string, string>')}[{file_extension(url, media_type)}]"


def file_extension(url: str, media_type: str) -> str:
    branches = (
        (f"contains(lower({url}), '{url_ext}')", f"'{stored_ext}'")
        for url_ext, stored_ext in STORED_EXTENSIONS.items()
    )
    return sql.case_when(branches, f"if({media_type} = 'video', '.mp4', '.jpg')")


def storage_folder(root: str, day: str) -> str:
    """Build the media storage path, partitioned by the row's platform, competitor, brand and category, then by date."""
    partition_segments = ", ".join(
        f"'/{name}=', {or_unknown(name)}"
        for name in ("competitor", "brand", "category")
    )
    date_pattern = sql.literal("'/year='yyyy'/month='MM'/day='dd'/'")
    return f"concat({sql.literal(root + '/')}, platform, {partition_segments}, date_format({day}, {date_pattern}))"


def video_megabytes(duration: str) -> str:
    """Estimate a video's size in MB from its duration: a JSON number, a decimal string or a clock-format string."""
    clock_seconds = times.clock_seconds(json_values.text(duration))
    return f"coalesce({numbers.parse_decimal(duration)}, {clock_seconds}, {DEFAULT_VIDEO_SECONDS}D) * {ESTIMATED_VIDEO_MB_PER_SECOND}D"


def tracking_id(crawl_id: str, post_id: str, media_type: str, url: str) -> str:
    return f"concat_ws('_', {crawl_id}, {post_id}, {media_type}, substring(md5({url}), 1, 8))"
