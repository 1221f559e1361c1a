"""Metrics derived from a post's mapped fields: engagement, media, lengths and completeness.

Each metric takes a ``PostFields``, so it works on both newly mapped posts and stored rows.
"""

from collections.abc import Iterable

from crawlweave.functions import json_values, media, numbers, sql, times
from crawlweave.functions.text import first_non_empty, is_filled

SHORT_VIDEO_SECONDS = 60

# The accepted width / height range for each common aspect ratio.
ASPECT_RATIOS = {"9:16": (0.55, 0.58), "16:9": (1.75, 1.80), "1:1": (0.98, 1.02)}


class PostFields:
    """Resolves a post's field names to column references. Fields missing from the mapping resolve to NULL."""

    def __init__(self, names: Iterable[str]):
        self.names = set(names)

    def __contains__(self, name: str) -> bool:
        return name in self.names

    def __getitem__(self, name: str) -> str:
        return sql.identifier(name) if name in self else "NULL"

    def shared(self, expression: str) -> str:
        """Mark an expensive expression over mapped fields as a common subexpression that may be evaluated only once."""
        return expression

    def elements(self, name: str) -> str:
        """Parse a field's JSON string as an array, reusing the pre-parsed ``parsed_column_name`` column if present."""
        if parsed_column_name(name) in self:
            return self[parsed_column_name(name)]
        return self.shared(json_values.parse(self[name], "array<variant>"))


def parsed_column_name(name: str) -> str:
    return f"_parsed_{name}"


def main_text(post: PostFields) -> str:
    return first_non_empty(
        *(
            post[name]
            for name in ("post_content", "description", "text")
            if name in post
        )
    )


def text_length(post: PostFields) -> str:
    return f"length({main_text(post)})"


def title_length(post: PostFields) -> str:
    return f"coalesce(length({post['title']}), 0)"


def hashtag_count(post: PostFields) -> str:
    return f"coalesce(array_size({post['hashtags']}), 0)"


def total_reactions(post: PostFields) -> str:
    return numbers.total(post["likes"])


def attachment_count(post: PostFields) -> str:
    return f"coalesce(array_size({post.elements('attachments')}), 0)"


def _has_attachment(post: PostFields, types: tuple[str, ...]) -> str:
    declared_type = json_values.text(json_values.member("item", "type"))
    return f"coalesce(exists({post.elements('attachments')}, item -> {media.has_type(declared_type, types)}), false)"


def has_video(post: PostFields) -> str:
    return _has_attachment(post, media.VIDEO_TYPES)


def has_image(post: PostFields) -> str:
    return _has_attachment(post, media.IMAGE_TYPES)


def has_music(post: PostFields) -> str:
    return f"({is_filled(post['music_id'])} OR {is_filled(post['music_title'])})"


def tiktok_engagement(post: PostFields) -> str:
    return numbers.total(post["digg_count"], post["comment_count"], post["share_count"])


def tiktok_engagement_rate(post: PostFields) -> str:
    return numbers.safe_divide(tiktok_engagement(post), post["play_count"])


def youtube_engagement(post: PostFields) -> str:
    return numbers.total(post["like_count"], post["comment_count"])


def youtube_engagement_rate(post: PostFields) -> str:
    return numbers.safe_divide(youtube_engagement(post), post["view_count"])


def aspect_ratio(post: PostFields) -> str:
    """Return the matching common aspect ratio, otherwise 'width:height', or 'unknown' without valid dimensions."""
    width = post["video_width"]
    height = post["video_height"]
    ratio = f"try_divide({width}, {height})"
    ratio_label = sql.label(
        {
            name: f"{ratio} >= {low}D AND {ratio} <= {high}D"
            for name, (low, high) in ASPECT_RATIOS.items()
        }
    )
    return f"if({width} > 0 AND {height} > 0, coalesce({ratio_label}, concat({width}, ':', {height})), 'unknown')"


def duration_seconds(post: PostFields) -> str:
    return times.duration_seconds(post["duration"])


def is_short(post: PostFields) -> str:
    return f"{duration_seconds(post)} BETWEEN 1 AND {SHORT_VIDEO_SECONDS}"


def _weighted_score(*weighted_conditions: tuple[float, str]) -> str:
    weighted_sum = " + ".join(
        f"if({condition}, {weight}D, 0D)" for weight, condition in weighted_conditions
    )
    return f"(({weighted_sum}) / 10)"


def facebook_quality(post: PostFields) -> str:
    """Score a Facebook post's completeness from 0 to 1."""
    num_attachments = (
        post["media_count"] if "media_count" in post else attachment_count(post)
    )
    return _weighted_score(
        (4, is_filled(post["post_content"])),
        (2, f"{post['likes']} > 0 OR {post['comments']} > 0"),
        (2, f"{num_attachments} > 0"),
        (1, is_filled(post["page_name"])),
        (1, f"{post['date_posted']} IS NOT NULL"),
    )


def tiktok_quality(post: PostFields) -> str:
    """Score a TikTok post's completeness from 0 to 1."""
    return _weighted_score(
        (3, is_filled(post["description"])),
        (3, f"{post['digg_count']} > 0 OR {post['comment_count']} > 0"),
        (2, f"{is_filled(post['video_url'])} AND {post['duration_seconds']} <> 0"),
        (1, is_filled(post["author_name"])),
        (1, f"{post['date_posted']} IS NOT NULL"),
    )


def youtube_quality(post: PostFields) -> str:
    """Score a YouTube post's completeness from 0 to 1."""
    return _weighted_score(
        (2, is_filled(post["title"])),
        (2, is_filled(post["description"])),
        (2.5, f"{post['like_count']} > 0 AND {post['view_count']} > 0"),
        (1.5, f"{is_filled(post['thumbnail_url'])} AND {is_filled(post['duration'])}"),
        (1, is_filled(post["channel_name"])),
        (1, f"{post['published_at']} IS NOT NULL"),
    )


QUALITY_SCORERS = {
    "facebook": facebook_quality,
    "tiktok": tiktok_quality,
    "youtube": youtube_quality,
}
