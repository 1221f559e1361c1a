"""Platform-specific configuration for all supported platforms."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from crawlweave.functions import sql


@dataclass(frozen=True)
class Platform:
    """A platform's payload keys, table and column names.

    ``signature`` holds the payload keys that identify the platform's posts. ``columns`` maps
    each cross-platform column name to the corresponding column in this platform's table.
    """

    name: str
    table: str
    id_key: str
    date_key: str
    signature: tuple[str, ...]
    minimum_quality: float
    columns: Mapping[str, str]


FACEBOOK = Platform(
    name="facebook",
    table="facebook_posts",
    id_key="post_id",
    date_key="date_posted",
    signature=("post_id", "url", "date_posted"),
    minimum_quality=0.3,
    columns={
        "post_id": "post_id",
        "posted_at": "date_posted",
        "post_text": "post_content",
        "account_id": "user_profile_id",
        "account_name": "page_name",
        "verified": "page_verified",
        "followers": "page_followers",
        "likes": "likes",
        "comments": "comments",
        "shares": "shares",
        "views": "video_views",
    },
)
TIKTOK = Platform(
    name="tiktok",
    table="tiktok_posts",
    id_key="id",
    date_key="createTimeISO",
    signature=("id", "webVideoUrl", "createTimeISO"),
    minimum_quality=0.3,
    columns={
        "post_id": "video_id",
        "posted_at": "date_posted",
        "post_text": "description",
        "account_id": "user_profile_id",
        "account_name": "author_name",
        "verified": "author_verified",
        "followers": "author_follower_count",
        "likes": "digg_count",
        "comments": "comment_count",
        "shares": "share_count",
        "views": "play_count",
        "text_language": "text_language",
    },
)
YOUTUBE = Platform(
    name="youtube",
    table="youtube_videos",
    id_key="id",
    date_key="date",
    signature=("id", "url", "title", "channelId"),
    minimum_quality=0.4,
    columns={
        "post_id": "video_id",
        "posted_at": "published_at",
        "post_text": "description",
        "account_id": "channel_id",
        "account_name": "channel_name",
        "verified": "channel_verified",
        "followers": "channel_subscriber_count",
        "likes": "like_count",
        "comments": "comment_count",
        "views": "view_count",
    },
)

PLATFORMS = (FACEBOOK, TIKTOK, YOUTUBE)
PLATFORM_BY_NAME = {platform.name: platform for platform in PLATFORMS}


def by_platform(build_expr: Callable[[Platform], str], column: str = "platform") -> str:
    """Build a CASE expression with one branch per platform. Unsupported platforms yield null."""
    return sql.case_by_value(
        column, {platform.name: build_expr(platform) for platform in PLATFORMS}
    )


def is_supported(column: str = "platform") -> str:
    """Return a predicate, never null, that tests whether the column exactly matches a supported platform name."""
    return f"coalesce({sql.is_in(column, PLATFORM_BY_NAME)}, false)"
