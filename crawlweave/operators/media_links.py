"""SQL expressions that extract media links and their metadata from each platform's payload."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from crawlweave.functions import json_values, media, payload, sql, times
from crawlweave.functions.text import matches_fully, or_empty, or_unknown

Link = Mapping[str, str]


def _build_link(media_type: str, *paths: str, **extra_fields: str) -> Link:
    """Build a link of the given type whose URL is the first non-empty string at the payload paths."""
    return {
        "media_type": sql.literal(media_type),
        "media_url": payload.filled_text(*paths),
        **extra_fields,
    }


_ATTACHMENT_KEYS = (
    "id",
    "type",
    "url",
    "video_url",
    "video_length",
    "attachment_url",
    "media_type",
    "width",
    "height",
)
_VIDEO_URL = json_values.first_non_empty_text("item.video_url")
_IS_IMAGE = media.has_type(json_values.text("item.type"), media.IMAGE_TYPES)
_IMAGE_URL = f"if({_IS_IMAGE}, {json_values.first_non_empty_text('item.url')}, NULL)"


def _if_video(video_expr: str, otherwise: str = "NULL") -> str:
    return f"if({_VIDEO_URL} IS NOT NULL, {video_expr}, {otherwise})"


def _build_attachment_link(**extra_fields: str) -> Link:
    """Build a Facebook attachment link. Fields can reference the attachment as ``item`` and its index as ``place``."""
    return {
        "media_type": _if_video("'video'", "'image'"),
        "media_url": f"coalesce({_VIDEO_URL}, {_IMAGE_URL})",
        **extra_fields,
    }


@dataclass(frozen=True)
class LinkScheme:
    """Link extraction rules: Facebook attachments first, then each platform's single-value links in order."""

    attachment: Link
    single: Mapping[str, Sequence[Link]]

    def links(self, *extra_fields: str) -> str:
        """Return a payload expression for the post's array of (media_type, media_url, *extra_fields) structs."""

        def to_struct(link: Link) -> str:
            fields = {"platform_metadata": "'{}'", **link}
            return sql.struct(
                **{
                    name: fields.get(name, "NULL")
                    for name in ("media_type", "media_url", *extra_fields)
                }
            )

        links_by_platform = {
            platform: sql.array(map(to_struct, links))
            for platform, links in self.single.items()
        }
        attachment_struct = to_struct(self.attachment)
        attachments = json_values.parse_objects_or_nulls(
            payload.value("attachments"),
            *(key for key in _ATTACHMENT_KEYS if f"item.{key}" in attachment_struct),
        )
        links_by_platform["facebook"] = (
            f"concat(transform({attachments}, (item, place) -> {attachment_struct}), {links_by_platform['facebook']})"
        )
        return f"filter({sql.case_by_value('platform', links_by_platform)}, link -> link.media_url IS NOT NULL)"


def _payload_text_by_platform(
    facebook: Sequence[str], tiktok: Sequence[str], youtube: Sequence[str]
) -> str:
    paths = {"facebook": facebook, "tiktok": tiktok, "youtube": youtube}
    return sql.case_by_value(
        "platform",
        {platform: payload.filled_text(*keys) for platform, keys in paths.items()},
    )


# Post-level fields included with each link. post_id is null if the post has no ID.
POST_CONTEXT = {
    "post_id": _payload_text_by_platform(["post_id", "id"], ["id"], ["id", "video_id"]),
    "post_url": or_empty(
        _payload_text_by_platform(
            ["post_url", "url"], ["webVideoUrl"], ["url", "video_url"]
        )
    ),
    "date_text": or_empty(
        _payload_text_by_platform(
            ["date_posted"], ["createTimeISO"], ["date", "publishedAt"]
        )
    ),
}


def _id_with_suffix(suffix: str, *paths: str) -> str:
    return f"concat({or_unknown(payload.filled_text(*paths))}, {sql.literal(suffix)})"


def _metadata(**values: str) -> str:
    """Serialize the provider's raw values as a JSON object, with null for missing values."""
    return json_values.restore_raw_json(json_values.serialize(sql.struct(**values)))


_TIKTOK_VIDEO_METADATA = _metadata(
    **{
        key: payload.value(f"videoMeta.{key}")
        for key in ("duration", "width", "height", "format")
    }
)
_YOUTUBE_VIDEO_METADATA = _metadata(
    duration=payload.value("duration"),
    title=payload.value("title"),
    view_count=payload.value("viewCount"),
)

# Used for batch requests and tracking. Every link has its own media_id.
STANDARD_SCHEME = LinkScheme(
    _build_attachment_link(
        media_id=f"coalesce({json_values.text('item.id')}, concat('fb_attach_', place))",
        thumbnail_url=_if_video(json_values.text("item.url")),
        attachment_url=json_values.text("item.attachment_url"),
        platform_metadata=_if_video(
            _metadata(media_type="item.media_type", video_length="item.video_length"),
            _metadata(media_type="item.media_type"),
        ),
    ),
    {
        "facebook": [
            _build_link("profile_image", "page_logo", media_id="'page_logo'"),
            _build_link("image", "post_image", media_id="'post_featured_image'"),
        ],
        "tiktok": [
            _build_link(
                "video",
                "webVideoUrl",
                "video_url",
                media_id=_id_with_suffix("", "id"),
                platform_metadata=_TIKTOK_VIDEO_METADATA,
            ),
            _build_link(
                "thumbnail",
                "videoMeta.coverUrl",
                "videoMeta.cover",
                media_id=_id_with_suffix("_cover", "id"),
            ),
            _build_link(
                "profile_image",
                "authorMeta.avatar",
                media_id=_id_with_suffix("_avatar", "authorMeta.id"),
            ),
        ],
        "youtube": [
            _build_link(
                "video",
                "url",
                "video_url",
                media_id=_id_with_suffix("", "id", "video_id"),
                platform_metadata=_YOUTUBE_VIDEO_METADATA,
            ),
            _build_link(
                "thumbnail",
                "thumbnailUrl",
                "thumbnail",
                media_id=_id_with_suffix("_thumbnail", "id", "video_id"),
            ),
            _build_link(
                "profile_image",
                "channel_metadata.avatar_url",
                media_id=_id_with_suffix("_avatar", "channelId"),
            ),
            _build_link(
                "banner_image",
                "channel_metadata.banner_url",
                media_id=_id_with_suffix("_banner", "channelId"),
            ),
        ],
    },
)

# Used for single download requests. Only Facebook links have a media_id; the rest are identified by post ID.
SINGLE_DOWNLOAD_SCHEME = LinkScheme(
    _build_attachment_link(media_id=or_unknown(json_values.text("item.id"))),
    {
        "facebook": [
            _build_link("profile_image", "page_logo", media_id="'page_logo'"),
            _build_link("post_image", "post_image", media_id="'post_image'"),
        ],
        "tiktok": [
            _build_link("video", "webVideoUrl"),
            _build_link("thumbnail", "videoMeta.coverUrl"),
            _build_link("profile_image", "authorMeta.avatar"),
        ],
        "youtube": [
            _build_link("video", "url", "video_url"),
            _build_link("thumbnail", "thumbnailUrl"),
            _build_link(
                "profile_image", "channel_metadata.avatar_url", "channelAvatarUrl"
            ),
            _build_link(
                "banner_image", "channel_metadata.banner_url", "channelBannerUrl"
            ),
        ],
    },
)

_VIDEO_LENGTH_TEXT = json_values.text("item.video_length")
_VIDEO_LENGTH_NUMERIC = f"if({matches_fully(_VIDEO_LENGTH_TEXT, '[0-9]+')}, try_cast({_VIDEO_LENGTH_TEXT} AS double), NULL)"
_TIKTOK_DIMENSIONS = {
    dimension: json_values.whole_number(payload.value(f"videoMeta.{dimension}"))
    for dimension in ("width", "height")
}

# Extracts links along with their duration_seconds, width and height.
MEASUREMENT_SCHEME = LinkScheme(
    _build_attachment_link(
        duration_seconds=_if_video(
            f"coalesce({json_values.whole_number('item.video_length')}, {_VIDEO_LENGTH_NUMERIC}) / 1000"
        ),
        width=json_values.whole_number("item.width"),
        height=json_values.whole_number("item.height"),
    ),
    {
        "facebook": [_build_link("profile_image", "page_logo")],
        "tiktok": [
            _build_link(
                "video",
                "webVideoUrl",
                duration_seconds=json_values.number(
                    payload.value("videoMeta.duration")
                ),
                **_TIKTOK_DIMENSIONS,
            ),
            _build_link("thumbnail", "videoMeta.coverUrl", **_TIKTOK_DIMENSIONS),
            _build_link("profile_image", "authorMeta.avatar"),
        ],
        "youtube": [
            _build_link(
                "video",
                "url",
                "video_url",
                duration_seconds=times.clock_seconds(
                    payload.text("duration"), bare_seconds=True
                ),
            ),
            _build_link("thumbnail", "thumbnailUrl"),
            _build_link("profile_image", "channelAvatarUrl"),
            _build_link("banner_image", "channelBannerUrl"),
        ],
    },
)

# Estimated size of a post's video. Facebook payloads have no usable duration.
VIDEO_MEGABYTES = media.video_megabytes(
    sql.case_by_value(
        "platform",
        {
            "tiktok": payload.value("videoMeta.duration"),
            "youtube": payload.value("duration"),
        },
    )
)

# Payload expressions used to build batch requests and tracking rows.
LINKS_WITH_CONTEXT = {
    **POST_CONTEXT,
    "links": STANDARD_SCHEME.links(
        "media_id", "thumbnail_url", "attachment_url", "platform_metadata"
    ),
    "video_size": VIDEO_MEGABYTES,
}
