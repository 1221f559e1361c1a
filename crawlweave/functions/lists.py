"""Extract tags, mentions, reactions, attachments and links from JSON arrays.

Order and duplicates are preserved, elements of the wrong type are dropped, and a missing array yields [].
"""

from crawlweave.functions import json_values, numbers, sql, text


def _clean_string_array(value: str, element_expr: str) -> str:
    cleaned = f"transform({json_values.elements(value)}, element -> {element_expr})"
    return f"coalesce(filter({cleaned}, cleaned -> cleaned <> ''), array())"


def normalize_hashtags(value: str) -> str:
    """Strip leading #s from each string, then lowercase and trim it. Empty results are dropped."""
    return _clean_string_array(
        value,
        text.strip(f"lower(trim(LEADING '#' FROM {json_values.text('element')}))"),
    )


def normalize_keywords(value: str) -> str:
    """Lowercase and trim each string. Empty results are dropped."""
    return _clean_string_array(
        value, text.strip(f"lower({json_values.text('element')})")
    )


def _extract_names(value: str, key: str, fallback_key: str, prefix: str) -> str:
    name_field = f"coalesce({json_values.member('element', key)}, {json_values.member('element', fallback_key)})"
    name = f"coalesce({json_values.text('element')}, {json_values.first_non_empty_text(name_field)})"
    names = f"transform({json_values.elements(value)}, element -> trim(LEADING '{prefix}' FROM {name}))"
    return f"coalesce(filter({names}, name -> name IS NOT NULL), array())"


def extract_hashtag_names(value: str) -> str:
    """Extract lowercase hashtag names from strings or tag objects, stripping leading #s."""
    return (
        f"transform({_extract_names(value, 'name', 'text', '#')}, name -> lower(name))"
    )


def extract_mention_names(value: str) -> str:
    """Extract usernames from strings or mention objects, stripping leading @s."""
    return _extract_names(value, "username", "name", "@")


def _item_text(key: str) -> str:
    return text.or_empty(json_values.text(f"item.{key}"))


def parse_reaction_types(value: str) -> str:
    """Parse each reaction object into a (type, count) struct."""
    reaction = sql.struct(
        type=_item_text("type"), count=numbers.safe_int("item.reaction_count")
    )
    return f"transform({json_values.parse_objects(value, 'type', 'reaction_count')}, item -> {reaction})"


def attachment_slots(value: str) -> str:
    """Parse each object into an (id, type, url, attachment_url) struct. Other elements become null in place."""
    keys = ("id", "type", "url", "attachment_url")
    attachment = sql.struct(**{key: _item_text(key) for key in keys})
    return f"transform({json_values.parse_objects_or_nulls(value, *keys)}, item -> if(item IS NULL, NULL, {attachment}))"


def parse_attachments(value: str) -> str:
    return f"filter({attachment_slots(value)}, slot -> slot IS NOT NULL)"


def parse_description_links(value: str) -> str:
    """Parse each object that has a URL into a (url, text) struct. Empty text falls back to the URL."""
    link = sql.struct(
        url=_item_text("url"),
        text=json_values.first_non_empty_text("item.text", "item.url"),
    )
    return f"filter(transform({json_values.parse_objects_or_nulls(value, 'url', 'text')}, item -> {link}), link -> link.url <> '')"


def extract_address_from_about(value: str) -> str:
    """Return the value of the first section of type ADDRESS, or '' if there is none."""
    addresses = f"filter({json_values.parse_objects_or_nulls(value, 'type', 'value')}, item -> {_item_text('type')} = 'ADDRESS')"
    return text.or_empty(
        f"get(transform({addresses}, item -> {_item_text('value')}), 0)"
    )


def summarize_reactions(reactions: str, likes: str) -> str:
    """Aggregate parsed reactions into (reactions, reactions_by_type), falling back to likes if they sum to zero."""
    total_count = f"aggregate({reactions}, 0L, (so_far, item) -> coalesce(try_add(so_far, item.count), so_far))"
    like_reaction = sql.struct(type="'Like'", count=likes)
    from_likes = sql.struct(
        reactions=likes,
        reactions_by_type=f"concat({reactions}, array({like_reaction}))",
    )
    from_reactions = sql.struct(reactions="counted", reactions_by_type=reactions)
    return sql.let(
        "counted",
        total_count,
        f"if(counted = 0 AND {likes} <> 0, {from_likes}, {from_reactions})",
    )
