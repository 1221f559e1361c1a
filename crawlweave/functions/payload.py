"""Expressions over a post's raw payload.

``value`` and its wrappers reference a column added by ``sources.raw_posts.parse_payloads``. That
column contains only the top-level keys referenced by a job's expressions.
"""

import re
from collections.abc import Iterable

from crawlweave.functions import json_values, sql, times
from crawlweave.platforms import by_platform

DOCUMENT_COLUMN = "_document"

_KEY_REFERENCE_PATTERN = re.compile(DOCUMENT_COLUMN + r"\.`((?:[^`]|``)*)`")


def value(path: str) -> str:
    """Extract the JSON value at a dotted path."""
    key = path.partition(".")[0].removesuffix(json_values.FIRST_ELEMENT)
    nested_path = path.removeprefix(key).removeprefix(".")
    top_level_field = f"{DOCUMENT_COLUMN}.{sql.identifier(key)}"
    return (
        json_values.member(top_level_field, nested_path)
        if nested_path
        else top_level_field
    )


def text(path: str) -> str:
    return json_values.text(value(path))


def filled_text(*paths: str) -> str:
    """Return the first non-empty string at the given paths."""
    return json_values.first_non_empty_text(*map(value, paths))


def get_referenced_keys(expressions: Iterable[str]) -> set[str]:
    """Return the top-level payload keys referenced by the expressions."""
    return {
        key.replace("``", "`")
        for key in _KEY_REFERENCE_PATTERN.findall(" ".join(expressions))
    }


POST_ID = by_platform(lambda platform: text(platform.id_key))
DATE_TEXT = by_platform(lambda platform: text(platform.date_key))
UPLOAD_DATE = times.upload_date(DATE_TEXT)
