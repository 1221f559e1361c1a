"""Locate the start and end offsets of values in strict JSON, with no limit on string length or nesting depth.

Spark's parser rejects an entire document if one value exceeds its limits, and it reformats numbers.
"""

import json
import re
from collections.abc import Callable

_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")
_TOKEN_PATTERN = re.compile(
    r"""("(?:[^"\\]++|\\.)*+")\s*(:)?|[\[\]{}]|[^\s\[\]{},]++"""
)
_CLOSING_BRACKETS = {"[": "]", "{": "}"}


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


# Numbers are validated but not converted, since some are too long to convert.
_decode = json.JSONDecoder(
    parse_int=len, parse_float=len, parse_constant=_reject_constant
).raw_decode


def skip_whitespace(text: str, pos: int) -> int:
    return _WHITESPACE_PATTERN.match(text, pos).end()


def _consume_delimiter(text: str, pos: int, delimiter: str) -> int:
    if not text.startswith(delimiter, pos):
        raise json.JSONDecodeError(f"expected {delimiter}", text, pos)
    return skip_whitespace(text, pos + 1)


def _find_member_start(
    text: str,
    pos: int,
    closing_bracket: str,
    is_first: bool,
    on_key: Callable[[str], None] | None = None,
) -> tuple[str | None, int]:
    """Return the next member's key (None in an array) and the start offset of its value."""
    if not is_first:
        pos = _consume_delimiter(text, pos, ",")
    if closing_bracket == "]":
        return None, pos
    _consume_delimiter(text, pos, '"')
    key, pos = _decode(text, pos)
    if on_key:
        on_key(key)
    return key, _consume_delimiter(text, skip_whitespace(text, pos), ":")


def find_value_end(text: str, pos: int) -> int:
    """Return the end offset of the value starting at ``pos``. Raise ``ValueError`` if it is not valid JSON."""
    try:
        return _decode(text, pos)[1]
    except RecursionError:
        bracket_stack = []
    while True:
        if opens_container := text[pos : pos + 1] in _CLOSING_BRACKETS:
            bracket_stack.append(_CLOSING_BRACKETS[text[pos]])
        pos = pos + 1 if opens_container else _decode(text, pos)[1]
        while text.startswith(bracket_stack[-1], pos := skip_whitespace(text, pos)):
            pos, opens_container = pos + 1, False
            bracket_stack.pop()
            if not bracket_stack:
                return pos
        _, pos = _find_member_start(text, pos, bracket_stack[-1], opens_container)


def walk_container(
    text: str,
    pos: int,
    read_member: Callable[[str | None, int], int],
    on_key: Callable[[str], None] | None = None,
) -> int:
    """Traverse the array or object starting at ``pos`` and return its end offset.

    ``read_member`` receives each key (None in an array) and its value's start offset, and returns the value's end.
    ``on_key`` is called as soon as a key is parsed, even if the input after it is malformed.
    """
    closing_bracket = _CLOSING_BRACKETS[text[pos]]
    is_first = True
    pos += 1
    while not text.startswith(closing_bracket, pos := skip_whitespace(text, pos)):
        pos = read_member(
            *_find_member_start(text, pos, closing_bracket, is_first, on_key)
        )
        is_first = False
    return pos + 1


def values_by_path(text: str) -> list[tuple[str, str]]:
    """Flatten a valid JSON object into the dotted path and raw text of each non-object value.

    An array counts as one value. If its first element is an object, that object is also flattened under ``[0]``.
    """
    values = []
    segments = []
    stack = []
    key = ""
    prev_char = ""
    for token in _TOKEN_PATTERN.finditer(text):
        char = token[0][0]
        if token[2]:
            key = json.loads(token[1]).encode(errors="replace").decode()
        elif char in "]}":
            start, should_emit = stack.pop()
            if should_emit and char == "]":
                values.append(("".join(segments)[2:], text[start : token.end()]))
            segments.pop()
        else:
            start, should_emit = stack[-1] if stack else (token.start(), True)
            in_array = text[start] == "["
            should_emit = should_emit and (not in_array or prev_char + char == "[{")
            segment = "[0]" if in_array else f".{key}"
            if char in _CLOSING_BRACKETS:
                stack.append((token.start(), should_emit))
                segments.append(segment)
            elif should_emit:
                values.append(("".join([*segments, segment])[2:], token[1] or token[0]))
        prev_char = char
    return values
