"""Encode strict JSON of any depth and length as a Parquet VARIANT, using four-byte sizes and offsets."""

import json
import struct
from collections.abc import Collection
from itertools import accumulate

from crawlweave.sources.json_spans import (
    skip_whitespace,
    find_value_end,
    walk_container,
)

# Spark reads a VARIANT recursively and limits its size, so cap both nesting depth and bytes.
MAX_DEPTH = 64
MAX_BYTES = 127 << 20

# Header bytes of the VARIANT binary encoding.
_ENCODED_LITERALS = {"null": b"\x00", "true": b"\x04", "false": b"\x08"}
_INT64 = b"\x18"
_DOUBLE = b"\x1c"
_DECIMAL = b"\x28"
_BINARY = b"\x3c"
_STRING = b"\x40"
_ARRAY = b"\x1f"
_OBJECT = b"\x7e"
_METADATA = b"\xc1"

_MAX_DECIMAL_PRECISION = 38


def _encode_utf8(text: str) -> bytes:
    """Encode as UTF-8, replacing JSON's unpaired surrogates with '?' as the JVM does. In keys they stay escaped."""
    return text.encode(errors="replace")


def _encode_length_prefixed(header: bytes, content: bytes) -> bytes:
    return header + struct.pack("<I", len(content)) + content


def _encode_container(
    header: bytes, values: list[bytes], ids: Collection[int] = ()
) -> bytes:
    header_fields = [len(values), *ids, *accumulate(map(len, values), initial=0)]
    return b"".join(
        [header, struct.pack(f"<{len(header_fields)}I", *header_fields), *values]
    )


def _encode_number(literal: str) -> bytes | None:
    """Encode a JSON number as Spark's parser would, or return None if it is too large for a decimal."""
    if abs(float_value := float(literal)) >= 10.0**_MAX_DECIMAL_PRECISION:
        return None
    integer_part, _, fraction = literal.partition(".")
    if (
        "e" in literal.lower()
        or len(integer_part.lstrip("-0") + fraction) > _MAX_DECIMAL_PRECISION
    ):
        return _DOUBLE + struct.pack("<d", float_value)
    unscaled = int(integer_part + fraction)
    if not fraction and -(2**63) <= unscaled < 2**63:
        return _INT64 + struct.pack("<q", unscaled)
    return (
        _DECIMAL + bytes([len(fraction)]) + unscaled.to_bytes(16, "little", signed=True)
    )


def to_variant(
    text: str, keys: Collection[str] | None, marker: str
) -> dict[str, bytes] | None:
    """Return the VARIANT value and metadata for ``text``, or None unless it is exactly one strict JSON value.

    If ``keys`` is given, other top-level keys are validated but omitted. Numbers of magnitude 1e38 or more and
    containers nested beyond ``MAX_DEPTH`` are stored as binary: ``marker`` followed by their source text. If an
    array or object exceeds ``MAX_BYTES``, its largest members are replaced with null until it fits.
    """
    ids: dict[str, int] = {}

    def parse_container(start: int, depth: int) -> tuple[bytes, int]:
        members: dict[str | int, bytes] = {}

        def parse_member(key: str | None, offset: int) -> int:
            if not depth and keys is not None and key not in keys:
                return find_value_end(text, offset)
            name = (
                len(members)
                if key is None
                else key.encode(errors="backslashreplace").decode()
            )
            members[name], end = parse_value(offset, depth + 1)
            return end

        end = walk_container(text, start, parse_member)
        excess_bytes = sum(len(member) + 8 for member in members.values()) - MAX_BYTES
        if excess_bytes > 0:
            for key in sorted(members, key=lambda key: -len(members[key])):
                excess_bytes, members[key] = (
                    excess_bytes - len(members[key]) + 1,
                    _ENCODED_LITERALS["null"],
                )
                if excess_bytes <= 0:
                    break
        if text[start] == "[":
            return _encode_container(_ARRAY, list(members.values())), end
        names = sorted(members, key=lambda name: name.encode("utf-16-be"))
        field_ids = [ids.setdefault(name, len(ids)) for name in names]
        return (
            _encode_container(_OBJECT, [members[name] for name in names], field_ids),
            end,
        )

    def parse_value(start: int, depth: int) -> tuple[bytes, int]:
        if (is_container := text.startswith(("[", "{"), start)) and depth < MAX_DEPTH:
            return parse_container(start, depth)
        raw_json = text[start : (end := find_value_end(text, start))]
        if raw_json[0] == '"':
            return (
                _encode_length_prefixed(_STRING, _encode_utf8(json.loads(raw_json))),
                end,
            )
        primitive = (
            None
            if is_container
            else _ENCODED_LITERALS.get(raw_json) or _encode_number(raw_json)
        )
        return (
            primitive
            or _encode_length_prefixed(_BINARY, _encode_utf8(marker + raw_json)),
            end,
        )

    try:
        encoded, end = parse_value(skip_whitespace(text, 0), 0)
    except ValueError:
        return None
    is_fully_parsed = skip_whitespace(text, end) == len(text)
    return (
        {
            "value": encoded,
            "metadata": _encode_container(_METADATA, list(map(_encode_utf8, ids))),
        }
        if is_fully_parsed
        else None
    )
