"""Strict JSON parsing and typed accessors for the resulting VARIANT values.

A value is *missing*, and reads as null, when it is absent, JSON null or not of the requested
type: the number 7 is not a string, and the string "true" is not a boolean.

Numbers and nesting depths that exceed VARIANT's limits are stored as *raw JSON*: a binary value (a type JSON lacks)
holding a marker followed by the source text. ``restore_raw_json`` substitutes that text back into serialized JSON.
"""

import base64
import secrets
from collections.abc import Iterable

from crawlweave.functions import sql

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"
_END_MARKER = "crawlweave_reached_the_end"

# Input that Spark parses lossily: numbers that exceed decimal or double precision or have a huge exponent, and
# keys with surrogate escapes, because lone surrogates all become '?' and can make distinct keys collide.
_LONG_NUMBER_PATTERN = (
    r"\s*+-?+(?:[0-9.]{39}|[0-9.]{19,}+[eE]|[0-9.]++[eE][+-]?+[0-9]{3})"
)
_SURROGATE_KEY_PATTERN = r"""u[dD][89a-fA-F](?:[^"\\]++|\\(?!u[dD]).)*+"\s*+:"""
_LOSSY_PARSE_PATTERN = rf"[:,\[\\](?:{_LONG_NUMBER_PATTERN}|{_SURROGATE_KEY_PATTERN})"

# Randomized per process so that input cannot spoof a raw JSON value. Its length aligns with base64's 3-byte groups.
RAW_JSON_MARKER = secrets.token_hex(12)
_SERIALIZED_MARKER = sql.literal(
    '"' + base64.b64encode(RAW_JSON_MARKER.encode()).decode()
)

FIRST_ELEMENT = "[0]"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def parse(text: str, shape: str = "variant") -> str:
    """Parse text as exactly one strict JSON value of type ``shape``, returning null if it is invalid.

    Input that exceeds Spark's parser limits also yields null. ``sources.json_documents.with_parsed_json`` has no
    such limits.
    """
    # Spark's parsers ignore trailing content after the first value and recover from some errors. To detect
    # both, append a sentinel key and require it to be the next key parsed after the value.
    wrapped = f"""concat('{{"pair":{{"value":', {text}, ',"{_END_MARKER}":null}}}}')"""
    parsed = f"from_json({wrapped}, {sql.literal(f'pair map<string, {shape}>, corrupt string')}, {_STRICT_JSON_OPTIONS})"
    is_valid = (
        f"parsed.corrupt IS NULL AND get(map_keys(parsed.pair), 1) = '{_END_MARKER}'"
    )
    return sql.let("parsed", parsed, f"if({is_valid}, parsed.pair['value'], NULL)")


def null_if_lossy(text: str) -> str:
    """Return the JSON text, or null if parsing might alter one of its numbers or keys."""
    return f"if({text} RLIKE {sql.literal(_LOSSY_PARSE_PATTERN)}, NULL, {text})"


def wrap_raw_json(text: str) -> str:
    """Wrap valid JSON text in a VARIANT without parsing it."""
    return f"cast(binary(concat('{RAW_JSON_MARKER}', {text})) AS variant)"


def contains_raw_json(serialized: str) -> str:
    """Check whether a serialized array or object contains a raw JSON value."""
    return f"contains({serialized}, {_SERIALIZED_MARKER})"


def restore_raw_json(serialized: str) -> str:
    """Replace each raw JSON value in serialized output with its source text."""
    source_text = """string(unbase64(substring_index(piece, '"', 1)))"""
    restored_segment = f"""if(number = 0, piece, concat({source_text}, substring(piece, instr(piece, '"') + 1)))"""
    segments = f"transform(split(written, {_SERIALIZED_MARKER}), (piece, number) -> {restored_segment})"
    without_marker = f"replace(written, '{RAW_JSON_MARKER}')"
    return sql.let(
        "written",
        serialized,
        f"if({contains_raw_json('written')}, concat_ws('', {segments}), {without_marker})",
    )


def writes_json(expression: str) -> bool:
    """Check whether an expression uses ``restore_raw_json``."""
    return _SERIALIZED_MARKER in expression


def serialize(value: str) -> str:
    """Serialize to JSON, preserving null fields, microseconds and unescaped non-ASCII characters."""
    return f"to_json({value}, map('ignoreNullFields', 'false', 'timestampFormat', {sql.literal(TIMESTAMP_FORMAT)}))"


def object_schema(keys: Iterable[str]) -> str:
    """Build the schema for reading the given keys of an object, so that the parser can skip all others."""
    keys = sorted(set(keys)) or ["_"]
    if len({key.lower() for key in keys}) < len(keys):
        # Struct field names cannot differ only by case, but map keys can.
        return "map<string, variant>"
    return (
        "struct<" + ", ".join(f"{sql.identifier(key)}: variant" for key in keys) + ">"
    )


def try_convert(value: str, data_type: str) -> str:
    """Cast a VARIANT using Spark's lenient conversion rules, returning null on failure."""
    return f"try_variant_get({value}, '$', {sql.literal(data_type)})"


def member(value: str, path: str) -> str:
    """Extract the value at a dotted path, or null if it is absent. ``[0]`` selects an array's first element."""
    json_path = "$"
    for segment in path.split("."):
        key = segment.removesuffix(FIRST_ELEMENT)
        if segment != FIRST_ELEMENT:
            json_path += f"['{key}']" if '"' in key else f'["{key}"]'
        json_path += segment.removeprefix(key)
    return f"try_variant_get({value}, {sql.literal(json_path)}, 'variant')"


def is_string(value: str) -> str:
    return f"schema_of_variant({value}) = 'STRING'"


def is_number(value: str) -> str:
    return f"substring(schema_of_variant({value}), 1, 6) IN ('BIGINT', 'DECIMA', 'DOUBLE', 'BINARY')"


def is_object(value: str) -> str:
    return f"{try_convert(value, object_schema([]))} IS NOT NULL"


def is_present(value: str) -> str:
    """Check that the value is neither SQL null nor JSON null."""
    return f"({value} IS NOT NULL AND NOT is_variant_null({value}))"


def kind(value: str) -> str:
    """Return the JSON type name: absent, null, boolean, number, string, array or object."""
    type_names = "map('', 'absent', 'VOI', 'null', 'BOO', 'boolean', 'STR', 'string', 'ARR', 'array', 'OBJ', 'object')"
    return f"coalesce({type_names}[coalesce(substring(schema_of_variant({value}), 1, 3), '')], 'number')"


def text(value: str) -> str:
    return f"if({is_string(value)}, cast({value} AS string), NULL)"


def first_non_empty_text(*values: str) -> str:
    """Return the first value that is a non-empty string."""
    return sql.case_when(
        (
            f"{is_string(value)} AND cast({value} AS string) <> ''",
            f"cast({value} AS string)",
        )
        for value in values
    )


def flag(value: str) -> str:
    return f"if(schema_of_variant({value}) = 'BOOLEAN', {try_convert(value, 'boolean')}, NULL)"


def number(value: str) -> str:
    from_raw_json = f"try_cast(replace(string({value}), '{RAW_JSON_MARKER}') AS double)"
    return f"if({is_number(value)}, coalesce({try_convert(value, 'double')}, {from_raw_json}), NULL)"


def whole_number(value: str) -> str:
    return f"if({number(value)} % 1 = 0, {try_convert(value, 'bigint')}, NULL)"


def entries(value: str) -> str:
    """Convert a JSON object to a map of VARIANT values."""
    return try_convert(value, "map<string, variant>")


def elements(value: str) -> str:
    return try_convert(value, "array<variant>")


def parse_objects_or_nulls(value: str, *keys: str) -> str:
    """Parse each object in an array into a struct of the given keys. Other elements become null."""
    return f"coalesce({try_convert(value, f'array<{object_schema(keys)}>')}, array())"


def parse_objects(value: str, *keys: str) -> str:
    """Parse an array like ``parse_objects_or_nulls``, but drop elements that are not objects."""
    return f"filter({parse_objects_or_nulls(value, *keys)}, slot -> slot IS NOT NULL)"


def texts(value: str) -> str:
    """Convert an array's elements to strings, serializing non-string elements as JSON."""
    return f"transform({try_convert(value, 'array<string>')}, element -> coalesce({restore_raw_json('element')}, 'null'))"


def json_to_string(value: str) -> str:
    """Return strings unchanged, other values serialized as JSON, and '' for absent or null values."""
    return f"coalesce({restore_raw_json(f'cast({value} AS string)')}, '')"
