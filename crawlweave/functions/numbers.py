"""Parse numbers from JSON values, which providers may send as numbers, strings or malformed data."""

from crawlweave.functions import json_values, sql, text

_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)?"


def _parse_numeric_text(value: str, pattern: str, data_type: str) -> str:
    # Validate before casting: a failed cast constructs an exception, which makes malformed input slow.
    string_value = f"cast({value} AS string)"
    is_numeric = text.matches_fully(
        string_value, f"{text.WHITESPACE}*+{pattern}{text.WHITESPACE}*+"
    )
    return f"if({is_numeric}, try_cast(regexp_extract({string_value}, {sql.literal(pattern)}, 0) AS {data_type}), NULL)"


def safe_int(value: str) -> str:
    """Convert a JSON value to bigint, returning 0 for invalid input or 64-bit overflow.

    Numbers are truncated toward zero, integer strings are parsed, and true becomes 1.
    """
    from_text = _parse_numeric_text(value, _INTEGER_PATTERN, "bigint")
    return f"coalesce(if({json_values.is_string(value)}, {from_text}, {json_values.try_convert(value, 'bigint')}), 0L)"


def parse_decimal(value: str) -> str:
    """Convert a number or numeric string to double, returning null for anything else."""
    return f"if({json_values.is_string(value)}, {_parse_numeric_text(value, _DECIMAL_PATTERN, 'double')}, {json_values.number(value)})"


def safe_float(value: str) -> str:
    return f"coalesce({parse_decimal(value)}, 0D)"


def total(*counts: str) -> str:
    """Sum the counts, treating nulls as 0. Overflow yields null for that row instead of failing the job."""
    sum_expr, *remaining_terms = (f"coalesce({count}, 0L)" for count in counts)
    for term in remaining_terms:
        sum_expr = f"try_add({sum_expr}, {term})"
    return sum_expr


def safe_divide(numerator: str, denominator: str) -> str:
    """Return the quotient if the denominator is positive, otherwise 0."""
    return f"if({denominator} > 0, try_divide({numerator}, {denominator}), 0D)"
