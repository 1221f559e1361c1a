"""Helpers for quoting values and building SQL expressions."""

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

from crawlweave.settings import to_utc


def literal(value: str | bool | int | float | date | datetime | None) -> str:
    """Format a Python value as an escaped SQL literal. All external values must go through this function."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value).lower()
        case float():
            return f"{value!r}D"
        case datetime():
            return f"TIMESTAMP '{to_utc(value).isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def constant(value: list | dict, data_type: str) -> str:
    """Encode nested lists and dicts as a single expression that Spark constant-folds during planning."""
    return f"from_json({literal(json.dumps(value, ensure_ascii=False))}, {literal(data_type)})"


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def to_aliased_columns(
    expressions: Mapping[str, str] | None = None, /, **extra_expressions: str
) -> list[Column]:
    """Convert a mapping of names to expressions into aliased columns for ``select`` or ``agg``."""
    return [
        expr(f"{value} AS {identifier(name)}")
        for name, value in {**(expressions or {}), **extra_expressions}.items()
    ]


def evaluate_once(name: str, expression: str) -> Column:
    """Build a column that is evaluated exactly once per row.

    Predicate pushdown through a plain projection inlines the expression into the filter, which would
    parse each payload twice. Spark never inlines the output of a generator.
    """
    return expr(f"explode(array({expression})) AS {identifier(name)}")


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def struct(*columns: str, **fields: str) -> str:
    """Build a struct from the named columns, followed by the given fields."""
    all_fields = {**{column: identifier(column) for column in columns}, **fields}
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in all_fields.items())
        + ")"
    )


def array(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def is_in(expression: str, values: Iterable[str | int]) -> str:
    in_list = ", ".join(map(literal, values))
    return f"{expression} IN ({in_list})" if in_list else "false"


def case_when(branches: Iterable[tuple[str, str]], default: str = "NULL") -> str:
    """Build a CASE expression from (condition, result) pairs, evaluated in order."""
    clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {clauses} ELSE {default} END" if clauses else default


def label(conditions: Mapping[str, str], default: str | None = None) -> str:
    """Build a CASE expression that returns the first label whose condition is true."""
    return case_when(
        ((condition, literal(name)) for name, condition in conditions.items()),
        literal(default),
    )


def case_by_value(
    expression: str, results: Mapping[str, str], default: str = "NULL"
) -> str:
    """Build a CASE expression that looks up the value of ``expression`` in ``results``."""
    return case_when(
        (
            (f"{expression} = {literal(value)}", result)
            for value, result in results.items()
        ),
        default,
    )
