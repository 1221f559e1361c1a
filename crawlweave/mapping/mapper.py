"""Apply a field mapping to raw records using only projections, with no shuffle."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from crawlweave.functions import json_values, metrics, payload, sql, text, times
from crawlweave.mapping.config import Field, FieldMapping
from crawlweave.mapping.rules import (
    JSON,
    TEXT,
    VALIDATIONS,
    Rules,
    Value,
    finalize_value,
)
from crawlweave.operators.text_scores import LANGUAGE, SENTIMENT
from crawlweave.platforms import PLATFORM_BY_NAME
from crawlweave.settings import PROCESSING_VERSION
from crawlweave.sources.raw_posts import CRAWL_CONTEXT, IS_OBJECT, parse_payloads


def post_key(post_id: str) -> str:
    """Build a mapped post's ``id`` from the post id and the row's crawl id, using '' for a missing part."""
    return f"concat({text.or_empty(post_id)}, '_', {text.or_empty('crawl_id')})"


def map_posts(
    records: DataFrame,
    mapping: FieldMapping,
    rules: Rules,
    run_time: datetime,
    passthrough_columns: Sequence[str] = (),
    extra: Mapping[str, str] | None = None,
    score_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Map one platform's records, dropping those whose ``payload`` is not a JSON object.

    The records must also have the crawl context columns and ``crawl_date``. The result contains the core columns,
    the mapping's fields in order, the ``passthrough_columns`` and the ``extra`` payload expressions. A dotted target
    field becomes a nested struct field. ``score_fn`` adds the text scores, and is called once every field that does
    not depend on them has been computed.
    """
    core_exprs = _core_columns(mapping, run_time)
    trailing_exprs = {**{name: name for name in passthrough_columns}, **(extra or {})}
    fields = {
        name: field
        for name, field in mapping.fields.items()
        if name not in core_exprs and name not in trailing_exprs
    }
    preprocessed = {
        name: _preprocess_field(field, rules)
        for name, field in fields.items()
        if field.source_field
    }
    finalized = {
        name: finalize_value(fields[name], Value(sql.identifier(name), value.data_type))
        for name, value in preprocessed.items()
    }

    score_dependent = {LANGUAGE, SENTIMENT} if score_fn else set()
    builder = _ProjectionBuilder([*core_exprs, *preprocessed, *score_dependent], fields)
    computed = {}
    for name, field in fields.items():
        if name not in preprocessed:
            computed[name] = rules.computed(field, builder)
            builder.names.add(name)
            if any(
                sql.identifier(dependency) in computed[name]
                for dependency in score_dependent
            ):
                score_dependent.add(name)

    # Use a separate projection for each step, because the next step references its results several times.
    initial_exprs = (
        core_exprs
        | trailing_exprs
        | {name: value.expression for name, value in preprocessed.items()}
    )
    posts = parse_payloads(
        records,
        [
            *initial_exprs.values(),
            *finalized.values(),
            *builder.helpers,
            *computed.values(),
        ],
    )
    posts = _project(
        posts.filter(IS_OBJECT),
        [*initial_exprs, payload.DOCUMENT_COLUMN],
        initial_exprs,
    )
    posts = _project(posts, posts.columns, finalized)
    posts = posts.selectExpr(
        "*", *(f"{expr} AS {name}" for expr, name in builder.helpers.items())
    )
    columns = [*core_exprs, *fields, *trailing_exprs]
    if deferred := {
        name: expr for name, expr in computed.items() if name in score_dependent
    }:
        required = [
            name
            for name in (payload.DOCUMENT_COLUMN, *builder.helpers.values())
            if name in " ".join(deferred.values())
        ]
        posts = score_fn(
            _project(
                posts,
                [name for name in columns + required if name not in deferred],
                computed,
            )
        )
    posts = _project(posts, columns, deferred or computed)
    if any("." in name for name in fields):
        nested_exprs = _nest_columns(
            {name: sql.identifier(name) for name in posts.columns}
        )
        posts = _project(posts, nested_exprs, nested_exprs)
    return posts


class _ProjectionBuilder(metrics.PostFields):
    """Tracks the fields defined so far and assigns a helper column to each common subexpression."""

    def __init__(self, names: Iterable[str], fields: Mapping[str, Field]):
        super().__init__(names)
        self._fields = fields
        self.helpers: dict[str, str] = {}

    def shared(self, expression: str) -> str:
        return self.helpers.setdefault(expression, f"_shared_{len(self.helpers)}")

    def elements(self, name: str) -> str:
        """Return a field's array elements, avoiding a second parse if the field is just a serialized payload array."""
        field = self._fields.get(name)
        if (
            not field
            or tuple(field.preprocessing) != ("json_to_string",)
            or field.validation
            or field.max_length
        ):
            return super().elements(name)
        source_elements = json_values.elements(payload.value(field.source_field))
        return self.shared(
            f"coalesce({source_elements}, {json_values.parse(self[name], 'array<variant>')})"
        )


def _core_columns(mapping: FieldMapping, run_time: datetime) -> dict[str, str]:
    platform = PLATFORM_BY_NAME.get(mapping.platform)
    core_exprs = {
        "id": post_key(
            payload.text(platform.id_key)
            if platform
            else payload.filled_text("id", "post_id")
        ),
        **{name: name for name in (*CRAWL_CONTEXT, "crawl_date")},
        "processed_date": sql.literal(run_time),
        "schema_version": sql.literal(mapping.version),
        "processing_version": sql.literal(PROCESSING_VERSION),
    }
    if platform:
        # Mappings fall back to the run time when the posting time is missing or unparseable, so flag those rows.
        core_exprs["date_posted_missing"] = (
            f"{times.timestamp(payload.text(platform.date_key))} IS NULL"
        )
    return core_exprs


def _preprocess_field(field: Field, rules: Rules) -> Value:
    """Return the preprocessed value. Raw JSON that will be validated as a string is converted once, here."""
    value = rules.preprocessed(field)
    if (
        value.data_type == JSON
        and field.target_type == "STRING"
        and field.validation in VALIDATIONS
    ):
        return Value(value.read_as(TEXT), TEXT)
    return value


def _project(
    df: DataFrame, names: Iterable[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Select the named columns, computing those that have an expression and passing the rest through."""
    quoted_names = {name: sql.identifier(name) for name in names}
    return df.selectExpr(
        *(
            f"{expressions.get(name, column)} AS {column}"
            for name, column in quoted_names.items()
        )
    )


def _nest_columns(expressions: Mapping[str, str]) -> dict[str, str]:
    children = defaultdict(dict)
    for path, expr in expressions.items():
        parent, _, subpath = path.partition(".")
        children[parent][subpath] = expr
    return {
        parent: members.get("") or sql.struct(**_nest_columns(members))
        for parent, members in children.items()
    }
