"""Named preprocessing, validation and computation rules, and the SQL expressions they build for a field."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from typing import NamedTuple

from crawlweave.functions import (
    json_values,
    lists,
    metrics,
    numbers,
    payload,
    sql,
    text,
    times,
)
from crawlweave.mapping.config import Field
from crawlweave.operators.text_scores import LANGUAGE, SENTIMENT

JSON = "variant"
TEXT = "string"
RECORDS = "array<struct>"

Computation = Callable[[metrics.PostFields], str]

VALIDATIONS = {
    "non_empty_string": text.has_content,
    "url_format": text.is_web_url,
    "email_format": text.is_email,
}

# How a JSON value is read as each Spark type when no preprocessing converts it.
_READERS = {
    TEXT: json_values.text,
    "bigint": json_values.whole_number,
    "double": json_values.number,
    "boolean": json_values.flag,
    "timestamp": lambda value: times.timestamp(json_values.text(value)),
    "date": lambda value: times.upload_date(json_values.text(value)),
    "array<string>": json_values.texts,
    "array<bigint>": lambda value: f"transform({json_values.elements(value)}, n -> {json_values.whole_number('n')})",
}


class Preprocessor(NamedTuple):
    """A preprocessing step: an expression builder with its input (``takes``) and output (``gives``) Spark types."""

    apply: Callable[[str], str]
    takes: str = TEXT
    gives: str = TEXT


class Value(NamedTuple):
    """A SQL expression and its Spark type."""

    expression: str
    data_type: str

    def as_json(self) -> str:
        if self.data_type == JSON:
            return self.expression
        is_nested = "<" in self.data_type
        return (
            f"to_variant_object({self.expression})"
            if is_nested
            else f"cast({self.expression} AS variant)"
        )

    def read_as(self, data_type: str) -> str:
        """Read the value as ``data_type``, returning null on a type mismatch."""
        if data_type == self.data_type:
            return self.expression
        return (
            self.as_json() if data_type == JSON else _READERS[data_type](self.as_json())
        )

    def stored_as(self, field: Field) -> str:
        """Return the value as the field's column type. Raw JSON must already match it; rule output is converted."""
        if field.target_type in ("JSON", "ARRAY<STRUCT>") and self.data_type != TEXT:
            return json_values.restore_raw_json(
                f"nullif(to_json({self.as_json()}), 'null')"
            )
        if self.data_type in (JSON, field.spark_type):
            return self.read_as(field.spark_type)
        return json_values.try_convert(self.as_json(), field.spark_type)


@dataclass(frozen=True)
class Rules:
    """Registry of preprocessors and computations. Unknown preprocessors are skipped; unknown computations yield null."""

    preprocessors: Mapping[str, Preprocessor]
    computations: Mapping[str, Computation]

    def with_preprocessor(
        self,
        name: str,
        apply: Callable[[str], str],
        input_type: str = TEXT,
        output_type: str = TEXT,
    ) -> "Rules":
        """Return a copy with the preprocessor added. ``apply`` receives null if the value is not of ``input_type``."""
        return replace(
            self,
            preprocessors={
                **self.preprocessors,
                name: Preprocessor(apply, input_type, output_type),
            },
        )

    def with_computation(self, name: str, compute: Computation) -> "Rules":
        """Return a copy with the computation added.

        ``compute`` may reference mapped fields, earlier computed fields and the payload.
        """
        return replace(self, computations={**self.computations, name: compute})

    def preprocessed(self, field: Field) -> Value:
        """Apply the field's preprocessing steps to its source value."""
        value = Value(payload.value(field.source_field), JSON)
        for step in filter(None, map(self.preprocessors.get, field.preprocessing)):
            value = Value(step.apply(value.read_as(step.takes)), step.gives)
        return value

    def mapped(self, field: Field) -> str:
        """Return the field's final value as a single expression over the payload."""
        value = self.preprocessed(field)
        if value.data_type == JSON or not (field.validation or field.max_length):
            return finalize_value(field, value)
        return sql.let(
            "prepared",
            value.expression,
            finalize_value(field, Value("prepared", value.data_type)),
        )

    def computed(self, field: Field, post: metrics.PostFields) -> str:
        compute = self.computations.get(field.computation)
        return f"try_cast({compute(post) if compute else 'NULL'} AS {field.spark_type})"


def is_valid(field: Field, value: Value) -> str:
    """Build the validation predicate for a preprocessed value. An unknown validation only checks for presence."""
    if not field.validation:
        return "true"
    validator = VALIDATIONS.get(field.validation)
    return (
        f"coalesce({validator(value.read_as(TEXT))}, false)"
        if validator
        else json_values.is_present(value.as_json())
    )


def is_too_long(field: Field, value: Value) -> str:
    if field.max_length <= 0:
        return "false"
    return f"coalesce(length({value.read_as(TEXT)}) > {field.max_length}, false)"


def finalize_value(field: Field, value: Value) -> str:
    """Validate and truncate a preprocessed value. The default is used only when validation fails."""
    result = value.stored_as(field)
    if field.max_length > 0 and field.spark_type == TEXT:
        result = text.truncate(result, field.max_length)
    if field.validation:
        default = sql.literal(field.default_value or None)
        if field.spark_type.startswith("array"):
            default = f"try_parse_json({default})"
        result = f"if({is_valid(field, value)}, {result}, try_cast({default} AS {field.spark_type}))"
    return result


def standard_rules(run_time: datetime) -> Rules:
    """Return the built-in rules. Posts without text scores default to language 'unknown' and sentiment 0."""
    preprocessors = {
        "clean_text": Preprocessor(text.clean_text),
        "remove_extra_whitespace": Preprocessor(text.remove_extra_whitespace),
        "clean_username": Preprocessor(text.remove_extra_whitespace),
        "parse_iso_timestamp": Preprocessor(
            partial(times.parse_iso_timestamp, run_time=run_time), TEXT, "timestamp"
        ),
        "extract_date_only": Preprocessor(
            partial(times.extract_date_only, run_time=run_time), TEXT, "date"
        ),
        "safe_int": Preprocessor(numbers.safe_int, JSON, "bigint"),
        "safe_float": Preprocessor(numbers.safe_float, JSON, "double"),
        "json_to_string": Preprocessor(json_values.json_to_string, JSON),
        "extract_address_from_about": Preprocessor(
            lists.extract_address_from_about, JSON
        ),
        "normalize_hashtags": Preprocessor(
            lists.normalize_hashtags, JSON, "array<string>"
        ),
        "normalize_keywords": Preprocessor(
            lists.normalize_keywords, JSON, "array<string>"
        ),
        "extract_hashtag_names": Preprocessor(
            lists.extract_hashtag_names, JSON, "array<string>"
        ),
        "extract_mention_names": Preprocessor(
            lists.extract_mention_names, JSON, "array<string>"
        ),
        "parse_reaction_types": Preprocessor(lists.parse_reaction_types, JSON, RECORDS),
        "parse_attachments": Preprocessor(lists.parse_attachments, JSON, RECORDS),
        "parse_description_links": Preprocessor(
            lists.parse_description_links, JSON, RECORDS
        ),
    }
    computations = {
        "sum_reactions_by_type": metrics.total_reactions,
        "sum_tiktok_engagement": metrics.tiktok_engagement,
        "sum_youtube_engagement": metrics.youtube_engagement,
        "calculate_tiktok_engagement_rate": metrics.tiktok_engagement_rate,
        "calculate_youtube_engagement_rate": metrics.youtube_engagement_rate,
        "count_attachments": metrics.attachment_count,
        "check_video_attachments": metrics.has_video,
        "check_image_attachments": metrics.has_image,
        "check_has_music": metrics.has_music,
        "calculate_aspect_ratio": metrics.aspect_ratio,
        "parse_youtube_duration": metrics.duration_seconds,
        "check_is_youtube_short": metrics.is_short,
        "calculate_text_length": metrics.text_length,
        "calculate_title_length": metrics.title_length,
        "count_hashtags": metrics.hashtag_count,
        "detect_language": lambda post: text.or_unknown(post[LANGUAGE]),
        "calculate_sentiment": lambda post: f"coalesce({post[SENTIMENT]}, 0D)",
        "calculate_data_quality": metrics.facebook_quality,
        "calculate_tiktok_data_quality": metrics.tiktok_quality,
        "calculate_youtube_data_quality": metrics.youtube_quality,
    }
    return Rules(preprocessors, computations)
