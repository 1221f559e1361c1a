"""JSON parsing with a JVM fast path and a Python fallback, so that no valid document is lost.

Spark's parser rejects an entire document for a thousand levels of nesting, a thousand-digit number, or a very
long key or string. It runs first, and only the documents it rejects are reparsed in Python, in the same pass.
"""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, VariantType

from crawlweave.functions import json_values, sql
from crawlweave.session import ship_library
from crawlweave.sources.variants import to_variant


def parse_with_udf(
    rows: DataFrame,
    name: str,
    text: str,
    read: Callable[[str], object],
    data_type: DataType,
) -> DataFrame:
    """Add column ``name`` by applying ``read`` to the ``text`` expression. Nulls yield null and send no data to Python."""
    ship_library(rows.sparkSession)
    arrow_type = to_arrow_type(data_type)

    @arrow_udf(data_type)
    def parse_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [None if value is None else read(value) for value in batch.to_pylist()],
            arrow_type,
        )

    input_df = rows.select(
        "*", sql.evaluate_once("_rejected", f"make_valid_utf8({text})")
    )
    return input_df.withColumn(name, parse_batch("_rejected")).drop("_rejected")


def parse_with_udf_fallback(
    rows: DataFrame,
    name: str,
    text: str,
    jvm_expr: str,
    python_parser: Callable[[str], object],
    python_type: DataType,
    convert_result: Callable[[str], str] = str,
) -> DataFrame:
    """Add column ``name`` from ``jvm_expr``, falling back on null to ``python_parser`` followed by ``convert_result``."""
    jvm_df = rows.select("*", sql.evaluate_once("_on_jvm", jvm_expr))
    parsed_df = parse_with_udf(
        jvm_df,
        "_in_python",
        f"if(_on_jvm IS NULL, {text}, NULL)",
        python_parser,
        python_type,
    )
    return parsed_df.select(
        *map(sql.identifier, rows.columns),
        sql.evaluate_once(name, f"coalesce(_on_jvm, {convert_result('_in_python')})"),
    )


def with_parsed_json(
    rows: DataFrame,
    name: str,
    text: str,
    shape: str | Iterable[str] = "variant",
    exact_numbers: bool = False,
) -> DataFrame:
    """Parse ``text`` into column ``name``; null unless it is one complete, strict JSON value matching ``shape``.

    Supports batch and streaming DataFrames. ``shape`` is either a VARIANT-based type or the object keys to extract.
    Use ``exact_numbers`` when passing values downstream: it preserves numbers that a double cannot represent,
    at the cost of an extra scan of each string.
    """
    keys = None if isinstance(shape, str) else frozenset(shape)
    data_type = shape if keys is None else json_values.object_schema(keys)
    jvm_expr = json_values.parse(
        json_values.null_if_lossy(text) if exact_numbers else text, data_type
    )
    marker = json_values.RAW_JSON_MARKER
    return parse_with_udf_fallback(
        rows,
        name,
        text,
        jvm_expr,
        lambda json_text: to_variant(json_text, keys, marker),
        VariantType(),
        lambda variant: json_values.try_convert(variant, data_type),
    )
