"""Conversions between DataFrames and Python objects, intended only for small configuration tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession

from crawlweave.functions import sql


class TooManyRowsError(ValueError):
    """Raised when a table that is expected to be small exceeds its row limit."""


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ``TooManyRowsError`` instead of truncating at ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise TooManyRowsError(f"{description} has more than {limit} rows")
    return rows


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from SQL literals, so that evaluating it needs no Python workers."""
    return spark.sql(
        f"SELECT inline({sql.constant(list(rows), f'array<struct<{schema}>>')})"
    )
