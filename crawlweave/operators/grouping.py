"""Unions, explodes and per-key aggregations that tolerate data skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, GroupedData

from crawlweave.functions import sql


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def explode_records(df: DataFrame, column: str) -> DataFrame:
    """Explode an array of structs into one row per non-null element, with its ``position`` and its fields."""
    other_columns = [sql.identifier(name) for name in df.columns if name != column]
    # An inner explode makes Spark infer a filter on the array's size, which evaluates each array two more times.
    exploded_df = df.selectExpr(
        *other_columns, f"posexplode_outer({column}) AS (position, _record)"
    )
    return exploded_df.filter("_record IS NOT NULL").selectExpr(
        *other_columns, "position", "_record.*"
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the ``keys`` and ``columns`` of the last row per key, sorted by ``order_by`` with nulls first.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    latest_expr = f"max_by({sql.struct(*columns)}, {sql.struct(*order_by)})"
    return (
        df.groupBy(*keys)
        .agg(*sql.to_aliased_columns(_latest=latest_expr))
        .select(*keys, "_latest.*")
    )


def top_per_group(
    df: DataFrame,
    partition_by: str,
    order_by: str,
    limit: int,
    rank_column: str,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their rank in ``rank_column``.

    Spark applies the window group limit in each task before the shuffle, so no task has to process a whole group.
    """
    rank_expr = f"{'rank' if keep_ties else 'row_number'}() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    return df.selectExpr("*", f"{rank_expr} AS {rank_column}").filter(
        f"{rank_column} <= {limit:d}"
    )


def group_by_summary_level(df: DataFrame, **levels: str) -> GroupedData:
    """Group pre-aggregated rows by ``summary_level`` and ``summary_key``, for each level's column and an 'all' total.

    The 'all' group also gets a placeholder row of nulls, so that it exists even when the input is empty.
    """
    grand_total = sql.struct(summary_level="'all'", summary_key="'all'")
    groups = [
        sql.struct(summary_level=sql.literal(level), summary_key=column)
        for level, column in levels.items()
    ]
    exploded_df = df.selectExpr("*", f"inline({sql.array([*groups, grand_total])})")
    placeholder_df = df.sparkSession.sql(
        "SELECT 'all' AS summary_level, 'all' AS summary_key"
    )
    return union_all([exploded_df, placeholder_df]).groupBy(
        "summary_level", "summary_key"
    )
