"""Exact running totals, running maxima, lags and medians for groups that are too large for one task.

A plain window function processes a whole group in one task. These operators split each group into ordered
*slices*, run the window within each slice, and combine only one or two rows per slice in a single task. The
slice expression must be non-decreasing in sort order, and group columns must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, monotonically_increasing_id, spark_partition_id

from crawlweave.functions import sql
from crawlweave.session import materialize

RANGE_COLUMN = "_range"

_VALUES_PER_SLICE = 65536


def _over_clause(partition_by: Sequence[str], order: str, frame: str = "") -> str:
    return f"OVER (PARTITION BY {', '.join(partition_by) or 'true'} ORDER BY {order} {frame})"


def with_range_id(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Add ``RANGE_COLUMN``, a range partition ID giving roughly equal slices when there is no natural slice key.

    Range boundaries are sampled, so the result is materialized to keep them stable.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn(RANGE_COLUMN, spark_partition_id()),
        "ranges",
    )


def with_row_number(
    rows: DataFrame, output_column: str, *order: Column | str
) -> DataFrame:
    """Add a global 1-based row number with a single shuffle, collecting only each partition's first ID and size."""
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # These IDs are consecutive within a partition. Materializing keeps the IDs and the sampled boundaries stable.
    id_columns = {
        RANGE_COLUMN: spark_partition_id(),
        "_id": monotonically_increasing_id(),
    }
    materialized_df = materialize(sorted_df.withColumns(id_columns), "sorted")
    partition_stats = {
        partition_id: (first_id, size)
        for partition_id, first_id, size in materialized_df.groupBy(RANGE_COLUMN)
        .agg(F.min("_id"), count("*"))
        .collect()
    }
    offsets, cumulative_count = [], 0
    for partition_id in range(max(partition_stats, default=0) + 1):
        first_id, size = partition_stats.get(partition_id, (0, 0))
        offsets.append(cumulative_count + 1 - first_id)
        cumulative_count += size
    return materialized_df.selectExpr(
        *rows.columns,
        f"_id + {sql.constant(offsets, 'array<bigint>')}[{RANGE_COLUMN}] AS {output_column}",
    )


def _with_running_aggregates(
    rows: DataFrame,
    values: Mapping[str, str],
    group_by: Sequence[str],
    order: str,
    slices: str,
    agg_func: str,
    merge_template: str,
) -> DataFrame:
    """Compute running aggregates within each slice and merge them with the aggregate of the preceding slices."""
    sliced_df = rows.selectExpr("*", f"{slices} AS _slice")
    slice_keys = [*group_by, "_slice"]
    preceding_window = _over_clause(
        group_by, "_slice", "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    preceding_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(
            *sql.to_aliased_columns(
                {name: f"{agg_func}({value})" for name, value in values.items()}
            )
        )
        .select(
            *slice_keys,
            *sql.to_aliased_columns(
                {
                    f"_before_{name}": f"{agg_func}({name}) {preceding_window}"
                    for name in values
                }
            ),
        )
        .dropna("all", subset=[f"_before_{name}" for name in values])
    )
    slice_window = _over_clause(slice_keys, order, "ROWS UNBOUNDED PRECEDING")
    merged_exprs = {
        name: merge_template.format(
            f"_before_{name}", f"{agg_func}({value}) {slice_window}"
        )
        for name, value in values.items()
    }
    return sliced_df.join(preceding_df, slice_keys, "left").select(
        *rows.columns, *sql.to_aliased_columns(merged_exprs)
    )


def with_running_totals(
    rows: DataFrame, group_by: Sequence[str], order: str, slices: str, /, **weights: str
) -> DataFrame:
    """Add a column per named weight with its cumulative sum within the group, including the current row."""
    return _with_running_aggregates(
        rows, weights, group_by, order, slices, "sum", "coalesce({}, 0) + {}"
    )


def with_running_total(
    rows: DataFrame,
    output_column: str,
    group_by: Sequence[str],
    order: str,
    slices: str,
    weight: str = "1L",
) -> DataFrame:
    """Add a single running total column. The default weight gives the row number within the group."""
    return with_running_totals(rows, group_by, order, slices, **{output_column: weight})


def with_running_maxima(
    rows: DataFrame, group_by: Sequence[str], order: str, slices: str, /, **values: str
) -> DataFrame:
    """Add a column per named value with its maximum up to and including each row; null until a value is seen."""
    return _with_running_aggregates(
        rows, values, group_by, order, slices, "max", "greatest({}, {})"
    )


def with_previous_row(
    rows: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[str],
    order: str,
    slices: str,
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the preceding row in the group; null for the first row."""
    row_struct = sql.struct(*columns)
    slice_window = _over_clause([*group_by, "_slice"], order)
    # The first and last rows of all slices in a group share one window partition, so each slice's first
    # row follows the previous slice's last row. All other rows stay partitioned by slice.
    boundary_window = _over_clause(
        [*group_by, "if(_before IS NULL OR _is_last, NULL, _slice)"], order
    )
    return (
        rows.selectExpr("*", f"{slices} AS _slice")
        .selectExpr(
            "*",
            f"lag({row_struct}) {slice_window} AS _before",
            f"lead(_slice) {slice_window} IS NULL AS _is_last",
        )
        .selectExpr(
            *rows.columns,
            f"coalesce(_before, lag({row_struct}) {boundary_window}) AS previous",
        )
    )


def compute_medians(
    rows: DataFrame,
    output_column: str,
    group_by: Sequence[str],
    value: str,
    size_column: str,
) -> DataFrame:
    """Compute the exact median of a count-like value per group.

    ``size_column`` must be one of the ``group_by`` columns and hold the group's row count.
    """
    histogram_df = rows.groupBy(
        *group_by, *sql.to_aliased_columns(_value=f"double({value})")
    ).agg(*sql.to_aliased_columns(_rows="count(*)"))
    cumulative_df = with_running_total(
        histogram_df,
        "_reached",
        group_by,
        "_value",
        f"floor(_value / {_VALUES_PER_SLICE})",
        "_rows",
    )
    # The group's midpoint falls either within one histogram bin or on the boundary between two.
    midpoint_df = cumulative_df.filter(
        f"2 * _reached >= {size_column} AND 2 * (_reached - _rows) <= {size_column}"
    )
    return midpoint_df.groupBy(*group_by).agg(
        *sql.to_aliased_columns({output_column: "avg(_value)"})
    )
