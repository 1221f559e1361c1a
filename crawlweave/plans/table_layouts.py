"""Create tables from the mapping configuration and detect schema drift in existing tables."""

from pyspark.sql import DataFrame, SparkSession

from crawlweave.mapping import layout
from crawlweave.mapping.config import SPARK_TYPES, FieldMapping, read_mappings
from crawlweave.operators.small_tables import create_literal_df
from crawlweave.platforms import PLATFORMS
from crawlweave.sinks.table import Table
from crawlweave.sinks.warehouse import Warehouse
from crawlweave.sources.tables import read_table_all_columns


class LayoutMismatchError(RuntimeError):
    """Raised when a table's schema, partitioning or clustering does not match its mapping."""


def _verify_layout(table: Table, mapping: FieldMapping) -> None:
    schema, stored_layout = table.describe()
    expected_layout = layout.table_layout(mapping)
    checks = {
        "columns": schema == layout.table_schema(mapping),
        "partitioning": stored_layout.partition_by == expected_layout.partition_by,
        "clustering": stored_layout.cluster_by == expected_layout.cluster_by,
    }
    if failed_checks := [name for name, passed in checks.items() if not passed]:
        raise LayoutMismatchError(
            f"{table.folder.path} differs from its mapping in {', '.join(failed_checks)}"
        )


def create_platform_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create an empty table for every platform and schema version, verify it, and list its columns.

    An existing table is logically replaced: it reads as empty afterwards, but its data files are not deleted.
    """
    warehouse = Warehouse(spark, out_dir)
    columns = []
    for mapping in read_mappings(spark, data_dir):
        table = warehouse.posts(mapping)
        table.create(layout.table_schema(mapping))
        _verify_layout(table, mapping)
        cluster_ranks = {
            name: rank for rank, name in enumerate(table.layout.cluster_by, start=1)
        }
        columns += [
            {
                "platform": mapping.platform,
                "schema_version": mapping.version,
                "position": position,
                "column_name": field.target_field,
                "data_type": field.spark_type,
                "field_mode": layout.field_mode(field),
                "is_partition": field.target_field == layout.partition_column(mapping),
                "cluster_rank": cluster_ranks.get(field.target_field),
            }
            for position, field in enumerate(layout.table_fields(mapping), start=1)
        ]
    return create_literal_df(
        spark,
        columns,
        """platform string, schema_version string, position int, column_name string, data_type string,
        field_mode string, is_partition boolean, cluster_rank int""",
    )


def diff_table_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing, extra and type-mismatched columns in the stored tables relative to the mapping; no rows are read."""
    catalog = read_mappings(spark, data_dir)
    type_names = {spark_type: name for name, spark_type in SPARK_TYPES.items()} | {
        "timestamp_ntz": "TIMESTAMP"
    }
    differences = []
    for platform in PLATFORMS:
        fields = (*catalog.get(platform.name).fields.values(), *layout.CORE_FIELDS)
        expected = {field.target_field: field.target_type for field in fields}
        stored_posts = read_table_all_columns(spark, data_dir, platform.table)
        actual = {
            name: type_names.get(spark_type, spark_type.upper())
            for name, spark_type in stored_posts.dtypes
        }
        differences += [
            {
                "platform": platform.name,
                "column_name": name,
                "difference": (
                    "missing"
                    if name not in actual
                    else "type" if name in expected else "extra"
                ),
                "expected_type": expected.get(name),
                "actual_type": actual.get(name),
            }
            for name in expected | actual
            if expected.get(name) != actual.get(name)
        ]
    return create_literal_df(
        spark,
        differences,
        "platform string, column_name string, difference string, expected_type string, actual_type string",
    )
