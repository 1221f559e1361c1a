"""Self-contained JSON Lines backups of the platform tables, restorable without the source tables."""

from pyspark.sql import DataFrame, SparkSession

from crawlweave.operators.grouping import union_all
from crawlweave.operators.per_platform import for_each_platform
from crawlweave.platforms import PLATFORMS, Platform
from crawlweave.session import configure
from crawlweave.sinks.archive import to_archive_lines
from crawlweave.sinks.table import Layout
from crawlweave.sinks.warehouse import Warehouse
from crawlweave.sources.tables import read_table_all_columns


def back_up_tables(spark: SparkSession, data_dir: str, backup_dir: str) -> None:
    """Write all rows as JSON Lines, partitioned by crawl context and post date, and save each table's schema."""
    backup = Warehouse(spark, backup_dir)

    def export_table(platform: Platform) -> DataFrame:
        df = read_table_all_columns(spark, data_dir, platform.table)
        backup.table(f"schemas/{platform.table}").create(df.schema)
        return to_archive_lines(df, platform.name, "grouped_date")

    backup.archive().replace(union_all(for_each_platform(spark, export_table)))


def restore_tables(spark: SparkSession, backup_dir: str, target_dir: str) -> DataFrame:
    """Restore the platform tables to ``target_dir`` from the backup alone, and return each table's row count."""
    backup = Warehouse(configure(spark), backup_dir)
    target = Warehouse(spark, target_dir)
    schemas = {
        platform.name: backup.table(f"schemas/{platform.table}").describe()[0]
        for platform in PLATFORMS
    }
    restored_dfs = backup.archive().restore(schemas)

    def write_table(platform: Platform) -> DataFrame:
        table = target.table(
            platform.table, Layout(looked_up_by=(platform.columns["post_id"],))
        )
        table.replace(restored_dfs[platform.name])
        return table.read().selectExpr(
            f"'{platform.table}' AS table_name", "count(*) AS row_count"
        )

    return union_all(for_each_platform(spark, write_table))
