"""Expose the input tables as SQL views for ad hoc queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crawlweave.mapping.post_mapper import PostMapper
from crawlweave.platforms import PLATFORMS
from crawlweave.settings import DEFAULT_RUN_TIME
from crawlweave.sources.tables import SCHEMAS, table_exists, read_table_all_columns


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register a temporary view for each table in ``data_dir`` and return the view names.

    If ``field_mappings`` exists, platform tables with an older schema get ``platform`` and any missing computed fields.
    """
    tables = {
        name: read_table_all_columns(spark, data_dir, name)
        for name in SCHEMAS
        if table_exists(spark, data_dir, name)
    }
    if "field_mappings" in tables:
        mapper = PostMapper.load(spark, data_dir, DEFAULT_RUN_TIME, score_text=True)
        for platform in (
            platform for platform in PLATFORMS if platform.table in tables
        ):
            df = mapper.with_computed_fields(tables[platform.table], platform)
            tables[platform.table] = df.withColumn("platform", lit(platform.name))
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement against the tables in ``data_dir``."""
    register_views(spark, data_dir)
    return spark.sql(statement)
