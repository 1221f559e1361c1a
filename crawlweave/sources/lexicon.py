"""Readers for the optional lexicon and sentiment modifier tables."""

from pyspark.sql import DataFrame, SparkSession

from crawlweave.operators.small_tables import create_literal_df
from crawlweave.operators.text_scores import DEFAULT_MODIFIERS
from crawlweave.sources.tables import SCHEMAS, table_exists, read_table


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lexicon table, or return an empty DataFrame if it does not exist."""
    if table_exists(spark, data_dir, "lexicon"):
        return read_table(spark, data_dir, "lexicon")
    return create_literal_df(spark, [], SCHEMAS["lexicon"])


def read_modifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sentiment_modifiers table, or return the default modifiers if it does not exist."""
    if table_exists(spark, data_dir, "sentiment_modifiers"):
        return read_table(spark, data_dir, "sentiment_modifiers")
    rows = (
        {"word": word, "factor": factor} for word, factor in DEFAULT_MODIFIERS.items()
    )
    return create_literal_df(spark, rows, SCHEMAS["sentiment_modifiers"])
