"""Schemas and readers for the input tables.

Each table is stored at ``<data_dir>/<name>.parquet`` (a Parquet file or directory), or at ``<data_dir>/<name>``
if a job wrote it, so one job's output directory can be used as the next job's input.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from crawlweave.folders import HadoopDirectory
from crawlweave.session import configure
from crawlweave.sinks.table import DAY_COLUMN, Table

_COMMON_POST_COLUMNS = """row_id bigint, crawl_id string, snapshot_id string, competitor string, brand string, category string,
    crawl_date timestamp, processed_date timestamp, grouped_date date, hashtags array<string>"""

PROCESSING_METADATA_TYPE = """struct<file_size: bigint, storage_path: string, quality_score: double,
    processing_duration_seconds: bigint, media_dimensions: struct<width: bigint, height: bigint, duration: double>>"""

SCHEMAS = {
    "push_envelopes": "delivery_id bigint, received_at timestamp, body string",
    "raw_files": "gcs_path string, written_at timestamp, content string",
    "crawls": """crawl_id string, snapshot_id string, platform string, competitor string, brand string,
        category string, crawl_date timestamp""",
    "raw_posts": "row_id bigint, crawl_id string, payload string",
    "facebook_posts": f"""{_COMMON_POST_COLUMNS}, post_id string, post_url string, date_posted timestamp, post_content string,
        post_type string, user_profile_id string, page_name string, page_category string, page_verified boolean,
        page_followers bigint, likes bigint, comments bigint, shares bigint, video_views bigint,
        reactions_by_type string, attachments string, is_sponsored boolean""",
    "tiktok_posts": f"""{_COMMON_POST_COLUMNS}, video_id string, video_url string, date_posted timestamp, description string,
        text_language string, mentions array<string>, user_profile_id string, user_username string,
        author_name string, author_verified boolean, author_follower_count bigint, author_region string,
        is_commerce_user boolean, business_category string, play_count bigint, digg_count bigint,
        comment_count bigint, share_count bigint, duration_seconds bigint, video_definition string,
        video_format string, is_ad boolean, music_id string, music_title string""",
    "youtube_videos": f"""{_COMMON_POST_COLUMNS}, video_id string, video_url string, published_at timestamp, title string,
        description string, description_links string, channel_id string, channel_name string,
        channel_verified boolean, channel_subscriber_count bigint, view_count bigint, like_count bigint,
        comment_count bigint, thumbnail_url string, duration string, channel_total_views string""",
    "media_tracking": f"""media_id string, media_url string, post_id string, crawl_id string, status string,
        media_type string, platform string, competitor string, brand string, category string,
        detection_timestamp timestamp, processing_start_timestamp timestamp, processing_end_timestamp timestamp,
        last_status_update timestamp, retry_count bigint, error_message string,
        processing_metadata {PROCESSING_METADATA_TYPE}""",
    "media_updates": f"""update_id bigint, media_id string, status string, updated_at timestamp,
        error_message string, processing_metadata {PROCESSING_METADATA_TYPE}""",
    "processing_log": """event_id string, crawl_id string, event_type string, event_timestamp timestamp,
        processing_duration_seconds bigint, post_count bigint, media_count bigint, success boolean,
        error_message string""",
    "field_mappings": """mapping_id bigint, platform string, schema_version string, target_field string,
        target_type string, source_field string, preprocessing array<string>, validation string,
        max_length bigint, default_value string, is_required boolean, computation string""",
    "lexicon": "word string, lang string, is_stopword boolean, polarity double",
    "sentiment_modifiers": "word string, factor double",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def resolve_table_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the file or directory that a table is read from."""
    return (
        f"{data_dir}/{name}"
        if Table(spark, f"{data_dir}/{name}").loads()
        else table_path(data_dir, name)
    )


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    return HadoopDirectory(spark, table_path(data_dir, name)).exists() or bool(
        Table(spark, f"{data_dir}/{name}").loads()
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, first_day: date | None = None
) -> DataFrame:
    """Read an input table with its declared schema, which avoids inferring one from Parquet footers.

    If a job wrote the table partitioned by day, partitions before ``first_day`` are pruned. Other tables are unfiltered.
    """
    output_table = Table(configure(spark), f"{data_dir}/{name}")
    if output_table.loads():
        df = output_table.read(
            f"{DAY_COLUMN} >= '{first_day.isoformat()}'" if first_day else "true"
        )
        missing_fields = (
            field
            for field in StructType.fromDDL(SCHEMAS[name])
            if field.name not in df.columns
        )
        return df.withColumns(
            {field.name: lit(None).cast(field.dataType) for field in missing_fields}
        )
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_all_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with every column in its files, for copying and schema checks."""
    output_table = Table(configure(spark), f"{data_dir}/{name}")
    return (
        output_table.read()
        if output_table.loads()
        else spark.read.parquet(table_path(data_dir, name))
    )


def read_source_table(
    working_copy: Table, data_dir: str, name: str
) -> DataFrame | None:
    """Read the input table that initializes a working copy, or return None if there is no separate source."""
    output_table = Table(configure(working_copy.spark), f"{data_dir}/{name}")
    if (
        output_table.loads()
        and output_table.folder.qualified() != working_copy.folder.qualified()
    ):
        return output_table.read()
    path = table_path(data_dir, name)
    return (
        working_copy.spark.read.parquet(path)
        if HadoopDirectory(working_copy.spark, path).exists()
        else None
    )


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    # The default maxFileAge would skip late-arriving files more than a week older than the newest file.
    reader = (
        configure(spark).readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Table(spark, f"{data_dir}/{name}").loads():
        return reader.parquet(f"{data_dir}/{name}", recursiveFileLookup=True)
    # The file source requires a directory or a glob, so use a glob that matches only this table.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
