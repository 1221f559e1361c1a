"""Structured Streaming job definitions.

No job sets a watermark, because redeliveries and status updates can arrive days late and must still be counted.
State is limited to one small row per key.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from crawlweave.attempts import RetryPolicy
from crawlweave.functions import sql, times
from crawlweave.operators.grouping import union_all
from crawlweave.operators.small_tables import create_literal_df
from crawlweave.operators.tracking import aggregate_current_status
from crawlweave.plans.crawl_loader import LOAD_KEY, CrawlLoader
from crawlweave.platforms import PLATFORMS
from crawlweave.settings import DEFAULT_RUN_TIME
from crawlweave.sinks.warehouse import Warehouse
from crawlweave.sources.envelopes import decode_envelopes
from crawlweave.sources.stored_posts import select_common_columns
from crawlweave.sources.tables import SCHEMAS, read_table_stream
from crawlweave.streaming.runner import upsert_streaming_aggregate, run_stream


def stream_ingest_crawls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
    retry_pause: float = RetryPolicy.first_pause,
) -> DataFrame:
    """Ingest each crawl exactly once as its event arrives, and return the stored posts.

    Writes the same outputs as ``ingest_crawl_events``. A long-running stream timestamps each batch with the
    current time instead of ``run_time``, and picks up field mapping changes. A sink failure does not stop
    the stream: failed steps are retried at the next startup and after each fully successful batch.
    """
    warehouse = Warehouse(spark, out_dir)

    def create_loader() -> CrawlLoader:
        batch_time = datetime.now(timezone.utc) if every_seconds else run_time
        return CrawlLoader(
            spark,
            data_dir,
            warehouse.root,
            batch_time,
            True,
            retry=RetryPolicy(first_pause=retry_pause),
        )

    def load_batch(envelopes_df: DataFrame, load_name: str) -> None:
        loader = create_loader()
        loader.load(envelopes_df, load_name)
        if loader.journal.is_done(load_name):
            loader.resume()

    create_loader().resume()
    run_stream(
        read_table_stream(spark, data_dir, "push_envelopes", files_per_batch),
        "crawls",
        warehouse,
        load_batch,
        every_seconds,
    )
    tables = [warehouse.table(platform.table) for platform in PLATFORMS]
    if not warehouse.table("deliveries").loads():
        load_batch(create_literal_df(spark, [], SCHEMAS["push_envelopes"]), "empty")
    columns = [*LOAD_KEY, "position", "id"]
    posts_df = union_all(
        select_common_columns(
            table.read(), platform, [*columns, "upload_date", "likes"]
        )
        for table, platform in zip(tables, PLATFORMS)
        if table.loads() or not any(other.loads() for other in tables)
    )
    return posts_df.selectExpr(
        *columns, f"{times.date_label('upload_date')} AS upload_date", "likes"
    )


def stream_dedup_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Deduplicate push deliveries into the ``messages`` table, with one row per message ID."""
    deliveries_df = decode_envelopes(
        read_table_stream(spark, data_dir, "push_envelopes", files_per_batch)
    )
    first_delivery = "min(struct(received_at, delivery_id, crawl_id))"
    messages_df = (
        deliveries_df.filter("message_id <> ''")
        .groupBy("message_id")
        .agg(
            *sql.to_aliased_columns(
                deliveries="count(*)",
                first_received_at=f"{first_delivery}.received_at",
                last_received_at="max(received_at)",
                first_delivery_id=f"{first_delivery}.delivery_id",
                crawl_id=f"{first_delivery}.crawl_id",
            )
        )
    )
    return upsert_streaming_aggregate(
        messages_df, "messages", ["message_id"], out_dir, every_seconds
    )


def stream_media_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Upsert each media item's current status into ``media_status``, based on the download workers' updates."""
    status_df = aggregate_current_status(
        read_table_stream(spark, data_dir, "media_updates", files_per_batch)
    )
    return upsert_streaming_aggregate(
        status_df, "media_status", ["media_id"], out_dir, every_seconds
    )


def stream_processing_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
    max_error_rate: float = 0.05,
    max_failures: int = 10,
    max_seconds: int = 300,
) -> DataFrame:
    """Aggregate the processing log by hour and event type into ``processing_alerts``, with error and latency alerts."""
    hourly_metrics_df = (
        read_table_stream(spark, data_dir, "processing_log", files_per_batch)
        .groupBy(
            "event_type",
            *sql.to_aliased_columns(hour_start="date_trunc('hour', event_timestamp)"),
        )
        .agg(
            *sql.to_aliased_columns(
                event_count="count(*)",
                failures="count_if(NOT success)",
                error_rate="count_if(NOT success) / count(*)",
                posts_processed="coalesce(sum(if(success, post_count, 0)), 0L)",
                max_duration_seconds="max(processing_duration_seconds)",
            )
        )
        .select(
            "*",
            *sql.to_aliased_columns(
                error_alert=f"error_rate > {sql.literal(max_error_rate)}",
                failure_alert=f"failures > {max_failures:d}",
                slow_alert=f"coalesce(max_duration_seconds > {max_seconds:d}, false)",
            ),
        )
    )
    return upsert_streaming_aggregate(
        hourly_metrics_df,
        "processing_alerts",
        ["event_type", "hour_start"],
        out_dir,
        every_seconds,
    )
