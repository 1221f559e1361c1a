"""Operational reports built from the processing log."""

from pyspark.sql import DataFrame, SparkSession

from crawlweave.functions import sql
from crawlweave.operators.grouping import top_per_group, union_all
from crawlweave.operators.joins import look_up
from crawlweave.operators.ordering import with_running_maxima, with_running_total
from crawlweave.operators.small_tables import create_literal_df
from crawlweave.platforms import PLATFORMS
from crawlweave.session import materialize
from crawlweave.sources.tables import table_exists, read_table

# Number of consecutive failures that opens each step's circuit breaker.
FAILURE_LIMITS = {"table_load": 5, "archive_write": 3, "media_batch": 10}


def _count_rows_per_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows per crawl, treating platform tables that do not exist yet as empty."""
    table_names = [
        platform.table
        for platform in PLATFORMS
        if table_exists(spark, data_dir, platform.table)
    ]
    dfs = [
        create_literal_df(spark, [], "crawl_id string"),
        *(read_table(spark, data_dir, name) for name in table_names),
    ]
    crawl_ids = union_all(df.select("crawl_id") for df in dfs)
    return crawl_ids.groupBy("crawl_id").agg(
        *sql.to_aliased_columns(stored_rows="count(*)")
    )


def recent_processing_events(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the latest log entries per event type. Entries with equal timestamps share a rank and are all kept.

    Ranking distinct timestamps avoids skewing a single task when many entries share one timestamp.
    Materializing the small ranked result gives Spark its size, so the join can avoid shuffling the log.
    """
    log_entries = read_table(spark, data_dir, "processing_log")
    timestamp_key = ["event_type", "event_timestamp"]
    latest_timestamps = top_per_group(
        log_entries.groupBy(*timestamp_key).count(),
        "event_type",
        "event_timestamp DESC",
        top,
        "place",
    )
    rank_expr = "sum(count) OVER (PARTITION BY event_type ORDER BY event_timestamp DESC) - count + 1"
    ranked_timestamps = latest_timestamps.selectExpr(
        *timestamp_key, f"{rank_expr} AS recency_rank"
    ).filter(f"recency_rank <= {top:d}")
    return log_entries.join(
        materialize(ranked_timestamps, "newest-times"), timestamp_key
    ).selectExpr(
        "event_type",
        "int(recency_rank) AS recency_rank",
        "event_id",
        "crawl_id",
        "event_timestamp",
        "processing_duration_seconds",
        "post_count",
        "media_count",
        "success",
        "error_message",
    )


def unrecovered_crawl_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl steps that failed and have not succeeded since, with each crawl's stored row count."""
    log_entries = read_table(spark, data_dir, "processing_log").filter(
        "crawl_id IS NOT NULL"
    )
    step_key = ["crawl_id", "event_type"]
    latest_successes = (
        log_entries.filter("success")
        .groupBy(*step_key)
        .agg(*sql.to_aliased_columns(succeeded_at="max(event_timestamp)"))
    )
    # Sort the latest failure first, breaking ties in favor of a non-null error message.
    sort_key = (
        "struct(-unix_micros(event_timestamp), error_message IS NULL, error_message)"
    )
    failed_steps = (
        look_up(
            log_entries.filter("NOT success").distinct(),
            latest_successes,
            step_key,
            "left",
        )
        .filter("succeeded_at IS NULL OR event_timestamp > succeeded_at")
        .groupBy(*step_key)
        .agg(
            *sql.to_aliased_columns(
                open_failures="count(*)",
                first_failed_at="min(event_timestamp)",
                last_failed_at="max(event_timestamp)",
                last_error=f"min({sort_key}).error_message",
            )
        )
    )
    return failed_steps.join(
        _count_rows_per_crawl(spark, data_dir), "crawl_id", "left"
    ).fillna(0, ["stored_rows"])


def detect_step_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each step's failure streaks, with their recovery time and whether they opened the circuit breaker.

    Failures sort before successes with the same timestamp, so a streak is all failures with the same next success.
    """
    log_entries = read_table(spark, data_dir, "processing_log")
    failures = log_entries.filter("NOT success").distinct()
    timestamp_key = ["event_type", "event_timestamp"]
    streak_key = ["event_type", "run"]
    hour_bucket = "unix_seconds(event_timestamp) div 3600"
    outcomes = union_all([failures, log_entries.filter("success")]).groupBy(
        *timestamp_key
    )
    outcomes = materialize(
        outcomes.agg(
            *sql.to_aliased_columns(
                failed="count_if(NOT success)", succeeded="bool_or(success)"
            )
        ),
        "moments",
    )
    negated_success_micros = "if(succeeded, -unix_micros(event_timestamp), NULL)"
    with_next_success = with_running_maxima(
        outcomes,
        ["event_type"],
        "event_timestamp DESC",
        f"-({hour_bucket})",
        nearest=negated_success_micros,
    )
    # Wrap the end time in a struct so that an ongoing streak also has a non-null grouping key.
    failure_counts = with_next_success.filter("failed > 0").selectExpr(
        *timestamp_key, "failed", "struct(timestamp_micros(-nearest) AS end) AS run"
    )
    cumulative_failures = with_running_total(
        materialize(failure_counts, "failing"),
        "so_far",
        streak_key,
        "event_timestamp",
        hour_bucket,
        "failed",
    )
    threshold = sql.case_by_value(
        "event_type", {step: str(count) for step, count in FAILURE_LIMITS.items()}
    )
    agg_columns = sql.to_aliased_columns(
        first_failed_at="min(event_timestamp)",
        last_failed_at="max(event_timestamp)",
        recovered_at="max(run.end)",
        failures="count(*)",
        crawls="count(DISTINCT crawl_id)",
        failed_posts="coalesce(sum(post_count), 0)",
        is_outage=f"count_if(so_far >= {threshold}) > 0",
        opened_at=f"min(if(so_far >= {threshold}, event_timestamp, NULL))",
    )
    return (
        look_up(failures, cumulative_failures, timestamp_key)
        .groupBy(*streak_key)
        .agg(*agg_columns)
        .drop("run")
    )


def daily_processing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily attempts, success rate, average duration and throughput per step from the deduplicated log."""
    log_entries = read_table(spark, data_dir, "processing_log")
    duration = "processing_duration_seconds"
    if "exact_duration_seconds" in log_entries.columns:
        duration = f"coalesce(exact_duration_seconds, {duration})"
    has_throughput = f"success AND {duration} > 0 AND post_count IS NOT NULL"
    total_posts, total_seconds = (
        f"sum(if({has_throughput}, {expr}, NULL))" for expr in ("post_count", duration)
    )
    return (
        log_entries.distinct()
        .groupBy(*sql.to_aliased_columns(day="to_date(event_timestamp)"), "event_type")
        .agg(
            *sql.to_aliased_columns(
                attempts="count(*)",
                success_rate="count_if(success) / count(*)",
                avg_duration_seconds=f"avg({duration})",
                posts_per_second=f"{total_posts} / {total_seconds}",
            )
        )
    )


def reconcile_crawl_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each crawl's logged post count with its row count in the platform tables.

    ``finding`` is 'unlogged' if no successful table load was logged, else 'missing_rows', 'extra_rows' or 'matches'.
    """
    successful_loads = read_table(spark, data_dir, "processing_log").filter(
        "success AND event_type = 'table_load'"
    )
    logged_counts = (
        successful_loads.filter("crawl_id IS NOT NULL")
        .distinct()
        .groupBy("crawl_id")
        .agg(
            *sql.to_aliased_columns(
                logged_loads="count(*)", logged_posts="sum(post_count)"
            )
        )
    )
    finding_conditions = {
        "unlogged": "logged_loads = 0",
        "missing_rows": "stored_rows < logged_posts",
        "extra_rows": "stored_rows > logged_posts",
    }
    joined_counts = logged_counts.join(
        _count_rows_per_crawl(spark, data_dir), "crawl_id", "full"
    ).fillna(0)
    return joined_counts.select(
        "*", *sql.to_aliased_columns(finding=sql.label(finding_conditions, "matches"))
    )
