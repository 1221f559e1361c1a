"""Ingest the posts that push events reference or embed, and notify downstream services."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crawlweave.attempts import RetryPolicy
from crawlweave.functions import json_values, sql, times
from crawlweave.mapping.post_mapper import PostMapper
from crawlweave.operators.grouping import union_all
from crawlweave.operators.lifecycle import build_lifecycle_messages
from crawlweave.operators.per_platform import for_each_platform, split_by_platform
from crawlweave.operators.small_tables import create_literal_df
from crawlweave.plans.crawl_loader import LOAD_KEY, CrawlLoader
from crawlweave.plans.crawl_writer import DELIVERED_POST_COLUMNS, POST_ORIGIN_COLUMNS
from crawlweave.plans.load_journal import ARCHIVE, MEDIA, TABLE
from crawlweave.platforms import PLATFORMS, Platform, is_supported
from crawlweave.session import ScratchSpace, materialize
from crawlweave.settings import DEFAULT_RUN_TIME
from crawlweave.sinks.table import written_by_job
from crawlweave.sinks.warehouse import Warehouse
from crawlweave.sources.envelopes import decode_envelopes, event_text
from crawlweave.sources.json_documents import with_parsed_json
from crawlweave.sources.raw_posts import CRAWL_CONTEXT, IS_OBJECT, parse_payloads
from crawlweave.sources.stored_posts import select_common_columns
from crawlweave.sources.tables import read_table


def ingest_crawl_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    skip_redeliveries: bool = False,
    skip_stored_posts: bool = False,
    retry_pause: float = RetryPolicy.first_pause,
) -> DataFrame:
    """Load the crawl file referenced by each push event, and return each delivery's outcome.

    Posts are written to the platform tables and the archive, their media to download requests and the tracking
    table, and each attempt to the processing log and the lifecycle outbox. Invalid deliveries are recorded
    with a reason and never affect the others. Redelivered files are reloaded unless ``skip_redeliveries`` is set,
    and posts already in the tables are appended again unless ``skip_stored_posts`` is set.

    Each write is attempted up to three times, with the first retry after ``retry_pause`` seconds. If all attempts
    fail, the deliveries that depend on it are marked 'failed' and the others complete. A rerun on the same ``out_dir``
    resumes interrupted or failed work, then processes only new deliveries. ``delivery_outcomes`` also records each
    step's state and the number of elements dropped from the file.
    """
    retry_policy = RetryPolicy(first_pause=retry_pause)
    loader = CrawlLoader(
        spark,
        data_dir,
        out_dir,
        run_time,
        skip_redeliveries,
        skip_stored_posts,
        retry_policy,
    )
    loader.catch_up(read_table(spark, data_dir, "push_envelopes"))
    count_names = ("processed_posts", "archive_groups", "media_count")
    loaded_counts = sql.to_aliased_columns(
        {name: f"if(outcome = 'completed', {name}, 0)" for name in count_names}
    )
    return loader.journal.outcomes().select(
        "delivery_id", "crawl_id", "outcome", "status_code", *loaded_counts
    )


def _count_output_records(warehouse: Warehouse) -> DataFrame:
    """Count the posts or links written for each delivery and step by reading the step's output."""
    template_df = create_literal_df(warehouse.spark, [], "delivery_id bigint")
    archive_lines = warehouse.archive().known(template_df.selectExpr("'' AS value"))
    archived_posts = with_parsed_json(archive_lines, "line", "value", ["delivery_id"])
    outputs_by_step = {
        ARCHIVE: archived_posts.selectExpr(
            f"{json_values.try_convert('line.delivery_id', 'bigint')} AS delivery_id"
        ),
        TABLE: union_all(
            warehouse.table(platform.table).known(template_df) for platform in PLATFORMS
        ),
        MEDIA: warehouse.outbox("media_batches")
        .known(template_df.selectExpr("*", "0 AS all_links"))
        .dropna(),
    }
    outputs = union_all(
        df.selectExpr("*", f"'{step}' AS step") for step, df in outputs_by_step.items()
    )
    return outputs.groupBy("delivery_id", "step").agg(
        *sql.to_aliased_columns(records="sum(nvl(all_links, 1))")
    )


def recover_failed_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    attempts: int = RetryPolicy.attempts,
    retry_pause: float = RetryPolicy.first_pause,
) -> DataFrame:
    """Run the outstanding steps of every announced crawl, skipping redeliveries, and report step states per run.

    Use this job during and after an outage; it shares its ``out_dir`` with the other ingestion jobs. A step is
    'completed' or 'failed' in a run, 'kept' if an earlier run completed it, or 'skipped' if it is a media step with no
    links or a failed table load. ``records`` is counted from the actual outputs. Every run appends its rows to
    ``recovery_reports``.
    """
    retry_policy = RetryPolicy(attempts, retry_pause)
    loader = CrawlLoader(
        spark, data_dir, out_dir, run_time, skip_redeliveries=True, retry=retry_policy
    )
    loader.catch_up(read_table(spark, data_dir, "push_envelopes"))
    reports_table = loader.warehouse.table("recovery_reports")
    steps = loader.journal.outcomes().selectExpr("*", "inline(steps)")
    report = steps.join(
        _count_output_records(loader.warehouse), ["delivery_id", "step"], "left"
    ).selectExpr(
        f"{len(reports_table.loads()) + 1} AS run_number",
        *LOAD_KEY,
        "step",
        "state",
        "size(attempts) AS attempts",
        "nvl(records, 0) AS records",
        "try_element_at(attempts, -1).error_message AS error_message",
        "bigint(dropped_elements) AS dropped_elements",
        "status_code",
    )
    reports_table.append(report)
    return reports_table.read()


def ingest_inline_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load and return the posts that legacy producers embed in the event itself.

    These events have their crawl context at the top level, and their platform defaults to facebook.
    A rerun loads only new deliveries, but returns the posts of all deliveries.
    """
    mapper = PostMapper.load(spark, data_dir, run_time, score_text=True)
    warehouse = Warehouse(spark, out_dir)
    context_exprs = {key: event_text(key) for key in CRAWL_CONTEXT}
    context_exprs["platform"] = f"coalesce({context_exprs['platform']}, 'facebook')"
    posts_expr = json_values.elements("event['posts']")
    events = decode_envelopes(read_table(spark, data_dir, "push_envelopes")).select(
        "delivery_id",
        "event",
        *sql.to_aliased_columns(
            context_exprs,
            crawl_date=times.parse_iso_timestamp(event_text("timestamp"), run_time),
        ),
    )
    explode_expr = f"posexplode(filter({posts_expr}, post -> {json_values.is_object('post')})) AS (position, payload)"

    inline_posts = events.filter(is_supported()).selectExpr(
        "* EXCEPT (event)", explode_expr
    )
    with split_by_platform(inline_posts) as records, ScratchSpace() as scratch:
        mapper = mapper.staging_in(scratch)

        def load_platform_posts(platform: Platform) -> DataFrame:
            table = warehouse.posts(mapper.mapping(platform))
            loaded_deliveries = table.known(
                records.selectExpr("delivery_id", "true AS was_inline")
            ).filter("was_inline")
            new_records = records.join(loaded_deliveries, "delivery_id", "left_anti")
            table.append(
                mapper.map(
                    new_records,
                    platform,
                    POST_ORIGIN_COLUMNS,
                    DELIVERED_POST_COLUMNS | {"was_inline": "true"},
                )
            )
            output_columns = (
                *POST_ORIGIN_COLUMNS,
                "platform",
                "crawl_id",
                "competitor",
                "brand",
                "crawl_date",
                "id",
                "posted_at",
            )
            return select_common_columns(
                table.read().filter("was_inline"),
                platform,
                (*output_columns, "post_text", "likes"),
            )

        return union_all(for_each_platform(spark, load_platform_posts))


def publish_lifecycle_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish a completed or failed message for every landed crawl, and return the messages.

    A crawl fails at 'read' if it has no JSON object, and at 'map' if its platform is not supported.
    A rerun publishes only for crawls whose result has changed.
    """
    object_counts = (
        parse_payloads(read_table(spark, data_dir, "raw_posts"), [])
        .filter(IS_OBJECT)
        .groupBy("crawl_id")
        .count()
    )
    failure_conditions = {"read": "count IS NULL", "map": f"NOT {is_supported()}"}
    results = (
        read_table(spark, data_dir, "crawls")
        .join(object_counts, "crawl_id", "left")
        .select(
            *CRAWL_CONTEXT,
            *sql.to_aliased_columns(
                failed_step=sql.label(failure_conditions),
                error_message=sql.case_by_value(
                    "failed_step",
                    {"read": "'no_posts'", "map": "'unsupported_platform'"},
                ),
                processed_posts="if(failed_step IS NULL, count, 0L)",
            ),
        )
    )
    summary_columns = (
        "crawl_id",
        "status",
        "processed_posts",
        "target_table",
        "failed_step",
    )
    outbox = Warehouse(spark, out_dir).outbox("lifecycle")
    results = materialize(
        results.selectExpr(
            "*", "struct(crawl_id, processed_posts, failed_step) AS result"
        ),
        "results",
    )
    outbox.append_unknown(
        build_lifecycle_messages(results, run_time, [*summary_columns, "result"]),
        ["result"],
        "landed",
    )
    current_messages = outbox.read(written_by_job("landed")).join(
        results, "result", "left_semi"
    )
    return current_messages.select(*summary_columns, "topic", "message", "data_size")
