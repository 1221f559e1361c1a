"""Load each landed crawl on an all-or-nothing basis, logging every rejection and failure."""

import time
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crawlweave.attempts import NO_RETRY, RetryPolicy
from crawlweave.functions import sql
from crawlweave.mapping.config import FieldMapping
from crawlweave.mapping.post_mapper import PostMapper
from crawlweave.operators import lifecycle
from crawlweave.operators.grouping import union_all
from crawlweave.operators.media_links import LINKS_WITH_CONTEXT
from crawlweave.operators.per_platform import for_each_platform
from crawlweave.plans import handover
from crawlweave.platforms import PLATFORM_BY_NAME, Platform
from crawlweave.session import ScratchSpace, materialize
from crawlweave.settings import DEFAULT_RUN_TIME
from crawlweave.sinks.archive import ARCHIVED_ATTRIBUTES, to_archive_lines
from crawlweave.sinks.landed_archive import LandedArchive
from crawlweave.sinks.table import written_by_job
from crawlweave.sinks.warehouse import Warehouse
from crawlweave.sources.raw_posts import CRAWL_CONTEXT, read_platform_records

_JOB_NAME = "whole"
_ORIGIN_COLUMNS = ["crawl_id", "raw_row_id"]


def _null_required_fields(mapping: FieldMapping) -> str:
    """Return a SQL expression listing the required columns that are null in a mapped post."""
    required = {
        "competitor",
        *(name for name, field in mapping.fields.items() if field.is_required),
    }
    columns = {
        name: ".".join(map(sql.identifier, name.split("."))) for name in required
    }
    null_checks = (
        f"if({column} IS NULL, {sql.literal(name)}, NULL)"
        for name, column in columns.items()
    )
    return f"array_compact({sql.array(null_checks)})"


def _screen(posts: DataFrame) -> DataFrame:
    """Count posts, media links and rejected posts per crawl, and list the required fields that contain nulls."""
    aggregations = sql.to_aliased_columns(
        posts="count(*)",
        media_count="sum(size(links))",
        refused_posts="count_if(size(null_fields) > 0)",
        null_fields="sort_array(array_distinct(flatten(collect_set(null_fields))))",
    )
    return materialize(
        posts.groupBy(*CRAWL_CONTEXT).agg(*aggregations), "screened-crawls"
    )


def _record(
    warehouse: Warehouse, results: DataFrame, run_time: datetime, seconds: float
) -> None:
    """Log each crawl's table load and any other step that failed or recovered, and publish its lifecycle event.

    Event IDs are derived from the entry's content, so a rerun with the same results adds no entries.
    """
    log = warehouse.processing_log()
    existing_entries = log.known(
        results.selectExpr("crawl_id", "'' AS event_type"), written_by_job(_JOB_NAME)
    )
    logged_steps = existing_entries.distinct().selectExpr(
        "crawl_id", "event_type AS step", "true AS logged_before"
    )
    error_columns = {
        "table_load": "table_error",
        "archive_write": "archive_error",
        "media_batch": "media_error",
    }
    steps_array = sql.array(
        sql.struct(step=sql.literal(step), error_message=column)
        for step, column in error_columns.items()
    )
    steps = (
        results.selectExpr("*", "posts AS processed_posts", f"inline({steps_array})")
        .filter("step <> 'media_batch' OR table_error IS NULL")
        .join(logged_steps, ["crawl_id", "step"], "left")
        .filter("step = 'table_load' OR error_message IS NOT NULL OR logged_before")
    )
    event_id = "concat_ws('_', crawl_id, step, processed_posts, if(error_message IS NULL, 'done', 'failed'))"
    seconds_per_post = (
        seconds / results.selectExpr("coalesce(sum(posts), 1)").first()[0]
    )
    prorated_duration = (
        f"if(step = 'table_load', posts * {sql.literal(seconds_per_post)}, 0)"
    )
    log.append_unknown(
        lifecycle.build_log_entries(steps, run_time, event_id, prorated_duration),
        ["event_id"],
        _JOB_NAME,
    )

    outcomes = results.selectExpr(
        "*",
        "posts AS processed_posts",
        "coalesce(table_error, archive_error) AS error_message",
        "struct(crawl_id, posts AS processed_posts, failed_step) AS result",
    )
    warehouse.outbox("lifecycle").append_unknown(
        lifecycle.build_lifecycle_messages(outcomes, run_time, ["result"]),
        ["result"],
        _JOB_NAME,
    )


def load_crawls_all_or_nothing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    retry_pause: float = RetryPolicy.first_pause,
) -> DataFrame:
    """Archive every landed crawl, load those whose posts are all valid, and return per-crawl outcomes and output counts.

    A post is rejected if its competitor or any required field is null. Media is requested only for loaded crawls.
    A write that fails three times is logged and does not block other writes. Unless it is the media write, it also
    marks the affected crawls as failed. Reruns are idempotent: after a fix, only the missing data is written.

    If an invalid post arrives after its crawl was loaded, the crawl fails from then on and loads no further posts.
    Previously loaded posts and media requests are kept and counted, since published messages cannot be rolled back.
    """
    start_time = time.monotonic()
    retry_policy = RetryPolicy(first_pause=retry_pause)
    mapper = PostMapper.load(spark, data_dir, run_time, score_text=True)
    warehouse = Warehouse(spark, out_dir)
    archive = LandedArchive(warehouse)
    tables = {
        name: warehouse.posts(mapper.mapping(platform))
        for name, platform in PLATFORM_BY_NAME.items()
    }

    with ScratchSpace() as scratch:

        def map_and_stage(platform: Platform) -> DataFrame:
            extra_columns = ARCHIVED_ATTRIBUTES | {
                "_media": sql.struct(**LINKS_WITH_CONTEXT)
            }
            return mapper.staging_in(scratch).map(
                read_platform_records(spark, data_dir, platform),
                platform,
                ["row_id"],
                extra_columns,
            )

        mapped_posts = dict(
            zip(PLATFORM_BY_NAME, for_each_platform(spark, map_and_stage))
        )
        common_columns = "row_id", *CRAWL_CONTEXT, "upload_date", "_media.*"
        posts = union_all(
            mapped_posts[name].selectExpr(
                *common_columns,
                f"{_null_required_fields(mapper.mapping(platform))} AS null_fields",
            )
            for name, platform in PLATFORM_BY_NAME.items()
        )
        crawls = _screen(posts)
        # Staging the IDs separately gives them a small size estimate, so the join avoids shuffling the mapped posts.
        rejected_crawl_ids = scratch.stage(
            crawls.filter("refused_posts > 0").select("crawl_id"), "refused-crawls"
        )

        def write_archive() -> DataFrame | None:
            unarchived = {
                name: archive.without_archived(df.drop("_media"))
                for name, df in mapped_posts.items()
            }
            lines = union_all(
                to_archive_lines(df, name, "upload_date")
                for name, df in unarchived.items()
            )
            return archive.add(archive.without_archived(posts), lines, retry_policy)

        def load_table(platform: Platform) -> None:
            table = tables[platform.name]
            accepted = mapped_posts[platform.name].join(
                rejected_crawl_ids, "crawl_id", "left_anti"
            )
            id_exprs = (
                "row_id AS raw_row_id",
                f"row_id + {table.next_row_id()} AS row_id",
            )
            table.append(
                table.without_known(
                    accepted.selectExpr("* EXCEPT (row_id, _media)", *id_exprs),
                    _ORIGIN_COLUMNS,
                )
            )

        archive_outcome = NO_RETRY.run(write_archive)
        if archive_outcome.result is None:
            crawls = crawls.select(
                "*",
                *sql.to_aliased_columns(
                    archive_error=f"string({sql.literal(archive_outcome.error)})"
                ),
            )
        else:
            archive_errors = archive_outcome.result.groupBy("crawl_id").agg(
                *sql.to_aliased_columns(archive_error="min(error_message)")
            )
            crawls = crawls.join(archive_errors, "crawl_id", "left")
        table_errors = for_each_platform(
            spark,
            lambda platform: retry_policy.run(partial(load_table, platform)).error,
        )
        validation_error = "concat(refused_posts, ' posts have null in ', array_join(null_fields, ', '))"
        write_error = sql.case_by_value(
            "platform", dict(zip(PLATFORM_BY_NAME, map(sql.literal, table_errors)))
        )
        results = crawls.select(
            "*",
            *sql.to_aliased_columns(
                table_error=f"if(refused_posts > 0, {validation_error}, {write_error})",
                failed_step=sql.label(
                    {
                        "table_load": "table_error IS NOT NULL",
                        "archive_write": "archive_error IS NOT NULL",
                    }
                ),
            ),
        )
        loaded_posts = posts.join(
            results.filter("table_error IS NOT NULL"), "crawl_id", "left_anti"
        )
        publish_outcome = retry_policy.run(
            partial(handover.publish_batches, warehouse, loaded_posts, run_time)
        )
    media_error = (
        f"string(if(media_count > 0, {sql.literal(publish_outcome.error)}, NULL))"
    )
    results = results.select("*", *sql.to_aliased_columns(media_error=media_error))
    _record(warehouse, results, run_time, time.monotonic() - start_time)

    origin_keys = crawls.selectExpr("crawl_id", "0L AS raw_row_id")
    outputs = {
        "archived_posts": archive.archived(crawls.select("crawl_id")),
        "loaded_posts": union_all(
            table.known(origin_keys) for table in tables.values()
        ).dropna(),
        "requested_links": handover.read_published_items(warehouse),
        "logged_failures": warehouse.processing_log()
        .read(written_by_job(_JOB_NAME))
        .filter("NOT success"),
    }
    output_rows = union_all(
        df.selectExpr("crawl_id", f"'{name}' AS output") for name, df in outputs.items()
    )
    counts = output_rows.groupBy("crawl_id").agg(
        *sql.to_aliased_columns(
            {name: f"count_if(output = '{name}')" for name in outputs}
        )
    )
    return results.join(counts, "crawl_id", "left").selectExpr(
        "crawl_id",
        "platform",
        "if(failed_step IS NULL, 'completed', 'failed') AS outcome",
        "failed_step",
        "posts",
        "refused_posts",
        "null_fields",
        *(f"coalesce({name}, 0) AS {name}" for name in outputs),
    )
