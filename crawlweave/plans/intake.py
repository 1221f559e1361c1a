"""Pre-load data quality checks on incoming envelopes, files, records and their dates."""

from pyspark.sql import DataFrame, SparkSession

from crawlweave.functions import json_values, payload, sql, text, times
from crawlweave.operators.grouping import group_by_summary_level
from crawlweave.platforms import PLATFORMS, is_supported
from crawlweave.session import materialize, run_concurrently, staged
from crawlweave.sinks.table import Layout
from crawlweave.sinks.warehouse import Warehouse
from crawlweave.sources.envelopes import EVENT_FIELDS, decode_envelopes
from crawlweave.sources.json_documents import with_parsed_json
from crawlweave.sources.raw_files import (
    explode_posts,
    extract_post_arrays,
    with_post_summary,
    read_file_folder,
    parse_files,
)
from crawlweave.sources.raw_posts import (
    IS_OBJECT,
    parse_payloads,
    read_supported_crawls,
    read_valid_posts,
)
from crawlweave.sources.tables import read_table


def decode_push_envelopes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode each delivery into a crawl event, and quarantine invalid ones with their body and reject reason."""
    decoded_df = decode_envelopes(read_table(spark, data_dir, "push_envelopes"))
    rejected_df = decoded_df.filter("reject_reason IS NOT NULL").select(
        "delivery_id", "received_at", "reject_reason", "body"
    )
    Warehouse(spark, out_dir).table("rejected_deliveries").replace(rejected_df)
    return decoded_df.select(
        "delivery_id", "reject_reason", "message_id", "event_time", *EVENT_FIELDS
    )


def unpack_raw_files(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Explode crawl files into one row per post, reading from ``files_dir`` if given, else the raw_files table."""
    files = (
        read_file_folder(spark, files_dir)
        if files_dir
        else read_table(spark, data_dir, "raw_files")
    )
    return with_post_summary(explode_posts(files)).select(
        "gcs_path", "position", "post_ref", "key_count", "payload"
    )


def audit_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile files with the events that reference them to find lost, unannounced and malformed files."""
    events = decode_envelopes(read_table(spark, data_dir, "push_envelopes"))
    delivery_counts = events.filter("gcs_path IS NOT NULL").groupBy("gcs_path").count()
    files = extract_post_arrays(read_table(spark, data_dir, "raw_files")).selectExpr(
        "gcs_path",
        "shape",
        "bigint(size(posts)) AS post_count",
        "bigint(dropped_elements) AS dropped_elements",
    )
    return files.join(delivery_counts, "gcs_path", "full").select(
        "gcs_path",
        *sql.to_aliased_columns(
            file_state=sql.label(
                {"lost": "shape IS NULL", "unannounced": "count IS NULL"}, "announced"
            ),
            deliveries="coalesce(count, 0L)",
        ),
        "shape",
        "post_count",
        "dropped_elements",
    )


def salvage_broken_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover the complete posts from truncated or multi-document JSON files, and list every file's posts.

    For each damaged file, a valid, loadable file is written to ``salvaged/raw_files`` with its posts unchanged and
    in order. ``damaged_files`` stores the original content and the character offset at which parsing stopped.
    Content after that offset is discarded, as is any incomplete post.
    """
    warehouse = Warehouse(spark, out_dir)
    parsed_files = parse_files(read_table(spark, data_dir, "raw_files")).drop(
        "shape", "dropped_elements"
    )
    pruned_files = parsed_files.selectExpr(
        "* EXCEPT (content)", "if(damage = 'none', NULL, content) AS content"
    )
    with staged(pruned_files, "files", partition_by=["damage"]) as files:
        damaged_files = files.filter("damage <> 'none'")
        repaired_files = damaged_files.selectExpr(
            "gcs_path",
            "written_at",
            "concat('[', array_join(posts, ','), ']') AS content",
        )
        posts = files.selectExpr(
            "gcs_path", "damage", "posexplode_outer(posts) AS (position, payload)"
        )
        ref_expr = text.or_empty(payload.filled_text("post_id", "id"))
        post_refs = parse_payloads(posts, [ref_expr]).selectExpr(
            "gcs_path", "damage", "position", f"{ref_expr} AS name"
        )
        sorted_refs_expr = "sort_array(collect_list(if(position IS NULL, NULL, struct(position, name)))).name"
        file_summaries = post_refs.groupBy("gcs_path", "damage").agg(
            *sql.to_aliased_columns(
                post_count="count(position)", post_refs=sorted_refs_expr
            )
        )
        return run_concurrently(
            spark,
            [
                lambda: materialize(file_summaries, "salvaged"),
                lambda: warehouse.table("salvaged/raw_files").replace(repaired_files),
                lambda: warehouse.table("damaged_files").replace(
                    damaged_files.drop("posts")
                ),
            ],
        )[0]


def detect_post_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each record's platform from its payload keys, and flag records whose crawl has a different platform."""
    signature_conditions = {
        platform.name: " AND ".join(
            json_values.is_present(payload.value(key)) for key in platform.signature
        )
        for platform in PLATFORMS
    }
    detected_df = parse_payloads(
        read_table(spark, data_dir, "raw_posts"), signature_conditions.values()
    ).select(
        "row_id",
        "crawl_id",
        *sql.to_aliased_columns(
            detected_platform=sql.label(signature_conditions, "unknown")
        ),
    )
    crawls = read_table(spark, data_dir, "crawls").selectExpr(
        "crawl_id", "platform AS crawl_platform"
    )
    is_mismatch = "detected_platform <> 'unknown' AND coalesce(lower(crawl_platform) <> detected_platform, false)"
    return detected_df.join(crawls, "crawl_id", "left").select(
        "row_id",
        "detected_platform",
        "crawl_platform",
        *sql.to_aliased_columns(misfiled=is_mismatch),
    )


def quarantine_raw_posts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the records that cannot be mapped, and return them with the reason.

    ``screened_posts`` is written in a single pass, with one partition per reason and one for the valid records.
    ``screening_counts`` holds the number of kept and dropped records per crawl.
    """
    defect_conditions = {
        "empty": f"NOT {text.is_filled('payload')}",
        "not_object": "other IS NOT NULL",
    }
    defect_expr = (
        f"if({IS_OBJECT}, NULL, {sql.label(defect_conditions, 'invalid_json')})"
    )
    routing_error_expr = sql.label(
        {
            "unknown_crawl": "is_supported IS NULL",
            "unsupported_platform": "NOT is_supported",
        }
    )
    parsed_df = parse_payloads(read_table(spark, data_dir, "raw_posts"), [])
    records = with_parsed_json(
        parsed_df, "other", f"if({IS_OBJECT}, NULL, payload)"
    ).select("*", *sql.to_aliased_columns(defect=defect_expr))
    crawls = read_table(spark, data_dir, "crawls").select(
        "crawl_id", *sql.to_aliased_columns(is_supported=is_supported())
    )
    classified_df = records.join(crawls, "crawl_id", "left").select(
        "row_id",
        "crawl_id",
        *sql.to_aliased_columns(
            reason=f"coalesce(defect, {routing_error_expr}, 'none')"
        ),
        "payload",
    )

    warehouse = Warehouse(spark, out_dir)
    layout = Layout(
        {"state": "if(reason = 'none', 'kept', 'quarantined')", "reason": "reason"},
        rebalance=False,
    )
    screened_table = warehouse.table("screened_posts", layout)
    screened_table.replace(classified_df)
    screened_df = screened_table.read()
    counts = screened_df.groupBy("crawl_id").agg(
        *sql.to_aliased_columns(
            kept="count_if(reason = 'none')", dropped="count_if(reason <> 'none')"
        )
    )
    warehouse.table("screening_counts").replace(counts)
    return screened_df.filter("reason <> 'none'")


def posts_by_upload_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crawled posts by upload date and platform, matching platform names case-insensitively."""
    posts = parse_payloads(
        read_table(spark, data_dir, "raw_posts"), [payload.UPLOAD_DATE]
    ).filter(IS_OBJECT)
    crawls = read_table(spark, data_dir, "crawls").selectExpr(
        "crawl_id", "lower(platform) AS platform"
    )
    count_exprs = {
        f"{platform.name}_count": f"count_if(platform = '{platform.name}')"
        for platform in PLATFORMS
    }
    daily_counts = (
        posts.join(crawls, "crawl_id", "left")
        .groupBy(*sql.to_aliased_columns(day=payload.UPLOAD_DATE))
        .agg(
            *sql.to_aliased_columns(
                total_posts="count(*)",
                **count_exprs,
                other_count=f"count_if(NOT {is_supported()})",
            )
        )
    )
    return daily_counts.selectExpr(
        f"{times.date_label('day')} AS upload_date", "* EXCEPT (day)"
    )


def upload_date_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the upload dates of landed posts per crawl, per platform and overall."""
    daily_counts = (
        read_valid_posts(spark, data_dir, day=payload.UPLOAD_DATE)
        .groupBy("crawl_id", "platform", "day")
        .count()
    )
    return group_by_summary_level(
        daily_counts, crawl="crawl_id", platform="platform"
    ).agg(
        *sql.to_aliased_columns(
            total_posts="coalesce(sum(count), 0L)",
            unknown_dates="coalesce(sum(if(day IS NULL, count, 0L)), 0L)",
            valid_dates="count(DISTINCT day)",
            date_groups="valid_dates + if(unknown_dates > 0, 1, 0)",
            earliest_upload_date="min(day)",
            latest_upload_date="max(day)",
            date_range_days="coalesce(datediff(max(day), min(day)) + 1L, 0L)",
        )
    )


def validate_date_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each crawl before archiving. Malformed records and dates are errors; missing fields are warnings."""
    has_date = text.is_filled(payload.DATE_TEXT)
    validation_exprs = {
        "is_post": IS_OBJECT,
        "has_id": text.is_filled(payload.POST_ID),
        "has_date": has_date,
        "day": payload.UPLOAD_DATE,
    }
    records = parse_payloads(
        read_table(spark, data_dir, "raw_posts"), validation_exprs.values()
    )
    return (
        records.join(read_supported_crawls(spark, data_dir), "crawl_id")
        .select("crawl_id", *sql.to_aliased_columns(validation_exprs))
        .groupBy("crawl_id")
        .agg(
            *sql.to_aliased_columns(
                total_posts="count_if(is_post)",
                date_groups="count(DISTINCT day) + int(bool_or(is_post AND day IS NULL))",
                non_objects="count_if(NOT is_post)",
                bad_dates="count_if(has_date AND day IS NULL)",
                warnings="count_if(is_post AND NOT (has_id AND has_date))",
                is_valid="non_objects = 0 AND bad_dates = 0",
            )
        )
    )
