"""Jobs that build derived tables: nested posts, media files, conformed cross-platform posts and repaired JSON."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crawlweave.functions import (
    json_values,
    lists,
    media,
    numbers,
    payload,
    sql,
    text,
    times,
)
from crawlweave.mapping.mapper import post_key
from crawlweave.operators.grouping import explode_records, union_all
from crawlweave.plans.arrivals import IncrementalReader
from crawlweave.platforms import FACEBOOK, YOUTUBE, Platform
from crawlweave.settings import DEFAULT_RUN_TIME
from crawlweave.sinks.table import Layout
from crawlweave.sinks.warehouse import Warehouse
from crawlweave.sources.json_documents import with_parsed_json
from crawlweave.sources.stored_posts import read_stored_posts
from crawlweave.sources.tables import read_table

# Columns of the stored tables that contain JSON strings.
JSON_COLUMNS = (
    (FACEBOOK, ("reactions_by_type", "attachments")),
    (YOUTUBE, ("description_links",)),
)

# Columns of the cross-platform schema, each mapped to the SQL default that replaces nulls.
CONFORMED_COLUMNS = {
    "post_id": "''",
    "crawl_id": "''",
    "snapshot_id": "''",
    "competitor": "''",
    "brand": "''",
    "category": "''",
    "crawl_date": "NULL",
    "posted_at": "NULL",
    "grouped_date": "NULL",
    "post_text": "''",
    "hashtags": "array()",
    "account_id": "''",
    "account_name": "''",
    "verified": "false",
    "followers": "0L",
    "likes": "0L",
    "comments": "0L",
    "shares": "0L",
    "views": "0L",
}


def _nested_facebook_fields(run_time: datetime) -> dict[str, str]:
    def parse_count(key: str) -> str:
        return numbers.safe_int(payload.value(key))

    def has_attachment(types: tuple[str, ...]) -> str:
        return f"exists(attachments, item -> {media.has_type('item.type', types)})"

    engagement_struct = sql.struct(
        likes=parse_count("likes"),
        comments=parse_count("num_comments"),
        shares=parse_count("num_shares"),
        reactions="summary.reactions",
        reactions_by_type="summary.reactions_by_type",
    )
    reactions = lists.parse_reaction_types(payload.value("count_reactions_type"))
    media_struct = sql.struct(
        media_count="bigint(size(attachments))",
        has_video=has_attachment(media.VIDEO_TYPES),
        has_image=has_attachment(media.IMAGE_TYPES),
        attachments="attachments",
    )
    return {
        "id": post_key(payload.text("post_id")),
        "post_id": payload.text("post_id"),
        "post_url": payload.text("url"),
        "post_content": text.remove_extra_whitespace(
            text.clean_text(payload.text("content"))
        ),
        "hashtags": lists.normalize_hashtags(payload.value("hashtags")),
        "page_name": payload.text("page_name"),
        "date_posted": times.parse_iso_timestamp(payload.text("date_posted"), run_time),
        "processed_date": sql.literal(run_time),
        "engagement_metrics": sql.let(
            "summary",
            sql.let(
                "listed",
                reactions,
                lists.summarize_reactions("listed", parse_count("likes")),
            ),
            engagement_struct,
        ),
        "media_metadata": sql.let(
            "attachments",
            lists.parse_attachments(payload.value("attachments")),
            media_struct,
        ),
        "page_metadata": sql.struct(
            page_address=lists.extract_address_from_about(payload.value("about")),
            page_reviews_score=numbers.safe_float(payload.value("page_reviews_score")),
            page_reviewers_count=parse_count("page_reviewers_amount"),
        ),
    }


def load_nested_posts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load Facebook posts into ``nested_posts``, with engagement, media and page details as struct columns."""
    layout = Layout.by_day(
        "date_posted", "platform", "competitor", "brand", "page_name"
    )
    warehouse = Warehouse(spark, out_dir)
    table = warehouse.table("nested_posts", layout)
    reader = IncrementalReader(warehouse, data_dir, "nested_posts")
    posts = reader.posts(FACEBOOK, **_nested_facebook_fields(run_time))
    table.append(table.without_known(posts, ["row_id"], among=reader.records))
    reader.commit()
    return table.read().select(
        "row_id", "id", "engagement_metrics", "media_metadata", "page_metadata"
    )


def load_media_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Append a pending row to ``media_files`` for each new Facebook attachment and return the full table."""
    warehouse = Warehouse(spark, out_dir)
    reader = IncrementalReader(warehouse, data_dir, "media_files")
    posts = reader.posts(
        FACEBOOK,
        post_id=text.or_empty(payload.text("post_id")),
        attachments=lists.attachment_slots(payload.value("attachments")),
    )
    layout = Layout.by_day(
        "created_date", "media_type", "processing_status", one_day_per_load=True
    )
    table = warehouse.table("media_files", layout)
    media_files = explode_records(
        table.without_known(posts, ["row_id"], among=reader.records), "attachments"
    ).selectExpr(
        "row_id",
        "position",
        "id AS media_id",
        "post_id",
        "crawl_id",
        "type AS media_type",
        "url AS media_url",
        "attachment_url",
        "'pending' AS download_status",
        "'pending' AS processing_status",
        f"{sql.literal(run_time)} AS created_date",
    )
    table.append(media_files)
    reader.commit()
    return table.read()


def conform_stored_posts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild ``posts`` from all platform tables using a common schema, filling nulls with defaults."""
    stored_posts = read_stored_posts(
        spark, data_dir, "platform", "row_id", *CONFORMED_COLUMNS
    )
    column_exprs = {
        name: f"coalesce({name}, {default})"
        for name, default in CONFORMED_COLUMNS.items()
    }
    table = Warehouse(spark, out_dir).table(
        "posts", Layout.by_day("posted_at", "platform", "competitor", "brand")
    )
    conformed_posts = stored_posts.select(
        "platform",
        "row_id",
        *sql.to_aliased_columns(id=post_key("post_id"), **column_exprs),
    )
    table.replace(conformed_posts)
    return table.read()


def repair_json_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the JSON string columns of the stored tables, keeping valid values and returning null for the rest."""

    def unpivot_json_columns(
        platform: Platform, column_names: tuple[str, ...]
    ) -> DataFrame:
        name_value_pairs = sql.array(
            sql.struct(column_name=sql.literal(name), content=name)
            for name in column_names
        )
        posts = read_table(spark, data_dir, platform.table)
        return posts.selectExpr(
            f"'{platform.name}' AS platform", "row_id", f"inline({name_value_pairs})"
        )

    kind_conditions = {
        "empty": f"NOT {text.is_filled('content')}",
        "invalid": "parsed IS NULL",
        "array": "element_count IS NOT NULL",
        "object": json_values.is_object("parsed"),
    }
    return (
        with_parsed_json(
            union_all(
                unpivot_json_columns(platform, column_names)
                for platform, column_names in JSON_COLUMNS
            ),
            "parsed",
            "content",
        )
        .select(
            "*",
            *sql.to_aliased_columns(
                element_count=f"array_size({json_values.elements('parsed')})"
            ),
        )
        .selectExpr(
            "platform",
            "row_id",
            "column_name",
            f"{sql.label(kind_conditions, 'scalar')} AS json_kind",
            "element_count",
            "if(parsed IS NULL, NULL, trim(BOTH ' \\t\\r\\n' FROM content)) AS json_value",
        )
    )
