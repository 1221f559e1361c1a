"""Maintenance jobs for the stored tables: purging, schema migration and account history."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from crawlweave.functions import sql, text
from crawlweave.mapping.config import FieldMapping
from crawlweave.mapping.layout import partition_column, table_fields, table_layout
from crawlweave.mapping.mapper import post_key
from crawlweave.mapping.post_mapper import PostMapper
from crawlweave.operators.grouping import latest_per_key, union_all
from crawlweave.operators.joins import look_up
from crawlweave.operators.ordering import (
    with_running_maxima,
    with_running_total,
    with_previous_row,
)
from crawlweave.operators.per_platform import for_each_platform
from crawlweave.operators.small_tables import collect_at_most, create_literal_df
from crawlweave.platforms import PLATFORMS, Platform
from crawlweave.session import materialize, staged
from crawlweave.settings import (
    CURRENT_SCHEMA_VERSION,
    DEFAULT_RUN_TIME,
    PROCESSING_VERSION,
    to_utc,
)
from crawlweave.sinks.table import DAY_COLUMN, Layout, Table, format_partition_value
from crawlweave.sinks.warehouse import Warehouse
from crawlweave.sources.stored_posts import (
    RECENCY_ORDER,
    select_common_columns,
    read_stored_posts,
)
from crawlweave.sources.tables import read_source_table, read_table_all_columns

# Legacy column names and their equivalents in the field mapping.
RENAMED_COLUMNS = {"is_sponsored": "contains_sponsored"}

# Upper bound on the number of days in the years 1 to 9999.
_MAX_DAYS = 4_000_000

_ACCOUNT_KEY = ["platform", "account_id"]
_ACCOUNT_STATE_COLUMNS = ("account_name", "verified", "followers")


class MigrationError(RuntimeError):
    """Raised when a migrated table has an unexpected schema, partitioning or row count."""


def _assign_purge_actions(
    rows: DataFrame, platform: Platform, is_expired: str
) -> DataFrame:
    """Return each row's purge action and the ID of the row retained for its crawl and post."""
    dedup_keys = ["crawl_id", "post_id"]
    posts_df = select_common_columns(
        rows,
        platform,
        ("platform", "row_id", "post_id", "crawl_id", "grouped_date", "crawl_date"),
    )
    reason = sql.label({"test": "startswith(crawl_id, 'test_')", "expired": is_expired})
    # Newer loads can contain rows with a null post ID, which must not be treated as duplicates.
    flagged_df = posts_df.select(
        "*",
        *sql.to_aliased_columns(
            reason=reason,
            post=sql.struct(*dedup_keys, own="if(post_id IS NULL, row_id, 0)"),
        ),
    )
    latest_df = latest_per_key(
        flagged_df.filter("reason IS NULL"), ["post"], RECENCY_ORDER, ["row_id"]
    ).toDF("post", "newest")
    return look_up(flagged_df, latest_df, ["post"], "left").selectExpr(
        *posts_df.columns[:-1],
        "coalesce(reason, if(row_id = newest, 'kept', 'doubled')) AS action",
        "if(reason IS NULL, newest, NULL) AS kept_row_id",
    )


def _exclude_rows(rows: DataFrame, removed: DataFrame) -> DataFrame:
    # Join on a struct so that null crawl IDs match.
    join_key = sql.struct("crawl_id", "row_id")
    retained_df = rows.join(
        removed.selectExpr(f"{join_key} AS _removed"),
        expr(f"{join_key} = _removed"),
        "left_anti",
    )
    return retained_df.selectExpr(*map(sql.identifier, rows.columns))


def _find_partitions_to_rewrite(table: Table, removed: DataFrame) -> list[str]:
    """Return the days that have removed rows, span several loads, or are the source or target of a mispartitioned row."""
    actual_day = format_partition_value(DAY_COLUMN)
    expected_day = format_partition_value("grouped_date")
    by_partition = table.read_with_folders().groupBy(
        *sql.to_aliased_columns(folder=actual_day, own=expected_day)
    )
    to_rewrite_df = by_partition.agg(
        *sql.to_aliased_columns(scattered="min(load) < max(load)")
    ).filter("scattered OR folder <> own")
    days_df = (
        to_rewrite_df.selectExpr("explode(array(folder, own))")
        .union(removed.selectExpr(expected_day))
        .distinct()
    )
    return [day for (day,) in collect_at_most(days_df, _MAX_DAYS, "the list of days")]


def purge_stored_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    retention_days: int | None = 365,
    max_loads: int = 256,
) -> DataFrame:
    """Purge test, expired and duplicate rows from working copies of the platform tables and return each row's action.

    Only day partitions that lose a row or span several loads are rewritten. They are compacted into one load with
    few files per day, which supersedes them atomically. A table with more than ``max_loads`` loads is fully rewritten
    to keep file listing fast. If ``retention_days`` is None, nothing expires. ``purge_log`` records the removed row
    count per table and reason, and the table's ``superseded_folders``, which stay on disk until their owner deletes them.
    """
    warehouse = Warehouse(spark, out_dir)
    cutoff_date = (
        None
        if retention_days is None
        else to_utc(run_time).date() - timedelta(retention_days)
    )

    def purge_platform(platform: Platform) -> DataFrame:
        layout = Layout.by_day("grouped_date", "competitor", "brand")
        table = warehouse.table(
            platform.table, replace(layout, looked_up_by=(platform.columns["post_id"],))
        )
        source_df = (
            None
            if table.has_original()
            else read_source_table(table, data_dir, platform.table)
        )
        rows = table.read() if source_df is None else table.joined_with(source_df)
        actions_df = materialize(
            _assign_purge_actions(
                rows, platform, f"grouped_date < {sql.literal(cutoff_date)}"
            ),
            "actions",
        )
        removed = actions_df.filter("action <> 'kept'")
        if (
            source_df is not None
            or len(table.live_loads()) > max_loads
            or DAY_COLUMN not in table.describe()[1].partition_by
        ):
            table.replace(
                _exclude_rows(rows, removed),
                has_original=source_df is not None or table.has_original(),
            )
        elif days := _find_partitions_to_rewrite(table, removed):
            table.replace_partitions(
                _exclude_rows(
                    table.read(sql.is_in(format_partition_value(DAY_COLUMN), days)),
                    removed,
                ),
                days,
            )
        return actions_df

    actions_df = union_all(for_each_platform(spark, purge_platform))
    removed_by_reason = actions_df.filter("action <> 'kept'").groupBy(
        "platform", *sql.to_aliased_columns(reason="action")
    )
    tables = {platform.name: warehouse.table(platform.table) for platform in PLATFORMS}
    superseded_dirs = {
        name: table.superseded_folders() + table.superseded_partitions()
        for name, table in tables.items()
    }
    counts_df = removed_by_reason.agg(
        *sql.to_aliased_columns(
            removed_rows="count(*)", purged_at=sql.literal(run_time)
        )
    )
    superseded_expr = f"{sql.constant(superseded_dirs, 'map<string, array<string>>')}[platform] AS superseded_folders"
    warehouse.table("purge_log").append(counts_df.selectExpr("*", superseded_expr))
    return actions_df


def _cast_column(column: str, old_type: str, new_type: str) -> str:
    """Return an expression casting the column to ``new_type``. Strings cast to bigint must be only digits and commas."""
    if (old_type, new_type) == ("string", "bigint"):
        column = (
            f"if({text.matches_fully(column, '[0-9,]+')}, replace({column}, ','), NULL)"
        )
    return column if old_type == new_type else f"try_cast({column} AS {new_type})"


def _migrate_schema(
    rows: DataFrame, mapper: PostMapper, platform: Platform
) -> tuple[DataFrame, list[dict]]:
    """Return the rows with all configured columns followed by any extra columns, and the list of schema changes."""
    mapping = mapper.mapping(platform)
    old_types = dict(rows.dtypes)
    new_types = {
        field.target_field: field.spark_type for field in table_fields(mapping)
    }
    legacy_names = {
        new: old
        for old, new in RENAMED_COLUMNS.items()
        if old in old_types and new in new_types
    }
    source_columns = {
        name: [old for old in (name, legacy_names.get(name)) if old in old_types]
        for name in new_types
    }
    metadata_exprs = {
        "id": post_key(platform.columns["post_id"]),
        "platform": sql.literal(platform.name),
        "schema_version": sql.literal(mapping.version),
        "processing_version": sql.literal(PROCESSING_VERSION),
    }
    column_exprs, changes = {}, []
    for name, new_type in new_types.items():
        cast_exprs = (
            _cast_column(sql.identifier(old), old_types[old], new_type)
            for old in source_columns[name]
        )
        column_exprs[name] = (
            metadata_exprs.get(name)
            or f"coalesce({', '.join([*cast_exprs, f'cast(NULL AS {new_type})'])})"
        )
        old = legacy_names.get(name, name)
        if name in legacy_names or old_types.get(name) != new_type:
            change = (
                "renamed"
                if name in legacy_names
                else "retyped" if name in old_types else "added"
            )
            changes.append(
                {
                    "column_name": name,
                    "change": change,
                    "old_type": old_types.get(old),
                    "new_type": new_type,
                }
            )
    extra_columns = [
        sql.identifier(name)
        for name in old_types
        if name not in new_types and name not in legacy_names.values()
    ]
    mapped_df = rows.select(*extra_columns, *sql.to_aliased_columns(column_exprs)).drop(
        *(field.target_field for field in mapping.computed)
    )
    return (
        mapper.with_computed_fields(mapped_df, platform).selectExpr(
            *map(sql.identifier, new_types), *extra_columns
        ),
        changes,
    )


def _verify_migration(table: Table, mapping: FieldMapping, row_count: int) -> None:
    """Validate the written files directly, since the table metadata only records what was meant to be written."""
    written_df = (
        table.spark.read.parquet(f"{table.folder.path}/{table.loads()[-1].folder}")
        if row_count
        else table.read()
    )
    if missing_columns := {
        (field.target_field, field.spark_type) for field in table_fields(mapping)
    } - set(written_df.dtypes):
        raise MigrationError(
            f"{table.folder.path} lacks the columns {sorted(missing_columns)}"
        )
    valid_count = written_df.filter(
        f"{DAY_COLUMN} <=> to_date({partition_column(mapping)})"
        if row_count
        else "true"
    ).count()
    if valid_count != row_count:
        raise MigrationError(
            f"{table.folder.path} has {valid_count} of {row_count} rows in the folder of their day"
        )


def migrate_stored_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    version: str = CURRENT_SCHEMA_VERSION,
) -> DataFrame:
    """Rewrite the stored rows to ``migrated`` with the configured schema, backfill computed columns and return the rows.

    The source tables are not modified. Each output table's schema, partitioning and row count are
    validated, and ``migration_report`` lists the columns that were added, renamed or retyped.
    """
    mapper = PostMapper.load(
        spark, data_dir, DEFAULT_RUN_TIME, version, score_text=True
    )
    warehouse = Warehouse(spark, out_dir)
    report_rows = []

    def migrate_platform(platform: Platform) -> DataFrame:
        mapping = mapper.mapping(platform)
        source_df = read_table_all_columns(spark, data_dir, platform.table)
        table = warehouse.table(f"migrated/{mapping.table_name}", table_layout(mapping))
        rows, changes = _migrate_schema(source_df, mapper, platform)
        table.replace(rows)
        _verify_migration(table, mapping, source_df.count())
        report_rows.extend(change | {"platform": platform.name} for change in changes)
        return table.read()

    migrated_dfs = for_each_platform(spark, migrate_platform)
    report_schema = "platform string, column_name string, change string, old_type string, new_type string"
    warehouse.table("migration_report").replace(
        create_literal_df(spark, report_rows, report_schema)
    )
    output_columns = """platform row_id id crawl_id processed_date grouped_date schema_version hashtags contains_sponsored
        channel_total_views total_reactions media_count has_video has_image total_engagement engagement_rate has_music
        video_aspect_ratio hashtag_count duration_seconds is_short text_length title_length language sentiment_score
        data_quality_score""".split()
    return union_all(
        df.select([name for name in output_columns if name in df.columns])
        for df in migrated_dfs
    ).select(output_columns)


def build_account_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild ``account_history``, an SCD Type 2 table tracking each account's name, verification and followers.

    Each account has one observation per crawl date, and missing values are forward-filled from earlier
    observations. A late-arriving crawl can change any later version, so each run recomputes from all stored rows.
    """
    rows = read_stored_posts(
        spark, data_dir, *_ACCOUNT_KEY, "crawl_date", "row_id", *_ACCOUNT_STATE_COLUMNS
    )
    valid_df = rows.dropna(subset=["account_id", "crawl_date"]).replace(
        "", None, "account_name"
    )
    asc_window = _ACCOUNT_KEY, "crawl_date", "unix_date(to_date(crawl_date))"
    desc_window = _ACCOUNT_KEY, "crawl_date DESC", "-unix_date(to_date(crawl_date))"
    last_value_exprs = {
        f"last_{name}": f"if({name} IS NULL, NULL, struct(crawl_date, {name}))"
        for name in _ACCOUNT_STATE_COLUMNS
    }
    table = Warehouse(spark, out_dir).table(
        "account_history",
        Layout({"platform": "platform"}, ("account_id", "valid_from")),
    )

    observations_df = latest_per_key(
        valid_df, [*_ACCOUNT_KEY, "crawl_date"], ["row_id"], _ACCOUNT_STATE_COLUMNS
    )
    with staged(observations_df, "observations") as staged_df:
        filled_df = with_running_maxima(
            with_running_total(staged_df, "remaining", *desc_window),
            *asc_window,
            **last_value_exprs,
        )
        states_df = filled_df.select(
            *_ACCOUNT_KEY,
            "crawl_date",
            "remaining",
            *(f"last_{name}.{name}" for name in _ACCOUNT_STATE_COLUMNS),
        )
        versions_df = (
            with_previous_row(states_df, _ACCOUNT_STATE_COLUMNS, *asc_window)
            .filter(f"NOT previous <=> {sql.struct(*_ACCOUNT_STATE_COLUMNS)}")
            .selectExpr(
                *states_df.columns,
                "try_subtract(followers, previous.followers) AS follower_gain",
            )
        )
        history_df = with_previous_row(
            versions_df, ["crawl_date", "remaining"], *desc_window
        ).selectExpr(
            *_ACCOUNT_KEY,
            "crawl_date AS valid_from",
            "previous.crawl_date AS valid_to",
            *_ACCOUNT_STATE_COLUMNS,
            "follower_gain",
            "remaining - coalesce(previous.remaining, 0) AS observations",
        )
        table.replace(history_df)
    return table.read()
