"""Archive raw posts as JSON Lines, and back up the stored tables in the same format."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crawlweave.attempts import RetryPolicy
from crawlweave.mapping.post_mapper import PostMapper
from crawlweave.operators.grouping import union_all
from crawlweave.operators.per_platform import for_each_platform, split_by_platform
from crawlweave.plans.arrivals import IncrementalReader
from crawlweave.plans.backup import back_up_tables, restore_tables
from crawlweave.platforms import PLATFORM_BY_NAME, Platform
from crawlweave.session import ScratchSpace
from crawlweave.settings import DEFAULT_RUN_TIME
from crawlweave.sinks.archive import ARCHIVED_ATTRIBUTES, to_archive_lines, manifest
from crawlweave.sinks.landed_archive import LandedArchive
from crawlweave.sinks.warehouse import Warehouse
from crawlweave.sources.raw_posts import CRAWL_CONTEXT
from crawlweave.sources.stored_posts import read_stored_posts
from crawlweave.sources.tables import read_table

_RESTORED_COLUMNS = (
    "platform",
    "row_id",
    "post_id",
    "crawl_id",
    "competitor",
    "brand",
    "category",
    "crawl_date",
    "processed_date",
    "grouped_date",
    "posted_at",
    "post_text",
    "hashtags",
    "likes",
)


class IncompleteRestoreError(RuntimeError):
    """A restored table's row count differs from that of its source table."""


class IncompleteArchiveError(RuntimeError):
    """Some groups failed to write. The rest were written, and the manifest records the status of each."""


class CorruptArchiveError(RuntimeError):
    """The archive files do not match the manifest."""


def archive_by_upload_date(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    audit: bool = False,
    retry_pause: float = RetryPolicy.first_pause,
) -> DataFrame:
    """Map and archive the posts that are not archived yet, and return the manifest of the whole archive.

    The stored ``archive_manifest`` table also has each group's folder, files and success flag. A group that fails to
    write does not block the others: it is marked as failed, the job raises an error, and the next run retries only
    that group. Fully archived input files are not reread. With ``audit``, the whole archive is read back and
    validated against the manifest.
    """
    warehouse = Warehouse(spark, out_dir)
    landed_archive = LandedArchive(warehouse)
    reader = IncrementalReader(warehouse, data_dir, "archive")
    with ScratchSpace() as scratch:
        mapper = PostMapper.load(spark, data_dir, run_time, score_text=True).staging_in(
            scratch
        )
        records = scratch.enter_context(
            split_by_platform(landed_archive.without_archived(reader.routed()))
        )
        mapped_dfs = for_each_platform(
            spark,
            lambda platform: mapper.map(
                records, platform, ["row_id"], ARCHIVED_ATTRIBUTES
            ),
        )
        posts = union_all(
            df.select("row_id", *CRAWL_CONTEXT, "upload_date") for df in mapped_dfs
        )
        lines = union_all(
            to_archive_lines(df, name, "upload_date")
            for name, df in zip(PLATFORM_BY_NAME, mapped_dfs)
        )
        if (
            failed_groups := landed_archive.add(
                posts, lines, RetryPolicy(first_pause=retry_pause)
            )
        ) is not None:
            failed_count, error = failed_groups.selectExpr(
                "count(*)", "min(error_message)"
            ).first()
            raise IncompleteArchiveError(
                f"{failed_count} groups were not written: {error}"
            )
    reader.commit()
    stored_manifest = manifest(landed_archive.manifest.read(), "record_count")
    if audit:
        actual_manifest = manifest(
            landed_archive.archive.take_inventory(), "records + unreadable_lines"
        )
        if (
            mismatch := actual_manifest.exceptAll(stored_manifest)
            .union(stored_manifest.exceptAll(actual_manifest))
            .first()
        ):
            raise CorruptArchiveError(
                f"the lines of crawl {mismatch.crawl_id} in {mismatch.folder} are not as listed"
            )
    return stored_manifest.drop("folder")


def replay_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Back up the platform tables as JSON Lines, restore them from the backup alone, and return the restored rows.

    The backup is written to ``backup`` and the restored tables to ``restored``. Raises ``IncompleteRestoreError``
    on a row count mismatch.
    """
    warehouse = Warehouse(spark, out_dir)
    backup_dir = warehouse.path("backup")
    restored_dir = warehouse.path("restored")
    back_up_tables(spark, data_dir, backup_dir)
    restored_counts = dict(restore_tables(spark, backup_dir, restored_dir).collect())

    def verify_row_count(platform: Platform) -> None:
        expected = read_table(spark, data_dir, platform.table).count()
        actual = restored_counts[platform.table]
        if actual != expected:
            raise IncompleteRestoreError(
                f"{platform.table} has {expected} rows, but {actual} were restored"
            )

    for_each_platform(spark, verify_row_count)
    return read_stored_posts(spark, restored_dir, *_RESTORED_COLUMNS)
