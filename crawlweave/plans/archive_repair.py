"""Reconcile the archive files with the raw posts and rewrite groups with missing or surplus records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crawlweave.attempts import RetryPolicy
from crawlweave.functions import payload, sql
from crawlweave.mapping.post_mapper import PostMapper
from crawlweave.operators.grouping import union_all
from crawlweave.operators.joins import prefilter_with_bloom_filter
from crawlweave.operators.per_platform import for_each_platform, split_by_platform
from crawlweave.platforms import Platform
from crawlweave.session import ScratchSpace, materialize, run_concurrently
from crawlweave.settings import DEFAULT_RUN_TIME
from crawlweave.sinks.archive import (
    ARCHIVED_ATTRIBUTES,
    DATE_LEVELS,
    LEVELS,
    PARTITION_VALUES,
    Archive,
    to_archive_lines,
    repartition_into_bundles,
    with_totals,
)
from crawlweave.sinks.landed_archive import (
    LandedArchive,
    partition_write_error,
    assign_archive_partitions,
    write_isolating_failures,
)
from crawlweave.sinks.table import new_load_name
from crawlweave.sinks.warehouse import Warehouse
from crawlweave.sources.raw_posts import read_routed_records, read_valid_posts

_GROUP_KEY = ["crawl_id", "place"]

_FINDING_CONDITIONS = {
    "lost": "found_records = 0",
    "short": "found_records < expected_records",
    "surplus": "found_records > expected_records",
}


def _reconcile_group_counts(posts: DataFrame, found: DataFrame) -> DataFrame:
    """Compare the expected and actual record counts for each group of posts."""
    expected_counts = posts.groupBy(*_GROUP_KEY, *LEVELS).agg(
        *sql.to_aliased_columns(expected_records="count(*)")
    )
    actual_counts = found.groupBy(*_GROUP_KEY).agg(
        *sql.to_aliased_columns(found_records="sum(records)")
    )
    comparison = expected_counts.join(actual_counts, _GROUP_KEY, "left").fillna(
        {"found_records": 0}
    )
    return comparison.select(
        "*", *sql.to_aliased_columns(finding=sql.label(_FINDING_CONDITIONS, "intact"))
    )


def _find_corrupt_files(found: DataFrame, corrupt_groups: DataFrame) -> DataFrame:
    """Return the files that hold lines of a corrupt group, or unreadable lines in a corrupt group's partition."""
    unreadable_files = found.filter("unreadable_lines > 0").join(
        corrupt_groups, "place", "left_semi"
    )
    corrupt_files = union_all(
        [found.join(corrupt_groups, _GROUP_KEY, "left_semi"), unreadable_files]
    )
    return corrupt_files.select("file_id", "file", *LEVELS).dropDuplicates(["file"])


def _read_intact_lines(
    archive: Archive,
    file_ids: list[int],
    corrupt_files: DataFrame,
    corrupt_groups: DataFrame,
) -> DataFrame:
    """Read the lines of intact groups from the given corrupt files, to be copied unchanged to the new files."""
    lines = archive.lines(file_ids).filter("is_object")
    lines_with_partition = (
        lines.select("file_id", "crawl_id", "value")
        .join(corrupt_files, "file_id")
        .selectExpr("*", f"{PARTITION_VALUES} AS place")
    )
    return lines_with_partition.join(corrupt_groups, _GROUP_KEY, "left_anti").select(
        "value", *LEVELS
    )


def _regenerate_lines(
    mapper: PostMapper, records: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    by_platform = scratch.enter_context(split_by_platform(records))

    def build_lines(platform: Platform) -> DataFrame:
        posts = mapper.staging_in(scratch).map(
            by_platform, platform, ["row_id"], ARCHIVED_ATTRIBUTES
        )
        return to_archive_lines(posts, platform.name, "upload_date")

    return union_all(for_each_platform(records.sparkSession, build_lines))


def _build_replacement_lines(
    archive: Archive,
    regenerated_lines: DataFrame,
    found: DataFrame,
    corrupt_files: DataFrame,
    corrupt_groups: DataFrame,
) -> DataFrame:
    """Build the lines that replace the corrupt files. Only files that also hold intact groups are reread."""
    groups_to_copy = (
        found.filter("records > 0")
        .join(corrupt_files, "file_id", "left_semi")
        .join(corrupt_groups, _GROUP_KEY, "left_anti")
    )
    lines = [regenerated_lines]
    record_counts = [corrupt_groups.selectExpr(*LEVELS, "expected_records AS records")]
    if file_ids := [
        file_id for (file_id,) in groups_to_copy.select("file_id").distinct().collect()
    ]:
        lines.append(
            _read_intact_lines(archive, file_ids, corrupt_files, corrupt_groups)
        )
        record_counts.append(groups_to_copy.select(*LEVELS, "records"))
    return repartition_into_bundles(
        union_all(lines), union_all(record_counts), "records"
    )


def _list_groups(
    inventory: DataFrame, reconciled_groups: DataFrame, failures: dict[str, str]
) -> DataFrame:
    """List every actual or expected archive group with its files. Only groups with raw posts have a ``finding``."""
    finding_aggs = {
        name: f"max({name})"
        for name in (*LEVELS, "expected_records", "found_records", "finding")
    }
    content_aggs = {
        "record_count": "nvl(sum(records), 0)",
        "files": "sort_array(collect_list(file))",
    }
    groups = (
        union_all([inventory.filter("records > 0"), reconciled_groups])
        .groupBy(*_GROUP_KEY)
        .agg(*sql.to_aliased_columns(finding_aggs | content_aggs))
    )
    error_expr = f"if(success, NULL, nvl({partition_write_error(failures)}, 'the files do not hold what was written'))"
    return groups.select(
        "*",
        *sql.to_aliased_columns(
            success="nvl(record_count = expected_records, true)",
            error_message=error_expr,
        ),
    )


def _summarize_by_crawl(groups: DataFrame) -> DataFrame:
    totals = sql.to_aliased_columns(
        files="sum(size(files))",
        records="sum(record_count)",
        failed_groups="sort_array(collect_list(if(success, NULL, concat_ws('-', year, month, day))))",
        success="bool_and(success)",
    )
    return groups.groupBy("crawl_id").agg(*totals)


def repair_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    retry_pause: float = RetryPolicy.first_pause,
) -> DataFrame:
    """Reconcile the ``archive`` files with the raw posts, rewrite the corrupt groups, and return the findings.

    A group is one crawl's posts in one partition. It is 'lost', 'short' or 'surplus' if its count of complete lines
    differs from its post count. Its lines are then regenerated in a new load, which supersedes the files that held
    them. Other groups in those files are copied unchanged, and all other files are untouched. The archive may consist
    of loads or have its platform directories at the root. A partition that fails to write does not block the others
    and is retried on the next run.

    Writes each group's files and success flag to ``archive_manifest``, a per-crawl summary to ``archive_report``, and
    the files containing lines that are not JSON objects to ``archive_unreadable_lines``.
    """
    warehouse = Warehouse(spark, out_dir)
    landed_archive = LandedArchive(warehouse)
    archive, failures = landed_archive.archive, {}
    posts_with_partition = assign_archive_partitions(
        read_valid_posts(spark, data_dir, upload_date=payload.UPLOAD_DATE)
    )
    with ScratchSpace() as scratch:
        posts = scratch.stage(
            posts_with_partition.selectExpr("*", f"{PARTITION_VALUES} AS place"),
            "posts",
        )
        final_inventory = inventory = scratch.stage(
            archive.take_inventory(), "inventory"
        )
        reconciled_groups = scratch.stage(
            _reconcile_group_counts(posts, inventory), "groups"
        )
        if not (
            corrupt_groups := reconciled_groups.filter("finding <> 'intact'")
        ).isEmpty():
            corrupt_files = scratch.stage(
                _find_corrupt_files(inventory, corrupt_groups), "spoiled"
            )
            posts_to_rewrite = scratch.stage(
                posts.join(corrupt_groups, _GROUP_KEY, "left_semi").select(
                    *posts_with_partition.columns
                ),
                "wanted",
            )
            candidates = prefilter_with_bloom_filter(
                read_routed_records(spark, data_dir), posts_to_rewrite, ["row_id"]
            )
            records = candidates.join(posts_to_rewrite, "row_id", "left_semi")
            regenerated_lines = _regenerate_lines(
                PostMapper.load(spark, data_dir, run_time, score_text=True),
                records,
                scratch,
            )
            lines = _build_replacement_lines(
                archive, regenerated_lines, inventory, corrupt_files, corrupt_groups
            )
            unarchived_posts = landed_archive.without_archived(posts_to_rewrite)

            def write_partitions(partition_filter: str) -> None:
                landed_archive.contents.append(
                    unarchived_posts.filter(partition_filter),
                    load_name := new_load_name("repair"),
                )
                archive.replace_files(
                    corrupt_files.filter(partition_filter),
                    lines.filter(partition_filter),
                    load_name,
                )

            previous_load_count = len(archive.loads())
            failures = write_isolating_failures(
                write_partitions, corrupt_groups, RetryPolicy(first_pause=retry_pause)
            )
            final_inventory = union_all(
                [
                    archive.without_superseded(inventory),
                    archive.take_inventory(archive.loads()[previous_load_count:]),
                ]
            )
        groups = materialize(
            _list_groups(final_inventory, reconciled_groups, failures), "checked-groups"
        )
        unreadable_files = inventory.filter("unreadable_lines > 0").select(
            "file", "unreadable_lines"
        )
        writes = [
            lambda: landed_archive.list_afresh(
                with_totals(
                    groups.select(
                        "crawl_id",
                        *LEVELS,
                        "record_count",
                        "files",
                        "error_message",
                        "success",
                    )
                )
            ),
            lambda: warehouse.table("archive_report").replace(
                _summarize_by_crawl(groups)
            ),
            lambda: warehouse.table("archive_unreadable_lines").replace(
                unreadable_files
            ),
        ]
        run_concurrently(spark, writes)
    result_columns = (
        "expected_records",
        "found_records",
        "finding",
        "record_count AS final_records",
    )
    return groups.filter("finding IS NOT NULL").selectExpr(
        "crawl_id", *DATE_LEVELS, *result_columns, "files"
    )
