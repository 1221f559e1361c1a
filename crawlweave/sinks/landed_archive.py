"""Archive landed posts exactly once, without reading the archive back.

``archive_contents`` lists the posts in each load. It is committed before the load and takes effect only once
the archive has committed that load too. The manifest is derived from it and from a listing of the load's files.
"""

from collections import deque
from collections.abc import Callable

from pyspark.sql import DataFrame

from crawlweave.attempts import NO_RETRY, RetryPolicy
from crawlweave.functions import sql
from crawlweave.sinks.archive import (
    LEVELS,
    PARTITION_VALUES,
    partition_expressions,
    repartition_into_bundles,
    manifest,
    with_files,
)
from crawlweave.sinks.table import new_load_name
from crawlweave.sinks.warehouse import Warehouse

# After this many failed writes, the remaining partitions are marked as failed and left for the next run.
MAX_FAILED_WRITES = 200

_PARTITION_HASH = f"xxhash64({PARTITION_VALUES})"


def write_isolating_failures(
    write_fn: Callable[[str], object], partitions_df: DataFrame, retry: RetryPolicy
) -> dict[str, str]:
    """Write all partitions at once and, on failure, bisect them to isolate the ones that cannot be written.

    ``write_fn`` takes a predicate on the partition columns and must write the matching rows atomically. Returns the
    error for each failed predicate. If even an empty write fails, the error is not partition-specific and applies to all.
    """
    if not (error := retry.run(lambda: write_fn("true")).error):
        return {}
    if NO_RETRY.run(lambda: write_fn("false")).error:
        return {"true": error}
    pending = deque([("true", error)])
    isolated_failures = {}
    failed_writes = 0
    while pending and failed_writes < MAX_FAILED_WRITES:
        predicate, error = pending.popleft()
        low, high = (
            partitions_df.filter(predicate)
            .selectExpr(f"min({_PARTITION_HASH})", f"max({_PARTITION_HASH})")
            .first()
        )
        if low == high:
            isolated_failures[predicate] = error
            continue
        for start, end in ((low, (low + high) // 2), ((low + high) // 2 + 1, high)):
            range_predicate = f"{_PARTITION_HASH} BETWEEN {start}L AND {end}L"
            if error := NO_RETRY.run(lambda: write_fn(range_predicate)).error:
                pending.append((range_predicate, error))
                failed_writes += 1
    return isolated_failures | dict(pending)


def partition_write_error(failures: dict[str, str]) -> str:
    """Return an expression for the error ``write_isolating_failures`` reported for a row's partition, or null if none."""
    return sql.case_when(
        ((predicate, sql.literal(error)) for predicate, error in failures.items()),
        "string(NULL)",
    )


def assign_archive_partitions(posts: DataFrame) -> DataFrame:
    """Return each post's row_id, crawl_id and partition columns. Requires the crawl context and upload_date columns."""
    return posts.select(
        "row_id",
        "crawl_id",
        "platform",
        *sql.to_aliased_columns(partition_expressions("upload_date")),
    )


class LandedArchive:
    """The part of a warehouse's archive that holds rows from ``raw_posts``."""

    def __init__(self, warehouse: Warehouse):
        self.archive = warehouse.archive()
        self.manifest = warehouse.archive_manifest()
        self.contents = warehouse.table("archive_contents")

    def archived(self, template_df: DataFrame) -> DataFrame:
        """Return the archived posts with the columns of ``template_df`` (row_id, crawl_id or both)."""
        return self.contents.known(
            template_df, self.contents.confirmed_by(self.archive)
        )

    def without_archived(self, rows: DataFrame) -> DataFrame:
        return self.contents.without_known(
            rows, ["row_id"], self.contents.confirmed_by(self.archive)
        )

    def add(
        self, posts: DataFrame, lines: DataFrame, retry: RetryPolicy = RetryPolicy()
    ) -> DataFrame | None:
        """Archive the posts' lines. Return the failed manifest rows if any group could not be written, otherwise None."""
        partitions_df = assign_archive_partitions(posts)

        def write_partitions(predicate: str) -> None:
            self.contents.append(
                partitions_df.filter(predicate), load_name := new_load_name("landed")
            )
            self.archive.append(
                repartition_into_bundles(
                    lines.filter(predicate), partitions_df.filter(predicate)
                ),
                load_name,
            )

        failures = write_isolating_failures(write_partitions, partitions_df, retry)
        self._list_new_loads()
        if not failures and not any(
            load.kind != "append" for load in self.manifest.loads()
        ):
            return None
        status_exprs = {
            "files": "array()::array<string>",
            "error_message": partition_write_error(failures),
            "success": "false",
        }
        failed_df = (
            manifest(partitions_df)
            .select("*", *sql.to_aliased_columns(status_exprs))
            .filter("error_message IS NOT NULL")
        )
        # A group that a repair could not fix has no posts in this batch, so it stays marked as failed.
        still_failed_df = self.manifest.known(failed_df, "NOT success").join(
            partitions_df, ["crawl_id", *LEVELS], "left_anti"
        )
        failed_df = failed_df.unionByName(still_failed_df)
        self.manifest.replace_partitions(failed_df, emptied=["false"])
        return self.manifest.read("NOT success") if failures else None

    def _list_new_loads(self) -> None:
        """Add missing loads to the manifest, including any an interrupted run archived but did not record."""
        manifest_load_names = {load.name for load in self.manifest.loads()}
        last_checked_load = max(
            (
                int(name.split("-")[1])
                for name in manifest_load_names
                if name.startswith("checked-")
            ),
            default=0,
        )
        for load in self.archive.loads():
            if (
                load.name.startswith("landed-")
                and load.name not in manifest_load_names
                and load.number > last_checked_load
            ):
                groups = manifest(self.contents.read_load(load.name))
                self.manifest.append(
                    with_files(groups, self.archive.files([load])), load.name
                )

    def list_afresh(self, groups: DataFrame) -> None:
        """Overwrite the manifest with one rebuilt from all files currently in the archive."""
        self.manifest.replace(
            groups, name=new_load_name(f"checked-{len(self.archive.loads())}")
        )
