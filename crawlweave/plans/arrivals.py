"""File-level checkpointing for batch jobs, so that each run reads only new input files."""

from pyspark.sql import DataFrame

from crawlweave.functions import sql
from crawlweave.operators.grouping import union_all
from crawlweave.platforms import Platform
from crawlweave.session import materialize
from crawlweave.sinks.warehouse import Warehouse
from crawlweave.sources.file_lists import FILE_ID, list_files, filter_by_file_ids
from crawlweave.sources.raw_posts import posts_of, read_supported_crawls
from crawlweave.sources.tables import read_table, resolve_table_location

_FILE_CRAWL_KEY = ["file_id", "crawl_id"]


class IncrementalReader:
    """Reads the raw_posts ``records`` that a job has not processed yet.

    ``checkpoints/<job>`` has one row per processed file. Records that arrive before their crawl are *pending*: the
    checkpoint stores their file and crawl ids, and they are read again once that crawl is known. Processing is
    at-least-once: a rewritten file or an interruption before ``commit`` replays records, so jobs must still
    deduplicate against their output.
    """

    def __init__(self, warehouse: Warehouse, data_dir: str, job_name: str):
        spark = warehouse.spark
        self._checkpoint = warehouse.table(f"checkpoints/{job_name}")
        # List files before reading the table, so that a file arriving in between is not marked as processed.
        self._files = list_files(
            spark, [resolve_table_location(spark, data_dir, "raw_posts")]
        )
        self._crawls = read_supported_crawls(spark, data_dir)
        self.records = self._new = raw_records = read_table(
            spark, data_dir, "raw_posts"
        )
        self._due = []
        if self._checkpoint.loads():
            checkpoint_df = self._checkpoint.read()
            pending = (
                checkpoint_df.groupBy(*_FILE_CRAWL_KEY)
                .agg(*sql.to_aliased_columns(handled="bool_or(handled)"))
                .filter("NOT handled")
            )
            ready = pending.join(self._crawls, "crawl_id", "left_semi").select(
                *_FILE_CRAWL_KEY
            )
            backlog = materialize(
                union_all(
                    [self._files.join(checkpoint_df, "file_id", "left_anti"), ready]
                ),
                "arrivals",
            )
            self._files = backlog.filter("crawl_id IS NULL")
            ready_keys = backlog.filter("crawl_id IS NOT NULL")
            files_to_read = (
                backlog.selectExpr("file_id", "crawl_id IS NULL").distinct().collect()
            )
            self.records = self._new = filter_by_file_ids(
                raw_records, (file_id for file_id, is_new in files_to_read if is_new)
            )
            if reread_file_ids := [
                file_id for file_id, is_new in files_to_read if not is_new
            ]:
                reread_records = filter_by_file_ids(
                    raw_records, reread_file_ids
                ).selectExpr("*", f"{FILE_ID} AS file_id")
                self.records = union_all(
                    [
                        self._new,
                        reread_records.join(
                            ready_keys, _FILE_CRAWL_KEY, "left_semi"
                        ).drop("file_id"),
                    ]
                )
                self._due = [ready_keys]

    def routed(self) -> DataFrame:
        """Return the unprocessed records joined to their supported crawls, as in ``read_routed_records``."""
        return self.records.join(self._crawls, "crawl_id")

    def posts(
        self, platform: Platform | None = None, /, **column_exprs: str
    ) -> DataFrame:
        """Return the valid posts among the unprocessed records, as in ``read_valid_posts``."""
        return posts_of(self.records, self._crawls, platform, column_exprs)

    def commit(self) -> None:
        """Mark the records as processed. Call this only after they are written to all of the job's outputs."""
        file_crawl_keys = self._new.selectExpr(
            f"{FILE_ID} AS file_id", "crawl_id"
        ).dropna()
        pending = (
            file_crawl_keys.join(self._crawls, "crawl_id", "left_anti")
            .distinct()
            .selectExpr("*", "false AS handled")
        )
        processed = union_all([self._files, *self._due]).selectExpr(
            "*", "true AS handled"
        )
        self._checkpoint.append(union_all([processed, pending]))
