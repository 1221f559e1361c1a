"""Load push deliveries into all outputs. Shared by the batch and streaming jobs."""

import logging
import time
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from crawlweave.attempts import RetryPolicy
from crawlweave.functions import sql, times
from crawlweave.mapping.post_mapper import PostMapper
from crawlweave.operators.grouping import union_all
from crawlweave.operators.joins import skew_join, prefilter_with_bloom_filter, anti_join
from crawlweave.operators.per_platform import split_by_platform
from crawlweave.plans.crawl_writer import POST_ORIGIN_COLUMNS, CrawlWriter
from crawlweave.plans.load_journal import (
    ARCHIVE,
    COUNT_COLUMNS,
    MEDIA,
    STEPS,
    TABLE,
    Journal,
    BatchProgress,
)
from crawlweave.platforms import PLATFORM_BY_NAME, is_supported
from crawlweave.session import ScratchSpace, run_concurrently
from crawlweave.sinks.warehouse import Warehouse
from crawlweave.sources.envelopes import EVENT_FIELDS, decode_envelopes
from crawlweave.sources.raw_files import extract_post_arrays
from crawlweave.sources.tables import read_table

log = logging.getLogger(__name__)

LOAD_KEY = ["platform", "crawl_id", "gcs_path"]


def _observe_by_platform(
    df: DataFrame, observation: Observation, value_expr: str
) -> DataFrame:
    sums = {
        name: f"nvl(sum(if(platform = '{name}', {value_expr}, 0)), 0)"
        for name in PLATFORM_BY_NAME
    }
    return df.observe(observation, *sql.to_aliased_columns(sums))


class CrawlLoader:
    """Loads the crawl files referenced by deliveries, one named batch at a time.

    Each delivery is first validated and stored in ``deliveries`` with its verdict. Its posts are then written to the
    archive and to their platform table, and their media requests are published once the table write succeeds. Failed
    writes are retried after a delay. If the retries are exhausted, only the deliveries that depend on that write
    fail, and their batch stays open in the ``journal`` until a later run completes the remaining steps.

    With ``skip_redeliveries``, each combination of platform, crawl and file is loaded only once across all runs. With
    ``skip_stored_posts``, posts that already exist in a platform table are archived but not appended.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        run_time: datetime,
        skip_redeliveries: bool = False,
        skip_stored_posts: bool = False,
        retry: RetryPolicy = RetryPolicy(),
    ):
        self.spark = spark
        self.run_time = run_time
        self.skip_redeliveries = skip_redeliveries
        self.skip_stored_posts = skip_stored_posts
        self.retry = retry
        self.mapper = PostMapper.load(spark, data_dir, run_time, score_text=True)
        self.files = read_table(spark, data_dir, "raw_files").select(
            "gcs_path", "content"
        )
        self.warehouse = Warehouse(spark, out_dir)
        self.deliveries = self.warehouse.table("deliveries")
        self.journal = Journal(self.warehouse, run_time)

    def load(self, envelopes: DataFrame, batch_name: str) -> None:
        """Process the deliveries as the named batch. Rerunning a batch runs only its incomplete steps."""
        validated = self._screen(envelopes)
        self.deliveries.append(
            self._mark_redeliveries(validated) if self.skip_redeliveries else validated,
            batch_name,
        )
        self._advance(batch_name)

    def resume(self) -> None:
        """Resume the batches that were interrupted or have a failed step."""
        for batch_name in self.journal.unfinished(
            load.name for load in self.deliveries.loads()
        ):
            self._advance(batch_name)

    def catch_up(self, envelopes: DataFrame) -> None:
        """Resume unfinished batches, then load the deliveries that are not in any batch yet."""
        self.resume()
        existing_batches = self.deliveries.loads()
        new_envelopes = self.deliveries.without_known(envelopes, ["delivery_id"])
        # The very first batch runs even without deliveries, because it creates the tables.
        if not existing_batches or not new_envelopes.isEmpty():
            self.load(new_envelopes, f"events-{len(existing_batches) + 1}")

    def _advance(self, batch_name: str) -> None:
        previous_outcomes = self.journal.resume(batch_name)
        if self.journal.is_done(batch_name):
            return
        start_time = time.monotonic()
        progress = BatchProgress(previous_outcomes)
        deliveries = self.deliveries.read_load(batch_name)
        with ScratchSpace() as scratch:
            pending_deliveries = deliveries.filter(
                f"verdict = 'accepted' AND {sql.is_in('platform', progress.open_platforms())}"
            )
            exploded = _observe_by_platform(
                self._unpack(pending_deliveries),
                post_observation := Observation(),
                "int(position IS NOT NULL)",
            )
            records = scratch.enter_context(split_by_platform(exploded))
            log.info(
                "batch %s has these posts to write: %s",
                batch_name,
                post_counts := post_observation.get,
            )

            writer = CrawlWriter(
                self.warehouse, self.mapper, scratch, batch_name, self.skip_stored_posts
            )
            self._map(writer, records, post_counts, progress)
            counts = self._count(writer, records, previous_outcomes)
            counts = _observe_by_platform(
                counts,
                media_observation := Observation(),
                "if(media_count > 0, processed_posts, 0)",
            )
            counts, _ = run_concurrently(
                self.spark,
                [
                    partial(scratch.stage, counts, "counts"),
                    partial(self._write, writer, progress),
                ],
            )
            post_counts_by_step = {
                ARCHIVE: post_counts,
                TABLE: post_counts,
                MEDIA: media_observation.get,
            }
            deliveries_with_counts = deliveries.join(
                counts.drop("platform"), "delivery_id", "left"
            )
            outcomes = progress.outcomes(
                deliveries_with_counts,
                post_counts_by_step,
                time.monotonic() - start_time,
            )
            self.journal.record(
                batch_name,
                outcomes,
                is_done=not progress.has_failures(filter(post_counts.get, post_counts)),
            )

    def _unpack(self, accepted_deliveries: DataFrame) -> DataFrame:
        """Explode each delivered file into one row per post, repartitioned to spread its posts across tasks.

        A file without posts yields a single row with a null position.
        """
        context_columns = ["delivery_id", "crawl_date", *EVENT_FIELDS]
        parsed_files = extract_post_arrays(
            skew_join(
                accepted_deliveries.select(context_columns), self.files, "gcs_path"
            )
        )
        posts = parsed_files.selectExpr(
            *context_columns,
            "dropped_elements",
            "posexplode_outer(posts) AS (position, payload)",
        )
        return posts.repartition(*POST_ORIGIN_COLUMNS)

    def _map(
        self,
        writer: CrawlWriter,
        records: DataFrame,
        post_counts: Mapping[str, int],
        progress: BatchProgress,
    ) -> None:
        """Map each platform that has posts or has no table yet. On failure, mark its next steps as failed."""

        def map_platform(platform: str) -> None:
            if (
                post_counts[platform]
                or not self.warehouse.table(PLATFORM_BY_NAME[platform].table).loads()
            ):
                result = self.retry.run(
                    partial(writer.map, records, platform, post_counts[platform])
                )
                next_steps = (
                    STEPS if progress.is_done(platform, TABLE) else (ARCHIVE, TABLE)
                )
                for step in next_steps:
                    if result.error and not progress.is_done(platform, step):
                        progress.note(step, [platform], result)

        run_concurrently(
            self.spark,
            [partial(map_platform, platform) for platform in progress.open_platforms()],
        )

    def _write(self, writer: CrawlWriter, progress: BatchProgress) -> None:
        """Run the remaining steps. Archive and table writes run concurrently; the media step follows the tables."""
        mapped_platforms = sorted(writer.mapped)

        def run_step(
            step: str, write_fn: Callable[[list[str]], int], platforms: list[str]
        ) -> None:
            if pending_platforms := [
                platform
                for platform in platforms
                if not progress.is_done(platform, step)
            ]:
                progress.note(
                    step,
                    pending_platforms,
                    self.retry.run(partial(write_fn, pending_platforms)),
                )

        def load_tables_and_publish_media() -> None:
            run_concurrently(
                self.spark,
                [
                    partial(run_step, TABLE, writer.load_table, [platform])
                    for platform in mapped_platforms
                ],
            )
            run_step(
                MEDIA,
                writer.hand_over_media,
                [
                    platform
                    for platform in mapped_platforms
                    if progress.is_done(platform, TABLE)
                ],
            )

        run_concurrently(
            self.spark,
            [
                partial(run_step, ARCHIVE, writer.write_archive, mapped_platforms),
                load_tables_and_publish_media,
            ],
        )

    @staticmethod
    def _count(
        writer: CrawlWriter, records: DataFrame, previous_outcomes: DataFrame | None
    ) -> DataFrame:
        """Compute ``COUNT_COLUMNS`` per delivery. Platforms not mapped in this run keep their previous counts."""
        dfs = [records.selectExpr("*", "string(NULL) AS day", "0 AS link_count")]
        if writer.mapped:
            attribute_columns = sql.to_aliased_columns(
                day=times.date_label("upload_date"), link_count="size(links)"
            )
            dfs.append(
                writer.facts(list(writer.mapped)).select(
                    "delivery_id", "platform", *attribute_columns
                )
            )
        agg_exprs = dict(
            zip(
                COUNT_COLUMNS,
                (
                    "count(position)",
                    "count(DISTINCT day)",
                    "sum(link_count)",
                    "max(dropped_elements)",
                ),
            )
        )
        counts = (
            union_all(dfs)
            .groupBy("delivery_id", "platform")
            .agg(*sql.to_aliased_columns(agg_exprs))
        )
        if previous_outcomes is None:
            return counts
        is_mapped = sql.is_in("platform", writer.mapped)
        return union_all(
            [
                counts.filter(is_mapped),
                previous_outcomes.filter(f"NOT {is_mapped}").select(counts.columns),
            ]
        )

    def _screen(self, envelopes: DataFrame) -> DataFrame:
        """Validate each delivery and assign a ``verdict``: accepted, rejected or failed.

        Rejected and failed deliveries get a ``reason`` and retain their body.
        """
        failure_reason = sql.label(
            {
                "incomplete_event": "crawl_id IS NULL OR snapshot_id IS NULL OR gcs_path IS NULL",
                "file_not_found": "has_file IS NULL",
                "unsupported_platform": f"NOT {is_supported()}",
            }
        )
        verdict = sql.label(
            {"rejected": "reject_reason IS NOT NULL", "failed": "reason IS NOT NULL"},
            "accepted",
        )
        return (
            decode_envelopes(envelopes)
            .join(
                self.files.selectExpr("gcs_path", "true AS has_file"),
                "gcs_path",
                "left",
            )
            .select(
                "delivery_id",
                "received_at",
                "message_id",
                *EVENT_FIELDS,
                *sql.to_aliased_columns(
                    crawl_date=times.parse_iso_timestamp("event_time", self.run_time),
                    reason=f"coalesce(reject_reason, {failure_reason})",
                    verdict=verdict,
                    body="if(reason IS NULL, NULL, body)",
                ),
            )
        )

    def _mark_redeliveries(self, deliveries: DataFrame) -> DataFrame:
        """Mark accepted deliveries after a file's first as duplicates, even if a step of the first one failed.

        A file is read again only if it previously yielded no posts.
        """
        deliveries_by_file = deliveries.filter("verdict = 'accepted'").groupBy(
            *LOAD_KEY
        )
        first_deliveries = deliveries_by_file.agg(
            *sql.to_aliased_columns(delivery_id="min(delivery_id)")
        )
        if self.journal.has_entries():
            processed_keys = (
                self.journal.outcomes().filter("processed_posts > 0").select(*LOAD_KEY)
            )
            first_deliveries = anti_join(
                first_deliveries,
                prefilter_with_bloom_filter(processed_keys, first_deliveries, LOAD_KEY),
                LOAD_KEY,
            )
        flagged = deliveries.join(
            first_deliveries.selectExpr("delivery_id", "true AS is_first"),
            "delivery_id",
            "left",
        )
        verdict = "if(verdict = 'accepted' AND is_first IS NULL, 'duplicate', verdict)"
        return flagged.selectExpr(
            "* EXCEPT (verdict, is_first)", f"{verdict} AS verdict"
        )
