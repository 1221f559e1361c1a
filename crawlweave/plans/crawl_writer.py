"""Write delivered posts to their three outputs: the archive, the platform tables and the media batches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from crawlweave.functions import payload, sql
from crawlweave.mapping.post_mapper import PostMapper
from crawlweave.operators import media_requests, tracking
from crawlweave.operators.dedup import (
    dedup_key,
    mark_stored,
    filter_new_posts,
    find_stored_keys,
)
from crawlweave.operators.grouping import union_all
from crawlweave.operators.media_links import LINKS_WITH_CONTEXT
from crawlweave.platforms import PLATFORM_BY_NAME
from crawlweave.session import ScratchSpace, run_concurrently
from crawlweave.sinks import archive
from crawlweave.sinks.table import Load, Table
from crawlweave.sinks.warehouse import Warehouse
from crawlweave.sources.raw_posts import CRAWL_CONTEXT
from crawlweave.sources.stored_posts import POST_KEY, select_common_columns

# Composite key of a delivered post.
POST_ORIGIN_COLUMNS = ["delivery_id", "position"]

# The row id distinguishes rows of the same post and breaks ties in arrival order. A key too large to bit-pack
# is hashed to a negative id instead, which cannot collide with a packed id; such rows tie-break in arbitrary order.
_ROW_ID = """if(shiftright(delivery_id, 38) = 0 AND shiftright(position, 24) = 0,
    shiftleft(delivery_id, 24) | position, shiftleft(1L, 63) | xxhash64(delivery_id, position))"""

# Extra columns stored alongside the mapped fields.
DELIVERED_POST_COLUMNS = {"row_id": _ROW_ID, **archive.ARCHIVED_ATTRIBUTES}

# Additional post attributes needed by the write steps, extracted while the payload is parsed for mapping.
_POST_ATTRIBUTES = sql.struct(
    **LINKS_WITH_CONTEXT, dedup_key=dedup_key(payload.POST_ID)
)


class CrawlWriter:
    """Writes the posts of one batch. Writes are idempotent: each load is named after the batch and its platforms.

    Each step takes platforms for which ``map`` has been called, and returns the number of rows written.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        mapper: PostMapper,
        scratch: ScratchSpace,
        batch_name: str,
        skip_stored: bool,
    ):
        self._warehouse = warehouse
        self._mapper = mapper.staging_in(scratch)
        self._scratch = scratch
        self._prefix = f"{batch_name}-for-"
        self._skip_stored = skip_stored
        self._sizes: dict[str, int] = {}
        self.mapped: dict[str, DataFrame] = {}

    def map(self, records: DataFrame, platform: str, post_count: int) -> None:
        """Map a platform's records once for reuse by all steps, and save their expected ``post_count``."""
        extra_columns = DELIVERED_POST_COLUMNS | {"_facts": _POST_ATTRIBUTES}
        posts = self._mapper.map(
            records,
            PLATFORM_BY_NAME[platform],
            ["delivery_id", "gcs_path", "position"],
            extra_columns,
        )
        self._sizes[platform], self.mapped[platform] = post_count, posts

    def facts(self, platforms: list[str]) -> DataFrame:
        columns = *POST_ORIGIN_COLUMNS, *CRAWL_CONTEXT, "upload_date", "_facts.*"
        return union_all(
            self.mapped[platform].select(*columns) for platform in platforms
        )

    def _loads(self, table: Table) -> list[Load]:
        return [load for load in table.loads() if load.name.startswith(self._prefix)]

    def _fill(
        self,
        table: Table,
        platforms: list[str],
        build_rows: Callable[[list[str]], DataFrame],
        row_per_post: bool = False,
    ) -> int:
        """Append rows for the platforms that this batch has not yet written to the table."""
        written_platforms = {
            name
            for load in self._loads(table)
            for name in load.name.removeprefix(self._prefix).split("-")
        }
        if not (
            missing_platforms := [
                platform for platform in platforms if platform not in written_platforms
            ]
        ):
            return 0
        expected_count = (
            sum(map(self._sizes.get, missing_platforms)) if row_per_post else None
        )
        return table.append(
            build_rows(missing_platforms),
            self._prefix + "-".join(missing_platforms),
            expected_count,
        )

    def write_archive(self, platforms: list[str]) -> int:
        def build_lines(missing_platforms: list[str]) -> DataFrame:
            posts_by_platform = {
                platform: self.mapped[platform].drop("_facts")
                for platform in missing_platforms
            }
            return union_all(
                archive.to_archive_lines(df, platform, "upload_date")
                for platform, df in posts_by_platform.items()
            )

        def build_manifest(missing_platforms: list[str]) -> DataFrame:
            partition_columns = sql.to_aliased_columns(
                archive.partition_expressions("upload_date")
            )
            posts_with_partition = self.facts(missing_platforms).select(
                "crawl_id", "platform", *partition_columns
            )
            return archive.with_files(
                archive.manifest(posts_with_partition),
                archive_table.files(self._loads(archive_table)),
            )

        archive_table = self._warehouse.archive()
        row_count = self._fill(archive_table, platforms, build_lines, row_per_post=True)
        self._fill(self._warehouse.archive_manifest(), platforms, build_manifest)
        return row_count

    def load_table(self, platforms: list[str]) -> int:
        (platform,) = map(PLATFORM_BY_NAME.get, platforms)
        table, posts = self._warehouse.posts(
            self._mapper.mapping(platform)
        ), self.mapped[platform.name].drop("_facts")
        if self._skip_stored:
            stored_keys = select_common_columns(
                table.read() if table.loads() else posts.limit(0), platform, POST_KEY
            )
            incoming_keys = self.facts(platforms).selectExpr(
                *POST_ORIGIN_COLUMNS, "crawl_id", "platform", "dedup_key AS post_id"
            )
            new_keys = filter_new_posts(
                mark_stored(incoming_keys, find_stored_keys(incoming_keys, stored_keys))
            )
            posts = posts.join(new_keys, POST_ORIGIN_COLUMNS, "left_semi").select(
                *posts.columns
            )
        return self._fill(
            table, platforms, lambda _: posts, row_per_post=not self._skip_stored
        )

    def hand_over_media(self, platforms: list[str]) -> int:
        run_time = self._mapper.run_time
        batch_key = ["delivery_id", *CRAWL_CONTEXT]

        def build_requests(missing_platforms: list[str]) -> DataFrame:
            parts = media_requests.split_into_parts(
                self.facts(missing_platforms), "position", batch_key
            )
            parts = self._scratch.stage(parts, "parts")
            summaries = media_requests.batch_summaries(parts, run_time, batch_key)
            return media_requests.batch_messages(summaries, parts, run_time)

        def build_tracking_rows(missing_platforms: list[str]) -> DataFrame:
            return tracking.detected_items(self.facts(missing_platforms), run_time)

        writes = [
            partial(
                self._fill,
                self._warehouse.outbox("media_batches"),
                platforms,
                build_requests,
            ),
            partial(
                self._fill,
                self._warehouse.media_tracking(one_day_per_load=True),
                platforms,
                build_tracking_rows,
            ),
        ]
        return sum(run_concurrently(self._warehouse.spark, writes))
