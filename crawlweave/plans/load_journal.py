"""Track the step states of each batch of deliveries, and publish them to the processing log and lifecycle outbox.

Each run on a batch writes one *entry* to ``delivery_outcomes``, with one row per delivery. Log rows and messages
are derived from the persisted entry, so a run interrupted before publishing neither loses nor duplicates them.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from crawlweave.attempts import AttemptRecord, RetryResult
from crawlweave.functions import sql
from crawlweave.operators import lifecycle
from crawlweave.operators.grouping import union_all
from crawlweave.platforms import PLATFORM_BY_NAME
from crawlweave.session import run_concurrently
from crawlweave.sinks.warehouse import Warehouse
from crawlweave.sources.envelopes import EVENT_FIELDS

ARCHIVE, TABLE, MEDIA = STEPS = ("archive_write", "table_load", "media_batch")

STATUS_CODES = {"completed": 200, "duplicate": 200, "rejected": 400, "failed": 500}

COUNT_COLUMNS = ("processed_posts", "archive_groups", "media_count", "dropped_elements")

_ENTRY_NAME_PATTERN = re.compile(r"(?P<batch>.+)-(?:done|open-\d+)")
_ATTEMPT_SCHEMA = "struct<error_message: string, step_seconds: double, seconds_per_post: double, written_rows: bigint>"
_STEPS_SCHEMA = (
    f"array<struct<step: string, state: string, attempts: array<{_ATTEMPT_SCHEMA}>>>"
)


class BatchProgress:
    """Tracks each step's state per platform during one run on a batch. A platform's loads are written together.

    A step is 'completed' if it succeeded in this run, 'kept' if it succeeded in an earlier one, 'failed' if it
    exhausted its retries, and 'skipped' otherwise.
    """

    def __init__(self, earlier: DataFrame | None):
        rows = []
        if earlier is not None:
            rows = (
                earlier.selectExpr("platform", "inline(steps)")
                .drop("attempts")
                .distinct()
                .collect()
            )
        self._kept = {
            (platform, step)
            for platform, step, state in rows
            if state in ("completed", "kept")
        }
        self._failed_before = {
            (platform, step) for platform, step, state in rows if state == "failed"
        }
        self._tried: dict[tuple[str, str], tuple[RetryResult, list[str]]] = {}
        self._is_first = earlier is None

    def open_platforms(self) -> list[str]:
        failed_platforms = {platform for platform, _ in self._failed_before}
        return [
            platform
            for platform in PLATFORM_BY_NAME
            if self._is_first or platform in failed_platforms
        ]

    def note(self, step: str, platforms: list[str], retry_result: RetryResult) -> None:
        """Record the attempts of one write covering ``platforms``. The write's result is its row count."""
        self._tried |= {
            (platform, step): (retry_result, platforms) for platform in platforms
        }

    def state(self, platform: str, step: str) -> str:
        if (platform, step) in self._tried:
            return "failed" if self._tried[platform, step][0].error else "completed"
        return "kept" if (platform, step) in self._kept else "skipped"

    def is_done(self, platform: str, step: str) -> bool:
        return self.state(platform, step) in ("completed", "kept")

    def has_failures(self, platforms: Iterable[str]) -> bool:
        return any(
            self.state(platform, step) == "failed"
            for platform in platforms
            for step in STEPS
        )

    def _steps(
        self, post_counts: Mapping[str, Mapping[str, int]], run_seconds: float
    ) -> dict[str, list[dict]]:
        """Build each platform's step records.

        Steps run concurrently, so the run's wall-clock time is prorated across attempts by duration, then per post.
        """
        writes = {
            (step, *platforms): retry_result
            for (_, step), (retry_result, platforms) in self._tried.items()
        }
        posts_per_write = {
            (step, *platforms): sum(post_counts[step][name] for name in platforms)
            for step, *platforms in writes
        }
        total_attempt_seconds = sum(
            attempt.seconds
            for write_key, retry_result in writes.items()
            if posts_per_write[write_key]
            for attempt in retry_result.attempts
        )

        def attempt_to_dict(attempt: AttemptRecord, write_key: tuple[str, ...]) -> dict:
            return {
                "error_message": attempt.error,
                "step_seconds": attempt.seconds,
                "seconds_per_post": run_seconds
                * attempt.seconds
                / total_attempt_seconds
                / posts_per_write[write_key],
                "written_rows": 0 if attempt.error else writes[write_key].result,
            }

        attempts = defaultdict(list)
        for write_key in filter(posts_per_write.get, writes):
            for platform in write_key[1:]:
                attempts[platform, write_key[0]] = [
                    attempt_to_dict(attempt, write_key)
                    for attempt in writes[write_key].attempts
                ]
        return {
            name: [
                {
                    "step": step,
                    "state": self.state(name, step),
                    "attempts": attempts[name, step],
                }
                for step in STEPS
            ]
            for name in PLATFORM_BY_NAME
        }

    def _has_news(self, platform: str) -> bool:
        failed_now = [
            self.state(platform, step) == "failed" for step in (ARCHIVE, TABLE)
        ]
        return failed_now != [
            (platform, step) in self._failed_before for step in (ARCHIVE, TABLE)
        ]

    def outcomes(
        self,
        deliveries: DataFrame,
        post_counts: Mapping[str, Mapping[str, int]],
        run_seconds: float,
    ) -> DataFrame:
        """Build the journal entry from deliveries with ``COUNT_COLUMNS`` and the post counts by step and platform."""
        skipped_step = sql.struct(
            step="own.step", state="'skipped'", attempts="array()"
        )
        steps_expr = f"{sql.constant(self._steps(post_counts, run_seconds), f'map<string, {_STEPS_SCHEMA}>')}[platform]"
        steps_expr = f"transform({steps_expr}, own -> if(own.step = '{MEDIA}' AND media_count = 0, {skipped_step}, own))"
        failure_conditions = {
            "map": "reason = 'unsupported_platform'",
            "read": "verdict <> 'rejected' AND reason IS NOT NULL",
        }
        failure_conditions |= {
            step: f"get(steps, {STEPS.index(step)}).state = 'failed'"
            for step in (TABLE, ARCHIVE)
        }
        outcome_cases = [
            ("failed_step IS NOT NULL", "'failed'"),
            ("verdict = 'accepted'", "'completed'"),
        ]
        reason_expr = "if(verdict = 'accepted' AND processed_posts = 0, 'no_posts', reason) AS reason"
        classified_df = deliveries.fillna(0, COUNT_COLUMNS).selectExpr(
            "* EXCEPT (reason)", reason_expr
        )
        return classified_df.select(
            "delivery_id",
            *EVENT_FIELDS,
            "reason",
            *COUNT_COLUMNS,
            *sql.to_aliased_columns(
                steps=f"if(processed_posts > 0, {steps_expr}, array())",
                failed_step=sql.label(failure_conditions),
                outcome=sql.case_when(outcome_cases, "verdict"),
                status_code=sql.case_by_value(
                    "outcome",
                    {outcome: str(code) for outcome, code in STATUS_CODES.items()},
                ),
                is_news=f"""{sql.literal(self._is_first)} OR
                    processed_posts > 0 AND {sql.is_in("platform", filter(self._has_news, PLATFORM_BY_NAME))}""",
                batch_duration_seconds=sql.literal(run_seconds),
            ),
        )


class Journal:
    """Stores the entries of all batches. A batch's latest entry is authoritative, and final if no step failed."""

    def __init__(self, warehouse: Warehouse, run_time: datetime):
        self._run_time = run_time
        self._entries = warehouse.table("delivery_outcomes")
        self._log = warehouse.processing_log()
        self._outbox = warehouse.outbox("lifecycle")
        self._written_now: set[str] = set()

    def _latest(self) -> dict[str, str]:
        return {
            _ENTRY_NAME_PATTERN.fullmatch(load.name)["batch"]: load.name
            for load in self._entries.loads()
        }

    def has_entries(self) -> bool:
        return bool(self._entries.loads())

    def unfinished(self, batches: Iterable[str]) -> list[str]:
        published_entries = {load.name for load in self._log.loads()} & {
            load.name for load in self._outbox.loads()
        }
        return [batch for batch in batches if f"{batch}-done" not in published_entries]

    def is_done(self, batch: str) -> bool:
        return self._entries.has_load(f"{batch}-done")

    def resume(self, batch: str) -> DataFrame | None:
        """Return a batch's latest entry, if any, after publishing whatever an interrupted run left unpublished."""
        entry_name = self._latest().get(batch)
        return self._publish(entry_name) if entry_name else None

    def record(self, batch: str, outcomes: DataFrame, is_done: bool) -> None:
        entry_name = (
            f"{batch}-done" if is_done else f"{batch}-open-{len(self._entries.loads())}"
        )
        self._entries.append(outcomes, entry_name)
        self._written_now.add(entry_name)
        self._publish(entry_name)

    def outcomes(self) -> DataFrame:
        """Return the latest outcome of every delivery. Steps completed before this run are reported as 'kept'."""
        latest_entries = set(self._latest().values())

        def read_entries(entry_names: set[str]) -> DataFrame:
            labels = (
                load.label for load in self._entries.loads() if load.name in entry_names
            )
            return self._entries.read(sql.is_in("load", labels))

        kept_step = sql.struct(
            step="own.step",
            state="if(own.state = 'completed', 'kept', own.state)",
            attempts="array()",
        )
        steps_expr = (
            f"cast(transform(steps, own -> {kept_step}) AS {_STEPS_SCHEMA}) AS steps"
        )
        previous_outcomes = read_entries(latest_entries - self._written_now).selectExpr(
            "* EXCEPT (steps)", steps_expr
        )
        return union_all(
            [read_entries(latest_entries & self._written_now), previous_outcomes]
        )

    def _publish(self, entry_name: str) -> DataFrame:
        outcomes = self._entries.read_load(entry_name)
        writes = [
            lambda: self._log.has_load(entry_name)
            or self._log.append(self._log_rows(outcomes, entry_name), entry_name),
            lambda: self._outbox.has_load(entry_name)
            or self._outbox.append(self._messages(outcomes), entry_name),
        ]
        run_concurrently(outcomes.sparkSession, writes)
        return outcomes

    def _log_rows(self, outcomes: DataFrame, entry_name: str) -> DataFrame:
        """Build one log row per step attempt, plus a failed table load row for each delivery that cannot be loaded."""
        attempt_rows = (
            outcomes.selectExpr("*", "inline(steps)")
            .selectExpr("*", "posexplode(attempts) AS (earlier_attempts, own)")
            .selectExpr("*", "own.*", "earlier_attempts + 1 AS attempt")
        )
        unloadable_df = outcomes.filter(
            "is_news AND outcome = 'failed' AND processed_posts = 0"
        )
        failed_load_rows = unloadable_df.selectExpr(
            "*", f"'{TABLE}' AS step", "reason AS error_message", "1 AS attempt"
        )
        return lifecycle.build_log_entries(
            union_all([attempt_rows, failed_load_rows]),
            self._run_time,
            event_id=f"concat_ws('_', {sql.literal(entry_name)}, delivery_id, step, attempt)",
            seconds="processed_posts * nvl(seconds_per_post, 0)",
            keep=["attempt", "step_seconds", "written_rows", "batch_duration_seconds"],
        )

    def _messages(self, outcomes: DataFrame) -> DataFrame:
        last_error_expr = "try_element_at(get(filter(steps, own -> own.step = failed_step), 0).attempts, -1).error_message"
        changed_df = outcomes.filter("is_news AND outcome IN ('completed', 'failed')")
        results_df = changed_df.selectExpr(
            "*", f"coalesce(reason, {last_error_expr}) AS error_message"
        )
        inserted_df = outcomes.filter(
            f"get(steps, {STEPS.index(TABLE)}).state = 'completed'"
        )
        lifecycle_messages = lifecycle.build_lifecycle_messages(
            results_df, self._run_time
        )
        return union_all(
            [
                lifecycle_messages,
                lifecycle.build_insertion_messages(inserted_df, self._run_time),
            ]
        )
