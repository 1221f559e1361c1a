"""Retry logic that records each attempt instead of raising on failure."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

log = logging.getLogger(__name__)


class AttemptRecord(NamedTuple):
    seconds: float
    error: str | None


class RetryResult[T](NamedTuple):
    """The attempt history of a step, and its return value if the last attempt succeeded."""

    attempts: list[AttemptRecord]
    result: T | None

    @property
    def error(self) -> str | None:
        return self.attempts[-1].error


@dataclass(frozen=True)
class RetryPolicy:
    """Retry policy with exponential backoff. The delay starts at ``first_pause`` seconds and doubles on each retry."""

    attempts: int = 3
    first_pause: float = 1.0

    def run[T](self, step: Callable[[], T]) -> RetryResult[T]:
        """Run an idempotent step with retries, capturing errors so that a failure does not stop other steps."""
        failed_attempts = []
        while True:
            start_time = time.monotonic()
            try:
                result = step()
            except Exception as error:
                failed_attempts.append(
                    AttemptRecord(
                        time.monotonic() - start_time, _summarize_error(error)
                    )
                )
                log.warning(
                    "attempt %d of %d failed: %s",
                    len(failed_attempts),
                    self.attempts,
                    failed_attempts[-1].error,
                )
                log.debug("its cause", exc_info=True)
            else:
                return RetryResult(
                    [
                        *failed_attempts,
                        AttemptRecord(time.monotonic() - start_time, None),
                    ],
                    result,
                )
            if len(failed_attempts) >= self.attempts:
                return RetryResult(failed_attempts, None)
            time.sleep(self.first_pause * 2 ** (len(failed_attempts) - 1))


NO_RETRY = RetryPolicy(attempts=1)


def _summarize_error(error: Exception) -> str:
    """Return a one-line error summary.

    The first line of a Py4J error only describes the call, so the underlying Java exception is used instead.
    """
    return (
        str(
            getattr(error, "java_exception", None) or f"{type(error).__name__}: {error}"
        )
        .strip()
        .splitlines()[0]
    )
