"""Defaults shared across jobs."""

from datetime import datetime, timezone

# Jobs take the run time as an argument instead of reading the clock, so that runs are reproducible.
# This is the default; the CLI passes the current time.
DEFAULT_RUN_TIME = datetime(2025, 7, 1, tzinfo=timezone.utc)

CURRENT_SCHEMA_VERSION = "1.0.0"
NEXT_SCHEMA_VERSION = "1.1.0"
PROCESSING_VERSION = "1.0.0"

# Used as the source of messages and tracking rows, and as the prefix of every topic.
SERVICE_NAME = "crawlweave"


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )
