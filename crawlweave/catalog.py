"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from crawlweave.plans import (
    archive_repair,
    archiving,
    field_coverage,
    ingest,
    intake,
    language,
    loading,
    mapped_posts,
    mapping_checks,
    media,
    operations,
    reports,
    reshaping,
    strict_loading,
    table_layouts,
    tracking,
    tracking_reports,
    trends,
    upkeep,
)
from crawlweave.streaming import jobs as streaming

JOB_MODULES = (
    ingest,
    streaming,
    intake,
    mapped_posts,
    mapping_checks,
    loading,
    strict_loading,
    reshaping,
    archiving,
    archive_repair,
    upkeep,
    table_layouts,
    media,
    tracking,
    tracking_reports,
    reports,
    operations,
    trends,
    language,
    field_coverage,
)

# Every public function defined in one of these modules is registered as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
