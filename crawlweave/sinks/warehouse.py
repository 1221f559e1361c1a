"""A job's output directory and the tables shared between jobs."""

from pyspark.sql import SparkSession

from crawlweave.mapping.config import FieldMapping
from crawlweave.mapping.layout import table_layout
from crawlweave.session import scratch_path
from crawlweave.sinks.archive import Archive
from crawlweave.sinks.keyed_table import KeyedTable
from crawlweave.sinks.outbox import OUTBOX_LAYOUT
from crawlweave.sinks.table import Layout, Table


class Warehouse:
    """Tables under ``out_dir``, which defaults to a new directory in the session's shared scratch space."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.root = (
            str(out_dir).rstrip("/") if out_dir else scratch_path(spark, "output")
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, layout: Layout = Layout()) -> Table:
        return Table(self.spark, self.path(name), layout)

    def keyed_table(self, name: str, *keys: str) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), keys)

    def posts(self, mapping: FieldMapping) -> Table:
        """Return the posts table for the mapping's platform and schema version."""
        return self.table(mapping.table_name, table_layout(mapping))

    def archive(self, name: str = "archive") -> Archive:
        return Archive(self.spark, self.path(name))

    def archive_manifest(self) -> Table:
        return self.table(
            "archive_manifest", Layout({"success": "success"}, rebalance=False)
        )

    def outbox(self, name: str) -> Table:
        return self.table(f"outbox/{name}", OUTBOX_LAYOUT)

    def media_tracking(self, one_day_per_load: bool = False) -> Table:
        cluster_by = ("platform", "status", "competitor", "media_type")
        layout = Layout.by_day(
            "detection_timestamp", *cluster_by, one_day_per_load=one_day_per_load
        )
        return self.table("media_tracking", layout)

    def processing_log(self) -> Table:
        layout = Layout.by_day(
            "event_timestamp", "event_type", "success", one_day_per_load=True
        )
        return self.table("processing_log", layout)
