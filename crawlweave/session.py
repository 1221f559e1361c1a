"""Spark session configuration, scratch space on shared storage, and concurrent actions."""

import io
import re
import sys
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from crawlweave.folders import HadoopDirectory

T = TypeVar("T")

# Required for correct results: dates are in UTC, and a duplicate JSON key resolves to its last value.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Applied only if not already set on the session.
PREFERRED_SETTINGS = {
    # Split a skewed join key even when the next step could have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON compresses well and is expensive to parse, so a small input is enough work for one task.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "512k",
    # A crawl file can be a megabyte, and the default batch holds 4096 rows.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Each Arrow batch sent to Python has several off-heap copies, so use 1/16 of the default size.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # The JVM lowercases by the same Unicode rules and avoids seconds of ICU startup on each executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Unlike the INT96 default, this type has statistics that let readers skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Hadoop writes a .crc checksum file for every local file, which doubles the file count.
NO_LOCAL_CHECKSUM_SETTINGS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single load generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_LOCAL_JAVA_OPTIONS = [
    "-XX:+UseParallelGC",
    # Pre-size the heap and the space for Spark's many classes to avoid repeated full GCs.
    "-XX:InitialRAMPercentage=12",
    "-XX:MetaspaceSize=512m",
    "-XX:ReservedCodeCacheSize=512m",
]
if sys.platform == "linux":
    # Without its native library Hadoop starts a process for each local file it creates; vfork is the cheapest way.
    _LOCAL_JAVA_OPTIONS += [
        "-Djdk.lang.Process.launchMechanism=vfork",
        "-XX:+UseTransparentHugePages",
    ]

_LOCAL_STARTUP_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": " ".join(_LOCAL_JAVA_OPTIONS),
    # Every sort, aggregate and broadcast zeroes a memory page up front, and the default page size is up to 64 MB.
    "spark.buffer.pageSize": "2m",
}

_SOURCE_BYTES_PER_FILE = 16 << 20

_CONFIGURED_SESSIONS = weakref.WeakSet()
_SUPPLIED_CONTEXTS = weakref.WeakSet()
_SHIP_LIBRARY_LOCK = threading.Lock()


def _is_local(master: str) -> bool:
    return re.fullmatch(r"local(\[.*\])?", master) is not None


def _preferred_settings(spark: SparkSession) -> dict[str, str]:
    sc = spark.sparkContext
    if not _is_local(sc.master):
        # Streaming state keeps one row per key indefinitely, so it must not be limited by executor memory.
        return PREFERRED_SETTINGS | ROCKSDB_STATE_SETTINGS
    return PREFERRED_SETTINGS | {
        "spark.sql.shuffle.partitions": str(sc.defaultParallelism),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        # In local mode, listing a directory on the driver is cheaper than scheduling a task for it.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    }


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a configured Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("crawlweave").config(map=_STARTUP_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=_LOCAL_STARTUP_SETTINGS if _is_local(master) else {}
        )
    return configure(builder.config(map=dict(settings or {})).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Configure an existing session once, preserving any settings the caller changes afterwards.

    An unconfigured session is configured automatically by the first job that reads a table with it.
    """
    if spark in _CONFIGURED_SESSIONS:
        return spark
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in _preferred_settings(spark).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    _CONFIGURED_SESSIONS.add(spark)
    return spark


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path in the folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="crawlweave-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def ship_library(spark: SparkSession) -> None:
    """Distribute this package through shared storage so that executors can import it without installing it."""
    package_dir = Path(__file__).parent
    with _SHIP_LIBRARY_LOCK:
        if spark.sparkContext in _SUPPLIED_CONTEXTS or not package_dir.is_dir():
            return
        with zipfile.ZipFile(
            buffer := io.BytesIO(), "w", strict_timestamps=False
        ) as zip_file:
            for source_file in package_dir.rglob("*.py"):
                zip_file.write(source_file, source_file.relative_to(package_dir.parent))
        directory = HadoopDirectory(spark, scratch_path(spark, "library"))
        zip_name = f"{package_dir.name}-tasks.zip"
        directory.write_bytes(zip_name, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{directory.path}/{zip_name}")
        _SUPPLIED_CONTEXTS.add(spark.sparkContext)


def _coalesce_small_table(rows: DataFrame) -> DataFrame:
    """Repartition a small table to avoid writing many small files when AQE partition coalescing is disabled."""
    spark = rows.sparkSession
    if all(
        spark.conf.get(f"spark.sql.adaptive.{key}") == "true"
        for key in ("enabled", "coalescePartitions.enabled")
    ):
        return rows
    plan = rows._jdf.queryExecution().analyzed()
    sources = plan.collectLeaves()
    source_bytes = sum(
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )
    num_files = max(
        spark.sparkContext.defaultParallelism, source_bytes // _SOURCE_BYTES_PER_FILE
    )
    # Nondeterministic rows can change on a task retry, so the task that produces them must also write them.
    should_repartition = plan.deterministic() and 4 * num_files <= int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return rows.repartition(num_files) if should_repartition else rows


def _through_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    _coalesce_small_table(rows).write.options(**NO_LOCAL_CHECKSUM_SETTINGS).partitionBy(
        *partition_by
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows to shared storage and read them back, so they are computed once and survive executor loss."""
    return _through_parquet(rows, scratch_path(rows.sparkSession, label))


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a ``scratch_path`` and delete it on exit."""
    directory = HadoopDirectory(spark, scratch_path(spark, label))
    try:
        yield directory.path
    finally:
        directory.file_system.delete(directory.location(), True)


@contextmanager
def staged(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Materialize the rows like ``materialize``, and delete the files on exit."""
    with scratch_folder(rows.sparkSession, label) as path:
        yield _through_parquet(rows, path, partition_by)


class ScratchSpace(ExitStack):
    """Context manager that holds multiple ``staged`` tables and deletes them on exit."""

    def stage(
        self, rows: DataFrame, label: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        return self.enter_context(staged(rows, label, partition_by))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently. Wait for all of them before raising the first failure."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
