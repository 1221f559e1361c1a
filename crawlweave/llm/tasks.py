"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crawlweave.llm.arrays import lengths_to_offsets
from crawlweave.session import ship_library

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, object]


@cache
def _raise_mmap_threshold() -> None:
    """Allocate and free a large block so that malloc reuses smaller blocks instead of returning them to the OS."""
    bytes(30 << 20)


def _release_unused_memory() -> None:
    """Return unused memory to the OS, since the executor may need it while this Python worker is idle."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _to_record_batch(result: Columns | list[dict], schema: pa.Schema) -> pa.RecordBatch:
    if isinstance(result, list):
        return pa.RecordBatch.from_pylist(result, schema)
    return pa.RecordBatch.from_pydict(result, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns | list[dict]]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's non-empty Arrow batches. It must yield dicts of columns or lists of rows."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for result in func(batch for batch in batches if len(batch)):
            yield _to_record_batch(result, arrow_schema)
        _release_unused_memory()

    return df.mapInArrow(map_partition, schema)


def slice_batches(
    batches: Batches, column: str, max_bytes: int, max_rows: int = 10_000
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_rows`` rows and ``max_bytes`` bytes of ``column``.

    A row that exceeds the byte limit gets its own slice.
    """
    _raise_mmap_threshold()
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            rows_within_limit = (
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right"))
                - 1
                - start
            )
            length = min(max(rows_within_limit, 1), max_rows)
            yield batch.slice(start, length)
            start += length


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield rows as dicts, converting a few at a time to limit memory use."""
    for batch in batches:
        for start in range(0, len(batch), 128):
            yield from batch.slice(start, 128).to_pylist()


def chunk_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Group consecutive items into chunks, ending each chunk as soon as it reaches ``target_size``."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for repartitioning rows that are small but costly to process."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
