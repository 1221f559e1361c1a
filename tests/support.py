"""Test helpers for building small input tables and comparing results."""

import base64
import json
import math
import os
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from crawlweave.settings import DEFAULT_RUN_TIME

CONFIGURATION_TABLES = ("field_mappings", "lexicon")
DATA_TABLES = (
    "push_envelopes",
    "raw_files",
    "crawls",
    "raw_posts",
    "facebook_posts",
    "tiktok_posts",
    "youtube_videos",
    "media_tracking",
    "media_updates",
    "processing_log",
)


def sample_dir(name: str = "sf0.001") -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


def ago(**duration: float) -> datetime:
    """Return the default run time minus the given duration."""
    return DEFAULT_RUN_TIME - timedelta(**duration)


def read_rows(folder: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def written_rows(folder: Path | str) -> list[dict]:
    """Read the Parquet rows of all committed loads under ``folder``."""
    return [
        row
        for path in Path(folder).glob("**/load=*/**/part-*")
        for row in pq.ParquetFile(path).read().to_pylist()
    ]


def read_published_messages(out_dir: Path | str, outbox: str = "") -> list[dict]:
    """Read the messages in one of a job's outboxes (all by default) and parse their ``data`` field."""
    return [
        row
        | {
            "attributes": dict(row["attributes"]),
            "data": json.loads(row["message"])["data"],
        }
        for row in written_rows(f"{out_dir}/outbox/{outbox}")
    ]


def read_json_lines(folder: Path | str) -> list[dict]:
    """Read the JSON Lines records of all committed loads under ``folder``."""
    return [
        json.loads(line)
        for path in Path(folder).glob("**/load=*/**/part-*")
        for line in path.read_bytes().splitlines()
    ]


def add_input_file(folder: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet file to an input table. Columns missing from a row are written as null."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pq.read_schema(sample_dir() / f"{table_name}.parquet")
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet",
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write the input tables to ``folder``. Config tables default to the sample's rows and data tables to empty."""
    for name in (*CONFIGURATION_TABLES, *DATA_TABLES):
        default_rows = (
            read_rows(sample_dir(), name) if name in CONFIGURATION_TABLES else []
        )
        add_input_file(folder, name, tables.get(name, default_rows))
    return str(folder)


def make_envelope(delivery_id: int, event: object, message_id: object = None) -> dict:
    """Build a push envelope row for an event. The event is serialized as JSON unless it is already bytes."""
    payload = (
        event
        if isinstance(event, bytes)
        else json.dumps(event, ensure_ascii=False).encode()
    )
    message = {
        "data": base64.b64encode(payload).decode(),
        "messageId": message_id or f"message-{delivery_id}",
    }
    return {
        "delivery_id": delivery_id,
        "received_at": ago(hours=1),
        "body": json.dumps({"message": message}),
    }


def query_duckdb(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement against the input tables in DuckDB."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in (*CONFIGURATION_TABLES, *DATA_TABLES):
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(statement).arrow())


def frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def collect_plan_metrics(df: DataFrame, metric_name: str) -> list[int]:
    """Execute ``df`` and return the metric from each physical plan node that has it, from the root to the scans."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        (executed_df := df.select("*")).collect()
    nodes = [executed_df._jdf.queryExecution().executedPlan()]
    values = []
    for node in nodes:
        nodes += (
            node.children().apply(index) for index in range(node.children().size())
        )
        if node.metrics().contains(metric_name):
            values.append(node.metrics().apply(metric_name).value())
    return values


def _sort_key(value: object) -> str:
    """Return a sort key that is identical for matching values. Floats are ignored, as they match approximately."""
    match value:
        case dict():
            return str([_sort_key(value[key]) for key in sorted(value)])
        case list():
            return str([_sort_key(element) for element in value])
        case datetime():
            return value.astimezone(timezone.utc).isoformat()
    return "" if isinstance(value, float) else repr(value)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _values_match(left[key], right[key]) for key in left
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right and type(left) is type(right)


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that the rows match, including duplicates, in any order. Floats are compared with a tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        if not _values_match(actual_row, expected_row):
            unexpected = next(
                (
                    row
                    for row in actual
                    if not any(_values_match(row, other) for other in expected)
                ),
                actual_row,
            )
            closest = max(
                expected,
                key=lambda row: sum(
                    _values_match(value, unexpected.get(key))
                    for key, value in row.items()
                ),
            )
            differences = {
                key: (unexpected.get(key), closest.get(key))
                for key in unexpected | closest
                if not _values_match(unexpected.get(key, ...), closest.get(key, ...))
            }
            raise AssertionError(
                f"{len(actual)} rows for {len(expected)}; (found, expected) {differences} in {unexpected}"
            )
    assert len(actual) == len(expected)
