"""Partitioned output tables, committed atomically one load at a time.

Spark writes each load to a hidden staging directory, and a single rename commits it. An interrupted
job therefore leaves the table unchanged, and a restart skips named loads that are already committed.
Nothing is ever overwritten. Requires atomic directory renames and a single writer per table.
"""

import json
import logging
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, inline
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from crawlweave.folders import HadoopDirectory
from crawlweave.functions import sql
from crawlweave.operators.grouping import union_all
from crawlweave.operators.joins import prefilter_with_bloom_filter, anti_join
from crawlweave.session import NO_LOCAL_CHECKSUM_SETTINGS

log = logging.getLogger(__name__)

# Partition column for tables partitioned by day.
DAY_COLUMN = "partition_day"

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Optional column that groups partitions to be written by the same task. Dropped before writing.
BUNDLE_COLUMN = "_bundle"

_METADATA_FILE = "_table.json"
_LOAD_FOLDER_PATTERN = re.compile(r"load=(\d+)\.(append|replace|patch)\.(.+)")

# Parquet sizes each Bloom filter for its row group, from a few kilobytes up to this many bytes.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(256 << 10),
}
_COLUMN_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled": "true",
    "parquet.bloom.filter.candidates.number": "8",
    # A load looks up hundreds of ids at once, and a single false positive forces a scan of the row group.
    "parquet.bloom.filter.fpp": "0.0001",
}


@dataclass(frozen=True)
class Layout:
    """Physical table layout: partition columns and their expressions, sort order within files, and file format.

    Rebalancing writes a small partition as one file and splits a skewed one across tasks. It costs a
    shuffle, which loads with only a few partitions can skip. The ``looked_up_by`` columns get
    Bloom filters, so point lookups skip row groups that do not contain the value.
    """

    partition_by: Mapping[str, str] = field(default_factory=dict)
    cluster_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    rebalance: bool = True
    looked_up_by: tuple[str, ...] = ()

    @classmethod
    def by_day(
        cls, column: str, *cluster_by: str, one_day_per_load: bool = False
    ) -> "Layout":
        return cls(
            {DAY_COLUMN: f"to_date({column})"},
            cluster_by,
            rebalance=not one_day_per_load,
        )

    def write(self, df: DataFrame, path: str) -> dict[str, int]:
        """Write ``df`` to a new directory and return the observed ``row_count`` and ``last_row_id`` metrics."""
        if self.partition_by:
            data_columns = [
                sql.identifier(name)
                for name in df.columns
                if name not in self.partition_by
            ]
            df = df.selectExpr(
                *data_columns,
                *(f"{expr} AS {name}" for name, expr in self.partition_by.items()),
            )
            if self.rebalance:
                df = df.hint(
                    "rebalance",
                    *(
                        [BUNDLE_COLUMN]
                        if BUNDLE_COLUMN in df.columns
                        else self.partition_by
                    ),
                )
        df = df.drop(BUNDLE_COLUMN)
        max_row_id = (
            "greatest(max(row_id), 0L)" if ("row_id", "bigint") in df.dtypes else "0L"
        )
        df = df.observe(
            observation := Observation(),
            *sql.to_aliased_columns(row_count="count(*)", last_row_id=max_row_id),
        )
        if self.cluster_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.cluster_by)
        writer = df.write.options(**NO_LOCAL_CHECKSUM_SETTINGS).partitionBy(
            *self.partition_by
        )
        for column in self.looked_up_by:
            column_options = {
                f"{option}#{column}": value
                for option, value in _COLUMN_BLOOM_FILTER_OPTIONS.items()
            }
            writer = writer.options(**_BLOOM_FILTER_OPTIONS, **column_options)
        writer.format(self.file_format).save(path)
        return observation.get


class Load(NamedTuple):
    """A committed load that adds rows (append), or supersedes all loads (replace) or some partitions (patch)."""

    number: int
    kind: str
    name: str

    @property
    def label(self) -> str:
        return f"{self.number:08d}.{self.kind}.{self.name}"

    @property
    def folder(self) -> str:
        return f"load={self.label}"


def new_load_name(job: str) -> str:
    """Generate a unique load name for an incremental job that derives its remaining work from its output."""
    return f"{job}-{uuid.uuid4().hex}"


def written_by_job(job: str) -> str:
    """Return a partition filter for the append loads that ``new_load_name`` named for ``job``."""
    return f"load LIKE '%.append.{job}-%'"


def format_partition_value(expr: str) -> str:
    """Return SQL that formats a date or number as it appears in a partition directory name."""
    return f"nvl(string({expr}), '{NULL_PARTITION}')"


def _evolve_schema(schema: StructType, df: DataFrame) -> tuple[StructType, DataFrame]:
    """Return ``schema`` extended with the new columns of ``df``, and ``df`` with shared columns cast to match it."""
    dtypes = dict(df.dtypes)
    mismatched_columns = [
        column
        for column in schema
        if dtypes.get(column.name) not in (None, column.dataType.simpleString())
    ]
    if mismatched_columns:
        df = df.withColumns(
            {
                column.name: df[column.name].cast(column.dataType)
                for column in mismatched_columns
            }
        )
    return (
        StructType(
            [
                *schema,
                *(column for column in df.schema if column.name not in schema.names),
            ]
        ),
        df,
    )


class Table:
    """A table stored as a directory of loads. Reads need no ``layout`` because each load stores its own."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout = Layout()):
        self.spark = spark
        self.layout = layout
        self.folder = HadoopDirectory(spark, path)

    def loads(self) -> list[Load]:
        matches = filter(None, map(_LOAD_FOLDER_PATTERN.fullmatch, self.folder.names()))
        return [Load(int(match[1]), match[2], match[3]) for match in matches]

    def live_loads(self) -> list[Load]:
        """Return the loads that have not been fully superseded by later ones."""
        loads = self.loads()
        last_replace = max(
            (load.number for load in loads if load.kind == "replace"), default=0
        )
        live_patches = (
            set(self._notes(loads[-1])["patches"].values()) | {loads[-1].label}
            if loads
            else set()
        )
        return [
            load
            for load in loads
            if load.number >= last_replace
            and (load.kind != "patch" or load.label in live_patches)
        ]

    def superseded_folders(self) -> list[str]:
        """Return the paths of loads that readers no longer need, for the table owner to delete."""
        live_loads = set(self.live_loads())
        return [
            f"{self.folder.path}/{load.folder}"
            for load in self.loads()
            if load not in live_loads
        ]

    def superseded_partitions(self) -> list[str]:
        """Return the paths of superseded partitions within live loads, for the table owner to delete."""
        live_loads = self.live_loads()
        patches = self._notes(live_loads[-1])["patches"] if live_loads else {}
        latest_patch = max(patches.values(), default="")
        return [
            f"{self.folder.path}/{load.folder}/{child}"
            for load in live_loads
            if load.label < latest_patch
            for child in HadoopDirectory(
                self.spark, f"{self.folder.path}/{load.folder}"
            ).names()
            if load.label < patches.get(child.partition("=")[2], "")
        ]

    def confirmed_by(self, other: "Table") -> str:
        """Return a partition filter for the loads whose names also exist in ``other``.

        If this table is written just before ``other`` and read with this filter, both appear to commit atomically.
        """
        committed_names = {load.name for load in other.loads()}
        return f"NOT {sql.is_in('load', (load.label for load in self.loads() if load.name not in committed_names))}"

    def next_row_id(self) -> int:
        """Return a positive id greater than every row_id ever written, using only metadata."""
        return (
            max(
                (self._notes(load)["last_row_id"] for load in self.loads()[-1:]),
                default=0,
            )
            + 1
        )

    def has_load(self, name: str) -> bool:
        return any(load.name == name for load in self.loads())

    def create(self, schema: StructType) -> None:
        """Create an empty table, superseding any existing content."""
        self._commit("replace", schema, name=new_load_name("created"))

    def has_original(self) -> bool:
        """Return whether the table has been seeded from a source table since it was last created."""
        marker_names = [
            load.name
            for load in self.loads()
            if load.name.startswith(("created", "original"))
        ]
        return bool(marker_names) and marker_names[-1].startswith("original")

    def joined_with(self, source_df: DataFrame) -> DataFrame:
        """Union ``source_df`` with the table's rows, casting the latter to the source's column types."""
        return (
            union_all([source_df, _evolve_schema(source_df.schema, self.read())[1]])
            if self.loads()
            else source_df
        )

    def start_from(self, source_df: DataFrame | None) -> None:
        """Seed the table once as a working copy of ``source_df``, even if other jobs have already written to it."""
        if source_df is None or self.has_original():
            return
        if (
            self.loads()
            and _evolve_schema(self.describe()[0], source_df)[1].dtypes
            != source_df.dtypes
        ):
            self.replace(self.joined_with(source_df), has_original=True)
        else:
            self.append(source_df, new_load_name("original"))

    def append(
        self, df: DataFrame, name: str | None = None, expected_count: int | None = None
    ) -> int:
        """Append ``df`` and return the row count. The write is skipped if a load called ``name`` already exists.

        If ``expected_count`` is given and does not match, raise ``ValueError`` and leave the table unchanged.
        """
        return self._commit("append", df.schema, df, name, expected_count)

    def replace(
        self, df: DataFrame, has_original: bool = False, name: str | None = None
    ) -> None:
        """Replace the table's content with ``df``. ``has_original`` marks it as seeded, so ``start_from`` is a no-op."""
        self._commit(
            "replace",
            df.schema,
            df,
            new_load_name("original") if has_original else name,
        )

    def replace_partitions(
        self, df: DataFrame, emptied: Iterable[str] = (), name: str | None = None
    ) -> None:
        """Replace the partitions present in ``df`` and those listed in ``emptied``, leaving the others untouched."""
        if len(self.layout.partition_by) != 1:
            raise ValueError(
                f"{self.folder.path} is not partitioned by a single column"
            )
        self._commit("patch", df.schema, df, name, emptied=emptied)

    def read(self, partition_filter: str = "true") -> DataFrame:
        """Read the partitions that match ``partition_filter``.

        Columns missing from a load are null for that load's rows.
        """
        return self._read(self.live_loads(), partition_filter)

    def read_with_folders(self) -> DataFrame:
        """Read the table, including the ``load`` column and the layout's partition columns."""
        return self._read(self.live_loads(), with_folders=True)

    def read_load(self, name: str) -> DataFrame:
        """Read a single load, using the table schema as of that load."""
        return self._read([load for load in self.loads() if load.name == name])

    def known(
        self, template_df: DataFrame, partition_filter: str = "true"
    ) -> DataFrame:
        """Read the columns of ``template_df`` from the table; empty if the table or any of the columns is missing."""
        has_columns = self.loads() and set(template_df.columns) <= set(
            self.describe()[0].names
        )
        return (
            self.read(partition_filter).select(template_df.columns)
            if has_columns
            else template_df.limit(0)
        )

    def without_known(
        self,
        df: DataFrame,
        keys: Sequence[str],
        partition_filter: str = "true",
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Anti-join ``df`` against the keys already stored in the partitions that match ``partition_filter``.

        A Bloom filter limits the shuffle to stored keys that may match. Building it takes an extra scan of the
        keys in ``df``, or of those in ``among`` if given, which must be a superset of them.
        """
        if not self.loads():
            return df
        existing_keys_df = prefilter_with_bloom_filter(
            self.known(df.select(*keys), partition_filter),
            df if among is None else among,
            keys,
        )
        return anti_join(df, existing_keys_df, keys).selectExpr(
            *map(sql.identifier, df.columns)
        )

    def append_unknown(self, df: DataFrame, keys: Sequence[str], job: str) -> None:
        """Append the rows whose keys are not in any earlier load of ``job``."""
        self.append(
            self.without_known(df, keys, written_by_job(job)), new_load_name(job)
        )

    def describe(self, load: Load | None = None) -> tuple[StructType, Layout]:
        """Return the schema and layout stored with a load, by default the latest."""
        load = load or max(self.loads(), default=None)
        if not load:
            raise FileNotFoundError(f"there is no table in {self.folder.path}")
        metadata = self._notes(load)
        layout = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in metadata["layout"].items()
        }
        return StructType.fromJson(metadata["schema"]), Layout(**layout)

    def _notes(self, load: Load) -> dict:
        return json.loads(self.folder.read_text(f"{load.folder}/{_METADATA_FILE}"))

    def _commit(
        self,
        kind: str,
        schema: StructType,
        df: DataFrame | None = None,
        name: str | None = None,
        expected_count: int | None = None,
        emptied: Iterable[str] = (),
    ) -> int:
        """Commit a load unless one with the same name already exists, and return its row count."""
        attempt_id = uuid.uuid4().hex
        name = name or attempt_id
        if not re.fullmatch(r"[\w-]+", name):
            raise ValueError(
                f"a load name has only letters, digits, '_' and '-', unlike {name!r}"
            )
        prior_loads = self.loads()
        if existing_load := next(
            (load for load in prior_loads if load.name == name), None
        ):
            log.warning(
                "%s already has load %s, which is kept as it is", self.folder.path, name
            )
            return self._notes(existing_load)["row_count"]
        prior_metadata = (
            self._notes(prior_loads[-1])
            if prior_loads
            else {"last_row_id": 0, "patches": {}}
        )
        if prior_loads and kind != "replace":
            schema, df = _evolve_schema(
                StructType.fromJson(prior_metadata["schema"]), df
            )
        load = Load(prior_loads[-1].number + 1 if prior_loads else 1, kind, name)
        staging_dir = HadoopDirectory(
            self.spark, f"{self.folder.path}/_pending-{attempt_id}"
        )
        try:
            metrics = (
                {"row_count": 0, "last_row_id": 0}
                if df is None
                else self.layout.write(df, staging_dir.path)
            )
            if expected_count not in (None, metrics["row_count"]):
                raise ValueError(
                    f"{self.folder.path} got {metrics['row_count']} rows instead of {expected_count}"
                )
            patches = {} if kind == "replace" else prior_metadata["patches"]
            if kind == "patch":
                written_partitions = (
                    child.partition("=")[2]
                    for child in staging_dir.names()
                    if "=" in child
                )
                patches |= dict.fromkeys([*written_partitions, *emptied], load.label)
            metadata = {
                "schema": StructType(
                    [column for column in schema if column.name != BUNDLE_COLUMN]
                ).jsonValue(),
                "layout": asdict(self.layout),
                "row_count": metrics["row_count"],
                "last_row_id": max(
                    metrics["last_row_id"], prior_metadata["last_row_id"]
                ),
                "patches": patches,
            }
            staging_dir.write_text(_METADATA_FILE, json.dumps(metadata))
            self.folder.rename(f"_pending-{attempt_id}", load.folder)
        except Exception:
            staging_dir.file_system.delete(staging_dir.location(), True)
            raise
        return metrics["row_count"]

    def _read(
        self,
        loads: list[Load],
        partition_filter: str = "true",
        with_folders: bool = False,
    ) -> DataFrame:
        if not loads:
            raise FileNotFoundError(f"{self.folder.path} has no such load")
        data_schema, layout = self.describe(loads[-1])
        partition_fields = [
            StructField(name, StringType())
            for name in ("load", *layout.partition_by)
            if name not in data_schema.names
        ]
        schema = StructType([*data_schema, *partition_fields])
        if any(self.folder.holds_data(load.folder) for load in loads):
            paths = [f"{self.folder.path}/{load.folder}" for load in loads]
            df = (
                self.spark.read.format(layout.file_format)
                .schema(schema)
                .load(paths, basePath=self.folder.path)
            )
        else:
            df = self.spark.range(0).select(inline(array().cast(ArrayType(schema))))
        if patches := self._notes(loads[-1])["patches"]:
            (partition_column,) = layout.partition_by
            patched_by = f"{sql.constant(patches, 'map<string, string>')}[{format_partition_value(partition_column)}]"
            df = df.filter(f"load >= nvl({patched_by}, load)")
        return df.filter(partition_filter).selectExpr(
            *map(sql.identifier, (schema if with_folders else data_schema).names)
        )
