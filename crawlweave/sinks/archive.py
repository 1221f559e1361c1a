"""The JSON Lines archive, partitioned by platform, competitor, brand, category, year, month and day."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, desc, from_json, inline
from pyspark.sql.types import StructType

from crawlweave.functions import json_values, media, payload, sql, times
from crawlweave.operators.joins import MAX_LISTED_KEYS, look_up
from crawlweave.sinks.table import BUNDLE_COLUMN, Layout, Load, Table
from crawlweave.sources.file_lists import FILE_ID, list_files, filter_by_file_ids
from crawlweave.sources.json_documents import with_parsed_json

CONTEXT_LEVELS = ("competitor", "brand", "category")
DATE_LEVELS = {"year": "yyyy", "month": "MM", "day": "dd"}
LEVELS = ("platform", *CONTEXT_LEVELS, *DATE_LEVELS)

_CONTEXT_PARTITION_VALUES = {
    name: f"if({name} <> '', {name}, 'unknown')" for name in CONTEXT_LEVELS
}
_MAX_FOLDER_BYTES = 240
HASHED_NAME_PREFIX = "md5-of-name-"

# A month with at least this many lines for one crawl context is split across write tasks by day.
LARGE_MONTH_MIN_LINES = 10_000

# Attributes archived in addition to the post's mapped fields.
ARCHIVED_ATTRIBUTES = {
    "upload_date": payload.UPLOAD_DATE,
    "media_metadata": media.media_metadata(payload.value("attachments")),
}

# Characters that Spark escapes as %XX in partition directory names.
_ESCAPED_CHARS_PATTERN = sql.literal(r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]""")


def _safe_partition_value(name: str) -> str:
    """Substitute a prefixed hash for a value that is too long or contains NUL, as it would fail the whole write."""
    escaped_bytes = (
        f"octet_length({name}) + 2 * regexp_count({name}, {_ESCAPED_CHARS_PATTERN})"
    )
    hashed_name = f"concat('{HASHED_NAME_PREFIX}', md5({name}))"
    return f"if({escaped_bytes} > {_MAX_FOLDER_BYTES} OR contains({name}, chr(0)), {hashed_name}, {name})"


_LAYOUT = Layout(
    {
        level: _safe_partition_value(level) if level in CONTEXT_LEVELS else level
        for level in LEVELS
    },
    (),
    "text",
)

# Array expression over a row's partition columns that identifies its partition.
PARTITION_VALUES = sql.array(_LAYOUT.partition_by.values())


def _unescape_path(path_expr: str) -> str:
    return f"coalesce(try_url_decode(replace({path_expr}, '+', '%2B')), {path_expr})"


def partition_expressions(date_expr: str) -> dict[str, str]:
    """Return expressions for the partition columns below platform. Null or empty values become 'unknown'."""
    return _CONTEXT_PARTITION_VALUES | {
        name: times.date_label(date_expr, pattern)
        for name, pattern in DATE_LEVELS.items()
    }


def partition_path() -> str:
    """Return an expression that builds a row's partition path, relative to its load, from the partition columns."""
    escaped_char = (
        f"if(sign RLIKE {_ESCAPED_CHARS_PATTERN}, concat('%', hex(sign)), sign)"
    )
    escaped_value = f"if(step RLIKE {_ESCAPED_CHARS_PATTERN}, array_join(transform(split(step, ''), sign -> {escaped_char}), ''), step)"
    segments = (
        f"concat('{level}=', {sql.let('step', value, escaped_value)})"
        for level, value in _LAYOUT.partition_by.items()
    )
    return f"concat_ws('/', {', '.join(segments)})"


def to_archive_lines(
    df: DataFrame,
    platform: str,
    date_expr: str,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Serialize each row to a JSON line with partition columns. The line holds every column, so partitioning is lossless."""
    line_columns = sql.to_aliased_columns(
        value=json_values.serialize("struct(*)"),
        platform=sql.literal(platform),
        **partition_expressions(date_expr),
    )
    return df.select(*line_columns, *passthrough_columns)


def repartition_into_bundles(
    lines_df: DataFrame, partitions_df: DataFrame, weight: str = "1L"
) -> DataFrame:
    """Add a bundle key so that one task writes each crawl context's year, except large months, which are split by day.

    ``partitions_df`` holds the lines' partition columns. Every task recreates the parent directories of its files, and
    the commit merges them one by one, so scattering days across tasks costs several directories per file.
    """
    year_hash, month_hash, day_hash = (
        f"xxhash64({', '.join(LEVELS[: LEVELS.index(level) + 1])})"
        for level in DATE_LEVELS
    )
    month_counts_df = partitions_df.groupBy(
        *sql.to_aliased_columns(code=month_hash)
    ).agg(*sql.to_aliased_columns(lines=f"sum({weight})"))
    large_months = (
        month_counts_df.filter(f"lines >= {LARGE_MONTH_MIN_LINES}")
        .orderBy(desc("lines"))
        .take(MAX_LISTED_KEYS)
    )
    return lines_df.selectExpr(
        "*",
        f"if({sql.is_in(month_hash, (row.code for row in large_months))}, {day_hash}, {year_hash}) AS {BUNDLE_COLUMN}",
    )


def manifest(lines_df: DataFrame, weight: str = "1L") -> DataFrame:
    """Count the lines per ``crawl_id`` and partition, and add each crawl's totals."""
    return with_totals(
        lines_df.groupBy("crawl_id", *LEVELS).agg(
            *sql.to_aliased_columns(record_count=f"sum({weight})")
        )
    )


def with_totals(groups_df: DataFrame) -> DataFrame:
    """Add the crawl's group and record counts to each group, and its partition path as ``folder``."""
    return groups_df.select(
        "*",
        *sql.to_aliased_columns(
            crawl_groups="count(*) OVER (PARTITION BY crawl_id)",
            crawl_records="sum(record_count) OVER (PARTITION BY crawl_id)",
            folder=partition_path(),
        ),
    )


def with_files(groups_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Add each partition's ``files`` to a load's manifest, marking groups with no files as failed."""
    partition_files_df = files_df.groupBy("place").agg(
        *sql.to_aliased_columns(names="sort_array(collect_list(file))")
    )
    status_exprs = {
        "files": "nvl(names, array())",
        "error_message": "if(names IS NULL, 'the folder has no file', NULL)",
        "success": "names IS NOT NULL",
    }
    keyed_df = groups_df.selectExpr("*", f"{PARTITION_VALUES} AS place")
    return look_up(keyed_df, partition_files_df, ["place"], "left").select(
        *groups_df.columns, *sql.to_aliased_columns(status_exprs)
    )


class Archive(Table):
    """A table of lines produced by ``to_archive_lines``. Files are identified by their path relative to the table.

    Files are immutable, so a repair appends a new load and records the files that it supersedes.
    Superseded files stay on disk but are excluded from query results.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _LAYOUT)
        self._superseded = Table(spark, f"{self.folder.path}/_superseded")

    def _roots(self, loads: Sequence[Load] | None) -> list[str]:
        """Return the loads' directories. Defaults to all live loads plus any platform directories outside a load."""
        subdirs = [
            load.folder for load in (self.live_loads() if loads is None else loads)
        ]
        subdirs += [
            name
            for name in self.folder.names()
            if loads is None and name.startswith("platform=")
        ]
        return [f"{self.folder.path}/{subdir}" for subdir in subdirs]

    def _file_name(self, uri: str) -> str:
        depth = len(list(filter(None, self.folder.qualified().split("/"))))
        return f"regexp_replace({_unescape_path(uri)}, '^(?:[^/]+/+){{{depth}}}', '')"

    def _named(self, files_df: DataFrame) -> DataFrame:
        """Replace ``uri`` with the relative path (``file``) and the partition values (``place``)."""
        partition_dirs = f"slice(split(file, '/'), -{len(LEVELS) + 1}, {len(LEVELS)})"
        partition_values = f"transform({partition_dirs}, step -> {_unescape_path("substring(step, instr(step, '=') + 1)")})"
        return files_df.select(
            "*",
            *sql.to_aliased_columns(
                file=self._file_name("uri"), place=partition_values
            ),
        ).drop("uri")

    def files(self, loads: Sequence[Load]) -> DataFrame:
        """List the path and partition values of every file in these loads, without reading the files."""
        return self._named(list_files(self.spark, self._roots(loads)))

    def superseded_files(self) -> DataFrame:
        """Return each ``file`` that a repair has replaced, so the archive's owner can delete it."""
        return self._superseded.known(
            self.spark.sql("SELECT '' AS file"), self._superseded.confirmed_by(self)
        )

    def without_superseded(self, df: DataFrame) -> DataFrame:
        return df.join(self.superseded_files(), "file", "left_anti")

    def replace_files(
        self, files_df: DataFrame, lines_df: DataFrame, load_name: str
    ) -> None:
        """Atomically append the lines and mark the given files as superseded."""
        self._superseded.append(files_df.select("file"), load_name)
        self.append(lines_df, load_name)

    def read(self, partition_filter: str = "true") -> DataFrame:
        lines_df = super().read(partition_filter)
        if not self._superseded.loads() or not lines_df.inputFiles():
            return lines_df
        with_file_df = lines_df.select(
            "*", *sql.to_aliased_columns(file=self._file_name("_metadata.file_path"))
        )
        return self.without_superseded(with_file_df).drop("file")

    def lines(
        self, file_ids: Iterable[int] | None = None, loads: Sequence[Load] | None = None
    ) -> DataFrame:
        """Read each line of these files or loads with its source file, ``value``, ``is_object`` flag and crawl context."""
        lines_df = self.spark.read.text(self._roots(loads), recursiveFileLookup=True)
        lines_df = (
            lines_df if file_ids is None else filter_by_file_ids(lines_df, file_ids)
        )
        with_file_df = lines_df.select(
            "value", *sql.to_aliased_columns(file_id=FILE_ID, uri="_metadata.file_path")
        )
        context_exprs = {
            key: json_values.text(f"line.{key}")
            for key in ("crawl_id", *CONTEXT_LEVELS)
        }
        parsed_df = with_parsed_json(with_file_df, "line", "value", context_exprs)
        return parsed_df.select(
            *with_file_df.columns,
            *sql.to_aliased_columns(context_exprs, is_object="line IS NOT NULL"),
        )

    def take_inventory(self, loads: Sequence[Load] | None = None) -> DataFrame:
        """Scan the live files and return the partition, ``records`` and ``unreadable_lines`` per file and crawl_id."""
        context_aggs = {
            name: f"min({value})" for name, value in _CONTEXT_PARTITION_VALUES.items()
        }
        aggregates = sql.to_aliased_columns(
            context_aggs,
            records="count_if(is_object)",
            unreadable_lines="count_if(NOT is_object)",
        )
        counts_df = self._named(
            self.lines(loads=loads)
            .groupBy("crawl_id", "file_id", "uri")
            .agg(*aggregates)
        )
        partition_exprs = {
            level: f"get(place, {depth})" for depth, level in enumerate(LEVELS)
        }
        # Recover the original value from the lines where the directory name holds only its hash.
        partition_exprs |= {
            name: f"if({_safe_partition_value(name)} = {partition_exprs[name]}, {name}, {partition_exprs[name]})"
            for name in context_aggs
        }
        columns = "file_id", "file", "place", "crawl_id", "records", "unreadable_lines"
        return self.without_superseded(
            counts_df.select(*columns, *sql.to_aliased_columns(partition_exprs))
        )

    def restore(self, schemas: Mapping[str, StructType]) -> dict[str, DataFrame]:
        """Rebuild each platform's rows from the archived lines alone. A line that does not match its schema is an error."""
        options = {"mode": "FAILFAST", "timestampFormat": json_values.TIMESTAMP_FORMAT}
        lines_df = self.read()
        return {
            platform: lines_df.filter(lines_df.platform == platform).select(
                inline(array(from_json("value", schema, options)))
            )
            for platform, schema in schemas.items()
        }
