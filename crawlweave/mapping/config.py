"""Configuration that maps payload keys to target columns for each platform and schema version."""

import json
import logging
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import SparkSession

from crawlweave.folders import HadoopDirectory
from crawlweave.operators.small_tables import collect_at_most
from crawlweave.platforms import PLATFORM_BY_NAME
from crawlweave.settings import CURRENT_SCHEMA_VERSION
from crawlweave.sources.tables import read_table

log = logging.getLogger(__name__)

MAX_FIELDS = 100_000
MAX_DOCUMENTS = 1_000

# Maps configured type names to Spark types. Unknown names fall back to string.
SPARK_TYPES = {
    "STRING": "string",
    "INT64": "bigint",
    "FLOAT64": "double",
    "BOOL": "boolean",
    "TIMESTAMP": "timestamp",
    "DATE": "date",
    "ARRAY<STRING>": "array<string>",
    "ARRAY<INT64>": "array<bigint>",
}


class UnknownMappingError(LookupError):
    """Raised when the requested mapping or field is not configured."""


@dataclass(frozen=True)
class Field:
    """A target column, read from ``source_field`` or derived by ``computation``. Empty values and 0 mean unset."""

    target_field: str
    target_type: str = "STRING"
    source_field: str = ""
    preprocessing: tuple[str, ...] = ()
    validation: str = ""
    max_length: int = 0
    default_value: str = ""
    is_required: bool = False
    computation: str = ""

    @property
    def spark_type(self) -> str:
        return SPARK_TYPES.get(self.target_type, "string")


class FieldMapping:
    """The ordered fields of one platform and schema version. Duplicate target names keep their first definition."""

    def __init__(self, platform: str, version: str, fields: Iterable[Field]):
        self.platform = platform
        self.version = version
        self.fields: dict[str, Field] = {}
        for field in fields:
            self.fields.setdefault(field.target_field, field)

    def __getitem__(self, name: str) -> Field:
        if name not in self.fields:
            raise UnknownMappingError(
                f"{self.platform} {self.version} has no field {name}"
            )
        return self.fields[name]

    @property
    def sourced(self) -> list[Field]:
        return [field for field in self.fields.values() if field.source_field]

    @property
    def computed(self) -> list[Field]:
        return [field for field in self.fields.values() if not field.source_field]

    @property
    def table_name(self) -> str:
        """The platform's table name, with a version suffix unless this is the current schema version."""
        platform = PLATFORM_BY_NAME.get(self.platform)
        name = platform.table if platform else f"{self.platform}_posts"
        return quote(
            (
                name
                if self.version == CURRENT_SCHEMA_VERSION
                else f"{name}_v{self.version}"
            ),
            safe="",
        )


class MappingCatalog:
    """All configured mappings, keyed by platform and schema version."""

    def __init__(self, mappings: Iterable[FieldMapping]):
        self._mappings = {
            (mapping.platform, mapping.version): mapping for mapping in mappings
        }

    def __iter__(self) -> Iterator[FieldMapping]:
        return iter(self._mappings.values())

    def get(self, platform: str, version: str = CURRENT_SCHEMA_VERSION) -> FieldMapping:
        if (platform, version) not in self._mappings:
            raise UnknownMappingError(f"no mapping for {platform} version {version}")
        return self._mappings[platform, version]


def read_mappings(spark: SparkSession, data_dir: str) -> MappingCatalog:
    """Load mappings from ``<data_dir>/mappings`` if it exists, otherwise from the field_mappings table."""
    mappings_dir = HadoopDirectory(spark, f"{data_dir}/mappings")
    if mappings_dir.exists():
        return read_mapping_documents(spark, mappings_dir.path)
    rows = collect_at_most(
        read_table(spark, data_dir, "field_mappings"), MAX_FIELDS, "field_mappings"
    )
    fields_by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.mapping_id):
        field_kwargs = {name: row[name] for name in Field.__dataclass_fields__} | {
            "preprocessing": tuple(row.preprocessing)
        }
        fields_by_key[row.platform, row.schema_version].append(Field(**field_kwargs))
    return MappingCatalog(
        FieldMapping(*key, fields) for key, fields in fields_by_key.items()
    )


def read_mapping_documents(spark: SparkSession, directory: str) -> MappingCatalog:
    """Load mappings from a directory's ``*_schema_v*.json`` files, logging and skipping malformed ones.

    Each document contains ``platform``, ``schema_version``, ``field_mappings`` (named groups of named
    entries) and ``computed_fields`` (named entries).
    """
    files_df = spark.read.text(
        directory, wholetext=True, pathGlobFilter="*_schema_v*.json"
    )
    mappings = []
    for name, content in sorted(
        collect_at_most(
            files_df.select("_metadata.file_name", "value"), MAX_DOCUMENTS, directory
        )
    ):
        try:
            mappings.append(_parse_mapping_document(json.loads(content)))
        except (ValueError, KeyError, TypeError, AttributeError) as exc:
            log.warning("skipping mapping file %s: %r", name, exc)
    return MappingCatalog(mappings)


def _parse_mapping_document(document: dict) -> FieldMapping:
    groups = [
        *document.get("field_mappings", {}).values(),
        document.get("computed_fields", {}),
    ]
    fields = [_parse_field_entry(entry) for group in groups for entry in group.values()]
    return FieldMapping(document["platform"], document["schema_version"], fields)


def _parse_field_entry(entry: dict) -> Field:
    default = entry.get("default_value")
    return Field(
        target_field=entry["target_field"],
        target_type=entry.get("target_type", "STRING"),
        source_field=entry.get("source_field") or "",
        preprocessing=tuple(entry.get("preprocessing") or ()),
        validation=entry.get("validation") or "",
        max_length=int(entry.get("max_length") or 0),
        default_value=(
            ""
            if default is None
            else default if isinstance(default, str) else json.dumps(default)
        ),
        is_required=bool(entry.get("required")),
        computation=entry.get("computation") or "",
    )
