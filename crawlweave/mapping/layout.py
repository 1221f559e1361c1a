"""Schema, partitioning and clustering of a mapping's target table."""

from collections import defaultdict
from dataclasses import replace

from pyspark.sql.types import StructType

from crawlweave.functions import sql
from crawlweave.mapping.config import Field, FieldMapping
from crawlweave.platforms import PLATFORM_BY_NAME
from crawlweave.sinks.table import Layout

# Columns that the mapper adds to every post, regardless of its mapping.
CORE_FIELDS = (
    Field("id", is_required=True),
    Field("crawl_id", is_required=True),
    Field("snapshot_id"),
    Field("platform", is_required=True),
    Field("competitor", is_required=True),
    Field("brand"),
    Field("category"),
    Field("crawl_date", "TIMESTAMP"),
    Field("processed_date", "TIMESTAMP", is_required=True),
    Field("schema_version"),
    Field("processing_version"),
)
QUALITY_FIELD = Field("data_quality_score", "FLOAT64")


def table_fields(mapping: FieldMapping) -> list[Field]:
    """Return the core fields, the quality score and then the mapping's own fields, deduplicated by name."""
    fields = (*CORE_FIELDS, QUALITY_FIELD, *mapping.fields.values())
    return list(FieldMapping(mapping.platform, mapping.version, fields).fields.values())


def field_mode(field: Field) -> str:
    if field.spark_type.startswith("array"):
        return "REPEATED"
    return "REQUIRED" if field.is_required else "NULLABLE"


def _to_ddl(fields_by_path: dict[str, Field]) -> str:
    """Render fields as a DDL column list, nesting dotted paths in structs."""
    fields_by_parent = defaultdict(dict)
    for path, field in fields_by_path.items():
        parent, _, subpath = path.partition(".")
        fields_by_parent[sql.identifier(parent)][subpath] = field
    columns = []
    for name, subfields in fields_by_parent.items():
        if field := subfields.get(""):
            columns.append(
                f"{name} {field.spark_type}"
                + (" NOT NULL" if field_mode(field) == "REQUIRED" else "")
            )
        else:
            columns.append(f"{name} struct<{_to_ddl(subfields)}>")
    return ", ".join(columns)


def table_schema(mapping: FieldMapping) -> StructType:
    return StructType.fromDDL(
        _to_ddl({field.target_field: field for field in table_fields(mapping)})
    )


def partition_column(mapping: FieldMapping) -> str:
    """Return the post timestamp column if the mapping has one, otherwise ``processed_date``."""
    return next(
        (name for name in ("date_posted", "published_at") if name in mapping.fields),
        "processed_date",
    )


def table_layout(mapping: FieldMapping) -> Layout:
    """Return a layout partitioned by day, clustered by competitor, brand and account name, with post id lookups."""
    platform = PLATFORM_BY_NAME.get(mapping.platform)
    account_cols = [platform.columns["account_name"]] if platform else []
    cluster_by = [
        "competitor",
        "brand",
        *(name for name in account_cols if name in mapping.fields),
    ]
    lookup_cols = (platform.columns["post_id"],) if platform else ()
    return replace(
        Layout.by_day(partition_column(mapping), *cluster_by), looked_up_by=lookup_cols
    )
