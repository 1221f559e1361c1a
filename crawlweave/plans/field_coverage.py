"""Profile the fields that providers send and measure how many of them the mappings cover."""

from pyspark.sql import DataFrame, SparkSession

from crawlweave.functions import sql
from crawlweave.mapping.config import UnknownMappingError, read_mappings
from crawlweave.operators.field_paths import profile_paths, with_examples
from crawlweave.operators.grouping import top_per_group
from crawlweave.operators.small_tables import create_literal_df
from crawlweave.platforms import PLATFORM_BY_NAME
from crawlweave.settings import CURRENT_SCHEMA_VERSION
from crawlweave.sinks.table import Layout
from crawlweave.sinks.warehouse import Warehouse
from crawlweave.sources.raw_posts import read_routed_records

# Maps a field path prefix to (field category, target group of the suggested column).
FIELD_GROUPS = {
    "authorMeta.": ("author_metadata", "author_metadata"),
    "videoMeta.": ("video_metadata", "video_metadata"),
    "musicMeta.": ("music_metadata", "video_metadata"),
    "": ("other", "additional_metadata"),
}
SUGGESTED_PREPROCESSING = {"INT64": "safe_int", "STRING": "clean_text"}
SUGGESTED_DEFAULTS = {"INT64": "0", "BOOL": "false"}

_PATH_KEY = ["platform", "field_path"]


def _mapped_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    current_mappings = (
        mapping
        for mapping in read_mappings(spark, data_dir)
        if mapping.version == CURRENT_SCHEMA_VERSION
    )
    paths = {
        (mapping.platform, field.source_field)
        for mapping in current_mappings
        for field in mapping.sourced
    }
    rows = (
        {"platform": platform, "field_path": path, "is_mapped": True}
        for platform, path in paths
    )
    return create_literal_df(
        spark, rows, "platform string, field_path string, is_mapped boolean"
    )


def field_path_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fill rate and sample values of every field that each provider sends, including nested fields."""
    records = read_routed_records(spark, data_dir)
    return with_examples(profile_paths(records), records).selectExpr(
        *_PATH_KEY,
        "present_posts",
        "filled_posts",
        "100 * filled_posts / platform_posts AS coverage_percent",
        "sample_values",
    )


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure mapping coverage per provider, and list unmapped fields and mapped fields absent from the data."""
    available_paths = profile_paths(read_routed_records(spark, data_dir))
    platform_stats = (
        available_paths.join(_mapped_paths(spark, data_dir), _PATH_KEY, "full")
        .groupBy("platform")
        .agg(
            *sql.to_aliased_columns(
                available_paths="count(present_posts)",
                mapped_paths="count(is_mapped)",
                unmapped="sort_array(collect_list(if(is_mapped IS NULL, field_path, NULL)))",
                unseen="sort_array(collect_list(if(present_posts IS NULL, field_path, NULL)))",
            )
        )
    )
    return platform_stats.filter("available_paths > 0").selectExpr(
        "*",
        "100 * mapped_paths / available_paths AS coverage_percent",
        "9 * available_paths div 10 - mapped_paths AS needed_for_90",
    )


def field_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: fields that a provider started or stopped sending, and whether they are mapped."""
    paths = profile_paths(
        read_routed_records(spark, data_dir).filter("crawl_date IS NOT NULL")
    )
    return (
        paths.join(_mapped_paths(spark, data_dir), _PATH_KEY, "left")
        .selectExpr(
            *_PATH_KEY,
            "first_day",
            "last_day",
            "present_posts AS posts",
            "first_day > platform_first_day AS appeared",
            "last_day < platform_last_day AS vanished",
            "is_mapped IS NOT NULL AS is_mapped",
        )
        .filter("appeared OR vanished")
    )


def suggest_field_mappings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    platform: str = "tiktok",
    top: int = 20,
) -> DataFrame:
    """Suggest mapping entries for a platform's unmapped fields with the highest fill rate, and write them as JSON."""
    if platform not in PLATFORM_BY_NAME:
        raise UnknownMappingError(
            f"the platform must be one of {', '.join(PLATFORM_BY_NAME)}, not {platform!r}"
        )

    def case_by_prefix(index: int) -> str:
        return sql.case_when(
            (f"startswith(field_path, '{prefix}')", sql.literal(names[index]))
            for prefix, names in FIELD_GROUPS.items()
        )

    def case_by_type(values_by_type: dict[str, str]) -> str:
        return sql.case_by_value(
            "suggested_type",
            {name: sql.literal(value) for name, value in values_by_type.items()},
        )

    records = read_routed_records(spark, data_dir, PLATFORM_BY_NAME[platform])
    unmapped_paths = profile_paths(records).join(
        _mapped_paths(spark, data_dir), _PATH_KEY, "left_anti"
    )
    top_paths = top_per_group(
        unmapped_paths,
        "platform",
        "filled_posts DESC, field_path",
        top,
        "suggestion_rank",
    )
    suggestions = with_examples(top_paths, records).select(
        "field_path",
        "suggestion_rank",
        "filled_posts",
        "suggested_type",
        *sql.to_aliased_columns(
            field_category=case_by_prefix(0),
            target_field=f"concat({case_by_prefix(1)}, '.', substring_index(field_path, '.', -1))",
            preprocessing=case_by_type(SUGGESTED_PREPROCESSING),
            default_value=case_by_type(SUGGESTED_DEFAULTS),
        ),
    )
    mapping_entries = suggestions.select(
        *sql.to_aliased_columns(
            source_field="field_path",
            target_field="target_field",
            target_type="suggested_type",
            preprocessing="array_compact(array(preprocessing))",
            default_value="parse_json(default_value)",
            required="false",
        )
    )
    table = Warehouse(spark, out_dir).table(
        f"mapping_suggestions/{platform}", Layout(file_format="json")
    )
    table.replace(mapping_entries)
    return suggestions
