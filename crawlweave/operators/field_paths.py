"""Profile the dotted field paths in the payloads: which occur, how often they are populated, and sample values.

Posts vary far more in their values than in their structure. A single pass over the payloads therefore reduces each
top-level member to its *shape*, with every non-empty scalar replaced by 0, and counts the posts per shape. Only the
distinct shapes are then flattened, one level at a time. Nesting deeper than any realistic payload falls back to a
Python UDF, which has no depth limit.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from crawlweave.functions import json_values, sql
from crawlweave.operators.grouping import union_all
from crawlweave.operators.joins import push_down_key_filter
from crawlweave.session import materialize
from crawlweave.sources.json_documents import parse_with_udf, with_parsed_json
from crawlweave.sources.json_spans import values_by_path

_LEVELS_PER_PASS = (4, 12)

_PATH_KEY = ["platform", "field_path"]
_NODE_COLUMNS = ("field_path", "value", "members")
_MIN_MAX_AGGREGATES = {
    "first_day": "min",
    "last_day": "max",
    "first_row": "min",
    "last_row": "max",
}

# In compact JSON, capture all punctuation, keys, nulls and empty strings, then match the next non-empty scalar.
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_NON_EMPTY_SCALAR_PATTERN = rf"""\G((?:[\[\]{{}},]|{_JSON_STRING_PATTERN}:|null|"")*+)(?:{_JSON_STRING_PATTERN}|[^\]}},]++)"""

_IS_POPULATED = f"CASE coalesce(string(value), '') WHEN '' THEN false WHEN '[]' THEN {json_values.is_string('value')} ELSE true END"

_TYPE_NAME = sql.case_by_value(
    json_values.kind("value"),
    {
        "boolean": "'BOOL'",
        "number": f"if({json_values.number('value')} % 1 = 0, 'INT64', 'FLOAT64')",
        "array": f"if({json_values.is_object(json_values.member('value', '[0]'))}, 'ARRAY<STRUCT>', 'ARRAY<STRING>')",
    },
    "'STRING'",
)


def _shapes(records: DataFrame) -> DataFrame:
    """Count posts by platform, top-level key and shape. Rows with a null key hold the total post counts.

    If a top-level key contains a dot or bracket, two members may resolve to the same path, so such posts are
    grouped individually by the ``post`` column.
    """
    parsed_df = with_parsed_json(records, "members", "payload", "map<string, variant>")
    # For duplicate keys, keep the last value.
    is_last = "NOT array_contains(slice(map_keys(members), place + 2, size(members)), entry.key)"
    entries = sql.case_when(
        [
            (
                "size(array_distinct(map_keys(members))) = size(members)",
                "map_entries(members)",
            )
        ],
        f"filter(map_entries(members), (entry, place) -> {is_last})",
    )
    posts = parsed_df.filter("members IS NOT NULL").selectExpr(
        "platform",
        "row_id",
        "to_date(crawl_date) AS day",
        f"if(array_join(map_keys(members), '') RLIKE {sql.literal(r'[.\[]')}, row_id, NULL) AS post",
        f"array_append({entries}, NULL) AS members",
    )
    masked_json = f"regexp_replace(written, {sql.literal(_NEXT_NON_EMPTY_SCALAR_PATTERN)}, '$1 0')"
    masked_json = (
        f"if({json_values.contains_raw_json('written')}, written, {masked_json})"
    )
    is_nested = (
        f"left(written, 1) IN ('[', '{{') AND NOT {json_values.is_string('member')}"
    )
    shape = sql.case_when(
        [(is_nested, masked_json), ("written <> ''", "'0'")], "'null'"
    )
    members = posts.selectExpr("*", "inline_outer(members) AS (key, member)").drop(
        "members"
    )
    return (
        members.select("*", sql.evaluate_once("written", "string(member)"))
        .groupBy("platform", "post", "key", *sql.to_aliased_columns(shape=shape))
        .agg(
            *sql.to_aliased_columns(
                posts="count(*)", first_day="min(day)", last_day="max(day)"
            ),
            *sql.to_aliased_columns(first_row="min(row_id)", last_row="max(row_id)"),
        )
    )


def _flatten_level(nodes: DataFrame) -> DataFrame:
    """Explode ``members`` by one level. An array is a leaf value, but its first element is also expanded if an object."""
    passthrough_columns = [name for name in nodes.columns if name not in _NODE_COLUMNS]
    first_element = "try_variant_get(member, '$[0]', 'map<string, variant>')"
    path_suffixes = "if(own IS NOT NULL, array('.'), if(leading_own IS NULL, array(''), array('', '[0].')))"
    return (
        nodes.filter("members IS NULL OR size(members) > 0")
        .selectExpr(
            *passthrough_columns,
            "field_path",
            "value",
            "explode_outer(members) AS (key, member)",
        )
        .selectExpr(
            "*",
            f"{json_values.entries('member')} AS own",
            f"{first_element} AS leading_own",
        )
        .selectExpr("*", f"explode_outer({path_suffixes}) AS step")
        .selectExpr(
            *passthrough_columns,
            "if(key IS NULL, field_path, concat(field_path, key, step)) AS field_path",
            "if(step = '', coalesce(value, member), NULL) AS value",
            "if(step = '', NULL, coalesce(own, leading_own)) AS members",
        )
    )


def _flatten_in_python(nodes: DataFrame) -> DataFrame:
    return_type = DataType.fromDDL("array<struct<below: string, written: string>>")
    parsed_df = parse_with_udf(
        nodes,
        "found",
        json_values.restore_raw_json("to_json(members)"),
        values_by_path,
        return_type,
    )
    values = parsed_df.selectExpr(
        "* EXCEPT (value, members, found)", "inline_outer(found)"
    ).filter("below IS NOT NULL")
    return with_parsed_json(values, "value", "written").selectExpr(
        "* EXCEPT (field_path, below, written)",
        "concat(field_path, below) AS field_path",
    )


def _flatten_paths(roots: DataFrame) -> DataFrame:
    """Flatten each row's ``members`` into one row per path, with its ``value``."""
    nodes = roots.selectExpr(
        "*", "if(members IS NULL, NULL, '') AS field_path", "NULL::variant AS value"
    )
    leaf_dfs = []
    for num_levels in _LEVELS_PER_PASS:
        for _ in range(num_levels):
            nodes = _flatten_level(nodes)
        materialized_df = materialize(nodes, "paths")
        leaf_dfs.append(materialized_df.filter("members IS NULL").drop("members"))
        if (nodes := materialized_df.filter("size(members) > 0")).isEmpty():
            return union_all(leaf_dfs)
    return union_all([*leaf_dfs, _flatten_in_python(nodes)])


def profile_paths(records: DataFrame) -> DataFrame:
    """Profile the records (row_id, platform, crawl_date, payload) with a JSON object payload, per platform and path.

    Each path has present_posts, filled_posts, first_day, last_day, and the first_row and last_row in which it is
    populated. platform_posts, platform_first_day and platform_last_day are platform-level statistics.
    """
    roots = with_parsed_json(
        _shapes(records), "parsed", json_values.restore_raw_json("shape")
    ).selectExpr(
        "platform",
        "posts",
        *_MIN_MAX_AGGREGATES,
        "coalesce(string(post), sha2(to_json(struct(key, shape)), 256)) AS unit",
        "if(key IS NULL, NULL, map(key, parsed)) AS members",
    )
    populated_aggs = {
        name: f"max(if({_IS_POPULATED}, {name}, NULL))"
        for name in ("posts", "first_row", "last_row")
    }
    date_aggs = {name: f"max({name})" for name in ("first_day", "last_day")}
    deduped_df = (
        _flatten_paths(roots)
        .groupBy(*_PATH_KEY, "unit")
        .agg(*sql.to_aliased_columns(populated_aggs | date_aggs, present="max(posts)"))
    )
    path_stats = deduped_df.groupBy(*_PATH_KEY).agg(
        *sql.to_aliased_columns(
            present_posts="sum(present)", filled_posts="nvl(sum(posts), 0)"
        ),
        *sql.to_aliased_columns(
            {
                name: f"{agg_func}({name})"
                for name, agg_func in _MIN_MAX_AGGREGATES.items()
            }
        ),
    )
    platform_stats = path_stats.filter("field_path IS NULL").selectExpr(
        "platform",
        "present_posts AS platform_posts",
        "first_day AS platform_first_day",
        "last_day AS platform_last_day",
    )
    return path_stats.filter("field_path IS NOT NULL").join(platform_stats, "platform")


def get_example_records(paths: DataFrame, records: DataFrame) -> DataFrame:
    """Return the first and last record that populate each profiled path. Pages containing none of them are skipped."""
    example_ids = paths.selectExpr("explode(array(first_row, last_row)) AS row_id")
    return push_down_key_filter(records, example_ids, "row_id").join(
        example_ids, "row_id", "left_semi"
    )


def with_examples(paths: DataFrame, records: DataFrame) -> DataFrame:
    """Add sample_values and suggested_type, inferred from the first populated value, to the profiled paths.

    Only the rows from ``get_example_records`` are read and parsed again. Carrying values through the first pass
    instead would turn its hash aggregate into a sort of all payloads.
    """
    paths = materialize(paths, "profiled-paths")
    posts = with_parsed_json(
        get_example_records(paths, records), "parsed", "payload", exact_numbers=True
    )
    values = _flatten_paths(
        posts.selectExpr(
            "platform", "row_id", f"{json_values.entries('parsed')} AS members"
        )
    )
    example = sql.struct(
        "row_id", type_name=_TYPE_NAME, shown=json_values.json_to_string("value")
    )
    example_aggs = sql.to_aliased_columns(
        earliest=f"min({example})", latest=f"max({example})"
    )
    examples = values.filter(_IS_POPULATED).groupBy(*_PATH_KEY).agg(*example_aggs)
    return paths.join(examples, _PATH_KEY, "left").selectExpr(
        *paths.columns,
        "coalesce(earliest.type_name, 'STRING') AS suggested_type",
        "array_distinct(array_compact(array(earliest.shown, latest.shown))) AS sample_values",
    )
