"""Parsing of raw crawl files. Each is one JSON document: an array of posts, an object wrapping one, or a single post."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crawlweave.functions import json_values, sql
from crawlweave.session import configure
from crawlweave.sources.json_documents import parse_with_udf_fallback, with_parsed_json
from crawlweave.sources.json_spans import (
    skip_whitespace,
    find_value_end,
    walk_container,
)

# Keys under which an object may wrap the array of posts, in order of precedence.
WRAPPER_KEYS = ("posts", "data")

_PARSED_FILE_SCHEMA = "shape string, posts array<string>, dropped_elements int, damage string, stopped_at bigint"


class ParsedFile(NamedTuple):
    """The result of parsing a file. A malformed file has shape 'invalid' and the posts completed before parsing stopped."""

    shape: str
    posts: list[str]
    dropped_elements: int
    damage: str = "none"
    stopped_at: int | None = None


def read_file_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of crawl files using the schema of the raw_files table."""
    files = configure(spark).read.text(folder, wholetext=True, recursiveFileLookup=True)
    return files.select(
        *sql.to_aliased_columns(
            gcs_path="_metadata.file_path",
            written_at="_metadata.file_modification_time",
            content="value",
        )
    )


def _collect_candidate_posts(
    content: str, start: int, candidates: dict[str, list[str]]
) -> int:
    """Parse one value and return its end offset, adding each potential post to ``candidates`` as soon as it is complete."""

    def read_array(shape: str, pos: int) -> int:
        def read_element(_: None, element_start: int) -> int:
            candidates[shape].append(
                content[element_start : (end := find_value_end(content, element_start))]
            )
            return end

        return walk_container(content, pos, read_element)

    def init_candidates(key: str) -> None:
        if key in WRAPPER_KEYS:
            candidates[key] = []

    def read_member(key: str, pos: int) -> int:
        return (
            read_array(key, pos)
            if key in candidates and content.startswith("[", pos)
            else find_value_end(content, pos)
        )

    if content[start] == "[":
        candidates["array"] = []
        return read_array("array", start)
    return (
        walk_container(content, start, read_member, init_candidates)
        if content[start] == "{"
        else find_value_end(content, start)
    )


def split_file(content: str) -> ParsedFile:
    """Split a file into verbatim posts, parsing objects and arrays until EOF, a syntax error or any other content."""
    pos, shapes, elements = skip_whitespace(content, 0), [], []
    error_type = "concatenated" if pos < len(content) else "empty"
    while pos < len(content) and error_type != "broken":
        start, candidates = pos, {}
        try:
            if shapes and (content[start] not in "[{" or shapes == ["scalar"]):
                raise ValueError("only objects and arrays follow one another")
            pos = skip_whitespace(
                content, end := _collect_candidate_posts(content, start, candidates)
            )
            candidates |= (
                {"single": [content[start:end]]}
                if content[start] == "{" and not candidates
                else {}
            )
        except ValueError as error:
            pos, error_type = getattr(error, "pos", start), "broken"
        shapes.append(
            next(
                (
                    name
                    for name in ("array", *WRAPPER_KEYS, "single")
                    if name in candidates
                ),
                "scalar",
            )
        )
        elements += candidates.get(shapes[-1], [])
    posts = [element for element in elements if element.startswith("{")]
    if len(shapes) == 1 and error_type != "broken":
        return ParsedFile(shapes[0], posts, len(elements) - len(posts))
    return ParsedFile("invalid", posts, 0, error_type, pos)


def _split_on_jvm() -> str:
    """Return SQL that builds a ``ParsedFile`` struct, or null if Spark cannot parse the file losslessly."""
    wrapper_conditions = {
        key: f"map_contains_key(top, '{key}')" for key in WRAPPER_KEYS
    }
    shape = sql.label(
        wrapper_conditions
        | {"single": "top IS NOT NULL", "array": "listed IS NOT NULL"},
        "scalar",
    )
    wrapper_cases = [
        (has_key, json_values.elements(f"top['{key}']"))
        for key, has_key in wrapper_conditions.items()
    ]
    elements = sql.case_when(
        [*wrapper_cases, ("top IS NOT NULL", "array(file)")],
        json_values.elements("file"),
    )
    objects = (
        f"filter(nvl(listed, array()), element -> {json_values.is_object('element')})"
    )
    result_expr = sql.struct(
        shape=shape,
        posts="posts",
        dropped_elements="nvl(array_size(listed), 0) - size(posts)",
        damage="'none'",
        stopped_at="bigint(NULL)",
    )
    result_expr = sql.let(
        "posts", f"transform({objects}, post -> to_json(post))", result_expr
    )
    result_expr = sql.let(
        "top", json_values.entries("file"), sql.let("listed", elements, result_expr)
    )
    parsed_json = json_values.parse(json_values.null_if_lossy("content"))
    return sql.let("file", parsed_json, f"if(file IS NULL, NULL, {result_expr})")


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file's ``content`` and add the ``ParsedFile`` fields as columns. Typical files are split on the JVM."""
    parsed_df = parse_with_udf_fallback(
        files,
        "_reading",
        "content",
        _split_on_jvm(),
        split_file,
        StructType.fromDDL(_PARSED_FILE_SCHEMA),
    )
    return parsed_df.select(*files.columns, "_reading.*")


def extract_post_arrays(files: DataFrame) -> DataFrame:
    """Replace ``content`` with its ``shape``, its ``posts`` as JSON strings and the ``dropped_elements`` count.

    Malformed files yield no posts.
    """
    passthrough_columns = [name for name in files.columns if name != "content"]
    posts = "if(damage = 'none', posts, array()) AS posts"
    return parse_files(files).selectExpr(
        *passthrough_columns,
        "nvl(shape, 'invalid') AS shape",
        posts,
        "dropped_elements",
    )


def explode_posts(files: DataFrame) -> DataFrame:
    """Return one row per post, replacing ``content`` with the post's ``position`` and JSON ``payload``."""
    passthrough_columns = [name for name in files.columns if name != "content"]
    return extract_post_arrays(files).selectExpr(
        *passthrough_columns, "posexplode(posts) AS (position, payload)"
    )


def with_post_summary(posts: DataFrame) -> DataFrame:
    """Add ``post_ref`` (post_id, falling back to id) and ``key_count`` to the output of ``explode_posts``."""
    post_ref = json_values.first_non_empty_text("post['post_id']", "post['id']")
    summary = sql.let(
        "post",
        json_values.entries("_post"),
        sql.struct(post_ref=post_ref, key_count="size(post)"),
    )
    return with_parsed_json(posts, "_post", "payload").selectExpr(
        *posts.columns, f"inline(array({summary}))"
    )
