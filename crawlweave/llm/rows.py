"""Row keys for inputs with null or duplicate ids, and helpers for applying keep/drop decisions to those rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from crawlweave.functions import sql
from crawlweave.operators.joins import look_up
from crawlweave.session import materialize

BROADCAST_BYTES = 64 << 20


def sanitize_text(column: str = "text") -> str:
    """Return SQL that replaces null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return f"make_valid_utf8(coalesce({column}, ''))"


def digest(value: str) -> str:
    """Return SQL for a SHA-256 hash truncated to 128 bits, used as a compact join key for long values."""
    return f"unhex(left(sha2({value}, 256), 32))"


DOC_ID = "bigint(doc_id) AS doc_id"
TEXT = f"{sanitize_text()} AS text"

# Derived only from the row, so it is stable across task retries. Struct join keys match even when a field is null.
ROW_KEY = sql.struct(doc_id="bigint(doc_id)", text_key=digest("coalesce(text, '')"))
ROW_KEY_TYPE = "struct<doc_id: bigint, text_key: binary>"


def broadcast_if_small(rows: DataFrame, row_size_expr: str = "96") -> DataFrame:
    """Hint materialized rows for broadcast if their estimated size is at most ``BROADCAST_BYTES``; larger ones are shuffled."""
    total_bytes = rows.selectExpr(f"coalesce(sum({row_size_expr}), 0)").first()[0]
    return broadcast(rows) if total_bytes <= BROADCAST_BYTES else rows


def mark_survivors(members: DataFrame, group_column: str) -> DataFrame:
    """Add keep_id, group_size and kept columns to rows that have a row_key and a unique serial.

    Exactly one row per group is kept: the one with the smallest doc_id, with nulls ordered last.
    """
    sort_key = sql.struct(
        last="row_key.doc_id IS NULL", row_key="row_key", serial="serial"
    )
    groups = members.groupBy(group_column).agg(
        *sql.to_aliased_columns(_first=f"min({sort_key})", group_size="count(*)")
    )
    return look_up(members, groups, [group_column]).selectExpr(
        *members.columns,
        "_first.row_key.doc_id AS keep_id",
        "group_size",
        "serial = _first.serial AS kept",
    )


def filter_kept_rows(
    rows: DataFrame, decisions: DataFrame, row_key: str = ROW_KEY
) -> DataFrame:
    """Return the rows marked as kept, with all their columns. ``decisions`` has one (row_key, kept) entry per row.

    If rows with the same key have conflicting decisions, exactly one is kept. Only keys with a dropped
    row are joined, so the input is not shuffled unless there are too many of those keys to broadcast.
    """
    key_flags = decisions.groupBy("row_key").agg(
        *sql.to_aliased_columns(one_stays="bool_or(kept)", all_stay="bool_and(kept)")
    )
    dropped_keys = materialize(
        key_flags.filter("NOT all_stay").drop("all_stay"), "dropped"
    )
    keyed_rows = rows.selectExpr("struct(*) AS original", f"{row_key} AS row_key")
    kept_rows = keyed_rows.join(
        broadcast_if_small(dropped_keys), "row_key", "left_anti"
    ).select("original")
    duplicate_keys = dropped_keys.filter("one_stays")
    if not duplicate_keys.isEmpty():
        row_number_expr = "row_number() OVER (PARTITION BY row_key ORDER BY xxhash64(string(original))) AS place"
        deduplicated = (
            keyed_rows.join(duplicate_keys, "row_key", "left_semi")
            .selectExpr("original", row_number_expr)
            .filter("place = 1")
        )
        kept_rows = kept_rows.union(deduplicated.select("original"))
    return kept_rows.select("original.*")
