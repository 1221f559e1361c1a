"""Exact deduplication using deterministic block IDs.

Texts are split into fixed-size blocks, and a global sort assigns each distinct block an integer ID.
Adjacent IDs are then paired and the pairs are assigned IDs in the same way, level by level, until each
text is reduced to a single ID. IDs are assigned by comparing bytes, so different texts never collide.
The texts are shuffled once; every later level shuffles at most half as many rows, with 16-byte blocks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from crawlweave.functions import sql
from crawlweave.llm.rows import (
    ROW_KEY,
    ROW_KEY_TYPE,
    mark_survivors,
    digest,
    filter_kept_rows,
)
from crawlweave.llm.tasks import Batches, Columns, map_batches
from crawlweave.operators.grouping import union_all
from crawlweave.operators.joins import look_up
from crawlweave.session import materialize

BLOCK_BYTES = 2048

# Matches any run of ASCII whitespace except a single space, where the replacement would be a no-op.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

_PASSTHROUGH_COLUMNS = ("row_key", "position", "width", "sha256")
_RANKED_SCHEMA = f"row_key {ROW_KEY_TYPE}, position int, width int, sha256 binary, rank bigint, edge binary"


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Split each text into ``width`` blocks, one row per position. Empty text yields one empty block."""
    normalized = f"binary(regexp_replace(coalesce(text, ''), {sql.literal(_WHITESPACE_PATTERN)}, ' '))"
    num_blocks = f"int(greatest(1, ceil(length(content) / {block_bytes})))"
    return (
        docs.selectExpr(f"{ROW_KEY} AS row_key", f"{normalized} AS content")
        .selectExpr(
            "*", f"{num_blocks} AS width", "unhex(sha2(content, 256)) AS sha256"
        )
        .selectExpr("*", "explode(sequence(0, width - 1)) AS position")
        .selectExpr(
            *_PASSTHROUGH_COLUMNS,
            f"substring(content, position * {block_bytes} + 1, {block_bytes}) AS block",
        )
    )


def _pair_adjacent_blocks(block_ids: DataFrame) -> DataFrame:
    """Build the next level's blocks by concatenating adjacent ID pairs. An unpaired last ID forms its own block."""
    parent_keys = sql.to_aliased_columns(
        position="int(position div 2)", width="int((width + 1) div 2)"
    )
    id_aggs = sql.to_aliased_columns(
        former="max(if(position % 2 = 0, name, NULL))",
        latter="max(if(position % 2 = 1, name, NULL))",
    )
    block = (
        "unhex(concat_ws('', lpad(hex(former), 16, '0'), lpad(hex(latter), 16, '0')))"
    )
    paired = block_ids.groupBy("row_key", *parent_keys).agg(*id_aggs)
    return paired.selectExpr(
        "row_key", "position", "width", "binary(NULL) AS sha256", f"{block} AS block"
    )


def _rank_sorted_partition(batches: Batches) -> Iterator[Columns | list[dict]]:
    """Dense-rank a sorted partition's blocks from 0, and emit extra ``edge`` rows for its first and last blocks."""
    last_block, last_rank = None, -1
    for batch in batches:
        blocks = batch["block"]
        if last_block is None:
            yield [{"rank": 0, "edge": blocks[0].as_py()}]
        is_new_block = pc.not_equal(blocks[1:], blocks[:-1]).to_numpy(
            zero_copy_only=False
        )
        ranks = last_rank + np.cumsum(
            np.r_[blocks[0].as_py() != last_block, is_new_block]
        )
        last_block = blocks[-1].as_py()
        last_rank = int(ranks[-1])
        yield {name: batch[name] for name in _PASSTHROUGH_COLUMNS} | {
            "rank": ranks,
            "edge": pa.nulls(len(batch), pa.binary()),
        }
    if last_block is not None:
        yield [{"rank": last_rank, "edge": last_block}]


def _assign_block_ids(blocks: DataFrame, next_id: int) -> tuple[DataFrame, int]:
    """Assign block IDs (column ``name``) by dense rank starting at ``next_id``. Also return the next unused ID."""
    # Sort by digest first so that the range partitioner samples short keys. Including the row in the
    # partition key avoids skew: a block shared by a third of the texts is spread over many partitions.
    sorted_blocks = (
        blocks.selectExpr("*", f"{digest('block')} AS lead")
        .repartitionByRange("lead", "row_key.doc_id", "position")
        .sortWithinPartitions("lead", "block")
    )
    ranked = map_batches(
        sorted_blocks.drop("lead"), _rank_sorted_partition, _RANKED_SCHEMA
    )
    ranked = ranked.selectExpr(
        "*", "spark_partition_id() AS part", "monotonically_increasing_id() AS serial"
    )
    ranked = materialize(ranked, "block-names")
    partition_stats = (
        ranked.filter("edge IS NOT NULL")
        .selectExpr("part", "rank", "min(part) OVER (PARTITION BY edge) < part AS seen")
        .groupBy("part")
        .agg(
            *sql.to_aliased_columns(
                distinct_blocks="max(rank) + 1", continues="bool_or(seen)"
            )
        )
        .collect()
    )
    offsets = [0] * (max((row.part for row in partition_stats), default=0) + 1)
    for partition_id, distinct_blocks, overlaps_previous in sorted(partition_stats):
        offsets[partition_id] = next_id - overlaps_previous
        next_id = offsets[partition_id] + distinct_blocks
    id_expr = f"rank + {sql.constant(offsets, 'array<bigint>')}[part] AS name"
    return (
        ranked.filter("edge IS NULL").selectExpr(
            *_PASSTHROUGH_COLUMNS, "serial", id_expr
        ),
        next_id,
    )


def _mark_duplicates(docs: DataFrame, block_bytes: int) -> DataFrame:
    block_ids, next_id = _assign_block_ids(_blocks(docs, block_bytes), 0)
    doc_rows = block_ids.filter("position = 0")
    max_blocks = doc_rows.selectExpr("coalesce(max(width), 1)").first()[0]
    roots = []
    for _ in range((max_blocks - 1).bit_length()):
        block_ids, next_id = _assign_block_ids(
            _pair_adjacent_blocks(block_ids.filter("width > 1")), next_id
        )
        roots.append(block_ids.filter("width = 1").select("row_key", "name"))
    if roots:
        multi_block_rows = look_up(
            doc_rows.filter("width > 1").drop("name"), union_all(roots), ["row_key"]
        )
        doc_rows = doc_rows.filter("width = 1").unionByName(multi_block_rows)
    return mark_survivors(
        doc_rows.select("row_key", "serial", "sha256", "name"), "name"
    )


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept, text_sha256 and identity for each (doc_id, text) row.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as empty.
    Two texts share an ``identity`` if and only if they are equal. Exactly one row per group is kept, even
    if entire rows are duplicated: the one with the smallest doc_id, nulls last. Texts may be of any length,
    other columns are ignored, and empty input produces empty output.
    """
    return _mark_duplicates(docs, block_bytes).selectExpr(
        "row_key.doc_id",
        "keep_id",
        "group_size",
        "kept",
        "lower(hex(sha256)) AS text_sha256",
        "name AS identity",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all columns unchanged."""
    return filter_kept_rows(docs, _mark_duplicates(docs, block_bytes))
