"""Near-duplicate detection for embeddings using an exact range join.

Identical vectors are deduplicated first. Pivots then partition the rest into cells, vectors near a boundary are
replicated to the neighboring cell (see ``pivot_cells``), and each cell is self-joined. Large cells are split into a
grid of bounded-size blocks. Each block emits a link count and a representative (``leader``) per vector, so the pairs
in a large cluster are never materialized.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from crawlweave.functions import sql
from crawlweave.llm.arrays import lengths_to_offsets, owners
from crawlweave.llm.pivot_cells import (
    Block,
    to_scaled_matrix,
    l2_normalize,
    link_block,
    assign_to_cells,
)
from crawlweave.llm.rows import broadcast_if_small, digest
from crawlweave.llm.tasks import Batches, Columns, map_batches, get_shuffle_partitions
from crawlweave.operators.graph import connected_components
from crawlweave.operators.joins import look_up
from crawlweave.session import materialize, staged

_ROW_BATCH_SIZE = 512

_IS_COMPARABLE = """label IS NOT NULL AND exists(embedding, part -> part <> 0)
    AND forall(embedding, part -> coalesce(abs(part) < double('infinity'), false))"""

# Vectors are compared only within a space (same label and dimension). The vector key is a hash of the
# label and embedding, or null if the vector is not comparable.
_VECTOR_SPACE_KEY = "to_json(struct(label, size(embedding)))"
_VECTOR_KEY = (
    f"if({_IS_COMPARABLE}, {digest('to_json(struct(label, embedding))')}, NULL)"
)

_CELL_COLUMNS = ["space", "cell"]
_BLOCK_COLUMNS = [*_CELL_COLUMNS, "row", "column"]


@dataclass(frozen=True)
class RangeJoinConfig:
    """Range join settings. Vectors are linked if their cosine similarity is at least ``threshold``.

    The other settings affect only performance, never the result. One in ``cell_rows`` vectors is sampled as a
    pivot, up to ``max_pivots``, which bounds driver memory and broadcast size. A task compares at most about
    ``block_rows`` by ``block_rows`` vectors.
    """

    threshold: float = 0.98
    cell_rows: int = 1024
    max_pivots: int = 8192
    block_rows: int = 4096


def _sample_pivots(rows: DataFrame, config: RangeJoinConfig) -> dict[str, np.ndarray]:
    """Sample the pivots of each space by content hash, so that duplicates are sampled together.

    A space too small to get any pivots is treated as a single cell.
    """
    sampled_df = rows.filter(
        f"pmod(xxhash64(label, embedding), {config.cell_rows:d}) = 0 AND {_IS_COMPARABLE}"
    )
    distinct_df = sampled_df.selectExpr(
        f"{_VECTOR_SPACE_KEY} AS space", "embedding"
    ).distinct()
    table = (
        distinct_df.orderBy(xxhash64("space", "embedding"))
        .limit(config.max_pivots)
        .toArrow()
    )
    indices_by_space = defaultdict(list)
    for index, space in enumerate(table["space"].to_pylist()):
        indices_by_space[space].append(index)
    vectors = table["embedding"].combine_chunks()
    return {
        space: l2_normalize(to_scaled_matrix(vectors.take(indices)))
        for space, indices in indices_by_space.items()
    }


def _assign_cells(
    points_df: DataFrame,
    pivots_by_space: dict[str, np.ndarray],
    config: RangeJoinConfig,
) -> DataFrame:
    """Add each point's primary cell (``home``) and all the ``cells`` it is assigned to."""
    pivots_broadcast = points_df.sparkSession.sparkContext.broadcast(pivots_by_space)

    def add_cell_columns(
        rows: pa.RecordBatch, home_cells: np.ndarray, cell_mask: np.ndarray
    ) -> Columns:
        cells = pa.ListArray.from_arrays(
            lengths_to_offsets(cell_mask.sum(axis=1)).astype(np.int32),
            np.nonzero(cell_mask)[1],
        )
        return dict(zip(rows.schema.names, rows.columns), home=home_cells, cells=cells)

    def assign_batches(batches: Batches) -> Iterator[Columns]:
        spaces_with_pivots = pa.array(pivots_broadcast.value, pa.string())
        for batch in batches:
            has_pivots = pc.is_in(batch["space"], spaces_with_pivots)
            single_cell_rows = batch.filter(pc.invert(has_pivots))
            yield add_cell_columns(
                single_cell_rows,
                np.zeros(len(single_cell_rows), np.int64),
                np.ones((len(single_cell_rows), 1), bool),
            )
            for space in pc.unique(batch["space"].filter(has_pivots)):
                space_rows = batch.filter(pc.equal(batch["space"], space))
                pivots = pivots_broadcast.value[space.as_py()]
                for start in range(0, len(space_rows), _ROW_BATCH_SIZE):
                    rows = space_rows.slice(start, _ROW_BATCH_SIZE)
                    yield add_cell_columns(
                        rows,
                        *assign_to_cells(
                            l2_normalize(to_scaled_matrix(rows["embedding"])),
                            pivots,
                            config.threshold,
                        ),
                    )

    input_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in points_df.dtypes
    )
    return map_batches(
        points_df, assign_batches, f"{input_schema}, home bigint, cells array<bigint>"
    )


def _assign_blocks(points_df: DataFrame, config: RangeJoinConfig) -> DataFrame:
    """Replicate each vector to its blocks.

    The rows of a cell's grid hold the vectors whose home is that cell, and the columns hold all its members.
    """
    members_df = points_df.selectExpr("*", "explode(cells) AS cell")
    grids_df = members_df.groupBy(*_CELL_COLUMNS).agg(
        *sql.to_aliased_columns(
            height=f"ceil(count_if(home = cell) / {config.block_rows:d})",
            width=f"ceil(count(*) / {config.block_rows:d})",
        )
    )
    # Materialize and size the grids first, so they can be broadcast instead of shuffling every replica of every vector.
    grids_df = broadcast_if_small(
        materialize(grids_df.filter("height > 0"), "grids"), "96 + octet_length(space)"
    )
    column_blocks = "transform(sequence(0L, height - 1), step -> named_struct('row', step, 'column', own_column))"
    row_blocks = "transform(sequence(0L, width - 1), step -> named_struct('row', own_row, 'column', step))"
    return (
        members_df.join(grids_df, _CELL_COLUMNS)
        .selectExpr(
            "*",
            "pmod(xxhash64(key, 1), height) AS own_row",
            "pmod(xxhash64(key, 2), width) AS own_column",
        )
        .selectExpr(
            "*",
            f"inline(if(home = cell, array_union({column_blocks}, {row_blocks}), {column_blocks}))",
        )
        .select(
            *_BLOCK_COLUMNS,
            "key",
            "copies",
            "embedding",
            "home",
            *sql.to_aliased_columns(
                earlier="filter(cells, other -> home = cell AND other < cell)",
                is_left="home = cell AND row = own_row",
                is_right="column = own_column",
            ),
        )
    )


def _links(blocks: DataFrame, threshold: float) -> DataFrame:
    """Return the link count and representative (``leader``) of each vector, for each block in which it has links."""

    def compare_block(members: pa.Table) -> pa.Table:
        (rows,) = members.sort_by("key").combine_chunks().to_batches()
        cell = rows["cell"][0].as_py()
        home_cells = rows["home"].to_numpy()
        earlier_cell_mask = np.zeros((len(rows), max(cell, home_cells.max()) + 1), bool)
        earlier_cell_mask[
            owners(rows["earlier"].value_lengths().to_numpy()),
            rows["earlier"].flatten().to_numpy(),
        ] = True
        left_idx, right_idx = (
            np.flatnonzero(rows[side]) for side in ("is_left", "is_right")
        )
        block = Block(
            to_scaled_matrix(rows["embedding"]),
            cell,
            home_cells,
            earlier_cell_mask,
            left_idx,
            right_idx,
        )
        link_counts, leader_idx = link_block(
            block, rows["copies"].to_numpy(), threshold
        )
        return pa.table(
            {
                "key": rows["key"],
                "links": link_counts,
                "leader": rows["key"].take(leader_idx),
            }
        ).filter(link_counts > 0)

    # Blocks are CPU-heavy for their size, so set the partition count explicitly to prevent AQE from coalescing them.
    partitioned_df = blocks.repartition(
        get_shuffle_partitions(blocks.sparkSession), *_BLOCK_COLUMNS
    )
    return partitioned_df.groupBy(*_BLOCK_COLUMNS).applyInArrow(
        compare_block, "key binary, links bigint, leader binary"
    )


def find_near_duplicate_vectors(
    vectors: DataFrame, config: RangeJoinConfig = RangeJoinConfig()
) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for each (vec_id, embedding, label) row.

    Rows are linked if they have the same label and dimension and their double-precision cosine similarity is at
    least the threshold. ``n_links`` counts the other directly linked rows, ``component_id`` is the smallest vec_id
    in the connected component, and a row is ``kept`` if that is its own vec_id. No link is missed, regardless of
    how many a vector has.

    A row has no links if its label or vector is null, or if the vector is empty, all zeros, or has a null or
    non-finite element. Duplicate rows link to each other, and every row whose vec_id equals its component_id is
    kept. The component_id is null only if every vec_id in the component is null. Other columns are ignored, and
    empty input produces an empty result.
    """
    keyed_df = vectors.select("vec_id", "embedding", "label").select(
        "*", sql.evaluate_once("key", _VECTOR_KEY)
    )
    aggregations = sql.to_aliased_columns(
        space=f"first({_VECTOR_SPACE_KEY})",
        embedding="first(embedding)",
        copies="count(*)",
        low="min(vec_id)",
    )
    distinct_df = keyed_df.filter("key IS NOT NULL").groupBy("key").agg(*aggregations)
    with (
        staged(
            _assign_cells(distinct_df, _sample_pivots(vectors, config), config), "cells"
        ) as points_df,
        staged(
            _links(_assign_blocks(points_df, config), config.threshold), "links"
        ) as links_df,
    ):
        components_df = connected_components(
            links_df.selectExpr("key AS source", "leader AS target")
        )
        link_counts_df = links_df.groupBy("key").agg(
            *sql.to_aliased_columns(links="sum(links)")
        )
        duplicates_df = (
            points_df.join(
                components_df.withColumnRenamed("node", "key"), "key", "left"
            )
            .join(link_counts_df, "key", "left")
            .selectExpr(
                "key",
                "low",
                "coalesce(component, key) AS component",
                "nvl(links, 0) + copies - 1 AS n_links",
            )
            .filter("n_links > 0")
        )
        component_ids_df = duplicates_df.groupBy("component").agg(
            *sql.to_aliased_columns(lowest="min(low)")
        )
        linked_df = materialize(
            look_up(duplicates_df, component_ids_df, ["component"]).select(
                "key", "n_links", "lowest"
            ),
            "linked",
        )
    return keyed_df.join(linked_df, "key", "left").selectExpr(
        "bigint(vec_id) AS vec_id",
        "coalesce(n_links, 0) AS n_links",
        "bigint(coalesce(lowest, vec_id)) AS component_id",
        "vec_id <=> coalesce(lowest, vec_id) AS kept",
    )
