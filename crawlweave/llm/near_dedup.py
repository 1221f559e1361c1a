"""Near-duplicate detection using LSH banding of DartMinHash signatures, with every match verified on the full texts.

1. Identical texts collapse into one *node*. Nodes whose signatures match in a band share a *bucket*.
2. A bucket's *pivot* is its most connected node, and all buckets with the same pivot form a *star*.
3. Stars are split into blocks of bounded size. Each task compares one block plus its pivot and returns a
   spanning forest of the matches rather than all pairs. This fully resolves single-block stars and
   connects very large groups of near duplicates through their pivot.
4. In larger stars, shared shingle counts prune the nodes that cannot match another component. Remaining nodes
   outside the star's largest component are compared with all its blocks, so no match within a bucket is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crawlweave.functions import sql
from crawlweave.llm.dart_minhash import (
    compute_band_keys,
    build_shingle_sets,
    pairwise_weighted_jaccard,
)
from crawlweave.llm.rows import (
    ROW_KEY,
    ROW_KEY_TYPE,
    TEXT,
    broadcast_if_small,
    mark_survivors,
    filter_kept_rows,
)
from crawlweave.llm.tasks import Batches, Columns, map_batches, slice_batches
from crawlweave.operators.graph import connected_components
from crawlweave.operators.joins import look_up
from crawlweave.session import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, the false negative rate for a pair exactly at the threshold is 6 in 100,000.
    A block holds about ``block_texts`` texts or ``block_shingles`` shingles; these affect task size, not results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_length: int = 6
    block_texts: int = 256
    block_shingles: int = 500_000

    @property
    def load(self) -> str:
        """SQL expression for the fraction of a block that a node occupies, as a decimal so sums are order-independent."""
        return f"cast(least(1D, greatest(1D / {self.block_texts}, weight / {self.block_shingles})) AS decimal(7, 6))"


def _compute_sketches(docs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return row_key, serial, node, weight (shingle count) and LSH buckets for each row."""

    def sketch_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text", 256 << 10, 32):
            shingle_sets = build_shingle_sets(batch["text"], rule.shingle_words)
            band_keys = compute_band_keys(shingle_sets, rule.bands, rule.band_length)
            yield {
                "row_key": batch["row_key"],
                "weight": shingle_sets.totals().astype(np.int64),
                "buckets": list(band_keys),
            }

    keyed_docs = docs.selectExpr(f"{ROW_KEY} AS row_key", TEXT)
    sketches = map_batches(
        keyed_docs,
        sketch_batches,
        f"row_key {ROW_KEY_TYPE}, weight bigint, buckets array<bigint>",
    )
    numbered = sketches.selectExpr(
        "*", "row_key.text_key AS node", "monotonically_increasing_id() AS serial"
    )
    return materialize(numbered, "sketches")


def _build_candidate_stars(sketches: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return (pivot, node, weight) rows with each star's block count. A pivot is a member of its own star."""
    node_buckets = sketches.dropDuplicates(["node"]).selectExpr(
        "node", "weight", "explode(buckets) AS bucket"
    )
    shared_buckets = materialize(
        node_buckets.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    # An original collides with its near duplicates more often than they do with each other, so it makes a good pivot.
    connections_expr = "sum(count - 1) OVER (PARTITION BY node) AS connections"
    members = node_buckets.join(broadcast_if_small(shared_buckets, "48"), "bucket")
    members = materialize(
        members.selectExpr("bucket", "node", "weight", connections_expr),
        "bucket-members",
    )
    pivots = members.groupBy("bucket").agg(
        *sql.to_aliased_columns(pivot="max(struct(connections, node)).node")
    )
    stars = (
        look_up(members, pivots, ["bucket"])
        .select("pivot", "node", "weight")
        .distinct()
    )
    block_counts = stars.groupBy("pivot").agg(
        *sql.to_aliased_columns(blocks=f"bigint(ceil(sum({rule.load})))")
    )
    return materialize(look_up(stars, block_counts, ["pivot"]), "stars")


def _get_candidate_texts(docs: DataFrame, stars: DataFrame) -> DataFrame:
    nodes = broadcast_if_small(stars.select("node"))
    candidates = docs.selectExpr(f"{ROW_KEY}.text_key AS node", "text").join(
        nodes, "node", "left_semi"
    )
    return materialize(
        candidates.dropDuplicates(["node"]).selectExpr("node", TEXT), "candidate-texts"
    )


def _roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each row's connected component, given an adjacency matrix."""
    roots = np.arange(len(adjacency))
    while (
        (min_roots := np.where(adjacency, roots, len(roots)).min(axis=1)) != roots
    ).any():
        roots = min_roots[min_roots]
    return roots


def _links(tiles: DataFrame, texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Compare the nodes within each (pivot, tile) and return an edge from each non-root node to its component's root."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        # Sort so that a retried task returns the same forest.
        tile = tile.sort_by("node")
        shingle_sets = build_shingle_sets(
            tile["text"].combine_chunks(), rule.shingle_words
        )
        roots = _roots(pairwise_weighted_jaccard(shingle_sets) >= rule.threshold)
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table(
            {
                "source": tile["node"].take(non_roots),
                "target": tile["node"].take(roots[non_roots]),
            }
        )

    tile_texts = tiles.select("pivot", "tile", "node").join(texts, "node")
    return tile_texts.groupBy("pivot", "tile").applyInArrow(
        build_spanning_forest, "source binary, target binary"
    )


def _replicate_rows(df: DataFrame, index_col: str, count_expr: str) -> DataFrame:
    """Replicate each row (at least one copy) with a 0-based index. Exploding in two steps keeps the arrays small."""
    chunks = df.selectExpr("*", f"{count_expr} - 1 AS last_copy").selectExpr(
        "*", "explode(sequence(0, last_copy, 65536))"
    )
    return chunks.selectExpr(
        *df.columns,
        f"explode(sequence(col, least(col + 65535, last_copy))) AS {index_col}",
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's node. A node without edges is its own component."""
    return df.join(components, "node", "left").selectExpr(
        *df.columns, "coalesce(component, node) AS component"
    )


def _filter_multi_component_stars(members: DataFrame) -> DataFrame:
    """Return the members of stars that span multiple components, with the star's minimum weight as ``lightest``."""
    star_stats = members.groupBy("pivot").agg(
        *sql.to_aliased_columns(
            mixed="min(component) <> max(component)", lightest="min(weight)"
        )
    )
    return look_up(
        members.drop("lightest"), star_stats.filter("mixed").drop("mixed"), ["pivot"]
    )


def _prune_by_overlap_bound(
    members: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return the members that could still match another component in their star.

    A node's overlap with another component is bounded by the number of shingles that are not exclusive to its
    own component. This prunes texts that only share a passage, no matter how many of them there are.
    """

    def extract_units(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text", 1 << 20):
            row_indices, units = build_shingle_sets(
                batch["text"], rule.shingle_words
            ).units()
            pairs = pa.table(
                {
                    "component": batch["component"].take(row_indices),
                    "unit": units.view(np.int64),
                }
            )
            distinct_pairs = pairs.group_by(
                pairs.column_names, use_threads=False
            ).aggregate([])
            yield {
                name: distinct_pairs[name].combine_chunks()
                for name in pairs.column_names
            }

    nodes = members.select("node", "component").distinct()
    component_units = map_batches(
        texts.join(nodes, "node"), extract_units, "component binary, unit bigint"
    ).distinct()
    # A component's shared count is its total number of units minus those that occur in no other component.
    counts = component_units.groupingSets(
        [["unit"], ["component"]], "unit", "component"
    )
    counts = counts.agg(
        *sql.to_aliased_columns(holder="min(component)", count="count(*)")
    ).filter("unit IS NULL OR count = 1")
    shared_counts = counts.groupBy("holder").agg(
        *sql.to_aliased_columns(shared="sum(if(unit IS NULL, count, -1))")
    )
    with_bounds = look_up(
        members, shared_counts.withColumnRenamed("holder", "component"), ["component"]
    )
    candidates = materialize(
        with_bounds.filter(f"shared / weight >= {sql.literal(rule.threshold)}"),
        "reachable",
    )
    max_overlap = "least(shared, weight)"
    max_similarity = f"{max_overlap} / (weight + greatest(lightest - {max_overlap}, 0))"
    return _filter_multi_component_stars(candidates).filter(
        f"{max_similarity} >= {sql.literal(rule.threshold)}"
    )


def _build_comparison_tiles(members: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Build two-block tiles that pair every member outside its star's largest component with every other member."""
    component_loads = members.groupBy("pivot", "component").agg(
        *sql.to_aliased_columns(load=f"sum({rule.load})")
    )
    star_stats = component_loads.groupBy("pivot").agg(
        *sql.to_aliased_columns(
            main="max(struct(load, component)).component",
            inner_blocks="bigint(ceil(max(load)))",
            outer_blocks="bigint(ceil(sum(load) - max(load)))",
        )
    )
    inner_block = "outer_blocks + pmod(xxhash64(node), inner_blocks)"
    outer_block = "pmod(xxhash64(node), outer_blocks)"
    block_expr = f"if(component = main, {inner_block}, {outer_block})"
    partner_count_expr = "outer_blocks + if(component = main, 0, inner_blocks)"
    return (
        _replicate_rows(
            look_up(members, star_stats.filter("outer_blocks > 0"), ["pivot"]),
            "partner",
            partner_count_expr,
        )
        .selectExpr("pivot", "node", f"{block_expr} AS block", "partner")
        .selectExpr(
            "pivot",
            "node",
            "shiftleft(least(block, partner), 32) + greatest(block, partner) AS tile",
        )
    )


def _find_components(
    stars: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return (node, component) for every node with at least one edge."""
    replicated = _replicate_rows(stars, "copy", "if(node = pivot, blocks, 1)")
    blocks = replicated.selectExpr(
        "pivot", "node", "if(node = pivot, copy, pmod(xxhash64(node), blocks)) AS tile"
    )
    components = connected_components(_links(blocks, texts, rule))
    multi_block_members = _with_component(
        stars.filter("blocks > 1 AND node <> pivot"), components
    )
    unresolved = materialize(
        _filter_multi_component_stars(multi_block_members), "unsettled"
    )
    if unresolved.isEmpty():
        return components
    tiles = materialize(
        _build_comparison_tiles(_prune_by_overlap_bound(unresolved, texts, rule), rule),
        "tiles",
    )
    if tiles.isEmpty():
        return components
    return connected_components(
        _links(tiles, texts, rule).union(components.select("node", "component"))
    )


def _mark_duplicates(docs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    sketches = _compute_sketches(docs, rule)
    stars = _build_candidate_stars(sketches, rule)
    components = _find_components(stars, _get_candidate_texts(docs, stars), rule)
    return mark_survivors(
        _with_component(sketches.select("row_key", "serial", "node"), components),
        "component",
    )


def find_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, class_id, class_size and kept for each (doc_id, text) row.

    Two texts match if the count-weighted Jaccard similarity of their word shingles is at least the threshold.
    A class is a connected component of matches. Its id is its smallest doc_id (nulls last), and only that row
    is kept, exactly once even if it is duplicated. Words are lowercased and split on ASCII whitespace.
    Texts without words, including null, form a single class. Texts are compared in full regardless of
    length, other columns are ignored, and empty input yields empty output.
    """
    return _mark_duplicates(docs, rule).selectExpr(
        "row_key.doc_id", "keep_id AS class_id", "group_size AS class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all columns unchanged."""
    return filter_kept_rows(docs, _mark_duplicates(docs, rule))
