"""Tests for the embedding range join against a brute-force all-pairs comparison."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crawlweave.llm import embedding_dedup, queries
from crawlweave.llm.embedding_dedup import RangeJoinConfig, find_near_duplicate_vectors
from crawlweave.llm.pivot_cells import l2_normalize, assign_to_cells
from tests.llm.corpus import (
    MULTI_PARTITION_CONF,
    sort_rows,
    min_doc_id,
    table,
    collect_sorted_tuples,
)
from tests.support import assert_same_rows, read_rows, sample_dir, session_settings

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"

EDGE_CASE_VECTORS = [
    (9000, None, 1),
    (9001, [], 1),
    *((9002 + copy, [0.0, -0.0, 0.0], 1) for copy in range(2)),
    *((9004 + copy, [1.0, None, 0.0], 1) for copy in range(2)),
    *((9006 + copy, [1.0, math.nan, 0.0], 1) for copy in range(2)),
    *((9008 + copy, [1.0, -math.inf, 0.0], 1) for copy in range(2)),
    *((9010 + copy, [1.0, 2.0, 3.0], None) for copy in range(2)),
    *[(9012, [1.0, 2.0, 3.0], 7)] * 2,
    (None, [2.0, 4.0, 6.0], 7),
    (None, [5.0, -4.0, 0.0], 7),
    (9012, [-1.0, 0.0, 0.0], 7),
    (9013, [1e300, 2e300, 3e300], 7),
    (-(2**63), [1e-310, 2e-310, 3e-310], 7),
    (9014, [1.0, 2.0, 3.0, 0.0], 7),
    (9015, [1.0, 2.0, 3.0], 8),
]


def _brute_force_duplicates(rows: list[tuple], threshold: float) -> list[tuple]:
    unit_vectors = {}
    for index, (_, vector, label) in enumerate(rows):
        if (
            label is not None
            and vector
            and all(value is not None and math.isfinite(value) for value in vector)
        ):
            if norm := math.hypot(*vector):
                unit_vectors[index] = (label, len(vector)), np.array(vector) / norm
    neighbours = {index: set() for index in range(len(rows))}
    for i, (left_space, left_vector) in unit_vectors.items():
        for j, (right_space, right_vector) in unit_vectors.items():
            if (
                i != j
                and left_space == right_space
                and left_vector @ right_vector >= threshold
            ):
                neighbours[i].add(j)
    expected = []
    for index, (vec_id, *_) in enumerate(rows):
        visited, frontier = set(), {index}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - visited
        component_id = min_doc_id(rows[node][0] for node in visited)
        expected.append(
            (vec_id, len(neighbours[index]), component_id, vec_id == component_id)
        )
    return sort_rows(expected)


def _generate_clustered_vectors() -> list[tuple]:
    """Generate chains that span many cells, a partially linked dense cluster, and many exact duplicates."""
    rng = np.random.default_rng(3)
    scattered = [(vector, i % 2) for i, vector in enumerate(rng.normal(size=(500, 3)))]
    cluster = [(vector, 1) for vector in 1 + 0.14 * rng.normal(size=(300, 16))]
    vectors = scattered + cluster + cluster[:1] * 100
    ids = rng.permutation(len(vectors)).tolist()
    return [
        (vec_id, vector.tolist(), label)
        for vec_id, (vector, label) in zip(ids, vectors)
    ]


@pytest.mark.parametrize(
    "join",
    [
        RangeJoinConfig(),
        RangeJoinConfig(cell_rows=12, block_rows=60),
        RangeJoinConfig(0.995, 2, max_pivots=9, block_rows=25),
    ],
)
def test_matches_brute_force_for_any_cell_and_block_size(spark, join):
    rows = _generate_clustered_vectors() + EDGE_CASE_VECTORS
    with session_settings(spark, MULTI_PARTITION_CONF):
        assert collect_sorted_tuples(
            find_near_duplicate_vectors(table(spark, rows, VECTOR_SCHEMA), join)
        ) == _brute_force_duplicates(rows, join.threshold)


def test_dense_cluster_is_compared_in_bounded_blocks(spark, monkeypatch):
    block_sizes = []
    original_links = embedding_dedup._links

    def record_block_sizes(blocks_df, threshold):
        block_sizes.extend(
            row["count"]
            for row in blocks_df.groupBy("space", "cell", "row", "column")
            .count()
            .collect()
        )
        return original_links(blocks_df, threshold)

    monkeypatch.setattr(embedding_dedup, "_links", record_block_sizes)
    cluster = 1 + 0.01 * np.random.default_rng(1).normal(size=(1000, 8))
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(cluster.tolist())]
    result_df = find_near_duplicate_vectors(
        table(spark, rows, VECTOR_SCHEMA), RangeJoinConfig(block_rows=100)
    )
    assert (
        set(collect_sorted_tuples(result_df, "n_links", "component_id")) == {(999, 0)}
        and max(block_sizes) < 260
    )


def test_pivot_sampling_skips_duplicate_and_invalid_vectors(spark):
    rows = [
        (vec_id, [1.0, float(vec_id % 4)], 0) for vec_id in range(400)
    ] + EDGE_CASE_VECTORS[:12]
    (pivots,) = embedding_dedup._sample_pivots(
        table(spark, rows, VECTOR_SCHEMA), RangeJoinConfig(cell_rows=1)
    ).values()
    assert sorted(pivots[:, 1] / pivots[:, 0]) == pytest.approx([0, 1, 2, 3])


def test_cosine_threshold_is_inclusive(spark):
    # The second vector has norm 50, so its cosine similarity with the first is 49 / 50.
    rows = [
        (1, [1.0, 0, 0, 0], 0),
        (2, [49.0, 9, 3, 3], 0),
        (3, [49.0, -9, -3, -3.0000000001], 0),
    ]
    assert collect_sorted_tuples(
        find_near_duplicate_vectors(table(spark, rows, VECTOR_SCHEMA)),
        "vec_id",
        "n_links",
    ) == [(1, 1), (2, 1), (3, 0)]


def test_vectors_are_replicated_only_to_nearby_cells():
    unit_vectors = l2_normalize(np.random.default_rng(2).normal(size=(2200, 4)))
    home_cells, cell_mask = assign_to_cells(
        unit_vectors[200:], unit_vectors[:200], 0.98
    )
    assert (
        cell_mask[np.arange(2000), home_cells].all()
        and cell_mask.sum(axis=1).mean() < 6
    )


def test_empty_input(spark):
    assert (
        collect_sorted_tuples(
            find_near_duplicate_vectors(table(spark, [], VECTOR_SCHEMA))
        )
        == []
    )


def test_query_matches_reference_sql(spark, tmp_path):
    rows = read_rows(sample_dir(), "embeddings")
    rng = np.random.default_rng(4)
    for i in range(300):
        original = rows[rng.integers(len(rows) - 40, len(rows))]
        perturbed = original["embedding"] + 0.024 * rng.normal(
            size=len(original["embedding"])
        )
        rows.append(original | {"vec_id": -1 - i, "embedding": perturbed.tolist()})
    embeddings = pa.Table.from_pylist(
        rows, pq.read_schema(sample_dir() / "embeddings.parquet")
    )
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    with duckdb.connect() as connection:
        connection.register("embeddings", embeddings)
        expected = pa.table(
            connection.sql(queries.SIMILAR_VECTORS_SQL).arrow()
        ).to_pylist()
    assert sum(not row["kept"] for row in expected) > 100
    assert_same_rows(queries.find_similar_vectors(spark, str(tmp_path)), expected)
