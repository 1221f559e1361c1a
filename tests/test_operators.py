"""Tests that the skew-safe operators match naive single-task implementations."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from crawlweave.operators import dedup, graph, ordering
from crawlweave.operators.joins import skew_join
from tests.support import assert_same_rows, frame, collect_rows, session_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def skewed() -> dict[str, list[dict]]:
    """Return rows grouped by ``name`` and sorted by ``place``, with most rows under one hot key."""
    rng = random.Random(3)
    groups = defaultdict(list)
    for position in sorted(rng.sample(range(-500, 500), 400)):
        name = rng.choice(["hot"] * 60 + list("abcdefghijklmnopqrstuvwxyz"))
        groups[name].append(
            {
                "name": name,
                "place": position,
                "weight": rng.choice([0, 1, 1, -7, rng.randrange(10**6)]),
            }
        )
    return groups


def _flatten_groups(groups: dict[str, list[dict]]) -> list[dict]:
    return [row for rows in groups.values() for row in rows]


def test_running_totals_span_buckets(spark, skewed):
    expected = [
        row | {"total": total}
        for rows in skewed.values()
        for row, total in zip(rows, accumulate(row["weight"] for row in rows))
    ]
    assert_same_rows(
        ordering.with_running_total(
            frame(spark, _flatten_groups(skewed)),
            "total",
            ["name"],
            "place",
            "place div 25",
            "weight",
        ),
        expected,
    )


def test_range_partitioning_splits_hot_key(spark, skewed):
    with session_settings(spark, NO_COALESCE_CONF):
        partitioned_df = ordering.with_range_id(
            frame(spark, _flatten_groups(skewed)), "name", desc("place")
        )
    numbered_df = ordering.with_running_total(
        partitioned_df, "number", ["name"], "place DESC", ordering.RANGE_COLUMN
    )
    assert (
        max(
            Counter(
                row[ordering.RANGE_COLUMN] for row in collect_rows(partitioned_df)
            ).values()
        )
        < len(skewed["hot"]) / 3
    )
    expected = [
        row | {"number": len(rows) - index}
        for rows in skewed.values()
        for index, row in enumerate(rows)
    ]
    assert_same_rows(numbered_df.drop(ordering.RANGE_COLUMN), expected)


def test_row_numbers_span_partitions(spark, skewed):
    with session_settings(spark, NO_COALESCE_CONF):
        actual_df = ordering.with_row_number(
            frame(spark, _flatten_groups(skewed)), "number", desc("weight"), "place"
        )
    sorted_rows = sorted(
        _flatten_groups(skewed), key=lambda row: (-row["weight"], row["place"])
    )
    assert_same_rows(
        actual_df,
        [
            row | {"number": row_number}
            for row_number, row in enumerate(sorted_rows, start=1)
        ],
    )


def test_previous_row_lookup_spans_buckets(spark, skewed):
    expected = [
        row | {"previous": previous_row and {"place": previous_row["place"]}}
        for rows in skewed.values()
        for previous_row, row in zip([None, *rows], rows)
    ]
    assert_same_rows(
        ordering.with_previous_row(
            frame(spark, _flatten_groups(skewed)),
            ["place"],
            ["name"],
            "place",
            "place div 12",
        ),
        expected,
    )


def test_medians_are_exact(spark, skewed):
    input_df = frame(
        spark, [row | {"size": len(rows)} for rows in skewed.values() for row in rows]
    )
    expected = [
        {
            "name": name,
            "size": len(rows),
            "middle": float(statistics.median(row["weight"] for row in rows)),
        }
        for name, rows in skewed.items()
    ]
    assert_same_rows(
        ordering.compute_medians(
            input_df, "middle", ["name", "size"], "weight", "size"
        ),
        expected,
    )


@pytest.mark.parametrize("max_listed", [2, 100])
def test_skew_join_distributes_hot_key_across_tasks(spark, max_listed):
    skewed_df = frame(
        spark,
        [{"path": "hot" if i < 600 else f"p{i}", "number": i} for i in range(603)],
    )
    content_df = frame(
        spark,
        [
            {"path": path, "content": path * 2}
            for path in ("hot", "p600", "p601", "unused")
        ],
    )
    joined_df = skew_join(skewed_df, content_df, "path", max_listed=max_listed)
    joined_rows = collect_rows(joined_df.withColumn("task", spark_partition_id()))
    assert sorted(row["number"] for row in joined_rows) == list(range(602))
    assert all(row["content"] == row["path"] * 2 for row in joined_rows)
    assert max(Counter(row["task"] for row in joined_rows).values()) < 300


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = random.Random(5).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 1200)),
        (2000, 2001),
        (2001, 2000),
        (3000, 3000),
    ]
    nodes_by_component = defaultdict(set)
    for row in collect_rows(
        graph.connected_components(
            frame(spark, [{"source": a, "target": b} for a, b in edges])
        )
    ):
        nodes_by_component[row["component"]].add(row["node"])
    assert sorted(nodes_by_component.values(), key=min) == [
        set(chain),
        {1500, *range(1000, 1200)},
        {2000, 2001},
    ]


def test_page_rank_converges_on_graph_with_cycle(spark):
    edges = {"tail": "a", "a": "b", "b": "a"}
    nodes_df = frame(spark, [{"node": node, "out_degree": 1} for node in edges])
    edges_df = frame(
        spark,
        [{"source": source, "target": target} for source, target in edges.items()],
    )
    ranks = {
        row["node"]: row["rank"]
        for row in collect_rows(graph.page_rank(nodes_df, edges_df, damping=0.5))
    }
    assert ranks == pytest.approx({"tail": 3 / 18, "a": 8 / 18, "b": 7 / 18}, rel=5e-4)


@pytest.mark.parametrize(
    ("within_batch", "expected"), [(False, [1, 2, 4, 5, 6]), (True, [1, 4, 5, 6])]
)
def test_filter_new_posts_drops_stored_posts_and_optionally_batch_duplicates(
    spark, within_batch, expected
):
    posts = [
        ("a", "tiktok", "stored"),
        ("a", "tiktok", "new"),
        ("b", "tiktok", "new"),
        ("a", "tiktok", None),
    ]
    posts += [
        ("c", "youtube", "stored"),
        ("no ids", "tiktok", None),
        ("no ids", "tiktok", None),
    ]
    candidates_df = frame(
        spark,
        [
            dict(zip(("crawl_id", "platform", "post_id"), post), row_id=row_id)
            for row_id, post in enumerate(posts)
        ],
    )
    flagged_df = dedup.mark_stored(
        candidates_df, frame(spark, [{"platform": "tiktok", "post_id": "stored"}] * 2)
    )
    assert (
        sorted(
            row["row_id"]
            for row in collect_rows(dedup.filter_new_posts(flagged_df, within_batch))
        )
        == expected
    )
