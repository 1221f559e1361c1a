"""Tests for block-based exact deduplication against a reference that groups by the full text."""

import hashlib
import re
from collections import defaultdict

from crawlweave.llm import rows as row_helpers
from crawlweave.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    MULTI_PARTITION_CONF,
    sort_rows,
    edge_case_documents,
    generate_text,
    min_doc_id,
    table,
    collect_sorted_tuples,
)
from tests.support import session_settings

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def brute_force_duplicates(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sort_rows(
        (
            doc_id,
            min_doc_id(ids),
            len(ids),
            index == ids.index(min_doc_id(ids)),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for index, doc_id in enumerate(ids)
    )


def test_handles_edge_cases_and_normalizes_whitespace(spark):
    long_text = generate_text("long", 40_000)
    variants = [
        "a b",
        "a  b",
        "a\t\r\nb",
        "a\vb",
        " a b",
        "a b\n",
        "a b ",
        "a\xa0b",
        "A b",
        "ab",
    ]
    rows = [
        *edge_case_documents(),
        *enumerate([*variants, long_text.replace(" ", " \n"), long_text[:-1] + "?"]),
    ]
    assert collect_sorted_tuples(
        find_exact_duplicates(table(spark, rows), block_bytes=65536), *COLUMNS
    ) == brute_force_duplicates(rows)


def test_handles_shared_blocks_and_skewed_block_spanning_range_partitions(spark):
    texts = ["ab" * count for count in range(12)] + [
        "ababcdcd",
        "cdcdabab",
        "ababcdcdabab",
        "abéabé",
        "abèabé",
    ]
    rows = list(enumerate(texts * 2 + ["abab" * 3] * 60))
    with session_settings(spark, MULTI_PARTITION_CONF):
        actual = find_exact_duplicates(table(spark, rows), block_bytes=4).collect()
    assert sort_rows(row[:5] for row in actual) == brute_force_duplicates(rows)
    identity_hash_pairs = {(row.identity, row.text_sha256) for row in actual}
    assert len(identity_hash_pairs) == len(dict(identity_hash_pairs)) == len(texts)


def test_drop_duplicates_keeps_one_full_row_per_text_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(row_helpers, "BROADCAST_BYTES", 0)
    docs_df = table(
        spark,
        [
            (3, "a b"),
            (2, "a  b"),
            (2, "a  b"),
            (None, "a b"),
            (5, "c"),
            (5, "d"),
            (None, None),
            (None, None),
        ],
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_exact_duplicates(docs_df)
        assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
            (2, "a  b"),
            (5, "c"),
            (5, "d"),
            (None, None),
        ]
    assert deduplicated_df.dtypes == docs_df.dtypes


def test_empty_input(spark):
    assert find_exact_duplicates(table(spark, [])).isEmpty()
