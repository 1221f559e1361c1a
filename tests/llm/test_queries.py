"""Test the queries on a full sample dataset against their reference SQL or known properties of the data."""

import html
import re

import duckdb
import pyarrow as pa
import pytest

from crawlweave.llm import queries
from tests.support import assert_same_rows, read_rows, sample_dir


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.find_exact_copies, queries.EXACT_COPIES_SQL),
        (queries.find_benchmark_passages, queries.BENCHMARK_PASSAGES_SQL),
    ],
    ids=["exact copies", "benchmark passages"],
)
def test_query_matches_reference_sql(spark, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(str(sample_dir() / f"{name}.parquet")).create_view(
                name
            )
        expected = pa.table(connection.sql(statement).arrow()).to_pylist()
    assert_same_rows(query(spark, str(sample_dir())), expected)


def test_language_prediction_is_accurate_on_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_rows(sample_dir("sf0.01"), "documents")
    }
    predictions = queries.predict_document_languages(
        spark, str(sample_dir("sf0.01"))
    ).collect()
    held_out_matches = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(labels)
        and 0.2 < len(held_out_matches) / len(predictions) < 0.3
    )
    assert sum(held_out_matches) > 0.95 * len(held_out_matches)


def test_extracted_page_text_matches_article_content(spark):
    expected = []
    for page in read_rows(sample_dir("sf0.01"), "pages"):
        blocks = re.split(
            "<[^>]*>",
            re.search("<article>(.*)</article>", page.pop("html"), re.DOTALL)[1],
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append(page | {"text": text, "n_chars": len(text)})
    assert_same_rows(
        queries.extract_page_texts(spark, str(sample_dir("sf0.01"))), expected
    )


@pytest.mark.parametrize(
    "query, source, key",
    [
        (queries.archive_pages, "pages", "page_id"),
        (queries.find_near_copies, "documents", "doc_id"),
        (queries.score_documents, "documents", "doc_id"),
        (queries.pack_training_sequences, "documents", "doc_id"),
        (queries.write_token_shards, "documents", "doc_id"),
    ],
)
def test_query_returns_every_source_key(spark, query, source, key):
    actual = query(spark, str(sample_dir())).collect()
    assert {row[key] for row in actual} == {
        row[key] for row in read_rows(sample_dir(), source)
    }
