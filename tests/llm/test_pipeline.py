"""Test that each pipeline stage removes exactly the expected rows from the previous stage's output."""

from pathlib import Path

import pytest

import corpus_pipeline
from crawlweave.session import materialize
from tests.llm.corpus import sort_rows, generate_text, table, collect_sorted_tuples

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_TEXT = generate_text("benchmark item", 12)

CLEAN_DOCS = [
    *((doc_id, generate_text(doc_id, 60)) for doc_id in range(20)),
    (None, generate_text("no id", 40)),
]
CLEAN_DOCS.append((20, generate_text("long", 40_000)))
REMOVED_BY_STAGE = {
    "language_id": [(30, None), (31, ""), (32, "12345 !!!"), (None, None)],
    "exact_dedup": [
        (40, generate_text(1, 60).replace(" ", "\n")),
        (2, generate_text(2, 60)),
        (None, generate_text(3, 60)),
    ],
    "near_dedup": [
        (50, f"{generate_text(4, 60)} kobami"),
        (51, generate_text(4, 60).upper()),
    ],
    "decontamination": [
        (60, f"{generate_text(60, 30)} {BENCHMARK_TEXT}, {generate_text(61, 30)}"),
        (5, BENCHMARK_TEXT),
    ],
}


def write_input(spark, folder: str, rows: list[tuple]) -> None:
    labelled_rows = [
        (doc_id, text, None if index % 5 == 0 else "aa", None, None)
        for index, (doc_id, text) in enumerate(rows)
    ]
    table(spark, labelled_rows, DOCUMENT_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    table(
        spark, [(1, BENCHMARK_TEXT), (None, None)], "item_id bigint, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    write_input(spark, folder, sum(REMOVED_BY_STAGE.values(), CLEAN_DOCS))
    return folder


def test_each_stage_removes_only_expected_rows(spark, folder):
    docs = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    pending_removals = dict(REMOVED_BY_STAGE)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name)
        del pending_removals[name]
        assert docs.dtypes == input_df.dtypes
        assert collect_sorted_tuples(docs, "doc_id", "text") == sort_rows(
            sum(pending_removals.values(), CLEAN_DOCS)
        ), name


def test_pipeline_packs_exactly_the_clean_documents(spark, folder):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    first_pieces_df = corpus_pipeline.run(spark, folder, languages=["aa"]).filter(
        "start = 0"
    )
    assert collect_sorted_tuples(first_pieces_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id, _ in CLEAN_DOCS
    )
    retained_checkpoints = {
        path.name.partition("-")[0]
        for path in set(checkpoint_dir.iterdir()) - paths_before
    }
    assert retained_checkpoints & set(REMOVED_BY_STAGE) == {"decontamination"}


def test_empty_input_produces_empty_output(spark, out_dir):
    write_input(spark, out_dir, [])
    assert corpus_pipeline.run(spark, out_dir).isEmpty()
