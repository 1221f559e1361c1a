"""Test that results are unchanged when every Python task fails once after producing all its output."""

import pytest
from pyspark import TaskContext

from crawlweave.llm.chat import audit_conversations, format_conversations
from crawlweave.llm.exact_dedup import find_exact_duplicates
from crawlweave.llm.packing import pack_documents, explode_sequence_pieces
from crawlweave.llm.token_shards import TokenShards
from crawlweave.llm.warc import WebArchive
from crawlweave.session import materialize
from tests.llm.corpus import generate_text, table, collect_sorted_tuples


def _run_exact_dedup(docs, _folder):
    return find_exact_duplicates(docs).drop("identity")


def _run_packing(docs, _folder):
    return explode_sequence_pieces(pack_documents(docs, capacity=128))


def _run_chat_formatting(docs, _folder):
    turns = docs.selectExpr(
        "doc_id % 4 AS conv_id", "doc_id AS turn", "'assistant' AS role", "text"
    )
    return audit_conversations(format_conversations(turns, part_chars=500))


def _round_trip_shards(docs, folder):
    return (
        TokenShards(docs.sparkSession, folder).write(docs, shard_tokens=500).documents()
    )


def _round_trip_archive(docs, folder):
    pages = docs.selectExpr(
        "doc_id AS page_id", "'https://example.org/' AS url", "text AS html"
    )
    archive = WebArchive(docs.sparkSession, folder).write(
        pages, frame_bytes=1000, bundle_bytes=2000
    )
    return archive.records()


def fail_first_task_attempts(monkeypatch, dataframe_cls: type, marker_dir) -> None:
    """Patch ``mapInArrow`` so each task yields all its output, writes a marker file and fails; the retry succeeds."""
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def run_then_fail_once(batches):
            yield from func(batches)
            if (task := TaskContext.get()).attemptNumber() == 0:
                (marker_dir / f"lost-{task.taskAttemptId()}").touch()
                raise InterruptedError

        return original_map_in_arrow(df, run_then_fail_once, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)


@pytest.mark.parametrize(
    "job",
    [
        _run_exact_dedup,
        _run_packing,
        _run_chat_formatting,
        _round_trip_shards,
        _round_trip_archive,
    ],
)
def test_task_retries_do_not_drop_or_duplicate_rows(spark, tmp_path, monkeypatch, job):
    docs = materialize(
        table(
            spark, [(doc_id, generate_text(doc_id % 20, 30)) for doc_id in range(30)]
        ),
        "documents",
    )
    baseline = collect_sorted_tuples(job(docs, str(tmp_path / "undisturbed")))
    fail_first_task_attempts(monkeypatch, type(docs), tmp_path)
    assert collect_sorted_tuples(job(docs, str(tmp_path / "disturbed"))) == baseline
    assert baseline and list(tmp_path.glob("lost-*"))
