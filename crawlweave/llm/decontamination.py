"""Detect benchmark contamination in training documents using a positional index, with no Python UDFs."""

from pyspark.sql import DataFrame

from crawlweave.functions import sql
from crawlweave.llm.phrase_index import PhraseIndex, extract_terms
from crawlweave.llm.rows import filter_kept_rows
from crawlweave.session import materialize, scratch_folder

WINDOW_WORDS = 10


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one (item, terms) row per sliding window. Short items yield one window, and items without words none."""
    window_starts = f"explode(sequence(1, greatest(size(terms) - {window_words - 1}, 1))) AS first_word"
    return (
        benchmark.selectExpr(
            "coalesce(string(item_id), '') AS item", f"{extract_terms('text')} AS terms"
        )
        .filter("size(terms) > 0")
        .selectExpr("*", window_starts)
        .selectExpr("item", f"slice(terms, first_word, {window_words}) AS terms")
    )


def find_overlaps(
    index: PhraseIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Compute ``benchmark_overlap`` on a prebuilt, reusable index, returning row_key instead of doc_id."""
    windows_df = _build_windows(benchmark, window_words)
    distinct_df = (
        windows_df.select("terms")
        .distinct()
        .selectExpr("monotonically_increasing_id() AS phrase", "terms")
    )
    phrases_df = materialize(distinct_df, "phrases")
    matches_df = index.search(phrases_df, slop)

    preceding_window = "PARTITION BY doc ORDER BY start, length ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    # Count only words not covered by an earlier match. With slop, a match may extend beyond the document bounds.
    new_word_count = (
        "greatest(0, least(start + length, n_words) - greatest(start, covered, 0))"
    )
    hit_counts_df = (
        matches_df.join(index.documents.drop("row_key"), "doc")
        .selectExpr("*", f"max(start + length) OVER ({preceding_window}) AS covered")
        .groupBy("doc")
        .agg(*sql.to_aliased_columns(n_hit=f"sum({new_word_count})"))
    )
    matched_items_df = (
        matches_df.select("doc", "phrase")
        .distinct()
        .join(windows_df.join(phrases_df, "terms").select("phrase", "item"), "phrase")
        .groupBy("doc")
        .agg(*sql.to_aliased_columns(items="sort_array(collect_set(item))"))
    )
    return index.documents.join(
        hit_counts_df.join(matched_items_df, "doc"), "doc", "left"
    ).selectExpr(
        "row_key",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "bigint(coalesce(array_size(items), 0)) AS n_items",
        "sha2(concat_ws(',', items), 256) AS items_sha256",
        "coalesce(n_hit, 0) > 0 AS contaminated",
    )


def _find_overlaps_with_temp_index(
    docs: DataFrame, benchmark: DataFrame, window_words: int, slop: int
) -> DataFrame:
    """Run ``find_overlaps`` on a temporary index that is deleted afterwards."""
    with scratch_folder(docs.sparkSession, "phrase-index") as index_dir:
        return materialize(
            find_overlaps(
                PhraseIndex.build(docs, index_dir), benchmark, window_words, slop
            ),
            "overlaps",
        )


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return doc_id, n_words, n_hit, n_items, items_sha256 and contaminated for each (doc_id, text) row.

    A window is ``window_words`` consecutive words of a benchmark row (item_id, text), or all of its words
    if it has fewer. A document word counts as a hit if it falls within any window match. ``slop`` also
    allows matches whose words are shifted by up to that many positions. ``items_sha256`` is the hash of
    the matched item ids, sorted as strings and joined by commas.

    Null text has no words. Duplicate documents are reported separately. Benchmark rows with the same item_id
    count as one item, and a null item_id is treated as the empty string. Texts may have any length and other
    columns are ignored. Empty ``docs`` produces an empty result, and an empty benchmark produces no hits.
    """
    overlaps_df = _find_overlaps_with_temp_index(docs, benchmark, window_words, slop)
    return overlaps_df.select("row_key.doc_id", *overlaps_df.columns[1:])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop the rows that ``benchmark_overlap`` flags as contaminated, leaving all columns unchanged."""
    overlaps_df = _find_overlaps_with_temp_index(docs, benchmark, window_words, slop)
    return filter_kept_rows(
        docs, overlaps_df.selectExpr("row_key", "NOT contaminated AS kept")
    )
