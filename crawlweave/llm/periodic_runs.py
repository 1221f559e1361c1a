"""Detect and collapse periodic runs in text: consecutive repetitions of a word, phrase or passage.

Each text is split into overlapping tiles for every octave of periods (see ``run_tiles``). The tiles are
rebalanced across the cluster and processed independently, so a long text is spread over many tasks. The
resulting fragments are then shuffled by document and period, and merged into runs. Words are compared
exactly, and there is no upper limit on the period.

Words are delimited by ASCII whitespace and indexed from 0. Null text is treated as empty. Rows with the
same doc_id and text share their runs; a null doc_id is treated like any other id. Columns other than
doc_id and text are ignored, and empty input produces an empty result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from crawlweave.functions import sql
from crawlweave.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from crawlweave.llm.rows import DOC_ID, ROW_KEY, ROW_KEY_TYPE, TEXT, broadcast_if_small
from crawlweave.llm.run_tiles import RunThresholds, build_tiles, find_fragments
from crawlweave.llm.tasks import Batches, Columns, iter_rows, map_batches, slice_batches
from crawlweave.session import materialize

_SLICE_BYTES = 1 << 19

_TILE_SCHEMA = f"row_key {ROW_KEY_TYPE}, octave bigint, start bigint, boundary bigint, words binary"
_FRAGMENT_SCHEMA = f"row_key {ROW_KEY_TYPE}, period bigint, start bigint, stop bigint"
_COLLAPSED_SCHEMA = "doc_id bigint, runs array<struct<start: bigint, period: bigint, length: bigint>>, text string"


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and each text's offset into it. A blank text yields one empty word."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    return word_lists.flatten(), lengths_to_offsets(
        word_lists.value_lengths().to_numpy()
    )


def _generate_tiles(batches: Batches, rule: RunThresholds) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        words, offsets = _split_words(batch["text"])
        word_ids = words.dictionary_encode().indices.to_numpy()
        for octave, text_indices, starts, boundaries, ends in build_tiles(
            word_ids, offsets, rule
        ):
            if len(text_indices):
                yield {
                    "row_key": batch["row_key"].take(text_indices),
                    "octave": np.full(len(text_indices), octave),
                    "start": starts - offsets[text_indices],
                    "boundary": boundaries - offsets[text_indices],
                    "words": to_binary_array(
                        word_ids[concat_ranges(starts, ends - starts)],
                        lengths_to_offsets(ends - starts),
                    ),
                }


def _find_tile_fragments(batches: Batches, rule: RunThresholds) -> Iterator[list[dict]]:
    for batch in batches:
        fragments = []
        for tile in iter_rows([batch]):
            word_ids, boundary = (
                np.frombuffer(tile["words"], np.int32).tolist(),
                tile["boundary"],
            )
            fragments += (
                {
                    "row_key": tile["row_key"],
                    "period": period,
                    "start": boundary - backward_len,
                    "stop": boundary + forward_len,
                }
                for period, backward_len, forward_len in find_fragments(
                    word_ids, boundary - tile["start"], tile["octave"], rule
                )
            )
        yield fragments


def _merge_fragments(fragments: DataFrame, rule: RunThresholds) -> DataFrame:
    """Merge overlapping or adjacent fragments per document and period, keeping those that meet the run thresholds."""
    window_spec = "PARTITION BY row_key, period ORDER BY start, stop"
    prev_max_stop = f"max(stop) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        fragments.distinct()
        .selectExpr("*", f"start > {prev_max_stop} AS after_gap")
        .selectExpr("*", f"count_if(after_gap) OVER ({window_spec}) AS run")
        .groupBy("row_key", "period", "run")
        .agg(
            *sql.to_aliased_columns(
                length="max(stop) + period - min(start)", start="min(start)"
            )
        )
        .filter(
            f"length >= greatest({rule.min_words:d}, {rule.min_repeats:d} * period)"
        )
        .select("row_key", "start", "length", "period")
    )


def _find_runs_by_row_key(docs: DataFrame, rule: RunThresholds) -> DataFrame:
    tiles = map_batches(
        docs.selectExpr(f"{ROW_KEY} AS row_key", TEXT),
        partial(_generate_tiles, rule=rule),
        _TILE_SCHEMA,
    )
    return _merge_fragments(
        map_batches(
            tiles.hint("rebalance"),
            partial(_find_tile_fragments, rule=rule),
            _FRAGMENT_SCHEMA,
        ),
        rule,
    )


def find_runs(docs: DataFrame, rule: RunThresholds = RunThresholds()) -> DataFrame:
    """Return one row per maximal run, with its doc_id, start, length and smallest period."""
    return _find_runs_by_row_key(docs, rule).select(
        "row_key.doc_id", "start", "length", "period"
    )


def _collapse_batches(batches: Batches) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        words, offsets = _split_words(batch["text"])
        start, period, length = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        start = start + np.repeat(
            offsets[:-1], batch["runs"].value_lengths().to_numpy()
        )
        repeat_starts, repeat_ends = (
            np.bincount(start + shift, minlength=len(words) + 1)
            for shift in (period, length)
        )
        keep_mask = np.cumsum(repeat_starts - repeat_ends)[:-1] == 0
        word_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask)[offsets].astype(np.int32),
            words.filter(keep_mask),
        )
        collapsed_texts = pc.binary_join(word_lists, pa.scalar(" ", words.type))
        yield {
            "doc_id": batch["doc_id"],
            "runs": batch["runs"],
            "text": collapsed_texts,
        }


def collapse_runs(docs: DataFrame, rule: RunThresholds = RunThresholds()) -> DataFrame:
    """Return each input row's doc_id, its ``runs`` sorted by start and period, and its ``text`` with repeats removed.

    A word is removed if it falls after the first period of any run. The remaining words are joined by single spaces.
    """
    agg_columns = sql.to_aliased_columns(
        runs="sort_array(collect_list(struct(start, period, length)))"
    )
    runs = materialize(
        _find_runs_by_row_key(docs, rule).groupBy("row_key").agg(*agg_columns), "runs"
    )
    texts = docs.selectExpr(f"{ROW_KEY} AS row_key", DOC_ID, TEXT)
    joined = texts.join(
        broadcast_if_small(runs, "96 + 40 * size(runs)"), "row_key", "left"
    )
    return map_batches(
        joined.selectExpr("doc_id", "coalesce(runs, array()) AS runs", "text"),
        _collapse_batches,
        _COLLAPSED_SCHEMA,
    )


def summarize_runs(collapsed: DataFrame) -> DataFrame:
    """Summarize each row of ``collapse_runs``: the run count, the most repeated run, and hashes of the runs and text.

    Ties on the number of repeats are broken by earliest start, then by shortest period.
    """
    most_repeated_expr = (
        "if(run.length * best.period > best.length * run.period, run, best)"
    )
    run_lines_expr = "transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, chr(10)))"
    return collapsed.selectExpr(
        "*",
        f"aggregate(runs, get(runs, 0), (best, run) -> {most_repeated_expr}) AS top",
    ).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "top.start",
        "top.length",
        "top.period",
        "1000 * top.length div top.period AS exponent_milli",
        f"sha2(array_join({run_lines_expr}, ''), 256) AS runs_sha256",
        "sha2(text, 256) AS collapsed_sha256",
    )
