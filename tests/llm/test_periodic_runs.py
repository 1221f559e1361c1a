"""Test periodic run detection against a brute-force scan of every period."""

import hashlib
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from crawlweave.llm.periodic_runs import collapse_runs, summarize_runs, find_runs
from crawlweave.llm.run_tiles import RunThresholds, build_tiles, z_function
from tests.llm.corpus import (
    MULTI_PARTITION_CONF,
    sort_rows,
    edge_case_documents,
    generate_text,
    table,
    collect_sorted_tuples,
)
from tests.support import session_settings


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(
    words: list[str], rule: RunThresholds = RunThresholds()
) -> list[tuple[int, int, int]]:
    """Return (start, period, length) for every run by scanning each period for maximal repeating spans."""
    vocab, min_periods = {}, {}
    ids = np.array([vocab.setdefault(word, len(vocab)) for word in words])
    for period in range(1, len(words) // rule.min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(ids[period:] == ids[:-period], prepend=False, append=False)
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        for index in np.flatnonzero(
            lengths >= max(rule.min_words, rule.min_repeats * period)
        ):
            min_periods.setdefault((int(starts[index]), int(lengths[index])), period)
    return sorted(
        (start, period, length) for (start, length), period in min_periods.items()
    )


def reference_summary(doc_id: int | None, words: list[str]) -> tuple:
    runs = reference_runs(words)
    dropped_positions = {
        pos
        for start, period, length in runs
        for pos in range(start + period, start + length)
    }
    top_run = (None,) * 4
    if runs:
        start, period, length = max(runs, key=lambda run: Fraction(run[2], run[1]))
        top_run = start, length, period, 1000 * length // period
    runs_csv = "".join(f"{start},{length},{period}\n" for start, period, length in runs)
    collapsed = " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    return (
        doc_id,
        len(runs),
        *top_run,
        *(hashlib.sha256(text.encode()).hexdigest() for text in (runs_csv, collapsed)),
    )


def _generate_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    unit = _generate_nested_repeats(rng, depth - 1) + _generate_nested_repeats(
        rng, rng.randrange(depth)
    )
    return (unit * 7)[: rng.randint(len(unit), 6 * len(unit))]


def _generate_repetitive_texts() -> list[tuple[int, str]]:
    """Generate texts from a tiny vocabulary, with runs that nest, overlap and end at arbitrary positions."""
    rng = random.Random(5)
    texts = [
        _generate_nested_repeats(rng, rng.randint(1, 4))
        + _generate_nested_repeats(rng, 2)
        for _ in range(250)
    ]
    texts += [rng.choices("ab", k=length) for length in range(150)]
    return list(enumerate(map(" ".join, texts)))


def test_z_function_returns_common_prefix_lengths():
    rng = random.Random(1)
    for _ in range(200):
        words = rng.choices(range(2), k=rng.randint(1, 30))
        expected = [
            max(
                length
                for length in range(len(words) - pos + 1)
                if words[:length] == words[pos : pos + length]
            )
            for pos in range(len(words))
        ]
        assert z_function(words, len(words)) == expected


@pytest.mark.parametrize(
    "rule", [RunThresholds(), RunThresholds(2, 2), RunThresholds(21, 3)], ids=str
)
def test_finds_each_run_once_with_smallest_period(spark, rule):
    rows = _generate_repetitive_texts()
    expected = [
        (doc_id, *run)
        for doc_id, text in rows
        for run in reference_runs(text.split(), rule)
    ]
    assert len(expected) > 500
    assert collect_sorted_tuples(
        find_runs(table(spark, rows), rule), "doc_id", "start", "period", "length"
    ) == sort_rows(expected)


def test_handles_edge_case_rows_and_periods_at_power_of_two_boundaries(spark):
    rows = (
        edge_case_documents()
        + _generate_repetitive_texts()[:40]
        + [(None, "x " * 9)] * 2
        + [(905, "go " * 5000)]
    )
    for period in (1, 2, 3, 4, 7, 8, 63, 64, 65, 2047, 2048):
        unit = [f"w{i}" for i in range(period)]
        for missing_words in (0, 1):
            run_words = (unit * 6)[: max(6, 4 * period) - missing_words]
            rows.append(
                (
                    1000 + len(rows),
                    f"{generate_text(period, period % 13)} {' '.join(run_words)}\nend",
                )
            )
    with session_settings(spark, MULTI_PARTITION_CONF):
        actual = collect_sorted_tuples(
            summarize_runs(collapse_runs(table(spark, rows)))
        )
    assert actual == sort_rows(
        reference_summary(doc_id, split_words(text)) for doc_id, text in rows
    )


def test_collapse_keeps_first_period_and_splits_only_on_ascii_whitespace(spark):
    rows = [
        (1, " so\tha ha ha ha ha ha\x0bbuy now buy now buy now buy now buy\r\nit "),
        (2, "a\xa0" * 9 + "\x1c b"),
    ]
    assert collect_sorted_tuples(
        collapse_runs(table(spark, rows)), "doc_id", "text"
    ) == [(1, "so ha buy now it"), rows[1]]


def test_tiles_cover_under_one_percent_of_non_repetitive_text():
    word_ids = np.unique(generate_text("plain", 50_000).split(), return_inverse=True)[1]
    tiles = build_tiles(word_ids, np.array([0, len(word_ids)]), RunThresholds())
    assert sum((tile.ends - tile.starts).sum() for tile in tiles) < len(word_ids) // 100


def test_empty_table_has_no_runs(spark):
    assert collect_sorted_tuples(summarize_runs(collapse_runs(table(spark, [])))) == []
