"""Tests that sketches, PageRank and classifier predictions stay within their stated error bounds."""

import math
from collections import defaultdict
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crawlweave.operators import classifier
from crawlweave.operators.text_scores import score_sentiment
from crawlweave.plans import language, reports, tracking_reports, trends
from crawlweave.platforms import PLATFORMS
from crawlweave.sources.lexicon import read_lexicon
from crawlweave.sources.stored_posts import read_latest_posts
from tests import by_hand, odd_rows
from tests.support import (
    read_rows,
    collect_rows,
    sample_dir,
    write_tables,
    written_rows,
)

# Training needs more examples than the smallest sample dataset contains.
TRAINING_SAMPLE = "sf0.01"


def _read_latest_posts(data_dir) -> dict[tuple[str, str], dict]:
    posts = {}
    for platform in PLATFORMS:
        rows = read_rows(data_dir, platform.table)
        for row in sorted(
            rows,
            key=lambda row: (
                row["crawl_date"] is not None,
                row["crawl_date"],
                row["row_id"],
            ),
        ):
            posts[platform.name, row[platform.columns["post_id"]]] = row | {
                "text": row[platform.columns["post_text"]]
            }
    return posts


def _is_before_cutoff(post: dict) -> bool:
    return str(post["grouped_date"]) < "2025-06-16"


def _assert_same_prediction_per_text(
    predictions: dict, posts: dict, column: str
) -> None:
    labels_by_text = defaultdict(set)
    for key, row in predictions.items():
        labels_by_text[posts[key]["text"]].add(row[column])
    assert all(len(labels) == 1 for labels in labels_by_text.values())


def _index_by_post_key(df) -> dict[tuple[str, str], dict]:
    rows = collect_rows(df)
    rows_by_key = {(row["platform"], row["post_id"]): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, model):
    rows_by_group = defaultdict(list)
    for platform in PLATFORMS:
        for row in model.rows(platform.table):
            post_id, account = (
                row[platform.columns[name]] for name in ("post_id", "account_id")
            )
            for group in (
                ("competitor", row["competitor"]),
                ("platform", platform.name),
                ("all", "all"),
            ):
                rows_by_group[group].append(
                    (platform.name, post_id, account, row["hashtags"] or [])
                )
    estimates = {
        (row["summary_level"], row["summary_key"]): row
        for row in collect_rows(reports.approx_distinct_posts(spark, data_dir))
    }
    assert estimates.keys() == rows_by_group.keys()
    for group, rows in rows_by_group.items():
        exact = {
            "distinct_posts": {(platform, post_id) for platform, post_id, _, _ in rows},
            "distinct_accounts": {
                (platform, account)
                for platform, _, account, _ in rows
                if account is not None
            },
            "distinct_hashtags": {tag for *_, tags in rows for tag in tags if tag},
        }
        assert estimates[group]["row_count"] == len(rows)
        for name, values in exact.items():
            assert abs(estimates[group][name] - len(values)) <= (
                max(2, 0.05 * len(values)) if values else 0
            )


def test_approx_duration_percentiles_are_within_tolerance(spark, data_dir, model):
    durations = defaultdict(list)
    for row in model.rows("media_tracking"):
        start = row["processing_start_timestamp"]
        end = row["processing_end_timestamp"]
        if row["status"] == "completed" and start and end and start <= end:
            durations[row["platform"], row["media_type"]].append(
                (end - start).total_seconds()
            )
    estimates = {
        (row["platform"], row["media_type"]): row
        for row in collect_rows(
            tracking_reports.approx_duration_percentiles(spark, data_dir)
        )
    }
    assert estimates.keys() == durations.keys()
    for group, row in estimates.items():
        seconds = sorted(durations[group])
        assert (row["item_count"], row["max_seconds"]) == (len(seconds), seconds[-1])
        for percentile in (50, 95, 99):
            min_rank = max(math.floor((percentile - 0.5) / 100 * len(seconds)), 1)
            max_rank = min(
                math.ceil((percentile + 0.5) / 100 * len(seconds)) + 1, len(seconds)
            )
            assert (
                seconds[min_rank - 1]
                <= row[f"p{percentile}_seconds"]
                <= seconds[max_rank - 1]
            )


def test_influence_matches_exact_pagerank(spark, data_dir, model):
    edges = [
        ((row["user_username"] or "").lower(), (mention or "").lower())
        for row in model.rows("tiktok_posts")
        for mention in row["mentions"] or [None]
    ]
    names = sorted({name for edge in edges for name in edge if name})
    adjacency = np.zeros((len(names), len(names)))
    for source, target in set(edges):
        if source and target and source != target:
            adjacency[names.index(target), names.index(source)] = 1
    out_degrees = adjacency.sum(axis=0)
    transition_matrix = np.where(
        out_degrees > 0, adjacency / np.maximum(out_degrees, 1), 1 / len(names)
    )
    solution = np.linalg.solve(
        np.eye(len(names)) - 0.85 * transition_matrix,
        np.full(len(names), 0.15 / len(names)),
    )

    accounts = sorted(
        collect_rows(trends.mention_influence(spark, data_dir)),
        key=lambda row: row["account_name"],
    )
    degrees = [
        (row["account_name"], row["mentioned_by"], row["mentions_made"])
        for row in accounts
    ]
    assert degrees == list(zip(names, adjacency.sum(axis=1), out_degrees))
    assert [row["influence"] for row in accounts] == pytest.approx(solution, rel=1e-3)
    assert sum(row["influence"] for row in accounts) == pytest.approx(1)


def test_category_model_is_trained_evaluated_and_reused(spark, out_dir, monkeypatch):
    data_dir = str(sample_dir(TRAINING_SAMPLE))
    posts = _read_latest_posts(data_dir)
    predictions = _index_by_post_key(
        language.learn_post_category(spark, data_dir, out_dir)
    )
    held_out = {
        key: post
        for key, post in posts.items()
        if by_hand.tokenize_words(post["text"])
        and not (post["category"] and _is_before_cutoff(post))
    }
    assert {key: row["category"] for key, row in predictions.items()} == {
        key: post["category"] for key, post in held_out.items()
    }
    assert all(0 <= row["confidence"] <= 1 for row in predictions.values())
    _assert_same_prediction_per_text(predictions, posts, "predicted_category")
    accuracy = fmean(
        row["predicted_category"] == row["category"]
        for row in predictions.values()
        if row["category"]
    )
    assert accuracy >= 0.7
    assert [row["accuracy"] for row in written_rows(f"{out_dir}/model_accuracy")] == [
        pytest.approx(accuracy)
    ]

    monkeypatch.delattr(classifier, "train")
    landed = collect_rows(language.categorize_landed_posts(spark, data_dir, out_dir))
    assert (
        fmean(
            row["predicted_category"] == row["category"]
            for row in landed
            if row["category"]
        )
        >= 0.7
    )


def test_landed_posts_are_categorized_without_a_saved_model(spark):
    model = by_hand.ReferenceModel(sample_dir(TRAINING_SAMPLE))
    posts_with_text = {
        post.row_id: (post.crawl["crawl_id"], post.platform, post.crawl["category"])
        for post in model.posts
        if by_hand.tokenize_words(
            model.mapped(post.platform, post.payload)[
                by_hand.COMMON_FIELDS[post.platform][1]
            ]
        )
    }
    landed = collect_rows(language.categorize_landed_posts(spark, str(model.folder)))
    assert len(landed) == len(posts_with_text)
    assert {
        row["row_id"]: (row["crawl_id"], row["platform"], row["category"])
        for row in landed
    } == posts_with_text
    assert (
        fmean(
            row["predicted_category"] == row["category"]
            for row in landed
            if row["category"]
        )
        >= 0.7
    )


def test_language_model_is_trained_on_provider_labels(spark):
    def get_label(post: dict) -> str | None:
        return (
            None
            if post.get("text_language") in ("", "un")
            else post.get("text_language")
        )

    data_dir = str(sample_dir(TRAINING_SAMPLE))
    posts = _read_latest_posts(data_dir)
    predictions = _index_by_post_key(language.learn_post_language(spark, data_dir))
    held_out = {
        key: get_label(post)
        for key, post in posts.items()
        if not (
            get_label(post)
            and by_hand.tokenize_words(post["text"])
            and _is_before_cutoff(post)
        )
    }
    assert {
        key: row["provider_language"] for key, row in predictions.items()
    } == held_out
    assert all(
        (row["predicted_language"] != "unknown")
        == bool(by_hand.tokenize_words(posts[key]["text"]))
        for key, row in predictions.items()
    )
    _assert_same_prediction_per_text(predictions, posts, "predicted_language")
    eval_rows = [
        row
        for row in predictions.values()
        if row["provider_language"] and row["predicted_language"] != "unknown"
    ]
    assert (
        fmean(
            row["predicted_language"] == row["provider_language"] for row in eval_rows
        )
        >= 0.85
    )


def test_predicted_category_is_null_without_training_data(spark, odd_dir):
    assert [
        (row["post_id"], row["predicted_category"])
        for row in collect_rows(language.learn_post_category(spark, odd_dir))
    ] == [("hot", None)]


def test_open_vocabulary_scoring_detects_language_missing_from_lexicon(spark):
    data_dir = sample_dir(TRAINING_SAMPLE)
    posts = _read_latest_posts(data_dir)
    model = by_hand.ReferenceModel(data_dir)
    scored = _index_by_post_key(
        language.score_open_vocabulary_text(spark, str(data_dir))
    )
    assert scored.keys() == posts.keys()
    cyrillic_keys = [
        key
        for key, post in posts.items()
        if sum("а" <= letter <= "я" for letter in post["text"] or "") > 20
    ]
    assert fmean(scored[key]["language"] == "ru" for key in cyrillic_keys) >= 0.95
    for key, post in posts.items():
        polarities = [
            model.polarity(word)
            for word in by_hand.tokenize_words(post["text"])
            if model.polarity(word) is not None
        ]
        assert (
            scored[key]["scored_tokens"] >= len(polarities)
            and -1 <= scored[key]["sentiment_score"] <= 1
        )
    baseline = _index_by_post_key(
        score_sentiment(
            read_latest_posts(spark, str(data_dir), "post_text"),
            read_lexicon(spark, str(data_dir)),
        )
    )
    assert any(
        scored[key]["scored_tokens"] > baseline[key]["scored_tokens"] for key in posts
    )


def test_uses_sentiment_modifiers_table_when_present(spark, tmp_path):
    post = odd_rows.TABLES["tiktok_posts"][0] | {"description": "zo gleam, not gleam"}
    lexicon = [{"word": "gleam", "lang": "en", "is_stopword": False, "polarity": 0.25}]
    data_dir = write_tables(tmp_path, tiktok_posts=[post], lexicon=lexicon)
    pq.write_table(
        pa.table({"word": ["zo"], "factor": [3.0]}),
        tmp_path / "sentiment_modifiers.parquet",
    )
    (scored,) = collect_rows(language.score_open_vocabulary_text(spark, data_dir))
    assert (scored["sentiment_score"], scored["language"]) == (0.5, "unknown")
