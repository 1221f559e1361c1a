"""Tests for the masked language model's gradients, probabilities and ranking of unseen texts."""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from crawlweave.llm.lm_scoring import (
    MaskedModel,
    Tokens,
    Vocabulary,
    compute_pseudo_likelihoods,
)
from crawlweave.llm.window_network import NO_TARGET, WindowNetwork
from tests.llm.corpus import sort_rows, edge_case_documents, generate_text, table

WORDS = [
    f"{prefix}{number}" for prefix in ("left", "middle", "right") for number in range(6)
]


def generate_sentences(seed: int, count: int) -> str:
    """Generate synthetic sentences whose three words share a numeric suffix."""
    numbers = random.Random(seed).choices(range(6), k=count)
    return " ".join(
        f"left{number} middle{number} right{number} ." for number in numbers
    )


@pytest.fixture(scope="module")
def model(spark) -> MaskedModel:
    return MaskedModel.train(
        table(
            spark,
            [(seed, generate_sentences(seed, 200)) for seed in range(1200)]
            + edge_case_documents(),
        )
    )


def score_tokens(model: MaskedModel, text: str) -> np.ndarray:
    return model.token_scores(pa.array([text]))[0]


def test_gradient_matches_finite_differences():
    network = WindowNetwork(2, 7, 5, 3, 4)
    rng = np.random.default_rng(1)
    weights = rng.normal(size=len(network.initial_weights(np.full(5, 0.2))))
    symbols = rng.integers(0, 7, 24)
    targets = rng.integers(NO_TARGET, 5, 20)

    def loss(params: np.ndarray) -> float:
        return -network.log_probabilities(params, symbols, targets)[
            targets != NO_TARGET
        ].sum()

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert network.gradient(weights, symbols, targets) == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_hierarchical_softmax_sums_to_one_and_gradient_matches_finite_differences():
    network = WindowNetwork(2, 7, 4, 3, 4, members=3)
    rng = np.random.default_rng(2)
    weights = rng.normal(size=len(network.initial_weights(np.full(4, 0.25))))
    symbols = rng.integers(0, 7, 12)
    targets = np.array([0, 1, 2, 3, 6, 7, 10, 11])
    log_probs = [
        network.log_probabilities(weights, symbols[:5], target)
        for target in targets[:, None]
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1)

    def loss(params: np.ndarray) -> float:
        return -network.log_probabilities(params, symbols, targets).sum()

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert network.gradient(weights, symbols, targets) == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_context_disambiguates_infrequent_words_with_same_suffix(spark):
    def make_text(seed: int) -> str:
        # The 40 most frequent words of this synthetic language use up all the single-word classes.
        phrases = random.Random(seed).choices(
            ["birds singing songs", "cooks baking bread"], k=10
        )
        return " ".join(
            " ".join(f"common{number}" for number in range(40)) + f" {phrase}"
            for phrase in phrases
        )

    trained_model = MaskedModel.train(
        table(spark, [(seed, make_text(seed)) for seed in range(3000)])
    )
    for template, words in (
        ("birds {} songs", ("singing", "baking")),
        ("cooks {} bread", ("baking", "singing")),
    ):
        correct_score, wrong_score = (
            score_tokens(trained_model, f"common39 {template.format(word)} common0")[2]
            for word in words
        )
        assert correct_score > wrong_score + 2


def test_masked_position_probabilities_sum_to_one(model):
    probabilities = {
        word: math.exp(score_tokens(model, f"right1 . left2 {word} right2 .")[3])
        for word in [*WORDS, "."]
    }
    assert 0.95 < sum(probabilities.values()) <= 1
    assert probabilities["middle2"] > 0.9


def test_prediction_uses_left_and_right_context(model):
    template = "middle0 right0 . left{} middle3 right{} . left0 middle0"
    correct, wrong_left, wrong_right = (
        score_tokens(model, template.format(*numbers))
        for numbers in ((3, 3), (4, 3), (3, 4))
    )
    assert correct[3] > wrong_left[3] + 2
    assert correct[5] > wrong_right[5] + 2


def test_perplexity_ranks_clean_then_shuffled_then_reversed_text(spark, model):
    clean = [generate_sentences(seed, 20) for seed in range(5000, 5020)]
    shuffled = [" ".join(random.Random(1).sample(text.split(), 80)) for text in clean]
    rows = list(enumerate([*clean, *shuffled, *(text[::-1] for text in clean)]))
    ranked = (
        compute_pseudo_likelihoods(table(spark, rows), model)
        .orderBy("pseudo_perplexity")
        .collect()
    )
    assert [row.doc_id // 20 for row in ranked] == [0] * 20 + [1] * 20 + [2] * 20


def test_batch_scores_match_individual_scores_for_edge_cases(spark, model):
    actual = compute_pseudo_likelihoods(
        table(spark, edge_case_documents()), model
    ).collect()
    individual_scores = [
        (doc_id, score_tokens(model, text or ""))
        for doc_id, text in edge_case_documents()
    ]
    expected = sort_rows(
        (doc_id, len(scores), float(scores.sum()))
        for doc_id, scores in individual_scores
    )
    for row, expected_row in zip(
        sort_rows(row[:3] for row in actual), expected, strict=True
    ):
        assert row[:2] == expected_row[:2] and row[2] == pytest.approx(
            expected_row[2], rel=1e-5
        )
    assert {row[:] for row in actual} >= {(900, 0, 0.0, None), (901, 0, 0.0, None)}
    assert max(row.n_tokens for row in actual) == 40_000


def test_small_vocabulary_reserves_probability_mass_for_remaining_tokens(spark):
    vocabulary = Vocabulary.count(
        table(spark, [(1, "a " * 50 + "b " * 20 + "c c c d d e")]).select("text"),
        4,
        size=2,
    )
    assert len(vocabulary.tokens) == 2
    assert vocabulary.class_shares[:2].tolist() == [51 / 80, 21 / 80]
    assert np.exp(vocabulary.spelling).sum() == pytest.approx(1)


def test_repeated_tokens_are_scored_by_count_in_large_vocabulary(spark):
    text_expr = "array_join(transform(sequence(1000 * id, 1000 * id + 999), n -> concat('w', n, 'ing')), ' ') AS text"
    docs_df = spark.range(100, 610, numPartitions=2).selectExpr(
        "id AS doc_id", text_expr
    )
    trained_model = MaskedModel.train(
        docs_df.union(docs_df).union(spark.sql("SELECT 1, 'w123456ing'"))
    )
    # These tokens have the same bytes and suffix, but occur three times, twice and never in training.
    rows = [(1, "w123456ing"), (2, "w213456ing"), (3, "w654321ing")]
    seen_thrice, seen_twice, unseen = (
        row[2]
        for row in sorted(
            compute_pseudo_likelihoods(table(spark, rows), trained_model).collect()
        )
    )
    assert seen_twice > unseen + 10 and seen_thrice > unseen + 10
    assert (
        len(trained_model.vocabulary.tokens) + trained_model.vocabulary.tail.count()
        == 510_000
    )


def test_scores_are_independent_of_vocabulary_head_size(spark):
    docs_df = table(spark, edge_case_documents())
    head_only_model = MaskedModel.train(docs_df)
    split_model = MaskedModel.train(docs_df, WindowNetwork(), 1)
    expected, actual = (
        sort_rows(
            map(tuple, compute_pseudo_likelihoods(docs_df, trained_model).collect())
        )
        for trained_model in (head_only_model, split_model)
    )
    for row, expected_row in zip(actual, expected, strict=True):
        assert row[:2] == expected_row[:2] and row[2] == pytest.approx(
            expected_row[2], rel=1e-6
        )
    assert score_tokens(split_model, generate_text("unseen", 500)) == pytest.approx(
        score_tokens(head_only_model, generate_text("unseen", 500)), rel=1e-6
    )
    assert (
        head_only_model.vocabulary.tail is None
        and split_model.vocabulary.tail.count() > 1000
    )


def test_training_is_independent_of_partitioning_and_row_order(spark):
    docs_df = table(
        spark,
        [(seed, generate_text(seed, 100)) for seed in range(400)]
        + edge_case_documents(),
    )
    few_partitions_model = MaskedModel.train(docs_df.repartition(4), shard_tokens=8000)
    many_partitions_model = MaskedModel.train(
        docs_df.repartition(64, "text"), shard_tokens=8000
    )
    assert np.array_equal(few_partitions_model.weights, many_partitions_model.weights)
    assert np.array_equal(
        score_tokens(few_partitions_model, generate_text("unseen", 300)),
        score_tokens(many_partitions_model, generate_text("unseen", 300)),
    )


def test_score_equals_sum_of_reference_forward_passes_per_masked_token(spark):
    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            rf"[A-Za-z0-9\x80-\U0010FFFF]+|[{re.escape(string.punctuation)}\n]",
            text or "",
        )

    def log_softmax(logits: np.ndarray, index: int) -> float:
        return logits[index] - math.log(np.exp(logits).sum())

    rows = [
        (seed, f"{generate_text(seed, 40)}.\n{generate_text(seed, 3)}, é!")
        for seed in range(30)
    ] * 2 + [(99, None)]
    trained_model = MaskedModel.train(table(spark, rows))
    network = trained_model.network
    word_counts = Counter()
    symbol_by_word = {}
    target_by_word = {}
    target_counts = Counter()
    for _, text in rows:
        word_counts.update(tokenize(text))
    for word, count in word_counts.items():
        tokens = Tokens.of(pa.array([word]))
        stream = trained_model._stream(
            tokens, *trained_model.vocabulary.look_up(tokens)
        )
        symbol_by_word[word], target_by_word[word] = (
            stream.symbols[network.radius],
            stream.targets[0],
        )
        target_counts[target_by_word[word]] += count

    (
        embeddings,
        hidden_weights,
        hidden_bias,
        output_weights,
        output_bias,
        member_weights,
    ) = network._layers(trained_model.weights.astype(float))
    for row in compute_pseudo_likelihoods(table(spark, rows), trained_model).collect():
        words, log_likelihood = tokenize(dict(rows)[row.doc_id]), 0.0
        for position, word in enumerate(words):
            context = [
                (
                    symbol_by_word[words[position + offset]]
                    if 0 <= position + offset < len(words)
                    else 0
                )
                for offset in (-2, -1, 1, 2)
            ]
            hidden = np.maximum(
                hidden_weights @ embeddings[:, context].T.ravel() + hidden_bias[:, 0], 0
            )
            member_id, class_id = divmod(target_by_word[word], network.classes)
            log_likelihood += log_softmax(
                output_weights @ hidden + output_bias[:, 0], class_id
            )
            if class_id >= network.classes // 2:
                log_likelihood += log_softmax(
                    member_weights[class_id - network.classes // 2] @ [*hidden, 1],
                    member_id,
                )
            log_likelihood += math.log(
                word_counts[word]
                / (target_counts[target_by_word[word]] + 1 / network.members)
            )
        assert (row.n_tokens, row.pseudo_log_likelihood) == (
            len(words),
            pytest.approx(log_likelihood, rel=1e-5),
        )


def test_empty_input(spark):
    untrained_model = MaskedModel.train(table(spark, []))
    assert compute_pseudo_likelihoods(table(spark, []), untrained_model).isEmpty()
    assert np.isfinite(score_tokens(untrained_model, "any text")).all()
