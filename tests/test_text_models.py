"""Tests for lexicon and classifier scalability, sentiment modifiers, and polarity learning on synthetic posts."""

import random

import pytest
from crawlweave.operators import classifier, text_scores
from crawlweave.operators.text_scores import (
    learn_polarities,
    score_sentiment_with_modifiers,
)
from crawlweave.sources.lexicon import read_modifiers
from tests.support import assert_same_rows, frame, collect_plan_metrics, collect_rows


def _lexicon(polarities: dict[str, float]) -> list[dict]:
    return [
        {"word": word, "lang": "en", "is_stopword": False, "polarity": polarity}
        for word, polarity in polarities.items()
    ]


def _number_to_word(number: int) -> str:
    return "".join(chr(ord("a") + int(digit)) for digit in str(number))


def test_modifiers_scale_polarity_of_following_word(spark, tmp_path):
    expected = {
        "good": 0.5,
        "very good": 0.65,
        "It isn’t very good": -0.325,
        "not today, good": 0.5,
        "no. Good": 0.5,
        "really very great": 1.0,
        "nicht gut but great": 0.325,
        "not slightly slightly slightly good": -0.03125,
        None: 0.0,
    }
    posts_df = frame(
        spark, [{"key": str(text), "post_text": text} for text in expected]
    )
    lexicon_df = frame(spark, _lexicon({"good": 0.5, "great": 0.9, "gut": 0.5}))
    scored_rows = collect_rows(
        score_sentiment_with_modifiers(
            posts_df, lexicon_df, read_modifiers(spark, str(tmp_path))
        )
    )
    actual = {row["key"]: row["sentiment_score"] for row in scored_rows}
    assert actual == pytest.approx(
        {str(text): score for text, score in expected.items()}
    )


def test_learns_polarity_of_held_out_words_and_ignores_neutral_words(spark):
    rng = random.Random(1)
    neutral_words = [f"plain{_number_to_word(i)}" for i in range(20)]
    signs = {
        f"{prefix}{_number_to_word(i)}": sign
        for prefix, sign in (("up", 1.0), ("down", -1.0))
        for i in range(10)
    }
    posts = []
    for sign in (1, -1) * 200:
        words = rng.choices(
            list(signs),
            [4 if word_sign == sign else 1 for word_sign in signs.values()],
            k=5,
        )
        posts.append({"post_text": " ".join(words + rng.choices(neutral_words, k=4))})
    held_out = dict(list(signs.items())[::3])
    lexicon_df = frame(
        spark,
        _lexicon({word: sign for word, sign in signs.items() if word not in held_out}),
    )
    learned_rows = collect_rows(
        learn_polarities(frame(spark, posts * 2), lexicon_df, significance=2.5)
    )
    assert {row["word"]: row["polarity"] > 0 for row in learned_rows} == {
        word: sign > 0 for word, sign in held_out.items()
    }


@pytest.mark.parametrize("limit", ["MAX_INLINE_ROWS", "MAX_INLINE_CHARS"])
def test_inlined_lexicon_avoids_shuffle_and_matches_join_scores(
    spark, monkeypatch, limit
):
    entries = [
        ("the", "en", True, None),
        ("die", "de", True, None),
        ("die", "en", False, -0.75),
        ("süß", "de", False, 0.5),
        ("süß", "es", None, 1.0),
        ("nowhere", None, True, None),
        ("it's ${x} \\", "en", True, 1.0),
        (None, "en", True, 1.0),
    ]
    lexicon_df = frame(
        spark,
        [
            dict(zip(("word", "lang", "is_stopword", "polarity"), entry))
            for entry in entries
        ],
    )
    texts = [
        None,
        "",
        "?!",
        "The the die",
        "the die",
        "SÜß, nowhere else",
        "die " * 20_000,
    ]
    posts_df = frame(
        spark,
        [
            {"key": key, "entries": 0, "post_text": text}
            for key, text in enumerate(texts)
        ],
    )
    inlined_df = text_scores.score_texts(posts_df, lexicon_df)
    monkeypatch.setattr(text_scores, limit, 3)
    joined_df = text_scores.score_texts(posts_df, lexicon_df)
    assert not collect_plan_metrics(
        inlined_df, "shuffleRecordsWritten"
    ) and collect_plan_metrics(joined_df, "shuffleRecordsWritten")
    assert inlined_df.dtypes == joined_df.dtypes
    assert_same_rows(inlined_df, collect_rows(joined_df))
    assert [row[2:] for row in sorted(inlined_df.collect())[2:6]] == [
        ("unknown", 0, 0, 0, 0.0),
        ("en", 2, 3, 1, -0.75),
        ("unknown", 1, 2, 1, -0.75),
        ("unknown", 0, 3, 1, 0.75),
    ]


def test_classifier_supports_high_cardinality_labels(spark):
    training_df = frame(
        spark,
        [
            {"label": str(i), "post_text": f"any {_number_to_word(i)}"}
            for i in range(1001)
        ],
    )
    model = classifier.train(training_df, classifier.TrainingOptions(smoothing=1.0))
    predictions = collect_rows(classifier.predict(training_df, model))
    assert len(predictions) == 1001 and all(
        row["prediction"] == row["label"] for row in predictions
    )
    # Each post's unique word makes its label 1002 times as likely as each of the other 1000 labels.
    assert [row["confidence"] for row in predictions] == pytest.approx(
        [1002 / 2002] * 1001, rel=1e-4
    )
