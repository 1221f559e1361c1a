"""Tests for language profiles against a per-trigram bind-and-bundle reference, and for predictions on unseen texts."""

import zlib

import numpy as np
import pytest
import regex

from crawlweave.llm import language_id, queries
from crawlweave.llm.language_id import (
    LanguageProfiles,
    bundle,
    drop_unknown_languages,
    identify_languages,
    letter_vectors,
)
from tests.llm.corpus import (
    sort_rows,
    edge_case_documents,
    generate_text,
    table,
    collect_sorted_tuples,
)

LABELLED_SCHEMA = "text string, lang string"
SYLLABLES = {
    "aa": "ba ko mi tu ren sol da vi lun pe zor ak",
    "bb": "sch ung ei ber ö keit ach ge zu",
    "cc": "ра ни ко ст ов ые ть",
    "dd": "日 本 語 の は です",
}


@pytest.fixture(scope="module")
def profiles(spark) -> LanguageProfiles:
    rows = [
        (generate_text(seed, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(10)
    ]
    return LanguageProfiles.learn(
        table(
            spark,
            [*rows, (None, "ee"), ("123", "ff"), ("unlabelled", None)],
            LABELLED_SCHEMA,
        )
    )


@pytest.mark.parametrize("letters_at_once", [1, 2, 7, 1 << 20])
def test_profile_equals_sum_of_bound_trigram_vectors(monkeypatch, letters_at_once):
    monkeypatch.setattr(language_id, "_LETTERS_AT_ONCE", letters_at_once)

    def to_bipolar(letter: str) -> np.ndarray:
        return 1 - 2 * np.unpackbits(
            letter_vectors(np.array([ord(letter)]), 256).view(np.uint8)
        ).astype(int)

    texts = [
        "The cat, the CAT!",
        "",
        "a",
        "... far -- 1234567890 -- apart ...",
        "12 ?",
        "\u0301",
        "Ünï 日本語",
        " ".join(chr(0x4E00 + offset) for offset in range(900)),
    ]
    for text, profile in zip(texts, bundle(texts, np.arange(len(texts)), 256)):
        letters = regex.sub(r"\P{L}+", " ", f" {text.lower()} ")
        trigrams = zip(letters, letters[1:], letters[2:])
        trigram_vectors = (
            np.roll(to_bipolar(first), 128)
            * np.roll(to_bipolar(second), 64)
            * to_bipolar(third)
            for first, second, third in trigrams
        )
        assert profile.tolist() == sum(trigram_vectors, np.zeros(256)).tolist()


def test_identifies_language_of_unseen_texts(spark, profiles):
    assert profiles.languages == tuple(SYLLABLES)
    rows = [
        (generate_text(seed, 6, syllables).upper(), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(100, 500)
    ]
    predictions_df = identify_languages(table(spark, rows, LABELLED_SCHEMA), profiles)
    assert predictions_df.filter(
        "lang_pred = lang AND score > 0 AND score <= 1"
    ).count() >= 0.99 * len(rows)


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, profiles):
    rows = [
        *edge_case_documents(),
        (1, f"{generate_text(1, 3000)} {generate_text(1, 20_000, SYLLABLES['cc'])}"),
    ]
    predictions = identify_languages(table(spark, rows), profiles).collect()
    assert sort_rows((row.doc_id, row.text) for row in predictions) == sort_rows(rows)
    for row in predictions:
        assert ((row.lang_pred, row.score) == ("und", 0)) == (
            not regex.search(r"\p{L}", row.text or "")
        )
    assert {(row.doc_id, row.lang_pred) for row in predictions} >= {
        (1, "cc"),
        (903, "aa"),
        (None, "aa"),
    }


def test_drops_only_texts_matching_no_allowed_language(spark, profiles):
    docs_df = table(
        spark,
        [
            (1, generate_text(1, 4)),
            (2, None),
            (3, "42"),
            (4, generate_text(4, 300, "αβ γδ εζ ηθ ικ λμ")),
        ],
    )
    filtered_df = drop_unknown_languages(docs_df, profiles)
    assert (
        collect_sorted_tuples(filtered_df, "doc_id", "score") == [(1, "extra")]
        and filtered_df.columns == docs_df.columns
    )
    multilingual_df = table(
        spark,
        [
            (generate_text(1, 30, syllables), lang)
            for lang, syllables in SYLLABLES.items()
        ],
        LABELLED_SCHEMA,
    )
    assert collect_sorted_tuples(
        drop_unknown_languages(multilingual_df, profiles, languages={"bb", "dd"}),
        "lang",
    ) == [("bb",), ("dd",)]


def test_prediction_matches_reference_cosine_and_breaks_ties_alphabetically(spark):
    def compute_unit_profile(texts: list[str]) -> np.ndarray:
        total = sum(bundle([text], np.zeros(1, int), 2048)[0] for text in texts)
        return total / np.linalg.norm(total)

    train_texts = {
        lang: [generate_text(seed, 20, syllables) for seed in range(5)]
        for lang, syllables in SYLLABLES.items()
    }
    train_texts["ab"] = train_texts["bb"]
    trained_profiles = LanguageProfiles.learn(
        table(
            spark,
            [(text, lang) for lang in train_texts for text in train_texts[lang]],
            LABELLED_SCHEMA,
        )
    )
    rows = [
        (generate_text("new", 9, syllables), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    for row in identify_languages(
        table(spark, rows, LABELLED_SCHEMA), trained_profiles
    ).collect():
        cosines = {
            lang: compute_unit_profile([row.text])
            @ compute_unit_profile(train_texts[lang])
            for lang in sorted(train_texts)
        }
        assert (row.lang_pred, row.score) == (
            max(cosines, key=cosines.get),
            pytest.approx(max(cosines.values())),
        )
        assert row.lang_pred == {"bb": "ab"}.get(row.lang, row.lang)


def test_held_out_labels_do_not_leak_into_training(spark, out_dir):
    labels = [
        "secret" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else "aa"
        for doc_id in range(40)
    ]
    rows = [
        (doc_id, generate_text(doc_id, 30, SYLLABLES.get(lang, "xy qu")), lang)
        for doc_id, lang in enumerate(labels)
    ]
    table(spark, rows, f"doc_id bigint, {LABELLED_SCHEMA}").write.parquet(
        f"{out_dir}/documents.parquet"
    )
    predictions = collect_sorted_tuples(
        queries.predict_document_languages(spark, out_dir), "held_out", "lang_pred"
    )
    assert set(predictions) == {(False, "aa"), (True, "aa")}


def test_empty_input(spark, profiles):
    empty_profiles = LanguageProfiles.learn(table(spark, [], LABELLED_SCHEMA))
    assert collect_sorted_tuples(
        identify_languages(table(spark, [(1, "text")]), empty_profiles),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert collect_sorted_tuples(
        drop_unknown_languages(
            table(spark, [(1, "text"), (2, "42"), (3, None)]), empty_profiles
        ),
        "doc_id",
    ) == [(1,)]
    assert identify_languages(table(spark, []), profiles).isEmpty()
