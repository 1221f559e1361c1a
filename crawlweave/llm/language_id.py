"""Language identification using hyperdimensional computing.

Each letter maps to a fixed random bipolar (+1/-1) vector. A trigram *binds* its letters by rotating each
vector by its position and multiplying them. A text's profile *bundles* (sums) its trigram vectors, and a
language's prototype bundles all its texts. Each text is assigned the language with the highest cosine similarity.
"""

import unicodedata
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from crawlweave.functions import sql
from crawlweave.functions.text import has_letter
from crawlweave.llm.arrays import (
    run_start_mask,
    random_uint64,
    mix64,
    lengths_to_offsets,
)
from crawlweave.llm.rows import TEXT, sanitize_text
from crawlweave.llm.tasks import Batches, Columns, map_batches, slice_batches
from crawlweave.operators.small_tables import collect_at_most
from crawlweave.session import ship_library

DIMENSIONS = 2048
UNDETERMINED_LANGUAGE = "und"

# About two standard deviations above chance: unrelated 2048-dimensional profiles have cosine similarity 0 +/- 0.022.
MIN_SCORE = 0.045

# Exceeds the number of language codes. Bounds the size of the prototypes, which are broadcast to every task.
MAX_LANGUAGES = 10_000

# Every letter's code point fits in 18 bits, so a trigram and its text index can be packed into one integer.
_LETTER_BITS = 18
_TEXT_INDEX_BITS = 9
_SPACE_CODE_POINT = ord(" ")

# These limits bound the working arrays regardless of text length, and keep counts exact in float32.
_LETTERS_AT_ONCE = 1 << 20
_TRIGRAM_BATCH_SIZE = 1024


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table mapping letters and marks to lowercase, and all other code points to a space."""
    chars = map(chr, range(1 << _LETTER_BITS))
    return np.array(
        [
            (
                ord(char.lower()[0])
                if unicodedata.category(char)[0] in "LM"
                else _SPACE_CODE_POINT
            )
            for char in chars
        ],
        "i4",
    )


def letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """Return each code point's bipolar vector, packed into 64-bit words where a set bit means -1."""
    return random_uint64(
        mix64(letters.astype(np.uint64))[:, None], np.arange(dimensions // 64)
    )


def _trigram_bits(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    packed_vectors = np.zeros((len(trigrams), dimensions // 64), "<u8")
    for position in range(3):
        letters = trigrams >> position * _LETTER_BITS & (1 << _LETTER_BITS) - 1
        packed_vectors ^= np.roll(letter_vectors(letters, dimensions), position, axis=1)
    return np.unpackbits(packed_vectors.view(np.uint8), axis=1)


def _iter_letter_chunks(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (code points, text indices) chunks with non-letter runs collapsed to a space, skipping texts without letters.

    Consecutive chunks overlap by two characters, so every trigram falls in exactly one chunk.
    """
    padded = [
        f" {unicodedata.normalize('NFC', text)} " if any(map(str.isalpha, text)) else ""
        for text in texts
    ]
    joined = "".join(padded)
    offsets = lengths_to_offsets([len(text) for text in padded])
    all_text_ids = np.arange(len(texts), dtype=np.int16)
    letters = _build_lowercase_table()[:0]
    text_ids = all_text_ids[:0]
    for start in range(0, len(joined), _LETTERS_AT_ONCE):
        end = start + _LETTERS_AT_ONCE
        code_points = np.frombuffer(joined[start:end].encode("utf-32-le"), "<u4")
        letters = np.concatenate(
            [letters[-2:], _build_lowercase_table().take(code_points, mode="clip")]
        )
        text_ids = np.concatenate(
            [text_ids[-2:], all_text_ids.repeat(np.diff(offsets.clip(start, end)))]
        )
        keep_indices = np.flatnonzero(
            (letters != _SPACE_CODE_POINT)
            | run_start_mask(letters)
            | run_start_mask(text_ids)
        )
        letters = letters.take(keep_indices)
        text_ids = text_ids.take(keep_indices)
        yield letters, text_ids


def _count_trigrams(
    letters: np.ndarray, text_ids: np.ndarray, profile_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the (trigram, profile ID, count) arrays for a chunk, sorted by trigram."""
    keys = letters[:-2].astype(np.int64)
    for bits, field in (
        (_LETTER_BITS, letters[1:-1]),
        (_LETTER_BITS, letters[2:]),
        (_TEXT_INDEX_BITS, profile_ids[text_ids[2:]]),
    ):
        keys <<= bits
        keys |= field
    # Discard trigrams that cross a text boundary: set their keys to -1 so they sort first, then slice them off.
    cross_boundary = np.flatnonzero(text_ids[:-2] != text_ids[2:])
    keys[cross_boundary] = -1
    keys.sort()
    keys = keys[len(cross_boundary) :]
    starts = np.flatnonzero(run_start_mask(keys))
    return (
        keys[starts] >> _TEXT_INDEX_BITS,
        keys[starts] & (1 << _TEXT_INDEX_BITS) - 1,
        np.diff(starts, append=len(keys)),
    )


def bundle(texts: list[str], profile_ids: np.ndarray, dimensions: int) -> np.ndarray:
    """Sum the trigram vectors of up to 512 texts into profiles. ``profile_ids`` gives each text's profile index."""
    num_profiles = int(profile_ids.max()) + 1
    totals = np.zeros(num_profiles)
    negative_counts = np.zeros((num_profiles, dimensions))
    for chunk in _iter_letter_chunks(texts):
        trigrams, profiles, counts = _count_trigrams(
            *chunk, profile_ids.astype(np.int16)
        )
        totals += np.bincount(profiles, counts, num_profiles)
        is_new = run_start_mask(trigrams)
        distinct = trigrams[is_new]
        columns = np.cumsum(is_new) - 1
        for start in range(0, len(distinct), _TRIGRAM_BATCH_SIZE):
            bits = _trigram_bits(
                distinct[start : start + _TRIGRAM_BATCH_SIZE], dimensions
            )
            batch_slice = slice(
                *np.searchsorted(columns, [start, start + _TRIGRAM_BATCH_SIZE])
            )
            weights = np.zeros((num_profiles, len(bits)), np.float32)
            weights[profiles[batch_slice], columns[batch_slice] - start] = counts[
                batch_slice
            ]
            # Skip all-zero rows: adjacent trigrams share a script, which many of the texts may not use at all.
            active_rows = np.flatnonzero(weights.any(axis=1))
            negative_counts[active_rows] += weights[active_rows] @ bits.astype(
                np.float32
            )
    return totals[:, None] - 2 * negative_counts


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _slice_text_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    return slice_batches(batches, "text", 1 << 20, 1 << _TEXT_INDEX_BITS)


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted language labels and a unit-length prototype vector for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def learn(
        cls, labeled_docs: DataFrame, dimensions: int = DIMENSIONS
    ) -> "LanguageProfiles":
        """Fit prototypes on the full text of all (text, lang) rows. Rows with a null lang or no letters are ignored."""
        if dimensions < 192 or dimensions % 64:
            raise ValueError("dimensions must be a multiple of 64, and at least 192")

        def bundle_by_language(batches: Batches) -> Iterator[Columns]:
            for batch in _slice_text_batches(batches):
                labels = batch["lang"].dictionary_encode()
                profiles = bundle(
                    batch["text"].to_pylist(), labels.indices.to_numpy(), dimensions
                )
                label_ids, axes = np.nonzero(profiles)
                yield {
                    "lang": labels.dictionary.take(label_ids),
                    "axis": axes,
                    "value": profiles[label_ids, axes],
                }

        training_docs = labeled_docs.filter("lang IS NOT NULL").selectExpr(
            "string(lang) AS lang", TEXT
        )
        sums = (
            map_batches(
                training_docs,
                bundle_by_language,
                "lang string, axis bigint, value double",
            )
            .groupBy("lang", "axis")
            .agg(*sql.to_aliased_columns(value="sum(value)"))
            .groupBy("lang")
            .agg(*sql.to_aliased_columns(entries="collect_list(struct(axis, value))"))
            .select("lang", "entries.axis", "entries.value")
        )
        language_rows = sorted(
            collect_at_most(sums, MAX_LANGUAGES, "the list of languages")
        )
        prototypes = np.zeros((len(language_rows), dimensions))
        for prototype, (_, axes, values) in zip(prototypes, language_rows):
            prototype[axes] = values
        return cls(tuple(row.lang for row in language_rows), _l2_normalize(prototypes))

    def closest(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the best-matching language and its cosine similarity for each of up to 512 texts."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED_LANGUAGE), np.zeros(len(texts))
        profiles = bundle(texts, np.arange(len(texts)), self.prototypes.shape[1])
        similarities = (_l2_normalize(profiles) @ self.prototypes.T).round(9)
        best_languages = np.array(self.languages, object)[similarities.argmax(axis=1)]
        return np.where(
            profiles.any(axis=1), best_languages, UNDETERMINED_LANGUAGE
        ), similarities.max(axis=1).clip(0, 1)


def _build_prediction_column(spark: SparkSession, profiles: LanguageProfiles) -> Column:
    ship_library(spark)
    profiles_bc = spark.sparkContext.broadcast(profiles)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        results = [
            profiles_bc.value.closest(batch[0].to_pylist())
            for batch in _slice_text_batches([pa.table({"text": texts})])
        ]
        languages, scores = map(np.concatenate, zip(*results))
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["lang_pred", "score"]
        )

    return predict(expr(sanitize_text()))


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add lang_pred and score (cosine similarity, 0 to 1) to every row, replacing existing columns of those names.

    Only ``text`` is read, and it may be of any length. The result is 'und' with score 0 if the text is null
    or has no letters, or if ``profiles`` has no languages. Ties go to the language that sorts first.
    Duplicate rows each get a prediction, and empty input produces empty output.
    """
    prediction = _build_prediction_column(docs.sparkSession, profiles)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def drop_unknown_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = MIN_SCORE,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, whose best language scores above ``min_score`` (by default, above chance).

    If ``languages`` is given, the predicted language must be one of them. Rows whose text is null or has no letters
    are always dropped. If ``profiles`` has no languages and ``languages`` is None, all other rows are kept.
    """
    if not profiles.languages and languages is None:
        return docs.filter(has_letter("text"))
    prediction = _build_prediction_column(docs.sparkSession, profiles)
    is_known = prediction["score"] > min_score
    return docs.filter(
        is_known
        if languages is None
        else is_known & prediction["lang_pred"].isin(list(languages))
    )
