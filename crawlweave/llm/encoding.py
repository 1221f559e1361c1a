"""Tokenize text using a ``tokenizers`` file, with a word-level cache that makes encoding several times faster."""

import codecs
import json
import os
import re
import string
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import Model

from crawlweave.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    get_utf8_buffers,
)

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

# Token ids are passed between operators as binary values with this dtype.
ID_TYPE = np.dtype("<u4")

# Processing chunks of this size, even within one long text, keeps the working arrays in the CPU cache.
SLICE_BYTES = 256 << 10
_WORDS_AT_ONCE = 1 << 16

# The word cache is direct-mapped and is cleared when it holds too many ids. The cache key is a word's
# bytes and length. Words too long for the key are never cached, which does not affect the output.
_SLOT_BITS = 21
_KEY_BYTES = 24
_REMEMBERED_IDS = 12_000_000

# Normalizer and pre-tokenizer configs of the two tokenizer families known to end a token at every split point below.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_BYTE_BPE_STEPS = None, _BYTE_LEVEL | {"use_regex": True}
_WORD_BPE_STEPS = (
    {"type": "Sequence", "normalizers": _NORMALIZERS},
    {
        "type": "Sequence",
        "pretokenizers": [_WORD_SPLIT, _BYTE_LEVEL | {"use_regex": False}],
    },
)

# Latin and Cyrillic words, which both families pass to the model unsplit. The dotted capital I is
# excluded because it lowercases to two code points.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-įı-ɏЀ-ҁ]+")

# Byte-level models represent each byte as a character; unprintable bytes map to code points starting at 256.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

_BETWEEN, _BEFORE = 1, 2


def _build_safe_split_table() -> np.ndarray:
    """Flag, for each byte pair, whether text can be split between or before the bytes without changing its encoding."""
    split_flags = np.zeros((256, 256), np.uint8)
    visible_ascii = list(range(0x21, 0x7F))
    split_flags[np.ix_(visible_ascii, list(b" \n"))] = _BETWEEN
    split_flags[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = _BETWEEN
    # Non-ASCII whitespace starts with one of the excluded lead bytes, and would merge with the preceding space.
    non_space_lead_bytes = [
        *visible_ascii,
        *(set(range(0xC2, 0xF5)) - {0xC2, 0xE1, 0xE2, 0xE3}),
    ]
    split_flags[ord(" "), non_space_lead_bytes] = _BEFORE
    split_flags[ord("\n"), non_space_lead_bytes] = _BEFORE | _BETWEEN
    return split_flags.ravel()


_SAFE_SPLIT_TABLE = _build_safe_split_table()


def _build_cache_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's cache key as three uint64 values, and a mask of the words short enough to cache."""
    data, offsets = get_utf8_buffers(words)
    is_cacheable = np.diff(offsets) < _KEY_BYTES
    lengths = np.diff(offsets) * is_cacheable
    sliding_windows = sliding_window_view(
        np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)]), _KEY_BYTES
    )
    keys = sliding_windows[offsets[:-1]] * np.tri(
        _KEY_BYTES, k=-1, dtype=np.uint8
    ).take(lengths, axis=0)
    keys[:, -1] = lengths
    return keys.view(np.uint64), is_cacheable


class Encoder:
    """Caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Special token strings are encoded as ordinary text, so a document cannot inject a control id.
    Tokenizers of an unknown family encode whole texts instead of individual words.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        is_splittable = all(
            token["special"] for token in config["added_tokens"]
        ) and not config["model"].get("dropout")
        steps = config["normalizer"], config["pre_tokenizer"]
        self._wordwise = is_splittable and steps in (_BYTE_BPE_STEPS, _WORD_BPE_STEPS)
        self._folds = steps == _WORD_BPE_STEPS
        self._ids = array("I")

    @classmethod
    def from_file(cls, path: str) -> "Encoder":
        """Load a tokenizer file. Relative paths are resolved against the TOKENIZER_DIR environment variable, if set."""
        return cls(Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text("utf-8"))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _model(self) -> Model:
        return self.tokenizer.model

    @cached_property
    def vocabulary_size(self) -> int:
        return self.tokenizer.get_vocab_size()

    @cached_property
    def _slots(self) -> np.ndarray:
        """Cache table. Each row holds a word's key, then its offset in ``_ids`` (high 32 bits) and id count (low 32)."""
        return np.zeros((1 << _SLOT_BITS, _KEY_BYTES // 8 + 1), np.uint64)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset in them, appending ``end_id`` to each text if given."""
        data, offsets = get_utf8_buffers(texts)
        bounds = self._word_bounds(data, offsets)
        chunks = (
            bounds[start : start + _WORDS_AT_ONCE + 1]
            for start in range(0, len(bounds), _WORDS_AT_ONCE)
        )
        ids, lengths = map(
            np.concatenate, zip(*(self._encode_words(data, chunk) for chunk in chunks))
        )
        offsets = lengths_to_offsets(lengths)[np.searchsorted(bounds, offsets)]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _word_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start offset of each word, followed by the end offset of the last one."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        for start in range(0, len(data) if self._wordwise else 0, SLICE_BYTES):
            chunk = data[start : start + SLICE_BYTES + 1]
            chunk_boundaries = is_boundary[start : start + SLICE_BYTES + 2]
            # Ignore byte pairs that straddle two texts, since they do not indicate a safe split in either.
            split_flags = (
                _SAFE_SPLIT_TABLE.take(chunk[:-1].astype(np.uint16) << 8 | chunk[1:])
                * ~chunk_boundaries[1:-1]
            )
            chunk_boundaries[1:-1] |= split_flags & _BETWEEN > 0
            chunk_boundaries[:-2] |= split_flags & _BEFORE > 0
        return np.flatnonzero(is_boundary)

    def _encode_words(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the words delimited by ``bounds``, and the token count of each word."""
        words = to_binary_array(data, bounds).dictionary_encode()
        packed_spans = self._look_up(words.dictionary).take(words.indices.to_numpy())
        lengths = packed_spans & 0xFFFFFFFF
        ids = np.frombuffer(self._ids, np.uint32).take(
            concat_ranges(packed_spans >> 32, lengths)
        )
        return ids.astype(ID_TYPE, copy=False), lengths

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's packed offset and length in ``_ids``. Cache misses are encoded and overwrite their slots."""
        if len(self._ids) > _REMEMBERED_IDS:
            self._slots[:], self._ids = 0, array("I")
        keys, is_cacheable = _build_cache_keys(words)
        hashes = mix64(
            (keys[:, 0] * GOLDEN_GAMMA + keys[:, 1]) * GOLDEN_GAMMA + keys[:, 2]
        )
        slots = (hashes >> 64 - _SLOT_BITS).view(np.int64)
        entries = self._slots.take(slots, axis=0)
        key_diffs = entries[:, :-1] ^ keys
        misses = np.flatnonzero(
            key_diffs[:, 0] | key_diffs[:, 1] | key_diffs[:, 2] | ~is_cacheable
        )
        entries[misses, :-1] = keys[misses]
        entries[misses, -1] = list(
            map(self._learn, words.take(misses).to_numpy(zero_copy_only=False))
        )
        cacheable_misses = misses[is_cacheable[misses]]
        self._slots[slots[cacheable_misses]] = entries[cacheable_misses]
        return entries[:, -1].astype(np.int64)

    def _learn(self, word: bytes) -> int:
        text, start = word.decode(), len(self._ids)
        if self._wordwise and _PLAIN_WORD.fullmatch(text):
            word = text.lstrip().lower().encode() if self._folds else word
            ids = [
                token.id
                for token in self._model.tokenize(
                    codecs.charmap_decode(word, "strict", _BYTE_TO_UNICODE)[0]
                )
            ]
        else:
            ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        self._ids.fromlist(ids)
        return start << 32 | len(ids)


def broadcast_encoder(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast an ``Encoder``, so executors need no copy of the file and workers reuse the word cache across tasks."""
    return spark.sparkContext.broadcast(Encoder.from_file(path))
