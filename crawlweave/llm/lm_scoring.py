"""Document scoring by masked pseudo-likelihood, using a model trained on the whole corpus.

Each token is masked in turn and predicted from its left and right context, and a document's score is the sum of the
log-probabilities. The prediction is factorized: a window network predicts the token's *class* and then the *member*
within that class, which together form its *target*, and corpus counts give the token's probability within the target.
The most frequent tokens have dedicated classes, and the rest are bucketed by suffix. Within a shared class, the most
frequent tokens have dedicated members, and the rest are bucketed by hash. Singleton tokens use a byte-level fallback.

Counts are kept for every token that occurs more than once. The most frequent tokens, the *head*, are broadcast to
tasks; the rest, the *tail*, stay in a table that is joined. The head/tail cutoff does not affect the scores.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from crawlweave.functions import sql
from crawlweave.llm.arrays import (
    hash_spans,
    lengths_to_offsets,
    owners,
    concat_ranges,
    get_utf8_buffers,
    find_token_spans,
)
from crawlweave.llm.rows import DOC_ID, TEXT
from crawlweave.llm.tasks import Batches, Columns, map_batches, slice_batches
from crawlweave.llm.window_network import NO_TARGET, Adam, WindowNetwork
from crawlweave.session import materialize, staged

HEAD_VOCAB_SIZE = 500_000

# Training runs for one epoch, in stages of (corpus share in 32nds, learning rate). The short early
# stages give the shards a common starting point, without which their weights would not average well.
_TRAINING_SCHEDULE = (
    (1, 0.02),
    (1, 0.02),
    (2, 0.01),
    (4, 0.01),
    (8, 0.005),
    (16, 0.003),
)
_TOTAL_SHARES = sum(share for share, _ in _TRAINING_SCHEDULE)

# Each stage is split into shards of about this many tokens, and each shard trains its own copy of the weights.
SHARD_TOKENS = 1 << 20
_WEIGHT_SCALE = 1 << 24
_STEP_TOKENS = 2000
_SLICE_BYTES = 512 << 10

# A token is a run of ASCII letters, digits and non-ASCII characters, or a single punctuation mark or newline.
_IS_WORD_BYTE = np.isin(
    np.arange(256), [*(string.ascii_letters + string.digits).encode(), *range(128, 256)]
)
_IS_STANDALONE_BYTE = np.isin(np.arange(256), [*string.punctuation.encode(), ord("\n")])

# Sentinel ``ending`` value for rows of the counts table that hold byte counts instead of token counts.
_BYTES = -1

# A token to look up in the tail. ``assumed`` is the log count implied by its byte-level fallback score.
_LOOKUP_TYPE = "struct<token: bigint, ending: bigint, assumed: double>"


class Tokens(NamedTuple):
    """The tokens of a batch of texts, stored as spans of a UTF-8 buffer."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        data, offsets = get_utf8_buffers(texts)
        return cls(
            data,
            *find_token_spans(
                _IS_WORD_BYTE.take(data), offsets, _IS_STANDALONE_BYTE.take(data)
            ),
        )

    def at(self, indices: np.ndarray) -> "Tokens":
        """Return the tokens at the given indices, which must be in ascending order."""
        per_text = np.diff(np.searchsorted(indices, lengths_to_offsets(self.per_text)))
        return Tokens(self.data, self.starts[indices], self.ends[indices], per_text)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends).view(np.int64)

    def endings(self) -> np.ndarray:
        """Return a 16-bit hash of each token's two-byte suffix."""
        last_byte = self.data[self.ends - 1]
        prev_byte = self.data[np.maximum(self.ends - 2, self.starts)]
        return (
            (prev_byte.astype(np.uint32) << 8 | last_byte) * np.uint32(0x9E3779B1) >> 16
        ).astype(np.int64)


def _count_tokens(batches: Batches) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text", 2 * _SLICE_BYTES):
        tokens = Tokens.of(batch["text"])
        codes, unique_hashes = pd.factorize(tokens.hashes())
        suffixes = np.zeros(len(unique_hashes), np.int64)
        suffixes[codes] = tokens.endings()
        yield {"token": unique_hashes, "ending": suffixes, "count": np.bincount(codes)}
        byte_counts = np.bincount(tokens.data, minlength=256) * (
            _IS_WORD_BYTE | _IS_STANDALONE_BYTE
        )
        yield {
            "token": np.arange(256),
            "ending": np.full(256, _BYTES),
            "count": byte_counts,
        }


def _assign_buckets(ranks: np.ndarray, suffixes: np.ndarray, size: int) -> np.ndarray:
    """Map tokens to ``size`` buckets: the first half is reserved for the top tokens, the rest is shared by suffix."""
    num_reserved = size // 2
    return np.where(
        (ranks >= 0) & (ranks < num_reserved),
        ranks,
        num_reserved + (suffixes * (size - num_reserved) >> 16),
    )


def _shared_targets(
    hashes: np.ndarray, suffixes: np.ndarray, classes: int, members: int
) -> np.ndarray:
    """Return the targets of tokens that have neither a dedicated class nor a dedicated member."""
    num_reserved = members // 2
    return _assign_buckets(np.array(-1), suffixes, classes) + classes * (
        num_reserved + hashes % (members - num_reserved)
    )


def _head_targets(
    hashes: np.ndarray, suffixes: np.ndarray, classes: int, members: int
) -> np.ndarray:
    """Return targets for tokens in descending frequency. Only the first ``classes * members // 2`` can get a dedicated one."""
    targets = _shared_targets(hashes, suffixes, classes, members)
    num_reserved = classes // 2
    targets[:num_reserved] = np.arange(min(num_reserved, len(targets)))
    frequent_targets = targets[num_reserved : classes * members // 2]
    for class_id in range(num_reserved, classes):
        top_indices = np.flatnonzero(frequent_targets % classes == class_id)[
            : members // 2
        ]
        frequent_targets[top_indices] = class_id + classes * np.arange(len(top_indices))
    return targets


def _collect_numpy_columns(df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in df.toArrow().columns]


def _collect_top_tokens(counts_df: DataFrame, size: int) -> list[np.ndarray]:
    """Collect the top ``size`` tokens by count as sorted columns. Lower frequency bins are pruned before sorting."""
    binned = counts_df.selectExpr("*", "floor(16 * log2(count)) AS level")
    histogram = np.bincount(
        *_collect_numpy_columns(binned.groupBy("level").count()), minlength=1
    )
    min_level = int((histogram[::-1].cumsum() >= size).sum()) - 1
    candidates = binned.where(f"level >= {min_level}").drop("level")
    return _collect_numpy_columns(
        candidates.orderBy(["count", "token"], ascending=[False, True]).limit(size)
    )


@dataclass(frozen=True)
class Vocabulary:
    """The head tokens in descending frequency order, the tail table, and count-based log-probabilities."""

    tokens: np.ndarray
    head_targets: np.ndarray
    within_target: np.ndarray
    unlisted_within_target: np.ndarray
    target_totals: np.ndarray
    classes: int
    members: int
    # Byte-level fallback log-probabilities: one per byte value, plus a final entry for end of token.
    spelling: np.ndarray
    # (token, ending, count) for all non-singleton tokens outside the head, or None if there are none.
    tail: DataFrame | None

    @classmethod
    def count(
        cls, texts: DataFrame, classes: int, size: int, members: int = 1
    ) -> "Vocabulary":
        """Build a vocabulary by counting all tokens. The ``size`` most frequent non-singleton tokens form the head."""
        num_buckets = members - members // 2
        num_targets = classes * members
        partial_counts = map_batches(
            texts, _count_tokens, "token bigint, ending bigint, count bigint"
        )
        with staged(
            partial_counts.groupBy("token", "ending").agg(
                *sql.to_aliased_columns(count="sum(count)")
            ),
            "token-counts",
        ) as counts_df:
            tokens_df = counts_df.where(f"ending <> {_BYTES}")
            tokens, suffixes, counts = _collect_top_tokens(
                tokens_df.where("count > 1"), size
            )
            rare_df = (
                tokens_df.where(f"(-count, token) > ({-counts[-1]}L, {tokens[-1]}L)")
                if len(tokens)
                else tokens_df
            )
            by_target = rare_df.groupBy(
                "ending", *sql.to_aliased_columns(bucket=f"pmod(token, {num_buckets})")
            )
            sums = by_target.agg(
                *sql.to_aliased_columns(once="count_if(count = 1)", total="sum(count)")
            )
            rare_suffixes, rare_buckets, singleton_counts, rare_counts = (
                _collect_numpy_columns(sums)
            )
            tail = (
                materialize(rare_df.where("count > 1"), "tail-counts")
                if (rare_counts > singleton_counts).any()
                else None
            )
            byte_counts = np.bincount(
                *_collect_numpy_columns(
                    counts_df.where(f"ending = {_BYTES}").drop("ending")
                ),
                minlength=257,
            )

        head_targets = _head_targets(tokens, suffixes, classes, members)
        rare_targets = _shared_targets(rare_buckets, rare_suffixes, classes, members)
        oov_counts = (
            np.bincount(rare_targets, singleton_counts, num_targets) + 1 / members
        )
        totals = (
            np.bincount(head_targets, counts, num_targets)
            + np.bincount(rare_targets, rare_counts, num_targets)
            + 1 / members
        )
        byte_counts = np.append(byte_counts[:256] + 1, totals.sum())
        return cls(
            tokens,
            head_targets,
            np.log(counts / totals[head_targets]),
            # Renormalize, since only one in ``num_buckets`` byte sequences hashes to a given target.
            np.log(oov_counts * num_buckets / totals),
            totals,
            classes,
            members,
            np.log(byte_counts / byte_counts.sum()),
            tail,
        )

    @property
    def class_shares(self) -> np.ndarray:
        return (
            self.target_totals.reshape(self.members, self.classes).sum(axis=0)
            / self.target_totals.sum()
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens)

    def look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's rank in the head (-1 if absent) and its target."""
        hashes = tokens.hashes()
        ranks = self._index.get_indexer(hashes)
        targets = np.empty_like(ranks)
        rare_idx = np.flatnonzero(ranks < 0)
        targets[ranks >= 0] = self.head_targets[ranks[ranks >= 0]]
        targets[rare_idx] = _shared_targets(
            hashes[rare_idx], tokens.at(rare_idx).endings(), self.classes, self.members
        )
        return ranks, targets

    def log_probabilities(
        self, tokens: Tokens, ranks: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each token's log-probability given its target, using the byte-level fallback outside the head."""
        log_probs = np.zeros(len(ranks))
        log_probs[ranks >= 0] = self.within_target[ranks[ranks >= 0]]
        rare_idx = np.flatnonzero(ranks < 0)
        lengths = tokens.ends[rare_idx] - tokens.starts[rare_idx]
        byte_log_probs = np.bincount(
            owners(lengths),
            self.spelling[tokens.data[concat_ranges(tokens.starts[rare_idx], lengths)]],
        )
        log_probs[rare_idx] = (
            self.unlisted_within_target[targets[rare_idx]]
            + byte_log_probs
            + self.spelling[-1]
        )
        return log_probs


class _TokenStream(NamedTuple):
    """Concatenated texts, separated by enough padding (symbol 0) that no context window spans two texts."""

    symbols: np.ndarray
    targets: np.ndarray
    radius: int

    def steps(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(self.targets), _STEP_TOKENS):
            end = start + _STEP_TOKENS
            yield self.symbols[start : end + 2 * self.radius], self.targets[start:end]


@dataclass(frozen=True)
class MaskedModel:
    """A trained masked language model. The broadcast part is bounded in size; the vocabulary tail grows with the corpus."""

    network: WindowNetwork
    vocabulary: Vocabulary
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        network: WindowNetwork = WindowNetwork(),
        head_size: int = HEAD_VOCAB_SIZE,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "MaskedModel":
        """Build the vocabulary from all (doc_id, text) rows, then train on them for one epoch.

        A row's hash determines its stage, shard and position in the shard. After each stage, Spark averages the shard
        weights as fixed-point integers. The model therefore depends only on the rows, not their order or partitioning.
        """
        # The network identifies the most frequent tokens by rank, so the head must include them.
        head_size = max(
            head_size, network.symbols // 2, network.classes * network.members // 2
        )
        vocabulary = Vocabulary.count(
            docs.selectExpr(TEXT), network.classes, head_size, network.members
        )
        model = cls(
            network,
            vocabulary,
            network.initial_weights(vocabulary.class_shares, vocabulary.target_totals),
        )
        model_bc = model._broadcast_without_tail(docs.sparkSession)
        offset = 0
        hashed_docs = docs.selectExpr("xxhash64(bigint(doc_id), text) AS draw", TEXT)
        for share, learning_rate in _TRAINING_SCHEDULE:
            num_shards = math.ceil(
                vocabulary.target_totals.sum() * share / _TOTAL_SHARES / shard_tokens
            )
            stage_docs = hashed_docs.where(
                f"pmod(draw, {_TOTAL_SHARES}) BETWEEN {offset} AND {offset + share - 1}"
            )
            # Use twice as many partitions as shards, so few shards share a partition and run sequentially.
            sharded_docs = stage_docs.selectExpr(
                "*", f"pmod(draw >> 16, {num_shards}) AS shard"
            ).repartition(2 * num_shards, "shard")
            model = replace(
                model,
                weights=_run_averaged_sgd(
                    sharded_docs, model_bc, model.weights, learning_rate
                ),
            )
            offset = offset + share
        model_bc.unpersist()
        return model

    def _stream(
        self, tokens: Tokens, ranks: np.ndarray, token_targets: np.ndarray
    ) -> _TokenStream:
        network, suffixes = self.network, tokens.endings()
        offsets = lengths_to_offsets(tokens.per_text + network.radius)
        positions = concat_ranges(offsets[:-1], tokens.per_text)
        symbols = np.zeros(offsets[-1] + 2 * network.radius, np.int64)
        targets = np.full(offsets[-1], NO_TARGET)
        symbols[positions + network.radius] = 1 + _assign_buckets(
            ranks, suffixes, network.symbols - 1
        )
        targets[positions] = token_targets
        return _TokenStream(symbols, targets, network.radius)

    def _broadcast_without_tail(self, spark: SparkSession) -> Broadcast:
        return spark.sparkContext.broadcast(
            replace(self, vocabulary=replace(self.vocabulary, tail=None))
        )

    def _head_scores(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, Columns]:
        """Return token scores without the tail, the indices of non-head tokens, and their ``_LOOKUP_TYPE`` fields."""
        ranks, targets = self.vocabulary.look_up(tokens)
        stream = self._stream(tokens, ranks, targets)
        target_log_probs = np.concatenate(
            [
                self.network.log_probabilities(self.weights, *step)
                for step in stream.steps()
            ]
        )
        positions = np.flatnonzero(stream.targets != NO_TARGET)
        within_target = self.vocabulary.log_probabilities(tokens, ranks, targets)
        rare_tokens = tokens.at(rare_idx := np.flatnonzero(ranks < 0))
        implied_log_counts = (
            within_target[rare_idx]
            + np.log(self.vocabulary.target_totals)[targets[rare_idx]]
        )
        lookups = {
            "token": rare_tokens.hashes(),
            "ending": rare_tokens.endings(),
            "assumed": implied_log_counts,
        }
        return target_log_probs[positions] + within_target, rare_idx, lookups

    def _tail_gains(self, lookups: DataFrame, key: str) -> DataFrame:
        """Return the score correction (``gain``) per key from scoring its tail tokens by their actual counts."""
        joined = lookups.join(self.vocabulary.tail, ["token", "ending"], "left")
        # Decimal sums are order-independent, so identical texts get exactly the same gain.
        gain = "CAST(nvl(ln(count) - assumed, 0) AS decimal(24, 12))"
        return joined.groupBy(key).agg(
            *sql.to_aliased_columns(gain=f"double(sum({gain}))")
        )

    def token_scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the conditional log-probability of every token and the token count of each text.

        Driver only: looking up tokens in the tail runs a Spark job.
        """
        tokens = Tokens.of(texts)
        tail = self.vocabulary.tail
        scores, rare_idx, lookups = self._head_scores(tokens)
        if tail is not None and len(rare_idx):
            lookups_df = tail.sparkSession.createDataFrame(
                pa.table({"place": rare_idx, **lookups})
            )
            indices, gains = _collect_numpy_columns(
                self._tail_gains(lookups_df, "place")
            )
            scores[indices] += gains
        return scores, tokens.per_text


def _run_averaged_sgd(
    sharded_docs: DataFrame,
    model_bc: Broadcast,
    initial_weights: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Train each shard of (shard, draw, text) rows from the same initial weights and return the averaged weights."""

    def train_shard(shard: pa.Table) -> pa.Table:
        model = model_bc.value
        optimizer = Adam(initial_weights, learning_rate)
        for batch in slice_batches(
            shard.sort_by("draw").combine_chunks().to_batches(), "text", _SLICE_BYTES
        ):
            tokens = Tokens.of(batch["text"])
            for step in model._stream(
                tokens, *model.vocabulary.look_up(tokens)
            ).steps():
                optimizer.step(model.network.gradient(optimizer.weights, *step))
        quantized_weights = np.rint(optimizer.weights * _WEIGHT_SCALE).astype(np.int64)
        return pa.table(
            {"place": np.arange(len(initial_weights)), "units": quantized_weights}
        )

    shard_weights = sharded_docs.groupBy("shard").applyInArrow(
        train_shard, "place bigint, units bigint"
    )
    indices, means = _collect_numpy_columns(
        shard_weights.groupBy("place").agg(
            *sql.to_aliased_columns(mean="sum(units) / count(*)")
        )
    )
    weights = initial_weights.copy()
    weights[indices] = means / _WEIGHT_SCALE
    return weights


def compute_pseudo_likelihoods(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return doc_id, n_tokens, pseudo_log_likelihood and pseudo_perplexity for each (doc_id, text) row.

    Every token is scored, regardless of text length. A text that is null or has no tokens gets a
    log-likelihood of 0 and a null perplexity. Duplicate rows and null IDs are scored normally,
    other columns are ignored, and empty input produces empty output.
    """
    model_bc = model._broadcast_without_tail(docs.sparkSession)
    has_tail = model.vocabulary.tail is not None

    def score_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            tokens = Tokens.of(batch["text"])
            scores, rare_idx, lookups = model_bc.value._head_scores(tokens)
            counts = tokens.per_text
            lookup_structs = pa.record_batch(lookups).to_struct_array()
            doc_scores = np.bincount(owners(counts), scores, len(counts)).astype(
                np.float64
            )
            doc_lookups = pa.ListArray.from_arrays(
                np.searchsorted(rare_idx, lengths_to_offsets(counts)), lookup_structs
            )
            yield {
                "doc_id": batch["doc_id"],
                "n_tokens": counts,
                "score": doc_scores,
                "lookups": doc_lookups,
            }

    schema = (
        f"doc_id bigint, n_tokens bigint, score double, lookups array<{_LOOKUP_TYPE}>"
    )
    scored = map_batches(docs.selectExpr(DOC_ID, TEXT), score_batches, schema)
    if has_tail:
        # Materialize so that ``serial`` is a unique join key regardless of doc_id, and stable across task retries.
        scored = materialize(
            scored.selectExpr("*", "monotonically_increasing_id() AS serial"),
            "head-scores",
        )
        gains = model._tail_gains(
            scored.selectExpr("serial", "inline(lookups)"), "serial"
        )
        scored = scored.join(gains, "serial", "left").selectExpr(
            "doc_id", "n_tokens", "score + nvl(gain, 0) AS score"
        )
    scored = scored.selectExpr("doc_id", "n_tokens", "score AS pseudo_log_likelihood")
    return scored.selectExpr(
        "*", "exp(-try_divide(pseudo_log_likelihood, n_tokens)) AS pseudo_perplexity"
    )
