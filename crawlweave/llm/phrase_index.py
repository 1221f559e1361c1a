"""A positional inverted index with phrase and proximity search, using only built-in Spark operators.

The index is partitioned by document: each task sorts the postings of its documents by term and
writes them as one segment, so building the segments needs no shuffle and frequent terms are spread
across all of them. Term counts are stored alongside the segments.

A search starts from each phrase's rarest term and intersects the other terms' posting lists, shifted by their
offsets. The join key includes (document, position), so frequent terms cause no skew. A single scan fetches the
two shortest posting lists of every phrase; longer lists are read only from segments that still have a candidate.

A *term* is the 64-bit hash of an ASCII-lowercased word, so no term dictionary is needed. A position
that differs from a match by one word is a false positive with probability 2**-64.
"""

import string

from pyspark.sql import DataFrame, SparkSession

from crawlweave.functions import sql
from crawlweave.llm.rows import ROW_KEY, broadcast_if_small
from crawlweave.operators.joins import look_up, prefilter_with_bloom_filter
from crawlweave.session import NO_LOCAL_CHECKSUM_SETTINGS, ScratchSpace, materialize

# All non-alphanumeric ASCII characters. Listing them individually lets the JVM use a lookup table, 3x faster than ranges.
_SEPARATOR_PATTERN = (
    "["
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

# Postings are sorted integers, for which Parquet's delta encoding is smaller and faster than dictionary encoding.
_DELTA_ENCODING_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.writer.version": "v2",
}

_MATCH_COLUMNS = ("doc", "phrase", "start", "length")


def _split_words_with_sentinel(text_expr: str) -> str:
    """Return SQL that splits text into case-preserved words plus an empty-string sentinel. Null text has no words."""
    terminated_expr = f"regexp_replace(concat(coalesce({text_expr}, ''), ' '), {sql.literal('^' + _SEPARATOR_PATTERN)}, '')"
    return f"split({terminated_expr}, {sql.literal(_SEPARATOR_PATTERN)})"


def _fold_case(word: str) -> str:
    # ``translate`` is slow, so use it only where ``lower`` might change non-ASCII characters.
    translated = (
        f"translate({word}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"if(octet_length({word}) = length({word}) OR lower({word}) = {word}, lower({word}), {translated})"


def _hash_term(word: str) -> str:
    return f"xxhash64({_fold_case(word)})"


def extract_terms(text_expr: str) -> str:
    """Return SQL that tokenizes text into the ordered word array expected by ``PhraseIndex.search``."""
    return f"transform(array_remove({_split_words_with_sentinel(text_expr)}, ''), word -> {_fold_case('word')})"


def _select_postings(entries: DataFrame) -> DataFrame:
    return entries.filter("term IS NOT NULL").selectExpr(
        "term", "doc", "position", "_metadata.file_name AS segment"
    )


def _filter_posting_lists(query_terms: DataFrame, postings: DataFrame) -> DataFrame:
    return postings.join(
        broadcast_if_small(query_terms.select("term"), "32"), "term", "left_semi"
    )


def _intersect_postings(
    matches: DataFrame,
    query_terms: DataFrame,
    postings: DataFrame,
    term_count_expr: str,
    slop: int,
) -> DataFrame:
    """Keep the matches whose query terms all occur within ``slop`` of their expected positions.

    ``term_count_expr`` is a SQL expression for the number of terms each phrase has in ``query_terms``.
    """
    expected_positions = (
        matches.join(
            broadcast_if_small(query_terms.select("phrase", "offset", "term")), "phrase"
        )
        .selectExpr("*", f"explode(sequence({-slop}, {slop})) AS shift")
        .selectExpr("*", "start + offset + shift AS position")
    )
    # Force a sort-merge join: postings are far smaller on disk than in memory, so file size could trigger a broadcast.
    match_counts = (
        expected_positions.join(postings.hint("merge"), ["doc", "position", "term"])
        .groupBy(*_MATCH_COLUMNS, "distance", "offset")
        .agg(*sql.to_aliased_columns(shift="min(abs(shift))"))
        .groupBy(*_MATCH_COLUMNS)
        .agg(
            *sql.to_aliased_columns(
                distance="max(greatest(distance, shift))", found="count(*)"
            )
        )
    )
    return (
        match_counts.filter(f"found = {term_count_expr}")
        .drop("found")
        .unionByName(matches.filter(f"{term_count_expr} = 0"))
    )


class PhraseIndex:
    """A phrase index stored in a Parquet folder. Each indexed row is identified by a surrogate key, ``doc``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._segments = f"{folder}/segments"
        entries = spark.read.parquet(self._segments)
        self.postings = _select_postings(entries)
        self.documents = entries.filter("term IS NULL").selectExpr(
            "doc", "row_key", "bigint(position) AS n_words"
        )
        self.term_counts = spark.read.parquet(f"{folder}/terms")

    @classmethod
    def build(cls, docs: DataFrame, folder: str) -> "PhraseIndex":
        """Index every word of the (doc_id, text) rows and write the index to a new folder."""
        # Each document ends with a null-term sentinel entry that maps ``doc`` to its row key. The same task
        # writes the sentinel and the postings, so the ids stay consistent even if that task is retried.
        sentinel_key_expr = "if(word = '', row_key, NULL) AS row_key"
        entries = (
            docs.selectExpr(
                "monotonically_increasing_id() AS doc", f"{ROW_KEY} AS row_key", "text"
            )
            .selectExpr(
                "doc",
                "row_key",
                f"posexplode({_split_words_with_sentinel('text')}) AS (position, word)",
            )
            .selectExpr(
                f"if(word = '', NULL, {_hash_term('word')}) AS term",
                "doc",
                "position",
                sentinel_key_expr,
            )
        )
        writer = entries.sortWithinPartitions("term").write.options(
            **_DELTA_ENCODING_OPTIONS, **NO_LOCAL_CHECKSUM_SETTINGS
        )
        writer.parquet(f"{folder}/segments")
        term_counts = (
            _select_postings(docs.sparkSession.read.parquet(f"{folder}/segments"))
            .groupBy("term")
            .count()
        )
        term_counts.write.options(**NO_LOCAL_CHECKSUM_SETTINGS).parquet(
            f"{folder}/terms"
        )
        return cls(docs.sparkSession, folder)

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase's terms with their offset and ``rarity`` rank, where 1 is the rarest in the corpus.

        Phrases with an out-of-vocabulary term cannot match and are dropped.
        """
        hashed_terms_expr = f"transform(terms, word -> {_hash_term('word')})"
        query_terms = phrases.selectExpr(
            "phrase",
            "size(terms) AS length",
            f"posexplode({hashed_terms_expr}) AS (offset, term)",
        )
        ranked = look_up(
            query_terms,
            prefilter_with_bloom_filter(self.term_counts, query_terms, ["term"]),
            ["term"],
        ).selectExpr(
            *query_terms.columns,
            "row_number() OVER (PARTITION BY phrase ORDER BY count, offset) AS rarity",
            "count(*) OVER (PARTITION BY phrase) AS known",
        )
        return ranked.filter("known = length").drop("known")

    def _postings_of(self, candidates: DataFrame) -> DataFrame:
        """Return the postings of the candidate (doc, segment) rows, reading only their segments."""
        paths = [
            f"{self._segments}/{name}"
            for (name,) in candidates.select("segment").distinct().collect()
        ]
        segment_postings = (
            _select_postings(self._spark.read.parquet(*paths))
            if paths
            else self.postings.limit(0)
        )
        return segment_postings.join(
            broadcast_if_small(candidates.select("doc"), "32"), "doc", "left_semi"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find every occurrence of the (phrase, terms) rows, returning doc, phrase, start, length and distance.

        ``phrase`` is a unique key and ``terms`` is an array of words. Each term may be up to ``slop`` words from its
        expected position relative to the rarest term. ``distance`` is the largest such deviation, or 0 for an exact match.
        """
        with ScratchSpace() as scratch:
            query_terms = scratch.stage(self._by_rarity(phrases), "probes")
            rarest_terms, second_terms, other_terms = (
                query_terms.filter(f"rarity {condition}")
                for condition in ("= 1", "= 2", "> 2")
            )
            short_lists = scratch.stage(
                _filter_posting_lists(query_terms.filter("rarity <= 2"), self.postings),
                "short-lists",
            )
            anchors = (
                short_lists.join(broadcast_if_small(rarest_terms), "term")
                .selectExpr(
                    "doc",
                    "phrase",
                    "position - offset AS start",
                    "length",
                    "0 AS distance",
                )
                .filter(f"start >= {-slop}")
            )
            # The second-rarest term alone prunes nearly all false candidates before the long posting lists are read.
            matches = scratch.stage(
                _intersect_postings(
                    anchors, second_terms, short_lists, "least(length - 1, 1)", slop
                ),
                "matches",
            )
            candidates = (
                short_lists.select("doc", "segment")
                .distinct()
                .join(matches, "doc", "left_semi")
            )
            long_lists = _filter_posting_lists(
                other_terms, self._postings_of(scratch.stage(candidates, "candidates"))
            )
            return materialize(
                _intersect_postings(
                    matches, other_terms, long_lists, "greatest(length - 2, 0)", slop
                ),
                "matches",
            )
