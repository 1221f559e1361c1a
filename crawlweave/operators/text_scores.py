"""Language detection and sentiment scoring with lexicons of any size.

A small lexicon is inlined in the query plan as a hash table, so posts are scored without a shuffle.
A larger one is joined to the posts' tokens. Both strategies produce the same scores.
"""

from collections import defaultdict

from pyspark.sql import DataFrame

from crawlweave.functions import sql, text
from crawlweave.operators.grouping import union_all
from crawlweave.operators.joins import look_up, anti_join
from crawlweave.session import materialize

# Text score columns read by a mapping's computed fields.
LANGUAGE = "_language"
SENTIMENT = "_sentiment_score"

# Size limits for inlining a lexicon in the query plan.
MAX_INLINE_ROWS, MAX_INLINE_CHARS = 5_000, 1 << 20
_NUM_BUCKETS = 512

# Negations, intensifiers and diminishers in English, German, Spanish and Vietnamese, mapped to the
# multiplier that each applies to the polarity of the next word.
DEFAULT_MODIFIERS = {
    **dict.fromkeys(
        "not no never nicht kein keine nie nunca không chẳng chưa".split(), -0.5
    ),
    **dict.fromkeys("very really extremely sehr wirklich muy rất quá".split(), 1.3),
    **dict.fromkeys("slightly somewhat etwas algo hơi".split(), 0.5),
}


def _vote_language(votes: str) -> str:
    """Return (language, stopword_hits) for the most frequent language in ``votes``; a tie gives 'unknown'.

    ``votes`` is an array with one language per stopword match.
    """
    vote_count = sql.struct(
        hits=f"size(filter({votes}, vote -> vote = candidate))", lang="candidate"
    )
    top_hits, runner_up_hits = (
        f"coalesce(get(ranked, {rank}).hits, 0L)" for rank in (0, 1)
    )
    winner = sql.struct(
        language=f"if({top_hits} > {runner_up_hits}, ranked[0].lang, 'unknown')",
        stopword_hits=top_hits,
    )
    return sql.let(
        "ranked",
        f"sort_array(transform(array_distinct({votes}), candidate -> {vote_count}), false)",
        winner,
    )


def _other_columns(posts: DataFrame) -> list[str]:
    return [name for name in posts.columns if name != "post_text"]


def inline_lexicon(lexicon: DataFrame) -> str | None:
    """Return a SQL expression that looks up ``word`` in the lexicon, or None if it is too large to inline.

    Spark map lookups are linear scans, so the words are hash-bucketed into many small maps.
    """
    bucket_expr = f"pmod(hash(word), {_NUM_BUCKETS})"
    entries_df = lexicon.dropna(subset="word").selectExpr(
        bucket_expr, "word", "if(is_stopword, lang, NULL)", "double(polarity)"
    )
    if len(rows := entries_df.take(MAX_INLINE_ROWS + 1)) > MAX_INLINE_ROWS:
        return None
    entries_by_word = defaultdict(list)
    buckets = [{} for _ in range(_NUM_BUCKETS)]
    for bucket_id, word, *attributes in rows:
        entries_by_word[bucket_id, word].append(attributes)
    for (bucket_id, word), attributes in entries_by_word.items():
        languages, polarities = (
            [value for value in column if value is not None]
            for column in zip(*attributes)
        )
        mean_polarity = sum(polarities) / len(polarities) if polarities else None
        buckets[bucket_id][word] = {"stopword_of": languages, "polarity": mean_polarity}
    hash_table = sql.constant(
        buckets,
        "array<map<string, struct<stopword_of: array<string>, polarity: double>>>",
    )
    return (
        f"{hash_table}[{bucket_expr}][word]"
        if len(hash_table) <= MAX_INLINE_CHARS
        else None
    )


def _score_inline(post_text: str, lookup_expr: str) -> str:
    """Return a struct of the same scores as ``_score_with_join``, using the lookup from ``inline_lexicon``."""
    scores = sql.struct(
        winner=sql.let(
            "votes",
            "flatten(array_compact(entries.stopword_of))",
            _vote_language("votes"),
        ),
        token_count="bigint(size(entries))",
        scored_tokens="bigint(size(polarities))",
        sentiment_score="aggregate(polarities, 0D, (total, one) -> total + one) / greatest(size(polarities), 1)",
    )
    scores = sql.let("polarities", "array_compact(entries.polarity)", scores)
    return sql.let(
        "entries", f"transform({text.tokens(post_text)}, word -> {lookup_expr})", scores
    )


def _score_with_join(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    keys = _other_columns(posts)
    entries_df = lexicon.groupBy("word").agg(
        *sql.to_aliased_columns(
            stopword_of="collect_list(if(is_stopword, lang, NULL))",
            polarity="avg(polarity)",
        )
    )
    tokens_df = posts.selectExpr(
        *keys, f"explode_outer({text.tokens('post_text')}) AS word"
    )
    aggregations = {
        "token_count": "count(word)",
        "scored_tokens": "count(polarity)",
        "sentiment_score": "coalesce(avg(polarity), 0D)",
    }
    return (
        look_up(tokens_df, entries_df, ["word"], "left")
        .groupBy(*keys)
        .agg(
            *sql.to_aliased_columns(
                aggregations, votes="flatten(collect_list(stopword_of))"
            )
        )
        .selectExpr(*keys, f"{_vote_language('votes')} AS winner", *aggregations)
    )


def score_texts(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Replace ``post_text`` with language, stopword_hits, token_count, scored_tokens and sentiment_score.

    The other columns must form a unique key. A word listed in several languages gets its mean polarity.
    """
    keys = _other_columns(posts)
    if lookup_expr := inline_lexicon(lexicon):
        scored_df = posts.select(
            *keys, sql.evaluate_once("_own", _score_inline("post_text", lookup_expr))
        ).select(*keys, "_own.*")
    else:
        scored_df = _score_with_join(posts, lexicon)
    return scored_df.select(
        *keys, "winner.*", "token_count", "scored_tokens", "sentiment_score"
    )


def detect_languages(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    return score_texts(posts, lexicon).drop("scored_tokens", "sentiment_score")


def score_sentiment(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    return score_texts(posts, lexicon).drop("language", "stopword_hits", "token_count")


def with_joined_scores(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Replace ``post_text`` with ``LANGUAGE`` and ``SENTIMENT`` by joining to a lexicon of any size."""
    score_columns = sql.to_aliased_columns(
        {LANGUAGE: "winner.language", SENTIMENT: "sentiment_score"}
    )
    return _score_with_join(posts, lexicon).select(
        *_other_columns(posts), *score_columns
    )


def with_inline_scores(posts: DataFrame, post_text: str, lookup_expr: str) -> DataFrame:
    """Add ``LANGUAGE`` and ``SENTIMENT`` for a text expression, using the lookup from ``inline_lexicon``."""
    score_columns = (
        f"_own.winner.language AS {LANGUAGE}",
        f"_own.sentiment_score AS {SENTIMENT}",
    )
    return posts.selectExpr(
        "*", f"{_score_inline(post_text, lookup_expr)} AS _own"
    ).selectExpr("* EXCEPT (_own)", *score_columns)


def learn_polarities(
    posts: DataFrame,
    lexicon: DataFrame,
    significance: float = 3.0,
    smoothing: float = 5.0,
) -> DataFrame:
    """Infer (word, polarity) for out-of-lexicon words that co-occur with positive or negative words.

    A text's sentiment is the mean polarity of its lexicon words. A word's polarity is the mean deviation from the
    overall average sentiment across the distinct texts containing it. The word is kept only if that deviation
    exceeds ``significance`` standard errors. ``smoothing`` is a pseudocount of neutral texts that shrinks the
    polarity of rare words toward 0.
    """
    texts_df = materialize(
        posts.select("post_text")
        .distinct()
        .selectExpr("sha2(post_text, 256) AS key", "*"),
        "texts",
    )
    sentiment_df = materialize(
        score_sentiment(texts_df, lexicon).filter("scored_tokens > 0"), "moods"
    )
    mean, stddev = sentiment_df.selectExpr(
        "avg(sentiment_score)", "stddev_pop(sentiment_score)"
    ).first()
    occurrences_df = texts_df.join(sentiment_df, "key").selectExpr(
        f"explode(array_distinct({text.tokens('post_text')})) AS word",
        f"sentiment_score - {sql.literal(mean or 0.0)} AS lean",
    )
    word_stats_df = occurrences_df.groupBy("word").agg(
        *sql.to_aliased_columns(texts="count(*)", lean="sum(lean)")
    )
    significant_df = word_stats_df.filter(
        f"abs(lean) > {sql.literal(significance * (stddev or 1.0))} * sqrt(texts)"
    )
    polarity = f"greatest(-1D, least(1D, lean / (texts + {sql.literal(smoothing)}))) AS polarity"
    return anti_join(significant_df, lexicon, ["word"]).selectExpr("word", polarity)


def score_sentiment_with_modifiers(
    posts: DataFrame, polarities: DataFrame, modifiers: DataFrame
) -> DataFrame:
    """Replace ``post_text`` with scored_tokens and sentiment_score, scaling each word by its preceding modifiers.

    The factors of consecutive (word, factor) modifiers are multiplied, as in "not very good". Punctuation or
    any other word ends their scope.
    """
    keys = _other_columns(posts)
    vocabulary_df = union_all(
        [polarities.select("word", "polarity"), modifiers.select("word", "factor")]
    ).dropna(thresh=2)
    entries_df = vocabulary_df.groupBy("word").agg(
        *sql.to_aliased_columns(polarity="avg(polarity)", factor="avg(factor)")
    )
    tokens_df = posts.selectExpr(
        *keys, f"posexplode_outer({text.clause_tokens('post_text')}) AS (place, word)"
    )
    matched_tokens = "sort_array(collect_list(if(coalesce(polarity, factor) IS NULL, NULL, struct(place, polarity, factor))))"
    active_factor = "if(hit.place = state.place + 1, state.factor, 1D)"
    next_state = sql.struct(
        place="hit.place",
        factor=f"coalesce({active_factor} * hit.factor, 1D)",
        total=f"state.total + greatest(-1D, least(1D, coalesce({active_factor} * hit.polarity, 0D)))",
    )
    total_polarity = f"aggregate(hits, {sql.struct(place='0', factor='1D', total='0D')}, (state, hit) -> {next_state}).total"
    return (
        look_up(tokens_df, entries_df, ["word"], "left")
        .groupBy(*keys)
        .agg(
            *sql.to_aliased_columns(
                hits=matched_tokens, scored_tokens="count(polarity)"
            )
        )
        .selectExpr(
            *keys,
            "scored_tokens",
            f"{total_polarity} / greatest(scored_tokens, 1) AS sentiment_score",
        )
    )
