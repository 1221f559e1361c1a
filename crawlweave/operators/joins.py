"""Joins for heavily skewed data, where a single key may account for a third of all rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from crawlweave.functions import sql
from crawlweave.operators.grouping import union_all
from crawlweave.operators.small_tables import create_literal_df

MAX_LISTED_KEYS = 5_000

# Maximum Bloom filter size in 64-bit words. Each key sets four bits in one word.
FILTER_WORDS = 1 << 20

# Limits on the number and length of values pushed down to a scan. Beyond these, few row groups would be skipped.
MAX_PUSHED_VALUES = 1_000
MAX_PUSHDOWN_BYTES = 256


def look_up(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate that has one row per join key.

    Spark only splits a skewed key across tasks when both sides of the join read directly from a shuffle.
    An aggregate is already partitioned by its key and would not be shuffled again, so it is rebalanced.
    """
    return rows.join(lookup_df.hint("rebalance"), list(keys), how)


def anti_join(
    rows: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys do not appear in ``existing_df``."""
    return look_up(rows, existing_df.select(*keys).distinct(), keys, "left_anti")


def prefilter_with_bloom_filter(
    history: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large history table to the rows that may match a candidate key, without shuffling it.

    Builds a Bloom filter from the candidate keys and broadcasts only its non-zero words. The false positive rate
    is 1 in 5,000 for one million keys and 1 in 30 for eight million, so an exact join must follow.
    """
    key_types = dict(candidates.dtypes)
    key_hash = f"xxhash64({', '.join(f'cast({sql.identifier(key)} AS {key_types[key]})' for key in keys)})"
    word_index = f"({key_hash} & {FILTER_WORDS - 1})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (32, 38, 44, 50)
    )
    bloom_df = candidates.groupBy(*sql.to_aliased_columns(_word=word_index)).agg(
        *sql.to_aliased_columns(_bits=f"bit_or({bitmask})")
    )
    return history.join(
        broadcast(bloom_df),
        expr(f"_word = {word_index} AND (_bits | {bitmask}) = _bits"),
        "left_semi",
    )


def push_down_key_filter(
    history: DataFrame, wanted: DataFrame, column: str
) -> DataFrame:
    """Prefilter a stored history table on the non-null values of a string or integer column in ``wanted``.

    A small set of values is pushed down to the scan, so Parquet can skip row groups by Bloom filter and pages by
    min/max statistics. If there are too many values, or one cannot be inlined in the query plan, all rows are
    read. The result may include non-matching rows, so an exact join must follow.
    """
    identifier = sql.identifier(column)
    is_pushable = f"octet_length(string({identifier})) <= {MAX_PUSHDOWN_BYTES} AND is_valid_utf8(string({identifier}))"
    values_df = (
        wanted.filter(f"{identifier} IS NOT NULL")
        .selectExpr(f"if({is_pushable}, {identifier}, NULL)")
        .distinct()
    )
    values = [value for (value,) in values_df.take(MAX_PUSHED_VALUES + 1)]
    if len(values) > MAX_PUSHED_VALUES or None in values:
        return history
    return history.filter(sql.is_in(identifier, values))


def skew_join(
    skewed: DataFrame,
    large: DataFrame,
    key: str,
    rows_per_task: int = 32,
    max_listed: int = MAX_LISTED_KEYS,
) -> DataFrame:
    """Inner join many small rows to one large row per string key, salting hot keys to spread them across tasks.

    Spark's built-in skew handling measures join input size, so it misses keys with a small input but a
    large output. The ``max_listed`` most frequent keys are therefore collected and salted here, and the
    rest use a plain join. If all keys fit within that limit, unmatched large rows are never shuffled.
    """
    spark = skewed.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    top_key_counts = (
        skewed.dropna(subset=key)
        .groupBy(key)
        .count()
        .orderBy(desc("count"))
        .take(max_listed)
    )
    salt_rows = (
        {key: value, "_salts": min(num_partitions, count // rows_per_task + 1)}
        for value, count in top_key_counts
    )
    salts_df = broadcast(
        create_literal_df(spark, salt_rows, f"{key} string, _salts int")
    )
    salted_df = skewed.join(salts_df, key).selectExpr(
        *skewed.columns, "pmod(hash(*), _salts) AS _salt"
    )
    replicated_df = large.join(salts_df, key).selectExpr(
        *large.columns, "explode(sequence(0, _salts - 1)) AS _salt"
    )
    joined_df = (
        replicated_df.repartition(num_partitions, key, "_salt")
        .join(salted_df, [key, "_salt"])
        .drop("_salt")
    )
    if len(top_key_counts) < max_listed:
        return joined_df
    return union_all(
        [joined_df, large.join(skewed.join(salts_df, key, "left_anti"), key)]
    )
