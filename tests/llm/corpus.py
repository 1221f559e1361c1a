"""Synthetic test documents and the edge-case rows that every operator must handle."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CLASHING_COLUMNS = "row_key original serial kept name node position part score ids place terms host size".split()

# Settings that make Spark partition and join small tables like large ones.
MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def generate_text(
    seed: object,
    num_words: int,
    syllables: str = "ba ko mi tu ren sol da vi lun pe zor ak",
) -> str:
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls in either column, empty, blank and very long texts, duplicates, and conflicting IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (903, generate_text("long", 40_000)),
        (904, generate_text("twice", 30)),
        (904, generate_text("twice", 30)),
        (905, generate_text("one of two", 30)),
        (905, generate_text("other of two", 30)),
        (None, generate_text("no id", 30)),
        (None, generate_text("twice", 30)),
        (None, None),
        (-(2**63), "Ünïcödé İ ΣΑΣ 日本語 😀 a b\0c <|endoftext|> it's"),
        (2**63 - 1, "1234 !!! 5"),
    ]


def table(
    spark: SparkSession, rows: list[tuple], schema_ddl: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal column names."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.repartition(3).selectExpr(
        "*", *(f"'extra' AS {name}" for name in CLASHING_COLUMNS)
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, df.select(*columns or "*").collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def min_doc_id(doc_ids) -> int | None:
    return min((doc_id for doc_id in doc_ids if doc_id is not None), default=None)


def load_reference_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))
    tokenizer.encode_special_tokens = True
    return tokenizer


def decode_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
