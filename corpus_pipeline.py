"""Pipeline that turns a dataset's ``documents`` table into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages but the
last are filters that leave the schema unchanged. Every stage supports texts of any length, treats a null doc_id
as a regular id, allows extra columns with any name, and returns an empty result for empty input.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crawlweave.llm.decontamination import drop_contaminated
from crawlweave.llm.exact_dedup import drop_exact_duplicates
from crawlweave.llm.language_id import LanguageProfiles, drop_unknown_languages
from crawlweave.llm.near_dedup import drop_near_duplicates
from crawlweave.llm.packing import pack_documents, explode_sequence_pieces
from crawlweave.session import ScratchSpace, configure, materialize
from crawlweave.sources.tables import read_table_all_columns


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Train language profiles on the labelled documents and keep those detected as a known language.

    If ``languages`` is given, only those languages are kept. Texts that are null, empty or have no letters are
    dropped. Rows with a null lang are excluded from training but still classified. Ties are broken by language
    name, and duplicate rows are kept or dropped together.
    """
    configure(spark)
    return drop_unknown_languages(
        docs, LanguageProfiles.learn(docs), languages=languages
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, if at all, keeping the smallest doc_id.

    Null text is treated as empty, null doc_ids sort last, and duplicate rows are reduced to one.
    """
    configure(spark)
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id in each cluster of near-duplicates (five-word shingles, similarity threshold 0.8).

    Null text is treated as empty, null doc_ids sort last, and duplicate rows are reduced to one.
    """
    configure(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a ten-word n-gram with an item in the dataset's ``benchmark`` table.

    Shorter items must match in full. Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table_all_columns(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into 2048-token sequences and return each chunk with its position and token ids.

    Null or empty text yields only the end token, long texts are split, and duplicate rows are each packed.
    """
    return explode_sequence_pieces(pack_documents(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, languages: Collection[str] | None = None
) -> DataFrame:
    """Run all stages, keeping every known language unless ``languages`` is given.

    Between stages, the documents are materialized to the shared directory and read back. Each intermediate output
    is deleted once the next is written. The last one is retained because the returned DataFrame reads from it.
    """
    docs = read_table_all_columns(spark, sf_dir, "documents")
    stages = dict(STAGES) | {
        "language_id": partial(keep_known_languages, languages=languages)
    }
    *filter_stages, final_stage = stages
    with ScratchSpace() as scratch:
        for name in filter_stages:
            with scratch.pop_all():
                write_output = (
                    materialize if name == filter_stages[-1] else scratch.stage
                )
                docs = write_output(stages[name](spark, docs, sf_dir), name)
    return stages[final_stage](spark, docs, sf_dir)
