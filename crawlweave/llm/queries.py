"""Entry points that run each operator on its full input table, ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from crawlweave.llm.decontamination import benchmark_overlap
from crawlweave.llm.embedding_dedup import find_near_duplicate_vectors
from crawlweave.llm.exact_dedup import find_exact_duplicates
from crawlweave.llm.language_id import LanguageProfiles, identify_languages
from crawlweave.llm.lm_scoring import MaskedModel, compute_pseudo_likelihoods
from crawlweave.llm.main_text import extract_main_text
from crawlweave.llm.near_dedup import find_near_duplicates
from crawlweave.llm.packing import pack_documents, explode_sequence_pieces
from crawlweave.llm.token_shards import TokenShards
from crawlweave.llm.warc import WebArchive
from crawlweave.session import scratch_path
from crawlweave.sources.tables import read_table_all_columns

# DuckDB reference query for ``find_exact_copies``.
EXACT_COPIES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (PARTITION BY content ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY content)
"""

# DuckDB reference query for ``find_benchmark_passages``. Compares every document n-gram with every benchmark window.
BENCHMARK_PASSAGES_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT id, is_item, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
        UNION ALL SELECT item_id, true, text FROM benchmark)
), windows AS (
    SELECT coalesce(id::VARCHAR, '') AS item, least(len(words), 10) AS size,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM split WHERE is_item AND len(words) > 0
), placed AS (
    SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS start FROM split WHERE NOT is_item
), runs AS (
    SELECT row_no, start, size, string_agg(word, ' ') OVER (
        PARTITION BY row_no, size ORDER BY start ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING) AS phrase
    FROM placed, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT row_no, item, unnest(range(start, start + size)) AS place FROM runs JOIN windows USING (phrase, size))
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (row_no) WHERE NOT is_item
"""

# DuckDB reference query for ``find_similar_vectors``. Compares all pairs of vectors within each label.
SIMILAR_VECTORS_SQL = """
WITH RECURSIVE comparable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS parts FROM embeddings
    WHERE len([part FOR part IN embedding IF isfinite(part)]) = len(embedding)
        AND len([part FOR part IN embedding IF part <> 0]) > 0
), links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS neighbour
    FROM comparable one JOIN comparable other ON one.label = other.label AND one.vec_id <> other.vec_id
    WHERE CASE WHEN len(one.parts) = len(other.parts) THEN list_cosine_similarity(one.parts, other.parts) >= 0.98 END
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT neighbour, other FROM reached JOIN links USING (vec_id) WHERE other < neighbour
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalization, and flag one to keep per group."""
    return find_exact_duplicates(
        read_table_all_columns(spark, data_dir, "documents")
    ).drop("identity")


def pack_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, and return each piece with a checksum of its token ids."""
    return explode_sequence_pieces(
        pack_documents(read_table_all_columns(spark, data_dir, "documents"))
    ).drop("ids")


def write_token_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents' token ids to shards, and return one row per document read back from the files."""
    shards = TokenShards(spark, out_dir or scratch_path(spark, "token-shards"))
    written_docs = shards.write(
        read_table_all_columns(spark, data_dir, "documents")
    ).documents()
    return written_docs.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language profiles on a 75% split and predict every document's language. Null ids are never held out."""
    docs = read_table_all_columns(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "lang", "crc32(string(doc_id)) % 4 <=> 2 AS held_out"
    )
    profiles = LanguageProfiles.learn(docs.filter("NOT held_out"))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, and flag one to keep per cluster."""
    return find_near_duplicates(read_table_all_columns(spark, data_dir, "documents"))


def find_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label embeddings with cosine similarity >= 0.98, and flag one to keep per connected component."""
    return find_near_duplicate_vectors(
        read_table_all_columns(spark, data_dir, "embeddings")
    )


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words of each document that lie in a passage of a benchmark item."""
    docs, benchmark = (
        read_table_all_columns(spark, data_dir, name)
        for name in ("documents", "benchmark")
    )
    return benchmark_overlap(docs, benchmark)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on all documents, and score each document by its pseudo-likelihood."""
    docs = read_table_all_columns(spark, data_dir, "documents")
    return compute_pseudo_likelihoods(docs, MaskedModel.train(docs))


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    return extract_main_text(read_table_all_columns(spark, data_dir, "pages"))


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the web pages to a WARC archive, and return one row per record read back from the files."""
    archive = WebArchive(spark, out_dir or scratch_path(spark, "web-archive"))
    records = archive.write(read_table_all_columns(spark, data_dir, "pages")).records()
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
