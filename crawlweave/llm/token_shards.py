"""Sharded storage for token ids. Each shard file is a compressed, self-indexing wavelet matrix.

``<folder>/manifest`` is a Parquet table of the shards and their start positions, and ``<folder>/shards``
holds the files. Each file starts with a header (magic bytes, token count and section count), followed by
the compressed size of each section and then the sections as Zstandard frames: one for the document
table and one per bit plane. All numbers are little-endian.
"""

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession

from crawlweave.folders import HadoopDirectory
from crawlweave.functions import sql
from crawlweave.llm import files
from crawlweave.llm.arrays import to_binary_array, lengths_to_offsets
from crawlweave.llm.encoding import ID_TYPE, SLICE_BYTES, WORD_BPE, broadcast_encoder
from crawlweave.llm.rows import DOC_ID, TEXT
from crawlweave.llm.tasks import (
    Batches,
    Columns,
    iter_rows,
    map_batches,
    chunk_by_size,
    get_shuffle_partitions,
    slice_batches,
)
from crawlweave.llm.wavelet import BitPlane, WaveletMatrix
from crawlweave.operators.ordering import with_running_total
from crawlweave.session import staged

SHARD_TOKENS = 1 << 21

_MAGIC = b"WAVELET1"
_HEADER = struct.Struct("<8sQQ")
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<i8")]
)


@dataclass(frozen=True)
class Shard:
    """The token ids of a group of complete documents."""

    documents: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def of(cls, documents: Sequence[tuple[int | None, np.ndarray]]) -> "Shard":
        table = np.array(
            [(doc_id or 0, doc_id is None, len(ids)) for doc_id, ids in documents],
            _DOCUMENT_DTYPE,
        )
        return cls(
            table, WaveletMatrix.of(np.concatenate([ids for _, ids in documents]))
        )

    def to_bytes(self) -> bytes:
        compress = zstandard.ZstdCompressor(level=1, write_checksum=True).compress
        sections = [
            compress(self.documents.tobytes()),
            *(compress(plane.packed) for plane in self.matrix.planes),
        ]
        sizes = np.array([len(section) for section in sections], "<i8")
        return b"".join(
            [
                _HEADER.pack(_MAGIC, self.matrix.length, len(sections)),
                sizes.tobytes(),
                *sections,
            ]
        )

    @classmethod
    def read(cls, path: str) -> "Shard":
        with files.open_file(path) as stream:
            magic, length, num_sections = _HEADER.unpack(stream.read(_HEADER.size))
            if magic != _MAGIC:
                raise ValueError(f"{path} is not a token shard")
            sizes = np.frombuffer(stream.read(8 * num_sections), "<i8").tolist()
            table, *planes = (zstandard.decompress(stream.read(size)) for size in sizes)
        return cls(
            np.frombuffer(table, _DOCUMENT_DTYPE),
            WaveletMatrix([BitPlane(plane, length) for plane in planes]),
        )

    @cached_property
    def offsets(self) -> np.ndarray:
        return lengths_to_offsets(self.documents["n_tokens"])

    def doc_ids(self, indices: np.ndarray) -> pa.Array:
        return pa.array(
            self.documents["doc_id"][indices],
            mask=self.documents["id_is_null"][indices],
        )


class TokenShards:
    """A directory of token shards. A *position* is a token's offset in the whole corpus, ordered by doc_id."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        folder = HadoopDirectory(spark, folder).qualified()
        self._manifest = f"{folder}/manifest"
        self._shards = f"{folder}/shards"

    def write(
        self,
        docs_df: DataFrame,
        tokenizer_file: str = WORD_BPE,
        end_id: int = 2,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenShards":
        """Tokenize (doc_id, text) rows, append ``end_id`` to each document and write the shards.

        The manifest must not exist yet. A shard is closed once it reaches ``shard_tokens``, always at a
        document boundary, so documents are never split. Null or empty text is encoded as just ``end_id``.
        Rows are not deduplicated; ties on doc_id are broken by a hash of the text, and null doc_ids sort
        last. Other columns are ignored, and empty input produces no shards.
        """
        encoder = broadcast_encoder(self._spark, tokenizer_file)
        shards_dir = self._shards

        def tokenize(batches: Batches) -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in slice_batches(batches, "text", SLICE_BYTES):
                ids, offsets = encoder.value.encode(batch["text"], end_id)
                yield from zip(
                    batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
                )

        def write_shards(batches: Batches) -> Iterator[list[dict]]:
            for shard in map(
                Shard.of,
                chunk_by_size(tokenize(batches), lambda doc: len(doc[1]), shard_tokens),
            ):
                file_name = files.write_content_addressed(
                    shards_dir, ".wavelet", shard.to_bytes()
                )
                yield [
                    {
                        "file": file_name,
                        "n_docs": len(shard.documents),
                        "n_tokens": shard.matrix.length,
                    }
                ]

        keyed_df = docs_df.selectExpr(DOC_ID, "text", "xxhash64(text) AS tie")
        sort_keys = keyed_df["doc_id"].asc_nulls_last(), "tie"
        sorted_df = (
            keyed_df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .selectExpr("doc_id", TEXT)
        )
        shards_df = map_batches(
            sorted_df, write_shards, "file string, n_docs bigint, n_tokens bigint"
        ).selectExpr(
            "*",
            "0 AS corpus",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS serial",
        )
        with staged(shards_df, "shards") as staged_df:
            totals_df = with_running_total(
                staged_df, "reached", ["corpus"], "serial", "part", "n_tokens"
            )
            totals_df.selectExpr(
                "file", "reached - n_tokens AS start", "n_tokens", "n_docs"
            ).write.parquet(self._manifest)
        return self

    def manifest(self) -> DataFrame:
        """Return one row per shard with file, start, n_tokens and n_docs."""
        return self._spark.read.parquet(self._manifest)

    def _each_shard(
        self, func: Callable[[Shard, int], Iterable[Columns]], schema_ddl: str
    ) -> DataFrame:
        shards_dir = self._shards

        def read_shards(batches: Batches) -> Iterator[Columns]:
            for row in iter_rows(batches):
                yield from func(Shard.read(f"{shards_dir}/{row['file']}"), row["start"])

        files_df = (
            self.manifest()
            .select("file", "start")
            .repartitionByRange(get_shuffle_partitions(self._spark), "start")
        )
        return map_batches(
            files_df.sortWithinPartitions("start"), read_shards, schema_ddl
        )

    def documents(self) -> DataFrame:
        """Read all documents as doc_id, start, n_tokens and ids (packed little-endian 32-bit integers)."""

        def decode_shard(shard: Shard, start: int) -> Iterator[Columns]:
            ids = shard.matrix.values()
            num_docs = len(shard.documents)
            for doc_start, doc_end in pairwise([*range(0, num_docs, 512), num_docs]):
                offsets = shard.offsets[doc_start : doc_end + 1]
                yield {
                    "doc_id": shard.doc_ids(np.arange(doc_start, doc_end)),
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        ids[offsets[0] : offsets[-1]].astype(ID_TYPE),
                        offsets - offsets[0],
                    ),
                }

        return self._each_shard(
            decode_shard, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def counts(self, token_ids: Iterable[int]) -> DataFrame:
        """Return token_id and occurrences for each given id, counted using only rank queries."""
        unique_ids = sorted(set(token_ids))

        def count_tokens(shard: Shard, _start: int) -> Iterator[Columns]:
            yield {
                "token_id": unique_ids,
                "found": [shard.matrix.count(token_id) for token_id in unique_ids],
            }

        shard_counts_df = self._each_shard(
            count_tokens, "token_id bigint, found bigint"
        )
        return shard_counts_df.groupBy("token_id").agg(
            *sql.to_aliased_columns(occurrences="sum(found)")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return the position, doc_id and in-document offset of each occurrence of a token, using select queries."""

        def find_occurrences(shard: Shard, start: int) -> Iterator[Columns]:
            matches = shard.matrix.occurrences(token_id)
            doc_idx = np.searchsorted(shard.offsets, matches, "right") - 1
            yield {
                "position": start + matches,
                "doc_id": shard.doc_ids(doc_idx),
                "offset": matches - shard.offsets[doc_idx],
            }

        return self._each_shard(
            find_occurrences, "position bigint, doc_id bigint, offset bigint"
        )

    def tokens_at(self, positions_df: DataFrame) -> DataFrame:
        """Look up the token_id at each ``position``, reading only the shards needed.

        Positions outside the corpus are dropped.
        """
        shards_dir = self._shards

        def look_up_tokens(batches: Batches) -> Iterator[Columns]:
            read_shard = lru_cache(maxsize=1)(Shard.read)
            for batch in batches:
                for file_name in pc.unique(batch["file"]):
                    shard_rows = batch.filter(pc.equal(batch["file"], file_name))
                    token_ids = read_shard(f"{shards_dir}/{file_name}").matrix.access(
                        shard_rows["within"].to_numpy()
                    )
                    yield {"position": shard_rows["position"], "token_id": token_ids}

        stride_expr = f"explode(sequence(start div {SHARD_TOKENS}, (start + n_tokens) div {SHARD_TOKENS})) AS stride"
        matched_df = (
            positions_df.selectExpr(
                "bigint(position) AS position", f"position div {SHARD_TOKENS} AS stride"
            )
            .join(self.manifest().selectExpr("*", stride_expr), "stride")
            .filter("position >= start AND position < start + n_tokens")
            .selectExpr("file", "position", "position - start AS within")
        )
        sorted_df = matched_df.repartitionByRange("position").sortWithinPartitions(
            "position"
        )
        return map_batches(
            sorted_df, look_up_tokens, "position bigint, token_id bigint"
        )
