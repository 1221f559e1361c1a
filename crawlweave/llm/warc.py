"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

``<folder>/bundles`` holds the ``.warc.zst`` files, in which records never span frames.
``<folder>/index`` is a Parquet table that maps each record id to its bundle, frame and offset
within the frame, so reading a record takes one seek and decompresses one frame.
"""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from crawlweave.folders import HadoopDirectory
from crawlweave.functions import sql
from crawlweave.llm import files
from crawlweave.llm.rows import digest, filter_kept_rows
from crawlweave.llm.seekable import Frame, SeekableReader, serialize_with_seek_table
from crawlweave.llm.tasks import (
    Batches,
    iter_rows,
    map_batches,
    chunk_by_size,
    get_shuffle_partitions,
)
from crawlweave.operators.joins import look_up
from crawlweave.session import materialize
from crawlweave.settings import DEFAULT_RUN_TIME, to_utc

FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 64 << 20

# The standard WARC profile for revisit records whose payload is identical to the original's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DOUBLE_CRLF = b"\r\n\r\n"

_PAYLOAD = "binary(coalesce(html, ''))"
_PAGE_KEY = sql.struct(
    page_id="bigint(page_id)", url="string(url)", content=digest(_PAYLOAD)
)

_INDEX_SCHEMA = "record_id string, page_id bigint, bundle string, frame int, offset bigint, length bigint"
_RECORDS_SCHEMA = """page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint,
    record_id string, refers_to_record string, url string, payload binary"""


def _base32(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def _record_id(page: dict, date: str, serial: int | None = None) -> str:
    name = repr((page["page_id"], page["url"], page["content"].hex(), date, serial))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _head(start_line: str, headers: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _DOUBLE_CRLF


def _split_headers(content: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = content.partition(_DOUBLE_CRLF)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def _encode_record(row: dict, date: str) -> tuple[dict, bytes]:
    """Return a page's index entry and serialized record. Page-ID and Refers-To-Page-ID are non-standard headers."""
    page, original = row["row_key"], row["original"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": row["payload_bytes"],
    }
    block = _head("HTTP/1.1 200 OK", http_headers) + (row["payload"] or b"")
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, date, row["serial"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{_base32(row['sha1'])}",
        "Page-ID": page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": original["page_id"],
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    entry = {"record_id": headers["WARC-Record-ID"], "page_id": page["page_id"]}
    return entry, _head("WARC/1.1", headers) + block + _DOUBLE_CRLF


def _decode_record(record: bytes, record_id: str) -> dict:
    headers, body = _split_headers(record)
    http_headers, payload = _split_headers(body[: int(headers["Content-Length"])])
    size = int(http_headers["Content-Length"])
    sha1 = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = headers["WARC-Type"] == "response"
    is_valid = not is_response or (
        len(payload),
        _base32(hashlib.sha1(payload).digest()),
    ) == (size, sha1)
    if headers["WARC-Record-ID"] != record_id or not is_valid:
        raise ValueError(f"record {record_id} is damaged or not where the index says")
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "payload_bytes": size,
        "payload_digest": sha1,
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to,
        "record_id": record_id,
        "refers_to_record": headers.get("WARC-Refers-To"),
        "url": headers["WARC-Target-URI"],
        "payload": payload if is_response else None,
    }


def _build_frame(records: list[tuple[dict, bytes]]) -> tuple[list[dict], Frame]:
    entries, offset = [], 0
    for entry, record in records:
        entries.append(entry | {"offset": offset, "length": len(record)})
        offset += len(record)
    return entries, Frame.of(b"".join(record for _, record in records))


def _plan_records(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return one row per record. Payloads are deduplicated by digest, and duplicates become payload-free revisits."""
    meta_exprs = (
        f"{_PAGE_KEY} AS row_key",
        f"length({_PAYLOAD}) AS payload_bytes",
        f"unhex(sha1({_PAYLOAD})) AS sha1",
    )
    is_large = f"payload_bytes >= {min_revisit_bytes}"
    digests_df = materialize(
        pages_df.selectExpr(
            *meta_exprs, "monotonically_increasing_id() AS serial"
        ).filter(is_large),
        "payloads",
    )
    digests_df = digests_df.selectExpr("*", "row_key.content")
    originals_df = digests_df.groupBy("content").agg(
        *sql.to_aliased_columns(newest="max(struct(row_key, serial))")
    )
    flagged_df = look_up(digests_df, originals_df, ["content"]).selectExpr(
        "*", "serial = newest.serial AS kept"
    )
    flagged_df = materialize(flagged_df, "revisits")
    revisits_df = flagged_df.filter("NOT kept").selectExpr(
        "row_key", "payload_bytes", "sha1", "serial", "newest.row_key AS original"
    )
    # A revisit recomputes its response's record id without a serial, so only responses too small to revisit get one.
    serial_expr = f"if({is_large}, NULL, monotonically_increasing_id()) AS serial"
    responses_df = filter_kept_rows(
        pages_df.select("page_id", "url", "html"), flagged_df, _PAGE_KEY
    )
    responses_df = responses_df.selectExpr(
        *meta_exprs, f"{_PAYLOAD} AS payload"
    ).selectExpr("*", serial_expr)
    return responses_df.unionByName(revisits_df, allowMissingColumns=True)


class WebArchive:
    """A directory of WARC bundles and their index."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        folder = HadoopDirectory(spark, folder).qualified()
        self._index = f"{folder}/index"
        self._bundles = f"{folder}/bundles"

    def write(
        self,
        pages_df: DataFrame,
        captured_at: datetime = DEFAULT_RUN_TIME,
        min_revisit_bytes: int = 0,
        frame_bytes: int = FRAME_BYTES,
        bundle_bytes: int = BUNDLE_BYTES,
    ) -> "WebArchive":
        """Write one WARC record per (page_id, url, html) row. The index must not exist yet.

        The payload is the full html in UTF-8, with null treated as empty. Identical payloads of at least
        ``min_revisit_bytes`` are deduplicated: the row with the largest page_id becomes the response and the
        others become revisits. A null page_id sorts lowest, ties go to the larger url, and exact duplicate
        rows also become revisits. URLs are percent-encoded as needed and default to ``about:blank``. Other
        columns are ignored, and empty input produces no bundles.
        """
        bundles_dir = self._bundles
        date = f"{to_utc(captured_at):%Y-%m-%dT%H:%M:%SZ}"

        def write_bundles(batches: Batches) -> Iterator[list[dict]]:
            records = (_encode_record(row, date) for row in iter_rows(batches))
            frames = map(
                _build_frame,
                chunk_by_size(records, lambda record: len(record[1]), frame_bytes),
            )
            for bundle in chunk_by_size(
                frames, lambda indexed_frame: indexed_frame[1].size, bundle_bytes
            ):
                file_name = files.write_content_addressed(
                    bundles_dir,
                    ".warc.zst",
                    serialize_with_seek_table([frame for _, frame in bundle]),
                )
                for frame_idx, (entries, _) in enumerate(bundle):
                    yield [
                        entry | {"bundle": file_name, "frame": frame_idx}
                        for entry in entries
                    ]

        map_batches(
            _plan_records(pages_df, min_revisit_bytes), write_bundles, _INDEX_SCHEMA
        ).write.parquet(self._index)
        return self

    def index(self) -> DataFrame:
        """Return one row per record with record_id, page_id, bundle, frame, and offset and length within the frame."""
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(self._index)

    def records(self, record_ids_df: DataFrame | None = None) -> DataFrame:
        """Read and validate all records, or only those whose ``record_id`` appears in ``record_ids_df``.

        Returns page_id, payload_bytes, payload_digest, record_type, refers_to, record_id, refers_to_record,
        url and payload. Revisits have a null payload but report the original payload's size and digest.
        """
        bundles_dir = self._bundles

        def read_records(batches: Batches) -> Iterator[list[dict]]:
            for bundle, bundle_entries in groupby(
                iter_rows(batches), itemgetter("bundle")
            ):
                with files.open_file(f"{bundles_dir}/{bundle}") as stream:
                    reader = SeekableReader(stream)
                    for frame_idx, entries in groupby(
                        bundle_entries, itemgetter("frame")
                    ):
                        frame, spans = reader.frame(frame_idx), map(
                            itemgetter("record_id", "offset", "length"), entries
                        )
                        yield [
                            _decode_record(frame[start : start + length], record_id)
                            for record_id, start, length in spans
                        ]

        index_df = (
            self.index()
            if record_ids_df is None
            else self.index().join(record_ids_df, "record_id", "left_semi")
        )
        partitioned_df = index_df.repartitionByRange(
            get_shuffle_partitions(self._spark), "bundle", "frame"
        )
        return map_batches(
            partitioned_df.sortWithinPartitions("bundle", "frame"),
            read_records,
            _RECORDS_SCHEMA,
        )
