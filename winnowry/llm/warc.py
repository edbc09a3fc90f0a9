"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a directory of bundles plus a Parquet ``index`` table, which maps each ``record_id`` and ``page_id`` to
its ``bundle``, ``frame``, and ``offset`` and ``length`` within the frame. Payloads are deduplicated: each is stored
once in a response record, and other pages with the same payload get revisit records that reference it.
"""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from winnowry.llm import documents, task_files
from winnowry.llm.batches import rebatch_by_size
from winnowry.llm.seekable import BundleReader, BundleWriter
from winnowry.operators.joins import lookup
from winnowry.session import get_parallelism
from winnowry.sources.scratch import materialize

INDEX_DIR = "index"
FRAME_BYTES = 2**18

# Standard WARC profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DEFAULT_URL = "about:blank"

_BLANK_LINE = b"\r\n\r\n"
_BLOCK_BYTES = 2**22
_NEIGHBOURING_FRAMES = 8

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "url": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    frame_bytes: int = FRAME_BYTES,
    columns: tuple[str, str, str] = ("page_id", "url", "html"),
) -> None:
    """Write a new archive with one record per page. ``columns`` names the id, URL and content columns.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest id becomes
    the response record. Null ids sort last, and ties are broken by hash. Null content is written as an empty
    payload, and a large payload extends its frame. A null URL is written as ``about:blank``; whitespace, control
    and non-ASCII characters in URLs are percent-encoded. Record ids are derived from the page id, URL and payload,
    so duplicate rows produce duplicate records. Empty input produces an empty index.
    """
    page_id, url, content = map(F.col, columns)
    payload = F.coalesce(content.cast("binary"), F.lit(b""))
    rows = pages.select(page_id.cast("bigint"), url.cast("binary"), payload).toDF(
        "page_id", "url", "payload"
    )
    # Deduplicate payloads by SHA-256 because SHA-1 is vulnerable to collision attacks.
    rows = rows.withColumn("content", F.sha2("payload", 256))
    rows = rows.withColumn(
        "name", F.md5(F.to_json(F.struct("page_id", "url", "content")))
    )
    originals = (
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.min(documents.sort_key("page_id", "name", "url")).alias("original"),
            F.count("*").alias("pages"),
        )
        .where("pages > 1")
    )
    records = lookup(
        rows, materialize(originals.drop("pages"), "originals"), "content"
    ).drop("content")
    write_partition = partial(
        _write_bundle,
        folder=task_files.qualify_path(pages.sparkSession, folder),
        date=f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        frame_bytes=frame_bytes,
    )
    records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{folder}/{INDEX_DIR}"
    )


def read_archive(
    spark: SparkSession, folder: str, filter_ids: DataFrame | None = None
) -> DataFrame:
    """Read an archive's records, optionally limited to ``filter_ids`` (a single ``record_id`` or ``page_id`` column).

    Only frames containing a requested record are read. ``payload_bytes`` and ``payload_digest`` (base32 SHA-1)
    describe the page's full payload, and each response's ``payload`` is validated against them. Revisit records
    have a null ``payload`` and reference the response through ``refers_to`` and ``refers_to_record``.
    """
    entries = spark.read.parquet(f"{folder}/{INDEX_DIR}")
    if filter_ids is not None:
        entries = entries.join(filter_ids, filter_ids.columns, "semi")
    frames = (
        entries.withColumn("stretch", F.expr(f"frame div {_NEIGHBOURING_FRAMES}"))
        .repartition(get_parallelism(spark), "bundle", "stretch")
        .groupBy("bundle", "stretch", "frame")
        .agg(F.collect_list("offset").alias("offsets"))
        .sortWithinPartitions("bundle", "frame")
    )
    read_partition = partial(
        _read_frames, folder=task_files.qualify_path(spark, folder)
    )
    return frames.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def _compute_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _make_record_id(page: Mapping) -> str:
    return uuid.UUID(page["name"], version=3).urn


def _format_target_uri(page: Mapping) -> str:
    return quote(page["url"] or DEFAULT_URL, safe=string.punctuation)


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _format_record(page: Mapping, record_id: str, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    block = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{_compute_digest(payload)}",
        "Page-ID": page["page_id"],
    }
    if original is None or original["name"] == page["name"]:
        block += payload
    else:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{_make_record_id(original)}>",
            "WARC-Refers-To-Target-URI": _format_target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def _parse_header(data: bytes, start: int) -> tuple[dict[str, str], int]:
    """Parse the header at offset ``start`` and return its fields and the offset of the body."""
    end = data.index(_BLANK_LINE, start)
    return dict(
        line.split(": ", 1) for line in data[start:end].decode().split("\r\n")[1:]
    ), end + len(_BLANK_LINE)


def _parse_record(frame: bytes, offset: int) -> dict:
    fields, block_start = _parse_header(frame, offset)
    http_headers, payload_start = _parse_header(frame, block_start)
    record = {
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "record_type": fields["WARC-Type"],
        "refers_to": (
            int(fields["Refers-To-Page-ID"]) if "Refers-To-Page-ID" in fields else None
        ),
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "url": fields["WARC-Target-URI"],
    }
    if record["record_type"] == "revisit":
        return record | {"refers_to_record": fields["WARC-Refers-To"].strip("<>")}
    payload = frame[payload_start : block_start + int(fields["Content-Length"])]
    if (len(payload), _compute_digest(payload)) != (
        record["payload_bytes"],
        record["payload_digest"],
    ):
        raise OSError(
            f"the payload of {record['record_id']} does not match its length and digest"
        )
    return record | {"payload": payload}


def _write_bundle(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, frame_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages to one bundle and yield their index entries."""
    if (first_batch := next(batches, None)) is None:
        return
    file_name = task_files.generate_file_name(".warc.zst")
    with task_files.create(folder, file_name) as sink:
        writer = BundleWriter(sink, frame_bytes)
        for batch in rebatch_by_size(
            chain([first_batch], batches), "payload", _BLOCK_BYTES
        ):
            entries = []
            for page in batch.to_pylist():
                record_id = _make_record_id(page)
                record = _format_record(page, record_id, date)
                entries.append(
                    (
                        record_id,
                        page["page_id"],
                        file_name,
                        *writer.add(record),
                        len(record),
                    )
                )
            yield pa.record_batch(list(zip(*entries)), schema=_INDEX_SCHEMA)
        writer.finish()


def _read_frames(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    requested_frames = chain.from_iterable(batch.to_pylist() for batch in batches)
    for file_name, frames in groupby(requested_frames, itemgetter("bundle")):
        with task_files.open_seekable(folder, file_name) as source:
            reader = BundleReader(source)
            for entry in frames:
                frame = reader.frame(entry["frame"])
                yield pa.RecordBatch.from_pylist(
                    [_parse_record(frame, offset) for offset in entry["offsets"]],
                    _RECORD_SCHEMA,
                )
