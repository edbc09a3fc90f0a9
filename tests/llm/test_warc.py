"""The pages and URLs in these tests are synthetic."""

import base64
import hashlib
import io
import struct

import pytest
import zstandard

from tests.comparing import sort_rows, collect_sorted
from tests.llm.corpus import generate_text, write_tables
from winnowry.llm import queries, warc

PAGES_SCHEMA = "page_id bigint, url string, html string"
ROWS = [
    (9, "http://example.org/copy", "<p>é</p>"),
    (4, None, "<p>é</p>"),
    (None, "http://example.org/no-id", "<p>é</p>"),
    (6, "http://example.org/null", None),
    (5, "", ""),
    (7, "http://example.org/a b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (8, "http://example.org/long", generate_text(1, 100_000)),
    *[(3, "http://example.org/twice", "twice")] * 2,
    *[(page_id, f"http://example.org/{page_id}", "hot") for page_id in range(100, 200)],
]


def test_every_page_round_trips_as_response_or_revisit(
    spark, table, tmp_path, any_scale
):
    def build_expected_row(page_id, payload):
        original_id = min(
            other_id
            for other_id, _, html in ROWS
            if other_id is not None and (html or "").encode() == payload
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            *(
                ("response", None)
                if page_id == original_id
                else ("revisit", original_id)
            ),
        )

    result = queries.warc_round_trip(
        spark, write_tables(tmp_path, pages=table(ROWS, PAGES_SCHEMA))
    ).drop("record_id")
    assert collect_sorted(result) == sort_rows(
        build_expected_row(page_id, (html or "").encode()) for page_id, _, html in ROWS
    )


def test_records_are_fetched_by_id_and_small_payloads_are_not_deduplicated(
    spark, table, tmp_path
):
    warc.write_archive(
        table(ROWS, PAGES_SCHEMA),
        str(tmp_path),
        queries.CAPTURED_AT,
        min_revisit_bytes=4,
    )
    records = warc.read_archive(
        spark, str(tmp_path), table([(7,), (9,), (150,)], "page_id bigint")
    )
    assert collect_sorted(records, "page_id", "url", "payload") == sort_rows(
        [
            (
                7,
                "http://example.org/a%20b%0D%0AWARC-Type:%20revisit",
                b"\r\n\r\nWARC/1.1\r\n\r\n",
            ),
            (9, "http://example.org/copy", None),
            (150, "http://example.org/150", b"hot"),
        ]
    )
    originals = warc.read_archive(
        spark, str(tmp_path), records.selectExpr("refers_to_record AS record_id")
    )
    assert collect_sorted(originals, "page_id", "url", "payload") == [
        (4, warc.DEFAULT_URL, "<p>é</p>".encode())
    ]


def test_archive_is_standard_zstd_with_independent_frames(spark, table, tmp_path):
    warc.write_archive(
        table(ROWS, PAGES_SCHEMA).coalesce(1),
        str(tmp_path),
        queries.CAPTURED_AT,
        frame_bytes=2000,
    )
    [path] = tmp_path.glob("*.warc.zst")
    data = path.read_bytes()
    index = spark.read.parquet(f"{tmp_path}/index").orderBy("frame", "offset").collect()
    frame_count, _, magic = struct.unpack("<IBI", data[-9:])
    assert (frame_count, magic) == (
        index[-1].frame + 1,
        0x8F92EAB1,
    ) and frame_count > 10

    frames, stream = [], io.BytesIO(data)
    for compressed_size, _ in struct.iter_unpack(
        "<II", data[-9 - 8 * frame_count : -9]
    ):
        frames.append(zstandard.decompress(stream.read(compressed_size)))
    records = [
        frames[entry.frame][entry.offset : entry.offset + entry.length]
        for entry in index
    ]
    assert (
        b"".join(records)
        == zstandard.ZstdDecompressor()
        .stream_reader(data, read_across_frames=True)
        .read()
    )
    for entry, record in zip(index, records):
        header, _, body = record.partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and f"WARC-Record-ID: <{entry.record_id}>".encode() in header
        )
        assert header.endswith(
            b"Content-Length: %d" % (len(body) - 4)
        ) and body.endswith(b"\r\n\r\n")

    # Corruption in the first frame is detected and does not prevent reading the last frame.
    path.write_bytes(data[:30] + bytes(20) + data[50:])
    assert (
        warc.read_archive(
            spark, str(tmp_path), table([(index[-1].page_id,)], "page_id bigint")
        ).count()
        == 1
    )
    with pytest.raises(Exception, match="Zstd"):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, table, tmp_path):
    assert (
        queries.warc_round_trip(
            spark, write_tables(tmp_path, pages=table([], PAGES_SCHEMA))
        ).collect()
        == []
    )


def test_invalid_utf8_in_url_is_percent_encoded(spark, tmp_path):
    pages = spark.sql(
        "SELECT 1 AS page_id, concat('http://a.example/caf', string(X'E9')) AS url, '' AS html"
    )
    warc.write_archive(pages, str(tmp_path), queries.CAPTURED_AT)
    assert collect_sorted(
        warc.read_archive(spark, str(tmp_path)), "page_id", "url"
    ) == [(1, "http://a.example/caf%E9")]
