"""Tests for Zstandard-compressed WARC archives. All pages, URLs and archive corruption are synthetic."""

import base64
import hashlib
import io
import struct
from datetime import UTC, datetime

import pytest
import zstandard

from quayside.llm.queries import warc_round_trip
from quayside.llm.warc import TARGET_ARCHIVE_BYTES, read_archives, write_archives
from quayside.llm.warc_format import (
    EMPTY_FRAME,
    compress_archive,
    format_record,
    read_archive,
)
from quayside.session import session_settings
from tests.building import create_df
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

PAGES_SCHEMA = "page_id bigint, url string, html string"
FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2025-03-01T00:00:00Z",
}
VALID_RECORD = format_record(FIELDS, b"hello")


def read_payloads_or_errors(archive: bytes, **limits: int) -> list:
    records = read_archive(io.BytesIO(archive), **limits)
    return [
        record if isinstance(record, str) else record.payload for _, record in records
    ]


def test_pages_round_trip_through_standard_zstd_files(spark, tmp_path):
    htmls = [
        *[f"<p>{generate_text(seed, 200)}</p>\r\n\r\nWARC/1.1" for seed in range(300)],
        *EDGE_CASE_TEXTS[1:],
    ]
    pages = create_df(
        spark,
        PAGES_SCHEMA,
        [(i, f"http://a.example/{i} é\r\n", html) for i, html in enumerate(htmls)],
    )
    archive_dir = tmp_path / "crawl [1]"
    write_archives(
        pages.coalesce(1),
        str(archive_dir),
        datetime(2025, 3, 1, tzinfo=UTC),
        archive_bytes=300_000,
    )

    expected = [
        (str(i), f"http://a.example/{i}%20%C3%A9%0D%0A", "2025-03-01T00:00:00Z")
        for i in range(len(htmls))
    ]
    for limit in (TARGET_ARCHIVE_BYTES, 1):
        with session_settings(
            spark, {"spark.sql.sources.binaryFile.maxLength": str(limit)}
        ):
            records_df = read_archives(
                spark, str(archive_dir), stream_above=limit
            ).select("page_id", "url", "date", "payload")
            assert_rows(
                records_df,
                [
                    (*fields, html.encode())
                    for fields, html in zip(expected, htmls, strict=True)
                ],
            )

    first_archive, *other_archives = [
        path.read_bytes() for path in sorted(archive_dir.glob("*.warc.zst"))
    ]
    magic, dict_size = struct.unpack_from("<II", first_archive)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(first_archive[8 : 8 + dict_size])
    )
    record = (
        zstandard.ZstdDecompressor(dict_data=dictionary)
        .decompressobj()
        .decompress(first_archive[8 + dict_size :])
    )
    assert (magic, len(other_archives)) == (0x184D2A5D, 2)
    assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
        htmls[0].encode() + b"\r\n\r\n"
    )


def test_duplicate_payloads_are_stored_under_smallest_page_id(spark, tmp_path):
    rows = [(5, "u", "é"), (3, None, "é"), (3, None, "é"), (None, "v", "é")]
    rows += [(7, "", None), (8, "", ""), (None, "", "x")]
    create_df(spark, PAGES_SCHEMA, rows).write.parquet(str(tmp_path / "pages.parquet"))

    def build_row(
        page_id: int | None, payload: bytes, refers_to: int | None = None
    ) -> tuple:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            "revisit" if refers_to else "response",
            refers_to,
        )

    shared_payload = "é".encode()
    expected = [
        build_row(5, shared_payload, 3),
        build_row(3, shared_payload),
        build_row(3, shared_payload),
        build_row(None, shared_payload, 3),
    ]
    expected += [build_row(7, b""), build_row(8, b"", 7), build_row(None, b"x")]
    assert_rows(warc_round_trip(spark, str(tmp_path)), expected)


def test_reads_uncompressed_dictionary_and_ignores_other_skippable_frames():
    blocks = [generate_text(seed, 100).encode() for seed in range(100)] + [
        bytes(400_000)
    ]
    dictionary = zstandard.train_dictionary(4096, blocks)
    frames = [
        zstandard.ZstdCompressor(dict_data=dictionary).compress(
            format_record(FIELDS, block)
        )
        for block in blocks
    ]
    dict_frame = struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes()
    assert read_payloads_or_errors(dict_frame + EMPTY_FRAME.join(frames)) == blocks
    assert "ictionary" in read_payloads_or_errors(frames[0])[0]


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (zstandard.compress(VALID_RECORD.replace(b"WARC/1.1", b"WARC/9")), "version"),
        (
            zstandard.compress(VALID_RECORD.replace(b"WARC-Date", b"Date")),
            "missing warc-date",
        ),
        (
            zstandard.compress(VALID_RECORD.replace(b"WARC-Type:", b"WARC-Type")),
            "colon",
        ),
        (
            zstandard.compress(VALID_RECORD.replace(b"Length: 5", b"Length: 4")),
            "Content-Length",
        ),
        (zstandard.compress(VALID_RECORD + VALID_RECORD), "Content-Length"),
        (
            zstandard.compress(VALID_RECORD.replace(b"hello", b"jello")),
            "wrong warc-block-digest",
        ),
        (
            zstandard.compress(
                format_record({**FIELDS, "WARC-Payload-Digest": "sha1:A"}, b"")
            ),
            "payload-digest",
        ),
        (zstandard.compress(format_record(FIELDS, bytes(2000))), "at most 1000 bytes"),
        (compress_archive([VALID_RECORD])[:-1] + b"?", "checksum"),
        (b"not an archive", "not a Zstandard frame"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corruption_and_continues_reading(damaged, reason):
    valid_frame = zstandard.compress(VALID_RECORD)
    before, error, after = read_payloads_or_errors(
        valid_frame + damaged + valid_frame, max_record_bytes=1000
    )
    assert before == after == b"hello"
    assert reason in error


def test_reads_and_validates_frames_without_content_size():
    compressor = zstandard.ZstdCompressor(write_content_size=False, write_checksum=True)
    small_frame, large_frame = (
        compressor.compress(format_record(FIELDS, block))
        for block in (b"hello", bytes(400_000))
    )
    assert read_payloads_or_errors(small_frame + large_frame) == [
        b"hello",
        bytes(400_000),
    ]
    size_error, checksum_error, payload = read_payloads_or_errors(
        large_frame + small_frame[:-1] + b"?" + small_frame, max_record_bytes=200_000
    )
    assert "at most 200000 bytes" in size_error
    assert "checksum" in checksum_error
    assert payload == b"hello"


def test_detects_truncation_at_every_offset():
    archive = compress_archive([VALID_RECORD])
    for length in range(1, len(archive)):
        assert [
            type(result)
            for result in read_payloads_or_errors(archive + archive[:length])
        ] == [bytes, str]


def test_corrupt_records_become_error_rows_unless_strict(spark, tmp_path):
    valid_frame = zstandard.compress(VALID_RECORD)
    (tmp_path / "cut.warc.zst").write_bytes(valid_frame + valid_frame[:-3])
    (tmp_path / "empty.warc.zst").write_bytes(b"")
    records_df = read_archives(spark, str(tmp_path), stream_above=1).select(
        "offset", "payload", "error"
    )
    assert_rows(
        records_df,
        [(0, b"hello", None), (len(valid_frame), None, "the frame is cut off")],
    )
    with pytest.raises(Exception, match=f"cut.warc.zst, byte {len(valid_frame)}"):
        read_archives(spark, str(tmp_path), strict=True).collect()


def test_discovers_archives_recursively(spark, tmp_path):
    names = ["a.warc.zst", "segments/1/warc/b.warc.zst", "path=2/c.warc.zst"]
    for name in [*names, "segments/index.cdx.zst"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(
            compress_archive([format_record(FIELDS, name.encode())])
        )
    assert_rows(
        read_archives(spark, str(tmp_path)).select("payload"),
        [(name.encode(),) for name in names],
    )
