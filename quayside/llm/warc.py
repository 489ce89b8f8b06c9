"""Write web pages to Zstandard-compressed WARC archives and read them into a DataFrame.

Each task compresses or decompresses whole archives. Writes use Spark's file commit protocol, so any Hadoop URI works
and task retries leave no orphaned files.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, struct, unhex, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.llm.frames import stored
from quayside.llm.warc_format import (
    EMPTY_FRAME,
    WarcRecord,
    compress_archive,
    format_record,
    read_archive,
    sha1_digest,
)
from quayside.sources.files import Folder, read_files

TARGET_ARCHIVE_BYTES = 32 * 1024**2
ARCHIVE_SUFFIX = ".warc.zst"

_BATCH_BYTES = 4 * 1024**2
_PARALLEL_RENAMES = 32
_URI_SAFE_CHARACTERS = "%:/?#[]@!$&'()*+,;="
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Maps each output column to its WARC header field. The page ID is an extension field.
_FIELD_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": "warc-page-id",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_RECORDS_SCHEMA = (
    f"archive string, offset bigint, {', '.join(f'{name} string' for name in _FIELD_COLUMNS)}, "
    "http_header string, payload binary, error string"
)


def write_archives(
    pages_df: DataFrame,
    location: str,
    captured_at: datetime | None = None,
    archive_bytes: int = TARGET_ARCHIVE_BYTES,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to a new directory, in archives of about ``archive_bytes``.

    Payloads are deduplicated: the page with the smallest ID is stored as a ``response`` and its duplicates as
    ``revisit`` records. Null IDs sort last, and rows tied for the smallest ID are all responses. A null ``html``
    becomes an empty payload, a null URL becomes ``about:blank``, and invalid URI characters are percent-encoded.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("binary"), lit(b""))
    content_hash = unhex(sha2(payload, 256)).alias("content")
    hashed_df = pages_df.select(
        "page_id", col("url").cast("binary"), payload.alias("payload"), content_hash
    )
    first_page = F.min(struct(col("page_id").isNull(), "page_id", "url")).alias("first")
    duplicates_df = (
        hashed_df.groupBy("content")
        .agg(first_page, count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    joined_df = hashed_df.join(
        stored(duplicates_df, "repeated-payloads"), "content", "left"
    )
    is_revisit = col("first").isNotNull() & ~col("page_id").eqNullSafe(
        col("first.page_id")
    )
    records_df = joined_df.select(
        "page_id", "url", "payload", when(is_revisit, col("first")).alias("original")
    )

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_page_record(date, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        for group in _batch_by_size(
            ((record, len(record)) for record in records), archive_bytes
        ):
            yield pa.record_batch(
                {"archive": pa.array([compress_archive(group)], pa.binary())}
            )

    # The text sink writes each value's bytes unchanged and appends a separator, so use a skippable frame as lineSep.
    archives_df = records_df.mapInArrow(build_archives, "archive binary").select(
        col("archive").cast("string")
    )
    archives_df.write.option("maxRecordsPerFile", 1).text(
        location, compression="none", lineSep=EMPTY_FRAME.decode()
    )
    _rename_part_files(Folder(pages_df.sparkSession, location))


def read_archives(
    spark: SparkSession,
    location: str,
    strict: bool = False,
    stream_above: int = 2 * TARGET_ARCHIVE_BYTES,
) -> DataFrame:
    """Read ``.warc.zst`` files recursively, returning one row per record with its ``archive`` and ``offset``.

    A corrupt frame or record produces a row with ``error`` set and null record fields, and reading continues. With
    ``strict``, it fails the job instead. Empty files produce no rows.

    Spark can only load binary files whole, so archives larger than ``stream_above`` bytes are opened by the task and
    streamed frame by frame. This requires a filesystem that Arrow can also access: local, S3, GCS, Azure or HDFS.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))

    def iter_sized_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, int]]:
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                with _open_archive(path, content.as_py()) as archive:
                    for offset, record in read_archive(archive):
                        if strict and isinstance(record, str):
                            raise ValueError(f"{path}, byte {offset}: {record}")
                        row = {"archive": path, **_record_to_row(record)}
                        yield {**row, "offset": offset}, sum(
                            map(len, filter(None, row.values()))
                        )

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(group, schema)
            for group in _batch_by_size(iter_sized_rows(batches), _BATCH_BYTES)
        )

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{ARCHIVE_SUFFIX}", recursiveFileLookup=True
    )
    files_df = read_files(reader, location)
    path = col("_metadata.file_path").alias("path")
    is_large = col("length") > stream_above
    small_files_df = files_df.where(~is_large).select(path, "content")
    large_files_df = files_df.where(is_large).select(path)
    return small_files_df.unionByName(
        large_files_df, allowMissingColumns=True
    ).mapInArrow(parse_archives, _RECORDS_SCHEMA)


def with_original_responses(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the response each revisit refers to, or null if unmatched."""
    responses_df = records_df.where("record_type = 'response'").dropDuplicates(
        ["record_id"]
    )
    originals_df = responses_df.select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    return records_df.drop("original").join(originals_df, "refers_to", "left")


def _rename_part_files(folder: Folder) -> None:
    """Replace each part file's ``.txt`` with the archive suffix, in parallel because object store renames are slow."""
    stems = [
        name.removesuffix(".txt") for name in folder.entries() if name.endswith(".txt")
    ]
    with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
        list(
            pool.map(
                lambda stem: folder.rename(f"{stem}.txt", stem + ARCHIVE_SUFFIX), stems
            )
        )


def _open_archive(uri: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    file_system, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return io.BufferedReader(file_system.open_input_file(path), _BATCH_BYTES)


def _batch_by_size(
    sized_items: Iterable[tuple[object, int]], target_size: int
) -> Iterator[list]:
    batch, batch_size = [], 0
    for item, size in sized_items:
        batch.append(item)
        batch_size += size
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _encode_uri(url: bytes | None) -> str:
    return quote(url or "about:blank", safe=_URI_SAFE_CHARACTERS)


def _build_record_id(page_id: int | None, url: bytes | None, digest: str) -> str:
    """Build a deterministic record ID so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {_encode_uri(url)} {digest}').urn}>"


def _format_page_record(
    date: str,
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    digest = sha1_digest(payload)
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _build_record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return format_record(fields, header.encode() + payload)
    revisit_fields = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _build_record_id(
            original["page_id"], original["url"], digest
        ),
        "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return format_record(fields | revisit_fields, header.encode())


def _record_to_row(record: WarcRecord | str) -> dict:
    if isinstance(record, str):
        return {"error": record}
    header_values = {
        column: record.fields.get(field) for column, field in _FIELD_COLUMNS.items()
    }
    return {
        **header_values,
        "http_header": record.http_header,
        "payload": record.payload,
    }
