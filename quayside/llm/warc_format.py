"""Serialize and parse WARC 1.1 records, following the IIPC's "Zstandard Compression for WARC Files 1.0".

An archive may begin with a skippable frame containing an optionally compressed dictionary. Each record is then stored
as one Zstandard frame, so it can be read independently. All other skippable frames are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

MAX_RECORD_BYTES = 1024**3

# Magic numbers for skippable frames, the skippable dictionary frame, and an uncompressed dictionary.
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_DICTIONARY_MAGIC = b"\x37\xa4\x30\xec"

EMPTY_FRAME = struct.pack("<II", _SKIPPABLE_MAGIC_RANGE[0], 0)

_SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_BLANK_LINE = b"\r\n\r\n"
_DICTIONARY_BYTES = 32 * 1024
_DICTIONARY_SAMPLES = 256
_RLE_BLOCK_TYPE = 1
_MAX_FRAME_HEADER_BYTES = 18
_SEARCH_CHUNK_BYTES = 64 * 1024


class CorruptRecordError(ValueError):
    """Raised when a frame or record fails validation."""


class WarcRecord(NamedTuple):
    """A parsed record with lowercase ``fields`` keys. If the block is an HTTP message, ``payload`` is its body."""

    fields: dict[str, str]
    http_header: str | None
    payload: bytes


def sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest in WARC's ``sha1:<base32>`` format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and length and omitting fields that are None."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        _SUPPORTED_VERSIONS[-1],
        *[
            f"{name}: {value}"
            for name, value in all_fields.items()
            if value is not None
        ],
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def compress_archive(records: Sequence[bytes]) -> bytes:
    """Compress records into an archive, using a dictionary trained on a sample if there are enough records."""
    samples = [
        record[:_DICTIONARY_BYTES]
        for record in records[:: len(records) // _DICTIONARY_SAMPLES + 1]
    ]
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=512, d=8)
        compressed_dict = zstandard.compress(dictionary.as_bytes())
        dict_frame = (
            struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(compressed_dict))
            + compressed_dict
        )
    except zstandard.ZstdError:
        dictionary, dict_frame = None, b""
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return b"".join([dict_frame, *map(compressor.compress, records)])


def read_archive(
    archive: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[tuple[int, WarcRecord | str]]:
    """Yield each frame's offset with its record or an error message, resuming at the next frame after an error.

    ``archive`` must be seekable. Only one frame is held in memory at a time.
    """
    offset = 0
    archive_size = archive.seek(0, io.SEEK_END)
    decompressor = zstandard.ZstdDecompressor()
    while offset < archive_size:
        try:
            magic, size = struct.unpack("<II", _read_range(archive, offset, offset + 8))
            end = (
                offset + 8 + size
                if magic in _SKIPPABLE_MAGIC_RANGE
                else _find_frame_end(archive, offset, archive_size)
            )
            if end > archive_size:
                raise CorruptRecordError("the frame is cut off")
            content = None
            if magic not in _SKIPPABLE_MAGIC_RANGE:
                content = _decompress(
                    decompressor, _read_range(archive, offset, end), max_record_bytes
                )
            elif magic == _DICTIONARY_FRAME_MAGIC and offset == 0:
                decompressor = _build_dictionary_decompressor(
                    _read_range(archive, 8, end), max_record_bytes
                )
        except (CorruptRecordError, struct.error, zstandard.ZstdError) as error:
            yield offset, str(error)
            offset = _find_next_frame(archive, offset + 1, archive_size)
            continue
        if content is not None:
            try:
                yield offset, parse_record(content)
            except CorruptRecordError as error:
                yield offset, str(error)
        offset = end


def parse_record(content: bytes) -> WarcRecord:
    """Parse one record, validating its version, mandatory fields, length and SHA-1 digests."""
    warc_header, _, body = content.partition(_BLANK_LINE)
    unfolded_header = (
        warc_header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded_header.split("\r\n")
    if version not in _SUPPORTED_VERSIONS:
        raise CorruptRecordError("no WARC version line")
    if not all(":" in line for line in lines):
        raise CorruptRecordError("a header line has no colon")
    fields = {
        name.strip().lower(): value.strip()
        for name, value in (line.split(":", 1) for line in lines)
    }
    if missing := [name for name in _MANDATORY_FIELDS if not fields.get(name)]:
        raise CorruptRecordError(f"missing {', '.join(missing)}")
    block = body[: -len(_BLANK_LINE)]
    if not body.endswith(_BLANK_LINE) or fields["content-length"].lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise CorruptRecordError("the block does not end where Content-Length says")

    http_header, payload = None, block
    if fields.get("content-type", "").startswith("application/http"):
        http_header_bytes, _, payload = block.partition(_BLANK_LINE)
        http_header = http_header_bytes.decode("latin-1")
    _check_digest(fields, "warc-block-digest", block)
    if fields["warc-type"] != "revisit" and not {
        "warc-truncated",
        "warc-segment-number",
    } & set(fields):
        _check_digest(fields, "warc-payload-digest", payload)
    return WarcRecord(fields, http_header, payload)


def _check_digest(fields: Mapping[str, str], name: str, data: bytes) -> None:
    expected = fields.get(name, "").lower()
    if expected.startswith("sha1:") and expected != sha1_digest(data).lower():
        if expected != f"sha1:{hashlib.sha1(data).hexdigest()}":
            raise CorruptRecordError(f"wrong {name}")


def _read_range(archive: BinaryIO, start: int, end: int) -> bytes:
    archive.seek(start)
    return archive.read(end - start)


def _find_frame_end(archive: BinaryIO, offset: int, archive_size: int) -> int:
    """Find the frame's end offset by scanning its three-byte block headers, without decompressing."""
    frame_header = _read_range(archive, offset, offset + _MAX_FRAME_HEADER_BYTES)
    if not frame_header.startswith(zstandard.FRAME_HEADER):
        raise CorruptRecordError("not a Zstandard frame")
    end = offset + zstandard.frame_header_size(frame_header)
    is_last_block = False
    while not is_last_block and end <= archive_size:
        block_header = int.from_bytes(_read_range(archive, end, end + 3), "little")
        is_last_block = block_header & 1
        block_type = block_header >> 1 & 3
        block_size = block_header >> 3
        end += 3 + (1 if block_type == _RLE_BLOCK_TYPE else block_size)
    return end + 4 * zstandard.get_frame_parameters(frame_header).has_checksum


def _find_next_frame(archive: BinaryIO, offset: int, archive_size: int) -> int:
    for start in range(offset, archive_size, _SEARCH_CHUNK_BYTES):
        match_index = _read_range(archive, start, start + _SEARCH_CHUNK_BYTES + 3).find(
            zstandard.FRAME_HEADER
        )
        if match_index >= 0:
            return start + match_index
    return archive_size


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    """Decompress a frame of up to ``max_bytes``, in chunks if it declares no size (as with streaming writers)."""
    declared_size = zstandard.frame_content_size(frame)
    if 0 <= declared_size <= max_bytes:
        return decompressor.decompress(frame)
    buffer = io.BytesIO()
    for chunk in decompressor.read_to_iter(frame):
        if max(buffer.tell() + len(chunk), declared_size) > max_bytes:
            raise CorruptRecordError(f"a frame may hold at most {max_bytes} bytes")
        buffer.write(chunk)
    return buffer.getvalue()


def _build_dictionary_decompressor(
    content: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if content[:4] == zstandard.FRAME_HEADER:
        content = _decompress(zstandard.ZstdDecompressor(), content, max_bytes)
    if content[:4] != _DICTIONARY_MAGIC:
        raise CorruptRecordError("the leading frame holds no dictionary")
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
