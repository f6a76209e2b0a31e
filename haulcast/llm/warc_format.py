"""Serialise and parse individual WARC records (ISO 28500), uncompressed or in gzip members."""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_LINE_END, _BLANK_LINE = b"\r\n", b"\r\n\r\n"
_GZIP = 16 + zlib.MAX_WBITS
_DECOMPRESS_CHUNK_BYTES = 4096

# Header fields keyed by lowercase name.
Fields = dict[str, str]


class InvalidRecordError(ValueError):
    """Raised when the bytes at an offset are not a complete, valid record."""


def header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialise a WARC or HTTP header, omitting fields whose value is None."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialise a complete record, ready to be appended to an archive."""
    uncompressed = (
        header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return (
        zlib.compress(uncompressed, zlib.Z_BEST_SPEED, _GZIP)
        if compress
        else uncompressed
    )


def find_next_offset(archive: BinaryIO, offset: int, compressed: bool) -> int:
    """Return the end offset of the record or gzip member at ``offset``.

    Raises :class:`InvalidRecordError` if no valid record or member starts there.
    """
    archive.seek(offset)
    if compressed:
        member = _GzipMember(archive)
        scratch_buffer = bytearray(4 * _DECOMPRESS_CHUNK_BYTES)
        while member.readinto(scratch_buffer):
            pass
    else:
        archive.seek(int(_read_record_header(archive)["content-length"]), io.SEEK_CUR)
        _expect_record_end(archive)
    return archive.tell()


def read_next_records(
    archive: BinaryIO, compressed: bool
) -> Iterator[tuple[Fields, bytes]]:
    """Yield the header and content block of the next record, or of every record in the next gzip member."""
    if compressed:
        member = io.BufferedReader(_GzipMember(archive))
        while member.peek(1):
            yield from read_next_records(member, compressed=False)
    else:
        fields = _read_record_header(archive)
        block = archive.read(int(fields["content-length"]))
        _expect_record_end(archive)
        yield fields, block


def split_http(fields: Fields, block: bytes) -> tuple[Fields, bytes]:
    """Split a content block into HTTP header fields and payload. A non-HTTP block is treated entirely as payload."""
    if not fields.get("content-type", "").startswith("application/http"):
        return {}, block
    http_header, _, payload = block.partition(_BLANK_LINE)
    return dict(map(_parse_header_field, http_header.split(_LINE_END)[1:])), payload


def _read_record_header(stream: BinaryIO) -> Fields:
    if stream.readline(len(PLAIN_MAGIC) + 3) not in (b"WARC/1.0\r\n", b"WARC/1.1\r\n"):
        raise InvalidRecordError("the version line is missing")
    fields, name = {}, None
    while (line := stream.readline()) != _LINE_END:
        if name and line[:1] in (b" ", b"\t"):
            fields[name] += " " + line.strip().decode(errors="replace")
        elif b":" in line:
            name, value = _parse_header_field(line)
            fields[name] = value
        else:
            raise InvalidRecordError("the header is cut off")
    length = fields.get("content-length", "")
    if not (length.isascii() and length.isdigit() and len(length) < 16):
        raise InvalidRecordError("the header states no length")
    return fields


def _parse_header_field(line: bytes) -> tuple[str, str]:
    name, _, value = line.partition(b":")
    return name.strip().lower().decode(errors="replace"), value.strip().decode(
        errors="replace"
    )


def _expect_record_end(stream: BinaryIO) -> None:
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise InvalidRecordError("the block does not end where its length says")


class _GzipMember(io.RawIOBase):
    """A stream that decompresses one gzip member. At EOF, the archive is positioned just after the member."""

    def __init__(self, archive: BinaryIO):
        self._archive = archive
        self._inflater = zlib.decompressobj(_GZIP)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: bytearray) -> int:
        content = b""
        while not content and not self._inflater.eof:
            chunk = self._inflater.unconsumed_tail or self._archive.read(
                _DECOMPRESS_CHUNK_BYTES
            )
            try:
                content = self._inflater.decompress(chunk, len(buffer))
            except zlib.error as error:
                raise InvalidRecordError(
                    f"the gzip member is corrupt: {error}"
                ) from None
            if self._inflater.eof:
                self._archive.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not chunk and not content:
                raise InvalidRecordError("the gzip member is cut off")
        buffer[: len(content)] = content
        return len(content)
