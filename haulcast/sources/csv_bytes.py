"""Read a CSV file within a task as a decompressed byte stream whose lines always end in LF."""

from __future__ import annotations

import bz2
import codecs
import gzip
import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from typing import BinaryIO

import pyarrow as pa

from haulcast.sources.files import open_in_task

BUFFER_BYTES = 1 << 16

_SWAP_LINE_ENDS = bytes.maketrans(b"\r\n", b"\n\r")
_HEADER_FIELD = rb'(?:"(?:[^"]|"")*+"|(?!"))[^,\r\n]*+'
_HEADER_ENDS_IN_CR = re.compile(
    rb"\s*+%b(?:,%b)*+\r++(?!\n)" % (_HEADER_FIELD, _HEADER_FIELD)
)


class CsvByteSource(io.BufferedReader):
    """Buffered CSV byte stream. If the header ends in a bare CR, CR and LF are swapped, preserving byte offsets."""

    @property
    def is_swapped(self) -> bool:
        """Whether CR and LF are swapped because the file uses bare CR line endings."""
        return isinstance(self.raw, _LineEndSwappingStream)

    def as_written(self, data: bytes) -> bytes:
        """Restore the file's original line endings in ``data``."""
        return data.translate(_SWAP_LINE_ENDS) if self.is_swapped else data


@contextmanager
def open_csv(path: str, content: bytes | None = None) -> Iterator[CsvByteSource]:
    """Open a CSV file by its fully qualified path. Pass its bytes as ``content`` if tasks cannot open it."""
    with ExitStack() as stack:
        raw = open_in_task(path) if content is None else pa.BufferReader(content)
        stream = stack.enter_context(CsvByteSource(raw, BUFFER_BYTES))
        if decompress := get_decompressor(path):
            stream = stack.enter_context(
                CsvByteSource(decompress(stream), BUFFER_BYTES)
            )
        if _HEADER_ENDS_IN_CR.match(stream.peek().removeprefix(codecs.BOM_UTF8)):
            stream = stack.enter_context(
                CsvByteSource(_LineEndSwappingStream(stream), BUFFER_BYTES)
            )
        yield stream


def get_decompressor(path: str) -> Callable[[BinaryIO], BinaryIO] | None:
    """Return the decompressor for the file's extension, or None for an uncompressed file."""
    return DECOMPRESSORS.get(posixpath.splitext(path)[1].lower())


class _RawStreamAdapter(io.RawIOBase):
    """Base class that adapts ``read`` and ``seek`` implementations for use with ``io.BufferedReader``."""

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = self.read(len(buffer))
        buffer[: len(data)] = data
        return len(data)


class _LineEndSwappingStream(_RawStreamAdapter):
    def __init__(self, stream: BinaryIO):
        self._stream = stream

    def read(self, size: int) -> bytes:
        return self._stream.read(size).translate(_SWAP_LINE_ENDS)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._stream.seek(offset, whence)


class _ZstdStream(_RawStreamAdapter):
    """Zstandard stream that seeks by discarding bytes, as Arrow's decompressor cannot seek. Callers never seek back."""

    def __init__(self, stream: BinaryIO):
        self._stream = pa.CompressedInputStream(stream, "zstd")
        self._position = 0

    def read(self, size: int) -> bytes:
        data = self._stream.read(size)
        self._position += len(data)
        return data

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        target = offset + (self._position if whence == io.SEEK_CUR else 0)
        if whence == io.SEEK_END or target < self._position:
            raise io.UnsupportedOperation("a Zstandard file is read forwards only")
        while self._position < target and self.read(
            min(target - self._position, BUFFER_BYTES)
        ):
            pass
        return self._position


def _open_single_zip_member(stream: BinaryIO) -> BinaryIO:
    """Open the only file in a ZIP archive, ignoring folders and hidden files added by archiving tools."""
    archive = zipfile.ZipFile(stream)
    members = [
        name
        for name in archive.namelist()
        if posixpath.basename(name)[:1] not in ("", ".")
    ]
    if len(members) != 1:
        raise zipfile.BadZipFile(f"it holds {len(members)} files instead of one")
    try:
        return archive.open(members[0])
    except RuntimeError as error:
        raise zipfile.BadZipFile(error) from error


DECOMPRESSORS = {
    ".gz": gzip.open,
    ".bz2": bz2.open,
    ".xz": lzma.open,
    ".zst": _ZstdStream,
    ".zip": _open_single_zip_member,
}
# Compression suffixes that Spark's text reader handles natively.
SPARK_NATIVE_SUFFIXES = ("", ".gz")
DECOMPRESSION_ERRORS = (
    EOFError,
    OSError,
    lzma.LZMAError,
    zlib.error,
    zipfile.BadZipFile,
)
