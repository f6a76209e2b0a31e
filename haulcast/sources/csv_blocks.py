"""Read a byte range of a CSV file within a task. Memory usage depends on the longest record, not the range size.

A block owns the lines that start within it and the records that start on those lines. A record ends at an unquoted LF
or CRLF, or at a CR if the header ends in one. An opening quote is only recognised at the start of a field.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haulcast.sources.csv_bytes import BUFFER_BYTES, CsvByteSource, open_csv

_CHUNK_BYTES = 4 << 20

# These patterns are matched against whole lines, both by Arrow and by Python.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]|"")*'
_UNQUOTED_FIELD_PATTERN = r'(?:[^",][^,]*)?'
_OPENS_QUOTE_PATTERN = rf'(?:(?:"{_QUOTED_CONTENT_PATTERN}")?{_UNQUOTED_FIELD_PATTERN},)*"{_QUOTED_CONTENT_PATTERN}$'
_REOPENS_QUOTE_PATTERN = (
    rf'{_QUOTED_CONTENT_PATTERN}"{_UNQUOTED_FIELD_PATTERN},{_OPENS_QUOTE_PATTERN}'
)
_CLOSING_QUOTE_PATTERN = rf'{_QUOTED_CONTENT_PATTERN}"(?:[^"]|$)'
_VALID_CLOSING_QUOTE_PATTERN = rf'{_QUOTED_CONTENT_PATTERN}"(?:,(?:"{_QUOTED_CONTENT_PATTERN}"|[^",]*))*(?:,"{_QUOTED_CONTENT_PATTERN}|\r?\n?)$'


class BlockReader(ExitStack):
    """Reader for the block of ``path`` from ``start`` to ``stop``. Pass ``content`` if tasks cannot open the file.

    ``header`` is the file's first non-blank record, or None. With ``cut_lines``, a quoted field continues past a line
    ending only if the line that would close it is well-formed after the closing quote. Otherwise the current line is
    treated as truncated and ends its record.

    :meth:`outcomes` also sets ``n_bytes``, the block's uncompressed size, and ``lead_bytes``, the number of leading
    bytes that belong to an earlier record if the block starts inside quotes.
    """

    def __init__(
        self,
        path: str,
        start: int,
        stop: int,
        cut_lines: bool,
        content: bytes | None = None,
    ):
        super().__init__()
        self._path = path
        self._start = start
        self._stop = stop
        self._cut_lines = cut_lines
        self._content = content
        self._closes_ahead = False
        self.n_bytes = self.lead_bytes = 0

    def __enter__(self) -> BlockReader:
        self._stream = self._open()
        self.header, self.ends_in_cr = self._read_header(), self._stream.is_swapped
        if self._start > self._stream.tell():
            self._stream.seek(self._start - 1)
            self._stream.readline(self._stop - self._start + 1)
        return self

    def outcomes(self) -> list[tuple[bool, int]]:
        """Return the block's (ends in quotes, record count) for each initial state: outside quotes, then inside."""
        outcomes = [(False, 0), (True, 0)]
        in_leading_record = True
        while data := self._whole_lines():
            lines = self._lines(data)
            for initial_state, (in_quotes, n_records) in enumerate(outcomes):
                states = lines.within_quotes(in_quotes)
                outcomes[initial_state] = bool(states[-1]), n_records + int(
                    np.count_nonzero(lines.filled & ~states[:-1])
                )
            if in_leading_record:
                in_leading_record = bool(states.all())
                self.lead_bytes += (
                    len(data)
                    if in_leading_record
                    else int(lines.starts[states.argmin()])
                )
            self.n_bytes += len(data)
        return outcomes

    def records(self, in_quotes: bool) -> Iterator[pa.BinaryArray]:
        """Yield batches of non-empty records without line endings. ``in_quotes`` is the block's initial quote state."""
        partial_record = b""
        while data := self._whole_lines(at_least=len(partial_record)):
            data = partial_record + data
            lines = self._lines(data)
            stop = min(len(data), self._stop - self._stream.tell() + len(data))
            boundaries = np.flatnonzero(~lines.within_quotes(in_quotes))
            if not len(boundaries):
                continue
            starts = lines.starts[boundaries[:-1]]
            ends = lines.ends[boundaries[1:] - 1]
            record_mask = (starts < stop) & (ends > starts)
            yield _extract_slices(
                self._stream.as_written(data), starts[record_mask], ends[record_mask]
            )
            partial_start = lines.starts[boundaries[-1]]
            in_quotes = False
            partial_record = data[partial_start:] if partial_start < stop else b""

    def _open(self) -> CsvByteSource:
        return self.enter_context(open_csv(self._path, self._content))

    def _read_header(self) -> bytes | None:
        header = self._stream.readline().removeprefix(codecs.BOM_UTF8)
        while header.isspace():
            header = self._stream.readline()
        in_quotes = self._lines(header).within_quotes(False)[-1]
        while in_quotes:
            line = self._stream.readline()
            if not line or len(header) > BUFFER_BYTES:
                raise EOFError("its header ends within a quoted field")
            header = header + line
            in_quotes = self._lines(line).within_quotes(True)[-1]
        return self._stream.as_written(header).rstrip(b"\r\n") or None

    def _whole_lines(self, at_least: int = 0) -> bytes:
        """Read the next complete lines. Past the block's end, read only enough lines to cover ``at_least`` bytes."""
        data = self._stream.read(
            max(at_least, min(_CHUNK_BYTES, self._stop - self._stream.tell()))
        )
        return (
            data + self._stream.readline()
            if data and not data.endswith(b"\n")
            else data
        )

    def _lines(self, data: bytes) -> _LineBatch:
        """Parse the bytes just read into a line batch, handling truncated lines if ``cut_lines`` is set."""
        lines = _LineBatch(data)
        if self._cut_lines and len(closing_indices := np.flatnonzero(lines.closes)):
            may_end_in_quotes = (
                lines.opens[closing_indices[-1]]
                or lines.stays_open[closing_indices[-1]]
            )
            can_continue = np.r_[
                lines.matching(_VALID_CLOSING_QUOTE_PATTERN)[closing_indices[1:]],
                may_end_in_quotes and self._next_closes_cleanly(),
            ]
            lines.opens[closing_indices] &= can_continue
            lines.stays_open[closing_indices] &= can_continue
        return lines

    def _next_closes_cleanly(self) -> bool:
        """Check whether the next line with a closing quote is well-formed. The lookahead stream only moves forwards."""
        if self._scout.tell() <= self._stream.tell():
            self._scout.seek(self._stream.tell())
            self._closes_ahead = bool(closes_cleanly(self._scout))
        return self._closes_ahead

    @cached_property
    def _scout(self) -> CsvByteSource:
        return self._open()


def closes_cleanly(lines: Iterable[bytes]) -> bool | None:
    """Return whether the first line with a closing quote is well-formed after that quote, or None if there is none."""
    closing_line = next(
        (
            line
            for line in lines
            if b'"' in line and re.match(_CLOSING_QUOTE_PATTERN.encode(), line)
        ),
        None,
    )
    return (
        None
        if closing_line is None
        else bool(re.match(_VALID_CLOSING_QUOTE_PATTERN.encode(), closing_line))
    )


class _LineBatch:
    """Complete lines and their quote state transitions. Each line preserves, toggles or resets the state.

    ``opens`` and ``stays_open`` flag the lines that end inside quotes when starting outside and inside, respectively.
    """

    def __init__(self, data: bytes):
        byte_values = np.frombuffer(data, np.uint8)
        line_breaks = np.flatnonzero(byte_values == ord("\n"))
        if data and not data.endswith(b"\n"):
            line_breaks = np.r_[line_breaks, len(data)]
        self.starts = np.minimum(np.r_[0, line_breaks + 1], len(data))
        self.ends = line_breaks - (
            (line_breaks > self.starts[:-1])
            & (byte_values[line_breaks - 1] == ord("\r"))
        )
        self.filled = self.ends > self.starts[:-1]

        self._with_quote = np.unique(
            np.searchsorted(line_breaks, np.flatnonzero(byte_values == ord('"')))
        )
        self._quoted_lines = _make_binary_array(data, self.starts).take(
            self._with_quote
        )
        self.closes = self.matching(_CLOSING_QUOTE_PATTERN)
        self.opens, self.stays_open = self.matching(
            _OPENS_QUOTE_PATTERN
        ), ~self.closes | self.matching(_REOPENS_QUOTE_PATTERN)

    def matching(self, pattern: str) -> np.ndarray:
        """Return a mask of the lines that start with ``pattern``. Only lines containing a quote are tested."""
        mask = np.zeros(len(self.ends), bool)
        if len(self._with_quote):
            matches = pc.match_substring_regex(self._quoted_lines, f"^{pattern}")
            mask[self._with_quote] = matches.to_numpy(zero_copy_only=False)
        return mask

    def within_quotes(self, initial_state: bool) -> np.ndarray:
        """Return the quote state before each line and after the last. Only toggles since the latest reset matter."""
        toggled = np.logical_xor.accumulate(self.opens & ~self.stays_open)
        last_reset = np.maximum.accumulate(
            np.where(self.opens == self.stays_open, np.arange(len(toggled)), -1)
        )
        return np.r_[
            initial_state,
            np.where(last_reset >= 0, (self.opens ^ toggled)[last_reset], initial_state)
            ^ toggled,
        ]


def _make_binary_array(data: bytes, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _extract_slices(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    offsets = np.r_[np.column_stack([starts, ends]).ravel(), len(data)]
    return _make_binary_array(data, offsets).take(np.arange(0, len(offsets) - 1, 2))
