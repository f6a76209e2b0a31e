"""Task-local steps of phrase counting, each operating on a bounded number of word suffixes."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

# _BREAKS are phrase delimiters, which a phrase never spans. Both _BREAKS and _GAPS delimit words.
_BREAKS, _GAPS = b".,;:!?\n\x0b\x0c\r", b" \t"
_NORMALIZATION_TABLE = bytes.maketrans(
    _BREAKS + _GAPS, b"\n" * len(_BREAKS) + b" " * len(_GAPS)
).lower()
_SPACE, _BREAK = b" \n"

# Odd multipliers with good bit mixing, taken from the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xBF58476D1CE4E5B9)


class Leaves(NamedTuple):
    """Truncated suffixes: their space-terminated words (``text``), word lengths (``sizes``) and occurrence counts."""

    text: bytes
    sizes: np.ndarray
    counts: np.ndarray

    def packed(self, compressor: zstandard.ZstdCompressor) -> bytes:
        """Serialise to a single payload for the shuffle. Suffixes overlap and share prefixes, so they compress well."""
        parts = (
            np.uint32(len(self.sizes)),
            self.counts.astype(np.uint32),
            self.sizes.astype(np.uint8),
        )
        return compressor.compress(
            b"".join([*(part.tobytes() for part in parts), self.text])
        )

    @classmethod
    def unpacked(cls, payloads: list[bytes]) -> Leaves:
        """Deserialise several payloads and concatenate their leaves."""
        texts, sizes, counts = [], [], []
        for data in map(zstandard.ZstdDecompressor().decompress, payloads):
            n = int(np.frombuffer(data, np.uint32, 1)[0])
            counts.append(data[4 : 4 + 4 * n])
            sizes.append(data[4 + 4 * n : 4 + 5 * n])
            texts.append(data[4 + 5 * n :])
        text, sizes, counts = map(b"".join, (texts, sizes, counts))
        return cls(
            text, np.frombuffer(sizes, np.uint8), np.frombuffer(counts, np.uint32)
        )


class WordSuffixes:
    """The suffixes of a single-language text, each truncated to ``depth`` words or at the next phrase delimiter.

    Only suffixes starting within the first ``chunk_bytes`` are included. The rest is lookahead to complete them.
    """

    def __init__(self, normalized: bytes, chunk_bytes: int, lang: str, depth: int):
        self.lang = lang
        data = np.frombuffer(normalized + b"\n", np.uint8)
        in_word = (data != _SPACE) & (data != _BREAK)
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        in_word[ends] = True
        self._offsets = np.r_[0, np.cumsum(ends - starts + 1)].astype(np.int32)
        self._spaced = data[in_word]
        self._spaced[self._offsets[1:] - 1] = _SPACE

        segment_ends = np.searchsorted(starts, np.flatnonzero(data == _BREAK))
        remaining_words = np.repeat(
            segment_ends, np.diff(segment_ends, prepend=0)
        ) - np.arange(len(starts))
        self.sizes = np.minimum(remaining_words, depth)[
            : np.searchsorted(starts, chunk_bytes)
        ]

    def extended(
        self, hashes: np.ndarray, suffixes: np.ndarray, n_words: int
    ) -> np.ndarray:
        """Extend the hash of each suffix's first ``n_words`` by one word. The end of a suffix counts as a word."""
        has_next_word = self.sizes[suffixes] > n_words
        return _mix_hash(
            hashes * _GOLDEN
            + self._word_hashes[suffixes + n_words * has_next_word] * has_next_word
        )

    def distinct(self) -> tuple[np.ndarray, np.ndarray, pa.BinaryArray]:
        """Return a representative index, the occurrence count and the text of each distinct suffix."""
        bounds = np.r_[0, np.cumsum(self.sizes)].astype(np.int32)
        shifts = np.repeat(
            np.arange(len(self.sizes), dtype=np.int32) - bounds[:-1], self.sizes
        )
        words = _build_binary_array(self._spaced, self._offsets).take(
            np.arange(bounds[-1], dtype=np.int32) + shifts
        )
        offsets, data = get_array_buffers(words)
        encoded = _build_binary_array(data, offsets[bounds]).dictionary_encode()
        codes = encoded.indices.to_numpy()
        representatives = np.empty(len(encoded.dictionary), np.int64)
        representatives[codes] = np.arange(len(codes))
        return representatives, np.bincount(codes), encoded.dictionary

    @cached_property
    def _word_hashes(self) -> np.ndarray:
        """Hash each word by its language, length, and first and last eight bytes.

        The hashes are used only for partitioning, never for equality checks.
        """
        padded = np.r_[self._spaced, np.zeros(8, np.uint8)]
        uint64_view = np.ndarray(len(self._spaced), "<u8", padded, strides=1)
        starts = self._offsets[:-1]
        lengths = np.diff(self._offsets)
        excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
        head, tail = (
            uint64_view[offsets] << excess_bits
            for offsets in (starts, starts + np.maximum(lengths - 8, 0))
        )
        return _mix_hash(
            _mix_hash(head + np.uint64(zlib.crc32(self.lang.encode())))
            + tail
            + lengths.astype(np.uint64)
        )


def iter_word_suffixes(
    texts: list[bytes], lang: str, depth: int, max_bytes: int
) -> Iterator[WordSuffixes]:
    """Yield the ASCII-lowercased suffixes of ``texts`` in chunks that each cover about ``max_bytes`` of input."""
    normalized = b"\n".join([*texts, b""]).translate(_NORMALIZATION_TABLE)
    start = 0
    word_tail_re = re.compile(rb"[^ \n]*")
    lookahead_re = re.compile(rb"(?: +[^ \n]+){0,%d}" % (depth - 1))
    while start < len(normalized):
        stop = word_tail_re.match(
            normalized, min(start + max_bytes, len(normalized))
        ).end()
        suffixes = WordSuffixes(
            normalized[start : lookahead_re.match(normalized, stop).end()],
            stop - start,
            lang,
            depth,
        )
        if len(suffixes.sizes):
            yield suffixes
        start = stop


def iter_subtree_nodes(
    leaves: Leaves, min_counts: list[int]
) -> Iterator[tuple[int, pa.BinaryArray, np.ndarray]]:
    """Yield ``(depth, phrases, counts)`` for the nodes that meet each depth's minimum count, starting at depth 0.

    The tree is represented by its sorted leaves and their longest common prefix (LCP) array. Each node is a
    contiguous range of leaves, so its count is the difference of two cumulative sums.
    """
    word_ends = np.flatnonzero(np.frombuffer(leaves.text, np.uint8) == _SPACE) + 1
    encoded = _build_binary_array(
        leaves.text, np.r_[0, word_ends].astype(np.int32)
    ).dictionary_encode()
    depth = len(min_counts) - 1
    # Word ids start at 1; 0 marks the end of a suffix.
    paths = np.zeros((len(leaves.sizes), depth), np.uint32)
    paths[np.arange(depth) < leaves.sizes[:, None]] = encoded.indices.to_numpy() + 1
    order = _argsort_rows(paths, len(encoded.dictionary).bit_length())
    paths = paths[order]
    running_total = np.r_[0, np.cumsum(leaves.counts[order], dtype=np.int64)]
    mismatches = paths[1:] != paths[:-1]
    lcp = np.r_[
        -1, np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth), -1
    ]

    for n_words, min_count in enumerate(min_counts):
        bounds = np.flatnonzero(lcp < n_words)
        starts = bounds[:-1]
        totals = np.diff(running_total[bounds])
        is_frequent = (totals >= min_count) & (leaves.sizes[order[starts]] >= n_words)
        offsets, data = get_array_buffers(
            encoded.dictionary.take(paths[starts[is_frequent], :n_words].ravel() - 1)
        )
        yield n_words, _build_binary_array(
            data, offsets[n_words * np.arange(is_frequent.sum() + 1)]
        ), totals[is_frequent]


def get_array_buffers(values: pa.BinaryArray) -> tuple[np.ndarray, pa.Buffer]:
    """Return the offsets and data buffer of a binary array. The array must not be a slice."""
    _, offsets, data = values.buffers()
    return np.frombuffer(offsets, np.int32, len(values) + 1), data


def _build_binary_array(
    data: bytes | np.ndarray | pa.Buffer, offsets: np.ndarray
) -> pa.BinaryArray:
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _argsort_rows(rows: np.ndarray, bit_width: int) -> np.ndarray:
    """Argsort rows lexicographically, packing their ``bit_width``-bit values into as few 64-bit keys as possible."""
    keys = []
    for start in range(0, rows.shape[1], 64 // bit_width):
        keys.append(np.zeros(len(rows), np.uint64))
        for column in rows.T[start : start + 64 // bit_width]:
            keys[-1] = keys[-1] << np.uint64(bit_width) | column
    return np.lexsort(keys[::-1])


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 32) * _MIXER
    values = (values ^ values >> 29) * _GOLDEN
    return values ^ values >> 32
