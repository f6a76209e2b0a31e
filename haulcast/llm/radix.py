"""Task-local steps of the suffix sort, each operating on a bounded number of suffixes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Odd multipliers with good bit mixing, taken from the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xBF58476D1CE4E5B9)
_DIGIT_BYTES = 8

# (chunk index, start byte, exclusive end byte)
ByteRange = tuple[int, int, int]


def split_by_leading_digit(
    chunks: Sequence[bytes], window_size: int, gram_size: int, seed: int
) -> tuple[np.ndarray, ...]:
    """Split the suffixes of ``chunks``, each at least ``window_size`` bytes, into runs with the same leading digit.

    A window's *minimizer* is its leftmost ``gram_size``-byte substring with the smallest 32-bit hash, and its digit
    is the minimizer's 64-bit hash. Equal windows at two positions produce two minimizer occurrences, so a digit with
    only one occurrence has no duplicate windows.

    Returns each run's chunk index, start offset within the chunk, suffix count, digit and minimizer count.
    """
    hashes = np.frombuffer(b"".join(chunks), np.uint8) + np.uint64(seed + 1)
    hashes *= _MIXER
    for step in _doubling_steps(gram_size):
        hashes = hashes[:-step] * _GOLDEN + hashes[step:]
        hashes ^= hashes >> 32
        hashes *= _MIXER
    minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(window_size - gram_size + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    starts, suffix_counts = _compute_piece_layout(chunks, window_size)
    is_new_minimizer = np.r_[True, minimizers[1:] != minimizers[:-1]]
    is_new_minimizer[starts] = True
    positions = np.flatnonzero(is_new_minimizer)
    chunk_ids = np.searchsorted(starts, positions, side="right") - 1
    in_bounds = positions - starts[chunk_ids] < suffix_counts[chunk_ids]
    positions = positions[in_bounds]
    chunk_ids = chunk_ids[in_bounds]
    digits = hashes[minimizers[positions].astype(np.uint32)].view(np.int64)

    run_starts = np.flatnonzero(
        np.r_[True, (digits[1:] != digits[:-1]) | (chunk_ids[1:] != chunk_ids[:-1])]
    )
    minimizer_counts = np.diff(run_starts, append=len(positions))
    positions = positions[run_starts]
    chunk_ids = chunk_ids[run_starts]
    ends = np.minimum(
        np.r_[positions[1:], len(minimizers)], (starts + suffix_counts)[chunk_ids]
    )
    return (
        chunk_ids,
        positions - starts[chunk_ids],
        ends - positions,
        digits[run_starts],
        minimizer_counts,
    )


def equal_windows(
    chunks: Sequence[bytes],
    buckets: Sequence[int],
    copy_counts: Sequence[int],
    window_size: int,
) -> tuple[list[ByteRange], list[ByteRange]]:
    """Radix-sort the suffixes of ``chunks`` by their first ``window_size`` bytes within each bucket.

    ``buckets`` must be sorted. ``copy_counts`` gives each chunk's multiplicity, used as the weight of its suffixes.

    Returns the byte ranges covered by duplicate windows, and byte ranges containing each distinct window once.
    """
    data = b"".join(chunks)
    digits = np.ndarray(len(data), ">u8", data + bytes(_DIGIT_BYTES), strides=1).astype(
        np.uint64
    )
    starts, counts = _compute_piece_layout(chunks, window_size)
    suffixes = np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )
    groups = np.repeat(np.unique(buckets, return_inverse=True)[1], counts)
    distinct_mask = np.zeros(len(data), bool)
    duplicate_mask = np.zeros(len(data), bool)
    distinct_mask[suffixes] = True
    weights = np.repeat(copy_counts, counts + window_size - 1)

    for depth in range(0, window_size, _DIGIT_BYTES):
        excess_bits = 8 * max(0, depth + _DIGIT_BYTES - window_size)
        suffixes, groups = _split_groups(
            suffixes, groups, digits[suffixes + depth] >> excess_bits, weights
        )

    duplicate_mask[suffixes] = True
    distinct_mask[suffixes[1:][groups[1:] == groups[:-1]]] = False
    return _to_byte_ranges(duplicate_mask, starts, window_size), _to_byte_ranges(
        distinct_mask, starts, window_size
    )


def _split_groups(
    suffixes: np.ndarray, groups: np.ndarray, digits: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one radix pass: sort and split each group by ``digits``, then drop groups with a total weight of one."""
    if not len(suffixes):
        return suffixes, groups
    same_group = groups[1:] == groups[:-1]
    needs_sort = np.zeros(groups[-1] + 1, bool)
    needs_sort[groups[1:][same_group & (digits[1:] != digits[:-1])]] = True
    unsorted = np.flatnonzero(needs_sort[groups])
    order = unsorted[np.lexsort((digits[unsorted], groups[unsorted]))]
    suffixes[unsorted], digits[unsorted] = suffixes[order], digits[order]

    is_boundary = np.r_[True, ~same_group | (digits[1:] != digits[:-1]), True]
    is_duplicate = ~(is_boundary[:-1] & is_boundary[1:]) | (weights[suffixes] > 1)
    return suffixes[is_duplicate], np.cumsum(is_boundary[:-1][is_duplicate])


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from one element to ``width`` elements."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step


def _compute_piece_layout(
    chunks: Sequence[bytes], window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's start offset in the concatenated buffer and its window count."""
    sizes = np.fromiter(map(len, chunks), np.int64)
    return np.cumsum(sizes) - sizes, sizes - window_size + 1


def _to_byte_ranges(
    mask: np.ndarray, starts: np.ndarray, window_size: int
) -> list[ByteRange]:
    """Return the byte range covered by each run of consecutive windows selected by ``mask`` within a chunk."""
    continues_run = np.r_[False, mask[1:] & mask[:-1], False]
    continues_run[starts] = False
    first = np.flatnonzero(mask & ~continues_run[:-1])
    last = np.flatnonzero(mask & ~continues_run[1:])
    chunk_ids = np.searchsorted(starts, first, side="right") - 1
    return list(
        zip(
            chunk_ids.tolist(),
            (first - starts[chunk_ids]).tolist(),
            (last - starts[chunk_ids] + window_size).tolist(),
        )
    )
