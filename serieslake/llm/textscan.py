"""Vectorised scans over Arrow string columns: UTF-8 bytes, words and rolling fingerprints.

A column of texts is viewed as one run of UTF-8 bytes with row offsets, so a
whole Arrow batch is hashed with a few numpy passes instead of a Python loop
over rows.  Words are maximal runs without ASCII white space
(``[^\\x20\\x09-\\x0D]+``); that test is safe on bytes because UTF-8 never
uses those values inside a longer character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_MASK = (1 << 64) - 1


def _random_table(seed: int, size: int = 256) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, _MASK, size=size, dtype=np.uint64, endpoint=True)


_BYTE_VALUE = _random_table(7)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER_BYTE_VALUE = _BYTE_VALUE[_LOWER]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Text whose shingles are hashed at once.
_SHINGLE_SCAN_BYTES = 1 << 18

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``size``, grown by doubling and kept per process."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.ones(1, dtype=np.uint64) if table is None else table
        while len(table) < size:
            step = np.uint64(pow(base, len(table), 1 << 64))
            table = np.concatenate([table, table * step])
        _powers[base] = table
    return table[:size]


def utf8_column(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows in one array, and the row offsets into it; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    size = int(offsets[-1] - offsets[0])
    data = np.frombuffer(data, np.uint8, count=size, offset=int(offsets[0])) if size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def text_runs(column: pa.Array | pa.ChunkedArray, target_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """The column in runs of rows of at most ``target_bytes``; a longer text is a run of its own.

    Scans need many times the memory of the text they look at, so that memory
    depends on this size and the longest text, not on the Arrow batch.
    """
    ends = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at, done = 0, 0
    while at < len(column):
        stop = max(at + 1, int(np.searchsorted(ends, done + target_bytes, side="right")))
        yield column.slice(at, stop - at)
        at, done = stop, int(ends[stop - 1])


def batch_runs(batch: pa.RecordBatch, column: str, target_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows by the size of one text column, as ``text_runs`` cuts it."""
    at = 0
    for run in text_runs(batch[column], target_bytes):
        yield batch.slice(at, len(run))
        at += len(run)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any part of the result is usable as a hash."""
    values = values ^ (values >> np.uint64(31))
    values *= np.uint64(0x7FB5D329728EA185)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


class Fingerprints:
    """Fingerprints of any substring of a byte run in constant time each.

    The fingerprint of ``data[start:end]`` depends on its bytes alone, not on
    its place, so equal substrings of different rows and batches agree.
    """

    def __init__(self, data: np.ndarray, ignore_case: bool = False):
        values = (_LOWER_BYTE_VALUE if ignore_case else _BYTE_VALUE)[data]
        values *= _power_table(_BASE, len(data))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shift = _power_table(_BASE_INVERSE, len(self._sums))
        return mix((self._sums[ends] - self._sums[starts]) * shift[starts])

    def rolling(self, width: int) -> np.ndarray:
        """Fingerprint of every window of ``width`` bytes, by start."""
        count = max(0, len(self._sums) - width)
        shift = _power_table(_BASE_INVERSE, len(self._sums))[:count]
        return mix((self._sums[width : width + count] - self._sums[:count]) * shift)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the first word of each row (one more entry than rows)."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_IS_SPACE[data], out=inside[1:-1])
    starts_here = inside[1:] & ~inside[:-1]
    ends_here = inside[:-1] & ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    starts_here[cuts] = True
    ends_here[cuts] = True
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here)
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array | pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct word-shingle fingerprints of each row, as one array and row offsets.

    ASCII letters are lower-cased.  A row with fewer than ``size`` words has
    its whole word sequence as its one shingle; without words it has none.
    Little text is scanned at once, because a scan needs about 50 times its memory.
    """
    parts = [_shingles_of_run(run, size) for run in text_runs(column, _SHINGLE_SCAN_BYTES)]
    sizes = np.concatenate([np.zeros(1, np.int64), *(row_sizes for _, row_sizes in parts)])
    return np.concatenate([np.zeros(0, np.uint64), *(sets for sets, _ in parts)]), np.cumsum(sizes)


def _shingles_of_run(column: pa.Array | pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sets that ``shingle_sets`` gives, and the size of each."""
    data, offsets = utf8_column(column)
    starts, ends, first = word_bounds(data, offsets)
    words = Fingerprints(data, ignore_case=True).of(starts, ends)
    run = np.zeros(max(0, len(words)), dtype=np.uint64)
    for step in range(size):
        if step < len(words):
            factor = np.uint64((0xD6E8FEB86659FD93 * (2 * step + 1)) & _MASK)
            run[: len(words) - step] += mix(words[step:] + np.uint64(step + 1)) * factor
    run = mix(run)
    sets, sizes = [], np.zeros(len(offsets) - 1, dtype=np.int64)
    for row, (low, high) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
        if high - low >= size:
            found = np.sort(run[low : high - size + 1])
            if len(found) > 1:
                found = found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif high > low:
            parts = mix(words[low:high] + np.arange(101, 101 + high - low, dtype=np.uint64))
            found = mix(parts.sum(dtype=np.uint64, keepdims=True) + np.uint64(high - low))
        else:
            continue
        sets.append(found)
        sizes[row] = len(found)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), sizes
