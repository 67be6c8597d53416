"""Words, shingles and hashes of many texts at once, as numpy arrays inside Spark tasks.

Texts are handled as UTF-8 bytes. Equality of byte strings, words and word sequences is
decided by 64-bit hashes of their whole content.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerframe.session import ship_package

SLICE_BYTES = 2 << 20  # bytes of text worked on at once; a longer text is a slice of its own


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value for each 64-bit value (the splitmix64 finalizer)."""
    x = np.asarray(x, np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(256))
LOWER_BYTE_VALUES = BYTE_VALUES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BASE = 0x9E3779B97F4A7C15 | 1
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** i for i below n, modulo 2 ** 64."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 2), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


class Hashes:
    """Hashes of any stretch of a sequence of 64-bit values, from one pass over it."""

    def __init__(self, values: np.ndarray) -> None:
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(BASE, len(values)), out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Equal for stretches of equal content and length; spread by ``mix`` where order matters."""
        inverse = powers(pow(BASE, -1, 1 << 64), len(self.sums))
        return (self.sums[end] - self.sums[start]) * inverse[start]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and where each value begins and ends; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def owners(counts: np.ndarray) -> np.ndarray:
    """The row of each of the parts that rows have ``counts`` of."""
    return np.repeat(np.arange(len(counts)), counts)


class Words:
    """The words of each text: stretches without space, tab, line feed, VT, FF or CR, or without ``breaks``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, lower: bool = False, breaks: np.ndarray = SPACE) -> None:
        inside = ~breaks[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        full = np.flatnonzero(np.diff(bounds))
        begins[bounds[full]] = inside[bounds[full]]
        ends[bounds[full + 1] - 1] = inside[bounds[full + 1] - 1]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.bounds = np.searchsorted(self.start, bounds)  # of each text, counted in words
        self.count = np.diff(self.bounds)
        self.hash = mix(Hashes((LOWER_BYTE_VALUES if lower else BYTE_VALUES)[data]).of(self.start, self.end))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, hash and text of each run of ``width`` words; a shorter text is one shingle."""
        each = np.where(self.count, np.maximum(self.count - width + 1, 1), 0)
        row = owners(each)
        first = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each) + self.bounds[row]
        last = np.minimum(first + width, self.bounds[row + 1])
        return first, mix(Hashes(self.hash).of(first, last)), row


def line_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, text and number of each line that is not empty; a line ends at a line feed or with its text."""
    cut = np.flatnonzero(data == 10)
    start = np.union1d(bounds[:-1][np.diff(bounds) > 0], cut + 1)
    start = start[start < len(data)]
    row = np.searchsorted(bounds, start, "right") - 1
    at = np.searchsorted(cut, start)
    end = np.minimum(np.append(cut, len(data))[at], bounds[row + 1])
    full = start < end
    return start[full], end[full], row[full], (at - np.searchsorted(cut, bounds[row]))[full]


def shingle_sets(column: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each lower-cased text in ascending order, and the texts' bounds in them."""
    data, bounds = text_bytes(column)
    _, value, row = Words(data, bounds, lower=True).shingles(width)
    order = np.lexsort((value, row))
    value, row = value[order], row[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    return value[new], np.searchsorted(row[new], np.arange(len(column) + 1))


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with at most ``size`` bytes of text, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    ends, at = np.cumsum(sizes), 0
    while at < len(sizes):
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
        yield batch.slice(at, upto - at)
        at = upto


def map_texts(df: DataFrame, column: str, each: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema, size: int = SLICE_BYTES) -> DataFrame:
    """Apply ``each`` to bounded batches of rows; what it returns has the Spark schema ``schema``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column, size):
                out = each(part)
                if out is not None and out.num_rows:
                    yield out

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def binary_rows(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per row from the stretches of ``values`` between ``bounds``."""
    raw = np.ascontiguousarray(values)
    offsets = (np.asarray(bounds) * raw.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(raw.tobytes())])
