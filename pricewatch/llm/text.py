"""Words of UTF-8 texts as numpy arrays, read straight from Arrow buffers.

Python workers receive texts as Arrow columns. The helpers here find and hash
the words of many texts at once, without making a Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are handled in slices of about this many bytes, which bounds the
# temporary arrays of a Python worker whatever the size of an Arrow batch.
SLICE_BYTES = 1 << 20

# Odd multipliers of the rolling and mixing hashes (golden ratio, splitmix64).
ROLL = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)
ROLL_INVERSE = np.uint64(pow(int(ROLL), -1, 1 << 64))


def byte_class(members: bytes) -> np.ndarray:
    """A table that is true for the given byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


# Everything except a space and the control characters tab to carriage return.
NOT_SPACE = ~byte_class(b"\x20\x09\x0a\x0b\x0c\x0d")
# Digits, ASCII letters and every byte of a non-ASCII character.
ALPHANUMERIC = byte_class(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" + bytes(range(128, 256)))
# Maps A-Z to a-z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Words:
    """The words of a slice of texts, in order."""

    data: np.ndarray  # bytes of all texts of the slice
    first_byte: np.ndarray  # where each text starts in data, and the end of the last
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    hash: np.ndarray  # 64-bit hash of each word
    first_word: np.ndarray  # index of each text's first word, and the number of words

    def __len__(self) -> int:
        return len(self.first_byte) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order and low bits look random."""
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES, row_bytes: int = 64) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column with about ``max_bytes`` of text each.

    Every row counts ``row_bytes`` on top of its text, so a slice of very
    short texts stays small too.
    """
    first = string_offsets(column)[0] + row_bytes * np.arange(len(column) + 1)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(first, first[start] + max_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), len(column))
        yield start, stop
        start = stop


def string_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets and bytes of a string or binary column; nulls are empty."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or offsets is None:
        return np.zeros(len(column) + 1, np.int64), np.zeros(0, np.uint8)
    kind = np.int64 if wide else np.int32
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return bounds, np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def texts_of(column: pa.Array, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of rows ``start`` to ``stop`` and where each row starts in them."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    bounds, data = string_offsets(column)
    return data[bounds[start] : bounds[stop]], bounds[start : stop + 1] - bounds[start]


def find_words(column: pa.Array, start: int, stop: int, members: np.ndarray, lower: bool) -> Words:
    """Words (runs of bytes in ``members``) of rows ``start`` to ``stop``.

    A null text has no words. Words never run from one text into the next.
    ``lower`` first maps A-Z to a-z.
    """
    data, first_byte = texts_of(column, start, stop)
    if lower:
        data = LOWER[data]
    inside = members[data]
    # Positions at which a word may begin or has to end: class changes and text bounds.
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    bounds = first_byte[:-1][first_byte[:-1] < len(data)]
    begins[bounds] = inside[bounds]
    starts = np.flatnonzero(begins)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = first_byte[1:][first_byte[1:] > 0] - 1
    ends[last] = inside[last]
    stops = np.flatnonzero(ends) + 1
    return Words(data, first_byte, starts, stops, hash_spans(data, starts, stops), np.searchsorted(starts, first_byte))


_POWERS: dict[str, np.ndarray] = {}


def _powers(name: str, base: np.uint64, count: int) -> np.ndarray:
    known = _POWERS.get(name)
    if known is None or len(known) < count:
        known = np.full(max(count, 2 * SLICE_BYTES), base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if count <= 2 * SLICE_BYTES:
            _POWERS[name] = known
    return known[:count]


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Running polynomial hash of a sequence of 64-bit values."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers("up", ROLL, len(values)), out=sums[1:])
    return sums


def hash_between(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the stretches ``start`` to ``end`` of a sequence, from its running hash."""
    return mix((sums[end] - sums[start]) * _powers("down", ROLL_INVERSE, len(sums))[start])


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * ROLL)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges of ``data``; equal bytes give equal hashes."""
    return hash_between(prefix_hashes(BYTE_VALUES[data]), start, end)


def cover(length: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A mask of ``length`` positions that is true inside any of the ranges."""
    steps = np.zeros(length + 1, np.int64)
    np.add.at(steps, start, 1)
    np.add.at(steps, end, -1)
    return np.cumsum(steps[:-1]) > 0


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each run of ``width`` values, by doubling the runs."""
    if len(values) < width:
        return np.zeros(0, values.dtype)
    best, done = values, 1
    while done < width:
        step = min(done, width - done)
        best = np.minimum(best[:-step], best[step:])
        done += step
    return best


def owned_by(owner: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hashes of ``values`` that differ between owners, to compare many texts' sets at once."""
    return mix(values + mix(owner.astype(np.uint64) + np.uint64(1)))


def ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.view(np.int8), [0]))))
    return edges[::2], edges[1::2]


def list_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flat 64-bit values of a list column and the row each belongs to; null lists are empty."""
    rows = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.repeat(np.arange(len(column)), rows)


def only(column: pa.Array, mask: np.ndarray) -> pa.Array:
    """The column with null wherever the mask is false."""
    return column.take(pa.array(np.arange(len(column)), mask=~mask))


def gather(starts: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Positions of the elements of the given rows of a ragged array, in order."""
    counts = sizes[rows]
    shift = starts[rows] - (np.cumsum(counts) - counts)
    return np.repeat(shift, counts) + np.arange(counts.sum())


def distinct(text: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each text, ordered by text."""
    order = np.lexsort((values, text))
    text, values = text[order], values[order]
    fresh = np.ones(len(text), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (values[1:] != values[:-1])
    return text[fresh], values[fresh]
