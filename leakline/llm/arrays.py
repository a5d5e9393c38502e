"""Numpy views of many texts at once.

The operators that need Python see an Arrow batch of texts as one long array
of bytes or code points plus document offsets.  Word boundaries and word
hashes then cost a few array passes instead of one Python object per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer document forms a slice of its own.
SLICE_BYTES = 1 << 21

#: Blocks of memory from this size on are taken from the system one by one.
OWN_BLOCK_BYTES = 1 << 18

U64 = np.uint64
_ODD = 0x9E3779B97F4A7C15
_BASE = 0xD1342543DE82EF95
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


#: One random 64-bit value per byte, the same in every process.
BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(_ODD))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: The same with A-Z treated as a-z.
LOWER_BYTE_VALUES = BYTE_VALUES[_LOWER]


@lru_cache(maxsize=1)
def keep_no_memory() -> None:
    """Makes this process give large arrays back to the system as soon as they are freed.

    Python workers live on between tasks, next to stages that need the memory.  By default
    the C library keeps more and larger freed blocks the longer a process runs.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    set_option = getattr(ctypes.CDLL(None), "mallopt", None)
    if set_option:
        set_option(-3, OWN_BLOCK_BYTES)  # M_MMAP_THRESHOLD


def release_memory() -> None:
    """Gives freed memory back to the system, small blocks too."""
    keep_no_memory()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=U64)
    out[0] = 1
    return np.multiply.accumulate(out)


@lru_cache(maxsize=2)
def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, size), _powers(_BASE_INVERSE, size)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for every span.

    The hash is a polynomial over the values, taken from prefix sums, so all
    spans cost two lookups each whatever their length.
    """
    size = SLICE_BYTES
    while size <= len(values):
        size *= 2
    power, inverse = _tables(size)
    sums = np.zeros(len(values) + 1, dtype=U64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    raw = (sums[ends] - sums[starts]) * inverse[starts]
    return mix(raw + (ends - starts).astype(U64) * U64(_ODD))


def byte_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cuts a binary column into runs of whole documents of about ``limit`` bytes.

    Yields the first row, the bytes as one array, and the document offsets in
    it.  Nulls read as empty.
    """
    keep_no_memory()
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    wide = pa.types.is_large_binary(column.type) or pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_spans(kinds: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of equal values other than 0, and each document's first run.

    A run never crosses a document border.  The third array has one entry more
    than there are documents.
    """
    if not len(kinds):
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty, np.zeros(len(offsets), dtype=np.int64)
    inside, change = kinds != 0, kinds[1:] != kinds[:-1]
    first, last = inside.copy(), inside.copy()
    first[1:] &= change
    last[:-1] &= change
    filled = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    first[heads] = inside[heads]
    last[tails] = inside[tails]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def byte_class(separators: bytes) -> np.ndarray:
    """A table that is true for every byte but the separators."""
    table = np.ones(256, dtype=bool)
    table[np.frombuffer(separators, dtype=np.uint8)] = False
    return table


#: Words are what stands between ASCII white space.
SPACED_WORD = byte_class(b" \t\n\x0b\x0c\r")


def codepoints(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """The joined text, its code points and the document offsets in it."""
    joined = "".join(texts)
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    offsets = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum(np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)), out=offsets[1:])
    return joined, points, offsets


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[str]]]:
    """Runs of whole texts of about ``limit`` bytes with their first row; nulls read as empty."""
    keep_no_memory()
    if column.null_count:
        column = column.fill_null("")
    size = np.zeros(len(column) + 1, dtype=np.int64)
    np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False), out=size[1:])
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(size, size[row] + limit, side="right")) - 1)
        yield row, column.slice(row, end - row).to_pylist()
        row = end
