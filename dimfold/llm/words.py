"""Vectorised word and word-sequence hashing of Arrow text batches.

Words are maximal runs of chosen UTF-8 bytes, with A-Z lower-cased. A word's hash is a
polynomial over its bytes, read off one running sum per slice of text, so a batch is
hashed by a few array operations and no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15 | 1
SLICE_BYTES = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> U64(33))) * U64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> U64(33))) * U64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> U64(33))


def byte_class(excluded: list[tuple[int, int]]) -> np.ndarray:
    """Word bytes as a table of 256 flags: all but the ``excluded`` inclusive ranges."""
    table = np.ones(256, bool)
    for low, high in excluded:
        table[low:high + 1] = False
    return table


# Everything but ASCII white space.
NOT_SPACE = byte_class([(0x20, 0x20), (0x09, 0x0D)])
# Letters, digits and all characters beyond ASCII; capitals count as their small letters.
ALPHANUMERIC = byte_class([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])

_folded = np.arange(256)
_folded[0x41:0x5B] += 0x20
_BYTE_VALUES = mix((_folded + 1).astype(U64) * U64(BASE))
_POSITION = mix(np.arange(1, 65, dtype=U64)) | U64(1)
_powers = [np.ones(1, U64), np.ones(1, U64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and its inverse modulo 2 ** 64 for i < n, extended when a text is longer."""
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(max(n, SLICE_BYTES), base, U64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=U64)
    return _powers[0], _powers[1]


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row bounds of a binary column; a null row is empty."""
    column = column.fill_null(b"") if column.null_count else column
    kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    bounds = np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), bounds


def hashed_words(column: pa.Array, word_bytes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of a binary column's rows, slice by slice.

    Yields (first row, hashes, bounds): row ``first + i`` has the words
    ``hashes[bounds[i]:bounds[i + 1]]``. A slice holds about SLICE_BYTES of text or one
    longer row, so memory does not depend on the batch.
    """
    data, bounds = _buffers(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1)
        text, cuts = data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        if not len(text):
            yield row, np.zeros(0, U64), np.zeros(end - row + 1, np.int64)
            row = end
            continue
        inside = word_bytes[text]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        inner = cuts[(cuts > 0) & (cuts < len(text))]
        begins[inner] |= inside[inner]
        ends[inner - 1] |= inside[inner - 1]
        starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        power, inverse = _power_tables(len(text))
        running = np.zeros(len(text) + 1, U64)
        np.cumsum(_BYTE_VALUES[text] * power[:len(text)], dtype=U64, out=running[1:])
        yield row, mix((running[stops] - running[starts]) * inverse[starts]), np.searchsorted(starts, cuts)
        row = end


def sequences(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` consecutive words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, U64)
    total = np.full(n, length, U64)
    for i in range(length):
        # Beyond the table the multipliers repeat, shifted by how often.
        total += words[i:i + n] * (_POSITION[i % 64] + U64(2 * (i // 64)))
    return mix(total)
