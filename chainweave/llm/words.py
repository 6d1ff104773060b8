"""Words and word shingles of whole texts, as 64-bit hashes computed over Arrow string buffers.

A word is a run of bytes other than space and 0x09-0x0D, after lower-casing
A-Z. Texts are read straight from Arrow's UTF-8 buffers, so no Python string
is made. Two different words share a hash with probability about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
SEGMENT_BYTES = 1 << 20

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of whole texts of about ``limit`` bytes.

    Yields first row, end row, the lower-cased bytes and each text's byte
    offsets in them. A null text counts as empty; a longer text is a block alone.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        block = data[offsets[row] : offsets[end]]
        # Not by a table, as numpy widens each byte to an index of eight.
        yield row, end, block + (block - np.uint8(65) < 26) * np.uint8(32), offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of the words; no word crosses from one text into the next."""
    inside = ~breaks[data]
    edges = offsets[offsets < len(data)]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[offsets > 0] - 1
    last[edges] = inside[edges]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def _power_series(base: int, size: int) -> np.ndarray:
    series = np.full(size, base, np.uint64)
    series[0] = 1
    return np.multiply.accumulate(series)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span, from prefix sums of a polynomial over the bytes."""
    global _powers
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SEGMENT_BYTES, "right")))
        low, high = int(starts[i]), int(ends[j - 1])
        if len(_powers[0]) < high - low:
            size = max(high - low, SEGMENT_BYTES)
            _powers = _power_series(_BASE, size), _power_series(pow(_BASE, -1, 1 << 64), size)
        power, inverse = _powers
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * power[: high - low], out=total[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (total[e] - total[s]) * inverse[s]
        i = j
    return mix(out)


def block_words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, and each text's offsets among them."""
    starts, ends = word_spans(data, offsets, breaks)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words; for fewer words, one for them all."""
    width = min(width, len(words))
    if not width:
        return words
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + words[k : len(words) - width + 1 + k]
    return mix(total)


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of every text of a column."""
    for row, end, data, offsets in text_blocks(column):
        words, at = block_words(data, offsets)
        for k in range(end - row):
            yield row + k, np.unique(shingle_hashes(words[at[k] : at[k + 1]], width))
