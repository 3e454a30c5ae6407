"""Words, hashes and shingles of many texts at once, as flat numpy arrays.

Python tasks get texts as Arrow columns, whose UTF-8 bytes lie in one buffer.
These helpers work on that buffer as a whole, so no Python object is made for
a text or a word. A word is a run of bytes other than blank, tab, newline,
vertical tab, form feed and carriage return; A-Z count as a-z.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANKS = b" \t\n\x0b\f\r"
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_BLANK = np.zeros(256, dtype=bool)
IS_BLANK[list(BLANKS)] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BLOCK = 1 << 13


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _BLOCK), _powers(_INVERSE, _BLOCK)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n+1 offsets of its texts; a null is an empty text."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words(NamedTuple):
    """Words of many texts: their hashes, where each starts and ends, and the first word of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray  # words[offsets[i]:offsets[i+1]] are those of text i


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find and hash the words of the texts that ``data[offsets[i]:offsets[i+1]]`` hold."""
    filled = ~IS_BLANK[data]
    first, last = filled.copy(), filled.copy()
    first[1:] &= ~filled[:-1]
    last[:-1] &= ~filled[1:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]  # a text's end also ends its last word
    first[inner] = filled[inner]
    last[inner - 1] = filled[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(_hash_spans(LOWER[data], starts, ends), starts, ends, np.searchsorted(starts, offsets))


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of each span, from running sums; blocks keep the table of powers short."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    for at in range(0, len(data), _BLOCK):
        part = data[at:at + _BLOCK].astype(np.uint64)
        part += np.uint64(1)
        part *= _UP[:len(part)]
        part *= np.uint64(pow(int(_BASE), at, 1 << 64))
        np.cumsum(part, out=sums[at + 1:at + 1 + len(part)])
        sums[at + 1:at + 1 + len(part)] += sums[at]
    far = np.array([pow(int(_INVERSE), b * _BLOCK, 1 << 64) for b in range(len(data) // _BLOCK + 1)], dtype=np.uint64)
    value = (sums[ends] - sums[starts]) * _DOWN[starts % _BLOCK] * far[starts // _BLOCK]
    return mix(value ^ ((ends - starts).astype(np.uint64) << np.uint64(48)))


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, repeats included, with their n+1 offsets.

    A text with fewer words has one shingle, its whole sequence; a text without words has none.
    """
    counts = np.diff(words.offsets)
    lengths = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    text = np.repeat(np.arange(len(counts)), lengths)
    start = np.arange(offsets[-1]) - offsets[text] + words.offsets[text]
    end = words.offsets[text + 1]
    value = np.zeros(len(start), dtype=np.uint64)
    for i in range(size):
        at = start + i
        inside = at < end
        word = words.hashes[np.minimum(at, max(len(words.hashes) - 1, 0))] if len(words.hashes) else value
        value = np.where(inside, (value + word) * np.uint64(0xD6E8FEB86659FD93) ^ (value >> np.uint64(29)), value)
    return mix(value), offsets


def distinct_per_text(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in rising order, with their n+1 offsets."""
    out, ends = [], [0]
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        part = np.unique(values[a:b])
        out.append(part)
        ends.append(ends[-1] + len(part))
    return (np.concatenate(out) if out else values[:0]), np.array(ends, dtype=np.int64)


def slices(batches, column: str = "text", limit: int = 4 << 20):
    """The record batches cut so that each holds about ``limit`` bytes of text, or a single longer text.

    None has over 65,535 rows.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(total, total[at] + limit, side="right")) - 1)
            end = min(end, at + 65535)
            yield batch.slice(at, end - at)
            at = end
