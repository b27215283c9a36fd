"""Cut whole columns of text into hashed words with numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SEGMENT = 1 << 20
_PERIOD = 4096

_random = np.random.default_rng(20240229)
_BYTE_CODE = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_PLACE_CODE = _random.integers(1, 2**63, _PERIOD, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes that separate words: space and the control characters tab to carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, *range(9, 14)]] = True
#: The same and all ASCII punctuation: words are runs of ASCII letters, digits and other bytes over 127.
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


@dataclass
class Words:
    """All words of a text column: ``first[i]`` to ``first[i + 1]`` are those of row ``i``."""
    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (an invertible mix)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows and each row's offsets; a null row is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(column: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Words between ``separators`` with a 64-bit hash each; A-Z count as a-z."""
    data, offsets = text_bytes(column)
    data = _LOWER[data]
    inside = ~separators[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(start), np.uint64)
    word = 0
    while word < len(start):
        stop = max(word + 1, int(np.searchsorted(start, start[word] + _SEGMENT)))
        base = start[word]
        part = data[base:end[stop - 1]]
        at = start[word:stop] - base
        place = np.arange(len(part)) - np.repeat(at, np.diff(at, append=len(part)))
        coded = _BYTE_CODE[part] * _PLACE_CODE[place % _PERIOD]
        coded[~inside[base:end[stop - 1]]] = 0
        hashes[word:stop] = np.add.reduceat(mixed(coded), at)
        word = stop
    return Words(mixed(hashes), np.searchsorted(start, offsets), start, end, data, offsets)


def row_of(first: np.ndarray) -> np.ndarray:
    """Row number of every item, given the rows' offsets."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
