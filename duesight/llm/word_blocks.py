"""Vectorised reading of words from Arrow text columns.

Texts are handled as UTF-8 bytes in blocks of about a megabyte, so that memory stays bounded
whatever the batch size. Word classes are tables over the 256 byte values; every byte of a
multi-byte character belongs to the same class, so words never split a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 4096

#: A-Z become a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that white space (space, tab to carriage return) separates.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of words made of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {_BASE: np.ones(1, dtype=np.uint64), _BASE_INVERSE: np.ones(1, dtype=np.uint64)}


class Block(NamedTuple):
    """Consecutive rows ``first`` to ``last`` (exclusive) of a column: their bytes and where each row begins."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a block: the row (from the block's first), byte start and end, and a 64-bit hash of each."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of at most ``size`` bytes, or of a single longer row; null counts as an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, starts, chars = column.buffers()
    offsets = np.frombuffer(starts, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(chars, np.uint8) if chars is not None and chars.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), first + BLOCK_ROWS, len(column))
        yield Block(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(base: np.uint64, count: int) -> np.ndarray:
    if len(_powers[base]) < count:
        steps = np.full(max(count, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:count]


def span_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``hash_of`` gets the hash of any span of ``data``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    return sums


def hash_of(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of spans; equal bytes give equal hashes wherever they stand."""
    return mix((sums[end] - sums[start]) * _powers_of(_BASE_INVERSE, len(sums))[start])


#: Every byte as it is.
AS_WRITTEN = np.arange(256, dtype=np.uint8)


def words(block: Block, word_bytes: np.ndarray, spelling: np.ndarray = LOWER) -> Words:
    """All words of a block, by default with A-Z lower-cased; a word never runs over the end of its row."""
    inside = word_bytes[block.data]
    size = len(inside)
    before, after = np.zeros(size, dtype=bool), np.zeros(size, dtype=bool)
    before[1:] = inside[:-1]
    after[:-1] = inside[1:]
    edges = block.offsets[1:-1]
    before[edges[edges < size]] = False
    after[edges[edges > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    row = np.searchsorted(block.offsets, start, "right") - 1
    return Words(row, start, end, hash_of(span_hashes(spelling[block.data]), start, end))


def word_hash(word: str) -> int:
    """The hash ``words`` gives a lower-case word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(hash_of(span_hashes(data), np.array([0]), np.array([len(data)]))[0])
