"""Words of a text column as numpy arrays, computed a block of documents at a time.

A block holds the UTF-8 bytes of some documents one after another, so that a
few array operations cover hundreds of documents and memory stays bounded by
``BLOCK_BYTES`` or by the longest single document.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
#: The most bytes of a word that is hashed together with all others.
LONG_WORD = 48

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
AS_IS = np.arange(256, dtype=np.uint8)
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True

_BASE = 0x9E3779B97F4A7C15
_POSITION = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


class Block(NamedTuple):
    """Documents ``first`` to ``first + len(offsets) - 2`` of a column; ``offsets`` index ``data``."""

    first: int
    offsets: np.ndarray
    data: np.ndarray


class Words(NamedTuple):
    """Words of a block: where each starts and ends in its data, its hash, and where each document's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def text_blocks(column: pa.Array) -> Iterator[Block]:
    """Cuts a string column into blocks; null counts as the empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, index, data = column.buffers()
    offsets = np.frombuffer(index, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.zeros(0, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES) + 1
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(size, b, np.uint64)]) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        return self.up, self.down


_POWERS = _Powers()


def words(block: Block, separator: np.ndarray = SPACE, letters: np.ndarray = LOWER) -> Words:
    """Splits a block at the bytes that ``separator`` marks, and hashes words after mapping their bytes by ``letters``.

    Different long words with equal sums can be built on purpose, so these are hashed by BLAKE2b.
    """
    data, offsets = block.data, block.offsets
    inside = ~separator[data]
    cuts = offsets[1:-1]
    before = np.r_[False, inside[:-1]] if len(data) else inside.copy()
    before[cuts[cuts < len(data)]] = False
    after = np.r_[inside[1:], False] if len(data) else inside.copy()
    after[cuts[cuts > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    up, down = _POWERS.get(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((letters[data].astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    for i in np.flatnonzero(ends - starts > LONG_WORD).tolist():
        hashes[i] = int.from_bytes(blake2b(letters[data[starts[i] : ends[i]]].tobytes(), digest_size=8).digest())
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def ngram_hashes(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and where each document's runs begin.

    A document with fewer words has its whole sequence as its one run.
    """
    n = len(found.hashes)
    counts = np.diff(found.bounds)
    document = np.repeat(np.arange(len(counts)), counts)
    total = found.hashes * _POSITION[0]
    for k in range(1, min(width, n)):
        total[:-k] += found.hashes[k:] * _POSITION[k % 5] * np.uint64(2 * k + 1) * (document[k:] == document[:-k])
    runs = np.where(counts, np.maximum(counts - width + 1, 1), 0)
    place = np.arange(n) - found.bounds[:-1][document]
    return mix(total[place < runs[document]]), np.r_[0, np.cumsum(runs)]


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each document's place in the column and its distinct runs of words, as sorted hashes."""
    for block in text_blocks(column):
        hashes, bounds = ngram_hashes(words(block), width)
        for i in range(len(bounds) - 1):
            own = np.sort(hashes[bounds[i] : bounds[i + 1]])
            yield block.first + i, own[np.r_[True, own[1:] != own[:-1]]] if len(own) else own
