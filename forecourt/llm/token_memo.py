"""Token ids of words, remembered across documents in arrays."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from forecourt.llm.arrays import Block

#: Places for remembered words (a power of two), and the most token ids kept for them.
SLOTS, MOST_TOKENS = 1 << 22, 1 << 23


class TokenMemo:
    """Looks up the token ids of many words at once.

    ``encode`` gives the little-endian 32-bit ids of words that are not known.
    Each word has one slot, which the first word that falls there keeps, so
    memory is bounded; words without a slot are encoded whenever they occur.
    Words are told apart by their 64-bit hashes.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]) -> None:
        self.encode = encode
        self.keys = np.zeros(SLOTS, np.uint64)
        self.starts, self.lengths = np.zeros(SLOTS, np.int32), np.zeros(SLOTS, np.int32)
        self.ids, self.used = np.zeros(1 << 18, np.uint32), 0

    def tokens(self, block: Block, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all given words of a block one after another, and where each word's ids begin (and the last end)."""
        hashes = np.maximum(hashes, np.uint64(1))
        slots = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        begin, length = self.starts[slots], self.lengths[slots]
        new = np.flatnonzero(self.keys[slots] != hashes)
        if len(new):
            found, first, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            first, data = new[first], block.data.tobytes()
            made = self.encode([data[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)])
            size = np.array([len(x) // 4 for x in made])
            at = self.used + np.cumsum(size) - size
            total = self.used + int(size.sum())
            if total > len(self.ids):
                self.ids = np.r_[self.ids[: self.used], np.zeros(2 * total - self.used, np.uint32)]
            self.ids[self.used : total] = np.frombuffer(b"".join(made), "<u4")
            begin[new], length[new] = at[which], size[which]
            if total <= MOST_TOKENS:
                free = self.keys[slots[first]] == 0
                place = slots[first][free]
                self.keys[place], self.starts[place], self.lengths[place] = found[free], at[free], size[free]
                self.used = total
        bounds = np.r_[0, np.cumsum(length, dtype=np.int64)]
        return self.ids[np.repeat(begin - bounds[:-1], length) + np.arange(bounds[-1])], bounds
