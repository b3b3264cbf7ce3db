"""Canonical Huffman codes of limited length for arrays of integers."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

#: Symbols between two checkpoints; all stretches of a block are decoded side by side.
STRETCH = 128
#: Codes and the seven bits before them must fit a window of 32 bits.
LONGEST = 25


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """The lengths, at most ``limit``, that make the shortest code for these counts (package-merge)."""
    if len(counts) == 1:
        return np.ones(1, np.uint8)
    if len(counts) > 1 << limit:
        raise ValueError(f"{len(counts)} symbols don't fit codes of {limit} bits")
    order = np.argsort(counts, kind="stable")
    singles = counts[order].astype(np.int64)
    packages, kinds = singles[:0], []
    for _ in range(limit):
        both = np.concatenate([singles, packages])
        by_weight = np.argsort(both, kind="stable")
        kinds.append(by_weight < len(singles))
        both = both[by_weight]
        packages = both[: len(both) // 2 * 2].reshape(-1, 2).sum(1)
    lengths, taken = np.zeros(len(counts), np.uint8), 2 * len(counts) - 2
    for single in reversed(kinds):
        n = int(single[:taken].sum())
        lengths[order[:n]] += 1
        taken = 2 * (taken - n)
    return lengths


@dataclass
class Code:
    """The canonical code of ``symbols`` (ascending) with ``lengths``: shorter codes first, then smaller symbols."""

    symbols: np.ndarray
    lengths: np.ndarray

    def __post_init__(self):
        self.limit = int(self.lengths.max(initial=1))
        self.order = np.lexsort((self.symbols, self.lengths))

    @cached_property
    def _writing(self) -> tuple[np.ndarray, np.ndarray]:
        """Code and length of each symbol, by symbol."""
        lengths = self.lengths[self.order].astype(np.int64)
        room = 1 << (self.limit - lengths)
        size = int(self.symbols.max(initial=0)) + 1
        codes, of_codes = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        codes[self.symbols[self.order]] = (np.cumsum(room) - room) >> (self.limit - lengths)
        of_codes[self.symbols[self.order]] = lengths
        return codes, of_codes

    @cached_property
    def _reading(self) -> np.ndarray:
        """For each value of the next ``limit`` bits: 32 times the symbol, plus the length of its code."""
        lengths = self.lengths[self.order].astype(np.int64)
        room = 1 << (self.limit - lengths)
        table = np.zeros(1 << self.limit, np.int64)
        table[: room.sum()] = np.repeat(self.symbols[self.order].astype(np.int64) << 5 | lengths, room)
        return table

    def encode(self, values: np.ndarray) -> tuple[bytes, bytes]:
        """The code of all values, and the packed bit offsets of every ``STRETCH``-th one."""
        if not len(values):
            return b"", b""
        codes, lengths = (x.take(values) for x in self._writing)
        ends = np.cumsum(lengths)
        at = ends - lengths
        word = at >> 6
        room = 64 - (at & 63) - lengths
        across = np.flatnonzero(room < 0)  # one for each border between words at most
        rest = room[across]
        room[across] = 0
        high = codes << room.view(np.uint64)
        high[across] = codes[across] >> (-rest).view(np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        packed = np.zeros(word[-1] + 2, np.uint64)
        packed[word[first]] = np.bitwise_or.reduceat(high, first)
        packed[word[across] + 1] |= codes[across] << (64 + rest).view(np.uint64)
        return packed.astype(">u8").tobytes()[: -(-int(ends[-1]) // 8)], at[::STRETCH].astype("<u4").tobytes()

    def decode(self, packed: bytes, checkpoints: bytes, n: int) -> np.ndarray:
        """The ``n`` values of one block."""
        if not n:
            return np.zeros(0, np.uint32)
        table, mask, unused = self._reading, (1 << self.limit) - 1, 32 - self.limit
        data = np.frombuffer(packed + bytes(STRETCH * self.limit // 8 + 8), np.uint8).astype(np.int64)
        window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        at = np.frombuffer(checkpoints, "<u4").astype(np.int64)
        found = np.empty((STRETCH, len(at)), np.uint32)
        for row in found:
            entry = table.take(window.take(at >> 3) >> (unused - (at & 7)) & mask)
            row[:] = entry >> 5
            at += entry & 31
        return found.T.reshape(-1)[:n]
