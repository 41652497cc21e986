"""An FM-index over word numbers: which phrases occur in a stretch of text, and where.

The index holds the Burrows-Wheeler transform as a wavelet matrix (Claude,
Navarro and Ordonez, "The wavelet matrix", 2015) and every RATE-th suffix
position. A phrase is found by backward search, from its last word to its
first, by rank queries alone; each occurrence is then followed back to the
next sampled position.

Text is laid out in lines that overlap, so that any phrase of bounded length
lies within a line. Suffixes end with their line, which bounds the work of
sorting them however often a text repeats itself or others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

RATE = 16
END, BREAK = 0, 1  # symbols before the first word: end of a line, end of a text
FIRST_WORD = 2


def overlapping_lines(symbols: np.ndarray, stride: int, longest: int) -> np.ndarray:
    """Lines of stride + longest - 1 symbols, one every ``stride``, each closed by END."""
    lines = max(-(-len(symbols) // stride), 1)
    filled = np.full(lines * stride + longest - 1, BREAK, np.int64)
    take = min(len(filled), len(symbols))
    filled[:take] = symbols[:take]
    view = np.lib.stride_tricks.sliding_window_view(filled, stride + longest - 1)[::stride]
    return np.pad(view, ((0, 0), (0, 1)), constant_values=END)


def sort_suffixes(lines: np.ndarray) -> np.ndarray:
    """Positions in ``lines.ravel()`` in the order of the suffixes there; equal ones stay in line order.

    Suffixes are ordered by as many symbols as fit in 62 bits, then those still
    tied by twice as many, and so on (Manber and Myers, 1993).
    """
    size, width = lines.size, lines.shape[1]
    bits = int(lines.max()).bit_length()
    depth = min(62 // bits, width)
    key = np.zeros(lines.shape, np.int64)
    for i in range(depth):
        key[:, :width - i] |= lines[:, i:] << (bits * (depth - 1 - i))
    key = key.ravel()
    order = np.argsort(key, kind="stable")
    ordered = key[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    counts = np.diff(np.append(first, size))
    rank = np.empty(size, np.int64)
    rank[order] = np.repeat(first, counts)
    tied = np.flatnonzero(np.repeat(counts > 1, counts))
    while len(tied):
        suffix = order[tied]
        open_ = suffix % width + depth < width  # else the tie holds to the end of the line
        tied, suffix = tied[open_], suffix[open_]
        if not len(tied):
            break
        mixed = rank[suffix] * size + rank[suffix + depth]
        by = np.argsort(mixed, kind="stable")
        suffix, mixed = suffix[by], mixed[by]
        order[tied] = suffix
        new = np.concatenate([[True], mixed[1:] != mixed[:-1]])
        starts = np.flatnonzero(new)
        counts = np.diff(np.append(starts, len(tied)))
        rank[suffix] = np.repeat(tied[starts], counts)
        tied = tied[np.repeat(counts > 1, counts)]
        depth *= 2
    return order


class Bits:
    """A bit vector that counts the ones before any position."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @staticmethod
    def pack(bits: np.ndarray) -> np.ndarray:
        """64 bits to a word, with a spare word at the end."""
        out = np.zeros((len(bits) >> 6) + 1, np.uint64)
        packed = np.packbits(bits, bitorder="little")
        out.view(np.uint8)[:len(packed)] = packed
        return out

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1

    def rank(self, at: np.ndarray) -> np.ndarray:
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & low)


@dataclass
class FmIndex:
    """Use ``build`` or ``load``; ``dump`` gives the arrays that ``load`` takes."""
    size: int
    symbols: int
    levels: list[Bits]  # from the highest bit of a symbol to the lowest
    marked: Bits  # rows whose suffix position is known
    positions: np.ndarray  # those positions, in row order

    @classmethod
    def build(cls, lines: np.ndarray, symbols: int) -> FmIndex:
        order = sort_suffixes(lines)
        flat, width = lines.ravel(), lines.shape[1]
        column = np.where(order % width == 0, END, flat[order - 1])
        levels = []
        for shift in reversed(range(max(int(symbols - 1).bit_length(), 1))):
            ones = column >> shift & 1 == 1
            levels.append(Bits(Bits.pack(ones)))
            column = np.concatenate([column[~ones], column[ones]])
        known = order % width % RATE == 0
        return cls(len(order), symbols, levels, Bits(Bits.pack(known)), order[known].astype(np.int32))._ready()

    @classmethod
    def load(cls, size: int, symbols: int, levels: bytes, marked: bytes, positions: bytes) -> FmIndex:
        words = np.frombuffer(levels, np.uint64).reshape(-1, (size >> 6) + 1)
        return cls(size, symbols, [Bits(w) for w in words], Bits(np.frombuffer(marked, np.uint64)), np.frombuffer(positions, np.int32))._ready()

    def dump(self) -> tuple[int, int, bytes, bytes, bytes]:
        return (self.size, self.symbols, b"".join(b.words.tobytes() for b in self.levels), self.marked.words.tobytes(), self.positions.tobytes())

    def _ready(self) -> FmIndex:
        self.zeros = [self.size - int(b.before[-1]) for b in self.levels]
        every = np.arange(self.symbols)
        start = self._descend(every, np.zeros(self.symbols, np.int64))
        counts = self._descend(every, np.full(self.symbols, self.size)) - start
        self.first = np.concatenate([[0], np.cumsum(counts)])  # first row of the suffixes that begin with a symbol
        self.shift = self.first[:-1] - start
        return self

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for depth, (bits, zeros) in enumerate(zip(self.levels, self.zeros)):
            ones = bits.rank(at)
            at = np.where(symbol >> (len(self.levels) - 1 - depth) & 1 == 1, zeros + ones, at - ones)
        return at

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges [low, high) of ``phrases`` (n, longest), which are aligned right and filled with -1 on the left."""
        low, high = self.first[phrases[:, -1]].copy(), self.first[phrases[:, -1] + 1].copy()
        live = np.flatnonzero(low < high)
        for column in phrases.T[-2::-1]:
            live = live[column[live] >= 0]
            symbol = column[live]
            low[live] = self._descend(symbol, low[live]) + self.shift[symbol]
            high[live] = self._descend(symbol, high[live]) + self.shift[symbol]
            live = live[low[live] < high[live]]
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Position in the laid-out lines of the suffix in each of ``rows``."""
        at, found, steps = rows.copy(), np.empty(len(rows), np.int64), 0
        live = np.arange(len(rows))
        while len(live):
            known = self.marked.get(at[live])
            done = live[known]
            found[done] = self.positions[self.marked.rank(at[done])] + steps
            live = live[~known]
            row, symbol = at[live], np.zeros(len(live), np.int64)
            for bits, zeros in zip(self.levels, self.zeros):
                one, ones = bits.get(row), bits.rank(row)
                row = np.where(one, zeros + ones, row - ones)
                symbol = symbol << 1 | one
            at[live] = row + self.shift[symbol]
            steps += 1
        return found
