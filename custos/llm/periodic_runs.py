"""Passages that repeat the same words over and over, found in a grammar of the text.

Pairs of neighbouring symbols are replaced by new symbols, frequent pairs first,
until each text is one symbol. A run that lies within a symbol's text but not
within either of its halves crosses the border between them. So runs are looked
for once at the border of each symbol, and then hold wherever it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custos.llm.batches import parts

#: Periods that are compared at a time, which bounds the memory for a long text.
COMPARED = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mixed(*numbers: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the numbers at each position."""
    found = np.zeros(len(numbers[0]), np.uint64)
    for own in numbers:
        found = (found ^ own.astype(np.uint64)) * _FACTOR
        found ^= found >> np.uint64(29)
    return found


def _fragments(words: np.ndarray, ends: np.ndarray, least: int, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches start and end that can hold runs.

    Any three neighbouring words of a run occur in it ``repeats - 1`` times or
    more, so texts are cut where they don't. Counting hashes may overlook a cut,
    which only costs time.
    """
    times = min(repeats - 1, least - 2)
    starts, ends = np.append(0, ends[:-1]), ends
    for _ in range(3):
        long = ends - starts >= least
        starts, ends = starts[long], ends[long]
        if not len(starts):
            break
        lengths = ends - starts - 2
        first = np.append(0, np.cumsum(lengths)[:-1])
        at = np.arange(lengths.sum()) + np.repeat(starts - first, lengths)
        part = np.repeat(np.arange(len(starts)), lengths)
        slots = _mixed(words[at], words[at + 1], words[at + 2], part) >> np.uint64(64 - int(8 * len(at)).bit_length())
        often = np.bincount(slots.astype(np.int64))[slots.astype(np.int64)] >= times
        edge = np.diff(np.append(part, -1)) != 0
        before = np.append(False, often[:-1] & ~edge[:-1])
        after = np.append(often[1:], False) & ~edge
        starts, ends = at[often & ~before], at[often & ~after] + 3
    return starts, ends


class _Text:
    """The words of all fragments in a row, with hashes that compare stretches of them."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.powers = np.cumprod(np.append(np.uint64(1), np.full(len(words), _FACTOR)), dtype=np.uint64)
        self.sums = np.append(np.uint64(0), np.cumsum(_mixed(words) * self.powers[:-1], dtype=np.uint64))

    def twice(self, at: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the ``length`` words from ``at`` on seem to be the same as those that follow them."""
        middle = self.sums[at + length]
        return (middle - self.sums[at]) * self.powers[length] == self.sums[at + 2 * length] - middle

    def reach(self, at: int, period: int, low: int, high: int) -> tuple[int, int]:
        """The longest stretch within ``low`` and ``high`` around ``at`` whose words recur after ``period``."""
        words = self.words
        end, step = at, 64
        while end + period < high:
            stop = min(end + step, high - period)
            other = np.flatnonzero(words[end:stop] != words[end + period : stop + period])
            if len(other):
                end += int(other[0])
                break
            end, step = stop, 2 * step
        start, step = at, 64
        while start > low:
            stop = max(start - step, low)
            other = np.flatnonzero(words[stop:start] != words[stop + period : start + period])
            if len(other):
                start = stop + int(other[-1]) + 1
                break
            start, step = stop, 2 * step
        return start, end + period


def _at_borders(text: _Text, low: np.ndarray, middle: np.ndarray, high: np.ndarray, least: int, repeats: int) -> Iterator[tuple[int, int, int, int]]:
    """(symbol, start, end, period) of runs across the middle of each symbol's text, perhaps twice.

    With four periods or more, a run has two of them on one side of the border.
    """
    periods = (high - low) // repeats
    total = np.cumsum(periods)
    for begin in range(0, int(total[-1]) if len(total) else 0, COMPARED):
        flat = np.arange(begin, min(begin + COMPARED, int(total[-1])))
        symbol = np.searchsorted(total, flat, side="right")
        period = flat - (total - periods)[symbol] + 1
        for side in (0, -1):
            window = middle[symbol] + 2 * side * period
            fits = np.flatnonzero((window >= low[symbol]) & (window + 2 * period <= high[symbol]))
            fits = fits[text.twice(window[fits], period[fits])]
            of, some = symbol[fits], period[fits]
            cuts = np.flatnonzero(np.diff(of, prepend=-1, append=-1)).tolist()
            for a, b in zip(cuts, cuts[1:]):
                x, left = int(of[a]), some[a:b]
                while len(left):
                    q = int(left[0])
                    start, end = text.reach(int(middle[x]) + 2 * side * q, q, int(low[x]), int(high[x]))
                    if end - start >= max(least, repeats * q):
                        yield x, start, end, q
                    # Where the words recur after q, they also do after its multiples.
                    inside = end - middle[x] if side == 0 else middle[x] - start
                    left = left[1:][2 * left[1:] > inside]


def _chosen(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Where a pair is replaced: where it goes before both that overlap it. -1 in ``pairs`` is no pair.

    More frequent pairs go first, in powers of two; hashes decide between others,
    so that a fixed share of the symbols is replaced each time.
    """
    order = np.empty(len(counts), np.int64)
    order[np.lexsort((_mixed(np.arange(len(counts))), np.log2(counts).astype(np.int64)))] = np.arange(len(counts))
    rank = np.where(pairs >= 0, order[pairs], -1)
    # Of equal pairs in a row, as in "a a a a", every second one.
    same = np.append(False, pairs[1:] == pairs[:-1])
    at = np.arange(len(pairs))
    rank[(at - np.maximum.accumulate(np.where(same, 0, at))) % 2 == 1] = -1
    around = np.concatenate([[-1], rank, [-1]])
    return np.flatnonzero((rank > around[:-2]) & (rank > around[2:]))


def find_runs(words: np.ndarray, ends: np.ndarray, least: int = 6, repeats: int = 4) -> np.ndarray:
    """Rows (start, length, period) of all runs in texts that lie in a row and end at ``ends``, in ascending order."""
    starts, stops = _fragments(words, ends, least, repeats)
    lengths = stops - starts
    if not len(lengths):
        return np.zeros((0, 3), np.int64)
    first = np.append(0, np.cumsum(lengths)[:-1])
    back = starts - first
    text = _Text(words[np.arange(lengths.sum()) + np.repeat(back, lengths)])
    fragment = np.repeat(np.arange(len(lengths)), lengths)
    symbols, at, size = np.unique(text.words, return_inverse=True)[1], np.arange(len(text.words)), np.ones(len(text.words), np.int64)
    found = []
    while len(symbols) > len(lengths):
        own = fragment[at]
        codes = np.where(own[1:] == own[:-1], symbols[:-1] * (symbols.max() + 1) + symbols[1:], -1)
        kinds, pairs, counts = np.unique(codes, return_inverse=True, return_counts=True)
        pairs = np.where(codes < 0, -1, pairs)
        left = _chosen(pairs, counts)
        # Each pair replaced is a new symbol, seen first at ``example``.
        new, example, symbol = np.unique(pairs[left], return_index=True, return_inverse=True)
        low, middle = at[left][example], at[left + 1][example]
        high = middle + size[left + 1][example]
        long = np.flatnonzero(high - low >= least)
        runs = np.array(list(_at_borders(text, low[long], middle[long], high[long], least, repeats)), np.int64).reshape(-1, 4)
        if len(runs):
            runs[:, 0] = long[runs[:, 0]]
            # Wherever the symbol occurs, its runs do.
            order = np.argsort(symbol, kind="stable")
            begin, count = np.searchsorted(symbol[order], runs[:, 0]), np.bincount(symbol)[runs[:, 0]]
            which = np.repeat(np.arange(len(runs)), count)
            nth = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
            shift = at[left][order[begin[which] + nth]] - low[runs[which, 0]]
            found.append(np.column_stack([runs[which, 1] + shift, runs[which, 2] + shift, runs[which, 3]]))
        size[left] += size[left + 1]
        symbols[left] = symbols.max() + 1 + symbol
        symbols, at, size = (np.delete(x, left + 1) for x in (symbols, at, size))
        symbols = np.unique(symbols, return_inverse=True)[1]
    if not found:
        return np.zeros((0, 3), np.int64)
    start, end, period = np.unique(np.concatenate(found), axis=0).T
    # A run that goes on beyond the symbol is whole in a larger one.
    own = fragment[start]
    opens = (start == first[own]) | (text.words[start - 1] != text.words[start - 1 + period])
    closes = (end == first[own] + lengths[own]) | (text.words[np.minimum(end, len(text.words) - 1)] != text.words[end - period])
    start, end, period, own = (x[opens & closes] for x in (start, end, period, own))
    return np.column_stack([start + back[own], end - start, period])


class _Numbers(dict):
    """A number for each different word."""

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


def _of_texts(texts: list[str | None], least: int, repeats: int) -> Iterator[tuple[int, np.ndarray, bytes]]:
    """For each text, the number of its words, its runs, and its words without what runs repeat."""
    split = [(t or "").encode("utf-8", "replace").split() for t in texts]
    ends = np.cumsum(list(map(len, split)), dtype=np.int64)
    numbers = _Numbers()
    runs = find_runs(np.fromiter((numbers[w] for words in split for w in words), np.int64, int(ends[-1]) if len(ends) else 0), ends, least, repeats)
    cuts = np.searchsorted(runs[:, 0], np.append(0, ends))
    for words, a, b, end in zip(split, cuts, cuts[1:], ends):
        own = runs[a:b] - [end - len(words), 0, 0]
        if len(own):
            depth = np.zeros(len(words) + 1, np.int64)
            np.add.at(depth, own[:, 0] + own[:, 2], 1)
            np.add.at(depth, own[:, 0] + own[:, 1], -1)
            kept = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
        yield len(words), own, b" ".join(kept if len(own) else words)


def periodic_runs(docs: DataFrame, text: str = "text", least: int = 6, repeats: int = 4) -> DataFrame:
    """``docs`` with ``n_words``, the text's ``runs`` and its ``collapsed`` words.

    A run is a stretch of words that recur after ``period`` words, the smallest
    such number; it has ``repeats`` periods (four or more) and ``least`` words at
    least, and no neighbouring word continues it. Runs are structs of start
    (from 0), length and period, all in words, by start and period.
    ``collapsed`` joins the words by single spaces, leaving out what follows the
    first period of a run. Null, empty and blank texts have no words, no runs and
    an empty ``collapsed``. Rows are judged alone; repeated rows stay. Columns of
    the new names are replaced, all others stay.
    """
    if repeats < 4 or least < repeats:
        raise ValueError("a run has four periods at least, and as many words")

    @F.arrow_udf("struct<n:long,runs:array<struct<start:long,length:long,period:long>>,collapsed:string>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts(batches):
            n, runs, collapsed = zip(*_of_texts(texts.to_pylist(), least, repeats)) if len(texts) else ((), (), ())
            rows = np.concatenate([np.zeros((0, 3), np.int64), *runs])
            structs = pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(3)], ["start", "length", "period"])
            offsets = np.cumsum([0, *map(len, runs)], dtype=np.int32)
            yield pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.ListArray.from_arrays(offsets, structs), pa.array(collapsed, pa.binary()).cast(pa.string())], ["n", "runs", "collapsed"])

    both = docs.withColumn("runs", found(F.col(text)))
    return both.withColumns({"n_words": F.col("runs")["n"], "collapsed": F.col("runs")["collapsed"], "runs": F.col("runs")["runs"]})
