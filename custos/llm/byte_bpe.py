"""Byte-level BPE encoding and decoding with a given table of ranks.

Texts are cut into words without a regular expression. Each character becomes a
symbol (its class and what follows it); each symbol is a function from the state
before it to the state after it. Composing functions is associative, so a scan
over whole arrays gives the state everywhere, and with it the word boundaries.
"""

from __future__ import annotations

import base64
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custos.llm.batches import parts

# Character classes.
LETTER, NUMBER, OTHER, QUOTE, SPACE, BLANK, BREAK = range(7)
#: The characters of the Unicode property White_Space.
WHITE_SPACE = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)

# Symbols: the classes LETTER, NUMBER, OTHER as they are; an apostrophe that begins a
# contraction of one or two letters; white space before more of it, a space before
# a word, other white space before a word; the gap between two texts.
SHORT, LONG, INNER, JOINED, LONE, GAP = range(3, 9)

# States: a word must begin; within letters, numbers, others or white space; after a
# space that belongs to the next word; one or two letters of a contraction to go.
BEGIN, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_BLANKS, AFTER_SPACE, ONE_LEFT, TWO_LEFT = range(8)


def _steps() -> tuple[np.ndarray, np.ndarray]:
    """For each symbol and state: the next state, and whether a word begins at the symbol."""
    steps = np.zeros((9, 8), np.uint8)
    begins = np.ones((9, 8), bool)
    for symbol, state in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHERS)):
        steps[symbol] = state
        begins[symbol, [state, AFTER_SPACE]] = False
    steps[LETTER, [ONE_LEFT, TWO_LEFT]] = BEGIN, ONE_LEFT
    begins[LETTER, [ONE_LEFT, TWO_LEFT]] = False
    for symbol, state in ((SHORT, ONE_LEFT), (LONG, TWO_LEFT)):
        steps[symbol] = state
        steps[symbol, [IN_OTHERS, AFTER_SPACE]] = IN_OTHERS
        begins[symbol, [IN_OTHERS, AFTER_SPACE]] = False
    steps[INNER] = IN_BLANKS
    begins[INNER, IN_BLANKS] = False
    steps[JOINED] = AFTER_SPACE
    steps[[LONE, GAP]] = BEGIN
    return steps, begins


STEPS, BEGINS = _steps()


@cache
def _classes() -> np.ndarray:
    """The class of every code point."""
    categories = "".join(map(unicodedata.category, map(chr, range(0x110000))))
    first = np.frombuffer(categories.encode(), np.uint8)[::2]
    found = np.full(len(first), OTHER, np.uint8)
    found[first == ord("L")], found[first == ord("N")] = LETTER, NUMBER
    found[list(WHITE_SPACE)] = BLANK
    found[ord(" ")], found[ord("'")] = SPACE, QUOTE
    return found


@cache
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that compositions of the symbols' steps give, the first one the identity, eight
    states each; the table of their compositions, by 16 times the first function plus the second;
    the function of each symbol."""
    known: dict[bytes, int] = {}
    for step in [np.arange(8, dtype=np.uint8), *STEPS]:
        known.setdefault(step.tobytes(), len(known))
    todo = list(known)
    while todo:
        first = np.frombuffer(todo.pop(), np.uint8)
        for then in STEPS:
            if (both := then[first].tobytes()) not in known:
                known[both] = len(known)
                todo.append(both)
    functions = np.array([np.frombuffer(f, np.uint8) for f in known])
    composed = np.zeros((16, 16), np.uint8)  # there are 15 functions
    composed[: len(known), : len(known)] = [[known[then[first].tobytes()] for then in functions] for first in functions]
    return functions.reshape(-1), composed.reshape(-1), np.array([known[step.tobytes()] for step in STEPS], np.uint8)


def _states(symbols: np.ndarray) -> np.ndarray:
    """The state before each symbol, by a blocked scan: within rows, then over the rows' totals."""
    functions, composed, of_symbol = _functions()
    width = max(1, int(len(symbols) ** 0.5))
    rows = -(-len(symbols) // width)
    grid = np.zeros(rows * width, np.uint8)
    grid[: len(symbols)] = of_symbol.take(symbols)
    grid = grid.reshape(rows, width).T.copy()
    for i in range(1, width):
        grid[i] = composed.take(grid[i - 1] << 4 | grid[i])
    state, starts = BEGIN, np.empty(rows, np.uint8)
    for row, total in enumerate(grid[-1]):
        starts[row] = state
        state = functions[8 * int(total) + state]
    before = np.empty((width, rows), np.uint8)
    before[0] = starts
    before[1:] = functions.take(grid[:-1] << 3 | starts)
    return before.T.reshape(-1)[: len(symbols)]


def _symbols(codes: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    kinds = _classes().take(codes)
    kinds[gaps] = BREAK
    after = np.append(kinds[1:], BREAK)
    symbols = kinds.copy()
    blank = (kinds == SPACE) | (kinds == BLANK)
    ends = blank & (after < SPACE)
    symbols[blank] = INNER
    symbols[ends] = LONE
    symbols[ends & (kinds == SPACE)] = JOINED
    quotes = np.flatnonzero(kinds == QUOTE)
    padded = np.append(codes, [0, 0])
    padded[np.append(gaps, len(codes))] = 0
    first, second = padded[quotes + 1], padded[quotes + 2]
    symbols[quotes] = OTHER
    symbols[quotes[np.isin(first, [ord(c) for c in "stmd"])]] = SHORT
    pairs = [(first == ord(a)) & (second == ord(b)) for a, b in ("re", "ve", "ll")]
    symbols[quotes[np.logical_or.reduce(pairs)]] = LONG
    symbols[gaps] = GAP
    return symbols


def word_starts(texts: list[str]) -> list[np.ndarray]:
    """For each text, the code points at which a word begins."""
    lengths = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(lengths)
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = _symbols(codes, ends - 1)
    starts = np.flatnonzero(BEGINS.take(symbols << 3 | _states(symbols)))
    cuts = np.searchsorted(starts, ends)
    # The last start of each text is its gap.
    return [starts[a : b - 1] - (end - length) for a, b, end, length in zip(np.append(0, cuts), cuts, ends, lengths)]


class Codec:
    """Encodes words with a table of ranks, keeping the results of the words that it has seen."""

    #: Words of which the results are kept; then the table starts anew.
    KEPT = 300_000
    #: Characters that are cut into words at a time; a longer text is cut by itself.
    CHARACTERS = 1_000_000

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        # The pattern takes whatever it gets as one word, so the library only merges pairs.
        self.merger = tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=table, special_tokens={})
        self.lengths = np.zeros(max(table.values()) + 1, np.uint32)
        self.lengths[list(table.values())] = list(map(len, table))
        self.known: dict[str, bytes] = {}

    def _merged(self, word: str) -> bytes:
        if len(self.known) >= self.KEPT:
            self.known.clear()
        found = self.known[word] = array("I", self.merger.encode_ordinary(word)).tobytes()
        return found

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """For each text, its ids and the byte at which each id's token begins, as packed 32-bit integers."""
        known = self.known
        for some in _by_length(texts, self.CHARACTERS):
            for text, starts in zip(some, word_starts(some)):
                cuts = [*starts.tolist(), len(text)]
                ids = b"".join([known.get(w) or self._merged(w) for w in map(text.__getitem__, map(slice, cuts, cuts[1:]))])
                lengths = self.lengths[np.frombuffer(ids, "<u4")]
                yield ids, (np.cumsum(lengths, dtype=np.uint32) - lengths).astype("<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        return self.merger.decode_bytes(np.frombuffer(ids, "<u4").tolist())


def _by_length(texts: list[str], most: int) -> Iterator[list[str]]:
    some, size = [], 0
    for text in texts:
        if some and size + len(text) > most:
            yield some
            some, size = [], 0
        some.append(text)
        size += len(text)
    if some:
        yield some


@cache
def _codec(ranks: bytes) -> Codec:
    """One for each Python worker."""
    return Codec(ranks)


def read_ranks(path: str) -> bytes:
    """The content of a rank file, which is sent to the tasks (a megabyte or so)."""
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks: bytes, text: str = "text", ids: str = "token_ids", offsets: str = "token_offsets") -> DataFrame:
    """``docs`` with the token ids of each text and the byte at which each token begins.

    Both are binary columns of little-endian unsigned 32-bit integers, as
    training code maps them into memory. Null and empty texts give no ids. An
    existing column of either name is replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("struct<ids:binary,offsets:binary>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(shared.value)
        for texts in parts(batches):
            found = list(codec.encode([t.as_py() or "" for t in texts]))
            yield pa.StructArray.from_arrays([pa.array([x[i] for x in found], pa.binary()) for i in (0, 1)], ["ids", "offsets"])

    both = docs.withColumn(ids, encoded(F.col(text)))
    return both.withColumns({offsets: F.col(ids)["offsets"], ids: F.col(ids)["ids"]})


def decode(docs: DataFrame, ranks: bytes, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the packed ids stand for; null ids give null."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(shared.value)
        for packed in parts(batches):
            yield pa.array([None if x is None else codec.decode(x) for x in packed.to_pylist()], pa.binary())

    return docs.withColumn(to, decoded(F.col(ids)))
