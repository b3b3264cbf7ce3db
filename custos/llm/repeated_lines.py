"""Dropping lines that many documents share, all but once.

The hashes of the shared lines get a minimal perfect hash function: it gives each
of them a place of its own in arrays without gaps. The arrays hold a fingerprint,
which tells other lines apart, how many documents have the line, and which one
keeps it. Documents look their lines up in these arrays; lines are never joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custos.session import materialize

#: What is cut off at both ends of a line before it is compared.
BLANKS = "\t\n\x0b\x0c\r "
NO_KEY = -(1 << 63)
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def _slots(hashes: np.ndarray, prints: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each line falls on a level; two lines are only always together if both hashes agree."""
    mixed = (hashes ^ (prints + np.uint64(level)) * _FACTORS[0]) * _FACTORS[1]
    return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


@dataclass
class LineIndex:
    """A minimal perfect hash over the lines of a shard, and the arrays that it points into.

    On each level, lines that have a slot to themselves are done and set its bit;
    the others go on to the next, smaller level. The bits set before a line's own
    are its place in the arrays.
    """

    sizes: np.ndarray
    bits: np.ndarray
    ranks: np.ndarray
    prints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    @classmethod
    def build(cls, hashes: np.ndarray, prints: np.ndarray, counts: np.ndarray, keepers: np.ndarray) -> LineIndex:
        """All arrays have one value for each line; no two lines may share both hashes."""
        left, level, levels, places = np.arange(len(hashes)), 0, [], np.empty(len(hashes), np.int64)
        start = 0
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            slots = _slots(hashes[left], prints[left], level, size)
            alone = np.bincount(slots, minlength=size) == 1
            done = alone[slots]
            places[left[done]] = start + slots[done]
            levels.append(alone)
            left, start, level = left[~done], start + size, level + 1
        order = np.argsort(places)
        words = np.packbits(np.concatenate([np.zeros(0, bool), *levels]), bitorder="little").view("<u8")
        ranks = np.cumsum(np.append(0, np.bitwise_count(words)), dtype=np.int64)[:-1].astype(np.uint32)
        return cls(np.array([len(x) for x in levels], np.int64), words, ranks, prints[order].astype(np.uint32), counts[order].astype(np.uint32), keepers[order])

    def find(self, hashes: np.ndarray, prints: np.ndarray) -> np.ndarray:
        """The place of each line in the arrays, -1 for lines that aren't there."""
        found, left, start = np.full(len(hashes), -1), np.arange(len(hashes)), 0
        for level, size in enumerate(self.sizes):
            at = start + _slots(hashes[left], prints[left], level, int(size))
            word, bit = at >> 6, (at & 63).astype(np.uint64)
            here = self.bits[word] >> bit & np.uint64(1) == 1
            below = self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[here]] = (self.ranks[word] + np.bitwise_count(below))[here]
            left, start = left[~here], start + int(size)
        known = np.flatnonzero(found >= 0)
        found[known[self.prints[found[known]] != prints[known].astype(np.uint32)]] = -1
        return found

    def pack(self) -> dict[str, bytes]:
        return {name: getattr(self, name).tobytes() for name in _ARRAYS}

    @classmethod
    def unpack(cls, row: dict[str, bytes]) -> LineIndex:
        return cls(*(np.frombuffer(row[name], kind) for name, kind in _ARRAYS.items()))


_ARRAYS = {"sizes": "<i8", "bits": "<u8", "ranks": "<u4", "prints": "<u4", "counts": "<u4", "keepers": "<i8"}


def lines(text: str) -> Column:
    """The lines of a text; null is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_hashes(text: str, least: int) -> Column:
    """Two hashes of each line, null for lines of under ``least`` characters without blanks around them."""

    def hashed(line: Column) -> Column:
        low = F.translate(line, _CAPITALS, _CAPITALS.lower())
        return F.struct(F.xxhash64(low).alias("hash"), F.xxhash64(F.lit(1), low).alias("print"))

    return F.transform(F.transform(lines(text), lambda line: F.trim(line, F.lit(BLANKS))), lambda line: F.when(F.length(line) >= least, hashed(line)))


def _index(hashed: DataFrame, documents: int, shard: int) -> DataFrame:
    """One row for each shard of the lines that ``documents`` or more hold, with its packed arrays and their bytes."""
    each = hashed.select("key", F.explode("hashes").alias("line")).where("line IS NOT NULL").select("key", "line.*").distinct()
    # The rows of a line that very many documents have are spread by the key until they are counted.
    counted = each.groupBy("hash", "print").agg(F.count("*").alias("count"), F.max("key").alias("keeper")).where(F.col("count") >= documents)
    counted = materialize(counted, "shared-lines")
    shards = max(1, -(-counted.count() // shard))

    def build(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        longs = [rows[name].to_numpy() for name in ("hash", "print", "count", "keeper")]
        packed = LineIndex.build(longs[0].view(np.uint64), longs[1].view(np.uint64), *longs[2:]).pack()
        row = {"shard": key[0].as_py(), "shards": shards, "size": sum(map(len, packed.values())), **packed}
        return pa.Table.from_pylist([row], pa.schema([(name, pa.int64()) for name in ("shard", "shards", "size")] + [(name, pa.binary()) for name in _ARRAYS]))

    schema = "shard long, shards long, size long, " + ", ".join(f"{name} binary" for name in _ARRAYS)
    return materialize(counted.groupBy(F.pmod("hash", F.lit(shards)).alias("shard")).applyInArrow(build, schema), "line-index")


def _groups(index: DataFrame, most: int) -> Iterator[list[int]]:
    """Shards whose arrays have ``most`` bytes together, or one larger shard."""
    group, held = [], 0
    for shard, size in index.select("shard", "size").orderBy("shard").toLocalIterator():
        if group and held + size > most:
            yield group
            group, held = [], 0
        group.append(shard)
        held += size
    yield group


def _shared(index: DataFrame, group: list[int], shards: int) -> Column:
    """For each line in ``hashes``, how many documents have it if one other than ``key`` keeps it, else 0; null for all 0."""
    rows = index.where(F.col("shard").isin(group)).drop("shards", "size").toPandas().to_dict("records")
    packed = index.sparkSession.sparkContext.broadcast({row["shard"]: row for row in rows})

    @F.arrow_udf("array<int>")
    def shared(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        own = {shard: LineIndex.unpack(row) for shard, row in packed.value.items()}
        for keys, hashes in batches:
            offsets = hashes.offsets.to_numpy()
            some = hashes.values.slice(offsets[0], offsets[-1] - offsets[0])
            offsets = offsets - offsets[0]
            asked = np.flatnonzero(some.is_valid().to_numpy(zero_copy_only=False))
            first, second = (some.field(i).fill_null(0).to_numpy()[asked] for i in range(2))
            key = np.repeat(keys.to_numpy(), np.diff(offsets))[asked]
            counts = np.zeros(len(some), np.int32)
            for number, lines in own.items():
                at = np.flatnonzero(first % shards == number)
                found = lines.find(first[at].view(np.uint64), second[at].view(np.uint64))
                at, found = at[found >= 0], found[found >= 0]
                counts[asked[at]] = np.where(lines.keepers[found] != key[at], lines.counts[found], 0)
            stay = np.diff(np.append(0, np.cumsum(counts > 0))[offsets]) == 0
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(counts), mask=pa.array(stay))

    return shared("key", "hashes")


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 40, documents: int = 5, shard: int = 100_000, most: int = 64 << 20) -> DataFrame:
    """``docs`` with ``n_lines``, ``n_dropped``, ``most_shared`` and the text's ``kept_lines``.

    Lines are compared without the blanks around them, letters A to Z in lower
    case. A line of ``least`` characters or more that ``documents`` different
    keys have stays only in the text with the largest of them, there as often as
    it occurs; all others drop it. Shorter and rarer lines stay. ``most_shared`` is
    how many documents have the most common line that the text drops, 0 if it drops
    none. ``key`` is an integer; rows without one count as one document, the
    smallest, and so do rows that share a key. A null text is one empty line.
    Columns of the new names are replaced, all others stay.

    Up to ``most`` bytes of arrays are sent to the tasks at once. If the shared
    lines need more, they are looked up in one group of shards (of about ``shard``
    lines each) after another, and what each finds is put together.
    """
    columns = [F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.xxhash64(text).alias("of"), line_hashes(text, least).alias("hashes")]
    hashed = materialize(docs.select(*columns), "line-hashes")
    index = _index(hashed, documents, shard)
    shards, groups = index.agg(F.coalesce(F.max("shards"), F.lit(1))).first()[0], list(_groups(index, most))
    rows = docs.select(F.struct(*docs.columns).alias("row"), lines(text).alias("lines"), *columns)
    if len(groups) == 1:
        rows = rows.withColumn("shared", _shared(index, groups[0], shards))
    else:
        found = [materialize(hashed.select("key", "of", _shared(index, group, shards).alias("shared")).where("shared IS NOT NULL").distinct(), "found-lines") for group in groups]
        together = F.reduce("each", F.col("each")[0], lambda some, other: F.zip_with(some, other, lambda a, b: F.greatest(a, b)))
        each = reduce(DataFrame.unionByName, found).groupBy("key", "of").agg(F.collect_list("shared").alias("each"))
        rows = rows.join(each.select("key", "of", together.alias("shared")), ["key", "of"], "left")
    kept = F.when(F.col("shared").isNull(), F.coalesce(f"row.{text}", F.lit(""))).otherwise(F.array_join(F.filter("lines", lambda _, i: F.get("shared", i) == 0), "\n"))
    new = {
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.coalesce(F.size(F.filter("shared", lambda n: n > 0)), F.lit(0)).cast("long"),
        "most_shared": F.coalesce(F.array_max("shared"), F.lit(0)).cast("long"),
        "kept_lines": kept,
    }
    return rows.select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in new), *(column.alias(name) for name, column in new.items()))
