"""Near-duplicate texts by SimHash fingerprints, paired exactly with vantage-point trees.

A tree splits the fingerprints by their distance from a vantage point: those
nearer than the median go one way, the others the other. A partner within
``bits`` of a fingerprint can lie across the border only if the fingerprint is
within ``bits`` of it, so only those near the border are looked up on both
sides. The upper part of the tree deals fingerprints out to shards, within groups
that agree in a block of bits if there are very many; each shard then goes on
splitting its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custos.llm.components import components
from custos.session import materialize

SEED = 42
#: Levels of the tree that deals fingerprints out to shards.
DEPTH = 3


def fingerprint_of(text: str | None, shingle: int) -> int:
    """64-bit SimHash of runs of ``shingle`` words, letters A to Z in lower case; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(run, SEED) for run in runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        part = hashes[start : start + (1 << 14)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text: str | Column, shingle: int = 3) -> Column:
    """The fingerprint of each text as a 64-bit integer. Null and empty texts have 0."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint_of(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return fingerprints(text)


def _distance(some: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count(some ^ other)


def _vantage(points: np.ndarray) -> tuple[np.uint64, int]:
    """Of a few points spread over the array, the one with the most varied distances, and their median."""
    sample = points[:: max(1, len(points) // 512)]
    distances = _distance(sample[:: max(1, len(sample) // 8), None], sample[None])
    best = int(distances.var(1).argmax())
    return sample[:: max(1, len(sample) // 8)][best], int(np.median(distances[best]))


@dataclass
class Tree:
    """The upper part of a vantage-point tree; its leaves are numbered from ``first``."""

    first: int
    vantage: np.uint64 = np.uint64(0)
    median: int = 0
    near: Tree | None = None
    far: Tree | None = None

    @classmethod
    def grow(cls, sample: np.ndarray, depth: int, first: int = 0) -> Tree:
        if depth == 0 or len(sample) < 2:
            return cls(first)
        vantage, median = _vantage(sample)
        near = _distance(sample, vantage) <= median
        middle = first + (1 << depth - 1)
        return cls(first, vantage, median, cls.grow(sample[near], depth - 1, first), cls.grow(sample[~near], depth - 1, middle))

    def deal(self, points: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(position, leaf, whether it lives there) for every leaf that holds a point or may hold its partners."""
        found: list[tuple[np.ndarray, int, np.ndarray]] = []

        def walk(node: Tree, at: np.ndarray, lives: np.ndarray) -> None:
            if node.near is None or not len(at):
                found.append((at, node.first, lives))
                return
            distance = _distance(points[at], node.vantage).astype(np.int16)
            near, reaches, crosses = distance <= node.median, distance <= node.median + bits, distance > node.median - bits
            walk(node.near, at[reaches], (lives & near)[reaches])
            walk(node.far, at[crosses], (lives & ~near)[crosses])

        walk(self, np.arange(len(points)), np.ones(len(points), bool))
        at, leaf, lives = (np.concatenate(x) for x in zip(*((a, np.full(len(a), leaf), own) for a, leaf, own in found)))
        home = np.empty(len(points), np.int64)
        home[at[lives]] = leaf[lives]
        once = leaf >= home[at]  # a pair across two leaves meets in the later one
        return at[once], leaf[once], lives[once]


class Groups:
    """Groups of array positions that have been linked; the smallest position stands for its group."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self, at: np.ndarray) -> np.ndarray:
        root = self.parent[at]
        while (above := self.parent[root]).tobytes() != root.tobytes():
            root = above
        self.parent[at] = root
        return root

    def link(self, some: np.ndarray, other: np.ndarray) -> None:
        while len(some):
            some, other = self.roots(some), self.roots(other)
            apart = some != other
            some, other = some[apart], other[apart]
            self.parent[np.maximum(some, other)] = np.minimum(some, other)


def link_within(points: np.ndarray, lives: np.ndarray, bits: int, leaf: int = 256) -> np.ndarray:
    """For each point, the position of a point of its group; groups link points that live here with all within ``bits``."""
    groups = Groups(len(points))

    def search(own: np.ndarray, all_: np.ndarray) -> None:
        if not len(own) or not len(all_):
            return
        if len(own) > leaf:
            vantage, median = _vantage(points[own])
            of_own, of_all = _distance(points[own], vantage).astype(np.int16), _distance(points[all_], vantage).astype(np.int16)
            near = of_own <= median
            if 0 < near.sum() < len(own):
                search(own[near], all_[of_all <= median + bits])
                search(own[~near], all_[of_all > median - bits])
                return
        for i in range(0, len(own), leaf):  # more than one round only for points all equally far from the vantage point
            some = own[i : i + leaf]
            for j in range(0, len(all_), 4096):
                others = all_[j : j + 4096]
                a, b = np.nonzero(_distance(points[some, None], points[None, others]) <= bits)
                groups.link(some[a], others[b])

    search(np.flatnonzero(lives), np.arange(len(points)))
    return groups.roots(np.arange(len(points)))


def _dealt(points: np.ndarray, tree: Tree, bits: int, prefix: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(position, shard, whether it lives there) of every copy of the points.

    With ``prefix``, the 64 bits are taken as ``bits`` + 1 blocks. Two points that differ
    in ``bits`` bits agree in one block at least, so they meet among those with the same
    first ``prefix`` bits of it. The tree deals out each such group.
    """
    at, leaf, lives = tree.deal(points, bits)
    if not prefix:
        return at, leaf, lives
    blocks, width = bits + 1, 64 // (bits + 1)
    starts = [points[at] >> np.uint64(64 - (i + 1) * width) & np.uint64((1 << width) - 1) for i in range(blocks)]
    groups = [np.int64(i << prefix) + (start >> np.uint64(width - prefix)).astype(np.int64) for i, start in enumerate(starts)]
    return np.tile(at, blocks), np.concatenate([(group << DEPTH) + leaf for group in groups]), np.tile(lives, blocks)


def near_links(fingerprints: DataFrame, bits: int = 3, shard: int = 50_000, sample: int = 20_000) -> DataFrame:
    """Links (a, b) that join all different fingerprints within ``bits`` of each other, directly or in steps.

    ``fingerprints`` has one column ``fingerprint``. ``shard`` is how many each shard
    should hold. Most fingerprints lie near a border of a tall tree and would be copied
    to many of its leaves, so the tree has ``DEPTH`` levels at most; beyond that,
    fingerprints are grouped by blocks of their bits first. So there are about ten
    copies of each at any size. The tree grows from a sample of ``sample``
    fingerprints, which only decides how evenly it deals them out.
    """
    distinct = fingerprints.select("fingerprint").where("fingerprint IS NOT NULL").distinct()
    n = distinct.count()
    halvings = max(0, int(np.ceil(np.log2(max(n, 1) / shard))))
    prefix = min(max(0, halvings - DEPTH), 64 // (bits + 1))
    depth = min(halvings, DEPTH)
    some = distinct.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < int((1 << 30) * min(1, sample / max(n, 1)))).toPandas() if depth else pd.DataFrame({"fingerprint": []}, dtype="int64")
    tree = Tree.grow(np.sort(some["fingerprint"].to_numpy(np.int64)).view(np.uint64), depth)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy(zero_copy_only=False)
            if len(points):
                at, place, lives = _dealt(points.view(np.uint64), tree, bits, prefix)
                yield pa.RecordBatch.from_pydict({"shard": pa.array(place.astype(np.int64)), "fingerprint": pa.array(points[at]), "lives": pa.array(lives)})

    def search(table: pa.Table) -> pa.Table:
        points = table["fingerprint"].to_numpy()
        root = link_within(points.view(np.uint64), table["lives"].to_numpy(), bits)
        linked = root != np.arange(len(points))
        return pa.table({"a": points[linked], "b": points[root[linked]]})

    return distinct.mapInArrow(deal, "shard long, fingerprint long, lives boolean").groupBy("shard").applyInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, bits: int = 3) -> DataFrame:
    """(key, fingerprint, component_id) for each row of ``docs``.

    Texts are linked if their fingerprints differ in at most ``bits`` bits;
    ``component_id`` is the smallest key that can be reached over links, the
    row's own included. Equal texts share a fingerprint and are compared once.
    Texts without words, null ones too, have fingerprint 0 and are linked like
    any other. Repeated rows stay; an empty table gives an empty result.
    """
    marked = materialize(docs.select(F.col(key), fingerprint(F.col(text), shingle).alias("fingerprint")), "fingerprints")
    first = marked.groupBy("fingerprint").agg(F.min(key).alias("first"))
    roots = components(near_links(marked, bits))
    known = first.join(roots, F.col("fingerprint") == F.col("member"), "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = known.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(known.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(key, "fingerprint", "component_id")
