"""A manifest that proves which documents a dataset holds: one digest over all of them.

Documents of a group (such as a source) are the leaves of a tree; every three
neighbouring nodes have a parent, the digest of theirs. The groups' roots are the
leaves of one more tree. Trees are kept in blocks of a few levels, each one a
row. Within a block, nodes lie in van Emde Boas order: the upper half of the levels
first, then each subtree below it, and each of these parts in the same way. A path
from leaf to root so touches few stretches of a block, whatever the size of a cache
line or a read. The roots of blocks are the leaves of the next blocks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from custos.session import materialize

#: Children of a node.
WIDTH = 3
PROOF = "array<struct<before:string,after:string>>"
_BLOCK = "tree string, place long, total long, digest string, height int, nodes binary"


def leaf(*columns: str | Column) -> Column:
    """The digest of a row: of each column's bytes after their number and a colon, or ``-`` for null."""

    def field(own: str | Column) -> Column:
        value = (F.col(own) if isinstance(own, str) else own).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def folded(own: str | Column, proof: str | Column = "proof") -> Column:
    """The root that follows from a leaf's digest and its proof."""
    own = F.col(own) if isinstance(own, str) else own
    return F.aggregate(proof, own, lambda node, others: F.sha2(F.concat(others["before"], node, others["after"]), 256))


def _nodes(levels: int) -> int:
    """Nodes of a full tree."""
    return (WIDTH**levels - 1) // (WIDTH - 1)


@cache
def addresses(levels: int) -> np.ndarray:
    """Where each node of a full tree lies; nodes are counted from the root, level by level."""
    if levels <= 1:
        return np.zeros(levels, np.int64)
    upper = levels // 2
    lower = levels - upper
    found = np.empty(_nodes(levels), np.int64)
    found[: _nodes(upper)] = addresses(upper)
    for depth in range(lower):
        subtree, within = np.divmod(np.arange(WIDTH ** (upper + depth)), WIDTH**depth)
        found[_nodes(upper + depth) : _nodes(upper + depth + 1)] = _nodes(upper) + subtree * _nodes(lower) + addresses(lower)[_nodes(depth) + within]
    return found


def _block(key: tuple[pa.Scalar, ...], rows: pa.Table, height: int) -> pa.Table:
    """The tree over up to ``WIDTH ** height`` neighbouring nodes; a tree's only block ends at its single root."""
    rows = rows.sort_by("place")
    total, level = rows["total"][0].as_py(), rows["digest"].to_pylist()
    above = -(-total // WIDTH**height)
    if above == 1:
        height = next(h for h in range(height + 1) if WIDTH**h >= total)
    order = addresses(height + 1)
    nodes = np.zeros((len(order), 32), np.uint8)
    for depth in range(height, -1, -1):
        nodes[order[_nodes(depth) :][: len(level)]] = np.frombuffer(bytes.fromhex("".join(level)), np.uint8).reshape(-1, 32)
        if depth:
            level = [sha256("".join(level[i : i + WIDTH]).encode()).hexdigest() for i in range(0, len(level), WIDTH)]
    row = {"tree": key[0].as_py(), "place": key[1].as_py(), "total": above, "digest": level[0], "height": height, "nodes": nodes.tobytes()}
    return pa.Table.from_pylist([row], pa.schema([("tree", pa.string()), ("place", pa.int64()), ("total", pa.int64()), ("digest", pa.string()), ("height", pa.int32()), ("nodes", pa.binary())]))


def _siblings(rows: pa.Table, blocks: pa.Table, most: int) -> pa.Table:
    """The rows of one block of up to ``most`` levels, each with the siblings on its path through the block and from there to the root."""
    block = blocks.to_pylist()[0]
    height, above = block["height"], block["proof"]
    order = addresses(height + 1)
    digests = np.frombuffer(block["nodes"].hex().encode(), "S64")
    at = rows["place"].to_numpy() - block["block"] * WIDTH**most
    size = len(rows)
    before, after = (np.empty((len(at), height + len(above)), f"S{64 * (WIDTH - 1)}") for _ in range(2))
    for up in range(height):
        first, own = at - at % WIDTH, at % WIDTH
        sides = [np.full(len(at), b"", "S1")] * 2
        for i in range(WIDTH):
            some = digests[order[_nodes(height - up) + np.minimum(first + i, size - 1)]]
            for side, there in enumerate([i < own, (i > own) & (first + i < size)]):
                sides[side] = np.char.add(sides[side], np.where(there, some, b""))
        before[:, up], after[:, up] = sides
        at, size = at // WIDTH, -(-size // WIDTH)
    before[:, height:], after[:, height:] = ([step[side].encode() for step in above] for side in ("before", "after"))
    steps = pa.StructArray.from_arrays([pa.array(x.reshape(-1).tolist(), pa.binary()).cast(pa.string()) for x in (before, after)], ["before", "after"])
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * before.shape[1]
    return rows.append_column("proof", pa.ListArray.from_arrays(offsets, steps))


def _placed(rows: DataFrame) -> DataFrame:
    """``rows`` (tree, key, digest) with their ``place`` in their tree, by key, and the ``total`` of its rows.

    Rows are sorted over all tasks, so a tree of any size is dealt to many of them.
    """
    order = [F.col("tree"), F.col("key").asc_nulls_first(), F.col("digest")]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    laid = materialize(laid, "leaves").withColumn("part", F.shiftright("row", 33))
    pieces = laid.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    pieces = pieces.withColumns({"total": F.sum("n").over(tree), "before": F.sum("n").over(tree.orderBy("part")) - F.col("n")})
    return laid.join(pieces, ["tree", "part"]).withColumn("place", F.col("row") - F.col("first") + F.col("before")).drop("part", "row", "first", "before", "n")


def _in_blocks(rows: DataFrame, height: int) -> DataFrame:
    return rows.withColumn("block", F.expr(f"place DIV {WIDTH**height}"))


def _grown(leaves: DataFrame, height: int) -> list[DataFrame]:
    """Blocks of the trees over ``leaves``, the lowest ones first; ``digest`` is a block's root."""
    levels = []
    while not levels or not leaves.isEmpty():
        blocks = _in_blocks(leaves, height).select("tree", "block", "place", "total", "digest").groupBy("tree", "block").applyInArrow(lambda key, rows: _block(key, rows, height), _BLOCK)
        levels.append(materialize(blocks, "blocks"))
        leaves = levels[-1].where("total > 1")
    return levels


def _proven(rows: DataFrame, levels: list[DataFrame], above: DataFrame | None, height: int) -> DataFrame:
    """``rows``, the leaves of the blocks in ``levels``, with their proofs; ``above`` has those of the trees' roots."""
    proofs = None
    for level, blocks in reversed(list(enumerate(levels))):
        tops = blocks.where("total = 1")
        tops = tops.withColumn("proof", F.expr(f"CAST(array() AS {PROOF})")) if above is None else tops.join(above.select("tree", "proof"), "tree")
        known = tops if proofs is None else tops.unionByName(proofs)
        below = rows if level == 0 else levels[level - 1].where("total > 1")
        blocks = known.select("tree", F.col("place").alias("block"), "height", "nodes", "proof")
        below = _in_blocks(below, height)
        schema = StructType([*below.schema, *StructType.fromDDL(f"proof {PROOF}")])
        proofs = below.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(lambda own, block: _siblings(own, block, height), schema).drop("block")
    return proofs


@dataclass
class Manifest:
    """The blocks of a dataset's trees, lowest first, those of the tree over all groups, and the placed rows."""

    rows: DataFrame
    groups: list[DataFrame]
    group_roots: DataFrame
    top: list[DataFrame]
    height: int

    @property
    def root(self) -> DataFrame:
        """One row with the ``root`` of all; none for an empty dataset."""
        return self.top[-1].select(F.col("digest").alias("root"))

    def proofs(self) -> DataFrame:
        """Each row with its ``leaf``, its group's ``subroot``, the ``root``, and the ``proof``.

        The proof has one step for each level on the way up: the digests of the
        siblings before and after the node, joined. See :func:`folded`.
        """
        tops = _proven(self.group_roots, self.top, None, self.height).join(self.top[-1].select("tree", F.col("digest").alias("root")), "tree")
        trees = materialize(tops.select(F.col("key").alias("tree"), F.col("digest").alias("subroot"), "root", "proof"), "subroots")
        found = _proven(self.rows, self.groups, trees, self.height).join(trees.drop("proof"), "tree")
        return found.select("carried.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")


def build(docs: DataFrame, digest: Column, key: str = "doc_id", group: str = "source", carry: tuple[str, ...] = (), height: int = 8) -> Manifest:
    """The manifest of ``docs``, of which ``digest`` (see :func:`leaf`) is taken row by row.

    Groups are ordered by name, null first; within one, rows by ``key``, null
    first. Rows with the same key, repeated ones too, are leaves of their own in
    the order of their digests. Proofs come with the key and the columns of
    ``carry``. Other columns don't matter. An empty table has no root and no proofs.
    ``height`` is the number of levels below a block's root: with 8, a block has up
    to 6,561 leaves and 300 kB.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = docs.select(tree.alias("tree"), F.col(key).alias("key"), digest.alias("digest"), F.struct(key, *carry).alias("carried"))
    rows = _placed(materialize(rows, "digests"))
    groups = _grown(rows, height)
    roots = groups[0]
    for level in groups[1:]:
        roots = roots.unionByName(level)
    roots = _placed(materialize(roots.where("total = 1").select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"), "roots"))
    return Manifest(rows, groups, roots, _grown(roots, height), height)
