"""Reachability over edge tables: group nesting and lineage graphs.

Both closures are semi-naive: each round joins only the pairs found in the
previous round with the pairs they can extend, removes pairs already known
with a left-anti join, and stops when a round finds nothing.  Cycles
terminate because known pairs are never found again.  Single-source lookups
go breadth-first, one hop per round; whole-graph closures double the reach
each round, or, for large graphs, go several hops
per round with a few bits for each pair.  The growing result is checkpointed to
the shared checkpoint folder every round, so the plan does not grow with the
depth of the graph and a lost executor only recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custos.operators.joins import checked_broadcast, is_small
from custos.session import ensure_checkpoint_dir, materialize


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def _edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    e = (
        edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .distinct()
    )
    return _cut(e)


def transitive_closure(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    sources: DataFrame | None = None,
    few: int = 5000,
) -> DataFrame:
    """All (src, dst, depth) with dst reachable from src by one or more edges.

    ``edges`` holds columns ``src`` and ``dst`` (NULLs are ignored, repeats
    count once).  ``depth`` is the fewest edges.  With ``sources`` (a one-column
    DataFrame of start nodes) only paths from those nodes are followed, by
    breadth-first search; without, the whole closure is built: up to ``few`` edges
    by distance doubling (:func:`_closure_by_doubling`), which takes fewer jobs,
    beyond that with a few bits for each pair (:func:`_closure_by_bits`).
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = _edges(edges, src, dst)
    if sources is None:
        return _closure_by_doubling(e) if is_small(e, few) else _closure_by_bits(e)
    start = sources.select(F.col(sources.columns[0]).alias("src")).distinct()
    return _closure_by_bfs(e, e.join(start, "src", "left_semi"))


def _closure_by_doubling(e: DataFrame) -> DataFrame:
    """Exact shortest hop counts for all pairs in about log2(longest path) rounds.

    Invariant after the round for ``k``: ``known`` holds every pair at
    distance at most ``k`` with its exact distance, and ``ring`` the pairs at
    distance exactly ``k``.  A pair at distance D in (k, 2k] has, on a
    shortest path, a node at distance exactly k from its start, so joining
    ``ring`` with ``known`` finds it, and the smallest candidate depth is D
    (every candidate is a real path).  When no pair is at distance exactly
    2k, no pair is farther either, and the search stops.
    """
    ring = _cut(e.withColumn("depth", F.lit(1)))
    pieces = [ring]
    k = 1
    while True:
        known = _union(pieces)
        step = known.select(
            F.col("src").alias("via"), F.col("dst").alias("next"), F.col("depth").alias("d2")
        )
        found = (
            ring.join(step, ring["dst"] == step["via"])
            .select(ring["src"], F.col("next").alias("dst"), (F.lit(k) + F.col("d2")).alias("depth"))
            .join(known.select("src", "dst"), ["src", "dst"], "left_anti")
            .groupBy("src", "dst")
            .agg(F.min("depth").alias("depth"))
        )
        found = _cut(found)
        if found.limit(1).count() == 0:
            break
        pieces.append(found)
        k *= 2
        ring = found.where(F.col("depth") == k)
    return _union(pieces).select("src", "dst", F.col("depth").cast("int").alias("depth"))


#: Start nodes whose reach one row holds, 64 in each of its words.
WORDS = range(8)
BLOCK = 64 * len(WORDS)

#: Each pair has a number of so many bits that says in which hop of a job it was found:
#: 0 for not in this job, 1 for the last hop before it.
DIGITS = range(3)
LAST_HOP = 2 ** len(DIGITS) - 1

#: Rows of two numbers, or of a number and a name, that are sent to every task.
NUMBERED_ROWS = 2_000_000
NAMED_ROWS = 300_000


def _found_in(hop: int, word: int) -> str:
    """SQL for the bits of a word whose pairs were found in ``hop``."""
    return " & ".join(f"hop{d}_{word}" if hop >> d & 1 else f"~hop{d}_{word}" for d in DIGITS)


def _one_hop(state: DataFrame, step: DataFrame, hop: int) -> DataFrame:
    """``state`` after the pairs found in ``hop`` went along all edges.

    ``step`` also has a row from each node to itself that ``stays``: it carries on what
    the node's row held. So state and news meet in one grouping within their block.
    """
    kept = [f"known_{w}" for w in WORDS] + [f"hop{d}_{w}" for d in DIGITS for w in WORDS]
    any_new = " OR ".join(f"({_found_in(hop, w)}) <> 0" for w in WORDS)
    moved = state.withColumnRenamed("at", "from").join(step, "from").where(f"stays OR {any_new}")
    met = moved.groupBy("block", F.col("to").alias("at")).agg(
        *[F.expr(f"bit_or(IF(stays, {c}, 0L))").alias(c) for c in kept],
        *[F.expr(f"bit_or(IF(stays, 0L, {_found_in(hop, w)}))").alias(f"got_{w}") for w in WORDS],
    )
    return met.selectExpr(
        "block",
        "at",
        *[f"known_{w} | got_{w} AS known_{w}" for w in WORDS],
        *[f"hop{d}_{w} | (got_{w} & ~known_{w}) AS hop{d}_{w}" if hop + 1 >> d & 1 else f"hop{d}_{w}" for d in DIGITS for w in WORDS],
    )


def _closure_by_bits(e: DataFrame) -> DataFrame:
    """Breadth-first closure from all nodes at once, with a few bits for each pair.

    Nodes are numbered.  A row stands for a node ``at`` and a ``block`` of start
    nodes; its words have a bit for each of these from which that node is known to be
    reached, and bits that say in which hop.  Blocks need nothing from each other: a job
    deals them out once and then goes several hops without a shuffle.  The pairs
    themselves come into being only as the result is read.
    """
    nodes = materialize(e.select(F.explode(F.array("src", "dst")).alias("node")).distinct(), "nodes")
    size = nodes.count()
    ranges = nodes.repartitionByRange(size // 100_000 + 1, "node").sortWithinPartitions("node")
    ids = materialize(ranges.select("node", F.monotonically_increasing_id().alias("id")), "node-ids")
    numbered = e.join(ids.toDF("src", "from"), "src").join(ids.toDF("dst", "to"), "dst").select("from", "to", F.lit(False).alias("stays"))
    step = materialize(numbered.union(ids.select("id", "id", F.lit(True))), "numbered-edges")
    edges = step.where("NOT stays")
    step = checked_broadcast(step, NUMBERED_ROWS)

    none = F.lit(0).cast("long")
    bits = [F.expr(f"bit_or(IF(from div 64 % {len(WORDS)} = {w}, shiftleft(1L, int(from % 64)), 0L))") for w in WORDS]
    state = edges.groupBy(F.expr(f"from div {BLOCK}").alias("block"), F.col("to").alias("at")).agg(*[b.alias(f"known_{w}") for w, b in zip(WORDS, bits, strict=True)])
    state = state.select("*", *[(none if d else F.col(f"known_{w}")).alias(f"hop{d}_{w}") for d in DIGITS for w in WORDS])
    jobs = []
    while True:
        state = state.repartition(size // BLOCK + 1, "block")
        for hop in range(1, LAST_HOP):
            state = _one_hop(state, step, hop)
        jobs.append(materialize(state, "reached"))
        if jobs[-1].where(" OR ".join(f"({_found_in(LAST_HOP, w)}) <> 0" for w in WORDS)).isEmpty():
            break
        last = [F.expr(_found_in(LAST_HOP, w) if d == 0 else "0L").alias(f"hop{d}_{w}") for d in DIGITS for w in WORDS]
        state = jobs[-1].select("block", "at", *[f"known_{w}" for w in WORDS], *last)

    names = checked_broadcast(ids, NAMED_ROWS)
    return _union([_pairs(job, names, i * (LAST_HOP - 1)) for i, job in enumerate(jobs)])


def _pairs(state: DataFrame, names: DataFrame, before: int) -> DataFrame:
    """(src, dst, depth) of the pairs found in one job, ``before`` being the hops of earlier ones."""
    word = [f"struct({w} AS word, {', '.join(f'hop{d}_{w} AS hop{d}' for d in DIGITS)})" for w in WORDS]
    # The first hop of a later job is the last one of the job before.
    found = " | ".join(f"w.hop{d}" for d in DIGITS if d or not before)
    rows = state.select("block", "at", F.expr(f"explode(array({', '.join(word)}))").alias("w")).where(f"({found}) <> 0")
    rows = rows.join(names.select(F.col("id").alias("at"), F.col("node").alias("dst")), "at")
    each = F.broadcast(state.sparkSession.range(64).selectExpr("int(id) AS bit", "shiftleft(1L, int(id)) AS mask"))
    depth = " + ".join(f"IF(w.hop{d} & mask <> 0, {2**d}, 0)" for d in DIGITS)
    pairs = rows.join(each, F.expr(f"({found}) & mask <> 0")).selectExpr(f"block * {BLOCK} + w.word * 64 + bit AS from", "dst", f"{depth} + {before} AS depth")
    return pairs.join(names.select(F.col("id").alias("from"), F.col("node").alias("src")), "from").select("src", "dst", "depth")


def _closure_by_bfs(e: DataFrame, first: DataFrame) -> DataFrame:
    """Breadth-first closure from the pairs in ``first`` (depth 1), one hop per round."""
    frontier = _cut(first.withColumn("depth", F.lit(1)))
    # The result is the union of the checkpointed rounds: each round is cut
    # once, and the union's plan is as wide as the number of rounds, not deep.
    pieces = [frontier]
    # The edge table is joined every round; broadcast it once its size is known.
    step = checked_broadcast(e.select(F.col("src").alias("via"), F.col("dst").alias("next")))
    depth = 1
    while True:
        depth += 1
        known = _union(pieces).select("src", "dst")
        # Anti-join first: its output is already partitioned by (src, dst), so
        # the distinct that follows needs no further shuffle.
        discovered = (
            frontier.join(step, frontier["dst"] == step["via"])
            .select(frontier["src"], F.col("next").alias("dst"))
            .join(known, ["src", "dst"], "left_anti")
            .distinct()
            .withColumn("depth", F.lit(depth))
        )
        discovered = _cut(discovered)
        if discovered.limit(1).count() == 0:
            break
        pieces.append(discovered)
        frontier = discovered
    return _union(pieces).select("src", "dst", F.col("depth").cast("int").alias("depth"))


def reachable_from(edges: DataFrame, sources: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, depth): every node reachable from any start node, with the fewest edges.

    Multi-source breadth-first search over nodes: the frontier holds nodes
    first reached in the previous round, so the work is proportional to the
    reached nodes and their edges, however many start nodes there are.  Start
    nodes appear only when a path leads back to them (depth of the shortest
    cycle through a start node counts from the nearest start).
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = _edges(edges, src, dst)
    step = checked_broadcast(e.select(F.col("src").alias("via"), F.col("dst").alias("node")))
    start = sources.select(F.col(sources.columns[0]).alias("via")).distinct()
    frontier = _cut(start.join(step, "via").select("node").distinct().withColumn("depth", F.lit(1)))
    pieces = [frontier]
    depth = 1
    while True:
        depth += 1
        known = _union(pieces).select("node")
        found = (
            frontier.select(F.col("node").alias("via"))
            .join(step, "via")
            .select("node")
            .join(known, "node", "left_anti")
            .distinct()
            .withColumn("depth", F.lit(depth))
        )
        found = _cut(found)
        if found.limit(1).count() == 0:
            break
        pieces.append(found)
        frontier = found
    return _union(pieces).select("node", F.col("depth").cast("int").alias("depth"))


def _union(pieces: list[DataFrame]) -> DataFrame:
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out


#: Steps of a search that run as one job: most searches end after a few, and each job has a fixed cost.
STEPS = 3


def _trimmed(edges: DataFrame) -> DataFrame:
    """The edges between nodes that have both a way in and a way out: all cycles, and what leads from one to another."""
    size = edges.count()
    while size:
        for _ in range(STEPS):
            edges = edges.join(edges.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
            edges = edges.join(edges.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi").select("src", "dst")
        edges = _cut(edges)
        before, size = size, edges.count()
        if size == before:
            break
    return edges


def _smallest_before(edges: DataFrame) -> DataFrame:
    """(node, first): the smallest node from which each node can be reached, itself included."""
    firsts = _cut(edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct().withColumn("first", F.col("node")))
    while True:
        after = firsts
        for _ in range(STEPS):
            reached = after.withColumnRenamed("node", "src").join(edges, "src").select(F.col("dst").alias("node"), "first")
            after = after.unionByName(reached).groupBy("node").agg(F.min("first").alias("first"))
        after = _cut(after)
        if after.join(firsts, ["node", "first"], "left_anti").isEmpty():
            return after
        firsts = after


def _leading_to(edges: DataFrame, found: DataFrame) -> DataFrame:
    """``found`` (node, first) and all nodes from which an edge of the same ``first`` leads there, in steps."""
    pieces = [_cut(found)]
    while not pieces[-1].isEmpty():
        step = edges.join(pieces[-1].withColumnRenamed("node", "dst"), ["dst", "first"]).select(F.col("src").alias("node"), "first").distinct()
        pieces.append(_cut(step.join(_union(pieces), "node", "left_anti")))
    return _union(pieces)


def _by_closure(edges: DataFrame) -> DataFrame:
    """(node, first) for nodes on cycles, from all pairs that reach each other."""
    pairs = transitive_closure(edges).select("src", "dst")
    mutual = pairs.join(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")), ["src", "dst"])
    return mutual.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("first"))


def cyclic_components(edges: DataFrame, few: int = 5000) -> DataFrame:
    """(node, component, size): strongly connected components of the nodes that lie on a cycle of (src, dst).

    ``component`` is the smallest node. Nodes that can't lie on a cycle are trimmed
    first. Each other node then learns the smallest one that leads to it; the nodes
    that lead back to that one are its component. Edges within the rest go through the
    same again. No step has more rows than there are edges, whatever can be reached.
    Where only ``few`` edges are left, all pairs of their nodes are looked at instead,
    which takes fewer jobs.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = _edges(edges, "src", "dst")
    loops = edges.where("src = dst").select(F.col("src").alias("node"))
    found, left = [], edges
    while True:
        if left.limit(few + 1).count() <= few:
            found.append(_cut(_by_closure(left)))
            break
        left = _trimmed(left)
        if left.isEmpty():
            break
        firsts = _smallest_before(left)
        same = left.join(firsts.withColumnRenamed("node", "src"), "src").join(firsts.select(F.col("node").alias("dst"), F.col("first").alias("of")), "dst").where("first = of")
        same = _cut(same.select("src", "dst", "first"))
        found.append(_leading_to(same, firsts.where("node = first")))
        done = found[-1].select("node")
        rest = same.join(done.withColumnRenamed("node", "src"), "src", "left_anti").join(done.withColumnRenamed("node", "dst"), "dst", "left_anti")
        left = _cut(rest.select("src", "dst"))
    if not found:
        return edges.select(F.col("src").alias("node"), F.col("src").alias("component"), F.lit(0).cast("bigint").alias("size")).limit(0)
    members = _union(found)
    sizes = members.groupBy("first").agg(F.count("*").alias("size"))
    all_ = members.join(sizes, "first").join(loops.withColumn("loop", F.lit(True)), "node", "left")
    return all_.where("size > 1 OR loop").select("node", F.col("first").alias("component"), "size")


def longest_chains(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, length): nodes on the longest path of (src, dst) that ends at each node, itself included.

    ``edges`` must have no cycle and join nodes of the one-column ``nodes``.  The number
    of jobs follows the longest path; no job has more rows than there are edges and nodes.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = _edges(edges, "src", "dst")
    chains = _cut(nodes.select(F.col(nodes.columns[0]).alias("node")).distinct().withColumn("length", F.lit(1)))
    while True:
        after = chains
        for _ in range(STEPS):
            longer = after.withColumnRenamed("node", "src").join(edges, "src").select(F.col("dst").alias("node"), F.col("length") + 1)
            after = after.union(longer).groupBy("node").agg(F.max("length").alias("length"))
        after = _cut(after)
        if after.join(chains, ["node", "length"], "left_anti").isEmpty():
            return after
        chains = after
