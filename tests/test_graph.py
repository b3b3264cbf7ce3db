"""Breadth-first closure against a brute-force search on random graphs with cycles."""

from __future__ import annotations

import random
from collections import deque
from pathlib import Path

from custos.operators.graph import cyclic_components, transitive_closure
from custos.session import checkpoint_root


def _kept_bytes(spark):
    """Size of the data files that jobs have left in the shared folder so far."""
    files = Path(checkpoint_root(spark).removeprefix("file:")).rglob("part-*")
    return sum(f.stat().st_size for f in files)


def brute_closure(edges):
    nodes = {a for a, _ in edges} | {b for _, b in edges}
    out = {}
    adj = {}
    for a, b in set(edges):
        adj.setdefault(a, []).append(b)
    for s in nodes:
        seen = {}
        q = deque([(s, 0)])
        while q:
            n, d = q.popleft()
            for m in adj.get(n, []):
                if m not in seen:
                    seen[m] = d + 1
                    q.append((m, d + 1))
        for m, d in seen.items():
            out[(s, m)] = d
    return out


def test_closure_matches_brute_force(spark):
    rng = random.Random(3)
    for trial in range(3):
        n = 12
        edges = [(f"n{rng.randrange(n)}", f"n{rng.randrange(n)}") for _ in range(18)]
        df = spark.createDataFrame(edges + [(None, "n1")], "src string, dst string")
        got = {(r.src, r.dst): r.depth for r in transitive_closure(df).collect()}
        assert got == brute_closure(edges), f"trial {trial}"


def test_closure_with_a_bit_for_each_pair_matches_brute_force(spark):
    rng = random.Random(5)
    chain = [(f"c{i}", f"c{i + 1}") for i in range(9)] + [("c9", "c2"), ("c4", "c4")]
    wide = [(f"n{rng.randrange(700)}", f"n{rng.randrange(700)}") for _ in range(800)]
    df = spark.createDataFrame(chain + wide + wide[:5] + [(None, "n1"), ("n1", None)], "src string, dst string")
    got = [(r.src, r.dst, r.depth) for r in transitive_closure(df, few=0).collect()]
    assert sorted(got) == sorted((*pair, depth) for pair, depth in brute_closure(chain + wide).items())


def test_large_closure_keeps_less_than_its_pairs(spark):
    rng = random.Random(7)
    edges = [(f"some_schema.table_{rng.randrange(400)}", f"some_schema.table_{rng.randrange(400)}") for _ in range(1600)]
    before = _kept_bytes(spark)
    closure = transitive_closure(spark.createDataFrame(edges, "src string, dst string"), few=0)
    kept = _kept_bytes(spark) - before
    assert kept < 8 * closure.count()


def test_large_closure_goes_several_hops_between_writes(spark):
    written = lambda: len(list(Path(checkpoint_root(spark).removeprefix("file:")).glob("custos-work/reached-*")))
    before = written()
    chain = [(f"n{i:02}", f"n{i + 1:02}") for i in range(14)] + [("n14", "n12")]
    closure = transitive_closure(spark.createDataFrame(chain, "src string, dst string"), few=0)
    assert written() - before <= 3
    assert sorted(map(tuple, closure.collect())) == sorted((*pair, depth) for pair, depth in brute_closure(chain).items())


def test_components_of_cycles(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("e", "e"), ("f", "g")]
    df = spark.createDataFrame(edges, "src string, dst string")
    comps = {r.node: (r.component, r.size) for r in cyclic_components(df).collect()}
    assert comps == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "e": ("e", 1)}


def test_single_source_closure(spark):
    df = spark.createDataFrame([("r", "g1"), ("g1", "g2"), ("g2", "g1"), ("x", "g3")], "src string, dst string")
    start = spark.createDataFrame([("r",)], "src string")
    got = {(r.src, r.dst, r.depth) for r in transitive_closure(df, sources=start).collect()}
    assert got == {("r", "g1", 1), ("r", "g2", 2)}


def test_long_chain_with_back_edge_and_branches(spark):
    edges = [(f"c{i}", f"c{i + 1}") for i in range(23)] + [("c23", "c5"), ("c3", "x"), ("x", "c20")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {(r.src, r.dst): r.depth for r in transitive_closure(df).collect()}
    assert got == brute_closure(edges)
    assert got[("c5", "c5")] == 19 and got[("c0", "c23")] == 8


def test_multi_source_reachability_matches_brute_force(spark):
    from custos.operators.graph import reachable_from

    rng = random.Random(5)
    edges = [(f"n{rng.randrange(15)}", f"n{rng.randrange(15)}") for _ in range(25)]
    starts = ["n1", "n2", "n3"]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.depth for r in reachable_from(df, spark.createDataFrame([(s,) for s in starts], "src string")).collect()}
    closure = brute_closure(edges)
    want = {}
    for (a, b), d in closure.items():
        if a in starts:
            want[b] = min(d, want.get(b, d))
    assert got == want


def _components(edges):
    """{node: (smallest of its component, size)} from the closure of all pairs."""
    pairs = set(brute_closure(edges))
    found = {}
    for node in {a for a, b in pairs if a == b}:
        own = [b for a, b in pairs if a == node and (b, a) in pairs]
        found[node] = (min(own), len(own))
    return found


def test_components_match_closure(spark):
    rng = random.Random(8)
    chain = [(f"z{i:02}", f"z{i + 1:02}") for i in range(30)]
    cases = [[(f"n{rng.randrange(n)}", f"n{rng.randrange(n)}") for _ in range(m)] for n, m in ((12, 14), (20, 26), (8, 20))]
    # A long chain beside a small cycle, one between two cycles, and no cycle at all.
    cases += [[*chain, ("a", "b"), ("b", "a"), ("b", "z00")], [*chain, ("a", "z00"), ("z00", "a"), ("z30", "b"), ("b", "c"), ("c", "b"), ("z07", "z07")], chain]
    for few, edges in [*((-1, edges) for edges in cases), (1000, cases[0]), (1000, cases[4])]:
        found = cyclic_components(spark.createDataFrame(edges, "src string, dst string"), few).collect()
        assert {r.node: (r.component, r["size"]) for r in found} == _components(edges)
        assert len(found) == len({r.node for r in found})
