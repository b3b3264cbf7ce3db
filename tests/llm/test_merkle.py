"""The manifest against a tree built from plain lists."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from custos.llm import merkle


def _digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(level):
    """The root, and for each leaf the other nodes of its run on every level."""
    own, proofs = list(range(len(level))), [[] for _ in level]
    while len(level) > 1:
        for i, at in enumerate(own):
            run = range(at - at % 3, min(at - at % 3 + 3, len(level)))
            proofs[i] += [level[j] for j in run if j != at]
            own[i] = at // 3
        level = [_digest(*level[i : i + 3]) for i in range(0, len(level), 3)]
    return level[0], proofs


def _expected(rows):
    """{leaf: (subroot, root, proof)} for (doc_id, source, text), all different."""
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {}
    for doc_id, source, text in sorted(rows, key=lambda r: r[0]):
        leaves.setdefault(source, []).append(_digest(field(doc_id), field(source), field(text)))
    order = sorted(leaves, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree(leaves[s]) for s in order}
    root, tops = _tree([trees[s][0] for s in order])
    return {leaf: (trees[s][0], root, "".join(own + top)) for s, top in zip(order, tops) for leaf, own in zip(leaves[s], trees[s][1])}


@pytest.mark.parametrize("height", [1, 2, 8])
def test_manifest_equals_plain_tree(spark, height):
    # With few levels to a block, blocks lie above blocks.
    sizes = {None: 2, "": 1, "a": 31, "B": 9, "é": 10, "z": 1, "~": 3}
    rows = [(100 * i + j, source, f"text {j}" if j % 5 else None) for i, (source, n) in enumerate(sizes.items()) for j in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    leaf = merkle.leaf("doc_id", "source", "text")
    # Made-up change to some texts of a copy.
    changed = docs.withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text")))
    both = docs.join(changed.select("doc_id", leaf.alias("received")), "doc_id")
    manifest = merkle.build(both, leaf, carry=("received", "text"), height=height)
    found = manifest.proofs().withColumns({"own": merkle.folded("leaf"), "other": merkle.folded("received")}).collect()
    expected = _expected(rows)
    assert {r["leaf"]: (r["subroot"], r["root"], "".join(s["before"] + s["after"] for s in r["proof"])) for r in found} == expected
    assert len(found) == len(rows) and manifest.root.first()[0] == found[0]["root"]
    for r in found:
        assert r["own"] == r["root"]
        assert (r["other"] == r["root"]) == (r["doc_id"] % 2 == 1 or r["text"] is None)


def test_addresses():
    for levels in range(1, 9):
        assert sorted(merkle.addresses(levels)) == list(range((3**levels - 1) // 2))
    # Four levels: the upper two, then nine subtrees of two levels.
    assert merkle.addresses(4)[:4].tolist() == [0, 1, 2, 3]
    assert merkle.addresses(4)[[4, 5, 13, 14, 15]].tolist() == [4, 8, 5, 6, 7]
    assert np.array_equal(merkle.addresses(1), [0])


def test_odd_documents(spark, documents):
    leaf = merkle.leaf("doc_id", "source", "lang", "n_chars", "text")
    found = merkle.build(documents, leaf).proofs().withColumn("own", merkle.folded("leaf")).collect()
    assert len(found) == 13 and len({r["root"] for r in found}) == 1
    assert all(r["own"] == r["root"] for r in found)
    nothing = merkle.build(documents.where("false"), leaf)
    assert nothing.proofs().collect() == [] and nothing.root.collect() == []
