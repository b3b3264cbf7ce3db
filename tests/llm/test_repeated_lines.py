"""Shared lines against a plain count, and the index against a dictionary."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from custos.llm.repeated_lines import LineIndex, without_repeated_lines

BLANKS = "\t\n\x0b\x0c\r "


def _line_key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def _expected(rows, least, documents):
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(_line_key(line)) >= least:
                holders[_line_key(line)].add(-1 if doc_id is None else doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        drops = [len(h) if len(h := holders[_line_key(line)]) >= documents and max(h) != (-1 if doc_id is None else doc_id) else 0 for line in lines]
        yield doc_id, len(lines), sum(n > 0 for n in drops), max(drops), "\n".join(line for line, n in zip(lines, drops) if not n)


def _rows(n):
    """Made-up documents from few lines in several spellings, with null and repeated ids and texts."""
    pick = random.Random(n)
    lines = ["", " ", "short", "É" * 7, "é" * 7, *(f"line number {i} of all" for i in range(40))]
    spell = lambda line: pick.choice([line, line, line.upper(), f" {line}\t", f"\x0b{line}\r", f"\xa0{line}"])
    rows = [(i, "\n".join(spell(pick.choice(lines[: pick.choice([8, 45])])) for _ in range(pick.randrange(12)))) for i in range(n)]
    return [*rows, (None, rows[0][1]), (None, "line number 0 of all"), (n, None), rows[3], (3, "line number 1 of all\nline number 2 of all")]


@pytest.mark.parametrize("most", [1 << 20, 1])
def test_repeated_lines(spark, most):
    # With room for one byte of arrays, each shard is looked up by itself.
    rows = _rows(200)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS key", "1 AS hashes", "2 AS row").repartition(4)
    found = without_repeated_lines(docs, least=7, documents=5, shard=10, most=most)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped", "most_shared", "kept_lines"]
    ours = sorted((r[0], *r[5:]) for r in found.na.fill({"doc_id": -1}).collect())
    expected = sorted((-1 if r[0] is None else r[0], *r[1:]) for r in _expected(rows, 7, 5))
    assert ours == expected and any(r[2] for r in ours)


def test_odd_documents(spark, documents):
    found = {r["doc_id"]: r for r in without_repeated_lines(documents, documents=2).collect()}
    assert (found[0]["n_lines"], found[0]["kept_lines"]) == (1, "")
    # Two equal texts: the one with the larger id keeps its lines.
    assert found[5]["n_dropped"] > 0 and found[6]["n_dropped"] == 0
    assert without_repeated_lines(documents).count() == 13
    assert without_repeated_lines(documents.where("false")).collect() == []


@pytest.mark.parametrize("n", [0, 1, 2, 63, 5000])
def test_index_has_no_gaps(n):
    pick = np.random.default_rng(n)
    # Some lines share their first hash, others their second.
    hashes, prints = np.unique(pick.integers(0, 2**64, (3 * n, 2), np.uint64) >> np.array([0, 32], np.uint64), axis=0)[:n].T
    hashes[: n // 3] = hashes[0] if n else 0
    index = LineIndex.unpack(LineIndex.build(hashes, prints, np.arange(n), np.arange(n) * 2).pack())
    found = index.find(hashes, prints)
    assert sorted(found) == list(range(n)) and (index.counts[found] == np.arange(n)).all() and (index.keepers[found] == 2 * np.arange(n)).all()
    others = pick.integers(0, 2**64, (2, 100_000), np.uint64)
    assert (index.find(*others) >= 0).sum() <= 2
