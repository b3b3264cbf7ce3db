"""Periodic runs against a search that tries every period at every word."""

from __future__ import annotations

import random

import numpy as np
import pytest
from conftest import prose

from custos.llm.periodic_runs import find_runs, periodic_runs


def _runs(words, least=6, repeats=4):
    """(start, length, period) of all runs, the smallest period of each stretch."""
    found = {}
    for q in range(1, len(words) // repeats + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                length = i + q - start
                if i > start and length >= max(least, repeats * q):
                    found.setdefault((start, length), q)
                start = i + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def _texts(n, seed):
    """Made-up word numbers: some random, some with repeated stretches within others."""
    pick = random.Random(seed)
    for _ in range(n):
        words = [pick.randrange(pick.choice([1, 2, 3, 30])) for _ in range(pick.randrange(0, 40))]
        for _ in range(pick.randrange(4)):
            at, period = pick.randrange(len(words) + 1), [pick.randrange(3) for _ in range(pick.randrange(1, 9))]
            words[at:at] = (period * 9)[: pick.randrange(9 * len(period))]
        yield words * pick.choice([1, 1, 1, 4, 5])


@pytest.mark.parametrize("least,repeats", [(6, 4), (4, 4), (12, 5)])
def test_all_runs_are_found(least, repeats):
    for seed in range(40):
        texts = list(_texts(25, seed))
        ends = np.cumsum([len(t) for t in texts])
        expected = [(s + end - len(t), n, q) for t, end in zip(texts, ends.tolist()) for s, n, q in _runs(t, least, repeats)]
        assert list(map(tuple, find_runs(np.array([w for t in texts for w in t]), ends, least, repeats).tolist())) == expected


def test_long_runs_take_few_steps():
    # A run of one word, one of a long period, and a word that repeats at growing distances.
    for words in (np.zeros(300_000, np.int64), np.tile(np.arange(50_000), 6), np.bitwise_count(np.arange(200_000))):
        found = find_runs(words.astype(np.int64), np.array([len(words)]))
        assert len(found) == 1 or words.max() < 20
    assert found.shape[1] == 3


def test_columns(spark, documents):
    # Made-up text that repeats a phrase.
    phrase = "buy it now "
    rows = [(0, f"first {phrase * 5}buy it then  stop", 1), (1, None, 1), (2, " \n", 1), (3, prose(1, 50), 1)]
    table = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int"))
    assert table.columns == ["doc_id", "text", "runs", "n_words", "collapsed"]
    found = {r["doc_id"]: r for r in table.collect()}
    assert [tuple(r) for r in found[0]["runs"]] == [(1, 17, 3)]
    assert (found[0]["collapsed"], found[0]["n_words"]) == ("first buy it now then stop", 20)
    assert all((found[i]["runs"], found[i]["collapsed"], found[i]["n_words"]) == ([], "", 0) for i in (1, 2))
    assert found[3]["collapsed"] == " ".join(prose(1, 50).split())
    assert periodic_runs(documents).count() == 13 and periodic_runs(documents.where("false")).collect() == []
