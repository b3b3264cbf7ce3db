"""The spread of a misused account's changes against a replay of all events in order."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from custos.operators.incident import incident_spread

CHANGES, WRITES = "table_name string, at timestamp", "write_id bigint, written_at timestamp, target_table string, source_tables array<string>"


def _at(minute):
    return dt.datetime(2026, 4, 1, 22, 0) + dt.timedelta(minutes=minute)


def _replay(changes, writes):
    """{table: since} by the state of every table after each moment."""
    moments = defaultdict(list)
    for write_id, at, target, sources in writes:
        moments[at].append((0, write_id, target, sources))
    for table, at in changes:
        moments[at].append((1, 0, table, None))
    since = {}
    for at in sorted(moments):
        after = dict(since)
        for changed, _, table, sources in sorted(moments[at], key=lambda e: e[:2]):
            if changed or any(s and s.strip().lower() in since for s in sources or []):
                after[table] = since.get(table, at)
            else:
                after.pop(table, None)
        since = after
    return since


def _spread(spark, changes, writes):
    found = incident_spread(spark.createDataFrame(changes, CHANGES), spark.createDataFrame(writes, WRITES)).collect()
    assert len({r["table_name"] for r in found}) == len(found)
    return {r["table_name"]: r["suspect_since"] for r in found}


def test_worked_cases(spark):
    writes = [
        (1, _at(0), "b", ["a"]),  # before the change: clean
        (2, _at(5), "c", ["a"]),  # at the time of the change: read what was there before
        (3, _at(6), "d", ["A "]),
        (4, _at(7), "a", None),  # replaces the changed content
        (5, _at(8), "e", ["d"]),
        (6, _at(9), "d", ["e"]),  # a cycle keeps both suspect
        (7, _at(9), "f", ["d"]),
        (8, _at(9), "f", []),  # at equal times the larger id counts
        (9, _at(4000), "g", ["x", None, "e"]),
    ]
    assert _spread(spark, [("a", _at(5)), ("a", _at(5))], writes) == {"d": _at(6), "e": _at(8), "g": _at(4000)}
    assert _spread(spark, [], writes) == {}
    # The account's change beats a write at the same time.
    assert _spread(spark, [("f", _at(9))], writes) == {"f": _at(9)}


@pytest.mark.parametrize("seed", range(3))
def test_equals_replay(spark, seed):
    pick = random.Random(seed)
    tables, moment = "abcdefghij", lambda: _at(pick.randrange(30) * pick.choice([1, 1, 120]))
    writes = [(i, moment(), pick.choice(tables), pick.choice([None, [], *[[pick.choice(tables) for _ in range(pick.randrange(1, 4))]] * 6])) for i in range(150)]
    changes = [(pick.choice(tables), moment()) for _ in range(12)]
    expected = _replay(changes, writes)
    assert _spread(spark, changes, writes) == expected and expected
