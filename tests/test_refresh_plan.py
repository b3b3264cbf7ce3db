"""The plan for rebuilding outdated tables: hand-worked cases, and random logs against a plain search."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from custos.operators.lineage import refresh_plan

SCHEMA = "write_id bigint, target_table string, source_tables array<string>, written_at timestamp_ntz"
START = dt.datetime(2026, 3, 1)


def _plan(spark, writes):
    """``writes`` are (hour, target, sources); ids follow their order."""
    rows = [(i, target, sources, START + dt.timedelta(hours=hour)) for i, (hour, target, sources) in enumerate(writes)]
    found = refresh_plan(spark.createDataFrame(rows, SCHEMA)).collect()
    return {r.table_name: (r.wave, (r.last_written - START) / dt.timedelta(hours=1), r.in_cycle) for r in found}


def test_waves_cycles_and_replaced_writes(spark):
    writes = [
        (1, "a", None), (2, "b", ["a"]), (3, "c", ["b"]), (3, "d", ["C ", "b", None]), (5, " A", []),
        # The later write of f no longer reads a; g has the time of its source; nobody wrote x.
        (1, "f", ["a"]), (6, "f", ["x"]), (6, "g", ["f"]),
        # p and q depend on each other, and r on both; s reads itself only.
        (4, "p", ["q", "a"]), (4, "q", ["p"]), (9, "r", ["q", "d"]), (1, "s", ["s"]),
    ]
    assert _plan(spark, writes) == {
        "b": (1, 2, False), "c": (2, 3, False), "d": (3, 3, False), "p": (1, 4, True), "q": (1, 4, True), "r": (4, 9, False),
    }


def test_nothing_outdated(spark):
    assert _plan(spark, [(1, "a", []), (2, "b", ["a"])]) == {}
    assert _plan(spark, []) == {}


def _plain_plan(writes):
    current = {}
    for hour, target, sources in writes:
        if target not in current or hour >= current[target][0]:
            current[target] = (hour, set(sources))

    def above(table):
        seen, todo = set(), list(current.get(table, (0, ()))[1])
        while todo:
            source = todo.pop()
            if source not in seen:
                seen.add(source)
                todo += current.get(source, (0, ()))[1]
        return seen

    ups = {t: above(t) for t in current}
    behind = {t for t, (hour, sources) in current.items() if any(s in current and current[s][0] > hour for s in sources)}
    outdated = {t for t in current if t in behind or ups[t] & behind}

    def wave(table):
        cycle = {table} | {u for u in ups[table] if table in ups.get(u, ())}
        outside = {s for t in cycle for s in current[t][1]} - cycle
        return 1 + max((wave(s) for s in outside & outdated), default=0)

    return {t: (wave(t), current[t][0], t in ups[t]) for t in outdated}


@pytest.mark.parametrize("seed,tables", [(1, 12), (2, 25)])
def test_random_logs_equal_a_plain_search(spark, seed, tables):
    pick = random.Random(seed)
    names = [f"t{i:02}" for i in range(tables)]
    writes = []
    for _ in range(tables * 2):
        i = pick.randrange(tables)
        # Mostly earlier tables as sources, so that chains are long and cycles few.
        sources = pick.sample(names[max(0, i - 4):i] or names, k=1) + ([pick.choice(names)] if pick.random() < 0.15 else [])
        writes.append((pick.randrange(30), names[i], sources))
    expected = _plain_plan(writes)
    assert expected and _plan(spark, writes) == expected
