"""Anonymous customer groups: compared with a plain recursion over the rows, and with the promise they make."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from custos.operators.anonymity import anonymous_groups
from custos.operators.customers import CUSTOMER_DDL
from custos.plans import tables

COLUMNS = ["country", "gender", "age_group", "created"]


def _order(value):
    if value is None:
        return (0, 0)
    if isinstance(value, float) and math.isnan(value):
        return (2, 0)
    return (1, value)


def _plain_groups(rows, k, turn=0):
    """``rows`` are (id, country, gender, age_group, created)."""
    for column in [(turn + i) % 4 for i in range(4)]:
        best = None
        for cut in sorted({_order(r[column + 1]) for r in rows}):
            low = {r[0] for r in rows if _order(r[column + 1]) <= cut}
            high = {r[0] for r in rows if _order(r[column + 1]) > cut}
            size = min(len(low), len(high))
            if size >= k and (best is None or size > best[0]):
                best = (size, cut)
        if best:
            low = [r for r in rows if _order(r[column + 1]) <= best[1]]
            high = [r for r in rows if _order(r[column + 1]) > best[1]]
            return _plain_groups(low, k, column + 1) + _plain_groups(high, k, column + 1)
    people = len({r[0] for r in rows})
    if people < k:
        return []
    ends = {c: (min((r[i + 1] for r in rows), key=_order), max((r[i + 1] for r in rows), key=_order)) for i, c in enumerate(COLUMNS)}
    return [(*ends["created"], *ends["country"], *ends["gender"], *ends["age_group"], people)]


def _same(found, expected):
    def key(row):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)

    return sorted(map(repr, map(key, found))) == sorted(map(repr, map(key, expected)))


def _random_customers(seed, n):
    pick = random.Random(seed)
    days = [None, "no date", "02-30-2024 10:00:00", "03-01-2024 25:00:00"] + [f"0{m}-1{d}-2023 08:00:00" for m in range(1, 10) for d in range(9)]
    rows = []
    for _ in range(n):
        country = pick.choice(["FR", " fr", "USA", "USA", "USA", "SPAIN", None, "\U0001d4d0", "￮"])
        rows.append((
            pick.randrange(n * 3 // 4), pick.choice(days), "a", "b", country, None, None,
            pick.choice([0.0, -0.0, 1.0, None, math.nan]), pick.choice([None, math.nan, *map(float, range(6))]),
        ))
    return rows + rows[: n // 10]


def _plain_row(row):
    day = None
    try:
        day = dt.datetime.strptime(row[1] or "", "%m-%d-%Y %H:%M:%S").date()
    except ValueError:
        pass
    gender = 0.0 if row[7] == 0 else row[7]
    return (row[0], row[4] and row[4].strip().upper(), gender, row[8], day)


@pytest.mark.parametrize("seed,n,k", [(1, 120, 5), (2, 60, 2), (3, 40, 1)])
def test_groups_equal_plain_recursion(spark, seed, n, k):
    rows = _random_customers(seed, n)
    found = anonymous_groups(spark.createDataFrame(rows, CUSTOMER_DDL), k).collect()
    assert _same([tuple(r) for r in found], _plain_groups([_plain_row(r) for r in rows], k))


def test_too_few_people_give_no_group(spark):
    rows = _random_customers(4, 8)
    assert anonymous_groups(spark.createDataFrame(rows, CUSTOMER_DDL), 9).count() == 0
    assert anonymous_groups(spark.createDataFrame([], CUSTOMER_DDL)).count() == 0


def test_year_first_dates_count_as_dates(spark):
    rows = [(i, f"2024-02-0{i}T10:00:00", "a", "b", "FR", None, None, 0.0, 1.0) for i in range(1, 5)]
    found = anonymous_groups(spark.createDataFrame(rows, CUSTOMER_DDL), 2).select("created_from", "created_to", "people").collect()
    day = dt.date(2024, 2, 1)
    assert sorted(map(tuple, found)) == [(day, day.replace(day=2), 2), (day.replace(day=3), day.replace(day=4), 2)]


def test_every_published_group_holds_k_people(spark, sf001):
    groups = tables.customer_anonymous_groups(spark, sf001)
    assert groups.agg({"people": "min"}).first()[0] >= 10
    people = spark.read.parquet(f"{sf001}/customers.parquet").select("id").distinct().count()
    assert groups.agg({"people": "sum"}).first()[0] >= people
