"""Sessions, approximations and generated values against exact brute-force answers."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from custos.operators import audit_analytics as AA
from custos.operators import generate
from custos.sources.tables import read_table

EVENTS = "timestamp bigint, workspaceId bigint, userIdentity struct<email:string>, serviceName string, actionName string, requestParams map<string,string>, response struct<statusCode:bigint>, source_file string"


def test_sessions_match_brute_force_including_exact_gap(spark):
    gap = AA.SESSION_GAP_MS
    # Made-up activity: a user crossing hour buckets, an exact 30-minute gap, and a NULL email.
    ts = [0, 60_000, 60_000 + gap, 60_000 + 2 * gap + 1, 3_600_000 * 5, 3_600_000 * 5 + 10]
    rows = [(t + 1772377200000, i % 2, ("U@x.com",), "s", "a", {}, (200,), "f") for i, t in enumerate(ts)]
    rows += [(1772377200000, 1, (None,), "s", "a", {}, (200,), "f")]
    rows += [(1772377200000 + 5, 3, ("v@x.com",), "s", "a", {}, (200,), "f")]
    out = AA.user_sessions(spark.createDataFrame(rows, EVENTS)).orderBy("email", "session_start").collect()
    assert [(r.email, r.records, r.workspaces) for r in out] == [
        ("u@x.com", 3, 2), ("u@x.com", 1, 2 - 1), ("u@x.com", 2, 2), ("v@x.com", 1, 1)
    ]


def test_sessions_random_against_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(400):
        rows.append((1772377200000 + rng.randrange(0, 20 * 3_600_000), rng.randrange(3),
                     (rng.choice(["a@x", "b@x", "c@x"]),), "s", "a", {}, (200,), "f"))
    got = sorted((r.email, r.records, r.workspaces) for r in AA.user_sessions(spark.createDataFrame(rows, EVENTS)).collect())
    per_user = defaultdict(list)
    for t, w, (e,), *_ in rows:
        per_user[e].append((t, w))
    want = []
    for e, evs in per_user.items():
        evs.sort()
        cur = [evs[0]]
        for prev, nxt in zip(evs, evs[1:]):
            if nxt[0] - prev[0] > AA.SESSION_GAP_MS:
                want.append((e, len(cur), len({w for _, w in cur})))
                cur = []
            cur.append(nxt)
        want.append((e, len(cur), len({w for _, w in cur})))
    assert got == sorted(want)


def test_daily_users_within_error_bound(spark, sf001):
    bronze = read_table(spark, sf001, "audit_events")
    approx = {(r.workspaceId, r.date): r.users for r in AA.daily_users_approx(bronze).collect()}
    exact = {
        (r.workspaceId, r.date): r.n
        for r in bronze.select(
            "workspaceId", F.to_date(F.timestamp_millis("timestamp")).alias("date"),
            F.lower(F.trim("userIdentity.email")).alias("e"),
        ).where(F.col("e").isNotNull()).groupBy("workspaceId", "date").agg(F.countDistinct("e").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 100:
            assert approx[k] == n
        assert abs(approx[k] - n) <= 0.10 * n


def test_percentiles_rank_within_one_percent(spark, sf001):
    bronze = read_table(spark, sf001, "audit_events")
    daily = AA.daily_activity(bronze).collect()
    by_ws = defaultdict(list)
    for r in daily:
        by_ws[r.workspaceId].append(r.actions)
    for r in AA.activity_percentiles(bronze).collect():
        values = sorted(by_ws[r.workspaceId])
        n = len(values)
        assert r.user_days == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = max(1, int(-(-q * n // 1)))
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_uuids_repeatable_distinct_and_partition_independent(spark, sf0001):
    customers = read_table(spark, sf0001, "customers")
    a = Counter(tuple(r) for r in generate.generate_uuids(customers, seed=5).collect())
    b = Counter(tuple(r) for r in generate.generate_uuids(customers.repartition(7), seed=5).collect())
    assert a == b
    uuids = [u for (_, u) in a.elements()]
    assert len(uuids) == customers.count() == len(set(uuids))
    assert all(len(u) == 36 and u[14] == "4" and u[19] in "89ab" for u in uuids)


def test_generated_policies_are_balanced(spark):
    # Made-up directory members for the test.
    users = spark.range(20000).select(F.concat(F.lit("u"), F.col("id").cast("string"), F.lit("@x.com")).alias("member"))
    pol = generate.generate_policies(users, seed=42)
    counts = Counter(r.country_filter for r in pol.collect())
    flags = Counter(r.gdpr_filter for r in pol.collect())
    assert all(abs(c / 20000 - 1 / 3) < 0.02 for c in counts.values())
    assert abs(flags[1] / 20000 - 0.5) < 0.02


def test_generated_customers_follow_their_distributions(spark):
    import re

    df = generate.generate_customers(spark, 20000, seed=3, start_id=1000, month="2026-03")
    rows = df.collect()
    assert [r.id for r in rows] == list(range(1000, 21000))
    n = len(rows)
    assert abs(sum(r.gender == 0.0 for r in rows) / n - 0.3) < 0.02
    ages = Counter(r.age_group for r in rows)
    assert set(ages) == {float(a) for a in range(11)}
    assert abs(ages[0.0] / n - 0.05) < 0.01 and abs(ages[10.0] / n - 0.05) < 0.01
    assert all(abs(c / n - 1 / 3) < 0.02 for c in Counter(r.country for r in rows).values())
    assert all(re.fullmatch(r"03-\d{2}-2026 \d{2}:\d{2}:\d{2}", r.creation_date) for r in rows)
    assert len({r.customer_email for r in rows}) == n
    again = generate.generate_customers(spark, 20000, seed=3, start_id=1000, month="2026-03").repartition(5)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, rows))


def test_generated_prices_are_cents_in_range(spark):
    rows = generate.generate_prices(spark, 500, seed=42).collect()
    assert [r.recipe_id for r in rows] == list(range(500))
    assert all(0.0 <= r.price <= 10.0 and abs(r.price * 100 - round(r.price * 100)) < 1e-9 for r in rows)
