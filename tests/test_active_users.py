"""Rolling counts of users from stored daily summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from custos.operators import active_users

DAY_MS = 86_400_000
FIRST = dt.date(2026, 3, 1)
FIRST_MS = int(dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
SCHEMA = "workspaceId bigint, timestamp bigint, userIdentity struct<email:string>"


def _records(spark, rows):
    # Made-up records: (workspace, day after the first, email).
    return spark.createDataFrame([(w, FIRST_MS + d * DAY_MS + 5, (e,)) for w, d, e in rows], SCHEMA)


def _counts(spark, root, **days):
    rows = active_users.rolling_users(active_users.read_summaries(spark, root), **days).collect()
    return {(r.workspaceId, (r.date - FIRST).days): tuple(r)[2:] for r in rows}


def test_late_records_and_idle_days(spark, scratch):
    root = f"{scratch}/summaries"
    rows = [(1, 0, "a@x.com"), (1, 0, " A@x.com"), (2, 0, "a@x.com"), (1, 8, "b@x.com"), (2, 30, "c@x.com"), (3, 2, None)]
    active_users.add_records(_records(spark, rows), root)
    found = _counts(spark, root)
    assert len(found) == 3 * 31
    assert found[1, 0] == found[None, 0] == (1, 1, 1)
    assert found[1, 7] == (0, 0, 1) and found[1, 8] == (1, 1, 2)
    assert found[None, 27] == (0, 0, 2) and found[None, 28] == (0, 0, 1)
    assert found[None, 30] == (1, 1, 2) and found[1, 30] == (0, 0, 1)

    # A late record, and one delivered again.
    active_users.add_records(_records(spark, [(1, 7, "d@x.com"), (1, 8, "b@x.com")]), root)
    late = _counts(spark, root)
    assert late[1, 7] == (1, 1, 2) and late[1, 8] == (1, 2, 3) and late[1, 6] == found[1, 6]
    assert active_users.read_summaries(spark, root).count() == 5
    some = _counts(spark, root, first=FIRST + dt.timedelta(8), last=FIRST + dt.timedelta(9))
    assert some == {k: v for k, v in late.items() if k[1] in (8, 9)}


def test_many_users_stay_within_the_error(spark, scratch):
    many = spark.range(60_000).select(
        (F.col("id") % 2).alias("workspaceId"),
        (F.lit(FIRST_MS) + F.col("id") % 30 * DAY_MS).alias("timestamp"),
        F.struct(F.concat(F.col("id") % 40_000, F.lit("@x.com")).alias("email")).alias("userIdentity"),
    )
    active_users.add_records(many, f"{scratch}/summaries")
    exact = {
        (w, d): many.where((F.col("timestamp") > FIRST_MS + (d - 28) * DAY_MS) & (F.col("timestamp") <= FIRST_MS + d * DAY_MS) & (F.lit(w is None) | (F.col("workspaceId") == F.lit(w))))
        .select("userIdentity.email").distinct().count()
        for w, d in ((None, 29), (0, 20), (None, 5))
    }
    found = _counts(spark, f"{scratch}/summaries")
    assert all(abs(found[k][2] - n) <= 0.05 * n for k, n in exact.items())


def test_no_records(spark, scratch):
    active_users.add_records(_records(spark, []), f"{scratch}/summaries")
    assert _counts(spark, f"{scratch}/summaries") == {}
