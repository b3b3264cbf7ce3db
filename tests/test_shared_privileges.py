"""What members of the same groups hold is worked out once and handed to each of them."""

from __future__ import annotations

import datetime

import pytest

from custos.operators import entitlements as ent
from custos.operators.joins import multiplied

DAY = datetime.datetime(2026, 3, 1)


@pytest.fixture(scope="module")
def rights(spark):
    """Grants, owners and memberships: ann and bob are in the same groups, cid in one of them, dan in none."""
    grants = [("team", "SELECT", "t1"), ("all", "ALL PRIVILEGES", "t1"), ("all", "SELECT", "t2"), ("ann@x", "SELECT", "t1"), ("ann@x", "SELECT", "t3"), ("dan@x", "SELECT", "t3")]
    grants = [(i, who, what, "TABLE", table, DAY) for i, (who, what, table) in enumerate(grants)]
    members = [("ann@x", "team"), ("bob@x", "team"), ("team", "all"), ("cid@x", "all"), ("all", "team2"), ("team2", "all")]
    return (
        spark.createDataFrame(grants, "grant_id long, principal string, privileges string, object_type string, object_name string, granted_at timestamp"),
        spark.createDataFrame([(1, "TABLE", "t4", "bob@x", DAY)], "change_id long, object_type string, object_name string, owner string, changed_at timestamp"),
        spark.createDataFrame(members, "member string, group_name string"),
    )


def test_privileges_are_handed_out_without_repeats_to_remove(spark, rights):
    held = ent.effective_privileges(*rights)
    assert "Aggregate" not in held._jdf.queryExecution().optimizedPlan().toString()
    rows = [tuple(r) for r in held.collect()]
    assert len(rows) == len(set(rows))
    through_all = {("t1", "SELECT"), ("t1", "MODIFY"), ("t2", "SELECT")}
    of = lambda who: {(table, what) for principal, _, table, what in rows if principal == who}
    assert of("ann@x") == through_all | {("t3", "SELECT")}
    assert of("bob@x") == through_all | {("t4", "SELECT"), ("t4", "MODIFY")}
    assert of("cid@x") == of("team") == of("all") == of("team2") == through_all
    assert of("dan@x") == {("t3", "SELECT")}


def test_readers_are_counted_without_a_row_for_each(spark, rights):
    grants, owners, members = rights
    users, shared, direct = ent.table_readers(ent.direct_holdings(grants, owners), ent.group_closure(members))
    assert users.count() == 3 and shared.count() == 4 and direct.count() == 3
    assert dict(ent.reader_counts(users, shared, direct).collect()) == {"t1": 3, "t2": 3, "t3": 2, "t4": 1}


def test_tables_open_to_the_same_groups_are_matched_with_users_once(spark):
    from pathlib import Path

    from custos.session import checkpoint_root

    kept = lambda: set(Path(checkpoint_root(spark).removeprefix("file:")).glob("custos-work/shared-tables-*"))
    holdings = spark.range(30).selectExpr("IF(id < 20, 'team', 'all') AS holder", "'TABLE' AS object_type", "concat('t', id) AS object_name", "'SELECT' AS privilege")
    holdings = holdings.union(spark.createDataFrame([("ann@x", "TABLE", "t0", "SELECT"), ("ann@x", "TABLE", "t25", "SELECT")], holdings.schema))
    groups = spark.createDataFrame([("ann@x", "team", 1), ("bob@x", "team", 1), ("cid@x", "all", 1)], "member string, group_name string, depth int")
    before = kept()
    readers = ent.table_readers(holdings, groups)
    (written,) = kept() - before
    assert spark.read.parquet(str(written)).count() == 2
    expected = {f"t{i}": 2 if i < 20 or i == 25 else 1 for i in range(30)}
    assert dict(ent.reader_counts(*readers).collect()) == expected


def test_a_multiplied_join_is_the_same_with_and_without_broadcast(spark):
    rows = spark.range(60).selectExpr("id % 3 AS k", "id AS a")
    others = spark.range(40).selectExpr("id % 4 AS k", "id AS b")
    expected = sorted(rows.join(others, "k").collect())
    assert sorted(multiplied(rows, others, "k").collect()) == expected
    assert sorted(multiplied(rows, others, "k", broadcast_rows=1, rows_per_task=50).collect()) == expected
