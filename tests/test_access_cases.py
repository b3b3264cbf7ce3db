"""Access decisions, grants and registers on small cases worked out by hand. All names are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from custos.operators import audit, customers, entitlements, lineage, security

WHEN = dt.datetime(2026, 3, 1)


@pytest.fixture(scope="module")
def rights(spark):
    """ann is in staff, staff and crew are in each other, and crew is in all; bob is alone."""
    grants = [
        ("all", "USAGE", "CATALOG", "c"),
        ("all", "USAGE", "DATABASE", "c.s"),
        ("crew", "SELECT", "TABLE", "c.s.t"),
        ("bob@x.com", "ALL PRIVILEGES", "TABLE", "c.s.t"),
        (" Ann@x.com", "select", "TABLE", "C.S.T "),
        ("staff", "SELECT", "TABLE", "c.s.t"),
        ("bob@x.com", "MODIFY", "TABLE", "c.s.t"),
        ("staff", "MODIFY", "TABLE", "c.s.own"),
        ("bob@x.com", "READ FILES", "EXTERNAL LOCATION", "outer"),
    ]
    grants = spark.createDataFrame([(i, *g, WHEN) for i, g in enumerate(grants)], "grant_id long, principal string, privileges string, object_type string, object_name string, granted_at timestamp")
    owners = spark.createDataFrame([(1, "TABLE", "c.s.own", "crew", WHEN), (2, "EXTERNAL LOCATION", "inner", "all", WHEN)], "change_id long, object_type string, object_name string, owner string, changed_at timestamp")
    edges = [("ann@x.com", "staff"), ("staff", "crew"), ("crew", "staff"), ("crew", "all")]
    return grants, owners, spark.createDataFrame(edges, "member string, group_name string")


def _requests(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "request_id long, principal string, privilege string, object_type string, object_name string")


def test_requests_through_groups_owners_and_parents(spark, rights):
    grants, owners, members = rights
    requests = _requests(spark, [
        ("Ann@x.com", "SELECT", "TABLE", "c.s.t"),
        ("ann@x.com", "MODIFY", "TABLE", "c.s.own"),  # owned by a group of her group
        ("ann@x.com", "MODIFY", "TABLE", "c.s.t"),
        ("bob@x.com", "SELECT", "TABLE", "c.s.t"),  # lacks USAGE on the catalog and schema
        ("eve@x.com", "USAGE", "CATALOG", "c"),
    ])
    groups = entitlements.group_closure(members, requests.selectExpr("lower(principal)"))
    found = entitlements.authorize_requests(requests, entitlements.direct_holdings(grants, owners), groups)
    assert dict(map(tuple, found.select("request_id", "allowed").collect())) == {0: True, 1: True, 2: False, 3: False, 4: False}


def test_the_innermost_location_decides(spark, rights):
    grants, owners, members = rights
    locations = spark.createDataFrame([("outer", "s3://b/a/"), ("inner", "s3://b/a/in")], "name string, url string")
    rows = [(p, "READ FILES", "PATH", path) for path in ("s3://b/a/f", "s3://b/a/in/f", "s3://b/a/inside") for p in ("ann@x.com", "bob@x.com")]
    found = entitlements.authorize_paths(_requests(spark, rows), locations, entitlements.direct_holdings(grants, owners), entitlements.group_closure(members))
    by_id = {r["request_id"]: (r["location"], r["allowed"]) for r in found.collect()}
    assert by_id == {0: ("outer", False), 1: ("outer", True), 2: ("inner", True), 3: ("inner", False), 4: ("outer", False), 5: ("outer", True)}


def test_redundant_grants(rights):
    found = {(r["principal"], r["privilege"], r["object_name"]) for r in entitlements.redundant_grants(*rights).collect()}
    # staff and crew cover each other, as each is judged alone; ALL PRIVILEGES is the only way to SELECT for bob.
    assert found == {("ann@x.com", "SELECT", "c.s.t"), ("staff", "SELECT", "c.s.t"), ("crew", "SELECT", "c.s.t"), ("bob@x.com", "MODIFY", "c.s.t"), ("staff", "MODIFY", "c.s.own")}


def test_personal_data_register(spark, rights):
    grants, owners, members = rights
    writes = spark.createDataFrame(
        [(1, "c.s.t", [("Email", None), ("n", None)]), (2, "c.s.own", []), (3, "c.s.t", [])],
        "write_id long, target_table string, columns array<struct<name:string,sources:string>>",
    )
    transforms = [
        (1, "email", "raw", "email", "hash"),  # all that leads to it masks
        (1, "n", "raw", "email", "Hash "),
        (2, "who", "RAW", "Email", None),
        (3, "who", "c.s.own", "who", "copy"),
        (2, "who", "c.s.t", "who", "copy"),  # a cycle
        (9, "who", "raw", "email", "copy"),  # no such write
    ]
    transforms = spark.createDataFrame(transforms, "write_id long, target_column string, source_table string, source_column string, kind string")
    found = lineage.personal_data_register(writes, transforms, owners, entitlements.direct_holdings(grants, owners), entitlements.group_closure(members))
    assert {tuple(map(str, r)) for r in found.collect()} == {("raw", "['email']", "0", "None"), ("c.s.t", "['who']", "2", "None"), ("c.s.own", "['who']", "1", "crew")}


@pytest.mark.parametrize("stored,clean", [
    (" 2026-03-09T07:08:09\n", "03-09-2026 07:08:09"),
    ("2024-02-29 23:59:59", "02-29-2024 23:59:59"),
    ("\t03-09-2026 07:08:09 ", "03-09-2026 07:08:09"),
    (" 2026-02-31 00:00:00", " 2026-02-31 00:00:00"),
    ("2026-03-09  07:08:09", "2026-03-09  07:08:09"),
    ("03-09-2026 24:00:00 ", "03-09-2026 24:00:00 "),
    ("00-00-0000 00:00:00", "00-00-0000 00:00:00"),
    ("", ""),
    (None, None),
])
def test_creation_dates(spark, stored, clean):
    assert customers.clean_creation_dates(spark.createDataFrame([(stored,)], "creation_date string")).first()[0] == clean


def test_denied_then_granted(spark):
    use, change = "generateTemporaryTableCredential", "updatePermissions"
    rows = [
        (use, "Ann@x.com", 403, "C.t", 10), (change, "bob@x.com", 200, "c.t", 10), (change, "ann@x.com ", 200, "c.t", 20), (change, "bob@x.com", 200, "c.t", 20),
        (use, "ann@x.com", 200, "c.t", 20), (use, "ann@x.com", 200, "c.t", 30), (use, "ann@x.com", 200, "c.t", 40),
        (use, "eve@x.com", 403, "c.t", 20), (use, "eve@x.com", 200, "c.t", 50),  # no change after the refusal
    ]
    schema = "serviceName string, actionName string, userIdentity struct<email:string>, response struct<statusCode:long>, requestParams map<string,string>, timestamp long"
    log = spark.createDataFrame([("dataCatalog", a, (who,), (status,), {"table_full_name" if a == use else "securable_full_name": table}, at) for a, who, status, table, at in rows], schema)
    [found] = audit.denied_then_granted(log.unionByName(log)).selectExpr("email", "table_name", "unix_millis(denied_at)", "unix_millis(changed_at)", "unix_millis(succeeded_at)", "changed_by_self").collect()
    assert tuple(found) == ("ann@x.com", "c.t", 10, 20, 30, True)


def test_a_policy_change_that_alters_nothing_has_no_impact(spark):
    people = spark.createDataFrame([(1, "d", "fr", "A", "B", "e", 0.0, 1.0), (1, "d", "USA", None, None, None, 0.0, 1.0)], "id long, creation_date string, country string, customer_firstname string, customer_lastname string, customer_email string, gender double, age_group double")
    policy = lambda *rows: spark.createDataFrame(rows, "analyst_email string, country_filter string, gdpr_filter long")
    before = policy(("a@x.com", "FR", 1), ("a@x.com", "USA", 1))
    assert security.policy_impact(people, before, policy((" A@x.com", "usa", 2), ("a@x.com", "fr ", None))).count() == 0
    changed = security.policy_impact(people, before, policy(("a@x.com", "FR", 0), ("a@x.com", "USA", 0))).collect()
    assert {(r["change"], r["country"], r["customer_firstname"] == "A") for r in changed} == {("added", "fr", True), ("removed", "fr", False)}


def _steps(result):
    """The plan that a result still has to go through when it is read."""
    return result._jdf.queryExecution().optimizedPlan().toString()


def test_readers_get_their_changes_without_a_comparison_of_their_rows(spark):
    columns = "id long, creation_date string, country string, gender double, age_group double, customer_firstname string, customer_lastname string, customer_email string"
    people = spark.createDataFrame([(i, None, "FR", 0.0, 1.0, "Ann", None, None) for i in (1, 1, 2)], columns)
    policy = lambda flag: spark.createDataFrame([(f"r{i}@x.com", "FR", flag) for i in range(4)], "analyst_email string, country_filter string, gdpr_filter long")
    changed = security.policy_impact(people, policy(0), policy(1))
    assert "Aggregate" not in _steps(changed)
    assert sorted(changed.groupBy("change", "id").count().collect()) == [("added", 1, 8), ("added", 2, 4), ("removed", 1, 8), ("removed", 2, 4)]
