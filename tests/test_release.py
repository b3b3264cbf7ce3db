"""Releases of customers: corrections, variants, and nothing seen of an unfinished one."""

from __future__ import annotations

from hashlib import sha1

import pytest

from custos.operators import release
from custos.operators.customers import LANDED_COLUMNS
from custos.plans.tables import policy_table_load

POLICY = "analyst_email string, country_filter string, gdpr_filter bigint"


def _customers(spark, rows):
    """Made-up customers from (id, first name, country, file)."""
    full = [(i, "d", name, None, country, f"{name}@x.com", "street", 1.0, 2.0, file) for i, name, country, file in rows]
    ddl = "id bigint, creation_date string, customer_firstname string, customer_lastname string, country string, customer_email string, address string, gender double, age_group double, source_file string"
    assert [c.split()[0] for c in ddl.split(", ")] == LANDED_COLUMNS
    return spark.createDataFrame(full, ddl)


def test_release(spark, scratch):
    fix = "in/corrections-1.json"
    customers = _customers(spark, [
        (1, "ann", "fr ", "a"), (1, "ann", "fr ", "b"),  # repeated
        (2, "bob", "FR", "a"), (2, "bo", "USA", fix), (2, "bo", "USA", "in/corrections-2.json"),  # corrected twice alike
        (3, "cy", "USA", "a"), (3, "c1", "USA", fix), (3, "c2", "FR", fix),  # contradicting
        (4, "new", "FR", fix), (5, "eve", None, "a"), (6, "fay", "DE", "a"), (7, "gus", "", "a"),
    ])
    policies = spark.createDataFrame([
        ("A@x", "FR", 0), ("a@x ", " fr", 0), ("b@x", "FR", 0), ("b@x", "FR", None), ("c@x", "USA", 1), ("d@x", None, 0), ("e@x", "", 0),
    ], POLICY)
    with pytest.raises(FileNotFoundError):
        release.read(spark, scratch, "customers")
    release.publish(customers, policies, scratch)
    rows = release.read(spark, scratch, "customers").collect()
    hashed = lambda name: sha1(name.encode()).hexdigest()
    assert sorted((r["country"], r["masked"], r["id"], r["customer_firstname"]) for r in rows) == sorted([
        ("FR", False, 1, "ann"), ("FR", True, 1, hashed("ann")), ("FR", False, 4, "new"), ("FR", True, 4, hashed("new")),
        ("USA", True, 2, hashed("bo")), ("USA", True, 3, hashed("cy")), ("", False, 7, "gus"),
    ])
    assert {r["customer_lastname"] for r in rows} == {None} and "address" not in rows[0]
    assert sorted(r["customer_firstname"] for r in release.read(spark, scratch, "quarantine").collect()) == ["c1", "c2"]
    assert sorted((r["analyst_email"], r["dataset"]) for r in release.read(spark, scratch, "readers").collect()) == [
        ("a@x", "FR-clear"), ("b@x", "FR-masked"), ("c@x", "USA-masked"), ("e@x", "-clear"),
    ]


def test_unfinished_release_is_not_seen(spark, scratch, monkeypatch):
    customers, policies = _customers(spark, [(1, "ann", "FR", "a")]), spark.createDataFrame([("a@x", "FR", 0)], POLICY)
    release.publish(customers, policies, scratch)

    def stop(*args):
        raise KeyboardInterrupt

    # Stopped once the readers and the quarantine of the next release are written.
    monkeypatch.setattr(release, "mask_columns", stop)
    with pytest.raises(KeyboardInterrupt):
        release.publish(_customers(spark, [(2, "bob", "FR", "a")]), spark.createDataFrame([("b@x", "FR", 0)], POLICY), scratch)
    assert [r["id"] for r in release.read(spark, scratch, "customers").collect()] == [1]
    assert [r["analyst_email"] for r in release.read(spark, scratch, "readers").collect()] == ["a@x"]


def test_reader_is_stored_in_normal_spelling(spark, scratch):
    rows = [(" Ann@X.com", "USA", 1), ("bob@x.com ", None, None), ("bob@x.com ", None, None)]
    spark.createDataFrame(rows, POLICY).write.parquet(f"{scratch}/analyst_permissions.parquet")
    for _ in range(2):
        # The second run changes nothing.
        found = policy_table_load(spark, scratch, reader="ann@x.com ", target=f"{scratch}/table").collect()
        assert sorted(map(tuple, found), key=str) == sorted([("ann@x.com", "FR", 0), *rows[1:]], key=str)
