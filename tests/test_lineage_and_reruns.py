"""Lineage logged by the demo writers, and reruns of the table jobs."""

from __future__ import annotations

from collections import Counter

from custos.operators import lineage
from custos.operators import security
from custos.plans import lineage as L
from custos.plans import tables as T
from custos.sources import versioned
from custos.sources.tables import read_table
from custos.sources.writes import LineageLog


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_demo_writes_log_their_lineage_and_dinner_is_not_refreshed(spark, sf0001, scratch):
    out = L.lineage_demo_tables(spark, sf0001, root=scratch)
    log = LineageLog(spark, f"{scratch}/_write_log").write_log()
    edges = {(r.source_table, r.target_table) for r in lineage.table_lineage(log).collect()}
    assert edges == {
        ("lineage.menu", "lineage.dinner"),
        ("lineage.dinner", "lineage.dinner_price"),
        ("lineage.price", "lineage.dinner_price"),
    }
    cols = {(r.source_column, r.target_column) for r in lineage.column_lineage(log).collect()
            if r.target_table == "lineage.dinner"}
    assert {c for c, t in cols if t == "full_menu"} == {"app", "main", "desert"}
    before = versioned.current_version(spark, f"{scratch}/dinner")
    again = L.lineage_demo_tables(spark, sf0001, root=scratch)
    assert versioned.current_version(spark, f"{scratch}/dinner") == before
    assert rows(again) == rows(out)
    assert LineageLog(spark, f"{scratch}/_write_log").write_log().count() == 5


def test_erasure_removes_every_spelling_and_keeps_null_emails(spark, sf0001, scratch):
    customers = read_table(spark, sf0001, "customers")
    some = [r.customer_email for r in customers.where("customer_email IS NOT NULL").limit(2).collect()]
    asked = [f"  {e.upper()} " for e in some]
    left = T.customer_erasure(spark, sf0001, emails=asked, out=f"{scratch}/e")
    remaining = {(r.customer_email or "").strip().lower() for r in left.collect()}
    assert not ({e.strip().lower() for e in some} & remaining)
    assert left.where("customer_email IS NULL").count() == customers.where("customer_email IS NULL").count()
    again = T.customer_erasure(spark, sf0001, emails=asked, out=f"{scratch}/e2")
    assert again.count() == left.count()


def test_temp_view_reads_current_policy(spark, sf0001):
    customers = read_table(spark, sf0001, "customers")
    # A made-up policy row for the test.
    policies = spark.createDataFrame([("me@x.com", "FR", 0)], "analyst_email string, country_filter string, gdpr_filter bigint")
    view = security.create_secure_view(spark, "customers_for_me", customers, policies, reader="me@x.com")
    fr = customers.where("upper(trim(country)) = 'FR'").count()
    assert view.count() == fr == spark.sql("SELECT count(*) FROM customers_for_me").collect()[0][0]
