"""Physical plans: pushed filters, pruned columns, broadcast policy joins, no Python UDFs."""

from __future__ import annotations

from custos.operators import security
from custos.plans import audit as audit_jobs
from custos.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_secure_view_broadcasts_the_reader_policy(spark, sf001):
    df = security.gdpr_secure_view(
        read_table(spark, sf001, "customers"), read_table(spark, sf001, "analyst_permissions"), "a@x.com"
    )
    text = plan_text(df)
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text


def test_report_scans_prune_columns_and_push_filters(spark, sf001):
    df = audit_jobs.audit_action_counts(spark, sf001)
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(serviceName), EqualTo(serviceName,dataCatalog)]" in text
    scan = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "userAgent" not in scan and "requestParams" not in scan


def test_show_grants_columns_and_rows(spark, sf001):
    from custos.operators.entitlements import GRANT_COLUMNS, held_grants, show_grants

    grants = read_table(spark, sf001, "grants")
    held = held_grants(grants)
    one = held.where("object_type = 'TABLE'").orderBy("object_name").first()
    out = show_grants(grants, spark.createDataFrame([(" table ", one.object_name.upper())], "object_type string, object_name string"))
    assert out.columns == GRANT_COLUMNS
    want = {tuple(r) for r in held.where(f"object_type = 'TABLE' AND object_name = '{one.object_name}'").collect()}
    assert {tuple(r) for r in out.collect()} == want


def test_grant_state_replays_events_in_time_order(spark):
    import datetime as dt
    import json

    from custos.operators.entitlements import grant_state

    # Made-up GRANT statements for the test.
    grants = spark.createDataFrame(
        [
            (1, "A@x.com", "SELECT, MODIFY", "table", "c.s.t", dt.datetime(2026, 3, 1)),
            (2, "b@x.com", "SELECT", "TABLE", "c.s.u", dt.datetime(2026, 3, 1)),
            (3, "d@x.com", "SELECT", "TABLE", "c.s.w", dt.datetime(2026, 3, 5)),
        ],
        "grant_id bigint, principal string, privileges string, object_type string, object_name string, granted_at timestamp",
    )

    def change(rid, when, principal, add=(), remove=(), securable="c.s.t"):
        # Made-up permission-change audit records for the test.
        text = json.dumps([{"principal": principal, "add": list(add), "remove": list(remove)}])
        ms = int(when.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        return (rid, ms, "updatePermissions", {"changes": text, "securable_full_name": securable})

    audit = spark.createDataFrame(
        [
            change("r1", dt.datetime(2026, 3, 2), "a@x.com", remove=["MODIFY"]),
            change("r2", dt.datetime(2026, 3, 3), "b@x.com", remove=["SELECT"], securable="C.S.U"),
            change("r3", dt.datetime(2026, 3, 4), "b@x.com", add=["SELECT"], securable="c.s.u"),
            change("r4", dt.datetime(2026, 3, 5), "d@x.com", remove=["SELECT"], securable="c.s.w"),
            change("r5", dt.datetime(2026, 3, 6), "e@x.com", add=["SELECT"], securable="c.s.v"),
        ],
        "requestId string, timestamp bigint, actionName string, requestParams map<string,string>",
    )
    got = {(r.principal, r.privilege, r.object_name): r.object_type for r in grant_state(grants, audit).collect()}
    assert got == {
        ("a@x.com", "SELECT", "c.s.t"): "TABLE",
        ("b@x.com", "SELECT", "c.s.u"): "TABLE",
        ("e@x.com", "SELECT", "c.s.v"): None,
    }


def test_sessions_shuffle_by_user_and_hour_before_user(spark, sf001):
    from custos.operators.audit_analytics import user_sessions

    df = user_sessions(read_table(spark, sf001, "audit_events"))
    text = df._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert any("bucket" in line for line in exchanges)
    assert "BatchEvalPython" not in text
