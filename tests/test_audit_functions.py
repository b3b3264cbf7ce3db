"""Audit transforms without reference SQL, checked against plain Python on real rows."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter
from zoneinfo import ZoneInfo

import duckdb
from pyspark.sql import functions as F

from custos.functions.text import principal_namespace
from custos.operators import audit
from custos.operators import audit_analytics as AA
from custos.sources.tables import read_table, table_path


def test_local_time_follows_daylight_saving(spark):
    zone = ZoneInfo("Europe/Paris")
    # Instants around the 2026 spring and autumn clock changes, and a plain one.
    instants = [
        dt.datetime(2026, 3, 29, 0, 59, 59, 999000, tzinfo=dt.timezone.utc),
        dt.datetime(2026, 3, 29, 1, 0, 0, 1000, tzinfo=dt.timezone.utc),
        dt.datetime(2026, 10, 25, 0, 30, tzinfo=dt.timezone.utc),
        dt.datetime(2026, 10, 25, 1, 30, tzinfo=dt.timezone.utc),
        dt.datetime(2026, 5, 1, 22, 15, 7, 123000, tzinfo=dt.timezone.utc),
    ]
    rows = [(f"r{i}", int(t.timestamp() * 1000)) for i, t in enumerate(instants)]
    df = spark.createDataFrame(rows, "requestId string, timestamp bigint")
    got = {r.requestId: (r.local_time, r.local_date) for r in audit.local_time(df, "Europe/Paris").collect()}
    for i, t in enumerate(instants):
        local = t.astimezone(zone).replace(tzinfo=None)
        assert got[f"r{i}"] == (local, local.date())


def test_local_time_on_table(spark, sf001):
    zone = ZoneInfo("Europe/Paris")
    df = read_table(spark, sf001, "audit_events").limit(500)
    for r in audit.local_time(df.select("requestId", "timestamp"), "Europe/Paris").join(
        df.select("requestId", "timestamp"), "requestId"
    ).collect():
        want = dt.datetime.fromtimestamp(r.timestamp / 1000, dt.timezone.utc).astimezone(zone).replace(tzinfo=None)
        assert abs((r.local_time - want).total_seconds()) < 0.0005


def test_prune_params_matches_python(spark, data_root):
    base = str(data_root / "odd")
    df = read_table(spark, base, "audit_events")
    got = Counter(
        (r.requestId, None if r.params is None else tuple(sorted(r.params.items())))
        for r in audit.prune_params(df).collect()
    )
    want = Counter()
    for r in df.select("requestId", "requestParams").collect():
        m = r.requestParams
        want[(r.requestId, None if m is None else tuple(sorted((k, v) for k, v in m.items() if v not in (None, ""))))] += 1
    assert got == want


def test_permission_changes_match_python(spark, data_root):
    base = str(data_root / "odd")
    df = read_table(spark, base, "audit_events")
    got = Counter(tuple(r) for r in audit.parse_permission_changes(df).collect())
    want = Counter()
    for r in df.where(F.col("actionName") == "updatePermissions").collect():
        params = r.requestParams or {}
        text = params.get("changes")
        if text is None:
            continue
        try:
            items = json.loads(text)
        except ValueError:
            continue
        if not isinstance(items, list):
            continue
        for item in items:
            if not isinstance(item, dict):
                continue
            for change in ("add", "remove"):
                for p in item.get(change) or []:
                    want[(r.requestId, params.get("securable_full_name"), item.get("principal"), change, p)] += 1
    assert got == want and sum(got.values()) > 0


def test_permission_changes_skip_bad_json(spark):
    # Made-up request parameters for the test, one of them deliberately broken JSON.
    rows = [
        ("a", "updatePermissions", {"changes": '[{"principal":"g","add":["SELECT","MODIFY"],"remove":["USAGE"]}]', "securable_full_name": "c.s.t"}),
        ("b", "updatePermissions", {"changes": "[{not json"}),
        ("c", "updatePermissions", {"changes": "[]"}),
        ("d", "getTable", {"changes": '[{"principal":"g","add":["SELECT"]}]'}),
    ]
    df = spark.createDataFrame(rows, "requestId string, actionName string, requestParams map<string,string>")
    got = sorted(tuple(r) for r in audit.parse_permission_changes(df).collect())
    assert got == [("a", "c.s.t", "g", "add", "MODIFY"), ("a", "c.s.t", "g", "add", "SELECT"), ("a", "c.s.t", "g", "remove", "USAGE")]


def _namespace(email: str, prefix: str = "demos_") -> str:
    at = email.rfind("@")
    local = email[:at] if at >= 1 else email
    return prefix + re.sub(r"[^\w]+", "_", local)


def test_principal_namespace_matches_python(spark, sf001):
    # Made-up addresses for the test, with several '@', leading '@' and Unicode letters.
    extra = ["a.b@c.com", "@lead.example", "x@y@z.org", "ñoño-ö+tag@ex.es", "plain", "a..b@@c"]
    emails = [r.analyst_email for r in read_table(spark, sf001, "analyst_permissions").select("analyst_email").distinct().collect()]
    df = spark.createDataFrame([(e,) for e in emails + extra], "analyst_email string")
    got = {r.analyst_email: r.n for r in df.select("analyst_email", principal_namespace("analyst_email").alias("n")).collect()}
    assert got == {e: _namespace(e) for e in emails + extra}


def test_top_tables_are_the_exact_top(spark, sf001):
    got = [(r.table_name, r.requests) for r in AA.top_tables(read_table(spark, sf001, "audit_events"), 20).collect()]
    con = duckdb.connect()
    want = con.execute(
        f"""SELECT lower(trim(requestParams['table_full_name'])) t, count(*) n
            FROM read_parquet('{table_path(sf001, "audit_events")}')
            WHERE serviceName = 'dataCatalog' AND actionName = 'generateTemporaryTableCredential'
              AND requestParams['table_full_name'] IS NOT NULL
            GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20"""
    ).fetchall()
    assert got == [tuple(w) for w in want]


def test_schema_report_matches_per_column_scan(spark, sf001):
    df = read_table(spark, sf001, "audit_events")
    got = {r.column_name: (r.data_type, r.first_seen_date) for r in audit.first_populated(df).collect()}
    con = duckdb.connect()
    path = table_path(sf001, "audit_events")
    for f in df.schema.fields:
        d = con.execute(
            f"""SELECT min(CAST(regexp_extract(source_file, 'date=(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE))
                FROM read_parquet('{path}') WHERE "{f.name}" IS NOT NULL"""
        ).fetchone()[0]
        assert got[f.name] == (f.dataType.simpleString(), d)
    assert got["sourceRegion"][1] > got["requestId"][1]


def test_clusters_and_anomaly_scores_cover_every_user(spark, sf001):
    df = read_table(spark, sf001, "audit_events")
    users = {r.e for r in df.select(audit.user_email().alias("e")).where(F.col("e").isNotNull()).distinct().collect()}
    clusters = AA.user_behaviour_clusters(df).collect()
    assert {r.email for r in clusters} == users
    assert len({r.cluster for r in clusters}) >= 2
    scores = AA.anomalous_user_days(df)
    assert scores.count() == AA.daily_activity(df).count()
    assert scores.where(F.isnan("score") | F.col("score").isNull()).count() == 0


def test_spike_day_is_flagged(spark):
    # Made-up activity: one user with ten quiet days and one very busy day.
    base = 1772377200000
    rows = []
    for day in range(10):
        for i in range(5):
            rows.append((base + day * 86_400_000 + i, 1, ("u@x.com",)))
    for i in range(500):
        rows.append((base + 10 * 86_400_000 + i, 1, ("u@x.com",)))
    for day in range(11):
        for i in range(5):
            rows.append((base + day * 86_400_000 + i, 1, ("v@x.com",)))
    df = spark.createDataFrame(rows, "timestamp bigint, workspaceId bigint, userIdentity struct<email:string>")
    flagged = [(r.email, r.actions) for r in AA.anomalous_user_days(df).where("is_anomalous").collect()]
    assert ("u@x.com", 500) in flagged
    assert all(e == "u@x.com" for e, _ in flagged)
