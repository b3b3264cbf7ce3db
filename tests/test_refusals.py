"""Refused table access and the permission changes that answer it, over several runs of the stream."""

from __future__ import annotations

import datetime as dt
import json
import os

from custos.streaming import refusals

SCHEMA = (
    "timestamp bigint, serviceName string, actionName string, userIdentity struct<email:string>, "
    "requestParams map<string,string>, response struct<statusCode:bigint>"
)
START = dt.datetime(2026, 3, 2)


def _event(hour, action, status, params, email="ann@x.com"):
    # Made-up audit records for the test.
    moment = START.replace(tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)
    return {
        "timestamp": int(moment.timestamp() * 1000), "serviceName": "dataCatalog", "actionName": action,
        "userIdentity": {"email": email}, "requestParams": params, "response": {"statusCode": status},
    }


def _request(hour, table, email="ann@x.com", status=403):
    return _event(hour, "generateTemporaryTableCredential", status, {"table_full_name": table}, email)


def _change(hour, table, status=200):
    return _event(hour, "updatePermissions", status, {"securable_full_name": table}, "owner@x.com")


def test_answers_are_found_whatever_arrives_first(spark, scratch):
    arrivals = [
        [
            _request(100, "c.s.t1", " Ann@X.com"), _request(100, "c.s.t1"), _change(105, "C.S.T1 "), _change(103, "c.s.t1"),
            _request(100, "c.s.t2"), _change(100, "c.s.t2"), _change(124.5, "c.s.t2"),
            _request(100, "c.s.t3"), _change(101, "c.s.t3", status=403), _request(101, "c.s.t3", status=200),
            _change(50, "c.s.t5"), _request(100, None), _request(100, "c.s.t6", None),
        ],
        # Up to 96 hours late: an earlier answer, an answer to an open refusal, and a refusal after its answer.
        [_change(102, "c.s.t1"), _change(124, "c.s.t3"), _request(30, "c.s.t5"), _request(100, "c.s.t1")],
        [_request(160, "c.s.t1")],
    ]
    for i, events in enumerate(arrivals):
        os.makedirs(f"{scratch}/in/{i}")
        with open(f"{scratch}/in/{i}/events.json", "w") as out:
            out.writelines(json.dumps(e) + "\n" for e in events)
        refusals.run(spark, f"{scratch}/in", SCHEMA, f"{scratch}/out", f"{scratch}/state")
    refusals.run(spark, f"{scratch}/in", SCHEMA, f"{scratch}/out", f"{scratch}/state")

    hours = dt.timedelta(hours=1)
    found = {
        (r.email, r.table_name, (r.refused_at - START) / hours, r.changed_at and (r.changed_at - START) / hours)
        for r in refusals.read_refusals(spark, f"{scratch}/out").selectExpr(
            "email", "table_name", "CAST(refused_at AS timestamp_ntz) refused_at", "CAST(changed_at AS timestamp_ntz) changed_at"
        ).collect()
    }
    assert found == {
        ("ann@x.com", "c.s.t1", 100, 102), ("ann@x.com", "c.s.t1", 160, None), ("ann@x.com", "c.s.t2", 100, None),
        ("ann@x.com", "c.s.t3", 100, 124), ("ann@x.com", "c.s.t5", 30, 50),
    }


def test_no_run_yet(spark, scratch):
    assert refusals.read_refusals(spark, f"{scratch}/none").count() == 0
