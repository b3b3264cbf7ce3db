"""Bronze ingestion in fresh folders: first load, idle rerun, new file, new column, corrupt line."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from custos.streaming import bronze, hourly, policy_feed


def write_lines(folder, name, records):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        for r in records:
            fh.write(r if isinstance(r, str) else json.dumps(r))
            fh.write("\n")


def record(i, ws=1, **extra):
    # Made-up audit records for the test.
    r = {
        "requestId": f"r{i}",
        "timestamp": 1772377268000 + i,
        "workspaceId": ws,
        "serviceName": "dataCatalog",
        "actionName": "getTable",
        "requestParams": {"a": "x", "n": 5},
        "response": {"statusCode": 200},
        "source_file": f"f{i}.json",
    }
    r.update(extra)
    return r


@pytest.fixture()
def layout(scratch):
    return bronze.BronzeLayout(
        source=f"{scratch}/landing",
        target=f"{scratch}/bronze",
        checkpoint=f"{scratch}/_ckpt",
        schema_location=f"{scratch}/_schema",
    )


def test_load_rerun_new_file_new_column_and_corrupt_line(spark, layout):
    write_lines(f"{layout.source}/a", "1.json", [record(1), record(2, ws=2), record(2, ws=2)])
    assert bronze.ingest_with_restart(spark, layout) == 0
    table = bronze.read_bronze(spark, layout)
    assert table.count() == 3
    params = table.where(F.col("requestId") == "r1").select("requestParams").collect()[0][0]
    assert params == {"a": "x", "n": "5"}

    assert bronze.ingest_with_restart(spark, layout) == 0
    assert bronze.read_bronze(spark, layout).count() == 3

    write_lines(f"{layout.source}/b", "2.json", [record(3), "this is not json"])
    bronze.ingest_with_restart(spark, layout)
    table = bronze.read_bronze(spark, layout)
    assert table.count() == 5
    assert table.where(F.col(bronze.CORRUPT_COLUMN).isNotNull()).count() == 1

    write_lines(f"{layout.source}/c", "3.json", [record(4, sourceRegion="eu-west-1"), record(5)])
    assert bronze.ingest_with_restart(spark, layout) == 1
    table = bronze.read_bronze(spark, layout)
    assert table.count() == 7
    regions = {r.requestId: r.sourceRegion for r in table.select("requestId", "sourceRegion").collect()}
    assert regions["r4"] == "eu-west-1" and regions["r1"] is None


def test_other_errors_are_raised(spark, layout):
    write_lines(f"{layout.source}/a", "1.json", [record(1)])
    bronze.ingest(spark, layout)
    bad = bronze.BronzeLayout(
        source=layout.source, target=layout.target, checkpoint=layout.checkpoint,
        schema_location=layout.schema_location, partition_by=["no_such_column"],
    )
    with pytest.raises(Exception) as err:
        bronze.ingest_with_restart(spark, bad)
    assert not isinstance(err.value, bronze.NewColumnsError)


def test_hourly_counts_keep_late_records(spark, scratch):
    hour = 3_600_000
    base = 1772377200000
    first = [{"workspaceId": 1, "serviceName": "s", "timestamp": base + 5 * hour}]
    late = [{"workspaceId": 1, "serviceName": "s", "timestamp": base + 2 * hour},
            {"workspaceId": 1, "serviceName": "s", "timestamp": base + 2 * hour + 10}]
    schema = "workspaceId bigint, serviceName string, timestamp bigint"
    write_lines(f"{scratch}/in/a", "1.json", first)
    hourly.run(spark, f"{scratch}/in", schema, f"{scratch}/out", f"{scratch}/ckpt")
    write_lines(f"{scratch}/in/b", "2.json", late)
    hourly.run(spark, f"{scratch}/in", schema, f"{scratch}/out", f"{scratch}/ckpt")
    counts = {r.records for r in hourly.read_counts(spark, f"{scratch}/out").collect()}
    assert counts == {1, 2}


def test_policy_stream_ignores_older_changes(spark, scratch):
    schema = "change_id bigint, analyst_email string, country_filter string, gdpr_filter bigint, changed_at timestamp"
    start = spark.createDataFrame([("a@x.com", "FR", 0), ("A@x.com ", "FR", 0), ("b@x.com", "USA", 1)],
                                  "analyst_email string, country_filter string, gdpr_filter bigint")
    newer = spark.createDataFrame([(2, "a@x.com", "SPAIN", 1, "2026-03-02 00:00:00")], schema.replace("timestamp", "string"))
    older = spark.createDataFrame([(1, "A@X.COM", "USA", 0, "2026-03-01 00:00:00"),
                                   (3, "c@x.com", "FR", None, "2026-03-01 00:00:00")],
                                  schema.replace("timestamp", "string"))
    for name, df in (("1", newer), ("2", older)):
        df.withColumn("changed_at", F.to_timestamp("changed_at")).write.parquet(f"{scratch}/src/{name}")
        policy_feed.run(spark, f"{scratch}/src", schema, start, f"{scratch}/pol", f"{scratch}/ck")
    out = sorted(tuple(r) for r in policy_feed.read_policies(spark, f"{scratch}/pol", start).collect())
    assert out == [("a@x.com", "SPAIN", 1), ("a@x.com", "SPAIN", 1), ("b@x.com", "USA", 1), ("c@x.com", "FR", None)]


def test_bronze_keeps_what_later_deliveries_add(spark, layout):
    # Records made up for the test: nested keys, another letter case and other types come later.
    base = {"workspaceId": 1, "sourceRegion": "eu", "response": {"statusCode": 200}}
    write_lines(layout.source, "a.json", [base])
    assert bronze.ingest_with_restart(spark, layout) == 0
    write_lines(layout.source, "b.json", [
        {**base, "response": {"statusCode": 403, "errorMessage": "no"}},
        {"workspaceId": 1, "SourceRegion": "us", "response": {"statusCode": 200}},
        {**base, "response": {"statusCode": "late"}},
        *({**base, f"new{i}": i, "response": {"statusCode": 200, f"more{i}": "x"}} for i in range(6)),
    ])
    assert bronze.ingest_with_restart(spark, layout) == 1
    table = bronze.read_bronze(spark, layout)
    assert table.count() == 10
    assert [r[0] for r in table.where("response.errorMessage IS NOT NULL").select("response.errorMessage").collect()] == ["no"]
    assert table.groupBy("sourceRegion").count().where("sourceRegion = 'us'").first()["count"] == 1
    assert table.where(f"{bronze.CORRUPT_COLUMN} LIKE '%late%'").count() == 1
    for i in range(6):
        assert table.where(f"new{i} = {i} AND response.more{i} = 'x'").count() == 1


def test_new_fields_inside_arrays_are_kept(spark, layout, monkeypatch):
    # Records made up for the test: objects in a list get a field later, then one inside that.
    items = [[{"a": 1}], [{"a": 2, "b": 3}, {"a": 4}], [{"a": 5, "c": {"d": [{"e": 6}]}}], [{"c": {"d": [{"e": 7, "f": 8}]}}]]
    looked_at = []
    infer = bronze.infer
    monkeypatch.setattr(bronze, "infer", lambda *args: looked_at.append(args[3] if len(args) > 3 else None) or infer(*args))
    for i, own in enumerate(items):
        write_lines(layout.source, f"{i}.json", [{"workspaceId": 1, "items": own}])
        assert bronze.ingest_with_restart(spark, layout) == (i > 0)
    rows = bronze.read_bronze(spark, layout).where("items IS NOT NULL").select(F.to_json("items").alias("items")).collect()
    assert sorted(json.loads(r["items"])[0].get("a", 9) for r in rows) == [1, 2, 5, 9]
    assert {"a": 2, "b": 3} in [json.loads(r["items"])[0] for r in rows]
    assert {"c": {"d": [{"e": 7, "f": 8}]}} in [json.loads(r["items"])[0] for r in rows]
    # After the first run, a restart looks at the files since the last one.
    assert len([since for since in looked_at if since]) == 3
