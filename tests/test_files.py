"""Repeatable loads, exports, inventories and compaction on real table rows."""

from __future__ import annotations

import glob
import os
from pathlib import Path

from pyspark.sql import functions as F

from custos.operators.customers import CUSTOMER_DDL
from custos.sources import files, versioned
from custos.sources.compaction import compact
from custos.sources.tables import read_table


def test_load_skips_loaded_files_and_adds_new_ones(spark, sf0001, scratch):
    landed = read_table(spark, sf0001, "customers")
    fix = F.col("source_file").contains("/corrections-")
    target = f"{scratch}/customers"
    first = files.load_new_files(landed.where(~fix), target, CUSTOMER_DDL)
    n_first = landed.where(~fix).count()
    assert first.count() == n_first
    again = files.load_new_files(landed.where(~fix), target, CUSTOMER_DDL)
    assert again.count() == n_first
    both = files.load_new_files(landed, target, CUSTOMER_DDL)
    assert both.count() == landed.count()


def test_export_writes_exactly_n_files(spark, sf0001, scratch):
    customers = read_table(spark, sf0001, "customers")
    files.export_json(customers, f"{scratch}/out", 3)
    assert len(glob.glob(f"{scratch}/out/part-*.json")) == 3
    back = spark.read.schema(customers.schema).json(f"{scratch}/out")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, customers.collect()), key=repr)


def test_inventory_lists_sizes(spark, sf0001):
    inv = {os.path.basename(r.path): r.length for r in files.file_inventory(spark, sf0001).collect()}
    assert inv["customers.parquet"] == os.path.getsize(os.path.join(sf0001, "customers.parquet"))


def test_compaction_keeps_rows_and_cuts_files(spark, sf0001, scratch):
    events = read_table(spark, sf0001, "audit_events")
    events.repartition(16).write.partitionBy("workspaceId").parquet(f"{scratch}/small")
    compact(spark, f"{scratch}/small", f"{scratch}/big", "workspaceId", schema=events.schema)
    out = versioned.read(spark, f"{scratch}/big", schema=events.schema)
    cols = ["requestId", "timestamp", "workspaceId", "source_file"]
    assert sorted(map(tuple, out.select(cols).collect())) == sorted(map(tuple, events.select(cols).collect()))
    parts = glob.glob(f"{scratch}/big/v=*/workspaceId=*")
    assert parts
    for part in parts:
        assert len(glob.glob(f"{part}/*.parquet")) == 1


def test_json_copy_into_reads_only_new_files(spark, sf0001, scratch):
    customers = read_table(spark, sf0001, "customers")
    files.export_json(customers.where(F.col("id") % 2 == 0), f"{scratch}/landing/a", 2)
    target = f"{scratch}/typed"
    first = files.load_new_json_files(spark, f"{scratch}/landing", target, CUSTOMER_DDL)
    n_even = customers.where(F.col("id") % 2 == 0).count()
    assert first.count() == n_even
    assert files.load_new_json_files(spark, f"{scratch}/landing", target, CUSTOMER_DDL).count() == n_even
    files.export_json(customers.where(F.col("id") % 2 == 1), f"{scratch}/landing/b", 2)
    both = files.load_new_json_files(spark, f"{scratch}/landing", target, CUSTOMER_DDL)
    cols = [c for c in both.columns]
    assert sorted(map(tuple, both.collect()), key=repr) == sorted(map(tuple, customers.select(*cols).collect()), key=repr)
    assert files.loaded_files(spark, target).count() == 4


def test_load_interrupted_before_publish_is_retried(spark, sf0001, scratch):
    landed = read_table(spark, sf0001, "customers")
    target = f"{scratch}/customers"
    versioned.create_if_absent(spark, target, CUSTOMER_DDL)
    ledger = f"{target}_ledger"
    versioned.create_if_absent(spark, ledger, files.LEDGER_SCHEMA)
    # A load that recorded its files but died before publishing its rows.
    orphan = landed.select(F.col("source_file").alias("path")).distinct().select(
        "path", F.lit(1).cast("bigint").alias("rows"), F.lit("lost-load").alias("load_id"),
        F.current_timestamp().alias("loaded_at"),
    )
    versioned.append(orphan, ledger)
    assert files.loaded_files(spark, target).count() == 0
    out = files.load_new_files(landed, target, CUSTOMER_DDL)
    assert out.count() == landed.count()
    assert files.load_new_files(landed, target, CUSTOMER_DDL).count() == landed.count()


def test_compaction_leaves_one_small_file_per_partition(spark, sf0001, scratch):
    events = spark.read.parquet(f"{sf0001}/audit_events.parquet")
    events.repartition(12).write.partitionBy("workspaceId").parquet(f"{scratch}/parts")
    target = 8_000
    path = compact(spark, f"{scratch}/parts", f"{scratch}/packed", "workspaceId", target_bytes=target, schema=events.schema)
    sizes = [[f.stat().st_size for f in folder.glob("*.parquet")] for folder in Path(path).glob("workspaceId=*")]
    assert max(map(len, sizes)) > 1
    assert all(sum(size < target for size in own) <= 1 for own in sizes)
    assert spark.read.parquet(path).count() == events.count()
