"""Reading named tables from a folder of Parquet files.

A *table folder* holds one ``<name>.parquet`` per table.  Reads are lazy and
column-pruned by Catalyst, so jobs select only what they use and filters reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the governed-data domain that the jobs read.
DOMAIN_TABLES = (
    "audit_events",
    "audit_lines",
    "customers",
    "analyst_permissions",
    "policy_changes",
    "memberships",
    "grants",
    "owners",
    "access_requests",
    "locations",
    "write_log",
    "column_transforms",
    "menu",
    "price",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """``SELECT * FROM name`` over ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))
