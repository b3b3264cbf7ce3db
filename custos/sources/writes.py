"""Table writes that record their lineage.

:class:`LineageLog` wraps the three ways the jobs materialise a table
(create-if-absent from a query, overwrite, append) and appends one row per
write to a write log with the same shape the lineage reports read:
``write_id, written_at, target_table, source_tables, columns``.  The column
mapping is given by the caller, who knows which inputs each output column was
computed from.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custos.sources import versioned

WRITE_LOG_SCHEMA = (
    "write_id bigint, written_at timestamp, target_table string, source_tables array<string>, "
    "columns array<struct<name:string,sources:array<struct<table:string,column:string>>>>"
)

ColumnMap = dict[str, list[tuple[str, str]]]


class LineageLog:
    """Writes tables as versioned folders and logs each write's lineage under ``log_root``."""

    def __init__(self, spark: SparkSession, log_root: str):
        self.spark = spark
        self.log_root = log_root

    def _record(self, target: str, columns: ColumnMap) -> None:
        sources = sorted({t for srcs in columns.values() for t, _ in srcs})
        cols = [
            {"name": name, "sources": [{"table": t, "column": c} for t, c in srcs]}
            for name, srcs in columns.items()
        ]
        write_id = int(time.time() * 1000) * 1000 + uuid.uuid4().int % 1000
        row = self.spark.createDataFrame(
            [(write_id, target, sources, cols)],
            "write_id bigint, target_table string, source_tables array<string>, "
            "columns array<struct<name:string,sources:array<struct<table:string,column:string>>>>",
        ).select("write_id", F.current_timestamp().alias("written_at"), "target_table",
                 "source_tables", "columns")
        if not versioned.exists(self.spark, self.log_root):
            versioned.write(self.spark.createDataFrame([], WRITE_LOG_SCHEMA), self.log_root)
        versioned.append(row, self.log_root)

    def read(self, root: str) -> DataFrame:
        return versioned.read(self.spark, root)

    def write_log(self) -> DataFrame:
        return versioned.read(self.spark, self.log_root)

    def create_table_as(self, df: DataFrame, root: str, target: str, columns: ColumnMap) -> bool:
        """``CREATE TABLE IF NOT EXISTS target AS <df>``; returns whether it was created."""
        if versioned.exists(self.spark, root):
            return False
        versioned.write(df, root)
        self._record(target, columns)
        return True

    def overwrite(self, df: DataFrame, root: str, target: str, columns: ColumnMap) -> None:
        """``write.mode('overwrite').saveAsTable(target)``: publish a new full version."""
        versioned.write(df, root)
        self._record(target, columns)

    def append(self, df: DataFrame, root: str, target: str, columns: ColumnMap) -> None:
        """``INSERT INTO target``: publish the rows of ``df`` as an append."""
        if not versioned.exists(self.spark, root):
            versioned.write(df.limit(0), root)
        versioned.append(df, root)
        self._record(target, columns)
