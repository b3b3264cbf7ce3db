"""Tables whose rewrites are published atomically.

A versioned table is a folder of complete versions plus a version log::

    <root>/v=<n>-<id>/... a complete copy of the table (a rewrite) or the
                          rows added by one append
    <root>/_log/          Parquet rows (version, path, kind, written_at)

A rewrite writes a new version folder in full, then appends one row to the
log; an append writes only the new rows.  The table is the latest full
version plus every later append.  Readers resolve the largest logged version, so they never see a
partially written table, and a failed or retried rewrite leaves at most an
unlogged folder behind.  A single writer per table is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "version bigint, path string, kind string, tag string, written_at timestamp"


def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/_log"


def versions(spark: SparkSession, root: str) -> DataFrame:
    """The version log of ``root`` (empty when the table does not exist yet)."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(_log_path(root))
    except Exception as exc:  # the log folder does not exist yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], LOG_SCHEMA)
        raise


def _entries(spark: SparkSession, root: str) -> list:
    """All log rows of ``root``, oldest first (one small read; a log holds one row per rewrite or append)."""
    return versions(spark, root).orderBy("version").collect()


def current_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """(version, path) of the latest logged version, or None."""
    rows = _entries(spark, root)
    return (rows[-1]["version"], rows[-1]["path"]) if rows else None


def current_paths(spark: SparkSession, root: str) -> list[str]:
    """Folders that make up the table: the latest full version and later appends.

    A table that was only ever appended to consists of all its appends.
    """
    rows = _entries(spark, root)
    fulls = [i for i, r in enumerate(rows) if r["kind"] == "full"]
    first = fulls[-1] if fulls else 0
    return [r["path"] for r in rows[first:]]


def exists(spark: SparkSession, root: str) -> bool:
    return current_version(spark, root) is not None


def read(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """The published table."""
    paths = current_paths(spark, root)
    if not paths:
        raise FileNotFoundError(f"no published version under {root}")
    if schema is None:
        schema = spark.read.parquet(paths[0]).schema
    return spark.read.schema(schema).parquet(*paths)


def new_folder(spark: SparkSession, root: str) -> str:
    """A fresh folder for the next version of ``root``.

    Every attempt has its own: a failed one leaves an unlogged folder behind
    instead of being overwritten by the retry.
    """
    cur = current_version(spark, root)
    return f"{root.rstrip('/')}/v={0 if cur is None else cur[0] + 1}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, root: str, path: str, kind: str = "full", tag: str | None = None) -> str:
    """Make the written folder ``path`` the next version of ``root`` (or an append to it); return it."""
    cur = current_version(spark, root)
    version = 0 if cur is None else cur[0] + 1
    entry = spark.createDataFrame(
        [(version, path, kind, tag)], "version bigint, path string, kind string, tag string"
    ).withColumn("written_at", F.current_timestamp())
    entry.coalesce(1).write.mode("append").parquet(_log_path(root))
    return path


def _publish(df: DataFrame, root: str, kind: str, partition_by, max_records_per_file,
             tag: str | None = None) -> str:
    path = new_folder(df.sparkSession, root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)
    return publish(df.sparkSession, root, path, kind, tag)


def write(
    df: DataFrame,
    root: str,
    partition_by: list[str] | None = None,
    max_records_per_file: int | None = None,
) -> str:
    """Write ``df`` as the next full version of ``root`` and publish it; return its folder.

    The input may read the current version: the new version goes to its own
    folder, so nothing is overwritten while it is being read.
    """
    return _publish(df, root, "full", partition_by, max_records_per_file)


def append(df: DataFrame, root: str, partition_by: list[str] | None = None,
           tag: str | None = None) -> str:
    """Add the rows of ``df`` to ``root`` (``INSERT INTO``) without rewriting existing rows.

    ``tag`` is stored in the log entry, so other tables can refer to this
    append once it is published.
    """
    return _publish(df, root, "append", partition_by, None, tag)


def create_if_absent(spark: SparkSession, root: str, schema) -> None:
    """``CREATE TABLE IF NOT EXISTS``: publish an empty version with ``schema`` if none exists."""
    if not exists(spark, root):
        write(spark.createDataFrame([], schema), root)
