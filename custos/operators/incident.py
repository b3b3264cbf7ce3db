"""Tracing a misused account through time: which tables may hold what it changed.

A table's content changes with each write, so what spreads is not a table but one
version of it, known by the table and its time. A write reads the versions that its
sources had just before; a search forward from the account's own changes over these
links finds every version that may stem from them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custos.functions.text import norm_lower
from custos.session import materialize

_VERSION = ["table_name", "at"]


def changes_by(events: DataFrame, user: str, start: str) -> DataFrame:
    """(table_name, at): when a user got leave to write to a table, from ``start`` on, in the audit log."""
    params = F.col("requestParams")
    return events.where(
        (norm_lower("userIdentity.email") == user.strip().lower())
        & (F.col("serviceName") == "dataCatalog")
        & (F.col("actionName") == "generateTemporaryTableCredential")
        & (F.col("response.statusCode") == 200)
        & (params["operation"] == "READ_WRITE")
        & params["table_full_name"].isNotNull()
        & (F.timestamp_millis("timestamp") >= F.to_timestamp(F.lit(start)))
    ).select(norm_lower(params["table_full_name"]).alias("table_name"), F.timestamp_millis("timestamp").alias("at"))


def _versions(changes: DataFrame, writes: DataFrame) -> DataFrame:
    """(table_name, at, changed, sources): one row for each time that a table's content changed.

    Of several at the same time on one table, a change by the account counts, else the write with the largest id.
    """
    own = changes.select(*_VERSION, F.lit(True).alias("changed"), F.lit(None).cast("bigint").alias("write_id"), F.lit(None).cast("array<string>").alias("sources"))
    other = writes.select(norm_lower("target_table").alias("table_name"), F.col("written_at").alias("at"), F.lit(False).alias("changed"), "write_id", F.col("source_tables").alias("sources"))
    rows = own.unionByName(other).where("table_name IS NOT NULL AND at IS NOT NULL")
    last = F.max_by(F.struct("changed", "sources"), F.struct("changed", "write_id"))
    return rows.groupBy(*_VERSION).agg(last.alias("last")).select(*_VERSION, "last.*")


def _links(versions: DataFrame) -> DataFrame:
    """(table_name, at, target, written): the version of each source that a write read.

    A table's versions and reads are looked at day by day, so that one with very many
    of them is dealt to many tasks; the last version of earlier days is added after.
    """
    reads = versions.where("NOT changed").select(F.explode(F.transform("sources", norm_lower)).alias("table_name"), F.col("at").alias("time"), F.col("table_name").alias("target"))
    timeline = versions.select("table_name", F.col("at").alias("time"), F.lit(None).cast("string").alias("target"), "at").unionByName(
        reads.distinct().withColumn("at", F.lit(None).cast("timestamp"))
    ).withColumn("day", F.to_date("time"))
    # At equal times the reads come first: they see what was there before.
    day = Window.partitionBy("table_name", "day").orderBy("time", F.col("at").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("table_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = timeline.groupBy("table_name", "day").agg(F.max("at").alias("last")).select("table_name", "day", F.max("last").over(earlier).alias("before"))
    read = timeline.withColumn("seen", F.max("at").over(day)).where("target IS NOT NULL").join(days, ["table_name", "day"])
    return read.select("table_name", F.coalesce("seen", "before").alias("at"), "target", F.col("time").alias("written")).where("at IS NOT NULL")


def suspect_versions(versions: DataFrame) -> DataFrame:
    """(table_name, at) of the changed versions and all that were written from them, in steps.

    Each round follows the links of the versions found last, so a cycle of tables ends by itself.
    """
    links = materialize(_links(versions), "links")
    found = [materialize(versions.where("changed").select(*_VERSION), "suspect")]
    while not found[-1].isEmpty():
        reached = links.join(found[-1], _VERSION, "left_semi").select(F.col("target").alias("table_name"), F.col("written").alias("at")).distinct()
        found.append(materialize(reached.join(reduce(DataFrame.unionByName, found), _VERSION, "left_anti"), "suspect"))
    return reduce(DataFrame.unionByName, found)


def incident_spread(changes: DataFrame, writes: DataFrame) -> DataFrame:
    """(table_name, suspect_since) of the tables whose present content may stem from ``changes`` (table_name, at).

    A write replaces a table's content: it is suspect from then on if any source was just
    before, else clean. ``suspect_since`` is when the table last turned from clean to suspect.
    """
    versions = materialize(_versions(changes, writes), "versions")
    suspect = suspect_versions(versions).withColumn("suspect", F.lit(True))
    marked = versions.select(*_VERSION).join(suspect, _VERSION, "left")
    clean = marked.groupBy("table_name").agg(F.max(F.when(F.col("suspect").isNull(), F.col("at"))).alias("clean"))
    since = marked.where("suspect").join(clean, "table_name").where("clean IS NULL OR at > clean")
    return since.groupBy("table_name").agg(F.min("at").alias("suspect_since"))
