"""Active users over any range of days, from small stored daily summaries.

A summary is a theta sketch of the users of one workspace on one day.  Sketches
merge without counting anyone twice, so a month needs about thirty small rows for
each workspace instead of its log.  A sketch with ``2**SUMMARY_SIZE`` entries
counts exactly up to that many users; beyond it the standard error is 1.6%.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custos.functions.time import epoch_ms_to_utc_date
from custos.operators.audit import user_email
from custos.sources import versioned

SUMMARY_SIZE = 12
SPANS = (1, 7, 28)


def daily_summaries(bronze: DataFrame) -> DataFrame:
    """(workspaceId, date, users): one sketch of the distinct emails of each workspace and UTC day."""
    active = bronze.select("workspaceId", epoch_ms_to_utc_date("timestamp").alias("date"), user_email().alias("email"))
    return active.where("email IS NOT NULL").groupBy("workspaceId", "date").agg(F.theta_sketch_agg("email", SUMMARY_SIZE).alias("users"))


def add_records(bronze: DataFrame, root: str) -> None:
    """Bring the summaries under ``root`` up to date with new records, late ones included.

    Only summaries of the days on which the records happened are added; no earlier
    record is read again.  Adding a record twice changes nothing.
    """
    versioned.append(daily_summaries(bronze), root)


def read_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The stored summaries, one for each workspace and day."""
    return _merged(versioned.read(spark, root), "workspaceId", "date")


def _merged(summaries: DataFrame, *keys: str | Column) -> DataFrame:
    return summaries.groupBy(*keys).agg(F.theta_union_agg("users", SUMMARY_SIZE).alias("users"))


def rolling_users(summaries: DataFrame, first: dt.date | None = None, last: dt.date | None = None, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """Distinct users of the last 1, 7 and 28 days for each workspace and day, idle days included.

    Days run from ``first`` to ``last``, by default over all days with a summary.
    Rows with NULL as ``workspaceId`` count all workspaces together.
    """
    columns = ["workspaceId", "date", *[f"users_{n}d" for n in spans]]
    if first is None or last is None:
        known = summaries.agg(F.min("date"), F.max("date")).first()
        first, last = first or known[0], last or known[1]
    if first is None:
        return summaries.sparkSession.createDataFrame([], "workspaceId bigint, date date" + "".join(f", {c} bigint" for c in columns[2:]))
    start = first - dt.timedelta(days=max(spans) - 1)
    needed = summaries.where(F.col("date").between(start, last))
    everyone = _merged(needed, F.lit(None).cast("bigint").alias("workspaceId"), "date")
    places = summaries.where("workspaceId IS NOT NULL").select("workspaceId").distinct()
    calendar = places.unionByName(summaries.sparkSession.createDataFrame([(None,)], "workspaceId bigint")).select(
        "workspaceId", F.explode(F.sequence(F.lit(start), F.lit(last))).alias("date")
    )
    active = needed.where("workspaceId IS NOT NULL").unionByName(everyone)
    same = calendar["workspaceId"].eqNullSafe(active["workspaceId"]) & (calendar["date"] == active["date"])
    days = calendar.join(active, same, "left").select(calendar["workspaceId"], calendar["date"], "users")
    order = Window.partitionBy("workspaceId").orderBy("date")

    def users(n: int) -> Column:
        merged = F.theta_union_agg("users", SUMMARY_SIZE).over(order.rowsBetween(1 - n, Window.currentRow))
        return F.coalesce(F.theta_sketch_estimate(merged), F.lit(0)).cast("bigint").alias(f"users_{n}d")

    return days.select("workspaceId", "date", *[users(n) for n in spans]).where(F.col("date") >= first)
