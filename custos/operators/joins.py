"""Join helpers with a checked broadcast.

A side is broadcast only after its row count has been measured below a bound;
beyond the bound the plan is left to a shuffle join, where adaptive execution
splits skewed partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may hold to be broadcast.  Rows here are narrow (a few short
# strings), so a side within the bound is a few megabytes, small enough to
# ship to every executor.
DEFAULT_BROADCAST_ROWS = 100_000


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows (counts at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when its measured size is within ``max_rows``, else ``df`` unchanged."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def multiplied(rows: DataFrame, others: DataFrame, key: str, broadcast_rows: int = DEFAULT_BROADCAST_ROWS, rows_per_task: int = 2_000_000) -> DataFrame:
    """Inner join on ``key`` for a result far larger than both sides, which is never shuffled.

    The number of rows that each key will have is known before the join and decides
    into how many parts ``rows`` are dealt. ``others`` is broadcast when small, else
    repeated for each part of its key. Both are read more than once.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("_n")).join(others.groupBy(key).agg(F.count("*").alias("_r")), key)
    total = sizes.agg(F.sum(F.col("_n").cast("double") * F.col("_r"))).first()[0] or 0
    tasks = max(int(total // rows_per_task) + 1, rows.sparkSession.sparkContext.defaultParallelism)
    if is_small(others, broadcast_rows):
        return rows.repartition(tasks).join(F.broadcast(others), key)
    parts = sizes.select(key, F.ceil(F.col("_n") * F.col("_r") / rows_per_task).alias("_parts"))
    dealt = rows.join(parts, key).withColumn("_part", F.pmod(F.xxhash64(*rows.columns), "_parts")).drop("_parts")
    repeated = others.join(parts, key).withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))).drop("_parts")
    by = [key, "_part"]
    return dealt.repartition(tasks, *by).join(repeated.repartition(tasks, *by), by).drop("_part")
