"""Numbering rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts into which the rows of a group are dealt. At ten billion rows in one
#: group, a part has forty million at most, without their texts.
PARTS = 256


def numbered(rows: DataFrame, group: list[str], order: list[str], key: str, to: str, coarse: Column | None = None, parts: int = PARTS) -> DataFrame:
    """``rows`` with their position (from 0, without gaps) within their group in the new column ``to``.

    No task ever holds a whole group: rows are numbered within parts, chosen by
    the hashed ``key``, and the sizes of the parts before are added. With
    ``coarse``, a column of few different integers, rows are ordered by that
    first, then by part, then by ``order``. The columns of ``group`` must not
    have nulls. ``rows`` is read twice, so it should be cheap to read.
    """
    dealt = rows.withColumns({"_coarse": coarse if coarse is not None else F.lit(0), "_part": F.pmod(F.xxhash64(key), F.lit(parts))})
    place = [*group, "_coarse", "_part"]
    before = Window.partitionBy(*group).orderBy("_coarse", "_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(*place).count().withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    within = dealt.withColumn("_within", F.row_number().over(Window.partitionBy(*place).orderBy(*order)))
    return within.join(starts, place).withColumn(to, F.col("_before") + F.col("_within") - 1).drop("_coarse", "_part", "_within", "_before")
