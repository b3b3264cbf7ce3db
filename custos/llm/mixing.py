"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custos.llm.positions import numbered
from custos.session import materialize

#: What separates words.
BLANKS = r"\x20\x09-\x0D"


def targets(sources: DataFrame, most: float = 3.0) -> DataFrame:
    """``sources`` (source_size, weight) with the words that the mix takes of each, in ``target``.

    All sizes together are shared out by weight. A source gives ``most`` times
    its size at the most; what it can't give is shared among the others by
    weight. The sources that reach their limit are those with the least limit
    for each unit of weight: in that order, each one is at its limit if an even
    share of what those before it leave would exceed it.
    """
    order = Window.orderBy("_room", "_source", "_none")
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    limit = F.lit(float(most)) * F.col("source_size")
    shared = sources.withColumn("_room", limit / F.col("weight")).withColumn("_share", (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(rest))
    # From the first source that isn't at its limit on, all have the same share of their weight.
    level = F.min(F.when(F.col("_share") <= F.col("_room"), F.struct("_room", "_share"))).over(Window.partitionBy())["_share"]
    return shared.withColumn("target", F.least(limit, F.coalesce(level * F.col("weight"), limit))).drop("_room", "_share")


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 7) -> DataFrame:
    """(key, size, source_size, target, copies): how often the mix takes each document.

    The size of a document is its number of words. Sources, in the order of
    their code points with null last, have the weights in turn. Documents of a
    source lie in a row, those of like size together; each takes up as much of
    the row as copies are expected of it. The row is shifted by one random
    offset, and each whole number that a document crosses is a copy. So a
    source's taken words are near its target, and no document is taken more
    than ``most`` times. Null and empty texts have size 0 and add nothing. The same
    rows and ``seed`` always give the same mix; repeated rows each count.
    """
    sized = docs.select(
        F.col(key).alias("_key"),
        F.coalesce(source, F.lit("")).alias("_source"),
        F.col(source).isNull().alias("_none"),
        F.coalesce(F.regexp_count(text, F.lit(f"[^{BLANKS}]+")), F.lit(0)).cast("long").alias("size"),
    )
    sized = materialize(sized, "sizes")
    sources = sized.groupBy("_source", "_none").agg(F.sum("size").alias("source_size"))
    turn = F.pmod(F.row_number().over(Window.orderBy("_none", "_source")) - 1, F.lit(len(weights))) + 1
    planned = targets(sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn.cast("int"))), most)
    like = F.floor(8 * F.log2(F.col("size") + 1))
    placed = numbered(sized, ["_source", "_none"], ["size", "_key"], "_key", "_at", like)
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # In steps of 1/1024, adding it to a whole number stays exact.
    offset = F.pmod(F.xxhash64("_source", "_none", F.lit(seed)), F.lit(1024)) / 1024
    crossed = F.floor((F.col("_at") + 1) * copies + offset) - F.floor(F.col("_at") * copies + offset)
    return placed.join(planned, ["_source", "_none"]).select(F.col("_key").alias(key), "size", "source_size", "target", crossed.cast("int").alias("copies"))
