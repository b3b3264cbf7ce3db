"""Shards of equal bytes whose documents are alike: a k-d tree over the documents' metadata."""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from custos.llm.positions import numbered
from custos.operators.joins import checked_broadcast
from custos.session import materialize

#: Bits of a document's place along a dimension, and of the hash that orders documents in the same place.
PLACE, TIE = 10, 22
#: A border is found in steps of this many bits.
STEP = 16


def _scaled(number: Column) -> Column:
    """Numbers by their magnitude, so that a few very large ones leave room for all others; NaN counts as null."""
    number = number.cast("double")
    return F.when(~F.isnan(number), F.signum(number) * F.least(F.log2(F.abs(number) + 1), F.lit(1025.0)))


def _places(docs: DataFrame, dimensions: list[str]) -> list[Column]:
    """Each document's place along each dimension as one integer; null lies below all others."""
    numbers = [d for d in dimensions if isinstance(docs.schema[d].dataType, NumericType)]
    ends = docs.agg(*[f(_scaled(F.col(d))).alias(f"{f.__name__}_{i}") for i, d in enumerate(numbers) for f in (F.min, F.max)]).first() if numbers else {}
    places = []
    for d in dimensions:
        if d in numbers:
            least, most = (ends[f"{f}_{numbers.index(d)}"] or 0.0 for f in ("min", "max"))
            share = (_scaled(F.col(d)) - least) / ((most - least) or 1.0)
        else:
            share = F.crc32(F.col(d).cast("string").cast("binary")) / float(1 << 32)
        places.append(F.coalesce(1 + F.floor(share * ((1 << PLACE) - 2)), F.lit(0)).cast("long"))
    return places


def _together(rows: DataFrame, most: float) -> DataFrame:
    """``rows`` with ``places``, the same for all documents of equal ``text`` if these have ``most`` bytes at the most."""
    count = len(rows.schema["own"].dataType.fields)
    least = F.struct(*(F.min(f"own.p{i}").alias(f"p{i}") for i in range(count)))
    groups = rows.groupBy("text").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"), least.alias("shared")).where((F.col("n") > 1) & (F.col("bytes") <= most))
    joined = rows.join(checked_broadcast(materialize(groups.select("text", "shared"), "equal-texts")), "text", "left")
    tie = F.shiftrightunsigned(F.when(F.col("shared").isNull(), F.xxhash64("_key", "text")).otherwise(F.col("text")), 64 - TIE)
    place = F.coalesce("shared", "own")
    return joined.select("_key", "size", "text_crc32", F.array(*(F.shiftleft(place[f"p{i}"], TIE) + tie for i in range(count))).alias("places"), F.lit(0).alias("node"))


def _borders(rows: DataFrame, widest: DataFrame) -> DataFrame:
    """(node, dimension, border): where half of each node's bytes lie below the border, to one document."""
    near = widest.select("node", "dimension", F.col("least").alias("start"), (F.col("total") / 2).alias("left"))
    for bits in range(PLACE + TIE - STEP, -1, -STEP):
        at = F.shiftright(F.element_at("places", F.col("dimension")) - F.col("start"), bits)
        inside = rows.join(F.broadcast(near), "node").withColumn("bucket", at).where(F.col("bucket").between(0, (1 << STEP) - 1))
        heights = inside.groupBy("node", "dimension", "start", "left", "bucket").agg(F.sum("size").alias("height"))
        below = F.sum("height").over(Window.partitionBy("node").orderBy("bucket")) - F.col("height")
        half = heights.withColumn("below", below).where("below <= left").groupBy("node", "dimension").agg(F.max_by(F.struct("start", "left", "bucket", "below", "height"), "bucket").alias("b"))
        near = half.select("node", "dimension", (F.col("b.start") + F.shiftleft(F.col("b.bucket"), bits)).alias("start"), (F.col("b.left") - F.col("b.below")).alias("left"), F.col("b.height").alias("height"))
        # One row for each node: written out, so that the next step doesn't repeat this one.
        near = materialize(near, "borders")
    return near.select("node", "dimension", (F.col("start") + (2 * F.col("left") > F.col("height")).cast("long")).alias("border"))


def shards(docs: DataFrame, dimensions: list[str], target_bytes: int | None = None, count: int = 16, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, size, text_crc32, shard, slot) for each row of ``docs``.

    ``size`` is the text's bytes plus one. All documents are one node at first.
    Each node is split along the dimension in which it is widest, at the point
    where half of its bytes are on either side, until its leaves, the shards,
    have ``target_bytes`` (by default: until there are ``count`` of them). The
    number of shards is a power of two. Equal texts share a shard unless they are
    larger than one together. Shards differ by a few such groups' sizes; a document
    larger than a shard has one for itself, more or less.

    Dimensions are columns of ``docs``, numbers by magnitude and others by hash;
    equal texts lie where the least of them does. Documents in the same place, such
    as all of one large source, are split by a hash. Null texts have size 1 and
    are equal. ``slot`` numbers a shard's documents from 0. Repeated rows are placed
    like different ones with equal keys.
    """
    whole = F.coalesce(text, F.lit("")).cast("binary")
    own = F.struct(*(place.alias(f"p{i}") for i, place in enumerate(_places(docs, dimensions))))
    rows = materialize(docs.select(F.col(key).alias("_key"), (F.octet_length(whole) + 1).cast("long").alias("size"), F.crc32(whole).alias("text_crc32"), F.xxhash64(whole).alias("text"), own.alias("own")), "documents")
    total = rows.agg(F.sum("size")).first()[0] or 0
    levels = max(0, ceil(log2(max(1, total / target_bytes) if target_bytes else count)))
    rows = materialize(_together(rows, total / 2**levels), "places")
    for _ in range(levels if total else 0):
        ends = [F.struct((F.max(p) - F.min(p)).alias("width"), F.lit(-i).alias("dimension"), F.min(p).alias("least")) for i in range(1, len(dimensions) + 1) for p in [F.element_at("places", i)]]
        widest = rows.groupBy("node").agg(F.array_max(F.array(*ends)).alias("w"), F.sum("size").alias("total"))
        widest = materialize(widest.select("node", (-F.col("w.dimension")).alias("dimension"), "w.least", "total"), "nodes")
        split = rows.join(F.broadcast(_borders(rows, widest)), "node")
        above = (F.element_at("places", F.col("dimension")) >= F.col("border")).cast("int")
        rows = split.withColumn("node", 2 * F.col("node") + above).drop("dimension", "border")
    placed = numbered(rows.select("_key", "size", "text_crc32", F.col("node").alias("shard")), ["shard"], ["_key"], "_key", "slot")
    return placed.select(F.col("_key").alias(key), "size", "text_crc32", "shard", "slot")
