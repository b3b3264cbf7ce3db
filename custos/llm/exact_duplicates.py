"""Exact duplicates, found without bringing a large group of copies into one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from custos.session import materialize


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", salts: int = 16, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """(key, keep_id, group_size, kept, digest) for each row of ``docs``.

    Rows with the same text, null counting as empty, are copies; the one with
    the largest key stays. Copies are combined in each task, then in ``salts``
    groups for each digest, then for each digest as a whole. At every step the
    whole text is part of what is grouped by, so different texts stay apart
    even if they share a digest. Repeated rows (the same key and text) have the
    same result, so all of the largest key are ``kept``.
    """
    whole = F.coalesce(text, F.lit(""))
    rows = docs.select(F.col(key).alias("_key"), whole.alias("_text"), digest(whole).alias("digest"))
    salted = rows.groupBy("digest", "_text", F.pmod(F.xxhash64("_key"), F.lit(salts)).alias("_salt")).agg(F.max("_key").alias("_largest"), F.count("*").alias("_n"))
    groups = salted.groupBy("digest", "_text").agg(F.max("_largest").alias("keep_id"), F.sum("_n").alias("group_size"))
    found = materialize(groups.drop("_text"), "groups")
    # The digest tells a row's group, unless several texts share one: then the text has to.
    shared = not found.groupBy("digest").count().where("count > 1").isEmpty()
    result = rows.join(groups, ["digest", "_text"]) if shared else rows.join(found, "digest")
    return result.select(F.col("_key").alias(key), "keep_id", "group_size", F.col("_key").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def distinct_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", salts: int = 16) -> DataFrame:
    """One row of ``docs`` for each text, with all columns: the one that has the largest key.

    Null counts as an empty text and as the smallest key. Rows with the same key
    are compared by their other columns, so exactly one stays, however often a
    row is repeated. Other columns may have any name and any type, maps included,
    but for maps within other types. Copies are combined in each task, then in
    ``salts`` groups of tasks, then as a whole; no row is joined to another.
    """
    whole = F.coalesce(text, F.lit(""))
    others = [c for c in docs.columns if c not in (key, text)]
    maps = {c for c in others if isinstance(docs.schema[c].dataType, MapType)}
    # Maps can't be compared, but their sorted entries can.
    values = [(F.array_sort(F.map_entries(c)) if c in maps else F.col(c)).alias(f"c{i}") for i, c in enumerate(others)]
    row = F.struct(F.col(key).alias("key"), F.col(text).isNotNull().alias("given"), *values)
    rows = docs.select(sha256(whole).alias("digest"), whole.alias("text"), F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"), row.alias("row"))
    salted = rows.groupBy("digest", "text", "salt").agg(F.max("row").alias("row"))
    largest = salted.groupBy("digest", "text").agg(F.max("row").alias("row"))
    back = {key: F.col("row.key"), text: F.when(F.col("row.given"), F.col("text"))}
    back |= {c: F.map_from_entries(f"row.c{i}") if c in maps else F.col(f"row.c{i}") for i, c in enumerate(others)}
    return largest.select(*(back[c].alias(c) for c in docs.columns))
