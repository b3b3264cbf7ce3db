"""Persisted, additive schemas.

The schema of an incrementally ingested source is inferred once, stored next
to the stream's checkpoint as JSON text, and only ever widened: new top-level
columns are appended, nested struct fields are merged, and a type already
stored is kept.  Each change appends a new entry (nothing is overwritten), and
the log is written through Spark so it lives on whatever shared file system
the cluster uses.
"""

from __future__ import annotations

import json
import time

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

# One JSON line per stored version: a sequence number and the schema as JSON text.
_LOG_SCHEMA = "seq bigint, schema string"


def load(spark: SparkSession, location: str) -> StructType | None:
    """The latest stored schema at ``location``, or None when nothing is stored yet."""
    try:
        rows = spark.read.schema(_LOG_SCHEMA).json(location).orderBy(F.col("seq").desc()).limit(1).collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    if not rows:
        return None
    return StructType.fromJson(json.loads(rows[0]["schema"]))


def save(spark: SparkSession, location: str, schema: StructType) -> None:
    """Store ``schema`` as the newest entry of the log at ``location`` (earlier entries stay)."""
    seq = time.time_ns()
    spark.createDataFrame([(seq, schema.json())], _LOG_SCHEMA).coalesce(1).write.mode("append").json(location)


def merge(stored: StructType | None, incoming: StructType) -> StructType:
    """Additive union: stored fields first (their types win), then new ones in arrival order."""
    if stored is None:
        return incoming
    fields = list(stored.fields)
    index = {f.name.lower(): i for i, f in enumerate(fields)}
    for f in incoming.fields:
        i = index.get(f.name.lower())
        if i is None:
            fields.append(StructField(f.name, _merged(None, f.dataType), True))
            index[f.name.lower()] = len(fields) - 1
        else:
            fields[i] = StructField(fields[i].name, _merged(fields[i].dataType, f.dataType), True)
    return StructType(fields)


def _merged(stored: DataType | None, incoming: DataType) -> DataType:
    """The stored type with the fields that structs, also those in arrays, have beyond it."""
    if isinstance(incoming, StructType) and (stored is None or isinstance(stored, StructType)):
        # Merging into nothing joins names that differ only in letter case.
        return merge(stored or StructType([]), incoming)
    if isinstance(incoming, ArrayType) and (stored is None or isinstance(stored, ArrayType)):
        return ArrayType(_merged(stored and stored.elementType, incoming.elementType))
    return incoming if stored is None else stored


def apply_hints(schema: StructType, hints: dict[str, DataType]) -> StructType:
    """Force the hinted top-level columns to their given types (adding absent ones)."""
    fields = [
        StructField(f.name, hints[f.name], True) if f.name in hints else f for f in schema.fields
    ]
    names = {f.name for f in fields}
    fields += [StructField(n, t, True) for n, t in hints.items() if n not in names]
    return StructType(fields)
