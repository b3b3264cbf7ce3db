"""Ingesting raw JSON log lines whose fields appear and change type, losing no value.

The user declares which fields the table may have and their types, and which it starts
with. A run writes the fields that the table has as Parquet columns. A line with anything
beyond those, such as a field seen for the first time or a value of another type, is
kept as text beside its columns; after the run, declared fields found in such lines
widen the table. Readers shape those lines by the table's present columns, so a
field has its values from the first line on, whichever run brought it, and no file is
read again or rewritten. What fits no column is in ``rescued``, by its path.

Unreadable lines go to the quarantine: another partition of the same files, so that
one commit of the stream covers both.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType

from custos.streaming import schema_store

_TEXTS = MapType(StringType(), StringType())


@dataclass
class RawLog:
    """A table of log lines: where it lies and which fields it may have.

    Fields are of type string, bigint, map<string,string>, or structs of these. A
    table starts with the fields of ``first``, by default all those ``declared``.
    """

    target: str
    checkpoint: str
    schema_location: str
    declared: StructType
    first: StructType | None = None


class _Number(str):
    """A number with a fraction or an exponent, as it was written."""


def _object(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    found = dict(pairs)
    if len(found) < len(pairs):
        raise ValueError("a name is repeated")
    return found


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


_DECODER = json.JSONDecoder(object_pairs_hook=_object, parse_float=_Number, parse_constant=_refuse)


def _record(line: str | None) -> dict[str, Any] | None:
    """The JSON object that a line is; None for anything else."""
    try:
        found = None if line is None else _DECODER.decode(line)
    except (ValueError, RecursionError):
        return None
    return found if isinstance(found, dict) else None


def _compact(value: Any) -> str:
    if isinstance(value, dict):
        return "{" + ",".join(f"{_compact(name)}:{_compact(own)}" for name, own in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_compact, value)) + "]"
    return value if isinstance(value, _Number) else json.dumps(value, ensure_ascii=False)


def _text(value: Any) -> str | None:
    """Strings as they are, anything else as compact JSON; halves of characters that UTF-8 can't hold become ``?``."""
    if value is None:
        return None
    return (value if isinstance(value, str) else _compact(value)).encode("utf-8", "replace").decode()


def _shaped(record: dict[str, Any], schema: StructType, left: list[tuple[str, str]], path: str = "") -> dict[str, Any]:
    """The record's fields; what has no place goes to ``left`` with its path."""
    # Of several spellings of a name, the field's own counts.
    spelled: dict[str, str] = {}
    names = set(schema.names)
    for name in record:
        if name in names or name.lower() not in spelled:
            spelled[name.lower()] = name
    found, taken = {}, set()
    for field in schema.fields:
        name, kind = spelled.get(field.name.lower()), field.dataType
        taken.add(name)
        value = record.get(name)
        if value is None:
            continue
        if isinstance(kind, StringType):
            found[field.name] = _text(value)
        elif isinstance(kind, LongType) and type(value) is int and -(1 << 63) <= value < 1 << 63:
            found[field.name] = value
        elif isinstance(kind, StructType) and isinstance(value, dict):
            found[field.name] = _shaped(value, kind, left, f"{path}{field.name}.")
        elif isinstance(kind, MapType) and isinstance(value, dict):
            found[field.name] = [(_text(own), _text(inner)) for own, inner in value.items()]
        else:
            left.append((path + field.name, _text(value)))
    for name, value in record.items():
        if name not in taken and value is not None:
            left.append((path + _text(f"`{name}`" if "." in name else name), _text(value)))
    return found


def shape(line: Column, schema: StructType) -> Column:
    """A line as a struct of ``value``, its fields, and ``left``, a map of what fits none; null if it isn't exactly one JSON object.

    Names match in any letter case. Fields that are absent or null are NULL. A bigint takes JSON
    integers only; a string or a value of a map takes strings as they are and anything else as
    compact JSON text. An object that repeats a name is not read.
    """
    result = StructType([StructField("value", schema), StructField("left", _TEXTS)])
    arrow = to_arrow_type(result)

    @F.arrow_udf(result)
    def shaped(lines: pa.Array) -> pa.Array:
        rows = []
        for record in map(_record, lines.to_pylist()):
            left: list[tuple[str, str]] = []
            rows.append(None if record is None else {"value": _shaped(record, schema, left), "left": left})
        return pa.array(rows, arrow)

    return shaped(line)


def _paths(schema: StructType, path: str = "") -> set[str]:
    """The dotted path of every field, in lower case."""
    found = set()
    for field in schema.fields:
        found.add(own := f"{path}{field.name}".lower())
        if isinstance(field.dataType, StructType):
            found |= _paths(field.dataType, f"{own}.")
    return found


def _only(schema: StructType, paths: set[str], path: str = "") -> StructType:
    """The fields that the paths name, with those around and within them."""
    found = []
    for field in schema.fields:
        own = f"{path}{field.name}".lower()
        if own in paths:
            found.append(field)
        elif isinstance(field.dataType, StructType) and (inner := _only(field.dataType, paths, f"{own}.")).fields:
            found.append(StructField(field.name, inner))
    return StructType(found)


def fields(spark: SparkSession, log: RawLog) -> StructType:
    """The declared fields that the table has by now."""
    return schema_store.load(spark, log.schema_location) or log.first or log.declared


def _written(keys: StructType, known: StructType) -> StructType:
    return StructType([*keys.fields, StructField("record", known), *StructType.fromDDL("text string, beyond array<string>, width int, readable boolean").fields])


def ingest(lines: DataFrame, log: RawLog, line: str = "line") -> StructType:
    """Add the lines that a stream has now to the table, then stop; return the fields that the table has now.

    ``lines`` is a streaming DataFrame; its other columns are kept as they are and
    must not be named like those of the log. The checkpoint remembers what was read:
    a run that was stopped goes on where it was, and one without new files adds nothing.
    """
    spark = lines.sparkSession
    known = fields(spark, log)
    keys = StructType([f for f in lines.schema.fields if f.name != line])
    width = len(_paths(known))
    shaped = lines.withColumn("shaped", shape(F.col(line), known))
    beyond = F.map_keys("shaped.left")
    rows = shaped.select(
        *keys.names,
        F.col("shaped.value").alias("record"),
        F.when(F.col("shaped").isNull() | (F.size(beyond) > 0), F.col(line)).alias("text"),
        beyond.alias("beyond"),
        F.lit(width).alias("width"),
        F.col("shaped").isNotNull().alias("readable"),
    )
    stream = rows.writeStream.format("parquet").option("path", log.target).option("checkpointLocation", log.checkpoint)
    stream.partitionBy("readable").trigger(availableNow=True).start().awaitTermination()
    # Only declared fields that the table lacks are asked for, in lines written since it was widened.
    lacking = sorted(_paths(log.declared) - _paths(known))
    seen = spark.read.schema(_written(keys, known)).parquet(log.target).where(F.col("readable") & (F.col("width") == width) & F.col("text").isNotNull())
    new = seen.select(F.explode("beyond").alias("path")).select(F.lower("path").alias("path")).where(F.col("path").isin(lacking)).distinct().collect() if lacking else []
    if new:
        known = schema_store.merge(known, _only(log.declared, {row["path"] for row in new}))
        schema_store.save(spark, log.schema_location, known)
    return known


def read(spark: SparkSession, log: RawLog, keys: str) -> DataFrame:
    """The table: the columns of ``keys`` (as DDL), the fields it has by now, and ``rescued``.

    ``rescued`` maps the paths of values that fit no field to their text; it is NULL for most lines.
    """
    known, of_file = fields(spark, log), StructType.fromDDL(keys)
    rows = spark.read.schema(_written(of_file, known)).parquet(log.target).where("readable")
    # Lines with anything beyond the columns of their day are shaped by those of today.
    rows = rows.withColumn("again", shape(F.col("text"), known))
    value = {f.name: F.when(F.col("text").isNull(), F.col("record")[f.name]).otherwise(F.col("again.value")[f.name]) for f in known.fields}
    rescued = F.when(F.size("again.left") > 0, F.col("again.left"))
    return rows.select(*of_file.names, *(column.alias(name) for name, column in value.items()), rescued.alias("rescued"))


def quarantine(spark: SparkSession, log: RawLog, keys: str) -> DataFrame:
    """The lines that aren't exactly one JSON object, with the columns of ``keys``."""
    of_file = StructType.fromDDL(keys)
    rows = spark.read.schema(_written(of_file, fields(spark, log))).parquet(log.target)
    return rows.where("NOT readable").select(*of_file.names, F.col("text").alias("line"))
