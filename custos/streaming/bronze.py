"""Incremental JSON ingestion into a partitioned bronze table, with schema evolution.

How one run works (:func:`ingest`):

1. The stored schema (see :mod:`custos.streaming.schema_store`) is loaded; on
   the first run it is inferred from the files present, with the hinted
   columns forced (``requestParams`` as ``map<string,string>``).
2. New files are read as a stream of JSON lines.  Each line is parsed with
   ``from_json`` against the stored schema, and its keys, those of nested
   objects too, are checked against the known columns in the same pass.  A line with an
   unknown key fails the micro-batch with ``raise_error`` before anything is
   committed.
3. The stream appends to a Parquet folder partitioned by ``workspaceId``
   through Spark's file sink, whose commit log makes each micro-batch
   exactly-once: readers see only committed batches, and a failed batch is
   replayed from the same files after a restart.
4. ``trigger(availableNow=True)`` drains whatever files exist and stops; the
   checkpoint keeps progress, so the next run picks up only new files and an
   idle rerun adds nothing.

:func:`ingest_with_restart` wraps runs in a bounded loop: on an unknown-column
failure it infers the types of the new columns from the delivered files,
widens the stored schema (which is also the table's read schema) and
restarts; any other error is re-raised.

Readers use :func:`read_bronze`, which reads the committed files with the
stored schema, so files written before a column existed read it as NULL.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructField, StructType

from custos.streaming import schema_store

# Marker in the error raised for an unknown column; the restart loop looks for it.
NEW_COLUMN_MARKER = "CUSTOS_NEW_COLUMNS"
# Column of the bronze table holding lines that did not parse as JSON objects.
CORRUPT_COLUMN = "_corrupt_record"
DEFAULT_HINTS: dict[str, DataType] = {"requestParams": MapType(StringType(), StringType(), True)}


@dataclass
class BronzeLayout:
    """Where one bronze pipeline keeps its data and bookkeeping."""

    source: str
    target: str
    checkpoint: str
    schema_location: str
    partition_by: list[str] = field(default_factory=lambda: ["workspaceId"])
    hints: dict[str, DataType] = field(default_factory=lambda: dict(DEFAULT_HINTS))
    max_files_per_trigger: int | None = None
    sampling_ratio: float = 1.0

    @property
    def source_schema_location(self) -> str:
        return f"{self.schema_location.rstrip('/')}/source"

    @property
    def table_schema_location(self) -> str:
        return f"{self.schema_location.rstrip('/')}/table"

    @property
    def runs_location(self) -> str:
        return f"{self.schema_location.rstrip('/')}/runs"


#: When a run that went through was started, in UTC.
_RUN = "started string"


class NewColumnsError(RuntimeError):
    """An input line carries keys that the stored schema lacks."""

    def __init__(self, columns: list[str], path: str | None):
        super().__init__(f"new columns {columns} in {path}")
        self.columns = columns
        self.path = path


def infer(spark: SparkSession, paths: list[str] | str, layout: BronzeLayout, since: str | None = None) -> StructType:
    """Infer the schema of JSON files, those of a folder changed after ``since``, and apply the layout's hints."""
    # Names that differ only in letter case would be an error in the caller's session.
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    reader = session.read.option("samplingRatio", layout.sampling_ratio)
    if isinstance(paths, str):
        reader = reader.option("recursiveFileLookup", "true")
        if since:
            reader = reader.option("modifiedAfter", since).option("timeZone", "UTC")
        inferred = reader.json(paths).schema
    else:
        inferred = reader.json(paths).schema
    inferred = StructType([f for f in inferred.fields if f.name != "_corrupt_record"])
    return schema_store.apply_hints(schema_store.merge(StructType([]), inferred), layout.hints)


def current_schema(spark: SparkSession, layout: BronzeLayout) -> StructType:
    """The stored schema; inferred from the present files and stored on the first run."""
    stored = schema_store.load(spark, layout.source_schema_location)
    if stored is None:
        stored = infer(spark, layout.source, layout)
        schema_store.save(spark, layout.source_schema_location, stored)
        schema_store.save(
            spark,
            layout.table_schema_location,
            StructType(stored.fields + [StructField(CORRUPT_COLUMN, StringType(), True)]),
        )
    return stored


def _keys(text: Column, schema: StructType, pick: Callable[[StructType, Column], Column], path: str = "") -> list[Column]:
    """Arrays of the keys, dotted below the top, that ``pick`` chooses of a JSON object and of those in its structs and arrays of structs."""
    own = F.filter(F.coalesce(F.json_object_keys(text), F.array().cast("array<string>")), lambda key: pick(schema, key))
    found = [F.transform(own, lambda key: F.concat(F.lit(path), key))]
    for field in schema.fields:
        value, kind = F.get_json_object(text, f"$['{field.name}']"), field.dataType
        if isinstance(kind, StructType):
            found += _keys(value, kind, pick, f"{path}{field.name}.")
        elif isinstance(kind, ArrayType) and isinstance(kind.elementType, StructType):
            inside = lambda item: F.concat(*_keys(item, kind.elementType, pick, f"{path}{field.name}."))
            found.append(F.array_distinct(F.flatten(F.transform(F.coalesce(F.from_json(value, "array<string>"), F.array().cast("array<string>")), inside))))
    return found


def _is_new(schema: StructType, key: Column) -> Column:
    return ~F.lower(key).isin([f.name.lower() for f in schema.fields])


def _is_variant(schema: StructType, key: Column) -> Column:
    """A known name in another letter case."""
    return ~_is_new(schema, key) & ~key.isin([f.name for f in schema.fields])


def _parsed_stream(spark: SparkSession, layout: BronzeLayout, schema: StructType) -> DataFrame:
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if layout.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", layout.max_files_per_trigger)
    lines = reader.load(layout.source).select("value", F.col("_metadata.file_path").alias("_path"))
    lines = lines.where(F.trim("value") != "")
    unknown = F.concat(*_keys(F.col("value"), schema, _is_new))
    guard = F.when(
        F.size(unknown) > 0,
        F.raise_error(
            F.concat(
                F.lit(f"{NEW_COLUMN_MARKER}["),
                F.array_join(unknown, ","),
                F.lit("]@["),
                F.col("_path"),
                F.lit("]"),
            )
        ),
    )
    # The guard sits in the parser's input, so it is evaluated for every line
    # (an unused guard column would be pruned by the optimizer).
    with_rest = StructType([*schema.fields, StructField(CORRUPT_COLUMN, StringType(), True)])
    parsed = F.from_json(F.coalesce(guard.cast("string"), F.col("value")), with_rest, {"columnNameOfCorruptRecord": CORRUPT_COLUMN})
    variants = F.concat(*_keys(F.col("value"), schema, _is_variant))
    lines = lines.select("value", parsed.alias("r"), variants.alias("variants"))
    columns = []
    for field in schema.fields:
        column = F.col("r")[field.name]
        if isinstance(field.dataType, StringType):
            other = F.element_at(F.filter("variants", lambda key: F.lower(key) == field.name.lower()), 1)
            column = F.coalesce(column, F.when(F.size("variants") > 0, F.call_function("get_json_object", F.col("value"), F.concat(F.lit("$['"), other, F.lit("']")))))
        columns.append(column.alias(field.name))
    # The whole line is kept as well if it is no JSON object, if a value doesn't
    # fit its column's type, or if a key is written in another letter case.
    rest = F.when(F.json_object_keys("value").isNull() | (F.size("variants") > 0), F.col("value"))
    return lines.select(*columns, F.coalesce(F.col("r")[CORRUPT_COLUMN], rest).alias(CORRUPT_COLUMN))


def ingest(spark: SparkSession, layout: BronzeLayout) -> None:
    """Drain the files available now into the bronze table, then stop."""
    schema = current_schema(spark, layout)
    # Times of files may be whole seconds.
    started = datetime.now(timezone.utc) - timedelta(seconds=2)
    stream = _parsed_stream(spark, layout, schema)
    query = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", layout.checkpoint)
        .option("path", layout.target)
        .partitionBy(*layout.partition_by)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
        row = spark.createDataFrame([(f"{started:%Y-%m-%dT%H:%M:%S}",)], _RUN)
        row.coalesce(1).write.mode("append").json(layout.runs_location)
    except Exception as exc:
        found = _new_columns_from(exc)
        if found is not None:
            raise NewColumnsError(*found) from exc
        raise
    finally:
        if query.isActive:
            query.stop()


_MARKER_RE = re.compile(re.escape(NEW_COLUMN_MARKER) + r"\[([^\]]*)\]@\[([^\]]*)\]")


def _new_columns_from(exc: BaseException) -> tuple[list[str], str] | None:
    match = _MARKER_RE.search(str(exc))
    if not match:
        return None
    return [c for c in match.group(1).split(",") if c], match.group(2)


def _at(path: str, stored: DataType) -> DataType:
    """A schema with one text field at a dotted path, which may lead through arrays of the stored one."""
    if isinstance(stored, ArrayType):
        return ArrayType(_at(path, stored.elementType))
    first, _, rest = path.partition(".")
    own = next((f.dataType for f in getattr(stored, "fields", []) if f.name.lower() == first.lower()), StructType([]))
    return StructType([StructField(first, _at(rest, own) if rest else StringType(), True)])


def _not_seen(spark: SparkSession, layout: BronzeLayout) -> StructType:
    """The schema of the files that came since the last run that went through was started."""
    try:
        last = spark.read.schema(_RUN).json(layout.runs_location).agg(F.max("started")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("timeZone", "UTC")
    if last and files.option("modifiedAfter", last).load(layout.source).select("path").isEmpty():
        return StructType([])
    return infer(spark, layout.source, layout, last)


def widen(spark: SparkSession, layout: BronzeLayout, error: NewColumnsError) -> StructType:
    """Add what the delivered files have beyond the stored schemas to both of them.

    All files that no run has taken in yet are looked at, not only the failing one,
    so that one restart covers every new column, nested ones too. Types already
    stored stay. The columns of the error are added as text if no type could be told.
    """
    stored = current_schema(spark, layout)
    found = _not_seen(spark, layout)
    if error.path:
        found = schema_store.merge(found, infer(spark, [error.path], layout))
    evolved = schema_store.merge(stored, found)
    for column in error.columns:
        evolved = schema_store.merge(evolved, _at(column, evolved))
    # The table's read schema is widened first, so a reader never meets a
    # committed file with a column it does not know.
    table = schema_store.load(spark, layout.table_schema_location) or stored
    schema_store.save(spark, layout.table_schema_location, schema_store.merge(table, evolved))
    schema_store.save(spark, layout.source_schema_location, evolved)
    return evolved


def ingest_with_restart(spark: SparkSession, layout: BronzeLayout, max_restarts: int = 5) -> int:
    """Run :func:`ingest`, widening the schema and restarting on new columns.

    Returns the number of restarts.  Gives up after ``max_restarts``; any
    error other than a new column is re-raised at once.
    """
    restarts = 0
    while True:
        try:
            ingest(spark, layout)
            return restarts
        except NewColumnsError as err:
            if restarts >= max_restarts:
                raise
            widen(spark, layout, err)
            restarts += 1


def read_bronze(spark: SparkSession, layout: BronzeLayout) -> DataFrame:
    """Committed bronze rows, read with the widened table schema."""
    schema = schema_store.load(spark, layout.table_schema_location)
    if schema is None:
        raise FileNotFoundError(f"no bronze table at {layout.target}")
    return spark.read.schema(schema).parquet(layout.target)
