"""File-level sources and sinks: inventories, repeatable loads and JSON exports.

* :func:`file_inventory` lists files with size and modification time; only
  metadata is read (the ``binaryFile`` source skips file contents when the
  ``content`` column is not selected).
* :func:`load_new_files` is a repeatable ``COPY INTO``: rows from files not
  yet in the load ledger are cast to the target schema by column name and
  appended; the ledger then records those files, so a rerun adds nothing.
* :func:`export_json` replaces a folder with exactly ``n`` JSON-lines files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from custos.operators.joins import checked_broadcast
from custos.operators.mutations import conform_schema
from custos.session import materialize
from custos.sources import versioned

LEDGER_SCHEMA = "path string, rows bigint, load_id string, loaded_at timestamp"


def file_inventory(spark: SparkSession, location: str, glob: str | None = None) -> DataFrame:
    """(path, length, modificationTime) of every file under ``location``, recursively."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(location).select("path", "length", "modificationTime")


def read_landed_json(spark: SparkSession, location: str, schema: StructType | str | None = None,
                     file_col: str = "source_file") -> DataFrame:
    """Rows of the JSON files under ``location``, each tagged with its file path."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(location)
    return df.withColumn(file_col, F.col("_metadata.file_path"))


def _ledger_root(target_root: str) -> str:
    return f"{target_root.rstrip('/')}_ledger"


def loaded_files(spark: SparkSession, target_root: str) -> DataFrame:
    """Ledger rows of the loads that were published to the target.

    The ledger is written before the load is published; entries whose load
    never reached the target's log (a crash in between) do not count, so the
    next load retries those files instead of skipping or duplicating them.
    """
    ledger = _ledger_root(target_root)
    if not versioned.exists(spark, ledger):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    published = versioned.versions(spark, target_root).select(F.col("tag").alias("load_id"))
    return versioned.read(spark, ledger).join(published, "load_id", "left_semi")


def load_new_files(
    landed: DataFrame,
    target_root: str,
    schema: StructType | str,
    file_col: str = "source_file",
) -> DataFrame:
    """Append the rows of not-yet-loaded files to the target; return the target.

    ``landed`` holds landed rows tagged with ``file_col``.  The target (a
    versioned table) is created empty with ``schema`` if absent.  Values are
    cast to the target types by column name and otherwise unchanged.  Steps:
    list the new files (anti-join against the ledger), write their rows to a
    new segment, record the files under a fresh load id, then publish the
    segment under that id.
    """
    spark = landed.sparkSession
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    versioned.create_if_absent(spark, target_root, schema)
    ledger_root = _ledger_root(target_root)
    versioned.create_if_absent(spark, ledger_root, LEDGER_SCHEMA)
    done = loaded_files(spark, target_root).select(F.col("path").alias(file_col))
    # Work at the file level: count rows per landed file (a partial
    # aggregation), drop files in the ledger, then keep the rows of the new
    # files with a (size-checked) broadcast semi-join, so no row is shuffled.
    per_file = landed.groupBy(file_col).agg(F.count(F.lit(1)).alias("rows"))
    new_files = materialize(per_file.join(checked_broadcast(done), file_col, "left_anti"), "new-files")
    if new_files.limit(1).count() == 0:
        return versioned.read(spark, target_root)
    rows = landed.join(checked_broadcast(new_files.select(file_col)), file_col, "left_semi")
    _publish_load(spark, target_root, ledger_root, new_files, conform_schema(rows, schema), file_col)
    return versioned.read(spark, target_root)


def _publish_load(spark, target_root, ledger_root, new_files, rows, file_col) -> None:
    load_id = uuid.uuid4().hex
    versioned.append(
        new_files.select(
            F.col(file_col).alias("path"),
            "rows",
            F.lit(load_id).alias("load_id"),
            F.current_timestamp().alias("loaded_at"),
        ),
        ledger_root,
    )
    versioned.append(rows, target_root, tag=load_id)


def load_new_json_files(
    spark: SparkSession,
    location: str,
    target_root: str,
    schema: StructType | str,
    glob: str = "*.json",
) -> DataFrame:
    """``COPY INTO target FROM location FILEFORMAT=JSON``, reading only files not yet loaded.

    New files are found from the file listing (metadata only) against the
    ledger; only their paths are handed to the JSON reader, so a rerun reads
    nothing and a load after new files arrive reads just those files.
    """
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    versioned.create_if_absent(spark, target_root, schema)
    ledger_root = _ledger_root(target_root)
    versioned.create_if_absent(spark, ledger_root, LEDGER_SCHEMA)
    done = loaded_files(spark, target_root).select("path")
    listed = file_inventory(spark, location, glob).select("path")
    fresh = [r["path"] for r in listed.join(checked_broadcast(done), "path", "left_anti").collect()]
    if not fresh:
        return versioned.read(spark, target_root)
    landed = spark.read.schema(schema).json(fresh).withColumn("_path", F.col("_metadata.file_path"))
    landed = materialize(landed, "landed")
    per_file = landed.groupBy(F.col("_path").alias("path")).agg(F.count(F.lit(1)).alias("rows"))
    found = per_file.select("path")
    empty = spark.createDataFrame([(p,) for p in fresh], "path string").join(found, "path", "left_anti")
    new_files = per_file.unionByName(empty.withColumn("rows", F.lit(0).cast("bigint")))
    _publish_load(spark, target_root, ledger_root, new_files, conform_schema(landed.drop("_path"), schema), "path")
    return versioned.read(spark, target_root)


def export_json(df: DataFrame, folder: str, files: int = 3) -> None:
    """Write ``df`` to the new folder ``folder`` as exactly ``files`` JSON-lines files.

    Rows are dealt round-robin to ``files`` partitions, one file each (a
    partition only stays empty when there are fewer rows than files).  The
    folder must not exist: an export never deletes anything.
    """
    df.repartition(files).write.mode("errorifexists").option("maxRecordsPerFile", 0).json(folder)


def publish_json_export(df: DataFrame, root: str, files: int = 3) -> str:
    """Replace the current export under ``root`` with a new one; return its folder.

    Each export goes to a fresh folder and is then logged as the current
    version (see :mod:`custos.sources.versioned`), so a consumer that follows
    the log switches from the old export to the complete new one at once; the
    previous export is left in place for a retention job to remove.
    """
    spark = df.sparkSession
    folder = f"{root.rstrip('/')}/export-{uuid.uuid4().hex[:12]}"
    export_json(df, folder, files)
    entry = spark.createDataFrame([(folder, files)], "path string, files int").withColumn(
        "written_at", F.current_timestamp()
    )
    entry.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_log")
    return folder


def current_json_export(spark: SparkSession, root: str) -> str | None:
    """Folder of the latest published export under ``root``."""
    try:
        rows = spark.read.parquet(f"{root.rstrip('/')}/_log").orderBy(F.col("written_at").desc()).limit(1).collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return rows[0]["path"] if rows else None
