"""A table that equals a landing folder in which files appear, change or vanish.

The table keeps a list of its files with size and modification time.  A run
compares the list with the folder (metadata only), reads the files that are new or
were rewritten under their old name, and publishes a new list.  Rows belong to the
table as long as the list names their file and the load that read it, so rows of
replaced and vanished files drop out without any data being rewritten, and a
run that fails halfway changes nothing.

Empty files count as absent.  Two writes of a file with the same size in the same
millisecond look alike.  A single writer for each table is assumed.
"""

from __future__ import annotations

import re
import uuid
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from custos.operators.joins import checked_broadcast
from custos.session import materialize
from custos.sources import versioned

FILES_SCHEMA = "_file string, length bigint, modified timestamp, _load string, loaded_in int"
# Paths handed to the reader at once, so that the driver holds few of them however many files arrive.
FILES_PER_READ = 10_000


def _files_root(root: str) -> str:
    return f"{root.rstrip('/')}/files"


def _rows_root(root: str) -> str:
    return f"{root.rstrip('/')}/rows"


def _known_files(spark: SparkSession, root: str) -> DataFrame:
    if not versioned.exists(spark, _files_root(root)):
        return spark.createDataFrame([], FILES_SCHEMA)
    return versioned.read(spark, _files_root(root))


def folder_changes(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Every file of the folder or the table, and its ``change`` since the last run: new, rewritten, vanished or none."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select(
        F.col("_metadata.file_path").alias("_file"), "path", F.col("length").alias("new_length"), F.col("modificationTime").alias("new_modified")
    )
    same = (F.col("length") == F.col("new_length")) & (F.col("modified") == F.col("new_modified"))
    change = F.when(F.col("_load").isNull(), "new").when(F.col("path").isNull(), "vanished").when(same, "none").otherwise("rewritten")
    return _known_files(spark, root).join(found, "_file", "full").withColumn("change", change)


def sync(spark: SparkSession, folder: str, root: str, schema: StructType, file_format: str = "parquet") -> DataFrame:
    """Make the table under ``root`` equal to the files in ``folder``; return the changes found (path, change).

    Only new and rewritten files are read.  Without any, nothing is written.
    """
    changes = materialize(folder_changes(spark, folder, root), "folder-changes")
    report = changes.where("change <> 'none'").select(F.coalesce("path", "_file").alias("path"), "change")
    if report.isEmpty() and versioned.exists(spark, _files_root(root)):
        return report
    load, tag = uuid.uuid4().hex, {"_file": F.col("_metadata.file_path")}
    versioned.create_if_absent(spark, _rows_root(root), StructType([*schema.fields]).add("_file", "string").add("_load", "string"))
    to_read = changes.where("change IN ('new', 'rewritten')")
    for rows in batched(to_read.select("path").toLocalIterator(), FILES_PER_READ):
        paths = [re.sub(r"([{}\[\]*?\\])", r"\\\1", r.path) for r in rows]
        # Folder names such as date=2026-03-01 are part of the path, not columns.
        landed = spark.read.format(file_format).schema(schema).option("recursiveFileLookup", "true").load(paths)
        versioned.append(landed.withColumns(tag | {"_load": F.lit(load)}), _rows_root(root), tag=load)
    run = (versioned.current_version(spark, _files_root(root)) or (-1,))[0] + 2
    kept = changes.where("change = 'none'").select("_file", "length", "modified", "_load", "loaded_in")
    read = to_read.select("_file", F.col("new_length").alias("length"), F.col("new_modified").alias("modified"), F.lit(load).alias("_load"), F.lit(run).alias("loaded_in"))
    versioned.write(kept.unionByName(read), _files_root(root))
    return report


def read_synced(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the files in the folder at the last run; ``loaded_in`` is the number of the run that read them."""
    files = _known_files(spark, root).select("_file", "_load", "loaded_in")
    return versioned.read(spark, _rows_root(root)).join(checked_broadcast(files), ["_file", "_load"]).drop("_file", "_load")
