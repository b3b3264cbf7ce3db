"""Compaction of a partitioned Parquet table into fewer, larger files.

Sizes come from the file listing (no data is read to plan).  Each partition
value gets ``max(1, floor(bytes / target))`` output files, so every file is
about the target size or larger and a partition smaller than the target
becomes one file.  Rows are spread over a partition's files by a hash of the
whole row, and the write is range-partitioned on a dense (partition, file)
number, so a partition holding a third of the table is written by many tasks
in parallel.  The result is a new version of a versioned table, published
only after it is complete, so readers never see a partial rewrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custos.operators.joins import checked_broadcast
from custos.session import materialize
from custos.sources import versioned
from custos.sources.files import file_inventory

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024


# The folder name that stands for a null partition value.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def partition_sizes(spark: SparkSession, table: str, column: str, target_bytes: int = 0) -> DataFrame:
    """(value text, bytes, files, files under the target) per partition folder ``column=value`` under ``table``."""
    files = file_inventory(spark, table, glob="*.parquet")
    value = F.regexp_extract("path", rf"/{column}=([^/]*)/", 1)
    return files.select(value.alias("_value"), "length").groupBy("_value").agg(
        F.sum("length").alias("bytes"),
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("length") < target_bytes).alias("small"),
    )


def _packed(df: DataFrame, files: DataFrame, column: str) -> DataFrame:
    """``df`` dealt into ``_n`` files for each partition value of ``files`` (_value, _n)."""
    before = Window.orderBy("_value").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    total = files.agg(F.sum("_n")).first()[0] or 1
    # Maps cannot be hashed; the other columns spread rows well enough.
    hashable = [f.name for f in df.schema.fields if "map<" not in f.dataType.simpleString()]
    keyed = (
        df.withColumn("_value", F.coalesce(F.col(column).cast("string"), F.lit(NULL_FOLDER)))
        .join(checked_broadcast(offsets), "_value", "left")
        .withColumn("_file", F.col("_offset") + F.pmod(F.xxhash64(*hashable), F.col("_n")))
    )
    return keyed.repartitionByRange(int(total), "_file").select(*df.columns)


def compact(
    spark: SparkSession,
    table: str,
    target_root: str,
    partition_column: str,
    target_bytes: int = DEFAULT_TARGET_BYTES,
    schema=None,
) -> str:
    """Rewrite ``table`` (partitioned by ``partition_column``) as a new version of ``target_root``.

    Each partition has at most one file smaller than ``target_bytes``.  How
    well the rows compress in fewer files is only known once they are written,
    so the files are measured, and while a partition has several under the
    target they are planned again, fewer each time, before anything is published.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(table)
    sizes = partition_sizes(spark, table, partition_column)
    files = materialize(sizes.select("_value", F.greatest(F.lit(1), F.floor(F.col("bytes") / target_bytes)).cast("long").alias("_n")), "files")
    while True:
        path = versioned.new_folder(spark, target_root)
        _packed(df, files, partition_column).write.mode("errorifexists").partitionBy(partition_column).parquet(path)
        written = partition_sizes(spark, path, partition_column, target_bytes)
        if written.where("small > 1").isEmpty():
            return versioned.publish(spark, target_root, path)
        fewer = F.least(F.col("_n") - 1, F.floor(F.col("bytes") / target_bytes))
        again = F.when(F.col("small") > 1, F.greatest(F.lit(1), fewer)).otherwise(F.col("_n"))
        files = materialize(files.join(written, "_value", "left").select("_value", F.coalesce(again, "_n").cast("long").alias("_n")), "files")
