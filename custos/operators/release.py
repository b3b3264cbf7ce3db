"""Releasing customers to analysts: one dataset for each country, in clear text or masked.

A release is one folder with a dataset for each country and variant, the list of who
may read which, and the corrections that need a decision. It is published by one
entry in the log of releases, after all of it has been written: readers see the
whole of a release or none of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custos.functions.text import norm_upper
from custos.operators.customers import CORRECTION_MARKER, CUSTOMER_COLUMNS
from custos.operators.joins import checked_broadcast
from custos.operators.security import MASKED_COLUMNS, mask_columns, reader_country_policy
from custos.sources import versioned

RELEASED = (
    "country string, masked boolean, id bigint, creation_date string, gender double, age_group double, "
    "customer_firstname string, customer_lastname string, customer_email string"
)
PARTS = {
    "customers": RELEASED,
    "readers": "analyst_email string, country string, masked boolean, dataset string",
    "quarantine": ", ".join([*RELEASED.split(", ")[2:], "country string", "address string"]),
}


def corrected(customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customers with their corrections applied, and the corrections that contradict each other.

    Rows that differ only in the file that brought them count once. A correction
    replaces all other rows of its id. If an id has several different ones, none is applied.
    """
    from_fix = F.contains("source_file", F.lit(CORRECTION_MARKER))
    rows = customers.select(*CUSTOMER_COLUMNS, F.coalesce(from_fix, F.lit(False)).alias("fix")).distinct()
    fixes, others = rows.where("fix").drop("fix"), rows.where("NOT fix").drop("fix")
    counted = fixes.groupBy("id").agg(F.count("*").alias("n"))
    one, several = (checked_broadcast(counted.where(some).select("id")) for some in ("n = 1", "n > 1"))
    return others.join(one, "id", "left_anti").unionByName(fixes.join(one, "id", "left_semi")), fixes.join(several, "id", "left_semi")


def publish(customers: DataFrame, policies: DataFrame, root: str) -> str:
    """Write a release of the customers that any analyst may read under ``root``, then publish it; return its folder.

    An analyst reads a country masked unless all their policy rows for it say otherwise.
    Countries compare trimmed and in upper case; rows without one are never released.
    """
    spark = customers.sparkSession
    path = versioned.new_folder(spark, root)
    dataset = F.concat_ws("-", "country", F.when(F.col("masked"), "masked").otherwise("clear")).alias("dataset")
    readers = reader_country_policy(policies).select(F.col("reader").alias("analyst_email"), F.col("country_key").alias("country"), "masked", dataset)
    readers.write.parquet(f"{path}/readers")
    current, contradicting = corrected(customers)
    contradicting.write.parquet(f"{path}/quarantine")
    variants = checked_broadcast(spark.read.schema(PARTS["readers"]).parquet(f"{path}/readers").select("country", "masked", "dataset").distinct())
    rows = current.withColumn("country", norm_upper("country")).join(variants, "country")
    masked = mask_columns(rows, MASKED_COLUMNS, F.col("masked"))
    masked.select(*(part.split()[0] for part in RELEASED.split(", ")), "dataset").write.partitionBy("dataset").parquet(f"{path}/customers")
    return versioned.publish(spark, root, path)


def read(spark: SparkSession, root: str, part: str) -> DataFrame:
    """``customers``, ``readers`` or ``quarantine`` of the latest published release."""
    latest = versioned.current_version(spark, root)
    if latest is None:
        raise FileNotFoundError(f"nothing has been released under {root}")
    # The folders' names would come as one more column.
    return spark.read.schema(PARTS[part]).parquet(f"{latest[1]}/{part}").select(*(column.split()[0] for column in PARTS[part].split(", ")))
