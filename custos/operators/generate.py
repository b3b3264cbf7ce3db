"""Repeatable generated values: policies, UUIDs, prices, test customers.

Randomness is a hash of (seed, purpose, row key), never ``rand()``: a seeded
``rand`` changes with the partition count, a hash does not.  Uniform integers
use the first eight hex digits of an MD5 digest, which any SQL engine can
reproduce.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custos.functions.text import norm_lower

COUNTRIES = ["FR", "USA", "SPAIN"]


def hash_uniform_int(seed: int, purpose: str, key: Column) -> Column:
    """Integer in [0, 2^32) from md5(seed:purpose:key), stable across engines and partitionings."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_unit(seed: int, purpose: str, key: Column) -> Column:
    """Double in [0, 1) from :func:`hash_uniform_int`."""
    return hash_uniform_int(seed, purpose, key) / F.lit(float(2**32))


def directory_users(memberships: DataFrame) -> DataFrame:
    """Distinct user principals (members containing '@'), trimmed and lower-cased."""
    return (
        memberships.where(F.col("member").contains("@"))
        .select(norm_lower("member").alias("email"))
        .distinct()
    )


def domain_users(memberships: DataFrame, domain: str) -> DataFrame:
    """Users whose mail domain (text after the last '@') is ``domain``."""
    users = directory_users(memberships)
    return users.where(F.substring_index("email", "@", -1) == domain.strip().lower())


def generate_policies(memberships: DataFrame, seed: int = 42) -> DataFrame:
    """A policy row per directory user: uniform country and a fair 0/1 masking flag."""
    users = directory_users(memberships)
    key = F.col("email")
    country = F.element_at(
        F.array(*[F.lit(c) for c in COUNTRIES]),
        (F.pmod(hash_uniform_int(seed, "country", key), F.lit(len(COUNTRIES))) + 1).cast("int"),
    )
    flag = F.pmod(hash_uniform_int(seed, "gdpr", key), F.lit(2)).cast("bigint")
    return users.select(
        key.alias("analyst_email"), country.alias("country_filter"), flag.alias("gdpr_filter")
    )


# Copies of one row handled by one task when numbering repeats.
COPIES_PER_CHUNK = 100_000


def _uuid_v4_text(digest: Column) -> Column:
    """8-4-4-4-12 lower-case hex of version-4 form from a hex digest of 32+ characters."""
    variant_pos = (F.conv(F.substring(digest, 17, 1), 16, 10).cast("int") % 4) + 1
    variant = F.substr(F.lit("89ab"), variant_pos, F.lit(1))
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("4"), F.substring(digest, 14, 3)),
        F.concat(variant, F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12),
    )


def generate_uuids(df: DataFrame, id_col: str = "id", seed: int = 42) -> DataFrame:
    """(id, uuid): a repeatable random UUID for every row occurrence, all distinct.

    The UUID hashes (seed, row content, copy number).  Identical rows are
    counted with a partial aggregation, and the copy numbers of a heavily
    repeated row are generated in chunks spread over tasks, so neither the
    partitioning nor a hot group of copies changes or concentrates the work.
    """
    row_hash = F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)
    counted = df.select(F.col(id_col).alias("id"), row_hash.alias("_h")).groupBy("id", "_h").count()
    chunked = counted.select(
        "id",
        "_h",
        "count",
        F.explode(
            F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("count") - 1) / COPIES_PER_CHUNK).cast("bigint"))
        ).alias("_chunk"),
    ).repartition("_h", "_chunk")
    first = (F.col("_chunk") * COPIES_PER_CHUNK + 1).cast("bigint")
    last = F.least(F.col("count"), (F.col("_chunk") + 1) * COPIES_PER_CHUNK).cast("bigint")
    copies = chunked.select("id", "_h", F.explode(F.sequence(first, last)).alias("_n"))
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("_h"), F.col("_n").cast("string")), 256)
    return copies.select("id", _uuid_v4_text(digest).alias("uuid"))


def generate_prices(spark: SparkSession, n: int, seed: int = 42, start: int = 0) -> DataFrame:
    """(recipe_id, price): ids from ``start``, price in [0, 10] with two decimals (integer cents)."""
    ids = spark.range(start, start + n).withColumnRenamed("id", "recipe_id")
    cents = F.pmod(hash_uniform_int(seed, "price", F.col("recipe_id")), F.lit(1001))
    return ids.withColumn("price", (cents / F.lit(100.0)).cast("double"))


# Word lists for generated customers.
FIRST_NAMES = ["Ana", "Bruno", "Chloe", "Diego", "Emma", "Farid", "Grace", "Hugo", "Ines", "Jonas"]
LAST_NAMES = ["Martin", "Smith", "Garcia", "Bernard", "Lopez", "Dubois", "Brown", "Moreau"]
STREETS = ["Main Street", "Oak Avenue", "Rue de la Paix", "Calle Mayor", "Elm Road"]


def generate_customers(spark: SparkSession, n: int, seed: int = 42, start_id: int = 0,
                       month: str = "2026-03") -> DataFrame:
    """Test customers shaped like the landed table.

    ``gender`` is 0 for 30% of rows and 1 otherwise; ``age_group`` runs 0-10
    with 5% at each end; ``creation_date`` falls in ``month`` and is written
    month-first.  Ids start at ``start_id`` so batches never repeat ids.
    """
    ids = spark.range(start_id, start_id + n)
    k = F.col("id")

    def pick(words, purpose):
        arr = F.array(*[F.lit(w) for w in words])
        return F.element_at(arr, (F.pmod(hash_uniform_int(seed, purpose, k), F.lit(len(words))) + 1).cast("int"))

    first = pick(FIRST_NAMES, "first")
    last = pick(LAST_NAMES, "last")
    u_gender = hash_unit(seed, "gender", k)
    u_age = hash_unit(seed, "age", k)
    age = (
        F.when(u_age < 0.05, F.lit(0.0))
        .when(u_age >= 0.95, F.lit(10.0))
        .otherwise(F.floor((u_age - 0.05) / 0.9 * 9) + 1)
    )
    seconds = F.pmod(hash_uniform_int(seed, "created", k), F.lit(28 * 86400))
    created = F.from_unixtime(
        F.unix_timestamp(F.lit(f"{month}-01 00:00:00")) + seconds, "MM-dd-yyyy HH:mm:ss"
    )
    country = F.element_at(
        F.array(*[F.lit(c) for c in COUNTRIES]),
        (F.pmod(hash_uniform_int(seed, "country", k), F.lit(3)) + 1).cast("int"),
    )
    number = F.pmod(hash_uniform_int(seed, "street_no", k), F.lit(9000)) + 100
    return ids.select(
        k.alias("id"),
        created.alias("creation_date"),
        first.alias("customer_firstname"),
        last.alias("customer_lastname"),
        country.alias("country"),
        F.lower(F.concat_ws(".", first, last, k.cast("string"))).alias("_local"),
        F.concat_ws(" ", number.cast("string"), pick(STREETS, "street")).alias("address"),
        F.when(u_gender < 0.3, F.lit(0.0)).otherwise(F.lit(1.0)).alias("gender"),
        age.cast("double").alias("age_group"),
    ).select(
        "id", "creation_date", "customer_firstname", "customer_lastname", "country",
        F.concat(F.col("_local"), F.lit("@example.com")).alias("customer_email"),
        "address", "gender", "age_group",
    )
