"""Customer-table maintenance: validation, repeats, erasure, cleanup, corrections.

Landed customer rows carry ``source_file``, the JSON file that delivered
them.  These jobs keep the typed customer table clean and current.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custos.functions.text import norm_lower, norm_upper
from custos.operators.joins import checked_broadcast
from custos.operators.mutations import merge_upsert

CUSTOMER_COLUMNS = [
    "id",
    "creation_date",
    "customer_firstname",
    "customer_lastname",
    "country",
    "customer_email",
    "address",
    "gender",
    "age_group",
]
LANDED_COLUMNS = CUSTOMER_COLUMNS + ["source_file"]
CUSTOMER_DDL = (
    "id bigint, creation_date string, customer_firstname string, customer_lastname string, "
    "country string, customer_email string, address string, gender double, age_group double"
)

# Countries a customer row may carry.
VALID_COUNTRIES = ["FR", "USA", "SPAIN"]
# Text form of creation_date: month-first date and 24-hour time.
CREATION_DATE_FORMAT = "MM-dd-yyyy HH:mm:ss"
CREATION_DATE_PATTERN = r"^\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}$"


def validation_reasons(customers: DataFrame) -> DataFrame:
    """Add ``reasons``: names of the rules a row breaks, sorted (empty when valid)."""
    created = F.col("creation_date")
    parsed = F.try_to_timestamp(created, F.lit(CREATION_DATE_FORMAT))
    bad_date = created.isNull() | ~created.rlike(CREATION_DATE_PATTERN) | parsed.isNull()
    country = norm_upper("country")
    bad_country = country.isNull() | ~country.isin(VALID_COUNTRIES)
    gender = F.col("gender")
    bad_gender = gender.isNotNull() & ~gender.isin(0.0, 1.0)
    age = F.col("age_group")
    bad_age = age.isNotNull() & (F.isnan(age) | (age != F.floor(age)) | (age < 0) | (age > 10))
    checks = [
        ("age_group", bad_age),
        ("country", bad_country),
        ("creation_date", bad_date),
        ("gender", bad_gender),
    ]
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks]))
    return customers.withColumn("reasons", reasons)


def dedup_landed(customers: DataFrame) -> DataFrame:
    """One row per distinct nine-column value (the delivering file is ignored)."""
    return customers.select(*CUSTOMER_COLUMNS).distinct()


def erase_emails(customers: DataFrame, emails: DataFrame) -> DataFrame:
    """Remove rows whose email (trimmed, lower-cased) is in ``emails`` (column ``email``).

    The erasure list is normalised and anti-joined, so it may be as long as
    the customer table itself; rows with a NULL email are kept.
    """
    keys = emails.select(norm_lower(emails.columns[0]).alias("_e")).where(F.col("_e").isNotNull()).distinct()
    return (
        customers.withColumn("_e", norm_lower("customer_email"))
        .join(checked_broadcast(keys), "_e", "left_anti")
        .drop("_e")
    )


def clean_countries(customers: DataFrame) -> DataFrame:
    """Country codes trimmed and upper-cased in place; NULLs and other columns unchanged."""
    return customers.withColumn("country", norm_upper("country"))


CORRECTION_MARKER = "/corrections-"


def upsert_corrections(customers: DataFrame) -> DataFrame:
    """Apply rows from correction files to the other rows by id (corrections win).

    Exact repeats collapse on both sides; several different correction rows
    for one id fail the job before anything is written.
    """
    is_fix = F.col("source_file").contains(CORRECTION_MARKER)
    source = customers.where(is_fix).select(*CUSTOMER_COLUMNS).distinct()
    target = customers.where(~is_fix | F.col("source_file").isNull()).select(*CUSTOMER_COLUMNS).distinct()
    return merge_upsert(target, source, "id")


def clean_creation_dates(customers: DataFrame) -> DataFrame:
    """Creation dates in the table's month-first form; text that is no valid date-time stays as stored.

    Year-first dates, with ``T`` or a space before the time, are rearranged, so
    no time zone comes into play. White space around a valid date-time goes.
    """
    created, time = F.col("creation_date"), r"((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)"

    def rearranged(form: str, date: str, groups: str) -> Column:
        whole = rf"^\s*{form}{time}\s*$"
        day = F.try_to_timestamp(F.regexp_extract(created, whole, 1), F.lit(date))
        return F.when(created.rlike(whole) & day.isNotNull(), F.regexp_replace(created, whole, groups))

    year_first = F.regexp_replace(rearranged(r"(\d{4}-\d{2}-\d{2})[T ]", "yyyy-MM-dd", "$1 $2"), r"^(\d{4})-(\d{2}-\d{2})", "$2-$1")
    month_first = rearranged(r"(\d{2}-\d{2}-\d{4}) ", "MM-dd-yyyy", "$1 $2")
    return customers.withColumn("creation_date", F.coalesce(year_first, month_first, created))


#: Columns besides id that the masked view leaves readable.
READABLE_COLUMNS = ["creation_date", "country", "gender", "age_group"]


def reidentification(customers: DataFrame) -> DataFrame:
    """For each selection of the readable columns, how many customers its values single out.

    ``unique_people`` are ids that are alone in a group of equal values at
    least once; ``smallest_group`` is the fewest ids in any group.
    """
    readable = customers.select("id", "creation_date", norm_upper("country").alias("country"), "gender", "age_group").distinct()
    groups = readable.cube(*READABLE_COLUMNS).agg(F.grouping_id().alias("left_out"), F.count_distinct("id").alias("n"), F.min("id").alias("id"))
    selections = groups.groupBy("left_out").agg(F.count_distinct(F.when(F.col("n") == 1, F.col("id"))).alias("unique_people"), F.min("n").alias("smallest_group"))
    # Leaving out every column makes one group of all people. Sixteen rows are left here.
    nothing = (1 << len(READABLE_COLUMNS)) - 1
    people = F.max(F.when(F.col("left_out") == nothing, F.col("smallest_group"))).over(Window.partitionBy())
    bits = [(F.lit(c), nothing + 1 >> i) for i, c in enumerate(READABLE_COLUMNS, 1)]
    names = F.concat_ws(",", *[F.when(F.col("left_out").bitwiseAND(F.lit(bit)) == 0, name) for name, bit in bits])
    return selections.select("left_out", names.alias("visible_columns"), people.alias("people"), "unique_people", "smallest_group").where(F.col("left_out") < nothing).drop("left_out")
