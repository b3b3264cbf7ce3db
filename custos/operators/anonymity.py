"""Customers published in groups of at least ``k`` people.

The masked view leaves country, gender, age group and creation date readable,
which together single out most people.  Here a table is divided by repeated cuts
near the median of one column at a time, as long as both sides keep ``k``
people, and only the bounds and the size of each final group are published.

All groups of one depth are cut in one pass, so the number of passes follows the
depth of the cuts (about the logarithm of the number of groups), not their number.
Customers with equal values are counted together first: a pass reads a row for
each distinct combination of values, however many people share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custos.functions.text import norm_upper
from custos.operators.customers import clean_creation_dates
from custos.session import materialize

#: Columns in the order in which they take turns.
GROUPED_COLUMNS = ["country", "gender", "age_group", "created"]
MONTH_FIRST = r"^(\d{2}-\d{2}-\d{4}) (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d$"


def anonymous_groups(customers: DataFrame, k: int = 10) -> DataFrame:
    """Least and greatest value of each column, and the number of people, for each group of at least ``k``.

    A group is cut at a value of the column whose turn it is, or of the next one
    that allows a cut; of a column's cuts the most even one is made, then the one
    at the smallest value.  NULL counts as the smallest value and NaN as the
    greatest.  A person (``id``) with several differing rows may belong to several
    groups and counts once in each.  Rows without an id are left out; fewer than
    ``k`` people in all give no rows.
    """
    cells = materialize(_cells(customers), "anonymous-cells")
    final = cells.where(F.lit(False))
    while not cells.isEmpty():
        divided = materialize(_divide(cells, k), "anonymous-cells")
        final = final.unionByName(divided.where("side IS NULL").drop("side"))
        cells = divided.where("side IS NOT NULL").withColumn("part", F.concat("part", "side")).drop("side")
    return _bounds(final).where(F.col("people") >= k)


def _cells(customers: DataFrame) -> DataFrame:
    """People by their place ``at`` (a value for each column): a count, or an id where someone has several places."""
    created = F.regexp_extract("creation_date", MONTH_FIRST, 1)
    day = F.unix_date(F.try_to_timestamp(created, F.lit("MM-dd-yyyy")).cast("date"))

    # One type for all columns, which orders as the columns do.
    def value(text: Column | None = None, number: Column | None = None) -> Column:
        missing = F.lit(None)
        return F.struct(
            (missing if text is None else text).cast("string").alias("text"),
            (missing if number is None else number).cast("double").alias("number"),
        )

    at = F.array(value(text=norm_upper("country")), value(number=F.col("gender")), value(number=F.col("age_group")), value(number=day))
    places = clean_creation_dates(customers).where("id IS NOT NULL").select("id", at.alias("at")).distinct()
    people = places.groupBy("id").agg(F.count(F.lit(1)).alias("places"), F.min("at").alias("at"))
    settled = people.where("places = 1").groupBy("at").agg(F.count(F.lit(1)).alias("people")).withColumn("id", F.lit(None).cast("bigint"))
    several = places.join(people.where("places > 1").select("id"), "id", "left_semi").withColumn("people", F.lit(1).cast("bigint"))
    return settled.unionByName(several).select(F.lit("").alias("part"), F.lit(0).alias("turn"), "id", "people", "at")


def _divide(cells: DataFrame, k: int) -> DataFrame:
    """The cells with the ``side`` of their group's cut on which they lie, NULL where no cut is allowed."""
    cuts = _cuts(cells, k)
    low = F.get("at", F.col("cut.column")) <= F.col("cut.value")
    turn = F.when(F.col("cut").isNotNull(), F.pmod(F.col("cut.column") + 1, F.lit(len(GROUPED_COLUMNS)))).otherwise(F.col("turn"))
    return cells.join(cuts, "part", "left").select(
        "part", turn.alias("turn"), "id", "people", "at", F.when(low, "0").when(~low, "1").alias("side")
    )


def _cuts(cells: DataFrame, k: int) -> DataFrame:
    """The cut of each group that allows one.

    Someone is among the rows up to a value if their least value is, and among the
    rows above it if their greatest is, so two running sums count distinct people.
    """
    values = cells.select("part", "turn", "id", "people", F.posexplode("at").alias("column", "value"))
    group = ["part", "turn", "column"]
    # People with one place are added up by value, the others looked at one by one.
    shared = F.when(F.col("id").isNull(), F.col("value")).alias("shared")
    spans = values.groupBy(*group, "id", shared).agg(
        F.when(F.col("id").isNull(), F.sum("people")).otherwise(1).alias("people"), F.min("value").alias("least"), F.max("value").alias("greatest")
    )
    none = F.lit(0).cast("bigint")
    ends = F.array(
        F.struct(F.col("least").alias("value"), F.col("people").alias("starting"), none.alias("ending")),
        F.struct(F.col("greatest").alias("value"), none.alias("starting"), F.col("people").alias("ending")),
    )
    steps = spans.select(*group, F.inline(ends)).groupBy(*group, "value").agg(F.sum("starting").alias("starting"), F.sum("ending").alias("ending"))
    whole = Window.partitionBy("part", "column")
    upto = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    smaller = F.least(F.sum("starting").over(upto), F.sum("ending").over(whole) - F.sum("ending").over(upto))
    wait = F.pmod(F.col("column") - F.col("turn"), F.lit(len(GROUPED_COLUMNS)))
    allowed = steps.withColumn("smaller", smaller).where(F.col("smaller") >= k)
    best = F.min(F.struct(wait.alias("wait"), (-F.col("smaller")).alias("uneven"), "value", "column"))
    return allowed.groupBy("part").agg(best.alias("cut"))


def _bounds(cells: DataFrame) -> DataFrame:
    people = F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("people"))), F.lit(0)) + F.count_distinct("id")
    ends = [f(F.col("at")[i]).alias(f"{c}_{end}") for i, c in enumerate(GROUPED_COLUMNS) for end, f in (("from", F.min), ("to", F.max))]
    groups = cells.groupBy("part").agg(people.alias("people"), *ends)

    def bound(column: str, end: str) -> Column:
        value = F.col(f"{column}_{end}")
        if column == "created":
            return F.date_from_unix_date(value["number"].cast("int")).alias(f"{column}_{end}")
        return value["text" if column == "country" else "number"].alias(f"{column}_{end}")

    order = ["created", "country", "gender", "age_group"]
    return groups.select(*[bound(c, end) for c in order for end in ("from", "to")], "people")
