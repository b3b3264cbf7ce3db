"""Row-level security and column masking as DataFrame transforms.

Two policy models:

* **Policy table** (``analyst_permissions``): each analyst has rows of
  (country_filter, gdpr_filter).  A reader sees customers of the countries
  named by their rows; names and email are replaced by SHA-1 unless every
  matching row has flag 0 (a NULL flag masks).
* **Group membership**: a reader sees rows whose ``'ANALYST_' + country``
  names a group they belong to, directly or through nested groups.

A view is a function of (data, policy, reader).  The reader is a string or a
Column (for example ``F.current_user()``), bound when the plan is built, and
policy changes show at the next evaluation because nothing is cached.

Scale: the customer table is the large side.  The reader's policy collapses to
one row per country before the join, and it is broadcast only after its size
is measured.  Across all readers the (reader, country) policy is broadcast
when small and otherwise joined with salting, since the join key (country)
has a handful of values and each can hold a third of the customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custos.functions.text import mask_sha1, norm_lower, norm_upper
from custos.operators.graph import reachable_from
from custos.operators.joins import DEFAULT_BROADCAST_ROWS, checked_broadcast, is_small, multiplied
from custos.session import materialize
from custos.sources.layout import DEFAULT_ROWS_PER_TASK

# Columns a policy view exposes, in order; address is never shown.
VIEW_COLUMNS = [
    "id",
    "creation_date",
    "country",
    "gender",
    "age_group",
    "customer_firstname",
    "customer_lastname",
    "customer_email",
]
MASKED_COLUMNS = ["customer_firstname", "customer_lastname", "customer_email"]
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
GROUP_PREFIX = "ANALYST_"
# Extract rows that one task writes: more than it would read, as it makes them by copying.
EXTRACT_ROWS_PER_TASK = 10_000_000
# Opening and closing an extract's file takes about as long as writing this many rows.
FILE_COST_ROWS = 10_000


def _reader(reader: str | Column) -> Column:
    return F.lit(reader) if isinstance(reader, str) else reader


def principal_policy(policies: DataFrame, reader: str | Column) -> DataFrame:
    """The reader's own policy rows, as stored (emails compared trimmed, lower-cased)."""
    return policies.where(norm_lower("analyst_email") == norm_lower(_reader(reader))).select(
        "analyst_email", "country_filter", "gdpr_filter"
    )


def _policy_keys(policies: DataFrame) -> DataFrame:
    """(reader, country_key, masked) per policy row; NULL countries dropped."""
    return policies.select(
        norm_lower("analyst_email").alias("reader"),
        norm_upper("country_filter").alias("country_key"),
        F.coalesce(F.col("gdpr_filter") != 0, F.lit(True)).alias("masked"),
    ).where(F.col("country_key").isNotNull())


def reader_country_policy(policies: DataFrame, reader: str | Column | None = None) -> DataFrame:
    """One row per (reader, country_key): masked when any matching row masks."""
    keys = _policy_keys(policies)
    if reader is not None:
        keys = keys.where(F.col("reader") == norm_lower(_reader(reader)))
    return keys.groupBy("reader", "country_key").agg(F.max("masked").alias("masked"))


def mask_columns(df: DataFrame, columns: list[str], flag: Column) -> DataFrame:
    """Replace ``columns`` by their SHA-1 where ``flag`` is true."""
    return df.withColumns({c: F.when(flag, mask_sha1(c)).otherwise(F.col(c)) for c in columns})


def _masked_view(joined: DataFrame, extra: list[str] = ()) -> DataFrame:
    masked = F.col("masked")
    cols = [F.col(c) for c in extra]
    for c in VIEW_COLUMNS:
        if c in MASKED_COLUMNS:
            cols.append(F.when(masked, mask_sha1(c)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def gdpr_secure_view(customers: DataFrame, policies: DataFrame, reader: str | Column) -> DataFrame:
    """Policy-driven view of customers for one reader.

    Rows whose trimmed upper-cased country equals one of the reader's
    country_filter values, once per stored row; names and email hashed unless
    every matching policy row has flag 0; address omitted.
    """
    policy = reader_country_policy(policies, reader).select("country_key", "masked")
    policy = checked_broadcast(policy)
    joined = customers.withColumn("country_key", norm_upper("country")).join(
        policy, "country_key", "inner"
    )
    return _masked_view(joined)


def gdpr_secure_extract_all(
    customers: DataFrame,
    policies: DataFrame,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """The policy view of every reader at once, with the reader as ``analyst_email``.

    The (reader, country) policy is broadcast when it holds at most
    ``broadcast_rows`` rows.  Otherwise the join is salted: a country key
    carries (its customers x its readers) output rows, so each customer row
    gets one of ``ceil(largest key output / rows_per_task)`` salts and the
    policy rows are repeated per salt.
    """
    policy = reader_country_policy(policies).withColumnRenamed("reader", "analyst_email")
    keyed = customers.withColumn("country_key", norm_upper("country"))
    if is_small(policy, broadcast_rows):
        joined = keyed.join(F.broadcast(policy), "country_key", "inner")
    else:
        joined = _salted_by_country(keyed, policy, rows_per_task)
    return _masked_view(joined, extra=["analyst_email"])


def _salted_by_country(customers: DataFrame, policy: DataFrame, rows_per_task: int) -> DataFrame:
    """Join on country_key, each country split into as many parts as its own output needs."""
    per_country = customers.groupBy("country_key").agg(F.count(F.lit(1)).alias("n"))
    readers = policy.groupBy("country_key").agg(F.count(F.lit(1)).alias("r"))
    parts = per_country.join(readers, "country_key").select(
        "country_key", F.ceil(F.col("n") * F.col("r") / rows_per_task).alias("_parts")
    )
    parts = materialize(parts, "country-parts")
    salted = customers.join(checked_broadcast(parts), "country_key").withColumn(
        "_salt", F.pmod(F.xxhash64("id", "creation_date", "customer_email"), "_parts")
    )
    repeated = policy.join(parts, "country_key").withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)))
    return salted.drop("_parts").join(repeated.drop("_parts"), ["country_key", "_salt"]).drop("_salt")


def write_reader_extracts(
    customers: DataFrame,
    policies: DataFrame,
    out: str,
    rows_per_file: int = DEFAULT_ROWS_PER_TASK,
    rows_per_task: int = EXTRACT_ROWS_PER_TASK,
) -> None:
    """Write :func:`gdpr_secure_extract_all` partitioned by reader, one folder per reader.

    Together the extracts are far larger than both tables, so their rows should not be
    shuffled.  Readers with the same rights see the same rows and are put into teams: the
    view is worked out and shuffled once per team, and the tasks that write the team's
    extracts copy its rows for each of its readers.  A team has as many readers as one task
    can write extracts for (``rows_per_task``); extracts of more than ``rows_per_file`` rows
    are split over several tasks.  A reader whose rights nobody shares is a team of one.
    """
    parallelism = customers.sparkSession.sparkContext.defaultParallelism
    per_country = customers.groupBy(norm_upper("country").alias("country_key")).agg(
        F.count(F.lit(1)).alias("n")
    )
    readers = (
        reader_country_policy(policies)
        .join(per_country, "country_key")
        .groupBy(F.col("reader").alias("analyst_email"))
        .agg(F.array_sort(F.collect_list(F.struct("country_key", "masked"))).alias("rights"), F.sum("n").alias("rows"))
    )
    readers = materialize(readers, "extract-readers")
    load = F.col("rows") + FILE_COST_ROWS
    total = readers.agg(F.sum(load)).first()[0] or 0
    rows_per_task = max(1, min(rows_per_task, total // (8 * parallelism)))
    parts = F.ceil(F.col("rows") / rows_per_file)
    shared = readers.groupBy("rights", "rows").agg(F.count(F.lit(1)).alias("readers")).select(
        "rights",
        "rows",
        F.monotonically_increasing_id().alias("_id"),
        parts.alias("_parts"),
        F.least("readers", F.ceil(F.col("readers") * load / parts / rows_per_task)).alias("_teams"),
    )
    shared = materialize(shared, "extract-rights")
    sums = shared.agg(F.sum(F.col("_parts") * F.col("_teams")), F.sum(F.col("rows") * F.col("_teams"))).first()
    units, view_rows = int(sums[0] or 1), int(sums[1] or 0)

    # The view takes one policy per team, as if the team were a reader.
    team = F.concat_ws("-", "_id", "_team").alias("team")
    teams = shared.withColumn("_team", _numbers("_teams")).select(team, "rights", "_parts")
    team_policies = teams.select("team", F.inline("rights")).select(
        F.col("team").alias("analyst_email"),
        F.col("country_key").alias("country_filter"),
        F.col("masked").cast("bigint").alias("gdpr_filter"),
    )
    split = max(-(-view_rows // DEFAULT_ROWS_PER_TASK), parallelism)
    view = (
        gdpr_secure_extract_all(customers.repartition(split), team_policies)
        .withColumnRenamed("analyst_email", "team")
        .join(checked_broadcast(teams.select("team", "_parts")), "team")
        .withColumn("_part", F.pmod(F.xxhash64("id", "creation_date", "customer_email"), "_parts"))
        .drop("_parts")
    )
    members = (
        readers.drop("rows")
        .join(shared, "rights")
        .withColumn("_team", F.pmod(F.xxhash64("analyst_email"), "_teams"))
        .select(team, "analyst_email", _numbers("_parts").alias("_part"))
    )
    # More tasks than pieces of work, so that few tasks get several of them.
    by = ["team", "_part"]
    (
        view.repartition(3 * units, *by)
        .join(members.repartition(3 * units, *by), by)
        .select("analyst_email", *VIEW_COLUMNS)
        .write.mode("errorifexists")
        .option("compression", "zstd")
        .partitionBy("analyst_email")
        .parquet(out)
    )


def _numbers(count: str) -> Column:
    """One row for each number from 0 to ``count`` - 1."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))


def update_policy(policies: DataFrame, reader: str | Column, country: str, flag: int) -> DataFrame:
    """``UPDATE policies SET country_filter=country, gdpr_filter=flag WHERE analyst_email=reader``."""
    hit = norm_lower("analyst_email") == norm_lower(_reader(reader))
    return policies.select(
        "analyst_email",
        F.when(hit, F.lit(country)).otherwise(F.col("country_filter")).alias("country_filter"),
        F.when(hit, F.lit(flag).cast("bigint")).otherwise(F.col("gdpr_filter")).alias("gdpr_filter"),
    )


# --- group membership -------------------------------------------------------


def normalized_memberships(memberships: DataFrame) -> DataFrame:
    """Edges member -> group, trimmed and lower-cased, repeats collapsed."""
    return memberships.select(
        norm_lower("member").alias("src"), norm_lower("group_name").alias("dst")
    ).distinct()


def reader_groups(memberships: DataFrame, reader: str | Column) -> DataFrame:
    """Every group the reader belongs to, directly or through nested groups (``group_key``)."""
    spark = memberships.sparkSession
    start = spark.range(1).select(norm_lower(_reader(reader)).alias("src"))
    return reachable_from(normalized_memberships(memberships), start).select(
        F.col("node").alias("group_key")
    )


def membership_flags(customers: DataFrame, memberships: DataFrame, reader: str | Column) -> DataFrame:
    """For each customer row: id, 'ANALYST_' + country, and whether the reader is in that group."""
    groups = checked_broadcast(reader_groups(memberships, reader).withColumn("hit", F.lit(True)))
    rows = customers.select(
        "id", F.concat(F.lit(GROUP_PREFIX), F.col("country")).alias("group_name")
    ).withColumn("group_key", norm_lower("group_name"))
    return rows.join(groups, "group_key", "left").select(
        "id",
        "group_name",
        F.when(F.col("group_name").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.coalesce(F.col("hit"), F.lit(False)))
        .alias("is_member"),
    )


def group_secure_view(customers: DataFrame, memberships: DataFrame, reader: str | Column) -> DataFrame:
    """Customer rows whose 'ANALYST_' + country (as stored) names a group of the reader."""
    groups = checked_broadcast(reader_groups(memberships, reader))
    rows = customers.withColumn(
        "group_key", norm_lower(F.concat(F.lit(GROUP_PREFIX), F.col("country")))
    )
    return rows.join(groups, "group_key", "left_semi").select(*CUSTOMER_COLUMNS)


# --- reports over all readers -----------------------------------------------


def policy_coverage_report(customers: DataFrame, policies: DataFrame) -> DataFrame:
    """Per customer country: rows, and how many analysts see it clear or masked."""
    per_country = customers.groupBy(norm_upper("country").alias("country")).agg(
        F.count(F.lit(1)).alias("customer_rows")
    )
    readers = reader_country_policy(policies).groupBy(F.col("country_key").alias("country")).agg(
        F.count(F.when(~F.col("masked"), 1)).alias("clear_readers"),
        F.count(F.when(F.col("masked"), 1)).alias("masked_readers"),
    )
    return per_country.join(readers, per_country["country"].eqNullSafe(readers["country"]), "left").select(
        per_country["country"],
        "customer_rows",
        F.coalesce("clear_readers", F.lit(0)).cast("bigint").alias("clear_readers"),
        F.coalesce("masked_readers", F.lit(0)).cast("bigint").alias("masked_readers"),
    )


def reader_exposure_report(customers: DataFrame, policies: DataFrame) -> DataFrame:
    """Per analyst: rows the policy view gives them, how many in clear text, and countries.

    The customer table is first reduced to one count per country, so the
    per-reader join works on (reader, country) pairs, not on customer rows.
    """
    per_country = customers.groupBy(norm_upper("country").alias("country_key")).agg(
        F.count(F.lit(1)).alias("n")
    ).where(F.col("country_key").isNotNull())
    policy = reader_country_policy(policies)
    readers = policies.select(norm_lower("analyst_email").alias("analyst_email")).distinct()
    visible = policy.join(per_country, "country_key", "inner").groupBy(
        F.col("reader").alias("analyst_email")
    ).agg(
        F.sum("n").alias("visible_rows"),
        F.sum(F.when(~F.col("masked"), F.col("n")).otherwise(0)).alias("clear_rows"),
        F.count("country_key").alias("countries"),
    )
    return readers.join(visible, "analyst_email", "left").select(
        "analyst_email",
        F.coalesce("visible_rows", F.lit(0)).cast("bigint").alias("visible_rows"),
        F.coalesce("clear_rows", F.lit(0)).cast("bigint").alias("clear_rows"),
        F.coalesce("countries", F.lit(0)).cast("bigint").alias("countries"),
    )


def policy_conflicts(policies: DataFrame) -> DataFrame:
    """Analysts whose policy rows disagree: number of distinct variants and their countries."""
    variants = policies.select(
        norm_lower("analyst_email").alias("analyst_email"),
        norm_upper("country_filter").alias("country"),
        F.col("gdpr_filter"),
    ).distinct()
    return (
        variants.groupBy("analyst_email")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.array_sort(F.collect_set("country")).alias("countries"),
        )
        .where(F.col("variants") >= 2)
    )


def create_secure_view(
    spark,
    name: str,
    customers: DataFrame,
    policies: DataFrame,
    reader: str | Column | None = None,
) -> DataFrame:
    """``CREATE OR REPLACE TEMP VIEW name AS`` the policy view, bound to ``reader``.

    Without a reader the view is bound to ``current_user()`` of the session.
    The view is re-evaluated at each read, so policy changes show at once.
    """
    view = gdpr_secure_view(customers, policies, reader if reader is not None else F.current_user())
    view.createOrReplaceTempView(name)
    return spark.table(name)


def policy_history(policies: DataFrame, changes: DataFrame) -> DataFrame:
    """Validity intervals of every analyst's policy.

    The starting rows of ``policies`` are valid from the beginning (NULL
    ``valid_from``) until the analyst's first change; each change is valid
    from its ``changed_at`` until the next change of the same analyst (ties
    ordered by ``change_id``), the last one open-ended (NULL ``valid_to``).
    Analysts are keyed by trimmed lower-case email.  A window per analyst
    orders only that analyst's changes, a few rows each.
    """
    key = norm_lower("analyst_email")
    steps = changes.select(
        key.alias("analyst_email"),
        "country_filter",
        "gdpr_filter",
        F.col("changed_at").alias("valid_from"),
        "change_id",
    )
    w = Window.partitionBy("analyst_email").orderBy("valid_from", "change_id")
    changed = steps.withColumn("valid_to", F.lead("valid_from").over(w))
    first = steps.groupBy("analyst_email").agg(F.min("valid_from").alias("valid_to"))
    initial = (
        policies.select(key.alias("analyst_email"), "country_filter", "gdpr_filter")
        .join(first, "analyst_email", "left")
        .select(
            "analyst_email",
            "country_filter",
            "gdpr_filter",
            F.lit(None).cast("timestamp").alias("valid_from"),
            "valid_to",
            F.lit(None).cast("bigint").alias("change_id"),
        )
    )
    cols = ["analyst_email", "country_filter", "gdpr_filter", "valid_from", "valid_to", "change_id"]
    return initial.select(*cols).unionByName(changed.select(*cols))


def policy_impact(customers: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Customer rows that readers gain or lose when the policy table changes from ``before`` to ``after``.

    A country can open, close, or change between masked and clear text for a reader.
    The rows that each such turn adds and removes are worked out once, not for each
    reader, and only for countries where there is one; readers then get those of theirs.
    """
    none = F.lit(None).cast("boolean")
    old, new = (reader_country_policy(p) for p in (before, after))
    both = old.select("reader", "country_key", F.col("masked").alias("was"), none.alias("now")).unionByName(
        new.select("reader", "country_key", none.alias("was"), F.col("masked").alias("now"))
    )
    turns = both.groupBy("reader", "country_key").agg(F.max("was").alias("was"), F.max("now").alias("now"))
    state = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("none"))
    turn = F.concat_ws("/", state("was"), state("now"), "country_key")
    turns = materialize(turns.where(~F.col("was").eqNullSafe(F.col("now"))).withColumn("turn", turn), "policy-turns")

    kinds = checked_broadcast(turns.select("turn", "country_key", "was", "now").distinct())
    rows = customers.withColumn("country_key", norm_upper("country")).join(kinds, "country_key")
    lost, gained = (_masked_view(rows.where(F.col(c).isNotNull()).withColumn("masked", F.col(c)), extra=["turn"]) for c in ("was", "now"))
    changes = materialize(extract_changes(lost, gained), "policy-changes")
    readers = turns.select("turn", F.col("reader").alias("analyst_email"))
    return multiplied(changes, readers, "turn").select("change", "analyst_email", *VIEW_COLUMNS)


def extract_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows gained and lost between two versions of an extract.

    Multiset difference in both directions with one aggregation: rows of
    ``before`` count -1 and rows of ``after`` +1, grouped by every column; a
    non-zero sum is that many rows added (positive) or removed (negative).
    A row present twice before and once after is reported once as removed.
    Output: ``change`` ('added' or 'removed') and the extract columns.
    """
    cols = after.columns
    signed = before.select(*cols, F.lit(-1).alias("_d")).unionByName(after.select(*cols, F.lit(1).alias("_d")))
    net = signed.groupBy(*cols).agg(F.sum("_d").alias("_n")).where(F.col("_n") != 0)
    copies = F.explode(F.array_repeat(F.lit(1), F.abs(F.col("_n")).cast("int")))
    return net.select(
        F.when(F.col("_n") > 0, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        *cols,
        copies.alias("_copy"),
    ).drop("_copy")
