"""Table-maintenance jobs: loads, upserts, cleanup, erasure, exports and generated values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custos.functions.text import norm_lower, principal_namespace as namespace_expr
from custos.operators import customers as cust
from custos.operators import anonymity, generate, release, security
from custos.plans.security import DEFAULT_READER_SQL, default_reader
from custos.operators.mutations import (
    earliest_per_key,
    latest_per_key,
    merge_insert_only,
    merge_upsert,
    update_where,
)
from custos.session import work_dir
from custos.sources import files, versioned
from custos.sources.tables import read_table

POLICY_DDL = "analyst_email string, country_filter string, gdpr_filter bigint"


# --- customers ----------------------------------------------------------------


def customer_file_load(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Load landed customer rows into the typed table, skipping files already loaded.

    The landed rows are the ``customers`` table of the folder (each row tagged
    with its landing file).  Running the load again adds nothing.
    """
    target = target or work_dir(spark, "customers")
    landed = read_table(spark, base, "customers")
    return files.load_new_files(landed, target, cust.CUSTOMER_DDL).select(*cust.CUSTOMER_COLUMNS)


CUSTOMER_FILE_LOAD_SQL = f"SELECT {', '.join(cust.CUSTOMER_COLUMNS)} FROM customers"


def customer_validation(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Quarantine customer rows that break the table rules; load the valid rows.

    Writes ``<out>/customers`` (valid rows, typed) and ``<out>/quarantine``
    (failing rows with reasons) and returns the quarantine.
    """
    out = out or work_dir(spark, "customer_validation")
    checked = cust.validation_reasons(read_table(spark, base, "customers"))
    versioned.write(checked.where(F.size("reasons") == 0).select(*cust.CUSTOMER_COLUMNS), f"{out}/customers")
    versioned.write(checked.where(F.size("reasons") > 0), f"{out}/quarantine")
    return versioned.read(spark, f"{out}/quarantine").select("id", "source_file", "reasons")


CUSTOMER_VALIDATION_SQL = """
WITH r AS (
  SELECT id, source_file, list_sort(list_filter([
    CASE WHEN age_group IS NOT NULL AND (isnan(age_group) OR age_group <> floor(age_group)
              OR age_group < 0 OR age_group > 10) THEN 'age_group' END,
    CASE WHEN country IS NULL OR upper(trim(country)) NOT IN ('FR', 'USA', 'SPAIN') THEN 'country' END,
    CASE WHEN creation_date IS NULL
              OR NOT regexp_full_match(creation_date, '\\d{2}-\\d{2}-\\d{4} \\d{2}:\\d{2}:\\d{2}')
              OR try_strptime(creation_date, '%m-%d-%Y %H:%M:%S') IS NULL THEN 'creation_date' END,
    CASE WHEN gender IS NOT NULL AND gender NOT IN (0, 1) THEN 'gender' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM customers)
SELECT * FROM r WHERE len(reasons) > 0
"""


def customer_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Customer rows without repeats that differ only in their landing file."""
    return cust.dedup_landed(read_table(spark, base, "customers"))


CUSTOMER_DEDUP_SQL = f"SELECT DISTINCT {', '.join(cust.CUSTOMER_COLUMNS)} FROM customers"


def customer_upsert_corrections(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Apply correction files to the loaded customers by id and write the merged table."""
    out = out or work_dir(spark, "customers_corrected")
    merged = cust.upsert_corrections(read_table(spark, base, "customers"))
    versioned.write(merged, out)
    return versioned.read(spark, out)


_COLS = ", ".join(cust.CUSTOMER_COLUMNS)
CUSTOMER_UPSERT_CORRECTIONS_SQL = f"""
WITH s AS (SELECT DISTINCT {_COLS} FROM customers WHERE contains(source_file, '/corrections-')),
t AS (SELECT DISTINCT {_COLS} FROM customers WHERE NOT contains(source_file, '/corrections-'))
SELECT t.* FROM t WHERE t.id IS NULL OR t.id NOT IN (SELECT id FROM s WHERE id IS NOT NULL)
UNION ALL
SELECT s.* FROM s JOIN t ON s.id = t.id
UNION ALL
SELECT s.* FROM s WHERE s.id IS NULL OR s.id NOT IN (SELECT id FROM t WHERE id IS NOT NULL)
"""


def default_erasure_emails(spark: SparkSession, base: str, n: int = 3) -> list[str]:
    """The ``n`` smallest customer emails (trimmed, lower-cased): a stand-in erasure request."""
    rows = (
        read_table(spark, base, "customers")
        .select(norm_lower("customer_email").alias("e"))
        .where(F.col("e").isNotNull())
        .distinct()
        .orderBy("e")
        .limit(n)
        .collect()
    )
    return [r["e"] for r in rows]


def customer_erasure(
    spark: SparkSession, base: str, emails: list[str] | None = None, out: str | None = None
) -> DataFrame:
    """Delete every customer row of the given emails and rewrite the table without them."""
    emails = emails if emails is not None else default_erasure_emails(spark, base)
    out = out or work_dir(spark, "customers_erased")
    request = spark.createDataFrame([(e,) for e in emails], "email string")
    versioned.write(cust.erase_emails(read_table(spark, base, "customers"), request), out)
    return versioned.read(spark, out)


CUSTOMER_ERASURE_SQL = """
WITH e AS (SELECT DISTINCT lower(trim(customer_email)) AS e FROM customers
           WHERE customer_email IS NOT NULL ORDER BY 1 LIMIT 3)
SELECT * FROM customers
WHERE customer_email IS NULL OR lower(trim(customer_email)) NOT IN (SELECT e FROM e)
"""


def customer_country_cleanup(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Trim and upper-case country codes in place (a new published version of the table)."""
    out = out or work_dir(spark, "customers_clean")
    versioned.write(cust.clean_countries(read_table(spark, base, "customers")), out)
    return versioned.read(spark, out)


CUSTOMER_COUNTRY_CLEANUP_SQL = """
SELECT id, creation_date, customer_firstname, customer_lastname, upper(trim(country)) AS country,
       customer_email, address, gender, age_group, source_file FROM customers
"""


def customer_creation_date_cleanup(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Bring creation dates to the month-first form in place (a new published version of the table)."""
    out = out or work_dir(spark, "customers_dated")
    versioned.write(cust.clean_creation_dates(read_table(spark, base, "customers")), out)
    return versioned.read(spark, out)


CUSTOMER_CREATION_DATE_CLEANUP_SQL = r"""
WITH d AS (SELECT *, regexp_replace(creation_date, '^\s+|\s+$', '', 'g') AS t FROM customers)
SELECT id,
       CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d') AND try_strptime(replace(t, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL
            THEN strftime(try_strptime(replace(t, 'T', ' '), '%Y-%m-%d %H:%M:%S'), '%m-%d-%Y %H:%M:%S')
            WHEN regexp_full_match(t, '\d\d-\d\d-\d{4} \d\d:\d\d:\d\d') AND try_strptime(t, '%m-%d-%Y %H:%M:%S') IS NOT NULL THEN t
            ELSE creation_date END AS creation_date,
       customer_firstname, customer_lastname, country, customer_email, address, gender, age_group, source_file FROM d
"""


def reidentification_report(spark: SparkSession, base: str) -> DataFrame:
    """How many customers the columns that masking leaves readable would single out."""
    return cust.reidentification(read_table(spark, base, "customers"))


REIDENTIFICATION_REPORT_SQL = """
WITH c AS (SELECT DISTINCT id, creation_date, upper(trim(country)) AS country, gender, age_group FROM customers),
s AS (SELECT unnest(range(1, 16)) AS s),
g AS (SELECT s, count(DISTINCT id) AS n, min(id) AS id FROM c, s
      GROUP BY s, CASE WHEN s & 8 > 0 THEN creation_date END, CASE WHEN s & 4 > 0 THEN country END,
               CASE WHEN s & 2 > 0 THEN gender END, CASE WHEN s & 1 > 0 THEN age_group END)
SELECT concat_ws(',', CASE WHEN s & 8 > 0 THEN 'creation_date' END, CASE WHEN s & 4 > 0 THEN 'country' END,
                 CASE WHEN s & 2 > 0 THEN 'gender' END, CASE WHEN s & 1 > 0 THEN 'age_group' END) AS visible_columns,
       (SELECT count(DISTINCT id) FROM c) AS people,
       count(DISTINCT id) FILTER (WHERE n = 1) AS unique_people, min(n) AS smallest_group
FROM g GROUP BY s
"""


def customers_json_export(spark: SparkSession, base: str, root: str | None = None,
                          files_count: int = 3) -> DataFrame:
    """Publish the customers table as a new export of ``files_count`` JSON-lines files; read it back.

    The export replaces the previous one under ``root`` by publishing a fresh
    folder (nothing is deleted, see :func:`custos.sources.files.publish_json_export`).
    """
    root = root or work_dir(spark, "customers_json")
    customers = read_table(spark, base, "customers")
    folder = files.publish_json_export(customers, root, files_count)
    return spark.read.schema(customers.schema).json(folder)


CUSTOMERS_JSON_EXPORT_SQL = "SELECT * FROM customers"


def file_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Files under the table folder with path, size and modification time."""
    return files.file_inventory(spark, base)


# --- policies -----------------------------------------------------------------


def policy_table_load(spark: SparkSession, base: str, reader: str | None = None,
                      target: str | None = None) -> DataFrame:
    """Build the policy table: insert unseen analysts, then upsert the reader's row as (FR, 0)."""
    reader = reader if reader is not None else default_reader(spark, base)
    target = target or work_dir(spark, "analyst_permissions")
    versioned.create_if_absent(spark, target, POLICY_DDL)
    landed = read_table(spark, base, "analyst_permissions")
    step1 = merge_insert_only(versioned.read(spark, target), landed, "analyst_email", key_fn=norm_lower)
    versioned.write(step1, target)
    own = {"analyst_email": reader.strip().lower(), "country_filter": "FR", "gdpr_filter": 0}
    me = spark.createDataFrame([tuple(own.values())], POLICY_DDL)
    current = versioned.read(spark, target)
    updated = update_where(current, norm_lower("analyst_email") == own["analyst_email"], {c: F.lit(v) for c, v in own.items()})
    missing = me.join(
        current.select(norm_lower("analyst_email").alias("analyst_email")), "analyst_email", "left_anti"
    )
    versioned.write(updated.unionByName(missing), target)
    return versioned.read(spark, target)


POLICY_TABLE_LOAD_SQL = f"""
WITH r AS (SELECT {DEFAULT_READER_SQL} AS r)
SELECT CASE WHEN lower(trim(analyst_email)) = (SELECT r FROM r) THEN (SELECT r FROM r) ELSE analyst_email END AS analyst_email,
       CASE WHEN lower(trim(analyst_email)) = (SELECT r FROM r) THEN 'FR' ELSE country_filter END AS country_filter,
       CASE WHEN lower(trim(analyst_email)) = (SELECT r FROM r) THEN 0 ELSE gdpr_filter END AS gdpr_filter
FROM analyst_permissions
UNION ALL
SELECT (SELECT r FROM r), 'FR', 0
WHERE NOT EXISTS (SELECT 1 FROM analyst_permissions WHERE lower(trim(analyst_email)) = (SELECT r FROM r))
"""


def _changes_latest(changes: DataFrame) -> DataFrame:
    return latest_per_key(
        changes,
        norm_lower("analyst_email"),
        ["changed_at", "change_id"],
        ["country_filter", "gdpr_filter"],
    ).withColumnRenamed("_k", "analyst_email")


def policy_upsert_changes(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Apply each analyst's latest change to the policy table (update their rows or insert)."""
    out = out or work_dir(spark, "analyst_permissions")
    policies = read_table(spark, base, "analyst_permissions")
    source = _changes_latest(read_table(spark, base, "policy_changes"))
    versioned.write(merge_upsert(policies, source, "analyst_email", key_fn=norm_lower, check_unique=False), out)
    return versioned.read(spark, out)


POLICY_UPSERT_CHANGES_SQL = """
WITH s AS (SELECT k AS analyst_email, country_filter, gdpr_filter FROM (
  SELECT lower(trim(analyst_email)) AS k, country_filter, gdpr_filter,
         row_number() OVER (PARTITION BY lower(trim(analyst_email)) ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM policy_changes) WHERE rn = 1)
SELECT coalesce(s.analyst_email, p.analyst_email) AS analyst_email,
       CASE WHEN s.analyst_email IS NOT NULL THEN s.country_filter ELSE p.country_filter END AS country_filter,
       CASE WHEN s.analyst_email IS NOT NULL THEN s.gdpr_filter ELSE p.gdpr_filter END AS gdpr_filter
FROM analyst_permissions p LEFT JOIN s ON lower(trim(p.analyst_email)) = s.analyst_email
UNION ALL
SELECT * FROM s WHERE s.analyst_email NOT IN (
  SELECT lower(trim(analyst_email)) FROM analyst_permissions WHERE analyst_email IS NOT NULL)
"""


def policy_insert_new_analysts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Add analysts known only from the change log (their earliest change); others untouched."""
    out = out or work_dir(spark, "analyst_permissions")
    policies = read_table(spark, base, "analyst_permissions")
    first = earliest_per_key(
        read_table(spark, base, "policy_changes"),
        norm_lower("analyst_email"),
        ["changed_at", "change_id"],
        ["country_filter", "gdpr_filter"],
    ).withColumnRenamed("_k", "analyst_email")
    versioned.write(merge_insert_only(policies, first, "analyst_email", key_fn=norm_lower), out)
    return versioned.read(spark, out)


POLICY_INSERT_NEW_ANALYSTS_SQL = """
WITH f AS (SELECT k AS analyst_email, country_filter, gdpr_filter FROM (
  SELECT lower(trim(analyst_email)) AS k, country_filter, gdpr_filter,
         row_number() OVER (PARTITION BY lower(trim(analyst_email)) ORDER BY changed_at, change_id) AS rn
  FROM policy_changes) WHERE rn = 1)
SELECT analyst_email, country_filter, gdpr_filter FROM analyst_permissions
UNION ALL
SELECT * FROM f WHERE analyst_email NOT IN (
  SELECT lower(trim(analyst_email)) FROM analyst_permissions WHERE analyst_email IS NOT NULL)
"""


def principal_namespace(spark: SparkSession, base: str, prefix: str = "demos_") -> DataFrame:
    """Each analyst's personal catalog name derived from their email."""
    emails = read_table(spark, base, "analyst_permissions").select("analyst_email").distinct()
    return emails.select("analyst_email", namespace_expr("analyst_email", prefix).alias("catalog_name"))


PRINCIPAL_NAMESPACE_SQL = """
SELECT DISTINCT analyst_email,
       'demos_' || regexp_replace(
         CASE WHEN regexp_extract(analyst_email, '(?s)^(.+)@[^@]*$', 1) <> ''
              THEN regexp_extract(analyst_email, '(?s)^(.+)@[^@]*$', 1) ELSE analyst_email END,
         '[^\\p{L}\\p{Nd}_]+', '_', 'g') AS catalog_name
FROM analyst_permissions
"""


def directory_principals(spark: SparkSession, base: str, domain: str = "corp.example.com") -> DataFrame:
    """User principals of one mail domain, lower-cased."""
    return generate.domain_users(read_table(spark, base, "memberships"), domain)


DIRECTORY_PRINCIPALS_SQL = """
SELECT DISTINCT lower(trim(member)) AS email FROM memberships
WHERE contains(member, '@') AND regexp_extract(lower(trim(member)), '@([^@]*)$', 1) = 'corp.example.com'
"""


def generate_policies(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """A random, repeatable policy row per directory user."""
    return generate.generate_policies(read_table(spark, base, "memberships"), seed)


GENERATE_POLICIES_SQL = """
WITH u AS (SELECT DISTINCT lower(trim(member)) AS e FROM memberships WHERE contains(member, '@'))
SELECT e AS analyst_email,
       (['FR', 'USA', 'SPAIN'])[(('0x' || substr(md5('42:country:' || e), 1, 8))::BIGINT % 3) + 1] AS country_filter,
       (('0x' || substr(md5('42:gdpr:' || e), 1, 8))::BIGINT % 2) AS gdpr_filter
FROM u
"""


def generate_uuids(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """A repeatable random UUID for every customer row."""
    return generate.generate_uuids(read_table(spark, base, "customers"), "id", seed)


def policy_history(spark: SparkSession, base: str) -> DataFrame:
    """Validity intervals of each analyst's policy, from the starting table and the change log."""
    from custos.operators.security import policy_history as history

    return history(read_table(spark, base, "analyst_permissions"), read_table(spark, base, "policy_changes"))


POLICY_HISTORY_SQL = """
WITH c AS (SELECT lower(trim(analyst_email)) AS analyst_email, country_filter, gdpr_filter,
                  changed_at AS valid_from, change_id FROM policy_changes)
SELECT p.analyst_email, p.country_filter, p.gdpr_filter, NULL::TIMESTAMPTZ AS valid_from,
       (SELECT min(valid_from) FROM c WHERE c.analyst_email = p.analyst_email) AS valid_to, NULL::BIGINT AS change_id
FROM (SELECT lower(trim(analyst_email)) AS analyst_email, country_filter, gdpr_filter FROM analyst_permissions) p
UNION ALL
SELECT analyst_email, country_filter, gdpr_filter, valid_from,
       lead(valid_from) OVER (PARTITION BY analyst_email ORDER BY valid_from, change_id) AS valid_to, change_id
FROM c
"""


def policy_change_impact(spark: SparkSession, base: str) -> DataFrame:
    """Rows each reader gains or loses in the policy view when the change log is applied.

    The starting policy table is compared with the one in which the latest
    change per analyst has been upserted (as in :func:`policy_upsert_changes`);
    customers are read only for the readers' countries that differ.
    """
    customers = read_table(spark, base, "customers")
    policies = read_table(spark, base, "analyst_permissions")
    source = _changes_latest(read_table(spark, base, "policy_changes"))
    changed = merge_upsert(policies, source, "analyst_email", key_fn=norm_lower, check_unique=False)
    return security.policy_impact(customers, policies, changed)


def customer_release(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Publish each country's customers once in clear text and once masked; return the published rows."""
    root = root or work_dir(spark, "customer_release")
    policies = read_table(spark, base, "analyst_permissions")
    source = _changes_latest(read_table(spark, base, "policy_changes"))
    current = merge_upsert(policies, source, "analyst_email", key_fn=norm_lower, check_unique=False)
    release.publish(read_table(spark, base, "customers"), current, root)
    return release.read(spark, root, "customers")


CUSTOMER_RELEASE_SQL = f"""
WITH d AS (SELECT DISTINCT {', '.join(cust.CUSTOMER_COLUMNS)}, contains(source_file, '/corrections-') AS fix FROM customers),
n AS (SELECT id, count(*) AS n FROM d WHERE fix GROUP BY id),
c AS (SELECT d.* FROM d LEFT JOIN n USING (id) WHERE CASE WHEN fix THEN n = 1 ELSE n IS DISTINCT FROM 1 END),
p AS (SELECT DISTINCT upper(trim(country_filter)) AS country, masked FROM (
  SELECT country_filter, bool_or(coalesce(gdpr_filter <> 0, true)) OVER (PARTITION BY lower(trim(analyst_email)), upper(trim(country_filter))) AS masked
  FROM ({POLICY_UPSERT_CHANGES_SQL})) WHERE country_filter IS NOT NULL)
SELECT p.country, masked, id, creation_date, gender, age_group,
  CASE WHEN masked THEN sha1(customer_firstname) ELSE customer_firstname END AS customer_firstname,
  CASE WHEN masked THEN sha1(customer_lastname) ELSE customer_lastname END AS customer_lastname,
  CASE WHEN masked THEN sha1(customer_email) ELSE customer_email END AS customer_email
FROM c JOIN p ON upper(trim(c.country)) = p.country
"""


_EXTRACT_SQL = """
SELECT p.reader AS analyst_email, c.id, c.creation_date, c.country, c.gender, c.age_group,
  CASE WHEN p.masked THEN sha1(c.customer_firstname) ELSE c.customer_firstname END AS customer_firstname,
  CASE WHEN p.masked THEN sha1(c.customer_lastname) ELSE c.customer_lastname END AS customer_lastname,
  CASE WHEN p.masked THEN sha1(c.customer_email) ELSE c.customer_email END AS customer_email
FROM customers c JOIN (
  SELECT lower(trim(analyst_email)) AS reader, upper(trim(country_filter)) AS country_key,
         bool_or(coalesce(gdpr_filter <> 0, true)) AS masked
  FROM {policies} WHERE country_filter IS NOT NULL GROUP BY 1, 2) p
ON upper(trim(c.country)) = p.country_key
"""

POLICY_CHANGE_IMPACT_SQL = f"""
WITH changed AS ({POLICY_UPSERT_CHANGES_SQL}),
b AS ({_EXTRACT_SQL.format(policies="analyst_permissions")}),
a AS ({_EXTRACT_SQL.format(policies="changed")})
SELECT 'added' AS change, * FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)
UNION ALL
SELECT 'removed' AS change, * FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)
"""


def customer_anonymous_groups(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Customers in groups of at least ``k`` people, described only by the bounds of their values."""
    return anonymity.anonymous_groups(read_table(spark, base, "customers"), k)
