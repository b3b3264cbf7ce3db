"""Audit-log jobs over a table folder: refinement, per-service datasets and reports.

``audit_events`` in the folder plays the bronze table.  Reports read the
silver rows of the catalog service.  ``*_SQL`` constants state the same
results in SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custos.operators import active_users, audit, audit_analytics
from custos.operators.entitlements import GRANT_COLUMNS, merge_grants
from custos.session import work_dir
from custos.sources import versioned
from custos.sources.layout import sized_write
from custos.sources.tables import read_table
from custos.streaming import schema_store

_SILVER_SQL = """
SELECT *, lower(trim(userIdentity.email)) AS email,
       make_timestamp("timestamp" * 1000) AS date_time,
       CAST(make_timestamp("timestamp" * 1000) AS DATE) AS date
FROM audit_events
"""
_CATALOG_LOG_SQL = f"SELECT * FROM ({_SILVER_SQL}) WHERE serviceName = 'dataCatalog'"
_CREDENTIAL_SQL = (
    f"SELECT * FROM ({_CATALOG_LOG_SQL}) WHERE actionName = 'generateTemporaryTableCredential'"
)


def _bronze(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "audit_events")


def _catalog_log(spark: SparkSession, base: str) -> DataFrame:
    return audit.service_log(audit.silver(_bronze(spark, base)))


def audit_silver(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the silver table (bronze plus email, date_time, date) in a folder for each date, and return it."""
    out = out or work_dir(spark, "audit_silver")
    silver = audit.silver(_bronze(spark, base))
    path = versioned.new_folder(spark, out)
    sized_write(silver, "date", path)
    versioned.publish(spark, out, path)
    return versioned.read(spark, out, schema=silver.schema)


AUDIT_SILVER_SQL = _SILVER_SQL


def audit_split_by_service(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One silver dataset per service (lower-cased name) and its row count.

    The datasets are the partitions of one write partitioned by the
    lower-cased service name, with files sized from per-service counts so a
    dominant service is written by many tasks and small ones share tasks.
    Every dataset is then granted ALL PRIVILEGES to ``account users`` in the
    job's grant table.
    """
    out = out or work_dir(spark, "audit_by_service")
    silver = audit.silver(_bronze(spark, base)).withColumn("service_table", F.lower("serviceName"))
    sized_write(silver, "service_table", f"{out}/datasets")
    written = spark.read.schema(silver.schema).parquet(f"{out}/datasets")
    sizes = written.groupBy("service_table").agg(F.count(F.lit(1)).alias("rows"))
    grants_root = f"{out}/grants"
    versioned.create_if_absent(spark, grants_root, ", ".join(f"{c} string" for c in GRANT_COLUMNS))
    new = sizes.select(
        F.lit("account users").alias("principal"),
        F.lit("ALL PRIVILEGES").alias("privilege"),
        F.lit("TABLE").alias("object_type"),
        F.concat(F.lit("audit_log."), F.col("service_table")).alias("object_name"),
    )
    versioned.write(merge_grants(versioned.read(spark, grants_root), new), grants_root)
    return sizes


AUDIT_SPLIT_BY_SERVICE_SQL = """
SELECT lower(serviceName) AS service_table, count(*) AS "rows" FROM audit_events GROUP BY 1
"""


def audit_workspaces(spark: SparkSession, base: str) -> DataFrame:
    """Distinct workspaces that delivered audit records, ascending."""
    return audit.workspaces(_bronze(spark, base))


AUDIT_WORKSPACES_SQL = "SELECT DISTINCT workspaceId FROM audit_events ORDER BY workspaceId"


def audit_services(spark: SparkSession, base: str) -> DataFrame:
    """Distinct services, descending."""
    return audit.services(_bronze(spark, base))


AUDIT_SERVICES_SQL = "SELECT DISTINCT serviceName FROM audit_events ORDER BY serviceName DESC"


def audit_actions(spark: SparkSession, base: str) -> DataFrame:
    """Distinct actions of the catalog service, ascending."""
    return audit.actions(_catalog_log(spark, base))


AUDIT_ACTIONS_SQL = f"SELECT DISTINCT actionName FROM ({_CATALOG_LOG_SQL}) ORDER BY actionName NULLS FIRST"


def audit_action_counts(spark: SparkSession, base: str) -> DataFrame:
    """How often each catalog action occurs, most frequent first."""
    return audit.action_counts(_catalog_log(spark, base))


AUDIT_ACTION_COUNTS_SQL = f"""
SELECT actionName, count(actionName) AS actionCount FROM ({_CATALOG_LOG_SQL})
GROUP BY 1 ORDER BY 2 DESC
"""


def audit_table_requests(spark: SparkSession, base: str) -> DataFrame:
    """Every table-credential request, newest first."""
    return audit.table_requests(_catalog_log(spark, base))


AUDIT_TABLE_REQUESTS_SQL = f"""
SELECT date_time, email, actionName, requestParams['operation'] AS operation,
       requestParams['is_permissions_enforcing_client'] AS pe_client,
       requestParams['table_full_name'] AS table_name, response.errorMessage AS error
FROM ({_CREDENTIAL_SQL}) ORDER BY date_time DESC
"""


def audit_daily_table_access(spark: SparkSession, base: str) -> DataFrame:
    """Requests per user, day, operation and table, latest day first."""
    return audit.daily_table_access(_catalog_log(spark, base))


AUDIT_DAILY_TABLE_ACCESS_SQL = f"""
SELECT email, date, requestParams['operation'] AS operation,
       requestParams['table_full_name'] AS table_name, count(actionName) AS queries
FROM ({_CREDENTIAL_SQL}) GROUP BY 1, 2, 3, 4 ORDER BY date DESC
"""


def audit_active_users(spark: SparkSession, base: str) -> DataFrame:
    """Catalog actions per user, most active first."""
    return audit.active_users(_catalog_log(spark, base))


AUDIT_ACTIVE_USERS_SQL = f"""
SELECT email, count(actionName) AS numActions FROM ({_CATALOG_LOG_SQL}) GROUP BY 1 ORDER BY 2 DESC
"""


def audit_error_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per service and action: requests, failures, unknown status, failure share."""
    return audit.error_rates(_bronze(spark, base))


AUDIT_ERROR_RATES_SQL = """
SELECT serviceName, actionName, count(*) AS requests,
       count(*) FILTER (WHERE response.statusCode IS NOT NULL AND response.statusCode <> 200) AS failures,
       count(*) FILTER (WHERE response.statusCode IS NULL) AS unknown,
       (count(*) FILTER (WHERE response.statusCode IS NOT NULL AND response.statusCode <> 200))::DOUBLE
         / count(*) AS failure_rate
FROM audit_events GROUP BY 1, 2
"""


def audit_late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Records delivered on a later day than they happened, per workspace and delay."""
    return audit.late_arrivals(_bronze(spark, base))


AUDIT_LATE_ARRIVALS_SQL = """
WITH d AS (
  SELECT workspaceId,
         (CAST(regexp_extract(source_file, 'date=(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE)
          - CAST(make_timestamp("timestamp" * 1000) AS DATE))::INTEGER AS delay_days
  FROM audit_events)
SELECT workspaceId, delay_days, count(*) AS records FROM d WHERE delay_days >= 1 GROUP BY 1, 2
"""


def audit_local_time(spark: SparkSession, base: str, zone: str = "Europe/Paris") -> DataFrame:
    """Local wall-clock time and date of each record in ``zone``."""
    return audit.local_time(_bronze(spark, base), zone)


AUDIT_LOCAL_TIME_SQL = """
SELECT requestId,
       (make_timestamp("timestamp" * 1000)::TIMESTAMPTZ AT TIME ZONE 'Europe/Paris') AS local_time,
       CAST(make_timestamp("timestamp" * 1000)::TIMESTAMPTZ AT TIME ZONE 'Europe/Paris' AS DATE) AS local_date
FROM audit_events
"""


def audit_prune_params(spark: SparkSession, base: str) -> DataFrame:
    """Request parameters without NULL or empty values."""
    return audit.prune_params(_bronze(spark, base))


AUDIT_PRUNE_PARAMS_SQL = """
SELECT requestId,
       map_from_entries(list_filter(map_entries(requestParams), lambda e: e.value IS NOT NULL AND e.value <> '')) AS params
FROM audit_events
"""


def audit_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One record per requestId (smallest source_file wins)."""
    return audit.dedup_by_request(_bronze(spark, base))


AUDIT_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY requestId ORDER BY source_file NULLS FIRST,
           "timestamp" NULLS FIRST, serviceName NULLS FIRST, actionName NULLS FIRST, workspaceId NULLS FIRST,
           sessionId NULLS FIRST, sourceIPAddress NULLS FIRST, userAgent NULLS FIRST, version NULLS FIRST,
           auditLevel NULLS FIRST, accountId NULLS FIRST, sourceRegion NULLS FIRST,
           userIdentity.email NULLS FIRST, response.statusCode NULLS FIRST, response.errorMessage NULLS FIRST,
           response.result NULLS FIRST) AS rn FROM audit_events)
WHERE rn = 1
"""


def denied_access_report(spark: SparkSession, base: str) -> DataFrame:
    """Refused catalog requests (status 403) per user and table."""
    return audit.denied_access(_bronze(spark, base))


DENIED_ACCESS_REPORT_SQL = """
SELECT lower(trim(userIdentity.email)) AS email,
       lower(trim(coalesce(requestParams['table_full_name'], requestParams['full_name_arg']))) AS table_name,
       count(*) AS denials, min(make_timestamp("timestamp" * 1000)) AS first_denied,
       max(make_timestamp("timestamp" * 1000)) AS last_denied
FROM audit_events WHERE serviceName = 'dataCatalog' AND response.statusCode = 403 GROUP BY 1, 2
"""


def audit_parse_permission_changes(spark: SparkSession, base: str) -> DataFrame:
    """One row per principal and privilege added or removed by permission changes."""
    return audit.parse_permission_changes(_bronze(spark, base))


AUDIT_PARSE_PERMISSION_CHANGES_SQL = """
WITH r AS (
  SELECT requestId, requestParams['securable_full_name'] AS securable,
         from_json(requestParams['changes'],
                   '[{"principal":"VARCHAR","add":["VARCHAR"],"remove":["VARCHAR"]}]') AS changes
  FROM audit_events
  WHERE actionName = 'updatePermissions' AND requestParams['changes'] IS NOT NULL
    AND json_valid(requestParams['changes']) AND json_type(requestParams['changes']) = 'ARRAY'),
c AS (SELECT requestId, securable, unnest(changes) AS c FROM r)
SELECT requestId, securable, c.principal AS principal, 'add' AS change, unnest(c.add) AS privilege FROM c
UNION ALL
SELECT requestId, securable, c.principal, 'remove', unnest(c.remove) FROM c
"""


def audit_validation(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Quarantine records lacking report fields; valid records go on to silver.

    Writes ``<out>/quarantine`` (failing rows with reasons) and
    ``<out>/silver`` (the valid rows refined), and returns the quarantine.
    """
    out = out or work_dir(spark, "audit_validation")
    checked = audit.validate(_bronze(spark, base))
    bad = checked.where(F.size("reasons") > 0)
    good = checked.where(F.size("reasons") == 0).drop("reasons")
    versioned.write(bad, f"{out}/quarantine")
    versioned.write(audit.silver(good), f"{out}/silver")
    return versioned.read(spark, f"{out}/quarantine").select("requestId", "source_file", "reasons")


AUDIT_VALIDATION_SQL = """
WITH r AS (
  SELECT requestId, source_file, list_sort(list_filter([
    CASE WHEN actionName IS NULL THEN 'actionName' END,
    CASE WHEN requestParams IS NULL THEN 'requestParams' END,
    CASE WHEN response IS NULL THEN 'response' END,
    CASE WHEN actionName = 'generateTemporaryTableCredential'
              AND (requestParams IS NULL OR requestParams['table_full_name'] IS NULL)
         THEN 'table_full_name' END], lambda x: x IS NOT NULL)) AS reasons
  FROM audit_events)
SELECT * FROM r WHERE len(reasons) > 0
"""


# --- behavioural analytics -------------------------------------------------------


def audit_user_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each user's activity split into sessions separated by more than 30 idle minutes."""
    return audit_analytics.user_sessions(_bronze(spark, base))


AUDIT_USER_SESSIONS_SQL = """
WITH r AS (SELECT lower(trim(userIdentity.email)) AS email, "timestamp" AS ts, workspaceId
           FROM audit_events WHERE userIdentity.email IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY email ORDER BY ts) IS NULL
                       OR ts - lag(ts) OVER (PARTITION BY email ORDER BY ts) > 1800000 THEN 1 ELSE 0 END AS nw
      FROM r),
s AS (SELECT *, sum(nw) OVER (PARTITION BY email ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM g)
SELECT email, make_timestamp(min(ts) * 1000) AS session_start, make_timestamp(max(ts) * 1000) AS session_end,
       count(*) AS records, count(DISTINCT workspaceId) AS workspaces
FROM s GROUP BY email, sid
"""


def audit_daily_users_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct active users per workspace and day (HLL sketches)."""
    return audit_analytics.daily_users_approx(_bronze(spark, base))


def audit_top_tables_approx(spark: SparkSession, base: str) -> DataFrame:
    """The 20 most requested tables in table-credential requests."""
    return audit_analytics.top_tables(_bronze(spark, base), 20)


AUDIT_TOP_TABLES_APPROX_SQL = """
SELECT lower(trim(requestParams['table_full_name'])) AS table_name, count(*) AS requests
FROM audit_events
WHERE serviceName = 'dataCatalog' AND actionName = 'generateTemporaryTableCredential'
  AND requestParams['table_full_name'] IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20
"""


def audit_activity_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Per workspace: user-days and approximate p50/p90/p99 of daily actions per user."""
    return audit_analytics.activity_percentiles(_bronze(spark, base))


def audit_anomalous_users(spark: SparkSession, base: str) -> DataFrame:
    """Every user-day scored against the user's own history and the day's peers."""
    return audit_analytics.anomalous_user_days(_bronze(spark, base))


def audit_user_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Users grouped into behaviour clusters by their service and action mix."""
    return audit_analytics.user_behaviour_clusters(_bronze(spark, base))


def audit_schema_evolution(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Each bronze column, its type, and the first delivery date it is populated.

    The table schema is merged into the schema stored at ``store`` (kept
    between runs, only ever widened) and every stored column is reported.
    """
    store = store or work_dir(spark, "audit_schema")
    bronze = _bronze(spark, base)
    merged = schema_store.merge(schema_store.load(spark, store), bronze.schema)
    schema_store.save(spark, store, merged)
    return audit.first_populated(bronze, merged)


# Bronze columns and their Spark type names, in table order.
_BRONZE_TYPES = [
    ("requestId", "string"),
    ("timestamp", "bigint"),
    ("workspaceId", "bigint"),
    ("version", "string"),
    ("serviceName", "string"),
    ("actionName", "string"),
    ("userIdentity", "struct<email:string>"),
    ("requestParams", "map<string,string>"),
    ("response", "struct<statusCode:bigint,errorMessage:string,result:string>"),
    ("sessionId", "string"),
    ("sourceIPAddress", "string"),
    ("userAgent", "string"),
    ("auditLevel", "string"),
    ("accountId", "string"),
    ("sourceRegion", "string"),
    ("source_file", "string"),
]

AUDIT_SCHEMA_EVOLUTION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, '{kind}' AS data_type,
       min(CAST(regexp_extract(source_file, 'date=(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE))
         FILTER (WHERE "{name}" IS NOT NULL) AS first_seen_date
FROM audit_events"""
    for name, kind in _BRONZE_TYPES
)


def denied_then_granted(spark: SparkSession, base: str) -> DataFrame:
    """Users who were refused a table, then got in after a change of its permissions."""
    return audit.denied_then_granted(_bronze(spark, base))


DENIED_THEN_GRANTED_SQL = """
WITH l AS (SELECT lower(trim(userIdentity.email)) AS email, actionName AS action, response.statusCode AS status, "timestamp" AS ts,
                  lower(trim(requestParams['table_full_name'])) AS table_name, lower(trim(requestParams['securable_full_name'])) AS securable
           FROM audit_events WHERE serviceName = 'dataCatalog'),
u AS (SELECT * FROM l WHERE action = 'generateTemporaryTableCredential' AND email IS NOT NULL AND table_name IS NOT NULL),
p AS (SELECT * FROM l WHERE action = 'updatePermissions' AND status = 200),
d AS (SELECT email, table_name, min(ts) AS denied FROM u WHERE status = 403 GROUP BY ALL),
c AS (SELECT d.*, (SELECT min(ts) FROM p WHERE securable = d.table_name AND ts > denied) AS changed FROM d),
s AS (SELECT c.*, (SELECT min(ts) FROM u WHERE u.email = c.email AND u.table_name = c.table_name AND status = 200 AND ts > changed) AS succeeded FROM c)
SELECT email, table_name, make_timestamp(denied * 1000) AS denied_at, make_timestamp(changed * 1000) AS changed_at,
       make_timestamp(succeeded * 1000) AS succeeded_at,
       EXISTS (SELECT 1 FROM p WHERE p.securable = s.table_name AND p.ts = s.changed AND p.email = s.email) AS changed_by_self
FROM s WHERE succeeded IS NOT NULL
"""


def audit_rolling_users(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Users of the last day, week and four weeks, for each workspace and day, from stored daily summaries."""
    root = root or work_dir(spark, "daily_users")
    active_users.add_records(_bronze(spark, base), root)
    return active_users.rolling_users(active_users.read_summaries(spark, root))


AUDIT_ROLLING_USERS_SQL = """
WITH u AS (SELECT DISTINCT workspaceId AS w, CAST(make_timestamp("timestamp" * 1000) AS DATE) AS day, lower(trim(userIdentity.email)) AS email
           FROM audit_events WHERE userIdentity.email IS NOT NULL),
a AS (SELECT * FROM u UNION ALL SELECT DISTINCT NULL, day, email FROM u),
d AS (SELECT w, CAST(unnest(generate_series((SELECT min(day) FROM u), (SELECT max(day) FROM u), INTERVAL 1 DAY)) AS DATE) AS date
      FROM (SELECT DISTINCT w FROM a))
SELECT d.w AS workspaceId, date, count(DISTINCT email) FILTER (day = date) AS users_1d,
       count(DISTINCT email) FILTER (day > date - 7) AS users_7d, count(DISTINCT email) AS users_28d
FROM d LEFT JOIN a ON a.w IS NOT DISTINCT FROM d.w AND day BETWEEN date - 27 AND date
GROUP BY ALL
"""
