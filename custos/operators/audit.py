"""Audit-log refinement and reports.

Bronze audit records are refined into *silver* (adds ``email``, ``date_time``
and ``date``), and the reports read the silver rows of one service.  Every
report is a filter, a partial (map-side) aggregation and, where the result is
ordered, a range-partitioned sort; nothing is collected.

Map values and struct fields are read with ``requestParams[key]`` and
``response.field``; a missing key, a NULL map or a NULL struct gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custos.functions.text import norm_lower
from custos.functions.time import (
    date_from_path,
    epoch_ms_to_local,
    epoch_ms_to_timestamp,
    epoch_ms_to_utc_date,
)

CATALOG_SERVICE = "dataCatalog"
TABLE_CREDENTIAL_ACTION = "generateTemporaryTableCredential"

# Columns of a bronze audit record, in table order.
BRONZE_COLUMNS = [
    "requestId",
    "timestamp",
    "workspaceId",
    "version",
    "serviceName",
    "actionName",
    "userIdentity",
    "requestParams",
    "response",
    "sessionId",
    "sourceIPAddress",
    "userAgent",
    "auditLevel",
    "accountId",
    "sourceRegion",
    "source_file",
]


# Schema of a bronze audit record as delivered (requestParams forced to a string map).
BRONZE_DDL = (
    "requestId string, timestamp bigint, workspaceId bigint, version string, serviceName string, "
    "actionName string, userIdentity struct<email:string>, requestParams map<string,string>, "
    "response struct<statusCode:bigint,errorMessage:string,result:string>, sessionId string, "
    "sourceIPAddress string, userAgent string, auditLevel string, accountId string, "
    "sourceRegion string, source_file string"
)


def user_email():
    """The acting user's email, trimmed and lower-cased (NULL for system events)."""
    return norm_lower(F.col("userIdentity.email"))


def silver(bronze: DataFrame) -> DataFrame:
    """Bronze rows plus ``email``, ``date_time`` (UTC instant) and ``date`` (UTC date)."""
    ts = epoch_ms_to_timestamp("timestamp")
    return bronze.withColumns(
        {"email": user_email(), "date_time": ts, "date": epoch_ms_to_utc_date("timestamp")}
    )


def service_log(df: DataFrame, service: str = CATALOG_SERVICE) -> DataFrame:
    return df.where(F.col("serviceName") == service)


def table_credential_requests(df: DataFrame) -> DataFrame:
    return service_log(df).where(F.col("actionName") == TABLE_CREDENTIAL_ACTION)


def workspaces(bronze: DataFrame) -> DataFrame:
    """Distinct workspaceId, ascending."""
    return bronze.select("workspaceId").distinct().orderBy("workspaceId")


def services(bronze: DataFrame) -> DataFrame:
    """Distinct serviceName as stored, descending (binary order)."""
    return bronze.select("serviceName").distinct().orderBy(F.col("serviceName").desc())


def actions(log: DataFrame) -> DataFrame:
    """Distinct actionName of a service log, ascending with NULL first."""
    return log.select("actionName").distinct().orderBy(F.col("actionName").asc_nulls_first())


def action_counts(log: DataFrame) -> DataFrame:
    """actionName and count of non-NULL actionName, largest first."""
    return (
        log.groupBy("actionName")
        .agg(F.count("actionName").alias("actionCount"))
        .orderBy(F.col("actionCount").desc())
    )


def table_requests(silver_log: DataFrame) -> DataFrame:
    """Table-credential requests: who, which operation and table, and any error; newest first."""
    return (
        silver_log.where(F.col("actionName") == TABLE_CREDENTIAL_ACTION)
        .select(
            "date_time",
            "email",
            "actionName",
            F.col("requestParams")["operation"].alias("operation"),
            F.col("requestParams")["is_permissions_enforcing_client"].alias("pe_client"),
            F.col("requestParams")["table_full_name"].alias("table_name"),
            F.col("response.errorMessage").alias("error"),
        )
        .orderBy(F.col("date_time").desc())
    )


def daily_table_access(silver_log: DataFrame) -> DataFrame:
    """Requests per (email, date, operation, table), latest day first."""
    return (
        silver_log.where(F.col("actionName") == TABLE_CREDENTIAL_ACTION)
        .groupBy(
            "email",
            "date",
            F.col("requestParams")["operation"].alias("operation"),
            F.col("requestParams")["table_full_name"].alias("table_name"),
        )
        .agg(F.count("actionName").alias("queries"))
        .orderBy(F.col("date").desc())
    )


def active_users(silver_log: DataFrame) -> DataFrame:
    """Actions per user (NULL email is one group), most active first."""
    return (
        silver_log.groupBy("email")
        .agg(F.count("actionName").alias("numActions"))
        .orderBy(F.col("numActions").desc())
    )


def error_rates(bronze: DataFrame) -> DataFrame:
    """Per (service, action): requests, failures (status not 200), unknown status, failure share."""
    status = F.col("response.statusCode")
    return bronze.groupBy("serviceName", "actionName").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(status.isNotNull() & (status != 200), 1)).alias("failures"),
        F.count(F.when(status.isNull(), 1)).alias("unknown"),
    ).withColumn("failure_rate", F.col("failures") / F.col("requests"))


def late_arrivals(bronze: DataFrame) -> DataFrame:
    """Records delivered on a later day than they happened, per workspace and delay in days."""
    delay = F.datediff(date_from_path("source_file"), epoch_ms_to_utc_date("timestamp"))
    return (
        bronze.select("workspaceId", delay.alias("delay_days"))
        .where(F.col("delay_days") >= 1)
        .groupBy("workspaceId", "delay_days")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def local_time(bronze: DataFrame, zone: str = "Europe/Paris") -> DataFrame:
    """Wall-clock time and date of each record in ``zone`` (TIMESTAMP_NTZ, millisecond precision)."""
    local = epoch_ms_to_local("timestamp", zone)
    return bronze.select("requestId", local.alias("local_time"), F.to_date(local).alias("local_date"))


def prune_params(bronze: DataFrame) -> DataFrame:
    """requestParams without entries whose value is NULL or empty; NULL maps stay NULL."""
    return bronze.select(
        "requestId",
        F.map_filter("requestParams", lambda k, v: v.isNotNull() & (v != "")).alias("params"),
    )


def denied_then_granted(bronze: DataFrame) -> DataFrame:
    """Users refused a table who got in after the next change of its permissions.

    ``denied_at`` is a user's first refusal, ``changed_at`` the first successful
    change of the table's permissions after it, by anyone, and ``succeeded_at``
    the user's first success after that. Pairs without all three are left out.
    """
    log = service_log(bronze).select(
        user_email().alias("email"),
        "actionName",
        F.col("response.statusCode").alias("status"),
        norm_lower(F.col("requestParams")["table_full_name"]).alias("table_name"),
        norm_lower(F.col("requestParams")["securable_full_name"]).alias("securable"),
        "timestamp",
    )
    uses = log.where((F.col("actionName") == TABLE_CREDENTIAL_ACTION) & F.col("email").isNotNull() & F.col("table_name").isNotNull())
    changes = (
        log.where((F.col("actionName") == "updatePermissions") & (F.col("status") == 200) & F.col("securable").isNotNull())
        .select(F.col("securable").alias("table_name"), F.col("timestamp").alias("changed"), F.col("email").alias("by"))
        .distinct()
    )
    denials = uses.where(F.col("status") == 403).groupBy("email", "table_name").agg(F.min("timestamp").alias("denied"))
    # One row for each user and each moment of change, so a table's window stays small beside its log.
    none = F.lit(None)
    moments = denials.select("table_name", F.col("denied").alias("at"), "email", none.cast("long").alias("changed")).unionByName(
        changes.select("table_name", F.col("changed").alias("at"), none.cast("string").alias("email"), "changed").distinct()
    )
    later = Window.partitionBy("table_name").orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    changed = moments.withColumn("changed", F.min("changed").over(later)).where("email IS NOT NULL AND changed IS NOT NULL")
    successes = uses.where(F.col("status") == 200).select("email", "table_name", "timestamp")
    granted = changed.join(successes, ["email", "table_name"]).where("timestamp > changed")
    found = granted.groupBy("email", "table_name", F.col("at").alias("denied"), "changed").agg(F.min("timestamp").alias("succeeded"))
    own = changes.where("by IS NOT NULL").withColumnRenamed("by", "email").withColumn("own", F.lit(True))
    return found.join(own, ["email", "table_name", "changed"], "left").select(
        "email",
        "table_name",
        *[epoch_ms_to_timestamp(c).alias(f"{c}_at") for c in ("denied", "changed", "succeeded")],
        F.coalesce("own", F.lit(False)).alias("changed_by_self"),
    )


def denied_access(bronze: DataFrame) -> DataFrame:
    """Catalog requests refused with status 403, per (email, table)."""
    table = norm_lower(
        F.coalesce(F.col("requestParams")["table_full_name"], F.col("requestParams")["full_name_arg"])
    )
    ts = epoch_ms_to_timestamp("timestamp")
    return (
        service_log(bronze)
        .where(F.col("response.statusCode") == 403)
        .groupBy(user_email().alias("email"), table.alias("table_name"))
        .agg(
            F.count(F.lit(1)).alias("denials"),
            F.min(ts).alias("first_denied"),
            F.max(ts).alias("last_denied"),
        )
    )


# Order that decides which copy of a re-delivered record is kept: the
# earliest delivery file first, then the record's own fields as tie-breaks.
DEDUP_ORDER = [
    "source_file",
    "timestamp",
    "serviceName",
    "actionName",
    "workspaceId",
    "sessionId",
    "sourceIPAddress",
    "userAgent",
    "version",
    "auditLevel",
    "accountId",
    "sourceRegion",
    "userIdentity.email",
    "response.statusCode",
    "response.errorMessage",
    "response.result",
]


def dedup_by_request(bronze: DataFrame) -> DataFrame:
    """One record per requestId: the row first in :data:`DEDUP_ORDER`.

    Deliveries of a request are combined in each task, then after the shuffle. Spark
    sorts the rows by requestId for both, as whole records don't fit its hash
    aggregation.  Rows equal in every column are interchangeable.
    """
    cols = [c for c in bronze.columns if c != "requestId"]
    order = F.struct(
        *[F.col(c).alias(f"o{i}") for i, c in enumerate(DEDUP_ORDER) if c.split(".")[0] in bronze.columns]
    )
    kept = F.min_by(F.struct(*cols), order).alias("_kept")
    return bronze.groupBy("requestId").agg(kept).select("requestId", "_kept.*").select(*bronze.columns)


PERMISSION_CHANGE_SCHEMA = "array<struct<principal:string,add:array<string>,remove:array<string>>>"


def parse_permission_changes(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per principal and privilege added or removed by ``updatePermissions`` requests.

    ``requestParams['changes']`` is JSON text; text that does not parse as an
    array of change objects yields no rows.  ``keep`` names extra record
    columns to carry along (for example ``timestamp``).
    """
    text = F.col("requestParams")["changes"]
    changes = F.when(F.ltrim(text).startswith("["), F.from_json(text, PERMISSION_CHANGE_SCHEMA))

    def privileges(change: Column, kind: str) -> Column:
        return F.transform(
            F.coalesce(change[kind], F.array()),
            lambda p: F.struct(change["principal"].alias("principal"), F.lit(kind).alias("change"), p.alias("privilege")),
        )

    # Both lists of all changes in one array, so that the log is read and parsed once.
    both = F.flatten(F.transform(changes, lambda c: F.concat(privileges(c, "add"), privileges(c, "remove"))))
    return bronze.where((F.col("actionName") == "updatePermissions") & text.isNotNull()).select(
        "requestId", F.col("requestParams")["securable_full_name"].alias("securable"), F.explode(both).alias("c"), *keep
    ).select("requestId", "securable", "c.*", *keep)


def validate(bronze: DataFrame) -> DataFrame:
    """Add ``reasons``: the report fields a record lacks, sorted (empty when valid)."""
    params = F.col("requestParams")
    checks = [
        ("actionName", F.col("actionName").isNull()),
        ("requestParams", params.isNull()),
        ("response", F.col("response").isNull()),
        (
            "table_full_name",
            (F.col("actionName") == TABLE_CREDENTIAL_ACTION)
            & F.coalesce(params["table_full_name"].isNull(), F.lit(True)),
        ),
    ]
    reasons = F.array_compact(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in sorted(checks)])
    )
    return bronze.withColumn("reasons", reasons)


def first_populated(bronze: DataFrame, schema=None) -> DataFrame:
    """Per top-level column: its type and the first delivery date with a non-NULL value.

    One aggregation over the table computes every column's first date at
    once; the single result row is then unpivoted into one row per column.
    """
    schema = schema or bronze.schema
    delivered = date_from_path("source_file")
    present = set(bronze.columns)
    aggs = [
        (F.min(F.when(F.col(f.name).isNotNull(), delivered)) if f.name in present else F.lit(None).cast("date"))
        .alias(f"c{i}")
        for i, f in enumerate(schema.fields)
    ]
    firsts = bronze.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").alias("first_seen_date"),
        )
        for i, f in enumerate(schema.fields)
    ]
    return firsts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
