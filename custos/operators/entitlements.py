"""Entitlements as data: grants, ownership, group expansion and access decisions.

The privilege model:

* GRANT statements (``grants``) give a principal privileges on an object;
  they are normalised by :mod:`custos.functions.privileges`.
* The current owner of an object (latest ``owners`` row, ties by larger
  change_id) holds every privilege on it.
* A principal holds everything granted to, or owned by, any group it belongs
  to directly or through nested groups (cycles allowed).
* ALL PRIVILEGES stands for the concrete privileges of the object type.
* A table or view needs USAGE on its catalog and schema as well; a schema
  needs USAGE on its catalog.  Nothing is allowed by default.

Scale: every step is a join or aggregation on principal/object keys.  The
full effective-privilege table fans grants of a popular group out to all its
members, which is the size of that answer itself; what members of the same
groups hold through them is worked out once (:func:`members_alike`).  Access
decisions avoid the table by expanding each request only by the requester's
own groups (:func:`holds`), and reports count readers without listing them
(:func:`table_readers`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custos.functions.privileges import (
    every_privilege,
    expand_all_privileges,
    norm_object_type,
    normalized_grants,
)
from custos.functions.text import norm_lower, norm_upper
from custos.operators.graph import transitive_closure
from custos.operators.joins import checked_broadcast, multiplied
from custos.operators.security import normalized_memberships
from custos.session import materialize

GRANT_COLUMNS = ["principal", "privilege", "object_type", "object_name"]


def held_grants(grants: DataFrame) -> DataFrame:
    """Distinct (principal, privilege, object_type, object_name) as granted (ALL PRIVILEGES kept)."""
    return normalized_grants(grants).select(*GRANT_COLUMNS).distinct()


def merge_grants(target: DataFrame, new: DataFrame) -> DataFrame:
    """Add to ``target`` the grants of ``new`` it does not hold yet (insert-only merge)."""
    fresh = new.select(*GRANT_COLUMNS).distinct().join(
        target.select(*GRANT_COLUMNS), GRANT_COLUMNS, "left_anti"
    )
    return target.select(*GRANT_COLUMNS).unionByName(fresh)


def schema_tables(grants: DataFrame, owners: DataFrame, schema: str) -> DataFrame:
    """Distinct three-part TABLE names under ``schema`` (catalog.schema) known to grants or owners."""
    prefix = schema.strip().lower() + "."

    def tables(df: DataFrame) -> DataFrame:
        name = norm_lower("object_name")
        return df.where(norm_object_type("object_type") == "TABLE").select(name.alias("object_name"))

    names = tables(grants).unionByName(tables(owners)).distinct()
    return names.where(
        (F.size(F.split("object_name", r"\.")) == 3) & F.col("object_name").startswith(prefix)
    )


def bulk_grant(
    grants: DataFrame,
    owners: DataFrame,
    schema: str,
    principal: str = "account users",
    privileges: tuple[str, ...] = ("ALL PRIVILEGES",),
) -> DataFrame:
    """Held grants plus ``privileges`` for ``principal`` on every table of ``schema``, distinct."""
    privs = sorted({p.strip().upper() for p in privileges})
    new = schema_tables(grants, owners, schema).select(
        F.lit(principal.strip().lower()).alias("principal"),
        F.explode(F.array(*[F.lit(p) for p in privs])).alias("privilege"),
        F.lit("TABLE").alias("object_type"),
        "object_name",
    )
    return merge_grants(held_grants(grants), new)


def redundant_grants(grants: DataFrame, owners: DataFrame, memberships: DataFrame) -> DataFrame:
    """Held grants that give their principal nothing it wouldn't have without them.

    Each is judged alone: every privilege that it stands for must also come from
    another grant to the principal, from ownership, or from another principal
    among its groups.
    """
    held = held_grants(grants)
    means = materialize(held.select("*", F.explode_outer(expand_all_privileges("privilege", "object_type")).alias("means")), "held")
    of = ["object_type", "object_name", "means"]
    owned = current_owners(owners).select(F.col("owner").alias("principal"), "object_type", "object_name", F.explode(every_privilege("object_type")).alias("means"))
    ways = means.select("principal", *of).unionByName(owned).groupBy("principal", *of).agg(F.count(F.lit(1)).alias("ways"))
    ways = materialize(ways, "ways")
    once = ways.where("ways = 1")
    groups = group_closure(memberships, means.select("principal").distinct()).where("member <> group_name")
    through = once.join(groups, once["principal"] == groups["member"]).select("principal", F.col("group_name").alias("holder"), *of)
    covered = through.join(ways.withColumnRenamed("principal", "holder"), ["holder", *of], "left_semi").select("principal", *of).distinct()
    needed = once.join(covered, ["principal", *of], "left_anti")
    return held.join(means.join(needed, ["principal", *of], "left_semi"), GRANT_COLUMNS, "left_anti")


def show_grants(grants: DataFrame, objects: DataFrame) -> DataFrame:
    """Grants as issued on the listed (object_type, object_name) objects; groups not expanded."""
    wanted = objects.select(
        norm_object_type("object_type").alias("object_type"),
        norm_lower("object_name").alias("object_name"),
    ).distinct()
    return held_grants(grants).join(
        checked_broadcast(wanted), ["object_type", "object_name"], "left_semi"
    ).select(*GRANT_COLUMNS)


def grant_state(grants: DataFrame, audit: DataFrame) -> DataFrame:
    """Held grants after replaying GRANT statements and audited permission changes in time order.

    Every GRANT statement is an 'add' event at ``granted_at``; every privilege
    added or removed by an ``updatePermissions`` audit record is an event at
    the record's time, on its securable.  Events are keyed by (principal,
    privilege, object name), all trimmed and case-normalised; the latest event
    of a key decides (a removal wins a tie), and the key is held when that
    event is an add.  The object type comes from the latest GRANT of the key
    (NULL when only audited changes mention it).  One aggregation per key.
    """
    from custos.operators.audit import parse_permission_changes

    granted = normalized_grants(grants, keep=("granted_at",)).select(
        "principal",
        "privilege",
        "object_name",
        "object_type",
        F.col("granted_at").alias("at"),
        F.lit(1).alias("adds"),
    )
    changes = parse_permission_changes(audit, keep=("timestamp",)).select(
        norm_lower("principal").alias("principal"),
        norm_upper("privilege").alias("privilege"),
        norm_lower("securable").alias("object_name"),
        F.lit(None).cast("string").alias("object_type"),
        F.timestamp_millis("timestamp").alias("at"),
        F.when(F.col("change") == "add", 1).otherwise(0).alias("adds"),
    )
    events = granted.unionByName(changes).where(
        F.col("principal").isNotNull() & F.col("privilege").isNotNull() & F.col("object_name").isNotNull()
    )
    # A removal sorts after an add at the same instant, so it wins the tie.
    decider = F.struct(F.col("at"), (1 - F.col("adds")).alias("removal"))
    state = events.groupBy("principal", "privilege", "object_name").agg(
        F.max_by("adds", decider).alias("held"),
        F.max(decider).getField("at").alias("since"),
        F.max_by("object_type", F.when(F.col("object_type").isNotNull(), F.col("at"))).alias("object_type"),
    )
    return state.where(F.col("held") == 1).select(
        "principal", "privilege", "object_type", "object_name", "since"
    )


def current_owners(owners: DataFrame, object_type=norm_object_type) -> DataFrame:
    """Current owner per object: latest changed_at, ties by larger change_id.

    ``object_type`` normalises the type; by default DATABASE counts as SCHEMA.
    """
    order = F.struct("changed_at", "change_id")
    return (
        owners.select(
            object_type("object_type").alias("object_type"),
            norm_lower("object_name").alias("object_name"),
            norm_lower("owner").alias("owner"),
            "changed_at",
            "change_id",
        )
        .groupBy("object_type", "object_name")
        .agg(F.max_by(F.struct("owner", "changed_at"), order).alias("w"))
        .select("object_type", "object_name", "w.owner", "w.changed_at")
    )


def group_closure(memberships: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """(member, group_name, depth): every group reachable from each member, fewest edges.

    With ``members``, one column of normalised names, only theirs.
    """
    closure = transitive_closure(normalized_memberships(memberships), sources=members)
    return closure.select(
        F.col("src").alias("member"), F.col("dst").alias("group_name"), "depth"
    )


def direct_holdings(grants: DataFrame, owners: DataFrame) -> DataFrame:
    """(holder, object_type, object_name, privilege) from grants and current ownership, expanded."""
    granted = normalized_grants(grants).select(
        F.col("principal").alias("holder"),
        "object_type",
        "object_name",
        F.explode(expand_all_privileges("privilege", "object_type")).alias("privilege"),
    )
    owned = current_owners(owners).select(
        F.col("owner").alias("holder"),
        "object_type",
        "object_name",
        F.explode(every_privilege("object_type")).alias("privilege"),
    )
    return granted.unionByName(owned).distinct()


def members_alike(closure: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(member, alike) and (alike, group_name): members of exactly the same groups are ``alike``.

    ``alike`` is the name of one of them.  There are far fewer such sets of groups
    than members, so what comes with them is better worked out once for each.
    """
    sets = closure.groupBy("member").agg(F.array_sort(F.collect_set("group_name")).alias("groups"))
    sets = materialize(sets, "group-sets")
    named = materialize(sets.groupBy("groups").agg(F.min("member").alias("alike")), "alike")
    members = materialize(sets.join(named, "groups").select("member", "alike"), "members")
    return members, named.select("alike", F.explode("groups").alias("group_name"))


def effective_privileges(
    grants: DataFrame,
    owners: DataFrame,
    memberships: DataFrame,
    closure: DataFrame | None = None,
) -> DataFrame:
    """Distinct (principal, object_type, object_name, privilege) each principal holds.

    Repeats are removed before the privileges are handed out to the members, so the
    result, which can be far larger than all tables, needs no further step.
    """
    holdings = direct_holdings(grants, owners).checkpoint(eager=True)
    if closure is None:
        closure = group_closure(memberships)
    what = ["object_type", "object_name", "privilege"]
    members, groups = members_alike(closure)
    shared = groups.join(holdings, groups["group_name"] == holdings["holder"]).select("alike", *what).distinct()
    shared = materialize(shared, "shared-privileges")
    inherited = multiplied(shared, members, "alike").select(F.col("member").alias("principal"), *what)
    # What a principal also has through a group is in the rows above.
    own = holdings.join(members, holdings["holder"] == members["member"], "left").select(F.col("holder").alias("principal"), "alike", *what)
    same = [own[c].eqNullSafe(shared[c]) for c in what]
    own = own.join(shared, [own["alike"] == shared["alike"], *same], "left_anti")
    return own.select("principal", *what).unionByName(inherited)


def holds(needs: DataFrame, holdings: DataFrame, closure: DataFrame, key: list[str]) -> DataFrame:
    """Add ``held`` to each need (principal, object_type, object_name, privilege).

    A need is held when the principal, or any group it belongs to, holds the
    privilege directly (grant or ownership).  The needs are expanded only by
    the requester's own groups and then matched against the direct holdings,
    so the full effective-privilege table (every member times everything each
    of their groups holds) is never built.  ``key`` names the columns that
    identify a need; the output has one row per distinct need.
    """
    cols = key + ["principal", "object_type", "object_name", "privilege"]
    need = needs.select(*cols).distinct()
    selves = need.select(F.col("principal").alias("member"), F.col("principal").alias("group_name")).distinct()
    who = closure.select("member", "group_name").unionByName(selves)
    expanded = need.join(who, need["principal"] == who["member"]).select(
        *cols, F.col("group_name").alias("holder")
    )
    hit = expanded.join(
        holdings.select("holder", "object_type", "object_name", "privilege"),
        ["holder", "object_type", "object_name", "privilege"],
        "left_semi",
    ).select(*cols).distinct().withColumn("held", F.lit(True))
    return need.join(hit, cols, "left").select(*cols, F.coalesce("held", F.lit(False)).alias("held"))


def _normalized_requests(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id",
        norm_lower("principal").alias("principal"),
        norm_upper("privilege").alias("privilege"),
        norm_object_type("object_type").alias("object_type"),
        norm_lower("object_name").alias("object_name"),
    )


def authorize_requests(requests: DataFrame, holdings: DataFrame, closure: DataFrame) -> DataFrame:
    """allowed per catalog/schema/table/view request (PATH requests excluded).

    Each request becomes its list of required holdings (the privilege itself,
    plus USAGE on the parents), checked with :func:`holds`; a request is
    allowed when every requirement is held.
    """
    req = _normalized_requests(requests).where(F.col("object_type") != "PATH")
    name = F.col("object_name")
    catalog = F.substring_index(name, ".", 1)
    schema = F.substring_index(name, ".", 2)
    own = F.struct(F.col("object_type").alias("t"), name.alias("n"), F.col("privilege").alias("p"))
    cat_usage = F.struct(F.lit("CATALOG").alias("t"), catalog.alias("n"), F.lit("USAGE").alias("p"))
    sch_usage = F.struct(F.lit("SCHEMA").alias("t"), schema.alias("n"), F.lit("USAGE").alias("p"))
    needs = (
        F.when(F.col("object_type").isin("TABLE", "VIEW"), F.array(own, cat_usage, sch_usage))
        .when(F.col("object_type") == "SCHEMA", F.array(own, cat_usage))
        .otherwise(F.array(own))
    )
    checks = req.select("request_id", "principal", F.explode(needs).alias("need")).select(
        "request_id",
        "principal",
        F.col("need.t").alias("object_type"),
        F.col("need.n").alias("object_name"),
        F.col("need.p").alias("privilege"),
    )
    decided = (
        holds(checks, holdings, closure, ["request_id"])
        .groupBy("request_id")
        .agg(F.bool_and("held").alias("allowed"))
    )
    # Requests whose fields are NULL still get a (denied) row.
    return req.select("request_id").join(decided, "request_id", "left").select(
        "request_id", F.coalesce("allowed", F.lit(False)).alias("allowed")
    )


def _path_prefixes(path):
    """ARRAY of the path cut before each '/', plus the whole path."""
    parts = F.split(path, "/")
    idx = F.sequence(F.lit(1), F.size(parts))
    return F.transform(idx, lambda i: F.array_join(F.slice(parts, 1, i), "/"))


def match_locations(
    paths: DataFrame, locations: DataFrame, key: str = "request_id", path_col: str = "path"
) -> DataFrame:
    """Add ``location``: the storage location whose URL prefix is the longest match of the path.

    A path matches URL u (without one trailing '/') when it equals u or starts
    with u + '/'; comparison is case-sensitive.  Each path is cut at every '/'
    into its candidate prefixes, which turns prefix matching into an equi-join
    against the (size-checked, broadcast) location table.  ``key`` must be
    unique per row.
    """
    u = F.regexp_replace(F.col("url"), "/$", "")
    locs = checked_broadcast(locations.select(u.alias("prefix"), F.col("name").alias("loc_name")))
    candidates = paths.select(key, F.explode(_path_prefixes(F.col(path_col))).alias("prefix"))
    best = (
        candidates.join(locs, "prefix", "inner")
        .groupBy(key)
        .agg(F.max_by("loc_name", F.length("prefix")).alias("location"))
    )
    return paths.join(best, key, "left")


def authorize_paths(
    requests: DataFrame, locations: DataFrame, holdings: DataFrame, closure: DataFrame
) -> DataFrame:
    """For PATH requests: the matched location and whether the privilege is held on it."""
    req = requests.where(norm_object_type("object_type") == "PATH").select(
        "request_id",
        norm_lower("principal").alias("principal"),
        norm_upper("privilege").alias("privilege"),
        F.col("object_name").alias("path"),
    )
    matched = match_locations(req, locations)
    needs = matched.where(F.col("location").isNotNull()).select(
        "request_id",
        "principal",
        F.lit("EXTERNAL LOCATION").alias("object_type"),
        norm_lower("location").alias("object_name"),
        "privilege",
    )
    checked = holds(needs, holdings, closure, ["request_id"]).select("request_id", "held")
    return matched.join(checked, "request_id", "left").select(
        "request_id",
        "location",
        (F.col("location").isNotNull() & F.coalesce("held", F.lit(False))).alias("allowed"),
    )


# --- reports joining entitlements with the audit log ---------------------------


def _credential_uses(audit: DataFrame) -> DataFrame:
    from custos.operators.audit import table_credential_requests, user_email

    return table_credential_requests(audit).select(
        user_email().alias("email"),
        norm_lower(F.col("requestParams")["table_full_name"]).alias("table_name"),
        F.col("response.statusCode").alias("status"),
    )


def unused_grants(grants: DataFrame, audit: DataFrame) -> DataFrame:
    """Direct user grants on tables never used for a table credential by that user."""
    direct = (
        normalized_grants(grants, keep=("granted_at",))
        .where((F.col("object_type") == "TABLE") & F.col("principal").contains("@"))
        .select("principal", "object_name", "granted_at")
    )
    used = _credential_uses(audit).select(
        F.col("email").alias("principal"), F.col("table_name").alias("object_name")
    ).where(F.col("principal").isNotNull() & F.col("object_name").isNotNull()).distinct()
    return (
        direct.join(used, ["principal", "object_name"], "left_anti")
        .groupBy("principal", "object_name")
        .agg(F.max("granted_at").alias("last_granted"))
    )


def table_readers(holdings: DataFrame, closure: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Users holding SELECT on tables, directly or through groups, without a row for each of them.

    Returns (user, alike), the users with groups (see :func:`members_alike`);
    (alike, table_name), what they may read through these; and (user, table_name),
    what users may read by themselves only.  Tables open to exactly the same groups are
    matched with the users once; (alike, table_name) is only put together as it is read.
    """
    selects = holdings.where((F.col("object_type") == "TABLE") & (F.col("privilege") == "SELECT")).select(
        "holder", F.col("object_name").alias("table_name")
    )
    members, groups = members_alike(closure.where(F.col("member").contains("@")))
    users = members.withColumnRenamed("member", "user")
    opened = selects.withColumnRenamed("holder", "group_name").join(groups.select("group_name").distinct(), "group_name", "left_semi")
    tables, openers = members_alike(opened.withColumnRenamed("table_name", "member"))
    tables = tables.toDF("table_name", "tables")
    pairs = groups.join(openers.withColumnRenamed("alike", "tables"), "group_name").select("alike", "tables").distinct()
    pairs = materialize(pairs, "shared-tables")
    shared = multiplied(tables, pairs, "tables").select("alike", "table_name")
    direct = selects.where(F.col("holder").contains("@")).withColumnRenamed("holder", "user").join(users, "user", "left")
    direct = direct.join(tables, "table_name", "left").join(pairs, ["alike", "tables"], "left_anti").select("user", "table_name").distinct()
    return users, shared, materialize(direct, "direct-tables")


def reader_counts(users: DataFrame, shared: DataFrame, direct: DataFrame) -> DataFrame:
    """(table_name, readers) from what :func:`table_readers` returns."""
    sizes = users.groupBy("alike").agg(F.count("*").alias("readers"))
    counts = shared.join(sizes, "alike").select("table_name", "readers").unionByName(direct.select("table_name", F.lit(1).cast("long").alias("readers")))
    return counts.groupBy("table_name").agg(F.sum("readers").alias("readers"))


def access_review(grants: DataFrame, audit: DataFrame, holdings: DataFrame, closure: DataFrame) -> DataFrame:
    """Per granted table: users who may read it, users who did, and readers who never did."""
    tables = (
        grants.where(norm_object_type("object_type") == "TABLE")
        .select(norm_lower("object_name").alias("table_name"))
        .distinct()
    )
    users, shared, direct = table_readers(holdings, closure)
    did = (
        _credential_uses(audit)
        .where(F.col("email").isNotNull() & F.col("table_name").isNotNull())
        .select("table_name", F.col("email").alias("user"))
        .distinct()
    )
    did = materialize(did, "table-uses")
    # Readers who did are found among the uses; the other readers need no row each.
    through_groups = did.join(users, "user").join(shared, ["alike", "table_name"], "left_semi").select("table_name")
    both = through_groups.unionByName(did.join(direct, ["user", "table_name"], "left_semi").select("table_name"))
    counts = [
        reader_counts(users, shared, direct).withColumnRenamed("readers", "may_read"),
        did.groupBy("table_name").agg(F.count("*").alias("did_read")),
        both.groupBy("table_name").agg(F.count("*").alias("used")),
    ]
    for count in counts:
        tables = tables.join(count, "table_name", "left")
    may, used = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("may_read", "used"))
    return tables.select(
        "table_name",
        may.alias("may_read"),
        F.coalesce("did_read", F.lit(0)).cast("bigint").alias("did_read"),
        (may - used).alias("unused_readers"),
    )


def access_outside_policy(audit: DataFrame, holdings: DataFrame, closure: DataFrame) -> DataFrame:
    """Successful table-credential requests by users without effective SELECT on the table."""
    uses = _credential_uses(audit).where((F.col("status") == 200) & F.col("email").isNotNull())
    per_pair = uses.groupBy("email", "table_name").agg(F.count(F.lit(1)).alias("requests"))
    needs = per_pair.select(
        F.col("email").alias("principal"),
        F.lit("TABLE").alias("object_type"),
        F.col("table_name").alias("object_name"),
        F.lit("SELECT").alias("privilege"),
    )
    lacking = holds(needs, holdings, closure, []).where(~F.col("held")).select(
        F.col("principal").alias("email"), F.col("object_name").alias("table_name")
    )
    # A request without a table name lacks SELECT too; match it null-safely.
    on = per_pair["email"].eqNullSafe(lacking["email"]) & per_pair["table_name"].eqNullSafe(
        lacking["table_name"]
    )
    return per_pair.join(lacking, on, "left_semi")
