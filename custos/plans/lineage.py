"""Lineage jobs over a table folder: the demo tables and reports over the write log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custos.operators import incident, lineage
from custos.operators.entitlements import current_owners
from custos.session import work_dir
from custos.sources.tables import read_table
from custos.sources.writes import LineageLog

_EDGES_SQL = """
SELECT DISTINCT lower(trim(s)) AS src, lower(trim(target_table)) AS dst, write_id, written_at
FROM write_log, unnest(source_tables) AS t(s) WHERE s IS NOT NULL
"""

TABLE_LINEAGE_SQL = f"""
SELECT src AS source_table, dst AS target_table, count(*) AS writes, max(written_at) AS last_written
FROM ({_EDGES_SQL}) GROUP BY 1, 2
"""

COLUMN_LINEAGE_SQL = """
WITH c AS (SELECT lower(trim(target_table)) AS target_table, unnest(columns) AS c FROM write_log),
s AS (SELECT target_table, c.name AS target_column, unnest(c.sources) AS s FROM c)
SELECT DISTINCT lower(trim(s."table")) AS source_table, s."column" AS source_column, target_table, target_column
FROM s WHERE s."table" IS NOT NULL AND s."column" IS NOT NULL
"""

# Shortest hop counts by breadth-first recursion with a visited set per start table.
_CLOSURE_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM ({_EDGES_SQL})),
r(src, dst, depth) AS (
  SELECT src, dst, 1 FROM e
  UNION
  SELECT r.src, e.dst, r.depth + 1 FROM r JOIN e ON r.dst = e.src
  WHERE r.depth < (SELECT count(*) FROM e))
SELECT src, dst, min(depth)::INTEGER AS depth FROM r GROUP BY 1, 2
"""

LINEAGE_UPSTREAM_CLOSURE_SQL = (
    f"SELECT dst AS table_name, src AS upstream_table, depth FROM ({_CLOSURE_SQL})"
)
LINEAGE_DOWNSTREAM_CLOSURE_SQL = (
    f"SELECT src AS table_name, dst AS downstream_table, depth FROM ({_CLOSURE_SQL})"
)


def table_lineage(spark: SparkSession, base: str) -> DataFrame:
    """Distinct table edges with write counts and the latest write."""
    return lineage.table_lineage(read_table(spark, base, "write_log"))


def column_lineage(spark: SparkSession, base: str) -> DataFrame:
    """Distinct column edges."""
    return lineage.column_lineage(read_table(spark, base, "write_log"))


def lineage_upstream_closure(spark: SparkSession, base: str) -> DataFrame:
    """Every table each table depends on, with the fewest hops."""
    return lineage.upstream_closure(read_table(spark, base, "write_log"))


def lineage_downstream_closure(spark: SparkSession, base: str) -> DataFrame:
    """Every table depending on each table, with the fewest hops."""
    return lineage.downstream_closure(read_table(spark, base, "write_log"))


def lineage_cycles(spark: SparkSession, base: str) -> DataFrame:
    """Tables on dependency cycles with their component."""
    return lineage.lineage_cycles(read_table(spark, base, "write_log"))


LINEAGE_CYCLES_SQL = f"""
WITH c AS ({_CLOSURE_SQL}),
m AS (SELECT a.src AS t, a.dst AS u FROM c a JOIN c b ON a.src = b.dst AND a.dst = b.src)
SELECT t AS table_name, min(u) AS component, count(*) AS size FROM m
WHERE t IN (SELECT src FROM c WHERE src = dst) GROUP BY 1
"""


def default_impact_table(spark: SparkSession, base: str) -> str:
    """The source table with the most distinct direct dependents (ties by name)."""
    edges = lineage.table_edges(read_table(spark, base, "write_log"))
    row = edges.groupBy("src").count().orderBy(F.col("count").desc(), "src").limit(1).collect()
    return row[0]["src"] if row else ""


def lineage_impact_report(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Everything downstream of one table with each table's current owner."""
    table = table if table is not None else default_impact_table(spark, base)
    return lineage.impact_report(
        read_table(spark, base, "write_log"), read_table(spark, base, "owners"), table
    )


LINEAGE_IMPACT_REPORT_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM ({_EDGES_SQL})),
t AS (SELECT src FROM (SELECT src, count(*) AS n FROM e GROUP BY 1) ORDER BY n DESC, src LIMIT 1),
r(node, depth) AS (
  SELECT e.dst, 1 FROM e JOIN t ON e.src = t.src
  UNION
  SELECT e.dst, r.depth + 1 FROM r JOIN e ON e.src = r.node WHERE r.depth < (SELECT count(*) FROM e)),
o AS (SELECT object_name, owner FROM (
  SELECT lower(trim(object_name)) AS object_name, lower(trim(owner)) AS owner,
         row_number() OVER (PARTITION BY upper(trim(object_type)), lower(trim(object_name))
                            ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM owners WHERE upper(trim(object_type)) = 'TABLE') WHERE rn = 1)
SELECT r.node AS downstream_table, min(r.depth)::INTEGER AS depth, any_value(o.owner) AS owner
FROM r LEFT JOIN o ON o.object_name = r.node GROUP BY r.node
"""


def pii_column_propagation(spark: SparkSession, base: str) -> DataFrame:
    """Columns derived from personal-data columns, with the fewest hops."""
    return lineage.pii_propagation(read_table(spark, base, "write_log"))


PII_COLUMN_PROPAGATION_SQL = f"""
WITH RECURSIVE e AS ({COLUMN_LINEAGE_SQL}),
seeds AS (SELECT source_table AS t, source_column AS c FROM e
          WHERE lower(source_column) IN ('email', 'first_name', 'last_name', 'address')
          UNION
          SELECT target_table, target_column FROM e
          WHERE lower(target_column) IN ('email', 'first_name', 'last_name', 'address')),
r(t, c, depth) AS (
  SELECT e.target_table, e.target_column, 1 FROM e JOIN seeds s ON e.source_table = s.t AND e.source_column = s.c
  UNION
  SELECT e.target_table, e.target_column, r.depth + 1 FROM r JOIN e ON e.source_table = r.t AND e.source_column = r.c
  WHERE r.depth < (SELECT count(*) FROM e))
SELECT t AS table_name, c AS column_name, min(depth)::INTEGER AS depth FROM r
WHERE NOT EXISTS (SELECT 1 FROM seeds s WHERE s.t = r.t AND s.c = r.c)
GROUP BY 1, 2
"""


def column_upstream_closure(spark: SparkSession, base: str) -> DataFrame:
    """Every source column each target column derives from, with the fewest hops."""
    return lineage.column_upstream_closure(read_table(spark, base, "write_log"))


COLUMN_UPSTREAM_CLOSURE_SQL = f"""
WITH RECURSIVE e AS ({COLUMN_LINEAGE_SQL}),
r(st, sc, tt, tc, depth) AS (
  SELECT source_table, source_column, target_table, target_column, 1 FROM e
  UNION
  SELECT r.st, r.sc, e.target_table, e.target_column, r.depth + 1
  FROM r JOIN e ON e.source_table = r.tt AND e.source_column = r.tc
  WHERE r.depth < (SELECT count(*) FROM e))
SELECT tt AS table_name, tc AS column_name, st AS upstream_table, sc AS upstream_column,
       min(depth)::INTEGER AS depth
FROM r GROUP BY 1, 2, 3, 4
"""


def latest_column_mapping(spark: SparkSession, base: str) -> DataFrame:
    """Column mapping of each table's most recent write."""
    return lineage.latest_column_mapping(read_table(spark, base, "write_log"))


LATEST_COLUMN_MAPPING_SQL = """
WITH w AS (SELECT * FROM (
  SELECT lower(trim(target_table)) AS target_table, write_id, columns,
         row_number() OVER (PARTITION BY lower(trim(target_table)) ORDER BY written_at DESC, write_id DESC) AS rn
  FROM write_log) WHERE rn = 1),
c AS (SELECT target_table, write_id, unnest(columns) AS c FROM w),
s AS (SELECT target_table, write_id, c.name AS target_column,
             unnest(CASE WHEN len(c.sources) = 0 OR c.sources IS NULL THEN [NULL] ELSE c.sources END) AS s FROM c)
SELECT target_table, write_id, target_column, lower(trim(s."table")) AS source_table, s."column" AS source_column
FROM s
"""


def stale_dependents(spark: SparkSession, base: str) -> DataFrame:
    """Tables written before one of their direct sources was last written."""
    return lineage.stale_dependents(read_table(spark, base, "write_log"))


STALE_DEPENDENTS_SQL = f"""
WITH e AS (SELECT DISTINCT src, dst FROM ({_EDGES_SQL}) WHERE src <> dst),
l AS (SELECT lower(trim(target_table)) AS t, max(written_at) AS w FROM write_log GROUP BY 1)
SELECT e.dst AS target_table, e.src AS source_table, ld.w AS target_written, ls.w AS source_written
FROM e JOIN l ls ON ls.t = e.src JOIN l ld ON ld.t = e.dst WHERE ls.w > ld.w
"""


def dinner_table(spark: SparkSession, base: str) -> DataFrame:
    """Each menu's three courses joined into one text."""
    menu = read_table(spark, base, "menu")
    return menu.select("recipe_id", _full_menu(menu).alias("full_menu"))


DINNER_TABLE_SQL = """
SELECT recipe_id, app || ' + ' || main || ' + ' || desert AS full_menu FROM menu
"""


def _full_menu(menu: DataFrame):
    return F.concat(F.col("app"), F.lit(" + "), F.col("main"), F.lit(" + "), F.col("desert"))


def lineage_demo_tables(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Build dinner from menu, save price, join them into dinner_price, logging lineage.

    ``dinner`` is created once from its query and left as is on reruns
    (create-if-absent); ``price`` and ``dinner_price`` are overwritten.  Every
    write records its table and column lineage in the write log under ``root``.
    """
    root = root or work_dir(spark, "lineage_demo")
    log = LineageLog(spark, f"{root}/_write_log")
    menu = read_table(spark, base, "menu")
    log.create_table_as(
        menu.select("recipe_id", _full_menu(menu).alias("full_menu")),
        f"{root}/dinner",
        target="lineage.dinner",
        columns={
            "recipe_id": [("lineage.menu", "recipe_id")],
            "full_menu": [("lineage.menu", "app"), ("lineage.menu", "main"), ("lineage.menu", "desert")],
        },
    )
    log.overwrite(
        read_table(spark, base, "price").select("recipe_id", "price"),
        f"{root}/price",
        target="lineage.price",
        columns={"recipe_id": [], "price": []},
    )
    dinner = log.read(f"{root}/dinner")
    price = log.read(f"{root}/price")
    log.overwrite(
        dinner.join(price, on="recipe_id"),
        f"{root}/dinner_price",
        target="lineage.dinner_price",
        columns={
            "recipe_id": [("lineage.dinner", "recipe_id"), ("lineage.price", "recipe_id")],
            "full_menu": [("lineage.dinner", "full_menu")],
            "price": [("lineage.price", "price")],
        },
    )
    return log.read(f"{root}/dinner_price").select("recipe_id", "full_menu", "price")


LINEAGE_DEMO_TABLES_SQL = """
SELECT d.recipe_id, d.full_menu, p.price
FROM (SELECT recipe_id, app || ' + ' || main || ' + ' || desert AS full_menu FROM menu) d
JOIN price p ON d.recipe_id = p.recipe_id
"""


def incident_spread(spark: SparkSession, base: str, user: str = "sec.auditor@corp.example.com", start: str = "2026-04-01 00:00:00+00:00") -> DataFrame:
    """Tables whose present content may stem from a misused account's changes, since when, and their owners."""
    changes = incident.changes_by(read_table(spark, base, "audit_events"), user, start)
    found = incident.incident_spread(changes, read_table(spark, base, "write_log"))
    owners = current_owners(read_table(spark, base, "owners")).where("object_type = 'TABLE'")
    return found.join(owners.select(F.col("object_name").alias("table_name"), "owner"), "table_name", "left").select("table_name", "suspect_since", "owner")


INCIDENT_SPREAD_SQL = """
WITH RECURSIVE happened AS (
  SELECT lower(trim(requestParams['table_full_name'])) AS t, make_timestamptz("timestamp" * 1000) AS ts, true AS changed, NULL::BIGINT AS write_id, NULL::VARCHAR[] AS sources
  FROM audit_events
  WHERE lower(trim(userIdentity.email)) = 'sec.auditor@corp.example.com' AND serviceName = 'dataCatalog'
    AND actionName = 'generateTemporaryTableCredential' AND response.statusCode = 200
    AND requestParams['operation'] = 'READ_WRITE' AND "timestamp" >= 1775001600000
  UNION ALL SELECT lower(trim(target_table)), written_at, false, write_id, source_tables FROM write_log),
versions AS (SELECT * FROM happened WHERE t IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY t, ts ORDER BY changed DESC, write_id DESC) = 1),
reads AS (SELECT t AS target, ts AS written, lower(trim(unnest(sources))) AS t FROM versions WHERE NOT changed),
links AS (SELECT *, (SELECT max(v.ts) FROM versions v WHERE v.t = reads.t AND v.ts < reads.written) AS ts FROM reads),
suspect AS (SELECT t, ts FROM versions WHERE changed
            UNION SELECT links.target, links.written FROM suspect JOIN links ON links.t = suspect.t AND links.ts = suspect.ts),
clean AS (SELECT t, max(ts) AS ts FROM (SELECT t, ts FROM versions EXCEPT SELECT * FROM suspect) GROUP BY t),
owner AS (SELECT lower(trim(object_name)) AS t, lower(trim(owner)) AS owner FROM owners WHERE upper(trim(object_type)) = 'TABLE'
          QUALIFY row_number() OVER (PARTITION BY lower(trim(object_name)) ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT suspect.t AS table_name, min(suspect.ts) AS suspect_since, any_value(owner.owner) AS owner
FROM suspect LEFT JOIN clean USING (t) LEFT JOIN owner USING (t)
WHERE clean.ts IS NULL OR suspect.ts > clean.ts GROUP BY suspect.t
"""


def refresh_plan(spark: SparkSession, base: str) -> DataFrame:
    """Outdated tables and the order in which to rebuild them."""
    return lineage.refresh_plan(read_table(spark, base, "write_log"))


REFRESH_PLAN_SQL = """
WITH RECURSIVE c AS (
  SELECT lower(trim(target_table)) AS t, arg_max(written_at, (written_at, write_id)) AS w,
         arg_max(coalesce(source_tables, []), (written_at, write_id)) AS s
  FROM write_log GROUP BY 1),
e AS (SELECT DISTINCT lower(trim(s)) AS s, t FROM (SELECT t, unnest(s) AS s FROM c) WHERE s IS NOT NULL),
r AS (SELECT s, t FROM e UNION SELECT r.s, e.t FROM r JOIN e ON r.t = e.s),
behind AS (SELECT DISTINCT e.t FROM e JOIN c a ON a.t = e.s JOIN c b ON b.t = e.t WHERE a.w > b.w),
o AS (SELECT t FROM behind UNION SELECT r.t FROM r JOIN behind ON r.s = behind.t),
g AS (SELECT o.t, coalesce((SELECT min(a.t) FROM r a JOIN r b ON a.s = b.t AND a.t = b.s WHERE a.s = o.t), o.t) AS g FROM o),
d AS (SELECT DISTINCT a.g AS s, b.g AS t FROM e JOIN g a ON a.t = e.s JOIN g b ON b.t = e.t WHERE a.g <> b.g),
n AS (SELECT DISTINCT g, 1 AS wave FROM g UNION SELECT d.t, wave + 1 FROM n JOIN d ON d.s = n.g)
SELECT g.t AS table_name, max(wave) AS wave, any_value(c.w) AS last_written,
       EXISTS (SELECT 1 FROM r WHERE r.s = g.t AND r.t = g.t) AS in_cycle
FROM g JOIN n USING (g) JOIN c ON c.t = g.t GROUP BY g.t
"""
