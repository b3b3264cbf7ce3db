"""Lineage from a write log.

Every table write records its target, its source tables and, per output
column, the source columns it was computed from (see
:class:`custos.sources.writes.LineageLog`).  Table and column graphs, their
closures, cycles, staleness and PII propagation are computed from that log
with joins and iterative closure; nothing walks the graph on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custos.functions.text import norm_lower
from custos.operators.entitlements import current_owners, reader_counts, table_readers
from custos.operators.graph import cyclic_components, longest_chains, reachable_from, transitive_closure
from custos.session import materialize

DEFAULT_PII_COLUMNS = ("email", "first_name", "last_name", "address")


def table_edges_per_write(write_log: DataFrame) -> DataFrame:
    """(source_table, target_table, write_id, written_at): one row per write and distinct source."""
    sources = F.array_distinct(
        F.filter(F.transform("source_tables", lambda s: F.lower(F.trim(s))), lambda s: s.isNotNull())
    )
    return write_log.select(
        F.explode(sources).alias("source_table"),
        norm_lower("target_table").alias("target_table"),
        "write_id",
        "written_at",
    )


def table_lineage(write_log: DataFrame) -> DataFrame:
    """Distinct table edges with the number of writes that produced each and the latest one."""
    return table_edges_per_write(write_log).groupBy("source_table", "target_table").agg(
        F.count(F.lit(1)).alias("writes"), F.max("written_at").alias("last_written")
    )


def table_edges(write_log: DataFrame) -> DataFrame:
    """Distinct (src, dst) table edges."""
    return (
        table_edges_per_write(write_log)
        .select(F.col("source_table").alias("src"), F.col("target_table").alias("dst"))
        .distinct()
    )


def column_lineage(write_log: DataFrame) -> DataFrame:
    """Distinct source-column to target-column edges (sources with NULL table or column dropped)."""
    per_column = write_log.select(
        norm_lower("target_table").alias("target_table"), F.explode("columns").alias("c")
    )
    return (
        per_column.select(
            "target_table",
            F.col("c.name").alias("target_column"),
            F.explode("c.sources").alias("s"),
        )
        .select(
            norm_lower(F.col("s.table")).alias("source_table"),
            F.col("s.column").alias("source_column"),
            "target_table",
            "target_column",
        )
        .where(F.col("source_table").isNotNull() & F.col("source_column").isNotNull())
        .distinct()
    )


def upstream_closure(write_log: DataFrame) -> DataFrame:
    """(table_name, upstream_table, depth) for every table and everything it depends on."""
    closure = transitive_closure(table_edges(write_log))
    return closure.select(
        F.col("dst").alias("table_name"), F.col("src").alias("upstream_table"), "depth"
    )


def downstream_closure(write_log: DataFrame) -> DataFrame:
    """(table_name, downstream_table, depth) for every table and everything depending on it."""
    closure = transitive_closure(table_edges(write_log))
    return closure.select(
        F.col("src").alias("table_name"), F.col("dst").alias("downstream_table"), "depth"
    )


def column_upstream_closure(write_log: DataFrame) -> DataFrame:
    """For every target column, every source column it derives from, with the fewest hops.

    The whole-graph closure (distance doubling) runs on (table, column) nodes.
    """
    edges = column_lineage(write_log).select(
        F.struct(F.col("source_table").alias("t"), F.col("source_column").alias("c")).alias("src"),
        F.struct(F.col("target_table").alias("t"), F.col("target_column").alias("c")).alias("dst"),
    )
    closure = transitive_closure(edges)
    return closure.select(
        F.col("dst.t").alias("table_name"),
        F.col("dst.c").alias("column_name"),
        F.col("src.t").alias("upstream_table"),
        F.col("src.c").alias("upstream_column"),
        "depth",
    )


def lineage_cycles(write_log: DataFrame) -> DataFrame:
    """Tables on a dependency cycle with their strongly connected component."""
    comps = cyclic_components(table_edges(write_log))
    return comps.select(F.col("node").alias("table_name"), "component", "size")


def impact_report(write_log: DataFrame, owners: DataFrame, table: str) -> DataFrame:
    """Everything downstream of ``table``, with fewest hops and the current owner of each."""
    spark = write_log.sparkSession
    start = spark.createDataFrame([(table.strip().lower(),)], "src string")
    reach = reachable_from(table_edges(write_log), start)
    owner = current_owners(owners).where(F.col("object_type") == "TABLE").select(
        F.col("object_name").alias("downstream_table"), "owner"
    )
    return reach.select(F.col("node").alias("downstream_table"), "depth").join(
        owner, "downstream_table", "left"
    )


def pii_propagation(write_log: DataFrame, pii_columns=DEFAULT_PII_COLUMNS) -> DataFrame:
    """Columns derived, directly or not, from a personal-data column, with fewest hops.

    A multi-source breadth-first search from every seed column at once; the
    seeds themselves are never reported.
    """
    edges = column_lineage(write_log).select(
        F.struct(F.col("source_table").alias("t"), F.col("source_column").alias("c")).alias("src"),
        F.struct(F.col("target_table").alias("t"), F.col("target_column").alias("c")).alias("dst"),
    )
    wanted = [c.lower() for c in pii_columns]
    nodes = edges.select(F.col("src").alias("n")).unionByName(edges.select(F.col("dst").alias("n")))
    seeds = nodes.where(F.lower(F.col("n.c")).isin(wanted)).distinct()
    reach = reachable_from(edges, seeds)
    return reach.join(seeds.select(F.col("n").alias("node")), "node", "left_anti").select(
        F.col("node.t").alias("table_name"),
        F.col("node.c").alias("column_name"),
        "depth",
    )


def personal_data_register(
    write_log: DataFrame, transforms: DataFrame, owners: DataFrame, holdings: DataFrame, groups: DataFrame, pii_columns=DEFAULT_PII_COLUMNS
) -> DataFrame:
    """(table_name, personal_columns, readers, owner) for each table with unmasked personal data.

    A column is personal by its name, unless mappings lead to it and all of them
    mask (``kind`` hash or aggregate), or if a mapping that doesn't mask leads to it
    from a personal one. ``readers`` counts users who may select from the table.
    """
    node = lambda table, column: F.struct(norm_lower(table).alias("t"), norm_lower(column).alias("c"))
    writes = write_log.select("write_id", "target_table").distinct()
    mapped = transforms.join(writes, "write_id").select(
        node("source_table", "source_column").alias("src"),
        node("target_table", "target_column").alias("dst"),
        F.coalesce(norm_lower("kind").isin("hash", "aggregate"), F.lit(False)).alias("masks"),
    )
    mapped = materialize(mapped.distinct(), "mappings")
    written = write_log.select("target_table", F.explode("columns.name").alias("name")).select(node("target_table", "name").alias("node"))
    named = written.unionByName(mapped.select(F.explode(F.array("src", "dst")).alias("node"))).where(F.col("node.c").isin(*[c.lower() for c in pii_columns])).distinct()
    masked = mapped.groupBy(F.col("dst").alias("node")).agg(F.min("masks").alias("masks")).where("masks")
    seeds = materialize(named.join(masked, "node", "left_anti"), "personal-columns")
    personal = seeds.unionByName(reachable_from(mapped.where("NOT masks"), seeds).select("node"))
    tables = personal.groupBy(F.col("node.t").alias("table_name")).agg(F.array_sort(F.collect_set("node.c")).alias("personal_columns"))
    readers = reader_counts(*table_readers(holdings, groups))
    owner = current_owners(owners).where("object_type = 'TABLE'").select(F.col("object_name").alias("table_name"), "owner")
    return tables.join(readers, "table_name", "left").join(owner, "table_name", "left").select(
        "table_name", "personal_columns", F.coalesce("readers", F.lit(0)).cast("long").alias("readers"), "owner"
    )


def latest_column_mapping(write_log: DataFrame) -> DataFrame:
    """Column mapping of each table's latest write (ties by larger write_id)."""
    latest = (
        write_log.groupBy(norm_lower("target_table").alias("target_table"))
        .agg(
            F.max_by(F.struct("write_id", "columns"), F.struct("written_at", "write_id")).alias("w")
        )
        .select("target_table", "w.write_id", F.explode("w.columns").alias("c"))
    )
    return latest.select(
        "target_table",
        "write_id",
        F.col("c.name").alias("target_column"),
        F.explode_outer("c.sources").alias("s"),
    ).select(
        "target_table",
        "write_id",
        "target_column",
        norm_lower(F.col("s.table")).alias("source_table"),
        F.col("s.column").alias("source_column"),
    )


def stale_dependents(write_log: DataFrame) -> DataFrame:
    """Edges whose source was last written after its target."""
    last = write_log.groupBy(norm_lower("target_table").alias("t")).agg(
        F.max("written_at").alias("w")
    )
    edges = table_edges(write_log).where(F.col("src") != F.col("dst"))
    src_last = last.select(F.col("t").alias("src"), F.col("w").alias("source_written"))
    dst_last = last.select(F.col("t").alias("dst"), F.col("w").alias("target_written"))
    return (
        edges.join(src_last, "src")
        .join(dst_last, "dst")
        .where(F.col("source_written") > F.col("target_written"))
        .select(
            F.col("dst").alias("target_table"),
            F.col("src").alias("source_table"),
            "target_written",
            "source_written",
        )
    )


def refresh_plan(write_log: DataFrame) -> DataFrame:
    """Tables that hold outdated data, directly or through other tables, and the ``wave`` in which to rebuild each.

    Only each table's latest write counts.  A table is outdated if one of its sources
    was written later or is outdated itself.  The tables of a wave can be rebuilt at the
    same time once the waves before it are done; tables that depend on each other share one.
    """
    latest = write_log.select(norm_lower("target_table").alias("table_name"), F.struct("written_at", "write_id", "source_tables").alias("write"))
    rank = F.struct("write.written_at", "write.write_id")
    current = materialize(latest.where("table_name IS NOT NULL").groupBy("table_name").agg(F.max_by("write", rank).alias("write")), "current-writes")
    sources = F.explode(F.transform("write.source_tables", lambda s: F.lower(F.trim(s))))
    edges = materialize(current.select(sources.alias("src"), F.col("table_name").alias("dst")).where("src IS NOT NULL").distinct(), "current-sources")

    written = current.select("table_name", F.col("write.written_at").alias("last_written"))
    source, target = (written.toDF(end, f"{end}_written") for end in ("src", "dst"))
    behind = edges.join(source, "src").join(target, "dst").where("src_written > dst_written").select(F.col("dst").alias("node"))
    behind = materialize(behind.distinct(), "behind")
    outdated = behind.union(reachable_from(edges, behind).select("node")).distinct()

    # Each cycle is one step of the plan, named after one of its tables.
    cycles = cyclic_components(edges).select("node", "component")
    steps = outdated.join(cycles, "node", "left").select("node", F.coalesce("component", "node").alias("step"), F.col("component").isNotNull().alias("in_cycle"))
    steps = materialize(steps, "refresh-steps")
    source, target = (steps.select(F.col("node").alias(end), F.col("step").alias(f"{end}_step")) for end in ("src", "dst"))
    order = edges.join(source, "src").join(target, "dst").where("src_step <> dst_step").select(F.col("src_step").alias("src"), F.col("dst_step").alias("dst"))
    waves = longest_chains(steps.select("step"), order).select(F.col("node").alias("step"), F.col("length").alias("wave"))
    return steps.join(waves, "step").join(written, F.col("node") == F.col("table_name")).select("table_name", "wave", "last_written", "in_cycle")
