"""Streaming application of policy changes to the policy table.

Changes arrive as files in any split and order.  A streaming aggregation keeps,
per analyst key (trimmed lower-case email), the change with the latest
``changed_at`` (ties: larger ``change_id``) in checkpointed state, so an
older change arriving later can never win.  Each micro-batch's updated keys
are upserted into the policy table: every stored row of a key takes the
change's values, an unknown key is inserted once.  Each batch publishes a
new version of the table (:mod:`custos.sources.versioned`).  A retried batch
applies the same latest changes again, which leaves the table as it was, and
the checkpoint makes a restart resume after the last committed batch, so
changes are neither lost nor applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custos.functions.text import norm_lower
from custos.operators.mutations import merge_upsert
from custos.sources import versioned

POLICY_COLUMNS = ["analyst_email", "country_filter", "gdpr_filter"]


def latest_changes(changes: DataFrame) -> DataFrame:
    """Latest change per key (streaming-safe aggregation)."""
    order = F.struct("changed_at", "change_id")
    winner = F.max_by(F.struct("country_filter", "gdpr_filter"), order)
    return changes.groupBy(norm_lower("analyst_email").alias("analyst_email")).agg(
        winner.alias("w")
    ).select("analyst_email", "w.country_filter", "w.gdpr_filter")


def read_policies(spark: SparkSession, root: str, start: DataFrame) -> DataFrame:
    """The policy table after the latest applied batch (``start`` if none yet)."""
    if not versioned.exists(spark, root):
        return start.select(*POLICY_COLUMNS)
    return versioned.read(spark, root).select(*POLICY_COLUMNS)


def run(
    spark: SparkSession,
    source: str,
    schema,
    start: DataFrame,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Drain the change files under ``source`` into the policy table under ``root``."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    changes = reader.parquet(source)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        previous = read_policies(spark, root, start)
        merged = merge_upsert(previous, batch, "analyst_email", key_fn=norm_lower, check_unique=False)
        versioned.write(merged, root)

    query = (
        latest_changes(changes)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(apply_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
