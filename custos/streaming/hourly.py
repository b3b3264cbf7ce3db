"""Streaming audit volume per workspace, service and event-time hour.

The stream groups records by a one-hour tumbling window on event time with a
watermark, so state for an hour is kept until no more late records can
arrive and is then dropped.  Records are delivered up to 72 hours after they
happen and files cover a whole delivery day, so the default delay is 96
hours: the newest event already seen can be a day ahead of a file's oldest
delivery.

Each micro-batch emits the counts it changed (update mode), appended to a
versioned table with the batch id; a retried batch appends the same counts
again, and :func:`read_counts` takes the count of the latest batch per key,
so the sink is idempotent.
State and progress live in the checkpoint, so the job can be stopped and
resumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custos.functions.time import epoch_ms_to_timestamp
from custos.sources import versioned

DEFAULT_DELAY = "96 hours"


def hourly_counts(events: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Streaming (or batch) counts per (workspaceId, serviceName, hour_start)."""
    timed = events.select(
        "workspaceId", "serviceName", epoch_ms_to_timestamp("timestamp").alias("event_time")
    ).withWatermark("event_time", delay)
    return (
        timed.groupBy("workspaceId", "serviceName", F.window("event_time", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("records"))
        .select("workspaceId", "serviceName", F.col("w.start").alias("hour_start"), "records")
    )


def run(
    spark: SparkSession,
    source: str,
    schema,
    output: str,
    checkpoint: str,
    delay: str = DEFAULT_DELAY,
) -> None:
    """Drain the JSON files available under ``source`` into the count folder, then stop."""
    events = (
        spark.readStream.schema(schema).option("recursiveFileLookup", "true").json(source)
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        versioned.append(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), output, tag=str(batch_id))

    query = (
        hourly_counts(events, delay)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_counts(spark: SparkSession, output: str) -> DataFrame:
    """The final count per key: the one from the latest batch that updated it."""
    if not versioned.exists(spark, output):
        return spark.createDataFrame(
            [], "workspaceId bigint, serviceName string, hour_start timestamp, records bigint"
        )
    updates = versioned.read(spark, output)
    return (
        updates.groupBy("workspaceId", "serviceName", "hour_start")
        .agg(F.max_by("records", "batch_id").alias("records"))
    )
