"""Refused table access and the permission change that answered it, as a stream.

A refusal is answered by the earliest successful change of the table's permissions
within a time limit after it.  Both sides of the stream-to-stream join carry a
watermark, so the state holds the refusals and changes of the last few days only.
The delay is that of the hourly counts: records up to 96 hours late still match.

Each micro-batch appends its new refusals, and the answers it found, to a table;
:func:`read_refusals` gives each refusal once with its earliest answer.  Refusals
that nobody has answered yet are there from the start, and a batch that is run
again after a failure adds nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custos.functions.text import norm_lower
from custos.functions.time import epoch_ms_to_timestamp
from custos.operators.audit import TABLE_CREDENTIAL_ACTION, service_log, user_email
from custos.sources import versioned
from custos.streaming.hourly import DEFAULT_DELAY

DEFAULT_LIMIT = "24 hours"
REFUSAL = ["email", "table_name", "refused_at"]


def refusals(events: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """(email, table_name, refused_at) of each refused request for a table."""
    return (
        service_log(events)
        .where((F.col("actionName") == TABLE_CREDENTIAL_ACTION) & (F.col("response.statusCode") == 403))
        .select(
            user_email().alias("email"),
            norm_lower(F.col("requestParams")["table_full_name"]).alias("table_name"),
            epoch_ms_to_timestamp("timestamp").alias("refused_at"),
        )
        .where("email IS NOT NULL AND table_name IS NOT NULL")
        .withWatermark("refused_at", delay)
    )


def permission_changes(events: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """(changed_table, changed_at) of each successful change of a table's permissions."""
    return (
        service_log(events)
        .where((F.col("actionName") == "updatePermissions") & (F.col("response.statusCode") == 200))
        .select(
            norm_lower(F.col("requestParams")["securable_full_name"]).alias("changed_table"),
            epoch_ms_to_timestamp("timestamp").alias("changed_at"),
        )
        .where("changed_table IS NOT NULL")
        .withWatermark("changed_at", delay)
    )


def refusals_and_answers(events: DataFrame, limit: str = DEFAULT_LIMIT, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Every refusal with NULL as ``changed_at``, and again with each change that answers it."""
    refused = refusals(events, delay)
    within = F.expr(
        f"table_name = changed_table AND changed_at > refused_at AND changed_at <= refused_at + INTERVAL {limit}"
    )
    answered = refused.join(permission_changes(events, delay), within).select(*REFUSAL, "changed_at")
    return answered.unionByName(refused.withColumn("changed_at", F.lit(None).cast("timestamp")))


def _earliest_answers(found: DataFrame) -> DataFrame:
    return found.groupBy(*REFUSAL).agg(F.min("changed_at").alias("changed_at"))


def run(spark: SparkSession, source: str, schema, output: str, checkpoint: str, limit: str = DEFAULT_LIMIT, delay: str = DEFAULT_DELAY) -> None:
    """Follow the JSON files that have arrived under ``source``, then stop; the next run goes on from there."""
    events = spark.readStream.schema(schema).option("recursiveFileLookup", "true").json(source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        versioned.append(_earliest_answers(batch), output, tag=str(batch_id))

    query = (
        refusals_and_answers(events, limit, delay)
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_refusals(spark: SparkSession, output: str) -> DataFrame:
    """Each refusal once, with the earliest change that answered it (NULL if nobody has)."""
    if not versioned.exists(spark, output):
        return spark.createDataFrame([], "email string, table_name string, refused_at timestamp, changed_at timestamp")
    return _earliest_answers(versioned.read(spark, output))
