"""Behavioural analytics over audit records: sessions, approximate counts,
percentiles, anomaly scores and behaviour clusters.

The hot spot in audit data is a single principal (an automation account can
send a large share of all rows).  Nothing here puts all rows of one user
into one task: sessions are first cut inside one-hour buckets and then
stitched per user from the (much smaller) bucket summaries; daily counts and
per-user statistics are partial aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custos.functions.time import epoch_ms_to_timestamp, epoch_ms_to_utc_date
from custos.operators.audit import (
    TABLE_CREDENTIAL_ACTION,
    service_log,
    user_email,
)
from custos.functions.text import norm_lower

SESSION_GAP_MS = 30 * 60 * 1000
BUCKET_MS = 60 * 60 * 1000


def user_sessions(bronze: DataFrame, gap_ms: int = SESSION_GAP_MS, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """One row per (email, session): a session ends after more than ``gap_ms`` idle.

    Step 1 cuts sessions inside (email, bucket) partitions with a window over
    event time; step 2 orders the resulting pieces per user and joins a piece
    to the previous one when the idle time between them is at most ``gap_ms``.
    """
    rows = bronze.select(
        user_email().alias("email"), F.col("timestamp").alias("ts"), "workspaceId"
    ).where(F.col("email").isNotNull() & F.col("ts").isNotNull())
    rows = rows.withColumn("bucket", F.floor(F.col("ts") / F.lit(bucket_ms)))
    w1 = Window.partitionBy("email", "bucket").orderBy("ts")
    prev = F.lag("ts").over(w1)
    cut = rows.withColumn("_new", (prev.isNull() | ((F.col("ts") - prev) > gap_ms)).cast("int"))
    cut = cut.withColumn(
        "piece",
        F.sum("_new").over(w1.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    pieces = cut.groupBy("email", "bucket", "piece").agg(
        F.min("ts").alias("start"),
        F.max("ts").alias("end"),
        F.count(F.lit(1)).alias("records"),
        F.collect_set("workspaceId").alias("ws"),
    )
    w2 = Window.partitionBy("email").orderBy("start", "bucket", "piece")
    prev_end = F.max("end").over(w2.rowsBetween(Window.unboundedPreceding, -1))
    stitched = pieces.withColumn(
        "_new", (prev_end.isNull() | ((F.col("start") - prev_end) > gap_ms)).cast("int")
    ).withColumn(
        "session", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    # One pass: each piece is spread over its workspaces, its record count is
    # taken from the first of them, and workspaces are counted distinct.
    spread = stitched.select(
        "email", "session", "start", "end", "records", F.posexplode_outer("ws").alias("pos", "w")
    )
    sessions = spread.groupBy("email", "session").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum(F.when(F.coalesce(F.col("pos"), F.lit(0)) == 0, F.col("records"))).alias("records"),
        F.count_distinct("w").alias("workspaces"),
    )
    return sessions.select(
        "email",
        epoch_ms_to_timestamp("start").alias("session_start"),
        epoch_ms_to_timestamp("end").alias("session_end"),
        F.col("records").cast("bigint").alias("records"),
        F.col("workspaces").cast("bigint").alias("workspaces"),
    )


def daily_users_approx(bronze: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct users per (workspace, UTC day) with HLL sketches.

    The sketches are mergeable, so daily results can be rolled up to weeks or
    months without rereading the records.  With ``lg_k`` 14 the relative
    standard error is about 0.8%; small counts are exact (list mode).
    """
    days = bronze.select(
        "workspaceId",
        epoch_ms_to_utc_date("timestamp").alias("date"),
        user_email().alias("email"),
    ).where(F.col("email").isNotNull())
    return days.groupBy("workspaceId", "date").agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("email", lg_k))).cast("bigint").alias("users")
    )


def top_tables(bronze: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most requested tables in table-credential requests, with request counts.

    Counting is a hash aggregation with map-side combine, whose shuffle holds
    one row per distinct table per task; the counts are therefore exact, well
    inside any approximation bound, and only the top ``k`` leave the cluster.
    """
    table = norm_lower(F.col("requestParams")["table_full_name"])
    counts = (
        service_log(bronze)
        .where(F.col("actionName") == TABLE_CREDENTIAL_ACTION)
        .select(table.alias("table_name"))
        .where(F.col("table_name").isNotNull())
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return counts.orderBy(F.col("requests").desc(), F.col("table_name")).limit(k)


def daily_activity(bronze: DataFrame) -> DataFrame:
    """Rows per (workspaceId, email, UTC date) for records with an email."""
    return (
        bronze.select(
            "workspaceId",
            user_email().alias("email"),
            epoch_ms_to_utc_date("timestamp").alias("date"),
        )
        .where(F.col("email").isNotNull())
        .groupBy("workspaceId", "email", "date")
        .agg(F.count(F.lit(1)).alias("actions"))
    )


def activity_percentiles(bronze: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per workspace: number of user-days and approximate p50/p90/p99 of daily actions."""
    daily = daily_activity(bronze)
    pct = F.percentile_approx("actions", [0.5, 0.9, 0.99], accuracy)
    return daily.groupBy("workspaceId").agg(
        F.count(F.lit(1)).alias("user_days"), pct.alias("p")
    ).select(
        "workspaceId",
        "user_days",
        F.col("p")[0].cast("bigint").alias("p50"),
        F.col("p")[1].cast("bigint").alias("p90"),
        F.col("p")[2].cast("bigint").alias("p99"),
    )


def anomalous_user_days(bronze: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Score every user-day by how far its action count is from the norm.

    Two z-scores of log-scaled daily counts: against the same user's other
    days (leave-one-out mean and deviation, from per-user sums), and against
    all users active that day in the same workspace.  The score is the larger
    absolute value; ``is_anomalous`` marks scores above ``threshold``.  Every
    statistic is an aggregation joined back, so no user's rows are gathered
    in one place.
    """
    daily = daily_activity(bronze).withColumn("x", F.log1p(F.col("actions").cast("double")))
    users = daily.groupBy("email").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum(F.col("x") * F.col("x")).alias("sxx")
    )
    peers = daily.groupBy("workspaceId", "date").agg(
        F.avg("x").alias("peer_mean"), F.stddev_pop("x").alias("peer_std")
    )
    scored = daily.join(users, "email").join(peers, ["workspaceId", "date"])
    n1 = F.col("n") - 1
    loo_mean = (F.col("sx") - F.col("x")) / n1
    loo_var = (F.col("sxx") - F.col("x") * F.col("x")) / n1 - loo_mean * loo_mean
    loo_std = F.sqrt(F.greatest(loo_var, F.lit(0.0)))
    user_z = F.when(n1 >= 2, (F.col("x") - loo_mean) / F.greatest(loo_std, F.lit(0.1)))
    peer_z = (F.col("x") - F.col("peer_mean")) / F.greatest(F.col("peer_std"), F.lit(0.1))
    out = scored.select(
        "email",
        "workspaceId",
        "date",
        "actions",
        F.when(n1 >= 1, F.expm1(loo_mean)).alias("user_typical"),
        F.expm1("peer_mean").alias("peer_typical"),
        user_z.alias("user_z"),
        peer_z.alias("peer_z"),
    )
    score = F.greatest(F.abs(F.coalesce("user_z", F.lit(0.0))), F.abs("peer_z"))
    return out.withColumn("score", score).withColumn("is_anomalous", F.col("score") > threshold)


def user_behaviour_clusters(bronze: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster users by the mix of services and actions in their audit records.

    Features per user: the share of their records per service and per
    action (one column per distinct value, counted with a pivot) plus the
    log of their record count; k-means from Spark ML groups the vectors.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    rows = bronze.select(user_email().alias("email"), "serviceName", "actionName").where(
        F.col("email").isNotNull()
    )
    services = [r[0] for r in rows.select("serviceName").distinct().orderBy("serviceName").collect() if r[0]]
    # The action vocabulary is small (a few dozen names), so every action is a feature.
    actions = [
        r[0]
        for r in rows.where(F.col("actionName").isNotNull())
        .select("actionName")
        .distinct()
        .orderBy("actionName")
        .collect()
    ]
    total = rows.groupBy("email").agg(F.count(F.lit(1)).alias("records"))
    by_service = rows.groupBy("email").pivot("serviceName", services).count().na.fill(0)
    by_action = (
        rows.where(F.col("actionName").isin(actions))
        .groupBy("email")
        .pivot("actionName", actions)
        .count()
        .na.fill(0)
    )
    s_cols = [f"s_{i}" for i in range(len(services))]
    a_cols = [f"a_{i}" for i in range(len(actions))]
    feats = (
        total.join(by_service.toDF("email", *s_cols), "email", "left")
        .join(by_action.toDF("email", *a_cols), "email", "left")
        .na.fill(0)
    )
    feats = feats.select(
        "email",
        "records",
        F.log1p(F.col("records").cast("double")).alias("log_records"),
        *[(F.col(c) / F.col("records")).alias(c) for c in s_cols + a_cols],
        F.array(*[F.col(c) for c in s_cols]).alias("_svc"),
    )
    vec = VectorAssembler(inputCols=["log_records", *s_cols, *a_cols], outputCol="raw").transform(feats)
    vec = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    n_users = vec.count()
    model = KMeans(k=max(1, min(k, n_users)), seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    labelled = model.transform(vec)
    svc = F.array(*[F.lit(s) for s in services]) if services else F.array()
    top = F.element_at(svc, (F.array_position(F.col("_svc"), F.array_max("_svc"))).cast("int"))
    return labelled.select(
        "email", F.col("cluster").cast("int").alias("cluster"), "records", top.alias("top_service")
    )
