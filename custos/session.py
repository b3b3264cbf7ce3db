"""Session settings and shared working folders.

Jobs that cut lineage or write intermediate tables use the shared folder named
by the cluster in ``spark.checkpoint.dir``.  If the setting is missing, a
cluster session fails with a clear error; only a local-mode session (a single
JVM, whose local folders every executor thread shares) falls back to a fresh
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (epoch and TIMESTAMP columns are
# UTC instants), adaptive execution for runtime join selection, partition
# coalescing and skew splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "custos",
    checkpoint_dir: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or return a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ensure_checkpoint_dir(spark)
    return spark


def _configured_dir(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )


def _local_fallback(spark: SparkSession) -> str:
    # In local mode every executor thread runs in this JVM, so a folder of
    # this machine is shared by all of them; on a cluster it would not be.
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="custos-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the SparkContext use the cluster's checkpoint folder; return it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(_configured_dir(spark) or _local_fallback(spark))
    return sc.getCheckpointDir()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder configured in ``spark.checkpoint.dir`` (not the per-context subfolder)."""
    configured = _configured_dir(spark)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    return _local_fallback(spark).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the shared checkpoint folder.

    Every call returns a new path, so reruns never collide and nothing has to
    be cleared first.
    """
    ensure_checkpoint_dir(spark)
    return f"{checkpoint_root(spark)}/custos-work/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str = "cut"):
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the plan only
    once (an unpersisted checkpoint is computed again to be written), and a
    lost executor only recomputes from the written files.
    """
    path = work_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
