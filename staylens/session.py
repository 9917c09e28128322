"""Session settings and the shared working folder of a job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: adaptive execution (coalescing, skew splitting and
# runtime broadcast conversion) and UTC timestamps.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", app_name: str = "staylens", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the job settings (used by tests and the CLI)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = {**JOB_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions),
            "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings a job relies on, leaving cluster settings alone."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    On a cluster this is ``spark.checkpoint.dir``, which every executor can reach.
    Only a local-mode session without that setting gets a fresh folder of its own,
    which then becomes its checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        _ensure_checkpoint_dir(spark, configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="staylens-")
    spark.conf.set("spark.checkpoint.dir", path)
    _ensure_checkpoint_dir(spark, path)
    return path


def _ensure_checkpoint_dir(spark: SparkSession, path: str) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder, unique to this call, under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows written once to the shared folder and read back, for jobs that go over them more than once."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
