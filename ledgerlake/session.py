"""Session settings and the shared work area used by jobs that write tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  The session zone only matters for display and
# for streaming watermarks; all date logic works on naive timestamps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Small shuffles of decimal-heavy partial sums still deserve several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "ledgerlake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    The number of shuffle partitions stays as the cluster sets it unless given here.
    """
    builder = SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (to a shared file system); a machine-local
    temporary folder would lose data with its executor.  Only a local-mode
    session without the setting gets a fresh temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ledger jobs")
    root = tempfile.mkdtemp(prefix="ledgerlake-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one job run (created on first write)."""
    return f"{checkpoint_root(spark)}/ledgerlake/{label}-{uuid.uuid4().hex[:12]}"


def pinned(df: DataFrame) -> DataFrame:
    """The rows written to the checkpoint folder once, so that later uses read them back."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def in_all_partitions(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` shuffled by ``keys`` into all of the cluster's shuffle partitions.

    Otherwise partitions are joined until they reach a size as stored, and narrow rows of numbers need
    many times that once they are sorted or grouped.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def new_run_database(spark: SparkSession, label: str) -> str:
    """Create a database stored under a fresh run folder and return its name.

    Tables created in it are managed tables, so dropping a partition deletes
    its files through the catalogue.
    """
    location = new_run_dir(spark, label)
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}/db'")
    return name
