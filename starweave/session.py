"""Session settings and the shared work folder.

Jobs that materialise intermediate results (reliable checkpoints, versioned
tables, staged files) write below one shared folder: the one the cluster names
in ``spark.checkpoint.dir``.  When that setting is absent (a laptop, a test)
a folder below the SQL warehouse is used instead, and recorded in the session
so that every later job agrees on it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app: str = "starweave",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on.

    Adaptive execution re-plans joins from runtime sizes (broadcast when a side
    turns out small, split skewed partitions, coalesce tiny ones), and the
    session time zone is UTC so that epoch conversions give UTC wall time.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; epoch and calendar parts depend on it."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``.  If unset, a local session uses a folder
    below the warehouse directory; on a cluster that is an error.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder that all machines of the cluster share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_starweave_work"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the work root for one run of one job."""
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"


def checkpointed(df):
    """Materialise ``df`` reliably in the checkpoint folder, cutting its lineage.

    A lost executor then re-reads the checkpoint instead of recomputing the
    whole upstream plan.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
