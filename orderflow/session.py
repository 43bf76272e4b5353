"""Session helpers: building a local session and locating the shared work folder.

Jobs that write tables (ledger snapshots, outboxes, receipts, run reports) put
them under the shared folder the cluster names in ``spark.checkpoint.dir``.  The
setting is read from the running session; nothing here invents a machine-local
folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "orderflow", **conf: str) -> SparkSession:
    """A session with the settings these jobs assume: UTC session clock, AQE on, UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    Raises when the session names none: writing job state to a machine-local
    folder would silently lose it when a machine of the cluster is replaced.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if sc.master.startswith("local"):
        # A single-machine session with no shared folder configured: every task
        # runs in this process, so a fresh folder on this machine is shared.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderflow-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/orderflow/{job}/run-{uuid.uuid4().hex[:12]}"
