"""Session settings and the shared work folder.

Jobs that write tables (the ledger, side tables, map layers, exports) put
them under a *work folder*.  On a cluster that folder is the shared
checkpoint directory the cluster names in ``spark.checkpoint.dir``; the
session is asked for it, never a machine-local path.  Only a local session
without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from payatlas.storage import make_folder

# Settings every job relies on: AQE re-plans joins and coalesces partitions
# at runtime from real shuffle sizes, so broadcast decisions are checked
# against measured sizes rather than guesses.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "payatlas", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint directory)
    when the cluster sets one.  A local session without one gets a fresh
    private folder, registered as its checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="payatlas-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return spark.sparkContext.getCheckpointDir() or root


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared root for one job run."""
    root = checkpoint_root(spark)
    folder = f"{root}/payatlas/{purpose}-{uuid.uuid4().hex[:12]}"
    make_folder(spark, folder)
    return folder
