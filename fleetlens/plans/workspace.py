"""Where jobs put intermediate tables: the shared folder named by ``spark.checkpoint.dir``.

On a cluster that folder is shared storage every executor can reach.  Jobs that
write a table and read it back (ingest, then analyse) and iterative jobs that cut
their lineage with ``checkpoint()`` place their files there, each run in a fresh
sub-folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _configured(spark: SparkSession) -> str | None:
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if value:
        return value.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/") if current else None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered with the SparkContext.

    Uses ``spark.checkpoint.dir`` when set.  Only a local-mode session without the
    setting gets a fresh folder on this machine; on a cluster the setting is required.
    """
    base = _configured(spark)
    if base is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
        base = tempfile.mkdtemp(prefix="fleetlens-")
        spark.conf.set(CHECKPOINT_CONF, base)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path for a table of this run under the checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return f"{base}/fleetlens/{name}-{uuid.uuid4().hex}"
