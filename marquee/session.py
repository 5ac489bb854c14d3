"""Session helpers: where jobs keep the tables they write.

Jobs that persist state (the vote store, the stored aggregate, the lookup
table, streaming checkpoints) place it under the shared folder the cluster
names in ``spark.checkpoint.dir``.  The setting is read from the session; a
private folder is created only for a local-mode session that has none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Order: the SparkContext's checkpoint dir, then ``spark.checkpoint.dir``
    from the configuration.  A local-mode session without either gets a fresh
    private folder; a cluster session without one is an error, because a
    machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir") or None
        if not root:
            try:
                root = spark.conf.get("spark.checkpoint.dir")
            except Exception:
                root = None
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/marquee/{name}-{uuid.uuid4().hex[:12]}"


def table_name(prefix: str) -> str:
    """A unique catalog table name, so concurrent job runs never collide."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
