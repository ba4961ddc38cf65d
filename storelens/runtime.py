"""Where jobs keep state that must outlive a task or executor: the cluster's checkpoint folder.

Jobs never pick a machine-local folder on a cluster. The shared folder comes from the
session's ``spark.checkpoint.dir``; only a local-mode session without one (a laptop or a
test) falls back to a fresh folder under the system temp directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, set on the SparkContext too."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="storelens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder so a lost executor does not
    force recomputation from the raw tables, and later stages plan from a short lineage."""
    checkpoint_root(df.sparkSession)
    # Persisted first, so the checkpoint write reuses the computed partitions instead of
    # evaluating the plan a second time; the cache is dropped once the files exist.
    df.persist()
    out = df.checkpoint(eager=True)
    df.unpersist()
    return out
