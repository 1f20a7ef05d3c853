"""Session-level helpers: the shared work folder and lineage cuts.

Jobs that write intermediate tables or files use the folder that the
cluster names in ``spark.checkpoint.dir``; it must be on storage every
executor and the driver can reach (HDFS, an object store, a shared mount).
Only a local-mode session (a laptop, a test) gets a private folder when the
setting is absent.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up if the session is local and has none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
    root = tempfile.mkdtemp(prefix="concept-usage-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Use for small results read by several later steps: the inputs are read
    once, and a lost executor never sends later steps back to them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
