"""Session-level helpers: where a job may write, and how to cut lineage.

Jobs write only under the folder the cluster names as its checkpoint
directory (``spark.checkpoint.dir``), which is shared by every executor and
survives the loss of any one of them. On a cluster the library never picks
a folder itself; only a local-mode session (one machine, as in tests and
development) without one gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or None when none is set."""
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if found:
        return found
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def require_checkpoint_dir(spark: SparkSession) -> str:
    found = checkpoint_dir(spark)
    if not found and spark.sparkContext._jsc.isLocal():
        found = tempfile.mkdtemp(prefix="basketry-checkpoint-")
    if not found:
        raise RuntimeError(
            "No checkpoint directory is set. Set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder shared by all executors."
        )
    sc = spark.sparkContext
    try:
        current = sc.getCheckpointDir()
    except Exception:
        current = None
    if not current:
        sc.setCheckpointDir(found)
    return found


def output_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of `job` under the shared checkpoint folder."""
    root = require_checkpoint_dir(spark).rstrip("/")
    return f"{root}/outputs/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once into the shared checkpoint folder and cut its lineage.

    Used before a result feeds several later jobs (for example the household
    table that every clustering pass reads), so they neither recompute it nor
    depend on executor-local cached blocks.
    """
    require_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
