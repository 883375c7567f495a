"""Session-level helpers: reading input tables and finding shared storage.

The library never creates its own ``SparkSession``; callers pass theirs in.
Durable intermediate state (checkpoints, stream progress, staging tables)
lives under the folder the cluster names in ``spark.checkpoint.dir``, which is
shared storage on a real cluster.  Only when that setting is missing does the
library fall back to a folder inside the session's warehouse directory, which
is shared storage too.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and durable intermediate tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/_stagehand_checkpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext`` checkpoints at :func:`checkpoint_root` if not set yet."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, kind: str, *keys: str) -> str:
    """A stable folder under the checkpoint root for one job and its inputs.

    The same job over the same inputs gets the same folder, so a rerun resumes
    from the state a stopped run left behind instead of starting over.
    """
    digest = hashlib.sha1("\x1f".join(keys).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/stagehand/{kind}/{digest}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Used by iterative jobs, whose plans otherwise grow with every round.  The
    data is written reliably, so a lost executor cannot lose it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
