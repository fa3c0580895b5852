"""Session helpers: checkpoint folder and scratch locations.

Jobs that cut lineage or keep streaming progress use the shared folder that the cluster names in
``spark.checkpoint.dir``.  It is read from the session; a folder is set only where it is unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, also registered with the SparkContext."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job named ``name``."""
    return f"{checkpoint_root(spark)}/headcount/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Set ``spark.checkpoint.dir`` to ``default`` only when the session has none."""
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", default)
    return checkpoint_root(spark)


#: Rows that a task sorts or aggregates at once, where their number is known: up to about 300 MB.
ROWS_PER_TASK = 500_000


def dealt_by(df: DataFrame, *keys: str, rows: int = 0) -> DataFrame:
    """``df`` with equal ``keys`` in one task each, over all of the session's shuffle partitions.

    Adaptive execution would join partitions up to a size on disk.  Rows take many times that in the hash tables
    and sorts that follow, so the number is fixed here.  With ``rows``, the most rows that ``df`` can have, there are
    more partitions for a longer history, so that the memory of a task does not grow with it.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(partitions, -(-rows // ROWS_PER_TASK)), *keys)
