"""Session helpers: lineage cuts that survive the loss of an executor."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``); it is never invented here, because a machine-local
    folder would not survive on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of an intermediate result that is read more than once.

    With a checkpoint folder the rows are written there (a reliable checkpoint
    that later stages re-read even if executors are lost). Without one the
    rows are persisted in memory and on disk, and lost blocks are recomputed
    from lineage.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's own output, under a folder the session names.

    The session's checkpoint folder is preferred, else its warehouse folder;
    both are shared storage on a cluster. The name is unique per call, so a
    run never touches another run's files.
    """
    import os
    import uuid

    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    if base.startswith("file:"):
        base = base[len("file:") :]
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")
