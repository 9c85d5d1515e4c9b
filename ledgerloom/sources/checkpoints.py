"""Folders for checkpoints, streaming state and job outputs under the session's shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def state_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset, a local session (tests, a laptop) gets a fresh folder of
    its own; a cluster session must name one, since a machine-local folder would
    not survive the loss of an executor or the driver host.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        sc.setCheckpointDir(d)
        return sc.getCheckpointDir() or d
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for streaming state")
    d = tempfile.mkdtemp(prefix="ledgerloom-state-")
    spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir() or d


def new_job_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    """(checkpoint folder, output folder) for a new run of streaming job ``name``."""
    base = os.path.join(state_root(spark), "ledgerloom-streams", f"{name}-{uuid.uuid4().hex[:12]}")
    return os.path.join(base, "checkpoint"), os.path.join(base, "out")




def stored(df: DataFrame) -> DataFrame:
    """``df`` written once under the session's shared checkpoint folder and read back.

    Cuts the lineage at a compact Parquet table that survives lost executors.
    """
    spark = df.sparkSession
    path = os.path.join(state_root(spark), f"ledgerloom-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
