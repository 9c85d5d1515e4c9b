"""Session settings the jobs are designed for.

Apply them when building the session (several are read only at start-up).
They keep the plans as written: adaptive execution re-plans joins from
measured sizes and splits skewed join partitions (one carrier or one file can
hold a large share of the rows), shuffle partitions scale with the cluster,
and streaming state lives in RocksDB so that per-run and per-call state does
not sit on the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(total_cores: int, checkpoint_dir: str | None = None) -> dict[str, str]:
    """Settings for a cluster with ``total_cores`` executor cores; ``checkpoint_dir`` must be shared storage."""
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(max(8, total_cores * 3)),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Checkpointed intermediate tables are removed once nothing references them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    return conf


def build_session(app_name: str, total_cores: int, checkpoint_dir: str | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    for k, v in recommended_conf(total_cores, checkpoint_dir).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
