"""Session settings and shared folders.

The jobs rely on a few session settings that matter at scale: adaptive query
execution (runtime broadcast of small aggregated sides, skew-join splitting and
partition coalescing) and a shared checkpoint folder for sinks and lineage cuts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this package is written against.  AQE decides at run
# time, from measured shuffle sizes, whether a join side is small enough to
# broadcast, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    # Plan-time broadcasts rely on estimates, which can be wrong for aggregated
    # or filtered inputs; only the runtime (measured) decision above is used.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# State of streaming queries lives on the executors' disks, so it may outgrow
# their memory; only its changes go to the checkpoint folder.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def keep_state_on_disk(spark: SparkSession) -> None:
    """Apply STATE_CONF to the streaming queries that this session starts from now on."""
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)


def configure(spark: SparkSession) -> SparkSession:
    """Apply RECOMMENDED_CONF to a running session and return it."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(app: str = "iotlake", cores: int = 8, shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for development and tests, with the UI switched off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Sinks, stream checkpoints and lineage cuts go below it, so every executor
    sees them and they survive the loss of any one machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or object storage) before running sink jobs")
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/iotlake/{job}/{uuid.uuid4().hex}"
