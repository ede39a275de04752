"""Spark session settings and the shared folders the jobs write to."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on: UTC dates, adaptive execution for join choice,
#: partition coalescing and skew splitting, and the RocksDB state store so
#: streaming dedup state can outgrow executor memory. Skewed joins are split
#: even when that costs an extra shuffle of the join output: a hot trade
#: account can hold a large share of all orders, and one task holding it would
#: outlast the rest of the stage.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "ledgerline", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings in ``BASE_CONF``.

    ``shuffle_partitions`` should be sized so one post-shuffle partition holds
    roughly 100-200 MB at the target data volume; adaptive execution then
    coalesces small partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in conf.items():
        if key.startswith(("spark.sql.", "spark.checkpoint")) and spark.conf.get(key, None) != value:
            try:
                spark.conf.set(key, value)
            except Exception:  # static settings of an already running session
                pass
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write below it, so the
    setting must point at storage every executor can reach. It is read from
    the session and never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running this job")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


#: Version of the layout of stored job state; a change that makes old state
#: unreadable bumps it, so new runs start from fresh folders.
STATE_LAYOUT = "v3"


def work_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder under the checkpoint root for ``job`` run over ``inputs``.

    The same job over the same inputs always gets the same folder, so a rerun
    resumes (streams) or replaces (batch outputs) what the last run left.
    """
    digest = hashlib.sha1("|".join(os.path.abspath(i) if "://" not in i else i
                                   for i in inputs).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/ledgerline/{STATE_LAYOUT}/{job}/{digest}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    Unlike a checkpoint, later passes read only the columns they use. Each call
    writes a folder of its own, which Spark's file system removes when the session ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/ledgerline/steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)
