"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import checkpoint_root


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet table ``table`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    Later steps start from the written files, so a lost executor never forces
    the work before them to run again. Each call writes a folder of its own,
    which Spark's file system removes when the session ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/ledgerline/steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)
