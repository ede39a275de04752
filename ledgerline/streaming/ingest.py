"""Streaming ingestion of raw shop rows with exact-repeat removal.

``dropDuplicates`` on the key keeps one state entry per key in the state
store (RocksDB when the session uses ``BASE_CONF``), spread over the shuffle
partitions, so a repeat is dropped however late it arrives; no watermark is
set because late rows must never be dropped. The Parquet file sink commits
each micro-batch once through its metadata log, and the checkpoint records
source offsets and state, so a restarted job resumes where it stopped
without loss or duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerline.model import KEYS, SCHEMAS
from ledgerline.session import work_folder


def source_stream(spark: SparkSession, folder: str, table: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of ``table`` in ``folder`` with its declared schema.

    ``<folder>/<table>.parquet`` may be a directory that receives new files or
    a single file next to other tables' files. A micro-batch takes all files
    that have arrived, or at most ``max_files_per_trigger``.
    """
    # Spark streams a single file only when the path is a pattern.
    path = f"{folder.rstrip('/')}/{table}.parque[t]"
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_ingest(spark: SparkSession, folder: str, table: str, dest: str, checkpoint: str,
                 available_now: bool = True,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start appending the distinct rows of ``table`` to the Parquet table ``dest``."""
    stream = source_stream(spark, folder, table, max_files_per_trigger).dropDuplicates([KEYS[table]])
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", dest).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def ingest_table(spark: SparkSession, folder: str, table: str,
                 dest: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ingestion of ``table`` over the files available now and return
    the ingested table. Rerunning resumes from the checkpoint, of which each
    pair of input and destination has its own."""
    work = work_folder(spark, f"ingest_{table}", folder, *([dest] if dest else []))
    dest = dest or f"{work}/table"
    query = start_ingest(spark, folder, table, dest, f"{work}/checkpoint",
                         max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return spark.read.schema(SCHEMAS[table]).parquet(dest)


def stream_ingest_orders(spark: SparkSession, folder: str, dest: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuously append arriving order rows to the ingested orders table,
    dropping exact repeats whenever they arrive and keeping late rows."""
    return ingest_table(spark, folder, "shop_orders", dest, max_files_per_trigger)


def stream_ingest_order_items(spark: SparkSession, folder: str,
                              dest: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuously append arriving order lines to the ingested lines table,
    dropping exact repeats; lines are kept whether or not their order or
    product has arrived."""
    return ingest_table(spark, folder, "order_items", dest, max_files_per_trigger)
