"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written before the next stage reads it. All stages but the last return the
columns of ``documents``. ``folder`` holds the ``labels`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.mixing import LANGUAGE_TARGETS, mixed
from ledgerline.llm.near_duplicates import without_near_duplicates
from ledgerline.llm.packing import packed_digests
from ledgerline.llm.text_quality import only_good
from ledgerline.llm.storage import read_table, saved
from ledgerline.llm.toxicity import without_toxic


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of low quality."""
    return only_good(docs, read_table(spark, folder, "labels"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents."""
    return without_toxic(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that languages reach their shares of the tokens; each stays at least once."""
    return mixed(docs, docs.select("doc_id", "text", F.col("lang").alias("domain")), LANGUAGE_TARGETS, least=1.0)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    return packed_digests(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("near-duplicate removal", drop_near_duplicates),
    ("mixing to target weights", mix_languages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, folder), f"stage-{number}")
    return docs
