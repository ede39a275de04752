"""Approximate nearest neighbours by cross-polytope hashing.

Unit vectors are turned by three rounds of random sign flips and a fast Hadamard
transform, and fall into the bucket of the nearest signed axis. Every row is in
one bucket of each of ``TABLES`` tables; a query looks into its nearest
``1 / PROBED`` of the buckets of each. Candidates are ranked by their exact inner
product in double precision.

Where lengths differ, rows are indexed in bands, whose lengths differ by a factor of
two at most. They get one more coordinate that brings all of a band to the same
length, so that the largest inner product is the smallest angle. A query looks into
every band. Queries that find too few rows are compared with all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import read_table, saved

TABLES, PROBED = 8, 8
#: Most rows, and most queries, of a bucket that meet in one task.
BLOCK = 4096


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """The pseudo-rotation of ``table``, for rows whose length is a power of two."""
    size = vectors.shape[1]
    flips = np.random.default_rng(table).choice([-1.0, 1.0], (3, size))
    for flip in flips:
        vectors = (vectors * flip).reshape(len(vectors), size)
        step = 1
        while step < size:
            pairs = vectors.reshape(len(vectors), -1, 2, step)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2) \
                .reshape(len(vectors), size)
            step *= 2
        vectors = vectors / np.sqrt(size)
    return vectors


def _buckets(vectors: pa.Array, longest: float | None, size: int, probes: int) -> pa.Array:
    """The nearest ``probes`` signed axes of each vector, in each table, as table * 2 * size + axis.

    With ``longest``, the length of the longest row, each band of rows has buckets of its own:
    band * ``TABLES`` * 2 * size is added.
    """
    given = np.stack(vectors.to_numpy(zero_copy_only=False)).astype(np.float64)
    padded = np.zeros((len(given), size))
    padded[:, :given.shape[1]] = given
    length = np.linalg.norm(given, axis=1)[:, None]
    band = np.zeros((len(given), 1), np.int64)
    if longest is None:
        padded /= length
    else:
        band = np.maximum(0, np.floor(-np.log2(length / longest))).astype(np.int64)
        padded /= longest * 0.5**band
        if size > given.shape[1]:
            padded[:, given.shape[1]] = np.sqrt(np.maximum(0, 1 - (padded**2).sum(1)))
    found = []
    for table in range(TABLES):
        turned = rotated(padded, table)
        near = np.argpartition(-np.concatenate([turned, -turned], 1), probes - 1, axis=1)[:, :probes]
        found.append(near + table * 2 * size)
    return pa.array(list((np.concatenate(found, 1) + band * TABLES * 2 * size).astype(np.int32)), pa.list_(pa.int32()))


def best(query: np.ndarray, rows: np.ndarray, ids: np.ndarray, rough: np.ndarray, k: int) -> tuple:
    """Ids and exact scores of the ``k`` nearest rows, ties to the smaller id.

    ``rough`` are scores from a matrix product, whose last bits depend on a row's place.
    """
    some = np.arange(len(ids))
    if len(ids) > k:
        some = np.flatnonzero(rough >= np.partition(rough, len(ids) - k)[len(ids) - k] - 1e-9 * np.abs(rough).max())
    score = (rows[some] * query).sum(1)
    order = np.lexsort((ids[some], -score))[:k]
    return ids[some][order], score[order]


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of each row that ``is_query`` selects.

    Returns ``query_id, rank, vec_id, score``: nearest first, by inner product in
    double precision, ties to the smaller id. Vectors that are null, zero, or hold
    null or non-finite components take no part, nor do those of another length
    than most. Ids are integers; rows with a null id take no part. Other columns
    are not read.

    Equal vectors are searched once, and of equal rows only the ``k + 1`` smallest
    ids can be among the nearest of any query, so only those are indexed.
    """
    v = F.col("v")
    sound = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                           F.coalesce(is_query, F.lit(False)).alias("asked")) \
        .where(F.col("id").isNotNull() & F.exists(v, lambda x: x != 0)
               & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    length = F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x))
    usual = sound.agg(F.mode(F.size(v)), F.min(length), F.max(length)).first()
    width = usual[0] or 1
    longest = usual[2] or 1.0
    size = 1 << int(np.ceil(np.log2(width + ((usual[1] or 1.0) < longest * (1 - 1e-5)))))
    sound = sound.where(F.size(v) == width)

    row = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    rows = saved(sound.select("id", "v").withColumn("row", row).where(F.col("row") <= k + 1).drop("row"), "rows")
    asked = sound.where("asked").select("id", "v")
    queries = saved(asked.groupBy("v").agg(F.min("id").alias("query")), "queries")

    @F.arrow_udf("array<int>")
    def bucket_of(some: pa.Array) -> pa.Array:
        return _buckets(some, longest, size, 1)

    @F.arrow_udf("array<int>")
    def buckets_near(some: pa.Array) -> pa.Array:
        return _buckets(some, None, size, max(1, 2 * size // PROBED))

    def ranked(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asking) and len(held):
            among, ids = np.stack(held["v"].to_numpy()), held["id"].to_numpy()
            for at in range(0, len(asking), 256):
                some = np.stack(asking["v"].to_numpy()[at:at + 256])
                for query, one, rough in zip(asking["query"].to_numpy()[at:at + 256], some, some @ among.T, strict=True):
                    near, score = best(one, among, ids, rough, k + 1)
                    found.append(pd.DataFrame({"query": query, "id": near, "score": score}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "id": [], "score": []})

    near = Window.partitionBy("query").orderBy(F.desc("score"), "id")

    def nearest_of(found: DataFrame) -> DataFrame:
        # A row found in several tables has one rank.
        return found.select("query", "id", "score").withColumn("place", F.dense_rank().over(near)) \
            .where(F.col("place") <= k + 1).distinct()

    def compared(placed: DataFrame, probing: DataFrame) -> DataFrame:
        """The nearest rows of each query among those whose ``bucket`` is, but for the band, one of its own."""
        # One row for each bucket, 2 * size * TABLES in each band at most.
        blocks = F.broadcast(
            placed.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("row_blocks"))
            .withColumn("probe", F.col("bucket") % (TABLES * 2 * size))
            .join(probing.groupBy("probe").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("query_blocks")), "probe"))

        def dealt(side: DataFrame, on: str, key: str, own: str, other: str, named: tuple[str, str]) -> DataFrame:
            return side.join(blocks, on).withColumn(named[0], F.pmod(F.hash(key), own)) \
                .withColumn(named[1], F.explode(F.sequence(F.lit(0), F.col(other) - 1))) \
                .select(F.col("bucket").alias("part"), "row_block", "query_block", key, "v")

        by = ["part", "row_block", "query_block"]
        asking = dealt(probing, "probe", "query", "query_blocks", "row_blocks", ("query_block", "row_block"))
        held = dealt(placed, "bucket", "id", "row_blocks", "query_blocks", ("row_block", "query_block"))
        return nearest_of(asking.groupBy(*by).cogroup(held.groupBy(*by))
                          .applyInPandas(ranked, "query long, id long, score double"))

    found = saved(compared(rows.select("id", "v", F.explode(bucket_of("v")).alias("bucket")),
                           queries.select("query", "v", F.explode(buckets_near("v")).alias("probe"))), "found")
    enough = found.groupBy("query").count().where(F.col("count") >= min(k + 1, rows.count()))
    lacking = queries.join(enough, "query", "left_anti")
    if not lacking.isEmpty():
        found = nearest_of(found.union(compared(rows.withColumn("bucket", F.lit(0)), lacking.withColumn("probe", F.lit(0)))))

    same = asked.join(queries, "v").select(F.col("id").alias("query_id"), "query")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("place"))
    return same.join(found, "query").where("id != query_id").withColumn("rank", rank).where(F.col("rank") <= k) \
        .select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of every twentieth row of the ``embeddings`` table."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
