"""Exact global ranks without a single-partition window.

``row_number()`` or ``ntile()`` over a window with no PARTITION BY moves every
row into one task. Here the rows are range-partitioned on the full sort key
(which splits runs of equal metric values by the tie-breaker too, so a value
held by a third of all rows still spreads over many partitions), sorted
within partitions and checkpointed. The checkpoint fixes the sampled range
boundaries and the order, so the per-partition counts and the row positions
are taken from the same materialised rows. A partition's offset is the sum of
the counts before it; that table has one row per partition, a bound set by
configuration rather than by the data, so it is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_rank(df: DataFrame, order_by: Sequence[Column], rank_col: str = "rank",
                total_col: str | None = None) -> DataFrame:
    """Add ``rank_col`` = 1-based position of each row in the total order ``order_by``.

    ``order_by`` must be a total order (end it with a unique key). With
    ``total_col`` the row count is added as well.
    """
    return numbered(in_order(df, order_by).checkpoint(eager=True), rank_col, total_col)


def in_order(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """The rows in the order ``order_by``, within partitions and from one to the next."""
    checkpoint_root(df.sparkSession)
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


def numbered(df: DataFrame, number_col: str, total_col: str | None = None) -> DataFrame:
    """Add ``number_col`` = 1-based position of each row in the order in which ``df`` holds them.

    ``df`` is a checkpoint, or follows from one row by row, so that each pass
    meets the same rows in the same places.
    """
    indexed = (df
               .withColumn("_row_id", F.monotonically_increasing_id())
               .withColumn("_part", F.shiftright("_row_id", _LOCAL_BITS))
               .withColumn("_local", F.col("_row_id").bitwiseAND((1 << _LOCAL_BITS) - 1)))
    counts = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"))
    ranked = indexed.join(F.broadcast(offsets), "_part")
    ranked = ranked.withColumn(number_col, F.col("_offset") + F.col("_local") + 1)
    if total_col:
        ranked = ranked.withColumn(total_col, F.col("_total"))
    return ranked.drop("_row_id", "_part", "_local", "_offset", "_total")
