"""Ad-hoc SQL over the shop tables, in Spark's SQL dialect."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgerline.model import ShopTables


def register_views(t: ShopTables, prefix: str = "") -> list[str]:
    """Register the four tables as temporary views named after the tables."""
    names = []
    for name, df in t.by_name().items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


def run_sql(spark: SparkSession, t: ShopTables, sql: str,
            args: dict[str, Any] | None = None) -> DataFrame:
    """Run ``sql`` over the four tables as views; values are bound through
    named parameters (``:name`` in the text), never spliced into it."""
    register_views(t)
    return spark.sql(sql, args=args)
