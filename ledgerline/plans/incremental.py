"""Incremental refresh of the stored monthly revenue table.

The table is kept as versions ``<store>/cutoff=<epoch microseconds>``; the
newest version's cut-off is the one it was computed for. A refresh to a
later cut-off finds the months touched by orders recorded in between (a set
bounded by the calendar, small enough to pass as literals), recomputes only
those months from every counted row, and writes a new version with the
other months copied as stored. Scans are pruned to the touched months'
order dates before the join with lines.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import completed, line_revenue, money, year_month
from ledgerline.model import ShopTables
from ledgerline.operators.lines import join_lines

RESULT_COLUMNS = ("year_month", "monthly_revenue", "orders")


_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _micros(instant: dt.datetime) -> int:
    """Exact microseconds since the epoch (no float rounding). A naive datetime
    is local time, as PySpark reads it when it becomes a timestamp literal."""
    if instant.tzinfo is None:
        instant = instant.astimezone(dt.timezone.utc)
    return (instant - _EPOCH) // dt.timedelta(microseconds=1)


def _month_range(month: str) -> tuple[dt.date, dt.date]:
    """First and last day of a yyyy-MM month, so month filters stay plain date
    ranges that reach the Parquet scan as pushed filters."""
    first = dt.date.fromisoformat(month + "-01")
    nxt = dt.date(first.year + first.month // 12, first.month % 12 + 1, 1)
    return first, nxt - dt.timedelta(days=1)


def monthly_revenue_at(t: ShopTables, cutoff: dt.datetime,
                       months: list[str] | None = None) -> DataFrame:
    """Monthly revenue and distinct orders over completed, dated orders recorded
    at or before ``cutoff``, optionally only for ``months`` (yyyy-MM)."""
    orders = t.orders.where(completed() & F.col("order_date").isNotNull()
                            & (F.col("recorded_at") <= F.lit(cutoff)))
    if months is not None:
        if not months:
            return t.spark.createDataFrame([], "year_month string, monthly_revenue double, "
                                               "orders bigint")
        orders = orders.where(reduce(lambda a, b: a | b, [
            F.col("order_date").between(F.lit(first), F.lit(last))
            for first, last in map(_month_range, months)]))
    orders = orders.select("order_id", year_month("order_date").alias("year_month"))
    lines = join_lines(orders, t, "quantity", "unit_price", "discount")
    per_order = lines.groupBy("order_id", "year_month").agg(F.sum(line_revenue()).alias("rev"))
    monthly = per_order.groupBy("year_month").agg(F.sum("rev").alias("rev"),
                                                  F.count(F.lit(1)).alias("orders"))
    return monthly.select("year_month", money("rev").alias("monthly_revenue"), "orders")


def stored_versions(spark: SparkSession, store: str) -> DataFrame | None:
    try:
        return spark.read.parquet(store)
    except AnalysisException:
        return None


def latest_version(spark: SparkSession, store: str) -> tuple[DataFrame | None, int | None]:
    versions = stored_versions(spark, store)
    if versions is None:
        return None, None
    last = versions.agg(F.max("cutoff")).first()[0]
    return versions.where(F.col("cutoff") == last).drop("cutoff"), last


def write_version(df: DataFrame, store: str, cutoff: dt.datetime) -> None:
    df.select(*RESULT_COLUMNS).write.mode("overwrite").parquet(
        f"{store}/cutoff={_micros(cutoff)}")


def upsert_monthly_revenue(t: ShopTables, store: str, cutoff: dt.datetime) -> DataFrame:
    """Merge orders recorded up to ``cutoff`` into the stored monthly table.

    Months touched by orders recorded after the stored cut-off are
    recomputed from all counted rows and updated or inserted; the others stay
    as stored. The result equals a full recomputation at ``cutoff``, and
    rerunning with the same cut-off changes nothing.
    """
    spark = t.spark
    current, last = latest_version(spark, store)
    if current is not None and last >= _micros(cutoff):
        return current
    since = None if last is None else _EPOCH + dt.timedelta(microseconds=int(last))
    recorded = F.col("recorded_at") <= F.lit(cutoff)
    if since is not None:
        recorded = recorded & (F.col("recorded_at") > F.lit(since))
    touched_rows = (t.orders.where(completed() & F.col("order_date").isNotNull() & recorded)
                    .select(year_month("order_date").alias("year_month")).distinct().collect())
    touched = sorted(r["year_month"] for r in touched_rows)
    fresh = monthly_revenue_at(t, cutoff, touched)
    if current is None:
        merged = fresh
    else:
        kept = current.where(~F.col("year_month").isin(*touched)) if touched else current
        merged = kept.select(*RESULT_COLUMNS).unionByName(fresh)
    write_version(merged, store, cutoff)
    result, _ = latest_version(spark, store)
    return result
