"""Incremental monthly refresh: merges only touched months and equals a full
recomputation at the new cut-off."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.model import ShopTables
from ledgerline.plans import incremental

from conftest import as_bag

UTC = dt.timezone.utc


def test_upsert_touches_only_new_months(spark, data_dir, scratch):
    t = ShopTables.read(spark, str(data_dir / "sf0.001"))
    earlier = dt.datetime(2025, 6, 1, tzinfo=UTC)
    later = dt.datetime(2026, 12, 31, tzinfo=UTC)
    store = f"{scratch}/monthly"
    stored = incremental.monthly_revenue_at(t, earlier)
    touched = {r["ym"] for r in t.orders.where(
        (F.col("recorded_at") > F.lit(earlier)) & (F.col("recorded_at") <= F.lit(later))
        & F.col("status").isin("Delivered", "Shipped") & F.col("order_date").isNotNull()
    ).select(F.date_format("order_date", "yyyy-MM").alias("ym")).distinct().collect()}
    untouched = sorted({r["year_month"] for r in stored.collect()} - touched)
    assert untouched, "the test needs a month without late orders"
    # a marker value in an untouched month shows that the month is left as stored
    marked = stored.withColumn("monthly_revenue", F.when(
        F.col("year_month") == untouched[0], F.lit(-1.0)).otherwise(F.col("monthly_revenue")))
    incremental.write_version(marked, store, earlier)

    merged = incremental.upsert_monthly_revenue(t, store, later)
    full = incremental.monthly_revenue_at(t, later)
    rows = {r["year_month"]: r for r in merged.collect()}
    assert rows[untouched[0]]["monthly_revenue"] == -1.0
    others = [r for r in merged.collect() if r["year_month"] != untouched[0]]
    expected = [r for r in full.collect() if r["year_month"] != untouched[0]]
    assert as_bag(others) == as_bag(expected)

    again = incremental.upsert_monthly_revenue(t, store, later)
    assert as_bag(again.collect()) == as_bag(merged.collect())


def test_first_refresh_equals_full_recomputation(spark, data_dir, scratch):
    t = ShopTables.read(spark, str(data_dir / "odd"))
    cutoff = dt.datetime(2026, 12, 31, tzinfo=UTC)
    got = incremental.upsert_monthly_revenue(t, f"{scratch}/fresh", cutoff)
    assert as_bag(got.collect()) == as_bag(incremental.monthly_revenue_at(t, cutoff).collect())
