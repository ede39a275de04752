"""Operational reports: shipping charged, how late order rows arrive, and
which buying customers have gone quiet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import (day_number, line_revenue, money, round_ratio,
                                  utc_day_number, year_month)
from ledgerline.model import RFM_AS_OF, ShopTables, shop_query
from ledgerline.operators.lines import completed_orders, customers_once, join_lines

#: Arrival-delay buckets in days from order_date to the day the row was recorded (UTC).
DELAY_BUCKETS = ((0, 1, "0-1"), (2, 7, "2-7"), (8, 30, "8-30"), (31, 90, "31-90"),
                 (91, None, "91+"))


@shop_query
def shipping_by_region(t: ShopTables) -> DataFrame:
    """Shipping charged per month and customer region over completed, dated
    orders (with or without lines): orders, shipping revenue, orders shipped
    free and the mean charge over orders with a known charge.

    Orders roll up to customer and month before the customer table is joined.
    """
    orders = completed_orders(t, "customer_id", "order_date", "shipping_cost", dated=True,
                              with_customer=True).distinct()
    orders = orders.withColumn("year_month", year_month("order_date"))
    per_customer = orders.groupBy("customer_id", "year_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("shipping_cost").alias("shipping"),
        F.count("shipping_cost").alias("charged"),
        F.count_if(F.col("shipping_cost") == 0).alias("free"))
    joined = per_customer.join(customers_once(t, "region"), "customer_id")
    cells = joined.groupBy("year_month", "region").agg(
        F.sum("orders").alias("orders"), F.sum("shipping").alias("shipping"),
        F.sum("charged").alias("charged"), F.sum("free").alias("free"))
    return cells.select(
        "year_month", "region", "orders",
        F.coalesce(money("shipping"), F.lit(0.0)).alias("shipping_revenue"),
        F.col("free").alias("free_shipping_orders"),
        round_ratio("shipping", "charged", 2, factor=1).alias("avg_shipping_cost"))


def delay_bucket(days: F.Column) -> F.Column:
    expr = None
    for low, high, label in DELAY_BUCKETS:
        cond = days >= low if high is None else days.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("early")


@shop_query
def late_arrival_profile(t: ShopTables) -> DataFrame:
    """Orders of every status per order month and arrival-delay bucket (days
    from order_date to the UTC date recorded_at), with each bucket's share of
    the month. It sizes how long a month stays open to restatement."""
    orders = t.orders.where(F.col("order_date").isNotNull()).select(
        "order_id", "order_date", "recorded_at").distinct()
    delay = utc_day_number("recorded_at") - day_number("order_date")
    cells = orders.groupBy(year_month("order_date").alias("year_month"),
                           delay_bucket(delay).alias("delay_bucket")).agg(
        F.count(F.lit(1)).alias("orders"), F.max(delay).alias("max_delay_days"))
    month_total = F.sum("orders").over(Window.partitionBy("year_month"))
    return cells.select("year_month", "delay_bucket", "orders",
                        round_ratio(F.col("orders"), month_total, 2).alias("share_pct"),
                        F.col("max_delay_days").cast("long").alias("max_delay_days"))


@shop_query
def customer_churn_flags(t: ShopTables, as_of: dt.date | str | None = None,
                         inactive_days: int = 180) -> DataFrame:
    """Buying customers with their last completed order, days since it as of
    ``as_of`` (default 2026-01-01), completed orders, revenue of their lines and
    a churned flag when the gap exceeds ``inactive_days``: the win-back list
    that follows the At Risk and Lost RFM segments.

    Orders roll up to customers with map-side partial aggregation, so a hot
    account never sits in one task, and only then meet the customer table.
    """
    as_of = as_of or RFM_AS_OF
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    orders = completed_orders(t, "customer_id", "order_date", dated=True, with_customer=True)
    lines = join_lines(orders, t, "quantity", "unit_price", "discount", how="left")
    per_order = lines.groupBy("order_id", "customer_id", "order_date").agg(
        F.sum(line_revenue()).alias("rev"))
    per_customer = per_order.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("completed_orders"),
        F.coalesce(F.sum("rev"), F.lit(0)).alias("rev"))
    joined = per_customer.join(customers_once(t, "region", "segment"), "customer_id")
    gap = F.datediff(F.lit(as_of), F.col("last_order_date")).cast("long")
    return joined.select(
        "customer_id", "region", "segment", "last_order_date",
        gap.alias("days_since_last_order"), "completed_orders",
        money("rev").alias("revenue"), (gap > inactive_days).alias("churned"))


@shop_query
def purchase_interval_summary(t: ShopTables) -> DataFrame:
    """Per customer segment (as stored; null a group): customers with two or more
    distinct completed order dates, the number of gaps between those dates, and
    the mean gap in days pooled over the segment.

    A customer's gaps between consecutive distinct dates add up to last - first,
    so each customer needs only min, max and a distinct-date count; no window
    orders a customer's purchases, and a hot account stays a single row after
    the map-side partial aggregation.
    """
    orders = completed_orders(t, "customer_id", "order_date", dated=True, with_customer=True)
    dates = orders.select("customer_id", "order_date").distinct()
    per_customer = dates.groupBy("customer_id").agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last"),
        F.count(F.lit(1)).alias("n_dates"))
    repeaters = per_customer.where(F.col("n_dates") >= 2).select(
        "customer_id", (F.col("n_dates") - 1).alias("gaps"),
        F.datediff("last", "first").alias("days"))
    joined = repeaters.join(customers_once(t, "segment"), "customer_id")
    seg = joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("repeat_customers"), F.sum("gaps").alias("purchase_gaps"),
        F.sum("days").alias("days"))
    return seg.select("segment", "repeat_customers", "purchase_gaps",
                      round_ratio("days", "purchase_gaps", 1, factor=1)
                      .alias("avg_days_between_orders"))
