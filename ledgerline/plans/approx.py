"""Approximate distinct counts for very large tables.

``approx_count_distinct`` keeps a HyperLogLog++ sketch per group: partial
sketches are built map-side and merged after the shuffle, so a group's
memory is fixed by the precision, not by its number of distinct values, and
no exchange of (group, id) pairs is needed. The relative standard deviation
is set to 1%, which keeps estimates well inside a 5% error bound. Sums of
money stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import line_revenue, money, months_between_calendar, year_month
from ledgerline.model import ShopTables, shop_query
from ledgerline.operators.lines import completed_orders, join_lines
from ledgerline.plans.dashboard import filtered_lines

RSD = 0.01


def _approx(col: str) -> F.Column:
    return F.approx_count_distinct(col, rsd=RSD).cast("double")


@shop_query
def approx_monthly_active_customers(t: ShopTables) -> DataFrame:
    """Estimated distinct buying customers and orders per month, from completed,
    dated orders with a customer id."""
    orders = completed_orders(t, "customer_id", "order_date", dated=True, with_customer=True)
    return orders.groupBy(year_month("order_date").alias("year_month")).agg(
        _approx("customer_id").alias("approx_customers"),
        _approx("order_id").alias("approx_orders"))


@shop_query
def approx_kpi_summary(t: ShopTables) -> DataFrame:
    """Unfiltered headline figures with estimated order and customer counts;
    revenue (per-line rounding first) is exact."""
    lines = filtered_lines(t, order_cols=(), customer_cols=())
    totals = lines.agg(F.sum("line_rev").alias("rev"), _approx("order_id").alias("orders"),
                       _approx("customer_id").alias("customers"))
    return totals.select(
        F.coalesce(money("rev"), F.lit(0.0)).alias("total_revenue"),
        F.col("orders").alias("approx_orders"),
        F.col("customers").alias("approx_customers"),
        F.coalesce(F.try_divide(F.round("rev", 2).cast("double"), F.col("orders")),
                   F.lit(0.0)).alias("approx_avg_order_value"))


@shop_query
def approx_cohort_activity(t: ShopTables) -> DataFrame:
    """Estimated distinct active customers per signup cohort and order month;
    the set of cells and their periods are exact."""
    orders = completed_orders(t, "customer_id", "order_date", dated=True, with_customer=True)
    signups = t.customers.select("customer_id", "signup_date").where(F.col("signup_date").isNotNull())
    joined = orders.select("customer_id", "order_date").join(signups, "customer_id")
    cells = joined.groupBy(
        year_month("signup_date").alias("cohort_month"),
        year_month("order_date").alias("order_month"),
        months_between_calendar("order_date", "signup_date").alias("period_number"))
    return cells.agg(_approx("customer_id").alias("approx_active_customers"))


@shop_query
def approx_region_buyers(t: ShopTables) -> DataFrame:
    """Exact revenue with estimated distinct buyers and orders per customer region."""
    orders = completed_orders(t, "customer_id").join(t.customers.select("customer_id", "region"), "customer_id")
    lines = join_lines(orders, t, "quantity", "unit_price", "discount")
    lines = lines.withColumn("rev", line_revenue())
    region = lines.groupBy("region").agg(
        F.sum("rev").alias("rev"), _approx("customer_id").alias("approx_customers"),
        _approx("order_id").alias("approx_orders"))
    return region.select("region", money("rev").alias("total_revenue"),
                         "approx_customers", "approx_orders")
