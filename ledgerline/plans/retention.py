"""Customer activity over time: cohorts, repeat buying, first orders and order mix.

Several of these reports count distinct customers per month. They first
reduce orders to distinct (customer, month) pairs with a map-side partial
aggregate, so a trade account that places a large share of all orders
contributes at most one row per month to every later shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import (line_revenue, money, months_between_calendar,
                                  round_ratio, year_month)
from ledgerline.model import ShopTables, shop_query
from ledgerline.operators.lines import completed_orders, customers_once, join_lines


@shop_query
def cohort_activity(t: ShopTables) -> DataFrame:
    """Distinct buying customers per signup-month cohort and order month.

    Orders without lines count. period_number is the calendar-month difference
    and is negative when the order precedes the signup.
    """
    orders = completed_orders(t, "customer_id", "order_date", dated=True, with_customer=True)
    pairs = orders.select("customer_id", F.trunc("order_date", "month").alias("order_m")).distinct()
    signups = customers_once(t, "signup_date").where(F.col("signup_date").isNotNull())
    joined = pairs.join(signups, "customer_id")
    joined = joined.select(
        "customer_id",
        year_month("signup_date").alias("cohort_month"),
        year_month("order_m").alias("order_month"),
        months_between_calendar("order_m", "signup_date").alias("period_number"))
    return joined.groupBy("cohort_month", "order_month", "period_number").agg(
        F.count(F.lit(1)).alias("active_customers"))


@shop_query
def cohort_retention(t: ShopTables, max_period: int = 11) -> DataFrame:
    """Retention per signup cohort for periods 0 to ``max_period``.

    The cohort size is the number of customers who bought in their signup
    month, so retention can exceed 100%; cohorts without such buyers are
    dropped and idle periods have no row. The window is partitioned by cohort
    over the already aggregated activity rows.
    """
    activity = cohort_activity(t)
    size = F.max(F.when(F.col("period_number") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    sized = activity.withColumn("cohort_size", size)
    kept = sized.where(F.col("cohort_size").isNotNull()
                       & F.col("period_number").between(0, max_period))
    return kept.select("cohort_month", "cohort_size", "period_number", "active_customers",
                       round_ratio("active_customers", "cohort_size", 1).alias("retention_pct"))


@shop_query
def cohort_revenue_curve(t: ShopTables, max_period: int = 11) -> DataFrame:
    """Revenue of each signup cohort up to each period, in total and per period-0 buyer.

    Rows and cohort sizes are those of ``cohort_retention``. The revenue is that
    of all customers of the cohort, from the signup month on.
    """
    orders = completed_orders(t, "customer_id", "order_date", dated=True, with_customer=True)
    lines = join_lines(orders, t, "quantity", "unit_price", "discount", how="left")
    months = lines.groupBy("customer_id", F.trunc("order_date", "month").alias("order_m")).agg(
        F.sum(line_revenue()).alias("rev"))
    signups = customers_once(t, "signup_date").where(F.col("signup_date").isNotNull())
    periods = months.join(signups, "customer_id").groupBy(
        year_month("signup_date").alias("cohort_month"),
        months_between_calendar("order_m", "signup_date").alias("period_number")).agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("rev").alias("rev"))
    cohort = Window.partitionBy("cohort_month")
    so_far = cohort.orderBy("period_number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = periods.where(F.col("period_number").between(0, max_period)).select(
        "cohort_month", "period_number",
        F.max(F.when(F.col("period_number") == 0, F.col("buyers"))).over(cohort).alias("cohort_size"),
        F.coalesce(F.sum("rev").over(so_far), F.lit(0)).alias("total"))
    return curve.where(F.col("cohort_size").isNotNull()).select(
        "cohort_month", "period_number", "cohort_size", money("total").alias("cumulative_revenue"),
        round_ratio("total", "cohort_size", 2, factor=1).alias("revenue_per_buyer"))


def retention_matrix_of(retention: DataFrame, max_period: int = 11) -> DataFrame:
    """Pivot cohort retention rows to one row per cohort and one column per
    period p0 .. p<max_period>; the pivot values are given, so all columns are
    present and no extra pass collects the distinct periods."""
    periods = list(range(max_period + 1))
    wide = retention.groupBy("cohort_month").pivot("period_number", periods).agg(
        F.first("retention_pct"))
    return wide.select("cohort_month", *[F.col(str(p)).alias(f"p{p}") for p in periods])


@shop_query
def cohort_retention_matrix(t: ShopTables, max_period: int = 11) -> DataFrame:
    """Cohort retention pivoted to one row per cohort and one column per period
    (p0 .. p11); cells without activity are null, never 0."""
    return retention_matrix_of(cohort_retention(t, max_period), max_period)


@shop_query
def customer_order_counts(t: ShopTables) -> DataFrame:
    """Distinct completed orders per customer id, from the orders table alone
    (any date, with or without lines; the customer need not exist)."""
    orders = completed_orders(t, "customer_id", with_customer=True)
    return orders.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("order_count"))


def _repeat_stats(t: ShopTables) -> DataFrame:
    counts = customer_order_counts(t)
    return counts.agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("order_count") > 1, F.lit(1))).alias("repeat"),
        F.sum("order_count").alias("order_sum"),
        F.max("order_count").alias("max_orders"))


@shop_query
def repeat_purchase_rate(t: ShopTables) -> DataFrame:
    """One row: customers with completed orders, repeat customers (more than one
    order), repeat rate, mean and maximum orders per customer."""
    stats = _repeat_stats(t)
    return stats.select(
        F.col("total").alias("total_customers_with_orders"),
        F.when(F.col("total") > 0, F.col("repeat")).alias("repeat_customers"),
        round_ratio("repeat", "total", 2).alias("repeat_purchase_rate_pct"),
        round_ratio("order_sum", "total", 2, factor=1).alias("avg_orders_per_customer"),
        F.col("max_orders").alias("max_orders_single_customer"))


@shop_query
def order_frequency_distribution(t: ShopTables, max_orders: int | None = None) -> DataFrame:
    """Histogram of customers by number of completed orders. With ``max_orders``
    customers above it are dropped, not merged into a last bucket."""
    counts = customer_order_counts(t)
    if max_orders is not None:
        counts = counts.where(F.col("order_count") <= max_orders)
    return counts.groupBy("order_count").agg(F.count(F.lit(1)).alias("num_customers"))


@shop_query
def buyer_type_split(t: ShopTables) -> DataFrame:
    """Repeat buyers against one-time buyers, with shares to one place."""
    stats = _repeat_stats(t)
    split = stats.select("total", F.expr(
        "stack(2, 'Repeat Buyers', repeat, 'One-Time', total - repeat) as (buyer_type, customers)"))
    return split.select("buyer_type", F.col("customers").cast("long").alias("customers"),
                        round_ratio("customers", "total", 1).alias("share_pct"))


@shop_query
def monthly_active_customers(t: ShopTables) -> DataFrame:
    """Distinct buying customers and distinct completed orders per month
    (orders alone; orders without a customer count as orders only)."""
    orders = completed_orders(t, "customer_id", "order_date", dated=True)
    orders = orders.distinct().withColumn("year_month", year_month("order_date"))
    per_customer = orders.groupBy("year_month", "customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"))
    return per_customer.groupBy("year_month").agg(
        F.count("customer_id").alias("active_customers"),
        F.sum("n_orders").alias("orders"))


def _customer_months(t: ShopTables) -> DataFrame:
    orders = completed_orders(t, "customer_id", "order_date", dated=True, with_customer=True)
    return orders.select("customer_id", year_month("order_date").alias("year_month")).distinct()


@shop_query
def new_vs_returning_buyers(t: ShopTables) -> DataFrame:
    """Per month, buyers whose first completed order falls in it against buyers
    who had bought in an earlier month."""
    months = _customer_months(t)
    first = F.min("year_month").over(Window.partitionBy("customer_id"))
    tagged = months.withColumn("first_month", first)
    first_month = F.col("year_month") == F.col("first_month")
    later_month = F.col("year_month") > F.col("first_month")
    return tagged.groupBy("year_month").agg(
        F.count(F.when(first_month, F.lit(1))).alias("new_customers"),
        F.count(F.when(later_month, F.lit(1))).alias("returning_customers"))


@shop_query
def signup_to_first_order(t: ShopTables) -> DataFrame:
    """Per customer, days from signup to the first completed order (negative
    when the order came first)."""
    orders = completed_orders(t, "customer_id", "order_date", dated=True, with_customer=True)
    first = orders.groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"))
    signups = customers_once(t, "signup_date").where(F.col("signup_date").isNotNull())
    joined = first.join(signups, "customer_id")
    return joined.select("customer_id", "signup_date", "first_order_date",
                         F.datediff("first_order_date", "signup_date").cast("long")
                         .alias("days_to_first_order"))


@shop_query
def customer_lifetime_summary(t: ShopTables) -> DataFrame:
    """Per customer id: first and last completed order dates, distinct orders
    (with or without lines), revenue of their lines and average order value."""
    orders = completed_orders(t, "customer_id", "order_date", dated=True, with_customer=True)
    lines = join_lines(orders, t, "quantity", "unit_price", "discount", how="left")
    lines = lines.withColumn("rev", line_revenue())
    per_order = lines.groupBy("order_id", "customer_id", "order_date").agg(
        F.sum("rev").alias("rev"))
    per_customer = per_order.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("completed_orders"),
        F.coalesce(F.sum("rev"), F.lit(0)).alias("rev"))
    return per_customer.select(
        "customer_id", "first_order_date", "last_order_date", "completed_orders",
        money("rev").alias("revenue"),
        round_ratio("rev", "completed_orders", 2, factor=1).alias("avg_order_value"),
        F.datediff("last_order_date", "first_order_date").cast("long").alias("active_days"))


@shop_query
def basket_size_distribution(t: ShopTables) -> DataFrame:
    """Histogram of completed orders by their number of distinct lines."""
    lines = join_lines(completed_orders(t), t)
    sizes = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines_per_order"))
    return sizes.groupBy("lines_per_order").agg(F.count(F.lit(1)).alias("orders"))


@shop_query
def order_status_mix(t: ShopTables) -> DataFrame:
    """Orders per month and status as stored, with each status's share of the
    month's orders; every status counts, with or without lines."""
    orders = t.orders.where(F.col("order_date").isNotNull()).select(
        "order_id", "status", year_month("order_date").alias("year_month"))
    cells = orders.groupBy("year_month", "status").agg(
        F.count_distinct("order_id").alias("orders"))
    month_total = F.sum("orders").over(Window.partitionBy("year_month"))
    return cells.select("year_month", "status", "orders",
                        round_ratio(F.col("orders"), month_total, 2).alias("share_pct"))
