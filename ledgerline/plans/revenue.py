"""Revenue reports: trend, regional, category and segment breakdowns.

Each report declares one plan. The shape is the same throughout: completed
orders meet their lines on ``order_id`` (the only shuffle of the line table),
the lines are rolled up to order grain inside that partitioning, and only
then are dimensions joined, after the data has shrunk to one row per order,
customer or product. Products are a bounded catalogue, so Spark's size check
(``autoBroadcastJoinThreshold``, re-checked at run time by adaptive execution)
normally broadcasts them; customers grow with the data and are joined by
shuffle after the facts are aggregated to customer grain, which also removes
the skew of a hot trade account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import (day_number, line_list_revenue, line_profit, line_revenue,
                                  money, round_ratio, year_month)
from ledgerline.model import ShopTables, shop_query
from ledgerline.operators.lines import (completed_lines, customers_once, join_lines,
                                        products_columns)

#: Line columns revenue needs; reports that group by product add product_id.
_REV = ("quantity", "unit_price", "discount")
_LINE = ("product_id",) + _REV


def _dated_lines(t: ShopTables, *order_cols: str, item_cols=_REV) -> DataFrame:
    """Completed, dated orders joined to their distinct lines, with ``rev``.

    Only the columns a report uses are carried into the dedup, which hashes
    every carried column."""
    lines = completed_lines(t, ("order_date", *order_cols), item_cols, dated=True)
    return lines.withColumn("rev", line_revenue())


def _lines(t: ShopTables, *order_cols: str, item_cols=_REV) -> DataFrame:
    """Completed orders of any date joined to their distinct lines, with ``rev``."""
    lines = completed_lines(t, order_cols, item_cols)
    return lines.withColumn("rev", line_revenue())


def monthly_revenue_frame(t: ShopTables) -> DataFrame:
    """year_month and the exact (unrounded) revenue sum of months that have a line."""
    lines = _dated_lines(t).withColumn("year_month", year_month("order_date"))
    return lines.groupBy("year_month").agg(F.sum("rev").alias("rev"))


def trend_of(monthly: DataFrame) -> DataFrame:
    """The trend of a frame with year_month and exact ``rev`` per month."""
    by_month = Window.orderBy("year_month")
    cur = monthly.withColumn("cur", F.round("rev", 2))
    with_prev = cur.withColumn("prev", F.lag("cur").over(by_month))
    return with_prev.select(
        "year_month",
        F.col("cur").cast("double").alias("monthly_revenue"),
        F.col("prev").cast("double").alias("prev_month_revenue"),
        round_ratio(F.col("cur") - F.col("prev"), F.col("prev"), 2).alias("mom_growth_pct"),
    )


@shop_query
def monthly_revenue_trend(t: ShopTables) -> DataFrame:
    """Completed-order revenue per calendar month, the previous month's revenue
    and month-over-month growth.

    "Previous" means the previous month that has sales: a month without lines
    has no row and is skipped, not treated as zero. Growth is computed on the
    rounded revenues and is null for the first month or when the previous
    month's revenue is zero. The window runs over one row per month, a set
    bounded by the calendar rather than by the data volume.
    """
    return trend_of(monthly_revenue_frame(t))


def summary_of(monthly: DataFrame) -> DataFrame:
    """Months covered and the sum of rounded monthly revenue of a frame with
    year_month and exact ``rev`` per month (rounded values are summed exactly)."""
    rounded = monthly.withColumn("cur", F.round("rev", 2))
    return rounded.agg(
        F.count(F.lit(1)).alias("months_covered"),
        F.sum("cur").cast("double").alias("total_revenue"),
    )


@shop_query
def revenue_summary(t: ShopTables) -> DataFrame:
    """Months covered by the revenue trend and the sum of its rounded monthly values
    (which can differ by cents from the rounded grand total)."""
    return summary_of(monthly_revenue_frame(t))


def trend_flags_of(trend: DataFrame) -> DataFrame:
    """A monthly trend (as returned by ``monthly_revenue_trend``) with growth
    filled with 0, a growth flag and a holiday flag for November and December."""
    filled = F.coalesce(F.col("mom_growth_pct"), F.lit(0.0))
    month = F.substring("year_month", 6, 2)
    return trend.select(
        "*",
        filled.alias("growth_filled"),
        (filled >= 0).alias("is_growth"),
        month.isin("11", "12").alias("is_holiday"),
    )


@shop_query
def monthly_trend_flags(t: ShopTables) -> DataFrame:
    """The monthly trend with growth filled with 0, a growth flag and a
    holiday flag for November and December of any year."""
    return trend_flags_of(monthly_revenue_trend(t))


@shop_query
def revenue_by_region(t: ShopTables) -> DataFrame:
    """Buying customers, orders, revenue and mean line revenue per customer region.

    Only customers and orders with at least one line count. The region is taken
    as stored, so spelling variants are separate groups and null is a group.
    Lines are rolled up to customers before the customer table is joined.
    """
    lines = _lines(t, "customer_id")
    per_order = lines.groupBy("order_id", "customer_id").agg(
        F.sum("rev").alias("rev"), F.count("rev").alias("n_lines"))
    per_customer = per_order.groupBy("customer_id").agg(
        F.sum("rev").alias("rev"), F.sum("n_lines").alias("n_lines"),
        F.count(F.lit(1)).alias("n_orders"))
    joined = per_customer.join(customers_once(t, "region"), "customer_id")
    by_region = joined.groupBy("region").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.sum("n_orders").alias("total_orders"),
        F.sum("rev").alias("rev"),
        F.sum("n_lines").alias("n_lines"))
    return by_region.select(
        "region", "total_customers", "total_orders",
        money("rev").alias("total_revenue"),
        round_ratio("rev", "n_lines", 2, factor=1).alias("avg_item_revenue"),
    )


def _category_per_order(t: ShopTables, *order_cols: str, dated: bool = False,
                        extra_aggs=()) -> DataFrame:
    """Lines with their product's category rolled up to (order, category)."""
    lines = (_dated_lines(t, *order_cols, item_cols=_LINE) if dated
             else _lines(t, *order_cols, item_cols=_LINE))
    lines = lines.join(products_columns(t, "category"), "product_id")
    keys = ["order_id", *order_cols, "category"] + (["order_date"] if dated else [])
    return lines.groupBy(*keys).agg(
        F.sum("rev").alias("rev"), F.sum("quantity").alias("units"), *extra_aggs)


@shop_query
def revenue_by_category(t: ShopTables) -> DataFrame:
    """Orders, units, revenue and revenue share per product category.

    An order counts once in each category it touches. The share divides the
    unrounded category revenue by the unrounded total of all categories; that
    total is a window over one row per category.
    """
    per_order = _category_per_order(t)
    by_cat = per_order.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("units").alias("units_sold"),
        F.sum("rev").alias("rev"))
    total = F.sum("rev").over(Window.partitionBy())
    return by_cat.select(
        "category", "total_orders", "units_sold",
        money("rev").alias("total_revenue"),
        round_ratio(F.col("rev"), total, 2).alias("revenue_share_pct"),
    )


@shop_query
def region_category_revenue(t: ShopTables) -> DataFrame:
    """Revenue, units, orders and customers for every customer region and
    product category pair (regions and categories as stored, null a group)."""
    per_order = _category_per_order(t, "customer_id")
    per_customer = per_order.groupBy("customer_id", "category").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("units").alias("units"),
        F.sum("rev").alias("rev"))
    joined = per_customer.join(customers_once(t, "region"), "customer_id")
    pairs = joined.groupBy("region", "category").agg(
        F.sum("n_orders").alias("orders"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("units").alias("units_sold"),
        F.sum("rev").alias("rev"))
    return pairs.select("region", "category", "orders", "customers", "units_sold",
                        money("rev").alias("revenue"))


@shop_query
def monthly_category_revenue(t: ShopTables) -> DataFrame:
    """Completed-order revenue, units and orders per month and product category."""
    per_order = _category_per_order(t, dated=True)
    per_order = per_order.withColumn("year_month", year_month("order_date"))
    cells = per_order.groupBy("year_month", "category").agg(
        F.sum("rev").alias("rev"), F.sum("units").alias("units_sold"),
        F.count(F.lit(1)).alias("orders"))
    return cells.select("year_month", "category", money("rev").alias("revenue"),
                        "units_sold", "orders")


@shop_query
def monthly_region_revenue(t: ShopTables) -> DataFrame:
    """Completed-order revenue, orders and buying customers per month and
    customer region (products need not exist; null region is a group)."""
    lines = _dated_lines(t, "customer_id")
    per_order = lines.groupBy("order_id", "customer_id", "order_date").agg(
        F.sum("rev").alias("rev"))
    per_order = per_order.withColumn("year_month", year_month("order_date"))
    per_customer = per_order.groupBy("customer_id", "year_month").agg(
        F.sum("rev").alias("rev"), F.count(F.lit(1)).alias("n_orders"))
    joined = per_customer.join(customers_once(t, "region"), "customer_id")
    cells = joined.groupBy("year_month", "region").agg(
        F.sum("rev").alias("rev"), F.sum("n_orders").alias("orders"),
        F.count(F.lit(1)).alias("customers"))
    return cells.select("year_month", "region", money("rev").alias("revenue"),
                        "orders", "customers")


@shop_query
def monthly_region_category_sales(t: ShopTables) -> DataFrame:
    """Completed orders, units and revenue per month, customer region and product category.

    An order counts once in each category it touches. Orders without a known
    customer or region count as region 'Unknown', products without a category as
    category 'Unknown'.
    """
    per_order = _category_per_order(t, "customer_id", dated=True)
    per_customer = per_order.groupBy("customer_id", year_month("order_date").alias("year_month"), "category").agg(
        F.sum("rev").alias("rev"), F.sum("units").alias("units"), F.count(F.lit(1)).alias("n_orders"))
    joined = per_customer.join(customers_once(t, "region"), "customer_id", "left")
    cells = joined.groupBy("year_month", F.coalesce("region", F.lit("Unknown")).alias("region"),
                           F.coalesce("category", F.lit("Unknown")).alias("category")).agg(
        F.sum("n_orders").alias("orders"), F.sum("units").alias("units"), F.sum("rev").alias("rev"))
    return cells.select("year_month", "region", "category", "orders", "units", money("rev").alias("revenue"))


@shop_query
def revenue_by_customer_segment(t: ShopTables) -> DataFrame:
    """Buying customers, orders, revenue and average order value per customer
    segment (as stored; null a group)."""
    lines = _lines(t, "customer_id")
    per_order = lines.groupBy("order_id", "customer_id").agg(F.sum("rev").alias("rev"))
    per_customer = per_order.groupBy("customer_id").agg(
        F.sum("rev").alias("rev"), F.count(F.lit(1)).alias("n_orders"))
    joined = per_customer.join(customers_once(t, "segment"), "customer_id")
    seg = joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("n_orders").alias("orders"),
        F.sum("rev").alias("rev"))
    return seg.select("segment", "customers", "orders", money("rev").alias("revenue"),
                      round_ratio("rev", "orders", 2, factor=1).alias("avg_order_value"))


@shop_query
def average_order_value_by_month(t: ShopTables) -> DataFrame:
    """Completed orders that have lines, their revenue and average order value per month."""
    lines = _dated_lines(t)
    per_order = lines.groupBy("order_id", "order_date").agg(F.sum("rev").alias("rev"))
    per_order = per_order.withColumn("year_month", year_month("order_date"))
    monthly = per_order.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("rev").alias("rev"))
    return monthly.select("year_month", "orders", money("rev").alias("revenue"),
                          round_ratio("rev", "orders", 2, factor=1).alias("avg_order_value"))


@shop_query
def product_monthly_sales(t: ShopTables) -> DataFrame:
    """Units, orders and revenue per product id and month (the product need not
    be in the catalogue; lines without a product id are left out)."""
    lines = _dated_lines(t, item_cols=_LINE).where(F.col("product_id").isNotNull())
    per_order = lines.groupBy("order_id", "product_id", "order_date").agg(
        F.sum("quantity").alias("units"), F.sum("rev").alias("rev"))
    per_order = per_order.withColumn("year_month", year_month("order_date"))
    cells = per_order.groupBy("product_id", "year_month").agg(
        F.sum("units").alias("units"), F.count(F.lit(1)).alias("orders"),
        F.sum("rev").alias("rev"))
    return cells.select("product_id", "year_month", "units", "orders",
                        money("rev").alias("revenue"))


@shop_query
def discount_impact_by_category(t: ShopTables) -> DataFrame:
    """List-price revenue, discount given and net revenue per category, over
    completed lines whose quantity, unit price and discount are all known."""
    lines = _lines(t, item_cols=_LINE).where(
        F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
        & F.col("discount").isNotNull())
    lines = lines.join(products_columns(t, "category"), "product_id")
    lines = lines.withColumn("list", line_list_revenue()).withColumn(
        "disc", line_list_revenue() * F.col("discount"))
    cat = lines.groupBy("category").agg(
        F.sum("list").alias("list"), F.sum("disc").alias("disc"), F.sum("rev").alias("net"))
    return cat.select("category", money("list").alias("list_revenue"),
                      money("disc").alias("discount_amount"),
                      money("net").alias("net_revenue"),
                      round_ratio("disc", "list", 2).alias("discount_pct"))


@shop_query
def gross_profit_by_category(t: ShopTables) -> DataFrame:
    """Revenue, gross profit (the discount reduces cost too) and profit margin
    per category. The margin uses only lines where both revenue and profit are known."""
    lines = _lines(t, item_cols=_LINE).join(products_columns(t, "category", "cost"), "product_id")
    lines = lines.withColumn("profit", line_profit())
    both = F.col("rev").isNotNull() & F.col("profit").isNotNull()
    cat = lines.groupBy("category").agg(
        F.sum("rev").alias("rev"), F.sum("profit").alias("profit"),
        F.sum(F.when(both, F.col("rev"))).alias("rev_both"),
        F.sum(F.when(both, F.col("profit"))).alias("profit_both"))
    return cat.select("category", money("rev").alias("revenue"),
                      money("profit").alias("gross_profit"),
                      round_ratio("profit_both", "rev_both", 2).alias("margin_pct"))


@shop_query
def category_status_mix(t: ShopTables) -> DataFrame:
    """Orders, units and line revenue per product category and order status,
    over orders of every status, to compare cancellations and returns."""
    orders = t.orders.select("order_id", "status")
    lines = join_lines(orders, t, *_LINE).withColumn("rev", line_revenue())
    lines = lines.join(products_columns(t, "category"), "product_id")
    per_order = lines.groupBy("order_id", "status", "category").agg(
        F.sum("quantity").alias("units"), F.sum("rev").alias("rev"))
    cells = per_order.groupBy("category", "status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"),
        F.sum("rev").alias("rev"))
    return cells.select("category", "status", "orders", "units", money("rev").alias("revenue"))


@shop_query
def monthly_revenue_restatement(t: ShopTables) -> DataFrame:
    """Per order month, revenue known when the month closed against final revenue.

    A month closes at 00:00 UTC on the first day of the next month; orders
    recorded at or after that instant are late and restate the month. The
    comparison is made in epoch seconds, so it does not depend on the
    session time zone.
    """
    lines = _dated_lines(t, "recorded_at")
    close_seconds = day_number(F.add_months(F.trunc("order_date", "month"), 1)) * 86400
    per_order = lines.groupBy("order_id", "order_date", "recorded_at").agg(
        F.sum("rev").alias("rev"))
    per_order = per_order.select(
        year_month("order_date").alias("year_month"), "rev",
        (F.unix_seconds("recorded_at") < close_seconds).alias("on_time"))
    monthly = per_order.groupBy("year_month").agg(
        F.coalesce(F.sum(F.when(F.col("on_time"), F.col("rev"))), F.lit(0)).alias("at_close"),
        F.sum("rev").alias("final"),
        F.count(F.when(~F.col("on_time"), F.lit(1))).alias("late_orders"))
    return monthly.select(
        "year_month", money("at_close").alias("revenue_at_close"),
        money("final").alias("final_revenue"), "late_orders",
        round_ratio(F.col("final") - F.col("at_close"), F.col("final"), 2).alias("restated_pct"))
