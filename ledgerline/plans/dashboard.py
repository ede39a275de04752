"""Filtered analytics behind the sales dashboard.

One filtered four-table line set (``sales_lines``) feeds every panel.
Filters are Column predicates on plain columns, so Catalyst pushes the
status and date predicates into the Parquet scan. The join order keeps the
line table to a single shuffle: orders meet customers on customer_id
first (both far smaller than lines), the result meets lines on order_id,
and the bounded product catalogue joins last, normally by broadcast after
Spark's size check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import completed, line_revenue, money, round_ratio, year_month
from ledgerline.model import NO_FILTER, RFM_AS_OF, SalesFilter, ShopTables, shop_query
from ledgerline.operators.lines import join_lines, products_columns
from ledgerline.plans import rfm
from ledgerline.session import checkpoint_root


def _date_predicate(f: SalesFilter) -> Column | None:
    col = F.col("order_date")
    if f.start is not None and f.end is not None:
        return col.between(F.lit(f.start), F.lit(f.end))
    if f.start is not None:
        return col >= F.lit(f.start)
    if f.end is not None:
        return col <= F.lit(f.end)
    return None


def filtered_lines(t: ShopTables, f: SalesFilter = NO_FILTER, *, dated: bool = False,
                   order_cols: tuple[str, ...] = ("status",),
                   customer_cols: tuple[str, ...] = ("region", "segment")) -> DataFrame:
    """The joined, filtered line set with exact (unrounded) ``rev`` per line.

    ``order_cols`` and ``customer_cols`` are the descriptive columns carried
    along; panels that do not show them leave them out, which narrows the
    dedup of joined rows."""
    orders = t.orders.where(completed()).select("order_id", "customer_id", "order_date",
                                                *order_cols)
    date_pred = _date_predicate(f)
    if date_pred is not None:
        orders = orders.where(date_pred)
    if dated:
        orders = orders.where(F.col("order_date").isNotNull())
    wanted = list(customer_cols) + (["region"] if f.regions is not None
                                    and "region" not in customer_cols else [])
    # A repeated customer row repeats its lines, which the line join drops; without a
    # dedup here, the join's exchange can be split when one customer has many orders.
    customers = t.customers.select("customer_id", *wanted)
    if f.regions is not None:
        customers = customers.where(F.col("region").isin(*f.regions))
    customers = customers.select("customer_id", *customer_cols)
    orders = orders.join(customers, "customer_id")
    lines = join_lines(orders, t, "product_id", "quantity", "unit_price", "discount")
    products = products_columns(t, "category", "sub_category", "price", "cost")
    if f.categories is not None:
        products = products.where(F.col("category").isin(*f.categories))
    lines = lines.join(products, "product_id")
    return lines.withColumn("rev", line_revenue()).withColumn("line_rev", F.round("rev", 2))


#: Panels that show neither order status nor customer attributes.
_BARE = {"order_cols": (), "customer_cols": ()}


def _filter_of(start=None, end=None, regions=None, categories=None, f=None) -> SalesFilter:
    return f if f is not None else SalesFilter(start, end, regions, categories)


@shop_query
def sales_lines(t: ShopTables, start: dt.date | None = None, end: dt.date | None = None,
                regions=None, categories=None, f: SalesFilter | None = None) -> DataFrame:
    """The filtered line set of completed orders with per-line rounded revenue,
    the base of every dashboard panel. Missing bounds and lists mean "no filter"."""
    lines = filtered_lines(t, _filter_of(start, end, regions, categories, f))
    return lines.select(
        "order_id", "customer_id", "order_date", "status", "order_item_id", "product_id",
        "quantity", F.col("unit_price").cast("double").alias("unit_price"),
        F.col("discount").cast("double").alias("discount"), "category", "sub_category",
        F.col("price").cast("double").alias("price"), F.col("cost").cast("double").alias("cost"),
        "region", "segment", F.col("line_rev").cast("double").alias("line_revenue"))


def kpis_of(lines: DataFrame) -> DataFrame:
    """Headline figures over a filtered line set; all 0 when it is empty."""
    per_order = lines.groupBy("order_id", "customer_id").agg(F.sum("line_rev").alias("rev"))
    per_customer = per_order.groupBy("customer_id").agg(
        F.sum("rev").alias("rev"), F.count(F.lit(1)).alias("n_orders"))
    totals = per_customer.agg(
        F.sum("rev").alias("rev"),
        F.coalesce(F.sum("n_orders"), F.lit(0)).alias("orders"),
        F.count(F.lit(1)).alias("customers"))
    return totals.select(
        F.coalesce(money("rev"), F.lit(0.0)).alias("total_revenue"),
        F.col("orders").cast("long").alias("total_orders"),
        F.coalesce(round_ratio("rev", "orders", 2, factor=1), F.lit(0.0)).alias("avg_order_value"),
        F.col("customers").alias("active_customers"))


@shop_query
def kpi_summary(t: ShopTables, start=None, end=None, regions=None, categories=None,
                f: SalesFilter | None = None) -> DataFrame:
    """Revenue (per-line rounding first), orders, average order value and
    active customers for a filter."""
    return kpis_of(filtered_lines(t, _filter_of(start, end, regions, categories, f), **_BARE))


def monthly_of(lines: DataFrame) -> DataFrame:
    dated = lines.where(F.col("order_date").isNotNull())
    per_order = dated.groupBy("order_id", "order_date").agg(F.sum("line_rev").alias("rev"))
    months = per_order.groupBy(year_month("order_date").alias("month")).agg(
        F.sum("rev").alias("rev"), F.count(F.lit(1)).alias("orders"))
    return months.select("month", money("rev").alias("revenue"), "orders")


@shop_query
def filtered_monthly_trend(t: ShopTables, start=None, end=None, regions=None, categories=None,
                           f: SalesFilter | None = None) -> DataFrame:
    """Revenue and order count per month for a filter; no growth column."""
    return monthly_of(filtered_lines(t, _filter_of(start, end, regions, categories, f), **_BARE))


def top_products_of(t: ShopTables, lines: DataFrame, n: int = 10) -> DataFrame:
    per_order = lines.groupBy("order_id", "product_id").agg(F.sum("line_rev").alias("rev"))
    per_product = per_order.groupBy("product_id").agg(F.round(F.sum("rev"), 2).alias("rev"))
    named = per_product.join(products_columns(t, "name", "category"), "product_id")
    top = named.orderBy(F.col("rev").desc_nulls_last(), F.col("product_id").asc()).limit(n)
    return top.select(F.col("name").alias("product_name"), "category",
                      F.col("rev").cast("double").alias("revenue"))


@shop_query
def filtered_top_products(t: ShopTables, start=None, end=None, regions=None, categories=None,
                          n: int = 10, f: SalesFilter | None = None) -> DataFrame:
    """The ``n`` products with the highest revenue for a filter, grouped by id
    and shown by name and category."""
    lines = filtered_lines(t, _filter_of(start, end, regions, categories, f), **_BARE)
    return top_products_of(t, lines, n)


@shop_query
def filtered_region_revenue(t: ShopTables, start=None, end=None, regions=None, categories=None,
                            f: SalesFilter | None = None) -> DataFrame:
    """Revenue and order count per customer region for a filter."""
    return region_revenue_of(filtered_lines(t, _filter_of(start, end, regions, categories, f),
                                            order_cols=(), customer_cols=("region",)))


def categories_of(lines: DataFrame) -> DataFrame:
    per_order = lines.groupBy("order_id", "category").agg(
        F.sum("line_rev").alias("rev"), F.sum("quantity").alias("units"))
    cells = per_order.groupBy("category").agg(
        F.sum("rev").alias("rev"), F.sum("units").alias("units_sold"),
        F.count(F.lit(1)).alias("orders"))
    return cells.select("category", money("rev").alias("revenue"), "units_sold", "orders")


@shop_query
def filtered_category_revenue(t: ShopTables, start=None, end=None, regions=None,
                              categories=None, f: SalesFilter | None = None) -> DataFrame:
    """Revenue, units and order count per product category for a filter; an
    order counts in each category it touches."""
    return categories_of(filtered_lines(t, _filter_of(start, end, regions, categories, f),
                                        **_BARE))


def rfm_distribution_of(lines: DataFrame, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    dated = lines.where(F.col("order_date").isNotNull())
    return rfm.segment_distribution(rfm.metrics_from_lines(dated, as_of))


@shop_query
def filtered_rfm_distribution(t: ShopTables, start=None, end=None, regions=None,
                              categories=None, as_of: dt.date = RFM_AS_OF,
                              f: SalesFilter | None = None) -> DataFrame:
    """RFM segment sizes and shares recomputed inside the filtered population.

    Monetary value covers only the matching lines, from unrounded line
    revenue; ``as_of`` does not follow the date filter.
    """
    lines = filtered_lines(t, _filter_of(start, end, regions, categories, f), dated=True,
                           **_BARE)
    return rfm_distribution_of(lines, as_of)


@shop_query
def order_date_bounds(t: ShopTables) -> DataFrame:
    """Earliest and latest order date over all orders of any status."""
    return t.orders.agg(F.min("order_date").alias("min_date"), F.max("order_date").alias("max_date"))


@shop_query
def filter_options(t: ShopTables) -> DataFrame:
    """Selectable region and category values, exactly as stored in the dimension tables."""
    regions = t.customers.where(F.col("region").isNotNull()).select(
        F.lit("region").alias("dimension"), F.col("region").alias("value")).distinct()
    cats = t.products.where(F.col("category").isNotNull()).select(
        F.lit("category").alias("dimension"), F.col("category").alias("value")).distinct()
    return regions.unionByName(cats)


def region_revenue_of(lines: DataFrame) -> DataFrame:
    cells = lines.groupBy("order_id", "region").agg(F.sum("line_rev").alias("rev"))
    region = cells.groupBy("region").agg(F.sum("rev").alias("rev"),
                                         F.count(F.lit(1)).alias("orders"))
    return region.select("region", money("rev").alias("revenue"), "orders")


def dashboard_panels(t: ShopTables, f: SalesFilter = NO_FILTER,
                     as_of: dt.date = RFM_AS_OF) -> dict[str, DataFrame]:
    """Every dashboard panel for one filter, over one shared line set.

    The line set is checkpointed once, so the five panels read it instead of
    re-running the four-table join five times.
    """
    checkpoint_root(t.spark)
    lines = filtered_lines(t, f, order_cols=(), customer_cols=("region",)).checkpoint(eager=True)
    return {
        "order_date_bounds": order_date_bounds(t),
        "filter_options": filter_options(t),
        "kpi_summary": kpis_of(lines),
        "filtered_monthly_trend": monthly_of(lines),
        "filtered_top_products": top_products_of(t, lines),
        "filtered_region_revenue": region_revenue_of(lines),
        "filtered_category_revenue": categories_of(lines),
        "filtered_rfm_distribution": rfm_distribution_of(lines, as_of),
    }

