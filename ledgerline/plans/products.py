"""Product rankings.

Lines are aggregated to product grain before the catalogue is joined, so the
join sees one row per sold product whatever the data volume. The hot cable
product (about a tenth of all lines) is absorbed by the map-side partial
aggregation. Top-k uses ``orderBy().limit()``, which Spark plans as a
per-partition top-k followed by a merge of k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import line_revenue, money, round_ratio
from ledgerline.model import ShopTables, shop_query
from ledgerline.operators.lines import completed_lines, products_columns


def product_sales(t: ShopTables) -> DataFrame:
    """Per product id over completed orders of any date: distinct orders, units,
    exact revenue, and the sums needed for discounted gross profit."""
    lines = completed_lines(t, (), ("product_id", "quantity", "unit_price", "discount"))
    known = (F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
             & F.col("discount").isNotNull())
    lines = lines.withColumn("rev", line_revenue()).withColumn(
        "qty_net", F.when(known, F.col("quantity") * (F.lit(1) - F.col("discount"))))
    per_order = lines.groupBy("order_id", "product_id").agg(
        F.sum("quantity").alias("units"), F.sum("rev").alias("rev"),
        F.sum("qty_net").alias("qty_net"))
    return per_order.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"),
        F.sum("rev").alias("rev"), F.sum("qty_net").alias("qty_net"))


@shop_query
def top_products_by_revenue(t: ShopTables, n: int = 10) -> DataFrame:
    """The ``n`` catalogue products with the highest completed-order revenue
    (rounded; nulls last; ties by product id), with distinct orders and units."""
    sales = product_sales(t).join(
        products_columns(t, "name", "category", "sub_category"), "product_id")
    ranked = sales.select(
        "product_id", F.col("name").alias("product_name"), "category", "sub_category",
        F.col("orders").alias("total_orders"), F.col("units").alias("total_units_sold"),
        F.round("rev", 2).alias("rounded"))
    top = ranked.orderBy(F.col("rounded").desc_nulls_last(), F.col("product_id").asc()).limit(n)
    return top.select("product_id", "product_name", "category", "sub_category",
                      "total_orders", "total_units_sold",
                      F.col("rounded").cast("double").alias("total_revenue"))


@shop_query
def top_products_by_margin(t: ShopTables, n: int = 10) -> DataFrame:
    """The ``n`` sold products with the highest catalogue margin percentage.

    The ranking uses the catalogue margin, 100 x (price - cost) / price, which
    ignores discounts. The reported gross profit does apply the discount, to
    cost as well as price: sum of quantity x (unit_price - cost) x (1 - discount),
    computed per product as sum(q x u x (1 - d)) - cost x sum(q x (1 - d)).
    """
    sales = product_sales(t).join(
        products_columns(t, "name", "category", "price", "cost"), "product_id")
    profit = F.col("rev") - F.col("cost") * F.col("qty_net")
    margin_pct = round_ratio(F.col("price") - F.col("cost"), F.col("price"), 2)
    ranked = sales.select(
        "product_id", F.col("name").alias("product_name"), "category",
        F.col("price").cast("double").alias("price"),
        F.col("cost").cast("double").alias("cost"),
        (F.col("price") - F.col("cost")).cast("double").alias("gross_margin_per_unit"),
        margin_pct.alias("margin_pct"),
        money(profit).alias("total_gross_profit"))
    return ranked.orderBy(F.col("margin_pct").desc_nulls_last(),
                          F.col("product_id").asc()).limit(n)


@shop_query
def top_products_per_category(t: ShopTables, n: int = 10) -> DataFrame:
    """The ``n`` highest-revenue products within each product category.

    The window is partitioned by category over one row per sold product, and
    Spark applies the rank limit inside each partition before the final sort.
    """
    sales = product_sales(t).join(products_columns(t, "name", "category"), "product_id")
    sales = sales.withColumn("rounded", F.round("rev", 2))
    by_cat = Window.partitionBy("category").orderBy(F.col("rounded").desc_nulls_last(),
                                                   F.col("product_id").asc())
    ranked = sales.withColumn("rank", F.row_number().over(by_cat).cast("long"))
    return ranked.where(F.col("rank") <= n).select(
        "category", "rank", "product_id", F.col("name").alias("product_name"),
        F.col("rounded").cast("double").alias("total_revenue"),
        F.col("units").alias("total_units_sold"))
