"""Which products are bought together.

A basket is the set of products of one completed order. A basket of m products
holds m (m - 1) / 2 pairs, so a wholesale order with thousands of products
would keep one task busy for long. Its products are therefore dealt to blocks
of about ``BLOCK``, and every two blocks meet in a join key of their own: the
pairs of one basket are made by as many tasks as it has pairs of blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.model import ShopTables, shop_query
from ledgerline.operators.lines import completed_orders
from ledgerline.session import stored

#: Products of a basket that are paired within one join key.
BLOCK = 256


def basket_products(t: ShopTables) -> DataFrame:
    """Distinct ``order_id, product_id`` of completed orders, products left null dropped."""
    lines = t.items.where("product_id IS NOT NULL").select("order_id", "product_id")
    return completed_orders(t).hint("merge").join(lines, "order_id").distinct()


def pair_counts(baskets: DataFrame, block: int = BLOCK) -> DataFrame:
    """``product_a, product_b, orders_together`` for all pairs of products that share a basket.

    ``baskets`` has distinct ``order_id, product_id``, from a written table, as it is read three times.
    """
    sizes = baskets.groupBy("order_id").agg(F.ceil(F.count("*") / block).alias("blocks"))
    dealt = baskets.join(sizes.where("blocks > 1"), "order_id", "left").select(
        "order_id", "product_id", F.coalesce("blocks", F.lit(1)).alias("blocks"),
        F.coalesce(F.pmod(F.xxhash64("product_id"), "blocks"), F.lit(0)).alias("block"))
    # A product of block i meets blocks i and above from the left, i and below from the right.
    left = dealt.select("order_id", F.col("product_id").alias("one"), F.col("block").alias("low"),
                        F.explode(F.sequence("block", F.col("blocks") - 1)).alias("high"))
    right = dealt.select("order_id", F.col("product_id").alias("other"), F.col("block").alias("high"),
                         F.explode(F.sequence(F.lit(0).cast("long"), "block")).alias("low"))
    pairs = left.hint("merge").join(right, ["order_id", "low", "high"]).where("low < high OR one < other")
    return pairs.groupBy(F.least("one", "other").alias("product_a"), F.greatest("one", "other").alias("product_b")) \
        .agg(F.count("*").alias("orders_together"))


@shop_query
def product_pair_affinity(t: ShopTables) -> DataFrame:
    """Every pair of products that some completed order holds, to find bundles.

    ``orders_together`` counts the orders with both, ``orders_a`` and
    ``orders_b`` those with each. ``lift`` compares the first with what chance
    would give: above 1, the two attract each other. A product counts once an order.
    """
    baskets = stored(basket_products(t), "baskets")
    orders = baskets.agg(F.count_distinct("order_id")).first()[0]
    sold = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    return pair_counts(baskets) \
        .join(sold.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a") \
        .join(sold.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b") \
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                (F.col("orders_together").cast("double") * orders
                 / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
