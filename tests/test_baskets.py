"""Pairs of products in one order against a count of all pairs, on baskets made up for the test."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from ledgerline.model import ShopTables
from ledgerline.plans import baskets
from ledgerline.session import stored


def made_up_baskets() -> dict[str, set[str]]:
    """Small orders, and one that holds every product."""
    draw = random.Random(5)
    products = [f"P{i:03d}" for i in range(150)]
    return {"huge": set(products)} | {f"O{i}": set(draw.sample(products, draw.randint(1, 6))) for i in range(200)}


def test_large_baskets_keep_all_pairs(spark):
    made = made_up_baskets()
    df = stored(spark.createDataFrame([(o, p) for o, ps in made.items() for p in ps],
                                      "order_id string, product_id string"), "baskets")
    want = Counter(pair for ps in made.values() for pair in combinations(sorted(ps), 2))
    for block in (7, 40, baskets.BLOCK):
        got = {(r.product_a, r.product_b): r.orders_together for r in baskets.pair_counts(df, block).collect()}
        assert got == want


def test_lift_of_completed_orders(spark, data_dir):
    t = ShopTables.read(spark, str(data_dir / "odd"))
    orders = t.orders.where(F.col("status").isin("Delivered", "Shipped")).select("order_id").distinct()
    lines = t.items.join(orders, "order_id").where("product_id IS NOT NULL").select("order_id", "product_id").collect()
    held: dict[str, set[str]] = {}
    for order, product in lines:
        held.setdefault(order, set()).add(product)
    single = Counter(p for ps in held.values() for p in ps)
    pairs = Counter(pair for ps in held.values() for pair in combinations(sorted(ps), 2))
    got = baskets.product_pair_affinity(t).collect()
    assert {(r.product_a, r.product_b): (r.orders_together, r.orders_a, r.orders_b) for r in got} == {
        (a, b): (n, single[a], single[b]) for (a, b), n in pairs.items()}
    for r in got:
        assert abs(r.lift - r.orders_together * len(held) / (r.orders_a * r.orders_b)) < 1e-9 * r.lift
