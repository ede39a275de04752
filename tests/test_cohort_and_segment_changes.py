"""Cohort revenue by hand, and segment moves against two separate scorings."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerline.model import CUSTOMERS_SCHEMA, ORDER_ITEMS_SCHEMA, ORDERS_SCHEMA, PRODUCTS_SCHEMA, ShopTables
from ledgerline.plans import retention, rfm

from conftest import as_bag

AT = dt.datetime(2025, 1, 1)


def tables(spark, customers, orders, items) -> ShopTables:
    return ShopTables.of(spark.createDataFrame(customers, CUSTOMERS_SCHEMA), spark.createDataFrame([], PRODUCTS_SCHEMA),
                         spark.createDataFrame(orders, ORDERS_SCHEMA), spark.createDataFrame(items, ORDER_ITEMS_SCHEMA))


def test_cohort_revenue_adds_up_over_periods(spark):
    # Made-up shop: C3 buys later than its signup month, C4's cohort has no period-0 buyer.
    customers = [(c, None, None, dt.date.fromisoformat(day), None, None) for c, day in
                 [("C1", "2024-01-10"), ("C2", "2024-01-31"), ("C2", "2024-01-31"), ("C3", "2024-01-01"),
                  ("C4", "2024-02-01")]]
    orders = [(o, c, dt.date.fromisoformat(day), status, None, AT) for o, c, day, status in
              [("O1", "C1", "2024-01-31", "Delivered"), ("O2", "C2", "2024-01-31", "Shipped"),
               ("O3", "C3", "2024-03-01", "Delivered"), ("O4", "C1", "2023-12-31", "Delivered"),
               ("O5", "C1", "2024-12-31", "Delivered"), ("O6", "C1", "2025-01-01", "Delivered"),
               ("O7", "C4", "2024-03-01", "Delivered"), ("O8", "C1", "2024-02-01", "delivered")]]
    items = [(f"I{o}", f"O{o}", "P1", quantity, D("1.01"), D("0.5000")) for o, quantity in
             [(1, 1), (3, 2), (4, 100), (5, None), (6, 100), (7, 1), (8, 1)]]
    t = tables(spark, customers, orders, items + items[:1])
    # O1 brings 0.505, O2 has no lines, O3 brings 1.01, O5 an unknown amount.
    assert as_bag(retention.cohort_revenue_curve(t).collect()) == as_bag(
        [("2024-01", 0, 2, 0.51, 0.25), ("2024-01", 2, 2, 1.52, 0.76), ("2024-01", 11, 2, 1.52, 0.76)])


def test_cohort_revenue_has_the_rows_of_retention(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    keys = ["cohort_month", "period_number", "cohort_size"]
    assert as_bag(retention.cohort_revenue_curve(spark, folder).select(*keys).collect()) == as_bag(
        retention.cohort_retention(spark, folder).select(*keys).collect())


def test_segment_moves_match_two_scorings(spark, data_dir):
    t = ShopTables.read(spark, str(data_dir / "sf0.001"))
    at = {}
    for day in (dt.date(2025, 7, 1), dt.date(2026, 1, 1)):
        seen = ShopTables.of(t.customers, t.products, t.orders.where(F.col("order_date") < F.lit(day)), t.items)
        at[day] = {r.customer_id: r.rfm_segment for r in rfm.rfm_segments(seen, day).collect()}
    before, after = at.values()
    pairs = Counter((before.get(c, "New"), s) for c, s in after.items())
    total = Counter(before.get(c, "New") for c in after)
    got = rfm.rfm_segment_migration(t).collect()
    assert {(r.from_segment, r.to_segment): r.customers for r in got} == pairs
    assert all(abs(r.share_pct - 100 * r.customers / total[r.from_segment]) <= 0.05 + 1e-9 for r in got)
