"""Dashboard panels under a narrow filter agree with DuckDB over the same rows."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline import SalesFilter
from ledgerline.model import ShopTables
from ledgerline.plans import dashboard

from conftest import as_bag, duck

FILTER = SalesFilter(start=dt.date(2024, 6, 1), end=dt.date(2025, 3, 31),
                     regions=["Pacific", "Central", "Mountain "],
                     categories=["Kitchen", "Office", "Outdoor"])

BASE = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items),
     c AS (SELECT DISTINCT * FROM customers),
b AS (SELECT o.order_id, o.customer_id, o.order_date, i.product_id, i.quantity, p.category, c.region,
             i.quantity * i.unit_price * (1 - i.discount) AS rev,
             round(i.quantity * i.unit_price * (1 - i.discount), 2) AS line_revenue
      FROM o JOIN i ON i.order_id = o.order_id JOIN products p ON p.product_id = i.product_id
      JOIN c ON c.customer_id = o.customer_id
      WHERE o.status IN ('Delivered', 'Shipped') AND o.order_date BETWEEN DATE '2024-06-01' AND DATE '2025-03-31'
        AND c.region IN ('Pacific', 'Central', 'Mountain ') AND p.category IN ('Kitchen', 'Office', 'Outdoor'))
"""

PANELS = {
    "filtered_monthly_trend": BASE + """
SELECT strftime(order_date, '%Y-%m') AS month, CAST(round(sum(line_revenue), 2) AS DOUBLE) AS revenue,
       count(DISTINCT order_id) AS orders FROM b GROUP BY 1""",
    "filtered_region_revenue": BASE + """
SELECT region, CAST(round(sum(line_revenue), 2) AS DOUBLE) AS revenue, count(DISTINCT order_id) AS orders
FROM b GROUP BY 1""",
    "filtered_category_revenue": BASE + """
SELECT category, CAST(round(sum(line_revenue), 2) AS DOUBLE) AS revenue, sum(quantity) AS units_sold,
       count(DISTINCT order_id) AS orders FROM b GROUP BY 1""",
    "kpi_summary": BASE + """
SELECT CAST(round(sum(line_revenue), 2) AS DOUBLE) AS total_revenue, count(DISTINCT order_id) AS total_orders,
       CAST(round(sum(line_revenue) / count(DISTINCT order_id), 2) AS DOUBLE) AS avg_order_value,
       count(DISTINCT customer_id) AS active_customers FROM b""",
    "filtered_top_products": BASE + """,
s AS (SELECT product_id, round(sum(line_revenue), 2) AS rev FROM b GROUP BY 1)
SELECT p.name AS product_name, p.category, CAST(s.rev AS DOUBLE) AS revenue
FROM s JOIN products p ON p.product_id = s.product_id ORDER BY s.rev DESC, s.product_id LIMIT 10""",
}


@pytest.mark.parametrize("panel", sorted(PANELS))
def test_filtered_panel(spark, data_dir, panel):
    folder = data_dir / "sf0.01"
    got = getattr(dashboard, panel)(ShopTables.read(spark, str(folder)), f=FILTER)
    expected = duck(folder).execute(PANELS[panel]).fetchall()
    assert as_bag(got.collect()) == as_bag(expected)


def test_shared_panels_equal_the_single_reports(spark, data_dir):
    tables = ShopTables.read(spark, str(data_dir / "sf0.01"))
    panels = dashboard.dashboard_panels(tables, FILTER)
    for name in ("kpi_summary", "filtered_monthly_trend", "filtered_region_revenue",
                 "filtered_category_revenue", "filtered_top_products", "filtered_rfm_distribution"):
        single = getattr(dashboard, name)(tables, f=FILTER)
        assert as_bag(panels[name].collect()) == as_bag(single.collect()), name
