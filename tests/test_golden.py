"""Hand-checked results on a small set of rows built here.

The customers, products, orders and lines below are made up for the test.
Expected values were worked out by hand with exact decimal arithmetic. The
rows include an exact repeat of an order and of a line (they must count
once), an order without lines (counted by the repeat-purchase reports only),
orders that are not completed, and a half-cent tie.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerline import SalesFilter
from ledgerline.model import CUSTOMERS_SCHEMA, ORDER_ITEMS_SCHEMA, ORDERS_SCHEMA, PRODUCTS_SCHEMA, ShopTables
from ledgerline.plans import dashboard, products, retention, revenue, rfm

d = dt.date.fromisoformat

CUSTOMERS = [
    ("C00001", "Ada", "c1@example.com", d("2024-01-10"), "West", "Premium"),
    ("C00002", "Ben", "c2@example.com", d("2024-01-20"), "East", "Regular"),
    ("C00003", "Cy", "c3@example.com", d("2024-01-25"), "West", "Budget"),
    ("C00004", "Di", "c4@example.com", d("2024-02-05"), "South", "Regular"),
    ("C00005", "Eli", "c5@example.com", d("2024-03-01"), "Midwest", "Regular"),
    ("C00006", "Flo", "c6@example.com", d("2024-03-15"), "East", "Budget"),
]
PRODUCTS = [
    ("P00001", "Alpha Laptop", "Electronics", "Laptops", D("100.00"), D("60.00")),
    ("P00002", "Beta Shirt", "Apparel", "Shirts", D("20.10"), D("15.00")),
    ("P00003", "Gamma Footwear", "Apparel", "Footwear", D("50.00"), D("30.00")),
    ("P00004", "Delta Footwear", "Sports", "Footwear", D("80.00"), D("20.00")),
]


def _order(oid, cid, day, status, ship):
    return (oid, cid, d(day), status, D(ship), dt.datetime.combine(d(day), dt.time(12)))


ORDERS = [
    _order("O000001", "C00001", "2024-01-15", "Delivered", "0.00"),
    _order("O000002", "C00001", "2024-02-10", "Shipped", "4.99"),
    _order("O000003", "C00002", "2024-02-29", "Delivered", "7.99"),
    _order("O000003", "C00002", "2024-02-29", "Delivered", "7.99"),
    _order("O000004", "C00003", "2024-02-01", "Delivered", "0.00"),
    _order("O000005", "C00004", "2024-01-31", "Delivered", "0.00"),
    _order("O000006", "C00004", "2024-04-02", "Shipped", "12.99"),
    _order("O000007", "C00005", "2024-03-05", "Cancelled", "0.00"),
    _order("O000008", "C00002", "2024-04-20", "Returned", "4.99"),
    _order("O000009", "C00001", "2025-01-05", "Delivered", "0.00"),
    _order("O000010", "C00003", "2024-04-30", "Delivered", "0.00"),
    _order("O000011", "C00005", "2024-03-09", "Processing", "19.99"),
]
ITEMS = [
    ("OI0000001", "O000001", "P00001", 1, D("100.00"), D("0.00")),
    ("OI0000002", "O000001", "P00002", 1, D("20.10"), D("0.05")),
    ("OI0000003", "O000002", "P00002", 1, D("20.10"), D("0.15")),
    ("OI0000004", "O000003", "P00001", 2, D("100.00"), D("0.10")),
    ("OI0000004", "O000003", "P00001", 2, D("100.00"), D("0.10")),
    ("OI0000005", "O000004", "P00003", 1, D("50.00"), D("0.00")),
    ("OI0000006", "O000005", "P00002", 3, D("20.10"), D("0.05")),
    ("OI0000007", "O000006", "P00003", 2, D("50.00"), D("0.20")),
    ("OI0000008", "O000007", "P00004", 1, D("80.00"), D("0.00")),
    ("OI0000009", "O000008", "P00001", 1, D("100.00"), D("0.00")),
    ("OI0000010", "O000009", "P00001", 1, D("100.00"), D("0.20")),
    ("OI0000011", "O000011", "P00004", 2, D("80.00"), D("0.00")),
]


@pytest.fixture(scope="module")
def shop(spark):
    return ShopTables.of(spark.createDataFrame(CUSTOMERS, CUSTOMERS_SCHEMA),
                         spark.createDataFrame(PRODUCTS, PRODUCTS_SCHEMA),
                         spark.createDataFrame(ORDERS, ORDERS_SCHEMA),
                         spark.createDataFrame(ITEMS, ORDER_ITEMS_SCHEMA))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_monthly_trend_skips_months_without_sales(shop):
    got = rows(revenue.monthly_revenue_trend(shop), "year_month", "monthly_revenue", "mom_growth_pct")
    assert got == [("2024-01", 176.38, None), ("2024-02", 247.09, 40.09),
                   ("2024-04", 80.0, -67.62), ("2025-01", 80.0, 0.0)]


def test_top_products_round_half_cent_up(shop):
    got = rows(products.top_products_by_revenue(shop), "product_id", "total_orders",
               "total_units_sold", "total_revenue")
    assert got == [("P00001", 3, 4, 360.0), ("P00002", 3, 5, 93.47), ("P00003", 2, 3, 130.0)]


def test_margin_ranking_breaks_ties_by_id_and_skips_unsold(shop):
    df = products.top_products_by_margin(shop)
    assert [r["product_id"] for r in df.collect()] == ["P00001", "P00003", "P00002"]
    got = rows(df, "product_id", "margin_pct", "total_gross_profit")
    assert got == [("P00001", 40.0, 144.0), ("P00002", 25.37, 23.72), ("P00003", 40.0, 52.0)]


def test_region_counts_only_buyers(shop):
    got = rows(revenue.revenue_by_region(shop), "region", "total_customers", "total_orders",
               "total_revenue", "avg_item_revenue")
    assert got == [("East", 1, 1, 180.0, 180.0), ("South", 1, 2, 137.29, 68.64),
                   ("West", 2, 4, 266.18, 53.24)]


def test_category_counts_an_order_in_each_category(shop):
    got = rows(revenue.revenue_by_category(shop), "category", "total_orders", "units_sold",
               "total_revenue", "revenue_share_pct")
    assert got == [("Apparel", 5, 8, 223.47, 38.3), ("Electronics", 3, 4, 360.0, 61.7)]


def test_rfm_metrics_ignore_orders_without_lines(shop):
    got = rows(rfm.rfm_metrics(shop), "customer_id", "recency_days", "frequency", "monetary")
    assert got == [("C00001", 361, 3, 216.18), ("C00002", 672, 1, 180.0),
                   ("C00003", 700, 1, 50.0), ("C00004", 639, 2, 137.29)]


def test_rfm_segments_split_frequency_ties_by_id(shop):
    got = rows(rfm.rfm_segments(shop), "customer_id", "r_score", "f_score", "m_score", "rfm_segment")
    assert got == [("C00001", 4, 4, 4, "Champions"), ("C00002", 2, 1, 3, "Potential Loyalist"),
                   ("C00003", 1, 2, 1, "Lost"), ("C00004", 3, 3, 2, "Loyal")]


def test_cohort_retention_uses_period_zero_buyers(shop):
    got = rows(retention.cohort_retention(shop), "cohort_month", "cohort_size", "period_number",
               "active_customers", "retention_pct")
    assert got == [("2024-01", 1, 0, 1, 100.0), ("2024-01", 1, 1, 3, 300.0),
                   ("2024-01", 1, 3, 1, 100.0)]


def test_repeat_purchase_counts_orders_without_lines(shop):
    got = rows(retention.repeat_purchase_rate(shop), "total_customers_with_orders",
               "repeat_customers", "repeat_purchase_rate_pct", "avg_orders_per_customer",
               "max_orders_single_customer")
    assert got == [(4, 3, 75.0, 2.0, 3)]
    hist = rows(retention.order_frequency_distribution(shop), "order_count", "num_customers")
    assert hist == [(1, 1), (2, 2), (3, 1)]


def test_revenue_summary_adds_rounded_months(shop):
    assert rows(revenue.revenue_summary(shop), "months_covered", "total_revenue") == [(4, 583.47)]


def test_kpis_round_each_line_first(shop):
    cols = ("total_revenue", "total_orders", "avg_order_value", "active_customers")
    assert rows(dashboard.kpi_summary(shop), *cols) == [(583.48, 7, 83.35, 4)]
    apparel = SalesFilter(categories=["Apparel"])
    assert rows(dashboard.kpi_summary(shop, f=apparel), *cols) == [(223.48, 5, 44.7, 3)]
    midwest = SalesFilter(regions=["Midwest"])
    assert rows(dashboard.kpi_summary(shop, f=midwest), *cols) == [(0.0, 0, 0.0, 0)]


def test_empty_filter_list_is_an_error():
    with pytest.raises(ValueError):
        SalesFilter(regions=[])


def test_date_filter_is_inclusive(shop):
    feb = SalesFilter(start="2024-02-01", end="2024-02-29")
    got = rows(dashboard.filtered_monthly_trend(shop, f=feb), "month", "revenue", "orders")
    assert got == [("2024-02", 247.09, 3)]


def test_segment_reports(shop):
    """One buyer each: Ada (West), Ben (East), Cy (West) and Di (South)."""
    cols = ("rfm_segment", "customers", "avg_recency", "avg_frequency", "avg_monetary")
    assert rows(rfm.rfm_segment_summary(shop), *cols) == [
        ("Champions", 1, 361.0, 3.0, 216.2), ("Lost", 1, 700.0, 1.0, 50.0),
        ("Loyal", 1, 639.0, 2.0, 137.3), ("Potential Loyalist", 1, 672.0, 1.0, 180.0)]
    assert rows(rfm.rfm_segment_counts(shop), "rfm_segment", "customers") == [
        ("Champions", 1), ("Lost", 1), ("Loyal", 1), ("Potential Loyalist", 1)]
    assert rows(rfm.rfm_segment_by_region(shop), "region", "rfm_segment", "customers") == [
        ("East", "Potential Loyalist", 1), ("South", "Loyal", 1), ("West", "Champions", 1), ("West", "Lost", 1)]


def test_segments_are_cut_anew_inside_a_filter(shop):
    cols = ("rfm_segment", "customers", "share_pct")
    assert rows(dashboard.filtered_rfm_distribution(shop), *cols) == [
        ("Champions", 1, 25.0), ("Lost", 1, 25.0), ("Loyal", 1, 25.0), ("Potential Loyalist", 1, 25.0)]
    # Of two customers one scores 1 and one 2 throughout.
    west = SalesFilter(regions=["West"])
    assert rows(dashboard.filtered_rfm_distribution(shop, f=west), *cols) == [("Needs Attention", 2, 100.0)]


def test_panels_round_each_line(shop):
    assert rows(dashboard.filtered_monthly_trend(shop), "month", "revenue", "orders") == [
        ("2024-01", 176.39, 2), ("2024-02", 247.09, 3), ("2024-04", 80.0, 1), ("2025-01", 80.0, 1)]
    assert rows(dashboard.filtered_region_revenue(shop), "region", "revenue", "orders") == [
        ("East", 180.0, 1), ("South", 137.29, 2), ("West", 266.19, 4)]
    assert rows(dashboard.filtered_category_revenue(shop), "category", "revenue", "units_sold", "orders") == [
        ("Apparel", 223.48, 8, 5), ("Electronics", 360.0, 4, 3)]
    assert [tuple(r) for r in dashboard.filtered_top_products(shop).collect()] == [
        ("Alpha Laptop", "Electronics", 360.0), ("Gamma Footwear", "Apparel", 130.0), ("Beta Shirt", "Apparel", 93.48)]


def test_filter_bounds_and_options(shop):
    assert rows(dashboard.order_date_bounds(shop), "min_date", "max_date") == [(d("2024-01-15"), d("2025-01-05"))]
    assert rows(dashboard.filter_options(shop), "dimension", "value") == [
        ("category", "Apparel"), ("category", "Electronics"), ("category", "Sports"),
        ("region", "East"), ("region", "Midwest"), ("region", "South"), ("region", "West")]


def test_cohorts_count_orders_before_signup(shop):
    cols = ("cohort_month", "order_month", "period_number", "active_customers")
    assert rows(retention.cohort_activity(shop), *cols) == [
        ("2024-01", "2024-01", 0, 1), ("2024-01", "2024-02", 1, 3), ("2024-01", "2024-04", 3, 1),
        ("2024-01", "2025-01", 12, 1), ("2024-02", "2024-01", -1, 1), ("2024-02", "2024-04", 2, 1)]
    matrix = retention.cohort_retention_matrix(shop).collect()
    assert [tuple(r) for r in matrix] == [("2024-01", 100.0, 300.0, None, 100.0, *[None] * 8)]


def test_buyers_by_number_of_orders(shop):
    assert rows(retention.customer_order_counts(shop), "customer_id", "order_count") == [
        ("C00001", 3), ("C00002", 1), ("C00003", 2), ("C00004", 2)]
    assert rows(retention.buyer_type_split(shop), "buyer_type", "customers", "share_pct") == [
        ("One-Time", 1, 25.0), ("Repeat Buyers", 3, 75.0)]


def test_trend_flags(shop):
    assert rows(revenue.monthly_trend_flags(shop), "year_month", "growth_filled", "is_growth", "is_holiday") == [
        ("2024-01", 0.0, True, False), ("2024-02", 40.09, True, False),
        ("2024-04", -67.62, False, False), ("2025-01", 0.0, True, False)]


def test_checks_report_exactly_their_own_fault(spark):
    """One injected fault per check: a repeated order id with different
    content, a null region, and a line whose product is not in the catalogue."""
    from ledgerline.plans import quality
    customers = list(CUSTOMERS) + [("C00007", "Gus", "c7@example.com", d("2024-04-01"), None,
                                    "Budget")]
    orders = list(ORDERS) + [_order("O000002", "C00002", "2024-02-11", "Shipped", "4.99")]
    items = list(ITEMS) + [("OI0000012", "O000009", "P00099", 1, D("5.00"), D("0.00"))]
    t = ShopTables.of(spark.createDataFrame(customers, CUSTOMERS_SCHEMA),
                      spark.createDataFrame(PRODUCTS, PRODUCTS_SCHEMA),
                      spark.createDataFrame(orders, ORDERS_SCHEMA),
                      spark.createDataFrame(items, ORDER_ITEMS_SCHEMA))
    dups = rows(quality.duplicate_keys(t), "table_name", "key", "n_rows")
    assert dups == [("order_items", "OI0000004", 2), ("shop_orders", "O000002", 2),
                    ("shop_orders", "O000003", 2)]
    nulls = rows(quality.null_violations(t), "table_name", "column_name", "n_nulls")
    assert nulls == [("customers", "region", 1)]
    orphans = rows(quality.orphan_rows(t), "relation", "key", "missing_key")
    assert orphans == [("order_items.product_id", "OI0000012", "P00099")]
