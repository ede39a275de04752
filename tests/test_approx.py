"""Approximate reports stay within their error bounds of the exact ones."""

from __future__ import annotations

import pytest

from ledgerline.model import ShopTables
from ledgerline.plans import approx, dashboard, retention, revenue, rfm


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return ShopTables.read(spark, str(data_dir / "sf0.01"))


def within(estimate, exact, rel=0.05):
    return abs(estimate - exact) <= rel * exact


def test_monthly_active_customers(tables):
    est = {r["year_month"]: r for r in approx.approx_monthly_active_customers(tables).collect()}
    exact = {r["year_month"]: r for r in retention.monthly_active_customers(tables).collect()}
    assert set(est) == set(exact)
    for month, row in exact.items():
        assert within(est[month]["approx_customers"], row["active_customers"])


def test_kpis_keep_revenue_exact(tables):
    est = approx.approx_kpi_summary(tables).first()
    exact = dashboard.kpi_summary(tables).first()
    assert est["total_revenue"] == exact["total_revenue"]
    assert within(est["approx_orders"], exact["total_orders"])
    assert within(est["approx_customers"], exact["active_customers"])


def test_region_buyers(tables):
    est = {r["region"]: r for r in approx.approx_region_buyers(tables).collect()}
    exact = {r["region"]: r for r in revenue.revenue_by_region(tables).collect()}
    assert set(est) == set(exact)
    for region, row in exact.items():
        assert est[region]["total_revenue"] == row["total_revenue"]
        assert within(est[region]["approx_customers"], row["total_customers"])
        assert within(est[region]["approx_orders"], row["total_orders"])


def test_cohort_cells_exact_and_counts_close(tables):
    est = {(r["cohort_month"], r["order_month"]): r for r in approx.approx_cohort_activity(tables).collect()}
    exact = {(r["cohort_month"], r["order_month"]): r for r in retention.cohort_activity(tables).collect()}
    assert set(est) == set(exact)
    for cell, row in exact.items():
        assert est[cell]["period_number"] == row["period_number"]
        assert within(est[cell]["approx_active_customers"], row["active_customers"])


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_approximate_scores_stay_within_one_percent_of_position(spark, data_dir, folder):
    t = ShopTables.read(spark, str(data_dir / folder))
    scored = {r.customer_id: r for r in rfm.approx_rfm_scores(t).collect()}
    metrics = rfm.rfm_metrics(t).collect()
    n = len(metrics)
    assert len(scored) == n
    orders = {"r_score": lambda r: (-r.recency_days, r.customer_id), "f_score": lambda r: (r.frequency, r.customer_id),
              "m_score": lambda r: (r.monetary is not None, r.monetary or 0, r.customer_id)}
    ends = [j * (n // 4) + min(j, n % 4) for j in (1, 2, 3, 4)]
    for name, order in orders.items():
        for place, row in enumerate(sorted(metrics, key=order), 1):
            got, slack = scored[row.customer_id][name], n // 100
            allowed = {next(i for i, end in enumerate(ends, 1) if q <= end)
                       for q in (max(1, place - slack), min(n, place + slack))}
            assert min(allowed) <= got <= max(allowed)
