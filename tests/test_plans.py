"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerline.model import ShopTables
from ledgerline.plans import dashboard, products, retention, revenue, rfm
from ledgerline.sources.shop_files import distinct_rows


def plan_of(df, mode: str = "simple") -> str:
    """The physical plan text that ``explain`` prints."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return ShopTables.read(spark, str(data_dir / "sf0.01"))


REPORTS = [revenue.monthly_revenue_trend, revenue.revenue_by_region, revenue.revenue_by_category,
           products.top_products_by_revenue, retention.cohort_retention,
           retention.customer_lifetime_summary, dashboard.kpi_summary]


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_no_python_in_the_plan(tables, report):
    plan = plan_of(report(tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_status_filter_reaches_the_scan(tables):
    plan = plan_of(revenue.monthly_revenue_trend(tables))
    assert "PushedFilters: [In(status, [Delivered,Shipped])" in plan


def test_line_table_is_shuffled_at_most_once(spark, data_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tables = ShopTables.read(spark, str(data_dir / "sf0.01"))
        plan = plan_of(revenue.monthly_revenue_trend(tables))
        region_plan = plan_of(revenue.revenue_by_region(tables))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert sum("order_item_id" in line for line in exchanges) == 0
    assert sum("hashpartitioning(order_id" in line for line in exchanges) == 2
    customer_exchanges = [line for line in region_plan.splitlines()
                          if "Exchange hashpartitioning(customer_id" in line]
    assert len(customer_exchanges) == 2


def test_rfm_scores_neither_sort_nor_gather_customers(spark, tables):
    plan = plan_of(rfm.score(rfm.metrics_from_lines(rfm._rfm_lines(tables), rfm.RFM_AS_OF)))
    assert "Exchange" not in plan and "Sort" not in plan and "Window" not in plan


def test_repeats_are_dropped_only_after_the_shuffle(tables):
    plan = plan_of(distinct_rows(tables.items, "order_items"))
    assert "HashAggregate" in plan
    assert plan.rindex("HashAggregate") < plan.index("Exchange")
