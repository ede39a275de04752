"""Multi-report jobs write the same results the single reports return."""

from __future__ import annotations

from ledgerline import SalesFilter
from ledgerline.model import ShopTables
from ledgerline.operators.lines import with_lines_joined
from ledgerline.plans import dashboard, jobs, retention, revenue, rfm

from conftest import as_bag


def test_report_book_writes_each_report(spark, data_dir, scratch):
    folder = str(data_dir / "sf0.001")
    index = {r["report"]: r for r in jobs.analysis_report_book(spark, folder, scratch).collect()}
    t = ShopTables.read(spark, folder)
    singles = {"monthly_revenue_trend": revenue.monthly_revenue_trend(t),
               "rfm_segment_summary": rfm.rfm_segment_summary(t),
               "cohort_retention_matrix": retention.cohort_retention_matrix(t)}
    for name, df in singles.items():
        written = spark.read.parquet(index[name]["path"])
        assert index[name]["n_rows"] == written.count()
        assert as_bag(written.collect()) == as_bag(df.collect())


def test_dashboard_refresh_writes_every_panel(spark, data_dir, scratch):
    folder = str(data_dir / "sf0.001")
    f = SalesFilter(regions=["Pacific", "Central"])
    index = {r["panel"]: r for r in jobs.dashboard_refresh(spark, folder, scratch, f).collect()}
    assert set(index) == {"order_date_bounds", "filter_options", "kpi_summary",
                          "filtered_monthly_trend", "filtered_top_products",
                          "filtered_region_revenue", "filtered_category_revenue",
                          "filtered_rfm_distribution"}
    kpi = spark.read.parquet(index["kpi_summary"]["path"])
    assert as_bag(kpi.collect()) == as_bag(dashboard.kpi_summary(spark, folder, f=f).collect())


def test_quick_start_reports_on_what_it_loaded(spark, scratch):
    first = as_bag(jobs.quick_start(spark, f"{scratch}/a", 60, 20, 300).collect())
    assert first == as_bag(revenue.revenue_by_region(spark, f"{scratch}/a/tables").collect())
    assert first == as_bag(jobs.quick_start(spark, f"{scratch}/b", 60, 20, 300).collect())
    assert {r[0] for r in first} <= {"West", "East", "South", "Midwest"}
    for name in jobs.core_reports(ShopTables.read(spark, f"{scratch}/a/tables")):
        assert spark.read.parquet(f"{scratch}/a/reports/{name}").count() > 0


def test_reports_share_one_join_of_orders_and_lines(spark):
    customers = spark.createDataFrame([("c1", "A", "West"), ("c2", "B", None)], "customer_id string, name string, region string")
    orders = spark.createDataFrame(
        [("o1", "c1", "Delivered", "2025-01-02"), ("o1", "c1", "Delivered", "2025-01-02"), ("o2", "c2", "Shipped", None),
         ("o3", "c1", "Returned", "2025-02-02")], "order_id string, customer_id string, status string, d string")
    items = spark.createDataFrame(
        [("i1", "o1", "p1", 1), ("i2", "o1", "p1", 1), ("i2", "o1", "p1", 1), ("i3", "o2", "p1", 2), ("i4", "o3", "p1", 5)],
        "order_item_id string, order_id string, product_id string, quantity int")
    t = ShopTables.of(customers, customers, orders.selectExpr("*", "cast(d as date) order_date"),
                      items.selectExpr("*", "cast(10 as decimal(12,2)) unit_price", "cast(0 as decimal(6,4)) discount"))
    joined = with_lines_joined(t)
    by_region = revenue.revenue_by_region(joined)
    assert as_bag(by_region.collect()) == as_bag(revenue.revenue_by_region(t).collect())
    assert {r["region"]: r["total_revenue"] for r in by_region.collect()} == {"West": 20.0, None: 20.0}
    joins = [df._jdf.queryExecution().optimizedPlan().toString().count("Join ") for df in (revenue.revenue_by_region(t), by_region)]
    assert joins == [2, 1]
