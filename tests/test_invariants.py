"""Laws that hold between reports, and independence from partitioning."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ledgerline.functions import line_revenue
from ledgerline.model import ShopTables
from ledgerline.operators.lines import completed_orders, join_lines
from ledgerline.plans import retention, revenue

from conftest import as_bag


def test_category_shares_add_to_one_hundred(spark, data_dir):
    t = ShopTables.read(spark, str(data_dir / "sf0.01"))
    shares = [r["revenue_share_pct"] for r in revenue.revenue_by_category(t).collect()]
    assert abs(sum(shares) - 100.0) <= 0.01 * len(shares)


def test_regional_revenue_adds_up_before_rounding(spark, data_dir):
    t = ShopTables.read(spark, str(data_dir / "odd"))
    lines = join_lines(completed_orders(t, "customer_id"), t, "quantity", "unit_price", "discount")
    customers = t.customers.select("customer_id", "region").distinct()
    joined = lines.join(customers, "customer_id").withColumn("rev", line_revenue())
    by_region = joined.groupBy("region").agg(F.sum("rev").alias("rev"))
    total = joined.agg(F.sum("rev")).first()[0]
    assert sum((r["rev"] or Decimal(0)) for r in by_region.collect()) == total
    rounded = {r["region"]: r["total_revenue"] for r in revenue.revenue_by_region(t).collect()}
    cents = Decimal("0.01")
    assert {r["region"]: float(r["rev"].quantize(cents, rounding=ROUND_HALF_UP))
            for r in by_region.collect()} == rounded


def test_histogram_adds_up_to_customer_count(spark, data_dir):
    t = ShopTables.read(spark, str(data_dir / "odd"))
    hist = retention.order_frequency_distribution(t).agg(F.sum("num_customers")).first()[0]
    total = retention.repeat_purchase_rate(t).first()["total_customers_with_orders"]
    assert hist == total


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    folder = str(data_dir / "odd")
    t = ShopTables.read(spark, folder)
    shuffled = ShopTables.of(t.customers.repartition(7), t.products.repartition(3),
                             t.orders.repartition(11), t.items.repartition(13))
    for report in (revenue.monthly_revenue_trend, revenue.region_category_revenue,
                   retention.cohort_retention):
        assert as_bag(report(t).collect()) == as_bag(report(shuffled).collect())
