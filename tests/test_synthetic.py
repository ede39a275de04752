"""Generated tables: exact rules, weights within tolerance, and independence
from partitioning."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.draws import seasonal_dates, seasonal_weight, weighted_choice
from ledgerline.plans import synthetic


def within(share, weight, n, sigmas=4):
    return abs(share - weight) <= sigmas * math.sqrt(weight * (1 - weight) / n) + 1e-12


@pytest.fixture(scope="module")
def generated(spark):
    customers = synthetic.generate_customers(spark, 4000, with_churn_flag=True).checkpoint()
    products = synthetic.generate_products(spark, 120).checkpoint()
    orders = synthetic.generate_orders(customers, 8000).checkpoint()
    items = synthetic.generate_order_items(orders, products).checkpoint()
    return customers, products, orders, items


def test_products_follow_the_taxonomy(generated):
    _, products, _, _ = generated
    per_cat = {r["category"]: r["count"] for r in products.groupBy("category").count().collect()}
    assert per_cat == {"Electronics": 25, "Apparel": 25, "Home & Garden": 25, "Sports": 25, "Beauty": 20}
    assert products.select("product_id").distinct().count() == 120
    bad = products.where((F.col("price") < F.col("cost") * 1.15 - 0.01)
                         | (F.col("price") > F.col("cost") * 1.65 + 0.01))
    assert bad.count() == 0
    assert products.where(F.col("name").endswith("s")).count() == 0


def test_orders_respect_churn_and_keys(generated):
    customers, _, orders, _ = generated
    assert orders.select("order_id").distinct().count() == 8000
    assert orders.join(customers, "customer_id", "left_anti").count() == 0
    late_churned = orders.join(customers.where("churned"), "customer_id").where(
        F.col("order_date") >= F.lit(synthetic.CHURN_CUTOFF))
    assert late_churned.count() == 0
    shares = {r["status"]: r["count"] / 8000 for r in orders.groupBy("status").count().collect()}
    for status, weight in synthetic.STATUS_WEIGHTS.items():
        assert within(shares.get(status, 0.0), weight, 8000)


def test_lines_have_distinct_products_and_consecutive_ids(generated):
    _, products, orders, items = generated
    n = items.count()
    assert items.select("order_id", "product_id").distinct().count() == n
    ids = sorted(int(r["order_item_id"][2:]) for r in items.select("order_item_id").collect())
    assert ids == list(range(1, n + 1))
    assert items.join(products.select("product_id", "price"), "product_id").where(
        F.col("unit_price") != F.col("price")).count() == 0
    sizes = items.groupBy("order_id").count().groupBy("count").count().collect()
    total = orders.count()
    for row in sizes:
        assert within(row[1] / total, synthetic.BASKET_WEIGHTS[row[0]], total)


def test_draws_do_not_depend_on_partitioning(spark):
    ids = spark.range(0, 5000).select(F.format_string("O%06d", "id").alias("order_id"))
    a = weighted_choice(ids.repartition(7), "order_id", ["x", "y"], [0.3, 0.7], "v")
    b = weighted_choice(ids.coalesce(1), "order_id", ["x", "y"], [0.3, 0.7], "v")
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.where(F.col("v") == "x").count() / 5000
    assert within(share, 0.3, 5000)


def test_seasonal_dates_follow_month_weights(spark):
    n = 40000
    ids = spark.range(0, n).select(F.col("id").cast("string").alias("k"))
    dates = seasonal_dates(ids, "k", "d", synthetic.START, synthetic.END)
    months = {r["m"]: r["count"] for r in
              dates.groupBy(F.date_format("d", "yyyy-MM").alias("m")).count().collect()}
    assert dates.agg(F.min("d"), F.max("d")).first()[0] >= synthetic.START
    import datetime as dt
    days = [synthetic.START + dt.timedelta(days=i) for i in range((synthetic.END - synthetic.START).days + 1)]
    total = sum(seasonal_weight(x) for x in days)
    for month, count in months.items():
        p = sum(seasonal_weight(x) for x in days if x.strftime("%Y-%m") == month) / total
        assert within(count / n, p, n)
