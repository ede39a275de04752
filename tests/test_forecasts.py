"""Forecasts beat plain rules, and nothing from the time they foresee reaches them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.model import ORDERS_SCHEMA, ShopTables
from ledgerline.plans import forecasts


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return ShopTables.read(spark, str(data_dir / "sf0.01"))


def without_orders_from(t: ShopTables, day: dt.date) -> ShopTables:
    return ShopTables.of(t.customers, t.products, t.orders.where(F.col("order_date") < F.lit(day)), t.items)


def area_under_curve(scored: list[tuple[float, bool]]) -> float:
    """Chance that a lost customer scores higher than one who stayed, ties counting half."""
    at, ranks = 0, {}
    ordered = sorted(s for s, _ in scored)
    while at < len(ordered):
        end = at + ordered.count(ordered[at]) if ordered[at] not in ranks else at
        ranks[ordered[at]] = (at + 1 + end) / 2
        at = end
    lost = [ranks[s] for s, y in scored if y]
    return (sum(lost) - len(lost) * (len(lost) + 1) / 2) / (len(lost) * (len(scored) - len(lost)))


def test_churn_scores_rank_as_well_as_plain_rules(tables):
    got = {r.customer_id: r for r in forecasts.churn_risk_scores(tables).collect()}
    known = tables.orders.where("status IN ('Delivered', 'Shipped') AND customer_id IS NOT NULL")
    past = known.where(F.col("order_date") < F.lit(forecasts.CHURN_FROM)).groupBy("customer_id").agg(
        F.max("order_date").alias("last"), F.count_distinct("order_id").alias("n")).collect()
    later = {r[0] for r in known.where(F.col("order_date") >= F.lit(forecasts.CHURN_FROM)).select("customer_id")
             .distinct().collect()}
    assert got.keys() == {r.customer_id for r in past}
    assert all(0 <= r.churn_score <= 1 and r.churned == (i not in later) for i, r in got.items())
    plain = max(area_under_curve([(-r["last"].toordinal(), got[r.customer_id].churned) for r in past]),
                area_under_curve([(-r.n, got[r.customer_id].churned) for r in past]))
    assert area_under_curve([(r.churn_score, r.churned) for r in got.values()]) >= plain - 0.02


def test_later_orders_change_no_churn_score(tables):
    full = {r.customer_id: r.churn_score for r in forecasts.churn_risk_scores(tables).collect()}
    cut = forecasts.churn_risk_scores(without_orders_from(tables, forecasts.CHURN_FROM)).collect()
    assert {r.customer_id for r in cut} == full.keys() and all(r.churned for r in cut)
    assert max(abs(r.churn_score - full[r.customer_id]) for r in cut) < 1e-6


def test_churn_without_a_period_to_learn_from(spark, tables):
    orders = [("O1", "C1", dt.date(2025, 7, 1), "Shipped", None, dt.datetime(2025, 7, 1)),
              ("O2", "C2", dt.date(2025, 7, 9), "Shipped", None, dt.datetime(2025, 7, 9))]
    t = ShopTables.of(tables.customers, tables.products, spark.createDataFrame(orders, ORDERS_SCHEMA), tables.items)
    assert [tuple(r) for r in forecasts.churn_risk_scores(t).collect()] == [("C1", 0.5, True)]


def test_holiday_forecast_beats_the_flat_one(tables):
    got = forecasts.holiday_demand_forecast(tables).collect()
    sold = tables.orders.where("status IN ('Delivered', 'Shipped')").select("order_id", "order_date").distinct().join(
        tables.items.distinct(), "order_id").where("product_id IS NOT NULL")
    months = sold.groupBy("product_id").agg(
        F.min("order_date").alias("since"),
        *[F.coalesce(F.sum(F.when(F.date_format("order_date", "yyyy-MM").between(a, b), F.col("quantity"))), F.lit(0))
          .alias(name) for name, a, b in (("flat", "2025-01", "2025-09"), ("2025-11", "2025-11", "2025-11"),
                                          ("2025-12", "2025-12", "2025-12"))])
    want = {r.product_id: r for r in months.where("since < DATE '2025-10-01'").collect()}
    assert sorted((r.product_id, r.year_month) for r in got) == sorted(
        (p, m) for p in want for m in ("2025-11", "2025-12"))
    assert all(r.actual_units == want[r.product_id][r.year_month] and r.forecast_units >= 0 for r in got)
    flat = sum(abs(want[r.product_id].flat / 9 - r.actual_units) for r in got)
    assert sum(abs(r.forecast_units - r.actual_units) for r in got) < 0.8 * flat


def test_later_orders_change_no_holiday_forecast(tables):
    full = {(r.product_id, r.year_month): r.forecast_units for r in forecasts.holiday_demand_forecast(tables).collect()}
    cut = forecasts.holiday_demand_forecast(without_orders_from(tables, forecasts.HOLIDAYS_FROM)).collect()
    assert {(r.product_id, r.year_month): r.forecast_units for r in cut} == pytest.approx(full)
