"""Forecasts learned from earlier sales: customers about to leave, and holiday demand.

Each forecast has a date from which on orders are hidden from it. They are used
for the columns that say what really happened, never for a score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import year_month
from ledgerline.model import ShopTables, shop_query
from ledgerline.operators.lines import completed_orders, join_lines, products_columns
from ledgerline.session import stored

CHURN_FROM = dt.date(2025, 7, 5)
#: Days without an order after which a customer counts as lost.
QUIET_DAYS = 180


def _behaviour(until: dt.date) -> dict[str, Column]:
    """Days since a customer's last order before ``until`` and the number of orders by then,
    as aggregates over distinct orders; ``last`` is null for those who had not bought.

    More detail, such as orders in the last weeks, follows the season of the
    period learned from and made scores worse in the next one.
    """
    age = F.when(F.col("order_date") < F.lit(until), F.datediff(F.lit(until), "order_date"))
    return {"last": F.log1p(F.min(age)), "orders": F.log1p(F.count(age))}


def _stays_away(start: dt.date, days: int) -> Column:
    """True for customers without an order in the ``days`` from ``start`` on."""
    inside = F.col("order_date").between(F.lit(start), F.lit(start + dt.timedelta(days - 1)))
    return F.count(F.when(inside, 1)) == 0


def _learned(known: DataFrame, names: list[str]) -> Column:
    """The chance of ``churned`` as an expression over the columns ``names``.

    Where all of ``known`` went the same way, that is the chance for everybody;
    without any rows it is a half.
    """
    share = known.agg(F.avg(F.col("churned").cast("double"))).first()[0]
    if share is None or share in (0.0, 1.0):
        return F.lit(0.5 if share is None else share)
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(
        known.select(F.col("churned").cast("double").alias("label"), *names))
    model = LogisticRegression(regParam=1e-2, maxIter=50).fit(rows)
    score = sum((F.col(n) * w for n, w in zip(names, model.coefficients.toArray().tolist(), strict=True)),
                F.lit(model.intercept))
    return 1 / (1 + F.exp(-score))


@shop_query
def churn_risk_scores(t: ShopTables, as_of: dt.date = CHURN_FROM, days: int = QUIET_DAYS) -> DataFrame:
    """The risk that a customer buys nothing in the ``days`` from ``as_of`` on.

    A logistic regression learns who stayed away in the ``days`` before
    ``as_of`` from what was known before those; it then scores every customer who
    bought before ``as_of`` from all that is known by then. ``churned`` says what
    really happened, and has no part in the score.
    """
    orders = completed_orders(t, "customer_id", "order_date", dated=True, with_customer=True).distinct()
    before = as_of - dt.timedelta(days)

    def described(until: dt.date) -> DataFrame:
        columns = _behaviour(until) | {"churned": _stays_away(until, days)}
        return orders.groupBy("customer_id").agg(*[c.alias(n) for n, c in columns.items()]).where("last IS NOT NULL")

    names = list(_behaviour(before))
    risk = _learned(stored(described(before), "churn"), names)
    return described(as_of).select("customer_id", risk.alias("churn_score"), "churned")


HOLIDAYS_FROM = dt.date(2025, 10, 1)
#: Units of a category's plain months that the shop's common season weighs as much as.
COMMON_WEIGHT = 200


@shop_query
def holiday_demand_forecast(t: ShopTables, known_until: dt.date = HOLIDAYS_FROM) -> DataFrame:
    """November's and December's units of each product, foreseen from the sales before ``known_until``.

    A month's season is how much it outsold a month from January to September
    in the year before. Single products sell too little to show it, so it comes
    from their category, and for small categories partly from the whole shop.
    A product's level is what it sold in all known months over the sum of their
    seasons, times the shop's growth since.
    """
    year = known_until.year
    lines = join_lines(completed_orders(t, "order_date", dated=True), t, "product_id", "quantity") \
        .where("product_id IS NOT NULL")
    sold = lines.groupBy("product_id", year_month("order_date").alias("month")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
        F.min("order_date").alias("day"))
    sold = stored(sold.join(products_columns(t, "category"), "product_id", "left"), "monthly-units")
    known = sold.where(F.col("day") < F.lit(known_until))

    def plain(of: int) -> Column:
        return F.sum(F.when(F.col("month").between(f"{of}-01", f"{of}-09"), F.col("units")).otherwise(0))

    def month(of: str) -> Column:
        return F.sum(F.when(F.col("month") == of, F.col("units")).otherwise(0))

    ends = {m: f"{year - 1}-{m}" for m in ("10", "11", "12")}
    last, now, *peaks = known.agg(plain(year - 1), plain(year), *[month(m) for m in ends.values()]).first()
    last, now = max(last or 0, 0), max(now or 0, 0)
    common = {m: 9 * max(p or 0, 0) / last if last else 1.0 for m, p in zip(ends, peaks, strict=True)}
    growth = now / last if last and now else 1.0

    seasons = known.groupBy("category").agg(plain(year - 1).alias("plain"), *[month(m).alias(f"m{k}") for k, m in
                                                                            ends.items()])
    weight = F.greatest("plain", F.lit(0)) + COMMON_WEIGHT
    seasons = seasons.select(F.col("category").alias("of"), *[
        ((9 * F.greatest(f"m{k}", F.lit(0)) + COMMON_WEIGHT * F.lit(common[k])) / weight).alias(f"season_{k}")
        for k in ends])
    actual = [F.sum(F.when(F.col("month") == f"{year}-{m}", F.col("units")).otherwise(0)).alias(f"actual_{m}")
              for m in ("11", "12")]
    products = sold.groupBy("product_id", "category").agg(
        F.sum(F.when((F.col("day") < F.lit(known_until)) & (F.col("month") >= f"{year - 1}-01"),
                     F.col("units"))).alias("units"),
        F.min("day").alias("since"), *actual).where(F.col("since") < F.lit(known_until))
    products = products.join(seasons, F.col("category").eqNullSafe(F.col("of")), "left")
    # Nine plain months and the three last of the year before, then nine that have grown.
    months = 9 + F.col("season_10") + F.col("season_11") + F.col("season_12") + 9 * growth
    level = growth * F.greatest(F.coalesce("units", F.lit(0)), F.lit(0)) / months
    return products.select("product_id", F.inline(F.array(*[
        F.struct(F.lit(f"{year}-{m}").alias("year_month"), (level * F.col(f"season_{m}")).alias("forecast_units"),
                 F.col(f"actual_{m}").alias("actual_units")) for m in ("11", "12")])))
