"""RFM segmentation: recency, frequency and monetary value per buying customer.

Scores are equal-size quartiles in a global order with ties broken by
customer id. The nine customers that end a quartile are found by distributed
selection (``operators.selection``), so the customers are neither sorted nor
pulled into one task as ``ntile()`` over an unpartitioned window would do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import line_revenue, round_ratio
from ledgerline.model import RFM_AS_OF, ShopTables, shop_query
from ledgerline.operators.lines import completed_lines, customers_once
from ledgerline.operators.selection import with_tiles
from ledgerline.session import stored


def metrics_from_lines(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer: recency_days, frequency and monetary (rounded DECIMAL).

    ``lines`` holds one row per distinct line with order_id, customer_id,
    order_date and rev. Lines roll up to orders inside the order_id
    partitioning and then to customers with a partial aggregate.
    """
    return _metrics_from_orders(_orders_from_lines(lines), as_of)


def _orders_from_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_id", "customer_id", "order_date").agg(F.sum("rev").alias("rev"))


def _metrics_from_orders(per_order: DataFrame, as_of: dt.date) -> DataFrame:
    per_customer = per_order.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("rev").alias("rev"))
    return per_customer.select(
        "customer_id",
        F.datediff(F.lit(as_of), F.col("last_order")).cast("long").alias("recency_days"),
        "frequency",
        F.round("rev", 2).alias("monetary"))


def _rfm_lines(t: ShopTables) -> DataFrame:
    lines = completed_lines(t, ("customer_id", "order_date"), ("quantity", "unit_price", "discount"),
                            dated=True, with_customer=True)
    return lines.withColumn("rev", line_revenue())


def _metrics_with_customers(t: ShopTables, as_of: dt.date) -> DataFrame:
    metrics = metrics_from_lines(_rfm_lines(t), as_of)
    return metrics.join(customers_once(t, "name", "region", "segment"), "customer_id")


def _output(df: DataFrame, *extra: str) -> DataFrame:
    return df.select("customer_id", "name", "region", "segment", "recency_days", "frequency",
                     F.col("monetary").cast("double").alias("monetary"), *extra)


@shop_query
def rfm_metrics(t: ShopTables, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Recency (days from the latest order to ``as_of``), frequency (distinct
    orders) and monetary value (rounded revenue) per customer with a line."""
    return _output(_metrics_with_customers(t, as_of))


def score(metrics: DataFrame, slack: float = 0.0) -> DataFrame:
    """Add r_score, f_score and m_score: equal-size quartiles, 4 always best.

    r orders by recency descending, f by frequency and m by monetary value in
    cents ascending, null first; ties go by customer id. With ``slack``, a
    quartile may end up to that share of all customers too late.
    """
    cents = (F.col("monetary") * 100).cast("long")
    rows = stored(metrics.withColumns({"_r": -F.col("recency_days"), "_f": F.col("frequency"),
                                       "_m": F.coalesce(cents, F.lit(-(1 << 61)))}), "rfm")
    return with_tiles(rows, {"r_score": "_r", "f_score": "_f", "m_score": "_m"}, "customer_id", 4, slack) \
        .drop("_r", "_f", "_m")


def segment_label() -> Column:
    """First matching rule wins; the rules overlap on purpose, so (1, 1, 1)
    lands in 'Needs Attention' rather than 'Lost'."""
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return (F.when((r == 4) & (f >= 3) & (m >= 3), "Champions")
            .when((r >= 3) & (f >= 3), "Loyal")
            .when(r == 4, "Recent")
            .when((r >= 2) & (m >= 3), "Potential Loyalist")
            .when((r <= 2) & (f >= 3), "At Risk")
            .when((r == 1) & (f >= 2), "Lost")
            .otherwise("Needs Attention"))


def segment(scored: DataFrame) -> DataFrame:
    return scored.withColumn("rfm_total", F.col("r_score") + F.col("f_score") + F.col("m_score")
                             ).withColumn("rfm_segment", segment_label())


@shop_query
def rfm_scores(t: ShopTables, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """rfm_metrics plus quartile scores: r by recency descending, f by frequency
    and m by monetary ascending (null first), ties by customer id."""
    scored = score(_metrics_with_customers(t, as_of))
    return _output(scored, "r_score", "f_score", "m_score")


@shop_query
def rfm_segments(t: ShopTables, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """rfm_scores plus the score total and the rule-based segment label."""
    return _output(segment(score(_metrics_with_customers(t, as_of))),
                   "r_score", "f_score", "m_score", "rfm_total", "rfm_segment")


def segment_summary_of(seg: DataFrame) -> DataFrame:
    """Size and mean recency, frequency and monetary value of each segment of a
    scored population, means rounded exactly to one place, ties to even."""
    summary = seg.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("recency_days").alias("r_sum"),
        F.sum("frequency").alias("f_sum"),
        F.sum("monetary").alias("m_sum"),
        F.count("monetary").alias("m_n"))
    return summary.select(
        "rfm_segment", "customers",
        round_ratio("r_sum", "customers", 1, factor=1, half_even=True).alias("avg_recency"),
        round_ratio("f_sum", "customers", 1, factor=1, half_even=True).alias("avg_frequency"),
        round_ratio("m_sum", "m_n", 1, factor=1, half_even=True).alias("avg_monetary"))


def segment_counts_of(seg: DataFrame) -> DataFrame:
    return seg.groupBy("rfm_segment").agg(F.count(F.lit(1)).alias("customers"))


@shop_query
def rfm_segment_summary(t: ShopTables, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Size and mean recency, frequency and monetary value per segment, means
    rounded to one place with ties to the even digit."""
    return segment_summary_of(segment(score(_metrics_with_customers(t, as_of))))


@shop_query
def rfm_segment_counts(t: ShopTables, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Number of customers in each RFM segment present."""
    return segment_counts_of(segment(score(_metrics_with_customers(t, as_of))))


@shop_query
def rfm_segment_by_region(t: ShopTables, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Customers per region (as stored; null a group) and segment. Scores are
    computed over all customers together, not per region."""
    seg = segment(score(_metrics_with_customers(t, as_of)))
    return seg.groupBy("region", "rfm_segment").agg(F.count(F.lit(1)).alias("customers"))


@shop_query
def rfm_segment_migration(t: ShopTables, earlier: dt.date = dt.date(2025, 7, 1),
                          as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Customers per pair of RFM segments, as of ``earlier`` and as of ``as_of``.

    Each date scores anew and sees only orders before it. ``from_segment`` is
    'New' for customers without an order by then; ``share_pct`` is the pair's
    share of all customers that come from its segment.
    """
    orders = stored(_orders_from_lines(_rfm_lines(t).where(F.col("order_date") < F.lit(as_of))), "rfm_orders")

    def segments(day: dt.date, name: str) -> DataFrame:
        metrics = _metrics_from_orders(orders.where(F.col("order_date") < F.lit(day)), day)
        scored = segment(score(metrics.join(customers_once(t), "customer_id")))
        return scored.select("customer_id", F.col("rfm_segment").alias(name))

    moves = segments(as_of, "to_segment").join(segments(earlier, "from_segment"), "customer_id", "left")
    pairs = moves.groupBy(F.coalesce("from_segment", F.lit("New")).alias("from_segment"), "to_segment").agg(
        F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy("from_segment"))
    return pairs.select("from_segment", "to_segment", "customers",
                        round_ratio(F.col("customers"), total, 1).alias("share_pct"))


def segment_distribution(metrics: DataFrame) -> DataFrame:
    """Segment sizes and shares of a population of RFM metrics."""
    seg = segment(score(metrics))
    counts = seg.groupBy("rfm_segment").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy())
    return counts.select("rfm_segment", "customers",
                         round_ratio(F.col("customers"), total, 1).alias("share_pct"))


@shop_query
def approx_rfm_scores(t: ShopTables, as_of: dt.date = RFM_AS_OF, slack: float = 0.005) -> DataFrame:
    """RFM quartile scores from approximate cut points, which take fewer passes
    over the customers than exact ones: a quartile ends at most ``slack`` of all
    customers behind its place, whatever their number."""
    return score(_metrics_with_customers(t, as_of), slack).select("customer_id", "r_score", "f_score", "m_score")
