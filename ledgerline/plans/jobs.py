"""Batch jobs that run many reports and write them for review.

``analysis_report_book`` runs the analysts' standard report set as one job:
the eight core reports and their follow-on analyses. ``dashboard_refresh`` computes every
panel of the dashboard for one filter from one shared filtered line set.
Both write one Parquet folder per result and return an index of what they
wrote (name, rows, path), read back from the written files.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.model import RFM_AS_OF, SalesFilter, ShopTables
from ledgerline.operators.lines import with_lines_joined
from ledgerline.plans import dashboard, products, retention, revenue, rfm, synthetic
from ledgerline.session import checkpoint_root, work_folder
from ledgerline.sources import shop_files


def _write_all(spark: SparkSession, results: dict[str, DataFrame], dest: str,
               label: str, concurrency: int = 4) -> DataFrame:
    """Write every result; independent results are submitted from a few driver
    threads so their Spark jobs run side by side on the executors."""
    def write(item: tuple[str, DataFrame]) -> None:
        name, df = item
        df.write.mode("overwrite").parquet(f"{dest}/{name}")

    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        list(pool.map(write, results.items()))
    parts = [spark.read.parquet(f"{dest}/{name}").agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias(label), "n_rows", F.lit(f"{dest}/{name}").alias("path"))
        for name in results]
    return reduce(lambda a, b: a.unionByName(b), parts)


def core_reports(t: ShopTables, as_of: dt.date = RFM_AS_OF) -> dict[str, DataFrame]:
    """The eight reports that every shop starts with."""
    return {
        "monthly_revenue_trend": revenue.monthly_revenue_trend(t),
        "top_products_by_revenue": products.top_products_by_revenue(t),
        "top_products_by_margin": products.top_products_by_margin(t),
        "revenue_by_region": revenue.revenue_by_region(t),
        "revenue_by_category": revenue.revenue_by_category(t),
        "rfm_segments": rfm.rfm_segments(t, as_of),
        "cohort_retention": retention.cohort_retention(t),
        "repeat_purchase_rate": retention.repeat_purchase_rate(t),
    }


def quick_start(spark: SparkSession, dest: str, n_customers: int = 1000, n_products: int = 120,
                n_orders: int = 5000, seed: int = 42) -> DataFrame:
    """Try the library without data of your own: generate a shop, load it, report on it.

    Writes the generated tables as CSV to ``<dest>/csv``, loads them into
    ``<dest>/tables`` and writes the core reports to ``<dest>/reports/<report>``.
    Returns ``revenue_by_region`` as written.
    """
    checkpoint_root(spark)
    synthetic.generate_shop_dataset(spark, f"{dest}/csv", n_customers, n_products, n_orders, seed)
    shop_files.load_csv_tables(spark, f"{dest}/csv", f"{dest}/tables")
    tables = with_lines_joined(ShopTables.read(spark, f"{dest}/tables"))
    _write_all(spark, core_reports(tables), f"{dest}/reports", "report")
    return spark.read.parquet(f"{dest}/reports/revenue_by_region")


def report_book(t: ShopTables, as_of: dt.date = RFM_AS_OF) -> dict[str, DataFrame]:
    """The core reports and follow-on analyses. Monthly revenue, RFM segments and
    retention are computed once, and what follows from them is derived."""
    monthly = revenue.monthly_revenue_frame(t).checkpoint(eager=True)
    core = core_reports(t, as_of)
    segments = core["rfm_segments"].checkpoint(eager=True)
    cohorts = core["cohort_retention"].checkpoint(eager=True)
    trend = revenue.trend_of(monthly)
    return core | {
        "monthly_revenue_trend": trend,
        "revenue_summary": revenue.summary_of(monthly),
        "monthly_trend_flags": revenue.trend_flags_of(trend),
        "rfm_segments": segments,
        "rfm_segment_summary": rfm.segment_summary_of(segments),
        "rfm_segment_counts": rfm.segment_counts_of(segments),
        "cohort_retention": cohorts,
        "cohort_retention_matrix": retention.retention_matrix_of(cohorts),
        "order_frequency_distribution": retention.order_frequency_distribution(t),
        "buyer_type_split": retention.buyer_type_split(t),
    }


def analysis_report_book(spark: SparkSession, folder: str, dest: str | None = None,
                         as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Run the report book over the tables in ``folder`` and write each result
    to ``<dest>/<report>``; returns report, n_rows and path."""
    dest = dest or work_folder(spark, "report_book", folder)
    tables = with_lines_joined(ShopTables.read(spark, folder))
    return _write_all(spark, report_book(tables, as_of), dest, "report")


def dashboard_refresh(spark: SparkSession, folder: str, dest: str | None = None,
                      f: SalesFilter | None = None, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Compute bounds, filter options, headline figures and the five panels for
    one filter (default: no filter) and write each to ``<dest>/<panel>``;
    returns panel, n_rows and path."""
    dest = dest or work_folder(spark, "dashboard", folder)
    panels = dashboard.dashboard_panels(ShopTables.read(spark, folder), f or SalesFilter(), as_of)
    return _write_all(spark, panels, dest, "panel")
