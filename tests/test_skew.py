"""Reports stay exact when one customer holds a third of the orders and one
product sits on a third of the lines, with adaptive skew splitting forced on.

The skewed tables are derived from the sf0.001 tables in the test."""

from __future__ import annotations

from pathlib import Path

import contextlib
import io

import pytest
from pyspark.sql import functions as F

import ledgerline
from ledgerline.model import SCHEMAS

from conftest import as_bag, duck
from test_reference_sql import query_named

SKEW_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
REPORTS = ["revenue_by_region", "top_products_by_revenue", "region_category_revenue",
           "customer_order_counts", "orders_before_signup", "kpi_summary",
           "cohort_activity", "sales_lines", "orphan_rows"]


SQL = Path(ledgerline.__file__).parent / "plans" / "sql"


def expected_sql(report: str) -> str:
    """The report's SQL file; headline figures are summed from the line set."""
    if report != "kpi_summary":
        return (SQL / f"{report}.sql").read_text()
    lines = (SQL / "sales_lines.sql").read_text().strip().rstrip(";")
    return f"""SELECT CAST(sum(cents) / 100 AS DOUBLE), count(DISTINCT order_id),
        round(sum(cents) / 100 / count(DISTINCT order_id), 2), count(DISTINCT customer_id)
        FROM (SELECT *, CAST(round(line_revenue * 100) AS HUGEINT) AS cents FROM ({lines}))"""


@pytest.fixture(scope="module")
def skewed(spark, data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("skewed")
    source = data_dir / "sf0.001"
    for name in SCHEMAS:
        df = spark.read.parquet(str(source / f"{name}.parquet"))
        if name == "shop_orders":
            hot = F.xxhash64("order_id") % 3 == 0
            df = df.withColumn("customer_id", F.when(hot, F.lit("C0000000001"))
                               .otherwise(F.col("customer_id")))
        if name == "order_items":
            hot = F.xxhash64("order_item_id") % 3 == 0
            df = df.withColumn("product_id", F.when(hot, F.lit("P0000001"))
                               .otherwise(F.col("product_id")))
        df.repartition(4).write.parquet(str(folder / f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("report", REPORTS)
def test_reports_exact_under_skew(spark, skewed, report):
    previous = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for key, value in SKEW_CONF.items():
        spark.conf.set(key, value)
    try:
        got = query_named(report)(spark, str(skewed)).collect()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    assert as_bag(got) == as_bag(duck(skewed).execute(expected_sql(report)).fetchall())


def test_hot_customer_join_is_split(spark, skewed):
    """The join of orders with customers is split where the hot customer's
    partition is, although a dedup after it reuses the join's partitioning."""
    previous = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for key, value in SKEW_CONF.items():
        spark.conf.set(key, value)
    try:
        df = query_named("orders_before_signup")(spark, str(skewed))
        df.collect()
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    assert "SortMergeJoin(skew=true)" in out.getvalue()
