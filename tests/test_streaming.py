"""Streaming jobs equal the batch reports over the same rows, across
micro-batches, late and repeated rows, and a restart with new files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.model import SCHEMAS, ShopTables
from ledgerline.plans import dashboard, retention, revenue
from ledgerline.streaming import ingest, views

from conftest import as_bag


def write_parts(spark, source, dest, name, parts):
    """Write ``name`` as several files; each file becomes its own micro-batch."""
    table = spark.read.schema(SCHEMAS[name]).parquet(f"{source}/{name}.parquet")
    for i, predicate in enumerate(parts):
        table.where(predicate).coalesce(1).write.mode("append").parquet(f"{dest}/{name}.parquet")


def stage(spark, source, dest, late_half: bool):
    """Copy the sf0.001 tables into per-table folders of several files.

    Lines arrive before their orders (the order file for the second half of
    order ids comes in a later batch), and a slice of rows arrives twice.
    """
    key = F.col("order_id")
    first = key < "O00000000900"
    orders_parts = [first, first & (F.col("customer_id") < "C0000000100")]
    lines_parts = [F.lit(True), F.col("order_item_id") < "OI000000000300"]
    if late_half:
        orders_parts.append(~first)
    write_parts(spark, source, dest, "shop_orders", orders_parts)
    write_parts(spark, source, dest, "order_items", lines_parts)
    write_parts(spark, source, dest, "products", [F.lit(True)])
    write_parts(spark, source, dest, "customers", [F.lit(True), F.col("customer_id") < "C0000000050"])


@pytest.fixture()
def arriving(spark, data_dir, scratch):
    source = str(data_dir / "sf0.001")
    stage(spark, source, scratch, late_half=False)
    return source, scratch


def batch_tables(spark, folder):
    return ShopTables.read(spark, folder)


def test_ingest_keeps_distinct_rows_and_resumes(spark, arriving):
    source, folder = arriving
    out = ingest.stream_ingest_orders(spark, folder, max_files_per_trigger=1)
    expected = batch_tables(spark, folder).orders.distinct()
    assert as_bag(out.collect()) == as_bag(expected.collect())
    stage_more(spark, source, folder)
    out = ingest.stream_ingest_orders(spark, folder)
    expected = batch_tables(spark, folder).orders.distinct()
    assert as_bag(out.collect()) == as_bag(expected.collect())
    assert out.count() == out.select("order_id").distinct().count()


def test_each_destination_receives_every_row(spark, data_dir, scratch):
    folder = str(data_dir / "sf0.001")
    expected = batch_tables(spark, folder).orders.distinct().count()
    for dest in ("first", "second"):
        assert ingest.stream_ingest_orders(spark, folder, f"{scratch}/{dest}").count() == expected


def stage_more(spark, source, folder):
    write_parts(spark, source, folder, "shop_orders", [F.col("order_id") >= "O00000000900",
                                                       F.col("order_id") < "O00000000100"])


def test_views_match_batch_before_and_after_late_orders(spark, arriving):
    source, folder = arriving
    for step in range(2):
        t = batch_tables(spark, folder)
        monthly = views.stream_monthly_revenue(spark, folder, max_files_per_trigger=1)
        trend = revenue.monthly_revenue_trend(t).select("year_month", "monthly_revenue")
        orders = revenue.average_order_value_by_month(t).select("year_month", "orders")
        assert as_bag(monthly.collect()) == as_bag(trend.join(orders, "year_month").collect())

        category = views.stream_category_revenue(spark, folder, max_files_per_trigger=1)
        batch_cat = revenue.revenue_by_category(t).drop("revenue_share_pct")
        assert as_bag(category.collect()) == as_bag(batch_cat.collect())

        kpis = views.stream_kpi_totals(spark, folder, max_files_per_trigger=1)
        assert as_bag(kpis.collect()) == as_bag(dashboard.kpi_summary(t).collect())

        counts = views.stream_customer_order_counts(spark, folder, max_files_per_trigger=1)
        assert as_bag(counts.collect()) == as_bag(retention.customer_order_counts(t).collect())
        if step == 0:
            stage_more(spark, source, folder)


def tagged_batch(spark, folder, tables, where=None):
    """The rows of ``tables`` shaped as one micro-batch of the tagged union stream."""
    parts = []
    for table in tables:
        df = spark.read.schema(SCHEMAS[table]).parquet(f"{folder}/{table}.parquet")
        if where is not None:
            df = df.where(where(table))
        parts.append(df.select(F.lit(table).alias(views.TAG),
                               *[F.col(c).alias(f"{table}__{c}") for c in df.columns]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def test_replayed_batch_changes_nothing(spark, data_dir, scratch):
    folder = str(data_dir / "sf0.001")
    tables = ["shop_orders", "order_items"]
    store = f"{scratch}/store"
    batch = tagged_batch(spark, folder, tables)

    views._monthly_batch(views.BatchChanges(batch, store, tables), 0)
    first, _ = views.latest_result(spark, store)
    first_rows = as_bag(first.collect())
    base_counts = {t: spark.read.parquet(f"{store}/base/{t}").count() for t in tables}

    views._monthly_batch(views.BatchChanges(batch, store, tables), 0)
    again, last = views.latest_result(spark, store)
    assert last == 0 and as_bag(again.collect()) == first_rows
    assert {t: spark.read.parquet(f"{store}/base/{t}").count() for t in tables} == base_counts

    repeats = tagged_batch(spark, folder, tables,
                           where=lambda t: F.col(SCHEMAS[t].fieldNames()[0]) < "O00000000100"
                           if t == "shop_orders" else F.lit(True))
    views._monthly_batch(views.BatchChanges(repeats, store, tables), 1)
    later, last = views.latest_result(spark, store)
    assert last == 1 and as_bag(later.collect()) == first_rows
    t = ShopTables.read(spark, folder)
    assert base_counts == {"shop_orders": t.orders.distinct().count(),
                           "order_items": t.items.distinct().count()}


def test_half_written_result_is_not_taken_as_complete(spark, data_dir, scratch):
    folder = str(data_dir / "sf0.001")
    tables = ["shop_orders", "order_items"]
    store = f"{scratch}/store"
    batch = tagged_batch(spark, folder, tables)
    # Made up for the test: what a stop during the final file moves leaves behind.
    broken = spark.createDataFrame([("2024-01", 1)], "year_month string, orders long")
    broken.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{store}/result/v=0")
    assert views.latest_result(spark, store) == (None, -1)
    views._monthly_batch(views.BatchChanges(batch, store, tables), 0)
    result, last = views.latest_result(spark, store)
    whole = revenue.average_order_value_by_month(ShopTables.read(spark, folder))
    assert last == 0
    assert as_bag(result.select("year_month", "orders").collect()) == as_bag(
        whole.select("year_month", "orders").collect())


def test_totals_survive_without_success_files(spark, arriving):
    _, folder = arriving
    conf, name = spark._jsc.hadoopConfiguration(), "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    conf.set(name, "false")
    try:
        category = views.stream_category_revenue(spark, folder, max_files_per_trigger=1).collect()
    finally:
        conf.unset(name)
    whole = revenue.revenue_by_category(batch_tables(spark, folder)).drop("revenue_share_pct")
    assert category and as_bag(category) == as_bag(whole.collect())
