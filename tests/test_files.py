"""File jobs: CSV round trip, the load's key check, dedup and quarantine laws."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerline.model import CUSTOMERS_SCHEMA, ORDER_ITEMS_SCHEMA, ORDERS_SCHEMA, SCHEMAS, TABLE_NAMES, read_declared
from ledgerline.plans import conform, revenue, synthetic
from ledgerline.session import checkpoint_root
from ledgerline.sources import shop_files

from conftest import as_bag

# Made-up rows with awkward text: commas, quotes, line breaks, leading and
# trailing spaces, non-ASCII letters, empty strings and nulls.
CUSTOMERS = [
    ("C0000000001", 'Smith, "Jo"', "jo@example.com", dt.date(2024, 1, 4), "  Pacific", "Value "),
    ("C0000000002", "Ünal\nÖz", None, None, None, ""),
    ("C0000000002", "Ünal\nÖz", None, None, None, ""),
    ("C0000000003", "美玲 O'Hara", "  x@example.org", dt.date(2025, 12, 30), "Central", None),
]
PRODUCTS = [("P0000001", "Cable, 2m", "Electronics", "Cables", D("8.99"), None),
            ("P0000002", "Mug Set", "KITCHEN ", "Storage", D("0.00"), D("0.01"))]
ORDERS = [("O00000000001", "C0000000001", dt.date(2024, 1, 5), "Delivered", D("4.99"),
           dt.datetime(2024, 1, 5, 10, 30, 0, 123456)),
          ("O00000000002", None, None, " shipped", None, dt.datetime(2026, 7, 7, 5, 32, 15, 1))]
ITEMS = [("OI000000000001", "O00000000001", "P0000001", 3, D("8.99"), D("0.0500")),
         ("OI000000000002", "O00000000009", None, -1, D("1.00"), D("15.0000")),
         ("OI000000000003", "O00000000002", "P0000002", None, D("0.00"), None)]
ROWS = {"customers": CUSTOMERS, "products": PRODUCTS, "shop_orders": ORDERS, "order_items": ITEMS}


@pytest.fixture()
def raw_folder(spark, scratch):
    for name in TABLE_NAMES:
        spark.createDataFrame(ROWS[name], SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_csv_round_trip_keeps_every_row(spark, raw_folder, scratch):
    out = f"{scratch}/csv"
    counts = {r["table_name"]: r["n_rows"] for r in
              shop_files.export_csv_tables(spark, raw_folder, out).collect()}
    assert counts == {name: len(rows) for name, rows in ROWS.items()}
    for name in TABLE_NAMES:
        back = shop_files.read_csv_table(spark, out, name)
        assert as_bag(back.collect()) == as_bag(spark.createDataFrame(ROWS[name], SCHEMAS[name]).collect())
    header = spark.read.text(f"{out}/customers").first()["value"]
    assert header == ",".join(CUSTOMERS_SCHEMA.fieldNames())


def test_csv_reader_fails_on_malformed_values(spark, scratch):
    folder = f"{scratch}/bad/order_items"
    spark.createDataFrame([("OI1", "O1", "P1", "three", "1.00", "0.1")],
                          "a string, b string, c string, d string, e string, f string").toDF(
        *ORDER_ITEMS_SCHEMA.fieldNames()).write.option("header", "true").csv(folder)
    with pytest.raises(Exception):
        shop_files.read_csv_table(spark, f"{scratch}/bad", "order_items").collect()


def test_csv_counts_parse_every_value_and_match_headers_by_name(spark, raw_folder, scratch):
    out = f"{scratch}/csv"
    shop_files.export_csv_tables(spark, raw_folder, out)
    items = spark.createDataFrame(ITEMS, ORDER_ITEMS_SCHEMA)
    other_order = items.select(*reversed(items.columns))
    other_order.write.mode("overwrite").options(**shop_files.CSV_OPTIONS).csv(f"{out}/order_items")
    assert as_bag(shop_files.read_csv_table(spark, out, "order_items").collect()) == as_bag(ITEMS)
    assert {r["table_name"]: r["n_rows"] for r in shop_files.read_csv_tables(spark, out).collect()} == {
        name: len(rows) for name, rows in ROWS.items()}
    # Made up for the test: a quantity that is no number.
    items.withColumn("quantity", F.lit("three")).write.mode("overwrite").option("header", "true").csv(
        f"{out}/order_items")
    with pytest.raises(Exception):
        shop_files.read_csv_tables(spark, out).collect()


def test_load_keeps_exact_repeats_once_and_is_repeatable(spark, raw_folder, scratch):
    dest = f"{scratch}/analytics"
    first = as_bag(shop_files.load_shop_tables(spark, raw_folder, dest).collect())
    assert dict(first)["customers"] == 3
    again = as_bag(shop_files.load_shop_tables(spark, raw_folder, dest).collect())
    assert first == again


def test_load_fails_without_writing_when_a_key_repeats(spark, raw_folder, scratch):
    conflicting = ORDERS + [("O00000000001", "C0000000003", dt.date(2024, 2, 1), "Shipped",
                             D("0.00"), dt.datetime(2024, 2, 1))]
    spark.createDataFrame(conflicting, ORDERS_SCHEMA).write.mode("overwrite").parquet(
        f"{raw_folder}/shop_orders.parquet")
    dest = f"{scratch}/analytics"
    with pytest.raises(shop_files.DuplicateKeyError):
        shop_files.load_shop_tables(spark, raw_folder, dest)
    assert not Path(dest).exists()


def test_missing_column_fails_loads_and_reports(spark, raw_folder, scratch):
    items = spark.createDataFrame(ITEMS, ORDER_ITEMS_SCHEMA).drop("discount")
    items.write.mode("overwrite").parquet(f"{raw_folder}/order_items.parquet")
    with pytest.raises(ValueError, match="discount"):
        shop_files.load_shop_tables(spark, raw_folder, f"{scratch}/analytics")
    with pytest.raises(ValueError, match="discount"):
        revenue.monthly_revenue_trend(spark, raw_folder)


def test_generated_data_loads_and_feeds_reports(spark, scratch):
    checkpoint_root(spark)
    synthetic.generate_shop_dataset(spark, f"{scratch}/csv", 50, 20, 200)
    loaded = shop_files.load_csv_tables(spark, f"{scratch}/csv", f"{scratch}/shop")
    assert {r["table_name"]: r["n_rows"] for r in loaded.collect()}["shop_orders"] == 200
    trend = revenue.monthly_revenue_trend(spark, f"{scratch}/shop").collect()
    assert trend and all(r["monthly_revenue"] > 0 for r in trend)


def test_dedup_is_idempotent(spark, raw_folder, scratch):
    out = f"{scratch}/dedup"
    report = {r["table_name"]: r for r in shop_files.deduplicate_raw_rows(spark, raw_folder, out).collect()}
    assert report["customers"]["rows_removed"] == 1
    for name in TABLE_NAMES:
        spark.read.parquet(f"{out}/{name}").write.parquet(f"{scratch}/second/{name}.parquet")
    second = shop_files.deduplicate_raw_rows(spark, f"{scratch}/second", f"{scratch}/dedup2")
    assert all(r["rows_removed"] == 0 for r in second.collect())


def test_quarantine_splits_lines_without_overlap(spark, raw_folder, scratch):
    out = f"{scratch}/quarantine"
    reasons = {r["order_item_id"]: r["reason"] for r in
               conform.quarantine_invalid_lines(spark, raw_folder, out).collect()}
    assert reasons == {"OI000000000002": "orphan_order", "OI000000000003": "bad_quantity"}
    clean = spark.read.parquet(f"{out}/clean_lines")
    assert [r["order_item_id"] for r in clean.collect()] == ["OI000000000001"]


def test_canonical_mapping_is_idempotent(spark):
    domain = ("Pacific", "Central")
    df = spark.createDataFrame([("  Pacific",), ("CENTRAL",), ("Pacifica",), (None,), ("Central",)], "v string")
    once = df.select(conform.canonical("v", domain).alias("v"))
    twice = once.select(conform.canonical("v", domain).alias("v"))
    assert [r["v"] for r in once.collect()] == ["Pacific", "Central", None, None, "Central"]
    assert once.collect() == twice.collect()


def test_run_sql_binds_parameters(spark, raw_folder):
    from ledgerline.model import ShopTables
    from ledgerline.sources.adhoc import run_sql
    t = ShopTables.read(spark, raw_folder)
    df = run_sql(spark, t, "SELECT count(*) AS n FROM shop_orders WHERE status = :status",
                 {"status": "Delivered"})
    assert df.first()["n"] == 1


def test_conform_table_casts_by_name(spark):
    df = spark.createDataFrame([("3", "OI1", "O1", "P1", "1.50", "0.1", "extra")],
                               "quantity string, order_item_id string, order_id string, "
                               "product_id string, unit_price string, discount string, x string")
    out = shop_files.conform_table(df, "order_items")
    assert out.schema == ORDER_ITEMS_SCHEMA or [f.dataType for f in out.schema] == [
        f.dataType for f in ORDER_ITEMS_SCHEMA]
    assert out.first()["quantity"] == 3


def test_load_reads_its_source_once(spark, data_dir, scratch):
    rows = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch

    source = {name: read_declared(spark, str(data_dir / "sf0.001"), name) for name in TABLE_NAMES}
    stored_rows = sum(df.count() for df in source.values())
    shop_files.write_analytics_tables(
        spark, {name: df.mapInArrow(counted, df.schema) for name, df in source.items()}, scratch)
    assert rows.value == stored_rows
