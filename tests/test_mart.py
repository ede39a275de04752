"""The sales mart: hand-worked report, quarantine, and sets that are published whole."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerline.model import SCHEMAS, TABLE_NAMES
from ledgerline.plans import mart, revenue
from ledgerline.sources import shop_files
from ledgerline.sources.published import current_version, publish

from conftest import as_bag

JAN, FEB = dt.date(2025, 1, 5), dt.date(2025, 2, 7)
AT = dt.datetime(2025, 3, 1)

# Made-up rows with odd spellings, repeats and lines that break a rule.
ROWS = {
    "customers": [("C1", "Ada", None, JAN, " pacific", "VALUE"), ("C1", "Ada", None, JAN, "Pacific", "Value"),
                  ("C2", "Ben", None, JAN, "Atlantis", None)],
    "products": [("P1", "Pan", "kitchen ", "Pans", D("10.00"), D("4.00")),
                 ("P2", "Pen", "Office", "Pens", D("2.00"), D("1.00")), ("P3", "Odd", "?", None, None, None)],
    "shop_orders": [("O1", "C1", JAN, "DELIVERED", D("0.00"), AT), ("O2", "C2", JAN, "Shipped", None, AT),
                    ("O3", None, FEB, " shipped ", None, AT), ("O4", "C1", FEB, "Returned", None, AT),
                    ("O5", "C1", None, "Delivered", None, AT), ("O6", "C9", FEB, "Delivered", None, AT)],
    "order_items": [("I1", "O1", "P1", 2, D("10.00"), D("0.1000")), ("I1", "O1", "P1", 2, D("10.00"), D("0.1000")),
                    ("I2", "O1", "P1", 1, D("10.00"), D("0.0000")), ("I3", "O1", "P2", 1, D("2.01"), D("0.5000")),
                    ("I4", "O2", "P3", 3, D("1.00"), D("0.0000")), ("I5", "O3", "P2", 1, D("2.00"), D("0.0000")),
                    ("I6", "O6", "P2", 4, D("2.00"), D("0.0000")), ("I7", "O4", "P2", 4, D("2.00"), D("0.0000")),
                    ("I8", "O5", "P2", 4, D("2.00"), D("0.0000")), ("I9", "O9", "P2", 1, D("2.00"), D("0.0000")),
                    ("I10", "O1", "P9", 1, D("2.00"), D("0.0000")), ("I11", "O1", "P1", 0, D("2.00"), D("0.0000"))],
}
REPORT = [("2025-01", "Pacific", "Kitchen", 1, 3, 28.0), ("2025-01", "Pacific", "Office", 1, 1, 1.01),
          ("2025-01", "Unknown", "Unknown", 1, 3, 3.0), ("2025-02", "Unknown", "Office", 2, 5, 10.0)]


def export(spark, folder: str, rows: dict) -> str:
    for name in TABLE_NAMES:
        df = spark.createDataFrame(rows[name], SCHEMAS[name])
        df.select(*reversed(df.columns)).write.mode("overwrite").options(**shop_files.CSV_OPTIONS).csv(
            f"{folder}/{name}")
    return folder


def test_refresh_reports_from_clean_tables(spark, scratch):
    csv, dest = export(spark, f"{scratch}/csv", ROWS), f"{scratch}/mart"
    assert as_bag(mart.refresh_sales_mart(spark, csv, dest).collect()) == as_bag(REPORT)
    version = current_version(spark, dest)
    reasons = spark.read.parquet(f"{version}/quarantined_lines.parquet").select("order_item_id", "reason")
    assert as_bag(reasons.collect()) == as_bag([("I9", "orphan_order"), ("I10", "unknown_product"),
                                                ("I11", "bad_quantity")])
    assert spark.read.parquet(f"{version}/customers.parquet").count() == 2
    assert as_bag(revenue.monthly_region_category_sales(spark, version).collect()) == as_bag(REPORT)


def test_refresh_replaces_the_current_set(spark, scratch):
    csv, dest = export(spark, f"{scratch}/csv", ROWS), f"{scratch}/mart"
    mart.refresh_sales_mart(spark, csv, dest)
    export(spark, csv, ROWS | {"order_items": ROWS["order_items"][3:4]})
    assert as_bag(mart.refresh_sales_mart(spark, csv, dest).collect()) == as_bag(REPORT[1:2])
    assert spark.read.parquet(f"{current_version(spark, dest)}/order_items.parquet").count() == 1


def test_refresh_publishes_nothing_when_a_key_repeats(spark, scratch):
    # The line with the repeated key breaks a rule, and still stops the refresh.
    lines = [*ROWS["order_items"], ("I9", "O9", "P2", 2, D("2.00"), D("0.0000"))]
    csv = export(spark, f"{scratch}/csv", ROWS | {"order_items": lines})
    with pytest.raises(shop_files.DuplicateKeyError, match="I9"):
        mart.refresh_sales_mart(spark, csv, f"{scratch}/mart")
    assert current_version(spark, f"{scratch}/mart") is None


def test_refresh_of_empty_tables(spark, scratch):
    csv = f"{scratch}/csv"
    for name in TABLE_NAMES:
        spark.createDataFrame([], SCHEMAS[name]).write.options(**shop_files.CSV_OPTIONS).csv(f"{csv}/{name}")
    assert mart.refresh_sales_mart(spark, csv, f"{scratch}/mart").collect() == []


def test_stop_between_two_tables_keeps_the_earlier_set(spark, scratch):
    def write(version: str, tables: int, rows: int) -> None:
        for i in range(3):
            if i == tables:
                raise RuntimeError("stopped")
            spark.range(rows).write.parquet(f"{version}/t{i}.parquet")

    assert current_version(spark, scratch) is None
    first = publish(spark, scratch, lambda version: write(version, 3, 5))
    with pytest.raises(RuntimeError):
        publish(spark, scratch, lambda version: write(version, 2, 9))
    assert current_version(spark, scratch) == first
    assert [spark.read.parquet(f"{first}/t{i}.parquet").count() for i in range(3)] == [5, 5, 5]
    assert publish(spark, scratch, lambda version: write(version, 3, 9)) == current_version(spark, scratch) != first
