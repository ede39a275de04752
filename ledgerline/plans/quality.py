"""Data-quality checks over the raw shop tables.

Each check is a report, not an assertion: an empty result means the rule
holds. Checks that look for rare faults filter to the offending rows first
and only then drop repeats or group, so their shuffles carry the faults
rather than the whole table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.model import CODED_COLUMNS, KEYS, SCHEMAS, ShopTables, shop_query


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


@shop_query
def table_row_counts(t: ShopTables) -> DataFrame:
    """Stored rows per table, repeats and rows with nulls included."""
    return _union([df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows") for name, df in t.by_name().items()])


@shop_query
def duplicate_keys(t: ShopTables) -> DataFrame:
    """Key values held by two or more stored rows, per table (null keys ignored)."""
    frames = []
    for name, df in t.by_name().items():
        key = KEYS[name]
        counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.count(F.lit(1)).alias("n_rows"))
        frames.append(counts.where(F.col("n_rows") > 1).select(
            F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key"), "n_rows"))
    return _union(frames)


@shop_query
def null_violations(t: ShopTables) -> DataFrame:
    """Null count of every column that holds a null, per table: one scan per
    table computes all of its column counts, which are then unpivoted."""
    frames = []
    for name, df in t.by_name().items():
        columns = SCHEMAS[name].fieldNames()
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        long = counts.unpivot([], columns, "column_name", "n_nulls")
        frames.append(long.where(F.col("n_nulls") > 0).select(
            F.lit(name).alias("table_name"), "column_name", "n_nulls"))
    return _union(frames)


@shop_query
def orphan_rows(t: ShopTables) -> DataFrame:
    """Child rows whose non-null foreign key matches no parent row, per relation."""
    relations = [
        ("shop_orders.customer_id", t.orders, "order_id", "customer_id",
         t.customers, "customer_id"),
        ("order_items.order_id", t.items, "order_item_id", "order_id", t.orders, "order_id"),
        ("order_items.product_id", t.items, "order_item_id", "product_id",
         t.products, "product_id"),
    ]
    frames = []
    for relation, child, child_key, fk, parent, pk in relations:
        refs = child.where(F.col(fk).isNotNull()).select(child_key, fk)
        parents = parent.select(F.col(pk).alias(fk))
        missing = refs.join(parents, fk, "left_anti").distinct()
        frames.append(missing.select(F.lit(relation).alias("relation"),
                                     F.col(child_key).alias("key"),
                                     F.col(fk).alias("missing_key")))
    return _union(frames)


def _violation_rules(name: str) -> list[tuple[str, Column]]:
    """(column, bad-value expression) pairs; the expression is null unless the
    stored value breaks the column's documented domain."""
    rules = []
    for table, column, domain in CODED_COLUMNS:
        if table == name:
            rules.append((column, F.when(~F.col(column).isin(*domain), F.col(column))))
    non_negative = {"products": ("price", "cost"), "shop_orders": ("shipping_cost",),
                    "order_items": ("unit_price",)}
    for column in non_negative.get(name, ()):
        rules.append((column, F.when(F.col(column) < 0, F.col(column).cast("string"))))
    if name == "order_items":
        rules.append(("quantity", F.when(F.col("quantity") < 1,
                                         F.col("quantity").cast("string"))))
        rules.append(("discount", F.when((F.col("discount") < 0) | (F.col("discount") >= 1),
                                         F.col("discount").cast("string"))))
    return rules


@shop_query
def domain_violations(t: ShopTables) -> DataFrame:
    """Stored values outside the documented domains, with the number of distinct
    rows holding each. Values are compared exactly; numbers are shown in plain
    notation with their declared places."""
    frames = []
    for name, df in t.by_name().items():
        rules = _violation_rules(name)
        if not rules:
            continue
        key = KEYS[name]
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                             expr.alias("bad_value")) for c, expr in rules]))
        faulty = df.where(F.coalesce(*[expr for _, expr in rules]).isNotNull())
        bad = faulty.select(key, pairs.alias("v")).select(key, "v.column_name", "v.bad_value")
        bad = bad.where(F.col("bad_value").isNotNull()).distinct()
        counts = bad.groupBy("column_name", "bad_value").agg(F.count(F.lit(1)).alias("n_rows"))
        frames.append(counts.select(F.lit(name).alias("table_name"), "column_name",
                                    "bad_value", "n_rows"))
    return _union(frames)


@shop_query
def orders_without_lines(t: ShopTables) -> DataFrame:
    """Orders of any status or date that no order line refers to."""
    orders = t.orders.select("order_id", "status", "order_date")
    referenced = t.items.select("order_id")
    return orders.join(referenced, "order_id", "left_anti").distinct()


@shop_query
def orders_before_signup(t: ShopTables) -> DataFrame:
    """Orders dated before their customer's signup date (any status)."""
    orders = t.orders.where(F.col("order_date").isNotNull()).select(
        "order_id", "customer_id", "order_date")
    customers = t.customers.where(F.col("signup_date").isNotNull()).select(
        "customer_id", "signup_date").distinct()
    early = orders.join(customers, "customer_id").where(F.col("order_date") < F.col("signup_date"))
    early = early.distinct()
    return early.select("order_id", "customer_id", "order_date", "signup_date",
                        F.datediff("signup_date", "order_date").cast("long").alias("days_early"))


@shop_query
def unit_price_mismatches(t: ShopTables) -> DataFrame:
    """Order lines whose unit price differs from the catalogue price of their product."""
    lines = t.items.select("order_item_id", "product_id", "unit_price")
    prices = t.products.select("product_id", "price")
    diff = lines.join(prices, "product_id").where(F.col("unit_price") != F.col("price"))
    diff = diff.distinct()
    return diff.select("order_item_id", "product_id",
                       F.col("unit_price").cast("double").alias("unit_price"),
                       F.col("price").cast("double").alias("price"),
                       (F.col("unit_price") - F.col("price")).cast("double").alias("difference"))
