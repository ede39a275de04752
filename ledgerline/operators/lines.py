"""Building blocks that join orders to their lines without wasted shuffles.

Every report counts exact repeated rows once. The tables promise that rows
sharing a key are whole copies, so dropping repeats by key is the same as
dropping exact repeats, and it only has to hash the key.

Joins are arranged so the line table, the largest, is shuffled once: orders
and lines meet on ``order_id`` and repeated joined rows are then dropped.
That aggregate groups on columns that include ``order_id``, so the join's
hash partitioning on ``order_id`` already satisfies it and it adds no
exchange; every later roll-up to order grain is free as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import completed
from ledgerline.model import ShopTables
from ledgerline.session import checkpoint_root


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key value of a projection that includes ``key``.

    Rows with equal keys are whole copies, so dropping repeated projected rows
    leaves one row per key. ``distinct()`` groups on all projected columns,
    which keeps Spark in hash aggregation; ``dropDuplicates([key])`` would
    carry the other columns through ``first()``, which falls back to a
    sort-based aggregate for strings.
    """
    if key not in df.columns:
        raise ValueError(f"{key} must be one of the projected columns {df.columns}")
    return df.distinct()


def completed_orders(t: ShopTables, *columns: str, dated: bool = False,
                     with_customer: bool = False) -> DataFrame:
    """Completed orders (status exactly Delivered or Shipped), projected to ``columns``.

    ``dated`` keeps only orders with an order_date; ``with_customer`` only those
    with a customer_id. Repeats are left in: the caller's join and dedup drop them.
    """
    orders = t.orders.where(completed())
    if dated:
        orders = orders.where(F.col("order_date").isNotNull())
    if with_customer:
        orders = orders.where(F.col("customer_id").isNotNull())
    cols = ["order_id"] + [c for c in columns if c != "order_id"]
    return orders.select(*cols)


def join_lines(orders: DataFrame, t: ShopTables, *item_columns: str,
               how: str = "inner") -> DataFrame:
    """``orders`` joined to their order lines, one row per distinct line.

    With ``how="left"`` orders without lines keep one row whose line columns
    are null.

    Orders and lines are both fact tables that grow with the data, so the
    join is kept a shuffle join on order_id (the ``merge`` hint) even when a
    small sample of orders would fit a broadcast: the dedup and every
    order-grain roll-up after it reuse that partitioning, and the join work
    is spread over the shuffle partitions instead of the tasks that scan the
    line files.
    """
    wanted = ["order_id", "order_item_id"] + [
        c for c in item_columns if c not in ("order_id", "order_item_id")]
    items = t.items.select(*wanted)
    return orders.hint("merge").join(items, "order_id", how).distinct()


def completed_lines(t: ShopTables, order_columns: Sequence[str], item_columns: Sequence[str],
                    dated: bool = False, with_customer: bool = False) -> DataFrame:
    """Completed orders joined to their distinct lines, one row per line.

    See `completed_orders` for ``dated`` and ``with_customer``. Tables
    from `with_lines_joined` give the rows joined there.
    """
    if t.kept_lines is None:
        return join_lines(completed_orders(t, *order_columns, dated=dated, with_customer=with_customer),
                          t, *item_columns)
    lines = t.kept_lines
    if dated:
        lines = lines.where(F.col("order_date").isNotNull())
    if with_customer:
        lines = lines.where(F.col("customer_id").isNotNull())
    return lines.select("order_id", *order_columns, *item_columns)


def with_lines_joined(t: ShopTables) -> ShopTables:
    """The tables, for several reports: completed orders and lines are joined once
    and kept as a checkpoint."""
    checkpoint_root(t.spark)
    kept = ShopTables.of(t.customers, t.products, t.orders, t.items)
    lines = join_lines(completed_orders(t, "customer_id", "order_date"), t,
                       "product_id", "quantity", "unit_price", "discount")
    kept.kept_lines = lines.drop("order_item_id").checkpoint(eager=True)
    return kept


def customers_once(t: ShopTables, *columns: str) -> DataFrame:
    """Customers with exact repeats dropped, projected to ``columns``.

    Hash-partitioning on customer_id first lets one exchange serve both the
    dedup and the join on customer_id that always follows.
    """
    cols = ["customer_id"] + [c for c in columns if c != "customer_id"]
    return distinct_by_key(t.customers.select(*cols).repartition("customer_id"), "customer_id")


def products_columns(t: ShopTables, *columns: str) -> DataFrame:
    """Products projected to ``columns``; product_id is unique, so no dedup is needed."""
    cols = ["product_id"] + [c for c in columns if c != "product_id"]
    return t.products.select(*cols)
