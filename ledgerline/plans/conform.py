"""Conforming jobs: canonical spellings for coded values and a quarantine for
order lines that break a rule. Both write their tables and report what they did."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.model import CODED_COLUMNS, KEYS, ShopTables
from ledgerline.session import work_folder


def canonical(column: str, domain: tuple[str, ...]) -> Column:
    """The canonical spelling of a coded value.

    A value equal to a domain name stays; otherwise, with leading and trailing
    white space removed, a case-insensitive match maps to that name; anything
    else maps to null. Null stays null, and mapping twice changes nothing.
    """
    col = F.col(column)
    folded = F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))
    expr = F.when(col.isin(*domain), col)
    for name in domain:
        expr = expr.when(folded == F.lit(name.lower()), F.lit(name))
    return expr


def value_mappings(t: ShopTables) -> DataFrame:
    """Non-canonical stored values of every coded column, their canonical
    spelling (null when unknown) and the number of distinct rows holding them."""
    frames = []
    tables = t.by_name()
    for table, column, domain in CODED_COLUMNS:
        key = KEYS[table]
        odd = tables[table].where(F.col(column).isNotNull() & ~F.col(column).isin(*domain))
        odd = odd.select(key, F.col(column).alias("raw_value")).distinct()
        counts = odd.groupBy("raw_value").agg(F.count(F.lit(1)).alias("n_rows"))
        frames.append(counts.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "raw_value",
            canonical("raw_value", domain).alias("canonical_value"), "n_rows"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def conformed(t: ShopTables) -> dict[str, DataFrame]:
    """customers, shop_orders and products with their coded columns mapped."""
    tables = t.by_name()
    out: dict[str, DataFrame] = {}
    for table, column, domain in CODED_COLUMNS:
        df = out.get(table, tables[table])
        out[table] = df.withColumn(column, canonical(column, domain))
    return out


def normalize_dimension_values(spark: SparkSession, folder: str,
                               dest: str | None = None) -> DataFrame:
    """Write conformed copies of customers, shop_orders and products to
    ``<dest>/<table>`` and report each non-canonical value's mapping."""
    dest = dest or work_folder(spark, "conformed", folder)
    t = ShopTables.read(spark, folder)
    for name, df in conformed(t).items():
        df.write.mode("overwrite").parquet(f"{dest}/{name}")
    return value_mappings(t)


def line_reason(t: ShopTables) -> DataFrame:
    """Distinct order lines with the first rule they break, or null."""
    order_keys = t.orders.select("order_id").distinct().withColumn("_order_known", F.lit(True))
    lines = t.items.join(order_keys, "order_id", "left")
    lines = lines.distinct()
    product_keys = t.products.select("product_id", F.lit(True).alias("_product_known"))
    lines = lines.join(product_keys, "product_id", "left")
    reason = (F.when(F.col("_order_known").isNull(), "orphan_order")
              .when(F.col("_product_known").isNull(), "unknown_product")
              .when(F.col("quantity").isNull() | (F.col("quantity") < 1), "bad_quantity")
              .when(F.col("discount").isNull() | (F.col("discount") < 0)
                    | (F.col("discount") >= 1), "bad_discount")
              .when(F.col("unit_price").isNull() | (F.col("unit_price") < 0), "bad_price"))
    columns = t.items.columns
    return lines.select(*columns, reason.alias("reason"))


def quarantine_invalid_lines(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Split distinct order lines into ``<dest>/clean_lines`` (written unchanged)
    and ``<dest>/quarantined_lines`` (with the first failed rule as reason).

    Rules in order: orphan_order, unknown_product, bad_quantity, bad_discount,
    bad_price. Returns order_item_id, order_id, product_id and reason of the
    quarantined lines; clean and quarantined lines together are the distinct
    input lines, with no overlap.
    """
    dest = dest or work_folder(spark, "line_quarantine", folder)
    t = ShopTables.read(spark, folder)
    tagged = line_reason(t).checkpoint(eager=True)
    tagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
        f"{dest}/clean_lines")
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
        f"{dest}/quarantined_lines")
    quarantined = spark.read.parquet(f"{dest}/quarantined_lines")
    return quarantined.select("order_item_id", "order_id", "product_id", "reason")

