"""The nightly sales mart: clean tables from CSV exports, and the report read from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.model import TABLE_NAMES, ShopTables
from ledgerline.plans.conform import conformed, line_reason
from ledgerline.plans.revenue import monthly_region_category_sales
from ledgerline.session import stored, work_folder
from ledgerline.sources.published import publish
from ledgerline.sources.shop_files import check_keys, distinct_rows, read_csv_table, table_path, write_laid_out


def refresh_sales_mart(spark: SparkSession, csv_folder: str, dest: str | None = None,
                       line_breaks: bool = True) -> DataFrame:
    """Load ``<csv_folder>/<table>``, set bad lines aside and report monthly sales.

    Coded values get their canonical spelling (null when unknown) and exact
    repeats count once. Lines that break a rule go to ``quarantined_lines`` with
    the reason. The four clean tables and the quarantine are published together:
    ``sources.published.current_version(spark, dest)`` is a folder that every
    report opens. ``DuplicateKeyError`` is raised before anything is published
    when rows with one key still differ. Returns
    ``revenue.monthly_region_category_sales`` of the published tables.
    ``line_breaks`` is that of ``read_csv_table``.
    """
    dest = dest or work_folder(spark, "sales_mart", csv_folder)
    raw = ShopTables.of(*[read_csv_table(spark, csv_folder, name, line_breaks) for name in TABLE_NAMES])
    # CSV is parsed once; the checks and the layout then read columns.
    tables = {name: stored(distinct_rows(df, name), name) for name, df in (raw.by_name() | conformed(raw)).items()}
    check_keys(tables)
    lines = stored(line_reason(ShopTables.of(*[tables[name] for name in TABLE_NAMES])), "tagged_lines")
    tables["order_items"] = lines.where(F.col("reason").isNull()).drop("reason")

    def write(version: str) -> None:
        write_laid_out(tables, version)
        lines.where(F.col("reason").isNotNull()).write.parquet(table_path(version, "quarantined_lines"))

    return monthly_region_category_sales(spark, publish(spark, dest, write))
