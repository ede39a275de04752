"""Reading and writing the four shop tables as files.

Parquet is the analytics format; CSV is for exchange with other tools. Every
writer replaces its target folder wholly (``mode("overwrite")``), so a rerun
after a stop or failure leaves the same files as an uninterrupted run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.model import KEYS, SCHEMAS, TABLE_NAMES, read_declared, require_columns
from ledgerline.session import stored, work_folder

#: CSV dialect: header line, comma separators, double quotes around fields that
#: need them with doubled quotes inside, ISO dates, ISO-8601 UTC timestamps,
#: empty unquoted fields for null, white space kept as stored.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


#: Order in which each analytics table is laid out when loaded. Rows with nearby
#: keys land in the same files, so Parquet min/max statistics let filters on
#: these columns (order dates for the dashboard, ids for lookups) skip files and
#: row groups.
LAYOUT = {
    "customers": ("customer_id",),
    "products": ("product_id",),
    "shop_orders": ("order_date", "order_id"),
    "order_items": ("order_id", "order_item_id"),
}


def conform_table(df: DataFrame, name: str) -> DataFrame:
    """Columns of ``df`` matched to the declared schema of ``name`` by name and
    cast to the declared types; a missing column fails, extra columns are dropped.
    Under ANSI mode a value that does not fit its type fails the job."""
    require_columns(df.columns, name)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def distinct_laid_out(df: DataFrame, name: str) -> DataFrame:
    """Exact repeats dropped, rows range-partitioned and sorted on the table's
    layout columns. The range exchange also satisfies the dedup, so this is a
    single shuffle."""
    keys = LAYOUT[name]
    return df.repartitionByRange(*keys).distinct().sortWithinPartitions(*keys)


def distinct_rows(df: DataFrame, name: str) -> DataFrame:
    """Exact repeats dropped. Rows are shuffled by key first, so no task gathers
    the distinct rows of a whole input file."""
    return df.repartition(KEYS[name]).distinct()


def table_path(folder: str, name: str, suffix: str = ".parquet") -> str:
    return f"{folder.rstrip('/')}/{name}{suffix}"


def _counts(frames: dict[str, DataFrame], label: str = "n_rows") -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias(label)).select(F.lit(name).alias("table_name"), label)
             for name, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def export_csv_tables(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Write each shop table as a headered CSV folder ``<dest>/<table>``.

    Rows are written as stored, repeats included; earlier output is replaced.
    Returns table_name and n_rows written. Reading a folder back with
    ``read_csv_tables`` yields the same multiset of rows.
    """
    dest = dest or work_folder(spark, "csv_export", folder)
    for name in TABLE_NAMES:
        read_declared(spark, folder, name).write.mode("overwrite").options(**CSV_OPTIONS).csv(
            f"{dest}/{name}")
    return _counts({name: spark.read.parquet(table_path(folder, name)) for name in TABLE_NAMES})


#: Stand-in the reader gives a quoted empty field (""), so that it stays an
#: empty string instead of becoming null like an unquoted empty field.
_EMPTY_MARK = "\u0001"


def read_csv_table(spark: SparkSession, csv_folder: str, name: str,
                   line_breaks: bool = True) -> DataFrame:
    """Read one CSV folder with the declared types, columns matched by header name.

    All files of the folder share one header, in any order; further columns are
    dropped. A missing column fails at once, a malformed record or a value
    that does not fit its type when it is read. An unquoted empty field is null
    and a quoted one ("") an empty string. Quoted fields may hold line breaks,
    for which Spark reads each file in one task; pass ``line_breaks=False`` for
    large files without them, which are then split.
    """
    schema = SCHEMAS[name]
    path = f"{csv_folder.rstrip('/')}/{name}"
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", line_breaks)
    header = reader.csv(path).columns
    require_columns(header, name)
    types = {f.name: f.dataType for f in schema.fields}
    stored = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in header])
    df = (reader.schema(stored).option("emptyValue", _EMPTY_MARK)
          .option("mode", "FAILFAST").option("enforceSchema", "false").csv(path))
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType.typeName() == "string" else F.col(f.name) for f in schema.fields])


def read_csv_tables(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Read the four CSV exports in ``csv_folder``; returns table_name and n_rows read.

    A plain count would parse no field. Counting by a hash of all columns
    makes every value pass the reader's type checks.
    """
    parsed = {}
    for name in TABLE_NAMES:
        df = read_csv_table(spark, csv_folder, name)
        parsed[name] = df.groupBy(F.pmod(F.xxhash64(*df.columns), F.lit(64)).alias("part")).count()
    return reduce(lambda a, b: a.unionByName(b), [
        df.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows") for name, df in parsed.items()])


def deduplicate_raw_rows(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Write each table with exact repeated rows removed to ``<dest>/<table>``.

    Rows are repeats only when equal in every column (nulls equal); rows that
    differ in case or spaces are kept. Returns rows_in, rows_out and
    rows_removed per table; run on its own output it removes nothing.
    """
    dest = dest or work_folder(spark, "deduplicated", folder)
    for name in TABLE_NAMES:
        distinct_laid_out(read_declared(spark, folder, name), name).write.mode(
            "overwrite").parquet(f"{dest}/{name}")
    rows_in = _counts({n: spark.read.parquet(table_path(folder, n)) for n in TABLE_NAMES},
                      "rows_in")
    rows_out = _counts({n: spark.read.parquet(f"{dest}/{n}") for n in TABLE_NAMES}, "rows_out")
    joined = rows_in.join(rows_out, "table_name")
    return joined.select("table_name", "rows_in", "rows_out",
                         (F.col("rows_in") - F.col("rows_out")).alias("rows_removed"))


class DuplicateKeyError(ValueError):
    """A table still repeats a key after exact repeats were dropped."""


def check_keys(tables: dict[str, DataFrame]) -> None:
    """Raise ``DuplicateKeyError`` when rows of a table, exact repeats dropped, share a key."""
    for name, df in tables.items():
        key = KEYS[name]
        repeated = df.groupBy(key).count().where(F.col("count") > 1).limit(5).collect()
        if repeated:
            shown = ", ".join(repr(r[key]) for r in repeated)
            raise DuplicateKeyError(f"{name}.{key} repeats after dropping exact repeats: {shown}")


def write_laid_out(tables: dict[str, DataFrame], dest: str) -> None:
    """Replace ``<dest>/<table>.parquet`` by each table, whose rows are distinct, laid out for pruning."""
    for name, df in tables.items():
        keys = LAYOUT[name]
        df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("overwrite").parquet(table_path(dest, name))


def write_analytics_tables(spark: SparkSession, tables: dict[str, DataFrame], dest: str) -> DataFrame:
    """Replace ``<dest>/<table>.parquet`` for each of the four tables, exact repeats kept once.

    Columns are matched by name and cast to their declared types. Keys are checked
    before anything is written: if one still repeats, ``DuplicateKeyError`` is
    raised and ``dest`` stays as it was. Reports open ``dest`` like any folder
    of shop tables. Returns table_name and n_rows written.
    """
    # The source is read once; the checks and the layout then start from its distinct rows.
    tables = {name: stored(distinct_rows(conform_table(tables[name], name), name), name) for name in TABLE_NAMES}
    check_keys(tables)
    write_laid_out(tables, dest)
    return _counts({name: spark.read.parquet(table_path(dest, name)) for name in TABLE_NAMES})


def load_shop_tables(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Full, repeatable refresh of the analytics tables in ``dest`` from Parquet.

    Nulls, orphans, odd spellings and out-of-range values load as they are; see
    ``write_analytics_tables`` for checks and result. A rerun after a stop repeats
    every step from the raw tables and leaves identical tables.
    """
    dest = dest or work_folder(spark, "analytics_tables", folder)
    return write_analytics_tables(
        spark, {name: read_declared(spark, folder, name) for name in TABLE_NAMES}, dest)


def load_csv_tables(spark: SparkSession, csv_folder: str, dest: str | None = None) -> DataFrame:
    """The same refresh from the CSV folders ``<csv_folder>/<table>``, as exported
    by ``export_csv_tables`` or generated by ``plans.synthetic``."""
    dest = dest or work_folder(spark, "analytics_tables_csv", csv_folder)
    return write_analytics_tables(
        spark, {name: read_csv_table(spark, csv_folder, name) for name in TABLE_NAMES}, dest)
