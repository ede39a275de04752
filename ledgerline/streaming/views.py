"""Reports kept current while orders, lines and dimensions arrive as streams.

Several source tables are read as one stream (each row tagged with its
table) so micro-batches apply in a single, serial order. Each batch:

1. keeps the rows that are new to each stored base table (repeats of a
   stored key are dropped, however late they come);
2. joins only the new rows of one table against the stored rows of the
   others (the delta rule of a join: new x all + old x new), so a batch costs
   work in proportion to its size plus the matching history, and a line that
   arrives before its order is matched when the order comes;
3. turns the joined rows into additive deltas: sums, plus counts of
   (group, key) pairs not seen before for distinct counts;
4. writes the merged result as a new version ``result/v=<batch id>`` and
   then appends the new keys and base rows.

A replayed batch finds its result version already written and only
completes the appends, which drop anything already stored; so a stop at any
point and a restart from the checkpoint neither lose nor double count rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions import completed, line_revenue, money, round_ratio, year_month
from ledgerline.model import KEYS, SCHEMAS
from ledgerline.session import work_folder
from ledgerline.streaming.ingest import source_stream

TAG = "_table"


def tagged_union(spark: SparkSession, folder: str, tables: list[str],
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """One stream holding the rows of ``tables``, columns prefixed by table name."""
    streams = []
    for table in tables:
        s = source_stream(spark, folder, table, max_files_per_trigger)
        streams.append(s.select(F.lit(table).alias(TAG),
                                *[F.col(c).alias(f"{table}__{c}") for c in s.columns]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, in any store that Spark reads."""
    try:
        spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)


def not_stored(rows: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` whose keys are absent from ``stored``."""
    return rows.join(stored.select(*keys), keys, "left_anti")


class BatchChanges:
    """The rows of one micro-batch that are new to each stored base table,
    next to the stored rows as they were before the batch."""

    def __init__(self, batch: DataFrame, store: str, tables: list[str]):
        self.spark = batch.sparkSession
        self.store = store
        self.new: dict[str, DataFrame] = {}
        self.old: dict[str, DataFrame] = {}
        self.sizes: dict[str, int] = {}
        for table in tables:
            key = KEYS[table]
            cols = SCHEMAS[table].fieldNames()
            rows = batch.where(F.col(TAG) == table).select(
                *[F.col(f"{table}__{c}").alias(c) for c in cols])
            old = _read_or_empty(self.spark, f"{store}/base/{table}", SCHEMAS[table])
            fresh = not_stored(rows.distinct(), old, [key])
            self.new[table] = fresh.checkpoint(eager=True)
            self.old[table] = old
            self.sizes[table] = self.new[table].count()

    def all(self, table: str) -> DataFrame:
        return self.old[table].unionByName(self.new[table])

    def has_new(self, table: str) -> bool:
        return self.sizes[table] > 0

    def commit(self) -> None:
        """Append the new rows. They were computed against the stored table at
        the start of the batch, and a replayed batch recomputes them the same
        way, so nothing is appended twice."""
        for table, rows in self.new.items():
            if self.sizes[table]:
                rows.write.mode("append").parquet(f"{self.store}/base/{table}")


def _write_version(merged: DataFrame, store: str, batch_id: int) -> None:
    """Write a result version, then an empty file that says it is complete.

    Spark's own ``_SUCCESS`` files can be switched off, so they are not relied on.
    """
    merged.write.mode("overwrite").parquet(f"{store}/result/v={batch_id}")
    spark = merged.sparkSession
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{store}/complete/{batch_id}")
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark, True).close()


def _version(spark: SparkSession, store: str, batch_id: int) -> DataFrame | None:
    """A result version, if its write was completed."""
    complete = _exists(spark, f"{store}/complete/{batch_id}")
    return spark.read.parquet(f"{store}/result/v={batch_id}") if complete else None


def result_before(spark: SparkSession, store: str,
                  batch_id: int) -> tuple[DataFrame | None, int]:
    """The result as it stands when ``batch_id`` starts, and the batch id that wrote it.

    Micro-batch ids are consecutive, so the version is normally that of the
    batch itself (a replay) or of the one before; both are opened directly,
    and only when neither is complete are all versions listed.
    """
    for candidate in (batch_id, batch_id - 1):
        found = _version(spark, store, candidate)
        if found is not None:
            return found, candidate
    return latest_result(spark, store)


def latest_result(spark: SparkSession, store: str) -> tuple[DataFrame | None, int]:
    """The newest complete result version and its batch id (-1 when there is none)."""
    if not _exists(spark, f"{store}/result"):
        return None, -1
    files = spark.read.schema("v long").parquet(f"{store}/result")
    for row in files.select("v").distinct().orderBy(F.desc("v")).toLocalIterator():
        found = _version(spark, store, row["v"])
        if found is not None:
            return found, row["v"]
    return None, -1


def apply_deltas(changes: BatchChanges, batch_id: int, group: list[str], sums: DataFrame,
                 key_sets: dict[str, DataFrame]) -> None:
    """Merge one batch's additive deltas into the result and record its keys.

    ``sums`` holds group columns and summable measures; each frame in
    ``key_sets`` holds group columns plus the key whose distinct count is the
    measure of that name.
    """
    spark, store = changes.spark, changes.store
    fresh_sets = {}
    for name, keys in key_sets.items():
        seen = _read_or_empty(spark, f"{store}/seen/{name}", keys.schema)
        fresh_sets[name] = not_stored(keys.distinct(), seen, keys.columns).checkpoint(eager=True)
    old, last = result_before(spark, store, batch_id)
    if last < batch_id:
        parts = [sums] + [fresh.groupBy(*group).agg(F.count(F.lit(1)).alias(name))
                          for name, fresh in fresh_sets.items()]
        if old is not None:
            parts.append(old)
        measures: list[str] = []
        for part in parts:
            measures += [c for c in part.columns if c not in group and c not in measures]
        delta = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        merged = delta.groupBy(*group).agg(*[F.sum(c).alias(c) for c in measures])
        _write_version(merged, store, batch_id)
    for name, fresh in fresh_sets.items():
        fresh.write.mode("append").parquet(f"{store}/seen/{name}")
    changes.commit()


def start_view(spark: SparkSession, folder: str, job: str, tables: list[str],
               on_batch: Callable[[BatchChanges, int], None],
               every: str | None = None,
               max_files_per_trigger: int | None = None) -> tuple[StreamingQuery, str]:
    """Start a maintained view; returns the running query and its store folder.

    With ``every`` (for example ``"1 minute"``) it keeps running on that
    processing-time trigger; without it it processes the files available now
    and stops.
    """
    store = work_folder(spark, job, folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        on_batch(BatchChanges(batch, store, tables), batch_id)

    stream = tagged_union(spark, folder, tables, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(handle)
              .option("checkpointLocation", f"{store}/checkpoint"))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start(), store


def run_view(spark: SparkSession, folder: str, job: str, tables: list[str],
             on_batch: Callable[[BatchChanges, int], None],
             max_files_per_trigger: int | None = None) -> str:
    """Run a maintained view over the files available now; returns its store folder."""
    query, store = start_view(spark, folder, job, tables, on_batch,
                              max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return store


#: Tables in join order; neighbours share the key between them.
CHAIN = ["customers", "shop_orders", "order_items", "products"]
LINKS = {("customers", "shop_orders"): "customer_id", ("shop_orders", "order_items"): "order_id",
         ("order_items", "products"): "product_id"}


def delta_join(ch: BatchChanges, shape: dict[str, Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Joined rows that exist for the first time after this batch.

    ``shape`` maps each joined table (a contiguous stretch of ``CHAIN``) to
    its projection. By the delta rule the new joined rows are the union, over
    the tables T_i with new rows, of T_1_old .. T_(i-1)_old x new T_i x
    T_(i+1)_all .. T_k_all. Each term starts from the new rows and walks the
    chain outwards; Spark's own size check decides which joins broadcast.
    """
    tables = [t for t in CHAIN if t in shape]
    terms = []
    for i, table in enumerate(tables):
        if not ch.has_new(table):
            continue
        acc = shape[table](ch.new[table])
        order = list(reversed(range(i))) + list(range(i + 1, len(tables)))
        for j in order:
            other = tables[j]
            history = shape[other](ch.old[other] if j < i else ch.all(other))
            link = LINKS[(other, tables[j + 1])] if j < i else LINKS[(tables[j - 1], other)]
            acc = acc.join(history, link)
        terms.append(acc)
    if not terms:
        acc = shape[tables[0]](ch.old[tables[0]])
        for j in range(1, len(tables)):
            acc = acc.join(shape[tables[j]](ch.old[tables[j]]), LINKS[(tables[j - 1], tables[j])])
        return acc.limit(0)
    columns = terms[0].columns
    return reduce(lambda a, b: a.unionByName(b), [term.select(*columns) for term in terms])


def _line_shape(orders: Callable[[DataFrame], DataFrame], item_cols: list[str]):
    def lines(df: DataFrame) -> DataFrame:
        return df.select("order_id", "order_item_id", *item_cols)
    return {"shop_orders": orders, "order_items": lines}


def _monthly_batch(ch: BatchChanges, batch_id: int) -> None:
    def orders(df: DataFrame) -> DataFrame:
        return df.where(completed() & F.col("order_date").isNotNull()).select(
            "order_id", year_month("order_date").alias("year_month"))
    pairs = delta_join(ch, _line_shape(orders, ["quantity", "unit_price", "discount"]))
    pairs = pairs.withColumn("rev", line_revenue())
    sums = pairs.groupBy("year_month").agg(F.sum("rev").alias("rev"))
    apply_deltas(ch, batch_id, ["year_month"], sums,
                 {"orders": pairs.select("year_month", "order_id")})


def stream_monthly_revenue(spark: SparkSession, folder: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Completed-order revenue and distinct orders per month, kept current as
    orders and lines arrive in any order, late or repeated."""
    store = run_view(spark, folder, "stream_monthly_revenue", ["shop_orders", "order_items"],
                     _monthly_batch, max_files_per_trigger)
    result, _ = latest_result(spark, store)
    if result is None:
        return spark.createDataFrame([], "year_month string, monthly_revenue double, orders bigint")
    return result.select("year_month", money("rev").alias("monthly_revenue"),
                         F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"))


def _category_batch(folder: str):
    def on_batch(ch: BatchChanges, batch_id: int) -> None:
        def orders(df: DataFrame) -> DataFrame:
            return df.where(completed()).select("order_id")
        products = ch.spark.read.parquet(f"{folder.rstrip('/')}/products.parquet").select(
            "product_id", "category")
        pairs = delta_join(ch, _line_shape(orders, ["product_id", "quantity", "unit_price",
                                                    "discount"]))
        pairs = pairs.join(products, "product_id").withColumn("rev", line_revenue())
        sums = pairs.groupBy("category").agg(F.sum("rev").alias("rev"),
                                             F.sum("quantity").alias("units_sold"))
        apply_deltas(ch, batch_id, ["category"], sums,
                     {"total_orders": pairs.select("category", "order_id")})
    return on_batch


def stream_category_revenue(spark: SparkSession, folder: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct orders, units and revenue per product category, kept current as
    orders and lines arrive; products are the catalogue in ``folder``."""
    store = run_view(spark, folder, "stream_category_revenue", ["shop_orders", "order_items"],
                     _category_batch(folder), max_files_per_trigger)
    result, _ = latest_result(spark, store)
    if result is None:
        return spark.createDataFrame(
            [], "category string, total_orders bigint, units_sold bigint, total_revenue double")
    orders = F.coalesce(F.col("total_orders"), F.lit(0)).cast("long")
    return result.select("category", orders.alias("total_orders"),
                         F.col("units_sold").cast("long").alias("units_sold"),
                         money("rev").alias("total_revenue"))


def _kpi_batch(ch: BatchChanges, batch_id: int) -> None:
    def orders(df):
        return df.where(completed()).select("order_id", "customer_id")

    def lines(df):
        return df.select("order_id", "order_item_id", "product_id",
                         F.round(line_revenue(), 2).alias("line_rev"))

    def products(df):
        return df.select("product_id")

    def customers(df):
        return df.select("customer_id").distinct()

    tuples = delta_join(ch, {"customers": customers, "shop_orders": orders,
                             "order_items": lines, "products": products})
    tuples = tuples.withColumn("g", F.lit(0))
    sums = tuples.groupBy("g").agg(F.sum("line_rev").alias("rev"))
    apply_deltas(ch, batch_id, ["g"], sums,
                 {"orders": tuples.select("g", "order_id"),
                  "customers": tuples.select("g", "customer_id")})


def stream_kpi_totals(spark: SparkSession, folder: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Running headline figures over all completed orders while the four tables
    arrive as streams in any order: revenue (per-line rounding), orders,
    average order value and active customers; all 0 before anything matches."""
    store = run_view(spark, folder, "stream_kpi_totals",
                     ["order_items", "shop_orders", "products", "customers"], _kpi_batch,
                     max_files_per_trigger)
    result, _ = latest_result(spark, store)
    zero = spark.range(1).select(F.lit(0).alias("g"))
    if result is not None:
        zero = zero.join(result, "g", "left")
    else:
        zero = zero.select("g", F.lit(None).cast("decimal(38,2)").alias("rev"),
                           F.lit(None).cast("long").alias("orders"),
                           F.lit(None).cast("long").alias("customers"))
    orders = F.coalesce(F.col("orders"), F.lit(0)).cast("long")
    return zero.select(
        F.coalesce(money("rev"), F.lit(0.0)).alias("total_revenue"),
        orders.alias("total_orders"),
        F.coalesce(round_ratio(F.col("rev"), orders, 2, factor=1),
                   F.lit(0.0)).alias("avg_order_value"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("active_customers"))


def stream_customer_order_counts(spark: SparkSession, folder: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct completed orders per customer id, kept current as order rows
    arrive, late or repeated.

    The count lives in the streaming state store, keyed by customer; each
    micro-batch appends only the customers whose count changed, tagged with
    the batch id, and the current count is the latest entry per customer.
    """
    store = work_folder(spark, "stream_customer_order_counts", folder)
    orders = source_stream(spark, folder, "shop_orders", max_files_per_trigger)
    counts = (orders.where(completed() & F.col("customer_id").isNotNull())
              .dropDuplicates(["order_id"])
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count")))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{store}/updates/batch={batch_id}")

    query = (counts.writeStream.outputMode("update").foreachBatch(append)
             .option("checkpointLocation", f"{store}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    updates = _read_or_empty(spark, f"{store}/updates",
                             T.StructType([T.StructField("customer_id", T.StringType()),
                                           T.StructField("order_count", T.LongType()),
                                           T.StructField("batch_id", T.IntegerType())]))
    latest = updates.groupBy("customer_id").agg(
        F.max_by("order_count", "batch_id").alias("order_count"))
    return latest.select("customer_id", F.col("order_count").cast("long").alias("order_count"))
