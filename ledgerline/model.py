"""The shop data model: four tables, their declared types, domains and filters."""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("region", T.StringType()),
    T.StructField("segment", T.StringType()),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("price", T.DecimalType(12, 2)),
    T.StructField("cost", T.DecimalType(12, 2)),
])

ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("shipping_cost", T.DecimalType(12, 2)),
    T.StructField("recorded_at", T.TimestampType()),
])

ORDER_ITEMS_SCHEMA = T.StructType([
    T.StructField("order_item_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(12, 2)),
    T.StructField("discount", T.DecimalType(6, 4)),
])

#: Table name -> declared schema, in load order. The first column is the key.
SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "shop_orders": ORDERS_SCHEMA,
    "order_items": ORDER_ITEMS_SCHEMA,
}
TABLE_NAMES = tuple(SCHEMAS)
KEYS = {name: schema.fieldNames()[0] for name, schema in SCHEMAS.items()}

#: Statuses that make an order count as a sale.
COMPLETED_STATUSES = ("Delivered", "Shipped")

#: Documented value domains of the coded columns, canonical spellings.
REGIONS = ("Pacific", "Mountain", "Central", "Northeast", "Southeast")
SEGMENTS = ("Premium", "Standard", "Value")
STATUSES = ("Delivered", "Shipped", "Cancelled", "Returned", "Processing")
CATEGORIES = ("Kitchen", "Outdoor", "Office", "Toys & Games", "Wellness", "Electronics")

#: (table, column, canonical values) for every coded column.
CODED_COLUMNS = (
    ("customers", "region", REGIONS),
    ("customers", "segment", SEGMENTS),
    ("shop_orders", "status", STATUSES),
    ("products", "category", CATEGORIES),
)

#: Reference date for RFM recency.
RFM_AS_OF = dt.date(2026, 1, 1)


def require_columns(stored: Iterable[str], name: str) -> None:
    """Fail when ``stored`` lacks a declared column of table ``name``."""
    missing = set(SCHEMAS[name].fieldNames()) - set(stored)
    if missing:
        raise ValueError(f"{name} lacks columns {sorted(missing)}")


def read_declared(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema; a missing
    column or a stored type that does not fit fails."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    require_columns(spark.read.parquet(path).columns, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class ShopTables:
    """The four shop tables as lazily read DataFrames.

    Tables are opened on first use with their declared schemas, so a report
    touches only the tables it joins. A table that lacks a declared column fails
    instead of reading as nulls.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self._spark = spark
        self._folder = folder.rstrip("/") if folder else None
        self._frames: dict[str, DataFrame] = dict(frames or {})
        #: Completed orders joined to their lines, if kept for several reports.
        self.kept_lines: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "ShopTables":
        """Tables stored as ``<folder>/<table>.parquet`` (a file or a folder of files)."""
        return cls(spark, folder)

    @classmethod
    def of(cls, customers: DataFrame, products: DataFrame, orders: DataFrame,
           items: DataFrame) -> "ShopTables":
        """Tables given as DataFrames, for example rows built in memory."""
        return cls(orders.sparkSession, frames={"customers": customers, "products": products,
                                                "shop_orders": orders, "order_items": items})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._folder is None:
                raise KeyError(f"no {name} table given")
            self._frames[name] = read_declared(self._spark, self._folder, name)
        return self._frames[name]

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def items(self) -> DataFrame:
        return self.table("order_items")

    def by_name(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLE_NAMES}

    @property
    def spark(self) -> SparkSession:
        return self._spark


def shop_query(fn):
    """Let a report over ``ShopTables`` also be called as ``fn(spark, folder, ...)``.

    Reports compose by passing the table bundle around; jobs and schedulers
    call them with a session and the folder that holds the tables.
    """
    @functools.wraps(fn)
    def wrapper(first, *args, **kwargs):
        if isinstance(first, SparkSession):
            folder, *rest = args
            return fn(ShopTables.read(first, folder), *rest, **kwargs)
        return fn(first, *args, **kwargs)
    return wrapper


@dataclass(frozen=True)
class SalesFilter:
    """Dashboard filter: inclusive date range, region list and category list.

    ``None`` means "no filter" for that dimension. An empty list is rejected,
    because selecting nothing is a user error rather than an empty report.
    Values are matched exactly and bound as literals, never spliced into SQL.
    """

    start: dt.date | None = None
    end: dt.date | None = None
    regions: Sequence[str] | None = None
    categories: Sequence[str] | None = None

    def __post_init__(self):
        for label, values in (("regions", self.regions), ("categories", self.categories)):
            if values is not None and len(values) == 0:
                raise ValueError(f"select at least one value for {label}, or pass None")
        for label in ("start", "end"):
            value = getattr(self, label)
            if isinstance(value, str):
                object.__setattr__(self, label, dt.date.fromisoformat(value))
        for label in ("regions", "categories"):
            value = getattr(self, label)
            if value is not None:
                object.__setattr__(self, label, tuple(value))


NO_FILTER = SalesFilter()
