"""Synthetic shop tables generated on the cluster at any size.

Every row starts from ``spark.range`` and every random value is a hashed
draw of (seed, purpose, row number), so output does not depend on
partitioning and any slice can be regenerated alone. Default sizes, weights
and the product taxonomy are the shop's standard test-data settings.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.model import ShopTables, shop_query
from ledgerline.operators.draws import choose, seasonal_dates, uniform, weighted_choice
from ledgerline.operators.ranking import global_rank, in_order, numbered
from ledgerline.sources.shop_files import CSV_OPTIONS

START = dt.date(2024, 1, 1)
END = dt.date(2025, 12, 31)
CHURN_CUTOFF = START + dt.timedelta(days=180)

# Generator weights for coded values, basket sizes, quantities and discounts.
REGION_WEIGHTS = {"West": 0.35, "East": 0.30, "South": 0.20, "Midwest": 0.15}
SEGMENT_WEIGHTS = {"Premium": 0.20, "Regular": 0.55, "Budget": 0.25}
STATUS_WEIGHTS = {"Delivered": 0.72, "Shipped": 0.12, "Cancelled": 0.08, "Returned": 0.05,
                  "Processing": 0.03}
SHIPPING_WEIGHTS = {"0.00": 0.30, "4.99": 0.25, "7.99": 0.25, "12.99": 0.12, "19.99": 0.08}
BASKET_WEIGHTS = {1: 0.45, 2: 0.30, 3: 0.15, 4: 0.07, 5: 0.03}
QUANTITY_WEIGHTS = {1: 0.60, 2: 0.25, 3: 0.10, 4: 0.05}
DISCOUNT_WEIGHTS = {"0.00": 3 / 7, "0.05": 1 / 7, "0.10": 1 / 7, "0.15": 1 / 7, "0.20": 1 / 7}

# Product taxonomy: category -> sub-categories, in catalogue order.
TAXONOMY = {
    "Electronics": ["Smartphones", "Laptops", "Accessories", "Wearables"],
    "Apparel": ["Shirts", "Pants", "Footwear", "Outerwear"],
    "Home & Garden": ["Furniture", "Decor", "Kitchen", "Tools"],
    "Sports": ["Equipment", "Clothing", "Footwear", "Nutrition"],
    "Beauty": ["Skincare", "Haircare", "Makeup", "Fragrance"],
}

# Invented word lists for names, e-mail addresses and product names.
FIRST_NAMES = ["Ada", "Bram", "Cleo", "Dario", "Edda", "Farid", "Greta", "Hugo", "Ines", "Jonas",
               "Kaia", "Leon", "Mira", "Nils", "Olga", "Pavel", "Quinn", "Rosa", "Silas", "Tove",
               "Uma", "Viktor", "Wren", "Xenia", "Yusuf", "Zora"]
LAST_NAMES = ["Abbott", "Brandt", "Castillo", "Dahl", "Eriksen", "Foster", "Garner", "Holm",
              "Iqbal", "Jansen", "Kowalski", "Lindqvist", "Moreau", "Novak", "Okafor", "Petrov",
              "Quist", "Ruiz", "Sato", "Tanaka", "Ulrich", "Vance", "Weber", "Yilmaz", "Zeller"]
PRODUCT_WORDS = ["amber", "breeze", "cobalt", "drift", "ember", "fjord", "glade", "harbor",
                 "iris", "juniper", "kestrel", "lumen", "meadow", "nimbus", "orbit", "pebble",
                 "quartz", "ridge", "summit", "tundra", "umber", "vale", "willow", "zephyr"]


def _pick(words: list[str], u) -> F.Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]),
                        (F.floor(u * len(words)) + 1).cast("int"))


def _ids(spark: SparkSession, n: int) -> DataFrame:
    return spark.range(1, n + 1).withColumnRenamed("id", "num")


def generate_customers(spark: SparkSession, n: int = 1000, seed: int = 42,
                       with_churn_flag: bool = False) -> DataFrame:
    """n customers: ids C00001.., exponential signups capped at 2025-12-30,
    weighted region and segment, and (optionally) the early-churn flag that
    order generation uses."""
    def u(purpose):
        return uniform(seed, purpose, "num")

    df = _ids(spark, n)
    offset = F.floor(F.lit(-300.0) * F.log(F.lit(1.0) - u("signup"))).cast("int")
    signup = F.least(F.date_add(F.lit(START), offset), F.lit(END - dt.timedelta(days=1)))
    first = _pick(FIRST_NAMES, u("first_name"))
    last = _pick(LAST_NAMES, u("last_name"))
    df = df.select(
        "num",
        F.format_string("C%05d", F.col("num")).alias("customer_id"),
        F.concat_ws(" ", first, last).alias("name"),
        F.format_string("%s.%s%d@example.com", F.lower(first), F.lower(last),
                        F.col("num")).alias("email"),
        signup.alias("signup_date"),
        choose(u("region"), list(REGION_WEIGHTS), list(REGION_WEIGHTS.values())).alias("region"),
        choose(u("segment"), list(SEGMENT_WEIGHTS), list(SEGMENT_WEIGHTS.values())).alias("segment"),
        ((signup < F.lit(CHURN_CUTOFF)) & (u("churn") < 0.30)).alias("churned"))
    cols = ["customer_id", "name", "email", "signup_date", "region", "segment"]
    return df.select(*cols, "churned") if with_churn_flag else df.select(*cols)


def generate_products(spark: SparkSession, n: int = 120, seed: int = 42) -> DataFrame:
    """n products: floor(n/20) per (category, sub-category) pair plus one in each
    category's last sub-category, in taxonomy order, truncated to n or topped up
    with products in random pairs. Cost is U(5, 400); price is cost x U(1.15, 1.65)."""
    per_pair = n // 20
    per_category = 4 * per_pair + 1
    base_total = 5 * per_category
    cats = list(TAXONOMY)
    num = F.col("num")

    def u(purpose):
        return uniform(seed, purpose, "num")

    in_base = num <= base_total
    base_cat = ((num - 1) / per_category).cast("int")
    within = (num - 1) % per_category
    base_sub = (F.least((within / per_pair).cast("int"), F.lit(3)) if per_pair > 0 else F.lit(3))
    pair = F.floor(u("pair") * 20).cast("int")
    cat_idx = F.when(in_base, base_cat).otherwise((pair / 4).cast("int"))
    sub_idx = F.when(in_base, base_sub).otherwise(pair % 4)
    subs = F.array(*[F.array(*[F.lit(s) for s in TAXONOMY[c]]) for c in cats])
    category = F.element_at(F.array(*[F.lit(c) for c in cats]), cat_idx + 1)
    sub_category = F.element_at(F.element_at(subs, cat_idx + 1), sub_idx + 1)
    cost = F.round(F.lit(5.0) + u("cost") * 395.0, 2)
    price = F.round(cost * (F.lit(1.15) + u("markup") * 0.50), 2)
    word = F.initcap(_pick(PRODUCT_WORDS, u("word")))
    df = _ids(spark, n).select(
        F.format_string("P%05d", num).alias("product_id"),
        category.alias("category"), sub_category.alias("sub_category"), word.alias("word"),
        cost.cast("decimal(12,2)").alias("cost"), price.cast("decimal(12,2)").alias("price"))
    return df.select(
        "product_id",
        F.concat_ws(" ", "word", F.regexp_replace("sub_category", "s$", "")).alias("name"),
        "category", "sub_category", "price", "cost")


def _pool_index(customers: DataFrame) -> tuple[DataFrame, int, int]:
    """Customers numbered 0.. within their pool (active, then churned), with pool sizes."""
    pooled = customers.select("customer_id", F.col("churned").cast("int").alias("pool"))
    ranked = global_rank(pooled, [F.col("pool").asc(), F.col("customer_id").asc()], "r")
    sizes = pooled.groupBy().agg(F.count_if(F.col("pool") == 0).alias("a"),
                                 F.count_if(F.col("pool") == 1).alias("c")).first()
    active, churned = int(sizes["a"]), int(sizes["c"])
    indexed = ranked.select("customer_id", "pool", (F.col("r") - 1 - F.col("pool") * active)
                            .alias("idx"))
    return indexed, active, churned


def generate_orders(customers: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """n orders for customers that carry the churn flag: seasonal dates; before
    2024-06-29 a churned customer with probability 0.25 (if any), otherwise an
    active one, uniformly; weighted status and shipping cost."""
    spark = customers.sparkSession
    indexed, active, churned = _pool_index(customers)
    if active == 0:
        raise ValueError("order generation needs at least one customer who has not churned")
    df = seasonal_dates(_ids(spark, n), "num", "order_date", START, END, seed, "order_date")
    def u(purpose):
        return uniform(seed, purpose, "num")

    early = F.col("order_date") < F.lit(CHURN_CUTOFF)
    pool = F.when(early & F.lit(churned > 0) & (u("churn_pick") < 0.25), 1).otherwise(0)
    size = F.when(pool == 1, F.lit(churned)).otherwise(F.lit(active))
    df = df.select("num", "order_date", pool.alias("pool"),
                   F.floor(u("customer_pick") * size).cast("long").alias("idx"))
    df = df.join(indexed, ["pool", "idx"])
    return df.select(
        F.format_string("O%06d", F.col("num")).alias("order_id"), "customer_id", "order_date",
        choose(u("status"), list(STATUS_WEIGHTS), list(STATUS_WEIGHTS.values())).alias("status"),
        choose(u("shipping"), list(SHIPPING_WEIGHTS), list(SHIPPING_WEIGHTS.values()))
        .cast("decimal(12,2)").alias("shipping_cost"))


def generate_order_items(orders: DataFrame, products: DataFrame, seed: int = 42) -> DataFrame:
    """One to five distinct products per order, drawn uniformly without
    replacement (Floyd's algorithm over the product index), with weighted quantity
    and discount and the catalogue price. Line ids are consecutive in order of
    order_id, then line: only the order ids are sorted, and their lines numbered
    as they are made."""
    n_products = products.count()
    indexed = global_rank(products.select("product_id", "price"),
                          [F.col("product_id").asc()], "pidx")
    indexed = indexed.select("product_id", "price", (F.col("pidx") - 1).alias("pidx"))
    def u(purpose):
        return uniform(seed, purpose, "order_id")

    k = F.least(choose(u("basket"), list(BASKET_WEIGHTS), list(BASKET_WEIGHTS.values())),
                F.lit(n_products))
    baskets = in_order(orders.select("order_id"), [F.col("order_id").asc()]).withColumn("k", k)
    picks: list[str] = []
    for i in range(max(BASKET_WEIGHTS)):
        j = F.lit(n_products) - F.col("k") + i
        t = F.floor(uniform(seed, "product_pick", "order_id", j) * (j + 1)).cast("long")
        taken = reduce(or_, [t == F.col(p) for p in picks], F.lit(False))
        baskets = baskets.withColumn(f"pick{i}", F.when(F.col("k") > i, F.when(taken, j.cast("long")).otherwise(t)))
        picks.append(f"pick{i}")
    baskets = baskets.select("order_id", F.slice(F.array(*picks), 1, F.col("k")).alias("chosen"))
    lines = numbered(baskets.checkpoint(eager=True).select("order_id", F.posexplode("chosen").alias("line", "pidx")), "n")
    lines = lines.join(indexed, "pidx")
    def key(purpose):
        return uniform(seed, purpose, "order_id", "line")

    return lines.select(
        F.format_string("OI%07d", F.col("n")).alias("order_item_id"), "order_id", "product_id",
        choose(key("quantity"), list(QUANTITY_WEIGHTS), list(QUANTITY_WEIGHTS.values()))
        .cast("int").alias("quantity"),
        F.col("price").alias("unit_price"),
        choose(key("discount"), list(DISCOUNT_WEIGHTS), list(DISCOUNT_WEIGHTS.values()))
        .cast("decimal(5,4)").alias("discount"))


def generate_shop_dataset(spark: SparkSession, dest: str, n_customers: int = 1000,
                          n_products: int = 120, n_orders: int = 5000,
                          seed: int = 42) -> DataFrame:
    """Generate the four tables and write them as CSV folders under ``dest``, which
    ``sources.shop_files.load_csv_tables`` loads. Orders count as recorded on the day
    they were placed. Returns table_name and n_rows written."""
    customers = generate_customers(spark, n_customers, seed, with_churn_flag=True)
    customers = customers.checkpoint(eager=True)
    products = generate_products(spark, n_products, seed).checkpoint(eager=True)
    orders = generate_orders(customers, n_orders, seed).checkpoint(eager=True)
    items = generate_order_items(orders, products, seed)
    tables = {"customers": customers.drop("churned"), "products": products,
              "shop_orders": orders.withColumn("recorded_at", F.col("order_date").cast("timestamp")),
              "order_items": items}
    for name, df in tables.items():
        df.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{dest}/{name}")
    parts = [spark.read.options(**CSV_OPTIONS).csv(f"{dest}/{name}").agg(
        F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name in tables]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


@shop_query
def order_status_draws(t: ShopTables, seed: int = 42, purpose: str = "status") -> DataFrame:
    """A weighted random status for every distinct order id of the orders table,
    reproducible whatever the partitioning."""
    ids = t.orders.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    return weighted_choice(ids, "order_id", list(STATUS_WEIGHTS), list(STATUS_WEIGHTS.values()),
                           "drawn_status", seed, purpose)


@shop_query
def order_date_draws(t: ShopTables, seed: int = 42, purpose: str = "order_date") -> DataFrame:
    """A seasonal random date in 2024-2025 for every distinct order id."""
    ids = t.orders.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    return seasonal_dates(ids, "order_id", "drawn_date", START, END, seed, purpose)

