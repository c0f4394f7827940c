"""The shop's products, from the items of its orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from visitlens.functions.exprs import ratio_half_up
from visitlens.operators.columns import AT, OID
from visitlens.sources.tables import ORDER_ITEMS, ORDERS, read_table

HISTORY = ["product_id", "is_primary_item"]


def _runs(rows: DataFrame, within: list[str], order: list[str]) -> DataFrame:
    """Merge neighbouring rows of equal price: each run's first and last sale, and its items."""
    window = Window.partitionBy(*HISTORY, *within).orderBy(*order)
    changed = F.coalesce((F.lag("price").over(window) != F.col("price")).cast("int"), F.lit(0))
    numbered = rows.withColumn("changed", changed).withColumn("run", F.sum("changed").over(window))
    totals = [F.min("price").alias("price"), F.min("first").alias("first"), F.max("last").alias("last"), F.sum("items").alias("items")]
    return numbered.groupBy(*HISTORY, *within, "run").agg(*totals)


def price_changes(spark: SparkSession, source: str) -> DataFrame:
    """Each period in which a product sold at one price, as first item of an order and as added one.

    A period is a longest run of sales at the same price, in order of time and item id. Runs are found per day and then
    joined over days, so that even a product in every order is spread over many tasks.
    """
    items = read_table(spark, source, ORDER_ITEMS)
    price = F.col("price_usd").cast("decimal(38,2)").alias("price")
    sales = items.select(*HISTORY, "order_item_id", F.col(AT).alias("first"), F.col(AT).alias("last"), F.to_date(AT).alias("day"), price, F.lit(1).alias("items")).distinct()
    daily = _runs(sales, ["day"], ["first", "order_item_id"]).withColumnRenamed("run", "part")
    return _runs(daily, [], ["day", "part"]).select(
        *HISTORY,
        (F.col("run") + 1).cast("int").alias("period_number"),
        F.col("price").cast("double").alias("price_usd"),
        F.col("first").alias("first_sold_at"),
        F.col("last").alias("last_sold_at"),
        "items",
    )


def order_item_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Orders that their items don't bear out: one is missing, or number, price or cost differ.

    Items of an order add up to its price and cost, to the cent. Orders that agree have no row.
    """
    money = [F.col(c).cast("decimal(38,2)").alias(c) for c in ("price_usd", "cogs_usd")]
    orders = read_table(spark, source, ORDERS).select(OID, "items_purchased", *money).distinct()
    items = read_table(spark, source, ORDER_ITEMS).select(OID, "order_item_id", *money).distinct()
    sums = items.groupBy(OID).agg(F.count("*").alias("item_count"), F.sum("price_usd").alias("items_price"), F.sum("cogs_usd").alias("items_cogs"))
    both = orders.join(sums, OID, "full_outer")
    agree = F.col("items_purchased").eqNullSafe(F.col("item_count")) & F.col("price_usd").eqNullSafe(F.col("items_price")) & F.col("cogs_usd").eqNullSafe(F.col("items_cogs"))
    return both.where(~agree).select(
        OID,
        "items_purchased",
        F.coalesce("item_count", F.lit(0)).alias("item_count"),
        F.col("price_usd").cast("double").alias("order_price_usd"),
        F.coalesce(F.col("items_price").cast("double"), F.lit(0.0)).alias("items_price_usd"),
        F.col("cogs_usd").cast("double").alias("order_cogs_usd"),
        F.coalesce(F.col("items_cogs").cast("double"), F.lit(0.0)).alias("items_cogs_usd"),
    )


def product_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Which product is added to which: orders that start with one product and hold the other as an added item.

    ``share_percent`` is over all orders whose first item is ``first_product_id``. An order without a
    first item counts nowhere; one that holds a product twice as an addition counts once.
    """
    products = [F.max(F.when(F.col("is_primary_item") == 1, F.col("product_id"))).alias("first_product_id")]
    products.append(F.collect_set(F.when(F.col("is_primary_item") == 0, F.col("product_id"))).alias("added"))
    orders = read_table(spark, source, ORDER_ITEMS).groupBy(OID).agg(*products).where("first_product_id is not null")
    # Null stands for the order itself, so that one pass counts orders and pairs.
    counts = orders.select("first_product_id", F.explode(F.array_append("added", F.lit(None))).alias("added_product_id"))
    counts = counts.groupBy("first_product_id", "added_product_id").agg(F.count("*").alias("orders"))
    total = F.max(F.when(F.col("added_product_id").isNull(), F.col("orders"))).over(Window.partitionBy("first_product_id"))
    return counts.withColumn("share_percent", ratio_half_up(F.col("orders"), total, 2, 100)).where("added_product_id is not null")
