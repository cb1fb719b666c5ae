"""Products that are ordered together more often than by chance, for cross-selling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokodata.sources.warehouse import Warehouse

MIN_ORDERS = 5


def products_bought_together(wh: Warehouse, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Every pair of products that at least `min_orders` orders hold, in both directions.

    orders_together counts the orders with both, confidence is their share of
    the orders with product_id, and lift is how many times more often that is
    than if the two were ordered independently. A product in fewer than
    `min_orders` orders can't be in such a pair, so it is dropped before the
    products of an order are paired.
    """
    held = wh.fact_sales.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    everything = held.agg(F.countDistinct("order_id").alias("all_orders"))
    common = held.groupBy("product_id").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders)
    items = held.join(common, "product_id").select("order_id", F.struct("product_id", "orders").alias("item"))
    one, other = items.withColumnRenamed("item", "a"), items.withColumnRenamed("item", "b")
    pairs = one.join(other, "order_id").where("a.product_id < b.product_id")
    pairs = pairs.groupBy("a", "b").agg(F.count("*").alias("orders_together")).where(F.col("orders_together") >= min_orders)
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    together = F.col("orders_together")
    expected = F.col("pair.a.orders").cast("double") * F.col("pair.b.orders")
    return (
        pairs.select("orders_together", both.alias("pair"))
        .join(F.broadcast(everything))  # one row
        .select(
            F.col("pair.a.product_id").alias("product_id"),
            F.col("pair.b.product_id").alias("other_id"),
            "orders_together",
            (together / F.col("pair.a.orders")).alias("confidence"),
            (together * F.col("all_orders") / expected).alias("lift"),
        )
    )


# ---------------------------------------------------------------- expected result as DuckDB SQL, for tests

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH held AS (SELECT DISTINCT order_id, product_id FROM fact_sales WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
orders AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
pairs AS (
  SELECT a.product_id, b.product_id AS other_id, count(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id
  GROUP BY ALL HAVING count(*) >= {MIN_ORDERS}
)
SELECT p.product_id, other_id, orders_together, orders_together / a.n AS confidence,
       (orders_together / a.n) / (b.n / (SELECT count(DISTINCT order_id) FROM held)) AS lift
FROM pairs p JOIN orders a ON a.product_id = p.product_id JOIN orders b ON b.product_id = other_id
"""


def run_products_bought_together(spark: SparkSession, path: str) -> DataFrame:
    return products_bought_together(Warehouse.load(spark, path))
