"""Wide tables for BI tools: one row per sales line, and one per order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokodata.functions.dates import days_between
from tokodata.functions.numbers import mean_half_up
from tokodata.schema import FACT_SALES, MEAN_DAYS, MONEY_SUM
from tokodata.sources.files import new_run_dir, read_back, write_table
from tokodata.sources.warehouse import Warehouse

MART_COLUMNS = [
    *FACT_SALES.column_names,
    *("order_known", "order_date", "product_known", "product_name", "brand", "category_id", "category_name"),
    *("customer_known", "customer_name"),
]


def sales_mart(wh: Warehouse) -> DataFrame:
    """Every stored sales line with its order date, product, brand, category and customer.

    No line is lost: where an id is unknown, its flag (order_known and so on) is
    false and its columns are null. A category is given only if the whole way to
    it exists. The product hierarchy is put together before it meets the sales,
    and does so last, since its names are what makes the rows wide.
    """
    known = lambda name: F.lit(True).alias(name)
    categories = wh.dim_subcategory.join(wh.dim_category, "category_id").select("subcategory_id", "category_id", "category_name")
    products = wh.dim_product.join(categories, "subcategory_id", "left").select(
        "product_id", known("product_known"), "product_name", "brand", "category_id", "category_name"
    )
    wide = (
        wh.fact_sales.join(wh.dim_order.select("order_id", known("order_known"), "order_date"), "order_id", "left")
        .join(wh.dim_customer.select("customer_id", known("customer_known"), "customer_name"), "customer_id", "left")
        .join(products, "product_id", "left")
    )
    return wide.select(*(F.coalesce(c, F.lit(False)).alias(c) if c.endswith("_known") else c for c in MART_COLUMNS))


def order_overview(wh: Warehouse) -> DataFrame:
    """Every order with its sales lines, revenue, shipments, days until the first one left, and mean rating.

    Each fact is reduced to one row per order before the orders meet it, so
    several shipments or ratings never multiply revenue.
    """
    sales = wh.fact_sales.groupBy("order_id").agg(F.count("*").alias("sale_lines"), F.sum("line_total").cast(MONEY_SUM).alias("revenue"))
    shipped = wh.fact_shipment.groupBy("order_id").agg(F.count("*").alias("shipments"), F.min("ship_date").alias("first_ship_date"))
    rated = wh.fact_rating.groupBy("order_id").agg(F.sum("rating").alias("stars"), F.count("rating").alias("ratings"))
    orders = wh.dim_order.select("order_id", "order_date")
    for fact in (sales, shipped, rated):
        orders = orders.join(fact, "order_id", "left")
    return orders.select(
        "order_id",
        "order_date",
        F.coalesce("sale_lines", F.lit(0)).alias("sale_lines"),
        "revenue",
        F.coalesce("shipments", F.lit(0)).alias("shipments"),
        "first_ship_date",
        days_between(F.col("order_date"), F.col("first_ship_date")).cast("int").alias("days_to_ship"),
        mean_half_up(F.col("stars"), F.col("ratings"), 6, MEAN_DAYS).alias("avg_rating"),
    )


# ---------------------------------------------------------------- expected results as DuckDB SQL, for tests

SALES_MART_SQL = """
SELECT s.*, o.order_id IS NOT NULL AS order_known, order_date, p.product_id IS NOT NULL AS product_known, product_name, brand,
       k.category_id, category_name, c.customer_id IS NOT NULL AS customer_known, customer_name
FROM fact_sales s LEFT JOIN dim_order o ON o.order_id = s.order_id LEFT JOIN dim_product p ON p.product_id = s.product_id
LEFT JOIN dim_subcategory b ON b.subcategory_id = p.subcategory_id LEFT JOIN dim_category k ON k.category_id = b.category_id
LEFT JOIN dim_customer c ON c.customer_id = s.customer_id
"""

ORDER_OVERVIEW_SQL = """
WITH sales AS (SELECT order_id, count(*) AS sale_lines, CAST(sum(line_total) AS DECIMAL(28, 2)) AS revenue FROM fact_sales GROUP BY 1),
shipped AS (SELECT order_id, count(*) AS shipments, min(ship_date) AS first_ship_date FROM fact_shipment GROUP BY 1),
rated AS (SELECT order_id, CAST(round(CAST(sum(rating) AS DECIMAL(28, 9)) / count(rating), 6) AS DECIMAL(14, 6)) AS avg_rating
          FROM fact_rating WHERE rating IS NOT NULL GROUP BY 1)
SELECT o.order_id, o.order_date, coalesce(sale_lines, 0) AS sale_lines, revenue, coalesce(shipments, 0) AS shipments, first_ship_date,
       CAST(first_ship_date - o.order_date AS INTEGER) AS days_to_ship, avg_rating
FROM dim_order o LEFT JOIN sales USING (order_id) LEFT JOIN shipped USING (order_id) LEFT JOIN rated USING (order_id)
"""


def run_sales_mart(spark: SparkSession, path: str) -> DataFrame:
    return read_back(spark, write_table(sales_mart(Warehouse.load(spark, path)), f"{new_run_dir(spark, 'mart')}/sales_mart"))


def run_order_overview(spark: SparkSession, path: str) -> DataFrame:
    return order_overview(Warehouse.load(spark, path))
