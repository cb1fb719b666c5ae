"""Approximate reports for fast refresh at scale.

Distinct counts use HyperLogLog++ sketches, which merge map-side in fixed
memory per group, so no exchange moves individual order or customer ids; the
relative standard deviation is chosen well inside each report's error budget.
Quantiles use Spark's Greenwald-Khanna sketch with a rank error far below the
budget. Top products by revenue are summed exactly: a partial sum per product
is already a fixed-size combiner, so exactness costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokodata.functions.dates import check_top_n, days_between, month_of, year_of
from tokodata.operators.ranking import top_n
from tokodata.plans.reports import sales_lines, shipments
from tokodata.schema import MONEY_SUM
from tokodata.sources.warehouse import Warehouse

# Relative standard deviations: error budgets of 5% and 2% are then several deviations wide.
MONTHLY_ORDERS_RSD = 0.01
YEARLY_CUSTOMERS_RSD = 0.005
# Rank error of the quantile sketch is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_monthly_order_count(wh: Warehouse) -> DataFrame:
    """Exact monthly revenue with an estimated count of distinct orders."""
    lines = sales_lines(wh).withColumn("month", month_of(F.col("order_date")))
    return lines.groupBy("month").agg(
        F.sum("line_total").cast(MONEY_SUM).alias("revenue"),
        F.approx_count_distinct("order_id", MONTHLY_ORDERS_RSD).cast("double").alias("orders_estimate"),
    )


def approx_top_products_by_revenue(wh: Warehouse, top_n_rows=10) -> DataFrame:
    """Best-selling products by revenue over all sales lines (no joins)."""
    n = check_top_n(top_n_rows)
    per_product = (
        wh.fact_sales.where(F.col("product_id").isNotNull() & F.col("line_total").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("line_total").alias("revenue"))
    )
    return top_n(per_product, "revenue", "product_id", n).select(
        "product_id", F.col("revenue").cast("double").alias("revenue_estimate")
    )


def approx_lead_time_quantiles(wh: Warehouse) -> DataFrame:
    """Estimated median and 90th-percentile order-to-ship days per courier, with exact row counts."""
    shipped = shipments(wh).where(F.col("ship_date").isNotNull() & F.col("order_date").isNotNull())
    days = days_between(F.col("order_date"), F.col("ship_date"))
    q = F.percentile_approx(days, [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        shipped.groupBy("courier")
        .agg(F.count("*").alias("shipments"), q.alias("q"))
        .select(
            "courier",
            "shipments",
            F.col("q")[0].cast("int").alias("p50_days"),
            F.col("q")[1].cast("int").alias("p90_days"),
        )
    )


def approx_distinct_customers_by_year(wh: Warehouse) -> DataFrame:
    """Estimated distinct buying customers per order year (null year for undated orders)."""
    lines = sales_lines(wh).withColumn("year", year_of(F.col("order_date")))
    return lines.groupBy("year").agg(
        F.approx_count_distinct("customer_id", YEARLY_CUSTOMERS_RSD).cast("double").alias("customers_estimate")
    )


# ---------------------------------------------------------------- exact SQL (DuckDB) the estimates are held to

EXACT_MONTHLY_ORDER_COUNT_SQL = """
SELECT strftime(o.order_date, '%Y-%m') AS month, CAST(sum(s.line_total) AS DECIMAL(28,2)) AS revenue,
       CAST(count(DISTINCT s.order_id) AS DOUBLE) AS orders_estimate
FROM fact_sales s JOIN dim_order o ON s.order_id = o.order_id GROUP BY 1
"""

EXACT_PRODUCT_REVENUE_SQL = """
SELECT product_id, CAST(sum(line_total) AS DOUBLE) AS revenue
FROM fact_sales WHERE product_id IS NOT NULL AND line_total IS NOT NULL GROUP BY 1
"""

TOP_PRODUCTS_BY_REVENUE_SQL = """
SELECT product_id, CAST(sum(line_total) AS DOUBLE) AS revenue_estimate
FROM fact_sales WHERE product_id IS NOT NULL AND line_total IS NOT NULL
GROUP BY 1 ORDER BY sum(line_total) DESC, product_id ASC LIMIT 10
"""

EXACT_LEAD_DAYS_SQL = """
SELECT h.courier, CAST(h.ship_date - o.order_date AS INT) AS days
FROM fact_shipment h JOIN dim_order o ON h.order_id = o.order_id
WHERE h.ship_date IS NOT NULL AND o.order_date IS NOT NULL
"""

EXACT_DISTINCT_CUSTOMERS_BY_YEAR_SQL = """
SELECT CAST(year(o.order_date) AS INT) AS year, CAST(count(DISTINCT s.customer_id) AS DOUBLE) AS customers_estimate
FROM fact_sales s JOIN dim_order o ON s.order_id = o.order_id GROUP BY 1
"""


# ---------------------------------------------------------------- jobs over a folder of tables


def run_approx_monthly_order_count(spark: SparkSession, path: str) -> DataFrame:
    return approx_monthly_order_count(Warehouse.load(spark, path))


def run_approx_top_products_by_revenue(spark: SparkSession, path: str) -> DataFrame:
    return approx_top_products_by_revenue(Warehouse.load(spark, path))


def run_approx_lead_time_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return approx_lead_time_quantiles(Warehouse.load(spark, path))


def run_approx_distinct_customers_by_year(spark: SparkSession, path: str) -> DataFrame:
    return approx_distinct_customers_by_year(Warehouse.load(spark, path))
