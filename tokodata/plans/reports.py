"""Dashboard reports: revenue KPIs, trends, rankings, delivery and rating panels.

Every report reads the facts through the order dimension: periods always use
the order's date, and facts without a matching order drop out. Every stored
line counts, repeated rows and any sale status included. Labels (category,
brand, customer and employee names, statuses, couriers) group exactly as
stored, so namesakes merge while case and spacing variants stay apart.

Aggregation happens before joins wherever the measure allows it: facts are
reduced to one row per product, customer-order or employee first, so the joins
to dimensions move a few rows per key instead of every fact row, and a hot
product or customer collapses in the map-side partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokodata.functions.dates import (
    check_quarter,
    check_top_n,
    check_year,
    days_between,
    in_quarter,
    in_year,
    month_of,
    year_of,
)
from tokodata.functions.numbers import mean_half_up
from tokodata.operators.ranking import top_n, top_n_per_group, with_share
from tokodata.schema import MEAN_DAYS, MEAN_ORDER_VALUE, MONEY_SUM
from tokodata.sources.warehouse import Warehouse

# ---------------------------------------------------------------- building blocks


def orders(wh: Warehouse, year=None, quarter=None) -> DataFrame:
    """dim_order restricted to a year and/or quarter of order_date (null dates never match a filter)."""
    return in_period(wh.dim_order.select("order_id", "order_date"), year, quarter)


def in_period(dated: DataFrame, year=None, quarter=None) -> DataFrame:
    year, quarter = check_year(year), check_quarter(quarter)
    if year is not None:
        dated = dated.where(in_year(F.col("order_date"), year))
    if quarter is not None:
        dated = dated.where(in_quarter(F.col("order_date"), quarter))
    return dated


def with_order_date(wh: Warehouse, fact: DataFrame, year=None, quarter=None) -> DataFrame:
    """A fact's rows with their order's date; rows without an order drop out.

    A fact that was stored with its order dates is not joined to the orders again.
    """
    if "order_date" not in fact.columns:
        return fact.join(orders(wh, year, quarter), "order_id")
    return in_period(fact, year, quarter)


def sales_lines(wh: Warehouse, year=None, quarter=None) -> DataFrame:
    """Sale lines joined to their order; lines without an order drop out."""
    return with_order_date(wh, wh.fact_sales, year, quarter)


def shipments(wh: Warehouse, year=None) -> DataFrame:
    return with_order_date(wh, wh.fact_shipment, year)


def product_categories(wh: Warehouse) -> DataFrame:
    """product_id -> category_name through the full hierarchy; broken links drop out."""
    cats = wh.dim_subcategory.select("subcategory_id", "category_id").join(
        wh.dim_category.select("category_id", "category_name"), "category_id"
    )
    return wh.dim_product.select("product_id", "subcategory_id").join(cats, "subcategory_id").select(
        "product_id", "category_name"
    )


def _money_sum(col: str) -> F.Column:
    return F.sum(col).cast(MONEY_SUM)


def _order_value(revenue: str, order_count: str) -> F.Column:
    return mean_half_up(F.col(revenue), F.col(order_count), 6, MEAN_ORDER_VALUE)


def _zero_when_no_revenue(df: DataFrame) -> DataFrame:
    no_revenue = F.col("revenue").isNull()
    return df.select(
        *[c for c in df.columns if c not in ("revenue", "order_count")],
        F.when(no_revenue, F.lit(0)).otherwise(F.col("revenue")).cast(MONEY_SUM).alias("revenue"),
        F.when(no_revenue, F.lit(0)).otherwise(F.col("order_count")).cast("bigint").alias("order_count"),
        F.when(no_revenue, F.lit(0)).otherwise(_order_value("revenue", "order_count")).cast(MEAN_ORDER_VALUE).alias(
            "avg_order_value"
        ),
    )


def _per_order(lines: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (keys, order_id) with the order's summed line totals.

    The preceding join is partitioned by order_id, so this needs no new shuffle.
    """
    return lines.groupBy(*keys, "order_id").agg(F.sum("line_total").alias("order_revenue"))


# ---------------------------------------------------------------- headline reports


def sales_kpis(wh: Warehouse, year=None) -> DataFrame:
    """One row: revenue, distinct orders and revenue per order (all 0 when revenue is null)."""
    per_order = _per_order(sales_lines(wh, year), [])
    totals = per_order.agg(_money_sum("order_revenue").alias("revenue"), F.count("*").alias("order_count"))
    return _zero_when_no_revenue(totals)


def yearly_kpis(wh: Warehouse) -> DataFrame:
    """sales_kpis for every calendar year of a dated order, years without sales included."""
    lines = sales_lines(wh).where(F.col("order_date").isNotNull()).withColumn("year", year_of(F.col("order_date")))
    per_year = (
        _per_order(lines, ["year"])
        .groupBy("year")
        .agg(_money_sum("order_revenue").alias("revenue"), F.count("*").alias("order_count"))
    )
    years = available_years(wh, ordered=False)
    return _zero_when_no_revenue(years.join(per_year, "year", "left")).select(
        "year", "revenue", "order_count", "avg_order_value"
    )


def monthly_sales_trend(wh: Warehouse, year=None, quarter=None) -> DataFrame:
    """Revenue and distinct orders per 'yyyy-MM' of the order date, oldest first.

    Unfiltered, lines whose order has no date form one row with a null month.
    """
    lines = sales_lines(wh, year, quarter).withColumn("month", month_of(F.col("order_date")))
    return (
        _per_order(lines, ["month"])
        .groupBy("month")
        .agg(_money_sum("order_revenue").alias("revenue"), F.count("*").alias("order_count"))
        .orderBy(F.col("month").asc_nulls_first())
    )


def _per_product(lines: DataFrame, keys: list[str] | None = None) -> DataFrame:
    return lines.groupBy(*(keys or []), "product_id").agg(F.sum("line_total").alias("product_revenue"))


def sales_by_category(wh: Warehouse, year=None, top_n_rows=10) -> DataFrame:
    """Top category names by revenue with the distinct products sold."""
    n = check_top_n(top_n_rows)
    per_category = (
        _per_product(sales_lines(wh, year))
        .join(product_categories(wh), "product_id")
        .groupBy("category_name")
        .agg(_money_sum("product_revenue").alias("revenue"), F.count("*").alias("product_count"))
    )
    return top_n(per_category, "revenue", "category_name", n)


def sales_by_brand(wh: Warehouse, year=None, top_n_rows=10) -> DataFrame:
    """Top brands by revenue with the distinct products sold; null and empty brands are groups."""
    n = check_top_n(top_n_rows)
    per_brand = (
        _per_product(sales_lines(wh, year))
        .join(wh.dim_product.select("product_id", "brand"), "product_id")
        .groupBy("brand")
        .agg(_money_sum("product_revenue").alias("revenue"), F.count("*").alias("product_count"))
    )
    return top_n(per_brand, "revenue", "brand", n)


def _customer_name_revenue(wh: Warehouse, lines: DataFrame, keys: list[str]) -> DataFrame:
    """Revenue and distinct orders per (keys, customer_name); namesakes merge."""
    per_customer_order = lines.groupBy(*keys, "customer_id", "order_id").agg(F.sum("line_total").alias("r"))
    per_name_order = (
        per_customer_order.join(wh.dim_customer.select("customer_id", "customer_name"), "customer_id")
        .groupBy(*keys, "customer_name", "order_id")
        .agg(F.sum("r").alias("r"))
    )
    return per_name_order.groupBy(*keys, "customer_name").agg(
        _money_sum("r").alias("revenue"), F.count("*").alias("order_count")
    )


def top_customers(wh: Warehouse, year=None, top_n_rows=10) -> DataFrame:
    """Top customer names by spend with their distinct orders."""
    n = check_top_n(top_n_rows)
    return top_n(_customer_name_revenue(wh, sales_lines(wh, year), []), "revenue", "customer_name", n)


def shipment_status_distribution(wh: Warehouse, year=None) -> DataFrame:
    """Shipment rows and percent of all kept rows per status, largest first."""
    counts = shipments(wh, year).groupBy("shipment_status").agg(F.count("*").alias("shipment_count"))
    return with_share(counts, "shipment_count").orderBy(
        F.col("shipment_count").desc(), F.col("shipment_status").asc_nulls_first()
    )


def _lead_days(df: DataFrame) -> DataFrame:
    return df.withColumn("days", days_between(F.col("order_date"), F.col("ship_date")))


def _mean_days(total: str, count: str) -> F.Column:
    return mean_half_up(F.col(total), F.col(count), 6, MEAN_DAYS)


def courier_lead_time(wh: Warehouse, year=None) -> DataFrame:
    """Mean order-to-ship days per courier over shipped rows, fastest first, no limit."""
    shipped = _lead_days(shipments(wh, year).where(F.col("ship_date").isNotNull()))
    per_courier = shipped.groupBy("courier").agg(F.sum("days").alias("t"), F.count("days").alias("n"))
    return per_courier.select("courier", _mean_days("t", "n").alias("avg_days")).orderBy(
        F.col("avg_days").asc_nulls_first(), F.col("courier").asc_nulls_first()
    )


def _employee_name_delivery(wh: Warehouse, shipped: DataFrame, keys: list[str]) -> DataFrame:
    per_employee = shipped.groupBy(*keys, "employee_id").agg(
        F.count("*").alias("c"), F.sum("days").alias("t"), F.count("days").alias("n")
    )
    per_name = (
        per_employee.join(wh.dim_employee.select("employee_id", "employee_name"), "employee_id")
        .groupBy(*keys, "employee_name")
        .agg(F.sum("c").alias("shipment_count"), F.sum("t").alias("t"), F.sum("n").alias("n"))
    )
    return per_name.select(*keys, "employee_name", "shipment_count", _mean_days("t", "n").alias("avg_days"))


def employee_delivery_performance(wh: Warehouse, year=None, top_n_rows=10) -> DataFrame:
    """Top employee names by shipped rows, with mean lead days; a null order date counts but is not averaged."""
    n = check_top_n(top_n_rows)
    shipped = _lead_days(shipments(wh, year).where(F.col("ship_date").isNotNull()))
    return top_n(_employee_name_delivery(wh, shipped, []), "shipment_count", "employee_name", n)


def rating_distribution(wh: Warehouse, year=None) -> DataFrame:
    """Count and percent per non-null rating value, lowest first; out-of-range values kept."""
    rated = with_order_date(wh, wh.fact_rating.where(F.col("rating").isNotNull()), year)
    counts = rated.groupBy("rating").agg(F.count("*").alias("rating_count"))
    return with_share(counts, "rating_count").orderBy("rating")


def available_years(wh: Warehouse, ordered: bool = True) -> DataFrame:
    """Distinct calendar years of dated orders, newest first, with or without sales."""
    years = (
        wh.dim_order.where(F.col("order_date").isNotNull())
        .select(year_of(F.col("order_date")).alias("year"))
        .distinct()
    )
    return years.orderBy(F.col("year").desc()) if ordered else years


def latest_year(wh: Warehouse) -> DataFrame:
    """The newest order year (null when no order is dated): the dashboard's default period."""
    return wh.dim_order.agg(F.max(year_of(F.col("order_date"))).cast("int").alias("year"))


# ---------------------------------------------------------------- per-year and drill-down reports


def category_monthly_revenue(wh: Warehouse, year=None) -> DataFrame:
    """Revenue and distinct products per (order month, category name)."""
    lines = sales_lines(wh, year).withColumn("month", month_of(F.col("order_date")))
    return (
        _per_product(lines, ["month"])
        .join(product_categories(wh), "product_id")
        .groupBy("month", "category_name")
        .agg(_money_sum("product_revenue").alias("revenue"), F.count("*").alias("product_count"))
    )


def _dated(df: DataFrame) -> DataFrame:
    return df.where(F.col("order_date").isNotNull()).withColumn("year", year_of(F.col("order_date")))


def top_customers_by_year(wh: Warehouse, top_n_rows=10) -> DataFrame:
    """Top customer names by spend within each order year, ranked 1..top_n."""
    n = check_top_n(top_n_rows)
    per_year = _customer_name_revenue(wh, _dated(sales_lines(wh)), ["year"])
    return top_n_per_group(per_year, ["year"], "revenue", "customer_name", n).select(
        "year", "rank", "customer_name", "revenue", "order_count"
    )


def shipment_status_by_year(wh: Warehouse) -> DataFrame:
    """Shipment status counts and shares within each order year (undated orders form a null year)."""
    counts = (
        shipments(wh)
        .withColumn("year", year_of(F.col("order_date")))
        .groupBy("year", "shipment_status")
        .agg(F.count("*").alias("shipment_count"))
    )
    return with_share(counts, "shipment_count", ["year"])


def courier_lead_time_by_year(wh: Warehouse) -> DataFrame:
    """Mean order-to-ship days per (order year, courier) over rows with both dates."""
    shipped = _lead_days(_dated(shipments(wh).where(F.col("ship_date").isNotNull())))
    per = shipped.groupBy("year", "courier").agg(F.count("*").alias("shipments"), F.sum("days").alias("t"))
    return per.select("year", "courier", "shipments", _mean_days("t", "shipments").alias("avg_days"))


def employee_performance_by_year(wh: Warehouse, top_n_rows=10) -> DataFrame:
    """Top employee names by shipped rows within each order year, with mean lead days."""
    n = check_top_n(top_n_rows)
    shipped = _lead_days(_dated(shipments(wh).where(F.col("ship_date").isNotNull())))
    per_year = _employee_name_delivery(wh, shipped, ["year"])
    return top_n_per_group(per_year, ["year"], "shipment_count", "employee_name", n).select(
        "year", "rank", "employee_name", "shipment_count", "avg_days"
    )


def rating_distribution_by_year(wh: Warehouse) -> DataFrame:
    """Rating counts and shares within each order year."""
    rated = _dated(wh.fact_rating.where(F.col("rating").isNotNull()).join(orders(wh), "order_id"))
    counts = rated.groupBy("year", "rating").agg(F.count("*").alias("rating_count"))
    return with_share(counts, "rating_count", ["year"])


def rating_by_courier(wh: Warehouse) -> DataFrame:
    """Mean rating per courier, pairing each rating with every distinct courier of its order."""
    per_order = (
        wh.fact_rating.where(F.col("rating").isNotNull())
        .join(wh.dim_order.select("order_id"), "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.count("*").alias("c"), F.sum("rating").alias("t"))
    )
    couriers = wh.fact_shipment.select("order_id", "courier").distinct()
    per_courier = (
        per_order.join(couriers, "order_id")
        .groupBy("courier")
        .agg(F.sum("c").alias("ratings"), F.sum("t").alias("t"))
    )
    return per_courier.select("courier", "ratings", mean_half_up(F.col("t"), F.col("ratings"), 6, MEAN_DAYS).alias("avg_rating"))


def category_revenue_reconciliation(wh: Warehouse) -> DataFrame:
    """Per order year: total revenue, revenue reaching a category, and the difference lost to broken hierarchy."""
    lines = sales_lines(wh).withColumn("year", year_of(F.col("order_date")))
    per_product = _per_product(lines, ["year"])
    flagged = per_product.join(
        product_categories(wh).select("product_id", F.lit(True).alias("categorized")), "product_id", "left"
    )
    zero = F.lit(0).cast(MONEY_SUM)
    sums = flagged.groupBy("year").agg(
        F.coalesce(_money_sum("product_revenue"), zero).alias("total_revenue"),
        F.coalesce(
            F.sum(F.when(F.col("categorized"), F.col("product_revenue"))).cast(MONEY_SUM), zero
        ).alias("categorized_revenue"),
    )
    return sums.withColumn(
        "uncategorized_revenue", (F.col("total_revenue") - F.col("categorized_revenue")).cast(MONEY_SUM)
    )


def line_total_mismatches(wh: Warehouse) -> DataFrame:
    """Distinct sales lines whose typed-in total differs from quantity x unit price."""
    s = wh.fact_sales.select("sale_id", "quantity", "unit_price", "line_total").where(
        F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & F.col("line_total").isNotNull()
    )
    expected = (F.col("quantity") * F.col("unit_price")).cast(MONEY_SUM)
    return (
        s.where(F.col("line_total") != expected)
        .distinct()
        .withColumn("expected_total", expected)
        .withColumn("difference", (F.col("line_total") - F.col("expected_total")).cast(MONEY_SUM))
    )


def courier_status_mix(wh: Warehouse, year=None) -> DataFrame:
    """Shipment rows per (courier, status) with their share of the courier's rows: who delays or returns most."""
    counts = shipments(wh, year).groupBy("courier", "shipment_status").agg(F.count("*").alias("shipment_count"))
    return with_share(counts, "shipment_count", ["courier"])


def sale_status_revenue(wh: Warehouse) -> DataFrame:
    """Lines and revenue per (order year, sale status as stored): how much headline revenue is cancelled or pending."""
    lines = sales_lines(wh).withColumn("year", year_of(F.col("order_date")))
    return lines.groupBy("year", "sale_status").agg(
        F.count("*").alias("line_count"), _money_sum("line_total").alias("revenue")
    )


def orders_without_shipment(wh: Warehouse) -> DataFrame:
    """Orders that have sales lines but no shipment row: the delivery backlog, with the order's lines and revenue."""
    per_order = wh.fact_sales.groupBy("order_id").agg(
        F.count("*").alias("line_count"), _money_sum("line_total").alias("revenue")
    )
    shipped = wh.fact_shipment.select("order_id")
    return (
        per_order.join(wh.dim_order.select("order_id", "order_date"), "order_id")
        .join(shipped, "order_id", "left_anti")
        .select("order_id", "order_date", "line_count", "revenue")
    )


# ---------------------------------------------------------------- expected results as DuckDB SQL, for tests


def _duck_half_up(numerator: str, denominator: str, scale: int, out_type: str) -> str:
    """Exact half-up division in DuckDB SQL for an integer-valued numerator expression."""
    a = f"(CAST({numerator} AS HUGEINT))"
    return (
        f"CAST(CAST(sign({a}) * ((2 * abs({a}) + ({denominator})) // (2 * ({denominator}))) AS DECIMAL(38,0))"
        f" * CAST({10 ** -scale:.{scale}f} AS DECIMAL(38,{scale})) AS {out_type})"
    )


_AVG_ORDER_VALUE_SQL = _duck_half_up("revenue * 100 * 10000", "order_count", 6, "DECIMAL(32,6)")

SALES_KPIS_SQL = f"""
WITH t AS (
  SELECT sum(s.line_total) AS revenue, count(DISTINCT s.order_id) AS order_count
  FROM fact_sales s JOIN dim_order o ON s.order_id = o.order_id
)
SELECT CAST(coalesce(revenue, 0) AS DECIMAL(28,2)) AS revenue,
       CAST(CASE WHEN revenue IS NULL THEN 0 ELSE order_count END AS BIGINT) AS order_count,
       CASE WHEN revenue IS NULL THEN CAST(0 AS DECIMAL(32,6)) ELSE {_AVG_ORDER_VALUE_SQL} END AS avg_order_value
FROM t
"""

YEARLY_KPIS_SQL = f"""
WITH y AS (SELECT DISTINCT CAST(year(order_date) AS INT) AS year FROM dim_order WHERE order_date IS NOT NULL),
k AS (
  SELECT CAST(year(o.order_date) AS INT) AS year, sum(s.line_total) AS revenue,
         count(DISTINCT s.order_id) AS order_count
  FROM fact_sales s JOIN dim_order o ON s.order_id = o.order_id
  WHERE o.order_date IS NOT NULL GROUP BY 1
)
SELECT y.year, CAST(coalesce(k.revenue, 0) AS DECIMAL(28,2)) AS revenue,
       CAST(CASE WHEN k.revenue IS NULL THEN 0 ELSE k.order_count END AS BIGINT) AS order_count,
       CASE WHEN k.revenue IS NULL THEN CAST(0 AS DECIMAL(32,6)) ELSE {_AVG_ORDER_VALUE_SQL} END AS avg_order_value
FROM y LEFT JOIN k ON y.year = k.year
"""

MONTHLY_SALES_TREND_SQL = """
SELECT strftime(o.order_date, '%Y-%m') AS month, CAST(sum(s.line_total) AS DECIMAL(28,2)) AS revenue,
       CAST(count(DISTINCT s.order_id) AS BIGINT) AS order_count
FROM fact_sales s JOIN dim_order o ON s.order_id = o.order_id
GROUP BY 1
"""

SALES_BY_CATEGORY_SQL = """
SELECT c.category_name, CAST(sum(s.line_total) AS DECIMAL(28,2)) AS revenue,
       CAST(count(DISTINCT s.product_id) AS BIGINT) AS product_count
FROM fact_sales s
JOIN dim_order o ON s.order_id = o.order_id
JOIN dim_product p ON s.product_id = p.product_id
JOIN dim_subcategory sc ON p.subcategory_id = sc.subcategory_id
JOIN dim_category c ON sc.category_id = c.category_id
GROUP BY 1
ORDER BY revenue DESC NULLS LAST, c.category_name ASC NULLS FIRST
LIMIT 10
"""

SALES_BY_BRAND_SQL = """
SELECT p.brand, CAST(sum(s.line_total) AS DECIMAL(28,2)) AS revenue,
       CAST(count(DISTINCT s.product_id) AS BIGINT) AS product_count
FROM fact_sales s
JOIN dim_order o ON s.order_id = o.order_id
JOIN dim_product p ON s.product_id = p.product_id
GROUP BY 1
ORDER BY revenue DESC NULLS LAST, p.brand ASC NULLS FIRST
LIMIT 10
"""

TOP_CUSTOMERS_SQL = """
SELECT c.customer_name, CAST(sum(s.line_total) AS DECIMAL(28,2)) AS revenue,
       CAST(count(DISTINCT s.order_id) AS BIGINT) AS order_count
FROM fact_sales s
JOIN dim_order o ON s.order_id = o.order_id
JOIN dim_customer c ON s.customer_id = c.customer_id
GROUP BY 1
ORDER BY revenue DESC NULLS LAST, c.customer_name ASC NULLS FIRST
LIMIT 10
"""

_PCT_SQL = _duck_half_up("n * 100 * 100", "total", 2, "DECIMAL(5,2)")

SHIPMENT_STATUS_DISTRIBUTION_SQL = f"""
WITH g AS (
  SELECT h.shipment_status, count(*) AS n
  FROM fact_shipment h JOIN dim_order o ON h.order_id = o.order_id GROUP BY 1
), t AS (SELECT *, sum(n) OVER () AS total FROM g)
SELECT shipment_status, CAST(n AS BIGINT) AS shipment_count, {_PCT_SQL} AS pct FROM t
"""

_MEAN_DAYS_SQL = _duck_half_up("t * 1000000", "n", 6, "DECIMAL(14,6)")

COURIER_LEAD_TIME_SQL = f"""
WITH g AS (
  SELECT h.courier, sum(h.ship_date - o.order_date) AS t, count(h.ship_date - o.order_date) AS n
  FROM fact_shipment h JOIN dim_order o ON h.order_id = o.order_id
  WHERE h.ship_date IS NOT NULL GROUP BY 1
)
SELECT courier, CASE WHEN n > 0 THEN {_MEAN_DAYS_SQL} END AS avg_days FROM g
"""

EMPLOYEE_DELIVERY_PERFORMANCE_SQL = f"""
WITH g AS (
  SELECT e.employee_name, count(*) AS c, sum(h.ship_date - o.order_date) AS t,
         count(h.ship_date - o.order_date) AS n
  FROM fact_shipment h
  JOIN dim_employee e ON h.employee_id = e.employee_id
  JOIN dim_order o ON h.order_id = o.order_id
  WHERE h.ship_date IS NOT NULL GROUP BY 1
)
SELECT employee_name, CAST(c AS BIGINT) AS shipment_count,
       CASE WHEN n > 0 THEN {_MEAN_DAYS_SQL} END AS avg_days
FROM g ORDER BY c DESC, employee_name ASC NULLS FIRST LIMIT 10
"""

RATING_DISTRIBUTION_SQL = f"""
WITH g AS (
  SELECT r.rating, count(*) AS n FROM fact_rating r JOIN dim_order o ON r.order_id = o.order_id
  WHERE r.rating IS NOT NULL GROUP BY 1
), t AS (SELECT *, sum(n) OVER () AS total FROM g)
SELECT CAST(rating AS INT) AS rating, CAST(n AS BIGINT) AS rating_count, {_PCT_SQL} AS pct FROM t
"""

AVAILABLE_YEARS_SQL = """
SELECT DISTINCT CAST(year(order_date) AS INT) AS year FROM dim_order WHERE order_date IS NOT NULL
"""

LATEST_YEAR_SQL = """
SELECT CAST(max(year(order_date)) AS INT) AS year FROM dim_order
"""

CATEGORY_MONTHLY_REVENUE_SQL = """
SELECT strftime(o.order_date, '%Y-%m') AS month, c.category_name,
       CAST(sum(s.line_total) AS DECIMAL(28,2)) AS revenue, CAST(count(DISTINCT s.product_id) AS BIGINT) AS product_count
FROM fact_sales s
JOIN dim_order o ON s.order_id = o.order_id
JOIN dim_product p ON s.product_id = p.product_id
JOIN dim_subcategory sc ON p.subcategory_id = sc.subcategory_id
JOIN dim_category c ON sc.category_id = c.category_id
GROUP BY 1, 2
"""

TOP_CUSTOMERS_BY_YEAR_SQL = """
WITH g AS (
  SELECT CAST(year(o.order_date) AS INT) AS year, c.customer_name, sum(s.line_total) AS revenue,
         count(DISTINCT s.order_id) AS order_count
  FROM fact_sales s
  JOIN dim_order o ON s.order_id = o.order_id
  JOIN dim_customer c ON s.customer_id = c.customer_id
  WHERE o.order_date IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY revenue DESC NULLS LAST, customer_name ASC NULLS FIRST) AS rk
  FROM g
)
SELECT year, CAST(rk AS INT) AS rank, customer_name, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CAST(order_count AS BIGINT) AS order_count
FROM r WHERE rk <= 10
"""

SHIPMENT_STATUS_BY_YEAR_SQL = f"""
WITH g AS (
  SELECT CAST(year(o.order_date) AS INT) AS year, h.shipment_status, count(*) AS n
  FROM fact_shipment h JOIN dim_order o ON h.order_id = o.order_id GROUP BY 1, 2
), t AS (SELECT *, sum(n) OVER (PARTITION BY year) AS total FROM g)
SELECT year, shipment_status, CAST(n AS BIGINT) AS shipment_count, {_PCT_SQL} AS pct FROM t
"""

COURIER_LEAD_TIME_BY_YEAR_SQL = f"""
WITH g AS (
  SELECT CAST(year(o.order_date) AS INT) AS year, h.courier, count(*) AS n, sum(h.ship_date - o.order_date) AS t
  FROM fact_shipment h JOIN dim_order o ON h.order_id = o.order_id
  WHERE h.ship_date IS NOT NULL AND o.order_date IS NOT NULL GROUP BY 1, 2
)
SELECT year, courier, CAST(n AS BIGINT) AS shipments, {_MEAN_DAYS_SQL} AS avg_days FROM g
"""

EMPLOYEE_PERFORMANCE_BY_YEAR_SQL = f"""
WITH g AS (
  SELECT CAST(year(o.order_date) AS INT) AS year, e.employee_name, count(*) AS n,
         sum(h.ship_date - o.order_date) AS t
  FROM fact_shipment h
  JOIN dim_employee e ON h.employee_id = e.employee_id
  JOIN dim_order o ON h.order_id = o.order_id
  WHERE h.ship_date IS NOT NULL AND o.order_date IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY n DESC, employee_name ASC NULLS FIRST) AS rk FROM g
)
SELECT year, CAST(rk AS INT) AS rank, employee_name, CAST(n AS BIGINT) AS shipment_count, {_MEAN_DAYS_SQL} AS avg_days
FROM r WHERE rk <= 10
"""

RATING_DISTRIBUTION_BY_YEAR_SQL = f"""
WITH g AS (
  SELECT CAST(year(o.order_date) AS INT) AS year, r.rating, count(*) AS n
  FROM fact_rating r JOIN dim_order o ON r.order_id = o.order_id
  WHERE r.rating IS NOT NULL AND o.order_date IS NOT NULL GROUP BY 1, 2
), t AS (SELECT *, sum(n) OVER (PARTITION BY year) AS total FROM g)
SELECT year, CAST(rating AS INT) AS rating, CAST(n AS BIGINT) AS rating_count, {_PCT_SQL} AS pct FROM t
"""

_MEAN_RATING_SQL = _duck_half_up("t * 1000000", "n", 6, "DECIMAL(14,6)")

RATING_BY_COURIER_SQL = f"""
WITH pairs AS (
  SELECT r.rating, c.courier
  FROM fact_rating r
  JOIN (SELECT DISTINCT order_id, courier FROM fact_shipment) c ON r.order_id = c.order_id
  WHERE r.rating IS NOT NULL AND r.order_id IN (SELECT order_id FROM dim_order)
), g AS (SELECT courier, count(*) AS n, sum(rating) AS t FROM pairs GROUP BY 1)
SELECT courier, CAST(n AS BIGINT) AS ratings, {_MEAN_RATING_SQL} AS avg_rating FROM g
"""

CATEGORY_REVENUE_RECONCILIATION_SQL = """
WITH l AS (
  SELECT CAST(year(o.order_date) AS INT) AS year, s.line_total,
         s.product_id IN (
           SELECT p.product_id FROM dim_product p
           JOIN dim_subcategory sc ON p.subcategory_id = sc.subcategory_id
           JOIN dim_category c ON sc.category_id = c.category_id
         ) AS categorized
  FROM fact_sales s JOIN dim_order o ON s.order_id = o.order_id
)
SELECT year, CAST(coalesce(sum(line_total), 0) AS DECIMAL(28,2)) AS total_revenue,
       CAST(coalesce(sum(CASE WHEN categorized THEN line_total END), 0) AS DECIMAL(28,2)) AS categorized_revenue,
       CAST(coalesce(sum(line_total), 0) - coalesce(sum(CASE WHEN categorized THEN line_total END), 0)
            AS DECIMAL(28,2)) AS uncategorized_revenue
FROM l GROUP BY 1
"""

COURIER_STATUS_MIX_SQL = f"""
WITH g AS (
  SELECT h.courier, h.shipment_status, count(*) AS n
  FROM fact_shipment h JOIN dim_order o ON h.order_id = o.order_id GROUP BY 1, 2
), t AS (SELECT *, sum(n) OVER (PARTITION BY courier) AS total FROM g)
SELECT courier, shipment_status, CAST(n AS BIGINT) AS shipment_count, {_PCT_SQL} AS pct FROM t
"""

SALE_STATUS_REVENUE_SQL = """
SELECT CAST(year(o.order_date) AS INT) AS year, s.sale_status, CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(s.line_total) AS DECIMAL(28,2)) AS revenue
FROM fact_sales s JOIN dim_order o ON s.order_id = o.order_id GROUP BY 1, 2
"""

ORDERS_WITHOUT_SHIPMENT_SQL = """
SELECT o.order_id, o.order_date, CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(s.line_total) AS DECIMAL(28,2)) AS revenue
FROM fact_sales s JOIN dim_order o ON s.order_id = o.order_id
WHERE o.order_id NOT IN (SELECT order_id FROM fact_shipment WHERE order_id IS NOT NULL)
GROUP BY 1, 2
"""

LINE_TOTAL_MISMATCHES_SQL = """
SELECT DISTINCT sale_id, quantity, unit_price, line_total,
       CAST(quantity * unit_price AS DECIMAL(28,2)) AS expected_total,
       CAST(line_total - CAST(quantity * unit_price AS DECIMAL(28,2)) AS DECIMAL(28,2)) AS difference
FROM fact_sales
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND line_total IS NOT NULL
  AND line_total <> quantity * unit_price
"""


# ---------------------------------------------------------------- jobs over a folder of tables


def _wh(spark: SparkSession, path: str) -> Warehouse:
    return Warehouse.load(spark, path)


def run_sales_kpis(spark: SparkSession, path: str) -> DataFrame:
    return sales_kpis(_wh(spark, path))


def run_yearly_kpis(spark: SparkSession, path: str) -> DataFrame:
    return yearly_kpis(_wh(spark, path))


def run_monthly_sales_trend(spark: SparkSession, path: str) -> DataFrame:
    return monthly_sales_trend(_wh(spark, path))


def run_sales_by_category(spark: SparkSession, path: str) -> DataFrame:
    return sales_by_category(_wh(spark, path))


def run_sales_by_brand(spark: SparkSession, path: str) -> DataFrame:
    return sales_by_brand(_wh(spark, path))


def run_top_customers(spark: SparkSession, path: str) -> DataFrame:
    return top_customers(_wh(spark, path))


def run_shipment_status_distribution(spark: SparkSession, path: str) -> DataFrame:
    return shipment_status_distribution(_wh(spark, path))


def run_courier_lead_time(spark: SparkSession, path: str) -> DataFrame:
    return courier_lead_time(_wh(spark, path))


def run_employee_delivery_performance(spark: SparkSession, path: str) -> DataFrame:
    return employee_delivery_performance(_wh(spark, path))


def run_rating_distribution(spark: SparkSession, path: str) -> DataFrame:
    return rating_distribution(_wh(spark, path))


def run_available_years(spark: SparkSession, path: str) -> DataFrame:
    return available_years(_wh(spark, path))


def run_latest_year(spark: SparkSession, path: str) -> DataFrame:
    return latest_year(_wh(spark, path))


def run_category_monthly_revenue(spark: SparkSession, path: str) -> DataFrame:
    return category_monthly_revenue(_wh(spark, path))


def run_top_customers_by_year(spark: SparkSession, path: str) -> DataFrame:
    return top_customers_by_year(_wh(spark, path))


def run_shipment_status_by_year(spark: SparkSession, path: str) -> DataFrame:
    return shipment_status_by_year(_wh(spark, path))


def run_courier_lead_time_by_year(spark: SparkSession, path: str) -> DataFrame:
    return courier_lead_time_by_year(_wh(spark, path))


def run_employee_performance_by_year(spark: SparkSession, path: str) -> DataFrame:
    return employee_performance_by_year(_wh(spark, path))


def run_rating_distribution_by_year(spark: SparkSession, path: str) -> DataFrame:
    return rating_distribution_by_year(_wh(spark, path))


def run_rating_by_courier(spark: SparkSession, path: str) -> DataFrame:
    return rating_by_courier(_wh(spark, path))


def run_category_revenue_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    return category_revenue_reconciliation(_wh(spark, path))


def run_line_total_mismatches(spark: SparkSession, path: str) -> DataFrame:
    return line_total_mismatches(_wh(spark, path))


def run_courier_status_mix(spark: SparkSession, path: str) -> DataFrame:
    return courier_status_mix(_wh(spark, path))


def run_sale_status_revenue(spark: SparkSession, path: str) -> DataFrame:
    return sale_status_revenue(_wh(spark, path))


def run_orders_without_shipment(spark: SparkSession, path: str) -> DataFrame:
    return orders_without_shipment(_wh(spark, path))
