"""Table listings, product search and the load report.

Listings return whole tables as stored: no sort, no pagination, no join, so
orphan lines show. Search is one scan-and-filter stage with no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokodata.schema import WAREHOUSE_TABLES
from tokodata.sources.warehouse import Warehouse, conform, read_raw

SEARCH_COLUMNS = ("product_id", "product_name", "brand", "subcategory_id")


def like_contains(term: str) -> str:
    """A LIKE pattern matching text that contains `term`.

    '%' and '_' in the term stay wildcards; every other character, backslash
    included, matches itself (LIKE's escape character is doubled).
    """
    return "%" + term.replace("\\", "\\\\") + "%"


def search_products(
    wh: Warehouse,
    product_id: str | None = None,
    product_name: str | None = None,
    brand: str | None = None,
    subcategory_id: str | None = None,
    case_sensitive: bool = False,
) -> DataFrame:
    """Products whose columns contain every given term; all products without terms.

    Case is ignored unless `case_sensitive`, for databases that tell it apart.

    Terms are trimmed and an empty term is no filter; a null column never matches.
    """
    terms = dict(zip(SEARCH_COLUMNS, (product_id, product_name, brand, subcategory_id)))
    result = wh.dim_product.select(*SEARCH_COLUMNS)
    for column, term in terms.items():
        if term is None:
            continue
        term = str(term).strip()
        if not term:
            continue
        spelled = (lambda c: c) if case_sensitive else F.lower
        result = result.where(F.col(column).isNotNull() & F.like(spelled(F.col(column)), spelled(F.lit(like_contains(term)))))
    return result


def list_customers(wh: Warehouse) -> DataFrame:
    return wh.dim_customer.select("customer_id", "customer_name", "email", "address", "phone")


def list_employees(wh: Warehouse) -> DataFrame:
    return wh.dim_employee.select("employee_id", "employee_name", "job_title", "phone")


def list_sales(wh: Warehouse) -> DataFrame:
    """Every stored sales line, date as 'yyyy-MM-dd' text."""
    s = wh.fact_sales
    return s.withColumn("sale_date", F.date_format("sale_date", "yyyy-MM-dd"))


def load_report(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Read the nine tables with their schemas and count the stored rows of each.

    Columns whose stored type differs from the spec are counted too, which
    forces every value through its checked conversion: a value that cannot take
    its type fails the job instead of being pruned away unseen.
    """
    parts = []
    for spec in WAREHOUSE_TABLES:
        raw = read_raw(spark, root, spec, fmt)
        df = conform(raw, spec)
        raw_types = {spec.legacy_columns.get(f.name, f.name): f.dataType for f in raw.schema.fields}
        converted = [c for c, t in spec.columns if c in raw_types and raw_types[c] != t]
        row_count = F.count("*")
        if converted:
            # least(0, counts) is always 0, but computing it evaluates every conversion.
            row_count = row_count + F.least(F.lit(0), *[F.count(F.col(c)) for c in converted])
        parts.append(df.agg(row_count.cast("bigint").alias("row_count")).select(
            F.lit(spec.name).alias("table_name"), "row_count"
        ))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- expected results as DuckDB SQL, for tests

SEARCH_PRODUCTS_SQL = "SELECT product_id, product_name, brand, subcategory_id FROM dim_product"

LIST_CUSTOMERS_SQL = "SELECT customer_id, customer_name, email, address, phone FROM dim_customer"

LIST_EMPLOYEES_SQL = "SELECT employee_id, employee_name, job_title, phone FROM dim_employee"

LIST_SALES_SQL = """
SELECT sale_id, product_id, customer_id, order_id, quantity, unit_price, line_total,
       strftime(sale_date, '%Y-%m-%d') AS sale_date, sale_status
FROM fact_sales
"""

LOAD_WAREHOUSE_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {s.name}" for s in WAREHOUSE_TABLES
)


# ---------------------------------------------------------------- jobs over a folder of tables


def run_search_products(spark: SparkSession, path: str) -> DataFrame:
    return search_products(Warehouse.load(spark, path))


def run_list_customers(spark: SparkSession, path: str) -> DataFrame:
    return list_customers(Warehouse.load(spark, path))


def run_list_employees(spark: SparkSession, path: str) -> DataFrame:
    return list_employees(Warehouse.load(spark, path))


def run_list_sales(spark: SparkSession, path: str) -> DataFrame:
    return list_sales(Warehouse.load(spark, path))


def run_load_warehouse(spark: SparkSession, path: str) -> DataFrame:
    return load_report(spark, path)
