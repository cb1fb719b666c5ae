"""Repairs of reference data: orders that facts refer to but nobody stored, and labels spelled in several ways."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokodata.plans.quality import tidied
from tokodata.sources.files import new_run_dir, read_back, write_concurrently, write_table
from tokodata.sources.warehouse import Warehouse

# the columns that reports group by
LABELS = {
    "dim_category": ("category_name",),
    "dim_product": ("brand",),
    "dim_customer": ("customer_name",),
    "dim_employee": ("employee_name",),
    "fact_shipment": ("courier", "shipment_status"),
}


def missing_orders(wh: Warehouse) -> DataFrame:
    """order_id and order_date of every order that sales, shipments or ratings name but dim_order lacks.

    The date is the one on most of the order's sales lines, the earliest of
    equals; null without a dated line, as a ship date says nothing about it.
    Lines are counted per order and date before they meet the stored orders.
    """
    dates = wh.fact_sales.groupBy("order_id", F.col("sale_date").alias("order_date")).agg(F.count("*").alias("lines"))
    undated = [
        f.select("order_id").distinct().select("order_id", F.lit(None).cast("date").alias("order_date"), F.lit(0).cast("long").alias("lines"))
        for f in (wh.fact_shipment, wh.fact_rating)
    ]
    named = reduce(DataFrame.unionByName, undated, dates).where("order_id is not null")
    most = F.when(F.col("order_date").isNotNull(), F.struct("lines", -F.unix_date("order_date")))
    unknown = named.join(wh.dim_order.select("order_id"), "order_id", "left_anti")
    return unknown.groupBy("order_id").agg(F.max_by("order_date", most).alias("order_date"))


def recover_missing_orders(wh: Warehouse, target: str) -> dict[str, str]:
    """Write the `missing` orders, and `dim_order` with its stored rows and these, under target."""
    spark = wh.dim_order.sparkSession
    missing = write_table(missing_orders(wh), f"{target}/missing")
    completed = wh.dim_order.unionByName(read_back(spark, missing))
    return {"missing": missing, "dim_order": write_table(completed, f"{target}/dim_order")}


def label_spellings(wh: Warehouse) -> DataFrame:
    """Every stored spelling of every label: table_name, column_name, spelling, standard and rows.

    Spellings that differ only in case, white space or Unicode composition are
    one label. Its standard is the tidied form, case kept, that most rows have;
    of equals, the first in code-point order.
    """
    counted = [
        wh.table(table).where(F.col(c).isNotNull()).groupBy(F.col(c).alias("spelling")).agg(F.count("*").alias("rows"))
        .select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "spelling", "rows")
        for table, columns in LABELS.items()
        for c in columns
    ]
    spellings = reduce(DataFrame.unionByName, counted).withColumn("tidy", tidied(F.col("spelling")))
    spellings = spellings.withColumn("label", F.lower("tidy"))
    label = ["table_name", "column_name", "label"]
    forms = spellings.groupBy(*label, "tidy").agg(F.sum("rows").alias("n"))
    standard = forms.groupBy(*label).agg(F.min(F.struct(-F.col("n"), "tidy"))["tidy"].alias("standard"))
    return spellings.join(standard, label).select("table_name", "column_name", "spelling", "standard", "rows")


def standardize_labels(wh: Warehouse, target: str) -> dict[str, str]:
    """Write `spellings` (see label_spellings) and the five tables with each label in its standard spelling under target."""
    spark = wh.dim_product.sparkSession
    written = {"spellings": write_table(label_spellings(wh), f"{target}/spellings")}
    changed = read_back(spark, written["spellings"]).where("spelling != standard")
    corrected = {}
    for name, labels in LABELS.items():
        table = wh.table(name)
        columns = table.columns
        for label in labels:
            mine = changed.where((F.col("table_name") == name) & (F.col("column_name") == label))
            table = table.join(mine.select(F.col("spelling").alias(label), F.col("standard").alias(f"_{label}")), label, "left")
        table = table.select(*(F.coalesce(f"_{c}", c).alias(c) if c in labels else c for c in columns))
        corrected[name] = (table, f"{target}/{name}")
    return written | write_concurrently(corrected)


# ---------------------------------------------------------------- expected result as DuckDB SQL, for tests

RECOVER_MISSING_ORDERS_SQL = """
WITH named AS (SELECT order_id FROM fact_sales UNION SELECT order_id FROM fact_shipment UNION SELECT order_id FROM fact_rating),
dates AS (SELECT order_id, sale_date, count(*) AS n FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY ALL)
SELECT order_id, first(sale_date ORDER BY n DESC, sale_date) AS order_date
FROM named LEFT JOIN dates USING (order_id)
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM dim_order WHERE order_id IS NOT NULL) GROUP BY order_id
"""


def run_recover_missing_orders(spark: SparkSession, path: str) -> DataFrame:
    written = recover_missing_orders(Warehouse.load(spark, path), new_run_dir(spark, "missing-orders"))
    return read_back(spark, written["missing"])


def run_standardize_labels(spark: SparkSession, path: str) -> DataFrame:
    return read_back(spark, standardize_labels(Warehouse.load(spark, path), new_run_dir(spark, "labels"))["spellings"])
