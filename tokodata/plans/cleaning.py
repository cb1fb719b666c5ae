"""A sales table to rely on: one row per sale, with the lines that can't be repaired set aside.

Two things are repaired, since they lose nothing: the spelling of a status, and
rows stored several times. Everything else that is wrong with a line is named as
a reason, and the line is kept apart for someone to look at.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokodata.operators.key_filter import split_by_keys
from tokodata.schema import FACT_SALES, SALE_STATUSES
from tokodata.sources.files import new_run_dir, read_back, write_concurrently, write_table
from tokodata.sources.warehouse import Warehouse

CONFLICT = "conflicting_rows"


def standard_status(status: Column) -> Column:
    """The status as the sales form spells it, if only case and surrounding white space differ."""
    bare = F.lower(F.regexp_replace(status, r"(?U)^\s+|\s+\z", ""))
    spelled = status
    for name in SALE_STATUSES:
        spelled = F.when(bare == name.lower(), F.lit(name)).otherwise(spelled)
    return spelled


def check_sales(wh: Warehouse) -> DataFrame:
    """Every distinct sales row in standard spelling, with `reasons`: the columns that are wrong and conflicting_rows.

    A reference is wrong when it is null or its row is missing, a quantity below
    1, an amount when it is null or negative. Rows of one sale id that differ
    conflict, all of them. Only sales that are stored several times or may refer
    to a missing row meet other rows; the rest are checked where they are read.
    """
    columns, sales = FACT_SALES.column_names, wh.fact_sales
    unknown = {
        column: sales.select(column).distinct().join(wh.table(table).select(column), column, "left_anti")
        for column, table in FACT_SALES.references
    }
    doubts = [sales.groupBy("sale_id").count().where("count > 1").select("sale_id")]
    doubts += [split_by_keys(sales.select("sale_id", c), c, ids)[0].select("sale_id") for c, ids in unknown.items()]
    spelled = sales.withColumn("sale_status", standard_status(F.col("sale_status"))).select(*columns)
    doubtful, single = split_by_keys(spelled, "sale_id", reduce(DataFrame.unionByName, doubts))
    doubtful = doubtful.repartition("sale_id").distinct()
    doubtful = doubtful.withColumn("_versions", F.count("*").over(Window.partitionBy("sale_id")))
    for column, ids in unknown.items():
        doubtful = doubtful.join(ids.withColumn(f"_{column}", F.lit(True)), column, "left")
    rows = doubtful.unionByName(single, allowMissingColumns=True)
    wrong = {
        "quantity": F.coalesce(F.col("quantity") < 1, F.lit(True)),
        "unit_price": F.coalesce(F.col("unit_price") < 0, F.lit(True)),
        "line_total": F.coalesce(F.col("line_total") < 0, F.lit(True)),
        "sale_date": F.col("sale_date").isNull(),
        "sale_status": ~F.coalesce(F.col("sale_status").isin(*SALE_STATUSES), F.lit(False)),
    }
    wrong |= {c: F.col(c).isNull() | F.col(f"_{c}").isNotNull() for c in unknown}
    reasons = [F.when(F.col("_versions") > 1, F.lit(CONFLICT)), *(F.when(wrong[c], F.lit(c)) for c in columns if c in wrong)]
    return rows.select(*columns, F.array_compact(F.array(*reasons)).alias("reasons"))


def clean_sales_table(wh: Warehouse, target: str) -> dict[str, str]:
    """Write `fact_sales`, the lines without a fault, and `set_aside`, the others with their reasons, under target."""
    spark = wh.fact_sales.sparkSession
    checked = read_back(spark, write_table(check_sales(wh), f"{target}/checked"))
    return write_concurrently(
        {
            "fact_sales": (checked.where(F.size("reasons") == 0).drop("reasons"), f"{target}/fact_sales"),
            "set_aside": (checked.where(F.size("reasons") > 0), f"{target}/set_aside"),
        }
    )


# ---------------------------------------------------------------- expected result as DuckDB SQL, for tests

CLEAN_SALES_TABLE_SQL = r"""
WITH spelled AS (
  SELECT DISTINCT sale_id, product_id, customer_id, order_id, quantity, unit_price, line_total, sale_date,
         CASE lower(regexp_replace(sale_status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
              WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed' WHEN 'cancelled' THEN 'Cancelled'
              ELSE sale_status END AS sale_status
  FROM fact_sales
)
SELECT * FROM spelled
WHERE sale_id IN (SELECT sale_id FROM spelled GROUP BY sale_id HAVING count(*) = 1)
  AND product_id IN (SELECT product_id FROM dim_product) AND customer_id IN (SELECT customer_id FROM dim_customer)
  AND order_id IN (SELECT order_id FROM dim_order) AND quantity >= 1 AND unit_price >= 0 AND line_total >= 0
  AND sale_date IS NOT NULL AND sale_status IN ('Pending', 'Completed', 'Cancelled')
"""


def run_clean_sales_table(spark: SparkSession, path: str) -> DataFrame:
    written = clean_sales_table(Warehouse.load(spark, path), new_run_dir(spark, "clean-sales"))
    return read_back(spark, written["fact_sales"]).select(*FACT_SALES.column_names)
