"""Revenue by the catalogue as it stood when each order was placed, beside today's catalogue.

Editing a product's brand moves its past sales to the new brand in every
report. Here each line also finds the product version that held on its order's
date, so the two can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokodata.functions.dates import month_of
from tokodata.plans.history import DIMENSIONS, dimension_history
from tokodata.schema import DIM_PRODUCT, MONEY_SUM
from tokodata.sources.files import new_run_dir, read_back
from tokodata.sources.warehouse import Warehouse, read_change_log

BRAND = DIM_PRODUCT.column_names.index("brand")


def brand_periods(history: DataFrame, change_log: DataFrame) -> DataFrame:
    """product_id, brand, and the days from `since` until before `until` (null: open) on which the product had it.

    Changes take effect in seq order, so one that was received before an earlier
    one waits for it. On a given day, then, the version holds that stood before
    the first change, in seq order, received later than that day. A product's
    changes are reduced to the first of each day before they meet.
    """
    versions = history.where(F.col("entity") == DIM_PRODUCT.entity)
    versions = versions.select(F.col("key").alias("product_id"), "from_seq", "to_seq", F.col("values")[BRAND].alias("brand"))
    turns = versions.select("product_id", F.explode(F.array_compact(F.array("from_seq", "to_seq"))).alias("seq"))
    days = turns.join(change_log.select("seq", F.to_date("received_at").alias("until")), "seq")
    days = days.groupBy("product_id", "until").agg(F.min("seq").alias("seq"))
    product = Window.partitionBy("product_id")  # at most one row per calendar day
    from_here = product.orderBy("until").rowsBetween(0, Window.unboundedFollowing)
    periods = days.select(
        "product_id", "until", F.min("seq").over(from_here).alias("to_seq"), F.lag("until").over(product.orderBy("until")).alias("since")
    )
    ended = periods.join(versions, ["product_id", "to_seq"]).select("product_id", "brand", "since", "until")
    last = days.groupBy("product_id").agg(F.max("until").alias("since"))
    current = versions.where("to_seq is null").join(last, "product_id", "left")
    return ended.unionByName(current.select("product_id", "brand", "since", F.lit(None).cast("date").alias("until")))


def brand_revenue_as_sold(wh: Warehouse, history: DataFrame, change_log: DataFrame) -> DataFrame:
    """Revenue per order month and brand, by the brand on the order's date and by the brand after all changes.

    `history` is the table that dimension_history writes. Lines without a dated
    order drop out; a product unknown on that day, or now, has a null brand.
    Sales are summed per product and day before they meet its versions.
    """
    dated = wh.dim_order.where("order_date is not null").select("order_id", "order_date")
    sold = wh.fact_sales.join(dated, "order_id").groupBy("product_id", "order_date").agg(F.sum("line_total").alias("total"))
    periods = brand_periods(history, change_log)
    then = periods.select(F.col("product_id").alias("id"), "brand", "since", "until")
    on_day = F.coalesce(F.col("order_date") >= F.col("since"), F.lit(True)) & F.coalesce(F.col("order_date") < F.col("until"), F.lit(True))
    as_sold = sold.join(then, (F.col("product_id") == F.col("id")) & on_day, "left")
    now = sold.join(periods.where("until is null").select("product_id", "brand"), "product_id", "left")
    month, nothing = month_of(F.col("order_date")).alias("month"), F.lit(None).cast(MONEY_SUM)
    both = as_sold.select(month, "brand", F.col("total").alias("as_sold"), nothing.alias("now")).unionByName(
        now.select(month, "brand", nothing.alias("as_sold"), F.col("total").alias("now"))
    )
    return both.groupBy("month", "brand").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM).alias(f"revenue_{c}") for c in ("as_sold", "now"))
    )


def run_brand_revenue_as_sold(spark: SparkSession, path: str) -> DataFrame:
    wh, log = Warehouse.load(spark, path), read_change_log(spark, path)
    history = dimension_history(spark, log, {s.name: wh.table(s.name) for s in DIMENSIONS}, new_run_dir(spark, "as-sold"))
    return brand_revenue_as_sold(wh, read_back(spark, history), log)
