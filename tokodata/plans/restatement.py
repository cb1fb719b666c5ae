"""How pending changes and new sales move the revenue that was already reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokodata.functions.dates import month_of
from tokodata.plans.feed import ingest
from tokodata.plans.maintenance import apply_change_log
from tokodata.schema import DIM_ORDER, FACT_SALES, MONEY_SUM
from tokodata.sources.files import new_run_dir, read_back
from tokodata.sources.warehouse import read_change_log, read_sales_feed, read_table


def restate_revenue(before: DataFrame, after: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue per order month of two states of fact_sales, and what the difference is made of.

    added_revenue comes from sale ids that only `after` has, removed_revenue
    from those that only `before` has, and edited_revenue is the difference in
    all others, so that revenue_after = revenue_before + added - removed +
    edited. A line moved to another month's order is an edit in both months. A
    null month stands for undated orders; lines without an order drop out.
    """
    states = [df.select("sale_id", "order_id", "line_total", F.lit(k).alias("state")) for k, df in enumerate((before, after))]
    of_state = lambda k, value: F.sum(F.when(F.col("state") == k, value))
    lines = states[0].unionByName(states[1]).repartition("sale_id")  # serves the grouping and the window
    lines = lines.groupBy("sale_id", "order_id")
    lines = lines.agg(*(of_state(k, v).alias(f"{c}_{k}") for k in (0, 1) for c, v in (("total", F.col("line_total")), ("rows", F.lit(1)))))
    sale = Window.partitionBy("sale_id")
    had, has = (F.max(f"rows_{k}").over(sale).isNotNull() for k in (0, 1))
    lines = lines.select("order_id", had.alias("had"), has.alias("has"), *(F.coalesce(f"total_{k}", F.lit(0)).alias(f"total_{k}") for k in (0, 1)))
    old, new = F.col("total_0"), F.col("total_1")
    parts = {
        "revenue_before": old,
        "added_revenue": F.when(~F.col("had"), new),
        "removed_revenue": F.when(~F.col("has"), old),
        "edited_revenue": F.when(F.col("had") & F.col("has"), new - old),
        "revenue_after": new,
    }
    dated = lines.join(orders.select("order_id", month_of(F.col("order_date")).alias("month")), "order_id")
    return dated.groupBy("month").agg(*(F.coalesce(F.sum(v), F.lit(0)).cast(MONEY_SUM).alias(c) for c, v in parts.items()))


def sales_after_pending(spark: SparkSession, sales: DataFrame, change_log: DataFrame, feed: DataFrame, target: str) -> DataFrame:
    """fact_sales once the change log has been applied and the sales feed ingested; both steps write under target."""
    changed = apply_change_log(spark, change_log, {FACT_SALES.name: sales}, f"{target}/changes", specs=(FACT_SALES,))
    return read_back(spark, ingest(spark, feed, read_back(spark, changed.snapshots[FACT_SALES.name]), f"{target}/feed")[FACT_SALES.name])


def run_revenue_restatement(spark: SparkSession, path: str) -> DataFrame:
    before = read_table(spark, path, FACT_SALES)
    after = sales_after_pending(spark, before, read_change_log(spark, path), read_sales_feed(spark, path), new_run_dir(spark, "restatement"))
    return restate_revenue(before, after, read_table(spark, path, DIM_ORDER))
