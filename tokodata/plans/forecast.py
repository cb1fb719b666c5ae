"""Next year's monthly revenue per category, with a test on the last twelve months.

A single category's months are noisy, so only its level is its own: its mean year
over the last two. How a year spreads over its months, and how much revenue grows
from year to year, is learned from all categories together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokodata.plans.reports import category_monthly_revenue
from tokodata.schema import MONEY_SUM
from tokodata.sources.files import new_run_dir, read_back, write_table
from tokodata.sources.warehouse import Warehouse


def _month_number(month: str) -> int:
    return int(month[:4]) * 12 + int(month[5:]) - 1


def _month_name(number: int) -> str:
    return f"{number // 12:04}-{number % 12 + 1:02}"


def month_factors(totals: dict[int, float], last: int) -> dict[int, float]:
    """For each of the twelve months after `last`: what part of a category's mean year its revenue will be.

    totals: revenue of all categories by month number. Only the two years up to
    `last` are used. Without revenue in them, or in the earlier one, nothing or
    no growth is expected.
    """
    year = lambda end: sum(totals.get(m, 0.0) for m in range(end - 11, end + 1))
    recent, earlier = year(last), year(last - 12)
    growth = recent / earlier if recent > 0 and earlier > 0 else 1.0
    both = recent + earlier
    share = lambda m: (totals.get(m - 12, 0.0) + totals.get(m - 24, 0.0)) / both if both > 0 else 0.0
    return {m: share(m) * growth for m in range(last + 1, last + 13)}


def forecast_category_revenue(monthly: DataFrame) -> DataFrame:
    """Forecasts for the last twelve months, beside what came, and for the twelve after them, per category.

    monthly: month, category_name and revenue, stored, since it is read twice.
    Rows without a month are left out; an absent month counts as 0. The test
    year's forecasts are learned from the months before it alone. Without dated
    months there are no rows.
    """
    spark = monthly.sparkSession
    dated = monthly.where("month is not null").select("category_name", "month", F.coalesce("revenue", F.lit(0)).alias("revenue"))
    # one row per calendar month
    totals = {_month_number(m): float(r) for m, r in dated.groupBy("month").agg(F.sum("revenue")).collect()}
    if not totals:
        return spark.createDataFrame([], f"category_name string, month string, actual {MONEY_SUM.simpleString()}, forecast double")
    last = max(totals)
    months, levels = [], []
    for end, name in ((last - 12, "tested"), (last, "coming")):
        two_years = F.col("month").between(_month_name(end - 23), _month_name(end))
        levels.append((F.coalesce(F.sum(F.when(two_years, F.col("revenue"))), F.lit(0)).cast("double") / 2).alias(name))
        for month, factor in month_factors(totals, end).items():
            months.append(F.struct(F.lit(_month_name(month)).alias("month"), F.lit(factor).alias("factor"), F.lit(end < last).alias("test")))
    history = F.map_from_entries(F.collect_list(F.struct("month", "revenue"))).alias("history")
    per_category = dated.groupBy("category_name").agg(*levels, history)
    actual = F.coalesce(F.try_element_at("history", F.col("m.month")), F.lit(0)).cast(MONEY_SUM)
    return per_category.select("*", F.explode(F.array(*months)).alias("m")).select(
        "category_name",
        "m.month",
        F.when(F.col("m.test"), actual).alias("actual"),
        (F.when(F.col("m.test"), F.col("tested")).otherwise(F.col("coming")) * F.col("m.factor")).alias("forecast"),
    )


def run_forecast_category_revenue(spark: SparkSession, path: str) -> DataFrame:
    monthly = category_monthly_revenue(Warehouse.load(spark, path))
    return forecast_category_revenue(read_back(spark, write_table(monthly, f"{new_run_dir(spark, 'forecast')}/monthly")))
