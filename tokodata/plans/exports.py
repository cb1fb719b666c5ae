"""Readable extracts and JSON exports of reports and tables.

The shop's pages format values in the browser; here the same formatting is one
projection over a report or table, so an extract of any size is a single
stage with no shuffle beyond the report's own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokodata.functions.formatting import (
    FORMATTERS,
    date_text,
    days_text,
    grouped_number,
    label_or_unknown,
    percent_text,
    rating_label,
    rupiah,
)
from tokodata.plans import reports
from tokodata.sources.files import export_json, new_run_dir
from tokodata.sources.warehouse import Warehouse


def format_for_export(df: DataFrame, formats: dict[str, str], suffix: str = "_text") -> DataFrame:
    """A readable extract of any table or report.

    `formats` maps a column to one of: rupiah, number, integer, days, percent,
    label, rating, date, status. Each named column gets a text twin named
    column + suffix (or is replaced when suffix is empty); other columns stay.
    """
    unknown = {k: v for k, v in formats.items() if v not in FORMATTERS}
    if unknown:
        raise ValueError(f"unknown formats {unknown}; choose from {sorted(FORMATTERS)}")
    return df.withColumns({f"{c}{suffix}": FORMATTERS[kind](F.col(c)) for c, kind in formats.items()})


def format_kpis(kpis: DataFrame) -> DataFrame:
    """KPI row as text: rupiah amounts and a '.'-grouped order count; N/A for missing values."""
    return kpis.select(
        rupiah(F.col("revenue")).alias("revenue_text"),
        grouped_number(F.col("order_count"), 0).alias("order_count_text"),
        rupiah(F.col("avg_order_value")).alias("avg_order_value_text"),
    )


def format_sales(sales: DataFrame) -> DataFrame:
    """Every sales line as display text."""
    return sales.select(
        "sale_id",
        grouped_number(F.col("quantity"), 3).alias("quantity_text"),
        rupiah(F.col("unit_price")).alias("unit_price_text"),
        rupiah(F.col("line_total")).alias("line_total_text"),
        date_text(F.col("sale_date")).alias("sale_date_text"),
        label_or_unknown(F.col("sale_status")).alias("sale_status_text"),
    )


def format_courier_lead_time(lead_time: DataFrame) -> DataFrame:
    """Courier label (or 'Tidak Diketahui') and mean days as '1.7 Hari', in the report's order."""
    return lead_time.select(
        label_or_unknown(F.col("courier")).alias("courier_label"),
        days_text(F.col("avg_days")).alias("avg_days_text"),
    )


def format_rating_distribution(distribution: DataFrame) -> DataFrame:
    """'Rating N' labels, counts and one-decimal percentages."""
    return distribution.select(
        rating_label(F.col("rating")).alias("label"),
        "rating_count",
        percent_text(F.col("pct")).alias("pct_text"),
    )


def export_monthly_trend(spark: SparkSession, wh: Warehouse, target: str) -> DataFrame:
    """Write the unfiltered monthly trend as JSON lines (nulls kept) and return the written lines."""
    export_json(reports.monthly_sales_trend(wh), target)
    return spark.read.text(target).withColumnRenamed("value", "line")


# ---------------------------------------------------------------- expected results as DuckDB SQL, for tests


def _rupiah_sql(x: str) -> str:
    whole = f"round({x}, 0)"
    return (
        f"CASE WHEN {x} IS NULL THEN 'N/A' ELSE "
        f"(CASE WHEN {whole} < 0 THEN '-' ELSE '' END) || 'Rp ' || "
        f"replace(format('{{:,}}', CAST(abs({whole}) AS HUGEINT)), ',', '.') END"
    )


def _grouped_int_sql(x: str) -> str:
    return f"CASE WHEN {x} IS NULL THEN 'N/A' ELSE replace(format('{{:,}}', {x}), ',', '.') END"


def _one_decimal_sql(x: str) -> str:
    return f"CAST(CAST(round({x}, 1) AS DECIMAL(38,1)) AS VARCHAR)"


def _unknown_sql(x: str) -> str:
    return f"coalesce(nullif({x}, ''), 'Tidak Diketahui')"


EXPORT_REPORT_JSON_SQL = f"""
SELECT '{{"month":' || coalesce('"' || month || '"', 'null')
       || ',"revenue":' || coalesce(CAST(revenue AS VARCHAR), 'null')
       || ',"order_count":' || CAST(order_count AS VARCHAR) || '}}' AS line
FROM ({reports.MONTHLY_SALES_TREND_SQL})
"""

FORMAT_KPIS_FOR_EXPORT_SQL = f"""
SELECT {_rupiah_sql('revenue')} AS revenue_text, {_grouped_int_sql('order_count')} AS order_count_text,
       {_rupiah_sql('avg_order_value')} AS avg_order_value_text
FROM ({reports.SALES_KPIS_SQL})
"""

FORMAT_SALES_LISTING_SQL = f"""
SELECT sale_id, {_grouped_int_sql('quantity')} AS quantity_text, {_rupiah_sql('unit_price')} AS unit_price_text,
       {_rupiah_sql('line_total')} AS line_total_text,
       coalesce(strftime(sale_date, '%Y-%m-%d'), 'N/A') AS sale_date_text,
       {_unknown_sql('sale_status')} AS sale_status_text
FROM fact_sales
"""

FORMAT_COURIER_LEAD_TIME_SQL = f"""
SELECT {_unknown_sql('courier')} AS courier_label,
       {_one_decimal_sql('coalesce(avg_days, 0)')} || ' Hari' AS avg_days_text
FROM ({reports.COURIER_LEAD_TIME_SQL})
"""

FORMAT_RATING_DISTRIBUTION_SQL = f"""
SELECT 'Rating ' || CAST(rating AS VARCHAR) AS label, rating_count, {_one_decimal_sql('pct')} || '%' AS pct_text
FROM ({reports.RATING_DISTRIBUTION_SQL})
"""


# ---------------------------------------------------------------- jobs over a folder of tables


def run_format_kpis_for_export(spark: SparkSession, path: str) -> DataFrame:
    return format_kpis(reports.sales_kpis(Warehouse.load(spark, path)))


def run_format_sales_listing(spark: SparkSession, path: str) -> DataFrame:
    return format_sales(Warehouse.load(spark, path).fact_sales)


def run_format_courier_lead_time(spark: SparkSession, path: str) -> DataFrame:
    return format_courier_lead_time(reports.courier_lead_time(Warehouse.load(spark, path)))


def run_format_rating_distribution(spark: SparkSession, path: str) -> DataFrame:
    return format_rating_distribution(reports.rating_distribution(Warehouse.load(spark, path)))


def run_export_report_json(spark: SparkSession, path: str) -> DataFrame:
    target = new_run_dir(spark, "monthly-trend-json")
    return export_monthly_trend(spark, Warehouse.load(spark, path), target)
