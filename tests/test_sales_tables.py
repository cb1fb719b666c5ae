"""Cleaned and wide sales tables, restated revenue and forecasts against SQL, plain versions and laws."""

from collections import defaultdict
from decimal import Decimal

import pytest

from tests.fixtures import small_warehouse
from tests.oracle import assert_matches_sql
from tokodata.plans import cleaning, forecast, mart, quality, reports, restatement
from tokodata.schema import FACT_SALES
from tokodata.sources.files import read_back
from tokodata.sources.warehouse import Warehouse, read_change_log, read_sales_feed


@pytest.fixture(params=["sf001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_clean_table_matches_sql_and_stays_clean(spark, folder, tmp_path):
    wh = Warehouse.load(spark, folder)
    written = cleaning.clean_sales_table(wh, str(tmp_path / "run"))
    clean = read_back(spark, written["fact_sales"]).select(*FACT_SALES.column_names)
    assert_matches_sql(clean, cleaning.CLEAN_SALES_TABLE_SQL, folder)
    again = cleaning.clean_sales_table(wh.replace(fact_sales=clean), str(tmp_path / "again"))
    assert rows_of(read_back(spark, again["fact_sales"]).select(*FACT_SALES.column_names)) == rows_of(clean)
    assert read_back(spark, again["set_aside"]).count() == 0
    distinct = wh.fact_sales.withColumn("sale_status", cleaning.standard_status(wh.fact_sales["sale_status"])).distinct().count()
    assert clean.count() + read_back(spark, written["set_aside"]).count() == distinct


def test_all_reasons_are_named(spark):
    D = Decimal
    rows = [
        ("S1", "P1", "C1", "O1", 1, D(5), D(5), None, " completed "),
        ("S2", "P9", None, "O1", 0, D(-1), None, None, "Selesai"),
        ("S3", "P1", "C1", "O1", 1, D(5), D(5), None, "Pending"),
        ("S3", "P1", "C1", "O1", 1, D(5), D(5), None, "PENDING"),
        ("S4", "P1", "C1", "O1", 1, D(5), D(5), None, "Pending"),
        ("S4", "P1", "C1", "O1", 2, D(5), D(5), None, "Pending"),
    ]
    checked = cleaning.check_sales(small_warehouse(spark).replace(fact_sales=spark.createDataFrame(rows, FACT_SALES.schema)))
    got = sorted((r.sale_id, r.sale_status, r.reasons) for r in checked.collect())
    every = ["product_id", "customer_id", "quantity", "unit_price", "line_total", "sale_date", "sale_status"]
    conflict = ("S4", "Pending", ["conflicting_rows", "sale_date"])
    assert got == [("S1", "Completed", ["sale_date"]), ("S2", "Selesai", every), ("S3", "Pending", ["sale_date"]), conflict, conflict]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_are_dealt_out_before_copies_are_counted(spark, sf001):
    plan = plan_of(quality.duplicate_sale_rows(Warehouse.load(spark, sf001)))
    assert plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning(sale_id")


def test_wide_product_names_are_joined_last(spark, sf001):
    joins = [line for line in plan_of(mart.sales_mart(Warehouse.load(spark, sf001))).splitlines() if "Join" in line]
    assert "[product_id" in joins[0]


def test_wide_tables_match_sql(spark, folder):
    wh = Warehouse.load(spark, folder)
    assert_matches_sql(mart.sales_mart(wh), mart.SALES_MART_SQL, folder)
    assert_matches_sql(mart.order_overview(wh), mart.ORDER_OVERVIEW_SQL, folder)


def test_the_sales_reports_follow_from_the_wide_table(spark, sf001):
    wh = Warehouse.load(spark, sf001)
    wide = mart.sales_mart(wh)
    alone = wh.replace(
        fact_sales=wide.select(*FACT_SALES.column_names),
        dim_order=wide.where("order_known").select("order_id", "order_date").distinct(),
        dim_product=wide.where("product_known").selectExpr("product_id", "product_name", "brand", "category_id as subcategory_id").distinct(),
        dim_subcategory=wide.where("category_id is not null").selectExpr("category_id as subcategory_id", "category_id").distinct(),
        dim_category=wide.where("category_id is not null").select("category_id", "category_name").distinct(),
        dim_customer=wide.where("customer_known").selectExpr("customer_id", "customer_name", "'' email", "'' address", "'' phone").distinct(),
    )
    for report in (reports.sales_kpis, reports.monthly_sales_trend, reports.sales_by_category, reports.sales_by_brand, reports.top_customers):
        for year in (None, 2023):
            assert report(alone, year).collect() == report(wh, year).collect(), (report.__name__, year)


def test_both_states_are_dealt_out_once(spark, sf001):
    wh = Warehouse.load(spark, sf001)
    plan = plan_of(restatement.restate_revenue(wh.fact_sales, wh.fact_sales, wh.dim_order))
    assert plan.count("Exchange hashpartitioning(sale_id") == 1


def test_restated_revenue_adds_up(spark, folder, tmp_path):
    wh = Warehouse.load(spark, folder)
    after = restatement.sales_after_pending(
        spark, wh.fact_sales, read_change_log(spark, folder), read_sales_feed(spark, folder), str(tmp_path / "run")
    )
    month = {r.order_id: r.order_date and r.order_date.strftime("%Y-%m") for r in wh.dim_order.collect()}
    states = [[(r.sale_id, r.order_id, r.line_total or 0) for r in df.collect()] for df in (wh.fact_sales, after)]
    ids = [{s for s, _, _ in state} for state in states]
    expected = defaultdict(lambda: [Decimal(0)] * 5)
    for n, state in enumerate(states):
        for sale_id, order_id, total in state:
            if order_id in month:
                row = expected[month[order_id]] = list(expected[month[order_id]])
                row[4 * n] += total
                kind = 3 if sale_id in ids[1 - n] else 1 if n else 2
                row[kind] += total if n or kind == 2 else -total
    got = {r[0]: list(r[1:]) for r in restatement.restate_revenue(wh.fact_sales, after, wh.dim_order).collect()}
    assert got == dict(expected)
    assert all(a == b + added - removed + edited for b, added, removed, edited, a in got.values())


def test_forecasts_beat_last_year_and_ignore_the_test_year(spark, folder, tmp_path):
    monthly = reports.category_monthly_revenue(Warehouse.load(spark, folder))
    monthly.write.parquet(str(tmp_path / "monthly"))
    monthly = spark.read.parquet(str(tmp_path / "monthly"))
    rows = forecast.forecast_category_revenue(monthly).collect()
    known = {(r.category_name, r.month): float(r.revenue or 0) for r in monthly.collect() if r.month}
    last = max(m for _, m in known)
    names = {c for c, _ in known}
    assert len(rows) == 24 * len(names) and all(r.forecast == r.forecast and r.forecast is not None for r in rows)
    tested = [r for r in rows if r.month <= last]
    assert len(tested) == 12 * len(names) and all(float(r.actual) == known.get((r.category_name, r.month), 0) for r in tested)
    assert all(r.actual is None for r in rows if r.month > last)
    year_before = lambda m: f"{int(m[:4]) - 1}{m[4:]}"
    naive = sum(abs(known.get((r.category_name, year_before(r.month)), 0) - float(r.actual)) for r in tested)
    assert sum(abs(r.forecast - float(r.actual)) for r in tested) <= 1.1 * naive
    changed = monthly.selectExpr("month", "category_name", f"if(month > '{year_before(last)}', 7, revenue) revenue")
    later = {(r.category_name, r.month): r.forecast for r in forecast.forecast_category_revenue(changed).collect()}
    assert all(later[r.category_name, r.month] == pytest.approx(r.forecast) for r in tested)


def test_no_months_no_forecast(spark):
    assert forecast.forecast_category_revenue(spark.createDataFrame([], "month string, category_name string, revenue decimal(28,2)")).count() == 0
