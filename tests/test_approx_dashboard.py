"""Approximate reports stay within their error budgets; dashboard and nightly run end to end."""

import json
from collections import defaultdict

import pytest

from tests.fixtures import small_warehouse
from tests.oracle import duck_rows
from tokodata.plans import approx as A
from tokodata.plans import dashboard as DB
from tokodata.sources.files import read_back
from tokodata.sources.warehouse import Warehouse


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_monthly_order_estimate_within_5_percent(spark, folder):
    got = {r.month: r for r in A.approx_monthly_order_count(Warehouse.load(spark, folder)).collect()}
    _, exact = duck_rows(A.EXACT_MONTHLY_ORDER_COUNT_SQL, folder)
    assert set(got) == {m for m, _, _ in exact}
    for month, revenue, orders in exact:
        assert got[month].revenue == revenue
        assert abs(got[month].orders_estimate - orders) <= 0.05 * orders


def test_distinct_customers_within_2_percent(spark, folder):
    got = {r.year: r.customers_estimate for r in A.approx_distinct_customers_by_year(Warehouse.load(spark, folder)).collect()}
    _, exact = duck_rows(A.EXACT_DISTINCT_CUSTOMERS_BY_YEAR_SQL, folder)
    assert set(got) == {y for y, _ in exact}
    for year, n in exact:
        assert abs(got[year] - n) <= 0.02 * n


def test_top_products_heavy_hitters(spark, folder):
    got = {r.product_id: r.revenue_estimate for r in A.approx_top_products_by_revenue(Warehouse.load(spark, folder)).collect()}
    _, exact = duck_rows(A.EXACT_PRODUCT_REVENUE_SQL, folder)
    revenue = dict(exact)
    ranked = sorted(revenue.values(), reverse=True)
    assert len(got) == min(10, len(revenue))
    for product, estimate in got.items():
        assert abs(estimate - revenue[product]) <= 0.01 * abs(revenue[product])
    tenth = ranked[min(10, len(ranked)) - 1]
    for product, value in revenue.items():
        if value > tenth * 1.01:
            assert product in got


def test_lead_time_quantiles_rank_error(spark, folder):
    got = {r.courier: r for r in A.approx_lead_time_quantiles(Warehouse.load(spark, folder)).collect()}
    _, rows = duck_rows(A.EXACT_LEAD_DAYS_SQL, folder)
    days = defaultdict(list)
    for courier, d in rows:
        days[courier].append(d)
    assert set(got) == set(days)
    for courier, values in days.items():
        n = len(values)
        assert got[courier].shipments == n
        for q, value in ((0.5, got[courier].p50_days), (0.9, got[courier].p90_days)):
            below = sum(1 for v in values if v < value) / n
            at_or_below = sum(1 for v in values if v <= value) / n
            assert below - 0.01 <= q <= at_or_below + 0.01


def test_dashboard_uses_latest_year(spark):
    wh = small_warehouse(spark)
    panels = DB.dashboard(wh)
    assert [tuple(r) for r in panels["kpis"].collect()] == [(0, 0, 0)]
    everything = DB.dashboard(wh, year=None, n_categories=1)
    assert [r.category_name for r in everything["sales_by_category"].collect()] == ["Electronics"]
    rows = DB.stacked(everything).collect()
    assert {r.panel for r in rows} >= {"kpis", "monthly_trend", "rating_distribution"}
    assert all(isinstance(json.loads(r.row), dict) for r in rows)


def test_nightly_refresh_writes_every_output(spark, sf001, tmp_path):
    summary = {(r.step, r.name): r.rows for r in DB.nightly_refresh(spark, sf001, str(tmp_path / "night")).collect()}
    assert summary[("changes", "outcomes")] == read_back(spark, f"{sf001}/change_log.parquet").count()
    assert summary[("feed", "outcomes")] == read_back(spark, f"{sf001}/sales_feed.parquet").count()
    assert summary[("dashboard", "panels")] > 0
    assert summary[("snapshot", "fact_sales")] > 0


def test_dashboard_on_a_written_year_slice_is_the_same(spark, sf001, tmp_path):
    wh = Warehouse.load(spark, sf001)
    plain = DB.dashboard(wh, year=2023)
    sliced = DB.dashboard(wh, year=2023, slice_dir=str(tmp_path / "slice"))
    for name, df in plain.items():
        assert sorted(map(tuple, df.collect()), key=str) == sorted(map(tuple, sliced[name].collect()), key=str), name
