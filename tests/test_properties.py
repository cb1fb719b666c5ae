"""Properties that tie reports together and make results independent of partitioning."""

from collections import Counter
from decimal import Decimal

import pytest

from tokodata.plans import maintenance as M
from tokodata.plans import reports as R
from tokodata.schema import WAREHOUSE_TABLES, WRITABLE_TABLES
from tokodata.sources.files import read_back
from tokodata.sources.warehouse import Warehouse, read_change_log, read_table


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_monthly_revenue_adds_up_to_kpis(spark, folder):
    wh = Warehouse.load(spark, folder)
    total = R.sales_kpis(wh).first().revenue
    months = sum((r.revenue or Decimal(0)) for r in R.monthly_sales_trend(wh).collect())
    assert months == total
    for year in [r.year for r in R.available_years(wh).collect()][:3]:
        in_year = sum((r.revenue or Decimal(0)) for r in R.monthly_sales_trend(wh, year=year).collect())
        assert in_year == R.sales_kpis(wh, year=year).first().revenue


def test_yearly_kpis_equal_per_year_kpis(spark, folder):
    wh = Warehouse.load(spark, folder)
    yearly = {r.year: tuple(r)[1:] for r in R.yearly_kpis(wh).collect()}
    for year, values in list(yearly.items())[:3]:
        assert values == tuple(R.sales_kpis(wh, year=year).first())


def test_top_n_is_a_prefix_of_top_n_plus_one(spark, folder):
    wh = Warehouse.load(spark, folder)
    for report in (R.sales_by_category, R.sales_by_brand, R.top_customers, R.employee_delivery_performance):
        for n in (1, 3, 5):
            shorter = [tuple(r) for r in report(wh, top_n_rows=n).collect()]
            longer = [tuple(r) for r in report(wh, top_n_rows=n + 1).collect()]
            assert longer[: len(shorter)] == shorter, report.__name__


def _repartitioned(spark, folder, n):
    return Warehouse.from_frames(
        {s.name: read_table(spark, folder, s).repartition(n) for s in WAREHOUSE_TABLES}
    )


def test_reports_ignore_partitioning(spark, sf001):
    one, many = _repartitioned(spark, sf001, 1), _repartitioned(spark, sf001, 7)
    for report in (R.sales_kpis, R.monthly_sales_trend, R.top_customers_by_year, R.rating_by_courier, R.courier_lead_time):
        a = Counter(tuple(r) for r in report(one).collect())
        b = Counter(tuple(r) for r in report(many).collect())
        assert a == b, report.__name__


def test_change_log_ignores_partitioning(spark, sf001, tmp_path):
    results = []
    for n in (1, 7):
        log = read_change_log(spark, sf001).repartition(n)
        tables = {s.name: read_table(spark, sf001, s).repartition(n) for s in WRITABLE_TABLES}
        applied = M.apply_change_log(spark, log, tables, str(tmp_path / f"p{n}"))
        snapshot = {name: Counter(tuple(r) for r in read_back(spark, loc).collect()) for name, loc in applied.snapshots.items()}
        results.append((Counter(tuple(r) for r in read_back(spark, applied.outcomes).collect()), snapshot))
    assert results[0] == results[1]
