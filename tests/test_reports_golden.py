"""Reports on the hand-made warehouse, in result order."""

from decimal import Decimal as D

import pytest

from tests.fixtures import small_warehouse
from tokodata.plans import reports as R


@pytest.fixture(scope="module")
def wh(spark):
    return small_warehouse(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_kpis(wh):
    assert rows(R.sales_kpis(wh)) == [(D("300.00"), 6, D("50.000000"))]
    assert rows(R.sales_kpis(wh, year=2023)) == [(D("175.00"), 2, D("87.500000"))]
    assert rows(R.sales_kpis(wh, year=2022)) == [(D("0.00"), 0, D("0.000000"))]
    assert rows(R.sales_kpis(wh, year=2025)) == [(D("0.00"), 0, D("0.000000"))]


def test_yearly_kpis_include_years_without_sales(wh):
    got = {r[0]: r[1:] for r in rows(R.yearly_kpis(wh))}
    assert got[2025] == (D("0.00"), 0, D("0.000000"))
    assert got[2023] == (D("175.00"), 2, D("87.500000"))
    assert set(got) == {2022, 2023, 2024, 2025}


def test_monthly_trend(wh):
    assert rows(R.monthly_sales_trend(wh)) == [
        (None, D("10.00"), 1),
        ("2022-06", None, 1),
        ("2023-01", D("150.00"), 1),
        ("2023-12", D("25.00"), 1),
        ("2024-01", D("75.00"), 1),
        ("2024-04", D("40.00"), 1),
    ]
    assert rows(R.monthly_sales_trend(wh, quarter=1)) == [("2023-01", D("150.00"), 1), ("2024-01", D("75.00"), 1)]


def test_rankings(wh):
    assert rows(R.sales_by_category(wh)) == [("Electronics", D("125.00"), 2), ("Fashion", D("125.00"), 1)]
    assert rows(R.sales_by_category(wh, top_n_rows=1)) == [("Electronics", D("125.00"), 2)]
    assert rows(R.sales_by_category(wh, top_n_rows=0)) == []
    assert rows(R.sales_by_brand(wh)) == [("Acme", D("125.00"), 2), ("Bolt", D("125.00"), 1), (None, D("40.00"), 1)]
    assert rows(R.top_customers(wh)) == [("Sari", D("175.00"), 2), ("Budi", D("115.00"), 3)]


def test_delivery(wh):
    assert rows(R.shipment_status_distribution(wh)) == [
        ("Delivered", 3, D("50.00")),
        (None, 1, D("16.67")),
        ("Delayed", 1, D("16.67")),
        ("In transit", 1, D("16.67")),
    ]
    assert rows(R.courier_lead_time(wh)) == [(None, None), ("Beta", D("-1.000000")), ("Alpha", D("1.666667"))]
    assert rows(R.courier_lead_time(wh, year=2024)) == [("Beta", D("-1.000000"))]
    assert rows(R.employee_delivery_performance(wh)) == [("Andi", 3, D("2.500000")), ("Dewi", 2, D("-0.500000"))]


def test_ratings_and_years(wh):
    assert rows(R.rating_distribution(wh)) == [(3, 1, D("33.33")), (5, 2, D("66.67"))]
    assert rows(R.available_years(wh)) == [(2025,), (2024,), (2023,), (2022,)]
    assert rows(R.latest_year(wh)) == [(2025,)]


def test_bad_parameters(wh):
    with pytest.raises(ValueError):
        R.sales_kpis(wh, year="abc")
    with pytest.raises(ValueError):
        R.monthly_sales_trend(wh, quarter=5)
    assert rows(R.sales_kpis(wh, year=0)) == [(D("0.00"), 0, D("0.000000"))]


def test_reconciliation_and_rating_by_courier(wh):
    got = {r[0]: r[1:] for r in rows(R.category_revenue_reconciliation(wh))}
    assert got[2024] == (D("115.00"), D("75.00"), D("40.00"))
    assert got[None] == (D("10.00"), D("0.00"), D("10.00"))
    assert got[2022] == (D("0.00"), D("0.00"), D("0.00"))
    assert sorted(rows(R.rating_by_courier(wh)), key=str) == sorted(
        [("Alpha", 2, D("5.000000")), ("Beta", 1, D("3.000000"))], key=str
    )
