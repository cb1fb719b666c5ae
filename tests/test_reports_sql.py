"""Each report equals its expected-result SQL, run by DuckDB over the same tables."""

import pytest

from tests.oracle import assert_matches_sql
from tokodata.plans import reports as R
from tokodata.sources.warehouse import Warehouse

CASES = [
    (R.sales_kpis, R.SALES_KPIS_SQL),
    (R.yearly_kpis, R.YEARLY_KPIS_SQL),
    (R.monthly_sales_trend, R.MONTHLY_SALES_TREND_SQL),
    (R.sales_by_category, R.SALES_BY_CATEGORY_SQL),
    (R.sales_by_brand, R.SALES_BY_BRAND_SQL),
    (R.top_customers, R.TOP_CUSTOMERS_SQL),
    (R.shipment_status_distribution, R.SHIPMENT_STATUS_DISTRIBUTION_SQL),
    (R.courier_lead_time, R.COURIER_LEAD_TIME_SQL),
    (R.employee_delivery_performance, R.EMPLOYEE_DELIVERY_PERFORMANCE_SQL),
    (R.rating_distribution, R.RATING_DISTRIBUTION_SQL),
    (R.available_years, R.AVAILABLE_YEARS_SQL),
    (R.latest_year, R.LATEST_YEAR_SQL),
    (R.category_monthly_revenue, R.CATEGORY_MONTHLY_REVENUE_SQL),
    (R.top_customers_by_year, R.TOP_CUSTOMERS_BY_YEAR_SQL),
    (R.shipment_status_by_year, R.SHIPMENT_STATUS_BY_YEAR_SQL),
    (R.courier_lead_time_by_year, R.COURIER_LEAD_TIME_BY_YEAR_SQL),
    (R.employee_performance_by_year, R.EMPLOYEE_PERFORMANCE_BY_YEAR_SQL),
    (R.rating_distribution_by_year, R.RATING_DISTRIBUTION_BY_YEAR_SQL),
    (R.rating_by_courier, R.RATING_BY_COURIER_SQL),
    (R.category_revenue_reconciliation, R.CATEGORY_REVENUE_RECONCILIATION_SQL),
    (R.line_total_mismatches, R.LINE_TOTAL_MISMATCHES_SQL),
    (R.courier_status_mix, R.COURIER_STATUS_MIX_SQL),
    (R.sale_status_revenue, R.SALE_STATUS_REVENUE_SQL),
    (R.orders_without_shipment, R.ORDERS_WITHOUT_SHIPMENT_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_report_matches_sql(spark, request, folder, report, sql):
    path = request.getfixturevalue(folder)
    assert_matches_sql(report(Warehouse.load(spark, path)), sql, path)
