"""Change-log parsing, field checks and formatted extracts equal their SQL."""

import pytest

from tests.oracle import assert_matches_sql
from tokodata.plans import approx as A
from tokodata.plans import exports as X
from tokodata.plans import maintenance as M
from tokodata.plans import reports as R
from tokodata.sources.warehouse import Warehouse, read_change_log


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_change_parsing_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    log = read_change_log(spark, path)
    parsed = M.parse_changes(log).select("seq", "entity", "op", "key", "valid", "present")
    assert_matches_sql(parsed, M.PARSE_CHANGES_SQL, path)
    assert_matches_sql(M.check_required_fields(log), M.CHECK_REQUIRED_FIELDS_SQL, path)
    assert_matches_sql(M.check_patch_fields(log), M.CHECK_PATCH_FIELDS_SQL, path)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_extracts_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    wh = Warehouse.load(spark, path)
    assert_matches_sql(X.format_kpis(R.sales_kpis(wh)), X.FORMAT_KPIS_FOR_EXPORT_SQL, path)
    assert_matches_sql(X.format_sales(wh.fact_sales), X.FORMAT_SALES_LISTING_SQL, path)
    assert_matches_sql(X.format_courier_lead_time(R.courier_lead_time(wh)), X.FORMAT_COURIER_LEAD_TIME_SQL, path)
    assert_matches_sql(X.format_rating_distribution(R.rating_distribution(wh)), X.FORMAT_RATING_DISTRIBUTION_SQL, path)
    assert_matches_sql(A.approx_top_products_by_revenue(wh), A.TOP_PRODUCTS_BY_REVENUE_SQL, path)


def test_export_lines_match_sql(spark, sf001, tmp_path):
    assert_matches_sql(X.export_monthly_trend(spark, Warehouse.load(spark, sf001), str(tmp_path / "j")), X.EXPORT_REPORT_JSON_SQL, sf001)
