"""Search, listings, audits and extracts."""

from decimal import Decimal as D

import pytest

from tests.fixtures import small_warehouse
from tests.oracle import assert_matches_sql
from tokodata.plans import exports as X
from tokodata.plans import listings as L
from tokodata.plans import quality as Q
from tokodata.plans import reports as R
from tokodata.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark):
    return small_warehouse(spark)


def keys(df):
    return sorted(r[0] for r in df.collect())


def test_search(wh):
    assert keys(L.search_products(wh, product_name="usb_c")) == ["P3", "P5"]
    assert keys(L.search_products(wh, product_name=" usb ", brand="acme")) == ["P3"]
    assert keys(L.search_products(wh, brand="%")) == ["P1", "P2", "P3", "P5"]
    assert keys(L.search_products(wh, brand="")) == ["P1", "P2", "P3", "P4", "P5"]
    assert keys(L.search_products(wh, product_name="100%")) == ["P2"]
    assert keys(L.search_products(wh, product_name="[a-c]")) == []
    assert keys(L.search_products(wh, product_name="\\")) == []


def test_integrity_and_rules(wh):
    orphans = sorted((r.table_name, r.column_name, r.value) for r in Q.check_integrity(wh).collect())
    assert orphans == sorted(
        [
            ("dim_subcategory", "category_id", "K9"),
            ("fact_sales", "product_id", "P9"),
            ("fact_sales", "customer_id", "C9"),
            ("fact_sales", "order_id", "O9"),
            ("fact_shipment", "order_id", "O9"),
            ("fact_rating", "order_id", "O9"),
        ]
    )
    broken = sorted(tuple(r) for r in Q.check_field_rules(wh).collect())
    assert broken == [
        ("dim_customer", "C3", "email", "email"),
        ("dim_product", "P4", "brand", "required"),
        ("fact_sales", "D8", "line_total", "required"),
    ]


def test_namesakes(wh):
    assert [tuple(r) for r in Q.namesake_customers(wh).collect()] == [("sari", 2, 1)]
    assert [tuple(r) for r in Q.namesake_employees(wh).collect()] == [("Andi", 2)]
    assert sorted(tuple(r) for r in Q.negative_lead_times(wh).collect()) == [("H4", "O3", "Beta", -1)]


def test_formatting(spark):
    df = spark.createDataFrame(
        [(D("1234567.50"), 1234567, D("2.50")), (D("-1500.00"), 12, None), (None, None, D("0.40"))],
        "revenue decimal(28,2), order_count bigint, avg_order_value decimal(32,6)",
    )
    assert [tuple(r) for r in X.format_kpis(df).collect()] == [
        ("Rp 1.234.568", "1.234.567", "Rp 3"),
        ("-Rp 1.500", "12", "N/A"),
        ("N/A", "N/A", "Rp 0"),
    ]


def test_formatted_reports(wh):
    assert [tuple(r) for r in X.format_courier_lead_time(R.courier_lead_time(wh)).collect()] == [
        ("Tidak Diketahui", "0.0 Hari"),
        ("Beta", "-1.0 Hari"),
        ("Alpha", "1.7 Hari"),
    ]
    assert [tuple(r) for r in X.format_rating_distribution(R.rating_distribution(wh)).collect()] == [
        ("Rating 3", 1, "33.3%"),
        ("Rating 5", 2, "66.7%"),
    ]
    listing = {r.sale_id: tuple(r)[1:] for r in X.format_sales(wh.fact_sales).collect()}
    assert listing["D8"] == ("1", "Rp 100", "N/A", "2022-06-01", "Pending")


def test_grouped_number(spark):
    from pyspark.sql import functions as F

    from tokodata.functions.formatting import grouped_number

    df = spark.createDataFrame([(D("1234567.891"),), (D("12"),), (D("-1234.5"),), (None,)], "x decimal(20,3)")
    assert [r[0] for r in df.select(grouped_number(F.col("x"))).collect()] == ["1.234.567,891", "12", "-1.234,5", "N/A"]


def test_export_json_round_trip(spark, wh, tmp_path):
    import json

    lines = X.export_monthly_trend(spark, wh, str(tmp_path / "trend"))
    parsed = [json.loads(r.line) for r in lines.collect()]
    assert all(list(p) == ["month", "revenue", "order_count"] for p in parsed)
    by_month = {p["month"]: p for p in parsed}
    assert by_month[None]["revenue"] == 10.0
    assert by_month["2022-06"]["revenue"] is None
    assert len(parsed) == 6


SQL_CASES = [
    (L.list_customers, L.LIST_CUSTOMERS_SQL),
    (L.list_employees, L.LIST_EMPLOYEES_SQL),
    (L.list_sales, L.LIST_SALES_SQL),
    (L.search_products, L.SEARCH_PRODUCTS_SQL),
    (Q.check_field_rules, Q.CHECK_FIELD_RULES_SQL),
    (Q.check_integrity, Q.CHECK_INTEGRITY_SQL),
    (Q.duplicate_sale_rows, Q.DUPLICATE_SALE_ROWS_SQL),
    (Q.conflicting_sale_versions, Q.CONFLICTING_SALE_VERSIONS_SQL),
    (Q.namesake_customers, Q.NAMESAKE_CUSTOMERS_SQL),
    (Q.namesake_employees, Q.NAMESAKE_EMPLOYEES_SQL),
    (Q.negative_lead_times, Q.NEGATIVE_LEAD_TIMES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_matches_sql(job(Warehouse.load(spark, path)), sql, path)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_load_report(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches_sql(L.load_report(spark, path), L.LOAD_WAREHOUSE_SQL, path)


def test_format_for_export(spark, wh):
    out = X.format_for_export(
        wh.fact_sales.where("sale_id IN ('D1', 'D3', 'D8')"),
        {"line_total": "rupiah", "sale_status": "status", "sale_date": "date"},
    )
    got = {r.sale_id: (r.line_total_text, r.sale_status_text, r.sale_date_text) for r in out.collect()}
    assert got == {
        "D1": ("Rp 100", "Dikirim", "2023-01-15"),
        "D3": ("Rp 25", "Dibatalkan", "2024-02-02"),
        "D8": ("N/A", "Diproses", "2022-06-01"),
    }
    with pytest.raises(ValueError):
        X.format_for_export(wh.fact_sales, {"line_total": "euro"})


SEARCH_TERMS = [
    {"product_name": "%"},
    {"product_name": "a_a"},
    {"product_name": " CAFÉ "},
    {"brand": "voltra", "product_name": "e"},
    {"subcategory_id": "sub-00"},
    {"product_id": "0000000001"},
    {"product_name": "[a"},
    {"brand": ""},
]


@pytest.mark.parametrize("terms", SEARCH_TERMS, ids=[str(t) for t in SEARCH_TERMS])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_search_terms_match_sql(spark, request, folder, terms):
    path = request.getfixturevalue(folder)
    conds = []
    for column, term in terms.items():
        term = term.strip()
        if term:
            escaped = term.replace("'", "''")
            conds.append(f"{column} IS NOT NULL AND lower({column}) LIKE lower('%{escaped}%')")
    sql = "SELECT product_id, product_name, brand, subcategory_id FROM dim_product" + (
        " WHERE " + " AND ".join(conds) if conds else ""
    )
    assert_matches_sql(L.search_products(Warehouse.load(spark, path), **terms), sql, path)


def test_search_can_tell_case_apart(spark):
    wh = small_warehouse(spark)
    found = lambda **terms: {r.product_id for r in L.search_products(wh, **terms).collect()}
    assert found(product_name="usb") == {"P3", "P5"}
    assert found(product_name="usb", case_sensitive=True) == {"P3"}
    assert found(product_name="USB", brand="Core", case_sensitive=True) == {"P5"}
