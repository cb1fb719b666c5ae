"""Loading checks every table against its schema."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.errors import PySparkException

from tokodata.plans.listings import load_report
from tokodata.schema import DIM_ORDER, DIM_PRODUCT, FACT_SALES
from tokodata.sources.warehouse import MissingColumnError, MissingTableError, read_table


def _copy_tables(src, dst, skip=()):
    os.makedirs(dst)
    for f in os.listdir(src):
        if f.endswith(".parquet") and f[: -len(".parquet")] not in skip:
            shutil.copy(os.path.join(src, f), os.path.join(dst, f))


def test_legacy_names_are_renamed(spark, tmp_path):
    rows = [("P1", "Lampu", "Terang", "B1")]
    spark.createDataFrame(rows, "id_produk string, nama_produk string, brand string, id_sub_kategori string").write.parquet(
        str(tmp_path / "dim_produk.parquet")
    )
    got = read_table(spark, str(tmp_path), DIM_PRODUCT)
    assert got.columns == DIM_PRODUCT.column_names
    assert [tuple(r) for r in got.collect()] == rows


def test_timestamp_dates_keep_their_day(spark, tmp_path):
    spark.createDataFrame(
        [("O1", dt.datetime(2024, 1, 15, 23, 30))], "order_id string, order_date timestamp_ntz"
    ).write.parquet(str(tmp_path / "dim_order.parquet"))
    assert read_table(spark, str(tmp_path), DIM_ORDER).first().order_date == dt.date(2024, 1, 15)


def test_missing_table_fails(spark, sf0001, tmp_path):
    folder = str(tmp_path / "t")
    _copy_tables(sf0001, folder, skip={"fact_rating"})
    with pytest.raises(MissingTableError):
        load_report(spark, folder).collect()


def test_missing_column_fails(spark, tmp_path):
    spark.createDataFrame([("O1",)], "order_id string").write.parquet(str(tmp_path / "dim_order.parquet"))
    with pytest.raises(MissingColumnError):
        read_table(spark, str(tmp_path), DIM_ORDER)


def test_value_that_cannot_take_its_type_fails(spark, sf0001, tmp_path):
    folder = str(tmp_path / "t")
    _copy_tables(sf0001, folder, skip={"fact_sales"})
    # A made-up sales line whose quantity is text that is not a number.
    spark.createDataFrame(
        [("D1", "P1", "C1", "O1", "three", "1.00", "1.00", dt.date(2024, 1, 1), "Pending")],
        "sale_id string, product_id string, customer_id string, order_id string, quantity string, "
        "unit_price string, line_total string, sale_date date, sale_status string",
    ).write.parquet(os.path.join(folder, "fact_sales.parquet"))
    with pytest.raises(PySparkException):
        load_report(spark, folder).collect()
    assert read_table(spark, folder, FACT_SALES).schema == FACT_SALES.schema


KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


@pytest.mark.parametrize("fmt,options", [("json", {}), ("csv", {"header": "true"})])
def test_other_formats_give_the_same_reports(spark, sf0001, tmp_path, fmt, options):
    from tokodata.plans import reports as R
    from tokodata.schema import WAREHOUSE_TABLES
    from tokodata.sources.warehouse import Warehouse

    folder = str(tmp_path / fmt)
    for spec in WAREHOUSE_TABLES:
        df = read_table(spark, sf0001, spec)
        write_options = {**options, **(KEEP_SPACES if fmt == "csv" else {})}
        df.write.format(fmt).options(**write_options).save(f"{folder}/{spec.name}.{fmt}")
    typed = Warehouse.load(spark, folder, fmt, options)
    assert typed.fact_sales.schema == FACT_SALES.schema
    parquet = Warehouse.load(spark, sf0001)
    for report in (R.sales_kpis, R.monthly_sales_trend, R.courier_lead_time, R.top_customers_by_year):
        assert sorted(map(tuple, report(typed).collect()), key=str) == sorted(
            map(tuple, report(parquet).collect()), key=str
        ), report.__name__


def test_jdbc_source_reads_nothing_until_a_table_is_used(spark):
    from tokodata.sources.warehouse import Warehouse

    # A made-up address: no database is contacted unless a table is used.
    wh = Warehouse.from_jdbc(
        spark,
        "jdbc:unreachable://shop-db/warehouse",
        {"user": "reader", "password": "not-a-real-secret"},
        partitioning={"fact_sales": {"column": "quantity", "lowerBound": 1, "upperBound": 10, "numPartitions": 4}},
    )
    assert set(Warehouse.TABLES) == set(wh._loaders)
    with pytest.raises(Exception, match="(?i)driver"):
        wh.fact_sales.schema
