"""Feed typing, quarantine and ingest."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tests.oracle import assert_matches_sql
from tokodata.plans import feed as FD
from tokodata.schema import FACT_SALES
from tokodata.sources.files import read_back
from tokodata.sources.warehouse import read_sales_feed, read_table


def test_text_values(spark):
    from pyspark.sql import functions as F

    from tokodata.functions.parsing import int_prefix, mixed_date, money_prefix

    q = spark.createDataFrame([("3",), ("3.7",), ("12abc",), ("abc",), (" 2 ",), ("",), (None,)], "t string")
    assert [r[0] for r in q.select(int_prefix(F.col("t"))).collect()] == [3, 3, 12, None, 2, None, None]
    m = spark.createDataFrame([("19.9",), ("1.005",), ("1e3",), ("",), ("251600,00",), ("Rp 15000",)], "t string")
    assert [r[0] for r in m.select(money_prefix(F.col("t"))).collect()] == [
        D("19.90"), D("1.01"), D("1000.00"), None, D("251600.00"), None
    ]
    d = spark.createDataFrame(
        [
            ("2024-01-15",),
            ("2024-01-15T23:00:00",),
            ("01/15/2024",),
            ("Mon, 15 Jan 2024 00:00:00 GMT",),
            ("2024-02-30",),
            ("15-01-2024",),
            ("",),
        ],
        "t string",
    )
    day = dt.date(2024, 1, 15)
    assert [r[0] for r in d.select(mixed_date(F.col("t"))).collect()] == [day, day, day, day, None, None, None]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_normalize_and_quarantine_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    feed = read_sales_feed(spark, path)
    assert_matches_sql(FD.normalize_sales_feed(feed), FD.NORMALIZE_SALES_FEED_SQL, path)
    assert_matches_sql(FD.quarantine(FD.normalize_sales_feed(feed)), FD.QUARANTINE_SALES_FEED_SQL, path)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_ingest_matches_sql(spark, request, folder, tmp_path):
    path = request.getfixturevalue(folder)
    paths = FD.ingest(spark, read_sales_feed(spark, path), read_table(spark, path, FACT_SALES), str(tmp_path / "run"))
    outcomes = read_back(spark, paths["outcomes"]).select("feed_id", "sale_id", "status")
    got = assert_matches_sql(outcomes, FD.INGEST_SALES_FEED_SQL, path)
    inserted = sum(1 for r in got if r[2] == 201)
    before = read_table(spark, path, FACT_SALES).count()
    assert read_back(spark, paths["fact_sales"]).count() == before + inserted
    assert read_back(spark, paths["quarantine"]).count() == sum(1 for r in got if r[2] == 400)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_repeated_quarantine_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = assert_matches_sql(
        FD.repeated_quarantine(FD.normalize_sales_feed(read_sales_feed(spark, path))), FD.REPEATED_QUARANTINE_SQL, path
    )
    assert all(r[1] >= 2 for r in got)
