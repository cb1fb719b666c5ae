"""Streaming jobs reach the batch results, also when input arrives in pieces and out of order."""

import os
import shutil

from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from tokodata.plans import feed as FD
from tokodata.plans import maintenance as M
from tokodata.schema import FACT_SALES, WRITABLE_TABLES
from tokodata.sources.files import read_back
from tokodata.sources.warehouse import read_change_log, read_sales_feed, read_table
from tokodata.streaming import change_stream, feed_stream


def _split_copy(spark, src, dst, table, order_col, pieces=3):
    """Copy a folder of tables, with `table` cut into files that arrive in reverse key order."""
    from pyspark.sql import Window

    os.makedirs(os.path.join(dst, table))
    for f in os.listdir(src):
        if f.endswith(".parquet") and f != f"{table}.parquet":
            shutil.copy(os.path.join(src, f), os.path.join(dst, f))
    df = spark.read.parquet(os.path.join(src, f"{table}.parquet"))
    parts = df.withColumn("_p", F.ntile(pieces).over(Window.orderBy(F.col(order_col).desc())))
    for i in range(1, pieces + 1):
        staging = os.path.join(dst, f"_staging{i}")
        parts.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(staging)
        (part,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
        target = os.path.join(dst, table, f"piece{i}.parquet")
        shutil.copy(os.path.join(staging, part), target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
    return dst


def test_feed_stream_equals_batch_ingest(spark, sf001, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    feed_stream.start_feed_ingest(spark, sf001, out, ck).awaitTermination()
    stored = read_table(spark, sf001, FACT_SALES)
    outcomes = feed_stream.ingested_outcomes(spark, out, stored)
    assert_matches_sql(outcomes.select("feed_id", "sale_id", F.col("status").cast("int").alias("status")), FD.INGEST_SALES_FEED_SQL, sf001)
    # A restart with nothing new changes nothing.
    feed_stream.start_feed_ingest(spark, sf001, out, ck).awaitTermination()
    assert feed_stream.ingested_outcomes(spark, out, stored).count() == read_sales_feed(spark, sf001).count()
    batch = FD.ingest(spark, read_sales_feed(spark, sf001), stored, str(tmp_path / "batch"))
    a = feed_stream.ingested_fact_sales(spark, out, stored)
    b = read_back(spark, batch["fact_sales"])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_hourly_arrivals_match_sql(spark, sf001, tmp_path):
    feed_stream.start_hourly_arrivals(spark, sf001, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    assert_matches_sql(feed_stream.latest_hourly_arrivals(spark, str(tmp_path / "out")), feed_stream.FEED_HOURLY_ARRIVALS_SQL, sf001)


def test_change_stream_out_of_order_equals_batch(spark, sf001, tmp_path):
    src = _split_copy(spark, sf001, str(tmp_path / "data"), "change_log", "seq", pieces=3)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    change_stream.start_change_stream(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
    assert change_stream.BatchStore(spark, out).last_batch() == 2
    tables = {s.name: read_table(spark, sf001, s) for s in WRITABLE_TABLES}
    applied = M.apply_change_log(spark, read_change_log(spark, sf001), tables, str(tmp_path / "batch"))
    expected = read_back(spark, applied.outcomes)
    got = change_stream.streamed_outcomes(spark, out)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    for spec in WRITABLE_TABLES:
        a = change_stream.streamed_table(spark, out, tables[spec.name], spec.name)
        b = read_back(spark, applied.snapshots[spec.name])
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, spec.name


def test_feed_stream_out_of_order_equals_batch(spark, sf001, tmp_path):
    src = _split_copy(spark, sf001, str(tmp_path / "data"), "sales_feed", "feed_id", pieces=3)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    feed_stream.start_feed_ingest(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
    assert feed_stream.BatchStore(spark, out).last_batch() == 2
    stored = read_table(spark, sf001, FACT_SALES)
    outcomes = feed_stream.ingested_outcomes(spark, out, stored)
    assert_matches_sql(
        outcomes.select("feed_id", "sale_id", F.col("status").cast("int").alias("status")), FD.INGEST_SALES_FEED_SQL, sf001
    )
    batch = FD.ingest(spark, read_sales_feed(spark, sf001), stored, str(tmp_path / "batch"))
    a = feed_stream.ingested_fact_sales(spark, out, stored)
    b = read_back(spark, batch["fact_sales"])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
