"""Continuous ingest of the sales feed, and arrivals per hour.

Ingest: every micro-batch types its feed rows, writes the failing ones to the
quarantine with their failed fields, records the good ones as candidates and
appends to fact_sales the lines it accepts: the earliest feed row of a sale id
that is not stored yet. Which row wins a sale id is decided in feed_id order
over every committed batch, so a form that arrives late but was sent first
still wins: readers keep an appended line only while it is the winner, and
each feed row's outcome follows from the same rule. Batches are committed
atomically (see `BatchStore`), so a restart never inserts a line twice.

Hourly arrivals: a windowed count over received_at with no watermark, because
rows that arrive days late must still count in their hour. The state is one
row per hour of receipt, so it stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokodata.operators.changes import CONFLICT, INSERTED, INVALID
from tokodata.plans.feed import failed_fields, normalize_sales_feed
from tokodata.schema import FACT_SALES, SALES_FEED
from tokodata.sources.files import new_run_dir
from tokodata.sources.warehouse import read_table
from tokodata.streaming.batches import BatchStore
from tokodata.streaming.sources import stream_table


# Candidates are partitioned by a hash bucket of sale_id, so a micro-batch reads back only the
# buckets of the sale ids it brings.
SALE_BUCKETS = 64


def _sale_bucket() -> F.Column:
    return F.pmod(F.xxhash64("sale_id"), F.lit(SALE_BUCKETS)).cast("int")


def _ingest_batch(store: BatchStore, fact_sales: DataFrame):

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt = store.attempt()
        checked = failed_fields(normalize_sales_feed(batch)).persist()
        raw_failed = batch.join(checked.where(F.size("failed") > 0).select("feed_id", "failed"), "feed_id")
        store.write(raw_failed, "quarantine", batch_id, attempt)
        good = checked.where(F.size("failed") == 0).drop("failed").withColumn("kb", _sale_bucket())
        store.write(good, "candidates", batch_id, attempt, partition_by=["kb"])
        fresh = store.read_attempt(good, "candidates", batch_id, attempt)
        # Lines accepted as of this batch: the earliest feed row of a sale id not stored before.
        buckets = [r.kb for r in fresh.select("kb").distinct().collect()]
        earlier = store.read("candidates", fresh.schema).where(F.col("kb").isin(buckets)).drop("batch_id")
        ids = fresh.select("sale_id").distinct()
        first = (
            earlier.join(ids, "sale_id", "left_semi")
            .unionByName(fresh)
            .groupBy("sale_id")
            .agg(F.min("feed_id").alias("_first"))
        )
        accepted = (
            fresh.join(first, "sale_id")
            .where(F.col("feed_id") == F.col("_first"))
            .join(fact_sales.select("sale_id"), "sale_id", "left_anti")
        )
        store.write(accepted.select("feed_id", *_sales_columns()), "accepted", batch_id, attempt)
        store.commit(batch_id, attempt)
        checked.unpersist()

    return handle


def _sales_columns():
    return [F.trim(F.col(c)).alias(c) if c == "sale_status" else F.col(c) for c in FACT_SALES.column_names]


def start_feed_ingest(
    spark: SparkSession,
    root: str,
    output: str,
    checkpoints: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    store = BatchStore(spark, output)
    return (
        stream_table(spark, root, SALES_FEED, max_files_per_trigger)
        .writeStream.foreachBatch(_ingest_batch(store, read_table(spark, root, FACT_SALES)))
        .option("checkpointLocation", f"{checkpoints}/feed-ingest")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _candidates(store: BatchStore) -> DataFrame:
    schema = (
        "feed_id bigint, received_at timestamp_ntz, "
        + ", ".join(f"{c} {t.simpleString()}" for c, t in FACT_SALES.columns)
        + ", kb int"
    )
    return store.read("candidates", schema).drop("kb")


def ingested_outcomes(spark: SparkSession, output: str, fact_sales: DataFrame) -> DataFrame:
    """feed_id, sale_id, status over every committed batch."""
    store = BatchStore(spark, output)
    good = _candidates(store)
    stored = (
        fact_sales.select("sale_id").join(good.select("sale_id").distinct(), "sale_id", "left_semi").distinct()
        .withColumn("_stored", F.lit(True))
    )
    first = good.groupBy("sale_id").agg(F.min("feed_id").alias("_first"))
    decided = (
        good.join(first, "sale_id")
        .join(stored, "sale_id", "left")
        .select(
            "feed_id",
            "sale_id",
            F.when(F.col("_stored") | (F.col("feed_id") != F.col("_first")), F.lit(CONFLICT))
            .otherwise(F.lit(INSERTED))
            .alias("status"),
        )
    )
    quarantined = store.read("quarantine", "feed_id bigint, sale_id string").select(
        "feed_id", "sale_id", F.lit(INVALID).alias("status")
    )
    return decided.unionByName(quarantined)


def ingested_fact_sales(spark: SparkSession, output: str, fact_sales: DataFrame) -> DataFrame:
    """The stored sales lines plus the appended lines that are still the earliest feed row of their sale id."""
    store = BatchStore(spark, output)
    winners = ingested_outcomes(spark, output, fact_sales).where(F.col("status") == INSERTED).select("feed_id")
    schema = "feed_id bigint, " + ", ".join(f"{c} {t.simpleString()}" for c, t in FACT_SALES.columns)
    appended = store.read("accepted", schema).join(winners, "feed_id", "left_semi")
    return fact_sales.select(*FACT_SALES.column_names).unionByName(appended.select(*FACT_SALES.column_names))


def start_hourly_arrivals(spark: SparkSession, root: str, output: str, checkpoints: str, trigger: dict | None = None):
    store = BatchStore(spark, output)
    checked = failed_fields(normalize_sales_feed(stream_table(spark, root, SALES_FEED)))
    hourly = checked.groupBy(F.window("received_at", "1 hour").alias("w")).agg(
        F.count("*").alias("feed_rows"),
        F.sum(F.when(F.size("failed") == 0, 1).otherwise(0)).cast("bigint").alias("usable_rows"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt = store.attempt()
        store.write(batch.select(F.col("w.start").alias("window_start"), "feed_rows", "usable_rows"), "hourly", batch_id, attempt)
        store.commit(batch_id, attempt)

    return (
        hourly.writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{checkpoints}/hourly")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def latest_hourly_arrivals(spark: SparkSession, output: str) -> DataFrame:
    """Every hour window from the latest committed complete result."""
    store = BatchStore(spark, output)
    last = store.last_batch()
    rows = store.read("hourly", "window_start timestamp_ntz, feed_rows bigint, usable_rows bigint")
    return rows.where(F.col("batch_id") == F.lit(last)).select("window_start", "feed_rows", "usable_rows")


# ---------------------------------------------------------------- expected results as DuckDB SQL, for tests

FEED_HOURLY_ARRIVALS_SQL_TEMPLATE = """
WITH q AS ({quarantine})
SELECT date_trunc('hour', received_at) AS window_start, CAST(count(*) AS BIGINT) AS feed_rows,
       CAST(count(*) FILTER (WHERE feed_id NOT IN (SELECT feed_id FROM q)) AS BIGINT) AS usable_rows
FROM sales_feed GROUP BY 1
"""


def _hourly_sql() -> str:
    from tokodata.plans.feed import QUARANTINE_SALES_FEED_SQL

    return FEED_HOURLY_ARRIVALS_SQL_TEMPLATE.format(quarantine=QUARANTINE_SALES_FEED_SQL)


FEED_HOURLY_ARRIVALS_SQL = _hourly_sql()


# ---------------------------------------------------------------- jobs over a folder of tables


def run_stream_sales_feed_ingest(spark: SparkSession, path: str) -> DataFrame:
    run = new_run_dir(spark, "feed-stream")
    start_feed_ingest(spark, path, f"{run}/out", f"{run}/checkpoints").awaitTermination()
    return ingested_outcomes(spark, f"{run}/out", read_table(spark, path, FACT_SALES)).select(
        "feed_id", "sale_id", F.col("status").cast("int").alias("status")
    )


def run_feed_hourly_arrivals(spark: SparkSession, path: str) -> DataFrame:
    run = new_run_dir(spark, "feed-hourly")
    start_hourly_arrivals(spark, path, f"{run}/out", f"{run}/checkpoints").awaitTermination()
    return latest_hourly_arrivals(spark, f"{run}/out")
