"""Applying the change log continuously, in seq order, while changes arrive out of order.

A key's outcomes and final rows depend only on that key's own changes and its
stored rows. So each micro-batch re-derives just the keys it touches: all
received changes of those keys (earlier batches included, so a late change
with a small seq is slotted into place) are applied to those keys' stored
rows with the batch engine, and the results are committed as a new version of
those keys. Received changes are kept parsed and partitioned by key bucket, so
the history a batch reads back is limited to the buckets of its keys. Readers take, per change, its outcome from the newest version, and
per key, its rows from the newest version that touched it; untouched keys keep
their stored rows. Batches commit atomically and a restart re-runs the
unfinished batch, so no change is applied twice.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokodata.operators.changes import INVALID, classify_many, new_table, parse_changes
from tokodata.schema import CHANGE_LOG, ENTITY_TABLES, WRITABLE_TABLES
from tokodata.sources.files import new_run_dir
from tokodata.sources.warehouse import read_table
from tokodata.streaming.batches import BatchStore
from tokodata.streaming.sources import stream_table

_OUTCOME_SCHEMA = "seq bigint, entity string, op string, key string, status int"


# Received changes are stored parsed and partitioned by a hash bucket of (entity, key), so a
# micro-batch reads back only the buckets of the keys it touches.
KEY_BUCKETS = 64
NO_KEY_BUCKET = -1


def _key_bucket() -> F.Column:
    return F.when(
        F.col("key").isNotNull(), F.pmod(F.xxhash64("entity", "key"), F.lit(KEY_BUCKETS)).cast("int")
    ).otherwise(F.lit(NO_KEY_BUCKET))


def _apply_batch(store: BatchStore, tables: dict[str, DataFrame]):
    spark = store.spark

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt = store.attempt()
        parsed = parse_changes(batch.select(*CHANGE_LOG.column_names)).withColumn("kb", _key_bucket())
        store.write(parsed, "received", batch_id, attempt, partition_by=["kb"])
        fresh = store.read_attempt(parsed, "received", batch_id, attempt)
        buckets = [r.kb for r in fresh.where(F.col("kb") != NO_KEY_BUCKET).select("kb").distinct().collect()]
        earlier = store.read("received", fresh.schema).where(F.col("kb").isin(buckets)).drop("batch_id")
        history = earlier.unionByName(fresh.where(F.col("kb").isin(buckets))).dropDuplicates(["seq"])

        touched = fresh.where(F.col("key").isNotNull()).select("entity", "key").distinct()
        replay = (
            history.join(touched, ["entity", "key"], "left_semi")
            .unionByName(fresh.where(F.col("key").isNull()))
            .drop("kb")
        )
        stored = {
            spec.name: tables[spec.name].join(
                touched.where(F.col("entity") == F.lit(spec.entity)).select(F.col("key").alias(spec.key)),
                spec.key,
                "left_semi",
            )
            for spec in WRITABLE_TABLES
        }
        store.write(classify_many(replay, stored, list(WRITABLE_TABLES)), "classified", batch_id, attempt)
        classified = spark.read.parquet(store.location("classified", batch_id, attempt))

        unknown = fresh.where(~F.col("entity").isin(*ENTITY_TABLES)).select(
            "seq", "entity", "op", F.col("key_column").alias("key"), F.lit(INVALID).alias("status")
        )
        writes = {
            f"rows_{spec.name}": new_table(classified, stored[spec.name], spec) for spec in WRITABLE_TABLES
        }
        writes["touched"] = touched
        writes["outcomes"] = classified.select("seq", "entity", "op", "key", "status").unionByName(unknown)
        with ThreadPoolExecutor(max_workers=len(writes)) as pool:
            for f in [pool.submit(store.write, df, name, batch_id, attempt) for name, df in writes.items()]:
                f.result()
        store.commit(batch_id, attempt)

    return handle


def start_change_stream(
    spark: SparkSession,
    root: str,
    output: str,
    checkpoints: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    tables = {s.name: read_table(spark, root, s) for s in WRITABLE_TABLES}
    return (
        stream_table(spark, root, CHANGE_LOG, max_files_per_trigger)
        .writeStream.foreachBatch(_apply_batch(BatchStore(spark, output), tables))
        .option("checkpointLocation", f"{checkpoints}/change-log")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def streamed_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Per change, its outcome from the newest committed version."""
    rows = BatchStore(spark, output).read("outcomes", _OUTCOME_SCHEMA)
    latest = rows.groupBy("seq").agg(F.max_by(F.struct("entity", "op", "key", "status"), "batch_id").alias("o"))
    return latest.select("seq", "o.entity", "o.op", "o.key", "o.status")


def streamed_table(spark: SparkSession, output: str, stored: DataFrame, table: str) -> DataFrame:
    """The table after every committed batch: newest version per touched key, stored rows otherwise."""
    spec = next(s for s in WRITABLE_TABLES if s.name == table)
    store = BatchStore(spark, output)
    touched = store.read("touched", "entity string, key string").where(F.col("entity") == F.lit(spec.entity))
    newest = touched.groupBy("key").agg(F.max("batch_id").alias("batch_id")).withColumnRenamed("key", spec.key)
    rows = store.read(f"rows_{table}", ", ".join(f"{c} {t.simpleString()}" for c, t in spec.columns))
    current = rows.join(newest, [spec.key, "batch_id"], "left_semi").select(*spec.column_names)
    untouched = stored.join(newest.select(spec.key), spec.key, "left_anti")
    return untouched.unionByName(current)


def run_stream_change_log(spark: SparkSession, path: str) -> DataFrame:
    run = new_run_dir(spark, "change-stream")
    start_change_stream(spark, path, f"{run}/out", f"{run}/checkpoints").awaitTermination()
    return streamed_outcomes(spark, f"{run}/out")
