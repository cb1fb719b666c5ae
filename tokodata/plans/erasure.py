"""Erasing the personal data that deleted customers leave behind in the change log.

A deleted customer's name, address and contacts live on in the bodies of the
changes that created and edited them. Their values are emptied, while the
fields themselves stay: whether a change is accepted depends on the fields it
sends, never on a customer's values, so the log still does what it did.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokodata.operators.changes import APPLIED, parse_changes
from tokodata.plans.maintenance import apply_change_log
from tokodata.schema import CHANGE_LOG, DIM_CUSTOMER
from tokodata.sources.files import new_run_dir, read_back, write_concurrently, write_table
from tokodata.sources.warehouse import read_change_log, read_table


def emptied(body: Column, key: str) -> Column:
    """The JSON object with the same keys, all values null but that of `key`."""
    kept = F.from_json(body, f"{key} variant")[key]  # a variant keeps numbers apart from texts
    names = F.array_distinct(F.json_object_keys(body))
    return F.to_json(F.map_from_arrays(names, F.transform(names, lambda name: F.when(name == key, kept))))


def erase_deleted_customers(spark: SparkSession, change_log: DataFrame, customers: DataFrame, target: str) -> dict[str, str]:
    """Write `change_log`, with `erased` telling which rows lost their personal data, and `dim_customer` under target.

    Erased are the customers that the log deletes for good. Their rows are
    emptied, and so are customer rows without a key, as nobody can tell whose
    data those hold. A body that is no JSON object becomes null.
    """
    applied = apply_change_log(spark, change_log, {DIM_CUSTOMER.name: customers}, f"{target}/applied", specs=(DIM_CUSTOMER,))
    deleted = read_back(spark, applied.outcomes).where((F.col("op") == "delete") & (F.col("status") == APPLIED))
    left = read_back(spark, applied.snapshots[DIM_CUSTOMER.name]).select(F.col(DIM_CUSTOMER.key).alias("key"))
    gone = deleted.select("key").distinct().join(left, "key", "left_anti")
    gone = read_back(spark, write_table(gone, f"{target}/gone"))

    stored = change_log.withColumn("stored", F.struct(*CHANGE_LOG.column_names))
    parsed = parse_changes(stored, keep=("stored",)).select("entity", "key", "valid", "stored")
    parsed = parsed.join(gone.withColumn("gone", F.lit(True)), "key", "left")
    erased = F.coalesce((F.col("entity") == DIM_CUSTOMER.entity) & (F.col("gone") | F.col("key").isNull()), F.lit(False))
    body = F.when(~F.col("erased"), F.col("stored.body")).when(F.col("valid"), emptied(F.col("stored.body"), DIM_CUSTOMER.key))
    log = parsed.withColumn("erased", erased).select(
        *(body.alias(c) if c == "body" else f"stored.{c}" for c in CHANGE_LOG.column_names), "erased"
    )
    remaining = customers.join(gone.withColumnRenamed("key", DIM_CUSTOMER.key), DIM_CUSTOMER.key, "left_anti")
    return write_concurrently({"change_log": (log, f"{target}/change_log"), "dim_customer": (remaining, f"{target}/dim_customer")})


def run_erase_deleted_customers(spark: SparkSession, path: str) -> DataFrame:
    customers = read_table(spark, path, DIM_CUSTOMER)
    written = erase_deleted_customers(spark, read_change_log(spark, path), customers, new_run_dir(spark, "erasure"))
    return read_back(spark, written["change_log"])
