"""Every version that products, customers and employees went through in the change log.

Accepted changes are laid out per record in seq order, behind the row stored
before the log. An update names only some columns; the others keep their last
value, which a prefix scan finds. Updates that alter nothing start no version.
Scans and numbering work in seq ranges whose totals are carried forward, so the
history of a record that holds a third of the log is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokodata.operators.changes import (
    APPLIED,
    INSERTED,
    SEQ_BUCKET,
    classify_many,
    last_values_before,
    parse_changes,
)
from tokodata.schema import DIM_CUSTOMER, DIM_EMPLOYEE, DIM_PRODUCT, TableSpec
from tokodata.sources.files import new_run_dir, read_back, write_table
from tokodata.sources.warehouse import read_change_log, read_table

DIMENSIONS = (DIM_PRODUCT, DIM_CUSTOMER, DIM_EMPLOYEE)
WIDTH = max(len(s.columns) for s in DIMENSIONS) - 1  # columns besides the key
SENT = [f"sent_{k}" for k in range(WIDTH)]
KEYS = ["entity", "key"]
STORED = -(2**63)  # comes before every seq


def _cell(value: Column) -> Column:
    """A value in a struct, so that a null that was set differs from a column that wasn't."""
    return F.struct(value.cast("string").alias("value"))


def _sent(specs: tuple[TableSpec, ...], k: int) -> Column:
    """What a change sets the entity's column k (besides the key) to; null if it doesn't."""
    cell = F.lit(None)
    for spec in specs:
        if k < len(spec.updatable):
            column = spec.updatable[k]
            sends = (F.col("entity") == spec.entity) & F.array_contains("fields", column)
            cell = F.when(sends, _cell(F.col(f"v.{column}"))).otherwise(cell)
    return cell.alias(SENT[k])


def _stored(table: DataFrame, spec: TableSpec) -> DataFrame:
    cells = [_cell(F.col(c)) for c in spec.updatable] + [F.lit(None).cast("struct<value: string>")] * (WIDTH - len(spec.updatable))
    return table.select(
        F.lit(spec.entity).alias("entity"),
        F.col(spec.key).alias("key"),
        F.lit(STORED).cast("long").alias("seq"),
        F.lit("insert").alias("op"),
        *(cell.alias(name) for cell, name in zip(cells, SENT, strict=True)),
    )


def _number_versions(events: DataFrame, bucket: int) -> DataFrame:
    """Number the events that start a version per record, and end each at the next event (`to_seq`)."""
    columns = events.columns
    events = events.withColumn("_range", F.floor(F.col("seq") / F.lit(bucket)))
    within = Window.partitionBy(*KEYS, "_range").orderBy("seq")
    starts = F.col("starts").cast("int")
    events = events.select("*", F.sum(starts).over(within).alias("_number"), F.lead("seq").over(within).alias("_next"))
    ranges = events.groupBy(*KEYS, "_range").agg(F.sum(starts).alias("_starts"), F.min("seq").alias("_first"))
    across = Window.partitionBy(*KEYS).orderBy("_range")
    carried = ranges.select(
        *KEYS,
        "_range",
        F.sum("_starts").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.lead("_first").over(across).alias("_after"),
    )
    number = F.col("_number") + F.coalesce("_before", F.lit(0))
    return events.join(carried, [*KEYS, "_range"]).select(
        *columns, number.cast("int").alias("version"), F.coalesce("_next", "_after").alias("to_seq")
    )


def dimension_history(
    spark: SparkSession, change_log: DataFrame, tables: dict[str, DataFrame], target: str, bucket: int = SEQ_BUCKET
) -> str:
    """Write one row per version of every product, customer and employee under target; returns where.

    entity, key, version (1, 2, ... per record, counting on after a delete and
    re-insert), from_seq (the insert or update that started it; null for the
    state stored before the log), to_seq (the update or delete that ended it;
    null if current) and values (the record's columns in its table's order).
    Rejected changes, and updates that set every column to the value it has,
    start nothing. `bucket` is the width of the seq ranges that are scanned apart.
    """
    specs = DIMENSIONS
    classified = classify_many(parse_changes(change_log), tables, list(specs), bucket)
    accepted = classified.where(F.col("status").isin(INSERTED, APPLIED))
    accepted = accepted.select(*KEYS, "seq", "op", *(_sent(specs, k) for k in range(WIDTH)))
    accepted = read_back(spark, write_table(accepted, f"{target}/accepted"))

    stored = reduce(DataFrame.unionByName, [_stored(tables[s.name], s) for s in specs])
    touched = accepted.select(*KEYS).distinct()
    events = accepted.unionByName(stored.join(touched, KEYS, "left_semi"))
    before = {c: f"old_{c}" for c in SENT}
    events = last_values_before(events, KEYS, "seq", before, bucket)
    altered = reduce(Column.__or__, [F.col(c).isNotNull() & ~F.col(c).eqNullSafe(F.col(old)) for c, old in before.items()])
    insert, delete = F.col("op") == "insert", F.col("op") == "delete"
    events = events.where(insert | delete | altered).select(
        *KEYS, "seq", (~delete).alias("starts"), *(F.coalesce(c, old).alias(c) for c, old in before.items())
    )
    unchanged = stored.join(touched, KEYS, "left_anti").select(
        *KEYS, "seq", *SENT, F.lit(1).alias("version"), F.lit(None).cast("long").alias("to_seq")
    )
    versions = _number_versions(events, bucket).where("starts").drop("starts").unionByName(unchanged)
    width = F.lit(0)
    for spec in specs:
        width = F.when(F.col("entity") == spec.entity, len(spec.columns)).otherwise(width)
    history = versions.select(
        *KEYS,
        "version",
        F.when(F.col("seq") != STORED, F.col("seq")).alias("from_seq"),
        "to_seq",
        F.slice(F.array("key", *(F.col(c)["value"] for c in SENT)), F.lit(1), width).alias("values"),
    )
    return write_table(history, f"{target}/history")


def run_dimension_history(spark: SparkSession, path: str) -> DataFrame:
    tables = {s.name: read_table(spark, path, s) for s in DIMENSIONS}
    return read_back(spark, dimension_history(spark, read_change_log(spark, path), tables, new_run_dir(spark, "history")))
