"""Bulk table maintenance from the change log.

Inserts, patches and deletes of products, customers, employees and sales are
applied as set operations with one outcome per change (201 inserted, 200
applied, 400 invalid, 404 not found, 409 conflicting key, 500 value that
cannot be stored). Results equal committing the changes one by one in seq
order. Parquet cannot be updated in place, so each changed table is written as
a new snapshot next to the outcomes, in a fresh folder; the snapshot being
read is never overwritten.

The classified changes of all four tables are written once per run and read
back, which cuts their lineage: the snapshots and the outcomes all reuse one
parse and one classification, and are then written as concurrent jobs.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokodata.operators.changes import INVALID, SEQ_BUCKET, classify_many, new_table, parse_changes
from tokodata.schema import DIM_CUSTOMER, DIM_EMPLOYEE, DIM_PRODUCT, ENTITY_TABLES, FACT_SALES, TableSpec
from tokodata.sources.files import new_run_dir, read_back, read_if_present, write_concurrently, write_table
from tokodata.sources.warehouse import read_change_log, read_table

OUTCOME_COLUMNS = ["seq", "entity", "op", "key", "status"]


@dataclass(frozen=True)
class AppliedChanges:
    """Where one application of changes wrote its results."""

    outcomes: str
    snapshots: dict[str, str]


def check_required_fields(change_log: DataFrame) -> DataFrame:
    """Inserts lacking a required field (presence only): seq, entity, missing (in column order)."""
    parsed = parse_changes(change_log).where(F.col("op") == "insert")

    def missing(spec: TableSpec):
        return F.filter(
            F.array(*[F.lit(c) for c in spec.column_names]), lambda c: ~F.array_contains(F.col("present"), c)
        )

    expr = None
    for entity, spec in ENTITY_TABLES.items():
        cond = F.col("entity") == F.lit(entity)
        expr = F.when(cond, missing(spec)) if expr is None else expr.when(cond, missing(spec))
    return (
        parsed.select("seq", "entity", expr.alias("missing"))
        .where(F.col("missing").isNotNull() & (F.size("missing") > 0))
    )


def check_patch_fields(change_log: DataFrame) -> DataFrame:
    """Each update with the patchable fields it sends, and whether it is accepted (at least one field)."""
    parsed = parse_changes(change_log).where(F.col("op") == "update")
    key_field = None
    for entity, spec in ENTITY_TABLES.items():
        cond = F.col("entity") == F.lit(entity)
        key_field = F.when(cond, F.lit(spec.key)) if key_field is None else key_field.when(cond, F.lit(spec.key))
    fields = F.filter(F.col("present"), lambda c: c != key_field)
    return parsed.select(
        "seq",
        "entity",
        F.col("key_column").alias("key"),
        fields.alias("fields"),
        (F.coalesce(F.col("valid"), F.lit(False)) & (F.size(fields) > 0)).alias("accepted"),
    )


def outcomes_of(classified: DataFrame) -> DataFrame:
    return classified.select(*OUTCOME_COLUMNS)


def unknown_entity_outcomes(parsed: DataFrame) -> DataFrame:
    """Changes naming no writable table are invalid."""
    return parsed.where(~F.col("entity").isin(*ENTITY_TABLES)).select(
        "seq", "entity", "op", F.col("key_column").alias("key"), F.lit(INVALID).alias("status")
    )


def apply_change_log(
    spark: SparkSession,
    change_log: DataFrame,
    tables: dict[str, DataFrame],
    target: str,
    specs: tuple[TableSpec, ...] = (DIM_PRODUCT, DIM_CUSTOMER, DIM_EMPLOYEE, FACT_SALES),
    ops: tuple[str, ...] | None = None,
    bucket: int = SEQ_BUCKET,
) -> AppliedChanges:
    """Apply the log to the given tables and write snapshots and outcomes under `target`.

    Each change sees every earlier change of its table (restricted to `ops`
    when given). Returns the written locations.
    """
    parsed = parse_changes(change_log)
    selected = parsed if ops is None else parsed.where(F.col("op").isin(*ops))
    classified = classify_many(selected, {s.name: tables[s.name] for s in specs}, list(specs), bucket)
    classified = read_back(spark, write_table(classified, f"{target}/classified"))

    outcome_parts = [outcomes_of(classified)]
    if ops is None and len(specs) == len(ENTITY_TABLES):
        outcome_parts.append(unknown_entity_outcomes(parsed))
    writes = {
        spec.name: (
            new_table(classified, tables[spec.name], spec),
            f"{target}/{spec.name}",
        )
        for spec in specs
    }
    writes["outcomes"] = (reduce(DataFrame.unionByName, outcome_parts), f"{target}/outcomes")
    written = write_concurrently(writes)
    return AppliedChanges(outcomes=written.pop("outcomes"), snapshots=written)


# ---------------------------------------------------------------- expected results as DuckDB SQL, for tests


def _case_entity(per_spec) -> str:
    arms = " ".join(f"WHEN '{spec.entity}' THEN {per_spec(spec)}" for spec in ENTITY_TABLES.values())
    return f"CASE entity {arms} END"


def _names(cols) -> str:
    return "[" + ", ".join(f"'{c}'" for c in cols) + "]"


_PARSED_SQL = f"""
WITH b AS (
  SELECT seq, entity, lower(trim(op)) AS op, key AS key_column,
         CASE WHEN body IS NULL THEN NULL
              WHEN json_valid(body) THEN coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false)
              ELSE false END AS valid,
         body
  FROM change_log
)
SELECT seq, entity, op, key_column, valid, body,
       CASE WHEN op = 'insert' THEN
         CASE WHEN valid THEN {_case_entity(lambda s: f"json_extract_string(body, '$.{s.key}')")} END
       ELSE key_column END AS key,
       coalesce(CASE WHEN valid THEN {_case_entity(
           lambda s: f"list_filter({_names(s.column_names)}, lambda c: list_contains(json_keys(body), c))")} END,
         CAST([] AS VARCHAR[])) AS present
FROM b
"""

PARSE_CHANGES_SQL = f"SELECT seq, entity, op, key, valid, present FROM ({_PARSED_SQL})"

CHECK_REQUIRED_FIELDS_SQL = f"""
SELECT seq, entity, missing FROM (
  SELECT seq, entity,
         {_case_entity(lambda s: f"list_filter({_names(s.column_names)}, lambda c: NOT list_contains(present, c))")} AS missing
  FROM ({_PARSED_SQL}) WHERE op = 'insert'
) WHERE missing IS NOT NULL AND len(missing) > 0
"""

CHECK_PATCH_FIELDS_SQL = f"""
SELECT seq, entity, key, fields, coalesce(valid, false) AND len(fields) > 0 AS accepted FROM (
  SELECT seq, entity, key_column AS key, valid,
         {_case_entity(lambda s: f"list_filter(present, lambda c: c <> '{s.key}')")} AS fields
  FROM ({_PARSED_SQL}) WHERE op = 'update'
)
"""


# ---------------------------------------------------------------- restartable application


def _commits(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_if_present(spark, f"{state_dir}/_commits", "last_seq bigint, run string, after_seq bigint")


def last_commit(spark: SparkSession, state_dir: str):
    """(last committed seq, run folder) of the newest commit, or (None, None)."""
    row = _commits(spark, state_dir).orderBy(F.col("last_seq").desc()).first()
    return (None, None) if row is None else (row["last_seq"], row["run"])


def commit_pending(
    spark: SparkSession, change_log: DataFrame, base_tables: dict[str, DataFrame], state_dir: str
) -> int | None:
    """Apply the changes beyond the last committed seq to the last committed snapshots.

    The run writes its snapshots and outcomes into a fresh folder and only then
    appends its commit row (last seq, folder), so a run stopped part-way leaves
    no visible trace and the next run simply starts again from the last commit.
    Returns the newly committed seq, or None when nothing was pending.
    """
    last_seq, run = last_commit(spark, state_dir)
    tables = base_tables if run is None else {name: read_back(spark, f"{run}/{name}") for name in base_tables}
    pending = change_log if last_seq is None else change_log.where(F.col("seq") > F.lit(last_seq))
    new_last = pending.agg(F.max("seq")).first()[0]
    if new_last is None:
        return None
    target = f"{state_dir.rstrip('/')}/run-{uuid.uuid4().hex}"
    # changes that arrive meanwhile wait for the next commit
    apply_change_log(spark, pending.where(F.col("seq") <= F.lit(new_last)), tables, target)
    commit = spark.createDataFrame([(int(new_last), target, last_seq)], "last_seq bigint, run string, after_seq bigint")
    commit.coalesce(1).write.mode("append").parquet(f"{state_dir}/_commits")
    return new_last


def resume_change_log(
    spark: SparkSession,
    change_log: DataFrame,
    base_tables: dict[str, DataFrame],
    state_dir: str,
    after_seq: int,
) -> DataFrame:
    """Outcomes of every change with seq > after_seq, applying whatever is not yet committed.

    Safe to rerun after a stop at any point, or twice: committed runs are never
    redone, and the outcomes come from the committed runs.
    """
    commit_pending(spark, change_log, base_tables, state_dir)
    runs = [r["run"] for r in _commits(spark, state_dir).where(F.col("last_seq") > F.lit(after_seq)).collect()]
    if not runs:
        return spark.createDataFrame([], "seq bigint, entity string, op string, key string, status int")
    outcomes = spark.read.parquet(*[f"{run}/outcomes" for run in runs])
    return outcomes.where(F.col("seq") > F.lit(after_seq)).select(*OUTCOME_COLUMNS)


def committed_snapshot(spark: SparkSession, state_dir: str, table: str) -> DataFrame:
    _, run = last_commit(spark, state_dir)
    return read_back(spark, f"{run}/{table}")


# ---------------------------------------------------------------- jobs over a folder of tables


def _tables(spark: SparkSession, path: str, specs) -> dict[str, DataFrame]:
    return {s.name: read_table(spark, path, s) for s in specs}


def _run(spark: SparkSession, path: str, spec: TableSpec, op: str) -> DataFrame:
    target = new_run_dir(spark, f"{op}-{spec.entity}")
    applied = apply_change_log(
        spark, read_change_log(spark, path), _tables(spark, path, [spec]), target, specs=(spec,), ops=(op,)
    )
    return read_back(spark, applied.outcomes).select("seq", "key", "status")


def _snapshot(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    target = new_run_dir(spark, f"snapshot-{spec.entity}")
    applied = apply_change_log(
        spark, read_change_log(spark, path), _tables(spark, path, [spec]), target, specs=(spec,)
    )
    return read_back(spark, applied.snapshots[spec.name]).select(*spec.column_names)


def run_parse_changes(spark: SparkSession, path: str) -> DataFrame:
    return parse_changes(read_change_log(spark, path)).select("seq", "entity", "op", "key", "valid", "present")


def run_check_required_fields(spark: SparkSession, path: str) -> DataFrame:
    return check_required_fields(read_change_log(spark, path))


def run_check_patch_fields(spark: SparkSession, path: str) -> DataFrame:
    return check_patch_fields(read_change_log(spark, path))


def run_apply_change_log(spark: SparkSession, path: str) -> DataFrame:
    specs = (DIM_PRODUCT, DIM_CUSTOMER, DIM_EMPLOYEE, FACT_SALES)
    target = new_run_dir(spark, "change-log")
    applied = apply_change_log(spark, read_change_log(spark, path), _tables(spark, path, specs), target)
    return read_back(spark, applied.outcomes).select(*OUTCOME_COLUMNS)


def run_insert_products(spark, path):
    return _run(spark, path, DIM_PRODUCT, "insert")


def run_update_products(spark, path):
    return _run(spark, path, DIM_PRODUCT, "update")


def run_delete_products(spark, path):
    return _run(spark, path, DIM_PRODUCT, "delete")


def run_insert_customers(spark, path):
    return _run(spark, path, DIM_CUSTOMER, "insert")


def run_update_customers(spark, path):
    return _run(spark, path, DIM_CUSTOMER, "update")


def run_delete_customers(spark, path):
    return _run(spark, path, DIM_CUSTOMER, "delete")


def run_insert_employees(spark, path):
    return _run(spark, path, DIM_EMPLOYEE, "insert")


def run_update_employees(spark, path):
    return _run(spark, path, DIM_EMPLOYEE, "update")


def run_delete_employees(spark, path):
    return _run(spark, path, DIM_EMPLOYEE, "delete")


def run_insert_sales(spark, path):
    return _run(spark, path, FACT_SALES, "insert")


def run_update_sales(spark, path):
    return _run(spark, path, FACT_SALES, "update")


def run_delete_sales(spark, path):
    return _run(spark, path, FACT_SALES, "delete")


def run_product_snapshot_after_changes(spark, path):
    return _snapshot(spark, path, DIM_PRODUCT)


def run_customer_snapshot_after_changes(spark, path):
    return _snapshot(spark, path, DIM_CUSTOMER)


def run_employee_snapshot_after_changes(spark, path):
    return _snapshot(spark, path, DIM_EMPLOYEE)


def run_sales_snapshot_after_changes(spark, path):
    return _snapshot(spark, path, FACT_SALES)

