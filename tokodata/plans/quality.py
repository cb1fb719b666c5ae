"""Data-quality audits of the warehouse.

Form rules the shop's pages enforce, key and referential integrity (which the
database would otherwise check), repeated and conflicting sale rows,
namesakes that name-based reports merge, and impossible lead times.

Every audit emits only the violating values. References are pre-aggregated by
value before the anti-join against the target's keys, so a hot referenced value
moves one row per map partition rather than one per referencing row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokodata.functions.dates import days_between
from tokodata.schema import (
    DIM_CUSTOMER,
    FACT_SALES,
    SALE_STATUSES,
    SPECS,
    WAREHOUSE_TABLES,
    WRITABLE_TABLES,
    TableSpec,
)
from tokodata.sources.warehouse import Warehouse

# One '@' with non-empty parts, no white space (of any script), and a '.' inside the part after '@'.
EMAIL_SHAPE = r"(?U)^[^@\s]+@[^@\s]+\.[^@\s]+\z"


def _rule(condition: Column, column: str, rule: str) -> Column:
    return F.when(condition, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")))


def _field_rules(spec: TableSpec) -> list[Column]:
    rules = []
    for column, dtype in spec.columns:
        if column == spec.key:
            continue
        c = F.col(column)
        empty = c.isNull() | (c == F.lit("")) if dtype.typeName() == "string" else c.isNull()
        rules.append(_rule(empty, column, "required"))
    if spec is DIM_CUSTOMER:
        email = F.col("email")
        rules.append(_rule((email != F.lit("")) & ~email.rlike(EMAIL_SHAPE), "email", "email"))
    if spec is FACT_SALES:
        rules.append(_rule(F.col("quantity") < 1, "quantity", "quantity"))
        rules.append(_rule(F.col("unit_price") < 0, "unit_price", "money"))
        rules.append(_rule(F.col("line_total") < 0, "line_total", "money"))
        status = F.col("sale_status")
        rules.append(_rule((status != F.lit("")) & ~status.isin(*SALE_STATUSES), "sale_status", "status"))
    return rules


def check_field_rules(wh: Warehouse) -> DataFrame:
    """One row per distinct (table, row key, column, rule) broken by a stored row of a writable table."""
    parts = []
    for spec in WRITABLE_TABLES:
        broken = F.explode(F.array_compact(F.array(*_field_rules(spec))))
        parts.append(
            wh.table(spec.name).select(
                F.lit(spec.name).alias("table_name"), F.col(spec.key).alias("row_key"), broken.alias("b")
            )
        )
    return (
        reduce(DataFrame.unionByName, parts)
        .select("table_name", "row_key", "b.column_name", "b.rule")
        .distinct()
    )


def check_integrity(wh: Warehouse) -> DataFrame:
    """Duplicate keys, null keys and orphan references, one row per (table, column, problem, value).

    Each table is read once for its keys and once for all its references, whose
    values are counted before they meet the keys of the tables they name.
    """
    keys, references = [], []
    for spec in WAREHOUSE_TABLES:
        df, name = wh.table(spec.name), F.lit(spec.name).alias("table_name")
        if spec.key is not None:
            keys.append(df.select(name, F.lit(spec.key).alias("column_name"), F.col(spec.key).alias("value")))
        if spec.references:
            named = [F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("target"), F.col(c).alias("value")) for c, t in spec.references]
            references.append(df.select(name, F.explode(F.array(*named)).alias("r")).select("table_name", "r.*"))
    counted = lambda parts, *columns: reduce(DataFrame.unionByName, parts).groupBy(*columns).agg(F.count("*").alias("rows"))
    stored = counted(keys, "table_name", "column_name", "value")
    problem = F.when(F.col("value").isNull(), F.lit("null_key")).when(F.col("rows") > 1, F.lit("duplicate_key"))
    used = counted([r.where("value is not null") for r in references], "table_name", "column_name", "target", "value")
    targets = {target for spec in WAREHOUSE_TABLES for _, target in spec.references}
    known = [wh.table(t).select(F.lit(t).alias("target"), F.col(SPECS[t].key).alias("value")) for t in sorted(targets)]
    orphans = used.join(reduce(DataFrame.unionByName, known), ["target", "value"], "left_anti")
    columns = ("table_name", "column_name", "problem", "value", "rows")
    return (
        stored.withColumn("problem", problem)
        .where("problem is not null")
        .select(*columns)
        .unionByName(orphans.withColumn("problem", F.lit("orphan")).select(*columns))
    )


def duplicate_sale_rows(wh: Warehouse) -> DataFrame:
    """Sales rows stored two or more times with identical content, with their number of copies.

    Nearly all rows are distinct, so they are dealt out by sale id before they are
    grouped: grouping them where they are read would hold a whole file split in memory.
    """
    cols = FACT_SALES.column_names
    return wh.fact_sales.repartition("sale_id").groupBy(*cols).agg(F.count("*").alias("copies")).where(F.col("copies") >= 2)


def conflicting_sale_versions(wh: Warehouse) -> DataFrame:
    """Sale ids stored with two or more different row contents."""
    cols = FACT_SALES.column_names
    contents = wh.fact_sales.groupBy(*cols).agg(F.count("*").alias("n"))
    return (
        contents.groupBy("sale_id")
        .agg(F.count("*").alias("versions"), F.sum("n").alias("rows"))
        .where(F.col("versions") >= 2)
    )


def nfc(text: Column) -> Column:
    """Unicode NFC composition, done in the JVM by ICU (bundled with Spark)."""
    composed = F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False))
    return F.when(text.isNotNull(), composed)


def tidied(text: Column) -> Column:
    """The text in NFC, without surrounding white space and with single spaces for inner white space."""
    trimmed = F.regexp_replace(nfc(text), r"(?U)^\s+|\s+\z", "")
    return F.regexp_replace(trimmed, r"(?U)\s+", " ")


def loose_name_key(name: Column) -> Column:
    """Name brought to NFC, trimmed, inner white-space runs collapsed to one space, lower-cased."""
    return F.lower(tidied(name))


def namesake_customers(wh: Warehouse) -> DataFrame:
    """Customer names shared by several ids, matched loosely (Unicode form, spacing and case ignored)."""
    keyed = wh.dim_customer.select("customer_id", "customer_name", loose_name_key(F.col("customer_name")).alias("name_key"))
    return (
        keyed.where(F.col("name_key").isNotNull() & (F.col("name_key") != ""))
        .groupBy("name_key")
        .agg(
            F.countDistinct("customer_id").alias("customer_count"),
            F.countDistinct("customer_name").alias("spellings"),
        )
        .where(F.col("customer_count") >= 2)
    )


def namesake_employees(wh: Warehouse) -> DataFrame:
    """Employee names, compared exactly, that belong to two or more employee ids."""
    return (
        wh.dim_employee.where(F.col("employee_name").isNotNull())
        .groupBy("employee_name")
        .agg(F.countDistinct("employee_id").alias("employee_count"))
        .where(F.col("employee_count") >= 2)
    )


def negative_lead_times(wh: Warehouse) -> DataFrame:
    """Shipments recorded as shipped before their order was placed."""
    o = wh.dim_order.where(F.col("order_date").isNotNull()).select("order_id", "order_date")
    h = wh.fact_shipment.where(F.col("ship_date").isNotNull()).select("shipment_id", "order_id", "courier", "ship_date")
    return (
        h.join(o, "order_id")
        .where(F.col("ship_date") < F.col("order_date"))
        .select("shipment_id", "order_id", "courier", days_between(F.col("order_date"), F.col("ship_date")).alias("days"))
    )


# ---------------------------------------------------------------- expected results as DuckDB SQL, for tests

DUPLICATE_SALE_ROWS_SQL = """
SELECT sale_id, product_id, customer_id, order_id, quantity, unit_price, line_total, sale_date, sale_status,
       CAST(count(*) AS BIGINT) AS copies
FROM fact_sales GROUP BY ALL HAVING count(*) >= 2
"""

CONFLICTING_SALE_VERSIONS_SQL = """
WITH v AS (
  SELECT sale_id, count(*) AS n FROM fact_sales
  GROUP BY sale_id, product_id, customer_id, order_id, quantity, unit_price, line_total, sale_date, sale_status
)
SELECT sale_id, CAST(count(*) AS BIGINT) AS versions, CAST(sum(n) AS BIGINT) AS rows
FROM v GROUP BY sale_id HAVING count(*) >= 2
"""

NAMESAKE_CUSTOMERS_SQL = r"""
WITH k AS (
  SELECT customer_id, customer_name,
         lower(regexp_replace(trim(nfc_normalize(customer_name)), '\s+', ' ', 'g')) AS name_key
  FROM dim_customer
)
SELECT name_key, CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count,
       CAST(count(DISTINCT customer_name) AS BIGINT) AS spellings
FROM k WHERE name_key IS NOT NULL AND name_key <> ''
GROUP BY name_key HAVING count(DISTINCT customer_id) >= 2
"""

NAMESAKE_EMPLOYEES_SQL = """
SELECT employee_name, CAST(count(DISTINCT employee_id) AS BIGINT) AS employee_count
FROM dim_employee WHERE employee_name IS NOT NULL
GROUP BY employee_name HAVING count(DISTINCT employee_id) >= 2
"""

NEGATIVE_LEAD_TIMES_SQL = """
SELECT h.shipment_id, h.order_id, h.courier, CAST(h.ship_date - o.order_date AS INT) AS days
FROM fact_shipment h JOIN dim_order o ON h.order_id = o.order_id
WHERE h.ship_date IS NOT NULL AND o.order_date IS NOT NULL AND h.ship_date < o.order_date
"""


def _field_rules_sql() -> str:
    parts = []
    for spec in WRITABLE_TABLES:
        for column, dtype in spec.columns:
            if column == spec.key:
                continue
            cond = f"{column} IS NULL" + (f" OR {column} = ''" if dtype.typeName() == "string" else "")
            parts.append(f"SELECT '{spec.name}', {spec.key}, '{column}', 'required' FROM {spec.name} WHERE {cond}")
    parts.append(
        "SELECT 'dim_customer', customer_id, 'email', 'email' FROM dim_customer "
        f"WHERE email <> '' AND NOT regexp_matches(email, '{EMAIL_SHAPE}')"
    )
    parts.append("SELECT 'fact_sales', sale_id, 'quantity', 'quantity' FROM fact_sales WHERE quantity < 1")
    parts.append("SELECT 'fact_sales', sale_id, 'unit_price', 'money' FROM fact_sales WHERE unit_price < 0")
    parts.append("SELECT 'fact_sales', sale_id, 'line_total', 'money' FROM fact_sales WHERE line_total < 0")
    statuses = ", ".join(f"'{s}'" for s in SALE_STATUSES)
    parts.append(
        "SELECT 'fact_sales', sale_id, 'sale_status', 'status' FROM fact_sales "
        f"WHERE sale_status <> '' AND sale_status NOT IN ({statuses})"
    )
    body = "\nUNION\n".join(parts)
    return f"SELECT DISTINCT * FROM ({body}) AS t(table_name, row_key, column_name, rule)"


CHECK_FIELD_RULES_SQL = _field_rules_sql()


def _integrity_sql() -> str:
    parts = []
    for spec in WAREHOUSE_TABLES:
        if spec.key is not None:
            parts.append(
                f"SELECT '{spec.name}', '{spec.key}', 'duplicate_key', {spec.key}, count(*) FROM {spec.name} "
                f"WHERE {spec.key} IS NOT NULL GROUP BY {spec.key} HAVING count(*) > 1"
            )
            parts.append(
                f"SELECT '{spec.name}', '{spec.key}', 'null_key', NULL, count(*) FROM {spec.name} "
                f"WHERE {spec.key} IS NULL HAVING count(*) > 0"
            )
        for column, target in spec.references:
            tkey = SPECS[target].key
            parts.append(
                f"SELECT '{spec.name}', '{column}', 'orphan', {column}, count(*) FROM {spec.name} "
                f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {tkey} FROM {target} WHERE {tkey} IS NOT NULL) "
                f"GROUP BY {column}"
            )
    body = "\nUNION ALL\n".join(parts)
    return (
        "SELECT table_name, column_name, problem, CAST(value AS VARCHAR) AS value, CAST(rows AS BIGINT) AS rows "
        f"FROM ({body}) AS t(table_name, column_name, problem, value, rows)"
    )


CHECK_INTEGRITY_SQL = _integrity_sql()


# ---------------------------------------------------------------- jobs over a folder of tables


def run_check_field_rules(spark: SparkSession, path: str) -> DataFrame:
    return check_field_rules(Warehouse.load(spark, path))


def run_check_integrity(spark: SparkSession, path: str) -> DataFrame:
    return check_integrity(Warehouse.load(spark, path))


def run_duplicate_sale_rows(spark: SparkSession, path: str) -> DataFrame:
    return duplicate_sale_rows(Warehouse.load(spark, path))


def run_conflicting_sale_versions(spark: SparkSession, path: str) -> DataFrame:
    return conflicting_sale_versions(Warehouse.load(spark, path))


def run_namesake_customers(spark: SparkSession, path: str) -> DataFrame:
    return namesake_customers(Warehouse.load(spark, path))


def run_namesake_employees(spark: SparkSession, path: str) -> DataFrame:
    return namesake_employees(Warehouse.load(spark, path))


def run_negative_lead_times(spark: SparkSession, path: str) -> DataFrame:
    return negative_lead_times(Warehouse.load(spark, path))
