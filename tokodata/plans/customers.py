"""Who the customers are and whether they come back.

Customers registered under several ids are found by chains of matching contact
data and merged, so that a person's orders and spend add up. Retention follows
each month's new customers through the months after it. Scores tell loyal, new
and lapsing customers apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokodata.functions.dates import month_of
from tokodata.functions.numbers import percent_half_up
from tokodata.operators.components import connected_components
from tokodata.operators.ranking import score_of, score_starts
from tokodata.plans.quality import EMAIL_SHAPE, loose_name_key
from tokodata.schema import MONEY_SUM
from tokodata.sources.files import new_run_dir, read_back, write_concurrently, write_table
from tokodata.sources.warehouse import Warehouse


def contact_keys(customers: DataFrame) -> DataFrame:
    """customer_id and what it may share with another id: a valid e-mail address, or a phone number and a name.

    Addresses are compared without surrounding white space and case, phone
    numbers by their digits with 0 for the country code 62, names loosely.
    """
    email = F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+\z", ""))
    digits = F.regexp_replace(F.regexp_replace("phone", "[^0-9]", ""), "^62", "0")
    name = loose_name_key(F.col("customer_name"))
    by_email = F.when(email.rlike(EMAIL_SHAPE), F.struct(email.alias("contact"), F.lit(None).cast("string").alias("name")))
    by_phone = F.when((digits != "") & (name != ""), F.struct(digits.alias("contact"), name.alias("name")))
    shared = F.explode(F.array_compact(F.array(by_email, by_phone)))
    return customers.select("customer_id", shared.alias("shared")).select("customer_id", "shared.*")


def same_persons(customers: DataFrame, run_dir: str) -> DataFrame:
    """customer_id, person_id (the smallest id of the person) and ids (how many the person has), one row per customer.

    All customers with one contact key are tied to the smallest of them, so a
    widely shared key costs one link per customer; chains of ties are then
    followed to their end.
    """
    keyed = contact_keys(customers)
    first = keyed.groupBy("contact", "name").agg(F.min("customer_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    tied = (keyed["contact"] == first["contact"]) & keyed["name"].eqNullSafe(first["name"])
    links = keyed.join(first, tied).select(F.col("customer_id").alias("a"), "b")
    persons = connected_components(links, run_dir).withColumnRenamed("node", "customer_id")
    named = customers.select("customer_id").join(persons, "customer_id", "left")
    named = named.select("customer_id", F.coalesce("component", "customer_id").alias("person_id"))
    ids = named.groupBy("person_id").agg(F.countDistinct("customer_id").alias("ids"))
    return named.join(ids, "person_id").select("customer_id", "person_id", "ids")


def merge_duplicate_customers(wh: Warehouse, target: str) -> dict[str, str]:
    """Write `persons` (see same_persons), `dim_customer` with each person's first row as stored, and `fact_sales`
    with persons in place of customer ids, under target. Sales of unknown or no customers stay as they are."""
    spark = wh.dim_customer.sparkSession
    written = write_concurrently({"persons": (same_persons(wh.dim_customer, f"{target}/links"), f"{target}/persons")})
    persons = read_back(spark, written["persons"])
    merged = persons.where("customer_id != person_id").select("customer_id", "person_id").distinct()
    sales = wh.fact_sales.join(merged, "customer_id", "left")
    columns = [F.coalesce("person_id", c).alias(c) if c == "customer_id" else c for c in wh.fact_sales.columns]
    return written | write_concurrently(
        {
            "dim_customer": (wh.dim_customer.join(merged, "customer_id", "left_anti"), f"{target}/dim_customer"),
            "fact_sales": (sales.select(*columns), f"{target}/fact_sales"),
        }
    )


def customer_retention(wh: Warehouse) -> DataFrame:
    """Per month of first purchase and later month: how many of its customers ordered, and their share in percent."""
    dated = wh.dim_order.where("order_date is not null").select("order_id", "order_date")
    month = F.trunc("order_date", "month")
    # one row per customer and month before anything meets per customer
    bought = wh.fact_sales.where("customer_id is not null").join(dated, "order_id").select("customer_id", month.alias("month")).distinct()
    first = bought.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    since = F.months_between("month", "cohort").cast("int")
    active = bought.join(first, "customer_id").groupBy("cohort", since.alias("months_since")).agg(F.count("*").alias("active_customers"))
    sizes = first.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    return active.join(sizes, "cohort").select(
        month_of(F.col("cohort")).alias("cohort_month"),
        "months_since",
        "active_customers",
        "cohort_size",
        percent_half_up(F.col("active_customers"), F.col("cohort_size")).alias("pct"),
    )


SCORES = {"last_order": "recency", "orders": "frequency", "revenue": "monetary"}


def score_customers(wh: Warehouse, target: str) -> DataFrame:
    """Each buying customer's last order date, distinct orders and revenue, each scored from 1 to 5 (latest or highest).

    Only lines with a customer and a dated order count; a customer whose totals
    are all null has revenue 0. The customers' figures are written to target,
    since each score needs a pass over all of them.
    """
    dated = wh.dim_order.where("order_date is not null").select("order_id", "order_date")
    lines = wh.fact_sales.where("customer_id is not null").join(dated, "order_id")
    # one row per customer and order before anything meets per customer
    per_order = lines.groupBy("customer_id", "order_id").agg(F.max("order_date").alias("order_date"), F.sum("line_total").alias("total"))
    bought = per_order.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"),
        F.count("*").alias("orders"),
        F.coalesce(F.sum("total"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )
    bought = read_back(wh.fact_sales.sparkSession, write_table(bought, target))
    scored = bought
    for column in SCORES:
        scored = scored.join(F.broadcast(score_starts(bought, column)))  # one row
    return scored.select(*bought.columns, *(score_of(column).alias(name) for column, name in SCORES.items()))


# ---------------------------------------------------------------- expected results as DuckDB SQL, for tests

CUSTOMER_RETENTION_SQL = """
WITH bought AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month
  FROM fact_sales JOIN dim_order USING (order_id) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
placed AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort FROM bought),
counted AS (
  SELECT cohort, date_diff('month', cohort, month) AS months_since, count(DISTINCT customer_id) AS active_customers
  FROM placed GROUP BY ALL
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(months_since AS INTEGER) AS months_since, active_customers,
       max(CASE WHEN months_since = 0 THEN active_customers END) OVER (PARTITION BY cohort) AS cohort_size,
       CAST(round(CAST(100 * active_customers AS DECIMAL(28, 8))
            / max(CASE WHEN months_since = 0 THEN active_customers END) OVER (PARTITION BY cohort), 2) AS DECIMAL(5, 2)) AS pct
FROM counted
"""

SCORE_CUSTOMERS_SQL = """
WITH bought AS (
  SELECT customer_id, max(order_date) AS last_order, count(DISTINCT order_id) AS orders, coalesce(sum(line_total), 0) AS revenue
  FROM fact_sales JOIN dim_order USING (order_id) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS recency,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency,
       1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS monetary
FROM bought
"""


# ---------------------------------------------------------------- jobs over a folder of tables


def run_merge_duplicate_customers(spark: SparkSession, path: str) -> DataFrame:
    return read_back(spark, merge_duplicate_customers(Warehouse.load(spark, path), new_run_dir(spark, "persons"))["persons"])


def run_customer_retention(spark: SparkSession, path: str) -> DataFrame:
    return customer_retention(Warehouse.load(spark, path))


def run_score_customers(spark: SparkSession, path: str) -> DataFrame:
    return score_customers(Warehouse.load(spark, path), f"{new_run_dir(spark, 'scores')}/customers")
