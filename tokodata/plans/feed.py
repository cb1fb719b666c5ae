"""Ingest of the raw sales feed typed in through the sales form.

Rows are typed (normalize), rows that cannot become valid sales lines are set
aside with the fields they fail (quarantine), and the rest are inserted into
fact_sales in feed_id order: a sale id already stored, or taken by an earlier
feed row, is a conflict, so a form sent twice is inserted once.

"Earlier feed row" is decided by one aggregate (the smallest feed_id per sale
id, combined map-side) and a join, never by sorting the whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokodata.functions.parsing import int_prefix, mixed_date, money_prefix
from tokodata.operators.changes import CONFLICT, INSERTED, INVALID
from tokodata.operators.key_filter import split_by_keys
from tokodata.schema import FACT_SALES, SALE_STATUSES
from tokodata.sources.files import new_run_dir, read_back, write_concurrently, write_table
from tokodata.sources.warehouse import read_sales_feed, read_table

ID_COLUMNS = ("sale_id", "product_id", "customer_id", "order_id")


def normalize_sales_feed(feed: DataFrame) -> DataFrame:
    """Typed feed rows: integer quantity, decimal money, dates from the accepted shapes."""
    return feed.select(
        "feed_id",
        "received_at",
        *ID_COLUMNS,
        int_prefix(F.col("quantity")).alias("quantity"),
        money_prefix(F.col("unit_price")).alias("unit_price"),
        money_prefix(F.col("line_total")).alias("line_total"),
        mixed_date(F.col("sale_date")).alias("sale_date"),
        "sale_status",
    )


def failed_fields(normalized: DataFrame) -> DataFrame:
    """Add `failed`: the fields that keep a typed feed row from being a valid sales line, in column order."""
    checks = []
    for c in FACT_SALES.column_names:
        col = F.col(c)
        if c in ID_COLUMNS:
            bad = col.isNull() | (F.trim(col) == "")
        elif c == "quantity":
            bad = col.isNull() | (col < 1)
        elif c in ("unit_price", "line_total"):
            bad = col.isNull() | (col < 0)
        elif c == "sale_date":
            bad = col.isNull()
        else:
            bad = ~F.coalesce(F.trim(col).isin(*SALE_STATUSES), F.lit(False))
        checks.append(F.when(bad, F.lit(c)))
    return normalized.withColumn("failed", F.array_compact(F.array(*checks)))


def quarantine(normalized: DataFrame) -> DataFrame:
    """feed_id and failed fields of every row with at least one failure."""
    return failed_fields(normalized).where(F.size("failed") > 0).select("feed_id", "failed")


def feed_outcomes(checked: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """Status per feed row: 400 quarantined, 409 sale id stored or taken earlier, 201 inserted.

    `checked` is normalized rows with `failed`.
    """
    good = checked.where(F.size("failed") == 0)
    candidate_ids = good.select("sale_id").distinct()
    sold, _ = split_by_keys(fact_sales.select("sale_id"), "sale_id", good.select("sale_id"))
    stored = (
        sold.join(candidate_ids, "sale_id", "left_semi").distinct().withColumn("_stored", F.lit(True))
    )
    first = good.groupBy("sale_id").agg(F.min("feed_id").alias("_first"))
    decided = (
        good.join(first, "sale_id")
        .join(stored, "sale_id", "left")
        .withColumn(
            "status",
            F.when(F.col("_stored") | (F.col("feed_id") != F.col("_first")), F.lit(CONFLICT)).otherwise(F.lit(INSERTED)),
        )
        .drop("_first", "_stored")
    )
    rejected = checked.where(F.size("failed") > 0).withColumn("status", F.lit(INVALID))
    return decided.unionByName(rejected)


def repeated_quarantine(normalized: DataFrame) -> DataFrame:
    """Sale ids (as sent, null included) whose feed rows were quarantined two or more times.

    For follow-up with the shop: a form that keeps failing. One row per sale id
    with the number of quarantined rows and the first and last feed_id.
    """
    failed = failed_fields(normalized).where(F.size("failed") > 0)
    return (
        failed.groupBy("sale_id")
        .agg(
            F.count("*").alias("quarantined_rows"),
            F.min("feed_id").alias("first_feed_id"),
            F.max("feed_id").alias("last_feed_id"),
        )
        .where(F.col("quarantined_rows") >= 2)
    )


def accepted_lines(outcomes: DataFrame) -> DataFrame:
    """fact_sales rows of the inserted feed rows, status trimmed."""
    return outcomes.where(F.col("status") == INSERTED).select(
        *[F.trim(F.col(c)).alias(c) if c == "sale_status" else F.col(c) for c in FACT_SALES.column_names]
    )


def ingest(spark: SparkSession, feed: DataFrame, fact_sales: DataFrame, target: str) -> dict[str, str]:
    """Normalize, quarantine and insert the feed; write quarantine, outcomes and the new fact_sales under target."""
    checked_path = write_table(failed_fields(normalize_sales_feed(feed)), f"{target}/checked")
    checked = read_back(spark, checked_path)
    quarantined = feed.join(checked.where(F.size("failed") > 0).select("feed_id", "failed"), "feed_id")
    written = write_concurrently(
        {
            "quarantine": (quarantined, f"{target}/quarantine"),
            "outcomes": (feed_outcomes(checked, fact_sales), f"{target}/feed_outcomes"),
        }
    )
    accepted = accepted_lines(read_back(spark, written["outcomes"]))
    new_sales = fact_sales.select(*FACT_SALES.column_names).unionByName(accepted)
    return written | {"fact_sales": write_table(new_sales, f"{target}/fact_sales")}


# ---------------------------------------------------------------- expected results as DuckDB SQL, for tests

NORMALIZE_SALES_FEED_SQL = r"""
SELECT feed_id, received_at, sale_id, product_id, customer_id, order_id,
       TRY_CAST(nullif(regexp_extract(quantity, '^\s*([+-]?\d+)', 1), '') AS INTEGER) AS quantity,
       TRY_CAST(nullif(regexp_extract(unit_price, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)', 1), '')
                AS DECIMAL(18,2)) AS unit_price,
       TRY_CAST(nullif(regexp_extract(line_total, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)', 1), '')
                AS DECIMAL(18,2)) AS line_total,
       coalesce(
         CASE WHEN regexp_matches(sale_date, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(sale_date AS DATE) END,
         CASE WHEN regexp_matches(sale_date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$')
                   AND TRY_CAST(replace(sale_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL
              THEN TRY_CAST(substr(sale_date, 1, 10) AS DATE) END,
         CASE WHEN regexp_matches(sale_date, '^\d{2}/\d{2}/\d{4}$') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END,
         CASE WHEN regexp_matches(sale_date, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun), \d{2} [A-Za-z]{3} \d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d GMT$')
              THEN CAST(try_strptime(substr(sale_date, 6, 11), '%d %b %Y') AS DATE) END
       ) AS sale_date,
       sale_status
FROM sales_feed
"""

_STATUSES = ", ".join(f"'{s}'" for s in SALE_STATUSES)

QUARANTINE_SALES_FEED_SQL = f"""
WITH n AS ({NORMALIZE_SALES_FEED_SQL}),
f AS (
  SELECT feed_id, list_filter([
    CASE WHEN sale_id IS NULL OR trim(sale_id) = '' THEN 'sale_id' END,
    CASE WHEN product_id IS NULL OR trim(product_id) = '' THEN 'product_id' END,
    CASE WHEN customer_id IS NULL OR trim(customer_id) = '' THEN 'customer_id' END,
    CASE WHEN order_id IS NULL OR trim(order_id) = '' THEN 'order_id' END,
    CASE WHEN quantity IS NULL OR quantity < 1 THEN 'quantity' END,
    CASE WHEN unit_price IS NULL OR unit_price < 0 THEN 'unit_price' END,
    CASE WHEN line_total IS NULL OR line_total < 0 THEN 'line_total' END,
    CASE WHEN sale_date IS NULL THEN 'sale_date' END,
    CASE WHEN sale_status IS NULL OR trim(sale_status) NOT IN ({_STATUSES}) THEN 'sale_status' END
  ], lambda x: x IS NOT NULL) AS failed
  FROM n
)
SELECT feed_id, failed FROM f WHERE len(failed) > 0
"""

INGEST_SALES_FEED_SQL = f"""
WITH q AS ({QUARANTINE_SALES_FEED_SQL}),
good AS (SELECT feed_id, sale_id FROM sales_feed WHERE feed_id NOT IN (SELECT feed_id FROM q)),
first AS (SELECT sale_id, min(feed_id) AS first_feed FROM good GROUP BY sale_id)
SELECT g.feed_id, g.sale_id,
       CASE WHEN g.sale_id IN (SELECT sale_id FROM fact_sales) OR g.feed_id <> f.first_feed THEN 409 ELSE 201 END AS status
FROM good g JOIN first f ON g.sale_id = f.sale_id
UNION ALL
SELECT s.feed_id, s.sale_id, 400 FROM sales_feed s WHERE s.feed_id IN (SELECT feed_id FROM q)
"""


REPEATED_QUARANTINE_SQL = f"""
WITH q AS ({QUARANTINE_SALES_FEED_SQL})
SELECT s.sale_id, CAST(count(*) AS BIGINT) AS quarantined_rows, min(s.feed_id) AS first_feed_id,
       max(s.feed_id) AS last_feed_id
FROM sales_feed s JOIN q ON s.feed_id = q.feed_id
GROUP BY s.sale_id HAVING count(*) >= 2
"""


# ---------------------------------------------------------------- jobs over a folder of tables


def run_normalize_sales_feed(spark: SparkSession, path: str) -> DataFrame:
    return normalize_sales_feed(read_sales_feed(spark, path))


def run_quarantine_sales_feed(spark: SparkSession, path: str) -> DataFrame:
    target = new_run_dir(spark, "feed-quarantine")
    checked = failed_fields(normalize_sales_feed(read_sales_feed(spark, path)))
    feed = read_sales_feed(spark, path)
    written = write_table(
        feed.join(checked.where(F.size("failed") > 0).select("feed_id", "failed"), "feed_id"), f"{target}/quarantine"
    )
    return read_back(spark, written).select("feed_id", "failed")


def run_ingest_sales_feed(spark: SparkSession, path: str) -> DataFrame:
    target = new_run_dir(spark, "feed-ingest")
    paths = ingest(spark, read_sales_feed(spark, path), read_table(spark, path, FACT_SALES), target)
    return read_back(spark, paths["outcomes"]).select("feed_id", "sale_id", F.col("status").cast("int").alias("status"))


def run_repeated_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return repeated_quarantine(normalize_sales_feed(read_sales_feed(spark, path)))
