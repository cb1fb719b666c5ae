"""Top-k and share-of-total operators over grouped results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokodata.functions.numbers import percent_half_up


def _order(measure: str, label: str, measure_ascending: bool) -> list[Column]:
    first = F.col(measure).asc_nulls_first() if measure_ascending else F.col(measure).desc_nulls_last()
    return [first, F.col(label).asc_nulls_first()]


def top_n(df: DataFrame, measure: str, label: str, n: int, measure_ascending: bool = False) -> DataFrame:
    """The first n rows by measure (descending, nulls last), ties by label ascending with nulls first.

    Planned as TakeOrderedAndProject: every partition keeps its own top n and
    only those rows reach the final merge.
    """
    if n <= 0:
        return df.limit(0)
    return df.orderBy(*_order(measure, label, measure_ascending)).limit(n)


def top_n_per_group(
    df: DataFrame,
    groups: list[str],
    measure: str,
    label: str,
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rank rows within each group and keep ranks 1..n.

    A `row_number() <= n` filter lets Spark insert a per-partition group limit
    before the window's shuffle, so at most n rows per group and partition move.
    """
    w = Window.partitionBy(*groups).orderBy(*_order(measure, label, False))
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    if n <= 0:
        return ranked.limit(0)
    return ranked.where(F.col(rank_col) <= n)


def with_share(df: DataFrame, count_col: str, groups: list[str] | None = None, pct_col: str = "pct") -> DataFrame:
    """Add pct = 100 * count / total of count over the group (or all rows), half up to 2 decimals.

    Applied after grouping, so the window holds one row per group value.
    """
    w = Window.partitionBy(*(groups or []))
    total = F.sum(count_col).over(w)
    return df.withColumn(pct_col, percent_half_up(F.col(count_col), total))


def score_starts(df: DataFrame, column: str, parts: int = 5, ranges: int = 256) -> DataFrame:
    """One row with an array: the scores that `column` gives its rows and the least value of each.

    A value's score is 1 + the whole part of parts * (rows with a lower value) /
    (all rows), so equal values score alike. Rows are counted per distinct value;
    the values are then ranked in ranges of about equally many rows, whose totals
    are carried forward, so no task ranks them all.
    """
    cuts = df.agg(F.percentile_approx(column, [k / ranges for k in range(1, ranges)], 10_000).alias("cuts"))  # one row
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n")).join(F.broadcast(cuts))
    counts = counts.select("value", "n", F.size(F.filter("cuts", lambda cut: cut < F.col("value"))).alias("range"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # over one row per range
    totals = counts.groupBy("range").agg(F.sum("n").alias("n"))
    totals = totals.select("range", F.sum("n").over(earlier).alias("before"), F.sum("n").over(Window.partitionBy()).alias("all_rows"))
    within = Window.partitionBy("range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("lower", F.sum("n").over(within)).join(F.broadcast(totals), "range")
    lower = F.coalesce("lower", F.lit(0)) + F.coalesce("before", F.lit(0))
    score = (F.lit(1) + F.call_function("div", lower * parts, F.col("all_rows"))).cast("int")
    least = ranked.groupBy(score.alias("score")).agg(F.min("value").alias("value"))
    return least.agg(F.collect_list(F.struct("score", "value")).alias(f"{column}_starts"))


def score_of(column: str) -> Column:
    """The score of `column` by its score_starts."""
    reached = F.filter(f"{column}_starts", lambda start: start["value"] <= F.col(column))
    return F.array_max(F.transform(reached, lambda start: start["score"]))
