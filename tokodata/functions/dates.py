"""Date expressions for report periods.

Periods always use the order dimension's date. A year filter is a half-open
date range so that it reaches the Parquet scan as a pushed filter, whereas
`year(d) = y` would be evaluated row by row after the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def check_year(year) -> int | None:
    if year is None or year == "":
        return None
    if isinstance(year, bool):
        raise ValueError(f"year must be an integer, got {year!r}")
    try:
        return int(str(year).strip())
    except ValueError as exc:
        raise ValueError(f"year must be an integer, got {year!r}") from exc


def check_quarter(quarter) -> int | None:
    if quarter is None or quarter == "":
        return None
    try:
        q = int(str(quarter).strip())
    except ValueError as exc:
        raise ValueError(f"quarter must be 1-4, got {quarter!r}") from exc
    if q not in (1, 2, 3, 4):
        raise ValueError(f"quarter must be 1-4, got {quarter!r}")
    return q


def check_top_n(top_n) -> int:
    if isinstance(top_n, bool):
        raise ValueError(f"top_n must be an integer, got {top_n!r}")
    try:
        return int(str(top_n).strip())
    except ValueError as exc:
        raise ValueError(f"top_n must be an integer, got {top_n!r}") from exc


def in_year(date_col: Column, year: int) -> Column:
    """date_col within calendar year `year`, as a range the scan can use.

    Years outside 1-9999 match nothing.
    """
    if year < 1 or year > 9999:
        return F.lit(False)
    start = F.lit(dt.date(year, 1, 1))
    if year == 9999:
        return date_col >= start
    return (date_col >= start) & (date_col < F.lit(dt.date(year + 1, 1, 1)))


def in_quarter(date_col: Column, quarter: int) -> Column:
    return F.quarter(date_col) == F.lit(quarter)


def month_of(date_col: Column) -> Column:
    """'yyyy-MM' of a date; null for a null date."""
    return F.date_format(date_col, "yyyy-MM")


def year_of(date_col: Column) -> Column:
    return F.year(date_col).cast("int")


def days_between(start: Column, end: Column) -> Column:
    """Calendar days from start to end, negative when end is earlier."""
    return F.datediff(end, start)
