"""Typing free-text form values, as the sales form's browser code reads them.

Numbers parse by their longest leading prefix ('3.7' is quantity 3, '12abc'
is 12); money keeps its decimal text exact until it is rounded half up to
cents; dates accept a fixed list of shapes with no time-zone shift. A value
that does not parse becomes null. All are native column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokodata.schema import MONEY

# Leading white space, optional sign, digits.
INTEGER_PREFIX = r"^\s*([+-]?\d+)"
# Leading white space, then sign, digits, optional fraction, optional exponent.
DECIMAL_PREFIX = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"

ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"
US_DATE = r"^\d{2}/\d{2}/\d{4}\z"
# 'EEE, dd MMM yyyy HH:mm:ss GMT'; the day-month-year part is captured.
HTTP_DATE = (
    r"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), (\d{2} [A-Za-z]{3} \d{4}) (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d GMT\z"
)


def _prefix(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def int_prefix(text: Column) -> Column:
    """The leading integer of a text, null when there is none or it exceeds int."""
    return _prefix(text, INTEGER_PREFIX).try_cast(T.IntegerType())


def money_prefix(text: Column, dtype: T.DecimalType = MONEY) -> Column:
    """The leading decimal number, rounded half up to cents; null when none or too large.

    '1.005' -> 1.01, '1e3' -> 1000.00, '251600,00' -> 251600.00.
    """
    return _prefix(text, DECIMAL_PREFIX).try_cast(dtype)


def mixed_date(text: Column) -> Column:
    """A date from one of the accepted shapes; impossible dates and other shapes give null."""
    iso = F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))
    valid_stamp = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss")).isNotNull()
    stamp = F.when(text.rlike(ISO_DATE_TIME) & valid_stamp, F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))
    us = F.when(text.rlike(US_DATE), F.try_to_date(text, "MM/dd/yyyy"))
    http = F.when(text.rlike(HTTP_DATE), F.try_to_date(F.regexp_extract(text, HTTP_DATE, 1), "dd MMM yyyy"))
    return F.coalesce(iso, stamp, us, http)
