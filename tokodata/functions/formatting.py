"""Display formatting for exports, in the shop's Indonesian conventions.

Amounts are whole rupiah with '.' as the thousands separator, other numbers use
'.' for thousands and ',' for decimals, day counts and percents show one
decimal. All rounding is half up; Java's number formatter alone would round
half even, so values are rounded before they are formatted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display texts: missing value, unknown label, currency prefix, day unit, rating label prefix.
NOT_AVAILABLE = "N/A"
UNKNOWN_LABEL = "Tidak Diketahui"
RUPIAH_PREFIX = "Rp "
DAYS_UNIT = "Hari"
RATING_LABEL_PREFIX = "Rating "

# Captions the sales form shows for each stored sale status.
STATUS_CAPTIONS = {"Pending": "Diproses", "Completed": "Dikirim", "Cancelled": "Dibatalkan"}


def rupiah(x: Column) -> Column:
    """Whole rupiah, half up, '.'-grouped: 1234567.50 -> 'Rp 1.234.568', -1500 -> '-Rp 1.500'; null -> 'N/A'."""
    whole = F.round(x, 0)
    digits = F.translate(F.format_number(F.abs(whole), 0), ",", ".")
    sign = F.when(whole < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(x.isNull(), F.lit(NOT_AVAILABLE)).otherwise(F.concat(sign, F.lit(RUPIAH_PREFIX), digits))


def grouped_number(x: Column, decimals: int = 3) -> Column:
    """'.' thousands and ',' decimal comma, at most `decimals` decimals half up, trailing zeros dropped; null -> 'N/A'.

    1234567.891 -> '1.234.567,891', 12 -> '12'.
    """
    pattern = "#,##0" + ("." + "#" * decimals if decimals > 0 else "")
    text = F.translate(F.call_function("format_number", F.round(x, decimals), F.lit(pattern)), ",.", ".,")
    return F.when(x.isNull(), F.lit(NOT_AVAILABLE)).otherwise(text)


def one_decimal(x: Column) -> Column:
    """x half up to one decimal, always written with one decimal and a '.' point."""
    return F.round(x.cast("decimal(38,6)"), 1).cast("decimal(38,1)").cast("string")


def days_text(x: Column) -> Column:
    """Mean days as '1.7 Hari'; a missing mean counts as 0."""
    return F.concat(one_decimal(F.coalesce(x, F.lit(0))), F.lit(" " + DAYS_UNIT))


def percent_text(x: Column) -> Column:
    """A percentage as '66.7%'."""
    return F.concat(one_decimal(x), F.lit("%"))


def label_or_unknown(x: Column) -> Column:
    """The text itself, or 'Tidak Diketahui' when null or empty."""
    return F.coalesce(F.nullif(x, F.lit("")), F.lit(UNKNOWN_LABEL))


def rating_label(x: Column) -> Column:
    return F.concat(F.lit(RATING_LABEL_PREFIX), x.cast("string"))


def date_text(x: Column) -> Column:
    return F.coalesce(F.date_format(x, "yyyy-MM-dd"), F.lit(NOT_AVAILABLE))


def status_caption(x: Column) -> Column:
    """The form's caption of a stored sale status; other values as stored, or 'Tidak Diketahui'."""
    captions = F.create_map(*[F.lit(v) for kv in STATUS_CAPTIONS.items() for v in kv])
    return F.coalesce(F.try_element_at(captions, x), label_or_unknown(x))


FORMATTERS = {
    "rupiah": rupiah,
    "number": grouped_number,
    "integer": lambda c: grouped_number(c, 0),
    "days": days_text,
    "percent": percent_text,
    "label": label_or_unknown,
    "rating": rating_label,
    "date": date_text,
    "status": status_caption,
}
