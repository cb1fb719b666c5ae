"""Finding the rows that a join can concern before any row is shuffled.

When few keys of a large table are asked for, shuffling the whole table to meet
them is most of a join's cost. A bitmap with one bit per hashed key is small
enough to send to every task at any number of keys, so rows that surely match
nothing stay where they are. Some others pass by chance; the join that follows
decides about them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_BITS = 1 << 15  # what one value of bitmap_construct_agg holds
PAGES = 1 << 12  # 16 MB in all


def _bit(column: str) -> tuple[Column, Column]:
    """The page of a key's bit and its place there."""
    key = F.xxhash64(column)
    return F.pmod(key, F.lit(PAGES)), F.pmod(F.shiftright(key, 20), F.lit(PAGE_BITS))


def split_by_keys(rows: DataFrame, column: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose `column` may be among those of `keys`, and the rows where it surely isn't."""
    page, place = _bit(column)
    pages = keys.select(page.alias("_page"), place.alias("_place")).groupBy("_page").agg(F.bitmap_construct_agg("_place").alias("_bitmap"))
    byte = F.substring("_bitmap", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), F.pmod(place, F.lit(8)).cast("int")) == 1
    looked_up = rows.join(F.broadcast(pages), page == F.col("_page"), "left")
    may_match = F.coalesce(is_set, F.lit(False))
    return looked_up.where(may_match).select(*rows.columns), looked_up.where(~may_match).select(*rows.columns)
