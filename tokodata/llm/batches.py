"""Running a function over a column of texts, a batch at a time, beside the table's other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tokodata.llm.text import text_slices


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def append_columns(
    df: DataFrame, text: str, fields: StructType, compute: Callable[[pa.Array], list[pa.Array]], sliced: bool = False
) -> DataFrame:
    """Add the columns `fields`, which `compute` derives from each batch of the column `text`.

    Rows stay in their partition, so nothing is shuffled. A column of the table
    that bears the name of a new one is replaced. With `sliced`, batches are cut
    to a few megabytes of text first, for results that are larger than the text.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema if f.name.lower() not in new]
    plain = [f"c{k}" for k in range(len(kept))]  # Python workers are not given names with dots
    table = df.select(*(F.col(f"`{f.name}`").alias(c) for f, c in zip(kept, plain)), F.col(f"`{text}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = batch.column(batch.num_columns - 1)
            for begin, end in [x[:2] for x in text_slices(texts)] if sliced else [(0, len(texts))]:
                part = batch.slice(begin, end - begin)
                columns = [*part.columns[:-1], *compute(part.column(part.num_columns - 1))]
                yield pa.RecordBatch.from_arrays(columns, [*plain, *new_names])

    new_names = [f"n{k}" for k in range(len(fields))]
    types = [*(f.dataType for f in kept), *(f.dataType for f in fields)]
    result = StructType([StructField(name, kind) for name, kind in zip([*plain, *new_names], types)])
    return table.mapInArrow(run, result).toDF(*(f.name for f in kept), *fields.names)
