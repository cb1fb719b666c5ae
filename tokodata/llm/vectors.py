"""Cleaning vector tables and moving shards of vectors between tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_VECTORS = 16_384


def usable_vectors(df: DataFrame, *keys: str) -> DataFrame:
    """The keys, `vector` (doubles) and `dims` of rows whose embedding is not null, not all zero, and without null, NaN or infinite parts."""
    vector = F.col("embedding").cast("array<double>")
    # in SQL, NaN equals NaN and is larger than any number
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (
        df.select(*keys, vector.alias("vector"))
        .where(finite & F.exists("vector", lambda x: x != 0))
        .withColumn("dims", F.size("vector"))
    )


def matrix(table: pa.Table, column: str = "vector") -> np.ndarray:
    """A column of equally long vectors as rows."""
    values = table[column].combine_chunks()
    values = values if isinstance(values, pa.Array) else pa.concat_arrays(values.chunks)
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
