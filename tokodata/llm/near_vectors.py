"""Groups of nearly equal vectors within each label.

Equal vectors are one vector until the end. Each label's vectors are dealt over
shards of bounded size, and every two shards are compared, all vectors with all,
by one matrix product: it costs less than building and searching an index of the
shard, and misses no link. A pair of shards gives one tie for each vector, not
all its links. Ties are joined into groups; within a group, all links are then
counted, block against block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokodata.llm.batches import read_table
from tokodata.llm.vectors import SHARD_VECTORS, matrix, unit, usable_vectors
from tokodata.operators.components import connected_components
from tokodata.sources.files import new_run_dir, write_table

SIMILARITY = 0.93
ROWS = 256  # vectors compared with a whole shard at once
BLOCK = 4_096
KEYS = ("label", "dims")


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of each pair of nodes a-b; `root` has each node's group, named by its smallest node."""
    while len(a):
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    return root


def _link(one: pa.Table, other: pa.Table, similarity: float) -> pa.Table:
    """Compare the vectors of two shards; ties each vector to the first of its group there."""
    out = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    if not len(one) or not len(other):
        return out.empty_table()
    nodes = np.union1d(one["vec_id"].to_numpy(), other["vec_id"].to_numpy())
    left, right = (np.searchsorted(nodes, side["vec_id"].to_numpy()) for side in (one, other))
    vectors, against, root = unit(matrix(one)), unit(matrix(other)).T, np.arange(len(nodes))
    for k in range(0, len(left), ROWS):
        row, column = np.nonzero(vectors[k : k + ROWS] @ against >= similarity)
        root = _join(root, left[k + row], right[column])
    return pa.table([nodes, nodes[root]], schema=out).filter(pa.array(root != np.arange(len(nodes))))


def _count_links(one: pa.Table, other: pa.Table, similarity: float) -> pa.Table:
    """How many rows of the block `other` each vector of the block `one` is linked to."""
    out = pa.schema([("vec_id", pa.int64()), ("n", pa.int64())])
    if not len(one) or not len(other):
        return out.empty_table()
    linked = (unit(matrix(one)) @ unit(matrix(other)).T >= similarity) | (one["vec_id"].to_numpy()[:, None] == other["vec_id"].to_numpy())
    return pa.table([one["vec_id"].to_numpy(), linked @ other["copies"].to_numpy()], schema=out)


def _against_all(df: DataFrame, parts: str, own: str, other: str) -> DataFrame:
    """Repeat each row for every part of its group: its own part's number in `own`, the other's in `other`."""
    part = F.pmod(F.xxhash64("vec_id"), F.col(parts)).cast("int")
    return df.withColumn(own, part).withColumn(other, F.explode(F.sequence(F.lit(0), (F.col(parts) - 1).cast("int"))))


def group_near_vectors(df: DataFrame, run_dir: str, similarity: float = SIMILARITY) -> DataFrame:
    """Link vectors of one label whose cosine reaches `similarity`: vec_id, n_links, component_id, kept.

    df: vec_id, embedding, label. Rows with a null label or an unusable vector
    are linked with nothing. Intermediate tables are written under run_dir.
    """
    spark = df.sparkSession
    usable = usable_vectors(df.where("label is not null"), "vec_id", "label").withColumn("vec_id", F.col("vec_id").cast("long"))
    first = usable.groupBy(*KEYS, "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    first = spark.read.parquet(write_table(first, f"{run_dir}/distinct"))
    distinct = first.withColumnRenamed("first_id", "vec_id")
    sizes = distinct.groupBy(*KEYS).agg(F.ceil(F.count("*") / SHARD_VECTORS).alias("shards"))
    sharded = write_table(distinct.join(sizes, [*KEYS]), f"{run_dir}/sharded")
    keys = [*KEYS, "shard", "block"]
    sides = (_against_all(spark.read.parquet(sharded), "shards", *names) for names in (("shard", "block"), ("block", "shard")))
    one, other = (side.where("shard <= block").select(*keys, "vec_id", "vector") for side in sides)  # each pair of shards once
    edges = one.groupBy(*keys).cogroup(other.groupBy(*keys)).applyInArrow(lambda a, b: _link(a, b, similarity), "a long, b long")
    groups = connected_components(edges, f"{run_dir}/groups").withColumnRenamed("node", "vec_id")
    members = distinct.join(groups, "vec_id").select("component", "vec_id", "vector", "copies")
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members, keys = write_table(members.join(blocks, "component"), f"{run_dir}/members"), ["component", "one", "other"]
    left, right = (_against_all(spark.read.parquet(members), "blocks", *names) for names in (("one", "other"), ("other", "one")))
    counted = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(lambda a, b: _count_links(a, b, similarity), "vec_id long, n long")
    counted = counted.groupBy("vec_id").agg(F.sum("n").alias("n"))
    named = (
        distinct.join(groups, "vec_id", "left")
        .join(counted, "vec_id", "left")
        .select(*KEYS, "vector", F.coalesce("component", "vec_id").alias("group_id"), (F.coalesce("n", "copies") - 1).alias("links"))
    )
    linked = usable.join(named, [*KEYS, "vector"]).select("vec_id", "group_id", "links").distinct()
    component = F.coalesce("group_id", "vec_id")
    return (
        df.select(F.col("vec_id").cast("long"))
        .join(linked, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            (F.col("vec_id") == component).alias("kept"),
        )
    )


def run_group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links and group among the vectors of its label."""
    return group_near_vectors(read_table(spark, folder, "embeddings"), new_run_dir(spark, "near-vectors"))
