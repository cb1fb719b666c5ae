"""Nearest neighbours by inner product from robust-pruned graphs.

Vectors are dealt over shards of bounded size, and each shard gets one directed
graph of its distinct vectors: greedy searches propose neighbours, and pruning
with a relaxed distance keeps edges that lead in different directions. Before it
is used, a graph is searched for some of its own vectors and compared with an
exact search; its beam is widened until enough of their neighbours are found.
Queries, in blocks, walk every shard's graph; the shards' best are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokodata.llm.batches import read_table
from tokodata.llm.graphs import beam_search, build_graph
from tokodata.llm.vectors import SHARD_VECTORS, matrix, unit, usable_vectors
from tokodata.sources.files import new_run_dir, write_table

NEAREST = 20
BEAM = 128  # nodes that a walk keeps, at first
RECALL = 0.97  # of the audited neighbours that a shard's beam must find
AUDITED = 256  # vectors of a shard
QUERY_BLOCK = 8_192
ROWS = 256  # queries answered at once
SHARD = "dims int, shard int, beam int, ids binary, first binary, vectors binary, edges binary"


def _lifted(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors with one more part, among which the nearest to a query is that of the largest inner product."""
    lengths = np.linalg.norm(vectors, axis=1)
    rest = np.sqrt(np.maximum(0, 1 - (lengths / lengths.max()) ** 2))
    return np.column_stack([vectors / lengths.max(), rest]).astype(np.float32)


def _walk(lifted: np.ndarray, edges: np.ndarray, wanted: np.ndarray, beam: int) -> np.ndarray:
    """The nodes found for each wanted vector, nearest first, padded with the number of nodes."""
    start = np.linspace(0, len(edges) - 1, min(len(edges), 16)).astype(np.int64)
    asked = np.column_stack([unit(wanted), np.zeros(len(wanted))]).astype(np.float32)
    return beam_search(lifted, edges, asked, start, min(beam, len(edges)), width=4)[0]


def _audited_beam(vectors: np.ndarray, lifted: np.ndarray, edges: np.ndarray, count: int) -> int:
    """The beam, doubled from BEAM on, with which enough neighbours of some vectors are found; with all nodes, all are."""
    wanted = vectors[np.linspace(0, len(vectors) - 1, min(len(vectors), AUDITED)).astype(np.int64)]
    count = min(count, len(vectors))
    scores = wanted @ vectors.T
    least = np.partition(scores, -count, axis=1)[:, -count]
    beam = BEAM
    while beam < len(vectors):
        found = _walk(lifted, edges, wanted, beam)
        near = np.where(found < len(vectors), np.take_along_axis(scores, np.minimum(found, len(vectors) - 1), axis=1), -np.inf)
        if np.minimum((near >= least[:, None]).sum(axis=1), count).mean() >= RECALL * count:
            break
        beam *= 2
    return beam


def _index(table: pa.Table, count: int) -> pa.Table:
    """One row for a shard: its distinct vectors, the ids that have each, and the graph."""
    vectors, same = np.unique(matrix(table), axis=0, return_inverse=True)
    order = np.random.default_rng(0).permutation(len(vectors))
    vectors, node = vectors[order], np.argsort(order)[same.ravel()]
    ids = table["vec_id"].to_numpy()
    by_node = np.lexsort((ids, node))
    repeated = (np.diff(ids[by_node]) == 0) & (np.diff(node[by_node]) == 0)
    by_node = by_node[np.append(True, ~repeated)]
    lifted = _lifted(vectors)
    edges = build_graph(lifted)
    row = {"dims": vectors.shape[1], "shard": table["shard"][0].as_py(), "beam": _audited_beam(vectors, lifted, edges, count)}
    first = np.searchsorted(node[by_node], np.arange(len(vectors) + 1))
    arrays = {"ids": ids[by_node], "first": first, "vectors": vectors, "edges": edges.astype(np.int32)}
    row |= {name: array.tobytes() for name, array in arrays.items()}
    kinds = [(name, pa.int32()) for name in ("dims", "shard", "beam")] + [(name, pa.binary()) for name in arrays]
    return pa.Table.from_pylist([row], schema=pa.schema(kinds))


def _search(index: pa.Table, queries: pa.Table, count: int) -> pa.Table:
    """The `count` nearest vectors of one shard to each query of a block."""
    out = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    if not len(index) or not len(queries):
        return out.empty_table()
    stored = lambda name, kind: np.frombuffer(index[name][0].as_buffer(), dtype=kind)
    ids, first = stored("ids", np.int64), stored("first", np.int64)
    vectors = stored("vectors", np.float64).reshape(len(first) - 1, -1)
    edges = stored("edges", np.int32).reshape(len(vectors), -1)
    asked, wanted = queries["vec_id"].to_numpy(), matrix(queries)
    lifted, beam, parts = _lifted(vectors), index["beam"][0].as_py(), []
    for k in range(0, len(asked), ROWS):
        found = _walk(lifted, edges, wanted[k : k + ROWS], beam)[:, : 2 * count]
        query, slot = np.nonzero(found < len(vectors))
        node = found[query, slot]
        score = np.einsum("nd,nd->n", vectors[node], wanted[k + query])
        copies = first[node + 1] - first[node]  # every id of a found vector is a candidate
        place = np.arange(copies.sum()) + np.repeat(first[node] - (np.cumsum(copies) - copies), copies)
        query, score, vec_id = np.repeat(query, copies), np.repeat(score, copies), ids[place]
        other = vec_id != asked[k + query]
        query, score, vec_id = query[other], score[other], vec_id[other]
        order = np.lexsort((vec_id, -score, query))
        query, score, vec_id = query[order], score[order], vec_id[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < count
        parts.append(pa.table([asked[k + query[best]], vec_id[best], score[best]], schema=out))
    return pa.concat_tables(parts)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, run_dir: str, count: int = NEAREST) -> DataFrame:
    """The `count` vectors of the largest inner product with each query: query_id, rank, vec_id, score.

    Both tables: vec_id and embedding. A query's own vec_id is no candidate;
    ties go to the smaller vec_id. Repeated rows count once. Unusable vectors take no part, and vectors are
    compared with those of their own length only. A shard finds nearly all true
    neighbours, RECALL of those that are audited. Graphs are written under run_dir.
    """
    spark = vectors.sparkSession
    vectors, queries = usable_vectors(vectors, "vec_id"), usable_vectors(queries, "vec_id").distinct()
    shards, blocks = max(1, -(-vectors.count() // SHARD_VECTORS)), max(1, -(-queries.count() // QUERY_BLOCK))
    # of equal vectors, only the `count` smallest ids can be results, and one more where a query is among them
    copy = F.dense_rank().over(Window.partitionBy("dims", "vector").orderBy("vec_id"))
    candidates = vectors.withColumn("copy", copy).where(F.col("copy") <= count + 1).drop("copy")
    deal = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    packed = candidates.withColumn("shard", deal("vector", shards)).groupBy("dims", "shard").applyInArrow(lambda t: _index(t, count), SHARD)
    packed = spark.read.parquet(write_table(packed, f"{run_dir}/graphs"))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = packed.withColumn("block", numbers(blocks)).groupBy("dims", "shard", "block")
    right = queries.withColumn("block", deal("vec_id", blocks)).withColumn("shard", numbers(shards)).groupBy("dims", "shard", "block")
    found = left.cogroup(right).applyInArrow(lambda a, b: _search(a, b, count), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to each vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), new_run_dir(spark, "nearest"))
