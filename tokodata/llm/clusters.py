"""Clustering vectors around centroids, in whole numbers and inside the JVM.

Components are scaled to integers, so distances, sums and means are exact and a
run gives the same clusters on any number of machines. Centroids travel as
literal arrays of the query: higher-order functions work out each vector's
distances, the least of (distance, number) picks the cluster, and one column sum
per component moves the centroids. Only the centroids reach the driver.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokodata.llm.batches import read_table
from tokodata.sources.files import new_run_dir, write_table

COMPONENTS = 64
SCALE = 1024
CENTROIDS = 8
ROUNDS = 10
SEED = 3
LARGEST = 1 << 27  # of a scaled component; squared distances then fit 64 bits


def whole_vectors(df: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """vec_id and `parts`, the floors of the scaled components, of vectors of that many components, all finite.

    A component beyond LARGEST / scale in either direction counts as that limit.
    """
    vector = F.col("embedding").cast("array<double>")
    # in SQL, NaN equals NaN and is larger than any number
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    bound = lambda x: F.greatest(F.least(x, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))
    parts = F.transform(vector, lambda x: F.floor(bound(x * scale)).cast("long"))
    return df.where((F.size("embedding") == components) & finite).select(F.col("vec_id").cast("long"), parts.alias("parts"))


def first_centroids(vectors: DataFrame, count: int, seed: int) -> list[list[int]]:
    """The vectors whose ids, salted with the seed, have the least hashes."""
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [list(row.parts) for row in vectors.orderBy(name.asc_nulls_last(), "parts").select("parts").limit(count).collect()]


def nearest(centroids: list[list[int]]) -> Column:
    """The least (distance, cluster) of `parts`; ties go to the smaller number."""

    def away(number: int, centroid: list[int]) -> Column:
        literal = F.expr(f"array({', '.join(f'{x}L' for x in centroid)})")
        squares = F.zip_with("parts", literal, lambda a, b: (a - b) * (a - b))
        total = F.aggregate(squares, F.lit(0).cast("long"), lambda a, b: a + b)
        return F.struct(total.alias("distance"), F.lit(number).alias("cluster"))

    return F.array_min(F.array(*(away(*c) for c in enumerate(centroids))))


def cluster_vectors(
    df: DataFrame, run_dir: str, centroids: int = CENTROIDS, rounds: int = ROUNDS, seed: int = SEED, components: int = COMPONENTS
) -> DataFrame:
    """Assign each usable vector to one of `centroids` clusters: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    df: vec_id and embedding; other columns play no part. Vectors that are null,
    of another length or hold null or non-finite components have no row. Each
    round assigns every vector to its nearest centroid and moves each centroid
    that has vectors to the floor of their mean. With fewer vectors than
    centroids, there are as many centroids as vectors; equal first centroids
    leave all but one of them empty. Repeated rows count each time. An inertia
    beyond 64 bits is null. The scaled vectors are written under run_dir.
    """
    spark = df.sparkSession
    vectors = spark.read.parquet(write_table(whole_vectors(df, components), f"{run_dir}/vectors"))
    places = first_centroids(vectors, centroids, seed)
    if not places:
        return spark.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        )
    for _ in range(rounds):
        assigned = vectors.select("parts", nearest(places)["cluster"].alias("cluster"))
        sums = [F.sum(F.col("parts")[k]) for k in range(components)]
        moved = {row[0]: [total // row[1] for total in row[2:]] for row in assigned.groupBy("cluster").agg(F.count("*"), *sums).collect()}
        before, places = places, [moved.get(k, place) for k, place in enumerate(places)]
        if places == before:  # further rounds would change nothing
            break
    assigned = vectors.select("vec_id", nearest(places).alias("nearest")).select("vec_id", "nearest.cluster", "nearest.distance")
    assigned = spark.read.parquet(write_table(assigned, f"{run_dir}/assigned"))
    inertia = {k: int(total) for k, total in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    fitting = lambda total: total if total < 2**63 else None
    rows = [
        (k, fitting(total), fitting(sum(inertia.values())), hashlib.sha256(",".join(map(str, places[k])).encode()).hexdigest())
        for k, total in inertia.items()
    ]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", *clusters.columns[1:])  # a row per centroid


def run_cluster_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster among eight, its distance to the centroid, and the clusters' inertia."""
    return cluster_vectors(read_table(spark, folder, "embeddings"), new_run_dir(spark, "clusters"))
