"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokodata.sources.files import write_table


def connected_components(links: DataFrame, run_dir: str) -> DataFrame:
    """The smallest node that each node of `links` (columns a and b) can reach, as columns node and component.

    Large-star and small-star steps alternate until nothing changes: each node
    hands its neighbours to the smallest of them. A node's neighbours are never
    gathered; minima are aggregated before the shuffle and joined back. Each
    step's edges are written under run_dir. Nodes may be numbers or texts; those
    without a link to another one have no row.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    schema, before, step = edges.schema, None, 0
    while True:
        edges = spark.read.schema(schema).parquet(write_table(edges, f"{run_dir}/edges-{step}"))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        before, step = now, step + 1
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.union(least).distinct()
