"""Session settings suited to the warehouse jobs.

Adaptive execution re-plans joins from runtime sizes (a side that turns out
small is broadcast, a skewed partition is split) and coalesces small shuffle
partitions. The session time zone is pinned so dates never shift.

`CLUSTER` adds the settings meant for a large cluster reading tens of
terabytes: many initial shuffle partitions that adaptive execution coalesces to
about 256 MB each, larger scan splits, a broadcast threshold that still keeps
every broadcast side small, runtime bloom filters that shrink the fact side of
a join to a filtered dimension before its shuffle, and the RocksDB state store
so streaming state (for instance one entry per order) lives off the JVM heap.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

CLUSTER = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "tokodata", extra=None
):
    """A session with the recommended settings.

    Under spark-submit, the master and the number of shuffle partitions are the
    submit options' unless they are given here; else they default to this
    machine's cores and 8.
    """
    if "PYSPARK_GATEWAY_PORT" not in os.environ:  # set by spark-submit
        master, shuffle_partitions = master or "local[*]", shuffle_partitions or 8
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    given = {"spark.sql.shuffle.partitions": str(shuffle_partitions)} if shuffle_partitions else {}
    for k, v in {**RECOMMENDED, **given, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
