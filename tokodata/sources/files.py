"""Writing tables and exports.

Parquet files cannot be updated in place, so every changed table is written as
a new snapshot folder and the folder being read is never the one written.
Scratch and output folders live under the cluster's shared checkpoint folder
(`spark.checkpoint.dir`), never on a machine-local disk.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_DEFAULT_SUBDIR = "tokodata-checkpoints"


def is_one_machine(master: str) -> bool:
    return master == "local" or master.startswith("local[")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    When the session has none, the warehouse folder gets a checkpoint subfolder,
    which is then set for the session. On a cluster that folder must not be on
    the driver's own disk, where executors couldn't read it.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/" + _DEFAULT_SUBDIR
        if not is_one_machine(spark.sparkContext.master) and configured.startswith(("file:", "/")):
            raise ValueError(f"set spark.checkpoint.dir to shared storage: {configured} is a local folder")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's outputs; never reused, so never overwritten."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, target: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write df as a new snapshot at target and return target.

    Mode `errorifexists` guarantees that an existing snapshot (for instance the
    one df was read from) is never overwritten.
    """
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return target


def write_concurrently(writes: dict[str, tuple[DataFrame, str]], fmt: str = "parquet") -> dict[str, str]:
    """Write independent tables as concurrent Spark jobs; returns name -> location.

    Small jobs leave most executors idle while their last tasks finish; running
    independent writes side by side keeps the cluster busy.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(writes))) as pool:
        futures = {name: pool.submit(write_table, df, loc, fmt) for name, (df, loc) in writes.items()}
        return {name: f.result() for name, f in futures.items()}


def read_back(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at path, or no rows if there is none; any other failure to read it is an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def export_json(df: DataFrame, path: str) -> str:
    """Write one JSON object per row, keys in column order, nulls kept as JSON null."""
    (
        df.write.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .json(path)
    )
    return path

