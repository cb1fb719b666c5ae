"""Reading the warehouse tables into typed DataFrames.

`Warehouse` is an immutable bundle of the nine tables. Each table is read from
its own folder or file, checked against its spec and cast to the spec's types:
a missing table or column fails the load, and so does a stored value that
cannot take its type. Nothing is filtered, de-duplicated or trimmed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from tokodata.schema import CHANGE_LOG, SALES_FEED, WAREHOUSE_TABLES, TableSpec


class MissingTableError(FileNotFoundError):
    pass


class MissingColumnError(ValueError):
    pass


def _typed(column: str, stored: T.DataType, wanted: T.DataType, table: str) -> Column:
    """Cast a stored column to its spec type, failing on values that do not fit.

    A timestamp stored where a date is wanted keeps its calendar date.
    """
    c = F.col(column)
    if stored == wanted:
        return c
    if isinstance(wanted, T.DateType) and isinstance(stored, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(c).alias(column)
    converted = c.try_cast(wanted)
    message = F.concat(
        F.lit(f"{table}.{column}: value cannot take type {wanted.simpleString()}: "),
        c.cast("string"),
    )
    return F.when(c.isNotNull() & converted.isNull(), F.raise_error(message)).otherwise(converted).alias(column)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rename legacy column names, check every spec column exists, cast to the spec types."""
    renames = {old: new for old, new in spec.legacy_columns.items() if old in df.columns and new not in df.columns}
    if renames:
        df = df.withColumnsRenamed(renames)
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in spec.column_names if c not in stored]
    if missing:
        raise MissingColumnError(f"{spec.name} lacks column(s) {missing}")
    return df.select(*[_typed(c, stored[c], t, spec.name) for c, t in spec.columns])


def table_locations(root: str, spec: TableSpec, fmt: str = "parquet") -> list[str]:
    """Where a table may be stored under root: a file or folder under its name or its legacy name."""
    base = root.rstrip("/")
    names = [spec.name] + ([spec.legacy_name] if spec.legacy_name else [])
    return [loc for n in names for loc in (f"{base}/{n}.{fmt}", f"{base}/{n}")]


def locate_table(
    spark: SparkSession, root: str, spec: TableSpec, fmt: str = "parquet", options: dict | None = None
) -> tuple[str, DataFrame]:
    """The first existing location of a table and its DataFrame with stored types.

    Works on any file system Spark reads: existence is checked by Spark's own
    file listing, which fails fast on a missing path.
    """
    for loc in table_locations(root, spec, fmt):
        try:
            return loc, spark.read.format(fmt).options(**(options or {})).load(loc)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
    raise MissingTableError(f"no table {spec.name} under {root}")


def read_raw(
    spark: SparkSession, root: str, spec: TableSpec, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """The table under root by its name (or its legacy name), with its stored types."""
    return locate_table(spark, root, spec, fmt, options)[1]


def read_table(
    spark: SparkSession, root: str, spec: TableSpec, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Read one table under root and conform it to its spec (reader `options`, e.g. a CSV header)."""
    return conform(read_raw(spark, root, spec, fmt, options), spec)


def read_change_log(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, root, CHANGE_LOG, fmt)


def read_sales_feed(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, root, SALES_FEED, fmt)


def _read_jdbc(spark: SparkSession, url: str, dbtable: str, part: dict, properties: dict, spec: TableSpec) -> DataFrame:
    """One table over JDBC, split into parallel reads by a column range or a list of predicates."""
    if "predicates" in part:
        df = spark.read.jdbc(url, dbtable, predicates=part["predicates"], properties=properties)
    elif "column" in part:
        df = spark.read.jdbc(
            url,
            dbtable,
            column=part["column"],
            lowerBound=part["lowerBound"],
            upperBound=part["upperBound"],
            numPartitions=part["numPartitions"],
            properties=properties,
        )
    else:
        df = spark.read.jdbc(url, dbtable, properties=properties)
    return conform(df, spec)


class Warehouse:
    """The nine warehouse tables as lazily evaluated DataFrames.

    A table is read (its schema checked and conformed) the first time a job
    uses it, so a report touching two tables never lists or opens the others.
    Attribute access by table name returns the table: `wh.fact_sales`.
    """

    TABLES = tuple(spec.name for spec in WAREHOUSE_TABLES)

    def __init__(self, loaders: dict[str, Callable[[], DataFrame]]):
        missing = [t for t in self.TABLES if t not in loaders]
        if missing:
            raise MissingTableError(f"no loader for {missing}")
        self._loaders = dict(loaders)
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._loaders[name]()
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in Warehouse.TABLES:
            return self.table(name)
        raise AttributeError(name)

    @classmethod
    def load(cls, spark: SparkSession, root: str, fmt: str = "parquet", options: dict | None = None) -> Warehouse:
        return cls({spec.name: partial(read_table, spark, root, spec, fmt, options) for spec in WAREHOUSE_TABLES})

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> Warehouse:
        return cls({spec.name: partial(conform, frames[spec.name], spec) for spec in WAREHOUSE_TABLES})

    @classmethod
    def from_jdbc(
        cls,
        spark: SparkSession,
        url: str,
        properties: dict[str, str],
        partitioning: dict[str, dict] | None = None,
        table_names: dict[str, str] | None = None,
    ) -> Warehouse:
        """Read the nine tables from a SQL database.

        `properties` carries the login (`user`/`password`, or the JDBC driver's
        integrated-login option) and the JDBC `driver` class. `partitioning`
        maps a table to either `{"column", "lowerBound", "upperBound",
        "numPartitions"}` for a numeric or date column, or `{"predicates":
        [...]}` with one WHERE clause per partition, so large facts are read
        by many tasks in parallel. `table_names` maps our names to the
        database's; columns may use either our names or the legacy ones.
        """
        partitioning = partitioning or {}
        table_names = table_names or {}
        return cls(
            {
                spec.name: partial(
                    _read_jdbc,
                    spark,
                    url,
                    table_names.get(spec.name, spec.name),
                    partitioning.get(spec.name, {}),
                    properties,
                    spec,
                )
                for spec in WAREHOUSE_TABLES
            }
        )

    def replace(self, **tables: DataFrame) -> Warehouse:
        loaders = dict(self._loaders)
        for name, df in tables.items():
            loaders[name] = partial(lambda d: d, df)
        return Warehouse(loaders)

    def items(self):
        return [(name, self.table(name)) for name in self.TABLES]

