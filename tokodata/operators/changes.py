"""Applying a change log to a table as if each change were committed alone.

The shop edits its tables one request at a time: every insert, patch or delete
is its own transaction and sees all earlier ones. Replaying that serially does
not scale, so the log is applied as set operations:

1. Each change is classified on its own: unreadable body, missing fields, no
   patchable field and (for sales) values that cannot take their column type
   are decided without looking at any other change.
2. Whether the key exists just before a change is the only state a status
   depends on. Only two kinds of change move it: an insert that gets past the
   per-change checks leaves the key existing (whether it was inserted or
   refused as a duplicate), and a delete leaves it absent (whether it deleted
   or found nothing). So "exists before" is the last such event earlier in the
   key's history, else membership in the stored table: a prefix scan.
3. The new table keeps stored rows whose key was never deleted, adds the last
   accepted insert of each key that exists at the end, and gives every column
   the value of the last accepted patch that sent it after that row's origin.

The prefix scan runs in two levels (within fixed seq ranges, then a carry
across ranges), so even a key that holds a third of the log is spread over
many tasks; final values use `max_by`, which combines map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokodata.operators.key_filter import split_by_keys
from tokodata.schema import ENTITY_TABLES, FACT_SALES, TableSpec

INSERTED, APPLIED, INVALID, NOT_FOUND, CONFLICT, REJECTED = 201, 200, 400, 404, 409, 500

OPS = ("insert", "update", "delete")

# Every field any writable table has, parsed from bodies as JSON text.
ALL_FIELDS: tuple[str, ...] = tuple(dict.fromkeys(c for s in ENTITY_TABLES.values() for c in s.column_names))

BODY_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in ALL_FIELDS])

# Numeric fields parsed a second time as exact decimals: JSON numbers keep every
# digit this way, whereas their JSON text passes through a double.
EXACT = T.DecimalType(38, 18)
NUMERIC_FIELDS: tuple[str, ...] = tuple(
    c
    for c in ALL_FIELDS
    if any(isinstance(s.type_of(c), (T.IntegerType, T.DecimalType)) for s in ENTITY_TABLES.values() if c in s.column_names)
)
NUMERIC_SCHEMA = T.StructType([T.StructField(c, EXACT, True) for c in NUMERIC_FIELDS])

SEQ_BUCKET = 1 << 16


def normalized_op(op: Column) -> Column:
    return F.lower(F.trim(op))


def _by_entity(per_spec, specs=None) -> Column:
    """CASE entity WHEN 'product' THEN per_spec(product spec) ... END, over the given table specs."""
    expr = None
    for spec in specs if specs is not None else ENTITY_TABLES.values():
        cond = F.col("entity") == F.lit(spec.entity)
        expr = F.when(cond, per_spec(spec)) if expr is None else expr.when(cond, per_spec(spec))
    return expr


# Braces around nothing or a first double-quoted key, with JSON's own white space outside.
OBJECT_SHAPE = r"(?s)^[ \t\r\n]*\{[ \t\r\n]*[\"}].*\}[ \t\r\n]*\z|^[ \t\r\n]*\{[ \t\r\n]*\}[ \t\r\n]*\z"
# Sign, digits, fraction, exponent: texts with group separators are no numbers.
PLAIN_NUMBER = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def parse_changes(change_log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per change with its op, key, body validity, the known fields sent and their values.

    Columns: seq, entity, op (trimmed, lower case), key (the body's key field
    for inserts, the key column otherwise), key_column (as stored), valid (body
    is a JSON object; null for a null body), present (the entity's fields sent,
    in column order, JSON null included), v (every field's JSON text), and the
    log's columns named in `keep`, which need names of their own.
    """
    body = F.col("body")
    keys = F.json_object_keys(body)
    # the key reader stops after the first value, so one value and the outer braces are checked as well
    single = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    is_object = F.coalesce(keys.isNotNull() & single & body.rlike(OBJECT_SHAPE), F.lit(False))
    valid = F.when(body.isNull(), F.lit(None).cast("boolean")).otherwise(is_object)
    sent = F.when(F.col("valid"), F.array_distinct(F.col("_keys"))).otherwise(F.array().cast("array<string>"))

    def present_for(spec: TableSpec) -> Column:
        return F.array_compact(F.array(*[F.when(F.array_contains(sent, c), F.lit(c)) for c in spec.column_names]))

    def body_key(spec: TableSpec) -> Column:
        return F.col(f"v.{spec.key}")

    op = normalized_op(F.col("op"))
    parsed = change_log.select(
        "seq",
        "entity",
        op.alias("op"),
        F.col("key").alias("key_column"),
        valid.alias("valid"),
        keys.alias("_keys"),
        F.from_json(body, BODY_SCHEMA).alias("v"),
        F.from_json(body, NUMERIC_SCHEMA).alias("n"),
        *keep,
    )
    insert_key = F.when(F.col("valid"), _by_entity(body_key))
    return parsed.select(
        "seq",
        "entity",
        "op",
        F.when(F.col("op") == "insert", insert_key).otherwise(F.col("key_column")).alias("key"),
        "key_column",
        "valid",
        F.coalesce(_by_entity(present_for), F.array().cast("array<string>")).alias("present"),
        "v",
        "n",
        *keep,
    )


# ---------------------------------------------------------------- typed values of sales fields


def _exact(text: Column, exact: Column | None) -> Column:
    """The field as an exact decimal: from the decimal parse, else from its text; null if the text is no plain number.

    The decimal parse alone would drop commas and read '251600,00' as 25160000.
    """
    from_text = text.try_cast(EXACT)
    return F.when(text.rlike(PLAIN_NUMBER), from_text if exact is None else F.coalesce(exact, from_text))


def _integral_int(number: Column) -> Column:
    fits = number.isNotNull() & (number == F.floor(number)) & (number >= F.lit(-(2**31))) & (number <= F.lit(2**31 - 1))
    return F.when(fits, number.cast("int"))


def _iso_date(text: Column) -> Column:
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def field_value(spec: TableSpec, column: str) -> Column:
    """A parsed change's field converted to its column type; null when it cannot be."""
    dtype = spec.type_of(column)
    text = F.col(f"v.{column}")
    exact = F.col(f"n.{column}") if column in NUMERIC_FIELDS else None
    if isinstance(dtype, T.IntegerType):
        return _integral_int(_exact(text, exact))
    if isinstance(dtype, T.DecimalType):
        return _exact(text, exact).try_cast(dtype)
    if isinstance(dtype, T.DateType):
        return _iso_date(text)
    return text


def _values_ok(spec: TableSpec, fields: Column) -> Column:
    """Every sent, non-null field of a typed column converts to its type."""
    ok = F.lit(True)
    for column, dtype in spec.columns:
        if isinstance(dtype, T.StringType):
            continue
        sent = F.array_contains(fields, column) & F.col(f"v.{column}").isNotNull()
        ok = ok & ~(sent & field_value(spec, column).isNull())
    return ok


# ---------------------------------------------------------------- prefix scan


def last_values_before(df: DataFrame, keys: list[str], order: str, columns: dict[str, str], bucket: int = SEQ_BUCKET) -> DataFrame:
    """For each column -> name, add `name`: the column's last non-null value strictly before each row in `order`, per `keys`.

    Level one scans within (keys, order range); level two carries the last
    values of earlier ranges forward over one summary row per (keys, range).
    """
    staged = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket)))
    within = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    staged = staged.select("*", *(F.last(F.col(c), ignorenulls=True).over(within).alias(f"_in_{c}") for c in columns))
    summary = staged.groupBy(*keys, "_bucket").agg(
        *(F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_last_{c}") for c in columns)
    )
    across = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys, "_bucket", *(F.last(f"_last_{c}", ignorenulls=True).over(across).alias(f"_carry_{c}") for c in columns)
    )
    joined = staged.join(carry, [*keys, "_bucket"], "left")
    return joined.select(*df.columns, *(F.coalesce(f"_in_{c}", f"_carry_{c}").alias(name) for c, name in columns.items()))


def last_event_before(df: DataFrame, keys: list[str], order: str, event: str, bucket: int = SEQ_BUCKET) -> DataFrame:
    """Add `prior`: the last non-null `event` strictly before each row in `order`, per `keys`."""
    return last_values_before(df, keys, order, {event: "prior"}, bucket)


# ---------------------------------------------------------------- classification and statuses


def classify_many(
    changes: DataFrame, tables: dict[str, DataFrame], specs: list[TableSpec], bucket: int = SEQ_BUCKET
) -> DataFrame:
    """Status of every change of the given entities, each applied in seq order to its table.

    One pass for all entities, keyed by (entity, key). `changes` holds
    parsed changes (any ops; an op other than insert, update or delete is
    invalid); changes of other entities are left out. Adds: fields (patchable
    fields sent), status, and the flags the new tables are built from.
    `bucket` is the width of the seq ranges in the first level of the prefix scan.
    """
    specs = list(specs)
    op, key = F.col("op"), F.col("key")
    changes = changes.where(F.col("entity").isin(*[s.entity for s in specs]))
    required_ok = _by_entity(
        lambda s: F.size(F.array_except(F.array(*[F.lit(c) for c in s.column_names]), F.col("present"))) == 0, specs
    )
    fields = _by_entity(lambda s: F.filter(F.col("present"), lambda c: c != F.lit(s.key)), specs)
    typed_ok = _by_entity(lambda s: _values_ok(s, F.col("present")) if s is FACT_SALES else F.lit(True), specs)
    valid = F.coalesce(F.col("valid"), F.lit(False))

    staged = changes.select(
        "*",
        fields.alias("fields"),
        F.when(op == "insert", F.when(~valid | ~required_ok, F.lit(INVALID)))
        .when(op == "update", F.when(~valid | (F.size(fields) == 0), F.lit(INVALID)))
        .when(~op.isin(*OPS), F.lit(INVALID))
        .alias("_fixed"),
        typed_ok.alias("_typed_ok"),
    )
    # Existence events: an insert past the per-change checks leaves the key existing,
    # a delete leaves it absent; both need a key.
    event = (
        F.when(F.col("_fixed").isNull() & key.isNotNull() & (op == "insert") & F.col("_typed_ok"), F.lit(True))
        .when(key.isNotNull() & (op == "delete"), F.lit(False))
    )
    staged = staged.withColumn("_event", event)

    touched = staged.where(key.isNotNull()).select("entity", "key").distinct()
    stored_keys = reduce(
        DataFrame.unionByName,
        [tables[s.name].select(F.lit(s.entity).alias("entity"), F.col(s.key).alias("key")) for s in specs],
    )
    stored = stored_keys.join(touched, ["entity", "key"], "left_semi").distinct().withColumn("_stored", F.lit(True))
    keyed = last_event_before(staged.where(key.isNotNull()), ["entity", "key"], "seq", "_event", bucket)
    keyed = keyed.join(stored, ["entity", "key"], "left").withColumn(
        "_exists", F.coalesce(F.col("prior"), F.col("_stored"), F.lit(False))
    )
    unkeyed = (
        staged.where(key.isNull())
        .withColumn("prior", F.lit(None).cast("boolean"))
        .withColumn("_stored", F.lit(None).cast("boolean"))
        .withColumn("_exists", F.lit(False))
    )
    both = keyed.unionByName(unkeyed)

    exists = F.col("_exists")
    status = F.coalesce(
        F.col("_fixed"),
        F.when(
            op == "insert",
            F.when(key.isNull() | exists, F.lit(CONFLICT))
            .when(~F.col("_typed_ok"), F.lit(REJECTED))
            .otherwise(F.lit(INSERTED)),
        )
        .when(
            op == "update",
            F.when(key.isNull() | ~exists, F.lit(NOT_FOUND))
            .when(~F.col("_typed_ok"), F.lit(REJECTED))
            .otherwise(F.lit(APPLIED)),
        )
        .when(op == "delete", F.when(key.isNotNull() & exists, F.lit(APPLIED)).otherwise(F.lit(NOT_FOUND))),
    )
    return both.withColumn("status", status.cast("int")).drop("_fixed", "_typed_ok", "prior", "_stored", "_exists")


def classify(changes: DataFrame, table: DataFrame, spec: TableSpec) -> DataFrame:
    """Status of every change of one entity, applied in seq order to `table`."""
    return classify_many(changes, {spec.name: table}, [spec])


def new_table(classified: DataFrame, table: DataFrame, spec: TableSpec) -> DataFrame:
    """The table after the accepted changes of `classified`, columns as in `spec`.

    One aggregation reduces the accepted changes to a summary row per key:
    whether it was deleted, its last accepted insert (the origin of a new row)
    and whether that insert still stands, and for each column the last patch
    that sent it. A patch applies when it comes after the row's origin; the
    last patch of a column overall is after the origin exactly when any is.
    Only stored rows whose key may have been changed meet the summary; the
    others are taken over without a shuffle.
    """
    op, status, seq = F.col("op"), F.col("status"), F.col("seq")
    accepted = classified.where(status.isin(INSERTED, APPLIED) & (F.col("entity") == F.lit(spec.entity)))
    values = [c for c in spec.column_names if c != spec.key]

    def sent(c: str) -> Column:
        return (op == "update") & F.array_contains(F.col("fields"), c)

    summary = accepted.groupBy(F.col("key").alias(spec.key)).agg(
        F.max(F.when(op == "delete", F.lit(True))).alias("_deleted"),
        F.max(F.when(op == "insert", seq)).alias("_origin_seq"),
        F.max_by(
            F.when(op == "insert", F.lit(True)).when(op == "delete", F.lit(False)),
            F.when(op.isin("insert", "delete"), seq),
        ).alias("_alive"),
        F.max_by(
            F.struct(*[field_value(spec, c).cast(t).alias(c) for c, t in spec.columns]),
            F.when(op == "insert", seq),
        ).alias("_origin"),
        *[F.max(F.when(sent(c), seq)).alias(f"_s_{c}") for c in values],
        *[
            F.max_by(F.struct(field_value(spec, c).cast(spec.type_of(c)).alias("value")), F.when(sent(c), seq)).alias(
                f"_p_{c}"
            )
            for c in values
        ],
    )
    patch_cols = ["_origin_seq", *[f"_s_{c}" for c in values], *[f"_p_{c}" for c in values]]
    inserted = summary.where(F.col("_alive") & F.col("_origin").isNotNull()).select(
        *[F.col(f"_origin.{c}").alias(c) for c in spec.column_names], *patch_cols
    )
    changed, unchanged = split_by_keys(table.select(*spec.column_names), spec.key, accepted.select(F.col("key").alias(spec.key)))
    stored = (
        changed
        .join(summary.select(spec.key, "_deleted", *patch_cols), spec.key, "left")
        .where(~F.coalesce(F.col("_deleted"), F.lit(False)))
        .drop("_deleted")
    )
    rows = stored.unionByName(inserted)

    def patched(c: str, t: T.DataType) -> Column:
        last_patch, origin = F.col(f"_s_{c}"), F.col("_origin_seq")
        applies = last_patch.isNotNull() & (origin.isNull() | (last_patch > origin))
        return F.when(applies, F.col(f"_p_{c}.value")).otherwise(F.col(c)).cast(t).alias(c)

    rows = rows.select(*[F.col(c) if c == spec.key else patched(c, t) for c, t in spec.columns])
    return rows.unionByName(unchanged.select(*[F.col(c) if c == spec.key else F.col(c).cast(t).alias(c) for c, t in spec.columns]))
