"""The trie of conversations' common beginnings, peeled from its deepest turns.

A node is a distinct sequence of first turns; the conversations that begin with
it are its members. Serving them in one batch, a model reads the node's last
turn once instead of once per member.

Peeling starts with the longest paths. In each step, nodes that end a path and
conversations that end at the same turn merge, and their totals are final. The
last turn is stripped and the remaining sequences are grouped again, together
with the conversations that end there. Turns after which nothing branches off or
ends have the same members, so they are stripped together: the number of steps
is that of the branchings on a path, not of its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokodata.sources.files import write_table

EMPTY_DIGEST = hashlib.sha256().hexdigest()
ROOT = b""
PATH = "array<struct<key: binary, top: int, chars: array<long>>>"
NODES = f"key binary, path {PATH}, conv_id long, n_convs long, n_children long, n_leaves long, saved long"


def _name_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation and turn: a key for all turns so far, and the turn's characters."""
    for batch in batches:
        rows = []
        for conv_id, turns in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            key = ROOT
            for depth, turn in enumerate(turns, 1):
                key = hashlib.md5(key + turn["digest"]).digest()
                rows.append((conv_id, depth, key, turn["chars"]))
        if rows:
            kinds = (pa.int64(), pa.int32(), pa.binary(), pa.int64())
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "depth", "key", "chars"])


def branchings(turns: list[dict], everyone: int) -> list[dict]:
    """The nodes of a path whose members differ from the next one's, each with the turns since the one before.

    turns: depth, key, chars and members (how many conversations begin so), in
    order. For each node: its key, the depth of the first of its turns, and for
    each of its turns the characters from there on.
    """
    turns = [{"key": ROOT, "chars": 0, "members": everyone}, *turns]
    path, chars, end = [], [], len(turns)
    for depth in range(len(turns) - 1, -1, -1):
        if depth == len(turns) - 1 or turns[depth]["members"] != turns[depth + 1]["members"]:
            if chars:
                path.append({"key": turns[end]["key"], "top": depth + 1, "chars": chars[::-1]})
            chars, end = [], depth
        chars.append((chars[-1] if chars else 0) + turns[depth]["chars"])
    return [*path, {"key": turns[end]["key"], "top": 0, "chars": chars[::-1]}][::-1]


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's conversation ids, which arrive in order; however many there are, only the hash is kept."""
    key, digest, done = None, None, []
    for batch in batches:
        keys, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        begin = 0
        while begin < len(keys):
            end = begin
            while end < len(keys) and keys[end] == keys[begin]:
                end += 1
            named = ",".join(map(str, ids[begin:end])).encode()
            if keys[begin] == key:
                digest.update(b"," + named)
            else:
                if digest:
                    done.append((key, digest.hexdigest()))
                key, digest = keys[begin], hashlib.sha256(named)
            begin = end
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["key", "ends_sha256"])
            done = []
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def conversation_trie(conversations: DataFrame, turns: DataFrame, run_dir: str) -> DataFrame:
    """One row per distinct sequence of first turns, from the root without turns.

    conversations: conv_id of every conversation, those without turns included;
    repeated ones count once, null ones not at all. turns: conv_id, turn, role
    and text; they are ordered by turn, null first, equal ones by their content,
    and every stored row is a turn. A null role or text counts as empty. Without
    conversations there is no node.

    Columns: conv_id (smallest member), depth, parent_conv_id (the parent's
    conv_id; null for the root), n_convs (members), n_children, n_leaves
    (childless nodes in the subtree), saved_tokens (characters that members
    needn't repeat, summed over the subtree) and ends_sha256 (hash of the ids of
    the members that end here, in order, joined by commas). Intermediate tables
    are written under run_dir.
    """
    spark = turns.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    turn = F.struct("turn", F.unhex(F.md5(content)).alias("digest"), F.length(text).cast("long").alias("chars"))
    sequences = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), turn.alias("turn"))
    sequences = sequences.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    prefixes = sequences.mapInArrow(_name_prefixes, "conv_id long, depth int, key binary, chars long")
    prefixes = spark.read.parquet(write_table(prefixes, f"{run_dir}/prefixes"))

    ids = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").union(prefixes.select("conv_id")).distinct()
    ids = spark.read.parquet(write_table(ids, f"{run_dir}/conversations"))
    everyone = ids.count()
    members = prefixes.groupBy("key").agg(F.count("*").alias("members"))
    steps = F.sort_array(F.collect_list(F.struct("depth", "key", "chars", "members")))
    paths = ids.join(prefixes.join(members, "key").groupBy("conv_id").agg(steps.alias("steps")), "conv_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("key", pa.binary()), ("top", pa.int32()), ("chars", pa.list_(pa.int64()))]))
        for batch in batches:
            found = [branchings(x or [], everyone) for x in batch.column(1).to_pylist()]
            columns = [batch.column(0), pa.array(found, kind), pa.array([len(x) for x in found], pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "path", "length"])

    schema = f"conv_id long, path {PATH}, length int"
    paths = paths.select("conv_id", "steps").mapInArrow(cut, schema)
    paths = spark.read.schema(schema).parquet(write_table(paths, f"{run_dir}/paths", partition_by=["length"]))
    longest = paths.agg(F.max("length")).first()[0] or 0

    last = F.element_at("path", -1)
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    stripped, written = None, []
    for length in range(longest, 0, -1):
        ended = paths.where(F.col("length") == length)
        ended = ended.select("path", "conv_id", one.alias("n_convs"), none.alias("n_children"), none.alias("n_leaves"), none.alias("saved"))
        merged = (ended.union(stripped) if stripped else ended).groupBy(last["key"].alias("key"))
        nodes = merged.agg(
            F.first("path").alias("path"),
            F.min("conv_id").alias("conv_id"),
            *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")),
        ).withColumn("n_leaves", F.greatest("n_leaves", one))
        written.append(write_table(nodes, f"{run_dir}/nodes-{length}"))
        saved = F.col("saved") + (F.col("n_convs") - 1) * last["chars"][0]
        rest = F.slice("path", 1, length - 1)
        nodes = spark.read.schema(NODES).parquet(written[-1])
        stripped = nodes.select(rest.alias("path"), "conv_id", "n_convs", one.alias("n_children"), "n_leaves", saved.alias("saved"))

    nodes = spark.read.schema(NODES).parquet(*written) if written else spark.createDataFrame([], NODES)
    ends = paths.select(last["key"].alias("key"), "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
    ends = ends.mapInArrow(_digest_ends, "key binary, ends_sha256 string")
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    above = F.when(F.size("path") > 1, F.element_at("path", F.size("path") - 1)["key"])
    whole = (
        nodes.withColumn("parent", above)
        .join(parents, "parent", "left")
        .join(ends, "key", "left")
        .select("*", last["top"].alias("top"), F.size(last["chars"]).alias("turns"), F.posexplode(last["chars"]).alias("place", "chars"))
    )
    final = F.col("place") == F.col("turns") - 1  # only this one of the turns branches or ends
    return whole.select(
        "conv_id",
        (F.col("top") + F.col("place")).cast("long").alias("depth"),
        F.when(F.col("place") == 0, F.col("parent_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs",
        F.when(final, F.col("n_children")).otherwise(one).alias("n_children"),
        "n_leaves",
        (F.col("saved") + (F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
        F.when(final, F.coalesce("ends_sha256", F.lit(EMPTY_DIGEST))).otherwise(F.lit(EMPTY_DIGEST)).alias("ends_sha256"),
    )
