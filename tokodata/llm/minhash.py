"""Near-duplicate documents by one-permutation minwise hashing.

A document is the set of its distinct runs of five words. One hash function
deals the set's members into bins; each bin keeps its least hash, and empty bins
borrow from full ones (optimal densification). Documents that agree on a band of
bins share a bucket; buckets with the same first document are merged, since
copies meet in many of them. Within a bucket, the documents' least hashes (all of them,
for most documents) tell which are alike, and a star or tree of edges ties those
together, never all pairs; only where a long document's least hashes leave a
doubt, its pairs are listed one by one. A bucket too large for one task is first
compared with its first document, the centre of a star; only those unlike it are
then compared with the others, block against block. Every edge is then
confirmed on the full sets, and links are joined into groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tokodata.llm.batches import append_columns, read_table
from tokodata.llm.text import LOWER, gram_hashes, mix, split_words, text_slices
from tokodata.operators.components import connected_components
from tokodata.sources.files import new_run_dir, write_table

SHINGLE = 5  # words
SIMILARITY = 85  # percent of the union that two linked documents share
BINS = 64
ROWS = 4  # bins in a band
LEAST_HASHES = 512
DOUBT = 0.06  # four standard errors of a similarity estimated from so many hashes
BUCKET = 2048  # most documents that one task compares with each other
SKETCHED = StructType(
    [
        StructField("n_shingles", LongType()),
        StructField("set_digest", BinaryType()),
        StructField("bands", ArrayType(LongType())),
        StructField("sketch", BinaryType()),
    ]
)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Each document's distinct shingles as sorted hashes. With fewer words than a shingle, all its words are one."""
    words = split_words(LOWER[data], offsets)
    grams = gram_hashes(words.hashes, SHINGLE)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= SHINGLE:
            out.append(np.unique(grams[a : b - SHINGLE + 1]))
        else:
            out.append(gram_hashes(words.hashes[a:b], b - a) if b > a else np.zeros(0, dtype=np.uint64))
    return out


def _donors(tries: int = 64) -> np.ndarray:
    """Row b: the bins that an empty bin b asks in turn, the same for every document."""
    return np.random.default_rng(7).integers(0, BINS, (BINS, tries))


DONORS = _donors()


def signature(shingles: np.ndarray) -> np.ndarray:
    """One-permutation sketch: the least hash in each bin; an empty bin takes that of the first full one it asks."""
    bins = (shingles >> np.uint64(58)).astype(np.int64)
    first = np.searchsorted(bins, np.arange(BINS))
    full = np.append(bins, -1)[first] == np.arange(BINS)
    out = np.append(shingles, np.uint64(0))[first]
    empty = np.flatnonzero(~full)
    if len(empty):
        asked = full[DONORS[empty]]
        donor = DONORS[empty, asked.argmax(axis=1)]
        donor = np.where(asked.any(axis=1), donor, np.flatnonzero(full)[0])
        out[empty] = out[donor]
    return out


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """A hash of each band of the sketch, different for equal bins in different bands."""
    grouped = sketch.reshape(-1, ROWS)
    keys = np.arange(1, len(grouped) + 1, dtype=np.uint64)
    for k in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + grouped[:, k])
    return keys


def least_hashes(shingles: np.ndarray) -> bytes:
    """The first 32 bits of the set's least hashes, at most LEAST_HASHES."""
    return (shingles[:LEAST_HASHES] >> np.uint64(32)).astype(np.uint32).tobytes()


def sketch_texts(texts: pa.Array) -> list[pa.Array]:
    rows: list[tuple] = []
    for _, _, data, offsets in text_slices(texts):
        for shingles in shingle_sets(data, offsets):
            if len(shingles):
                digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                rows.append((len(shingles), digest, band_keys(signature(shingles)).view(np.int64), least_hashes(shingles)))
            else:
                rows.append((0, None, None, None))
    kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary())
    return [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds, strict=True)]


def alike_for_sure(one: np.ndarray, other: np.ndarray, limit: float) -> bool:
    """Whether the least hashes of two documents leave no doubt that these are alike."""
    upto = min((x[-1] for x in (one, other) if len(x) == LEAST_HASHES), default=None)
    if upto is not None:
        one, other = (x[: np.searchsorted(x, upto, side="right")] for x in (one, other))
        limit += DOUBT
    both = len(np.intersect1d(one, other))
    return both >= limit * (len(one) + len(other) - both)


def likely_links(
    sketches: list[np.ndarray], limit: float, asked: int | None = None, joined: np.ndarray | None = None
) -> list[tuple[int, int]]:
    """Edges between the documents of one bucket that are enough to tell its groups.

    Documents that are alike for sure are joined by a tree. Pairs in doubt are
    all listed, unless a tree already joins them. With `asked`, only the first so
    many documents are compared with those after them. Documents marked in
    `joined` are tied together from the start.
    """
    sizes = np.array([len(x) for x in sketches])
    begin, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
    values = np.concatenate(sketches)
    names = np.unique(values, return_inverse=True)[1]
    # beyond its last hash, nothing is known of a longer set
    known = np.where(sizes < LEAST_HASHES, np.iinfo(np.uint32).max, values[begin + sizes - 1])
    root, mine = np.arange(len(sizes)), np.zeros(names.max() + 1, dtype=bool)
    if joined is not None and joined.any():
        root[joined] = joined.argmax()
    edges, doubtful = [], []
    for i, own in enumerate(sketches[:-1][:asked]):
        if (root[i + 1 :] == root[i]).all():
            continue
        at = begin[i + 1]
        mine[names[begin[i] : at]] = True
        upto = np.minimum(known[i], known[i + 1 :])
        seen = values[at:] <= upto[owner[at:] - i - 1]
        both = np.add.reduceat(mine[names[at:]] & seen, begin[i + 1 :] - at, dtype=np.int64)
        either = np.add.reduceat(seen, begin[i + 1 :] - at, dtype=np.int64) + np.searchsorted(own, upto, side="right") - both
        mine[names[begin[i] : at]] = False
        alike = both / np.maximum(either, 1)
        doubt = np.where(upto == np.iinfo(np.uint32).max, 0, DOUBT)
        for j in np.flatnonzero(alike >= limit - doubt) + i + 1:
            if root[j] != root[i]:
                if alike[j - i - 1] >= limit + doubt[j - i - 1]:
                    edges.append((i, int(j)))
                    root[root == root[j]] = root[i]
                else:
                    doubtful.append((i, int(j)))
    return edges + [(i, j) for i, j in doubtful if root[i] != root[j]]


def _sketches(table: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(x, dtype=np.uint32) for x in table["sketch"].to_pylist()]


def _as_edges(ids: np.ndarray, edges: list[tuple[int, int]]) -> pa.Table:
    a, b = ids[np.array(edges, dtype=np.int64).reshape(-1, 2)].T
    return pa.table({"a": a[a != b], "b": b[a != b]})


def _edges_of_buckets(members: DataFrame, limit: float) -> DataFrame:
    """members: key (the bucket's first doc_id), doc_id, sketch. Compares the documents of each key."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        return _as_edges(table["doc_id"].to_numpy(), likely_links(_sketches(table), limit))

    return members.groupBy("key").applyInArrow(run, "a long, b long")


def _edges_of_large_buckets(members: DataFrame, limit: float, run_dir: str, block: int) -> DataFrame:
    """As _edges_of_buckets, for keys of any number of documents; a task gets about twice `block` of them.

    A large group of copies becomes a star around the first document. What isn't
    alike to that one may still be alike to another, and is compared with all.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(*(_sketches(batch.select([k]).rename_columns(["sketch"])) for k in ("sketch", "centre_sketch")), strict=True)
            alike = pa.array([alike_for_sure(x, y, limit) for x, y in pairs], pa.bool_())
            yield batch.select(["key", "doc_id", "sketch"]).append_column("alike", alike)

    def search(asked: pa.Table, others: pa.Table) -> pa.Table:
        table = pa.concat_tables([asked.sort_by("doc_id"), others.sort_by("doc_id")])
        joined = table["alike"].to_numpy()
        return _as_edges(table["doc_id"].to_numpy(), likely_links(_sketches(table), limit, len(asked), joined))

    centres = members.where("doc_id = key").select("key", F.col("sketch").alias("centre_sketch"))
    compared = members.join(centres, "key").mapInArrow(compare, "key long, doc_id long, sketch binary, alike boolean")
    schema, written = compared.schema, write_table(compared, f"{run_dir}/large-buckets")
    read = lambda: members.sparkSession.read.schema(schema).parquet(written)  # anew for each side of a join
    compared = read()
    star = compared.where("alike and doc_id != key").select(F.col("key").alias("a"), F.col("doc_id").alias("b"))

    blocks = lambda rows: F.ceil(rows / block).cast("int")
    sizes = compared.groupBy("key").agg(blocks(F.count_if(~F.col("alike"))).alias("asked"), blocks(F.count("*")).alias("all"))
    dealt = lambda: read().join(sizes.where("asked > 0"), "key")
    own = lambda parts: F.pmod(F.xxhash64("doc_id"), F.col(parts)).cast("int")
    each = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    columns = ("key", "doc_id", "sketch", "alike")
    asked = dealt().where("not alike").select(*columns, own("asked").alias("one"), each("all").alias("other"))
    others = dealt().select(*columns, each("asked").alias("one"), own("all").alias("other"))
    keys = ("key", "one", "other")
    return star.union(asked.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInArrow(search, "a long, b long"))


def _confirm(edges: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Keep the edges whose documents share enough of their full sets."""

    def to_sets(texts: pa.Array) -> list[pa.Array]:
        sets = [x.tobytes() for _, _, data, offsets in text_slices(texts) for x in shingle_sets(data, offsets)]
        return [pa.array(sets, pa.binary())]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch["one"], batch["other"], strict=True):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (one, other))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    involved = edges.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # the ids grow with the documents, so that one plan, a merge join, serves every size
    texts = docs.join(involved.hint("merge"), "doc_id", "left_semi")
    sets = append_columns(texts, "text", StructType([StructField("members", BinaryType())]), to_sets, sliced=True)
    one = sets.select(F.col("doc_id").alias("a"), F.col("members").alias("one"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("members").alias("other"))
    return edges.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInArrow(compare, "a long, b long")


def group_near_duplicates(docs: DataFrame, run_dir: str, percent: int = SIMILARITY, bucket: int = BUCKET) -> DataFrame:
    """Each document's set size and group: doc_id, n_shingles, component_id (the group's smallest doc_id), kept.

    docs: doc_id (unique) and text. Letters A-Z count as a-z. Documents whose
    sets are equal are one document until the end. A null text or one without
    words has an empty set and is alone. Intermediate tables are written under
    run_dir, a folder that all executors share. Buckets of more than `bucket`
    documents are divided among tasks.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketched = append_columns(docs, "text", SKETCHED, sketch_texts).drop("text")
    sketched = spark.read.parquet(write_table(sketched, f"{run_dir}/sketches"))
    first = sketched.where("n_shingles > 0").groupBy("set_digest").agg(F.min("doc_id").alias("first_id"))
    first = spark.read.parquet(write_table(first, f"{run_dir}/distinct"))
    distinct = sketched.join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    banded = distinct.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("key"), F.count("*").alias("n")).where("n > 1").select("band", "key")
    placed = write_table(banded.join(shared, "band").select("key", "doc_id").distinct(), f"{run_dir}/buckets")
    placed = spark.read.schema("key long, doc_id long").parquet(placed)
    sizes = placed.groupBy("key").agg(F.count("*").alias("n"))
    # as in _confirm, one plan for every size; the sketches move once for buckets of all sizes
    members = placed.join(sizes, "key").hint("merge").join(distinct.select("doc_id", "sketch"), "doc_id")
    members = members.select("key", "doc_id", "sketch", "n")
    members = spark.read.schema(members.schema).parquet(write_table(members, f"{run_dir}/members"))
    limit = percent / 100 - 1e-9
    small = _edges_of_buckets(members.where(F.col("n") <= bucket), limit)
    large = _edges_of_large_buckets(members.where(F.col("n") > bucket), limit, run_dir, bucket)
    edges = spark.read.schema("a long, b long").parquet(write_table(small.union(large).distinct(), f"{run_dir}/edges"))
    groups = connected_components(_confirm(edges, docs, percent), run_dir + "/groups")
    named = first.join(groups, first["first_id"] == groups["node"], "left").select(
        "set_digest", F.coalesce("component", "first_id").alias("group_id")
    )
    component = F.coalesce("group_id", "doc_id")
    return (
        sketched.select("doc_id", "n_shingles", "set_digest")
        .join(named, "set_digest", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
    )


def run_group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates, those that share 85 percent of their five-word runs."""
    return group_near_duplicates(read_table(spark, folder, "documents"), new_run_dir(spark, "near-duplicates"))
