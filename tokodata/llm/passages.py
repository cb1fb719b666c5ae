"""Removing passages that occur more than once anywhere in a collection of texts.

A window is 35 consecutive words. Each window belongs to the five-word run with
the least hash inside it, its anchor, so equal windows have equal anchors
wherever they stand. Neighbouring windows with one anchor form a fragment.
Fragments are counted by content before any words move; those whose anchor
occurs only once can't be repeated. One copy of each other fragment goes to the shard
of its anchor, where an FM-index over the shard's fragments is searched
backwards from the ends of their windows: the matching statistics tell which
windows occur again. The findings return to every document that holds the
fragment.

A short passage in very many texts gives its anchor to one fragment of each
text. The windows of such an anchor are dealt to shards by a second key, taken
from each window's outermost marked runs, of which at least one mostly lies
outside the passage. Equal windows still meet, and equal pieces are counted
before they do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tokodata.llm.batches import read_table
from tokodata.llm.fm_index import FmIndex
from tokodata.llm.text import RangeHashes, gram_hashes, split_words, text_slices
from tokodata.sources.files import new_run_dir, write_table

WINDOW = 35  # words
ANCHOR = 5  # words
MOST_WINDOWS = 63  # in a fragment; their findings are the bits of one number
SHARD_FRAGMENTS = 40_000
HOT_ANCHOR = 1_000  # fragments; the windows of an anchor with more are dealt by a second key
WORD = re.compile(rb"[^\x20\t-\r]+")
FRAGMENTS = "doc_id long, anchor long, content long, start int, windows int, loops boolean"


def cut_fragments(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group the windows of documents by anchor.

    For each fragment: its first word, number of windows, anchor, content hash,
    and whether the anchor occurs in it twice, so that it may repeat itself.
    """
    nothing = (np.zeros(0, dtype=np.int64),) * 4 + (np.zeros(0, dtype=bool),)
    if len(hashes) < WINDOW:
        return nothing
    grams, width = gram_hashes(hashes, ANCHOR), WINDOW - ANCHOR + 1
    least, span = grams, 1
    while span * 2 <= width:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    if width > span:
        least = np.minimum(least[: span - width], least[width - span :])
    room = np.maximum(np.diff(first) - WINDOW + 1, 0)  # windows of each document
    valid = np.zeros(len(hashes) + 1, dtype=np.int8)
    np.add.at(valid, first[:-1][room > 0], 1)
    np.add.at(valid, (first[:-1] + room)[room > 0], -1)
    windows = np.flatnonzero(np.cumsum(valid[:-1]))
    if not len(windows):
        return nothing
    anchor = least[windows]
    new = np.ones(len(windows), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (np.diff(windows) != 1)
    at = np.arange(len(windows))
    new |= (at - np.maximum.accumulate(np.where(new, at, 0))) % MOST_WINDOWS == 0
    begin = np.flatnonzero(new)
    count = np.diff(begin, append=len(windows))
    start = windows[begin]
    end = start + count + WINDOW - 1
    content = RangeHashes(hashes).between(start, end)
    anchor, covered = anchor[begin], count + width - 1
    offset = np.cumsum(covered) - covered
    place = np.arange(int(covered.sum())) + np.repeat(start - offset, covered)
    loops = np.add.reduceat(grams[place] == np.repeat(anchor, covered), offset, dtype=np.int64) > 1
    return start, count, anchor.view(np.int64), content.view(np.int64), loops


def _fragments_of(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for row, end, data, offsets in text_slices(batch.column(1)):
                words = split_words(data, offsets)
                start, count, anchor, content, loops = cut_fragments(words.hashes, words.first)
                doc = np.searchsorted(words.first, start, side="right") - 1
                columns = [
                    ids.slice(row, end - row).take(pa.array(doc)),
                    pa.array(anchor),
                    pa.array(content),
                    pa.array((start - words.first[doc]).astype(np.int32)),
                    pa.array(count.astype(np.int32)),
                    pa.array(loops),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "anchor", "content", "start", "windows", "loops"])

    return docs.select("doc_id", "text").mapInArrow(run, FRAGMENTS)


def split_fragment(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Cut a fragment's windows into runs with one second key: first window, number of windows, and the key.

    The key joins the first and the last five-word run of a window among those
    that one hash in four marks, so equal windows have equal keys.
    """
    grams, windows = gram_hashes(words, ANCHOR), len(words) - WINDOW + 1
    place, marked = np.arange(len(grams)), grams >> np.uint64(20) & np.uint64(3) == 0
    after = np.minimum.accumulate(np.where(marked, place, len(grams))[::-1])[::-1][:windows]
    before = np.maximum.accumulate(np.where(marked, place, -1))[WINDOW - ANCHOR :]
    some = after <= before
    key = np.zeros(windows, dtype=np.uint64)
    key[some] = grams[after[some]] * np.uint64(3) + grams[before[some]]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    return list(zip(first.tolist(), np.diff(first, append=windows).tolist(), key[first].view(np.int64).tolist(), strict=True))


def _with_words(samples: DataFrame, docs: DataFrame) -> DataFrame:
    """Fetch the words (as hashes) of the sampled fragments from their documents, in pieces where the anchor is hot.

    A piece has its shard's key, its own content hash, and its first window in the fragment.
    """

    def pieces(asked: dict, words: np.ndarray) -> Iterator[tuple]:
        whole = (asked["anchor"], asked["content"], asked["copies"], asked["hot"])
        if not asked["hot"]:
            yield *whole, asked["anchor"], asked["content"], 0, words.tobytes()
            return
        hashes = RangeHashes(words)
        for first, count, key in split_fragment(words):
            end = first + count + WINDOW - 1
            content = hashes.between(np.array([first]), np.array([end])).view(np.int64)[0]
            yield *whole, key, int(content), first, words[first:end].tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = batch.column(1).to_pylist()
            for row, _, data, offsets in text_slices(batch.column(0)):
                words = split_words(data, offsets)
                rows = [
                    piece
                    for k, first in enumerate(words.first[:-1].tolist())
                    for x in asked[row + k]
                    for piece in pieces(x, words.hashes[first + x["start"] : first + x["start"] + x["windows"] + WINDOW - 1])
                ]
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "content", "copies", "hot", "key", "piece", "first", "words"])

    wanted = F.struct("anchor", "content", "copies", "hot", "start", "windows")
    asked = samples.groupBy("doc_id").agg(F.collect_list(wanted).alias("asked"))
    schema = "anchor long, content long, copies long, hot boolean, key long, piece long, first int, words binary"
    return docs.join(asked, "doc_id").select("text", "asked").mapInArrow(run, schema)


def repeated_windows(fragments: list[np.ndarray], copies: np.ndarray) -> np.ndarray:
    """For each fragment (its words), the windows that occur more than once in all, as bits."""
    lengths = np.array([len(x) for x in fragments])
    begin = np.concatenate([[0], np.cumsum(lengths + 1)])[:-1]
    text = np.zeros(int(lengths.sum()) + len(fragments), dtype=np.int64)
    filled = np.ones(len(text), dtype=bool)
    filled[begin + lengths] = False
    text[filled] = np.unique(np.concatenate(fragments), return_inverse=True)[1] + 1
    index = FmIndex(text, np.repeat(copies, lengths + 1), WINDOW + MOST_WINDOWS)
    found = np.zeros(len(fragments), dtype=np.int64)
    # ranges of windows still open: fragment, first, last
    owner, low, high = np.arange(len(fragments)), np.zeros(len(fragments), dtype=np.int64), lengths - WINDOW
    turn = 0
    while len(owner):
        # a search from the last window settles a repeated range at once, one from the first a unique range
        probe = high if turn == 0 else low if turn == 1 else (low + high) // 2
        base = begin[owner]
        reached = index.longest_repeats(text, base + probe + WINDOW - 1, base + low, 2) - base
        repeated = reached <= probe
        upto = np.where(repeated, probe - reached + 1, 0)
        np.bitwise_or.at(found, owner, ((1 << upto) - 1) << np.where(repeated, reached, 0))
        # left of a repeated stretch and right of the probe; or left of the probe and right of what a unique stretch rules out
        left = np.where(repeated, reached, probe) - 1
        right = np.where(repeated, probe + 1, reached)
        owner, low, high = (
            np.concatenate([owner, owner]),
            np.concatenate([low, right]),
            np.concatenate([left, high]),
        )
        some = low <= high
        owner, low, high, turn = owner[some], low[some], high[some], turn + 1
    return found


def _search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index the fragments of one shard and search it for all their windows."""
    table = [b for b in batches if b.num_rows]
    if table:
        rows = pa.Table.from_batches(table)
        words = [np.frombuffer(x, dtype=np.uint64) for x in rows["words"].to_pylist()]
        found = repeated_windows(words, rows["copies"].to_numpy())
        yield from rows.select(["key", "piece"]).append_column("found", pa.array(found)).to_batches()


def _cut_words(text: bytes, gone: np.ndarray) -> bytes:
    """Take each stretch from a first to a last word that is gone out of the text; all else stays as it is."""
    words = [m.span() for m in WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
    parts, done = [], 0
    for first, end in zip(edges[::2], edges[1::2], strict=True):
        parts.append(text[done : words[first][0]])
        done = words[end - 1][1]
    return b"".join([*parts, text[done:]])


def _remove_marked(docs: DataFrame) -> DataFrame:
    """Drop the marked words; docs has a column `marks` of fragments' starts and findings."""
    others = [f for f in docs.schema if f.name not in ("text", "marks")]
    new = [StructField("text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin, end in [x[:2] for x in text_slices(whole["text"])]:
                batch = whole.slice(begin, end - begin)
                rows = []
                for text, marks in zip(batch["text"].cast(pa.large_binary()).to_pylist(), batch["marks"].to_pylist(), strict=True):
                    text = text or b""
                    n, n_gone = len(text.split()), 0
                    if marks:
                        change = np.zeros(n + 1, dtype=np.int64)
                        for mark in marks:
                            windows = mark["start"] + np.flatnonzero(mark["found"] >> np.arange(MOST_WINDOWS) & 1)
                            change[windows] += 1
                            np.add.at(change, windows + WINDOW, -1)
                        gone = np.cumsum(change[:-1]) > 0
                        text, n_gone = _cut_words(text, gone), int(gone.sum())
                    rows.append((text, n, n_gone))
                text, n_words, n_removed = zip(*rows)
                columns = [*(batch[f.name] for f in others), pa.array(text, pa.binary()).cast(pa.string()), pa.array(n_words), pa.array(n_removed)]
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in (*others, *new)])

    return docs.select(*(f"`{f.name}`" for f in others), "text", "marks").mapInArrow(run, StructType([*others, *new]))


def remove_repeated_passages(docs: DataFrame, run_dir: str, hot_anchor: int = HOT_ANCHOR) -> DataFrame:
    """Take out every word covered by a window whose words also start elsewhere in any text, and add n_words and n_removed.

    docs: doc_id, text and any other columns, which stay. What is left of a text
    keeps its white space, line breaks included. All copies of a passage go;
    windows are judged on the texts as given. A null text gives an empty one.
    Intermediate tables are written under run_dir, a folder that all executors
    share. Anchors with more than hot_anchor fragments are spread over shards.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    # plain names, which none of the job's own has, until the end
    plain = ["text" if c.lower() == "text" else f"c{k}" for k, c in enumerate(columns)]
    docs = docs.select(*(F.col(f"`{c}`").alias(name) for c, name in zip(columns, plain)))
    doc_id = next(name for c, name in zip(columns, plain) if c.lower() == "doc_id")
    docs = docs.withColumn("row", F.xxhash64(doc_id, "text"))  # tells rows apart even where ids repeat
    texts = docs.select(F.col("row").alias("doc_id"), "text")
    fragments = spark.read.parquet(write_table(_fragments_of(texts), f"{run_dir}/fragments"))
    place = F.struct("doc_id", "start", "windows")
    distinct = fragments.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(place).alias("place"))
    shared = fragments.groupBy("anchor").agg(F.count("*").alias("n"), F.max("loops").alias("loops")).where("n > 1 or loops")
    samples = distinct.join(shared.select("anchor", (F.col("n") > hot_anchor).alias("hot")), "anchor")
    pieces = _with_words(samples.select("anchor", "content", "copies", "hot", "place.*"), texts)
    pieces = spark.read.parquet(write_table(pieces, f"{run_dir}/pieces"))
    shards = max(1, -(-pieces.count() // SHARD_FRAGMENTS))
    dealt = pieces.where("hot").groupBy("key", "piece").agg(F.sum("copies").alias("copies"), F.first("words").alias("words"))
    dealt = pieces.where("not hot").select("key", "piece", "copies", "words").unionByName(dealt)
    found = dealt.repartition(shards, "key").mapInArrow(_search_shard, "key long, piece long, found long")
    found = spark.read.parquet(write_table(found.where("found != 0"), f"{run_dir}/found"))
    places = pieces.select("anchor", "content", "key", "piece", "first")
    found = places.join(found, ["key", "piece"]).groupBy("anchor", "content").agg(F.bit_or(F.expr("shiftleft(found, first)")).alias("found"))
    marks = fragments.join(found, ["anchor", "content"]).groupBy("doc_id").agg(F.collect_list(F.struct("start", "found")).alias("marks"))
    marked = docs.join(marks.withColumnRenamed("doc_id", "row"), "row", "left").drop("row")
    return _remove_marked(marked).select(*plain, "n_words", "n_removed").toDF(*columns, "n_words", "n_removed")


def run_remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, how many of them lie in repeated passages, and a digest of the rest, joined by single spaces."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    clean = remove_repeated_passages(docs, new_run_dir(spark, "passages"))
    words = F.trim(F.regexp_replace("text", r"[\x20\t-\r]+", " "))
    return clean.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
