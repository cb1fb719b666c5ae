"""Packing tokenised documents into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut; all pieces are dealt out evenly over
partitions, and each partition packs its own by best-fit decreasing: longest
first, each into the fullest sequence that still has room. A lower bound from
dual-feasible functions tells how few sequences any packing of the partition
needs. Where the packing has more, the emptiest eighth of its sequences is
opened again, else only the emptiest one. The opened pieces are exchanged: they
are dealt out anew over an eighth as many partitions and packed again, until a
single partition is left. A partition's size thus stays the same at any scale.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokodata.llm.batches import read_table
from tokodata.llm.bpe import byte_letters, read_vocabulary
from tokodata.sources.files import new_run_dir, write_table

VOCABULARY = "byte_bpe_50k.json"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEQUENCE = 1024  # tokens
SEPARATOR = 2  # the token after each document
PER_PARTITION = 50_000  # pieces that one task packs
EXCHANGE = 8
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def byte_encoder(spec: str) -> tiktoken.Encoding:
    """An encoder for a byte-level vocabulary file, whose ids follow the order of its merges."""
    parts = json.loads(spec)
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    byte_of = {letter: byte for byte, letter in byte_letters().items()}
    ranks = {bytes(byte_of[c] for c in token): k for token, k in parts["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def cut_documents(df: DataFrame, spec: str, size: int = SEQUENCE, separator: int = SEPARATOR) -> DataFrame:
    """Tokenise each document, end it with the separator, and cut it into pieces of at most `size` tokens.

    Of a longer document, all pieces but the first are full. A null text counts
    as empty: its one piece is the separator. `start` counts the document's
    tokens before the piece; `ids_crc32` is the checksum of the piece's ids as
    unsigned little-endian 32-bit numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = byte_encoder(spec), np.array([separator], dtype="<u4")
        for batch in batches:
            rows: list[tuple[int | None, int, int, int, int]] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode_to_numpy(text.as_py() or "", allowed_special="all", disallowed_special=())
                ids = np.concatenate([ids.astype("<u4", copy=False), end])
                first = (len(ids) - 1) % size + 1
                cuts = [0, *range(first, len(ids) + 1, size)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return df.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def fewest_sequences(lengths: np.ndarray, size: int) -> int:
    """A lower bound on the sequences needed, the best of a family of dual-feasible functions.

    For each t up to half a sequence: lengths over size - t count as a full
    sequence, since nothing of t or more fits beside them; those below t as
    nothing; others as they are.
    """
    count = np.bincount(lengths, minlength=size + 1)
    number = np.cumsum(count[::-1])[::-1]  # pieces of at least each length
    total = np.append(np.cumsum((count * np.arange(size + 1))[::-1])[::-1], 0)
    number = np.append(number, 0)
    t = np.arange(size // 2 + 1)
    filled = number[size - t + 1] * size + total[t] - total[size - t + 1]
    return int(-(-filled.max() // size))


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack lengths, given in falling order: each one's sequence and offset, and each sequence's free room."""
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    some, free = 0, []  # bits: the amounts of room that some sequence has
    places = np.empty((2, len(lengths)), dtype=np.int64)
    for k, length in enumerate(lengths.tolist()):
        if fits := some >> length:
            room = length + (fits & -fits).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                some ^= 1 << room
        else:
            room, chosen = size, len(free)
            free.append(size)
        places[:, k] = chosen, size - room
        free[chosen] = room = room - length
        by_room[room].append(chosen)
        some |= 1 << room
    return places[0], places[1], np.array(free, dtype=np.int64)


def _pack_round(pieces: DataFrame, parts: int, size: int, number: int) -> DataFrame:
    """Pack each of `parts` partitions; `opened` marks the pieces to exchange."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
        if table is None:
            return
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        lengths = table["length"].to_numpy()
        sequence, offset, free = best_fit(lengths, size)
        certified = len(free) == fewest_sequences(lengths, size)
        emptiest = np.argsort(-free, kind="stable")[: 1 if certified else -(-len(free) // EXCHANGE)]
        opened = np.zeros(len(free), dtype=bool)
        opened[emptiest] = free[emptiest] > 0
        name = (number << 56) + (TaskContext.get().partitionId() << 32) + sequence
        for key, values in (("sequence_id", name), ("offset", offset), ("opened", opened[sequence])):
            table = table.append_column(key, pa.array(values))
        yield from table.to_batches()

    dealt = pieces.repartition(parts, F.xxhash64("doc_id", "start", F.lit(number)))
    return dealt.mapInArrow(run, f"{PIECES}, sequence_id long, offset long, opened boolean")


def pack(pieces: DataFrame, run_dir: str, size: int = SEQUENCE, per_partition: int = PER_PARTITION) -> DataFrame:
    """Give each piece a sequence and a place in it; a sequence's pieces follow each other without gaps.

    pieces: as made by cut_documents. Each round's result is written under
    run_dir, a folder that all executors share.
    """
    spark = pieces.sparkSession
    rest = spark.read.parquet(write_table(pieces, f"{run_dir}/pieces"))
    parts, number, settled = max(1, -(-rest.count() // per_partition)), 0, []
    while True:
        packed = spark.read.parquet(write_table(_pack_round(rest, parts, size, number), f"{run_dir}/round-{number}"))
        if parts == 1:
            return reduce(DataFrame.union, [*settled, packed]).drop("opened")
        settled.append(packed.where("not opened"))
        rest = packed.where("opened").drop("sequence_id", "offset", "opened")
        parts, number = -(-parts // EXCHANGE), number + 1


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of 1024 tokens."""
    docs = read_table(spark, folder, "documents")
    return pack(cut_documents(docs, read_vocabulary(VOCABULARY)), new_run_dir(spark, "packing"))
