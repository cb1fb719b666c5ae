"""Byte-level byte-pair encoding that encodes each distinct word of all texts once, and decoding.

Texts are split into words with their positions. Within a block of texts, a word
goes by its number, so that a position costs a byte or two and each distinct
word leaves the block once. All blocks' words are then shuffled by hash and
encoded, each distinct one a single time however many blocks hold it. The ids
join their block again by word number and are put together by position.
Decoding looks every id up in the table of tokens' bytes.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from tiktoken import Encoding

from tokodata.llm.batches import append_columns, read_table
from tokodata.llm.bpe import read_vocabulary
from tokodata.llm.pretokens import piece_starts
from tokodata.llm.text import text_slices

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
BLOCK_BYTES = 16 << 20  # text whose words are numbered together; a longer text is a block of its own
SPLIT_BYTES = 1 << 19  # text split at once
PLACE_BYTES = 1 << 17  # positions put together at once
WORD_ROWS = 100_000  # of a block's words dealt over buckets at once
BUCKETS = 1024  # parts of the distinct words; a task remembers those of one at a time
CODED_ROWS = 500  # of dealt words encoded at once
WORDS = "numbers binary, lengths binary, words binary"


ID = np.dtype("<u4")  # ids are stored one after the other, four bytes each


def read_ranks(content: str) -> dict[bytes, int]:
    """The tokens' bytes and ids in a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, content.splitlines())}


def pack_numbers(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers as bytes of seven bits, lowest first, the last below 128; and each one's end."""
    width = 1 + sum((numbers >= 1 << bits).astype(np.int64) for bits in (7, 14, 21, 28))
    end = np.cumsum(width)
    packed = np.zeros(int(end[-1]) if len(end) else 0, dtype=np.uint8)
    for k in range(5):
        more = width > k
        packed[(end - width)[more] + k] = (numbers[more] >> 7 * k & 127) | (width[more] > k + 1) * 128
    return packed, end


def unpack_numbers(packed: np.ndarray) -> np.ndarray:
    end = np.flatnonzero(packed < 128)
    begin = np.concatenate([[0], end[:-1] + 1]) if len(end) else end
    numbers = np.zeros(len(end), dtype=np.int64)
    for k in range(5):
        more = begin + k <= end
        if not more.any():
            break
        numbers[more] |= (packed[begin[more] + k].astype(np.int64) & 127) << 7 * k
    return numbers


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets, dtype=np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column, row after row, and where each row begins and the last one ends."""
    ends = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def unpack_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The packed numbers of all rows, and how many each row has."""
    numbers, counts = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for _, _, packed, offsets in text_slices(column, PLACE_BYTES):
        numbers.append(unpack_numbers(packed))
        counts.append(np.diff(np.append(0, np.cumsum(packed < 128))[offsets]))
    return np.concatenate(numbers), np.concatenate(counts)


def _number_block(rows: list[pa.Array], parts: list[tuple[pa.Array, np.ndarray]]) -> tuple[int, pa.Array, pa.Array, pa.Array]:
    """A block's key, which follows from its content; its rows, their word numbers, and the words by number.

    parts: the words of some rows, and how many each row has.
    """
    coded = pa.chunked_array([words for words, _ in parts if len(words)], pa.binary()).dictionary_encode().chunks
    words = coded[-1].dictionary if coded else pa.array([], pa.binary())  # each chunk has the whole dictionary
    used = [chunk.indices.to_numpy() for chunk in coded]
    order = np.argsort(-sum((np.bincount(x, minlength=len(words)) for x in used), np.zeros(len(words), dtype=np.int64)), kind="stable")
    number = np.empty(len(order), dtype=np.int64)
    number[order] = np.arange(len(order))  # frequent words have small numbers
    places, digest = [], hashlib.blake2b(digest_size=8)
    chunks = iter(used)
    for text, counts in parts:  # small arrays, since memory is slow to get
        packed, end = pack_numbers(number[next(chunks)] if len(text) else number[:0])
        places.append(_binary(packed, np.append(0, end)[np.append(0, np.cumsum(counts))]))
        digest.update(counts)
        digest.update(text.buffers()[2])
    key = int.from_bytes(digest.digest(), "little", signed=True)
    return key, pa.concat_arrays(rows), pa.concat_arrays(places), words.take(pa.array(order))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, pa.Array, pa.Array]]:
    """Split the texts of a task into words and number them, block by block."""
    rows, parts, size = [], [], 0
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(1), SPLIT_BYTES):
            if parts and size + len(data) > BLOCK_BYTES:
                yield _number_block(rows, parts)
                rows, parts, size = [], [], 0
            start = piece_starts(data, offsets[:-1])
            rows.append(batch.column(0).slice(row, end - row))
            parts.append((_binary(data, np.append(start, len(data))), np.diff(np.searchsorted(start, offsets))))
            size += len(data)
    if parts:
        yield _number_block(rows, parts)
    del rows, parts
    pa.default_memory_pool().release_unused()  # the Python worker stays for later tasks


def _in_pieces(columns: list[pa.Array], names: list[str], rows: int) -> Iterator[pa.RecordBatch]:
    whole = pa.RecordBatch.from_arrays(columns, names)
    return (whole.slice(k, rows) for k in range(0, len(whole), rows))


def _deal_words(block: int, first: int, words: pa.Array) -> pa.RecordBatch:
    """Some words of a block, numbered from `first`, by bucket: one row for those whose hashes fall into the same."""
    bucket = np.fromiter(map(crc32, words.to_pylist()), dtype=np.uint32, count=len(words)).astype(np.int64) % BUCKETS
    order = np.argsort(bucket, kind="stable")
    edges = np.append(np.flatnonzero(np.diff(bucket[order], prepend=-1)), len(order))
    data, ends = _flat(words.take(pa.array(order)))
    columns = [pa.array(bucket[order[edges[:-1]]], pa.int32()), pa.array(np.full(len(edges) - 1, block))]
    for numbers in (first + order, np.diff(ends)):
        packed, last = pack_numbers(numbers)
        columns.append(_binary(packed, np.append(0, last)[edges]))
    return pa.RecordBatch.from_arrays([*columns, _binary(data, ends[edges])], ["bucket", "block", "numbers", "lengths", "words"])


def _split(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows with their words' numbers in order, and each block's words."""

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows, places, _ in _blocks(batches):
            key = pa.array(np.full(len(rows), block))
            yield from _in_pieces([key, rows, places], ["block", "row", "places"], 1_000)

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, _, words in _blocks(batches):
            for first in range(0, len(words), WORD_ROWS):
                yield _deal_words(block, first, words.slice(first, WORD_ROWS))

    row = texts.schema["row"]
    placed = texts.mapInArrow(positions, StructType([StructField("block", LongType()), row, StructField("places", BinaryType())]))
    return placed, texts.mapInArrow(distinct, f"bucket int, block long, {WORDS}")


_encodings: dict[int, tuple[dict[bytes, int], Encoding]] = {}


def _encoding(content: str) -> tuple[dict[bytes, int], Encoding]:
    """The vocabulary's ranks, and an encoding that takes a whole text as one word; kept in each Python worker."""
    key = hash(content)
    if key not in _encodings:
        ranks = read_ranks(content)
        _encodings[key] = ranks, Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
    return _encodings[key]


def _encode_words(words: DataFrame, content: str) -> DataFrame:
    """Encode each distinct word once: the same rows with ids in place of words, and `lengths` the ids of each word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, known, current = _encoding(content)[1].encode_ordinary, {}, None
        for batch in (whole.slice(k, CODED_ROWS) for whole in batches for k in range(0, len(whole), CODED_ROWS)):
            lengths, counts = unpack_column(batch["lengths"])
            data, _ = _flat(batch["words"])
            text, ends, found = data.tobytes(), np.cumsum(lengths).tolist(), []
            edges = np.append(0, np.cumsum(counts)).tolist()
            for row, bucket in enumerate(batch["bucket"].to_pylist()):
                if bucket != current:  # no later row has these words
                    known, current = {}, bucket
                for k in range(edges[row], edges[row + 1]):
                    word = text[ends[k - 1] if k else 0 : ends[k]]
                    if word not in known:
                        known[word] = encode(word.decode())
                    found.append(known[word])
            sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
            columns = []
            for numbers, last in ((sizes, edges), (np.fromiter(chain.from_iterable(found), dtype=np.int64), np.append(0, np.cumsum(sizes))[edges])):
                packed, end = pack_numbers(numbers)
                columns.append(_binary(packed, np.append(0, end)[last]))
            yield pa.RecordBatch.from_arrays([batch["block"], batch["numbers"], *columns], ["block", "numbers", "lengths", "words"])

    return words.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, f"block long, {WORDS}")


def _put_together(texts: pa.Table, words: pa.Table) -> pa.Table:
    """The ids of a block's texts, each word's ids in place of its number."""
    numbers, counts, flat = (
        np.concatenate([np.zeros(0, dtype=np.int64), *(unpack_column(chunk)[0] for chunk in words[name].chunks)])
        for name in ("numbers", "lengths", "words")
    )
    length = np.zeros(int(numbers.max()) + 1 if len(numbers) else 0, dtype=np.int64)
    begin = np.zeros(len(length), dtype=np.int64)
    length[numbers], begin[numbers] = counts, np.cumsum(counts) - counts
    parts = []
    places = pa.concat_arrays(texts["places"].chunks) if len(texts) else pa.array([], pa.binary())
    for row, end, packed, offsets in text_slices(places, PLACE_BYTES):
        numbers = unpack_numbers(packed)
        if len(numbers) and (numbers.max() >= len(length) or not length[numbers].all()):
            raise RuntimeError("the texts changed between two reads of them; store them before they are encoded")
        size = length[numbers]
        last = np.append(0, np.cumsum(size))
        ids = flat[np.repeat(begin[numbers] - last[:-1], size) + np.arange(last[-1])].astype(ID)
        rows = last[np.append(0, np.cumsum(packed < 128))[offsets]]
        parts.append(_binary(ids.view(np.uint8), rows * ids.itemsize))
    pa.default_memory_pool().release_unused()
    return texts.select(["row"]).append_column("ids", pa.chunked_array(parts, pa.binary()))


def encode_texts(docs: DataFrame, content: str, text: str = "text") -> DataFrame:
    """Put `ids`, the tokens of the whole text as little-endian 32-bit numbers, in place of the text column.

    content: that of a rank file. A null or empty text gives no ids; repeated
    rows and all other columns stay, except one named ids. The docs are read
    twice and must give the same rows both times, as stored tables do; if they
    don't, the job fails.
    """
    kept = [f"`{c}`" for c in docs.columns if c.lower() not in (text.lower(), "ids")]
    texts = docs.select(F.struct(*kept).alias("row"), F.col(f"`{text}`").alias("text"))
    placed, words = _split(texts)
    encoded = _encode_words(words, content)
    schema = StructType([texts.schema["row"], StructField("ids", BinaryType())])
    whole = placed.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(_put_together, schema)
    return whole.select("row.*", "ids")


def decode_ids(df: DataFrame, content: str, ids: str = "ids") -> DataFrame:
    """Add `decoded`, the bytes of each row's tokens one after the other; null ids count as none.

    ids: the column of ids; one named `decoded` itself is replaced.
    """

    def decode(rows: pa.Array) -> list[pa.Array]:
        ranks, parts = _encoding(content)[0], []
        table = pa.array([token for token, _ in sorted(ranks.items(), key=lambda x: x[1])], pa.binary())
        for _, _, data, offsets in text_slices(rows, SPLIT_BYTES):
            tokens = table.take(pa.array(data.view(ID)))  # joined by position; their bytes lie back to back
            ends = np.frombuffer(tokens.buffers()[1], dtype=np.int32)[: len(tokens) + 1]
            parts.append(_binary(np.frombuffer(tokens.buffers()[2] or b"", dtype=np.uint8), ends[offsets // ID.itemsize]))
        return [pa.concat_arrays(parts)]

    return append_columns(df, ids, StructType([StructField("decoded", BinaryType())]), decode)


def run_encode_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the bytes decoded from them."""
    docs, content = read_table(spark, folder, "documents").select("doc_id", "text"), read_vocabulary(VOCABULARY)
    count = F.floor(F.octet_length("ids") / ID.itemsize).alias("n_tokens")
    coded = encode_texts(docs, content).select("doc_id", count, F.sha2("ids", 256).alias("ids_sha256"), F.col("ids").alias("decoded"))
    decoded = decode_ids(coded, content, ids="decoded")
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
