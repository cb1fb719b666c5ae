"""Token counts under a unigram model of a vocabulary's pieces.

A word's tokens are the pieces whose probabilities have the largest product.
All distinct words of a stretch of text share a trie: the best way to reach a
prefix is worked out once for all words that begin with it, from the ways to
reach its own prefixes. Each word's count is read off at its end. A text's count
is the sum over its words.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tokodata.llm.batches import append_columns, read_table
from tokodata.llm.text import RangeHashes, split_words, text_slices

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁".encode()
LONGEST_SHARED = 64  # bytes; longer words are worked out one by one
BYTE_COST = 10.0  # what a single byte's log probability lies below the rarest piece's
COUNTED = StructType([StructField("n_words", LongType()), StructField("n_tokens", LongType()), StructField("log_prob", DoubleType())])


@dataclass
class Pieces:
    """Log probabilities of a vocabulary's pieces (bytes); any single byte is a piece too."""

    log_prob: dict[bytes, float]

    def __post_init__(self) -> None:
        rarest = min(self.log_prob.values(), default=0.0)
        self.log_prob = {bytes([b]): rarest - BYTE_COST for b in range(256)} | self.log_prob
        names = sorted(self.log_prob)
        data = np.frombuffer(b"".join(names), dtype=np.uint8)
        ends = np.cumsum([len(x) for x in names])
        hashes = RangeHashes.of_bytes(data).between(np.append(0, ends[:-1]), ends)
        order = np.argsort(hashes)
        self.hashes, self.values = hashes[order], np.array([self.log_prob[x] for x in names])[order]
        self.some = np.zeros(1 << 20, dtype=bool)
        self.some[(hashes >> np.uint64(44)).astype(np.int64)] = True
        self.lengths = sorted({len(x) for x in names})

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """The log probability of each hashed string, minus infinity for those that aren't pieces."""
        out = np.full(len(hashes), -np.inf)
        maybe = np.flatnonzero(self.some[(hashes >> np.uint64(44)).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        right = self.hashes[place] == hashes[maybe]
        out[maybe[right]] = self.values[place[right]]
        return out


def read_pieces(name: str = VOCABULARY, folder: str | None = None) -> Pieces:
    """A vocabulary file's pieces, listed from the most to the least frequent; by Zipf's law, a piece's share falls with its rank."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        model = sentencepiece.SentencePieceProcessor(model_proto=file.read())
    names = [
        model.id_to_piece(k)
        for k in range(model.get_piece_size())
        if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))
    ]
    total = np.log((1 / np.arange(1, len(names) + 1)).sum())
    return Pieces({name.encode(): -float(np.log(k + 1) + total) for k, name in enumerate(names)})


def count_one(word: bytes, pieces: Pieces) -> tuple[float, int]:
    """Best log probability and number of tokens of one word; of equally good ways, the one with fewer tokens."""
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        ways = (
            (best[end - n][0] + found, best[end - n][1] - 1)
            for n in pieces.lengths
            if n <= end and (found := pieces.log_prob.get(word[end - n : end])) is not None
        )
        best.append(max(ways))
    return best[-1][0], -best[-1][1]


def count_words(words: list[bytes], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Best log probability and number of tokens of each distinct word, a trie level at a time."""
    score, tokens = np.zeros(len(words)), np.zeros(len(words), dtype=np.int64)
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    for k in np.flatnonzero(lengths > LONGEST_SHARED):
        score[k], tokens[k] = count_one(words[k], pieces)
    data = np.frombuffer(b"".join(words), dtype=np.uint8)
    start, ranges = np.cumsum(lengths) - lengths, RangeHashes.of_bytes(data)
    alive = np.flatnonzero((lengths > 0) & (lengths <= LONGEST_SHARED))
    # by level: each word's node, and the nodes' best scores and token counts
    node = [np.zeros(len(words), dtype=np.int64)]
    values = [(np.zeros(1), np.zeros(1, dtype=np.int64))]
    depth = 0
    while len(alive):
        depth += 1
        _, sample, own = np.unique(ranges.between(start[alive], start[alive] + depth), return_index=True, return_inverse=True)
        sample = alive[sample]  # one word for each node
        best, count = np.full(len(sample), -np.inf), np.zeros(len(sample), dtype=np.int64)
        for n in (n for n in pieces.lengths if n <= depth):
            end = start[sample] + depth
            found = pieces.look_up(ranges.between(end - n, end))
            some = np.flatnonzero(found > -np.inf)
            before = node[depth - n][sample[some]]
            way, length = values[depth - n][0][before] + found[some], values[depth - n][1][before] + 1
            better = (way > best[some]) | ((way == best[some]) & (length < count[some]))
            best[some[better]], count[some[better]] = way[better], length[better]
        level = np.zeros(len(words), dtype=np.int64)
        level[alive] = own
        node.append(level)
        values.append((best, count))
        done = lengths[alive] == depth
        score[alive[done]], tokens[alive[done]] = best[own[done]], count[own[done]]
        alive = alive[~done]
    return score, tokens


def count_in_texts(texts: pa.Array, pieces: Pieces) -> list[pa.Array]:
    totals = [np.zeros((0, 3))]
    for _, _, data, offsets in text_slices(texts):
        words = split_words(data, offsets)
        _, sample, own = np.unique(words.hashes, return_index=True, return_inverse=True)
        raw = data.tobytes()
        distinct = [WORD_START + raw[a:b] for a, b in zip(words.starts[sample].tolist(), words.ends[sample].tolist())]
        score, tokens = count_words(distinct, pieces)
        sums = [np.append(0, np.cumsum(x[own])) for x in (tokens, score)]
        totals.append(np.column_stack([words.counts(), *(x[words.first[1:]] - x[words.first[:-1]] for x in sums)]))
    n_words, n_tokens, log_prob = np.concatenate(totals).T
    return [pa.array(n_words.astype(np.int64)), pa.array(np.rint(n_tokens).astype(np.int64)), pa.array(log_prob)]


def count_tokens(df: DataFrame, pieces: Pieces, text: str = "text") -> DataFrame:
    """Add n_words, n_tokens and log_prob (of all the text's words). Null and empty texts have zeros."""
    return append_columns(df, text, COUNTED, lambda texts: count_in_texts(texts, pieces))


def run_count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of words and tokens, and how likely its words are."""
    return count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), read_pieces()).drop("text")
