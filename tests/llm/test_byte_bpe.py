"""Ids equal those of the encoding library, text by text, and decode to the same bytes."""

import os
import random

import numpy as np
import pytest
from tiktoken import Encoding

from tokodata.llm import byte_bpe
from tokodata.llm.bpe import read_vocabulary
from tokodata.llm.byte_bpe import decode_ids, encode_texts, pack_numbers, read_ranks, unpack_numbers

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return read_vocabulary(byte_bpe.VOCABULARY)


def made_up_texts():
    rng = random.Random(3)
    signs = list("  \n\t'''stremvld Aa1½,.!  é漢😀́​\x00")
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(400)]
    texts += [None, "", " ", "\n", "it's", "'", "we'll ''s", "x" * 5000, "ab " * 90_000, "<|endoftext|>", "ends in blanks  "]
    return texts + texts[:20]


@pytest.mark.parametrize("block", [1 << 25, 700])
def test_ids_and_bytes_equal_the_library(spark, tmp_path, vocabulary, monkeypatch, block):
    monkeypatch.setattr(byte_bpe, "BLOCK_BYTES", block)
    texts = made_up_texts()
    rows = [(k // 2, t, "kept", "old") for k, t in enumerate(texts)]  # repeated keys; names that clash with the job's own
    path = str(tmp_path / "docs")
    spark.createDataFrame(rows, "block long, text string, `a.b` string, ids string").write.parquet(path)
    got = decode_ids(encode_texts(spark.read.parquet(path), vocabulary), vocabulary)
    assert got.columns == ["block", "a.b", "ids", "decoded"]
    library = Encoding("library", pat_str=PATTERN, mergeable_ranks=read_ranks(vocabulary), special_tokens={})
    expected = [(k // 2, "kept", library.encode_ordinary(t or ""), (t or "").encode()) for k, t in enumerate(texts)]
    assert sorted((r[0], r[1], np.frombuffer(r[2], dtype="<u4").tolist(), bytes(r[3])) for r in got.collect()) == sorted(expected)


def test_no_texts(spark, tmp_path, vocabulary):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert encode_texts(none, vocabulary).collect() == []
    blank = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert sorted(map(tuple, encode_texts(blank, vocabulary).collect())) == [(1, b""), (2, b"")]


def test_packed_numbers_return():
    numbers = np.array([0, 1, 127, 128, 16383, 16384, 2**21, 2**28, 2**31 - 1, 5])
    assert unpack_numbers(pack_numbers(numbers)[0]).tolist() == numbers.tolist()
    assert unpack_numbers(pack_numbers(numbers[:0])[0]).tolist() == []
